"""Scheduled job that ingests new records and publishes a dated edition of both reports."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from reprobe.jobs.merged_log import merge_uploads
from reprobe.jobs.reports import read_reports, write_reports
from reprobe.operators.reporting import REPORT_SCHEMA
from reprobe.settings import DEFAULTS, Settings, SettingsError
from reprobe.sources import files
from reprobe.sources.tables import table_path
from reprobe.sources.workspace import empty_dataframe

_PUBLISHED = "PUBLISHED"


def edition_dates(settings: Settings = DEFAULTS, interval_days: int = 14) -> list[date]:
    """Return scheduled dates from the day before the analysis window to the first one after it."""
    first_date = settings.start_duration.date() - timedelta(days=1)
    num_editions = (settings.end_duration.date() - first_date).days // interval_days + 2
    return [first_date + timedelta(days=i * interval_days) for i in range(num_editions)]


def publish_edition(
    log_df: DataFrame,
    uploads_df: DataFrame,
    base_dir: str,
    edition_date: date,
    settings: Settings = DEFAULTS,
    is_final: bool = False,
) -> None:
    """Merge log rows and uploads as of ``edition_date`` into the stored log and publish reports.

    A final edition ingests all rows, including those with no ingestion date. An edition is marked
    as published once both reports are complete, and is immutable from then on.

    Raises:
        SettingsError: if the stored log has already been merged past the edition's cutoff date.
    """
    spark = log_df.sparkSession
    edition_dir = f"{base_dir}/editions/{edition_date}"
    if files.exists(spark, f"{edition_dir}/{_PUBLISHED}"):
        return
    cutoff = str(date.max if is_final else edition_date)
    watermark_path = f"{base_dir}/merged-through"
    if (files.read_text(spark, watermark_path) or "") > cutoff:
        raise SettingsError(
            f"{base_dir} already holds rows that the edition of {edition_date} cannot see"
        )
    files.write_text(spark, watermark_path, cutoff)
    if not is_final:
        log_df = log_df.filter(f"dt <= {edition_date:%Y%m%d}")
        uploads_df = uploads_df.filter(
            f"received_at < TIMESTAMP_NTZ '{edition_date + timedelta(days=1)}'"
        )
    log_path = table_path(base_dir, "inspections")
    merge_uploads(log_df, uploads_df, log_path, f"{base_dir}/quarantine")
    write_reports(spark, log_path, edition_dir, settings)
    files.write_text(spark, f"{edition_dir}/{_PUBLISHED}", "")


def read_editions(
    spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read both reports for all published editions, adding an ``edition`` date column."""
    edition_dfs = (
        read_reports(spark, f"{base_dir}/editions/{name}", settings).selectExpr(
            f"DATE '{name}'", "*"
        )
        for name in files.children(spark, f"{base_dir}/editions")
        if files.exists(spark, f"{base_dir}/editions/{name}/{_PUBLISHED}")
    )
    empty_df = empty_dataframe(spark, f"edition date, report string, {REPORT_SCHEMA}")
    return reduce(DataFrame.union, edition_dfs, empty_df)

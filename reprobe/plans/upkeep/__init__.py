"""Table maintenance jobs, each run once in a new work directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_seconds

from reprobe.jobs import merged_log
from reprobe.jobs.quarantine import quarantine_log
from reprobe.jobs.restored_log import restore_serials
from reprobe.jobs.session_table import SessionTable, update_session_table
from reprobe.jobs.summary_table import refresh_summary, get_summary_table
from reprobe.operators import uploads
from reprobe.operators.cleaning import clean_inspections
from reprobe.operators.reporting import alarm_summary
from reprobe.operators.station_order import learn_station_order
from reprobe.plans import inputs
from reprobe.session import run_concurrently
from reprobe.settings import DEFAULTS, Settings
from reprobe.sources.day_store import overwrite_partitions
from reprobe.sources.tables import filter_by_filing_date, read_log, read_table
from reprobe.sources.workspace import materialize, materialize_table, new_work_folder


def scan_day_range(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Partition the raw log by filing date, then read only the partitions around the window."""
    log_path = new_work_folder(spark, "log-by-day")
    settings = settings.with_day_range()
    overwrite_partitions(read_table(spark, data_dir, "inspections"), log_path, "dt")
    return read_log(spark, log_path, settings.start_date, settings.end_date)


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw log and return the quarantined rows with their rejection reason."""
    return quarantine_log(
        spark, inputs.log_path(data_dir), new_work_folder(spark, "quarantine")
    )


def restore_serials_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log with missing serial numbers restored and return the rows that lacked one."""
    raw_df = read_table(spark, data_dir, "inspections")
    return restore_serials(raw_df, new_work_folder(spark, "restored"))


def merge_late_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving records into a stored copy of the log and return the merged log."""
    work_dir = new_work_folder(spark, "merged-log")
    merged_path = f"{work_dir}/log"
    log_df = read_table(spark, data_dir, "inspections")
    uploads_df = read_table(spark, data_dir, "late_uploads")
    merged_log.merge_uploads(log_df, uploads_df, merged_path, f"{work_dir}/quarantine")
    return merged_log.read_merged_log(spark, merged_path).drop("received_at")


def refresh_rates_after_uploads(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the alarm summary, refresh it with late-arriving records and return the changes."""
    table = get_summary_table(spark, new_work_folder(spark, "alarm-summary"))

    def write_initial_summary() -> None:
        refresh_summary(
            table, alarm_summary(inputs.runs(spark, data_dir, settings), settings)
        )

    def build_corrected_summary() -> DataFrame:
        latest_uploads_df = materialize(
            uploads.get_latest_uploads(read_table(spark, data_dir, "late_uploads"))
        )
        merged_df = uploads.upsert_runs(
            read_table(spark, data_dir, "inspections"), latest_uploads_df
        )
        in_range_df = filter_by_filing_date(
            merged_df, settings.start_date, settings.end_date
        )
        cleaned_df = clean_inspections(in_range_df, settings).drop(
            "dt", "line_code", "insp_dt"
        )
        runs_df = materialize_table(cleaned_df, "corrected-runs")
        timestamped_df = runs_df.withColumn(
            "insp_dt", timestamp_seconds("unix_insp_dt")
        )
        return alarm_summary(timestamped_df, settings)

    _, corrected_df = run_concurrently(
        spark, [write_initial_summary, build_corrected_summary]
    )
    return refresh_summary(table, corrected_df)


def incremental_session_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the retest session table in weekly increments and return it."""
    table = SessionTable(spark, new_work_folder(spark, "sessions"))
    station_order = learn_station_order(
        inputs.runs(spark, data_dir, settings), settings
    )
    return update_session_table(
        table, inputs.load_raw_log(spark, data_dir, settings), station_order, settings
    )

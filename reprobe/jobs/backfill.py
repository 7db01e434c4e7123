"""Backfill the retry and retest reports for multiple periods."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reprobe.config import parse_settings
from reprobe.jobs.reports import read_reports, write_reports
from reprobe.operators.reporting import REPORT_SCHEMA
from reprobe.session import run_concurrently
from reprobe.settings import DEFAULTS, Settings, SettingsError
from reprobe.sources import files
from reprobe.sources.workspace import empty_dataframe

_log = logging.getLogger(__name__)

_PERIOD_FIELDS = (
    "model_count",
    "start_date",
    "end_date",
    "start_duration",
    "end_duration",
)
_FINISHED_MARKER = "_FINISHED"


def parse_period_settings(
    periods_df: DataFrame, base_settings: Settings = DEFAULTS
) -> dict[int, Settings]:
    """Return settings keyed by period ID. Invalid periods are logged and skipped.

    ``periods_df`` is a configuration table with one row per requested run of the report job.
    """
    settings_by_period = {}
    for period in periods_df.toLocalIterator():
        try:
            settings = parse_settings(
                {name: period[name] for name in _PERIOD_FIELDS}, base=base_settings
            )
        except SettingsError as error:
            _log.warning("period %s is skipped: %s", period.period_id, error)
        else:
            settings_by_period[period.period_id] = replace(
                settings, factory=period.factory
            )
    return settings_by_period


def period_folder(base_dir: str, period_id: int) -> str:
    """Return the output directory for a period's reports."""
    return f"{base_dir}/period-{period_id}"


def backfill_reports(
    spark: SparkSession,
    log_path: str,
    periods_df: DataFrame,
    base_dir: str,
    base_settings: Settings = DEFAULTS,
    at_once: int = 3,
) -> DataFrame:
    """Write reports for incomplete periods and return the reports for all periods.

    A period is complete once its directory has a marker file containing its settings, so a restart
    reprocesses only partially written periods and those whose settings changed. Each period reads
    only its own date range. Up to ``at_once`` periods run concurrently.
    """
    settings_by_period = parse_period_settings(periods_df, base_settings)

    def backfill_period(period_id: int) -> None:
        period_dir = period_folder(base_dir, period_id)
        settings = settings_by_period[period_id]
        marker_path = f"{period_dir}/{_FINISHED_MARKER}"
        saved_settings = files.read_text(spark, marker_path)
        if saved_settings == repr(settings):
            return
        if saved_settings:
            files.write_text(spark, marker_path, "")
        write_reports(spark, log_path, period_dir, settings)
        files.write_text(spark, marker_path, repr(settings))

    run_concurrently(
        spark,
        (partial(backfill_period, period_id) for period_id in settings_by_period),
        at_once,
    )
    reports_df = empty_dataframe(
        spark, f"period_id bigint, report string, {REPORT_SCHEMA}"
    )
    for period_id, settings in settings_by_period.items():
        period_reports_df = read_reports(
            spark, period_folder(base_dir, period_id), settings
        )
        reports_df = reports_df.unionByName(
            period_reports_df.withColumn("period_id", lit(period_id))
        )
    return reports_df

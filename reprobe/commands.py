"""CLI command handlers.

Each command reads tables from the ``input`` directory and writes to its own subdirectory of
``output``. Rerunning with the same paths overwrites or incrementally updates the results.
"""

import inspect
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reprobe.config import JobConfig
from reprobe.jobs import merged_log
from reprobe.jobs.backfill import backfill_reports
from reprobe.jobs.editions import publish_edition
from reprobe.jobs.quarantine import quarantine_log
from reprobe.jobs.recall import write_recall_list
from reprobe.jobs.reports import export_analyst_reports, write_reports
from reprobe.jobs.restored_log import restore_serials
from reprobe.jobs.session_table import SessionTable, update_session_table
from reprobe.jobs.skip_register import review_skip_rules
from reprobe.jobs.stored_order import get_or_create_station_order
from reprobe.jobs.summary_table import refresh_summary, get_summary_table
from reprobe.jobs.unit_sketches import write_unit_sketches
from reprobe.operators.reporting import alarm_summary
from reprobe.operators.station_order import learn_station_order
from reprobe.plans import inputs
from reprobe.plans.catalog import QUERIES
from reprobe.sources.day_store import overwrite_partitions
from reprobe.sources.report_csv import write_csv_folder
from reprobe.sources.tables import SCHEMAS, read_lines, read_table, table_path
from reprobe.streaming import boards, ingest
from reprobe.streaming.feed import read_arrivals
from reprobe.streaming.recovery import track_failure_recovery
from reprobe.streaming.retry_rates import track_retry_rates
from reprobe.streaming.visits import track_unit_visits

# A run's ingestion date can lag its event date by up to a week.
_INGEST_DAYS = 7


def export_query(
    spark: SparkSession, config: JobConfig, name: str, file_format: str
) -> None:
    """Run a named query and write the result to a directory named after it."""
    query = QUERIES[name]
    accepts_settings = "settings" in inspect.signature(query).parameters
    result_df = query(
        spark, config.input, *([config.settings] if accepts_settings else [])
    )
    if file_format == "csv":
        write_csv_folder(result_df, f"{config.output}/{name}.csv")
    else:
        result_df.write.parquet(f"{config.output}/{name}.parquet", mode="overwrite")


def reports(spark: SparkSession, config: JobConfig) -> None:
    """Write the retry and retest reports as CSV directories."""
    write_reports(spark, inputs.log_path(config.input), config.output, config.settings)


def analyst_reports(spark: SparkSession, config: JobConfig) -> None:
    """Export each report as a single CSV file, including failures with no failing item."""
    output_dir = f"{config.output}/analyst"
    settings = config.settings.with_day_range(_INGEST_DAYS)
    export_analyst_reports(spark, inputs.log_path(config.input), output_dir, settings)


def edition(
    spark: SparkSession, config: JobConfig, day: date, is_final: bool = False
) -> None:
    """Ingest records received up to a date and publish that date's edition of both reports."""
    log_df = read_table(spark, config.input, "inspections")
    uploads_df = read_table(spark, config.input, "late_uploads")
    publish_edition(
        log_df, uploads_df, f"{config.output}/scheduled", day, config.settings, is_final
    )


def final_edition(spark: SparkSession, config: JobConfig, day: date) -> None:
    """Ingest all rows, including those with no ingestion date, and publish a dated edition."""
    edition(spark, config, day, is_final=True)


def review_rules(spark: SparkSession, config: JobConfig, day: date) -> None:
    """Run the weekly skip rule reviews that are due by the given date."""
    alarms = inputs.load_retry_and_retest_alarms(spark, config.input, config.settings)
    review_skip_rules(alarms, f"{config.output}/skip-rules", config.settings, until=day)


def recall(spark: SparkSession, config: JobConfig) -> None:
    """List units whose current verdict came from a jig around the time it failed a check."""
    runs_df = inputs.runs(spark, config.input, config.settings)
    check_pieces_df = read_table(spark, config.input, "check_pieces")
    write_recall_list(runs_df, check_pieces_df, f"{config.output}/recall")


def restore(spark: SparkSession, config: JobConfig) -> None:
    """Write the log with missing serials restored from case and device IDs."""
    restore_serials(
        read_table(spark, config.input, "inspections"), f"{config.output}/restored"
    )


def backfill(spark: SparkSession, config: JobConfig) -> None:
    """Backfill both reports for every requested period that is not yet complete."""
    periods_df = read_table(spark, config.input, "report_periods")
    output_dir = f"{config.output}/periods"
    backfill_reports(
        spark, inputs.log_path(config.input), periods_df, output_dir, config.settings
    )


def validate(spark: SparkSession, config: JobConfig) -> None:
    """Split the raw log into accepted and rejected rows, and count both."""
    quarantine_log(spark, inputs.log_path(config.input), f"{config.output}/validated")


def store_by_day(spark: SparkSession, config: JobConfig) -> None:
    """Write the raw log partitioned by ingestion date, overwriting only the dates read."""
    raw_df = inputs.load_raw_log(spark, config.input, config.settings)
    overwrite_partitions(raw_df, inputs.log_path(f"{config.output}/by-day"), "dt")


def merge_uploads(spark: SparkSession, config: JobConfig) -> None:
    """Merge new partitions and late records into the stored log and refresh the alarm summary."""
    output_dir = f"{config.output}/merged"
    settings = config.settings
    log_df = read_table(spark, config.input, "inspections")
    uploads_df = read_table(spark, config.input, "late_uploads")
    merged_log.merge_uploads(
        log_df, uploads_df, inputs.log_path(output_dir), f"{output_dir}/quarantine"
    )
    summary_df = alarm_summary(inputs.runs(spark, output_dir, settings), settings)
    changes_df = refresh_summary(
        get_summary_table(spark, f"{output_dir}/summary"), summary_df
    )
    write_csv_folder(changes_df, f"{output_dir}/changes.csv")


def sessions(spark: SparkSession, config: JobConfig) -> None:
    """Update the retest session table from the log."""
    table = SessionTable(spark, f"{config.output}/sessions")
    settings = config.settings
    station_order = learn_station_order(
        inputs.runs(spark, config.input, settings), settings
    )
    update_session_table(
        table,
        inputs.load_raw_log(spark, config.input, settings),
        station_order,
        settings,
    )


def unit_sketches(spark: SparkSession, config: JobConfig) -> None:
    """Write sketches of distinct serials for each work day in the analysis window."""
    runs_df = inputs.runs(spark, config.input, config.settings)
    write_unit_sketches(runs_df, f"{config.output}/unit-sketches", config.settings)


def _read_input_arrivals(
    spark: SparkSession, config: JobConfig, name: str = "inspections"
) -> DataFrame:
    return read_arrivals(spark, table_path(config.input, name), SCHEMAS[name])


def live_runs(spark: SparkSession, config: JobConfig) -> None:
    """Ingest new log files into the table of cleaned, deduplicated runs."""
    ingest.ingest_clean_runs(
        _read_input_arrivals(spark, config), f"{config.output}/live/runs"
    )


def live_uploads(spark: SparkSession, config: JobConfig) -> None:
    """Classify incoming late records as new runs, resends or corrections."""
    uploads_df = _read_input_arrivals(spark, config, "late_uploads")
    log_df = read_table(spark, config.input, "inspections")
    ingest.triage_uploads(uploads_df, log_df, f"{config.output}/live/uploads")


def live_rates(spark: SparkSession, config: JobConfig) -> None:
    """Update the stored reproduction rates from new log files."""
    output_dir = f"{config.output}/live/rates"
    settings = config.settings
    runs_df = inputs.runs(spark, config.input, settings)
    station_order = get_or_create_station_order(
        runs_df, f"{output_dir}/order", settings
    )
    track_retry_rates(
        _read_input_arrivals(spark, config), station_order, output_dir, settings
    )


def live_hours(spark: SparkSession, config: JobConfig) -> None:
    """Update the hourly dashboard of runs, failures and retries."""
    lines_df = read_lines(spark, config.input)
    output_dir = f"{config.output}/live/hours"
    boards.track_hourly_fail_rates(
        _read_input_arrivals(spark, config), lines_df, output_dir, config.settings
    )


def live_alerts(spark: SparkSession, config: JobConfig) -> None:
    """Raise and clear alerts for jigs with too many failed runs."""
    boards.track_jig_alerts(
        _read_input_arrivals(spark, config), f"{config.output}/live/alerts"
    )


def live_status(spark: SparkSession, config: JobConfig) -> None:
    """Update the status table with each unit's last known location."""
    boards.track_unit_status(
        _read_input_arrivals(spark, config), f"{config.output}/live/status"
    )


def live_visits(spark: SparkSession, config: JobConfig) -> None:
    """Update the table of unit visits (sessions on the production line)."""
    track_unit_visits(
        _read_input_arrivals(spark, config), f"{config.output}/live/visits"
    )


def live_recovery(spark: SparkSession, config: JobConfig) -> None:
    """Match failures to passes across new and previously ingested runs."""
    track_failure_recovery(
        _read_input_arrivals(spark, config), f"{config.output}/live/recovery"
    )


COMMANDS = {
    "reports": reports,
    "analyst-reports": analyst_reports,
    "backfill": backfill,
    "validate": validate,
    "restore-serials": restore,
    "recall": recall,
    "store-by-day": store_by_day,
    "merge-uploads": merge_uploads,
    "sessions": sessions,
    "unit-sketches": unit_sketches,
    "live-runs": live_runs,
    "live-uploads": live_uploads,
    "live-rates": live_rates,
    "live-hours": live_hours,
    "live-alerts": live_alerts,
    "live-status": live_status,
    "live-visits": live_visits,
    "live-recovery": live_recovery,
}

# Commands that also take a date argument.
DATED_COMMANDS = {
    "edition": edition,
    "final-edition": final_edition,
    "review-rules": review_rules,
}

# Commands and queries that require the log's case and device ID columns.
REQUIRES_DEVICE_IDS = {
    "restore-serials",
    "restore_serials_job",
    "device_identity_groups",
    "serial_changes",
}

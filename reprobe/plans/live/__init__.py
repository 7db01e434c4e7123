"""Streaming jobs. Each replays a stored table and writes to a new working directory."""

from pyspark.sql import DataFrame, SparkSession

from reprobe.jobs.stored_order import get_or_create_station_order
from reprobe.plans import inputs
from reprobe.settings import DEFAULTS, Settings
from reprobe.sources.tables import SCHEMAS, read_lines, read_table, table_path
from reprobe.sources.workspace import new_work_folder
from reprobe.streaming import boards, ingest
from reprobe.streaming.feed import replay
from reprobe.streaming.recovery import track_failure_recovery
from reprobe.streaming.retry_rates import track_retry_rates
from reprobe.streaming.visits import track_unit_visits


def _replay_table(
    spark: SparkSession, data_dir: str, name: str = "inspections"
) -> DataFrame:
    return replay(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_clean_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log into a table of cleaned, deduplicated runs."""
    return ingest.ingest_clean_runs(
        _replay_table(spark, data_dir), new_work_folder(spark, "ingest")
    )


def stream_upload_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify late-arriving records as new runs, resends or corrections."""
    uploads = _replay_table(spark, data_dir, "late_uploads")
    raw_log = read_table(spark, data_dir, "inspections")
    return ingest.triage_uploads(uploads, raw_log, new_work_folder(spark, "triage"))


def stream_retry_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track the current reproduction rate of every failing item."""
    work_dir = new_work_folder(spark, "retry-rates")
    runs = inputs.runs(spark, data_dir, settings)
    order = get_or_create_station_order(
        runs, f"{work_dir}/order", settings, is_complete=True
    )
    return track_retry_rates(_replay_table(spark, data_dir), order, work_dir, settings)


def stream_hourly_fail_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track dashboard counts of runs, failures and retries per line, station and hour."""
    log = _replay_table(spark, data_dir)
    lines = read_lines(spark, data_dir)
    return boards.track_hourly_fail_rates(
        log, lines, new_work_folder(spark, "hours"), settings
    )


def stream_jig_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect four-hour windows in which a jig failed at least half of its runs."""
    return boards.track_jig_alerts(
        _replay_table(spark, data_dir), new_work_folder(spark, "alerts")
    )


def stream_unit_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each unit's latest location and result."""
    return boards.track_unit_status(
        _replay_table(spark, data_dir), new_work_folder(spark, "status")
    )


def stream_unit_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each unit's runs into line visits, split on gaps of more than an hour."""
    return track_unit_visits(
        _replay_table(spark, data_dir), new_work_folder(spark, "visits")
    )


def stream_failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failure to the pass that resolved it within an hour, if any."""
    return track_failure_recovery(
        _replay_table(spark, data_dir), new_work_folder(spark, "recovery")
    )

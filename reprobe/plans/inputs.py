"""Input loaders shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from reprobe.operators import alarms
from reprobe.operators.attempts import number_attempts
from reprobe.operators.cleaning import clean_inspections
from reprobe.operators.station_order import pass_routes, sequence_runs
from reprobe.settings import Settings
from reprobe.sources.tables import read_log, table_path


def log_path(data_dir: str) -> str:
    """Return the path of the inspection log in a data directory."""
    return table_path(data_dir, "inspections")


def load_raw_log(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Load the raw log for the configured range of filing days."""
    return read_log(spark, log_path(data_dir), settings.start_date, settings.end_date)


def runs(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Load the cleaned runs for the configured date range."""
    return clean_inspections(load_raw_log(spark, data_dir, settings), settings)


def load_routes(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Load the ordered retry stations passed by each unit of the top models."""
    return pass_routes(runs(spark, data_dir, settings), settings)


def load_sequenced_runs(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load the top models' runs with their step in the inferred station order."""
    return sequence_runs(runs(spark, data_dir, settings), settings)


def attempts(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Load verdicts numbered within each serial, station and session."""
    return number_attempts(load_sequenced_runs(spark, data_dir, settings), settings)


def load_classified_retry_groups(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load the classified retry groups."""
    return alarms.classify_retries(
        load_sequenced_runs(spark, data_dir, settings), settings
    )


def load_retry_alarms(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load the retry groups classified as true or false alarms."""
    return alarms.find_retry_alarms(
        load_sequenced_runs(spark, data_dir, settings), settings
    )


def load_retry_and_retest_alarms(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load the true and false alarms for both the retry and retest reports."""
    return alarms.find_retry_and_retest_alarms(
        load_sequenced_runs(spark, data_dir, settings), settings
    )

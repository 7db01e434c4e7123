"""Test equipment queries that detect jig and line anomalies and when they began."""

from pyspark.sql import DataFrame, SparkSession

from reprobe.jobs.recall import write_recall_list
from reprobe.operators import attempts, equipment
from reprobe.plans import inputs
from reprobe.settings import DEFAULTS, Settings
from reprobe.sources.tables import read_table
from reprobe.sources.workspace import new_work_folder


def jig_change_effect(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare retry pass rates on the same jig and on a different jig, per station."""
    return attempts.jig_change_effect(inputs.attempts(spark, data_dir, settings))


def jig_false_alarm_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find jigs that raise more false alarms than expected for their model mix."""
    return equipment.jig_false_alarm_outliers(
        inputs.load_classified_retry_groups(spark, data_dir, settings)
    )


def jig_failure_streaks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find streaks in which one jig failed several distinct units consecutively."""
    return equipment.jig_failure_streaks(inputs.runs(spark, data_dir, settings))


def jig_change_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the day on which each jig's failure rate shifted most."""
    return equipment.jig_change_points(inputs.runs(spark, data_dir, settings))


def jig_busy_time(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each jig's busy time per work day and the portion spent on failed runs."""
    return equipment.jig_busy_time(inputs.runs(spark, data_dir, settings), settings)


def fail_rate_control_chart(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the daily failure rate of each line and station with its control limit."""
    return equipment.fail_rate_control_chart(inputs.runs(spark, data_dir, settings))


def test_time_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find passed runs whose duration is abnormally long or short for their station."""
    return equipment.duration_outliers(inputs.runs(spark, data_dir, settings))


def upstream_jig_commonality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find upstream jigs whose units fail the final test more often than other units."""
    return equipment.upstream_jig_commonality(
        inputs.runs(spark, data_dir, settings), settings
    )


def failed_check_recall_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List units whose current verdict came from a jig around the time it failed a check."""
    runs = inputs.runs(spark, data_dir, settings)
    check_pieces = read_table(spark, data_dir, "check_pieces")
    return write_recall_list(runs, check_pieces, new_work_folder(spark, "recall"))

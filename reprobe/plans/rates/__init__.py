"""Queries on reproduction rates: which repeats can be skipped, and how that changes over time."""

from pyspark.sql import DataFrame, SparkSession

from reprobe.jobs.skip_register import review_skip_rules
from reprobe.operators import attempts, skip_rules, trends
from reprobe.plans import inputs
from reprobe.settings import DEFAULTS, Settings
from reprobe.sources.tables import read_lines
from reprobe.sources.workspace import new_work_folder


def skip_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return items that reproduce reliably enough to skip the repeat, with savings and risk."""
    alarms_df = inputs.load_retry_and_retest_alarms(spark, data_dir, settings)
    return skip_rules.skip_candidates(alarms_df, settings.skip_threshold)


def skip_rule_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select skip rules on the training period and evaluate them on the holdout period."""
    alarms_df = inputs.load_retry_alarms(spark, data_dir, settings)
    return skip_rules.skip_rule_backtest(alarms_df, settings.training_end)


def skip_rule_register_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the weekly skip rule reviews and return the register of all granted rules."""
    alarms_df = inputs.load_retry_and_retest_alarms(spark, data_dir, settings)
    return review_skip_rules(alarms_df, new_work_folder(spark, "skip-rules"), settings)


def retry_versus_retest_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare retry and retest rates to find items that fail a retry but pass later."""
    return skip_rules.retry_versus_retest_rates(
        inputs.load_retry_and_retest_alarms(spark, data_dir, settings)
    )


def same_item_reproduction(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute how often every repeat failed on the same item."""
    return skip_rules.same_item_reproduction(
        inputs.load_retry_alarms(spark, data_dir, settings)
    )


def merged_item_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute per-item rates after splitting item lists and merging spelling variants."""
    return skip_rules.merged_item_rates(
        inputs.load_retry_alarms(spark, data_dir, settings)
    )


def recovery_by_attempt(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the pass rate of second, third and later attempts per station."""
    return attempts.recovery_by_attempt(inputs.attempts(spark, data_dir, settings))


def retry_wait_effect(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how the pass rate of repeats varies with wait time at each station."""
    return attempts.retry_wait_effect(inputs.attempts(spark, data_dir, settings))


def repeat_time_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up tester time spent on repeats by factory, maker, line type and line."""
    lines_df = read_lines(spark, data_dir)
    return attempts.repeat_time_rollup(inputs.runs(spark, data_dir, settings), lines_df)


def daily_alarm_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count daily alarms per model and station, with a trailing weekly rate."""
    return trends.daily_alarm_trend(
        inputs.load_classified_retry_groups(spark, data_dir, settings)
    )


def weekly_rate_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect items whose reproduction rate has drifted from its historical baseline."""
    return trends.weekly_rate_drift(inputs.load_retry_alarms(spark, data_dir, settings))


def failitem_pareto(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each model's top items by false alarm count, with their cumulative share."""
    return trends.failitem_pareto(inputs.load_retry_alarms(spark, data_dir, settings))

"""Alarm distributions over time and across items. All functions take classified retry groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from reprobe.functions.runs import ITEM_KEY, STATION_KEY
from reprobe.functions.times import week_start, work_day
from reprobe.operators.alarms import alarm_counts, class_counts, named_alarms
from reprobe.operators.ranking import rank_within


def daily_alarm_trend(groups: DataFrame) -> DataFrame:
    """Count alarms per model, station and work day, with a rolling 7-day reproduction rate."""
    window_7d = (
        Window.partitionBy(*STATION_KEY)
        .orderBy(unix_date("work_day"))
        .rangeBetween(-6, 0)
    )
    true_alarms = F.sum("true_alarms").over(window_7d)
    false_alarms = F.sum("false_alarms").over(window_7d)
    daily_counts = groups.groupBy(*STATION_KEY, work_day().alias("work_day")).agg(
        *class_counts()
    )
    return daily_counts.withColumn(
        "rate_7d", try_divide(true_alarms, true_alarms + false_alarms)
    )


def weekly_rate_drift(groups: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Test each item's weekly reproduction rate for drift against all its prior weeks.

    ``z_score`` is the two-proportion test statistic. If an item has drifted, its skip rule should
    be removed.
    """
    item_columns = ("testcode", "first_failitem")
    prior_weeks_window = (
        Window.partitionBy(*item_columns)
        .orderBy("week_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rate_diff = expr("true_alarms / alarms - earlier_true / earlier_alarms")
    pooled_rate = expr("(true_alarms + earlier_true) / (alarms + earlier_alarms)")
    std_error = sqrt(
        pooled_rate * (1 - pooled_rate) * expr("1 / alarms + 1 / earlier_alarms")
    )
    return (
        named_alarms(groups)
        .groupBy(*item_columns, week_start(work_day()).alias("week_start"))
        .agg(*alarm_counts())
        .withColumns(
            {
                "earlier_alarms": F.sum("alarms").over(prior_weeks_window),
                "earlier_true": F.sum("true_alarms").over(prior_weeks_window),
            }
        )
        .filter(col("earlier_alarms").isNotNull())
        .withColumn(
            "z_score", when(rate_diff == 0, 0.0).otherwise(rate_diff / std_error)
        )
        .withColumn("has_drifted", F.abs(F.round("z_score", 6)) > z_threshold)
    )


def failitem_pareto(groups: DataFrame) -> DataFrame:
    """Rank each model's items by false alarm count and compute their cumulative share."""
    item_counts = (
        groups.filter("is_false_alram")
        .groupBy(*ITEM_KEY)
        .agg(count("*").alias("false_alarms"))
    )
    sort_order = [desc("false_alarms"), "testcode", "first_failitem"]
    return rank_within(item_counts, ["model"], sort_order, "false_alarms").select(
        *item_counts.columns,
        col("position").cast("int").alias("item_rank"),
        (col("weight_so_far") / col("total_weight")).alias("cumulative_share"),
    )

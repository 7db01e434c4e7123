"""Metrics for deciding which repeat tests can be skipped."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
)

from reprobe.functions.runs import ITEM_KEY
from reprobe.functions.stats import sum_if, wilson_lower_bound
from reprobe.functions.text import parse_item_names
from reprobe.functions.times import timestamp_lit
from reprobe.operators.alarms import REPORTS, alarm_counts, is_alarm, named_alarms


def skip_candidates(groups: DataFrame, threshold: float) -> DataFrame:
    """Flag items whose failures reproduce reliably enough to skip repeating the test.

    ``groups`` are the classified groups of both reports. The threshold applies to the Wilson lower
    bound of the reproduction rate, so that items with few alarms don't qualify by chance.
    """
    true_alarms = col("true_alarms")
    rate_lower_bound = wilson_lower_bound(
        true_alarms, true_alarms + col("false_alarms")
    )
    return (
        named_alarms(groups)
        .groupBy("report", *ITEM_KEY)
        .agg(
            count_if("is_true_alram").alias("true_alarms"),
            count_if("is_false_alram").alias("false_alarms"),
            F.sum(col("test_num") - 1).alias("runs_saved"),
        )
        .withColumn("rate_low", rate_lower_bound)
        .withColumn("is_candidate", col("rate_low") >= threshold)
        .select(
            "report",
            *ITEM_KEY,
            "true_alarms",
            "false_alarms",
            "rate_low",
            "is_candidate",
            "runs_saved",
        )
    )


def skip_rule_backtest(
    groups: DataFrame,
    cutoff: datetime,
    thresholds: Sequence[int] = (50, 60, 70, 80, 90, 100),
    min_alarms: int = 5,
) -> DataFrame:
    """Train skip rules on the alarms before ``cutoff`` and evaluate them on the rest.

    An item gets a rule if it has at least ``min_alarms`` training alarms and its true alarm
    percentage meets the threshold. Returns one row per threshold, even if there are no alarms.
    """
    is_train = col("insp_dt") < timestamp_lit(cutoff)
    is_true_alarm = col("is_true_alram")
    item_counts = (
        named_alarms(groups)
        .groupBy(*ITEM_KEY)
        .agg(
            count_if(is_train).alias("early"),
            count_if(is_train & is_true_alarm).alias("early_true"),
            count_if(~is_train & is_true_alarm).alias("late_true"),
            count_if(~is_train & ~is_true_alarm).alias("late_false"),
            sum_if(~is_train, col("test_num") - 1).alias("late_repeats"),
        )
    )

    def score_threshold(threshold_pct: int) -> Column:
        train_count = col("early")
        has_rule = (train_count >= min_alarms) & (
            col("early_true") * 100 >= train_count * threshold_pct
        )
        return struct(
            lit(threshold_pct).alias("threshold_pct"),
            count_if(has_rule).alias("rule_count"),
            sum_if(has_rule, col("late_true")).alias("rightly_skipped"),
            sum_if(has_rule, col("late_false")).alias("wrongly_skipped"),
            sum_if(has_rule, col("late_repeats")).alias("runs_saved"),
            sum_if(~has_rule, col("late_true")).alias("true_missed"),
        )

    return item_counts.agg(
        array(*map(score_threshold, thresholds)).alias("scores")
    ).select(inline("scores"))


def retry_versus_retest_rates(groups: DataFrame) -> DataFrame:
    """Compare retry and retest rates, which differ for items that pass later in the session."""
    counts = [
        expr(
            f"count_if(report = '{report}' AND is_{alarm_class}_alram) AS {report}_{alarm_class}"
        )
        for report in REPORTS
        for alarm_class in ("true", "false")
    ]
    rates = {
        f"{report}_rate": expr(
            f"try_divide({report}_true, {report}_true + {report}_false)"
        )
        for report in REPORTS
    }
    alarms_with_item = groups.filter(is_alarm() & col("first_failitem").isNotNull())
    return alarms_with_item.groupBy(*ITEM_KEY).agg(*counts).withColumns(rates)


def same_item_reproduction(groups: DataFrame) -> DataFrame:
    """Compute the strict reproduction rate, where every repeat must fail on the original item."""
    same_item_count = count_if(col("is_true_alram") & col("is_same_item"))
    return (
        named_alarms(groups)
        .groupBy(*ITEM_KEY)
        .agg(*alarm_counts(), same_item_count.alias("same_item_alarms"))
        .withColumn("same_item_rate", col("same_item_alarms") / col("alarms"))
    )


def merged_item_rates(groups: DataFrame) -> DataFrame:
    """Compute rates per station and item after exploding item lists and normalizing item names.

    Alarms are pre-aggregated by raw item string, so a long list is parsed once, not once per alarm.
    """
    return (
        named_alarms(groups)
        .groupBy("testcode", "first_failitem")
        .agg(*alarm_counts())
        .withColumn("item", explode(parse_item_names("first_failitem")))
        .groupBy("testcode", "item")
        .agg(
            F.sum("alarms").alias("alarms"),
            F.sum("true_alarms").alias("true_alarms"),
            (F.sum("true_alarms") / F.sum("alarms")).alias("true_rate"),
            count("*").alias("spellings"),
        )
    )

"""Retry groups split into daily *fragments*, so a history can be renumbered from any day onward.

Runs are tracked per unit, station and step. The last run of a day, with its session and group
number, is the only state needed to number later runs.

An alarm requires a failure, so fragments are complete only at stations where their serial has
failed. Elsewhere they hold at least a unit's last run of each day, to carry session state forward.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    max_by,
    struct,
    unix_seconds,
)

from reprobe.functions.runs import JIG_KEY, failed, is_pass
from reprobe.functions.stats import indicator
from reprobe.functions.times import DAY, to_utc_date, to_date_key, time_bucket
from reprobe.operators import sessions
from reprobe.operators.alarms import GROUP_ORDER, IS_FALSE_ALARM, IS_TRUE_ALARM
from reprobe.operators.histories import group_by
from reprobe.settings import Settings

SPAN_KEYS = ("model", "testcode", "test_seq")

_GROUP_ID_TYPE = "struct<retest_gid bigint, retry_gid bigint>"
_COMMON_COLUMNS = "model string, testcode string, test_seq int, last struct<insp_dt timestamp, error_code string>"
SPAN_COLUMNS = f"{_COMMON_COLUMNS}, lowest {_GROUP_ID_TYPE}, highest {_GROUP_ID_TYPE}, fails boolean"
FRAGMENT_COLUMNS = (
    f"p_n string, day int, {_COMMON_COLUMNS}, number {_GROUP_ID_TYPE}, "
    "first struct<insp_dt timestamp, ipjig string, result string, error_code string, "
    "failitem string, test_time double, test_name string, model string>, "
    "test_num bigint, pass_count bigint, fail_count bigint"
)


def build_fragments(
    runs: DataFrame, prior_spans: DataFrame, settings: Settings
) -> DataFrame:
    """Number sequenced runs, resuming from prior days' :func:`build_spans`, and aggregate by day."""
    latest_state = prior_spans.groupBy("p_n", *SPAN_KEYS).agg(
        F.max(struct("last", "highest")).alias("end"), bool_or("fails").alias("fails")
    )
    seeds = latest_state.selectExpr(
        "p_n", *SPAN_KEYS, "end.last.*", "end.highest AS given", "fails"
    )

    def aggregate_fragments(part: DataFrame) -> DataFrame:
        # A seed row advances the session and group counters to its previously assigned IDs.
        seed_ids = col("detail.given")
        retest_increment = coalesce(
            seed_ids["retest_gid"] - coalesce("pre_given", lit(0)),
            indicator(sessions.starts_retest(settings.retest_gap_seconds)),
        )
        retry_increment = coalesce(
            seed_ids["retry_gid"], sessions.starts_retry_group(settings)
        )
        lag_columns = {"pre_given": "detail.given.retest_gid"}
        with_history = sessions.with_unit_history(
            part, lag_columns, {"retest_gid": retest_increment}
        )
        next_run_day = floor(unix_seconds(sessions.next_run_time(with_history)) / DAY)
        is_last_of_day = ~next_run_day.eqNullSafe(time_bucket(DAY))
        has_failure = failed("detail.result") | col("detail.fails")
        relevant_runs = sessions.filter_failing_stations(
            with_history, has_failure, is_last_of_day
        )
        numbered = (
            sessions.unpack_runs(
                sessions.number_retries(relevant_runs, retry_increment).filter(
                    seed_ids.isNull()
                )
            )
            .withColumn("day", to_date_key(to_utc_date()))
            .withColumn("number", struct("retest_gid", "retry_gid"))
        )
        last_run = F.max(
            struct("insp_dt", *JIG_KEY, "result", "error_code")
        ).dropFields(*JIG_KEY, "result")
        return group_by(numbered, "p_n", "day", *SPAN_KEYS, "number").agg(
            last_run.alias("last"),
            F.min(struct(*GROUP_ORDER)).alias("first"),
            count("result").alias("test_num"),
            count_if(is_pass()).alias("pass_count"),
            count_if(failed()).alias("fail_count"),
        )

    seeded_runs = runs.unionByName(seeds, allowMissingColumns=True)
    return sessions.transform_by_serial(
        sessions.pack_runs(seeded_runs, "given", "fails"), aggregate_fragments
    )


def build_spans(fragments: DataFrame) -> DataFrame:
    """Return the last run, group number range and failure flag per unit, station, step and day."""
    return fragments.groupBy("p_n", "day", *SPAN_KEYS).agg(
        max_by("last", "number").alias("last"),
        F.min("number").alias("lowest"),
        F.max("number").alias("highest"),
        bool_or(col("fail_count") > 0).alias("fails"),
    )


def filter_overlapping_spans(spans: DataFrame, other_spans: DataFrame) -> DataFrame:
    """Keep spans that may share a retry group with ``other_spans``, even across models or steps."""
    bounds = other_spans.groupBy("p_n", *SPAN_KEYS).agg(
        F.min("lowest"), F.max("highest")
    )
    bounds = bounds.drop("model", "test_seq").toDF("serial", "station", "least", "most")
    join_condition = (
        "p_n = serial AND testcode = station AND lowest <= most AND highest >= least"
    )
    return spans.join(bounds, expr(join_condition), "semi")


def signed_alarms(fragments: DataFrame) -> DataFrame:
    """Merge fragments with the same ``sign`` into groups and weight each alarm by that sign."""
    counts = (
        F.sum(name).alias(name) for name in ("test_num", "pass_count", "fail_count")
    )
    return (
        fragments.groupBy("p_n", "testcode", "number", "sign")
        .agg(F.min("first").alias("first"), *counts)
        .selectExpr(
            "first.model",
            "testcode",
            "first.failitem AS first_failitem",
            f"sign * bigint({IS_TRUE_ALARM}) AS true_alarms",
            f"sign * bigint({IS_FALSE_ALARM}) AS false_alarms",
        )
        .filter("true_alarms != 0 OR false_alarms != 0")
    )

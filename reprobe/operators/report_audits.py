"""Audit the reports for dropped rows, double counting and sensitivity to inputs and settings."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    nvl2,
    struct,
    when,
)

from reprobe.functions.runs import ITEM_KEY, STATION_KEY, is_pass
from reprobe.functions.stats import indicator, sum_if
from reprobe.operators import alarms, sessions, station_order
from reprobe.operators.histories import with_key_aggregates
from reprobe.operators.identity import PLACEHOLDER_SERIALS
from reprobe.operators.unit_routes import explode_station_lists, unit_routes
from reprobe.session import run_concurrently
from reprobe.settings import DEFAULTS, Settings
from reprobe.sources.workspace import prepare_lookup, materialize, materialize_table


def route_conflicts(runs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find retry stations with no route position, multiple positions or multiple names.

    The reports drop runs in the first case and duplicate them in the other two.
    """
    station_lists = materialize(station_order.retry_station_lists(runs, settings))
    positions = (
        station_order.station_sequence(
            unit_routes(runs.filter(is_pass()), station_lists), settings
        )
        .groupBy(*STATION_KEY)
        .agg(
            count("*").alias("position_count"),
            F.min("test_seq").alias("first_seq"),
            F.max("test_seq").alias("last_seq"),
        )
    )
    name_counts = (
        runs.groupBy(*STATION_KEY, "test_name")
        .count()
        .groupBy(*STATION_KEY)
        .agg(count("*").alias("name_count"), F.sum("count").alias("row_count"))
    )
    return (
        name_counts.join(
            explode_station_lists(station_lists), list(STATION_KEY), "semi"
        )
        .join(positions, list(STATION_KEY), "left")
        .fillna({"position_count": 0})
        .filter("position_count != 1 OR name_count > 1")
        .select(*positions.columns, "name_count", "row_count")
    )


def unclassified_groups(
    sequenced: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count unclassified retry groups, which appear in no report, by station and reason."""
    reason = (
        when(expr("test_num = 1 AND fail_count = 1"), "single_fail")
        .when(col("fail_count") > 0, "fail_and_other")
        .when(col("pass_count") > 0, "pass_and_other")
        .otherwise("no_verdict")
    )
    return (
        alarms.classify_retry_groups(sequenced, settings)
        .filter(~alarms.is_classified())
        .groupBy(*STATION_KEY, reason.alias("reason"))
        .agg(count("*").alias("group_count"), F.sum("row_count").alias("row_count"))
    )


def duplicate_effect_on_rates(
    runs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare alarm counts per item before and after deduplicating the runs."""

    def find_alarms(variant: str) -> DataFrame:
        variant_runs = (
            runs
            if variant == "logged"
            else materialize_table(runs.drop("dt").distinct(), variant)
        )
        groups = alarms.find_retry_alarms(
            station_order.sequence_runs(variant_runs, settings), settings
        )
        return groups.withColumn("side", lit(variant))

    variants = ("logged", "distinct")
    logged_alarms, deduplicated_alarms = run_concurrently(
        runs.sparkSession, (partial(find_alarms, variant) for variant in variants)
    )
    aggregates = []
    for variant in variants:
        is_variant = col("side") == variant
        aggregates += [
            count_if(is_variant & col("is_true_alram")).alias(f"true_{variant}"),
            count_if(is_variant & col("is_false_alram")).alias(f"false_{variant}"),
            sum_if(is_variant, col("test_num")).alias(f"runs_{variant}"),
        ]
    alarms_differ = expr(
        "true_logged != true_distinct OR false_logged != false_distinct"
    )
    item_counts = (
        logged_alarms.unionByName(deduplicated_alarms)
        .groupBy(*ITEM_KEY)
        .agg(*aggregates)
    )
    return item_counts.withColumn("alarms_differ", alarms_differ)


def check_piece_effect_on_rates(
    retry_alarms: DataFrame, check_pieces: DataFrame
) -> DataFrame:
    """Count each item's retry alarms from check pieces and compute its rate without them.

    The reports count the check pieces used to verify testers as units, and merge units with
    unreadable labels into one. Neither check-piece serials nor placeholders are real units.
    """
    check_serials = prepare_lookup(
        check_pieces.select("p_n", lit(True).alias("is_piece")).distinct()
    )
    is_check = col("is_piece").isNotNull() | col("p_n").isin(*PLACEHOLDER_SERIALS)
    is_true_alarm = col("is_true_alram")
    return (
        retry_alarms.join(check_serials, "p_n", "left")
        .groupBy(*ITEM_KEY)
        .agg(
            *alarms.alarm_counts(),
            count_if(is_check).alias("check_alarms"),
            count_if(is_check & is_true_alarm).alias("check_true"),
        )
        .filter("check_alarms > 0")
        .selectExpr(
            "*",
            "true_alarms / alarms AS reported_rate",
            "try_divide(true_alarms - check_true, alarms - check_alarms) AS unit_rate",
        )
    )


def _counts_by_gap_threshold(
    sessionized: DataFrame, gap_thresholds: Sequence[int]
) -> DataFrame:
    """Count retests and groups per model, class and set of applicable gap thresholds (``limits``).

    A serial's only run at a station forms the same group at any threshold, so it is classified once.
    Each group also collects its runs that start a retest, of which there is at most one per model.
    """
    session_structs = ", ".join(
        f"struct({gap} AS gap, session_{gap} AS retest_gid)" for gap in gap_thresholds
    )
    applicable_thresholds = nvl2("gap", array("gap"), lit(list(gap_thresholds)))
    exceeded_thresholds = array(
        *(when(sessions.starts_retest(gap), gap) for gap in gap_thresholds)
    )
    retest_thresholds = when(
        sessions.starts_retest(min(gap_thresholds)),
        array_intersect(applicable_thresholds, exceeded_thresholds),
    )
    exploded_runs = (
        with_key_aggregates(
            sessionized, ["p_n", "testcode"], {"station_runs": count("*")}
        )
        .selectExpr(
            "*", f"inline_outer(if(station_runs > 1, array({session_structs}), NULL))"
        )
        .withColumn("opened", retest_thresholds)
    )
    retest_struct = "struct(run.model, run.opened AS limits, 'retests' AS figure)"
    extra_aggregates = {
        "openers": f"collect_list(if(run.opened IS NULL, NULL, {retest_struct}))"
    }
    groups = alarms.judge_groups(
        exploded_runs, [*alarms.RETEST_KEYS, "gap"], ["opened"], **extra_aggregates
    )
    metric = coalesce(
        *(when(col(f"is_{c}_alram"), f"{c}_alarms") for c in alarms.ALARM_CLASSES)
    )
    group_struct = struct(
        "model", applicable_thresholds.alias("limits"), metric.alias("figure")
    )
    metric_rows = groups.select(inline(concat(array(group_struct), "openers")))
    return metric_rows.groupBy("model", "limits", "figure").count()


def retest_gap_sensitivity(
    sequenced: DataFrame, gap_thresholds: Sequence[int] = (900, 1800, 3600, 7200, 14400)
) -> DataFrame:
    """Count retests and alarms per model at several thresholds for the gap that starts a retest.

    The histories are shuffled once and sessionized for all thresholds in the same pass.
    """

    def count_by_threshold(part: DataFrame) -> DataFrame:
        totals = {
            f"session_{gap}": indicator(sessions.starts_retest(gap))
            for gap in gap_thresholds
        }
        sessionized = sessions.unpack_runs(
            sessions.with_unit_history(part, totals=totals)
        )
        return _counts_by_gap_threshold(sessionized, gap_thresholds)

    metrics = ("retests", "true_alarms", "false_alarms", "no_alarms")
    matches_threshold = array_contains("limits", col("gap_seconds"))
    aggregates = (
        sum_if(matches_threshold & (col("figure") == name), col("count")).alias(name)
        for name in metrics
    )
    return (
        sessions.transform_by_serial(sessions.pack_runs(sequenced), count_by_threshold)
        .withColumn("gap_seconds", explode(lit(list(gap_thresholds))))
        .groupBy("gap_seconds", "model")
        .agg(*aggregates)
    )

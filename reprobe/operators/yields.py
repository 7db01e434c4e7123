"""Yield metrics, escaped failures and frequently co-occurring failures."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    product,
    size,
    sort_array,
    struct,
    when,
)

from reprobe.functions.runs import (
    JIG_KEY,
    STATION_KEY,
    UNIT_KEY,
    UNIT_STATION_KEY,
    UNIT_KEY_SERIAL_FIRST,
    failed,
    is_verdict,
    is_pass,
)
from reprobe.functions.text import none_blank
from reprobe.operators.histories import group_by, transform_histories, window_by
from reprobe.operators.neighbours import with_neighbours
from reprobe.settings import DEFAULTS, Settings
from reprobe.sources.workspace import prepare_lookup, materialize, build_bloom_filter


def _per_unit_and_station(verdicts: DataFrame, *details: Column) -> GroupedData:
    """Add a ``verdict`` struct that sorts in event order, then group by unit and station."""
    verdict = struct("insp_dt", *JIG_KEY, is_pass().alias("is_pass"), *details)
    return group_by(verdicts.withColumn("verdict", verdict), *UNIT_STATION_KEY)


def _unit_outcomes(part: DataFrame) -> DataFrame:
    """Flag whether the ``first`` and ``last`` verdicts passed, per unit and station.

    ``straight`` marks units that never failed at any station. ``speaks`` marks one station row per
    unit, so that each unit is counted once for its model.
    """
    unit_window = window_by(part, *UNIT_KEY_SERIAL_FIRST)
    is_representative = col("testcode") == F.min("testcode").over(unit_window)
    return (
        _per_unit_and_station(part)
        .agg(
            expr("min(verdict).is_pass AS first"),
            expr("max(verdict).is_pass AS last"),
            bool_and(is_pass()).alias("always"),
        )
        .withColumns(
            {
                "speaks": is_representative,
                "straight": bool_and("always").over(unit_window),
            }
        )
    )


def station_yield(runs: DataFrame) -> DataFrame:
    """Compute first-pass and final yield per station, and each model's share of failure-free units.

    Verdicts are sorted only after being partitioned by serial into tasks of bounded size.
    """
    verdicts = runs.filter(is_verdict() & none_blank(*STATION_KEY))
    verdicts = verdicts.select(*UNIT_STATION_KEY, "insp_dt", *JIG_KEY, "result")
    model_window = Window.partitionBy("model")
    straight_yield = F.sum("straight").over(model_window) / F.sum("units").over(
        model_window
    )
    return (
        transform_histories(verdicts, ["p_n"], ["insp_dt"], _unit_outcomes)
        .groupBy(*STATION_KEY)
        .agg(
            count("*").alias("unit_count"),
            count_if("first").alias("first_pass_units"),
            count_if("last").alias("final_pass_units"),
            count_if("speaks").alias("units"),
            expr("count_if(speaks AND straight) AS straight"),
        )
        .withColumn("first_pass_yield", col("first_pass_units") / col("unit_count"))
        .withColumn("final_yield", col("final_pass_units") / col("unit_count"))
        .withColumn("model_straight_yield", straight_yield)
        .drop("units", "straight")
    )


def escaped_failures(runs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the unresolved failures of units that later passed the final test.

    Each unit's timeline is first reduced to at most one failure per station and one final pass per
    second. Bloom filters prune rows during the scan, before any sort: verdicts at stations where
    the unit never failed, and final passes of units with no unresolved failure.
    """
    verdicts = runs.filter(is_verdict() & none_blank(*STATION_KEY))
    candidate_verdicts = verdicts.transform(
        build_bloom_filter(verdicts.filter(failed()).select(*UNIT_STATION_KEY))
    )
    failure = struct("error_code", "failitem", "test_time", "test_name", "line_code")
    unresolved_failures = materialize(
        _per_unit_and_station(
            candidate_verdicts, when(failed(), failure).alias("failure")
        )
        .agg(F.max("verdict").alias("last"))
        .filter("NOT last.is_pass")
        .select(*UNIT_KEY, "testcode", "last.insp_dt", "last.failure")
    )
    is_final_pass = is_pass() & (col("testcode") == settings.final_test)
    final_passes = verdicts.filter(is_final_pass).select(*UNIT_KEY, "insp_dt")
    final_passes = final_passes.transform(
        build_bloom_filter(unresolved_failures.select(*UNIT_KEY))
    ).distinct()
    return (
        with_neighbours(unresolved_failures, final_passes, UNIT_KEY, "insp_dt")
        .filter("after IS NOT NULL")
        .selectExpr(
            *UNIT_KEY,
            "testcode",
            "insp_dt AS failed_at",
            "failure.failitem",
            "failure.line_code",
            "after.insp_dt AS final_pass_at",
        )
    )


def frequent_failure_sets(
    runs: DataFrame, min_units: int = 3, support_divisor: int = 500
) -> DataFrame:
    """Mine sets of two or more failing items that co-occur in the same units, using FP-growth.

    An itemset must occur in at least ``min_units`` units and at least ``1 / support_divisor`` of
    all failed units. ``lift`` is its observed frequency over the frequency expected if its items
    were independent. Infrequent items are dropped before baskets are built, which keeps baskets
    small even for check pieces.
    """
    unit_failures = materialize(
        runs.filter(failed() & none_blank("model", "failitem"))
        .select(*UNIT_KEY, "failitem")
        .distinct()
    )
    failed_unit_count = unit_failures.select(*UNIT_KEY).distinct().count()
    min_count = max(min_units, math.ceil(failed_unit_count / support_divisor))
    frequent_items = prepare_lookup(
        unit_failures.groupBy("failitem").count().filter(col("count") >= min_count)
    )
    baskets = materialize(
        unit_failures.join(frequent_items, "failitem", "semi")
        .groupBy(*UNIT_KEY)
        .agg(collect_list("failitem").alias("items"))
        .filter(size("items") > 1)
        .select("items")
    )
    return (
        _frequent_sets(baskets, min_count)
        .filter(size("items") > 1)
        .select(
            sort_array("items").alias("items"),
            "freq",
            explode("items").alias("failitem"),
        )
        .join(frequent_items, "failitem")
        .groupBy("items", "freq")
        .agg(product(col("count") / failed_unit_count).alias("by_chance"))
        .select(
            array_join("items", "|").alias("items"),
            size("items").alias("item_count"),
            col("freq").alias("unit_count"),
            (col("freq") / failed_unit_count / col("by_chance")).alias("lift"),
        )
    )


def _frequent_sets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return the sets of ``items`` found in at least ``min_count`` baskets, with their ``freq``."""
    basket_count = baskets.count()
    if basket_count < min_count:
        return baskets.limit(0).withColumn("freq", lit(0).cast("long"))
    # FPGrowth uses ceil(minSupport * count); subtract 0.5 to guard against floating-point error.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / basket_count,
        numPartitions=baskets.sparkSession.sparkContext.defaultParallelism,
    )
    return fp_growth.fit(baskets).freqItemsets

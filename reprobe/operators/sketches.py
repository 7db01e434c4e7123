"""Approximate aggregations using sketches, whose size doesn't grow with the log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
)

from reprobe.functions.runs import STATION_KEY, failed, is_verdict
from reprobe.functions.text import none_blank
from reprobe.functions.times import work_day
from reprobe.settings import DEFAULTS, Settings

# 2^14 HyperLogLog registers give a standard error below one percent.
_REGISTER_BITS = 14

# Frequent-items sketches are merged in two stages, so no task merges one sketch per input file.
_MERGE_GROUPS = 256


def _serial_sketch(condition: Column | None = None) -> Column:
    serial = col("p_n") if condition is None else when(condition, col("p_n"))
    return hll_sketch_agg(serial, _REGISTER_BITS)


def station_units(runs: DataFrame) -> DataFrame:
    """Estimate the distinct counts of tested and failed units per model and station."""
    return (
        runs.filter(none_blank(*STATION_KEY))
        .groupBy(*STATION_KEY)
        .agg(
            count("*").alias("run_count"),
            hll_sketch_estimate(_serial_sketch()).alias("unit_estimate"),
            hll_sketch_estimate(_serial_sketch(failed())).alias("failed_estimate"),
        )
    )


def daily_unit_sketches(runs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build mergeable HLL sketches of all serials and retried serials per model and work day."""
    return (
        runs.filter(none_blank("model"))
        .groupBy("model", work_day().alias("work_day"))
        .agg(
            count("*").alias("run_count"),
            _serial_sketch().alias("units"),
            _serial_sketch(col("error_code") == settings.retry_code).alias("retried"),
        )
    )


def rolling_units(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate rolling distinct and retried unit counts over ``window_days`` of daily sketches."""
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy("model", date_add("work_day", "age").alias("work_day"))
        .agg(
            F.sum(when(col("age") == 0, col("run_count"))).alias("run_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_{window_days}d")
                for name in ("units", "retried")
            ),
        )
        .filter(col("run_count").isNotNull())
    )


def duration_quantiles(runs: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the p50, p90 and p99 test time per model, station and result."""
    percentiles = (50, 90, 99)
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("test_time", probabilities, round(1 / rank_error))
    return (
        runs.filter(
            is_verdict() & none_blank(*STATION_KEY) & col("test_time").isNotNull()
        )
        .groupBy(*STATION_KEY, "result")
        .agg(
            count("*").alias("run_count"),
            *(
                estimates[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def heavy_hitter_serials(raw: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find serials, including blanks, that occur in over ``1 / inverse_support`` of the raw rows.

    With ``16 * inverse_support`` counters, the frequent-items sketch has an error below 25% of the
    threshold. Filtering at 75% of the threshold therefore gives no false negatives, and excludes
    every serial whose true count is below 50% of it.
    """
    num_counters = 16 * inverse_support
    return (
        raw.filter(col("p_n").isNotNull())
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            count("*").alias("row_count"),
            expr(f"approx_top_k_accumulate(p_n, {num_counters}) AS sketch"),
        )
        # Merging zero sketches raises an error; grouping by a constant makes empty input safe.
        .groupBy(lit("all"))
        .agg(
            F.sum("row_count").alias("total_rows"),
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        )
        .select(
            "total_rows", inline(expr(f"approx_top_k_estimate(sketch, {num_counters})"))
        )
        .filter(col("count") * inverse_support >= col("total_rows") * 0.75)
        .selectExpr("item AS p_n", "count AS row_estimate", "total_rows")
    )

"""Exact ranks and quantiles within groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from reprobe.operators.histories import (
    Order,
    follow,
    with_key_aggregates,
    transform_histories,
)
from reprobe.sources.workspace import materialize


def rank_within(
    rows: DataFrame, keys: Sequence[str], order: Order, weight_column: str
) -> DataFrame:
    """Add each row's ``position``, cumulative ``weight_so_far`` and ``total_weight`` per group."""

    def add_ranks(part: DataFrame) -> DataFrame:
        totals = {"position": lit(1), "weight_so_far": col(weight_column)}
        ranked = follow(part, keys, order, totals=totals)
        return with_key_aggregates(ranked, keys, {"total_weight": F.sum(weight_column)})

    return transform_histories(materialize(rows), keys, order, add_ranks)


def describe_histogram(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    sums: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``count``, ``mean`` and exact percentiles of ``value_column`` per group.

    Args:
        histogram: Values with their frequency in the column ``count``.
        percentiles: Output names mapped to percentages. Each gets the smallest value whose
            cumulative frequency reaches that percentage of the group, so 50 is the lower median.
        sums: Additional histogram columns to sum.
    """
    scaled_cumulative_weight = col("weight_so_far") * 100
    total_weight = col("total_weight")
    return (
        rank_within(histogram, keys, [value_column], "count")
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("count"),
            (
                F.sum(col(value_column).cast("double") * col("count")) / F.sum("count")
            ).alias("mean"),
            *(
                F.min(
                    when(
                        scaled_cumulative_weight >= total_weight * percent,
                        col(value_column),
                    )
                ).alias(name)
                for name, percent in percentiles.items()
            ),
            *(F.sum(name).alias(name) for name in sums),
        )
    )

"""Estimate each jig's effect on the failure rate, controlling for lot quality.

A verdict's failure rate is its station's base rate times a jig factor times a lot factor, where a
lot is one model on one work day. Each factor is (observed failures + prior) / (expected failures +
prior), with the expected failures computed from the other factors.

Given the lot factors, each jig factor can be computed from that jig's row alone. The solver
therefore only iterates over the lot factors, whose number is bounded by the date range. The jigs,
whose number is unbounded, stay in their partitions and are aggregated once per iteration.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from reprobe.functions.runs import JIG_KEY, STATION_KEY, failed, is_verdict
from reprobe.functions.text import none_blank
from reprobe.functions.times import work_day
from reprobe.learning.solvers import solve_factors
from reprobe.sources.workspace import materialize

_STATION_JIG_KEY = ["testcode", *JIG_KEY]
_LOT_KEY = ["testcode", "model", "work_day"]
_COUNT_COLUMNS = ("run_count", "fail_count")


def _exposures(jigs: DataFrame, lot_factors: np.ndarray, prior: float) -> np.ndarray:
    """Fit the jig factors to ``lot_factors`` and return each lot's expected failures at factor 1."""

    def sum_partition_exposures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(lot_factors))
        for batch in batches:
            jig_idx = batch["cells"].value_parent_indices().to_numpy()
            lot_idx, exposure = (
                field.to_numpy() for field in batch["cells"].flatten().flatten()
            )
            expected_failures = np.bincount(jig_idx, exposure * lot_factors[lot_idx])
            jig_factors = (batch["fail_count"].to_numpy() + prior) / (
                expected_failures + prior
            )
            sums += np.bincount(lot_idx, exposure * jig_factors[jig_idx], len(sums))
        yield pa.record_batch({"lot": np.flatnonzero(sums), "exposure": sums[sums > 0]})

    partial_sums_df = jigs.select("fail_count", "cells").mapInArrow(
        sum_partition_exposures, "lot long, exposure double"
    )
    lot_idx, sums = partial_sums_df.groupBy("lot").sum("exposure").toArrow().columns
    return np.bincount(lot_idx.to_numpy(), sums.to_numpy(), len(lot_factors))


def fit_jig_factors(counts_df: DataFrame, prior: float = 10.0) -> DataFrame:
    """Return each jig's totals and factor from ``run_count`` and ``fail_count`` per jig and lot."""
    spark = counts_df.sparkSession
    sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    lots = counts_df.groupBy(*_LOT_KEY).agg(*sum_exprs).toArrow()
    run_counts, fail_counts = (lots[name].to_numpy() for name in _COUNT_COLUMNS)
    station_idx = np.unique(lots["testcode"].to_numpy(), return_inverse=True)[1]
    base_rates = (
        np.bincount(station_idx, fail_counts) / np.bincount(station_idx, run_counts)
    )[station_idx]

    def group_by_jig(**lot_cols: np.ndarray):
        lot_table = pa.table({**{name: lots[name] for name in _LOT_KEY}, **lot_cols})
        return counts_df.join(spark.createDataFrame(lot_table), _LOT_KEY).groupBy(
            *_STATION_JIG_KEY
        )

    cells = expr("collect_list(struct(lot, run_count * base AS exposure)) AS cells")
    jigs = materialize(
        group_by_jig(lot=np.arange(len(lots)), base=base_rates).agg(*sum_exprs, cells)
    )

    def compute_expected_failures(lot_factors: np.ndarray) -> np.ndarray:
        return lot_factors * (_exposures(jigs, lot_factors, prior) + prior)

    jig_factor = (F.sum("fail_count") + prior) / (expr("sum(run_count * rate)") + prior)
    lot_rates = base_rates * solve_factors(
        compute_expected_failures, fail_counts + prior, station_idx
    )
    return group_by_jig(rate=lot_rates).agg(*sum_exprs, jig_factor.alias("jig_factor"))


def estimate_jig_and_lot_effects(runs_df: DataFrame, prior: float = 10.0) -> DataFrame:
    """Return the verdict count, failure count and fitted factor for each jig."""
    counts_df = (
        runs_df.filter(is_verdict() & none_blank(*STATION_KEY, *JIG_KEY))
        .groupBy(*_STATION_JIG_KEY, "model", work_day().alias("work_day"))
        .agg(count("*").alias("run_count"), count_if(failed()).alias("fail_count"))
    )
    return fit_jig_factors(materialize(counts_df), prior)

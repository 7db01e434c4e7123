"""Predict the typical duration of a passed run."""

import math
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    lit,
    log,
    percentile,
    percentile_approx,
)

from reprobe.functions.runs import JIG_KEY, STATION_KEY, is_pass
from reprobe.functions.text import none_blank
from reprobe.functions.times import timestamp_lit
from reprobe.operators.joins import join_null_safe
from reprobe.sources.workspace import prepare_lookup, materialize, materialize_table

# Additive terms of the log duration and their grouping keys, from coarse to fine.
_TERMS = {
    "station_term": ("testcode",),
    "model_term": STATION_KEY,
    "tester_term": ("bcr_ip",),
    "slot_term": JIG_KEY,
}

# Median polish stops when an iteration reduces the absolute residuals by less than this fraction.
_TOLERANCE = 0.002

# A non-station term estimated from this many runs is shrunk halfway towards zero.
_PRIOR_RUNS = 3

# Within this bound, the exponential of a double is positive and finite.
_LOG_LIMIT = 700.0


def _refit_term(cells: DataFrame, name: str) -> DataFrame:
    """Refit a term as the weighted median of its partial residuals.

    Residuals are first binned to 0.001 so the median's input doesn't grow with the tester count.
    """
    keys = _TERMS[name]
    partial_residual = col("residual") + col(name)
    median = percentile("value", 0.5, col("runs"))
    if name != "station_term":
        median *= 1 - _PRIOR_RUNS / (F.sum("runs") + _PRIOR_RUNS)
    term_df = (
        cells.groupBy(*keys, F.round(partial_residual, 3))
        .agg(avg(partial_residual).alias("value"), F.sum("runs").alias("runs"))
        .groupBy(*keys)
        .agg(median.alias("term"))
    )
    updated_cols = {name: col("term"), "residual": partial_residual - col("term")}
    return (
        join_null_safe(cells, materialize(term_df), keys)
        .withColumns(updated_cols)
        .drop("term")
    )


def _median_polish(cells: DataFrame) -> DataFrame:
    """Run median polish, refitting each term in turn until the absolute residual loss converges."""
    cells = materialize(cells.withColumns(dict.fromkeys(_TERMS, lit(0.0))))
    loss = math.inf
    while True:
        cells = materialize_table(reduce(_refit_term, _TERMS, cells), "polished")
        previous_loss = loss
        loss = cells.selectExpr("sum(runs * abs(residual))").first()[0] or 0.0
        if not 0 < loss < previous_loss * (1 - _TOLERANCE) - _TOLERANCE:
            return cells


def predict_durations(runs_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict test times for passed runs from ``cutoff`` on and earlier ones with no valid time.

    The model is a product of station, model, tester and slot factors. It is fitted with medians,
    making it robust to hung runs, on one cell per model and jig, so the fit doesn't grow with the
    number of runs. Unseen values have no effect; an unseen station gets the mean station term.
    """
    passes_df = runs_df.filter(is_pass() & none_blank(*STATION_KEY))
    passes_df = passes_df.select(*STATION_KEY, "p_n", "insp_dt", *JIG_KEY, "test_time")
    is_training = (
        (col("insp_dt") < timestamp_lit(cutoff)) & (col("test_time") > 0)
    ).eqNullSafe(True)
    cells = (
        passes_df.filter(is_training)
        .groupBy(*STATION_KEY, *JIG_KEY)
        .agg(
            count("*").alias("runs"),
            log(percentile_approx("test_time", 0.5, accuracy=200)).alias("residual"),
        )
    )
    fitted_df = _median_polish(cells)
    mean_station_term = fitted_df.agg(avg("station_term")).first()[0]

    inference_df = passes_df.filter(~is_training)
    if mean_station_term is None:
        return inference_df.withColumn("predicted_time", lit(None).cast("double"))
    for name, keys in _TERMS.items():
        term_df = fitted_df.groupBy(*keys).agg(F.max(name).alias(name))
        inference_df = inference_df.join(prepare_lookup(term_df), list(keys), "left")
    inference_df = inference_df.fillna(
        dict.fromkeys(_TERMS, 0.0) | {"station_term": mean_station_term}
    )
    log_time = expr(
        f"greatest(least({' + '.join(_TERMS)}, {_LOG_LIMIT}), -{_LOG_LIMIT})"
    )
    return inference_df.select(
        *passes_df.columns, exp(log_time).alias("predicted_time")
    )

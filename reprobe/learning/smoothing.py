"""Empirical Bayes smoothing of reproduction rates for rare items."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from reprobe.functions.runs import ITEM_KEY
from reprobe.functions.stats import log_gamma
from reprobe.operators.alarms import alarm_counts, named_alarms
from reprobe.sources.workspace import prepare_lookup, materialize

_WEIGHT_RANGE = (0.1, 1000.0)
_GRID_POINTS = 65
_LIKELIHOOD_TOLERANCE = 0.25


def _log_likelihood() -> Column:
    """Return an item's beta-binomial log-likelihood given ``weight``, up to a constant."""

    def log_rising_factorial(start: str, steps: str) -> Column:
        return log_gamma(expr(f"{start} + {steps}")) - log_gamma(expr(start))

    return (
        log_rising_factorial("weight * station_rate", "true_alarms")
        + log_rising_factorial("weight * (1 - station_rate)", "(alarms - true_alarms)")
        - log_rising_factorial("weight", "alarms")
    )


def fit_prior_weight(items: DataFrame) -> float:
    """Return the maximum-likelihood weight of the station prior, as a pseudo-count of alarms.

    Each iteration evaluates the log-likelihood on a grid of weights and narrows the grid around the
    best one, until its neighbours are within tolerance. Items with equal counts are evaluated once.
    """
    informative = items.filter("station_rate > 0 AND station_rate < 1")
    frequencies = materialize(
        informative.groupBy("station_rate", "alarms", "true_alarms").count()
    )
    total = F.sum(col("count") * _log_likelihood())
    low, high = _WEIGHT_RANGE
    while True:
        grid = np.geomspace(low, high, _GRID_POINTS)
        trials = frequencies.withColumn("weight", explode(lit(grid)))
        totals = dict(trials.groupBy("weight").agg(total).collect())
        likelihoods = np.array([totals.get(weight, 0.0) for weight in grid])
        best = int(likelihoods.argmax())
        neighbours = [max(best - 1, 0), min(best + 1, _GRID_POINTS - 1)]
        low, high = grid[neighbours]
        converged = (
            likelihoods[best] - likelihoods[neighbours].min() < _LIKELIHOOD_TOLERANCE
        )
        if converged or high / low < 1 + 1e-9:
            return float(grid[best])


def smoothed_reproduction_rates(groups: DataFrame) -> DataFrame:
    """Shrink each item's rate towards its station's, using a prior weight fitted on all items."""
    counts = materialize(named_alarms(groups).groupBy(*ITEM_KEY).agg(*alarm_counts()))
    stations = counts.groupBy("testcode").agg(
        (F.sum("true_alarms") / F.sum("alarms")).alias("station_rate")
    )
    items = counts.join(prepare_lookup(stations), "testcode").select(
        *counts.columns, "station_rate"
    )
    smoothed = expr(
        "(true_alarms + prior_weight * station_rate) / (alarms + prior_weight)"
    )
    weighted = items.withColumn("prior_weight", lit(fit_prior_weight(items)))
    return weighted.withColumn("smoothed_rate", smoothed)

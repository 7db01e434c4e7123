"""Queries on how units move through the factory: yields, routes and times."""

from pyspark.sql import DataFrame, SparkSession

from reprobe.operators import flow, routes, yields
from reprobe.operators.station_order import learn_station_order
from reprobe.plans import inputs
from reprobe.settings import DEFAULTS, Settings


def station_yield(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute first-pass and final yield per model and station."""
    return yields.station_yield(inputs.runs(spark, data_dir, settings))


def escaped_failures(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find units that passed the final test with an unresolved failure at another station."""
    return yields.escaped_failures(inputs.runs(spark, data_dir, settings), settings)


def frequent_failure_sets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find sets of failing items that co-occur in the same units, suggesting one weak component."""
    return yields.frequent_failure_sets(inputs.runs(spark, data_dir, settings))


def route_variants(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each model's distinct routes with their unit counts."""
    return routes.route_variants(inputs.runs(spark, data_dir, settings))


def precedence_station_order(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Infer a station order by majority precedence, with exactly one position per station."""
    return routes.precedence_station_order(
        inputs.load_routes(spark, data_dir, settings)
    )


def route_conformance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find units that skipped a station or moved backwards outside a retest."""
    runs = inputs.runs(spark, data_dir, settings)
    return routes.route_conformance(runs, learn_station_order(runs, settings), settings)


def station_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return station transitions and their durations, exposing queues and rework loops."""
    return routes.station_transitions(inputs.runs(spark, data_dir, settings))


def interlock_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find station pairs that run back to back, to keep the interlocked station list current."""
    return routes.interlock_candidates(inputs.runs(spark, data_dir, settings))


def retest_returns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each retest with the unit's exit reason, time away and whether it failed again."""
    return flow.retest_returns(
        inputs.load_sequenced_runs(spark, data_dir, settings), settings
    )


def repair_return_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate time to return for ejected units, treating those not yet back as right-censored."""
    return flow.repair_return_curve(inputs.runs(spark, data_dir, settings), settings)


def unit_lead_times(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute inspection lead times for failure-free, failed and retested units."""
    return flow.unit_lead_times(
        inputs.load_sequenced_runs(spark, data_dir, settings), settings
    )


def hourly_units_in_process(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count units between their first and last inspection, per model and hour."""
    return flow.hourly_units_in_process(
        inputs.runs(spark, data_dir, settings), settings
    )

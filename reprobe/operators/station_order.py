"""Infer the order in which each model's units usually pass the stations.

The log does not record routes. The order is inferred from units that passed the modal number of
stations exactly once each, and is used downstream to distinguish forward moves from returns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from reprobe.functions.runs import STATION_KEY, UNIT_KEY, is_pass
from reprobe.functions.stats import indicator
from reprobe.operators.histories import sampled_key_hash, with_key_sizes
from reprobe.operators.unit_routes import explode_station_lists, unit_routes
from reprobe.session import run_concurrently
from reprobe.settings import DEFAULTS, Settings
from reprobe.sources.workspace import prepare_lookup, materialize

# A route is pure if the unit passed each of its stations exactly once.
_IS_PURE = "run_count = station_count"


def select_top_models(models: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Select the top models by ``final_test_number``, breaking ties by model name."""
    if settings.model_count is None:
        return models
    return (
        models.filter(col("final_test_number") > 0)
        .orderBy(desc("final_test_number"), "model")
        .limit(settings.model_count)
    )


def top_models(runs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the highest-volume models, measured by final test runs."""
    final_tests_by_model = runs.filter(col("testcode") == settings.final_test).groupBy(
        "model"
    )
    return select_top_models(
        final_tests_by_model.agg(count("*").alias("final_test_number")), settings
    )


def _count_runs(runs: DataFrame, settings: Settings, key: Column) -> DataFrame:
    """Count final tests, retry requests and runs with a non-null ``key`` in a single scan."""
    is_final = col("testcode") == settings.final_test
    is_retry_request = col("error_code") == settings.retry_code
    return (
        runs.withColumn("key", key)
        .filter(is_final | is_retry_request | col("key").isNotNull())
        .groupBy(*STATION_KEY, is_retry_request.alias("asks_retry"), "key")
        .agg(count("*").alias("count"), count_if(is_final).alias("finals"))
    )


def _station_lists(run_counts: DataFrame, settings: Settings) -> DataFrame:
    models = run_counts.groupBy("model").agg(
        F.sum("finals").alias("final_test_number"),
        # Wrap the station in a struct because collect_set drops null values.
        collect_set(when(col("asks_retry"), struct("testcode"))).alias("stations"),
    )
    selected_models = select_top_models(models, settings).filter("model IS NOT NULL")
    return selected_models.withColumn("stations", sort_array("stations.testcode"))


def retry_station_lists(runs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each top model's sorted ``stations`` that have requested at least one retry.

    The same scan computes each model's production volume, ``final_test_number``.
    """
    return _station_lists(_count_runs(runs, settings, lit(None)), settings)


def retry_stations(runs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the retry stations of the top models, one row per model and station."""
    return explode_station_lists(retry_station_lists(runs, settings))


def pass_records(runs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the passed runs at retry stations, from which the station order is inferred."""
    stations = prepare_lookup(retry_stations(runs, settings))
    return (
        runs.filter(is_pass())
        .join(stations, list(STATION_KEY), "semi")
        .select(*runs.columns)
    )


def pass_routes(runs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each unit's route through the retry stations it passed; see ``unit_routes``."""
    return unit_routes(
        runs.filter(is_pass()), materialize(retry_station_lists(runs, settings))
    )


def _filter_max_unit_count(counts: DataFrame) -> DataFrame:
    """Keep the rows with the maximum ``unit_count`` per model, including ties."""
    is_max = expr("unit_count = max(unit_count) OVER (PARTITION BY model)")
    return counts.withColumn("wins", is_max).filter("wins").drop("wins")


def route_lengths(routes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute ``unit_count`` and ``pure_units`` per model and ``station_count``.

    Routes shorter than ``settings.min_stations`` are excluded.
    """
    return (
        routes.filter(col("station_count") >= settings.min_stations)
        .groupBy("model", "station_count")
        .agg(
            count("*").alias("unit_count"), expr(f"count_if({_IS_PURE}) AS pure_units")
        )
    )


def modal_route_lengths(routes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each model's most common :func:`route_lengths`."""
    return _filter_max_unit_count(route_lengths(routes, settings))


def modal_station_count(routes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the most common number of retry stations passed by each model's units."""
    modal_lengths = modal_route_lengths(routes, settings)
    return modal_lengths.selectExpr(
        "model", "station_count AS model_test_dist_num", "unit_count"
    )


def pure_pass_routes(routes: DataFrame, modal_lengths: DataFrame) -> DataFrame:
    """Return the routes of units that passed a modal number of stations exactly once each."""
    return routes.filter(_IS_PURE).join(
        modal_lengths, ["model", "station_count"], "semi"
    )


def pure_pass_units(routes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the passes of units with a pure route, numbered chronologically."""
    routes = materialize(routes)
    return (
        pure_pass_routes(routes, prepare_lookup(modal_route_lengths(routes, settings)))
        .selectExpr(*UNIT_KEY, "station_count", "posexplode(route) AS (index, step)")
        .selectExpr(
            *UNIT_KEY,
            "index + 1 AS testcode_sequence",
            "step.testcode",
            "step.insp_dt",
            "int(station_count) AS pn_test_num",
        )
    )


def select_modal_stations(position_counts: DataFrame) -> DataFrame:
    """Select the station with the highest ``sequence_count`` per model and ``test_seq``."""
    window_sql = "PARTITION BY model, test_seq ORDER BY sequence_count DESC, testcode"
    top_ranked = position_counts.withColumn(
        "place", expr(f"row_number() OVER ({window_sql})")
    ).filter("place = 1")
    return top_ranked.select("model", "test_seq", "testcode", "sequence_count")


def station_sequence(routes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each model's order: the most common station per position among pure-pass units.

    Counts are aggregated for all route lengths at once and the modal length is selected from that
    small result, so the routes are scanned only once. Positions are resolved independently, so a
    station can be assigned several positions or none.
    """
    explode_sql = (
        f"posexplode_outer(if({_IS_PURE}, route.testcode, NULL)) AS (index, testcode)"
    )
    position_counts = (
        routes.filter(col("station_count") >= settings.min_stations)
        .selectExpr("model", "station_count", explode_sql)
        .groupBy("model", "station_count", expr("index + 1 AS test_seq"), "testcode")
        .agg(count("*").alias("sequence_count"))
    )
    # Count each unit once: at position 1 if its route is pure, otherwise at a null position.
    unit_count_sql = "sum(if(test_seq > 1, 0, sequence_count)) OVER (PARTITION BY model, station_count)"
    return select_modal_stations(
        _filter_max_unit_count(
            position_counts.repartition("model").withColumn(
                "unit_count", expr(unit_count_sql)
            )
        )
        .filter("test_seq IS NOT NULL")
        .groupBy("model", "test_seq", "testcode")
        .agg(F.sum("sequence_count").alias("sequence_count"))
    )


def learn_station_order(runs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Infer the station order from cleaned runs and materialize it as a lookup table."""
    return prepare_lookup(station_sequence(pass_routes(runs, settings), settings))


def interlock_offset(settings: Settings = DEFAULTS) -> Column:
    """Return 1 for a station that shares a step with the preceding station, otherwise 0."""
    return indicator(col("testcode").isin(list(settings.interlocked_followers)))


def attach_sequence(
    runs: DataFrame, order: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each run to its station's step, ``test_seq``.

    The inner join drops runs at stations with no position, and emits one row per position for
    runs at stations with several.
    """
    offset = interlock_offset(settings)
    steps = order.select(
        *STATION_KEY,
        (col("test_seq") - offset).alias("test_seq"),
        offset.alias("inter_test_seq"),
    )
    return runs.join(steps, list(STATION_KEY)).select(
        *runs.columns, "test_seq", "inter_test_seq"
    )


def sequence_runs(runs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Infer the station order from cleaned runs and attach it to them.

    The scan that finds the top models also samples serials for downstream per-serial processing.
    """
    spark = runs.sparkSession
    run_counts = materialize(
        _count_runs(runs, settings, sampled_key_hash(spark, "p_n"))
    )
    model_stations = materialize(_station_lists(run_counts, settings))
    key_sample = run_counts.join(model_stations, "model", "semi")
    tasks = (
        lambda: with_key_sizes(runs, "p_n", key_sample),
        lambda: prepare_lookup(
            station_sequence(
                unit_routes(runs.filter(is_pass()), model_stations), settings
            )
        ),
    )
    return attach_sequence(*run_concurrently(spark, tasks), settings)

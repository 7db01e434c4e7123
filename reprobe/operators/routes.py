"""Analyze the observed routes of units through the test stations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from reprobe.functions.runs import (
    STATION_KEY,
    UNIT_KEY,
    UNIT_KEY_SERIAL_FIRST,
    event_order,
    failed,
    is_pass,
)
from reprobe.functions.text import none_blank
from reprobe.functions.times import seconds_between
from reprobe.operators.histories import Transform, follow, group_by, transform_histories
from reprobe.operators.ranking import describe_histogram, rank_within
from reprobe.operators.sessions import (
    with_unit_history,
    transform_by_serial,
    prune_run_columns,
)
from reprobe.operators.station_order import attach_sequence, interlock_offset
from reprobe.operators.unit_routes import station_lists, unit_routes
from reprobe.settings import DEFAULTS, Settings
from reprobe.sources.workspace import prepare_lookup, materialize


def route_variants(runs: DataFrame) -> DataFrame:
    """Rank each model's distinct routes (stations in first-visit order) by descending frequency."""
    route = array_join("route.testcode", ">").alias("route")
    variants = (
        unit_routes(
            runs, materialize(station_lists(runs.filter(none_blank(*STATION_KEY))))
        )
        .groupBy("model", route)
        .agg(count("*").alias("unit_count"))
    )
    return rank_within(
        variants, ["model"], [desc("unit_count"), "route"], "unit_count"
    ).select(
        *variants.columns,
        (col("unit_count") / col("total_weight")).alias("unit_share"),
        col("position").cast("int").alias("route_rank"),
    )


def precedence_station_order(routes: DataFrame) -> DataFrame:
    """Order stations by pairwise majority precedence, giving each exactly one position.

    A station precedes another if more units passed it earlier than later. Units are first
    aggregated by station order, and each order is reduced to the predecessor and successor sets
    of each station. This avoids exploding every unit's route into station pairs.
    """
    # Position counts the earlier transitions with a positive time gap, so ties share a position.
    has_gap_expr = (
        "zip_with(times, slice(times, 2, size(times)), (time, next) -> time < next)"
    )
    position_expr = "size(array_remove(slice(takes_time, 1, index), false)) AS place"
    steps_expr = f"transform(stations, (station, index) -> struct({position_expr}, station AS testcode))"
    precedence_sets = (
        routes.selectExpr(
            "model", "route.insp_dt AS times", "route.testcode AS stations"
        )
        .groupBy("model", "stations", expr(has_gap_expr).alias("takes_time"))
        .count()
        .withColumn("steps", expr(steps_expr))
        # With a plain inline, Spark would evaluate steps for every unit to filter out empty arrays.
        .selectExpr("model", "steps", "count", "inline_outer(steps)")
        .groupBy(
            *STATION_KEY,
            expr(
                "sort_array(filter(steps, step -> step.place < place).testcode) AS before"
            ),
            expr(
                "sort_array(filter(steps, step -> step.place > place).testcode) AS after"
            ),
        )
        .agg(F.sum("count").alias("count"))
    )
    is_successor = array_contains("after", col("other"))
    is_self_pair = expr("other = testcode")
    margins = (
        precedence_sets.withColumn(
            "other", explode(concat("before", array("testcode"), "after"))
        )
        .groupBy(*STATION_KEY, "other")
        .agg(
            F.sum("count").alias("units"),
            F.sum(when(is_successor, col("count")).otherwise(-col("count"))).alias(
                "margin"
            ),
        )
    )
    precedence_window = Window.partitionBy("model").orderBy(
        desc("stations_after"), "testcode"
    )
    return (
        margins.groupBy(*STATION_KEY)
        .agg(
            F.sum(when(is_self_pair, col("units"))).alias("unit_count"),
            count_if(col("margin") > 0).alias("stations_after"),
        )
        .withColumn("test_seq", row_number().over(precedence_window))
    )


def route_conformance(
    runs: DataFrame, order: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find units that skipped a station in ``order`` or moved backwards outside a retest."""
    is_backward_move = (
        (col("test_seq") < col("pre_test_seq"))
        & seconds_between("pre_insp_dt", "insp_dt").between(
            1, settings.retest_gap_seconds
        )
        & (col("testcode") != col("pre_testcode"))
    )

    def summarize_routes(df: DataFrame) -> DataFrame:
        return group_by(
            with_unit_history(df, {"pre_testcode": "testcode"}), *UNIT_KEY_SERIAL_FIRST
        ).agg(
            F.max("test_seq").alias("highest_seq"),
            collect_set("testcode").alias("visited"),
            count_if(is_backward_move).alias("backward_moves"),
        )

    step = struct(
        "testcode", (col("test_seq") - interlock_offset(settings)).alias("test_seq")
    )
    expected_routes = order.groupBy("model").agg(collect_list(step).alias("steps"))
    expected_stations = F.filter(
        "steps", lambda step: step["test_seq"] < col("highest_seq")
    )["testcode"]
    return (
        transform_by_serial(
            prune_run_columns(attach_sequence(runs, order, settings), "testcode"),
            summarize_routes,
        )
        .join(prepare_lookup(expected_routes), "model")
        .withColumn("skipped", sort_array(array_except(expected_stations, "visited")))
        .select(
            *UNIT_KEY,
            "highest_seq",
            size("skipped").cast("long").alias("skipped_count"),
            array_join("skipped", ",").alias("skipped_stations"),
            "backward_moves",
        )
        .filter("skipped_count > 0 OR backward_moves > 0")
    )


def _run_transitions(
    runs: DataFrame, last_order_col: str, then: Transform
) -> DataFrame:
    """Pair consecutive runs of a unit, adding ``from_*`` and ``gap``, and apply ``then``."""
    keys = UNIT_KEY_SERIAL_FIRST
    order = event_order(last_order_col)

    def build_transitions(df: DataFrame) -> DataFrame:
        lagged = follow(
            df, keys, order, previous={f"from_{name}": name for name in order}
        )
        transitions = lagged.withColumn(
            "gap", seconds_between("from_insp_dt", "insp_dt")
        )
        return then(transitions.filter(col("gap").isNotNull()))

    return transform_histories(
        runs.filter(none_blank(*STATION_KEY)).select(*keys, *order),
        keys,
        order,
        build_transitions,
    )


def station_transitions(runs: DataFrame) -> DataFrame:
    """Compute transition counts and time gap statistics per model and station pair."""
    transition_keys = ("model", "from_testcode", "to_testcode")
    gap_histogram = (
        _run_transitions(
            runs, "result", lambda df: df.withColumnRenamed("testcode", "to_testcode")
        )
        .groupBy(*transition_keys, "gap")
        .agg(
            count("*").alias("count"),
            count_if(failed("from_result")).alias("after_fail"),
        )
    )
    percentiles = {"median_gap": 50, "max_gap": 100}
    return describe_histogram(
        gap_histogram, transition_keys, "gap", percentiles, sums=["after_fail"]
    ).select(
        *transition_keys,
        col("count").alias("moves"),
        col("after_fail").alias("moves_after_fail"),
        col("mean").alias("mean_gap"),
        *percentiles,
    )


def interlock_candidates(
    runs: DataFrame,
    tolerance_seconds: float = 5,
    min_units: int = 20,
    min_share: float = 0.5,
) -> DataFrame:
    """Find station pairs where the second run usually starts immediately after the first passes."""
    pair_keys = ("lead_testcode", "follower_testcode")
    is_handover = (
        is_pass("from_result")
        & col("from_test_time").isNotNull()
        & (col("from_testcode") != col("testcode"))
    )
    is_immediate = col("gap") <= col("from_test_time") + tolerance_seconds

    def aggregate_by_unit(transitions: DataFrame) -> DataFrame:
        column_mapping = {"from_testcode": pair_keys[0], "testcode": pair_keys[1]}
        handovers = transitions.filter(is_handover).withColumnsRenamed(column_mapping)
        return group_by(handovers, *UNIT_KEY, *pair_keys).agg(
            bool_or(is_immediate).alias("immediate")
        )

    return (
        _run_transitions(runs, "test_time", aggregate_by_unit)
        .groupBy(*pair_keys)
        .agg(
            count("*").alias("unit_count"),
            count_if("immediate").alias("immediate_units"),
        )
        .withColumn("immediate_share", col("immediate_units") / col("unit_count"))
        .filter(
            (col("unit_count") >= min_units) & (col("immediate_share") >= min_share)
        )
    )

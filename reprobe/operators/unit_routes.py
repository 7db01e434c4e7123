"""Build each unit's route: the stations it visited, ordered by its first run at each.

Runs are never sorted or collected. Given a model's stations, each unit is pivoted into one numeric
row of first-visit times, which allows partial aggregation before the shuffle. A hot key such as
the check-piece serial therefore costs no more than any other.

A *station lists* table has one row per model, with its ``stations`` as a sorted array.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    desc,
    explode,
    expr,
    flatten,
    size,
    sort_array,
)

from reprobe.functions.runs import STATION_KEY, UNIT_KEY
from reprobe.sources.workspace import broadcast_if_small

# Models with more stations than this use several rows per unit, which are merged afterwards.
_STATIONS_PER_ROW = 32

_NOT_VISITED_SENTINEL = 2**63 - 1


def station_lists(runs: DataFrame) -> DataFrame:
    """Return a sorted array of the distinct stations at which each model has runs."""
    stations = runs.select(*STATION_KEY).distinct().groupBy("model")
    return stations.agg(sort_array(collect_list("testcode")).alias("stations"))


def explode_station_lists(model_stations: DataFrame) -> DataFrame:
    """Explode station lists into one row per model and station."""
    return model_stations.select("model", explode("stations").alias("testcode"))


def unit_routes(runs: DataFrame, model_stations: DataFrame) -> DataFrame:
    """Return ``run_count``, ``station_count`` and ``route`` per unit with runs at listed stations.

    A route is an array of ``insp_dt`` and ``testcode`` structs, sorted by both fields.
    ``model_stations`` is read several times and should be materialized.
    """
    max_size_row = (
        model_stations.select(size("stations").alias("size"))
        .orderBy(desc("size"))
        .first()
    )
    num_slots = max(max_size_row.size if max_size_row else 0, 1)
    model_stations = broadcast_if_small(model_stations)
    # Each visit is encoded as one integer: epoch seconds * num_slots + station index.
    seconds_sql = f"(visit - pmod(visit, {num_slots})) div {num_slots}"
    slot_sql = f"int(pmod(visit, {num_slots}))"
    step_sql = f"struct(timestamp_seconds({seconds_sql}) AS insp_dt, stations[{slot_sql}] AS testcode)"
    return (
        _first_visits(runs, model_stations, num_slots)
        .join(model_stations, "model")
        .selectExpr(
            *UNIT_KEY,
            "run_count",
            "bigint(size(visits)) AS station_count",
            f"transform(sort_array(visits), visit -> {step_sql}) AS route",
        )
    )


def _first_visits(
    runs: DataFrame, model_stations: DataFrame, num_slots: int
) -> DataFrame:
    row_width = min(num_slots, _STATIONS_PER_ROW)
    first_visits_sql = ", ".join(
        f"min(if(place = {index}, visit, {_NOT_VISITED_SENTINEL}))"
        for index in range(row_width)
    )
    unit_visits = (
        runs.join(
            model_stations.selectExpr(
                "model", "posexplode(stations) AS (slot, testcode)"
            ),
            [*STATION_KEY],
        )
        .selectExpr(
            *UNIT_KEY,
            f"slot div {row_width} AS row",
            f"slot % {row_width} AS place",
            f"unix_insp_dt * {num_slots} + slot AS visit",
        )
        .groupBy(*UNIT_KEY, "row")
        .agg(
            count("*").alias("run_count"),
            expr(
                f"array_remove(array({first_visits_sql}), {_NOT_VISITED_SENTINEL}) AS visits"
            ),
        )
    )
    if num_slots == row_width:
        return unit_visits
    return unit_visits.groupBy(*UNIT_KEY).agg(
        F.sum("run_count").alias("run_count"),
        flatten(collect_list("visits")).alias("visits"),
    )

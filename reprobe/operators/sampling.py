"""Deterministic sampling by a seeded hash of the key. Samples are independent of row order and
partitioning, and a recomputed task selects the same rows."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lead,
    lit,
    pmod,
    posexplode,
    row_number,
    sqrt,
    xxhash64,
)

from reprobe.functions.runs import UNIT_KEY, is_pass
from reprobe.operators.alarms import RETRY_KEYS
from reprobe.operators.station_order import (
    select_modal_stations,
    pure_pass_routes,
    retry_station_lists,
    route_lengths,
    modal_route_lengths,
)
from reprobe.operators.unit_routes import unit_routes
from reprobe.settings import DEFAULTS, Settings
from reprobe.sources.workspace import broadcast_if_small, materialize, materialize_table

_HASH_BUCKETS = 2**52

# The first attempt oversamples by this factor, and each further attempt multiplies by it again.
_OVERSAMPLING_FACTOR = 4

# Standard deviations by which the modal route length must lead the runner-up to be conclusive.
_MIN_CONCLUSIVE_LEAD = 6


def _is_conclusive(
    routes: DataFrame, fractions: DataFrame, min_units: int, settings: Settings
) -> bool:
    """Check that each model is fully sampled or has a clear modal length and enough pure routes."""
    frequency_window = Window.partitionBy("model").orderBy(desc("unit_count"))
    top_count = col("unit_count")
    runner_up_count = lead("unit_count", default=0).over(frequency_window)
    is_significant = top_count - runner_up_count > _MIN_CONCLUSIVE_LEAD * sqrt(
        top_count + runner_up_count
    )
    conclusive_models = (
        route_lengths(routes, settings)
        .withColumn("wins", is_significant & (row_number().over(frequency_window) == 1))
        .filter(col("wins") & (col("pure_units") >= min_units))
    )
    return (
        fractions.filter("share < 1").join(conclusive_models, "model", "anti").isEmpty()
    )


def sampled_station_sequence(
    runs: DataFrame,
    settings: Settings = DEFAULTS,
    units_per_model: int = 5000,
    seed: int = 0,
) -> DataFrame:
    """Infer the station order from the ``units_per_model`` pure-pass units with the lowest hashes.

    Units are sampled during the scan, at a fraction based on each model's volume, so the shuffle
    doesn't grow with the log. The sample is enlarged only if it is inconclusive for some model.
    """
    model_stations = materialize(retry_station_lists(runs, settings))
    unit_hash = pmod(xxhash64(lit(seed), *UNIT_KEY), lit(_HASH_BUCKETS)) / _HASH_BUCKETS
    for attempt in count(1):
        fraction_expr = f"{units_per_model * _OVERSAMPLING_FACTOR**attempt} / greatest(final_test_number, 1) AS share"
        fractions = broadcast_if_small(
            model_stations.selectExpr("model", fraction_expr)
        )
        sampled_runs = (
            runs.filter(is_pass())
            .join(fractions, "model")
            .filter(unit_hash < col("share"))
        )
        routes = materialize(unit_routes(sampled_runs, model_stations))
        if _is_conclusive(routes, fractions, units_per_model, settings):
            break
    hash_window = Window.partitionBy("model").orderBy(unit_hash, "p_n")
    position_counts = materialize(
        pure_pass_routes(routes, modal_route_lengths(routes, settings))
        .withColumn("place", row_number().over(hash_window))
        .filter(col("place") <= units_per_model)
        .select("model", posexplode("route.testcode").alias("index", "testcode"))
        .groupBy("model", (col("index") + 1).alias("test_seq"), "testcode")
        .agg(F.count("*").alias("sequence_count"))
    )
    first_steps_by_model = position_counts.filter("test_seq = 1").groupBy("model")
    sample_sizes = first_steps_by_model.agg(
        F.sum("sequence_count").alias("sample_units")
    )
    return (
        select_modal_stations(position_counts)
        .drop("sequence_count")
        .join(sample_sizes, "model")
    )


def alarm_review_sample(
    groups: DataFrame, per_stratum: int = 30, seed: int = 0
) -> DataFrame:
    """Randomly sample classified retry groups, stratified by model and alarm class.

    Spark keeps only the lowest hashes of each stratum in each task before the shuffle, so even
    a very large stratum is never shuffled in full to a single partition.
    """
    stratum_keys = ["model", "alarm_class"]
    alarm_class = """CASE WHEN is_true_alram THEN 'true' WHEN is_false_alram THEN 'false'
        ELSE 'no' END AS alarm_class"""
    labeled_groups = groups.selectExpr(
        *RETRY_KEYS, "model", alarm_class, "insp_dt", "first_failitem"
    )
    sampling_frame = materialize_table(labeled_groups, "sampling-frame")
    hash_window = Window.partitionBy(*stratum_keys).orderBy(
        xxhash64(lit(seed), *RETRY_KEYS), *RETRY_KEYS
    )
    stratum_sizes = sampling_frame.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    return (
        sampling_frame.withColumn("place", row_number().over(hash_window))
        .filter(col("place") <= per_stratum)
        .join(stratum_sizes, stratum_keys)
        .select(*sampling_frame.columns, "stratum_size")
    )

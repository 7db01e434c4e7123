"""Approximate queries that trade a small, documented error for speed using sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from reprobe.jobs.unit_sketches import read_unit_sketches, write_unit_sketches
from reprobe.operators import sampling, sketches
from reprobe.plans import inputs
from reprobe.settings import DEFAULTS, Settings
from reprobe.sources.workspace import new_work_folder


def approx_station_units(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the number of tested and failed units per model and station."""
    return sketches.station_units(inputs.runs(spark, data_dir, settings))


def approx_rolling_units(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write daily sketches and use them to estimate each week's distinct and retried units."""
    sketch_path = new_work_folder(spark, "unit-sketches")
    write_unit_sketches(inputs.runs(spark, data_dir, settings), sketch_path, settings)
    return sketches.rolling_units(read_unit_sketches(spark, sketch_path))


def approx_test_time_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate test time quantiles per model, station and result."""
    return sketches.duration_quantiles(inputs.runs(spark, data_dir, settings))


def approx_heavy_serials(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the log's heavy-hitter serials: placeholders and check pieces."""
    return sketches.heavy_hitter_serials(inputs.load_raw_log(spark, data_dir, settings))


def sampled_station_sequence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Infer the station order from a unit-level sample, for very long date ranges."""
    return sampling.sampled_station_sequence(
        inputs.runs(spark, data_dir, settings), settings
    )


def alarm_review_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a deterministic sample of retry groups per model and class, for manual review."""
    return sampling.alarm_review_sample(
        inputs.load_classified_retry_groups(spark, data_dir, settings)
    )

"""Persist daily sketches of serial numbers for distinct counts over any date range."""

from pyspark.sql import DataFrame, SparkSession

from reprobe.operators.sketches import daily_unit_sketches
from reprobe.settings import DEFAULTS, Settings
from reprobe.sources.day_store import overwrite_partitions

_SKETCH_SCHEMA = (
    "model string, run_count bigint, units binary, retried binary, work_day date"
)


def write_unit_sketches(
    runs_df: DataFrame, path: str, settings: Settings = DEFAULTS
) -> None:
    """Overwrite the sketch partitions for the work days in ``runs_df``, which must be complete."""
    overwrite_partitions(daily_unit_sketches(runs_df, settings), path, "work_day")


def read_unit_sketches(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored sketches in the schema that ``sketches.rolling_units`` expects."""
    return spark.read.schema(_SKETCH_SCHEMA).parquet(path)

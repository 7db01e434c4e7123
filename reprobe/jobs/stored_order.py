"""Persist the station order so it stays fixed for the lifetime of a live job."""

from pyspark.sql import DataFrame

from reprobe.operators.station_order import pass_routes, station_sequence
from reprobe.settings import DEFAULTS, Settings, SettingsError
from reprobe.sources import files
from reprobe.sources.tables import replace_table
from reprobe.sources.workspace import broadcast_if_small

_ORDER_SCHEMA = "model string, test_seq int, testcode string, sequence_count bigint"

# Settings that determine which runs are selected and how they are numbered.
_PINNED_SETTINGS = (
    "start_duration",
    "end_duration",
    "model_count",
    "final_test",
    "retry_code",
    "min_stations",
    "retest_gap_seconds",
    "interlocked_followers",
)


def get_or_create_station_order(
    runs_df: DataFrame,
    path: str,
    settings: Settings = DEFAULTS,
    is_complete: bool = False,
) -> DataFrame:
    """Return the station order at ``path``, inferring it from ``runs_df`` on the first call.

    The result is broadcast if small. It is never recomputed, because sessions numbered under one
    order cannot be continued under another.

    Raises:
        SettingsError: if the settings conflict with those stored with the order, or if the inferred
            order is empty and ``is_complete`` is false, since all later rows would be dropped.
    """
    spark = runs_df.sparkSession
    settings_path = f"{path}/_settings.json"
    requested = {name: str(getattr(settings, name)) for name in _PINNED_SETTINGS}
    stored = files.read_json(spark, settings_path)
    reader = spark.read.schema(_ORDER_SCHEMA)
    if stored is None:
        order_df = station_sequence(pass_routes(runs_df, settings), settings)
        if replace_table(order_df, path).isEmpty() and not is_complete:
            raise SettingsError(
                "the window holds too few runs for a station order; start later"
            )
        files.write_json(spark, settings_path, requested)
    elif conflicts := [
        f"{name} was {value}"
        for name, value in stored.items()
        if value != requested[name]
    ]:
        raise SettingsError(
            f"{path} was begun with other settings: {'; '.join(conflicts)}"
        )
    return broadcast_if_small(reader.parquet(path))

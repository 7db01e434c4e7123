"""A table of retest sessions, updated incrementally in time slices.

Each slice adds a folder with separate partitions for the sessions it closed and for the open
session of each unit it touched. ``progress.json`` records the completed slices and the ingested row
counts per day, so a later run can detect which slices late-arriving rows have invalidated.
"""

import uuid
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, least, lit, row_number

from reprobe.functions.runs import UNIT_KEY
from reprobe.functions.times import to_epoch_seconds
from reprobe.operators.cleaning import clean_inspections
from reprobe.operators.session_totals import merge_session_fragments, session_fragments
from reprobe.operators.station_order import attach_sequence
from reprobe.settings import DEFAULTS, Settings
from reprobe.sources import files
from reprobe.sources.day_store import changed_days, day_signatures, day_partition_filter
from reprobe.sources.workspace import (
    materialize_table,
    empty_dataframe,
    scratch_space,
    build_bloom_filter,
)

_SESSION_SCHEMA = (
    "model string, p_n string, retest_gid bigint, started_at timestamp, ended_at timestamp, "
    "row_count bigint, fail_count bigint, highest_seq int, first_seq int, last_seq int"
)


class SessionTable:
    """Persisted sessions. ``slices`` holds each completed slice's last epoch second and folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        progress = files.read_json(spark, f"{path}/progress.json") or {}
        self.basis = progress.get("basis")
        self.filed = dict(progress.get("filed", []))
        self.slices = progress.get("slices", [])

    def read(self) -> DataFrame:
        """Return all sessions, closed and open."""
        return (
            self._stored(is_open=False)
            .union(self.open_sessions())
            .drop("first_seq", "last_seq")
        )

    def open_sessions(self, unit_keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest session of each unit without reading closed sessions.

        ``unit_keys_df`` is applied as a Bloom filter, so other units may also be returned.
        """
        versions_df = self._stored(is_open=True)
        if unit_keys_df is not None and self.slices:
            versions_df = versions_df.transform(build_bloom_filter(unit_keys_df))
        recency_rank = row_number().over(
            Window.partitionBy(*UNIT_KEY).orderBy(desc("ended_at"))
        )
        return versions_df.withColumn("age", recency_rank).filter("age = 1").drop("age")

    def add_slice(self, last_second: int, sessions_df: DataFrame) -> None:
        """Write a slice's new and updated sessions, recording progress only after the write."""
        folder = f"slice={last_second}-{uuid.uuid4().hex}"
        is_open = col("retest_gid") == F.max("retest_gid").over(
            Window.partitionBy(*UNIT_KEY)
        )
        writer = sessions_df.withColumn("is_open", is_open).write.partitionBy("is_open")
        writer.parquet(f"{self.path}/{folder}")
        slices = [*self.slices, (last_second, folder)]
        progress = {
            "basis": self.basis,
            "filed": list(self.filed.items()),
            "slices": slices,
        }
        files.write_json(self.spark, f"{self.path}/progress.json", progress)
        self.slices = slices

    def _stored(self, is_open: bool) -> DataFrame:
        paths = (
            f"{self.path}/{name}/is_open={str(is_open).lower()}"
            for _, name in self.slices
        )
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        if not existing_paths:
            return empty_dataframe(self.spark, _SESSION_SCHEMA)
        return self.spark.read.schema(_SESSION_SCHEMA).parquet(*existing_paths)


def _invalidate_stale_slices(
    table: SessionTable, raw_df: DataFrame, order: DataFrame, settings: Settings
) -> None:
    """Invalidate slices from the earliest run of any changed day onwards.

    All slices are invalidated if the station order or the session settings have changed.
    """
    order_hash = order.selectExpr(
        "bit_xor(xxhash64(model, test_seq, testcode))"
    ).first()[0]
    session_settings = (
        settings.start_duration,
        settings.start_date,
        settings.retest_gap_seconds,
    )
    fingerprint = str((order_hash, *session_settings, settings.interlocked_followers))
    signatures = day_signatures(raw_df)
    stale_from = to_epoch_seconds(settings.end_duration) + 1
    if table.slices and (updated_days := changed_days(signatures, table.filed)):
        updated_df = clean_inspections(
            raw_df.filter(day_partition_filter(updated_days)), settings
        )
        stale_from = updated_df.agg(
            least(F.min("unix_insp_dt"), lit(stale_from))
        ).first()[0]
    table.slices = [
        entry
        for entry in table.slices
        if entry[0] < stale_from and fingerprint == table.basis
    ]
    table.basis, table.filed = fingerprint, table.filed | signatures


def update_session_table(
    table: SessionTable,
    raw_df: DataFrame,
    order: DataFrame,
    settings: Settings = DEFAULTS,
    slice_length: timedelta = timedelta(days=7),
) -> DataFrame:
    """Incrementally update the table from an append-only log and return its sessions.

    The log is read once, from the end of the last valid slice. Each slice then processes only its
    own fragments and the open sessions of their units.
    """
    _invalidate_stale_slices(table, raw_df, order, settings)
    window_start = to_epoch_seconds(settings.start_duration)
    end = to_epoch_seconds(settings.end_duration)
    start = table.slices[-1][0] + 1 if table.slices else window_start
    if start <= end:
        resume_time = settings.start_duration + timedelta(seconds=start - window_start)
        runs_df = clean_inspections(
            raw_df, replace(settings, start_duration=resume_time)
        )
        slice_starts = range(start, end + 1, int(slice_length.total_seconds()))
        with scratch_space(table.spark):
            _add_slices(
                table, attach_sequence(runs_df, order, settings), slice_starts, settings
            )
    return table.read()


def _add_slices(
    table: SessionTable, runs_df: DataFrame, slice_starts: range, settings: Settings
) -> None:
    slice_index = floor((col("unix_insp_dt") - slice_starts.start) / slice_starts.step)
    fragments_df = session_fragments(
        runs_df.withColumn("slice", slice_index), settings, ("slice",)
    )
    partitioned_df = materialize_table(fragments_df, "session-fragments", "slice")
    for index, start in enumerate(slice_starts):
        slice_df = partitioned_df.filter(col("slice") == index).drop("slice")
        sessions_df = merge_session_fragments(
            slice_df, settings, table.open_sessions(slice_df.select(*UNIT_KEY))
        )
        table.add_slice(
            min(start + slice_starts.step, slice_starts.stop) - 1, sessions_df
        )

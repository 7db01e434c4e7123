"""Parquet tables written in numbered batches, safe against duplicate batch delivery.

They provide appends and upserts for incremental jobs without a table format on the classpath.
Each table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reprobe.sources import files
from reprobe.sources.day_store import overwrite_partitions
from reprobe.sources.workspace import empty_dataframe


def _read_folders(spark: SparkSession, schema: str, paths: Sequence[str]) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_dataframe(spark, schema)
    )


@dataclass(frozen=True)
class BatchLog:
    """An append-only table partitioned by batch.

    Attributes:
        columns: The schema as a DDL string.
        by_day: Whether to partition by the ``day`` column first, then by batch.
    """

    spark: SparkSession
    path: str
    columns: str
    by_day: bool = False

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch of rows. Replaying a batch overwrites it."""
        if self.by_day:
            overwrite_partitions(
                df.withColumn("batch", lit(batch_id)), self.path, "day", "batch"
            )
        else:
            df.write.parquet(f"{self.path}/batch={batch_id}", mode="overwrite")

    def read(self, first: int = 0, last: int | None = None) -> DataFrame:
        """Read batches ``first`` to ``last`` inclusive, or all batches by default."""
        paths = [self.path] if files.exists(self.spark, self.path) else []
        df = _read_folders(self.spark, f"{self.columns}, batch bigint", paths)
        if last is not None:
            df = df.filter(col("batch") <= last)
        return df.filter(col("batch") >= first).drop("batch")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key. Null is a valid key value.

    A batch writes only changed rows and becomes visible once its commit marker is written. Reads
    return the latest row per key. A full snapshot is written every ``snapshot_every`` batches,
    after which older batches are no longer read.
    """

    spark: SparkSession
    path: str
    columns: str
    keys: Sequence[str]
    snapshot_every: int = 16

    def last_batch(self) -> int | None:
        """Return the ID of the last committed batch, or ``None`` if there is none."""
        return max((batch_id for batch_id, _ in self._commits()), default=None)

    def has(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        last_batch_id = self.last_batch()
        return last_batch_id is not None and batch_id <= last_batch_id

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        batch_ids = self._needed_batches()
        changes_df = self._changes(batch_ids)
        if len(batch_ids) > 1:
            changes_df = self._newest(changes_df)
        return changes_df.filter(~col("_deleted")).drop("_batch", "_deleted")

    def commit(
        self, batch_id: int, df: DataFrame, deleted: Column | None = None
    ) -> None:
        """Upsert the rows atomically. Where ``deleted`` is true, delete the row's key instead.

        Keys must be unique within a batch, and batch IDs must be strictly increasing.
        """
        if self.has(batch_id):
            raise ValueError(f"{self.path} already holds batch {batch_id}")
        active_batch_ids = self._needed_batches()
        is_snapshot = len(active_batch_ids) >= self.snapshot_every
        existing_df = self._changes(active_batch_ids if is_snapshot else [])
        metadata_cols = {
            "_batch": lit(batch_id),
            "_deleted": lit(False) if deleted is None else deleted,
        }
        changes_df = df.withColumns(metadata_cols).to(existing_df.schema)
        if is_snapshot:
            changes_df = self._newest(existing_df.unionByName(changes_df)).filter(
                ~col("_deleted")
            )
        changes_df.write.parquet(f"{self.path}/batch-{batch_id}", mode="overwrite")
        commit_type = "snapshot" if is_snapshot else "changes"
        files.write_text(
            self.spark, f"{self.path}/commits/{batch_id}.{commit_type}", ""
        )

    def _commits(self) -> list[tuple[int, str]]:
        names = files.children(self.spark, f"{self.path}/commits")
        markers = (
            name.split(".", 1)
            for name in names
            if name.endswith((".snapshot", ".changes"))
        )
        return sorted((int(batch_id), commit_type) for batch_id, commit_type in markers)

    def _needed_batches(self) -> list[int]:
        """Return the IDs of the latest snapshot and all subsequent batches."""
        batch_ids = []
        for batch_id, commit_type in self._commits():
            batch_ids = (
                [batch_id] if commit_type == "snapshot" else [*batch_ids, batch_id]
            )
        return batch_ids

    def _changes(self, batch_ids: Sequence[int]) -> DataFrame:
        schema = f"{self.columns}, _batch bigint, _deleted boolean"
        return _read_folders(
            self.spark, schema, [f"{self.path}/batch-{n}" for n in batch_ids]
        )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest change per key, assuming at most one per batch since the snapshot."""
        latest_batch = F.max("_batch").over(Window.partitionBy(*self.keys))
        return (
            changes_df.withColumn("_latest", latest_batch)
            .filter("_batch = _latest")
            .drop("_latest")
        )

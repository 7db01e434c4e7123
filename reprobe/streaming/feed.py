"""Helpers for reading files as a stream and processing all available input."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reprobe.sources import files
from reprobe.sources.batch_tables import KeyedTable
from reprobe.sources.workspace import new_work_folder, scratch_space

BatchHandler = Callable[[DataFrame, int], None]

_MIN_ROWS_PER_FILE = 50_000


def read_arrivals(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay(
    spark: SparkSession, path: str, schema: StructType, batches: int = 3
) -> DataFrame:
    """Replay a Parquet table in roughly ``batches`` micro-batches to backfill a streaming table.

    A table with enough files is streamed in place. Otherwise it is first rewritten, preserving
    row order, into enough files for each micro-batch to use all cores.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < max(batches, 2):
        path = new_work_folder(spark, "replay")
        rows_per_batch = df.count() / batches
        rows_per_core = rows_per_batch / spark.sparkContext.defaultParallelism
        rows_per_file = math.ceil(
            min(rows_per_batch, max(rows_per_core, _MIN_ROWS_PER_FILE))
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        files.set_mtimes_in_name_order(spark, path)
        df = spark.read.schema(schema).parquet(path)
    return read_arrivals(spark, path, schema, math.ceil(len(df.inputFiles()) / batches))


def catch_up(stream: DataFrame, folder: str, handle: BatchHandler) -> None:
    """Call ``handle`` on each micro-batch of the available input, checkpointing under ``folder``.

    A streaming aggregation emits only updated groups. After a restart, the last batch may be
    redelivered with the same batch ID. Intermediate results are deleted after each batch.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(stream.sparkSession):
            handle(batch_df, batch_id)

    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/progress")
        .trigger(availableNow=True)
        .foreachBatch(process_with_cleanup)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def maintain_table(
    stream: DataFrame, folder: str, table: KeyedTable, handle: BatchHandler
) -> DataFrame:
    """Run :func:`catch_up` with a handler whose final step commits the batch to ``table``.

    Batches that are already committed are skipped. Returns the table's contents.
    """

    def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # Consume the batch anyway: the state store is only updated for rows that are read.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            handle(batch_df, batch_id)

    catch_up(stream, folder, process_if_uncommitted)
    return table.read()

"""Helpers for durable materialization of intermediate results and size-limited broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from reprobe.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"
BROADCAST_BYTES = "spark.reprobe.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_FIELD_OVERHEAD_BYTES = 16
_BLOOM_WORD_BYTES = 32

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which all executors must be able to access.

    Only local mode, where every task runs on this machine, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="reprobe-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the active scratch folder, or else under the shared folder."""
    return (
        f"{_scratch_folder.get() or shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Redirect intermediate results to a temporary folder that is deleted on exit."""
    with files.staging_folder(spark, shared_folder(spark), "scratch-") as folder:
        token = _scratch_folder.set(folder)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage with a reliable checkpoint.

    Inside :func:`scratch_space`, write a table instead, since a checkpoint's path cannot be chosen.
    """
    if _scratch_folder.get():
        return materialize_table(df, "step")
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_table(df: DataFrame, prefix: str, *partition_cols: str) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that later reads of large data can be pruned."""
    folder = new_work_folder(df.sparkSession, prefix)
    df.write.partitionBy(*partition_cols).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether a materialized DataFrame fits within ``spark.reprobe.broadcastBytes``."""
    overhead = _FIELD_OVERHEAD_BYTES * len(df.columns)
    size_bytes = (
        df.selectExpr(f"sum(octet_length(string(struct(*))) + {overhead})").first()[0]
        or 0
    )
    return size_bytes <= _broadcast_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it fits within the broadcast limit.

    Larger DataFrames get no hint, so the join shuffles and adaptive query execution handles skew.
    """
    return broadcast(df) if is_broadcastable(df) else df


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it if it fits within the limit."""
    return broadcast_if_small(materialize(df))


def build_bloom_filter(keys_df: DataFrame) -> Callable[..., DataFrame]:
    """Build a transform that keeps all rows matching ``keys_df``, plus some false positives.

    The Bloom filter is a table of 64-bit words bounded by the broadcast limit. Unlike an exact
    semi-join it never shuffles the filtered rows; more keys only raise the false positive rate.
    Rows with equal keys, including nulls, are kept or dropped together. Pass ``"anti"`` to the
    transform to get the rows that it would otherwise drop.
    """
    word_count = max(1, _broadcast_limit(keys_df.sparkSession) // _BLOOM_WORD_BYTES)
    key_hash = f"xxhash64({', '.join(keys_df.columns)})"
    word_index = f"pmod(shiftright({key_hash}, 6), {word_count})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitset = keys_df.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    bitset, is_set = (
        broadcast(materialize(bitset)),
        f"_word = {word_index} AND _bits & {bit_mask} != 0",
    )
    return lambda df, how="semi": df.join(bitset, expr(is_set), how)


def _broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES, str(_DEFAULT_BROADCAST_BYTES)))

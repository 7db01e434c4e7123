"""Pairwise comparison of the rows in a group, using tiles of bounded size.

Each group is hash-partitioned into blocks, and a tile is a pair of blocks processed by one task.
Row pairs are only generated within a task, which emits at most one row per input row.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from reprobe.llm.shipping import distribute_package
from reprobe.operators.identity import connected_components
from reprobe.sources.workspace import prepare_lookup, materialize

_SIDES = ("left_block", "right_block")
_BLOCKS_PER_TASK = 16
_PAIRS_AT_ONCE = 1 << 20

Pairs = tuple[np.ndarray, np.ndarray]


class TiledRows:
    """Rows replicated into tiles so that each pair in a group is compared in exactly one tile.

    Args:
        df: Materialised rows, distributed evenly by a hash of their ``node`` column.
        group_keys: Non-null grouping columns.
        load: The fraction of a block's capacity that a row uses.
        settled: Predicate for rows that need not be compared with each other. Groups made up
            mostly of such rows are cheap to process.
    """

    def __init__(
        self,
        df: DataFrame,
        group_keys: Sequence[str],
        load: Column,
        settled: Column | None = None,
    ) -> None:
        settled = lit(False) if settled is None else settled
        group_loads = df.groupBy(*group_keys).agg(
            F.sum(when(settled, 0).otherwise(load)).alias("open_load"),
            F.sum(when(settled, load).otherwise(0)).alias("settled_load"),
        )
        group_loads = prepare_lookup(group_loads.filter("open_load > 0"))
        n_open = F.ceil("open_load")
        n_settled = F.ceil("settled_load")
        replicated_load = (
            col("open_load") * (n_open + n_settled) + col("settled_load") * n_open
        )
        required_tasks = ceil(
            (group_loads.agg(F.sum(replicated_load)).first()[0] or 0) / _BLOCKS_PER_TASK
        )
        spark = df.sparkSession
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._tasks = max(
            min(required_tasks, shuffle_partitions),
            spark.sparkContext.defaultParallelism,
        )
        self._keys = ["task", *group_keys, *_SIDES]

        node_hash = xxhash64("node")
        block = when(settled, n_open + pmod(node_hash, n_settled)).otherwise(
            pmod(node_hash, n_open)
        )
        paired_blocks = sequence(
            lit(0), when(settled, n_open).otherwise(n_open + n_settled) - 1
        )
        left = least("block", "faced")
        right = greatest("block", "faced")
        # Assign a group's tiles round-robin so that its large tiles are spread across tasks.
        tile_index = (
            left * (n_open + n_settled) - shiftright(left * (left + 1), 1) + right
        )
        task = pmod(F.hash(*group_keys) + tile_index, lit(self._tasks)).cast("int")
        self.rows = (
            df.join(group_loads, list(group_keys))
            .select("*", block.alias("block"), explode(paired_blocks).alias("faced"))
            .withColumns(dict(zip((*_SIDES, "task"), (left, right, task))))
            .drop("faced", "open_load", "settled_load")
        )

    def per_tile(
        self,
        df: DataFrame,
        func: Callable[[pa.Table], pa.Table],
        columns: StructType | str,
    ) -> DataFrame:
        """Apply ``func`` to each tile of ``df``, a subset of :attr:`rows` that may add columns."""

        def apply(tile: pa.Table) -> pa.Table:
            return func(tile)

        distribute_package()
        tiles = df.repartitionById(self._tasks, "task").groupBy(*self._keys)
        return tiles.applyInArrow(apply, columns)

    def screen(
        self, df: DataFrame, find_candidates: Callable[[pa.Table], Iterable[Pairs]]
    ) -> DataFrame:
        """Filter each tile to rows in a candidate pair; only those need their content loaded."""

        def filter_candidates(tile: pa.Table) -> pa.Table:
            is_candidate = np.zeros(len(tile), bool)
            for left, right in find_candidates(tile):
                is_candidate[left] = is_candidate[right] = True
            return tile if is_candidate.all() else tile.filter(is_candidate)

        return self.per_tile(df, filter_candidates, df.schema)


def iter_pair_blocks(
    tile: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a tile's left and right row indices in chunks, with a mask selecting each pair once."""
    block_ids = tile["block"].to_numpy()
    left_block, right_block = (tile[side][0].as_py() for side in _SIDES)
    left = np.flatnonzero(block_ids == left_block)
    right = np.flatnonzero(block_ids == right_block)
    if len(left) and len(right) and len(block_ids) > 1:
        for chunk in np.array_split(
            left, ceil(len(left) * len(right) / _PAIRS_AT_ONCE)
        ):
            yield chunk, right, (chunk[:, None] < right) | (left_block != right_block)


def min_component_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum label in each row's component, connecting rows by edge or equal label."""
    unique_labels, codes = np.unique(labels, return_inverse=True)
    parent = np.arange(len(unique_labels))
    left, right = codes[left], codes[right]
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return unique_labels[parent[codes]]


def relabel(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Map ``column`` from ``high`` to ``low`` using ``mapping_df``, keeping unmatched values."""
    joined_df = df.join(mapping_df, col(column) == col("high"), "left")
    return joined_df.withColumn(column, coalesce("low", column)).drop("high", "low")


def with_dedup_flags(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Assign one ``component_id`` per id and add ``kept``, true where the two are equal.

    Args:
        df: Rows with a ``component_id``. Rows that share an id but differ in content may be in
            different components, which are then merged.
        ids: Only the id column of ``df``, from a source that is cheaper to read.
    """
    (id_col,) = ids.columns
    duplicate_ids = ids.dropna().groupBy(id_col).count().filter("count > 1")
    if not duplicate_ids.isEmpty():
        df = materialize(df)
        edges = (
            df.join(duplicate_ids, id_col, "semi")
            .select(id_col, "component_id")
            .toDF("high", "low")
        )
        df = relabel(
            df, "component_id", connected_components(edges.filter("high != low"))
        )
    return df.withColumn("kept", col(id_col).eqNullSafe(col("component_id")))

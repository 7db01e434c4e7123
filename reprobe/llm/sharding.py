"""Bin-pack indivisible groups of rows into shards using best-fit decreasing.

Best fit is sequential, but packing quality depends only on the order of the large groups. A bounded
number of the largest groups is therefore assigned first, on the driver. The remaining capacity is
split across *lanes*: hash buckets of the other groups, each packed largest first by one task.
The few groups that don't fit in their lane's allocation are retried in the next iteration.
"""

from collections import defaultdict
from functools import reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from reprobe.llm.bins import Bin, BinTreap
from reprobe.llm.columns import unique_column_name, text_or_empty
from reprobe.llm.shipping import distribute_package
from reprobe.sources.workspace import prepare_lookup, materialize

ROW_OVERHEAD_BYTES = 8

_LARGEST_GROUPS = 4096
_LANE_GROUPS = 32_768
_NUMBERED_ROWS = 16_384
_ASSIGNMENT_SCHEMA = pa.schema(
    {"group_key": pa.int64(), "size": pa.int64(), "shard": pa.int32()}
)


def with_size_and_group_key(docs: DataFrame) -> DataFrame:
    """Add each document's ``size`` in a shard and a ``group_key`` shared by identical texts.

    The size is the text's UTF-8 byte length plus 8. Null texts have length 0 and form one group.
    """
    size = octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES
    return docs.withColumns({"size": size, "group_key": xxhash64("text")})


def _allocate_lane_capacity(
    bins: list[Bin], lane_bytes: dict[int, int]
) -> dict[int, list[Bin]]:
    """Split the bins' free capacity into one contiguous range per lane, proportional to its bytes."""
    bins, allocations = sorted(bins, reverse=True), defaultdict(list)
    capacity_left = sum(free_bytes for free_bytes, _ in bins)
    bytes_left = sum(lane_bytes.values())
    for lane, size in sorted(lane_bytes.items()):
        quota = capacity_left * size // bytes_left
        capacity_left = capacity_left - quota
        bytes_left = bytes_left - size
        while quota:
            free_bytes, shard = bins.pop()
            if free_bytes > quota:
                bins.append((free_bytes - quota, shard))
            allocations[lane].append((min(free_bytes, quota), shard))
            quota -= min(free_bytes, quota)
    return allocations


class _ShardPacker:
    """Assigns groups to shards, tracking only each shard's remaining capacity."""

    def __init__(self, capacity: int, shard_count: int | None) -> None:
        self.capacity = capacity
        self.may_grow = shard_count is None
        self.rooms = [capacity] * (shard_count or 0)

    def place(self, groups: DataFrame) -> DataFrame:
        """Assign a ``shard`` to each ``group_key``."""
        assignments = []
        while True:
            largest = (
                groups.orderBy(desc("size"), "group_key")
                .limit(_LARGEST_GROUPS)
                .collect()
            )
            assignments.append(
                groups.sparkSession.createDataFrame(self._place_largest(largest))
            )
            if len(largest) < _LARGEST_GROUPS:
                return reduce(DataFrame.union, assignments).drop("size")
            last_key, last_size = largest[-1]
            is_unassigned_tie = (col("size") == last_size) & (
                col("group_key") > last_key
            )
            lane_results = self._place_in_lanes(
                groups.filter((col("size") < last_size) | is_unassigned_tie)
            )
            assignments.append(lane_results.filter("shard IS NOT NULL"))
            groups = lane_results.filter("shard IS NULL").drop("shard")

    def _place_largest(self, groups: list[tuple[int, int]]) -> pa.Table:
        bins = BinTreap(
            (free_bytes, shard) for shard, free_bytes in enumerate(self.rooms)
        )
        assignments = []
        for key, size in groups:
            shard = bins.place(size)
            if shard is None:
                if self.may_grow:
                    bins.add(self.capacity, len(self.rooms))
                    self.rooms.append(self.capacity)
                shard = bins.overfill(size)
            self.rooms[shard] -= size
            assignments.append({"group_key": key, "size": size, "shard": shard})
        return pa.Table.from_pylist(assignments, _ASSIGNMENT_SCHEMA)

    def _place_in_lanes(self, groups: DataFrame) -> DataFrame:
        count, total_size, min_size = groups.agg(
            F.count("*"), F.sum("size"), F.min("size")
        ).first()
        if not count:
            return groups.withColumn("shard", lit(None).cast("int"))
        if self.may_grow:
            shortfall = total_size - sum(
                free_bytes for free_bytes in self.rooms if free_bytes >= min_size
            )
            self.rooms += [self.capacity] * -(-shortfall // self.capacity)
        usable_bins = [
            (free_bytes, shard)
            for shard, free_bytes in enumerate(self.rooms)
            if free_bytes >= min_size
        ]
        lane = pmod(xxhash64("group_key", lit(count)), lit(ceil(count / _LANE_GROUPS)))
        lanes = groups.withColumn("lane", lane).groupBy("lane")
        allocations = _allocate_lane_capacity(
            usable_bins, dict(lanes.sum("size").collect())
        )

        def best_fit_decreasing(lane_groups: pa.Table) -> pa.Table:
            lane_groups = lane_groups.sort_by(
                [("size", "descending"), ("group_key", "ascending")]
            )
            bins = BinTreap(allocations[lane_groups["lane"][0].as_py()])
            shards = [bins.place(size) for size in lane_groups["size"].to_pylist()]
            return pa.table(
                [lane_groups["group_key"], lane_groups["size"], shards],
                _ASSIGNMENT_SCHEMA,
            )

        distribute_package()
        schema = "group_key bigint, size bigint, shard int"
        lane_results = materialize(lanes.applyInArrow(best_fit_decreasing, schema))
        for shard, size in lane_results.dropna().groupBy("shard").sum("size").collect():
            self.rooms[shard] -= size
        return lane_results


def _compute_group_sizes(df: DataFrame) -> DataFrame:
    return materialize(df.groupBy("group_key").agg(F.sum("size").alias("size")))


def _with_slots(df: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add ``shard`` and ``slot``. Rows are numbered in small buckets so no task sorts a whole shard."""
    bucket_col = unique_column_name(df, "run")
    offset_col = unique_column_name(df, "rows_before")
    bucket_count = max(1, ceil(df.count() / _NUMBERED_ROWS))
    sharded_df = df.drop("shard", "slot").join(assignments, "group_key")
    sharded_df = sharded_df.withColumn(
        bucket_col, pmod(xxhash64("doc_id", "group_key"), lit(bucket_count))
    )
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy(bucket_col)) - col(
        "count"
    )
    offsets_df = (
        sharded_df.groupBy("shard", bucket_col)
        .count()
        .select("shard", bucket_col, offset.alias(offset_col))
    )
    rank = row_number().over(
        Window.partitionBy("shard", bucket_col).orderBy("doc_id", "group_key")
    )
    return (
        sharded_df.join(prepare_lookup(offsets_df), ["shard", bucket_col])
        .withColumn("slot", col(offset_col) + rank - 1)
        .drop(bucket_col, offset_col)
    )


def shard_by_capacity(df: DataFrame, capacity: int) -> DataFrame:
    """Add ``shard`` and ``slot``, packing rows into a small number of shards of the given capacity.

    Expects the output of :func:`with_size_and_group_key`. Slots are contiguous from 0 within each
    shard; duplicate rows and rows with a null id each get their own. A group larger than the
    capacity gets a dedicated shard. Ties in group size are broken by key, so the result doesn't
    depend on row order. Existing ``shard`` and ``slot`` columns are replaced. Empty input gives
    empty output.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    groups = _compute_group_sizes(df).withColumn("size", least("size", lit(capacity)))
    return _with_slots(df, _ShardPacker(capacity, None).place(groups))


def shard_by_count(df: DataFrame, shard_count: int) -> DataFrame:
    """Like :func:`shard_by_capacity`, using the minimum possible capacity for ``shard_count`` shards.

    This balances shard sizes. Groups larger than an even share each get a dedicated shard, and the
    others share the remaining shards. A group that ultimately fits nowhere goes to the emptiest one.
    """
    if shard_count < 1:
        raise ValueError("there must be a shard")
    groups = _compute_group_sizes(df)
    bytes_left = groups.agg(F.sum("size")).first()[0] or 0
    shards_left = shard_count
    for (size,) in groups.select("size").orderBy(desc("size")).head(shard_count - 1):
        if size * shards_left > bytes_left:
            bytes_left = bytes_left - size
            shards_left = shards_left - 1
    return _with_slots(
        df, _ShardPacker(-(-bytes_left // shards_left), shard_count).place(groups)
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with rows sorted by slot across files."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)

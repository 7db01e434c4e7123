"""Ordered per-key operations for tables with heavily skewed keys.

A window partitioned by serial sends all of a serial's rows to one task. That suits real units,
which have a few dozen runs, but does not scale to the check-piece serial, which dominates the log.

:func:`transform_histories` therefore splits a table into up to two *parts*. Keys that fit in a
task are shuffled once and stay *whole*, so later windows and aggregations by key need no shuffle.
Longer histories are range-partitioned into consecutive *slices*. The other functions here return
the same results on either part: on slices, they compute each slice independently and propagate
one row of carryover values from slice to slice.

To add each run's row number within its serial's history and the previous run's result::

    def number_runs(part):
        return follow(part, ["p_n"], ["insp_dt"], {"before": "result"}, {"run_no": F.lit(1)})

    numbered = transform_histories(runs, ["p_n"], ["insp_dt"], number_runs)
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    desc,
    lag,
    lead,
    lit,
    pmod,
    rand,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from reprobe.operators.joins import join_null_safe
from reprobe.sources.workspace import prepare_lookup, materialize

ROWS_PER_TASK = "spark.reprobe.rowsPerTask"

Order = Sequence[str | Column]
Transform = Callable[[DataFrame], DataFrame]

# Partition ID columns: the assigned task for whole histories, and the slice for sliced ones.
_TASK_COLUMN = "_task"
_SLICE_COLUMN = "_slice"

# Metadata entry on a key column that stores the estimated row counts of its largest keys.
_KEY_SIZES_METADATA_KEY = "reprobe.keySizes"

_DEFAULT_ROWS_PER_TASK = 1_000_000
_SAMPLED_ROWS_PER_TASK = 2000
_MIN_SAMPLED_ROWS_PER_KEY = 40
_MAX_HOT_KEYS = 1000

# History transforms sort their rows several times, and each sort holds its own copy.
_SORTED_COPIES = 4
# Shuffling to more partitions than this adds a map-side sort.
_MAX_UNSORTED_TASKS = 200


def transform_histories(
    rows: DataFrame, keys: Sequence[str], order: Order, transform: Transform
) -> DataFrame:
    """Apply ``transform`` to the whole and sliced histories separately and union the results.

    All rows of a key are in the same part. Inside ``transform``, :func:`follow` may be used with
    the same order and with these keys or a superset. ``rows`` is read more than once, so it should
    be a scan or be materialised.

    A key is sliced if it exceeds ``spark.reprobe.rowsPerTask``, or both a tenth of that and twice
    the average rows per core. Sizes are sampled and affect only performance, never the result.
    """
    spark = rows.sparkSession
    key_hash = xxhash64(*keys)
    rows_per_task = _rows_per_task(spark)
    cached_sizes = (
        rows.schema[keys[0]].metadata.get(_KEY_SIZES_METADATA_KEY)
        if len(keys) == 1
        else None
    )
    if cached_sizes:
        key_sizes, rows = dict(json.loads(cached_sizes)), rows.withMetadata(keys[0], {})
    else:
        key_sizes = _estimate_key_sizes(rows, keys)
    total_rows = key_sizes.pop(None, 0)
    threshold = min(
        rows_per_task,
        max(rows_per_task / 10, 2 * total_rows / spark.sparkContext.defaultParallelism),
    )
    hot_keys = [key for key, size in key_sizes.items() if size > threshold]
    if not hot_keys:
        return transform(_repartition_by_key(rows, keys, total_rows, key_sizes)).drop(
            _TASK_COLUMN
        )
    if len(hot_keys) > _MAX_HOT_KEYS:
        return transform(_slice_histories(rows, keys, order)).drop(_SLICE_COLUMN)

    is_hot = key_hash.isin(hot_keys)
    remaining_rows = total_rows - sum(key_sizes.pop(key) for key in hot_keys)
    whole = transform(
        _repartition_by_key(rows.filter(~is_hot), keys, remaining_rows, key_sizes)
    ).drop(_TASK_COLUMN)
    sliced = transform(
        _slice_histories(materialize(rows.filter(is_hot)), keys, order)
    ).drop(_SLICE_COLUMN)
    return whole.unionByName(sliced)


def sampled_key_hash(spark: SparkSession, *keys: str) -> Column:
    """Return the key hash for rows sampled to estimate key sizes, and null for all other rows."""
    return when(rand(0) < _sample_fraction(spark), xxhash64(*keys))


def with_key_sizes(rows: DataFrame, key: str, sample: DataFrame) -> DataFrame:
    """Store key sizes in column metadata so :func:`transform_histories` can skip sampling that key.

    ``sample`` holds a row ``count`` for :func:`sampled_key_hash` values in its ``key`` column.
    """
    return rows.withMetadata(
        key, {_KEY_SIZES_METADATA_KEY: json.dumps(_largest_keys(sample))}
    )


def is_sliced(part: DataFrame) -> bool:
    """Return whether this part holds the sliced histories."""
    return _SLICE_COLUMN in part.columns


def ensure_order(part: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Re-slice a part for :func:`follow` in a different order. A no-op for whole histories."""
    return (
        _slice_histories(part.drop(_SLICE_COLUMN), keys, order)
        if is_sliced(part)
        else part
    )


def select_expr(part: DataFrame, *expressions: str) -> DataFrame:
    """Apply ``selectExpr`` to a part, preserving its internal partition columns."""
    partition_columns = [
        name for name in (_TASK_COLUMN, _SLICE_COLUMN) if name in part.columns
    ]
    return part.selectExpr(*expressions, *partition_columns)


def follow(
    part: DataFrame,
    keys: Sequence[str],
    order: Order,
    previous: Mapping[str, str] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add lag columns and running totals over each key's ordered rows.

    Args:
        part: A part provided by :func:`transform_histories`.
        previous: Output names mapped to the columns to lag by one row; null in a key's first row.
        totals: Output names mapped to expressions to sum up to and including the current row. The
            expressions may reference the ``previous`` columns and must not be null.
    """
    apply_window = (
        _window_sliced_histories if is_sliced(part) else _window_whole_histories
    )
    return apply_window(
        part, _colocated_keys(part, keys), order, previous or {}, totals or {}
    )


def group_by(part: DataFrame, *keys: str) -> GroupedData:
    """Group a part by its keys or a superset, without shuffling whole histories."""
    return part.groupBy(*_colocated_keys(part, keys))


def window_by(part: DataFrame, *keys: str) -> WindowSpec:
    """Return a window over a part's keys or a superset that does not shuffle whole histories."""
    return Window.partitionBy(*_colocated_keys(part, keys))


def with_key_aggregates(
    part: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add per-key aggregates to every row of a part."""
    if is_sliced(part):
        return join_null_safe(
            part,
            prepare_lookup(part.groupBy(*keys).agg(*_alias_columns(aggregates))),
            keys,
        )
    key_window = window_by(part, *keys)
    return part.withColumns(
        {name: expr.over(key_window) for name, expr in aggregates.items()}
    )


def reduce_to_least(
    part: DataFrame, keys: Sequence[str], least: str, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Return one row per key with the minimum of the column ``least`` and the given aggregates.

    Spark computes the minimum of a struct or string in two sort-based passes, even when the rows
    are already colocated. For whole histories, a single window does the same much faster.
    """
    if is_sliced(part):
        return part.groupBy(*keys).agg(
            F.min(least).alias(least), *_alias_columns(aggregates)
        )
    ordered_window = window_by(part, *keys).orderBy(least)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregate_columns = {
        name: expr.over(unbounded_window) for name, expr in aggregates.items()
    }
    ranked = part.withColumns(
        aggregate_columns | {"_place": row_number().over(ordered_window)}
    )
    return ranked.filter("_place = 1").select(*keys, least, *aggregates)


def is_hot_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching the largest keys (about 1,000 at most) too big for one task."""
    threshold = _rows_per_task(rows.sparkSession)
    key_sizes = _estimate_key_sizes(rows, keys)
    key_sizes.pop(None, None)
    return xxhash64(*keys).isin(
        [key for key, size in key_sizes.items() if size > threshold]
    )


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _colocated_keys(part: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the keys plus the task column, if present, so Spark reuses the existing partitioning.

    The task column comes second, so rows sorted for some keys are also sorted for a prefix of them.
    """
    return (
        [keys[0], _TASK_COLUMN, *keys[1:]]
        if _TASK_COLUMN in part.columns
        else list(keys)
    )


def _rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK, str(_DEFAULT_ROWS_PER_TASK)))


def _max_tasks(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def _sample_fraction(spark: SparkSession) -> float:
    return min(1.0, _SAMPLED_ROWS_PER_TASK / _rows_per_task(spark))


def _estimate_key_sizes(
    rows: DataFrame, keys: Sequence[str]
) -> dict[int | None, float]:
    key_hash = sampled_key_hash(rows.sparkSession, *keys)
    return dict(
        _largest_keys(rows.select(key_hash.alias("key"), lit(1).alias("count")))
    )


def _largest_keys(sample: DataFrame) -> list[tuple[int | None, float]]:
    """Estimate the row counts of the largest keys by hash, with the overall total under None.

    Fetches one key more than ``_MAX_HOT_KEYS`` so the caller can tell when to slice everything.
    """
    fraction = _sample_fraction(sample.sparkSession)
    top_keys = (
        sample.filter("key IS NOT NULL")
        .rollup("key")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= (_MIN_SAMPLED_ROWS_PER_KEY if fraction < 1 else 1))
        .orderBy(desc("count"), "key")
        .take(_MAX_HOT_KEYS + 2)
    )
    return [(key, count / fraction) for key, count in top_keys]


def _required_tasks(spark: SparkSession, total_rows: float) -> int:
    """Return the task count needed to sort the rows in memory, regardless of shuffle partitions."""
    min_tasks = total_rows / _rows_per_task(spark)
    return math.ceil(
        max(min_tasks, min(min_tasks * _SORTED_COPIES, _MAX_UNSORTED_TASKS))
    )


def _repartition_by_key(
    rows: DataFrame, keys: Sequence[str], total_rows: float, key_sizes: dict[int, float]
) -> DataFrame:
    """Repartition whole histories. A key filling half a task gets its own, which is scheduled first.

    Large tables derive their partition count from the row count. Adaptive query execution would
    use compressed bytes, which greatly underestimate the memory the sorts need.
    """
    spark = rows.sparkSession
    required_tasks = _required_tasks(spark, total_rows)
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = max(required_tasks, num_cores)
    large_keys = [
        key for key, size in key_sizes.items() if size >= total_rows / num_tasks / 2
    ]
    if not large_keys:
        return (
            rows.repartition(num_tasks, *keys)
            if required_tasks > num_cores
            else rows.repartition(*keys)
        )
    num_shared_tasks = max(
        1,
        round(num_tasks * (1 - sum(key_sizes[key] for key in large_keys) / total_rows)),
    )
    key_hash = xxhash64(*keys)
    dedicated_task_id = array_position(lit(large_keys), key_hash) - 1
    shared_task_id = len(large_keys) + pmod(key_hash, lit(num_shared_tasks))
    task_id = (
        when(key_hash.isin(large_keys), dedicated_task_id)
        .otherwise(shared_task_id)
        .cast("int")
    )
    return rows.withColumn(_TASK_COLUMN, task_id).repartitionById(
        len(large_keys) + num_shared_tasks, _TASK_COLUMN
    )


def _slice_histories(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Range-partition histories into numbered slices of roughly equal size.

    The source partition ID is the final tiebreaker, so even large numbers of identical rows are
    spread across slices.
    """
    return (
        rows.withColumn(_SLICE_COLUMN, spark_partition_id())
        .repartitionByRange(_max_tasks(rows.sparkSession), *keys, *order, _SLICE_COLUMN)
        .withColumn(_SLICE_COLUMN, spark_partition_id())
    )


def _window_whole_histories(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    previous: Mapping[str, str],
    totals: Mapping[str, Column],
) -> DataFrame:
    key_window = Window.partitionBy(*keys).orderBy(*order)
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return rows.withColumns(
        {name: lag(source).over(key_window) for name, source in previous.items()}
    ).withColumns(
        {name: F.sum(expr).over(running_window) for name, expr in totals.items()}
    )


def _window_sliced_histories(
    part: DataFrame,
    keys: Sequence[str],
    order: Order,
    previous: Mapping[str, str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Compute windows per *segment* (one key's rows in one slice), then apply the carryover.

    The checkpoint pins the sampled slice boundaries so both consumers see the same segments.
    """
    segment_keys = [*keys, _SLICE_COLUMN]
    segment_window = Window.partitionBy(*segment_keys).orderBy(*order)
    flagged = part.repartitionById(
        _max_tasks(part.sparkSession), _SLICE_COLUMN
    ).withColumns(
        {
            "_is_head": lag(_SLICE_COLUMN).over(segment_window).isNull(),
            "_is_tail": lead(_SLICE_COLUMN).over(segment_window).isNull(),
        }
    )
    segments = materialize(
        _window_whole_histories(flagged, segment_keys, order, previous, totals)
    )

    carryover = col("_carried")
    is_head = col("_is_head")
    adjusted_columns = {
        name: when(is_head, carryover[name]).otherwise(col(name)) for name in previous
    }
    adjusted_columns |= {
        name: col(name) + coalesce(carryover[name], lit(0)) for name in totals
    }
    return (
        join_null_safe(
            segments,
            prepare_lookup(_compute_slice_carryover(segments, keys, previous, totals)),
            segment_keys,
            "left",
        )
        .withColumns(adjusted_columns)
        .drop("_is_head", "_is_tail", "_carried")
    )


def _compute_slice_carryover(
    segments: DataFrame,
    keys: Sequence[str],
    previous: Mapping[str, str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Compute the lag values and running-total offsets for every segment after a key's first.

    The window covers only the first and last row of each segment. The first row then sees its true
    predecessor, and the last contributes everything the segment accumulated after the first.
    """
    is_head = col("_is_head")
    boundary_rows = segments.filter("_is_head OR _is_tail").withColumn(
        "_own", struct(_SLICE_COLUMN, *totals)
    )
    local_totals = col("_own")
    previous_totals = col("_before")
    increments = {
        name: when(is_head, expr).otherwise(local_totals[name] - previous_totals[name])
        for name, expr in totals.items()
    }
    offsets = ((col(name) - local_totals[name]).alias(name) for name in totals)
    return (
        _window_whole_histories(
            boundary_rows,
            keys,
            [_SLICE_COLUMN, ~is_head],
            {**previous, "_before": "_own"},
            increments,
        )
        .filter(is_head & previous_totals.isNotNull())
        .select(_SLICE_COLUMN, *keys, struct(*previous, *offsets).alias("_carried"))
    )

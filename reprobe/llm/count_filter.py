"""A log-frequency Bloom filter (Talbot and Osborne, 2007) that stores counts in a few bits each.

Each count is quantised to a log2 level relative to a floor, and its key is inserted once per level
up to that one. A lookup probes successive levels until one is missing. There are no false
negatives, and each additional false-positive level is about 200 times less likely. A level decodes
to the mean count of its keys.

The filter grows with the number of keys and is partitioned into *segments*, each holding all levels
of its own keys. Segments are broadcast up to a size limit, and the rest go to an *overflow* table.
Overflow probes are shuffled to their segments, at four bytes per request and one per response. They
read the same bits, so the size limit never affects a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    pmod,
    sequence,
    shiftright,
)

from reprobe.llm import batches
from reprobe.llm.shipping import distribute_package
from reprobe.sources.workspace import materialize_table

SEGMENT_BYTES = 1 << 18

_BYTES_PER_ENTRY = 2
_BITS_PER_PROBE = 5
_FINGERPRINT = np.dtype(np.uint32)
# Each segment replica serves roughly the total number of probes generated by this many text chunks.
_CHUNKS_PER_COPY = 16


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    """Return the 32-bit fingerprint that represents each key within its segment."""
    return (batches.mix(keys) >> np.uint64(32)).view(np.int64)


@dataclass(frozen=True)
class FilterLayout:
    """The quantisation levels and bit layout of a count filter.

    Attributes:
        floor: Minimum count for level 1. Lower counts are clamped to this value.
        means: Decoded count for each level, starting with level 0 for absent keys.
        height: Number of segments.
        width: Number of 64-bit words per segment.
    """

    floor: int
    means: np.ndarray
    height: int
    width: int

    def addresses(self, keys: np.ndarray) -> np.ndarray:
        """Pack each key's segment id into the high 32 bits and its fingerprint into the low 32."""
        return ((keys ^ keys >> 32) % self.height << 32) + _fingerprints(keys)

    def probe(self, addresses: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and bitmask of each address at ``level``."""
        hashes = batches.mix((addresses << 32) + level)
        masks = np.zeros_like(hashes)
        for shift in range(0, 6 * _BITS_PER_PROBE, 6):
            masks |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
        word_offsets = ((hashes >> np.uint64(32)).view(np.int64) * self.width) >> 32
        return (addresses >> 32) * self.width + word_offsets, masks

    def levels(self, words: np.ndarray, addresses: np.ndarray) -> np.ndarray:
        """Count the consecutive levels set in ``words`` for each address."""
        levels = np.zeros(len(addresses), np.int8)
        indices = np.arange(len(addresses))
        for level in range(len(self.means) - 1):
            word_indices, masks = self.probe(addresses, level)
            hits = np.flatnonzero(words.take(word_indices) & masks == masks)
            if not len(hits):
                break
            indices = indices[hits]
            addresses = addresses[hits]
            levels[indices] = level + 1
        return levels


@dataclass(frozen=True)
class CountFilter:
    """A task-local view of a count filter.

    Attributes:
        layout: Layout of the full filter.
        segments: One row of words per in-memory segment: the leading segments, or all of them.
        fetched: Sorted overflow addresses and their levels.
    """

    layout: FilterLayout
    segments: np.ndarray
    fetched: tuple[np.ndarray, np.ndarray] = (
        np.empty(0, np.int64),
        np.empty(0, np.int8),
    )

    def counts(self, keys: np.ndarray, mask: np.ndarray | None = None) -> np.ndarray:
        """Estimate each key's count within a factor of two; 0 if absent or excluded by ``mask``."""
        indices = np.arange(len(keys)) if mask is None else np.flatnonzero(mask)
        addresses, (fetched_addresses, fetched_levels) = (
            self.layout.addresses(keys[indices]),
            self.fetched,
        )
        levels = np.zeros(len(keys), np.int8)
        is_overflow = self._overflows(addresses)
        levels[indices[~is_overflow]] = self.layout.levels(
            self.segments, addresses[~is_overflow]
        )
        levels[indices[is_overflow]] = fetched_levels[
            fetched_addresses.searchsorted(addresses[is_overflow])
        ]
        return self.layout.means[levels]

    def questions(self, keys: np.ndarray) -> pa.Table:
        """Build lookup requests for ``keys``: ``packed`` fingerprints per overflow ``segment``."""
        addresses = self._to_ask(keys)
        segments, starts = np.unique(addresses >> 32, return_index=True)
        offsets = np.append(starts, len(addresses))
        packed = batches.to_binary_array(offsets, addresses.astype(_FINGERPRINT))
        return pa.table({"segment": segments, "packed": packed})

    def completed(self, keys: np.ndarray, responses: pa.Table) -> CountFilter:
        """Return a copy that can count ``keys``, given the responses to their :meth:`questions`."""
        levels = batches.flatten_string_array(
            responses.sort_by("segment")["packed"].combine_chunks()
        )[1]
        return replace(self, fetched=(self._to_ask(keys), levels))

    def _overflows(self, addresses: np.ndarray) -> np.ndarray:
        return addresses >> 32 >= len(self.segments)

    def _to_ask(self, keys: np.ndarray) -> np.ndarray:
        addresses = self.layout.addresses(keys)
        return batches.distinct(addresses[self._overflows(addresses)])


def _plan_layout(counts: DataFrame, floor: int) -> FilterLayout:
    level_col = length(F.bin(expr(f"count DIV {floor}")))
    stats = sorted(counts.groupBy(level_col).agg(count("*"), F.sum("count")).collect())
    means = floor * (2 ** np.arange(stats[-1][0] + 1 if stats else 1) // 2).astype(
        float
    )
    for level, key_count, total in stats:
        means[level] = max(total / key_count, floor)
    size_bytes = _BYTES_PER_ENTRY * max(
        sum(level * key_count for level, key_count, _ in stats), 1
    )
    segment_count = ceil(size_bytes / SEGMENT_BYTES)
    return FilterLayout(
        floor, means, segment_count, ceil(size_bytes / segment_count / 8)
    )


def _build_segments(counts: DataFrame, layout: FilterLayout) -> DataFrame:
    """Build the ``packed`` words of each non-empty ``segment``, using only that segment's keys."""

    def build_segment(entries: pa.Table) -> pa.Table:
        words = np.zeros(layout.width, np.uint64)
        level = 0
        keys = _fingerprints(entries["key"].to_numpy())
        remaining = entries["count"].to_numpy() // layout.floor
        while len(keys):
            np.bitwise_or.at(words, *layout.probe(keys, level))
            keys = keys[remaining > 1]
            remaining = remaining[remaining > 1] // 2
            level = level + 1
        return pa.table(
            {"segment": entries["segment"][:1], "packed": [words.tobytes()]}
        )

    distribute_package()
    segment = pmod(col("key").bitwiseXOR(shiftright("key", 32)), lit(layout.height))
    by_segment = counts.select("key", "count", segment.alias("segment")).groupBy(
        "segment"
    )
    return by_segment.applyInArrow(build_segment, "segment long, packed binary")


def build_count_filter(
    counts: DataFrame, floor: int, max_bytes: int
) -> tuple[CountFilter, DataFrame | None]:
    """Build a count filter from rows of ``key`` and ``count``.

    Return the in-memory filter, limited to ``max_bytes``, and the overflow table, if any.
    """
    layout = _plan_layout(counts, floor)
    segments = _build_segments(counts, layout)
    overflow = None
    local = np.zeros(
        (min(layout.height, max_bytes // (8 * layout.width)), layout.width), np.uint64
    )
    if len(local) < layout.height:
        stored = materialize_table(segments, "count-filter")
        is_local = col("segment") < len(local)
        segments = stored.filter(is_local)
        overflow = stored.filter(~is_local)
    for segment_id, words in segments.collect():
        local[segment_id] = np.frombuffer(words, np.uint64)
    return CountFilter(layout, local), overflow


def _probe_partition(
    layout: FilterLayout, parts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serve a partition's lookups. Each segment row (null ``chunk``) must precede its requests."""
    current_segment = words = None
    for batch in parts:
        for rows in (batch[run] for run in batches.runs(batch["segment"].to_numpy())):
            if not rows["chunk"][0].is_valid:
                current_segment = rows["segment"][0].as_py()
                words = np.frombuffer(rows["packed"][0].as_py(), np.uint64)
            elif current_segment != rows["segment"][0].as_py():
                words = np.zeros(layout.width, np.uint64)
            requests = rows.drop_null()
            offsets, data = batches.flatten_string_array(requests["packed"])
            levels = layout.levels(words, data.view(_FINGERPRINT).astype(np.int64))
            packed = batches.to_binary_array(offsets // _FINGERPRINT.itemsize, levels)
            yield requests.select(["chunk", "segment"]).append_column("packed", packed)


def probe_overflow(
    requests: DataFrame, chunk_count: int, overflow: DataFrame, layout: FilterLayout
) -> DataFrame:
    """Replace the ``packed`` fingerprints of each (``chunk``, ``segment``) request with levels.

    A task holds one segment and one batch of requests at a time. Segments are replicated as the
    ratio of chunks to segments grows, so lookups for a large corpus stay parallel even when the
    model is small.
    """
    replicas = max(1, ceil(chunk_count / (_CHUNKS_PER_COPY * layout.height)))
    replicated = overflow.withColumn(
        "copy", explode(sequence(lit(0), lit(replicas - 1)))
    )
    distribute_package()
    return (
        requests.withColumn("copy", pmod(F.hash("chunk"), lit(replicas)))
        .unionByName(replicated, allowMissingColumns=True)
        .repartition("segment", "copy")
        .sortWithinPartitions("segment", asc_nulls_first("chunk"))
        .mapInArrow(
            partial(_probe_partition, layout), "chunk long, segment long, packed binary"
        )
    )

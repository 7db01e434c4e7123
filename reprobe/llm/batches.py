"""Executor-side helpers for chunking text batches by size and tokenizing them into word hashes."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from reprobe.llm.columns import text_or_empty
from reprobe.llm.shipping import distribute_package

CHUNK_BYTES = 1 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


# Translation tables for tokenization. Both map separators to spaces and lowercase A to Z.
WHITESPACE_TABLE = _build_translation_table(string.whitespace)
PUNCTUATION_TABLE = _build_translation_table(string.whitespace + string.punctuation)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that begin at ``starts`` and have lengths ``counts``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow list array from offsets and flattened values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow binary array of each list's raw bytes from offsets and flattened values."""
    buffers = map(pa.py_buffer, ((offsets * values.itemsize).astype(np.int32), values))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of an Arrow list array, treating null lists as empty."""
    counts = pc.list_value_length(lists).fill_null(0).to_numpy()
    return counts_to_offsets(counts), pc.list_flatten(lists).to_numpy(
        zero_copy_only=False
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine arrays of equal length into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def runs(values: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive equal values."""
    boundaries = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
    return map(slice, boundaries, boundaries[1:])


def find(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def flatten_string_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and concatenated bytes of ``texts``, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def iter_chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that group whole texts starting in the same block of ``size`` bytes."""
    return runs(flatten_string_array(texts)[0][:-1] // size)


def _prepare_workers() -> None:
    """Distribute the package and lower the Arrow batch size unless it is already configured.

    Spark holds several off-heap copies of each batch, and its default is tuned for short rows.
    """
    distribute_package()
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, 4 * CHUNK_BYTES)


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, size: int = CHUNK_BYTES
) -> Column:
    """Apply ``func`` to chunks of the ``text`` column as an Arrow UDF of type ``return_type``."""

    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunk_slices(texts, size)]
        )

    _prepare_workers()
    return arrow_udf(process_texts, return_type)(make_valid_utf8(text_or_empty()))


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of rows sized by ``text``; it may return any number of rows."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                func(batch[chunk]) for chunk in iter_chunk_slices(batch["text"], size)
            )

    _prepare_workers()
    return df.mapInArrow(process_batches, schema)


@dataclass(frozen=True)
class TokenizedBatch:
    """The words in a batch of texts, stored as flat arrays.

    Attributes:
        offsets: Index of each text's first word.
        hashes: 64-bit hash of each word.
        heads: First eight bytes of each word, as a little-endian integer.
        starts: Start byte offset of each word in the concatenated texts.
        ends: End byte offset of each word (exclusive).
    """

    offsets: np.ndarray
    hashes: np.ndarray
    heads: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each shingle of ``width`` words.

        A shorter text yields a single shingle, unless it has no words.
        """
        counts = np.diff(self.offsets)
        shingle_counts = np.maximum(counts - width + 1, counts > 0)
        starts = concat_ranges(self.offsets[:-1], shingle_counts)
        word_counts = np.repeat(counts, shingle_counts)
        hashes = np.zeros(len(starts), np.uint64)
        for i in range(width):
            hashes = mix(
                hashes + self.hashes.take(starts + i, mode="clip") * (i < word_counts)
            )
        return starts, hashes


def split_words(
    texts: pa.Array, translation_table: bytes = WHITESPACE_TABLE
) -> TokenizedBatch:
    """Tokenize ``texts`` and hash every word using vectorized operations."""
    text_offsets, data = flatten_string_array(texts)
    normalized = data.tobytes().translate(translation_table) + b" " * 8
    in_word = np.frombuffer(normalized, np.uint8, len(data) + 1) != ord(" ")
    prev_in_word = np.concatenate([[False], in_word[:-1]])
    is_boundary = in_word != prev_in_word
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(in_word & is_boundary)
    ends = np.flatnonzero(prev_in_word & is_boundary)
    lengths = ends - starts

    uint64_view = np.ndarray(len(data) + 1, "<u8", normalized, strides=(1,))
    heads = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix(heads) + lengths.astype(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_words] - 1) // 8
    word = np.repeat(long_words, extra_blocks)
    offset = 8 * concat_ranges(1, extra_blocks)
    tails = (
        uint64_view[starts[word] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word] - offset, 8)]
    )
    np.add.at(hashes, word, mix(mix(tails) + offset.astype(np.uint64)))
    return TokenizedBatch(
        np.searchsorted(starts, text_offsets), mix(hashes), heads, starts, ends
    )

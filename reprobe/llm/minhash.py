"""Near-duplicate detection with bottom-k MinHash sketches, verified on the full shingle sets.

1. A text's sketch is its k smallest shingle hashes. Identical shingle sets become one *node*.
2. An inverted index maps sketch hashes to nodes. Two sketches that overlap enough must share one
   of their rarest hashes, so only those are indexed (prefix filtering). This keeps boilerplate
   from producing long posting lists.
3. Each posting list has a leader, and lists with the same leader form a *neighbourhood*. Every node
   is compared with its leaders, which merges large near-duplicate clusters at linear cost.
4. Neighbours that are still in different components are compared in tiles, so no match is missed.

Steps 3 and 4 first estimate similarity from the union sketch, and fetch texts only for the nodes
that pass. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from reprobe.llm import batches, tiles
from reprobe.llm.columns import expand_struct
from reprobe.operators.identity import connected_components
from reprobe.sources.workspace import (
    prepare_lookup,
    materialize,
    materialize_table,
    build_bloom_filter,
)

# Approximate number of nodes per tile block; blocks with long texts hold fewer.
_BLOCK_NODES = 128
_BLOCK_SHINGLES = 1_000_000
_PADDING = np.iinfo(np.int32).max
_NODE_COLUMNS = ["node", "n_shingles"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch settings for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. Text is split on ASCII whitespace, with A-Z lower-cased.
        threshold: Minimum Jaccard similarity of two shingle sets, compared exactly.
        sketch_size: Number of hashes kept per text.
        miss_chance: Maximum probability that the sketch filter rejects a pair at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be in (0, 1]"
            )
        if self.least_agreement < 1:
            raise ValueError(
                "the sketch is too small for this threshold and miss chance"
            )

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of shared hashes in a full union sketch, from the binomial tail."""
        k, p = self.sketch_size, self.threshold
        pmf = (comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k))
        return sum(tail <= self.miss_chance for tail in accumulate(pmf))

    def reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Return whether the given intersection and union sizes meet the Jaccard threshold."""
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return intersection * threshold.denominator >= union * threshold.numerator


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of each text's distinct shingle hashes, sorted ascending."""
    words = batches.split_words(texts)
    shingle_starts, hashes = words.shingles(shingle_words)
    values = hashes.view(np.int64)
    offsets = np.searchsorted(shingle_starts, words.offsets)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return np.searchsorted(distinct_indices, offsets), values[distinct_indices]


def _sketch(likeness: SimilarityConfig, texts: pa.Array) -> pa.Array:
    offsets, values = _shingle_sets(texts, likeness.shingle_words)
    set_sizes = np.diff(offsets)
    sketch_sizes = np.minimum(set_sizes, likeness.sketch_size)
    min_hashes = values[batches.concat_ranges(offsets[:-1], sketch_sizes)]
    return batches.to_struct_array(
        n_shingles=set_sizes,
        digest=np.diff(batches.counts_to_offsets(values)[offsets]),
        second_digest=np.diff(
            batches.counts_to_offsets(batches.mix(values).view(np.int64))[offsets]
        ),
        sketch=batches.to_list_array(
            batches.counts_to_offsets(sketch_sizes), min_hashes
        ),
    )


def _intersection_sizes(
    offsets: np.ndarray, values: np.ndarray, pairs: tiles.Pairs
) -> np.ndarray:
    """Return the intersection size of each pair of sets. Pairs must be sorted by left set."""
    left, right = pairs
    sizes = np.zeros(len(left), np.int64)
    if not len(values) or not len(left):
        return sizes
    vocabulary, codes = np.unique(values, return_inverse=True)
    left_ids, starts = np.unique(left, return_index=True)
    for left_id, pair_slice in zip(left_ids, map(slice, starts, [*starts[1:], None])):
        in_left = np.zeros(len(vocabulary), bool)
        in_left[codes[offsets[left_id] : offsets[left_id + 1]]] = True
        sizes[pair_slice] = np.diff(batches.counts_to_offsets(in_left[codes])[offsets])[
            right[pair_slice]
        ]
    return sizes


def _candidate_pairs(
    likeness: SimilarityConfig, tile: pa.Table
) -> Iterator[tiles.Pairs]:
    """Yield this tile's assigned pairs, except those already connected or too different in size."""
    for left, right, pair_mask in tiles.iter_pair_blocks(tile):
        components = tile["component"].to_numpy()
        sizes = tile["n_shingles"].to_numpy()
        pair_mask &= components[left, None] != components[right]
        pair_sizes = sizes[left, None], sizes[right]
        pair_mask &= likeness.reached(np.minimum(*pair_sizes), np.maximum(*pair_sizes))
        rows, columns = np.nonzero(pair_mask)
        left, right = left[rows], right[columns]
        is_new = (
            _intersection_sizes(
                *batches.flatten_list_array(tile["earlier_leaders"]), (left, right)
            )
            == 0
        )
        yield left[is_new], right[is_new]


def _filter_pairs_by_sketch(
    likeness: SimilarityConfig, tile: pa.Table
) -> Iterator[tiles.Pairs]:
    """Yield candidate pairs that share enough of the k smallest hashes in their sketches' union."""
    k = likeness.sketch_size
    for left, right in _candidate_pairs(likeness, tile):
        offsets, values = batches.flatten_list_array(tile["sketch"])
        ranks = np.full((len(tile), k), _PADDING, np.int32)
        ranks[np.arange(k) < np.diff(offsets)[:, None]] = np.unique(
            values, return_inverse=True
        )[1]
        merged = np.sort(np.hstack([ranks[left], ranks[right]]), axis=1)
        is_valid = merged != _PADDING
        is_duplicate = np.zeros_like(is_valid)
        is_duplicate[:, 1:] = (merged[:, 1:] == merged[:, :-1]) & is_valid[:, 1:]
        union_rank = np.cumsum(is_valid & ~is_duplicate, axis=1, dtype=np.int32)
        num_shared = np.count_nonzero(is_duplicate & (union_rank <= k), axis=1)
        passes_filter = num_shared * k >= likeness.least_agreement * np.minimum(
            union_rank[:, -1], k
        )
        yield left[passes_filter], right[passes_filter]


def _verify_pairs(likeness: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Verify a tile's pairs on full shingle sets and return high-to-low component merges."""
    offsets, values = _shingle_sets(
        tile["text"].combine_chunks(), likeness.shingle_words
    )
    sizes = np.diff(offsets)
    high = low = tile["component"].to_numpy()
    for left, right in _candidate_pairs(likeness, tile):
        overlap = _intersection_sizes(offsets, values, (left, right))
        is_match = (overlap > 0) & likeness.reached(
            overlap, sizes[left] + sizes[right] - overlap
        )
        low = tiles.min_component_labels(low, left[is_match], right[is_match])
    return pa.table({"high": high[high != low], "low": low[high != low]})


def _find_component_merges(
    members: DataFrame,
    settled: Column,
    nodes: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Compare members with the same ``leader`` and map each merged component to a ``low`` one."""
    row_weight = 1 / _BLOCK_NODES + col("n_shingles") / _BLOCK_SHINGLES
    tiling = tiles.TiledRows(members, ["leader"], row_weight, settled)
    with_sketches = tiling.rows.join(
        nodes.select(*_NODE_COLUMNS, "sketch"), _NODE_COLUMNS
    )
    candidates = materialize(
        tiling.screen(with_sketches, partial(_filter_pairs_by_sketch, likeness)).drop(
            "sketch"
        )
    )
    with_texts = candidates.join(
        build_bloom_filter(candidates.select("node"))(texts), "node"
    )
    return connected_components(
        tiling.per_tile(
            with_texts, partial(_verify_pairs, likeness), "high long, low long"
        )
    )


def _build_inverted_index(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Index nodes by their rarest shared hashes (``value``); ``own`` counts unshared hashes."""
    postings = nodes.select(*_NODE_COLUMNS, explode("sketch").alias("value"))
    hash_counts = materialize(postings.groupBy("value").count().filter("count > 1"))
    sketch_size = least("n_shingles", lit(likeness.sketch_size))
    min_overlap = ceil(sketch_size * likeness.least_agreement / likeness.sketch_size)
    prefix_length = greatest(size("shared") - min_overlap + 1, lit(0)).cast("int")
    return materialize(
        postings.join(hash_counts, "value")
        .groupBy(*_NODE_COLUMNS)
        .agg(sort_array(collect_list(struct("count", "value"))).alias("shared"))
        .select(
            *_NODE_COLUMNS,
            (sketch_size - size("shared")).alias("own"),
            explode(F.slice("shared.value", 1, prefix_length)).alias("value"),
        )
    )


def _build_neighbourhoods(postings: DataFrame) -> DataFrame:
    """Pair each ``leader`` with itself and the nodes in its posting lists, as singleton components.

    A list's leader is the node with the fewest unshared hashes, which is most likely the original.
    """
    leaders = materialize(
        postings.groupBy("value").agg(
            F.min(struct("own", *_NODE_COLUMNS)).alias("first")
        )
    )
    node_and_leader = array(
        struct(*_NODE_COLUMNS), struct("first.node", "first.n_shingles")
    )
    members = (
        postings.join(leaders, "value")
        .filter("node != first.node")
        .select(col("first.node").alias("leader"), inline(node_and_leader))
    )
    initial_columns = {
        "component": col("node"),
        "earlier_leaders": array().cast("array<bigint>"),
    }
    return materialize(members.distinct()).withColumns(initial_columns)


def _unresolved_neighbourhoods(
    neighbourhoods: DataFrame, merges: DataFrame
) -> DataFrame:
    """Return each leader's followers if they span multiple components, with the ``largest`` one.

    ``earlier_leaders`` ensures that a pair is only compared under its first common leader.
    """
    followers = neighbourhoods.filter("node != leader")
    members = materialize(tiles.relabel(followers, "component", merges))
    unresolved_leaders = (
        members.groupBy("leader", "component")
        .count()
        .groupBy("leader")
        .agg(
            F.max(struct("count", "component")).alias("top"),
            count("*").alias("components"),
        )
        .filter("components > 1")
        .select("leader", col("top.component").alias("largest"))
    )
    return materialize(
        members.join(prepare_lookup(unresolved_leaders), "leader")
        .groupBy(*_NODE_COLUMNS, "component")
        .agg(sort_array(collect_list(struct("leader", "largest"))).alias("followed"))
        .select("*", posexplode("followed").alias("place", "entry"))
        .withColumn("earlier_leaders", F.slice("followed.leader", 1, col("place")))
        .select("entry.*", *_NODE_COLUMNS, "component", "earlier_leaders")
    )


def near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    A text shorter than one shingle counts as a single shingle. Null texts and texts without words
    never match. Rows with a null id never match either: they are kept, with a null component.
    Rows that share an id are treated as one document and get the same result. Other columns are
    ignored, and empty input gives empty output.
    """
    texts = docs.select(col("doc_id").cast("bigint").alias("node"), "text")
    schema = (
        "n_shingles bigint, digest bigint, second_digest bigint, sketch array<bigint>"
    )
    sketches = expand_struct(
        texts, batches.map_texts(partial(_sketch, likeness), schema)
    )
    sketches = materialize_table(sketches.drop("text"), "sketches")

    fingerprint_columns = ["n_shingles", "digest", "second_digest"]
    nodes = (
        sketches.filter("node IS NOT NULL AND n_shingles > 0")
        .groupBy(*fingerprint_columns)
        .agg(F.min("node").alias("node"), first("sketch").alias("sketch"))
    )
    nodes = materialize_table(nodes, "distinct-sketches")

    neighbourhoods = _build_neighbourhoods(_build_inverted_index(nodes, likeness))
    find_merges = partial(
        _find_component_merges, nodes=nodes, texts=texts, likeness=likeness
    )
    leader_merges = find_merges(neighbourhoods, col("node") != col("leader"))
    follower_merges = find_merges(
        _unresolved_neighbourhoods(neighbourhoods, leader_merges),
        col("component") == col("largest"),
    )

    components = nodes.select(*fingerprint_columns, col("node").alias("component"))
    for merges in (leader_merges, follower_merges):
        components = tiles.relabel(components, "component", merges)
    component = when(col("node").isNotNull(), coalesce("component", "node"))
    doc_id = col("node").alias("doc_id")
    assignments = sketches.join(components, fingerprint_columns, "left")
    assignments = assignments.select(
        doc_id, "n_shingles", component.alias("component_id")
    )
    return tiles.with_dedup_flags(assignments, sketches.select(doc_id))


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that :func:`near_duplicates` keeps, with all their columns.

    Rows that share an id are deduplicated, keeping the one whose text sorts last.
    """
    flags_by_id = near_duplicates(docs, likeness).groupBy(
        col("doc_id").alias("judged_id")
    )
    duplicate_ids = flags_by_id.agg(
        bool_and("kept").alias("kept"), count("*").alias("rows")
    )
    duplicate_ids = prepare_lookup(
        duplicate_ids.filter("judged_id IS NOT NULL AND (NOT kept OR rows > 1)")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    join_condition = expr("doc_id = judged_id")
    deduplicated = rows.join(duplicate_ids, join_condition, "anti")
    repeated_ids = duplicate_ids.filter("kept")
    if not repeated_ids.isEmpty():
        rows_by_id = rows.join(repeated_ids, join_condition, "semi").groupBy("doc_id")
        deduplicated = deduplicated.union(
            rows_by_id.agg(max_by("row", struct("row.text")))
        )
    return deduplicated.select("row.*")

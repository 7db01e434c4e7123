"""Tests for splitting and hashing words within a task, and for partitioning rows into tiles."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, lit

from reprobe.llm import batches, tiles
from tests.llm.corpus import EDGE_CASE_TEXTS, words


def test_hashes_match_iff_words_match():
    texts = [
        "skipped",
        *EDGE_CASE_TEXTS,
        "a a\x00 12345678 123456789 12345678abcdefgh abcdefgh12345678",
    ]
    actual = batches.split_words(pa.array(texts)[1:])
    expected = [words(text, lower=True) for text in texts[1:]]
    assert np.diff(actual.offsets).tolist() == [
        len(doc_words) for doc_words in expected
    ]
    all_words = sum(expected, [])
    hashes = actual.hashes.tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


def test_chunks_cover_each_text_exactly_once():
    texts = pa.array(EDGE_CASE_TEXTS)
    chunks = [
        texts[chunk_slice] for chunk_slice in batches.iter_chunk_slices(texts, size=10)
    ]
    assert len(chunks) > 3
    assert pa.concat_arrays(chunks) == texts


def test_each_pair_is_compared_once_unless_both_rows_are_resolved(spark, monkeypatch):
    monkeypatch.setattr(tiles, "_PAIRS_AT_ONCE", 20)
    df = spark.range(60).selectExpr("id AS node", "0 AS part")
    tiling = tiles.TiledRows(df, ["part"], lit(1 / 8), col("node") >= 20)
    pair_counts = Counter()
    for _, tile in tiling.rows.toPandas().groupby(["left_block", "right_block"]):
        nodes = tile["node"].to_numpy()
        for left, right, pair_mask in tiles.iter_pair_blocks(
            pa.Table.from_pandas(tile)
        ):
            pair_counts.update(
                frozenset((nodes[left[i]], nodes[right[j]]))
                for i, j in zip(*pair_mask.nonzero())
            )
    assert pair_counts == Counter(
        frozenset(pair) for pair in combinations(range(60), 2) if min(pair) < 20
    )


def test_min_label_propagates_along_chain():
    chain = np.random.default_rng(0).permutation(200)
    labels = tiles.min_component_labels(np.arange(201) + 7, chain[:-1], chain[1:])
    assert labels.tolist() == [7] * 200 + [207]

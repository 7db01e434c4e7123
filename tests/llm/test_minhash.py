"""Test MinHash near-duplicate detection against brute-force pairwise comparison."""

import random

import pytest

from reprobe.llm import minhash, queries
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    generate_text,
    make_documents_table,
    write_corpus,
)
from tests.support import assert_results_equal, collect_sorted_rows


def apply_random_edits(text, seed, num_edits):
    rng, tokens = random.Random(seed), text.split()
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = f"edit{seed}"
    return " ".join(tokens)


def make_edge_cases():
    """Generate many exact duplicates, near misses, a long chain, boilerplate and borderline pairs."""
    texts = [
        *EDGE_CASE_TEXTS,
        apply_random_edits(EDGE_CASE_TEXTS[-1], 0, 100),
        *[generate_text(1)] * 150,
    ]
    texts += [
        apply_random_edits(generate_text(2), seed, seed % 6) for seed in range(120)
    ]
    # These don't match the original, but each has a near-duplicate only the second pass can find.
    near_misses = [
        apply_random_edits(generate_text(2), seed, 5) for seed in range(200, 220)
    ]
    texts += near_misses + [f"{text} more" for text in near_misses]
    texts += [
        " ".join(generate_text(3, 400).split()[start : start + 100])
        for start in range(0, 300, 6)
    ]
    texts += [
        f"{generate_text(4, 60)} {generate_text(seed, seed % 40)}"
        for seed in range(1000, 1080)
    ]
    tokens = [f"n{n}" for n in range(102)]
    texts += [" ".join(tokens), " ".join(tokens[:87]), " ".join(tokens[16:])]
    random.Random(0).shuffle(texts)
    return texts


def test_edge_cases_match_brute_force_across_many_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(minhash, "_BLOCK_NODES", 16)
    data_dir = write_corpus(tmp_path, documents=make_documents_table(make_edge_cases()))
    expected = run_reference_sql(data_dir, "documents", "text_duplicates")
    assert_results_equal(queries.text_duplicates(spark, data_dir), expected)


def test_sample_corpus_matches_brute_force_without_broadcasts(cramped_spark, data_root):
    expected = run_reference_sql(f"{data_root}/sf0.01", "documents", "text_duplicates")
    assert_results_equal(
        queries.text_duplicates(cramped_spark, f"{data_root}/sf0.01"), expected
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    docs = corpus.make_edge_case_documents(spark)
    deduplicated = minhash.drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    ids = [doc_id for (doc_id,) in collect_sorted_rows(deduplicated, "doc_id")]
    assert ids == [None, None, 0, 1, 2, 3, 4, 6, 7, 8, 9, 50]


def test_config_allows_for_estimation_error_and_rejects_small_sketches():
    assert 32 < minhash.SimilarityConfig(3, 0.85).least_agreement < 42
    assert minhash.SimilarityConfig(threshold=1).least_agreement == 64
    with pytest.raises(ValueError, match="too small"):
        minhash.SimilarityConfig(sketch_size=4)


def test_different_texts_with_same_id_merge_their_components(spark):
    seeds_by_id = {
        1: [1],
        2: [2],
        3: [3],
        5: [1, 5],
        6: [2, 3],
        8: [8],
        9: [5],
        None: [1, 8],
    }
    ids, texts = zip(
        *(
            (doc_id, generate_text(seed))
            for doc_id, seeds in seeds_by_id.items()
            for seed in seeds
        )
    )
    result = minhash.near_duplicates(corpus.documents(spark, texts, ids))
    components = {None: None, 1: 1, 2: 2, 3: 2, 5: 1, 6: 2, 8: 8, 9: 1}
    expected = [
        (doc_id, min_id, doc_id == min_id)
        for doc_id, min_id in components.items()
        for _ in seeds_by_id[doc_id]
    ]
    assert collect_sorted_rows(result, "doc_id", "component_id", "kept") == expected

"""Test language model scores and the count filter against exact n-gram counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from reprobe.llm import count_filter, language_model, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    words,
)
from tests.support import collect_records, collect_sorted_rows

END = None


class ReferenceModel:
    """Dictionary-based bigram model that applies the same smoothing to exact counts."""

    def __init__(self, texts, floor):
        tokens = [token for text in texts for token in (*words(text, lower=True), END)]
        self.counts, self.floor = Counter(tokens), floor
        self.mass = len(tokens) + len(self.counts) + 1
        self.bigrams = {
            k: n for k, n in Counter(zip([END, *tokens], tokens)).items() if n >= floor
        }
        self.held, self.escape = Counter(), Counter(self.counts)
        for (context, _), count in self.bigrams.items():
            self.held[context] += count
            self.escape[context] -= count - 1

    def scores(self, text):
        tokens, score = [*words(text, lower=True), END], 0
        for context, token in zip([END, *tokens], tokens):
            unigram_prob = (
                self.counts[token] * (self.counts[token] >= self.floor) + 1
            ) / self.mass
            escape = max(self.escape[context], self.floor)
            bigram_count = self.bigrams.get((context, token), 0)
            score += math.log10(
                (bigram_count + escape * unigram_prob) / (self.held[context] + escape)
            )
        base_score = sum(
            math.log10((self.counts[token] + 1) / self.mass) for token in tokens
        )
        return (
            len(tokens),
            sum(token in self.counts for token in tokens),
            base_score,
            score,
        )


def score_error(row, expected):
    """Assert that a row matches the reference within tolerance and return its absolute score error."""
    assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
        expected[:3], rel=1e-12
    )
    # Quantisation error accumulates when a text repeats the same bigram.
    assert row.score == pytest.approx(
        expected[3], abs=row.n_tokens * math.log10(2) / 2 + 2
    )
    return abs(row.score - expected[3])


def test_count_filter_returns_quantised_counts_and_zero_for_missing_keys(spark):
    counts = spark.range(40_000).selectExpr(
        "xxhash64(id) AS key", "3 + id * id % 1000 AS count"
    )
    built_filter, _ = count_filter.build_count_filter(
        counts, floor=3, max_bytes=1 << 20
    )
    keys, exact_counts = (column.to_numpy() for column in counts.toArrow().columns)
    actual = built_filter.counts(keys)
    expected = built_filter.layout.means[np.log2(exact_counts // 3).astype(int) + 1]
    assert len(built_filter.segments) > 1
    assert expected.sum() == pytest.approx(exact_counts.sum())
    assert (actual >= expected).all()
    assert (actual > expected).mean() < 0.01
    assert (built_filter.counts(keys + 1) > 0).mean() < 0.01


def test_query_matches_reference_and_beats_baseline_on_held_out_texts(spark, data_root):
    texts = dict(
        collect_sorted_rows(
            pq.read_table(f"{data_root}/sf0.001/documents.parquet"), "doc_id", "text"
        )
    )
    held_out = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out], floor=2
    )
    scored = collect_records(
        queries.language_model_scores(spark, f"{data_root}/sf0.001")
    )
    assert sorted(row.doc_id for row in scored) == sorted(texts)
    for row in scored:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out,
            reference.counts.total(),
        )
    errors = [score_error(row, reference.scores(texts[row.doc_id])) for row in scored]
    assert sum(errors) < -0.015 * sum(row.score for row in scored)
    assert sum(row.score - row.base_score for row in scored if row.held_out) > 0


@pytest.mark.parametrize("filter_bytes", [8, 6000])
def test_small_size_limits_preserve_counts_for_edge_case_rows(spark, filter_bytes):
    docs = make_edge_case_documents(spark)
    model = language_model.fit_language_model(
        docs, max_filter_bytes=filter_bytes, max_frequent=50
    )
    assert model.overflow is not None
    assert model.ngrams.segments.nbytes <= filter_bytes
    assert len(model.frequent[0]) <= 50
    reference = ReferenceModel([text for _, text in EDGE_CASE_ROWS], floor=2)
    scored = sorted(
        collect_records(language_model.score_texts(docs, model)),
        key=lambda row: row[1:],
    )
    expected = sorted(reference.scores(text) for _, text in EDGE_CASE_ROWS)
    errors = [
        score_error(row, expected_row)
        for row, expected_row in zip(scored, expected, strict=True)
    ]
    assert sum(errors) < -0.015 * sum(row.score for row in scored)


@pytest.mark.parametrize(
    ("segment_bytes", "broadcast_share"), [(8, 0.05), (1 << 14, 0.6)]
)
def test_broadcast_size_limit_does_not_change_scores(
    spark, data_root, monkeypatch, segment_bytes, broadcast_share
):
    """Cover small segments (some are empty) and large ones (few enough to be replicated)."""
    monkeypatch.setattr(count_filter, "SEGMENT_BYTES", segment_bytes)
    monkeypatch.setattr(language_model, "_ASKING_BYTES", 1000)
    docs = queries.read_corpus_table(spark, f"{data_root}/sf0.001").repartition(3)
    train_docs = docs.filter("doc_id % 4 > 0")
    default_model = language_model.fit_language_model(train_docs)
    max_bytes = int(default_model.ngrams.segments.nbytes * broadcast_share)
    capped_model = language_model.fit_language_model(
        train_docs, max_filter_bytes=max_bytes
    )
    assert default_model.overflow is None
    assert 0 < capped_model.ngrams.segments.nbytes <= max_bytes
    expected, actual = (
        collect_sorted_rows(language_model.score_texts(docs, model))
        for model in (default_model, capped_model)
    )
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-12)
    assert language_model.score_texts(documents(spark, []), capped_model).isEmpty()


def test_repeated_word_bigram_does_not_collide_with_unigram(spark):
    model = language_model.fit_language_model(documents(spark, ["tick tock " * 500]))
    scored = language_model.score_texts(
        documents(spark, ["tick tock " * 9, "tick " * 18]), model
    )
    (_, alternating_score), (_, repeated_score) = collect_sorted_rows(
        scored, "doc_id", "score"
    )
    assert repeated_score < alternating_score - 30


def test_model_fitted_on_empty_corpus_returns_zero_log_probability(spark):
    model = language_model.fit_language_model(documents(spark, []))
    scored = language_model.score_texts(
        documents(spark, [None, generate_text(1, 4)]), model
    )
    assert collect_sorted_rows(scored) == [(0, 1, 0, 0.0, 0.0), (1, 5, 0, 0.0, 0.0)]
    assert language_model.score_texts(documents(spark, []), model).isEmpty()

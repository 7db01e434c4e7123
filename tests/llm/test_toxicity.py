"""Test Kneser-Ney smoothing against its formula, and toxicity scores against held-out labels."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from reprobe.llm import queries, toxicity
from tests.llm.corpus import (
    documents,
    make_labels_table,
    make_edge_case_documents,
    generate_text,
    make_documents_table,
    write_corpus,
)
from tests.support import collect_records, collect_sorted_rows

# "grumf" with any suffix is a synthetic toxic word used for testing.
TOXIC_LABELS = [int(n % 5 == 0) for n in range(300)]
TEXTS = [
    f"{generate_text(n, 30)} {f'grumf{n % 40}!' * is_toxic} {generate_text(-n, 30)}"
    for n, is_toxic in enumerate(TOXIC_LABELS)
]


def test_class_distributions_sum_to_one_and_back_off_to_shared_counts():
    counts = np.array(
        [[[5, 1, 0], [2, 0, 0], [0, 0, 0]], [[1, 0, 3], [0, 0, 0], [3, 0, 1]]]
    )
    non_toxic_probs, toxic_probs = toxicity.kneser_ney(counts)
    assert np.array([non_toxic_probs, toxic_probs]).sum(axis=2) == pytest.approx(1)
    shared_probs = np.array([4, 2, 3]) / 9
    discount_mass = 2 * 0.75
    continuation_probs = (np.array([1.25, 0.25, 0]) + discount_mass * shared_probs) / 3
    assert non_toxic_probs[2] == pytest.approx(continuation_probs)
    assert non_toxic_probs[0] == pytest.approx(
        (np.array([4.25, 0.25, 0]) + discount_mass * continuation_probs) / 6
    )


def test_held_out_predictions_meet_precision_and_recall_thresholds(spark, data_root):
    labels = dict(
        collect_sorted_rows(
            pq.read_table(f"{data_root}/sf0.01/labels.parquet"), "doc_id", "toxic"
        )
    )
    scored = collect_records(queries.toxicity_scores(spark, f"{data_root}/sf0.01"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scored if row.held_out
    )
    assert confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
    assert confusion_matrix[1, 1] >= 10 * confusion_matrix[0, 1]


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    flipped_labels = [
        is_toxic ^ (zlib.crc32(b"%d" % n) % 3 == 1)
        for n, is_toxic in enumerate(TOXIC_LABELS)
    ]
    scores = []
    for labels in (TOXIC_LABELS, flipped_labels):
        tables = {
            "documents": make_documents_table(TEXTS),
            "labels": make_labels_table("toxic", labels),
        }
        scores.append(
            collect_sorted_rows(
                queries.toxicity_scores(spark, write_corpus(tmp_path, **tables))
            )
        )
    assert scores[0] == scores[1]
    assert [predicted for *_, predicted, _ in scores[0]] == TOXIC_LABELS


def test_unseen_toxic_word_backs_off_to_stem_and_edge_case_rows_score_low(spark):
    labels = spark.createDataFrame(make_labels_table("toxic", [*TOXIC_LABELS, None]))
    model = toxicity.fit_toxicity(documents(spark, [*TEXTS, None]), labels)
    unseen_docs = documents(
        spark, [f"{generate_text(7, 40)} GRUMFKIN, {generate_text(8, 20)}"]
    )
    assert toxicity.score_toxicity(unseen_docs, model).first().score > 0.9
    scored = collect_records(
        toxicity.score_toxicity(make_edge_case_documents(spark), model).select(
            "text", "score"
        )
    )
    assert all(0 <= row.score < 0.1 for row in scored)
    assert {row.score for row in scored if not row.text} == {0}


def test_model_fitted_on_empty_corpus_returns_neutral_scores(spark):
    empty_docs = documents(spark, [])
    model = toxicity.fit_toxicity(
        empty_docs, spark.createDataFrame(make_labels_table("toxic", []))
    )
    scored = toxicity.score_toxicity(documents(spark, TEXTS), model)
    assert set(collect_sorted_rows(scored, "score")) == {(0.5,)}
    assert toxicity.score_toxicity(empty_docs, model).isEmpty()

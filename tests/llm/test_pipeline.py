"""Test that each pipeline stage transforms the output of the previous stage."""

import pytest

import corpus_pipeline
from reprobe.sources.workspace import materialize_table
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_labels_table,
    generate_text,
    make_documents_table,
    write_corpus,
)
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("tokenizer_dir", "no_retraining")

GOOD = [generate_text(seed) for seed in range(100, 300)]
# Deliberately corrupted texts and a synthetic email address.
LOW_QUALITY_TEXTS = [generate_text(seed).replace(" ", "### ") for seed in range(20)]
PII_TEXT = f"{generate_text(400)} ada.9@example.com {generate_text(401)}"
DUPLICATE_TEXTS = [GOOD[0], f"{GOOD[1]} and a little more"]


def test_each_stage_produces_expected_output(spark, tmp_path):
    labels = make_labels_table("quality", [None] * 60 + [1] * 200 + [0] * 12)
    data_dir = write_corpus(tmp_path, labels=labels)
    ids, texts = zip(
        *EDGE_CASE_ROWS,
        *enumerate([*GOOD, *LOW_QUALITY_TEXTS, PII_TEXT, *DUPLICATE_TEXTS], start=60),
    )
    outputs = [corpus.with_conflicting_columns(corpus.documents(spark, texts, ids))]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(materialize_table(stage(spark, outputs[-1], data_dir), name))
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])

    stage_rows = [
        collect_sorted_rows(output, "doc_id", "text", "n_chars")
        for output in outputs[1:-1]
    ]
    filtered_ids, deduplicated_ids, _, sampled_ids = (
        [row[0] for row in rows] for rows in stage_rows
    )
    assert filtered_ids == [None, 9, 50, 50, *range(60, 260), 280, 281, 282]
    assert deduplicated_ids == [None, 9, 50, *range(60, 260), 280]
    redacted_text = PII_TEXT.replace("ada.9@example.com", "[EMAIL]")
    assert stage_rows[2] == [
        *stage_rows[1][:-1],
        (280, redacted_text, len(redacted_text)),
    ]
    assert set(stage_rows[3]) < set(stage_rows[2]) and len(sampled_ids) > 60
    encoded = collect_sorted_rows(outputs[-1], "doc_id", "sample", "round_trip")
    assert encoded == [
        (doc_id, sample, True) for doc_id in sampled_ids for sample in range(3)
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        documents=make_documents_table([]),
        labels=make_labels_table("quality", []),
    )
    assert corpus_pipeline.run(spark, data_dir).isEmpty()

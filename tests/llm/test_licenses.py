"""Test detection of exact, edited and repeated license notices and their spans."""

import random

import numpy as np
import pytest

from reprobe.llm import licenses, queries
from reprobe.llm.license_texts import TEMPLATES
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    make_documents_table,
    write_corpus,
)
from tests.support import collect_sorted_rows


def matches(spark, texts):
    scanned = licenses.scan_licenses(documents(spark, texts)).orderBy("doc_id")
    return [row.licenses for row in scanned.collect()]


def test_detects_each_template_with_correct_span(spark):
    texts = [
        f"😀 {generate_text(n, 30)}\n{text}\n{generate_text(n, 9)}"
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    for (name, template), text, (match,) in zip(
        TEMPLATES, texts, matches(spark, texts)
    ):
        assert (match.license, match.coverage) == (name, 1.0)
        assert text[match.start : match.end] == template.rstrip(".")


def test_edits_reduce_coverage_and_fragments_are_ignored(spark):
    tokens = next(text for name, text in TEMPLATES if name == "ISC").split()
    edited_text = "\n".join(
        [*tokens[:9], "and", "more", *tokens[9:20], *tokens[23:]]
    ).upper()
    long_text = f"{generate_text(1, 30_000)} All rights reserved. {generate_text(2)} all RIGHTS, reserved"
    (edited_match,), fragment_matches, repeated_matches = matches(
        spark, [edited_text, " ".join(tokens[:12]), long_text]
    )
    assert (edited_match.license, edited_match.coverage) == (
        "ISC",
        pytest.approx(31 / 34),
    )
    assert fragment_matches == []
    assert [long_text[match.start : match.end] for match in repeated_matches] == [
        "All rights reserved",
        long_text[-20:],
    ]


def test_wide_band_alignment_matches_full_smith_waterman_score():
    rng = random.Random(2)
    for _ in range(200):
        template = rng.choices(range(4), k=8)
        text = rng.choices(range(4), k=14)
        scores = np.zeros((9, 15), int)
        for i, j in np.ndindex(8, 14):
            match_score = 2 if template[i] == text[j] else -1
            scores[i + 1, j + 1] = max(
                0,
                scores[i, j] + match_score,
                scores[i, j + 1] - 1,
                scores[i + 1, j] - 1,
            )
        assert licenses.align(template, text, range(-8, 14)).score == scores.max()


def test_winnowing_selects_a_fingerprint_in_every_window():
    positions = licenses.winnow(np.random.default_rng(3).integers(0, 50, 500))
    assert np.diff([-1, *positions, 500]).max() <= licenses.WINNOW_WINDOW
    assert len(positions) < 400


def test_edge_case_rows_and_empty_input_have_no_matches(spark):
    scanned = licenses.scan_licenses(make_edge_case_documents(spark))
    assert collect_sorted_rows(scanned, "licenses", "a.b") == [([], "?")] * len(
        EDGE_CASE_ROWS
    )
    assert matches(spark, []) == []


def test_query_returns_license_spans(spark, tmp_path):
    texts = [None, "é Released under the MIT License.\nLicensed under CC BY-NC 4.1"]
    result = queries.license_matches(
        spark, write_corpus(tmp_path, documents=make_documents_table(texts))
    )
    assert collect_sorted_rows(result) == [
        (0, 0, None, None, ""),
        (1, 2, "MIT", 1.0, "MIT:2:32,CC-BY-NC-4.0:34:59"),
    ]

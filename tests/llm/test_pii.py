"""Test PII patterns against reference regexes, and the semi-CRF against brute force and unseen lines.

All addresses, numbers, keys and names here are synthetic test data.
"""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from reprobe.llm import pii, queries, semi_crf
from reprobe.llm.pii_examples import generate_synthetic_examples, made_up_line
from reprobe.llm.pii_patterns import PATTERNS, find_pattern_spans
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    make_documents_table,
    write_corpus,
)
from tests.support import collect_sorted_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_linear_time_patterns_match_reference_regexes():
    rng, seen_kinds = random.Random(0), set()
    parts = [
        "a",
        "@",
        "@b.c",
        ".",
        ".1",
        "_",
        "-",
        " ",
        "+",
        "(",
        "0",
        "25",
        "256",
        "4242",
        "é",
    ]
    for _ in range(5000):
        text = "".join(rng.choices(parts, [rng.random() ** 3 for _ in parts], k=25))
        expected = [
            (kind, *match.span())
            for kind, pattern in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, text)
            if PATTERNS[kind][1](match[0])
        ]
        assert list(find_pattern_spans(text)) == expected
        seen_kinds.update(kind for kind, *_ in expected)
    assert seen_kinds == set(PATTERNS)


def test_invalid_matches_are_dropped_without_retry():
    text = "256.1.1.1.1, 4242424242424241, 4242 4242 4242 4242, +1 234 5678, 0001.2.3.4"
    matches = [text[start:end] for _, start, end in find_pattern_spans(text)]
    assert matches == ["0001.2.3.4", "4242 4242 4242 4242"]


def test_viterbi_and_expected_counts_match_brute_force():
    rng = np.random.default_rng(1)
    bounds = np.array([(0, 1), (0, 2), (1, 2), (1, 4), (2, 4), (5, 6)])
    for _ in range(5):
        scores = rng.normal(size=(6, 2))
        transitions = rng.normal(size=(3, 3))
        transitions[0, 0], path_stats = 0, {}
        for kinds in product(range(3), repeat=6):
            entities = [
                (*bounds[n].tolist(), kind) for n, kind in enumerate(kinds) if kind
            ]
            if all(left[1] <= right[0] for left, right in zip(entities, entities[1:])):
                span_counts, transition_counts = semi_crf.observed_counts(
                    bounds, entities, 2
                )
                weight = np.exp(
                    (span_counts * scores).sum()
                    + (transition_counts * transitions).sum()
                )
                path_stats[tuple(entities)] = (
                    weight,
                    weight * span_counts,
                    weight * transition_counts,
                )
        best_path = max(path_stats, key=lambda entities: path_stats[entities][0])
        assert tuple(semi_crf.viterbi_decode(bounds, scores, transitions)) == best_path
        weight, *weighted_sums = map(sum, zip(*path_stats.values()))
        for actual, weighted_sum in zip(
            semi_crf.expected_counts(bounds, scores, transitions), weighted_sums
        ):
            assert actual == pytest.approx(weighted_sum / weight)


def test_tagger_predicts_exact_spans_on_unseen_synthetic_lines(tagger):
    lines = [made_up_line(seed) for seed in range(10**6, 10**6 + 400)]
    assert (
        sum(pii.predict_spans(text, tagger) == spans for text, spans in lines)
        >= 0.97 * 400
    )


def test_tagger_alone_recalls_regex_matches_in_corpus(tagger, data_root):
    texts = pq.read_table(f"{data_root}/sf0.01/documents.parquet")["text"].to_pylist()
    lines = [
        line for text in texts for line in text.splitlines() if re.search("[0-9]", line)
    ]
    detected = [
        any(
            kind == span[0] and end == span[2]
            for span in pii.predict_spans(line, tagger)
        )
        for line in lines
        for kind, _, end in find_pattern_spans(line)
    ]
    assert sum(detected) >= 0.95 * len(detected) > 30


def test_redacts_pii_missed_by_patterns_and_preserves_non_pii_numbers(spark, tagger):
    expected_redactions = {
        "Ring me on (212) 555-0147 today.": "Ring me on [PHONE] today.",
        "write to jo [at] example [dot] org or zoë.9@example.com": "write to [EMAIL] or [EMAIL]",
        "ask Dr. Ada Quill, who lives at 12 Elm Street.": "ask [PERSON], who lives at [ADDRESS].",
        "GB82 WEST 1234 5698 7654 32 or DE89 3704 0044 0532 0130 00": "[ACCOUNT] or [ACCOUNT]",
        'token = "00112233445566778899aabbccddeeff00112233"': 'token = "[SECRET]"',
        "both 4242424242424242 5555555555554444\n😀 10.0.0.1": "both [CARD] [CARD]\n😀 [IP]",
    }
    non_pii_texts = [
        " ".join(map(str, range(120))),
        "Version 2.0 came out on 2024-03-01 at 10:30:00 and cost $1,299.50, up 15%.",
        "Order 4242424242424241 is in commit 00112233445566778899aabbccddeeff00112233.",
    ]
    redacted = pii.redact(
        documents(spark, [*expected_redactions, *non_pii_texts]), tagger
    )
    assert collect_sorted_rows(redacted, "doc_id", "text") == list(
        enumerate([*expected_redactions.values(), *non_pii_texts])
    )


def test_edge_case_rows_are_unchanged(spark, tagger):
    docs = make_edge_case_documents(spark)
    assert collect_sorted_rows(pii.redact(docs, tagger)) == collect_sorted_rows(docs)
    assert collect_sorted_rows(pii.find_personal_data(docs, tagger), "spans") == [
        ([],)
    ] * len(EDGE_CASE_ROWS)
    assert pii.find_personal_data(docs.limit(0), tagger).isEmpty()


def test_redacts_only_pattern_matches_with_untrained_tagger(spark):
    untrained_tagger = pii.fit_tagger(generate_synthetic_examples(spark, 0))
    redacted = pii.redact(documents(spark, ["a@b.c (212) 555-0147"]), untrained_tagger)
    assert collect_sorted_rows(redacted, "text") == [("[EMAIL] (212) 555-0147",)]


def test_query_detects_pii_at_end_of_long_text(spark, tmp_path, no_retraining):
    texts = [
        None,
        f"{generate_text(1, 30_000)} {'9' * 50_000} and 10.0.0.1 or a@b.org, (212) 555-0147",
    ]
    result = queries.personal_data(
        spark, write_corpus(tmp_path, documents=make_documents_table(texts))
    )
    end = len(texts[1])
    pattern_spans = f"email:{end - 23}:{end - 16},ip:{end - 35}:{end - 27}"
    digest = hashlib.sha256(pattern_spans.encode()).hexdigest()
    assert collect_sorted_rows(result) == [
        (0, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
        (1, 1, 1, 0, 0, digest, f"{pattern_spans},phone:{end - 14}:{end}"),
    ]

"""Test text statistics against brute force, and learned rules against held-out labels."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from reprobe.llm import quality_rules, queries
from reprobe.llm.quality_rules import FEATURES, Condition
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_labels_table,
    make_edge_case_documents,
    generate_text,
    words,
)
from tests.support import collect_records, collect_sorted_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_stats(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return (*counts, len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens))


def test_computes_statistics_for_edge_case_rows(spark):
    result = quality_rules.evaluate_quality(make_edge_case_documents(spark), [])
    assert collect_sorted_rows(result, *COUNT_COLUMNS, "base_failed") == sorted(
        compute_expected_stats(t) for _, t in EDGE_CASE_ROWS
    )


def test_query_computes_correct_counts_without_python_udfs(spark, data_root, capsys):
    result = queries.quality_verdicts(spark, f"{data_root}/sf0.001")
    docs = collect_records(pq.read_table(f"{data_root}/sf0.001/documents.parquet"))
    expected = sorted((doc.doc_id, *compute_expected_stats(doc.text)) for doc in docs)
    assert (
        collect_sorted_rows(result, "doc_id", *COUNT_COLUMNS, "base_failed") == expected
    )
    result.filter("kept").explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count("array_remove") == 1


def test_learned_rules_generalise_to_held_out_labels(spark, data_root):
    docs, labels = (
        queries.read_corpus_table(spark, f"{data_root}/sf0.01", name)
        for name in ("documents", "labels")
    )
    rules = quality_rules.learn_rules(docs, labels.filter("doc_id % 2 = 0"))
    held_out = quality_rules.evaluate_quality(
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), rules
    )
    confusion_matrix = Counter(
        collect_sorted_rows(held_out.filter("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[0, False] >= 5
    assert confusion_matrix[0, True] + confusion_matrix[1, False] <= 2


def test_sequential_covering_learns_conjunction_and_prunes_noise():
    rng = np.random.default_rng(1)
    examples = np.zeros(3000, [*((name, float) for name in FEATURES), ("bad", bool)])
    for name in FEATURES:
        examples[name] = rng.random(3000)
    is_short_uppercase = (examples["capital_share"] > 0.6) & (
        examples["n_words"] <= 0.5
    )
    examples["bad"] = (is_short_uppercase | (examples["symbols_per_word"] > 0.9)) ^ (
        rng.random(3000) < 0.03
    )
    rules = quality_rules.run_sequential_covering(examples)
    actual = {
        frozenset((c.feature, c.above, round(c.threshold, 1)) for c in rule)
        for rule in rules
    }
    assert actual == {
        frozenset({("capital_share", True, 0.6), ("n_words", False, 0.5)}),
        frozenset({("symbols_per_word", True, 0.9)}),
    }


def test_reports_first_matching_rule(spark):
    rules = [
        (Condition("capital_share", True, 0.5),),
        (Condition("n_words", False, 100),),
    ]
    texts = [generate_text(1, 60).upper(), generate_text(2, 100), generate_text(3, 101)]
    actual = collect_sorted_rows(
        quality_rules.evaluate_quality(documents(spark, texts), rules), "doc_id", "rule"
    )
    assert actual == [(0, "capital_share > 0.5"), (1, "n_words <= 100"), (2, None)]


def test_learns_no_rules_without_both_classes(spark):
    for docs, values in (
        (documents(spark, []), [0, 1]),
        (make_edge_case_documents(spark), [0, None, 0, 0]),
    ):
        labels = spark.createDataFrame(make_labels_table("quality", values))
        assert quality_rules.learn_rules(docs, labels) == []


def test_filtering_preserves_input_columns(spark):
    docs = make_edge_case_documents(spark)
    filtered = quality_rules.filter_by_quality(docs, [])
    assert filtered.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered, "doc_id", "kept") == [
        (None, "?"),
        (9, "?"),
        (50, "?"),
        (50, "?"),
    ]

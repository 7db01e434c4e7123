"""Quality filtering with a decision list learned from labelled documents.

Statistics and rules are evaluated as native Spark expressions. The list is fitted on a bounded
sample by sequential covering with incremental reduced-error pruning (Fuernkranz and Widmer, 1994).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reprobe.llm.columns import (
    sample_labelled_texts,
    bind_once,
    unique_column_name,
    text_or_empty,
    expand_struct,
    split_on_whitespace,
)

# Features available to rules, as SQL expressions over the :func:`with_text_statistics` columns.
FEATURES = {
    "n_words": "double(n_words)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
}

_WINDOW_WORDS = 3
_POSITION_MASK = (1 << 32) - 1
_PRUNING_STRIDE = 3
_MIN_SUPPORT = 2
_MIN_PRECISION = 0.8


def _adjacent_duplicates(
    sorted_array: Column, equals: Callable[[Column, Column], Column]
) -> Column:
    """Return the elements of a sorted array that match an adjacent element under ``equals``."""

    def is_duplicate(item: Column, index: Column) -> Column:
        return equals(item, get(sorted_array, index - 1)) | equals(
            item, get(sorted_array, index + 1)
        )

    return F.filter(sorted_array, is_duplicate)


def _sorted_windows(words: Column) -> Column:
    """Return one key per window (hash in the high bits, offset in the low), sorted to group duplicates."""

    def encode_window(offset: Column) -> Column:
        content = (get(words, offset + i).cast("binary") for i in range(_WINDOW_WORDS))
        return shiftleft(xxhash64(*content), 32) + offset

    window_count = greatest(size(words) - _WINDOW_WORDS + 1, lit(1))
    return sort_array(transform(sequence(lit(0), window_count - 1), encode_window))


def _count_repeated_words(words: Column, windows: Column) -> Column:
    """Count the words in repeated windows. Text is compared only for windows that share a hash."""

    def decode_window(key: Column) -> Column:
        offset = key.bitwiseAND(_POSITION_MASK).cast("int")
        content = concat_ws(" ", F.slice(words, offset + 1, _WINDOW_WORDS))
        return struct(content.alias("content"), offset.alias("place"))

    def find_duplicate_offsets(sorted_candidates: Column) -> Column:
        return _adjacent_duplicates(
            sorted_candidates, lambda a, b: a["content"] == b["content"]
        )["place"]

    def get_word_offsets(start: Column) -> Column:
        return array(*(start + i for i in range(_WINDOW_WORDS)))

    candidates = _adjacent_duplicates(
        windows, lambda a, b: shiftright(a.bitwiseXOR(b), 32) == 0
    )
    starts = bind_once(
        sort_array(transform(candidates, decode_window)), find_duplicate_offsets
    )
    return size(array_distinct(flatten(transform(starts, get_word_offsets))))


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add count columns computed over each full text. All are 0 for null or empty text.

    The columns are ``n_words`` (words split on ASCII whitespace), ``word_chars`` (code points in
    words), ``n_symbols`` (characters in ``#*$%&|<>``), ``n_capitals`` (A to Z), ``n_lines``
    (non-blank lines), ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and
    ``n_repeat_words`` (words in a three-word window that occurs more than once).
    """
    text = text_or_empty()
    temp_columns = [
        unique_column_name(docs, name) for name in ("words", "lines", "windows")
    ]
    words, lines, windows = map(col, temp_columns)

    def has_word(line: Column) -> Column:
        return line.rlike(r"[^\x20\x09-\x0D]")

    counts = {
        "n_words": size(words),
        "word_chars": F.length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words, windows),
        "n_capitals": regexp_count(text, lit("[A-Z]")),
        "n_lines": size(lines),
    }
    temp_exprs = (
        split_on_whitespace(text),
        F.filter(split(text, "\n"), has_word),
        _sorted_windows(words),
    )
    for name, expr in zip(temp_columns, temp_exprs):
        docs = docs.withColumn(name, expr)
    stats = struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )
    return expand_struct(docs, stats).drop(*temp_columns)


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"

    def column(self) -> Column:
        """Return the predicate as an expression over the :func:`with_text_statistics` columns."""
        exceeds = F.expr(FEATURES[self.feature]) > self.threshold
        return exceeds if self.above else ~exceeds

    def holds(self, examples: np.ndarray) -> np.ndarray:
        """Evaluate the predicate on a structured array with one field per feature."""
        return (examples[self.feature] > self.threshold) == self.above


# A rule rejects the documents that meet all its conditions.
Rule = tuple[Condition, ...]


def _coverage_mask(rule: Rule, examples: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([condition.holds(examples) for condition in rule])


def _best_condition(examples: np.ndarray) -> Condition | None:
    """Return the condition with the highest FOIL gain, breaking ties by widest relative margin."""
    best, best_score = None, (0.0, np.inf)
    count = len(examples)
    bad_count = examples["bad"].sum()
    for feature in FEATURES:
        order = np.argsort(examples[feature], kind="stable")
        values = examples[feature][order]
        splits = np.flatnonzero(np.diff(values)) + 1
        if not len(splits):
            continue
        bad_below = np.cumsum(examples["bad"][order])[splits - 1]
        margin = (values[splits] - values[splits - 1]) / (
            values[splits] + values[splits - 1]
        )
        counts_by_side = {
            False: (bad_below, splits),
            True: (bad_count - bad_below, count - splits),
        }
        for above, (n_bad, n_covered) in counts_by_side.items():
            gain = np.round(
                n_bad * np.log(np.maximum(n_bad, 1) / n_covered * count / bad_count), 9
            )
            best_idx = np.lexsort((margin, gain))[-1]
            if (gain[best_idx], margin[best_idx]) > best_score:
                threshold = (
                    float(values[splits[best_idx] - 1] + values[splits[best_idx]]) / 2
                )
                best = Condition(feature, above, threshold)
                best_score = (gain[best_idx], margin[best_idx])
    return best


def _grow_rule(examples: np.ndarray) -> Rule:
    """Add conditions until only bad examples are covered or no condition has positive gain."""
    rule = ()
    while not examples["bad"].all() and (condition := _best_condition(examples)):
        rule = (*rule, condition)
        examples = examples[condition.holds(examples)]
    return rule


def _prune_rule(rule: Rule, examples: np.ndarray) -> Rule:
    """Return the shortest prefix of the rule with the fewest errors on held-out examples."""

    def score_prefix(prefix: Rule) -> int:
        is_bad = examples["bad"][_coverage_mask(prefix, examples)]
        return 2 * is_bad.sum() - len(is_bad)

    return max((rule[:length] for length in range(1, len(rule) + 1)), key=score_prefix)


def run_sequential_covering(examples: np.ndarray) -> list[Rule]:
    """Learn rules one at a time from the uncovered examples until no acceptable rule is found.

    ``examples`` is a randomly ordered structured array with the :data:`FEATURES` and ``bad``.
    """
    rules = []
    while examples["bad"].any():
        is_bad = examples["bad"]
        held_out = (
            np.where(is_bad, is_bad.cumsum(), (~is_bad).cumsum()) % _PRUNING_STRIDE == 0
        )
        unpruned_rule = _grow_rule(examples[~held_out])
        if not unpruned_rule:
            break
        rule = _prune_rule(unpruned_rule, examples[held_out])
        covered = _coverage_mask(rule, examples)
        labels = is_bad[covered]
        held_out_labels = is_bad[covered & held_out]
        meets_thresholds = (
            labels.sum() >= _MIN_SUPPORT * len(rule) and labels.mean() >= _MIN_PRECISION
        )
        if not meets_thresholds or 2 * held_out_labels.sum() < len(held_out_labels):
            break
        rules.append(rule)
        examples = examples[~covered]
    return rules


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> list[Rule]:
    """Learn a decision list that rejects documents marked 0 in ``labels`` (``doc_id``, ``quality``).

    Null labels are ignored. Unless both classes are present, the list is empty and rejects nothing.

    Args:
        max_examples: Maximum number of labelled documents whose statistics are collected for fitting.
    """
    sample = with_text_statistics(
        sample_labelled_texts(docs, labels, "quality", max_examples)
    )
    # Duplicate texts have identical statistics, so they count only once.
    features_df = (
        sample.selectExpr(*FEATURES.values(), "label = 0")
        .toDF(*FEATURES, "bad")
        .distinct()
    )
    sampled_rows = features_df.orderBy(xxhash64(*features_df.columns)).head(
        max_examples
    )
    dtype = [*((feature, float) for feature in FEATURES), ("bad", bool)]
    return run_sequential_covering(
        np.array([tuple(row) for row in sampled_rows], dtype)
    )


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a CASE WHEN expression that returns the text of the first matching rule, or null."""
    case_expr = when(lit(False), lit(""))
    for rule in rules:
        predicate = lit(True)
        for condition in rule:
            predicate &= condition.column()
        case_expr = case_expr.when(predicate, " and ".join(map(str, rule)))
    return case_expr


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule],
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the :func:`with_text_statistics` columns, ``base_failed``, ``kept`` and the rejecting ``rule``.

    A text fails the base check if it is too short or too repetitive, which includes null and empty
    text. It is kept if it passes and matches no rule. Rows are evaluated independently, including
    duplicates. Existing columns with these names are replaced. Empty input gives empty output.
    """
    n_words = col("n_words")
    rule = first_matching_rule(rules)
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    result_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & rule.isNull(),
        "rule": rule,
    }
    return with_text_statistics(docs).withColumns(result_columns)


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule], **thresholds: int
) -> DataFrame:
    """Return the documents that pass :func:`evaluate_quality`, with their original columns."""
    nested_df = docs.select("text", struct("*").alias("document"))
    return (
        evaluate_quality(nested_df, rules, **thresholds)
        .filter("kept")
        .select("document.*")
    )

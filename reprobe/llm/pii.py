"""Finding and redacting personal data, by patterns and a semi-Markov conditional random field.

The patterns catch well-formed mail addresses, IP addresses, card numbers and international phone
numbers, and their spans always stay. The field weighs each candidate stretch as a whole (its shape,
checksums, neighbours and cue word) and adds what patterns miss or would overmatch.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from reprobe.llm import batches, semi_crf
from reprobe.llm.columns import with_fields
from reprobe.llm.pii_features import ANCHOR, segments, tokenize
from reprobe.llm.pii_patterns import PATTERNS, SPANS, SPANS_TYPE, Span, pattern_spans
from reprobe.llm.semi_crf import SemiCrf
from reprobe.llm.shipping import ship_code
from reprobe.sources.workspace import materialize

KINDS = (*PATTERNS, "account", "national_id", "secret", "person", "address")

_EXAMPLES_PER_TASK = 1000
# Most shapes occur once, in a segment that is plainly no entity, and learn next to nothing.
_NEGLIGIBLE_WEIGHT = 0.01
_TYPES = ("outside", *KINDS)
_TRANSITIONS = [f"transition {name}" for name in _TYPES]


def _anchored_lines(text: str) -> Iterator[tuple[int, str]]:
    """The start and content of each line that could hold personal data, which never spans lines."""
    end = 0
    while anchor := ANCHOR.search(text, end):
        start = text.rfind("\n", 0, anchor.start()) + 1
        end = text.find("\n", anchor.start())
        end = len(text) if end < 0 else end
        yield start, text[start:end]


def _training_lines(text: str, spans: list[dict]) -> Iterator[tuple[list, list]]:
    for offset, line in _anchored_lines(text):
        tokens = tokenize(line)
        starts = {offset + start: place for place, (start, _) in enumerate(tokens)}
        ends = {offset + end: place + 1 for place, (_, end) in enumerate(tokens)}
        entities = [
            (starts[span["start"]], ends[span["end"]], KINDS.index(span["kind"]) + 1)
            for span in spans
            if span
            and span["start"] in starts
            and span["end"] in ends
            and span["kind"] in KINDS
        ]
        yield list(segments(line, tokens)), entities


def fit_tagger(
    examples: DataFrame, max_examples: int = 100_000, epochs: int = 3
) -> SemiCrf:
    """Fit the field on rows of ``text`` and ``spans`` (kind, start, end) of the :data:`KINDS`.

    Tasks train on a thousand examples each, and their weights are averaged. Null texts and spans
    count as empty, and equal examples once. Without examples the field finds nothing.

    Args:
        max_examples: Bound on the examples that are learned from, and so on the model's size.
    """

    def train(part: pa.Table) -> pa.Table:
        rows = part.sort_by("draw").to_pylist()
        lines = [
            own
            for row in rows
            for own in _training_lines(row["text"], row["spans"] or [])
        ]
        model = semi_crf.train(lines, len(KINDS), epochs)
        weights = np.vstack(
            [np.pad(model.weights[:-1], [(0, 0), (1, 0)]), model.transitions]
        )
        named = pa.table(
            [[*model.rows, *_TRANSITIONS], *weights.T], ["feature", *_TYPES]
        )
        return named.filter(np.abs(weights).max(axis=1) > _NEGLIGIBLE_WEIGHT)

    ship_code()
    drawn = examples.select("text", "spans").dropna(subset="text").distinct()
    drawn = drawn.withColumn("draw", xxhash64("text", "spans"))
    drawn = materialize(drawn.orderBy("draw").limit(max_examples))
    tasks = max(1, ceil(drawn.count() / _EXAMPLES_PER_TASK))
    columns = ", ".join(["feature string", *(f"{name} double" for name in _TYPES)])
    # Decimals add up the same in any order, so the model doesn't depend on which task ends first.
    means = (
        (F.sum(col(name).cast("decimal(20, 9)")) / tasks).cast("double")
        for name in _TYPES
    )
    dealt = drawn.withColumn("task", pmod("draw", lit(tasks)).cast("int"))
    trained = (
        dealt.repartitionById(tasks, "task")
        .groupBy("task")
        .applyInArrow(train, columns)
    )
    weights = {
        row[0]: row[1:] for row in trained.groupBy("feature").agg(*means).collect()
    }
    unknown = np.zeros(len(_TYPES))
    transitions = np.array([weights.pop(name, unknown) for name in _TRANSITIONS])
    rows = {name: row for row, name in enumerate(weights)}
    return SemiCrf(rows, np.array([*weights.values(), unknown])[:, 1:], transitions)


def tagged_spans(line: str, tagger: SemiCrf) -> list[Span]:
    """The entities that the field alone finds in one line."""
    tokens = tokenize(line)
    found = tagger.label(segments(line, tokens))
    return [
        (KINDS[kind - 1], tokens[start][0], tokens[end - 1][1])
        for start, end, kind in found
    ]


def _spans(text: str, tagger: SemiCrf) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and those of the field that these don't cover."""
    base, added = [], []
    for offset, line in _anchored_lines(text):
        covered = np.zeros(len(line), bool)
        for kind, start, end in pattern_spans(line):
            base.append((kind, offset + start, offset + end))
            covered[start:end] = True
        for kind, start, end in tagged_spans(line, tagger):
            if not covered[start:end].all():
                added.append((kind, offset + start, offset + end))
    return base, added


def _anchored_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    places = pc.indices_nonzero(pc.match_substring_regex(texts, ANCHOR.pattern))
    return zip(places.to_pylist(), texts.take(places).to_pylist())


def _by_kind(span: Span) -> tuple[int, int, int]:
    return KINDS.index(span[0]), *span[1:]


def find_personal_data(docs: DataFrame, tagger: SemiCrf) -> DataFrame:
    """Add each whole text's ``base_spans``, from the patterns, and ``spans``, with the field's too.

    Both hold kind, start and exclusive end in code points, ordered as the :data:`KINDS` and then
    by start. A null or empty text has none. Each row, repeated or not, is searched by itself, and
    an empty table stays empty. Columns of those two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def search(texts: pa.Array) -> pa.Array:
        base, every = [[]] * len(texts), [[]] * len(texts)
        for place, text in _anchored_texts(texts):
            sure, added = _spans(text, shared.value)
            base[place], every[place] = (
                sorted(own, key=_by_kind) for own in (sure, sure + added)
            )
        return batches.as_record(
            base_spans=pa.array(base, SPANS), spans=pa.array(every, SPANS)
        )

    fields = f"base_spans {SPANS_TYPE}, spans {SPANS_TYPE}"
    return with_fields(docs, batches.per_text(search, fields))


def _masked(text: str, spans: list[Span]) -> str:
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def redact(docs: DataFrame, tagger: SemiCrf) -> DataFrame:
    """Replace each span of :func:`find_personal_data` in ``text`` by a mark such as ``[EMAIL]``.

    Overlapping spans become one mark, of the kind that starts first. Texts without a span, null
    ones too, and all other columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def changes(texts: pa.Array) -> pa.Array:
        changed = [None] * len(texts)
        for place, text in _anchored_texts(texts):
            sure, added = _spans(text, shared.value)
            changed[place] = _masked(text, sure + added)
        return pa.array(changed, pa.string())

    return docs.withColumn(
        "text", coalesce(batches.per_text(changes, "string"), "text")
    )

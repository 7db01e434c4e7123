"""Detect license notices in texts, including reworded, rewrapped or truncated ones.

The templates' word shingles are winnowed (Schleimer, Wilkerson and Aiken, 2003) into an inverted
index, which is probed with every shingle of a text. Hits on the same template at similar offsets
(diagonals) form a candidate, which is scored by a banded local alignment around those diagonals.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from reprobe.llm import batches
from reprobe.llm.columns import expand_struct
from reprobe.llm.license_texts import TEMPLATES

SHINGLE_WORDS = 3
WINNOW_WINDOW = 2
MAX_TEMPLATE_WORDS = 2_000_000

_DRIFT_RATIO = 0.15
_MIN_DRIFT = 2
_MIN_HIT_RATIO = 0.15
_MATCH_SCORE, _EDIT_COST = 2, 1
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


class Alignment(NamedTuple):
    """A local alignment's score, number of matched template words and word span in the text."""

    score: int
    matched: int
    start: int
    end: int


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Return the distinct positions of the rightmost minimum hash in each window."""
    width = min(WINNOW_WINDOW, len(hashes))
    windows = sliding_window_view(hashes, width)[:, ::-1]
    return np.unique(np.arange(len(windows)) + width - 1 - windows.argmin(axis=1))


def align(template: Sequence[int], words: Sequence[int], band: range) -> Alignment:
    """Return the best banded Smith-Waterman alignment of ``template`` against ``words``.

    Template word i can align with text word j only if j - i is in ``band``.
    """
    best, prev_row = Alignment(0, 0, 0, 0), {}
    for i, template_word in enumerate(template):
        curr_row = {}
        for j in range(max(0, i + band.start), min(len(words), i + band.stop)):
            empty_cell = (0, 0, j)
            score, matched, start = diagonal_cell = prev_row.get(j - 1, empty_cell)
            if words[j] == template_word:
                curr_row[j] = (score + _MATCH_SCORE, matched + 1, start)
                best = max(best, Alignment(*curr_row[j], j + 1))
                continue
            gap_cells = prev_row.get(j, empty_cell), curr_row.get(j - 1, empty_cell)
            score, matched, start = max(diagonal_cell, *gap_cells)
            if score > _EDIT_COST:
                curr_row[j] = (score - _EDIT_COST, matched, start)
        prev_row = curr_row
    return best


class _TemplateIndex:
    """Template words and an inverted index from fingerprint to (template, position) postings."""

    def __init__(
        self, templates: Sequence[tuple[str, str]], min_coverage: float
    ) -> None:
        texts = pa.array([text for _, text in templates], pa.string())
        words = batches.split_words(texts, batches.PUNCTUATION_TABLE)
        if (np.diff(words.offsets) < SHINGLE_WORDS).any() or len(
            words.hashes
        ) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"need {SHINGLE_WORDS} words a template, {MAX_TEMPLATE_WORDS} at most"
            )
        shingle_starts, shingles = words.shingles(SHINGLE_WORDS)
        bounds = np.searchsorted(shingle_starts, words.offsets)
        self.min_coverage = min_coverage
        self.names = [name for name, _ in templates]
        self.words = np.split(words.hashes, words.offsets[1:-1])
        self.postings = defaultdict(list)
        self.least_hits = []
        for template_idx, shingle_slice in enumerate(map(slice, bounds, bounds[1:])):
            positions = winnow(shingles[shingle_slice])
            self.least_hits.append(ceil(_MIN_HIT_RATIO * len(positions)))
            for position, fingerprint in zip(
                positions.tolist(), shingles[shingle_slice][positions].tolist()
            ):
                self.postings[fingerprint].append((template_idx, position))
        self.fingerprints = np.array(sorted(self.postings), np.uint64)

    def candidates(self, hits: list[tuple[int, int]]) -> Iterator[tuple[int, range]]:
        """Yield (template index, diagonal band) pairs with enough (position, fingerprint) hits."""
        diagonals_by_template = defaultdict(list)
        for position, fingerprint in hits:
            for template_idx, template_position in self.postings[fingerprint]:
                diagonals_by_template[template_idx].append(position - template_position)
        for template_idx, diagonals in diagonals_by_template.items():
            drift = max(_MIN_DRIFT, ceil(_DRIFT_RATIO * len(self.words[template_idx])))
            diagonals.sort()
            covered_to = diagonals[0] - 1
            for first, last in zip(
                diagonals, diagonals[self.least_hits[template_idx] - 1 :]
            ):
                if first > covered_to and last <= first + drift:
                    covered_to = first + drift
                    yield template_idx, range(first - drift, covered_to + drift + 1)

    def matches(self, words: list[int], hits: list[tuple[int, int]]) -> Iterator[tuple]:
        """Yield (start, end, license, coverage) per match, keeping the best where they overlap."""
        scored_matches = []
        for template_idx, band in self.candidates(hits):
            alignment = align(self.words[template_idx].tolist(), words, band)
            coverage = alignment.matched / len(self.words[template_idx])
            if coverage >= self.min_coverage:
                name = self.names[template_idx]
                scored_matches.append(
                    (alignment.score, coverage, name, alignment.start, alignment.end)
                )
        is_covered = np.zeros(len(words), bool)
        for _, coverage, name, start, end in sorted(scored_matches, reverse=True):
            if not is_covered[start:end].any():
                is_covered[start:end] = True
                yield start, end, name, coverage

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the license matches for each text, with spans in code points."""
        words = batches.split_words(texts, batches.PUNCTUATION_TABLE)
        shingle_starts, shingles = words.shingles(SHINGLE_WORDS)
        hit_idx = np.flatnonzero(batches.find(self.fingerprints, shingles) >= 0)
        text_indices = (
            np.searchsorted(words.offsets, shingle_starts[hit_idx], side="right") - 1
        )
        hits = zip(
            text_indices,
            (shingle_starts[hit_idx] - words.offsets[text_indices]).tolist(),
            shingles[hit_idx].tolist(),
        )

        bounds, data = batches.flatten_string_array(texts)
        matches_by_text = [[] for _ in range(len(texts))]
        for text_idx, text_hits in groupby(hits, lambda hit: hit[0]):
            word_slice = slice(*words.offsets[text_idx : text_idx + 2])
            text_bytes = data[bounds[text_idx] : bounds[text_idx + 1]]
            char_offsets = np.flatnonzero(text_bytes & 0xC0 != 0x80) + bounds[text_idx]
            matches = self.matches(
                words.hashes[word_slice].tolist(), [hit[1:] for hit in text_hits]
            )
            for start, end, name, coverage in sorted(matches):
                span = char_offsets.searchsorted(
                    [words.starts[word_slice][start], words.ends[word_slice][end - 1]]
                )
                matches_by_text[text_idx].append((name, coverage, *span.tolist()))
        return batches.to_struct_array(
            licenses=pa.array(matches_by_text, pa.list_(_MATCH_TYPE))
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Add a ``licenses`` column of (license, coverage, start, end) matches, ordered by position.

    Coverage is the fraction of template words matched, ignoring case, ASCII punctuation and line
    breaks. Spans are in code points, from the first matched word to the end of the last. Overlaps
    are resolved by highest alignment score, then highest coverage, then the name that sorts last.

    Each row's full text is scanned independently, including duplicate rows. A null or empty text
    has no matches. An existing ``licenses`` column is replaced, and empty input produces empty
    output.

    Args:
        templates: (license ID, notice text) pairs. They are broadcast, so their total size is
            limited to :data:`MAX_TEMPLATE_WORDS`.
    """
    index_bc = docs.sparkSession.sparkContext.broadcast(
        _TemplateIndex(templates, min_coverage)
    )
    schema = (
        "licenses array<struct<license string, coverage double, start long, end long>>"
    )
    return expand_struct(
        docs, batches.map_texts(lambda texts: index_bc.value.scan(texts), schema)
    )

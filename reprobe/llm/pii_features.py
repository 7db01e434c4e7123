"""Candidate PII segment generation and segment-level feature extraction for a line of text."""

import re
import string
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

from reprobe.llm.pii_patterns import extract_digits, is_card_number, is_ip_address
from reprobe.llm.semi_crf import Segment

MAX_TOKENS = 16
MAX_WORDS = 7

# Every entity contains a trigger, so text far from any trigger can be skipped.
TRIGGER_PATTERN = re.compile(r"[0-9@]|[\[(]at[\])]|\b(?:Mrs?|Ms|Dr|Prof)\b", re.ASCII)

_TOKEN_PATTERN = re.compile(r"[^\W_]+|\S")
_ACCOUNT_PATTERN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{10,29}[0-9]")
_LONG_TOKEN_LENGTH = 16
_TOKEN_CACHE_SIZE = 4096


def tokenize(line: str) -> list[tuple[int, int]]:
    """Return token spans: alphanumeric runs and any other single non-whitespace characters."""
    return [match.span() for match in _TOKEN_PATTERN.finditer(line)]


def _token_shape(token: str) -> str:
    """Return the token's shape class. Its first character is the coarse shape."""
    if token.isdigit():
        return f"d{min(len(token), 20)}"
    if token.isalpha():
        return "U" if token.isupper() else "T" if token[0].isupper() else "w"
    if token.isalnum():
        return "M" if len(token) >= _LONG_TOKEN_LENGTH else "m"
    return token


def _checksum_kind(text: str) -> str:
    if not text[-1].isdigit():
        return "none"
    compact = text.replace(" ", "").replace("-", "")
    if compact.isdigit() and is_card_number(compact):
        return "card"
    if _ACCOUNT_PATTERN.fullmatch(compact):
        number = "".join(
            str(int(character, 36)) for character in compact[4:] + compact[:4]
        )
        return "account" if int(number) % 97 == 1 else "none"
    return "address" if is_ip_address(text) else "none"


@lru_cache(maxsize=1 << 14)
def _inner_features(
    shape: str, outline: str, digits: int, checksum: str
) -> tuple[str, ...]:
    return (
        "bias",
        f"shape {shape}",
        f"outline {outline}",
        f"classes {''.join(sorted(set(outline)))} {checksum}",
        f"checksum {checksum}",
        f"digits {min(digits, 30)} {checksum}",
        f"words {outline.count(' ')} {'@' in outline}",
        f"opening {outline[:2]}",
        f"closing {outline[-2:]}",
    )


class _Token(NamedTuple):
    """A token and its shape. ``gap`` is empty if it adjoins the previous token, else a space."""

    text: str
    shape: str
    gap: str


class _Line:
    """A tokenized line whose token features are computed lazily and kept in a bounded cache."""

    def __init__(self, text: str, tokens: list[tuple[int, int]]) -> None:
        self.text, self.tokens = text, tokens
        self._described: dict[int, _Token] = {}
        self._closings: dict[int, tuple[str, ...]] = {}

    def __getitem__(self, index: int) -> _Token:
        if not 0 <= index < len(self.tokens):
            return _Token("", "", " ")
        if index not in self._described:
            if len(self._described) > _TOKEN_CACHE_SIZE:
                self._described, self._closings = {}, {}
            start, end = self.tokens[index]
            gap = "" if index and self.tokens[index - 1][1] == start else " "
            self._described[index] = _Token(
                self.text[start:end], _token_shape(self.text[start:end]), gap
            )
        return self._described[index]

    def is_prose(self, index: int) -> bool:
        """Return whether this is a word after a lowercase word, which never occurs in an entity."""
        return self[index].text.isalpha() and self[index - 1].shape == "w"

    def segments_from(self, start: int, trigger_index: int) -> Iterator[Segment]:
        """Yield the candidate segments that begin at ``start`` and include the trigger token."""
        shape = ""
        outline = ""
        start_features = self._opening(start)
        for index in range(start, min(start + MAX_TOKENS, len(self.tokens))):
            token = self[index]
            gap = token.gap if shape else ""
            if gap and (outline.count(" ") + 1 == MAX_WORDS or self.is_prose(index)):
                return
            shape = shape + gap + token.shape
            outline = outline + gap + token.shape[0]
            if index >= trigger_index and token.text.isalnum():
                text = self.text[self.tokens[start][0] : self.tokens[index][1]]
                features = _inner_features(
                    shape, outline, len(extract_digits(text)), _checksum_kind(text)
                )
                yield Segment(
                    start, index + 1, features + start_features + self._closing(index)
                )

    def _opening(self, index: int) -> tuple[str, ...]:
        first, previous = self[index], self[index - 1]
        left_context = (self[i].text for i in range(index - 1, index - 5, -1))
        return (
            f"cue {next(filter(str.isalnum, left_context), '').lower()}",
            f"before {first.gap or previous.gap + previous.shape[0]}",
            f"first {first.shape[0]} {first.text[:4].lower().strip(string.digits)}",
        )

    def _closing(self, index: int) -> tuple[str, ...]:
        if index not in self._closings:
            last = self[index]
            next_token = self[index + 1]
            lookahead = self[index + 2]
            continues = (
                not (next_token.gap or lookahead.gap) and lookahead.text.isalnum()
            )
            self._closings[index] = (
                f"after {next_token.gap or next_token.shape[0]} {continues}",
                f"last {last.shape[0]} {last.text[-4:].lower().strip(string.digits)}",
            )
        return self._closings[index]


def segments(text: str, tokens: list[tuple[int, int]]) -> Iterator[Segment]:
    """Yield candidate segments containing a trigger, up to :data:`MAX_TOKENS` and :data:`MAX_WORDS`."""
    line = _Line(text, tokens)
    min_start = 0
    trigger_index = 0
    for match in TRIGGER_PATTERN.finditer(text):
        while tokens[trigger_index][1] <= match.start():
            trigger_index += 1
        for start in range(
            trigger_index, max(min_start - 1, trigger_index - MAX_TOKENS), -1
        ):
            if line[start].text.isalnum() or line[start].text in "+(":
                yield from line.segments_from(start, trigger_index)
            if line.is_prose(start):
                break
        min_start = trigger_index + 1

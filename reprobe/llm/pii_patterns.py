"""Personal data that a pattern and a check identify beyond doubt."""

import re
from collections.abc import Iterator

import pyarrow as pa

# A kind, and a start and exclusive end in code points.
Span = tuple[str, int, int]
SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
SPANS_TYPE = "array<struct<kind string, start int, end int>>"

_NOT_DIGIT = re.compile("[^0-9]+")


def digits_of(text: str) -> str:
    """The ASCII digits of a text."""
    return _NOT_DIGIT.sub("", text)


def is_card_number(text: str) -> bool:
    """Whether a text has 13 to 19 digits that pass Luhn's check."""
    digits = digits_of(text)
    weighted = (int(digit) << place % 2 for place, digit in enumerate(reversed(digits)))
    return (
        13 <= len(digits) <= 19
        and sum(value - 9 * (value > 9) for value in weighted) % 10 == 0
    )


def is_ip_address(text: str) -> bool:
    """Whether a text is four numbers of at most 255 with dots between."""
    parts = text.split(".")
    numeric = len(parts) == 4 and all(
        part and not _NOT_DIGIT.search(part) for part in parts
    )
    return numeric and all(int(part.lstrip("0")[:4] or 0) <= 255 for part in parts)


# The first two also match a beginning that leads nowhere, which their check then drops. Skipping
# it whole keeps the search linear, where trying each of its places would be quadratic.
PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
        lambda text: "@" in text,
    ),
    "ip": (re.compile(r"[0-9]++(?:\.[0-9]++\.[0-9]++\.[0-9]++)?"), is_ip_address),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9]++)+"), is_card_number),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 9 <= len(digits_of(text)) <= 15,
    ),
}


def pattern_spans(text: str) -> Iterator[Span]:
    """Kind by kind, the leftmost matches that don't overlap, less those that fail their check."""
    for kind, (pattern, check) in PATTERNS.items():
        yield from (
            (kind, *found.span()) for found in pattern.finditer(text) if check(found[0])
        )

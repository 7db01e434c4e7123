"""Synthetic annotated lines for training the PII tagger when no real annotations are available.

Every value is generated at random from a template, in which ``{}`` encloses the entity, ``#`` is a
digit and ``<name>`` is filled by :data:`_PLACEHOLDER_GENERATORS`. Hard negatives are templates
without an entity.
"""

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reprobe.llm.pii_patterns import (
    SPANS_ARROW_TYPE,
    SPANS_SPARK_TYPE,
    Span,
    is_card_number,
)
from reprobe.llm.shipping import distribute_package

FORMATS = {
    "email": (
        "{<word>@<word>.<domain>}",
        "{<word>.<word>@<word>.<domain>}",
        "{<word>.##@<word>#.<word>.<domain>}",
        "{<Word>_<word>##@<word>-<word>.<domain>}",
        "{<word> [at] <word> [dot] <domain>}",
        "{<word>.<word> (at) <word>.<domain>}",
    ),
    "ip": (
        "{<octet>.<octet>.<octet>.<octet>}",
        "{<octet>.<octet>.<octet>.<octet>}:####",
        "{<hex>:<hex>:<hex>:<hex>:<hex>:<hex>:<hex>:<hex>}",
    ),
    "card": ("{################}", "{#### #### #### ####}", "{####-####-####-####}"),
    "phone": (
        "{+# (###) ###-####}",
        "{+## ## #### ####}",
        "{+###########}",
        "{(###) ###-####}",
        "{###-###-####}",
        "{###.###.####}",
        "<call> {0# ## ## ## ##}",
        "<call> {0## #### ####}",
    ),
    "account": (
        "{<country>## #### #### #### #### ##}",
        "{<country>## <bank> #### #### #### ##}",
        "{<country>####################}",
    ),
    "national_id": ("{###-##-####}",),
    "secret": (
        '<key> = "{<hash>}"',
        "<key>={<hash>}",
        "<key>: {<random>}",
        '"<key>": "{<random>}"',
        "{AKIA<capitals>}",
        "{ghp_<random>}",
    ),
    "person": ("{<title> <Word>}", "{<title> <Word> <Word>}"),
    "address": ("{<number> <Word> <street>}", "{<number> <Word> <Word> <street>}"),
}

HARD_NEGATIVES = (
    *(
        "<number>",
        "####",
        "#######",
        "#,###",
        "##.##",
        "$##.##",
        "##%",
        "<number> <number>",
    ),
    *(
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##:##",
        "<number> <Word> ####",
        "####-####",
    ),
    *(
        "Version #.#",
        "version #",
        "v#.##.#",
        "#.#.#",
        "<WORD>-<WORD> #.#",
        "###.###.9##.#",
    ),
    *(
        "################",
        "################",
        "#### #### #### ####",
        "####-####-####-####",
    ),
    *(
        "978-#-###-#####-#",
        "## ## ## ## ##",
        "<hash>",
        "commit <hash>",
        'id = "<hash>"',
    ),
    *(
        "@<word>",
        "<number> @ #.##",
        "<word>#",
        "<number> <Word>",
        "<number> <Word> <Word>",
    ),
    *(" ".join([column] * 10) for column in ("##", "###", "<number>")),
)

_FILLER_WORDS = (
    "the of and to in is at on for by with from or was my our please see".split()
)
_PLACEHOLDER_GENERATORS = {
    "word": lambda rng: _random_string(
        rng, string.ascii_lowercase + "éñü", rng.randint(1, 9)
    ),
    "Word": lambda rng: _random_string(
        rng, string.ascii_lowercase, rng.randint(2, 9)
    ).title(),
    "WORD": lambda rng: _random_string(rng, string.ascii_uppercase, rng.randint(1, 6)),
    "number": lambda rng: str(rng.randrange(1, 10 ** rng.randint(1, 4))),
    "octet": lambda rng: str(rng.randrange(rng.choice((10, 256, 256)))),
    "hex": lambda rng: _random_string(
        rng, "0123456789abcdef", rng.choice((1, 3, 4, 4, 4))
    ),
    "hash": lambda rng: _random_string(
        rng, "0123456789abcdef", rng.choice((32, 40, 64))
    ),
    "random": lambda rng: _random_string(
        rng, string.ascii_letters + string.digits * 2, 36
    ),
    "capitals": lambda rng: _random_string(
        rng, string.ascii_uppercase + string.digits, 16
    ),
    "domain": lambda rng: rng.choice(
        ("com", "org", "net", "edu", "de", "fr", "es", "io")
    ),
    "country": lambda rng: rng.choice(("DE", "GB", "IE", "BG", "RS")),
    "bank": lambda rng: _random_string(rng, string.ascii_uppercase, 4),
    "call": lambda rng: rng.choice(
        ("call", "phone", "Phone:", "Tel.", "tel:", "fax", "mobile")
    ),
    "key": lambda rng: rng.choice(("token", "api_key", "secret", "password", "TOKEN")),
    "title": lambda rng: rng.choice(("Mr", "Mrs", "Ms", "Dr", "Prof"))
    + rng.choice((".", "")),
    "street": lambda rng: rng.choice(
        ("Street", "Road", "Avenue", "Lane", "Drive", "St", "Ave")
    ),
}


def _random_string(rng: random.Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))


def _fill(rng: random.Random, template: str, kind: str | None = None) -> str:
    """Fill a template with random values, with valid check digits if its kind requires them."""

    def replace_placeholder(match: re.Match) -> str:
        return (
            _PLACEHOLDER_GENERATORS[match[1]](rng)
            if match[1]
            else rng.choice(string.digits)
        )

    text = re.sub(r"#|<(\w+)>", replace_placeholder, template)
    if kind == "card":
        return next(
            filter(is_card_number, (f"{text[:-2]}{digit}}}" for digit in range(10)))
        )
    if kind == "account":
        rearranged_iban = text[5:-1].replace(" ", "") + text[1:3] + "00"
        check_digits = (
            98
            - int("".join(str(int(character, 36)) for character in rearranged_iban))
            % 97
        )
        return f"{text[:3]}{check_digits:02}{text[5:]}"
    return _fill(rng, template) if not kind and is_card_number(text) else text


def _random_separator(rng: random.Random) -> str:
    """Return a space, sometimes preceded by punctuation or a run of symbols."""
    noise = rng.choice("#*$%&!") * rng.randint(2, 3)
    punctuation = ("", ".", ",", rng.choice(";!?)"), noise, " |")
    return rng.choices(punctuation, (12, 3, 2, 1, 2, 1))[0] + " "


def made_up_line(seed: int) -> tuple[str, list[Span]]:
    """Generate a line with two entities or hard negatives, and return it with its entity spans."""
    rng, text, spans = random.Random(seed), "", []

    def generate_filler() -> str:
        templates = (
            "<word>",
            "<word>",
            rng.choice(_FILLER_WORDS),
            "<Word>",
            "<word>",
            "<WORD>",
        )
        sampled = rng.choices(templates, k=rng.choice((0, 1, 2, 3, 3, 3)))
        return "".join(
            _fill(rng, template) + _random_separator(rng) for template in sampled
        )

    for kind in rng.choices([*FORMATS, *[None] * 6], k=2):
        text += generate_filler()
        value = _fill(rng, rng.choice(FORMATS.get(kind, HARD_NEGATIVES)), kind)
        if kind:
            spans.append(
                (kind, len(text) + value.index("{"), len(text) + value.index("}") - 1)
            )
        text += value.replace("{", "").replace("}", "") + _random_separator(rng)
    return text + generate_filler(), spans


def generate_synthetic_examples(spark: SparkSession, count: int = 4000) -> DataFrame:
    """Generate ``count`` deterministic rows of ``text`` and ``spans``."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = zip(*map(made_up_line, batch["id"].to_pylist()))
            yield pa.record_batch(
                {"text": texts, "spans": pa.array(spans, SPANS_ARROW_TYPE)}
            )

    distribute_package()
    return spark.range(count).mapInArrow(
        generate_batches, f"text string, spans {SPANS_SPARK_TYPE}"
    )

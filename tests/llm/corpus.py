"""Helpers for building small test corpora. All text and PII in them is synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reprobe.llm.queries import read_reference_sql

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABEL_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)

# Names of the operators' intermediate and output columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    *"record words lines windows document label node row run rows_before cell chance seed".split(),
    *"n_words kept rule licenses spans score size shard slot sample topic probability".split(),
    *("count", "n_shingles", "component_id", "judged_id", "a.b", "c d"),
)

_SYLLABLES = "ba ne ri to mu ka le so di fa é ñu".split()
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate a text of ``num_words`` random words, in which short words repeat frequently."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER if lower else {})
    )


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two",
    "ONE\ntwo\n",
    "É é   ▁x 😀\x00 \x85  ",
    "a b c a b c a b c\n\n \n \na b c a b c a b c\r\nx\nx",
    "x" * 20_001 + "ла" * 3000,
    generate_text(99, 30_000),
)


def make_documents_table(
    texts: Sequence[str | None], ids: Iterable[int | None] | None = None
) -> pa.Table:
    """Build an Arrow table of documents, with sequential IDs from 0 unless ``ids`` is given."""
    rows = (
        {
            "doc_id": doc_id,
            "text": text,
            "lang": ("en", "de", None)[i % 3],
            "source": ("web", "web", "books", None)[i % 4],
            "n_chars": None if text is None else len(text),
        }
        for i, (doc_id, text) in enumerate(zip(ids or range(len(texts)), texts))
    )
    return pa.Table.from_pylist(list(rows), DOCUMENT_SCHEMA)


def documents(spark: SparkSession, texts: Sequence[str | None], ids=None) -> DataFrame:
    return spark.createDataFrame(make_documents_table(texts, ids))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any of the :data:`CONFLICTING_COLUMNS` that the DataFrame does not already have."""
    return df.select(
        "*",
        *(
            lit("?").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


# The edge case texts, followed by a duplicated row and two rows with null IDs.
EDGE_CASE_ROWS = (
    *enumerate(EDGE_CASE_TEXTS),
    *[(50, generate_text(50))] * 2,
    (None, generate_text(50)),
    (None, None),
)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of :data:`EDGE_CASE_ROWS` with the conflicting columns added."""
    ids, texts = zip(*EDGE_CASE_ROWS)
    return with_conflicting_columns(documents(spark, texts, ids))


def make_labels_table(label_col: str, values: Sequence[int | None]) -> pa.Table:
    return pa.Table.from_pylist(
        [{"doc_id": i, label_col: value} for i, value in enumerate(values)],
        LABEL_SCHEMA,
    )


def write_corpus(folder: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def run_reference_sql(data_dir: str, table_name: str, query_name: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        return conn.sql(read_reference_sql(query_name)).to_arrow_table()

"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    shiftrightunsigned,
    split,
    transform,
    xxhash64,
)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(text, r"[\x20\x09-\x0D]"), "")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as top-level columns.

    The struct passes through a generator, which prevents downstream filters from re-evaluating it.
    """
    name = unique_column_name(df, "record")
    with_struct = df.select("*", explode(array(struct_col)).alias(name))
    fields = with_struct.schema[name].dataType.names
    return with_struct.withColumns({field: col(name)[field] for field in fields}).drop(
        name
    )


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample the ``limit`` rows with the lowest ``doc_id`` hashes, regardless of partitioning."""
    sample_key = uniform(lit("sample"), "doc_id")
    # Pre-filter so that each of many partitions doesn't contribute ``limit`` rows of its own.
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(sample_key < fraction).orderBy(sample_key, *df.columns).limit(limit)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``limit`` ids labelled 0 or 1.

    An id with both labels is treated as 1.
    """
    valid = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    valid = valid.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    sampled = bounded_sample(
        valid.groupBy("doc_id").agg(F.max("label").alias("label")), limit
    )
    return docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled), "doc_id"
    )

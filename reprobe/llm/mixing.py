"""Sample a corpus to meet target token shares for source, language and topic simultaneously.

Documents are aggregated into *cells*, one per combination of dimension values. Iterative
proportional fitting (raking) scales the cells' token weights to each dimension's targets in turn.
A document's sampling probability is its cell's weight divided by the cell's token count. Only
native Spark expressions are used.
"""

import warnings
from collections.abc import Mapping
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from reprobe.llm.columns import (
    bind_once,
    unique_column_name,
    uniform,
    text_or_empty,
    expand_struct,
    split_on_whitespace,
)
from reprobe.sources.workspace import prepare_lookup, materialize

_CONTENT_WORD_BYTES = 6
_CELLS_PER_TASK = 200_000
_ITERATIONS_PER_JOB = 4


@dataclass(frozen=True)
class TemperatureTarget:
    """Shares proportional to ``tokens ** exponent``: 1 preserves them, 0 makes them uniform."""

    exponent: float


# A mapping gives weights by dimension value. None is a valid key, and omitted values get weight 0.
Target = Mapping[object, float] | TemperatureTarget


def with_token_count_and_topic(docs: DataFrame, num_topics: int = 8) -> DataFrame:
    """Add ``n_tokens`` (the word count) and a ``topic``, for corpora without topic labels.

    The topic is a bucket of the minimum hash of the text's longer words, so texts that share more
    vocabulary are more likely to share a topic. A text without such words gets topic 0.
    """

    def summarize_words(words: Column) -> Column:
        def hash_content_word(word: Column) -> Column:
            return when(octet_length(word) >= _CONTENT_WORD_BYTES, xxhash64(word))

        min_hash = coalesce(array_min(transform(words, hash_content_word)), lit(0))
        topic = pmod(min_hash, lit(num_topics)).cast("int")
        return struct(
            topic.alias("topic"), size(words).cast("bigint").alias("n_tokens")
        )

    return expand_struct(
        docs, bind_once(split_on_whitespace(text_or_empty()), summarize_words)
    )


def _cell_key(targets: Mapping[str, Target]) -> Column:
    """Combine the dimensions into a struct, whose fields compare null-safely."""
    return struct(*targets)


def _with_marginals(
    cells: DataFrame, dimension: str, num_partitions: int, **totals: Column
) -> DataFrame:
    """Add marginal totals, aggregated over the cells with the same dimension value.

    Uses a window if the cells fit in one partition. Otherwise aggregates and joins to avoid skew,
    since a single language can account for most of the cells across millions of sources.
    """
    value = col("cell")[dimension]
    if num_partitions == 1:
        window = Window.partitionBy(value)
        return cells.withColumns(
            {name: total.over(window) for name, total in totals.items()}
        )
    cells = materialize(cells.drop(*totals))
    aggregations = (total.alias(name) for name, total in totals.items())
    marginals = prepare_lookup(cells.groupBy(value.alias("value")).agg(*aggregations))
    return cells.join(marginals, value.eqNullSafe(col("value"))).drop("value")


def _target_weight(value: Column, target: Target) -> Column:
    """Return the unnormalized target weight of a dimension value with ``margin`` tokens."""
    if isinstance(target, TemperatureTarget):
        return F.pow("margin", target.exponent)
    weight = when(lit(False), 0.0)
    for target_value, share in target.items():
        weight = weight.when(value.eqNullSafe(target_value), float(share))
    return weight.otherwise(0.0)


def _with_quotas(
    cells: DataFrame,
    targets: Mapping[str, Target],
    token_budget: float,
    num_partitions: int,
) -> DataFrame:
    """Add ``quota_N``, the target token count for the cell's value of dimension N."""
    for index, (dimension, target) in enumerate(targets.items()):
        totals = {"margin": F.sum("tokens"), f"cells_{index}": count("*")}
        cells = _with_marginals(cells, dimension, num_partitions, **totals)
        cells = cells.withColumn(
            f"quota_{index}", _target_weight(col("cell")[dimension], target)
        )
    cells = materialize(cells)
    indices = range(len(targets))
    totals = cells.selectExpr(*(f"sum(quota_{n} / cells_{n})" for n in indices)).first()
    quotas = (
        col(f"quota_{n}") * (token_budget / totals[n] if totals[n] else 0)
        for n in indices
    )
    return cells.select(
        "cell", "tokens", *(q.alias(f"quota_{n}") for n, q in enumerate(quotas))
    )


def _scale_to_quotas(
    cells: DataFrame, targets: Mapping[str, Target], num_partitions: int
) -> DataFrame:
    """Scale the weights to each dimension's quotas in turn, capped at each cell's token count."""
    for index, dimension in enumerate(targets):
        cells = _with_marginals(
            cells, dimension, num_partitions, margin=F.sum("weight")
        )
        scaled_weight = expr(
            f"coalesce(try_divide(weight * quota_{index}, margin), 0D)"
        )
        cells = cells.withColumn("weight", least(scaled_weight, "tokens"))
    return cells


def rake(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float = 0.5,
    tolerance: float = 1e-4,
    max_sweeps: int = 400,
) -> DataFrame:
    """Return each ``cell`` with its ``tokens``, fitted token ``weight`` and ``probability``.

    Null is treated as a regular value. Targets are normalized over the values present in the data.
    Documents are never upsampled, so a value with too few tokens for its target is included in
    full. Conflicting targets are met as closely as raking allows; see :func:`achieved_shares`.

    Args:
        docs: Rows with ``n_tokens`` and the dimension columns. Rows without tokens are ignored.
        targets: The target for each dimension, keyed by column name.
        token_share: The sample size, as a fraction of all tokens.
        tolerance: Stop once further iterations change the weights by less than this fraction of
            the sample size.
        max_sweeps: Iteration limit. A fit that has not converged is returned with a warning.
    """
    explicit_weights = (
        target.values()
        for target in targets.values()
        if not isinstance(target, TemperatureTarget)
    )
    if (
        not targets
        or not 0 < token_share <= 1
        or any(min(w, default=-1) < 0 for w in explicit_weights)
    ):
        raise ValueError(
            "give targets without negative weights, and a token share in (0, 1]"
        )
    cells = docs.filter("n_tokens > 0").groupBy(_cell_key(targets).alias("cell"))
    # Cache the cells while counting them, so they can be coalesced into as few files as needed.
    cell_totals = cells.agg(F.sum("n_tokens").cast("double").alias("tokens")).persist()
    num_cells, total_tokens = cell_totals.agg(count("*"), F.sum("tokens")).first()
    token_budget = token_share * (total_tokens or 0)
    num_partitions = max(1, ceil(num_cells / _CELLS_PER_TASK))
    cells = _with_quotas(
        cell_totals.coalesce(num_partitions), targets, token_budget, num_partitions
    )
    cell_totals.unpersist()
    cells = cells.withColumn("weight", col("tokens") * token_share)
    for _ in range(0, max_sweeps, _ITERATIONS_PER_JOB):
        cells = cells.coalesce(num_partitions).withColumn("before", col("weight"))
        for _ in range(_ITERATIONS_PER_JOB):
            cells = _scale_to_quotas(cells, targets, num_partitions)
        cells = materialize(cells)
        if (
            cells.selectExpr("sum(abs(weight - before))").first()[0] or 0
        ) <= tolerance * token_budget:
            break
    else:
        warnings.warn(
            f"the mix has not settled after {max_sweeps} sweeps", stacklevel=2
        )
    return cells.selectExpr(
        "cell", "tokens", "weight", "weight / tokens AS probability"
    )


def mix(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add each document's sampling ``probability`` from :func:`rake` and a ``sampled`` flag.

    The random draw depends only on the seed and ``doc_id``, so rows in the same cell with the same
    id (or a null id) get the same result. A document without tokens has probability 0. Existing
    columns with those two names are overwritten, and empty input gives empty output.
    """
    cell_column = unique_column_name(docs, "cell")
    probability_column = unique_column_name(docs, "chance")
    cell_probabilities = (
        rake(docs, targets, token_share)
        .select("cell", "probability")
        .toDF(cell_column, probability_column)
    )
    probability = coalesce(when(col("n_tokens") > 0, col(probability_column)), lit(0.0))
    is_sampled = uniform(lit("mix"), lit(seed), "doc_id") < probability
    return (
        docs.join(
            prepare_lookup(cell_probabilities),
            _cell_key(targets) == col(cell_column),
            "left",
        )
        .withColumns({"probability": probability, "sampled": is_sampled})
        .drop(cell_column, probability_column)
    )


def achieved_shares(mixed_docs: DataFrame, dimension: str) -> DataFrame:
    """Return the ``before``, ``expected`` and ``drawn`` token shares of each dimension value."""
    weights = {"before": "1", "expected": "probability", "drawn": "int(sampled)"}
    sums = (
        expr(f"sum(n_tokens * {weight}) AS {name}") for name, weight in weights.items()
    )
    marginals = materialize(
        mixed_docs.groupBy(col(dimension).alias("value")).agg(*sums)
    )
    totals = marginals.agg(*map(F.sum, weights)).first()
    shares = (
        try_divide(name, lit(total)).alias(name) for name, total in zip(weights, totals)
    )
    return marginals.select("value", *shares)

"""Score texts with a Witten-Bell bigram model whose counts are stored in a broadcast Bloom filter.

Texts are split on ASCII whitespace, with A-Z lowercased. Each text gets one end-of-sequence (EOS)
token, which also serves as the context of its first word. Tokens are identified by 64-bit hashes.
With h the token before w, c their counts, N the training token count and V the vocabulary size:

    P(w)     = (c(w) + 1) / (N + V + 1)
    P(w | h) = (c(h w) + escape(h) P(w)) / (held(h) + escape(h))

``held`` is the total count of the retained bigrams with context h. ``escape`` is the number of
those bigrams plus the total count of the ones pruned by the minimum count, which does not depend
on corpus size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    log10,
    make_valid_utf8,
    monotonically_increasing_id,
)

from reprobe.llm import batches
from reprobe.llm.columns import text_or_empty, expand_struct
from reprobe.llm.count_filter import CountFilter, probe_overflow, build_count_filter
from reprobe.sources.workspace import materialize, materialize_table

_COUNT_CHUNK_BYTES = 2 << 20
_ASKING_BYTES = 4 << 20
_EOS_HASH = 0x243F6A8885A308D3
# A bigram key takes these bits from the context hash and the rest from the token hash. The token
# bits are inverted so that the bigram of a repeated word doesn't collide with its unigram key.
_CONTEXT_MASK = -1 << 28
_HELD, _ESCAPE = 1, 2
_SCORES_SCHEMA = "n_tokens long, score double, base_score double, unlisted array<long>"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted Witten-Bell bigram model.

    Attributes:
        ngrams: The part of the quantised count filter that fits within the broadcast limit.
        overflow: The remaining filter segments, if any.
        token_count: Total number of training tokens (N).
        vocabulary_size: Number of distinct training tokens (V).
        frequent: Sorted keys and exact counts of the most frequent tokens.
        rare: The ``key`` and exact ``count`` of all other tokens.
    """

    ngrams: CountFilter
    overflow: DataFrame | None
    token_count: int
    vocabulary_size: int
    frequent: tuple[np.ndarray, np.ndarray]
    rare: DataFrame


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = batches.split_words(texts)
    tokens = np.insert(words.hashes.view(np.int64), words.offsets[1:], _EOS_HASH)
    return words.offsets + np.arange(len(texts) + 1), tokens


def _bigram_keys(tokens: np.ndarray) -> np.ndarray:
    return np.roll(tokens, 1) & _CONTEXT_MASK | ~tokens & ~_CONTEXT_MASK


def _count_ngrams(docs: pa.RecordBatch) -> pa.RecordBatch:
    tokens = _tokenize(docs["text"])[1]
    per_order = (
        np.unique(keys, return_counts=True) for keys in (tokens, _bigram_keys(tokens))
    )
    keys, counts = zip(*per_order)
    is_bigram = np.repeat([False, True], [len(order_keys) for order_keys in keys])
    columns = [is_bigram, np.concatenate(keys), np.concatenate(counts)]
    return pa.record_batch(columns, ["is_bigram", "key", "count"])


def _build_filter_entries(counts_df: DataFrame, floor: int) -> DataFrame:
    """Return n-grams seen at least ``floor`` times, plus ``held`` and ``escape`` per context."""
    retained_df = counts_df.filter(col("count") >= floor)
    contexts_df = (
        retained_df.groupBy(col("key").bitwiseAND(_CONTEXT_MASK).alias("context"))
        .agg(
            expr("sum(if(is_bigram, count, 0)) AS held"),
            expr("greatest(sum(if(is_bigram, 1 - count, count)), 1) AS escape"),
        )
        .filter("held > 0")
    )
    stack_expr = f"stack(2, context | {_HELD}, held, context | {_ESCAPE}, escape)"
    return retained_df.select("key", "count").union(
        materialize(contexts_df).selectExpr(stack_expr)
    )


def fit_language_model(
    docs: DataFrame,
    min_count: int = 2,
    max_filter_bytes: int = 128 << 20,
    max_frequent: int = 1_000_000,
) -> LanguageModel:
    """Fit a model by counting the unigrams and bigrams of all texts.

    Null texts are treated as empty, and rows are not deduplicated.

    Args:
        min_count: N-grams with a lower count are pruned from the filter and handled by backoff.
        max_filter_bytes: Maximum size of the broadcast part of the filter. The remaining segments
            are probed without broadcasting, so this limit does not affect results.
        max_frequent: Maximum number of exact token counts to broadcast. The rest are joined, so
            this limit does not affect results.
    """
    if min_count < 1 or max_filter_bytes < 0:
        raise ValueError(
            "the least count must be positive, and no bound can be negative"
        )
    texts_df = docs.select(make_valid_utf8(text_or_empty()).alias("text"))
    schema = "is_bigram boolean, key long, count long"
    # Chunks are pre-aggregated. Most keys are rare, so per-task partial aggregation would only
    # fill the heap.
    counts_df = (
        batches.map_chunks(texts_df, _count_ngrams, schema, _COUNT_CHUNK_BYTES)
        .repartition("key")
        .groupBy("is_bigram", "key")
        .agg(F.sum("count").alias("count"))
        .filter(f"NOT is_bigram OR count >= {min_count}")
    )
    counts_df = materialize_table(counts_df, "ngram-counts")

    vocab_df = counts_df.filter("NOT is_bigram").select("key", "count")
    histogram_df = vocab_df.groupBy(length(F.bin("count"))).agg(
        count("*"), F.sum("count")
    )
    token_count = 0
    vocabulary_size = 0
    rare_threshold = 0
    for bit_length, n_types, n_tokens in sorted(histogram_df.collect(), reverse=True):
        token_count = token_count + n_tokens
        vocabulary_size = vocabulary_size + n_types
        if vocabulary_size > max_frequent:
            rare_threshold = max(rare_threshold, 1 << bit_length)
    is_rare = col("count") < rare_threshold
    frequent = vocab_df.filter(~is_rare).toArrow().sort_by("key")
    return LanguageModel(
        *build_count_filter(
            _build_filter_entries(counts_df, min_count), min_count, max_filter_bytes
        ),
        token_count,
        vocabulary_size,
        (frequent["key"].to_numpy(), frequent["count"].to_numpy()),
        vocab_df.filter(is_rare),
    )


def _conditional_probabilities(
    ngrams: CountFilter,
    normalizer: int,
    unique_tokens: np.ndarray,
    token_idx: np.ndarray,
) -> np.ndarray:
    """Return P(w | h) for each token in the sequence ``unique_tokens[token_idx]``."""
    context_idx = np.roll(token_idx, 1)
    counts = ngrams.counts(unique_tokens)
    held = ngrams.counts(unique_tokens & _CONTEXT_MASK | _HELD, counts > 0)
    escape = ngrams.counts(unique_tokens & _CONTEXT_MASK | _ESCAPE, held > 0)
    held[escape == 0] = 0
    escape[escape == 0] = 1
    # A bigram can't be more frequent than its context or token. This bound saves probes and
    # corrects false positives.
    upper_bound = np.minimum(held[context_idx], counts[token_idx])
    bigram_counts = np.minimum(
        ngrams.counts(_bigram_keys(unique_tokens[token_idx]), upper_bound > 0),
        upper_bound,
    )
    return (
        bigram_counts + escape[context_idx] * ((counts + 1) / normalizer)[token_idx]
    ) / (held + escape)[context_idx]


def _score_batch(
    texts: pa.Array,
    normalizer: int,
    ngrams: CountFilter,
    keys: np.ndarray,
    counts: np.ndarray,
) -> pa.Array:
    """Score each text, returning its tokens that are missing from ``keys`` as ``unlisted``."""
    offsets, tokens = _tokenize(texts)
    unique_tokens, token_idx = np.unique(tokens, return_inverse=True)
    exact_counts = np.append(counts, 0)[batches.find(keys, unique_tokens)]
    unlisted_idx = np.flatnonzero((exact_counts == 0)[token_idx])
    return batches.to_struct_array(
        n_tokens=np.diff(offsets),
        score=np.add.reduceat(
            np.log10(
                _conditional_probabilities(ngrams, normalizer, unique_tokens, token_idx)
            ),
            offsets[:-1],
        ),
        base_score=np.add.reduceat(
            np.log10((exact_counts + 1) / normalizer)[token_idx], offsets[:-1]
        ),
        unlisted=batches.to_list_array(
            np.searchsorted(unlisted_idx, offsets), tokens[unlisted_idx]
        ),
    )


def _lookup_keys(texts: pa.Array) -> np.ndarray:
    """Return all filter keys that may be probed when scoring the texts."""
    tokens = _tokenize(texts)[1]
    unigrams = batches.distinct(tokens)
    contexts = unigrams & _CONTEXT_MASK
    return np.concatenate(
        [unigrams, contexts | _HELD, contexts | _ESCAPE, _bigram_keys(tokens)]
    )


def _score_with_overflow(
    indexed_df: DataFrame, model: LanguageModel, model_bc: Broadcast, normalizer: int
) -> DataFrame:
    """Score texts in chunks, first probing the filter segments that were not broadcast.

    Keys are deduplicated per chunk so that frequent words don't skew the load on a segment. A task
    holds only one chunk and its probe responses at a time.
    """

    def build_requests(docs: pa.Table) -> pa.Table:
        requests = model_bc.value[0].questions(
            _lookup_keys(docs["text"].combine_chunks())
        )
        return requests.append_column(
            "chunk", pa.repeat(docs["chunk"][0], len(requests))
        )

    def score_chunk(docs: pa.Table, responses: pa.Table) -> pa.Table:
        (ngrams, *frequent), texts = model_bc.value, docs["text"].combine_chunks()
        scores = _score_batch(
            texts,
            normalizer,
            ngrams.completed(_lookup_keys(texts), responses),
            *frequent,
        )
        names = ["doc_id", "row", *(field.name for field in scores.type)]
        return pa.table([docs["doc_id"], docs["row"], *scores.flatten()], names)

    index_in_chunk = batches.map_texts(
        lambda texts: pa.array(np.arange(len(texts))), "long", _ASKING_BYTES
    )
    columns = {
        "chunk": col("row") - index_in_chunk,
        "text": make_valid_utf8(text_or_empty()),
    }
    chunked_df = materialize_table(indexed_df.withColumns(columns), "text-chunks")
    chunks = chunked_df.groupBy("chunk")
    chunk_count = chunked_df.filter("row = chunk").count()
    requests_df = chunks.applyInArrow(
        build_requests, "segment long, packed binary, chunk long"
    )
    responses_df = probe_overflow(
        requests_df, chunk_count, model.overflow, model.ngrams.layout
    )
    schema = f"doc_id {indexed_df.schema['doc_id'].dataType.simpleString()}, row long, {_SCORES_SCHEMA}"
    return chunks.cogroup(responses_df.groupBy("chunk")).applyInArrow(
        score_chunk, schema
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per input row.

    ``score`` is the log10 probability of the whole text. ``base_score`` is the same under the
    unigram model P(w) with exact counts, and ``n_known`` counts the tokens seen in training.

    A null or empty text is scored as a single EOS token. IDs may be null or duplicated, other
    columns are ignored, and empty input produces empty output. A model fitted on an empty corpus
    assigns every token probability 1.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast((model.ngrams, *model.frequent))
    normalizer = model.token_count + model.vocabulary_size + 1
    indexed_df = docs.select(
        "doc_id", "text", monotonically_increasing_id().alias("row")
    )
    if model.overflow is None:
        scores = batches.map_texts(
            lambda texts: _score_batch(texts, normalizer, *model_bc.value),
            _SCORES_SCHEMA,
        )
        scored_df = expand_struct(indexed_df, scores)
    else:
        scored_df = _score_with_overflow(indexed_df, model, model_bc, normalizer)
    scored_df = materialize_table(scored_df.drop("text"), "text-scores")
    rare_scores_df = (
        scored_df.select("row", explode("unlisted").alias("key"))
        .join(model.rare, "key")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("count") + 1)).alias("rare_score"),
        )
    )
    scored_df = scored_df.withColumn("n_listed", expr("n_tokens - size(unlisted)"))
    return scored_df.join(rare_scores_df, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_listed + coalesce(n_rare, 0) AS n_known",
        "base_score + coalesce(rare_score, 0) AS base_score",
        "score",
    )

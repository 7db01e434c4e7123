"""Toxicity scoring with two Kneser-Ney bigram models, one for toxic and one for non-toxic text.

Most words carry no toxicity signal, and their noise would outweigh the few that do. The vocabulary
is therefore limited to *markers*: words that follow far more distinct words in one class than in
the other. Rare words back off to their stem. All remaining words map to one out-of-vocabulary
token, within which both classes share a distribution that cancels out of the likelihood ratio.

Each model backs off from its bigrams to its continuation counts, and from those to the continuation
counts pooled over both classes. The score is a logistic function of the log-likelihood ratio per
word.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, when, xxhash64

from reprobe.llm import batches
from reprobe.llm.columns import sample_labelled_texts, expand_struct
from reprobe.sources.workspace import materialize

DISCOUNT = 0.75

# A stem is a word's byte prefix, encoded as an integer and tagged with the prefix length.
_STEM_MASKS_AND_TAGS = [((1 << 8 * length) - 1, length << 56) for length in (4, 6)]
_STEM_STRIDE = 8
_L2_PENALTY = np.array([1e-4, 1e-2])
_LOSS_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ToxicityModel:
    """Log-probability ratios between the two language models, with calibration parameters.

    Attributes:
        markers: Sorted word hashes and stems. Marker n has token id n + 1; other words have id 0.
        log_ratios: log P(toxic) - log P(non-toxic) of a token (column) given the previous (row).
        slope: Change in the score's logit per unit of a text's mean log ratio.
        intercept: The score's logit when the mean log ratio is 0.
    """

    markers: np.ndarray
    log_ratios: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0


def _lag_within_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lag ``values`` by one position within each text, filling the first position with 0."""
    lagged = np.concatenate([np.zeros(1, values.dtype), values])
    lagged[offsets] = 0
    return lagged[:-1]


def _extract_contexts(examples: pa.RecordBatch) -> pa.RecordBatch:
    words = batches.split_words(examples["text"], batches.PUNCTUATION_TABLE)
    return pa.record_batch(
        {
            "label": examples["label"].take(
                batches.offsets_to_parent_indices(words.offsets)
            ),
            "before": _lag_within_text(words.hashes, words.offsets).astype(np.int32),
            "word": words.hashes.view(np.int64),
            "head": words.heads.view(np.int64),
        }
    )


def _select_markers(
    examples: DataFrame, min_contexts: int, min_ratio: float, max_markers: int
) -> np.ndarray:
    """Select markers by per-class continuation counts, which duplicated passages don't inflate."""
    contexts = batches.map_chunks(
        examples, _extract_contexts, "label int, before int, word long, head long"
    )
    stems = (
        col("head").bitwiseAND(mask).bitwiseOR(tag)
        for mask, tag in _STEM_MASKS_AND_TAGS
    )
    form_counts = materialize(
        contexts.distinct()
        .select("label", explode(array("word", *stems)).alias("form"))
        .groupBy("form")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("ordinary"))
    )
    total_toxic, total_non_toxic = form_counts.agg(
        F.sum("toxic"), F.sum("ordinary")
    ).first()
    if not total_toxic or not total_non_toxic:
        return np.empty(0, np.int64)
    toxic = col("toxic")
    non_toxic = col("ordinary")
    prior_odds = total_toxic / total_non_toxic
    ratio = greatest(
        when(toxic >= min_contexts, toxic / (non_toxic + 1) / prior_odds),
        when(non_toxic >= min_contexts, non_toxic / (toxic + 1) * prior_odds),
    )
    top_forms = (
        form_counts.filter(ratio >= min_ratio)
        .orderBy(ratio.desc(), "form")
        .limit(max_markers)
    )
    return np.sort(top_forms.select("form").toArrow()["form"].to_numpy())


def _extract_bigrams(
    markers: np.ndarray, texts: pa.Array, training: bool
) -> tuple[np.ndarray, ...]:
    """Return each word's text index, previous token id and token id (its longest matching marker).

    In training, some contexts use a shorter match so that stems have counts for unseen words.
    """
    words = batches.split_words(texts, batches.PUNCTUATION_TABLE)
    stems = (
        words.heads.view(np.int64) & mask | tag for mask, tag in _STEM_MASKS_AND_TAGS
    )
    max_level = (
        _lag_within_text(words.hashes, words.offsets) % _STEM_STRIDE
        if training
        else len(_STEM_MASKS_AND_TAGS)
    )
    token_ids = np.zeros(len(words.hashes), np.int64)
    for level, form in enumerate((*stems, words.hashes.view(np.int64))):
        marker_idx = batches.find(markers, form)
        use_marker = (marker_idx >= 0) & ((token_ids == 0) | (level <= max_level))
        token_ids = np.where(use_marker, marker_idx + 1, token_ids)
    return (
        batches.offsets_to_parent_indices(words.offsets),
        _lag_within_text(token_ids, words.offsets),
        token_ids,
    )


def _count_bigrams(markers: np.ndarray, examples: pa.RecordBatch) -> pa.RecordBatch:
    text_idx, prev_ids, token_ids = _extract_bigrams(
        markers, examples["text"], training=True
    )
    labels = examples["label"].to_numpy()[text_idx]
    vocab_size = len(markers) + 1
    flat_indices = np.ravel_multi_index(
        (labels, prev_ids, token_ids), (2, vocab_size, vocab_size)
    )
    return pa.record_batch(
        list(np.unique(flat_indices, return_counts=True)), ["cell", "count"]
    )


def _interpolate(counts: np.ndarray, lower_order: np.ndarray) -> np.ndarray:
    """Apply absolute discounting and interpolate with a lower-order distribution."""
    total = counts.sum(axis=-1, keepdims=True)
    backoff_mass = DISCOUNT * np.count_nonzero(counts, axis=-1, keepdims=True) + (
        total == 0
    )
    return (np.maximum(counts - DISCOUNT, 0) + backoff_mass * lower_order) / np.maximum(
        total, 1
    )


def kneser_ney(counts: np.ndarray) -> list[np.ndarray]:
    """Estimate P(token | previous) per class from counts indexed by (class, previous, token)."""
    pooled_counts = counts.any(axis=0).sum(axis=0) + 1
    pooled_probs = pooled_counts / pooled_counts.sum()
    return [
        _interpolate(bigrams, _interpolate((bigrams > 0).sum(axis=0), pooled_probs))
        for bigrams in counts
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _calibrate(log_ratios: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit an L2-regularised logistic regression's slope and intercept by damped Newton steps."""
    features = np.column_stack([log_ratios, np.ones(len(log_ratios))])

    def loss(weights: np.ndarray) -> float:
        log_loss = np.logaddexp(0, (1 - 2 * labels) * (features @ weights))
        return log_loss.sum() + _L2_PENALTY @ weights**2 / 2

    weights, improvement = np.zeros(2), np.inf
    while improvement > _LOSS_TOLERANCE:
        probs = _sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + np.diag(_L2_PENALTY)
        step = np.linalg.solve(
            hessian, features.T @ (probs - labels) + _L2_PENALTY * weights
        )
        while (improvement := loss(weights) - loss(weights - step)) < 0:
            step /= 2
        weights -= step
    return float(weights[0]), float(weights[1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_markers: int = 2000,
    min_contexts: int = 5,
    min_ratio: float = 20.0,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Null labels are ignored and examples are deduplicated. Unless both classes have examples, no
    markers are selected and all texts with at least one word get the same score.

    Args:
        max_examples: Maximum number of labelled documents to train on.
        max_markers: Maximum vocabulary size; model size grows quadratically with it.
        min_contexts: Minimum number of distinct words that a marker must follow in its class.
        min_ratio: Minimum ratio of a marker's continuation probability to that in the other class.
    """
    examples = sample_labelled_texts(docs, labels, "toxic", max_examples).select(
        "text", "label"
    )
    examples = materialize(examples.distinct())
    markers = _select_markers(examples, min_contexts, min_ratio, max_markers)

    partial_counts = batches.map_chunks(
        examples, partial(_count_bigrams, markers), "cell long, count long"
    )
    flat_indices, totals = partial_counts.groupBy("cell").sum("count").toArrow().columns
    counts = np.zeros((2, len(markers) + 1, len(markers) + 1), np.int64)
    counts.flat[flat_indices.to_numpy()] = totals.to_numpy()
    non_toxic_probs, toxic_probs = kneser_ney(counts)
    model = ToxicityModel(markers, np.log(toxic_probs / non_toxic_probs))

    scored_df = score_toxicity(examples, model).withColumn(
        "draw", xxhash64("text", "label")
    )
    sample = (
        scored_df.orderBy("draw")
        .limit(max_examples)
        .select("log_ratio", "label")
        .toArrow()
    )
    slope, intercept = _calibrate(*(column.to_numpy() for column in sample.columns))
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``log_ratio`` (per-word mean over the full text) and ``score`` (toxicity probability).

    Both depend only on the text, so identical texts get identical scores, and both are 0 for null
    text or text with no words. Existing columns with these names are overwritten. Empty input
    produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        model = broadcast_model.value
        text_idx, prev_ids, token_ids = _extract_bigrams(
            model.markers, texts, training=False
        )
        word_counts = np.bincount(text_idx, minlength=len(texts))
        log_ratios = np.bincount(
            text_idx, model.log_ratios[prev_ids, token_ids], len(texts)
        ) / word_counts.clip(1)
        scores = _sigmoid(model.slope * log_ratios + model.intercept) * (
            word_counts > 0
        )
        return batches.to_struct_array(log_ratio=log_ratios, score=scores)

    return expand_struct(
        docs, batches.map_texts(score, "log_ratio double, score double")
    )

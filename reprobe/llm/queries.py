"""Queries that run the corpus operators with production settings on a data directory's tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from reprobe.llm import (
    embedding_dedup,
    language_model,
    licenses,
    minhash,
    mixing,
    pii,
    quality_rules,
    segmentation,
    sharding,
    toxicity,
)
from reprobe.llm.columns import text_or_empty
from reprobe.llm.pieces import Vocabulary
from reprobe.llm.pii_examples import generate_synthetic_examples
from reprobe.llm.pii_patterns import PATTERNS
from reprobe.sources.tables import table_path
from reprobe.sources.workspace import materialize

SHARD_COUNT = 24
TOXICITY_THRESHOLD = 0.7
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

# Large sources and topics are downweighted more than large languages.
MIX_TARGETS = {
    "source": mixing.TemperatureTarget(0.5),
    "lang": mixing.TemperatureTarget(0.7),
    "topic": mixing.TemperatureTarget(0.5),
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_vocabulary(model_dir: str | None = None, alpha: float = 1.0) -> Vocabulary:
    """Load the production SentencePiece model from ``model_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Vocabulary(
        os.path.join(
            model_dir or os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL_FILE
        ),
        alpha,
    )


def read_reference_sql(name: str) -> str:
    """Read the named query's brute-force DuckDB reference SQL, stored next to this module."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def _in_fold(fold: int, num_folds: int) -> Column:
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def _format_spans(spans_col: str, label_field: str) -> Column:
    """Format spans as a comma-separated string of ``label:start:end`` entries."""
    parts = transform(
        spans_col, lambda span: concat_ws(":", span[label_field], span.start, span.end)
    )
    return array_join(parts, ",")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base check and learned rules."""
    docs = read_corpus_table(spark, data_dir)
    rules = quality_rules.learn_rules(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = quality_rules.evaluate_quality(docs, rules)
    return evaluated_df.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license match count, highest-coverage match and match spans."""
    best_match = expr(
        "array_max(transform(licenses, found -> struct(found.coverage, found.license)))"
    )
    return licenses.scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        size("licenses").cast("bigint").alias("n_matches"),
        best_match["license"].alias("license"),
        best_match["coverage"].alias("coverage"),
        _format_spans("licenses", "license").alias("spans"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 24 shards of similar byte size, co-locating identical texts."""
    sized_df = sharding.with_size_and_group_key(read_corpus_table(spark, data_dir))
    checksum = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    metadata_df = materialize(sized_df.select("doc_id", "size", "group_key", checksum))
    law_expr = "'bytes' AS law"
    grown_shard_expr = "int(NULL) AS grown_shard"
    sharded_df = sharding.shard_by_count(metadata_df, SHARD_COUNT)
    return sharded_df.selectExpr(
        "doc_id", "size", "text_crc32", law_expr, "shard", "slot", grown_shard_expr
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the regex-matched spans."""
    tagger = pii.fit_tagger(generate_synthetic_examples(spark))
    count_exprs = (
        f"bigint(size(filter(base_spans, s -> s.kind = '{k}'))) AS n_{k}"
        for k in PATTERNS
    )
    return pii.find_personal_data(read_corpus_table(spark, data_dir), tagger).select(
        "doc_id",
        *map(expr, count_exprs),
        sha2(_format_spans("base_spans", "kind"), 256).alias("base_sha256"),
        _format_spans("spans", "kind").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one third of the labels from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(1, 3)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored_df = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "log_ratio"
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85 over three-word shingles."""
    config = minhash.SimilarityConfig(shingle_words=3, threshold=0.85)
    return minhash.near_duplicates(read_corpus_table(spark, data_dir), config)


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct piece id sequences per document, with their probabilities."""
    return segmentation.encode(read_corpus_table(spark, data_dir), read_vocabulary())


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group near-duplicate embeddings within each label at a cosine similarity of 0.98."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return embedding_dedup.find_near_duplicate_vectors(vectors, threshold=0.98)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's inclusion probability and flag for a balanced sample of half the tokens."""
    mixed_df = mixing.mix(
        mixing.with_token_count_and_topic(read_corpus_table(spark, data_dir)),
        MIX_TARGETS,
    )
    return mixed_df.select("doc_id", *MIX_TARGETS, "n_tokens", "probability", "sampled")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out one seventh of them from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(2, 7)
    model = language_model.fit_language_model(docs.filter(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.token_count).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )

"""From raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes the session, the previous stage's output and the data directory. All but the last
return documents and pass extra columns through unchanged. Empty input produces empty output. Each
stage's output is written to Parquet and read back to truncate lineage, so losing an executor never
recomputes earlier stages. Usage: ``corpus_pipeline.py DATA_FOLDER OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from reprobe.llm import minhash, mixing, pii, quality_rules, segmentation
from reprobe.llm.pii_examples import generate_synthetic_examples
from reprobe.llm.queries import MIX_TARGETS, read_corpus_table, read_vocabulary
from reprobe.session import job_session
from reprobe.sources.workspace import new_work_folder, scratch_space


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or fail rules learned from the labels.

    Null and empty texts are dropped. Each row is evaluated independently.
    """
    rules = quality_rules.learn_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    return quality_rules.filter_by_quality(docs, rules)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% similarity of five-word shingles, keeping the smallest id per group.

    Identical rows collapse to one. Rows with no words or no id never match and are kept.
    """
    return minhash.drop_near_duplicates(
        docs, minhash.SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null text stays null."""
    redacted_df = pii.redact(docs, pii.fit_tagger(generate_synthetic_examples(spark)))
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, balanced across sources, languages and topics.

    A null source or language forms its own group. Documents with no words are dropped.
    """
    packed_df = docs.select(
        "doc_id", "text", "source", "lang", struct("*").alias("document")
    )
    return (
        mixing.mix(mixing.with_token_count_and_topic(packed_df), MIX_TARGETS)
        .filter("sampled")
        .select("document.*")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample three distinct piece id sequences per document, verifying each by decoding it."""
    return segmentation.encode(docs, read_vocabulary())


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, cleaning up temporary data after each one."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = new_work_folder(spark, name)
        with scratch_space(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


def main() -> None:
    """Run the pipeline and write the result to a new Parquet directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="folder to create")
    args = parser.parse_args()
    with job_session({}) as spark, scratch_space(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

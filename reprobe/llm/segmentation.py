"""Encode texts as sampled SentencePiece id sequences, and decode them back to text.

Training on multiple segmentations of each text regularises a model (Kudo, 2018). Segmentations are
sampled without replacement by :mod:`reprobe.llm.lattice`. No shuffle is required.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, when, xxhash64

from reprobe.llm import batches
from reprobe.llm.columns import text_or_empty
from reprobe.llm.lattice import Lattice, log_inclusion
from reprobe.llm.pieces import Vocabulary
from reprobe.llm.shipping import distribute_package

_OUTPUT_SCHEMA = (
    "doc_id long, sample int, piece_ids array<int>, "
    "log_probability double, log_inclusion double, round_trip boolean"
)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, num_samples: int = 3, seed: int = 0
) -> DataFrame:
    """Return a row for each of ``num_samples`` distinct segmentations per full text, or all if fewer.

    ``sample`` is the zero-based draw order. ``log_probability`` is the log probability of
    ``piece_ids`` given the text, and ``log_inclusion`` is their log inclusion probability.
    Weighting each segmentation by the ratio of the two probabilities gives unbiased estimates of
    sums over all segmentations. ``round_trip`` is true if the ids decode back to the text.

    Sampling depends only on the seed, ``doc_id`` and text, so duplicate rows and task retries give
    the same results; a null id is treated like any other key. Texts are not normalised, and
    out-of-vocabulary characters fall back to bytes. Words over 1,024 bytes are split. Null or empty
    text has a single empty segmentation. Other columns are ignored. Empty input gives empty output.
    """
    if num_samples < 1:
        raise ValueError("there must be a sample")
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"].cast(pa.large_binary())
        output_batches = []
        samples, thresholds = Lattice(broadcast_vocab.value, texts).sample(
            batch["seed"].to_numpy(), num_samples
        )
        for sample_index, sample in enumerate(samples):
            decoded = broadcast_vocab.value.decode(sample.pieces)
            columns = {
                "doc_id": batch["doc_id"].take(sample.texts),
                "sample": np.full(len(sample.texts), sample_index, np.int32),
                "piece_ids": sample.pieces,
                "log_probability": sample.log_probability,
                "log_inclusion": log_inclusion(
                    sample.log_probability, thresholds[sample.texts]
                ),
                "round_trip": pc.equal(decoded, texts.take(sample.texts)),
            }
            output_batches.append(pa.record_batch(columns))
        return pa.concat_batches(output_batches)

    doc_id = col("doc_id").cast("long")
    input_df = docs.select(
        doc_id, make_valid_utf8(text_or_empty()), xxhash64(lit(seed), doc_id)
    )
    return batches.map_chunks(
        input_df.toDF("doc_id", "text", "seed"), encode_batch, _OUTPUT_SCHEMA
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``text`` column decoded from ``piece_ids``, or null where ``piece_ids`` is null.

    Control pieces, null ids and out-of-vocabulary ids are skipped. Invalid UTF-8 bytes are
    replaced with U+FFFD.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batch(piece_ids: pa.Array) -> pa.Array:
        return broadcast_vocab.value.decode(piece_ids).cast(pa.binary())

    distribute_package()
    valid_ids = F.filter(
        "piece_ids", lambda piece_id: piece_id.between(0, len(vocabulary.surfaces) - 1)
    )
    text = make_valid_utf8(arrow_udf(decode_batch, "binary")(valid_ids).cast("string"))
    return df.withColumn("text", when(col("piece_ids").isNotNull(), text))

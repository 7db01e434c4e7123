"""Tests for near-duplicate vector detection against a brute-force pairwise comparison."""

import numpy as np
import pyarrow as pa

from reprobe.llm import embedding_dedup, queries
from tests.llm.corpus import run_reference_sql, with_conflicting_columns, write_corpus
from tests.support import assert_results_equal, collect_sorted_rows

VECTOR_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def test_quantized_cosine_similarity_is_within_error_bound():
    vectors = np.random.default_rng(0).standard_cauchy((300, 24))
    codes, scale, error = embedding_dedup.quantise(pa.array(vectors.tolist())).flatten()
    dequantized = np.array(codes.to_pylist()) * scale.to_numpy()[:, None]
    norm_bound = 1 + error.to_numpy()
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (
        np.abs(normalized @ normalized.T - dequantized @ dequantized.T)
        <= np.outer(norm_bound, norm_bound) - 1
    ).all()
    assert norm_bound.max() < 1.02


def test_pairs_near_threshold_match_brute_force_across_tiles(spark, tmp_path):
    rng = np.random.default_rng(1)
    clustered = rng.normal(size=(4, 16))[rng.integers(4, size=300)] + rng.normal(
        0, 0.2, (300, 16)
    )
    arc = [[np.cos(angle), np.sin(angle)] for angle in np.arange(0, 3, 0.2003)]
    edge_cases = [None, [], [0.0] * 16, [1.0, None], [1.0, np.nan], [1.0, np.inf]]
    edge_cases += [[3e38, 1e30], [1e-44, 0]]
    vectors = [
        *clustered.tolist(),
        *[clustered[0].tolist()] * 150,
        *arc,
        *edge_cases * 2,
    ]
    labels = [None if i % 50 == 7 else int(i < 100) for i in range(len(vectors))]
    table = pa.table([rng.permutation(len(vectors)), vectors, labels], VECTOR_SCHEMA)
    actual = embedding_dedup.find_near_duplicate_vectors(
        spark.createDataFrame(table), block_size=40
    )
    data_dir = write_corpus(tmp_path, embeddings=table)
    expected = run_reference_sql(data_dir, "embeddings", "vector_duplicates")
    assert len(set(collect_sorted_rows(expected, "n_links"))) > 10
    assert_results_equal(actual, expected)


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    vectors = [[1, 0], [1, 0], [2, 0], [1, 0], [0, 1]]
    table = pa.table([[5, 5, 3, None, 5], vectors, [0] * 5], VECTOR_SCHEMA)
    actual = embedding_dedup.find_near_duplicate_vectors(
        with_conflicting_columns(spark.createDataFrame(table))
    )
    duplicate_id_rows = [(5, 0, 3, False), (5, 2, 3, False), (5, 2, 3, False)]
    assert collect_sorted_rows(actual) == [
        (None, 0, None, True),
        (3, 2, 3, True),
        *duplicate_id_rows,
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = write_corpus(tmp_path, embeddings=VECTOR_SCHEMA.empty_table())
    expected = run_reference_sql(data_dir, "embeddings", "vector_duplicates")
    assert_results_equal(queries.vector_duplicates(spark, data_dir), expected)


def test_distinct_vectors_with_same_id_merge_components(spark):
    x_axis, y_axis = [1.0, 0.0], [0.0, 1.0]
    columns = {
        "vec_id": [1, 5, 5, 9],
        "label": [0] * 4,
        "embedding": [x_axis, x_axis, y_axis, y_axis],
    }
    actual = embedding_dedup.find_near_duplicate_vectors(
        spark.createDataFrame(pa.table(columns))
    )
    assert collect_sorted_rows(actual) == [
        (vec_id, 1, 1, vec_id == 1) for vec_id in columns["vec_id"]
    ]

"""Near-duplicate vector detection with int8 candidate filtering and double-precision verification.

A unit vector x is quantised as ``scale * codes``, with an error of norm e(x). By the Cauchy-Schwarz
inequality, the dot product of two quantised vectors differs from the true cosine similarity by at
most e(x) + e(y) + e(x) e(y). Tiles contain only the codes, and a pair is recomputed only if its
upper bound reaches the threshold, so the result is identical to an all-pairs comparison. The work
is quadratic in the number of distinct vectors per label and is split into fixed-size tasks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    size,
    struct,
    xxhash64,
)

from reprobe.llm import batches, tiles
from reprobe.llm.columns import expand_struct
from reprobe.llm.shipping import distribute_package
from reprobe.operators.identity import connected_components
from reprobe.sources.workspace import materialize, materialize_table

_BLOCKING_KEY = ("label", "dimensions")
_LINKS_SCHEMA = (
    "node struct<component_id long, content long>, links long, high long, low long"
)
_MAX_QUANTIZED_VALUE = 127
# Up to this many dimensions, float32 dot products of codes are exact, and BLAS computes them fast.
_EXACT_FLOAT_DIMENSIONS = 2**24 // _MAX_QUANTIZED_VALUE**2
_ROUNDING_TOLERANCE = 1e-9


def _rescale(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Scale each vector by a power of two to avoid overflow or underflow when squaring."""
    offsets, values = batches.flatten_list_array(vectors)
    values = values.astype(np.float64)
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
    return offsets, np.ldexp(values, -np.repeat(exponents, np.diff(offsets)))


def quantise(vectors: pa.Array) -> pa.Array:
    """Quantise each unit-normalised vector to int8 ``codes`` with a ``scale`` and L2 ``error``."""
    offsets, values = _rescale(vectors)
    starts = offsets[:-1]
    parent_indices = batches.offsets_to_parent_indices(offsets)
    unit = values / np.sqrt(np.add.reduceat(values**2, starts))[parent_indices]
    scale = np.maximum.reduceat(np.abs(unit), starts) / _MAX_QUANTIZED_VALUE
    codes = np.rint(unit / scale[parent_indices])
    error = np.sqrt(
        np.add.reduceat((unit - codes * scale[parent_indices]) ** 2, starts)
    )
    codes = batches.to_list_array(offsets, codes.astype(np.int8))
    return batches.to_struct_array(codes=codes, scale=scale, error=error)


def _candidate_pairs(threshold: float, tile: pa.Table) -> Iterator[tiles.Pairs]:
    codes = batches.flatten_list_array(tile["codes"])[1].reshape(len(tile), -1)
    codes = codes.astype(
        np.float32 if codes.shape[1] <= _EXACT_FLOAT_DIMENSIONS else np.float64
    )
    scale = tile["scale"].to_numpy()
    norm_bound = 1 + tile["error"].to_numpy()
    for left, right, pair_mask in tiles.iter_pair_blocks(tile):
        upper_bound = (codes[left] @ codes[right].T) * scale[left, None] * scale[right]
        upper_bound += norm_bound[left, None] * norm_bound[right] - 1
        rows, columns = np.nonzero(
            pair_mask & (upper_bound >= threshold - _ROUNDING_TOLERANCE)
        )
        yield left[rows], right[columns]


def _tile_links(threshold: float, tile: pa.Table) -> pa.Table:
    """Return the degree and minimum reachable component id of each linked row in a tile."""
    vectors = _rescale(tile["embedding"])[1].reshape(len(tile), -1)
    norms = np.sqrt((vectors**2).sum(axis=1))
    copies = tile["copies"].to_numpy()
    degrees = np.zeros(len(tile), np.int64)
    original_ids = min_ids = tile["component_id"].to_numpy()
    for left, right in _candidate_pairs(threshold, tile):
        dot_products = np.empty(len(left))
        rows, starts = np.unique(left, return_index=True)
        for row, pairs in zip(rows, map(slice, starts, [*starts[1:], None])):
            dot_products[pairs] = vectors[right[pairs]] @ vectors[row]
        is_match = dot_products / (norms[left] * norms[right]) >= threshold
        left, right = left[is_match], right[is_match]
        np.add.at(degrees, left, copies[right])
        np.add.at(degrees, right, copies[left])
        min_ids = tiles.min_component_labels(min_ids, left, right)
    links = pa.table(
        {"node": tile["node"], "links": degrees, "high": original_ids, "low": min_ids}
    )
    return links.filter(degrees > 0)


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.98, block_size: int = 4096
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if they have the same ``label`` and the cosine similarity of their
    ``embedding`` is at least ``threshold``. Each connected component is identified by its smallest
    id, and that vector is kept. A row has no links if its id, label or vector is null, or if the
    vector is empty, zero or has a null or non-finite element. Vectors of different dimensions are
    never linked. A duplicate row counts as a separate vector, and rows with the same id belong to
    the same component. Other columns are ignored, and empty input gives an empty result.

    Args:
        block_size: Approximate number of distinct vectors on each side of a tile.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    distribute_package()
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        is_finite & exists("embedding", lambda x: x != 0) & col("vec_id").isNotNull()
    )
    is_valid = coalesce(is_valid & col("label").isNotNull(), lit(False))
    df = vectors.select(col("vec_id").cast("bigint"), "label", "embedding")

    nodes = (
        df.filter(is_valid)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("component_id"), count("*").alias("copies"))
        .withColumn("dimensions", size("embedding"))
    )
    quantise_udf = arrow_udf(
        quantise, "codes array<tinyint>, scale double, error double"
    )
    # The content hash distinguishes different vectors that share an id.
    node_key = struct("component_id", xxhash64("label", "embedding").alias("content"))
    nodes = expand_struct(nodes, quantise_udf("embedding")).withColumn("node", node_key)
    nodes = materialize_table(nodes, "vectors")

    tiling = tiles.TiledRows(
        nodes.drop("embedding"), _BLOCKING_KEY, lit(1 / block_size)
    )
    candidates = tiling.screen(tiling.rows, partial(_candidate_pairs, threshold))
    with_vectors = candidates.join(nodes.select("node", "embedding"), "node")
    links = materialize(
        tiling.per_tile(with_vectors, partial(_tile_links, threshold), _LINKS_SCHEMA)
    )
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(links.filter("high != low").select("high", "low"))
    clustered_nodes = tiles.relabel(
        nodes.join(degrees, "node", "left"), "component_id", components
    )

    n_links = coalesce("links", lit(0)) + col("copies") - 1
    valid_rows = df.filter(is_valid).join(clustered_nodes, ["label", "embedding"])
    invalid_rows = df.filter(~is_valid).select("vec_id", lit(0), "vec_id")
    assignments = valid_rows.select(
        "vec_id", n_links.alias("n_links"), "component_id"
    ).union(invalid_rows)
    return tiles.with_dedup_flags(assignments, df.select("vec_id"))

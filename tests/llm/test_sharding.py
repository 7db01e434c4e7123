"""Test bin packing against a reference best-fit decreasing algorithm, and check shard invariants."""

import random
import zlib

import pyarrow.parquet as pq
import pytest

from reprobe.llm import queries, sharding
from reprobe.llm.bins import BinTreap
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    make_documents_table,
    write_corpus,
)
from tests.support import collect_records, collect_sorted_rows, group_by_columns

TEXTS = [f"{n}".ljust(random.Random(n).randrange(10, 400)) for n in range(1500)]


@pytest.fixture
def small_lanes(monkeypatch):
    for name, size in (
        ("_LARGEST_GROUPS", 100),
        ("_LANE_GROUPS", 500),
        ("_NUMBERED_ROWS", 200),
    ):
        monkeypatch.setattr(sharding, name, size)


def find_best_fit(free_space, size):
    candidates = [
        (space, bin_id) for bin_id, space in enumerate(free_space) if space >= size
    ]
    if not candidates:
        return None
    free_space[min(candidates)[1]] -= size
    return min(candidates)[1]


def validate_and_get_shard_sizes(assignments, group_column="text"):
    """Assert that slots are contiguous and no group is split, then return sorted shard sizes in bytes."""
    rows = collect_records(assignments)
    shards = group_by_columns(rows, "shard").values()
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards
    )
    group_shard_pairs = {(getattr(row, group_column), row.shard) for row in rows}
    assert len(group_shard_pairs) == len(dict(group_shard_pairs))
    return sorted(sum(row.size for row in shard_rows) for shard_rows in shards)


def test_treap_selects_same_bin_as_linear_search():
    rng = random.Random(0)
    free_space = [rng.randrange(60) for _ in range(300)]
    bins = BinTreap((space, bin_id) for bin_id, space in enumerate(free_space))
    for size in rng.choices(range(1, 30), k=1000):
        assert bins.place(size) == find_best_fit(free_space, size)


def test_parallel_packing_uses_at_most_one_more_shard_than_sequential(
    spark, small_lanes
):
    free_space = []
    for size in sorted((len(text) + 8 for text in TEXTS), reverse=True):
        if find_best_fit(free_space, size) is None:
            free_space.append(3000 - size)
    docs = sharding.with_size_and_group_key(documents(spark, [*TEXTS, "x" * 5000]))
    *sizes, largest_size = validate_and_get_shard_sizes(
        sharding.shard_by_capacity(docs, 3000)
    )
    assert (sum(sizes), largest_size) == (
        3000 * len(free_space) - sum(free_space),
        5008,
    )
    assert max(sizes) <= 3000
    assert len(sizes) <= len(free_space) + 1


def test_skewed_group_gets_dedicated_shard_and_others_are_balanced(
    spark, tmp_path, small_lanes
):
    texts = [*TEXTS, *["é" * 100] * 700, None]
    data_dir = write_corpus(tmp_path, documents=make_documents_table(texts))
    assignments = queries.shard_assignment(spark, data_dir).toArrow()
    *sizes, largest_size = validate_and_get_shard_sizes(assignments, "text_crc32")
    assert (len(sizes), largest_size) == (23, 700 * 208)
    assert sizes[-1] - sizes[0] <= 0.01 * sizes[0]
    encoded = [(text or "").encode() for text in texts]
    expected = [
        (doc_id, len(text_bytes) + 8, zlib.crc32(text_bytes))
        for doc_id, text_bytes in enumerate(encoded)
    ]
    assert collect_sorted_rows(assignments, "doc_id", "size", "text_crc32") == expected


def test_writes_all_edge_case_rows_in_slot_order(spark, tmp_path):
    assignments = sharding.shard_by_count(
        sharding.with_size_and_group_key(make_edge_case_documents(spark)), 3
    )
    assert (
        len(
            validate_and_get_shard_sizes(
                assignments.select("text", "size", "shard", "slot")
            )
        )
        == 3
    )
    sharding.write_shards(assignments, f"{tmp_path}/shards")
    slots_by_shard = [
        pq.read_table(shard_dir)["slot"].to_pylist()
        for shard_dir in tmp_path.glob("shards/shard=*")
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(EDGE_CASE_ROWS)


def test_empty_input_produces_no_shards(spark):
    empty_docs = sharding.with_size_and_group_key(documents(spark, []))
    assert sharding.shard_by_count(empty_docs, 3).isEmpty()
    assert sharding.shard_by_capacity(empty_docs, 100).isEmpty()

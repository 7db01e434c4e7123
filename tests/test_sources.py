"""Tests for table storage, CSV I/O and the shared working directory."""

import csv

import pytest
from pyspark.sql.functions import col

from reprobe.sources import files, workspace
from reprobe.sources.batch_tables import BatchLog, KeyedTable
from reprobe.sources.day_store import overwrite_partitions
from reprobe.sources.report_csv import (
    csv_name,
    read_csv,
    write_csv_file,
    write_csv_folder,
)
from reprobe.sources.tables import read_lines, read_log
from tests.logs import create_raw_df, run, table
from tests.support import collect_sorted_rows

# Synthetic values that CSV writers and readers are likely to mishandle.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    "a,b",
    '"',
    '""',
    'a"b',
    "a\\",
    '\\"',
    "a\nb",
    "a\r\nb",
]
EDGE_CASE_STRINGS += ["\r", "#a", "null", "NULL", "\\N", "µ검사", "\t", "x" * 30_000]


def test_csv_folder_round_trips_edge_case_strings(spark, tmp_path):
    report_df = table(
        spark, "text number", [(text, n) for n, text in enumerate(EDGE_CASE_STRINGS)]
    )
    write_csv_folder(report_df.limit(3), f"{tmp_path}/report.csv")
    write_csv_folder(report_df, f"{tmp_path}/report.csv")
    assert collect_sorted_rows(
        read_csv(spark, f"{tmp_path}/report.csv", report_df.schema)
    ) == collect_sorted_rows(report_df)


def test_single_csv_file_preserves_order_and_parses_with_standard_reader(
    spark, tmp_path
):
    report_df = table(spark, "number text", list(enumerate(EDGE_CASE_STRINGS)))
    partitioned_df = report_df.repartitionByRange(12, "number").sortWithinPartitions(
        "number"
    )
    write_csv_file(report_df.limit(3), str(tmp_path), "report.csv")
    write_csv_file(partitioned_df, str(tmp_path), "report.csv")
    with open(tmp_path / "report.csv", newline="", encoding="utf-8") as file:
        header, *rows = csv.reader(file)
    assert header == ["NUMBER", "TEXT"]
    assert rows == [[str(n), text or ""] for n, text in enumerate(EDGE_CASE_STRINGS)]
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["report.csv"]


def test_csv_name_prevents_path_traversal():
    assert csv_name("retry", "../a b/c") == "retry_..-a-b-c.csv"


def test_overwrite_replaces_only_matching_partitions(spark, tmp_path):
    initial_rows = [
        run("old", "TOP10", 0, dt=day) for day in (20250701, 20250702, None)
    ]
    overwrite_partitions(create_raw_df(spark, initial_rows), str(tmp_path), "dt")
    overwrite_partitions(
        create_raw_df(spark, [run("new", "TOP10", 0, dt=20250702)]), str(tmp_path), "dt"
    )
    stored_rows = collect_sorted_rows(read_log(spark, str(tmp_path)), "dt", "p_n")
    assert stored_rows == [(None, "old"), (20250701, "old"), (20250702, "new")]
    assert collect_sorted_rows(
        read_log(spark, str(tmp_path), 20250702, 20250709), "p_n"
    ) == [("new",)]


def test_batch_append_is_idempotent(spark, tmp_path):
    batch_log = BatchLog(spark, f"{tmp_path}/log", "id bigint")
    assert batch_log.read().isEmpty()
    for batch_id in (0, 1, 1):
        batch_log.append(batch_id, spark.range(batch_id, batch_id + 1))
    assert collect_sorted_rows(batch_log.read()) == [(0,), (1,)]
    assert collect_sorted_rows(batch_log.read(last=0)) == [(0,)]


@pytest.mark.parametrize("snapshot_every", [2, 16])
def test_keyed_table_returns_latest_row_per_key(spark, tmp_path, snapshot_every):
    keyed_table = KeyedTable(
        spark, str(tmp_path), "key string, value bigint", ["key"], snapshot_every
    )
    batches = [
        {"a": 1, "b": 1, None: 1},
        {"a": 0, None: 2},
        {"c": 3},
        {"a": 4, "b": 0},
        {"c": 5},
    ]
    expected_state = {}
    for batch_id, changes in enumerate(batches):
        keyed_table.commit(
            batch_id, table(spark, "key value", [*changes.items()]), col("value") == 0
        )
        expected_state = {
            key: value for key, value in (expected_state | changes).items() if value
        }
        assert sorted(collect_sorted_rows(keyed_table.read()), key=str) == sorted(
            expected_state.items(), key=str
        )


def test_uncommitted_batch_is_invisible_and_committed_batch_is_immutable(
    spark, tmp_path
):
    keyed_table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    spark.range(5, 9).write.parquet(f"{tmp_path}/batch-0")
    assert keyed_table.read().isEmpty()
    keyed_table.commit(0, spark.range(1))
    with pytest.raises(ValueError, match="already holds"):
        keyed_table.commit(0, spark.range(2))
    assert collect_sorted_rows(keyed_table.read()) == [(0,)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("key IS NULL OR key % 10 = 0")
    matched_rows = set(collect_sorted_rows(workspace.build_bloom_filter(keys_df)(df)))
    assert matched_rows >= set(collect_sorted_rows(keys_df))
    assert len(matched_rows) < 2020


def test_read_lines_applies_filters(spark, messy_dir):
    assert collect_sorted_rows(
        read_lines(spark, messy_dir, "plant1", ltype="cell"), "line_code"
    ) == [("L1",)]


def test_scratch_space_deletes_materialized_data_on_exit(spark):
    with workspace.scratch_space(spark):
        materialized_df = workspace.materialize(spark.range(3))
        path, *_ = materialized_df.inputFiles()
        assert materialized_df.count() == 3
    assert not files.exists(spark, path)


def test_intermediate_results_use_shared_directory(spark):
    shared_dir = workspace.shared_folder(spark)
    assert workspace.new_work_folder(spark, "step").startswith(f"{shared_dir}/step-")
    assert shared_dir in spark.sparkContext.getCheckpointDir()

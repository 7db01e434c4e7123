"""End-to-end CLI tests, from argument parsing to output files."""

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reprobe.cli import EXIT_USAGE_ERROR, main
from reprobe.jobs.merged_log import read_merged_log
from reprobe.jobs.session_table import SessionTable
from reprobe.plans.catalog import QUERIES
from tests.logs import (
    arrow,
    generate_dirty_log,
    generate_dirty_uploads,
    run,
    make_unit_runs,
    write_tables,
)
from tests.support import assert_results_equal, expected, collect_sorted_rows
from tests.test_config import EXAMPLE_CONFIG_PATH


@pytest.fixture
def reprobe(spark, messy_dir, tmp_path):
    def run_cli(*args, data=messy_dir):
        return main(
            [
                *args,
                f"--config={EXAMPLE_CONFIG_PATH}",
                f"--input={data}",
                f"--output={tmp_path}",
            ]
        )

    return run_cli


def test_list_prints_all_query_names(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        QUERIES
    )


def test_missing_settings_exit_with_usage_error(capsys):
    assert main(["reports"]) == EXIT_USAGE_ERROR
    assert "factory is missing" in capsys.readouterr().err


def test_report_filenames_are_derived_from_settings(reprobe, tmp_path, monkeypatch):
    monkeypatch.setenv("REPROBE_FACTORY", "plant2")
    assert reprobe("reports") == 0
    assert sorted(path.name for path in (tmp_path / "output").iterdir()) == [
        f"{report}_plant2_2025-07-07_2025-08-09.csv" for report in ("retest", "retry")
    ]


def test_query_reads_settings_from_flags(reprobe, tmp_path, messy_dir):
    assert reprobe("query", "top_models", "--model-count=1", "--format=csv") == 0
    (part_file,) = (tmp_path / "top_models.csv").glob("*.csv")
    count, model = max(
        collect_sorted_rows(
            expected(messy_dir, "top_models"), "final_test_number", "model"
        )
    )
    lines = part_file.read_text().splitlines()
    assert list(csv.reader(lines)) == [
        ["MODEL", "FINAL_TEST_NUMBER"],
        [model, str(count)],
    ]


def test_validate_writes_row_counts(reprobe, tmp_path, messy_dir):
    assert reprobe("validate") == reprobe("validate") == 0
    (part_file,) = (tmp_path / "validated/counts").glob("*.json")
    counts = json.loads(part_file.read_text())
    assert (
        counts["read"]
        == pq.read_metadata(Path(messy_dir, "inspections.parquet")).num_rows
    )
    assert (
        counts["read"]
        == counts["accepted"] + counts["blank_serial"] + counts["bad_time"]
    )
    assert counts["rejected"] == expected(messy_dir, "quarantine_bad_rows").num_rows


def test_rejects_log_with_invalid_schema(reprobe, tmp_path, capsys):
    log = arrow(make_unit_runs("U1")).drop_columns("jig")
    pq.write_table(
        log.set_column(0, "dt", log["p_n"]), tmp_path / "inspections.parquet"
    )
    assert reprobe("validate", data=tmp_path) == EXIT_USAGE_ERROR
    assert "dt is string, not int; jig is missing" in capsys.readouterr().err
    assert not (tmp_path / "validated").exists()


def test_schema_validation_covers_device_id_columns_and_other_tables(
    reprobe, tmp_path, capsys
):
    pq.write_table(
        arrow(make_unit_runs("U1")).drop_columns("cn"), tmp_path / "inspections.parquet"
    )
    assert reprobe("query", "device_identity_groups", data=tmp_path) == EXIT_USAGE_ERROR
    assert "cn is missing" in capsys.readouterr().err
    pq.write_table(arrow(make_unit_runs("U1")), tmp_path / "late_uploads.parquet")
    assert reprobe("merge-uploads", data=tmp_path) == EXIT_USAGE_ERROR
    assert "upload_id is missing" in capsys.readouterr().err


def test_missing_log_exits_with_usage_error(reprobe, tmp_path, capsys):
    assert reprobe("reports", data=tmp_path) == EXIT_USAGE_ERROR
    assert "holds no Parquet table" in capsys.readouterr().err


def test_streaming_job_ingests_only_new_files(reprobe, tmp_path):
    landing_dir = tmp_path / "in/inspections.parquet"
    landing_dir.mkdir(parents=True)
    for p_n in ("U1", "U2"):
        pq.write_table(arrow(make_unit_runs(p_n)), landing_dir / f"{p_n}.parquet")
        assert reprobe("live-status", data=landing_dir.parent) == 0
    assert collect_sorted_rows(
        pq.read_table(tmp_path / "live/status/units/batch-1"), "p_n"
    ) == [("U2",)]


@pytest.fixture
def early_dir(tmp_path):
    """Write an earlier snapshot of the dirty dataset, excluding late-arriving rows."""
    log = generate_dirty_log()
    snapshot_rows = [row for row in log[100:] if (row["dt"] or 20250811) <= 20250725]
    return write_tables(
        tmp_path / "early",
        inspections=snapshot_rows,
        late_uploads=generate_dirty_uploads(log)[:90],
    )


def test_incremental_merge_preserves_all_rows(
    reprobe, spark, tmp_path, early_dir, messy_dir
):
    assert reprobe("merge-uploads", data=early_dir) == reprobe("merge-uploads") == 0
    merged_df = read_merged_log(spark, f"{tmp_path}/merged/inspections.parquet").drop(
        "received_at"
    )
    assert_results_equal(merged_df, expected(messy_dir, "merge_late_uploads"))


def test_incremental_sessions_match_full_refresh(
    reprobe, spark, tmp_path, early_dir, messy_dir
):
    assert reprobe("sessions", data=early_dir) == reprobe("sessions") == 0
    sessions_df = SessionTable(spark, f"{tmp_path}/sessions").read()
    assert_results_equal(sessions_df, expected(messy_dir, "incremental_session_table"))


def test_live_rates_requires_station_order_and_rejects_changed_settings(
    reprobe, tmp_path, capsys
):
    landing_dir = tmp_path / "in/inspections.parquet"
    landing_dir.mkdir(parents=True)
    pq.write_table(
        arrow([run("U2", "TOP10", 0, "FAIL")] * 2), landing_dir / "first.parquet"
    )
    assert reprobe("live-rates", data=landing_dir.parent) == EXIT_USAGE_ERROR
    assert "too few runs for a station order" in capsys.readouterr().err
    pq.write_table(arrow(make_unit_runs("U1")), landing_dir / "second.parquet")
    assert reprobe("live-rates", data=landing_dir.parent) == 0
    assert collect_sorted_rows(
        pq.read_table(tmp_path / "live/rates/rates/batch-0"), "true_alarms"
    ) == [(1,)]
    assert (
        reprobe("live-rates", "--retest-gap-seconds=60", data=landing_dir.parent)
        == EXIT_USAGE_ERROR
    )
    assert "retest_gap_seconds was 3600" in capsys.readouterr().err


def test_edition_uses_date_argument(reprobe, tmp_path, empty_dir):
    assert reprobe("edition", "2025-07-20", data=empty_dir) == 0
    assert (tmp_path / "scheduled/editions/2025-07-20/PUBLISHED").exists()


def test_restore_serials_rerun_overwrites_log_and_counts(reprobe, tmp_path):
    rows = [
        run("U1", "TOP10", 0, cn="1"),
        run("NO READ", "TOP20", 60, cn="1"),
        run("", "TOP10", 0),
    ]
    data_dir = write_tables(tmp_path / "in", inspections=rows)
    assert (
        reprobe("restore-serials", data=data_dir)
        == reprobe("restore-serials", data=data_dir)
        == 0
    )
    restored = collect_sorted_rows(
        pq.read_table(tmp_path / "restored/inspections.parquet"), "p_n", "logged_p_n"
    )
    assert restored == [("", ""), ("U1", "NO READ"), ("U1", "U1")]
    (part_file,) = (tmp_path / "restored/counts").glob("*.json")
    assert json.loads(part_file.read_text()) == {
        "restored": 1,
        "ambiguous": 0,
        "unmatched": 1,
    }

"""Test each query against its reference SQL on supplied, messy and empty datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from pathlib import Path

import pytest

from reprobe.plans.catalog import QUERIES
from reprobe.plans.statements import has_statement
from reprobe.sources.workspace import scratch_space
from tests.support import (
    assert_results_equal,
    expected,
    collect_records,
    collect_sorted_rows,
)

DOCUMENTATION = (Path(__file__).parent.parent / "docs/queries.md").read_text(
    encoding="utf-8"
)
SQL_QUERY_NAMES = [name for name in QUERIES if has_statement(name)]

# Together, these queries cover every code path specific to long histories and large lookups.
SIZE_DEPENDENT_QUERIES = (
    "retest_sessions",
    "classify_retry",
    "alarm_summary",
    "repeat_unit_histories",
    "retest_gap_sensitivity",
    "same_item_reproduction",
    "check_piece_effect_on_rates",
    "recovery_by_attempt",
    "third_failure_code_audit",
    "repeat_time_rollup",
    "escaped_failures",
    "failed_check_recall_job",
    "restore_serials_job",
    "route_variants",
    "route_conformance",
    "station_transitions",
    "interlock_candidates",
    "retest_returns",
    "repair_return_curve",
    "jig_failure_streaks",
    "test_time_outliers",
    "merge_late_uploads",
    "incremental_session_table",
    "stream_clean_ingest",
    "stream_upload_triage",
    "stream_retry_rates",
    "stream_unit_visits",
    "stream_failure_recovery",
)


@pytest.fixture(scope="module")
def folders(messy_dir, empty_dir):
    generated_dirs = {"messy": messy_dir, "cramped": messy_dir, "empty": empty_dir}
    data_root = os.environ.get("TEST_DATA_DIR")
    return (
        generated_dirs | {"supplied": f"{data_root}/sf0.001"}
        if data_root
        else generated_dirs
    )


@pytest.fixture(scope="module")
def results(request, spark, cramped_spark, folders):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""

    def run_query(dataset, query_name):
        session = cramped_spark if dataset == "cramped" else spark
        # Match the CLI, which runs every query in a scratch space.
        with scratch_space(session) if dataset == "empty" else nullcontext():
            return QUERIES[query_name](session, folders[dataset]).toArrow()

    selected_tests = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    cases = [
        (item.callspec.params["data"], item.callspec.params["name"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(run_query, *case)
        for case in dict.fromkeys(cases)
        if case[0] in folders
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), [("empty", name) for name in QUERIES])
def test_empty_log_returns_documented_columns_and_no_rows(results, data, name):
    result = results[data, name].result()
    (doc_entry,) = (
        line for line in DOCUMENTATION.splitlines() if line.startswith(f"| `{name}` |")
    )
    assert doc_entry.endswith(f"| {', '.join(result.column_names)} |")
    expected_row_count = (
        6 if name == "skip_rule_backtest" else 0
    )  # One backtest row per threshold.
    assert result.num_rows == expected_row_count


@pytest.mark.parametrize(("data", "name"), [("messy", "ordered_retry_report")])
def test_ordered_retry_report_is_sorted_descending(results, data, name):
    sort_keys = [
        (row.model, row.test_name is not None, row.test_name, row.true_alram_rate)
        for row in collect_records(results[data, name].result())
    ]
    assert len(set(sort_keys)) > 10
    assert sort_keys == sorted(sort_keys, reverse=True)


def test_messy_log_covers_edge_cases(messy_dir):
    assert {(0,), (2,)} <= set(
        collect_sorted_rows(expected(messy_dir, "route_conflicts"), "position_count")
    )
    assert (True,) in collect_sorted_rows(
        expected(messy_dir, "shared_serials"), "is_concurrent"
    )
    assert (
        len(
            set(
                collect_sorted_rows(
                    expected(messy_dir, "unclassified_groups"), "reason"
                )
            )
        )
        == 4
    )

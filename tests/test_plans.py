"""Tests for physical plan properties that affect performance at scale."""

import re
from dataclasses import replace

import pytest

from reprobe import DEFAULTS
from reprobe.operators.uploads import RUN_KEY, exclude_runs
from reprobe.plans import inputs
from reprobe.plans.catalog import QUERIES
from tests.support import scans


@pytest.fixture
def plan(spark, messy_dir, capsys):
    def explain(query_name, *settings, session=spark):
        QUERIES[query_name](session, messy_dir, *settings).explain()
        return capsys.readouterr().out

    return explain


def find_shuffles(plan_text):
    return re.findall(r"\bExchange (\w+\(\w+)", plan_text)


def test_time_window_and_date_filters_are_pushed_down(plan):
    plan_text = plan(
        "top_models", replace(DEFAULTS, start_date=20250705, end_date=20250810)
    )
    for pushed_filter in (
        "GreaterThanOrEqual(insp_dt,20250707070000)",
        "LessThanOrEqual(dt,20250810)",
    ):
        assert pushed_filter in plan_text
    assert (
        "struct<dt:int,insp_dt:string,p_n:string,model:string,testcode:string>"
        in plan_text
    )


def test_timestamp_is_parsed_once(plan):
    assert plan("clean_inspections").count("octet_length") == 1


def test_sessionization_grouping_and_classification_share_one_shuffle(plan):
    plan_text = plan("alarm_summary")
    assert find_shuffles(plan_text) == [
        "hashpartitioning(report",
        "hashpartitioning(p_n",
    ]
    assert "BroadcastHashJoin" in plan_text
    assert "Python" not in plan_text


def test_routes_are_partially_aggregated_before_single_shuffle(plan):
    plan_text = plan("station_sequence")
    assert len(re.findall(r"Exchange hashpartitioning\(model#\d+, p_n", plan_text)) == 1
    assert "partial_min" in plan_text
    assert "collect_list" not in plan_text


def test_report_scans_log_three_times(spark, messy_dir):
    with scans(spark) as recorded_scans:
        QUERIES["retry_alarm_report"](spark, messy_dir).collect()
    assert len(recorded_scans) == 3


def test_gap_thresholds_share_one_scan_and_one_shuffle_by_serial(plan):
    plan_text = plan("retest_gap_sensitivity")
    assert (
        plan_text.count("FileScan")
        == find_shuffles(plan_text).count("hashpartitioning(p_n")
        == 1
    )


def test_station_and_model_yields_share_one_scan(plan):
    assert plan("station_yield").count("FileScan") == 1


def test_station_yield_has_no_sort_in_scan_stage(plan):
    plan_nodes = re.findall(r"\bSort\b|\bExchange|FileScan", plan("station_yield"))
    assert plan_nodes[-3:] == ["Sort", "Exchange", "FileScan"]


def test_exclude_runs_shuffles_only_bloom_filter_matches_for_large_uploads(
    cramped_spark, messy_dir, capsys
):
    log_df = inputs.load_raw_log(cramped_spark, messy_dir, DEFAULTS)
    exclude_runs(log_df, log_df.limit(5)).explain()
    plan_text = capsys.readouterr().out
    plan_nodes = re.findall(
        r"FileScan|BroadcastHashJoin|\bExchange|ExistingRDD", plan_text
    )
    bloom_filter_nodes = ["BroadcastHashJoin", "FileScan", "ExistingRDD"]
    assert plan_nodes == [
        *bloom_filter_nodes,
        "Exchange",
        *bloom_filter_nodes,
        "Exchange",
        "ExistingRDD",
    ]


def test_exclude_runs_does_not_shuffle_skewed_keys(cramped_spark, capsys):
    def create_runs_df(count, serial_expr):
        null_key_exprs = (f"string(NULL) AS {name}" for name in RUN_KEY[1:])
        return cramped_spark.range(count).selectExpr(
            f"string({serial_expr}) AS p_n", *null_key_exprs
        )

    # Serials -1 and 0 are skewed keys with 1,000 rows each; the uploads replace serials 0 to 2,499.
    remaining_df = exclude_runs(
        create_runs_df(3000, "if(id < 2000, -(id % 2), id)"), create_runs_df(2500, "id")
    )
    remaining_df.explain()
    assert re.search(r"NOT xxhash64\(.* IN \(-?\d+,-?\d+\)", capsys.readouterr().out)
    expected_counts = {"-1": 1000} | {str(serial): 1 for serial in range(2500, 3000)}
    assert dict(remaining_df.groupBy("p_n").count().collect()) == expected_counts


def test_lookup_over_size_limit_is_not_broadcast(plan, cramped_spark):
    assert "Broadcast" not in plan("attach_sequence", session=cramped_spark)


def test_date_range_prunes_partitions(plan):
    assert re.search(
        r"PartitionFilters: \[.*dt#\d+ >= 20250705", plan("scan_day_range")
    )


def test_stratified_sample_applies_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .*Partial", plan("alarm_review_sample"))

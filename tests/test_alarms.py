"""Tests for alarm classification (true, false or no alarm) and the alarm reports."""

from unittest import mock

import pytest

from reprobe.functions.stats import rounded_ratio
from reprobe.operators import alarms, reporting
from tests.logs import (
    create_cleaned_df,
    run,
    create_sequenced_df,
    table,
    make_unit_runs,
)
from tests.support import collect_sorted_rows

EXPECTED_ALARM_CLASSES = {
    ("FAIL", "FAIL"): "true",
    ("FAIL", None, "FAIL"): "true",
    ("FAIL", "PASS"): "false",
    ("PASS", "ABORT", "FAIL"): "false",
    ("PASS",): "no",
    ("PASS", None, "PASS"): "no",
    ("FAIL",): None,
    ("FAIL", None): None,
    ("FAIL", "FAIL", "ABORT"): None,
    ("PASS", "PASS "): None,
    (None,): None,
}


def make_retry_group(p_n, *results, **overrides):
    """Build a single retry group with one run per result."""
    overrides |= {"error_code": "E034"}
    return [
        run(p_n, "TOP10", n, result, **overrides) for n, result in enumerate(results)
    ]


def collect_classified_retries(spark, rows, *columns):
    return collect_sorted_rows(
        alarms.classify_retries(create_sequenced_df(spark, rows)), *columns
    )


def collect_retry_report(spark, rows, *columns):
    summary_df = reporting.summarize_alarms(
        alarms.classify_both_levels(create_sequenced_df(spark, rows))
    )
    return collect_sorted_rows(
        reporting.select_report(reporting.join_passing_metrics(summary_df), "retry"),
        *columns
    )


def test_result_sequences_map_to_expected_alarm_classes(spark):
    rows = [
        row
        for results in EXPECTED_ALARM_CLASSES
        for row in make_retry_group(str(results), *results)
    ]
    actual = collect_classified_retries(
        spark, rows, "p_n", "is_true_alram", "is_false_alram", "is_no_alram"
    )
    assert set(actual) == {
        (
            str(results),
            alarm_class == "true",
            alarm_class == "false",
            alarm_class == "no",
        )
        for results, alarm_class in EXPECTED_ALARM_CLASSES.items()
        if alarm_class
    }


def test_first_failitem_comes_from_first_row_even_if_it_passed(spark):
    rows = (
        make_retry_group("U1", "PASS", "FAIL")
        + make_retry_group("U2", "FAIL", "PASS")
        + make_retry_group("U3", "PASS")
    )
    items = dict(collect_classified_retries(spark, rows, "p_n", "first_failitem"))
    assert items == {"U1": "", "U2": "GAIN", "U3": "TOP10"}


def test_null_result_affects_test_time_and_equipment_but_not_test_count(spark):
    rows = make_retry_group("U1", "PASS") + [
        run("U1", "TOP10", 5, None, jig=None, test_time="2.5")
    ]
    assert collect_classified_retries(
        spark, rows, "test_num", "test_time_sum", "is_changed_ipjig"
    ) == [(1, 12.5, True)]


def test_serial_shared_by_two_models_forms_one_group(spark):
    rows = [run("U1", "TOP10", 0, "FAIL", model="M2"), run("U1", "TOP10", 90000)]
    assert collect_classified_retries(spark, rows, "model", "is_false_alram") == [
        ("M2", True)
    ]


@pytest.mark.parametrize(
    ("dividend", "divisor", "ratio"),
    [
        (1.0, 8, 0.13),
        (-1.0, 8, -0.13),
        (201.0, 200, 1.01),
        (2.0, 3, 0.67),
        (0.0, 0, 0.0),
    ],
)
def test_ratios_round_half_away_from_zero(spark, dividend, divisor, ratio):
    df = table(spark, "a b", [(dividend, divisor)])
    assert df.select(rounded_ratio("a", "b")).first()[0] == ratio


def test_passing_metrics_are_null_for_station_without_passing_groups(spark):
    rows = make_retry_group("U1", "FAIL", "FAIL") + make_retry_group(
        "U2", "FAIL", "FAIL", failitem=None
    )
    columns = (
        "first_failitem",
        "true_alram_rate",
        "false_alram_testtime_avg",
        "no_alram_inputnum",
    )
    assert collect_retry_report(spark, rows, *columns) == [("GAIN", 1.0, 0.0, None)]


def test_join_fans_out_fail_items_per_matching_passing_row(spark):
    rows = (
        make_retry_group("U1", "FAIL", "PASS")
        + make_retry_group("U2", "PASS")
        + make_retry_group("U3", "PASS")
    )
    rows += make_retry_group(
        "U4", "FAIL", "FAIL", failitem="TOP10", test_name="renamed"
    )
    items = collect_retry_report(spark, rows, "first_failitem", "no_alram_inputnum")
    assert items == [("GAIN", 0), ("GAIN", 2)]


def test_true_alarm_at_retry_level_can_be_false_alarm_at_session_level(spark):
    rows = [run("U2", "TOP10", 0, "FAIL"), run("U2", "TOP10", 1, "FAIL", error_code="")]
    rows += [run("U2", "TOP10", 2, "FAIL"), run("U2", "TOP10", 3)]
    retry_df, retest_df = reporting.alarm_reports(
        create_cleaned_df(spark, make_unit_runs("U1") + rows)
    )
    columns = (
        "true_alram_inputnum",
        "false_alram_inputnum",
        "true_alram_rate",
        "no_alram_testnum",
    )
    assert collect_sorted_rows(retry_df, *columns) == [(1, 1, 0.5, 1)]
    assert collect_sorted_rows(retest_df, *columns) == [(0, 1, 0.0, 1)]


def test_session_with_single_retry_group_is_classified_once_for_both_reports(spark):
    rows = [*make_retry_group("U1", "FAIL", "PASS"), run("U2", "TOP10", 0)]
    rows += [run("U2", "TOP10", seconds, "FAIL") for seconds in (1, 2)]
    with mock.patch.object(
        alarms, "reduce_to_least", wraps=alarms.reduce_to_least
    ) as reduce_spy:
        groups_df = alarms.classify_both_levels(create_sequenced_df(spark, rows))
    assert reduce_spy.call_args.args[0].filter("p_n = 'U1'").count() == 2
    assert set(
        collect_sorted_rows(groups_df, "p_n", "report", "retry_gid", "test_num")
    ) == {
        ("U1", "retest", None, 2),
        ("U1", "retry", 0, 2),
        ("U2", "retest", None, 3),
        ("U2", "retry", 0, 1),
        ("U2", "retry", 1, 2),
    }

"""Tests for log and report audits, using cases small enough to verify by hand."""

import random

import pytest

from reprobe.operators import (
    alarms,
    attempts,
    identity,
    profiling,
    report_audits,
    silences,
)
from reprobe.operators.lost_serials import match_missing_serials
from reprobe.operators.recall import recall_list
from tests.logs import (
    at,
    create_cleaned_df,
    create_raw_df,
    run,
    create_sequenced_df,
    table,
)
from tests.support import collect_sorted_rows


def test_identity_groups_span_long_chains_and_high_degree_nodes(spark):
    chain = [f"C{n:03}" for n in random.Random(6).sample(range(120), 120)]
    rows = [
        run(p_n, "TOP10", 0, cn=f"case{n // 2}", imeino=f"device{(n + 1) // 2}")
        for n, p_n in enumerate(chain)
    ]
    rows += [run(f"H{n:03}", "TOP10", 0, cn="reused") for n in range(500)]
    groups_df = identity.device_identity_groups(create_raw_df(spark, rows))
    sizes = collect_sorted_rows(groups_df.groupBy("group_serial", "group_size").count())
    assert sizes == [("C000", 120, 120), ("H000", 500, 500)]


def test_blanks_placeholders_and_different_id_types_do_not_link_serials(spark):
    identifiers = [
        ("A", "1", "null"),
        ("B", "2", "1"),
        ("C", "", "null"),
        ("NO READ", "1", "1"),
    ]
    rows = [
        run(p_n, "TOP10", 0, cn=cn, imeino=imeino) for p_n, cn, imeino in identifiers
    ]
    groups_df = identity.device_identity_groups(create_raw_df(spark, rows))
    assert collect_sorted_rows(groups_df) == [(p_n, p_n, 1) for p_n in "ABC"]


def test_serial_change_requires_preceding_failure(spark):
    rows = [run("OLD", "TOP20", 0, "FAIL", cn="1"), run("NEW", "TOP10", 5000, cn="1")]
    rows += [run("GOOD", "TOP60", 0, cn="2"), run("NEXT", "TOP10", 5000, cn="2")]
    changes_df = identity.serial_changes(create_raw_df(spark, rows))
    assert collect_sorted_rows(changes_df) == [
        ("NEW", "M1", "OLD", "NEW", at(0), at(5000), 5000)
    ]


def test_serial_changes_ignore_case_and_whitespace_differences(spark):
    rows = [run("u1", "TOP20", 0, "FAIL", cn="1"), run("U1", "TOP20", 60, cn="1")]
    rows += [
        run(p_n, "TOP20", n, "FAIL", cn="2")
        for n, p_n in enumerate(["U2", "u2 ", "U2"])
    ]
    changes_df = identity.serial_changes(
        create_raw_df(spark, [*rows, run("U3", "TOP10", 5000, cn="2")])
    )
    assert collect_sorted_rows(changes_df, "old_serial", "new_serial", "left_at") == [
        ("U2", "U3", at(2))
    ]


def test_retry_wait_is_measured_from_end_of_failed_run(spark):
    test_times = {"TOP10": "90", "TOP20": "20", "TOP60": "N/A"}
    rows = [
        run("U1", code, 0, "FAIL", test_time=seconds)
        for code, seconds in test_times.items()
    ] * 2
    rows += [run("U1", code, 91) for code in test_times]
    effect_df = attempts.retry_wait_effect(
        attempts.number_attempts(create_sequenced_df(spark, rows))
    )
    waits = collect_sorted_rows(effect_df, "testcode", "min_wait", "repeats")
    assert waits == [("TOP10", 0, 1), ("TOP20", 60, 1), ("TOP60", None, 1)]


def test_rows_differing_only_in_null_position_are_not_duplicates(spark):
    cn_row = run("U1", "TOP10", 0, cn="1")
    imei_row = run("U1", "TOP10", 0, imeino="1")
    quality_df = profiling.line_log_quality(
        create_raw_df(spark, [cn_row, cn_row, imei_row])
    )
    assert collect_sorted_rows(quality_df, "row_count", "repeated_rows") == [(3, 1)]


def test_runs_with_invalid_filing_date_are_not_counted_as_filed(spark):
    filing_dates = [
        20250708,
        20250708,
        20250710,
        None,
        20250732,
        202507080,
        2025078,
        -1,
    ]
    delays_df = profiling.filing_delays(
        create_cleaned_df(spark, [run("U1", "TOP10", 0, dt=dt) for dt in filing_dates])
    )
    shares = collect_sorted_rows(delays_df, "delay_days", "run_count", "filed_share")
    assert shares == [(None, 5, None), (0, 2, 0.25), (2, 1, 0.375)]


def test_unit_rate_excludes_check_pieces(spark):
    rows = [run("U1", "TOP10", seconds, "FAIL") for seconds in (0, 30)]
    rows += [run("CHECK", "TOP10", n, "PASS" if n % 2 else "FAIL") for n in range(8)]
    rows += [run("NO READ", "TOP10", n, "PASS" if n == 2 else "FAIL") for n in range(3)]
    groups_df = alarms.find_retry_alarms(create_sequenced_df(spark, rows))
    check_pieces_df = table(spark, "p_n", [("CHECK",)] * 2)
    effect_df = report_audits.check_piece_effect_on_rates(groups_df, check_pieces_df)
    (metrics,) = collect_sorted_rows(
        effect_df, "check_alarms", "reported_rate", "unit_rate"
    )
    assert metrics == pytest.approx((5, 1 / 6, 1.0))


def test_recall_lists_latest_verdicts_before_and_after_failed_check(spark):
    checks = [(0, "PASS"), (100, "PASS"), (100, "FAIL"), (200, "PASS")]
    rows = [run("CHECK", "TOP10", *check) for check in checks]
    rows += [
        run("EARLY", "TOP10", -5),
        run("BEFORE", "TOP10", 0),
        run("AT", "TOP10", 100, "FAIL"),
    ]
    rows += [run("REDONE", "TOP10", 150), run("REDONE", "TOP10", 200)]
    rows += [run("ELSEWHERE", "TOP10", 99, jig="B")]
    recalled_df = recall_list(
        create_cleaned_df(spark, rows), table(spark, "p_n", [("CHECK",)])
    )
    assert collect_sorted_rows(
        recalled_df, "p_n", "check_before_at", "check_after_at", "action"
    ) == [
        ("AT", at(100), at(200), "review"),
        ("BEFORE", at(0), at(100), "retest"),
    ]


def test_missing_serial_is_restored_only_if_nearest_match_is_unambiguous(spark):
    rows = [run("", "TOP10", 0, cn=cn, imeino="9") for cn in ("1", "2", "3", "4")]
    rows += [run("A", "TOP10", -3600, cn="1"), run("B", "TOP10", 3601, cn="2")]
    rows += [run("C", "TOP10", -5, cn="3"), run("D", "TOP10", 5, cn="3")]
    rows += [run("E", "TOP10", 0, cn="9"), run("F", "TOP10", 0, cn="4", model="M2")]
    matched_df = match_missing_serials(create_raw_df(spark, rows))
    assert collect_sorted_rows(
        matched_df, "cn", "restored_p_n", "gap_seconds", "outcome"
    ) == [
        ("1", "A", 3600, "restored"),
        ("2", None, None, "unmatched"),
        ("3", None, 5, "ambiguous"),
        ("4", None, None, "unmatched"),
    ]


def test_tester_is_silent_only_between_active_days_while_line_is_active(spark):
    seconds_per_day = 86400
    rows = [
        run(f"U{n}", "TOP10", day * seconds_per_day)
        for day in (0, 1, 3, 4)
        for n in range(20)
    ]
    rows += [
        run("", "TOP20", day * seconds_per_day + n) for day in (0, 3) for n in range(20)
    ] * 2
    silent_days_df = silences.silent_tester_days(
        create_raw_df(spark, rows),
        create_raw_df(spark, [run("", "TOP20", seconds_per_day)] * 2),
    )
    assert collect_sorted_rows(silent_days_df) == [
        ("L1", "ip-TOP20", at(seconds_per_day).date(), 20, 10.0, True, 1)
    ]

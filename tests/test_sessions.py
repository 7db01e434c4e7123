"""Tests for retest sessions and retry groups."""

from reprobe.operators import sessions
from reprobe.operators.session_totals import session_totals
from tests.logs import run, create_sequenced_df
from tests.support import collect_sorted_rows

# Each unit runs TOP42 at second 0. Values describe its next run: (station, seconds, expected session ID).
RETEST_CASES = {
    "exactly an hour": ("TOP42", 3600, 0),
    "same station": ("TOP42", 3601, 1),
    "earlier station": ("TOP10", 3601, 1),
    "earlier but soon": ("TOP10", 60, 0),
    "later station": ("TOP54", 90000, 0),
    "interlocked follower": ("TOP31", 3601, 1),
}


def retest_runs(spark):
    rows = [run(p_n, "TOP42", 0) for p_n in RETEST_CASES]
    rows += [
        run(p_n, testcode, seconds)
        for p_n, (testcode, seconds, _) in RETEST_CASES.items()
    ]
    return create_sequenced_df(spark, rows)


def collect_session_ids(spark, rows):
    sessionized_df = sessions.retry_groups(create_sequenced_df(spark, rows))
    return [
        row[1:]
        for row in collect_sorted_rows(
            sessionized_df, "insp_dt", "retest_gid", "retry_gid"
        )
    ]


def test_retest_requires_gap_over_one_hour_and_same_or_earlier_step(spark):
    sessionized_df = sessions.retest_sessions(retest_runs(spark))
    rows = collect_sorted_rows(
        sessionized_df, "p_n", "insp_dt_diff", "pre_test_seq", "retest_gid"
    )
    assert rows[::2] == [(p_n, None, 0, 0) for p_n in sorted(RETEST_CASES)]
    assert rows[1::2] == [
        (p_n, gap_seconds, 3, session_id)
        for p_n, (_, gap_seconds, session_id) in sorted(RETEST_CASES.items())
    ]


def test_session_totals_detect_same_retests_without_sorting_runs(spark):
    last_session_ids = dict(
        collect_sorted_rows(session_totals(retest_runs(spark)), "p_n", "retest_gid")
    )
    assert last_session_ids == {
        p_n: session_id for p_n, (_, _, session_id) in RETEST_CASES.items()
    }


def test_retry_group_starts_only_after_run_without_error_code(spark):
    preceding_codes = ["E034", "", "E033", "null", None, "NULL"]
    error_codes = [
        code for preceding_code in preceding_codes for code in (preceding_code, "E034")
    ]
    rows = [
        run("U1", "TOP10", n, error_code=code) for n, code in enumerate(error_codes)
    ]
    assert [group_id for _, group_id in collect_session_ids(spark, rows)] == [
        0,
        0,
        0,
        1,
        1,
        1,
        1,
        2,
        2,
        3,
        3,
        3,
    ]


def test_retry_groups_ignore_other_stations_and_reset_per_session(spark):
    rows = [
        run("U1", "TOP10", 0),
        run("U1", "TOP20", 10, "FAIL"),
        run("U1", "TOP10", 20, "FAIL"),
    ]
    rows += [run("U1", "TOP10", 30), run("U1", "TOP10", 9000, "FAIL")]
    assert collect_session_ids(spark, rows) == [(0, 0), (0, 0), (0, 1), (0, 1), (1, 0)]


def test_units_are_keyed_by_model_and_serial(spark):
    rows = [
        run("U1", "TOP10", 0),
        run("U1", "TOP10", 9000),
        run("U1", "TOP10", 8000, model="M2"),
    ]
    histories_df = sessions.repeat_unit_histories(create_sequenced_df(spark, rows))
    assert collect_sorted_rows(histories_df, "model", "retest_gid") == [
        ("M1", 0),
        ("M1", 1),
    ]

"""Tests that batch jobs are idempotent and resume correctly after an interruption."""

import csv
import random
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from reprobe import DEFAULTS
from reprobe.jobs import backfill, editions, merged_log, reports, skip_register
from reprobe.jobs.session_table import SessionTable, update_session_table
from reprobe.jobs.summary_table import refresh_summary, get_summary_table
from reprobe.operators import alarms, reporting
from reprobe.plans import inputs
from reprobe.sources import files
from reprobe.sources.batch_tables import KeyedTable
from reprobe.sources.report_csv import read_csv
from reprobe.sources.workspace import materialize
from tests import logs
from tests.logs import run
from tests.support import (
    Stop,
    assert_results_equal,
    expected,
    collect_sorted_rows,
    scans,
    fail_on_call,
)


def test_rerun_overwrites_reports_even_when_empty(
    spark, messy_dir, empty_dir, tmp_path
):
    for data_dir in (messy_dir, empty_dir):
        reports.write_reports(spark, inputs.log_path(data_dir), str(tmp_path), DEFAULTS)
    headers = [part.read_text() for part in tmp_path.glob("output/*/*.csv")]
    assert headers == [",".join(reporting.REPORT_COLUMNS).upper() + "\n"] * 2


def test_analyst_retry_report_is_sorted_descending(spark, messy_dir, tmp_path):
    reports.export_analyst_reports(
        spark, inputs.log_path(messy_dir), str(tmp_path), DEFAULTS
    )
    filename = "retry_plant1_2025-07-07T070000_2025-08-09T070000.csv"
    with open(tmp_path / filename, newline="", encoding="utf-8") as file:
        rows = list(csv.DictReader(file))
    sort_keys = [
        (row["MODEL"], row["TEST_NAME"], float(row["TRUE_ALRAM_RATE"])) for row in rows
    ]
    assert len(set(sort_keys)) > 10
    assert sort_keys == sorted(sort_keys, reverse=True)


def period(period_id, **overrides):
    return {
        "period_id": period_id,
        "factory": "plant1",
        "model_count": 5,
        "start_date": "20250705",
        "end_date": "20250810",
        "start_duration": "2025-07-07 07:00:00",
        "end_duration": "2025-08-09 07:00:00",
    } | overrides


def test_backfill_resumes_and_computes_periods_independently(
    spark, messy_dir, tmp_path
):
    period_rows = [
        period(1, end_date="20250725"),
        period(2, start_duration="2025-07-20 00:00:00"),
    ]
    period_rows += [period(3, model_count=0), period(4, end_duration="soon")]
    periods_df = logs.create_raw_df(spark, period_rows, "report_periods")

    def run_backfill():
        log_path = inputs.log_path(messy_dir)
        return backfill.backfill_reports(
            spark, log_path, periods_df, f"{tmp_path}/out", at_once=1
        )

    with fail_on_call(reports, "write_csv_folder", call=4), pytest.raises(Stop):
        run_backfill()
    completed_files = set(tmp_path.glob("out/period-1/output/*/*.csv"))
    result_df = run_backfill()
    assert completed_files and completed_files == set(
        tmp_path.glob("out/period-1/output/*/*.csv")
    )
    assert collect_sorted_rows(result_df.select("period_id").distinct()) == [(1,), (2,)]

    rows_in_range = [
        row
        for row in logs.generate_dirty_log()
        if 20250705 <= (row["dt"] or 0) <= 20250810
    ]
    rows_by_period = {
        1: [row for row in rows_in_range if row["dt"] <= 20250725],
        2: [row for row in rows_in_range if (row["insp_dt"] or "") >= "20250720"],
    }
    for period_id, log_rows in rows_by_period.items():
        period_dir = logs.write_tables(
            tmp_path / f"alone-{period_id}", inspections=log_rows
        )
        actual_df = result_df.filter(result_df.period_id == period_id).drop("period_id")
        assert_results_equal(actual_df, expected(period_dir, "alarm_reports_job"))


def read_merged_rows(spark, table_path):
    return merged_log.read_merged_log(spark, table_path).drop("received_at")


def test_upload_merge_is_order_independent_and_idempotent(spark, messy_dir, tmp_path):
    table_path = f"{tmp_path}/log"
    quarantine_path = f"{tmp_path}/quarantine"
    uploads = logs.generate_dirty_uploads(logs.generate_dirty_log())
    random.Random(3).shuffle(uploads)
    raw_df = inputs.load_raw_log(spark, messy_dir, DEFAULTS)
    for batch in (uploads[80:], uploads[:80], uploads[40:120]):
        merged_log.merge_uploads(
            raw_df,
            logs.create_raw_df(spark, batch, "late_uploads"),
            table_path,
            quarantine_path,
        )
    assert_results_equal(
        read_merged_rows(spark, table_path), expected(messy_dir, "merge_late_uploads")
    )
    quarantined_ids = collect_sorted_rows(
        spark.read.parquet(quarantine_path), "upload_id"
    )
    assert quarantined_ids and len(quarantined_ids) == len(set(quarantined_ids))


@pytest.mark.parametrize(
    ("step", "call"), [("write_text", 1), ("move", 2), ("move", 4)]
)
def test_interrupted_merge_is_atomic(spark, tmp_path, step, call):
    table_path = f"{tmp_path}/log"
    quarantine_path = f"{tmp_path}/quarantine"
    moved_run = run("U1", "TOP10", 0, dt=None)
    other_run = run("U2", "TOP10", 0, dt=20250709)
    raw_df = logs.create_raw_df(spark, [moved_run, moved_run, other_run])
    late_df = logs.create_raw_df(
        spark,
        [logs.make_late_record(7, 0, moved_run | {"dt": 20250709})],
        "late_uploads",
    )
    merged_log.merge_uploads(raw_df, late_df.limit(0), table_path, quarantine_path)
    with fail_on_call(files, step, call), pytest.raises(Stop):
        merged_log.merge_uploads(raw_df, late_df, table_path, quarantine_path)
    expected_moved_rows = (
        [("U1", 20250709, 7)] if step == "move" else [("U1", None, None)] * 2
    )
    stored_rows = collect_sorted_rows(
        read_merged_rows(spark, table_path), "p_n", "dt", "upload_id"
    )
    assert stored_rows == [*expected_moved_rows, ("U2", 20250709, None)]


def test_merge_ingests_new_partitions_and_earlier_uploads_take_precedence(
    spark, tmp_path
):
    table_path = f"{tmp_path}/log"
    quarantine_path = f"{tmp_path}/quarantine"
    first_run = run("U1", "TOP10", 0)
    corrected_run = run("U2", "TOP10", 0, dt=20250710)
    late_df = logs.create_raw_df(
        spark,
        [logs.make_late_record(7, 0, corrected_run | {"dt": 20250709})],
        "late_uploads",
    )
    merged_log.merge_uploads(
        logs.create_raw_df(spark, [first_run]), late_df, table_path, quarantine_path
    )
    original_files = set(tmp_path.glob("log/dt=20250708/*.parquet"))
    extended_rows = [
        first_run,
        corrected_run,
        run("U3", "TOP10", 0, dt=20250709),
        run("U4", "TOP10", 0, dt=None),
    ]
    merged_log.merge_uploads(
        logs.create_raw_df(spark, extended_rows),
        late_df.limit(0),
        table_path,
        quarantine_path,
    )
    stored_rows = collect_sorted_rows(
        read_merged_rows(spark, table_path), "p_n", "upload_id"
    )
    assert stored_rows == [("U1", None), ("U2", 7), ("U3", None), ("U4", None)]
    assert original_files and original_files == set(
        tmp_path.glob("log/dt=20250708/*.parquet")
    )


def test_session_update_resumes_with_different_slice_length(spark, messy_dir, tmp_path):
    raw_df = inputs.load_raw_log(spark, messy_dir, DEFAULTS)
    order_df = spark.createDataFrame(expected(messy_dir, "station_sequence"))

    def update_sessions(log_df=raw_df, **options):
        return update_session_table(
            SessionTable(spark, str(tmp_path)), log_df, order_df, **options
        )

    update_sessions(settings=replace(DEFAULTS, end_duration=datetime(2025, 7, 9, 9)))
    with fail_on_call(files, "write_json", call=2), pytest.raises(Stop):
        update_sessions()
    with scans(spark) as recorded_scans:
        sessions_df = update_sessions(slice_length=timedelta(hours=300))
    assert not [
        location for location, *_ in recorded_scans if "is_open=false" in location
    ]
    assert_results_equal(sessions_df, expected(messy_dir, "incremental_session_table"))
    assert_results_equal(update_sessions(raw_df.limit(0)), sessions_df)


def test_late_run_reprocesses_its_slice_but_not_earlier_slices(spark, tmp_path):
    week_seconds = 7 * 86400
    order_df = logs.table(spark, "model testcode", [("M1", "TOP10")])
    rows = [
        run("U1", "TOP10", seconds)
        for seconds in (0, week_seconds, week_seconds + 7200)
    ]
    settings = replace(DEFAULTS, end_duration=datetime(2025, 7, 20))
    for late_rows, expected_counts in (
        ([], [1, 1, 1]),
        ([run("U1", "TOP10", week_seconds + 3600, dt=20250730)], [1, 3]),
    ):
        table = SessionTable(spark, str(tmp_path))
        log_df = logs.create_raw_df(spark, rows + late_rows)
        sessions_df = update_session_table(
            table, log_df, order_df.selectExpr("*", "1 test_seq"), settings
        )
        assert collect_sorted_rows(sessions_df, "retest_gid", "row_count") == list(
            enumerate(expected_counts)
        )
    assert len(list(tmp_path.glob("slice=*"))) == 3


def test_edition_is_published_atomically_and_is_immutable(spark, tmp_path):
    rows = [
        *logs.make_unit_runs("U1"),
        run("U2", "TOP10", 0, "FAIL"),
        run("U2", "TOP10", 30, "FAIL"),
    ]
    raw_df = logs.create_raw_df(spark, [*rows, run("U2", "TOP10", 60, dt=20250721)])
    late_df = logs.create_raw_df(spark, [], "late_uploads")
    store_path = str(tmp_path)
    edition_date = date(2025, 7, 20)
    with fail_on_call(reports, "write_csv_folder", call=2), pytest.raises(Stop):
        editions.publish_edition(raw_df, late_df, store_path, edition_date)
    assert editions.read_editions(spark, store_path).isEmpty()
    editions.publish_edition(raw_df, late_df, store_path, edition_date)
    editions.publish_edition(raw_df, late_df, store_path, edition_date, is_final=True)
    published_rows = collect_sorted_rows(
        editions.read_editions(spark, store_path), "edition", "true_alram_testnum"
    )
    assert published_rows == [(edition_date, 2)] * 2
    with pytest.raises(ValueError, match="cannot see"):
        editions.publish_edition(raw_df, late_df, store_path, date(2025, 7, 6))


def test_skip_rule_is_granted_retained_revoked_and_regranted_across_restart(
    spark, tmp_path
):
    weekly_alarms = ["TTTTF", "TTTTTTTFFF", "FFFF", "TTTFF", "TTTTT"]
    timestamps = (
        logs.at(week_index * 7 * 86400) for week_index in range(len(weekly_alarms))
    )
    outcomes = [
        (timestamp, alarm == "T")
        for timestamp, week in zip(timestamps, weekly_alarms)
        for alarm in week
    ]
    groups_df = logs.table(spark, "insp_dt is_true_alram", outcomes).selectExpr(
        "*",
        "NOT is_true_alram AS is_false_alram",
        *(
            f"'x' AS {name}"
            for name in ("report", "model", "testcode", "first_failitem")
        ),
    )
    settings = replace(DEFAULTS, review_days=7)
    with fail_on_call(KeyedTable, "commit", call=4), pytest.raises(Stop):
        skip_register.review_skip_rules(groups_df, str(tmp_path), settings)
    register_df = skip_register.review_skip_rules(groups_df, str(tmp_path), settings)
    first_review, *_, fourth_review, fifth_review = reviews = (
        skip_register.review_times(settings)
    )
    rules = collect_sorted_rows(
        register_df, "rule_no", "valid_from", "valid_to", "true_alarms"
    )
    assert rules == [(1, first_review, fourth_review, 4), (2, fifth_review, None, 5)]
    active_rule_paths = (
        f"{tmp_path}/in-force/{review.date()}.csv" for review in reviews
    )
    assert [
        read_csv(spark, path, "report string").count() for path in active_rule_paths
    ] == [1, 1, 1, 0, 1]


def test_summary_refresh_upserts_deletes_and_is_idempotent(spark, tmp_path):
    def build_summary(*items, test_time="10"):
        rows = [
            run(f"U{n}", "TOP10", 0, "FAIL", failitem=item)
            for n, item in enumerate(items)
        ] * 2
        rows.append(run("V", "TOP20", 0, test_time=test_time))
        groups_df = alarms.classify_both_levels(logs.create_sequenced_df(spark, rows))
        return materialize(reporting.summarize_alarms(groups_df))

    table = get_summary_table(spark, str(tmp_path))
    new_df = build_summary(None, None, "new", test_time="11")
    refresh_summary(table, build_summary(None, "old"))
    changes_df = refresh_summary(table, new_df).filter("report = 'retry'")
    assert collect_sorted_rows(
        changes_df, "first_failitem", "change", "old_true", "new_true"
    ) == [
        (None, "changed", 1, 2),
        ("new", "added", None, 1),
        ("old", "removed", 1, None),
    ]
    assert_results_equal(table.read().select(*new_df.columns), new_df)
    assert refresh_summary(table, new_df).isEmpty()
    assert table.last_batch() == 1


def test_incremental_merge_with_old_and_new_uploads_limits_log_scans(
    cramped_spark, tmp_path
):
    table_path = f"{tmp_path}/log"
    quarantine_path = f"{tmp_path}/quarantine"
    rows = [run("U0", "TOP10", 0), *(run(f"U{n}", "TOP10", 86400) for n in (1, 2, 3))]
    late_df = logs.create_raw_df(
        cramped_spark,
        [logs.make_late_record(n, 0, rows[n]) for n in (1, 2)],
        "late_uploads",
    )
    data_dir = logs.write_tables(tmp_path / "filed", inspections=rows)
    raw_df = inputs.load_raw_log(cramped_spark, data_dir, DEFAULTS)
    merged_log.merge_uploads(
        raw_df.filter("p_n = 'U0'"),
        late_df.filter("p_n = 'U1'"),
        table_path,
        quarantine_path,
    )
    with scans(cramped_spark) as recorded_scans:
        merged_log.merge_uploads(raw_df, late_df, table_path, quarantine_path)
    assert sum(
        rows_read
        for location, _, rows_read in recorded_scans
        if "inspections.parquet" in location
    ) <= 4 * len(rows)
    stored_rows = collect_sorted_rows(
        read_merged_rows(cramped_spark, table_path), "p_n", "upload_id"
    )
    assert stored_rows == [("U0", None), ("U1", 1), ("U2", 2), ("U3", None)]

"""Streaming outputs match the reference SQL regardless of arrival order or crash recovery."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reprobe.sources.tables import SCHEMAS, read_lines, read_log, read_table
from reprobe.streaming import boards, feed, ingest, recovery, visits
from reprobe.streaming.retry_rates import track_retry_rates
from tests import logs
from tests.logs import at, run
from tests.support import (
    Stop,
    assert_results_equal,
    expected,
    collect_sorted_rows,
    scans,
)


class StreamingJobHarness:
    """Write input files to a source directory and run a streaming job after each one."""

    def __init__(self, spark, base_dir, job, table="inspections"):
        self.spark = spark
        self.job = job
        self.table = table
        self.files = base_dir / "files"
        self.output = base_dir / "output"
        self.files.mkdir()

    def receive(self, rows):
        file_index = len(list(self.files.iterdir()))
        pq.write_table(
            logs.arrow(rows, self.table), self.files / f"{file_index}.parquet"
        )
        stream_df = feed.read_arrivals(self.spark, str(self.files), SCHEMAS[self.table])
        return self.job(stream_df, str(self.output))


@pytest.fixture(scope="module")
def jobs(spark, messy_dir):
    lines_df = read_lines(spark, messy_dir)
    log_df = read_table(spark, messy_dir, "inspections")
    sequence_df = spark.createDataFrame(expected(messy_dir, "station_sequence"))
    return {
        "stream_clean_ingest": ingest.ingest_clean_runs,
        "stream_upload_triage": lambda df, path: ingest.triage_uploads(
            df, log_df, path
        ),
        "stream_retry_rates": lambda df, path: track_retry_rates(df, sequence_df, path),
        "stream_hourly_fail_rates": lambda df, path: boards.track_hourly_fail_rates(
            df, lines_df, path
        ),
        "stream_jig_alerts": boards.track_jig_alerts,
        "stream_unit_status": boards.track_unit_status,
        "stream_unit_visits": visits.track_unit_visits,
        "stream_failure_recovery": recovery.track_failure_recovery,
    }


@pytest.fixture(scope="module")
def after_a_crash(spark, tmp_path_factory, jobs):
    """Return futures of each job's output after three batches; the second crashes after writing."""
    original_catch_up = feed.catch_up
    crash_dirs = set()

    def catch_up_or_crash(stream_df, output_dir, process_batch):
        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise Stop

        original_catch_up(
            stream_df,
            output_dir,
            process_then_crash if output_dir in crash_dirs else process_batch,
        )

    def run_with_crash_and_restart(name, base_dir):
        rows = logs.generate_dirty_log()
        table = "inspections"
        if name == "stream_upload_triage":
            rows = logs.generate_dirty_uploads(rows)
            table = "late_uploads"
        harness = StreamingJobHarness(spark, base_dir, jobs[name], table)
        harness.receive(rows[::3])
        crash_dirs.add(str(harness.output))
        with pytest.raises(StreamingQueryException, match="Stop"):
            harness.receive(rows[1::3])
        crash_dirs.remove(str(harness.output))
        return harness.receive(rows[2::3]).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(len(jobs)) as pool:
        for module in (feed, ingest, recovery, visits):
            patch.setattr(module, "catch_up", catch_up_or_crash)
        return {
            name: pool.submit(
                run_with_crash_and_restart, name, tmp_path_factory.mktemp(name)
            )
            for name in jobs
        }


@pytest.mark.parametrize(
    "name",
    [
        "stream_clean_ingest",
        "stream_upload_triage",
        "stream_retry_rates",
        "stream_hourly_fail_rates",
        "stream_jig_alerts",
        "stream_unit_status",
        "stream_unit_visits",
        "stream_failure_recovery",
    ],
)
def test_batch_reprocessing_after_crash_is_idempotent(after_a_crash, messy_dir, name):
    assert_results_equal(after_a_crash[name].result(), expected(messy_dir, name))


def test_replay_emits_all_rows_across_micro_batches(spark, messy_dir, tmp_path):
    batch_sizes = []
    stream_df = feed.replay(
        spark, f"{messy_dir}/inspections.parquet", SCHEMAS["inspections"]
    )
    feed.catch_up(
        stream_df, str(tmp_path), lambda df, batch_id: batch_sizes.append(df.count())
    )
    assert len(batch_sizes) == 3
    assert sum(batch_sizes) == len(logs.generate_dirty_log())


def test_replay_reads_multi_file_table_in_place(spark, tmp_path):
    (tmp_path / "log").mkdir()
    for n in range(6):
        pq.write_table(
            logs.arrow([run(f"U{n}", "TOP10", 0)]), tmp_path / f"log/{n}.parquet"
        )
    stream_df = feed.replay(spark, f"{tmp_path}/log", SCHEMAS["inspections"])
    batches = []
    file_names_df = stream_df.select("_metadata.file_name")
    feed.catch_up(
        file_names_df,
        str(tmp_path),
        lambda df, batch_id: batches.append(collect_sorted_rows(df)),
    )
    assert [len(batch) for batch in batches] == [2, 2, 2]
    assert sorted(sum(batches, [])) == [(f"{n}.parquet",) for n in range(6)]


def test_ingest_partitions_runs_by_day_and_quarantines_invalid_rows(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, ingest.ingest_clean_runs)
    harness.receive([run("U1", "TOP10", 0), run("", "TOP10", 0)])
    runs_df = harness.receive(
        [run("U1", "TOP10", 0, "pass", dt=20250801), run("U1", "TOP20", 86400)]
    )
    assert collect_sorted_rows(runs_df, "testcode") == [("TOP10",), ("TOP20",)]
    partitions = sorted(path.name for path in harness.output.glob("runs/day=*"))
    assert partitions == ["day=20250708", "day=20250709"]
    quarantine_df = spark.read.parquet(f"{harness.output}/quarantine")
    assert collect_sorted_rows(quarantine_df, "reason") == [("blank_serial",)]


def test_late_passes_retract_alert(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, boards.track_jig_alerts)
    assert (
        harness.receive([run(f"U{n}", "TOP10", n, "FAIL") for n in range(3)]).count()
        == 4
    )
    assert harness.receive([run(f"V{n}", "TOP10", n) for n in range(4)]).isEmpty()


def test_late_run_merges_two_visits(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, visits.track_unit_visits)
    assert (
        harness.receive([run("U1", "TOP10", 0), run("U1", "TOP42", 7200)]).count() == 2
    )
    visits_df = harness.receive([run("U1", "TOP20", 3600, "FAIL")])
    assert collect_sorted_rows(visits_df) == [("M1", "U1", at(0), at(7200), 3, 1)]


def test_late_pass_with_earlier_event_time_updates_recovery(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, recovery.track_failure_recovery)
    rows = [run("U1", "TOP10", seconds, "FAIL") for seconds in (99, 100)]
    failures_df = harness.receive(
        [*rows, run("U1", "TOP10", 99), run("U1", "TOP10", 3700)]
    )
    assert collect_sorted_rows(failures_df, "failed_at", "recovery_seconds") == [
        (at(99), None),
        (at(100), 3600),
    ]
    failures_df = harness.receive([run("U1", "TOP10", 130)])
    assert collect_sorted_rows(failures_df, "failed_at", "recovery_seconds") == [
        (at(99), 31),
        (at(100), 30),
    ]


def test_late_run_updates_alarm_fail_item_and_classification(spark, tmp_path, jobs):
    harness = StreamingJobHarness(spark, tmp_path, jobs["stream_retry_rates"])
    rates_df = harness.receive(
        [run("U1", "TOP60", seconds, "FAIL") for seconds in (10, 20)]
    )
    assert collect_sorted_rows(rates_df, "first_failitem", "true_rate") == [
        ("GAIN", 1.0)
    ]
    rates_df = harness.receive(
        [run("U1", "TOP60", 0, "FAIL", failitem="LENS"), run("U1", "TOP60", 30)]
    )
    assert collect_sorted_rows(rates_df, "first_failitem", "true_rate") == [
        ("LENS", 0.0)
    ]


def test_history_scan_size_stays_constant_for_hot_key(spark, tmp_path, jobs):
    harness = StreamingJobHarness(spark, tmp_path, jobs["stream_retry_rates"])
    results = ["FAIL", "PASS"] * 72

    def process_day(day):
        events = zip(range(day * 86400, (day + 1) * 86400, 600), results)
        return harness.receive([run("CHECK", "TOP60", *event) for event in events])

    def measure_history_scan(day):
        with scans(spark) as scan_metrics:
            process_day(day)
        return sum(
            rows_read
            for path, _, rows_read in scan_metrics
            if "/runs" in path or "/fragments" in path
        )

    *daily_results, rates_df = (
        measure_history_scan(day) if day in (2, 8) else process_day(day)
        for day in range(10)
    )
    assert daily_results[2] == daily_results[8] > 0
    assert collect_sorted_rows(rates_df, "false_alarms") == [(10 * 72,)]


def test_batch_scans_only_visits_overlapping_its_day(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, visits.track_unit_visits)
    harness.receive([run("U1", "TOP10", day * 86400) for day in range(9)])
    with scans(spark) as scan_metrics:
        visits_df = harness.receive([run("U1", "TOP20", 4 * 86400 + 60)])
    assert [counts for path, *counts in scan_metrics if "output/visits" in path] == [
        [5, 1]
    ]
    assert collect_sorted_rows(visits_df, "run_count") == [(1,)] * 8 + [(2,)]


def test_upload_triage_prunes_log_row_groups_by_day(spark, tmp_path):
    rows = [run("U1", "TOP10", day * 86400 + n) for day in range(9) for n in range(10)]
    pq.write_table(logs.arrow(rows), tmp_path / "filed.parquet", row_group_size=10)
    log_df = read_log(spark, f"{tmp_path}/filed.parquet")

    def run_triage(uploads_df, output_dir):
        return ingest.triage_uploads(uploads_df, log_df, output_dir)

    harness = StreamingJobHarness(spark, tmp_path, run_triage, "late_uploads")
    with scans(spark) as scan_metrics:
        triaged_df = harness.receive([logs.make_late_record(1, 0, rows[42])])
    assert [
        rows_read for path, _, rows_read in scan_metrics if "filed.parquet" in path
    ] == [10]
    assert collect_sorted_rows(triaged_df, "kind") == [("resend",)]


def test_groups_are_stored_only_after_station_failure(spark, tmp_path):
    steps = [("M1", code, step) for step, code in enumerate(logs.ROUTE, start=1)]
    sequence_df = spark.createDataFrame(
        steps, "model string, testcode string, test_seq int"
    )
    harness = StreamingJobHarness(
        spark, tmp_path, lambda df, path: track_retry_rates(df, sequence_df, path)
    )
    harness.receive(logs.make_unit_runs("U1", seconds=16 * 3600 - 600, failitem="EVE"))
    fragments_df = spark.read.parquet(f"{tmp_path}/output/fragments")
    assert collect_sorted_rows(fragments_df, "day", "testcode") == [(20250708, "TOP60")]
    # A failure after midnight in the same session is grouped with a pass that has no fragment yet.
    rates_df = harness.receive([run("U1", "TOP20", 16 * 3600 + 60, "FAIL")])
    assert collect_sorted_rows(
        rates_df, "testcode", "first_failitem", "false_alarms"
    ) == [("TOP20", "EVE", 1)]

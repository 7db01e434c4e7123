"""Tests comparing sketch and sample estimates with exact results."""

from collections import Counter
from datetime import timedelta

import pytest

from reprobe import DEFAULTS
from reprobe.operators import sampling, sketches
from reprobe.plans import estimates, inputs
from tests.logs import ROUTE, create_cleaned_df, make_unit_runs
from tests.support import (
    expected,
    collect_records,
    collect_sorted_rows,
    group_by_columns,
)


@pytest.fixture(params=["supplied", "messy"])
def data_dir(request, data_root, messy_dir):
    return f"{data_root}/sf0.01" if request.param == "supplied" else messy_dir


def assert_within_tolerance(estimate, runs):
    exact = len({run.p_n for run in runs})
    assert abs(estimate - exact) <= max(3, 0.05 * exact)


def test_approx_station_units_are_within_tolerance(spark, data_dir):
    runs_by_station = group_by_columns(
        collect_records(expected(data_dir, "clean_inspections")), "model", "testcode"
    )
    estimated = collect_records(estimates.approx_station_units(spark, data_dir))
    assert len(estimated) == len(runs_by_station)
    for row in estimated:
        runs = runs_by_station[row.model, row.testcode]
        assert row.run_count == len(runs)
        assert_within_tolerance(row.unit_estimate, runs)
        assert_within_tolerance(
            row.failed_estimate, [run for run in runs if run.result == "FAIL"]
        )


def test_approx_rolling_7_day_units_are_within_tolerance(spark, data_dir):
    runs_by_model = group_by_columns(
        collect_records(expected(data_dir, "clean_inspections")), "model"
    )
    daily_runs = {}
    for (model,), runs in runs_by_model.items():
        for run in runs:
            daily_runs.setdefault(
                (model, (run.insp_dt - timedelta(hours=7)).date()), []
            ).append(run)
    estimated = collect_records(estimates.approx_rolling_units(spark, data_dir))
    assert len(estimated) == len(daily_runs)
    for row in estimated:
        assert row.run_count == len(daily_runs[row.model, row.work_day])
        runs_7d = [
            r
            for n in range(7)
            for r in daily_runs.get((row.model, row.work_day - timedelta(n)), [])
        ]
        assert_within_tolerance(row.units_7d, runs_7d)
        assert_within_tolerance(
            row.retried_7d, [run for run in runs_7d if run.error_code == "E034"]
        )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    runs = collect_records(
        expected(data_dir, "station_verdicts", where="test_time IS NOT NULL")
    )
    runs_by_group = group_by_columns(runs, "model", "testcode", "result")
    estimated = collect_records(estimates.approx_test_time_quantiles(spark, data_dir))
    assert len(estimated) == len(runs_by_group)
    for row in estimated:
        times = [run.test_time for run in runs_by_group[row[:3]]]
        for quantile, value in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert value in times
            assert sum(time < value for time in times) <= (quantile + 0.005) * len(
                times
            )
            assert sum(time <= value for time in times) >= (quantile - 0.005) * len(
                times
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    serial_expr = """CASE WHEN id % 3 = 0 THEN 'CHECK' WHEN id % 900 = 1 THEN ''
        WHEN id % 900 = 2 THEN NULL WHEN id % 2100 = 4 THEN 'light' ELSE string(id) END AS p_n"""
    log_df = spark.range(630_000, numPartitions=9).selectExpr(serial_expr)
    heavy_hitters = collect_sorted_rows(sketches.heavy_hitter_serials(log_df))
    total = 630_000 - 700
    assert [(p_n, rows) for p_n, _, rows in heavy_hitters] == [
        ("", total),
        ("CHECK", total),
    ]
    assert [count for _, count, _ in heavy_hitters] == pytest.approx(
        [700, 210_000], abs=total / 2000
    )


def test_sampling_all_units_matches_exact_station_sequence(spark, messy_dir):
    columns = ("model", "test_seq", "testcode")
    sampled_df = estimates.sampled_station_sequence(spark, messy_dir)
    assert collect_sorted_rows(sampled_df, *columns) == collect_sorted_rows(
        expected(messy_dir, "station_sequence"), *columns
    )


def test_sample_size_includes_units_of_all_modal_route_lengths(spark):
    runs_df = create_cleaned_df(
        spark, make_unit_runs("U1") + make_unit_runs("U2", ROUTE[:6])
    )
    assert (
        collect_sorted_rows(sampling.sampled_station_sequence(runs_df), "sample_units")
        == [(2,)] * 7
    )


def test_small_sample_finds_dominant_station_per_position(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    runs_df = inputs.runs(spark, data_dir, DEFAULTS)
    passing_runs = collect_records(expected(data_dir, "pure_pass_units"))
    runs_by_position = group_by_columns(passing_runs, "model", "testcode_sequence")
    sampled = collect_records(
        sampling.sampled_station_sequence(runs_df, units_per_model=100)
    )
    assert len(sampled) == len(runs_by_position)
    for row in sampled:
        counts = Counter(
            run.testcode for run in runs_by_position[row.model, row.test_seq]
        )
        assert row.sample_units == pytest.approx(min(100, counts.total()), rel=0.3)
        assert counts[row.testcode] >= max(counts.values()) - 0.2 * counts.total()


def test_review_sample_is_deterministic_fills_strata_and_spans_time_range(
    spark, data_root
):
    reference = expected(f"{data_root}/sf0.001", "classify_retry")
    groups_df = spark.createDataFrame(reference)
    sample_df = sampling.alarm_review_sample(groups_df)
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(
        sampling.alarm_review_sample(groups_df.repartition(5))
    )
    assert collect_sorted_rows(sample_df) != collect_sorted_rows(
        sampling.alarm_review_sample(groups_df, seed=1)
    )

    groups_by_model = group_by_columns(collect_records(groups_df), "model")
    for (model, alarm_class), sampled_rows in group_by_columns(
        collect_records(sample_df), "model", "alarm_class"
    ).items():
        stratum = {
            g[:4]: g.insp_dt
            for g in groups_by_model[(model,)]
            if getattr(g, f"is_{alarm_class}_alram")
        }
        assert len({row[:4] for row in sampled_rows} & set(stratum)) == min(
            30, len(stratum)
        )
        assert {row.stratum_size for row in sampled_rows} == {len(stratum)}
        if len(stratum) >= 300:
            median = sorted(stratum.values())[len(stratum) // 2]
            assert 3 <= sum(row.insp_dt < median for row in sampled_rows) <= 27

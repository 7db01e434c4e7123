"""Tests for inferring each model's station order from the cleaned log."""

from dataclasses import replace

from reprobe import DEFAULTS
from reprobe.operators import station_order
from reprobe.operators.routes import precedence_station_order
from reprobe.operators.unit_routes import station_lists, unit_routes
from tests.logs import (
    ROUTE,
    create_cleaned_df,
    run,
    create_sequenced_df,
    make_unit_runs,
)
from tests.support import collect_sorted_rows


def get_pass_routes(spark, rows):
    return station_order.pass_routes(create_cleaned_df(spark, rows))


def infer_station_order(spark, rows):
    order_df = station_order.station_sequence(get_pass_routes(spark, rows))
    return tuple(
        testcode
        for _, testcode in collect_sorted_rows(order_df, "test_seq", "testcode")
    )


def test_top_models_breaks_ties_by_name_nulls_first(spark):
    rows = [run("U1", "TOP42", 0, model=model) for model in ("C", "B", None, "D", "D")]
    top_models_df = station_order.top_models(
        create_cleaned_df(spark, rows), replace(DEFAULTS, model_count=3)
    )
    assert collect_sorted_rows(top_models_df) == [(None, 1), ("B", 1), ("D", 2)]


def test_single_exact_retry_code_match_identifies_retry_station(spark):
    error_codes = {"TOP42": "", "TOP10": "e034", "TOP20": "E034", None: "E034"}
    rows = [
        run("U1", testcode, 0, error_code=code)
        for testcode, code in error_codes.items()
    ]
    stations_df = station_order.retry_stations(create_cleaned_df(spark, rows))
    assert collect_sorted_rows(stations_df) == [("M1", None), ("M1", "TOP20")]


def test_modal_station_count_keeps_ties_and_excludes_short_routes(spark):
    rows = (
        make_unit_runs("U1")
        + make_unit_runs("U2", ROUTE[:6])
        + make_unit_runs("U3", ROUTE[:5])
        + make_unit_runs("U4", ROUTE[:5])
    )
    counts_df = station_order.modal_station_count(get_pass_routes(spark, rows))
    assert collect_sorted_rows(counts_df) == [("M1", 6, 1), ("M1", 7, 1)]


def test_pure_pass_units_excludes_repeat_passes_but_allows_failures(spark):
    rows = (
        make_unit_runs("U1")
        + [run("U1", "TOP10", -60, "FAIL")]
        + make_unit_runs("U2")
        + make_unit_runs("U2")[:1]
    )
    pure_pass_df = station_order.pure_pass_units(get_pass_routes(spark, rows))
    assert collect_sorted_rows(pure_pass_df, "p_n", "testcode_sequence") == [
        ("U1", n) for n in range(1, 8)
    ]


def test_station_order_follows_majority_vote(spark):
    assert (
        infer_station_order(
            spark,
            make_unit_runs("U1")
            + make_unit_runs("U2")
            + make_unit_runs("U3", ROUTE[::-1]),
        )
        == ROUTE
    )


def test_votes_are_pooled_across_tied_station_counts(spark):
    rows = make_unit_runs("U1") + make_unit_runs("U2", ROUTE[:6])
    order_df = station_order.station_sequence(get_pass_routes(spark, rows))
    assert [
        votes
        for _, votes in collect_sorted_rows(order_df, "test_seq", "sequence_count")
    ] == [2] * 6 + [1]


def test_runs_are_duplicated_when_station_has_two_positions(spark):
    rows = make_unit_runs("U1") + make_unit_runs("U2", ("TOP20", "TOP10", *ROUTE[2:]))
    assert infer_station_order(spark, rows) == ("TOP10", "TOP10", *ROUTE[2:])
    first_steps_df = station_order.sequence_runs(create_cleaned_df(spark, rows)).filter(
        "p_n = 'U1' AND test_seq < 3"
    )
    assert collect_sorted_rows(first_steps_df, "testcode", "test_seq") == [
        ("TOP10", 1),
        ("TOP10", 2),
    ]


def test_precedence_order_assigns_one_position_per_station(spark):
    rows = make_unit_runs("U1") + make_unit_runs("U2", ("TOP20", "TOP10", *ROUTE[2:]))
    order_df = precedence_station_order(get_pass_routes(spark, rows))
    assert collect_sorted_rows(order_df, "test_seq", "testcode") == list(
        enumerate(ROUTE, start=1)
    )


def test_interlocked_stations_share_preceding_step(spark):
    steps = collect_sorted_rows(
        create_sequenced_df(spark, make_unit_runs("U1")), "insp_dt", "test_seq"
    )
    assert [step for _, step in steps] == [1, 2, 3, 3, 5, 5, 7]


def test_route_can_exceed_per_row_station_limit(spark):
    stations = [f"S{(n * 37) % 70:02}" for n in range(70)]
    runs_df = create_cleaned_df(
        spark,
        make_unit_runs("U1", stations)
        + make_unit_runs("U1", stations[::-1], seconds=9000),
    )
    routes_df = unit_routes(runs_df, station_lists(runs_df))
    assert collect_sorted_rows(
        routes_df.select("run_count", "station_count", "route.testcode")
    ) == [(140, 70, stations)]

"""Tests for escaped failure detection."""

from unittest import mock

from reprobe.operators import yields
from tests.logs import create_cleaned_df, run, make_unit_runs
from tests.support import collect_sorted_rows


def test_sorts_only_results_for_unit_station_pairs_with_failures(spark):
    rows = [row for n in range(50) for row in make_unit_runs(f"U{n}")]
    rows += [run("U1", "TOP10", 30, "FAIL"), run("U2", "TOP20", 30, "FAIL")]
    grouping_fn = yields._per_unit_and_station
    with mock.patch.object(
        yields, "_per_unit_and_station", wraps=grouping_fn
    ) as grouping_spy:
        escaped_df = yields.escaped_failures(create_cleaned_df(spark, rows))
    assert grouping_spy.call_args.args[0].count() == 4
    assert collect_sorted_rows(escaped_df, "p_n", "testcode") == [("U1", "TOP10")]

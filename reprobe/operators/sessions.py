"""Sessionize each unit's history into retest sessions, and split sessions into retry groups.

A *retest* starts when a unit returns to the same or an earlier step after a long inactivity gap.
A *retry group* starts when a station requests a retry after a run with no error code.

Input runs must have ``test_seq`` (see ``station_order.attach_sequence``). The ``then`` argument
is a downstream per-serial transform. It is applied while the rows are still partitioned by
serial, so its windows and aggregations need no additional shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, expr, lead, lit, struct, when

from reprobe.functions.runs import (
    EVENT_ORDER,
    UNIT_KEY,
    UNIT_KEY_SERIAL_FIRST,
    event_order,
    failed,
)
from reprobe.functions.stats import indicator
from reprobe.functions.text import is_blank
from reprobe.functions.times import seconds_between
from reprobe.operators.histories import (
    Transform,
    follow,
    is_sliced,
    select_expr,
    with_key_aggregates,
    transform_histories,
    window_by,
)
from reprobe.settings import DEFAULTS, Settings

RETRY_GROUP_COLUMNS = (
    "insp_dt",
    "p_n",
    "model",
    "ipjig",
    "testcode",
    "test_name",
    "pre_test_seq",
    "test_seq",
    "retest_gid",
    "retry_gid",
    "result",
    "pre_error_code",
    "error_code",
    "failitem",
    "test_time",
)

# A struct of these sorts like the columns themselves, and is far cheaper to pass through windows.
_TIEBREAK_COLUMNS = event_order("test_name")[2:]


def prune_run_columns(runs: DataFrame, last_order_col: str) -> DataFrame:
    """Select the unit key, step and sort columns through ``last_order_col`` to shrink shuffles."""
    return runs.select(*UNIT_KEY, *event_order(last_order_col), "test_seq")


def pack_runs(runs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the columns needed to classify groups, packing tiebreakers in a ``detail`` struct."""
    detail = struct(*_TIEBREAK_COLUMNS, *extra_cols).alias("detail")
    return runs.select(*UNIT_KEY, "insp_dt", "testcode", detail, "test_seq")


def unpack_runs(packed: DataFrame) -> DataFrame:
    """Undo :func:`pack_runs` and add ``ipjig``: tester and slot concatenated, skipping nulls."""
    ipjig = "concat_ws('_', detail.bcr_ip, detail.jig) AS ipjig"
    return packed.selectExpr("*", "detail.*", ipjig).drop("detail")


def _run_order(runs: DataFrame) -> list[str]:
    non_key_cols = set(runs.columns) - set(UNIT_KEY)
    return [
        name for name in (*EVENT_ORDER, "detail", "test_seq") if name in non_key_cols
    ]


def transform_by_serial(runs: DataFrame, transform: Transform) -> DataFrame:
    """Transform unit histories, partitioning by serial because alarms aren't grouped by model."""
    return transform_histories(runs, ["p_n"], ["model", *_run_order(runs)], transform)


def with_unit_history(
    df: DataFrame,
    lag_cols: Mapping[str, str] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add per-unit lags and running totals, always with ``pre_insp_dt`` and ``pre_test_seq``."""
    lag_cols = {
        "pre_insp_dt": "insp_dt",
        "pre_test_seq": "test_seq",
        **(lag_cols or {}),
    }
    return follow(df, UNIT_KEY_SERIAL_FIRST, _run_order(df), lag_cols, totals)


def starts_retest(gap_seconds: int) -> Column:
    """Flag runs that start a new session, using the lag columns; null for a unit's first run."""
    exceeds_gap = f"unix_seconds(insp_dt) - unix_seconds(pre_insp_dt) > {gap_seconds:d}"
    return expr(f"{exceeds_gap} AND test_seq <= pre_test_seq")


def number_retests(
    df: DataFrame, settings: Settings, lag_cols: Mapping[str, str] | None = None
) -> DataFrame:
    """Add ``retest_gid``, the running count of retests per unit."""
    retest_start_flag = indicator(starts_retest(settings.retest_gap_seconds))
    return with_unit_history(df, lag_cols, {"retest_gid": retest_start_flag})


def starts_retry_group(settings: Settings) -> Column:
    """Return 1 for a run that starts a new retry group within its station and session, else 0."""
    has_predecessor = col("pre_test_seq").isNotNull()
    has_retry_code = col("detail.error_code") == settings.retry_code
    return indicator(has_predecessor & has_retry_code & is_blank("pre_error_code"))


def number_retries(sessions: DataFrame, group_start_flag: Column) -> DataFrame:
    """Add ``retry_gid``, the running sum of ``group_start_flag`` per station and session."""
    return follow(
        sessions,
        keys=["p_n", "testcode", "retest_gid", "model", "test_seq"],
        order=["insp_dt", "detail"],
        previous={"pre_error_code": "detail.error_code", "pre_test_seq": "test_seq"},
        totals={"retry_gid": group_start_flag},
    )


def transform_by_session(
    runs: DataFrame, settings: Settings, then: Transform
) -> DataFrame:
    """Add ``retest_gid`` and ``ipjig`` and apply ``then``, without assigning retry groups."""

    def sessionize(df: DataFrame) -> DataFrame:
        return then(unpack_runs(number_retests(df, settings)))

    return transform_by_serial(pack_runs(runs), sessionize)


def retest_sessions(runs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the previous step, the seconds since the previous run and the session number."""
    return transform_by_serial(runs, lambda df: number_retests(df, settings)).select(
        *runs.columns,
        coalesce("pre_test_seq", lit(0)).alias("pre_test_seq"),
        seconds_between("pre_insp_dt", "insp_dt").alias("insp_dt_diff"),
        "retest_gid",
    )


def next_run_time(df: DataFrame) -> Column:
    """Return the unit's next run time, or null for its last run. Requires unsliced histories."""
    return lead("insp_dt").over(
        window_by(df, *UNIT_KEY_SERIAL_FIRST).orderBy(*_run_order(df))
    )


def station_bit(condition: Column) -> Column:
    """Hash the station to a one-bit mask where ``condition`` holds, else 0. Hashes may collide."""
    return when(condition, expr("shiftleft(1L, hash(testcode) & 63)")).otherwise(0)


def filter_failing_stations(
    df: DataFrame, is_failure: Column, is_exempt: Column
) -> DataFrame:
    """Drop most runs at stations where their serial has no failure, keeping ``is_exempt`` runs.

    Sliced histories are returned unfiltered, since long histories have failures at every station.
    """
    if is_sliced(df):
        return df
    bitmask_agg = {"failing": bit_or(station_bit(is_failure))}
    flagged = with_key_aggregates(
        df.withColumn("is_spared", is_exempt), ["p_n"], bitmask_agg
    )
    is_failing_station = col("failing").bitwiseAND(station_bit(lit(True))) != 0
    return flagged.filter(is_failing_station | col("is_spared"))


def retry_groups(
    runs: DataFrame,
    settings: Settings = DEFAULTS,
    then: Transform = lambda df: df,
    *,
    keep: tuple[str, ...] = (),
    failures_only: bool = False,
) -> DataFrame:
    """Assign session and retry group numbers to each run, producing the reports' base table.

    Args:
        keep: Additional input columns to pass through.
        failures_only: Whether groups without a failure may be dropped, which avoids most sorting.
    """

    def assign_group_ids(df: DataFrame) -> DataFrame:
        sessions = number_retests(df, settings)
        if failures_only:
            sessions = filter_failing_stations(
                sessions, failed("detail.result"), lit(False)
            )
        numbered = unpack_runs(number_retries(sessions, starts_retry_group(settings)))
        return then(select_expr(numbered, *RETRY_GROUP_COLUMNS, *keep))

    return transform_by_serial(pack_runs(runs, *keep), assign_group_ids)


def repeat_unit_histories(runs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the full numbered history of each unit that had a retest or a second retry group."""

    def filter_repeat_units(numbered: DataFrame) -> DataFrame:
        max_repeats = F.max(col("retest_gid") + col("retry_gid"))
        with_repeats = with_key_aggregates(
            numbered, UNIT_KEY_SERIAL_FIRST, {"repeats": max_repeats}
        )
        return with_repeats.filter(col("repeats") > 0).drop("repeats")

    return retry_groups(runs, settings, then=filter_repeat_units)

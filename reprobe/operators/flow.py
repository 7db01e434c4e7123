"""Unit flow metrics: lead times, returns for retest or from repair, and work in process."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    lead,
    least,
    lit,
    product,
    sequence,
    struct,
    timestamp_seconds,
    when,
)

from reprobe.functions.runs import UNIT_KEY, UNIT_KEY_SERIAL_FIRST, failed
from reprobe.functions.stats import sum_if
from reprobe.functions.text import none_blank
from reprobe.functions.times import HOUR, to_epoch_seconds, seconds_between
from reprobe.operators.histories import (
    follow,
    group_by,
    with_key_aggregates,
    transform_histories,
)
from reprobe.operators.ranking import describe_histogram
from reprobe.operators.session_totals import session_totals
from reprobe.operators.sessions import (
    number_retests,
    starts_retest,
    transform_by_serial,
    prune_run_columns,
)
from reprobe.settings import DEFAULTS, Settings


def retest_returns(
    sequenced_runs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise each retest: the preceding run, the time away and whether the failure recurred."""
    session_keys = (*UNIT_KEY, "retest_gid")
    lag_columns = {f"left_{name}": name for name in ("testcode", "result", "failitem")}
    return_event = struct(
        col("insp_dt").alias("returned_at"),
        col("testcode").alias("return_testcode"),
        seconds_between("pre_insp_dt", "insp_dt").alias("away_seconds"),
        *lag_columns,
    )
    is_same_failure = (
        failed()
        & failed("comeback.left_result")
        & none_blank("failitem")
        & col("testcode").eqNullSafe(col("comeback.left_testcode"))
        & col("failitem").eqNullSafe(col("comeback.left_failitem"))
    )

    def aggregate_retests(df: DataFrame) -> DataFrame:
        retests = number_retests(df, settings, lag_columns).filter(
            col("retest_gid") > 0
        )
        first_event = F.max(
            when(starts_retest(settings.retest_gap_seconds), return_event)
        )
        return (
            group_by(
                with_key_aggregates(retests, session_keys, {"comeback": first_event}),
                *session_keys,
                "comeback",
            )
            .agg(bool_or(is_same_failure).alias("failed_again"))
            .select(*session_keys, "comeback.*", "failed_again")
        )

    return transform_by_serial(
        prune_run_columns(sequenced_runs, "failitem"), aggregate_retests
    )


def unit_lead_times(
    sequenced_runs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise seconds from first to last run per model for straight, failed and retested units."""
    unit_category = (
        when(F.max("retest_gid") > 0, "retested")
        .when(F.sum("fail_count") > 0, "failed")
        .otherwise("straight")
    )
    lead_time = seconds_between(F.min("started_at"), F.max("ended_at"))
    keys = ("model", "history")
    percentiles = {"p50_seconds": 50, "p95_seconds": 95}
    histogram = (
        session_totals(sequenced_runs, settings)
        .groupBy(*UNIT_KEY)
        .agg(unit_category.alias("history"), lead_time.alias("seconds"))
        .groupBy(*keys, "seconds")
        .count()
    )
    return describe_histogram(histogram, keys, "seconds", percentiles).select(
        *keys,
        col("count").alias("unit_count"),
        col("mean").alias("mean_seconds"),
        *percentiles,
    )


def _ejection_durations(runs: DataFrame, settings: Settings) -> DataFrame:
    """Compute ``seconds`` from ejection to return (``is_back``), censored at the window's end."""
    events = runs.filter(none_blank("model")).select(
        *UNIT_KEY,
        col("unix_insp_dt").alias("seen"),
        col("error_code").eqNullSafe(settings.third_failure_code).alias("ejects"),
    )
    # Sort descending with ejections first, so only one ejection per second gets a later ``next``.
    keys = UNIT_KEY_SERIAL_FIRST
    desc_order = [desc("seen"), desc("ejects")]
    lagged_df = transform_histories(
        events,
        keys,
        desc_order,
        lambda df: follow(df, keys, desc_order, {"next": "seen"}),
    )
    return lagged_df.filter("ejects AND NOT next <=> seen").selectExpr(
        "model",
        f"coalesce(next, {to_epoch_seconds(settings.end_duration)}) - seen AS seconds",
        "next IS NOT NULL AS is_back",
    )


def repair_return_curve(
    runs: DataFrame,
    settings: Settings = DEFAULTS,
    hours: Sequence[int] = (1, 2, 4, 8, 24, 72),
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the fraction of ejected units still away per horizon.

    Durations beyond the longest horizon only contribute a count, so they share an overflow bucket.
    This limits each model's life table to one row per second up to that horizon.
    """
    overflow_seconds = max(hours) * HOUR + 1
    at_risk_window = Window.partitionBy("model").orderBy(desc("seconds"))
    life_table = (
        _ejection_durations(runs, settings)
        .groupBy("model", least("seconds", lit(overflow_seconds)).alias("seconds"))
        .agg(count("*").alias("ended"), count_if("is_back").alias("returns"))
        .withColumn(
            "stay_share", 1 - col("returns") / F.sum("ended").over(at_risk_window)
        )
    )
    within_horizon = col("seconds") <= col("after_hours") * HOUR
    return (
        life_table.withColumn("after_hours", explode(lit(list(hours))))
        .groupBy("model", "after_hours")
        .agg(
            F.sum("ended").alias("ejections"),
            sum_if(within_horizon, col("returns")).alias("returned"),
            product(when(within_horizon, col("stay_share")).otherwise(1.0)).alias(
                "still_away"
            ),
        )
    )


def hourly_units_in_process(
    runs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count units between their first and last run, per model at each full hour of the window."""
    first_hour = -(-to_epoch_seconds(settings.start_duration) // HOUR)
    last_hour = to_epoch_seconds(settings.end_duration) // HOUR
    unit_intervals = (
        runs.filter(none_blank("model"))
        .groupBy(*UNIT_KEY)
        .agg(
            ceil(F.min("unix_insp_dt") / HOUR).alias("entry_hour"),
            ceil(F.max("unix_insp_dt") / HOUR).alias("exit_hour"),
        )
    )
    # The third row is a zero delta that starts each model's series at the window's first hour.
    deltas = f"stack(3, entry_hour, 1, 0, exit_hour, 0, 1, {first_hour}L, 0, 0)"
    model_window = Window.partitionBy("model").orderBy("hour")
    return (
        unit_intervals.selectExpr("model", f"{deltas} AS (hour, entries, exits)")
        .filter(col("hour") <= last_hour)
        .groupBy("model", "hour")
        .agg(F.sum("entries").alias("entries"), F.sum("exits").alias("exits"))
        .withColumns(
            {
                "entered_so_far": F.sum("entries").over(model_window),
                "left_so_far": F.sum("exits").over(model_window),
                "holds_until": lead("hour", default=last_hour + 1).over(model_window)
                - 1,
            }
        )
        .withColumn("hour", explode(sequence("hour", "holds_until")))
        .select(
            "model",
            timestamp_seconds(col("hour") * HOUR).alias("hour_at"),
            (col("entered_so_far") - col("left_so_far")).alias("units_in_process"),
            "entered_so_far",
            "left_so_far",
        )
    )

"""Analyses that distinguish test equipment faults from unit defects."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from reprobe.functions.runs import (
    JIG_KEY,
    STATION_KEY,
    UNIT_KEY,
    event_order,
    failed,
    is_verdict,
    is_pass,
)
from reprobe.functions.stats import indicator
from reprobe.functions.text import none_blank
from reprobe.functions.times import (
    DAY,
    WORK_DAY_OFFSET,
    to_epoch_seconds,
    work_day,
    work_day_number,
)
from reprobe.operators.histories import follow, group_by, transform_histories
from reprobe.operators.ranking import describe_histogram, rank_within
from reprobe.settings import DEFAULTS, Settings
from reprobe.sources.workspace import prepare_lookup, materialize


def _daily_result_counts(runs: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Count verdicts and failures per key and work day, limiting later windows to a row per day."""
    return (
        runs.filter(is_verdict() & none_blank(*keys))
        .groupBy(*keys, work_day().alias("work_day"))
        .agg(count("*").alias("run_count"), count_if(failed()).alias("fail_count"))
    )


def fail_rate_control_chart(runs: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Build a p-chart per line and station: daily failure rate against the upper control limit."""
    keys = ("line_code", "testcode")
    station_window = Window.partitionBy(*keys)
    centre_line = F.sum("fail_count").over(station_window) / F.sum("run_count").over(
        station_window
    )
    upper_limit = col("centre") + sigmas * expr(
        "sqrt(centre * (1 - centre) / run_count)"
    )
    return (
        _daily_result_counts(runs, keys)
        .withColumn("centre", centre_line)
        .withColumn("upper_limit", least(upper_limit, lit(1.0)))
        .withColumn("is_high", expr("fail_count / run_count - upper_limit > 1e-9"))
    )


def jig_change_points(runs: DataFrame) -> DataFrame:
    """Find the work day that best splits each jig's history into two different failure rates."""
    jig_window = Window.partitionBy(*JIG_KEY)
    prior_window = jig_window.orderBy("work_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    runs_before = F.sum("run_count").over(prior_window)
    fails_before = F.sum("fail_count").over(prior_window)
    runs_after = F.sum("run_count").over(jig_window) - runs_before
    fails_after = F.sum("fail_count").over(jig_window) - fails_before
    split_weight = expr("runs_before / (runs_before + runs_after) * runs_after")
    splits = (
        _daily_result_counts(runs, JIG_KEY)
        .select(
            *JIG_KEY,
            col("work_day").alias("change_day"),
            runs_before.alias("runs_before"),
            runs_after.alias("runs_after"),
            (fails_before / runs_before).alias("rate_before"),
            (fails_after / runs_after).alias("rate_after"),
        )
        .filter(col("runs_before").isNotNull())
        .withColumn("score", split_weight * expr("pow(rate_after - rate_before, 2)"))
    )
    # Treat scores within floating-point error as tied, and break ties by the earliest day.
    is_best = col("score") >= F.max("score").over(jig_window) * (1 - 1e-9)
    return (
        splits.withColumn("is_best", is_best)
        .filter("is_best")
        .withColumn("place", row_number().over(jig_window.orderBy("change_day")))
        .filter(col("place") == 1)
        .select(*splits.columns)
    )


def jig_false_alarm_outliers(groups: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Flag jigs whose retry groups have more false alarms than expected for their model mix."""
    station_window = Window.partitionBy(*STATION_KEY)
    baseline_rate = F.sum("false_alarms").over(station_window) / F.sum(
        "group_count"
    ).over(station_window)
    expected = expr("sum(group_count * share)")
    stddev = expr("sqrt(sum(group_count * share * (1 - share)))")
    return (
        groups.groupBy(*STATION_KEY, "ipjig")
        .agg(
            count("*").alias("group_count"),
            count_if("is_false_alram").alias("false_alarms"),
        )
        .withColumn("share", baseline_rate)
        .groupBy("testcode", "ipjig")
        .agg(
            F.sum("group_count").alias("group_count"),
            F.sum("false_alarms").alias("false_alarms"),
            expected.alias("expected_false"),
            (expected + sigmas * stddev).alias("upper_limit"),
        )
        .withColumn("is_suspect", expr("false_alarms - upper_limit > 1e-6"))
    )


def jig_failure_streaks(runs: DataFrame, min_serials: int = 3) -> DataFrame:
    """Find consecutive failures on a jig that span several serials, indicating a jig breakdown."""
    # Runs that tie on these columns have the same result, so no further tiebreaker is needed.
    order = ("insp_dt", "testcode", "is_pass")
    aggregates = (
        "min(if(is_pass, NULL, insp_dt)) AS started_at",
        "max(if(is_pass, NULL, insp_dt)) AS ended_at",
        "count_if(NOT is_pass) AS fail_count",
        "count(DISTINCT failed_serial) AS serial_count",
        "min(if(is_pass, insp_dt, NULL)) AS recovered_at",
    )

    def find_streaks(df: DataFrame) -> DataFrame:
        pass_flag = indicator(col("is_pass"))
        lagged_df = follow(
            df, JIG_KEY, order, {"after_pass": "is_pass"}, {"passes": pass_flag}
        )
        # Gaps and islands: a streak and the pass that ends it share the same count of prior passes.
        islands_df = lagged_df.withColumn("spell", col("passes") - pass_flag)
        return (
            group_by(
                islands_df.filter("NOT is_pass OR NOT after_pass"), *JIG_KEY, "spell"
            )
            .agg(*map(expr, aggregates))
            .filter(col("serial_count") >= min_serials)
        )

    verdicts = (
        runs.filter(is_verdict() & none_blank(*JIG_KEY))
        .withColumns(
            {"is_pass": is_pass(), "failed_serial": when(failed(), col("p_n"))}
        )
        .select(*JIG_KEY, *order, "failed_serial")
    )
    streaks = transform_histories(verdicts, JIG_KEY, order, find_streaks)
    return rank_within(streaks, JIG_KEY, ["spell"], "fail_count").select(
        *JIG_KEY,
        col("position").cast("int").alias("streak_no"),
        *streaks.drop(*JIG_KEY, "spell").columns,
    )


def _busy_intervals(runs: DataFrame, settings: Settings) -> DataFrame:
    """Split runs at work day boundaries; ``start`` and ``length`` are seconds within the day."""
    started_at = col("unix_insp_dt")
    duration = least("test_time", to_epoch_seconds(settings.end_duration) - started_at)
    days = sequence(work_day_number(started_at), work_day_number(started_at + duration))
    offset = started_at - WORK_DAY_OFFSET - col("day").cast("long") * DAY
    start = greatest(offset, lit(0))
    length = least(duration - (start - offset), DAY - start)
    return (
        runs.filter(none_blank(*JIG_KEY) & (col("test_time") > 0))
        .withColumn("day", explode(days))
        .select(*JIG_KEY, "day", "result", start.alias("start"), length.alias("length"))
        .filter(col("length") > 0)
    )


def jig_busy_time(runs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Sum the seconds covered by all runs and by failed runs, per jig and work day.

    Overlaps count once. Only the longest of the runs starting in the same second matters, so each
    window partition has at most one row per second of the day.
    """
    day_window = Window.partitionBy(*JIG_KEY, "day").orderBy("start")
    prior_window = day_window.rowsBetween(Window.unboundedPreceding, -1)

    def subtract_overlap(length_col: str) -> Column:
        overlap = F.max(col("start") + col(length_col)).over(prior_window) - col(
            "start"
        )
        return greatest(col(length_col) - greatest(overlap, lit(0)), lit(0.0))

    return (
        _busy_intervals(runs, settings)
        .groupBy(*JIG_KEY, "day", "start")
        .agg(
            F.max("length").alias("busy"),
            F.max(when(failed(), col("length"))).alias("failing"),
        )
        .withColumns({name: subtract_overlap(name) for name in ("busy", "failing")})
        .groupBy(*JIG_KEY, "day")
        .agg(
            F.sum("busy").alias("busy_seconds"), F.sum("failing").alias("fail_seconds")
        )
        .selectExpr(
            *JIG_KEY,
            "date_from_unix_date(day) AS work_day",
            "busy_seconds",
            "fail_seconds",
        )
    )


def _station_medians(histogram: DataFrame, value_col: str, alias: str) -> DataFrame:
    return prepare_lookup(
        describe_histogram(histogram, STATION_KEY, value_col, {alias: 50}).select(
            *STATION_KEY, alias
        )
    )


def duration_outliers(runs: DataFrame, mad_threshold: float = 6.0) -> DataFrame:
    """Find test time outliers among each station's passed runs by median absolute deviation (MAD).

    The median and the MAD are both exact. They are computed from a histogram of test times, so the
    runs themselves are only scanned and never shuffled.
    """
    passed_runs = runs.filter(
        is_pass() & none_blank(*STATION_KEY) & col("test_time").isNotNull()
    )
    histogram = materialize(passed_runs.groupBy(*STATION_KEY, "test_time").count())
    abs_deviation = F.abs(col("test_time") - col("median_time"))
    median_df = _station_medians(histogram, "test_time", "median_time")
    deviation_df = histogram.join(median_df, list(STATION_KEY)).withColumn(
        "distance", abs_deviation
    )
    mad_df = _station_medians(deviation_df, "distance", "median_deviation")
    return (
        passed_runs.select(*STATION_KEY, "p_n", "insp_dt", *JIG_KEY, "test_time")
        .join(median_df, list(STATION_KEY))
        .join(mad_df, list(STATION_KEY))
        .filter(abs_deviation > mad_threshold * col("median_deviation"))
    )


def upstream_jig_commonality(
    runs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the first final-test failure rate of each upstream jig's units with all others."""
    verdicts = runs.filter(is_verdict() & none_blank(*STATION_KEY))
    outcomes = materialize(
        verdicts.filter(col("testcode") == settings.final_test)
        .groupBy(*UNIT_KEY)
        .agg(F.min(struct(*event_order("result"))).alias("first"))
        .selectExpr(
            *UNIT_KEY, "first.insp_dt AS judged_at", "first.result = 'FAIL' AS lost"
        )
    )
    jig_usage = (
        verdicts.filter(is_pass() & none_blank(*JIG_KEY))
        .groupBy(*UNIT_KEY, "testcode", *JIG_KEY)
        .agg(F.min("insp_dt").alias("used_at"))
    )
    model_totals = outcomes.groupBy("model").agg(
        count("*").alias("all_units"), count_if("lost").alias("all_failed")
    )
    relative_risk = "failed_units / unit_count / (other_failed / other_units)"
    return (
        jig_usage.join(outcomes, list(UNIT_KEY))
        .filter(col("used_at") < col("judged_at"))
        .groupBy(*STATION_KEY, *JIG_KEY)
        .agg(count("*").alias("unit_count"), count_if("lost").alias("failed_units"))
        .join(model_totals, "model")
        .withColumn("other_units", col("all_units") - col("unit_count"))
        .withColumn("other_failed", col("all_failed") - col("failed_units"))
        .withColumn("relative_risk", when(col("other_failed") > 0, expr(relative_risk)))
        .drop("all_units", "all_failed")
    )

"""Recovery rates and tester time costs of repeated test attempts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    expr,
    greatest,
    grouping_id,
    lit,
    when,
)

from reprobe.functions.runs import (
    UNIT_STATION_KEY,
    event_order,
    failed,
    is_verdict,
    is_pass,
)
from reprobe.functions.stats import indicator, sum_if
from reprobe.functions.text import none_blank
from reprobe.functions.times import seconds_between
from reprobe.operators.alarms import GROUP_ORDER, RETEST_KEYS
from reprobe.operators.histories import follow, transform_histories, ensure_order
from reprobe.operators.sessions import transform_by_session
from reprobe.settings import DEFAULTS, Settings


def number_attempts(
    sequenced_runs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Number the pass/fail runs of each serial, station and session as attempts.

    Adds ``attempt`` (1-based), ``earlier_passes``, and the previous attempt's columns as
    ``pre_insp_dt``, ``pre_result`` and so on.
    """
    lag_columns = {f"pre_{name}": name for name in GROUP_ORDER}
    running_totals = {"attempt": lit(1), "passes": indicator(is_pass())}

    def add_attempt_columns(df: DataFrame) -> DataFrame:
        verdicts = ensure_order(df.filter(is_verdict()), RETEST_KEYS, GROUP_ORDER)
        numbered = follow(
            verdicts, RETEST_KEYS, GROUP_ORDER, lag_columns, running_totals
        )
        return numbered.withColumn(
            "earlier_passes", col("passes") - indicator(is_pass())
        )

    return transform_by_session(sequenced_runs, settings, add_attempt_columns)


def recovery_by_attempt(attempts: DataFrame) -> DataFrame:
    """Compute the pass rate per station and attempt, given that all earlier attempts failed."""
    return (
        attempts.filter("attempt > 1 AND earlier_passes = 0")
        .groupBy("testcode", col("attempt").cast("int").alias("attempt"))
        .agg(count("*").alias("reached"), count_if(is_pass()).alias("recovered"))
        .withColumn("recovery_rate", col("recovered") / col("reached"))
    )


def _retry_pass_rate_by(attempts: DataFrame, group_col: Column) -> DataFrame:
    return (
        attempts.filter(failed("pre_result"))
        .groupBy("testcode", group_col)
        .agg(count("*").alias("repeats"), count_if(is_pass()).alias("passes"))
        .withColumn("pass_rate", col("passes") / col("repeats"))
    )


def jig_change_effect(attempts: DataFrame) -> DataFrame:
    """Compute the pass rate after a failure, by station and whether the jig changed."""
    return _retry_pass_rate_by(attempts, expr("ipjig != pre_ipjig AS jig_changed"))


def retry_wait_effect(
    attempts: DataFrame, bounds: Sequence[int] = (30, 60, 120, 300, 900, 3600)
) -> DataFrame:
    """Compute the pass rate after a failure, by station and wait time bucket.

    If waiting helps, the cause is transient (such as heat or charge) and retries should be delayed.
    The wait is measured from the end of the failed run. ``min_wait`` is the largest of ``bounds``
    (in seconds) not exceeding the wait, or 0 if there is none; it is null if the failed run has no
    positive test time. Duplicate log rows are not counted as retries.
    """
    is_duplicate = expr(" AND ".join(f"{name} <=> pre_{name}" for name in GROUP_ORDER))
    wait = seconds_between("pre_insp_dt", "insp_dt") - col("pre_test_time")
    wait_bucket = greatest(lit(0), *(when(wait >= bound, bound) for bound in bounds))
    min_wait = when(col("pre_test_time") > 0, wait_bucket)
    return _retry_pass_rate_by(
        attempts.filter(~is_duplicate), min_wait.alias("min_wait")
    )


def repeat_time_rollup(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Roll up tester time for all runs and for repeats by factory, maker, line type and line.

    ``depth`` is the number of those columns that a row is grouped by; 0 is the grand total.
    """
    keys = UNIT_STATION_KEY
    order = event_order("line_code")
    levels = ("factory", "maker", "ltype", "line_code")
    lagged_df = transform_histories(
        runs.filter(none_blank("model", "testcode")).select(*order),
        keys,
        order,
        lambda df: follow(df, keys, order, previous={"pre_insp_dt": "insp_dt"}),
    )
    is_repeat = col("pre_insp_dt").isNotNull()
    seconds = col("test_time")
    aggregates = {
        "run_count": count("*"),
        "repeat_runs": count_if(is_repeat),
        "run_seconds": sum_if(seconds > 0, seconds),
        "repeat_seconds": sum_if(is_repeat & (seconds > 0), seconds),
    }
    return (
        lagged_df.groupBy("line_code")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .join(lines, "line_code", "left")
        .rollup(*levels)
        .agg(
            (len(levels) - bit_count(grouping_id())).alias("depth"),
            *(F.sum(name).alias(name) for name in aggregates),
        )
        .select("depth", *levels, *aggregates)
    )

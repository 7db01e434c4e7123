"""Aggregate runs into one row per retest session without sorting individual runs.

A retest requires a long inactivity gap, so runs within a time bucket no wider than that gap share
a session. Runs are pre-aggregated per unit and bucket into *fragments*. Window functions then run
only over the fragments, and even a heavily skewed serial has at most one fragment per bucket.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, max_by, min_by, struct

from reprobe.functions.runs import UNIT_KEY, UNIT_KEY_SERIAL_FIRST, failed
from reprobe.functions.stats import indicator
from reprobe.functions.times import seconds_between, time_bucket
from reprobe.settings import DEFAULTS, Settings


def session_fragments(
    sequenced: DataFrame,
    settings: Settings = DEFAULTS,
    extra_keys: tuple[str, ...] = (),
) -> DataFrame:
    """Pre-aggregate sequenced runs by unit, time bucket and any ``extra_keys``."""
    bucket = time_bucket(settings.retest_gap_seconds + 1).alias("stretch")
    return (
        sequenced.withColumn("run", struct("insp_dt", "testcode", "test_seq"))
        .groupBy(*UNIT_KEY_SERIAL_FIRST, *extra_keys, bucket)
        .agg(
            F.min("run")["insp_dt"].alias("started_at"),
            F.max("run")["insp_dt"].alias("ended_at"),
            count("*").alias("row_count"),
            count_if(failed()).alias("fail_count"),
            F.max("test_seq").alias("highest_seq"),
            F.min("run")["test_seq"].alias("first_seq"),
            F.max("run")["test_seq"].alias("last_seq"),
        )
        .drop("stretch")
    )


def merge_session_fragments(
    fragments: DataFrame,
    settings: Settings = DEFAULTS,
    latest_sessions: DataFrame | None = None,
) -> DataFrame:
    """Merge each unit's fragments into numbered sessions.

    Sessions have all the fragment columns, so new fragments can incrementally extend the units'
    ``latest_sessions``, which are then included in the result.
    """
    fragments = fragments.withColumn("retest_gid", lit(0).cast("bigint"))
    if latest_sessions is not None:
        fragments = fragments.unionByName(latest_sessions)
    unit_window = Window.partitionBy(*UNIT_KEY).orderBy("started_at")
    gap_seconds = seconds_between(lag("ended_at").over(unit_window), "started_at")
    is_same_or_earlier_step = col("first_seq") <= lag("last_seq").over(unit_window)
    return (
        fragments.withColumn(
            "opens",
            indicator(
                is_same_or_earlier_step & (gap_seconds > settings.retest_gap_seconds)
            ),
        )
        .withColumn(
            "retest_gid", F.sum(col("retest_gid") + col("opens")).over(unit_window)
        )
        .groupBy(*UNIT_KEY, "retest_gid")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("row_count").alias("row_count"),
            F.sum("fail_count").alias("fail_count"),
            F.max("highest_seq").alias("highest_seq"),
            min_by("first_seq", "started_at").alias("first_seq"),
            max_by("last_seq", "started_at").alias("last_seq"),
        )
    )


def session_totals(sequenced: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the start time, end time, run count and failure count per unit and ``retest_gid``."""
    return merge_session_fragments(session_fragments(sequenced, settings), settings)

"""Sessionize each unit's runs into visits to the production line.

Spark's session windows require a watermark and never reopen a closed session, but a late run can
bridge two existing visits. Each micro-batch is therefore merged with the stored visits instead.

The table is an append-only changelog of visit insertions and retractions, partitioned by end day.
A batch reads only the files with visits that could extend into its days, and never rewrites any.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from reprobe.functions.runs import UNIT_KEY, failed
from reprobe.functions.stats import any_of, indicator
from reprobe.functions.text import none_blank
from reprobe.functions.times import DAY, seconds_between, time_bucket
from reprobe.operators.cleaning import parse_runs
from reprobe.sources.batch_tables import BatchLog
from reprobe.sources.day_store import collect_distinct_days
from reprobe.sources.workspace import materialize, build_bloom_filter
from reprobe.streaming.feed import catch_up

_METRIC_COLUMNS = ("started_at", "ended_at", "run_count", "fail_count")
_CHANGE_COLUMNS = (
    "model string, p_n string, started_at timestamp, ended_at timestamp, run_count bigint, "
    "fail_count bigint, change int, first_day int, last_day int, day int"
)


def _aggregate_fragments(runs: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate runs by unit and time bucket, using buckets too short to contain a session gap."""
    return (
        runs.groupBy(*UNIT_KEY, time_bucket(gap_seconds + 1).alias("stretch"))
        .agg(
            F.min("insp_dt").alias("started_at"),
            F.max("insp_dt").alias("ended_at"),
            count("*").alias("run_count"),
            count_if(failed()).alias("fail_count"),
        )
        .drop("stretch")
    )


def _within_reach(fragments: DataFrame, gap_seconds: int) -> Column:
    """Return a predicate for stored visits that overlap a day within ``gap_seconds`` of a fragment."""
    first_day = f"floor((unix_seconds(started_at) - {gap_seconds}) / {DAY})"
    last_day = f"floor((unix_seconds(ended_at) + {gap_seconds}) / {DAY})"
    days = collect_distinct_days(
        fragments.selectExpr(f"explode(sequence({first_day}, {last_day})) AS day"),
        "day",
    )
    overlaps_any_day = any_of(
        [lit(day).between(col("first_day"), col("last_day")) for day in days]
    )
    return overlaps_any_day & (col("day") >= min(days, default=0))


def _active_visits(changes: DataFrame) -> DataFrame:
    """Return the visits that were inserted and not retracted."""
    net_changes = changes.groupBy(*UNIT_KEY, *_METRIC_COLUMNS).agg(
        F.sum("change").alias("net")
    )
    return net_changes.filter("net > 0").drop("net")


def _changes(
    existing_visits: DataFrame, fragments: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return changelog rows that insert new or extended visits and retract the ones they replace."""
    unit_window = Window.partitionBy(*UNIT_KEY).orderBy("started_at", "ended_at")
    prev_max_end = F.max("ended_at").over(
        unit_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    insertion, retraction = (
        struct(*_METRIC_COLUMNS, lit(sign).alias("change")) for sign in (1, -1)
    )
    first_day, last_day = (
        time_bucket(DAY, name).cast("int") for name in _METRIC_COLUMNS[:2]
    )
    return (
        existing_visits.withColumn("old", retraction)
        .unionByName(fragments, allowMissingColumns=True)
        .withColumn(
            "opens",
            indicator(seconds_between(prev_max_end, "started_at") > gap_seconds),
        )
        .withColumn("visit", F.sum("opens").over(unit_window))
        .groupBy(*UNIT_KEY, "visit")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("run_count").alias("run_count"),
            F.sum("fail_count").alias("fail_count"),
            collect_list("old").alias("absorbed"),
            bool_or(col("old").isNull()).alias("has_grown"),
        )
        .filter("has_grown")
        .select(*UNIT_KEY, inline(concat("absorbed", array(insertion))))
        .withColumns({"first_day": first_day, "last_day": last_day, "day": last_day})
    )


def track_unit_visits(
    log: DataFrame, folder: str, gap_seconds: int = 3600
) -> DataFrame:
    """Maintain the ``visits`` table. A visit ends after more than ``gap_seconds`` of inactivity."""
    table = BatchLog(log.sparkSession, f"{folder}/visits", _CHANGE_COLUMNS, by_day=True)

    def merge_visits(batch_df: DataFrame, batch_id: int) -> None:
        fragments = materialize(
            _aggregate_fragments(
                parse_runs(batch_df).filter(none_blank("model")), gap_seconds
            )
        )
        candidate_changes = table.read(last=batch_id - 1).filter(
            _within_reach(fragments, gap_seconds)
        )
        existing_visits = _active_visits(
            candidate_changes.transform(build_bloom_filter(fragments.select(*UNIT_KEY)))
        )
        table.append(batch_id, _changes(existing_visits, fragments, gap_seconds))

    catch_up(log, folder, merge_visits)
    return _active_visits(table.read())

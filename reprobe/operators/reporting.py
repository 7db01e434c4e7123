"""Build the retry and retest reports from classified groups.

The *summary* has one row per model, station and first failing item; passing groups use the station
code as their item. A *report* joins each failing row to the passing metrics of its station.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit, struct

from reprobe.functions.runs import STATION_KEY
from reprobe.functions.stats import rounded_ratio
from reprobe.operators.alarms import (
    ALARM_CLASSES,
    classify_both_levels,
    classify_retests,
    classify_retries,
)
from reprobe.operators.ranking import rank_within
from reprobe.operators.station_order import sequence_runs
from reprobe.settings import DEFAULTS, Settings
from reprobe.sources.workspace import materialize

# Report column names and types, in output order.
_DIMENSION_TYPES = {
    "model": "string",
    "testcode": "string",
    "test_name": "string",
    "first_failitem": "string",
}
_FAILURE_METRIC_TYPES = {
    "true_alram_inputnum": "bigint",
    "false_alram_inputnum": "bigint",
    "true_alram_testnum": "bigint",
    "false_alram_testnum": "bigint",
    "true_alram_testtime_sum": "double",
    "false_alram_testtime_sum": "double",
    "changed_ipjig_sum": "bigint",
    "true_alram_testtime_avg": "double",
    "false_alram_testtime_avg": "double",
    "true_alram_rate": "double",
}
_PASSING_METRIC_TYPES = {
    "no_alram_inputnum": "bigint",
    "no_alram_testnum": "bigint",
    "no_alram_testtime_sum": "double",
    "no_alram_testtime_avg": "double",
}
_REPORT_TYPES = _DIMENSION_TYPES | _FAILURE_METRIC_TYPES | _PASSING_METRIC_TYPES
REPORT_COLUMNS = tuple(_REPORT_TYPES)
REPORT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _REPORT_TYPES.items())

SUMMARY_KEYS = ("report", "model", "test_name", "testcode", "first_failitem")
REPORT_SORT_COLUMNS = ("model", "test_name", "true_alram_rate")


def summarize_alarms(groups: DataFrame) -> DataFrame:
    """Aggregate groups, runs and test time by alarm class, plus the reproduction rate, per item.

    ``groups`` must be classified groups with a ``report`` column. Metrics are never null.
    """
    agg_exprs = ["count_if(is_changed_ipjig) AS changed_ipjig_sum"]
    alarm_count = "true_alram_inputnum + false_alram_inputnum"
    ratios = {"true_alram_rate": rounded_ratio("true_alram_inputnum", alarm_count)}
    for prefix in (f"{name}_alram" for name in ALARM_CLASSES):
        agg_exprs += [
            f"count_if(is_{prefix}) AS {prefix}_inputnum",
            f"sum(if(is_{prefix}, test_num, 0)) AS {prefix}_testnum",
            f"sum(if(is_{prefix}, coalesce(test_time_sum, 0), 0)) AS {prefix}_testtime_sum",
        ]
        ratios[f"{prefix}_testtime_avg"] = rounded_ratio(
            f"{prefix}_testtime_sum", f"{prefix}_testnum"
        )
    summary = (
        groups.groupBy(*SUMMARY_KEYS).agg(*map(expr, agg_exprs)).withColumns(ratios)
    )
    return summary.select(*SUMMARY_KEYS, *_FAILURE_METRIC_TYPES, *_PASSING_METRIC_TYPES)


def alarm_summary(
    runs: DataFrame, settings: Settings = DEFAULTS, report: str | None = None
) -> DataFrame:
    """Compute the alarm summary from cleaned runs for one report, or for both by default."""
    sequenced = sequence_runs(runs, settings)
    if report is None:
        return summarize_alarms(classify_both_levels(sequenced, settings))
    classify = {"retry": classify_retries, "retest": classify_retests}[report]
    return summarize_alarms(
        classify(sequenced, settings).withColumn("report", lit(report))
    )


def join_passing_metrics(summary: DataFrame) -> DataFrame:
    """Build report rows by left-joining each failing item to its station's passing metrics.

    A station with several names has several passing rows, so the join repeats its items once
    per name. Rows with a null item are excluded from both sides.
    """
    summary = materialize(summary)
    is_passing = col("first_failitem") == col("testcode")
    join_keys = ["report", *STATION_KEY]
    failing = summary.filter(~is_passing).drop(*_PASSING_METRIC_TYPES)
    passing = summary.filter(is_passing).select(*join_keys, *_PASSING_METRIC_TYPES)
    return failing.join(passing, join_keys, "left").select("report", *REPORT_COLUMNS)


def select_report(reports: DataFrame, report: str) -> DataFrame:
    """Filter to one report and select its output columns."""
    return reports.filter(col("report") == report).select(*REPORT_COLUMNS)


def alarm_report(
    runs: DataFrame, report: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the ``retry`` or ``retest`` report from cleaned runs."""
    return select_report(
        join_passing_metrics(alarm_summary(runs, settings, report)), report
    )


def alarm_reports(
    runs: DataFrame, settings: Settings = DEFAULTS
) -> tuple[DataFrame, DataFrame]:
    """Build the retry and retest reports from one shared summary of the cleaned runs."""
    reports = join_passing_metrics(alarm_summary(runs, settings))
    return select_report(reports, "retry"), select_report(reports, "retest")


def report_sort_order() -> list[Column]:
    """Return the report sort order: model, station name and reproduction rate, all descending."""
    return [desc(name) for name in REPORT_SORT_COLUMNS]


def with_sort_rank(report: DataFrame) -> DataFrame:
    """Add ``sort_rank``, the dense rank in report sort order, without a single-partition sort."""
    keyed = report.withColumn("sort_key", struct(*REPORT_SORT_COLUMNS))
    key_counts = keyed.groupBy("report", "sort_key").count()
    ranks = rank_within(key_counts, ["report"], [desc("sort_key")], "count").select(
        "report", "sort_key", col("position").cast("int").alias("sort_rank")
    )
    return keyed.join(ranks, ["report", "sort_key"]).select(
        "report", "sort_rank", *REPORT_COLUMNS
    )

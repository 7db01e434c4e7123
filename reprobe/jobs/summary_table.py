"""Persist the alarm summary as a table and refresh it when the log changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, when

from reprobe.operators.alarms import ALARM_CLASSES
from reprobe.operators.reporting import REPORT_SCHEMA, SUMMARY_KEYS
from reprobe.sources.batch_tables import KeyedTable
from reprobe.sources.workspace import materialize


def get_summary_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed table that stores the summary of both reports."""
    return KeyedTable(spark, path, f"report string, {REPORT_SCHEMA}", SUMMARY_KEYS)


def _metrics_differ(metric_cols: list[str]) -> Column:
    """Check whether ``old`` and ``new`` differ, tolerating summation-order error in test times."""
    conditions = (
        (
            f"abs(old.{name} - new.{name}) > 1e-13 * abs(old.{name})"
            if name.endswith("testtime_sum")
            else f"old.{name} != new.{name}"
        )
        for name in metric_cols
    )
    return expr(" OR ".join(["old IS NULL", "new IS NULL", *conditions]))


def refresh_summary(table: KeyedTable, summary_df: DataFrame) -> DataFrame:
    """Insert, update and delete rows so the table matches ``summary_df``.

    Nothing is written if it already matches. Returns the rows that were ``added`` or ``removed``,
    or whose group counts ``changed``, with the old and new counts.
    """
    metric_cols = [name for name in summary_df.columns if name not in SUMMARY_KEYS]

    def pack_metrics(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            struct(*SUMMARY_KEYS).alias("key"), struct(*metric_cols).alias(alias)
        )

    joined_df = pack_metrics(table.read(), "old").join(
        pack_metrics(summary_df, "new"), "key", "full"
    )
    diff_df = materialize(joined_df.filter(_metrics_differ(metric_cols)))
    is_added = col("old").isNull()
    is_removed = col("new").isNull()
    if not diff_df.isEmpty():
        last_batch_id = table.last_batch()
        changes_df = diff_df.select("key.*", "new.*", is_removed.alias("is_removed"))
        table.commit(
            0 if last_batch_id is None else last_batch_id + 1,
            changes_df,
            deleted=col("is_removed"),
        )
    return diff_df.filter(
        _metrics_differ(
            [f"{alarm_class}_alram_inputnum" for alarm_class in ALARM_CLASSES]
        )
    ).select(
        "key.*",
        when(is_added, "added")
        .when(is_removed, "removed")
        .otherwise("changed")
        .alias("change"),
        *(
            col(f"{version}.{alarm_class}_alram_inputnum").alias(
                f"{version}_{alarm_class}"
            )
            for version in ("old", "new")
            for alarm_class in ALARM_CLASSES
        ),
    )

"""Live metrics computed as streaming aggregations. Spark's state store holds the running values,
and each micro-batch writes only the groups that it updated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    struct,
    timestamp_seconds,
    window,
)

from reprobe.functions.runs import (
    JIG_KEY,
    UNIT_KEY,
    UNIT_KEY_SERIAL_FIRST,
    event_order,
    failed,
    is_verdict,
)
from reprobe.functions.text import none_blank
from reprobe.functions.times import HOUR, time_bucket
from reprobe.operators.cleaning import parse_runs
from reprobe.settings import DEFAULTS, Settings
from reprobe.sources.batch_tables import KeyedTable
from reprobe.streaming.feed import maintain_table

_HOUR_COLUMNS = (
    "line_code string, testcode string, hour_start timestamp, ltype string, "
    "run_count bigint, fail_count bigint, retry_count bigint, fail_rate double"
)
_ALERT_COLUMNS = "bcr_ip string, jig string, span_start timestamp, run_count bigint, fail_count bigint"
_STATUS_COLUMNS = (
    "model string, p_n string, first_seen_at timestamp, last_seen_at timestamp, testcode string, "
    "line_code string, result string, failitem string, run_count bigint, fail_count bigint"
)


def _run_counts() -> list[Column]:
    return [count("*").alias("run_count"), count_if(failed()).alias("fail_count")]


def track_hourly_fail_rates(
    log: DataFrame, lines: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain the ``hours`` table: run, failure and retry counts per line, station and hour."""
    keys = ("line_code", "testcode", "hour_start")
    table = KeyedTable(log.sparkSession, f"{folder}/hours", _HOUR_COLUMNS, keys)
    retry_count = count_if(col("error_code") == settings.retry_code)
    hourly_stats = (
        parse_runs(log)
        .withColumn("hour_start", timestamp_seconds(time_bucket(HOUR) * HOUR))
        .groupBy(*keys)
        .agg(*_run_counts(), retry_count.alias("retry_count"))
        .withColumn("fail_rate", col("fail_count") / col("run_count"))
    )

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        table.commit(
            batch_id,
            batch_df.join(lines.select("line_code", "ltype"), "line_code", "left"),
        )

    return maintain_table(hourly_stats, folder, table, upsert)


def track_jig_alerts(
    log: DataFrame,
    folder: str,
    span_hours: int = 4,
    min_failures: int = 3,
    min_share: float = 0.5,
) -> DataFrame:
    """Maintain the ``alerts`` table: sliding windows in which a jig reaches both failure thresholds.

    An alert is deleted if late-arriving passes lower its window's failure rate below ``min_share``.
    """
    keys = [*JIG_KEY, "span_start"]
    table = KeyedTable(log.sparkSession, f"{folder}/alerts", _ALERT_COLUMNS, keys)
    window_counts = (
        parse_runs(log)
        .filter(is_verdict() & none_blank(*JIG_KEY))
        .groupBy(*JIG_KEY, window("insp_dt", f"{span_hours} hours", "1 hour"))
        .agg(*_run_counts())
        .select(
            *JIG_KEY, col("window.start").alias("span_start"), "run_count", "fail_count"
        )
    )
    is_alert = col("fail_count") >= col("run_count") * min_share

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        # Failure counts never decrease, so a window below min_failures has no alert to delete.
        table.commit(
            batch_id,
            batch_df.filter(col("fail_count") >= min_failures),
            deleted=~is_alert,
        )

    return maintain_table(window_counts, folder, table, update_alerts)


def track_unit_status(log: DataFrame, folder: str) -> DataFrame:
    """Maintain the ``units`` table: each unit's latest status by event time, not arrival time."""
    table = KeyedTable(log.sparkSession, f"{folder}/units", _STATUS_COLUMNS, UNIT_KEY)
    unit_status = (
        parse_runs(log)
        .filter(none_blank("model"))
        .withColumn(
            "run",
            struct(
                *(name for name in event_order("line_code") if name not in UNIT_KEY)
            ),
        )
        .groupBy(*UNIT_KEY_SERIAL_FIRST)
        .agg(
            F.min("insp_dt").alias("first_seen_at"),
            F.max("run").alias("last"),
            *_run_counts(),
        )
        .select(*UNIT_KEY, "first_seen_at", "last.*", "run_count", "fail_count")
        .withColumnRenamed("insp_dt", "last_seen_at")
    )
    return maintain_table(
        unit_status,
        folder,
        table,
        lambda batch_df, batch_id: table.commit(batch_id, batch_df),
    )

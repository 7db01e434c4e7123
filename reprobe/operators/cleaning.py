"""Validation and parsing of raw, string-typed log rows into typed test runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from reprobe.functions.text import parse_decimal, none_blank, is_blank
from reprobe.functions.times import (
    parse_fourteen_digits,
    log_time_to_epoch_seconds,
    format_log_time,
)
from reprobe.settings import DEFAULTS, Settings


def _with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column without predicate pushdown inlining it into each downstream filter.

    Filters on this column cannot be pushed below the single-element ``explode``. Filters on other
    columns still can, so the expression is only evaluated for rows that pass them.
    """
    return df.withColumn(name, expression).withColumn(
        name, expr(f"explode(array({name}))")
    )


def with_epoch_seconds(raw_df: DataFrame) -> DataFrame:
    """Add ``unix_insp_dt``, the raw ``insp_dt`` in epoch seconds, or null if it is unparseable."""
    digits_df = _with_column_evaluated_once(
        raw_df, "digits", parse_fourteen_digits("insp_dt")
    )
    return _with_column_evaluated_once(
        digits_df, "unix_insp_dt", log_time_to_epoch_seconds("digits")
    ).drop("digits")


def _filter_valid_serial_and_time(raw_df: DataFrame) -> DataFrame:
    return with_epoch_seconds(raw_df).filter(
        none_blank("p_n") & col("unix_insp_dt").isNotNull()
    )


def accepted_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows with the serial and valid timestamp that a unit's history requires."""
    return _filter_valid_serial_and_time(raw_df).drop("unix_insp_dt")


def rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows with a blank serial or invalid timestamp, each with a ``reason``."""
    has_invalid_time = col("unix_insp_dt").isNull()
    reason = when(is_blank("p_n"), "blank_serial").when(has_invalid_time, "bad_time")
    flagged_df = with_epoch_seconds(raw_df).withColumn("reason", reason)
    return flagged_df.filter("reason IS NOT NULL").drop("unix_insp_dt")


def parse_runs(raw_df: DataFrame) -> DataFrame:
    """Parse the valid rows of a batch or streaming log into typed runs, keeping duplicates."""
    typed_df = _filter_valid_serial_and_time(raw_df).withColumn(
        "test_time", parse_decimal("test_time")
    )
    return typed_df.selectExpr(
        "dt",
        "timestamp_seconds(unix_insp_dt) AS insp_dt",
        "unix_insp_dt",
        "p_n",
        "model",
        "line_code",
        "bcr_ip",
        "jig",
        "test_name",
        "upper(result) AS result",
        "failitem",
        "testcode",
        "error_code",
        "test_time",
    )


def in_window(settings: Settings = DEFAULTS) -> Column:
    """Return the analysis window predicate on the raw string, enabling Parquet filter pushdown."""
    start = format_log_time(settings.start_duration)
    end = format_log_time(settings.end_duration)
    return col("insp_dt").between(start, end)


def clean_inspections(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter the raw log to the analysis window and parse it into typed runs."""
    return parse_runs(raw_df.filter(in_window(settings)))

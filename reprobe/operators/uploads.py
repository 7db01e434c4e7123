"""Deduplicate late-arriving and corrected records and upsert them into the log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    struct,
    substring,
    when,
)

from reprobe.functions.stats import any_of
from reprobe.operators.cleaning import accepted_rows
from reprobe.operators.histories import is_hot_key
from reprobe.operators.joins import join_null_safe
from reprobe.sources.day_store import collect_distinct_days
from reprobe.sources.tables import LOG_COLUMNS
from reprobe.sources.workspace import is_broadcastable, materialize, build_bloom_filter

RUN_KEY = ("p_n", "testcode", "insp_dt", "bcr_ip", "jig")

# Versions of a run are ordered by these columns; the highest takes precedence.
VERSION_COLUMNS = ("received_at", "upload_id")

# Columns that a correction can update.
RESULT_COLUMNS = ("result", "failitem", "error_code", "test_time")


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest valid upload of each run, with its number of ``versions``.

    Supports both batch and streaming DataFrames.
    """
    value_columns = [name for name in LOG_COLUMNS if name not in RUN_KEY]
    return (
        accepted_rows(uploads)
        .groupBy(*RUN_KEY)
        .agg(
            F.max(struct(*VERSION_COLUMNS, *value_columns)).alias("newest"),
            count("*").alias("versions"),
        )
        .select(*RUN_KEY, "newest.*", "versions")
    )


def with_null_versions(raw_log: DataFrame) -> DataFrame:
    """Conform a raw log to the merged schema, with null versions as no row came from an upload."""
    return raw_log.selectExpr(
        *LOG_COLUMNS,
        "CAST(NULL AS timestamp_ntz) AS received_at",
        "bigint(NULL) AS upload_id"
    )


def prefilter_log(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter the log to the given runs with a Bloom filter, without shuffling it.

    The result contains every matching row and may include a few false positives.
    """
    return log.transform(build_bloom_filter(runs.select(*RUN_KEY)))


def filter_unmerged_uploads(
    latest_uploads: DataFrame, merged_rows: DataFrame
) -> DataFrame:
    """Keep the uploads that are newer than every version of their run in the merged log."""
    merged_versions = (
        merged_rows.filter(col("upload_id").isNotNull())
        .groupBy(*RUN_KEY)
        .agg(F.max(struct(*VERSION_COLUMNS)).alias("held"))
    )
    is_newer = col("held").isNull() | (struct(*VERSION_COLUMNS) > col("held"))
    return (
        join_null_safe(latest_uploads, merged_versions, RUN_KEY, "left")
        .filter(is_newer)
        .drop("held")
    )


def exclude_runs(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Anti-join the log against the given runs.

    If there are too many keys to broadcast, only the rows that pass a Bloom filter are shuffled.
    The few hot keys are still joined by broadcast to avoid skew.
    """
    keys = materialize(runs.select(*RUN_KEY))
    if is_broadcastable(keys):
        return join_null_safe(log, broadcast(keys), RUN_KEY, "anti")
    bloom_filter = build_bloom_filter(keys)
    is_hot = is_hot_key(bloom_filter(log), RUN_KEY)
    hot_keys = broadcast(keys.filter(is_hot).distinct())
    return (
        bloom_filter(log, "anti")
        .union(join_null_safe(bloom_filter(log).filter(~is_hot), keys, RUN_KEY, "anti"))
        .union(
            join_null_safe(bloom_filter(log).filter(is_hot), hot_keys, RUN_KEY, "anti")
        )
    )


def upsert_runs(merged_log: DataFrame, latest_uploads: DataFrame) -> DataFrame:
    """Upsert uploads into the log, replacing all rows of matching runs and inserting new runs."""
    return exclude_runs(merged_log, latest_uploads).unionByName(
        latest_uploads.select(*merged_log.columns)
    )


def _filter_to_run_days(raw_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter to the runs' inspection dates; predicate pushdown skips non-matching row groups."""
    days = collect_distinct_days(
        runs.select(substring("insp_dt", 1, 8).alias("day")), "day"
    )
    return raw_log.filter(
        any_of([col("insp_dt").startswith(day) for day in sorted(days)])
    )


def triage(latest_uploads: DataFrame, raw_log: DataFrame) -> DataFrame:
    """Classify each upload against the raw log as ``new``, ``resend`` or ``correction``."""
    candidate_rows = prefilter_log(
        _filter_to_run_days(raw_log, latest_uploads), latest_uploads
    )
    existing_results = candidate_rows.select(
        *RUN_KEY, struct(*RESULT_COLUMNS).alias("filed")
    )
    kind = (
        when(count("filed") == 0, "new")
        .when(bool_or(col("filed") == struct(*RESULT_COLUMNS)), "resend")
        .otherwise("correction")
    )
    return (
        join_null_safe(latest_uploads, existing_results.distinct(), RUN_KEY, "left")
        .groupBy(*RUN_KEY, "upload_id", "result", "versions")
        .agg(kind.alias("kind"))
    )

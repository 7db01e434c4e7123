"""Incrementally merge late-arriving and corrected records into the stored log.

The log is a plain Parquet table partitioned by ingestion date. Upserted rows keep their upload's
version, so merges are idempotent and order-independent. A checksum of each source partition
identifies which partitions must be reingested when the source log grows.
"""

from pyspark.sql import DataFrame, SparkSession

from reprobe.operators import uploads as versions
from reprobe.operators.cleaning import rejected_rows
from reprobe.operators.joins import join_null_safe
from reprobe.session import run_concurrently
from reprobe.sources import files
from reprobe.sources.day_store import (
    changed_days,
    list_day_partitions,
    day_signatures,
    collect_distinct_days,
    commit_staged_rewrites,
    day_partition_filter,
    rewrite_day_partitions,
)
from reprobe.sources.tables import LOG_COLUMNS, UPLOAD_SCHEMA
from reprobe.sources.workspace import materialize


def read_merged_log(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table after committing any rewrites staged by an interrupted merge."""
    commit_staged_rewrites(spark, table_path)
    return (
        spark.read.schema(UPLOAD_SCHEMA)
        .parquet(table_path)
        .select(*LOG_COLUMNS, *versions.VERSION_COLUMNS)
    )


def merge_uploads(
    log_df: DataFrame, uploads_df: DataFrame, table_path: str, quarantine_path: str
) -> None:
    """Ingest new and changed partitions of ``log_df`` into the table and upsert the uploads.

    Only partitions that gain or lose a row are rewritten, and those no longer in the source log
    are retained. Previously merged uploads also supersede log rows ingested after them. Uploads
    with no serial or no valid timestamp are appended to ``quarantine_path`` once each.
    """
    spark = uploads_df.sparkSession
    manifest_path = f"{table_path}/_filed_days.json"
    commit_staged_rewrites(spark, table_path)
    tasks = (
        lambda: day_signatures(log_df, *LOG_COLUMNS),
        lambda: materialize(versions.get_latest_uploads(uploads_df)),
        lambda: _append_to_quarantine(rejected_rows(uploads_df), quarantine_path),
    )
    signatures, latest_uploads_df, _ = run_concurrently(spark, tasks)
    previous_signatures = dict(files.read_json(spark, manifest_path) or [])
    log_df = versions.with_null_versions(log_df)
    if list_day_partitions(spark, table_path):
        _apply_updates(
            table_path,
            latest_uploads_df,
            log_df,
            changed_days(signatures, previous_signatures),
        )
    else:
        rewrite_day_partitions(
            versions.upsert_runs(log_df, latest_uploads_df), table_path
        )
    files.write_json(
        spark, manifest_path, list((previous_signatures | signatures).items())
    )


def _apply_updates(
    table_path: str, latest_uploads_df: DataFrame, log_df: DataFrame, reload_days: set
) -> None:
    target_df = read_merged_log(latest_uploads_df.sparkSession, table_path)
    target_versions_df = target_df.select(
        "dt", *versions.RUN_KEY, *versions.VERSION_COLUMNS
    )
    candidates_df = materialize(
        versions.prefilter_log(target_versions_df, latest_uploads_df).distinct()
    )
    updates_df = materialize(
        versions.filter_unmerged_uploads(latest_uploads_df, candidates_df)
    )
    superseded_df = join_null_safe(
        candidates_df, updates_df.select(*versions.RUN_KEY), versions.RUN_KEY, "semi"
    )
    affected_days = reload_days | collect_distinct_days(
        updates_df.select("dt").union(superseded_df.select("dt"))
    )
    if not affected_days:
        return
    is_upload = target_df.upload_id.isNotNull()
    retained_df = target_df.filter(day_partition_filter(affected_days)).filter(
        is_upload | day_partition_filter(affected_days - reload_days)
    )
    merged_df = versions.upsert_runs(retained_df, updates_df)
    if reload_days:
        # Excluding many runs scans the log several times, so exclude old and new uploads together.
        all_uploads_df = target_df.filter(is_upload).unionByName(
            updates_df.select(*target_df.columns)
        )
        merged_df = merged_df.unionByName(
            versions.exclude_runs(
                log_df.filter(day_partition_filter(reload_days)), all_uploads_df
            )
        )
    rewrite_day_partitions(merged_df, table_path, affected_days)


def _append_to_quarantine(rejected_df: DataFrame, quarantine_path: str) -> None:
    spark = rejected_df.sparkSession
    if files.exists(spark, quarantine_path):
        existing_df = spark.read.schema(rejected_df.schema).parquet(quarantine_path)
        rejected_df = rejected_df.join(existing_df, "upload_id", "anti")
    rejected_df.write.parquet(quarantine_path, mode="append")

"""Plain Parquet tables partitioned by day, with partition-level overwrites."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, xxhash64

from reprobe.sources import files

# Table readers ignore this directory because its name starts with "_".
_STAGING_FOLDER = "_rewrites"
_DAY_PARTITION_PREFIX = "dt="

# The directory name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite the partitions present in ``df``, leaving all others unchanged.

    Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    """
    writer = df.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols)
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode="overwrite")


def collect_distinct_days(df: DataFrame, day_col: str = "dt") -> set:
    """Collect the distinct values of the day partition column."""
    return {value for (value,) in df.select(day_col).distinct().collect()}


def day_signatures(df: DataFrame, *checksum_cols: str) -> dict[int | None, str]:
    """Return a signature per ``dt`` combining its row count and a checksum of ``checksum_cols``."""
    checksum = F.sum(xxhash64("dt", *checksum_cols).cast("decimal(28, 0)"))
    return dict(df.groupBy("dt").agg(concat_ws(":", count("*"), checksum)).collect())


def changed_days(signatures: Mapping, previous: Mapping) -> set:
    """Return the days whose :func:`day_signatures` are new or differ from ``previous``."""
    return {
        day for day, signature in signatures.items() if previous.get(day) != signature
    }


def day_partition_filter(days: Collection, day_col: str = "dt") -> Column:
    """Build a partition-pruning predicate for ``days``, which may include ``None``."""
    predicate = col(day_col).isin([value for value in days if value is not None])
    return predicate | col(day_col).isNull() if None in days else predicate


def list_day_partitions(spark: SparkSession, path: str) -> list[str]:
    """List the names of a table's ``dt`` partition directories."""
    return [
        name
        for name in files.children(spark, path)
        if name.startswith(_DAY_PARTITION_PREFIX)
    ]


def rewrite_day_partitions(
    df: DataFrame, path: str, days: Collection[int | None] = ()
) -> None:
    """Replace the ``dt`` partitions present in ``df`` and empty any others listed in ``days``.

    ``df`` may read from the target table. It is staged first, so a failure during staging leaves
    the table unchanged. The partitions are then swapped in. Replaced partitions are retained
    under ``_rewrites/*/replaced`` so that a rewrite can be rolled back.
    """
    spark = df.sparkSession
    staging_dir = f"{path}/{_STAGING_FOLDER}/{uuid.uuid4().hex}"
    overwrite_partitions(df, f"{staging_dir}/new", "dt")
    for day in days:
        partition_value = _NULL_PARTITION if day is None else day
        files.make_folder(
            spark, f"{staging_dir}/new/{_DAY_PARTITION_PREFIX}{partition_value}"
        )
    files.write_text(spark, f"{staging_dir}/ready", "")
    commit_staged_rewrites(spark, path)


def commit_staged_rewrites(spark: SparkSession, path: str) -> None:
    """Swap in any pending partitions staged by :func:`rewrite_day_partitions`."""
    for rewrite_id in files.children(spark, f"{path}/{_STAGING_FOLDER}"):
        staging_dir = f"{path}/{_STAGING_FOLDER}/{rewrite_id}"
        if not files.exists(spark, f"{staging_dir}/ready"):
            continue
        for partition in list_day_partitions(spark, f"{staging_dir}/new"):
            if files.exists(spark, f"{path}/{partition}"):
                files.move(
                    spark, f"{path}/{partition}", f"{staging_dir}/replaced/{partition}"
                )
            files.move(spark, f"{staging_dir}/new/{partition}", f"{path}/{partition}")

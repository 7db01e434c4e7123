"""Streaming ingestion of the inspection log and late uploads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, lit

from reprobe.functions.times import HOUR, to_utc_date, to_date_key, time_bucket
from reprobe.operators.cleaning import parse_runs, rejected_rows
from reprobe.operators.uploads import RUN_KEY, triage, get_latest_uploads
from reprobe.sources.batch_tables import BatchLog, KeyedTable
from reprobe.sources.day_store import collect_distinct_days, day_partition_filter
from reprobe.sources.workspace import materialize, build_bloom_filter
from reprobe.streaming.feed import catch_up, maintain_table

_RUN_COLUMNS = (
    "insp_dt timestamp, unix_insp_dt bigint, p_n string, model string, line_code string, "
    "bcr_ip string, jig string, test_name string, result string, failitem string, "
    "testcode string, error_code string, test_time double, day int"
)
_TRIAGE_COLUMNS = (
    "p_n string, testcode string, insp_dt string, bcr_ip string, jig string, "
    "upload_id bigint, result string, versions bigint, kind string"
)


def _filter_new_runs(runs: DataFrame, existing_runs: DataFrame) -> DataFrame:
    """Return the distinct runs that are not already in ``existing_runs``."""
    hour = time_bucket(HOUR).alias("hour")
    candidate_duplicates = (
        existing_runs.filter(
            day_partition_filter(collect_distinct_days(runs, "day"), "day")
        )
        .select("*", hour)
        .transform(build_bloom_filter(runs.select("p_n", hour)))
        .drop("hour")
    )
    return (
        runs.withColumn("is_new", lit(True))
        .unionByName(candidate_duplicates.withColumn("is_new", lit(False)))
        .groupBy(*runs.columns)
        .agg(bool_and("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def ingest_clean_runs(log: DataFrame, folder: str) -> DataFrame:
    """Append cleaned, deduplicated runs to ``runs`` by day, and invalid rows to ``quarantine``.

    Duplicates can arrive arbitrarily late, so each batch is deduplicated against the table itself.
    It reads only the day partitions it touches, filtered to its own (serial, hour) pairs.
    """
    table = BatchLog(log.sparkSession, f"{folder}/runs", _RUN_COLUMNS, by_day=True)

    def append_new_runs(batch_df: DataFrame, batch_id: int) -> None:
        rejected_rows(batch_df).write.parquet(
            f"{folder}/quarantine/batch={batch_id}", mode="overwrite"
        )
        runs = (
            parse_runs(batch_df)
            .drop("dt")
            .withColumn("day", to_date_key(to_utc_date()))
        )
        table.append(
            batch_id,
            (
                _filter_new_runs(runs, table.read(last=batch_id - 1))
                if batch_id
                else runs.distinct()
            ),
        )

    catch_up(log, folder, append_new_runs)
    return table.read().drop("day")


def triage_uploads(
    uploads: DataFrame, existing_log: DataFrame, folder: str
) -> DataFrame:
    """Upsert each run's latest upload into ``winners``, classified as new, re-sent or a correction."""
    table = KeyedTable(
        uploads.sparkSession, f"{folder}/winners", _TRIAGE_COLUMNS, RUN_KEY
    )

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        table.commit(batch_id, triage(materialize(batch_df), existing_log))

    return maintain_table(get_latest_uploads(uploads), folder, table, upsert)

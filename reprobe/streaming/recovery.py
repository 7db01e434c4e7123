"""Match each failure to the next pass of the same unit at the same station.

Either may arrive first, and arbitrarily late, which rules out a stream-stream join. Instead, both
are stored in day partitions, and a batch reprocesses only the days that its verdicts can affect.

Time is divided into buckets of ``limit_seconds`` (the ``stretch`` column), and the match key is
(unit, station, bucket). A failure can only recover in its own bucket or the next, so each pass is
replicated to the previous bucket.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    desc,
    explode,
    floor,
    lit,
    when,
)

from reprobe.functions.runs import STATION_KEY, UNIT_KEY, failed, is_verdict, is_pass
from reprobe.functions.text import none_blank
from reprobe.functions.times import DAY, to_date_key, seconds_between, time_bucket
from reprobe.operators.cleaning import parse_runs
from reprobe.sources.batch_tables import BatchLog
from reprobe.sources.day_store import collect_distinct_days, day_partition_filter
from reprobe.sources.workspace import materialize, build_bloom_filter
from reprobe.streaming.feed import catch_up

_MATCH_KEYS = [*UNIT_KEY, "testcode", "stretch"]
_MATCH_KEY_COLUMNS = "model string, p_n string, testcode string, stretch bigint"
_PASS_COLUMNS = f"{_MATCH_KEY_COLUMNS}, insp_dt timestamp, day int"
_FAILURE_COLUMNS = (
    f"{_MATCH_KEY_COLUMNS}, failed_at timestamp, recovered_at timestamp, day int"
)


def _failure_log(spark: SparkSession, folder: str) -> BatchLog:
    return BatchLog(spark, f"{folder}/failures", _FAILURE_COLUMNS, by_day=True)


def _replicate_to_previous_bucket(passes: DataFrame) -> DataFrame:
    bucket = col("stretch")
    return passes.withColumn("stretch", explode(array(bucket, bucket - 1)))


def _match_next_pass(
    failures: DataFrame, passes: DataFrame, limit_seconds: int
) -> DataFrame:
    """Match each failure to the next pass with the same key, if it is within ``limit_seconds``.

    Even for a skewed serial, a window partition has at most a few distinct verdicts per second.
    """
    verdicts = (
        failures.select(*_MATCH_KEYS, "insp_dt", lit(False).alias("is_pass"))
        .union(passes.select(*_MATCH_KEYS, "insp_dt", lit(True)))
        .distinct()
    )
    descending_window = Window.partitionBy(*_MATCH_KEYS).orderBy(
        desc("insp_dt"), "is_pass"
    )
    next_pass = F.min(when(col("is_pass"), col("insp_dt"))).over(descending_window)
    is_within_limit = seconds_between("insp_dt", "next_pass") <= limit_seconds
    return (
        verdicts.withColumn("next_pass", next_pass)
        .filter(~col("is_pass"))
        .select(
            *_MATCH_KEYS,
            col("insp_dt").alias("failed_at"),
            when(is_within_limit, col("next_pass")).alias("recovered_at"),
        )
    )


def read_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored failures with their recovery times.

    A failure is appended again whenever a batch reprocesses it. Late-arriving passes can only make
    its recovery earlier, so the minimum ``recovered_at`` is the current value.
    """
    return (
        _failure_log(spark, folder)
        .read()
        .groupBy(*UNIT_KEY, "testcode", "failed_at")
        .agg(F.min("recovered_at").alias("recovered_at"))
        .withColumn("recovery_seconds", seconds_between("failed_at", "recovered_at"))
    )


def track_failure_recovery(
    log: DataFrame, folder: str, limit_seconds: int = 3600
) -> DataFrame:
    """Maintain ``failures``, each with the unit's next pass at that station within the time limit."""
    pass_log = BatchLog(
        log.sparkSession, f"{folder}/passes", _PASS_COLUMNS, by_day=True
    )
    failure_log = _failure_log(log.sparkSession, folder)

    def bucket_day(offset: int = 0) -> Column:
        """Return the date key for the start of a row's bucket, shifted by ``offset`` buckets."""
        bucket_start = (col("stretch") + offset) * limit_seconds
        return to_date_key(date_from_unix_date(floor(bucket_start / DAY).cast("int")))

    def update_recoveries(batch_df: DataFrame, batch_id: int) -> None:
        verdicts = (
            parse_runs(batch_df)
            .filter(is_verdict() & none_blank(*STATION_KEY))
            .withColumn("stretch", time_bucket(limit_seconds))
        )
        failures = verdicts.filter(failed()).select(*_MATCH_KEYS, "insp_dt")
        new_passes = verdicts.filter(is_pass()).select(*_MATCH_KEYS, "insp_dt")
        pass_log.append(batch_id, new_passes.withColumn("day", bucket_day()))

        affected_day = explode(
            array(bucket_day(-1), bucket_day(), bucket_day(1))
        ).alias("day")
        days = collect_distinct_days(
            verdicts.select("stretch").distinct().select(affected_day), "day"
        )
        if batch_id > 0:
            is_within_days = day_partition_filter(days, "day") & bucket_day(1).isin(
                days
            )
            existing_failures = failure_log.read(last=batch_id - 1).filter(
                is_within_days
            )
            affected_failures = existing_failures.transform(
                build_bloom_filter(
                    _replicate_to_previous_bucket(new_passes).select("p_n", "stretch")
                )
            )
            failures = failures.union(
                affected_failures.select(*_MATCH_KEYS, "failed_at")
            )

        failures = materialize(failures)
        passes = _replicate_to_previous_bucket(
            pass_log.read().filter(day_partition_filter(days, "day"))
        )
        passes = passes.transform(build_bloom_filter(failures.select(*_MATCH_KEYS)))
        failure_log.append(
            batch_id,
            _match_next_pass(failures, passes, limit_seconds).withColumn(
                "day", bucket_day()
            ),
        )

    catch_up(log, folder, update_recoveries)
    return read_failures(log.sparkSession, folder)

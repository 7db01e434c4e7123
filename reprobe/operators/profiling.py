"""Data profiling and data quality checks to run on the log before analysing it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    lag,
    lit,
    rank,
    struct,
    substring,
    upper,
    when,
    xxhash64,
)

from reprobe.functions.runs import (
    JIG_KEY,
    UNIT_KEY,
    UNIT_STATION_KEY,
    failed,
    is_verdict,
    is_pass,
)
from reprobe.functions.stats import sum_if
from reprobe.functions.text import parse_decimal, none_blank, is_blank
from reprobe.functions.times import to_utc_date
from reprobe.operators.cleaning import with_epoch_seconds
from reprobe.operators.histories import follow, transform_histories
from reprobe.operators.station_order import select_top_models
from reprobe.settings import DEFAULTS, Settings
from reprobe.sources.workspace import materialize


def station_volume(runs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count runs per station and station name for each top model, ranked by descending volume."""
    by_station = runs.groupBy("model", "test_name", "testcode")
    volumes = materialize(by_station.agg(count("*").alias("test_number")))
    final_test_count = sum_if(
        col("testcode") == settings.final_test, col("test_number")
    )
    model_volumes = volumes.groupBy("model").agg(
        final_test_count.alias("final_test_number")
    )
    rank_window = Window.partitionBy("model").orderBy(desc("test_number"))
    return volumes.join(
        select_top_models(model_volumes, settings), "model", "semi"
    ).withColumn("volume_rank", rank().over(rank_window))


def error_code_profile(runs: DataFrame, error_codes: DataFrame) -> DataFrame:
    """Count the occurrences of each error code and look up its meaning in ``error_codes``."""
    counts = runs.groupBy("error_code").agg(
        count("*").alias("row_count"), count_if(failed()).alias("fail_count")
    )
    return counts.join(
        error_codes.withColumn("listed", lit(True)), "error_code", "left"
    ).select(*counts.columns, col("listed").isNotNull().alias("is_listed"), "meaning")


def _row_fingerprint(columns: list[str]) -> list[Column]:
    """Return a 128-bit row hash as two columns. Hashing skips nulls, so null flags are included."""
    null_flags = [col(name).isNull() for name in columns]
    return [
        xxhash64(lit(salt), *columns, *null_flags).alias(f"half_{salt}")
        for salt in (1, 2)
    ]


def line_log_quality(raw: DataFrame) -> DataFrame:
    """Count data quality issues in the raw log per filing day and line. A row can have several.

    Duplicates are detected by row hash to avoid shuffling the full rows.
    """
    has_valid_time = col("unix_insp_dt").isNotNull()
    is_late = has_valid_time & (substring("insp_dt", 1, 8).try_cast("int") < col("dt"))
    quality_checks = {
        "blank_serials": is_blank("p_n"),
        "bad_times": ~has_valid_time,
        "bad_test_times": parse_decimal("test_time").isNull(),
        "odd_results": col("result").isNull() | ~upper("result").isin("PASS", "FAIL"),
    }
    occurrences = col("count")
    return (
        with_epoch_seconds(raw)
        .withColumns(quality_checks | {"is_late": is_late})
        .groupBy(
            "dt",
            "line_code",
            *_row_fingerprint(raw.columns),
            *quality_checks,
            "is_late",
        )
        .count()
        .groupBy("dt", "line_code")
        .agg(
            F.sum(occurrences).alias("row_count"),
            *(sum_if(col(name), occurrences).alias(name) for name in quality_checks),
            F.sum(occurrences - 1).alias("repeated_rows"),
            sum_if(col("is_late"), occurrences).alias("late_rows"),
        )
    )


def filing_delays(runs: DataFrame) -> DataFrame:
    """Compute each line's cumulative share of runs by days from run date to filing day (``dt``).

    This shows how far the ``dt`` range must extend past the window to capture late-arriving runs.
    Runs with an invalid ``dt`` have a null delay and match no range, keeping ``filed_share`` below 1.
    """
    delay = datediff(expr("try_to_date(string(dt), 'yyyyMMdd')"), "day").alias(
        "delay_days"
    )
    line_window = Window.partitionBy("line_code")
    filed_count = F.sum(when(col("delay_days").isNotNull(), col("run_count")))
    cumulative_share = filed_count.over(line_window.orderBy("delay_days")) / F.sum(
        "run_count"
    ).over(line_window)
    return (
        runs.groupBy("line_code", "dt", to_utc_date().alias("day"))
        .count()
        .withColumn("dt", when(col("dt").between(10_000_000, 99_999_999), col("dt")))
        .groupBy("line_code", delay)
        .agg(F.sum("count").alias("run_count"))
        .withColumn("filed_share", cumulative_share)
    )


def shared_serials(runs: DataFrame) -> DataFrame:
    """Find serials logged under multiple models and flag those used by two models concurrently."""
    spans = (
        runs.filter(none_blank("model"))
        .groupBy(*UNIT_KEY)
        .agg(
            count("*").alias("row_count"),
            F.min("insp_dt").alias("first_at"),
            F.max("insp_dt").alias("last_at"),
        )
    )
    # If any two spans overlap, so does some adjacent pair when they are sorted by start time.
    serial_window = Window.partitionBy("p_n").orderBy("first_at", "model")
    return (
        spans.withColumn(
            "overlaps", col("first_at") <= lag("last_at").over(serial_window)
        )
        .groupBy("p_n")
        .agg(
            count("*").alias("model_count"),
            F.sum("row_count").alias("row_count"),
            F.min(struct("first_at", "model"))["model"].alias("first_model"),
            bool_or("overlaps").alias("is_concurrent"),
        )
        .filter(col("model_count") > 1)
    )


def third_failure_code_audit(
    runs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count correct, missing and unexpected third-failure codes per line and station."""
    keys, order = UNIT_STATION_KEY, ["insp_dt", "run"]
    # The remaining sort columns only matter among failures, so passes are shuffled without them.
    failure_details = struct(
        "error_code", "failitem", "test_time", "test_name", "line_code"
    )
    verdicts = runs.filter(is_verdict()).select(
        *keys,
        "insp_dt",
        "line_code",
        struct(
            *JIG_KEY, is_pass().alias("is_pass"), when(failed(), failure_details)
        ).alias("run"),
        col("error_code").eqNullSafe(settings.third_failure_code).alias("is_marked"),
    )

    def add_previous_two_results(part: DataFrame) -> DataFrame:
        # Tied rows differ after the first lag, so the second sorts by run_no to keep their order.
        part = follow(
            part, keys, order, {"passed_one_back": "run.is_pass"}, {"run_no": lit(1)}
        )
        return follow(part, keys, ["run_no"], {"passed_two_back": "passed_one_back"})

    expects_code = expr("(run.is_pass OR passed_one_back OR passed_two_back) IS FALSE")
    has_code = col("is_marked")
    return (
        transform_histories(verdicts, keys, order, add_previous_two_results)
        .filter(expects_code | has_code)
        .groupBy("line_code", "testcode")
        .agg(
            count_if(expects_code & has_code).alias("due_marked"),
            count_if(~has_code).alias("due_unmarked"),
            count_if(~expects_code).alias("marked_not_due"),
        )
    )

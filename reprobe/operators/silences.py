"""Detect gaps in the log: days on which a tester reported no runs while its line was active."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr

from reprobe.functions.text import none_blank
from reprobe.functions.times import DAY
from reprobe.operators.cleaning import in_window, with_epoch_seconds
from reprobe.operators.uploads import RUN_KEY
from reprobe.settings import DEFAULTS, Settings
from reprobe.sources.workspace import prepare_lookup, materialize

_TESTER_KEYS = ("line_code", "bcr_ip")


def _runs_per_day(raw: DataFrame, settings: Settings) -> DataFrame:
    """Count distinct ``runs`` per tester and calendar ``day``, without filtering on serial."""
    return (
        with_epoch_seconds(raw.filter(none_blank(*_TESTER_KEYS) & in_window(settings)))
        .filter("unix_insp_dt IS NOT NULL")
        .select("line_code", *RUN_KEY, expr(f"int(floor(unix_insp_dt / {DAY})) AS day"))
        .distinct()
        .groupBy(*_TESTER_KEYS, "day")
        .agg(count("*").alias("runs"))
    )


def silent_tester_days(
    raw: DataFrame,
    uploads: DataFrame,
    settings: Settings = DEFAULTS,
    suspect_threshold: int = 10,
) -> DataFrame:
    """Find days within a tester's active date range on which its line has runs but it has none.

    ``expected_runs`` is the tester's usual share of the line's runs that day. The gap is suspect if
    that reaches ``suspect_threshold``. ``uploaded_runs`` counts runs backfilled by late uploads.
    """
    tester_counts = materialize(_runs_per_day(raw, settings))
    line_counts = prepare_lookup(
        tester_counts.groupBy("line_code", "day").agg(F.sum("runs").alias("line_runs"))
    )
    missing_days = (
        tester_counts.join(line_counts, ["line_code", "day"])
        .groupBy(*_TESTER_KEYS)
        .agg(
            F.sum("runs").cast("decimal(18, 0)").alias("own"),
            F.sum("line_runs").alias("of_line"),
            expr(
                "array_except(sequence(min(day), max(day)), collect_list(day)) AS days"
            ),
        )
        .withColumn("day", explode("days"))
        .join(line_counts, ["line_code", "day"])
    )
    return missing_days.join(
        _runs_per_day(uploads, settings), [*_TESTER_KEYS, "day"], "left"
    ).selectExpr(
        *_TESTER_KEYS,
        "date_from_unix_date(day) AS silent_day",
        "line_runs",
        "double(line_runs * own) / of_line AS expected_runs",
        f"line_runs * own >= {suspect_threshold:d} * of_line AS is_suspect",
        "coalesce(runs, 0) AS uploaded_runs",
    )

"""Find the verdicts a jig produced around the time it failed a check piece."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, struct

from reprobe.functions.runs import (
    JIG_KEY,
    STATION_KEY,
    UNIT_STATION_KEY,
    event_order,
    failed,
    is_verdict,
)
from reprobe.functions.text import none_blank
from reprobe.operators.neighbours import with_neighbours
from reprobe.sources.workspace import prepare_lookup, materialize


def recall_list(runs: DataFrame, check_pieces: DataFrame) -> DataFrame:
    """Return the latest verdicts whose jig failed the check immediately before or after them.

    A check is a verdict on a registered check piece at any station. A jig's checks in the same
    second are merged into one, which fails if any of them did. Only a unit's latest verdict at a
    station counts: a pass requires a retest, and a failure requires a review of the rejection.
    """
    verdicts = runs.filter(is_verdict())
    check_serials = prepare_lookup(check_pieces.select("p_n").distinct())
    checks = materialize(
        verdicts.filter(none_blank(*JIG_KEY))
        .join(check_serials, "p_n", "semi")
        .groupBy(*JIG_KEY, "insp_dt")
        .agg(bool_or(failed()).alias("failed"))
    )
    verdict_struct = struct(
        *(name for name in event_order("line_code") if name not in UNIT_STATION_KEY)
    )
    latest_verdicts = (
        verdicts.filter(none_blank(*STATION_KEY))
        .join(check_serials, "p_n", "anti")
        .groupBy(*UNIT_STATION_KEY)
        .agg(F.max(verdict_struct).alias("last"))
        .select(
            *UNIT_STATION_KEY,
            *(f"last.{name}" for name in ("insp_dt", "line_code", *JIG_KEY, "result")),
        )
        .join(
            prepare_lookup(checks.filter("failed").select(*JIG_KEY).distinct()),
            list(JIG_KEY),
            "semi",
        )
    )
    return (
        with_neighbours(latest_verdicts, checks, JIG_KEY, "insp_dt")
        .filter("before.failed OR after.failed")
        .selectExpr(
            "model",
            "p_n",
            "testcode",
            "insp_dt",
            "line_code",
            *JIG_KEY,
            "result",
            "before.insp_dt AS check_before_at",
            "before.failed AS before_failed",
            "after.insp_dt AS check_after_at",
            "after.failed AS after_failed",
            "if(result = 'PASS', 'retest', 'review') AS action",
        )
    )

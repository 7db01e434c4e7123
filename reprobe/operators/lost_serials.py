"""Recover unread serials from the same device's nearest runs in time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, struct

from reprobe.functions.text import none_blank, is_blank
from reprobe.functions.times import HOUR
from reprobe.operators.cleaning import with_epoch_seconds
from reprobe.operators.identity import DEVICE_NUMBERS, PLACEHOLDER_SERIALS
from reprobe.operators.neighbours import with_neighbours
from reprobe.sources.workspace import prepare_lookup, materialize, build_bloom_filter

OUTCOMES = ("restored", "ambiguous", "unmatched")

_DEVICE_KEYS = ("number", "kind", "model")


def is_serial_missing() -> Column:
    """Return true for raw rows whose serial is blank or a scanner placeholder; never null."""
    return is_blank("p_n") | col("p_n").isin(*PLACEHOLDER_SERIALS)


def _explode_device_numbers(raw: DataFrame, extra_column: str) -> DataFrame:
    """Unpivot the non-blank case and device numbers of rows with a model and a valid timestamp."""
    valid_rows = with_epoch_seconds(raw.filter(none_blank("model"))).filter(
        "unix_insp_dt IS NOT NULL"
    )
    id_columns = ["model", "unix_insp_dt", extra_column]
    return valid_rows.unpivot(
        id_columns, list(DEVICE_NUMBERS), "kind", "number"
    ).filter(none_blank("number"))


def match_missing_serials(raw: DataFrame, max_gap_seconds: int = HOUR) -> DataFrame:
    """Return raw rows missing a serial, with ``restored_p_n``, ``gap_seconds`` and ``outcome``.

    Candidates are rows with a serial, the same model and the same case or device number, within
    ``max_gap_seconds``. The nearest are used; if their serials differ, the row is ambiguous.
    """
    lookup_key = struct("model", "insp_dt", *DEVICE_NUMBERS)
    missing_serial_rows = materialize(
        raw.filter(is_serial_missing()).withColumn("clue", lookup_key)
    )
    numbers_to_match = materialize(
        _explode_device_numbers(missing_serial_rows, "clue").distinct()
    )
    candidates = (
        _explode_device_numbers(raw.filter(~is_serial_missing()), "p_n")
        .transform(build_bloom_filter(numbers_to_match.select(*_DEVICE_KEYS)))
        .groupBy(*_DEVICE_KEYS, "unix_insp_dt")
        .agg(F.min("p_n").alias("least"), F.max("p_n").alias("greatest"))
    )
    nearest_matches = (
        with_neighbours(numbers_to_match, candidates, _DEVICE_KEYS, "unix_insp_dt")
        .withColumn("near", explode(array("before", "after")))
        .withColumn("gap", expr("abs(near.unix_insp_dt - unix_insp_dt)"))
        .filter(col("gap") <= max_gap_seconds)
        .groupBy("clue")
        .agg(
            F.min("gap").alias("gap_seconds"),
            expr("min(struct(gap, near.least)).least AS least"),
            expr("max(struct(-gap, near.greatest)).greatest AS greatest"),
        )
    )
    return missing_serial_rows.join(
        prepare_lookup(nearest_matches), "clue", "left"
    ).selectExpr(
        *raw.columns,
        "if(least = greatest, least, NULL) AS restored_p_n",
        "gap_seconds",
        """CASE WHEN least IS NULL THEN 'unmatched' WHEN least = greatest THEN 'restored'
            ELSE 'ambiguous' END AS outcome""",
    )

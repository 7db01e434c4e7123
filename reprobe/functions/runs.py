"""Key columns, event ordering and verdict predicates for test runs."""

from pyspark.sql import Column
from pyspark.sql.functions import col

UNIT_KEY = ("model", "p_n")
STATION_KEY = ("model", "testcode")
JIG_KEY = ("bcr_ip", "jig")
ITEM_KEY = ("model", "testcode", "first_failitem")

# Sort keys for runs. The serial comes first because it resolves most comparisons on its own.
UNIT_KEY_SERIAL_FIRST = ("p_n", "model")
UNIT_STATION_KEY = (*UNIT_KEY_SERIAL_FIRST, "testcode")

# Timestamps have one-second precision, so runs can tie. The other columns are tie-breakers that
# give a total order, keeping results deterministic regardless of storage layout and partitioning.
EVENT_ORDER = (
    "insp_dt",
    "testcode",
    "bcr_ip",
    "jig",
    "result",
    "error_code",
    "failitem",
    "test_time",
    "test_name",
    "model",
    "p_n",
    "line_code",
    "dt",
)


def event_order(last_col: str) -> tuple[str, ...]:
    """Return the event sort columns up to and including ``last_col``.

    Callers that read none of the later columns do not need to sort by them.
    """
    return EVENT_ORDER[: EVENT_ORDER.index(last_col) + 1]


def is_pass(col_name: str = "result") -> Column:
    """Return true if the run passed and false otherwise, never null."""
    return col(col_name).eqNullSafe("PASS")


def failed(col_name: str = "result") -> Column:
    """Return true if the run failed and false otherwise, never null."""
    return col(col_name).eqNullSafe("FAIL")


def is_verdict() -> Column:
    """Return true if the result is PASS or FAIL rather than another outcome, such as an abort."""
    return col("result").isin("PASS", "FAIL")

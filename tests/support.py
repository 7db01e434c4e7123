"""Helpers for comparing results, running the reference SQL and injecting job failures."""

import math
from collections import Counter, defaultdict, namedtuple
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reprobe.functions.runs import EVENT_ORDER
from reprobe.plans.statements import build_statement
from reprobe.sources.tables import SCHEMAS, table_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        path = table_path(data_dir, name)
        source = f"{path}/*.parquet" if Path(path).is_dir() else path
        conn.execute(f"CREATE VIEW {name} AS FROM '{source}'")
    return conn


def expected(data_dir: str, query_name: str, where: str = "true") -> pa.Table:
    """Run the named reference SQL query against ``data_dir`` and return its result."""
    with connect(data_dir) as conn:
        return conn.sql(f"{build_statement(query_name)} WHERE {where}").to_arrow_table()


def to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    naive_timestamp = pa.timestamp("us")
    dtypes = (
        naive_timestamp if pa.types.is_timestamp(t) else t for t in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, dtypes)))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    table = to_arrow_table(result)
    table = table.select(columns) if columns else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def collect_records(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as named tuples."""
    table = to_arrow_table(result)
    record_type = namedtuple("Record", table.column_names)
    return list(map(record_type, *(column.to_pylist() for column in table.columns)))


def group_by_columns(rows: list[tuple], *columns: str) -> dict[tuple, list[tuple]]:
    """Group records by the given columns, skipping keys that contain None, "" or "null"."""
    groups = defaultdict(list)
    for row in rows:
        key = tuple(getattr(row, column) for column in columns)
        if {None, "", "null"}.isdisjoint(key):
            groups[key].append(row)
    return dict(groups)


def sort_by_event_order(runs: list[tuple]) -> list[tuple]:
    """Sort cleaned run records chronologically by :data:`EVENT_ORDER`."""
    return sorted(
        runs, key=lambda run: _sort_key([getattr(run, name) for name in EVENT_ORDER])
    )


def _sort_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)


def _float_tolerant_sort_key(row: tuple) -> tuple:
    exact = tuple(None if isinstance(value, float) else value for value in row)
    rounded = tuple(
        round(value, 6) if isinstance(value, float) else value for value in row
    )
    return _sort_key(exact), _sort_key(rounded)


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )


def assert_results_equal(
    actual: DataFrame | pa.Table, reference: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point error."""
    actual, reference = to_arrow_table(actual), to_arrow_table(reference)
    assert (
        actual.schema == reference.schema
    ), f"{actual.schema}\n--- instead of ---\n{reference.schema}"
    actual_counts, reference_counts = (
        Counter(zip(*(c.to_pylist() for c in table.columns)))
        for table in (actual, reference)
    )
    extra = sorted(
        (actual_counts - reference_counts).elements(), key=_float_tolerant_sort_key
    )
    missing = sorted(
        (reference_counts - actual_counts).elements(), key=_float_tolerant_sort_key
    )
    assert len(extra) == len(missing), f"surplus {extra[:3]}, missing {missing[:3]}"
    mismatches = [pair for pair in zip(extra, missing) if not _rows_approx_equal(*pair)]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:2]}"


@contextmanager
def scans(spark: SparkSession) -> Iterator[list[tuple[str, int, int]]]:
    """Capture metrics for each Parquet scan executed in the block.

    The yielded list is populated on exit with (description, files read, output rows) tuples.
    """
    store = spark._jsparkSession.sharedState().statusStore()
    scan_metrics = []
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_latest_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    first_execution_id = get_latest_execution_id() + 1
    yield scan_metrics
    for execution_id in range(first_execution_id, get_latest_execution_id() + 1):
        entries = as_java(store.executionMetrics(execution_id).toSeq())
        values = {entry._1(): entry._2() for entry in entries}
        for node in as_java(store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan parquet"):
                ids = {
                    metric.name(): metric.accumulatorId()
                    for metric in as_java(node.metrics())
                }
                metric_ids = (
                    ids[f"number of {name}"] for name in ("files read", "output rows")
                )
                counts = (
                    int(values.get(metric_id, "0").replace(",", ""))
                    for metric_id in metric_ids
                )
                scan_metrics.append((node.desc(), *counts))


class Stop(Exception):
    """Injected exception that simulates a mid-job failure."""


def fail_on_call(target: object, name: str, call: int = 1):
    """Return a patch that raises :class:`Stop` in place of call number ``call`` (1-based)."""
    original = getattr(target, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call:
            raise Stop
        return original(*args, **kwargs)

    return mock.patch.object(target, name, wrapper)

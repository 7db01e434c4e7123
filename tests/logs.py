"""Builders for small test logs. All serials, fail items and dirty values are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from reprobe.operators.cleaning import clean_inspections
from reprobe.operators.station_order import attach_sequence
from reprobe.sources.tables import SCHEMAS, table_path

START = datetime(2025, 7, 8, 8)
ROUTE = ("TOP10", "TOP20", "TOP42", "TOP31", "TOP54", "TOP51", "TOP60")

_DIMENSION_ROWS = {
    "line_info": [
        {"line_code": "L1", "factory": "plant1", "ltype": "cell", "maker": "Ärmel"},
        {"line_code": "L2", "factory": "plant1", "ltype": None, "maker": None},
    ],
    "check_pieces": [
        {"piece_id": piece_id, "p_n": p_n, "line_code": "L1"}
        for piece_id, p_n in enumerate(["CHECK", "CHECK", "U7", "SPARE", None])
    ],
    "error_codes": [
        {"error_code": "E034", "meaning": "repeat"},
        {"error_code": "E033", "meaning": None},
    ],
}


def at(seconds: int) -> datetime:
    """Return the timestamp ``seconds`` after :data:`START`."""
    return START + timedelta(seconds=seconds)


def run(
    p_n: str, testcode: str, seconds: int, result: str | None = "PASS", **overrides
) -> dict:
    """Build a raw inspection row. Failures default to a fail item and the retry error code."""
    is_failure = result == "FAIL"
    return {
        "dt": int(f"{at(seconds):%Y%m%d}"),
        "insp_dt": f"{at(seconds):%Y%m%d%H%M%S}",
        "p_n": p_n,
        "model": "M1",
        "line_code": "L1",
        "bcr_ip": f"ip-{testcode}",
        "jig": "A",
        "test_name": f"name of {testcode}",
        "result": result,
        "failitem": "GAIN" if is_failure else "",
        "testcode": testcode,
        "error_code": "E034" if is_failure else "",
        "test_time": "10",
    } | overrides


def make_unit_runs(p_n: str, route=ROUTE, seconds: int = 0, **overrides) -> list[dict]:
    """Build one passing run per station, a minute apart, marking each as a retry station."""
    return [
        run(p_n, testcode, seconds + 60 * step, error_code="E034", **overrides)
        for step, testcode in enumerate(route)
    ]


def make_late_record(upload_id: int, received_seconds: int, row: dict) -> dict:
    """Return the row as a late upload received ``received_seconds`` after :data:`START`."""
    return row | {"upload_id": upload_id, "received_at": at(received_seconds)}


def arrow(rows: list[dict], name: str = "inspections") -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def create_raw_df(
    spark: SparkSession, rows: list[dict], name: str = "inspections"
) -> DataFrame:
    return spark.createDataFrame(arrow(rows, name), SCHEMAS[name])


def create_cleaned_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return clean_inspections(create_raw_df(spark, rows))


def table(spark: SparkSession, column_names: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a space-separated string of column names."""
    return spark.createDataFrame(pa.table(dict(zip(column_names.split(), zip(*rows)))))


def create_sequenced_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Return cleaned runs with their position in :data:`ROUTE`, shared by models M1 and M2."""
    steps = [
        (model, code, n)
        for model in ("M1", "M2")
        for n, code in enumerate(ROUTE, start=1)
    ]
    sequence_df = table(spark, "model testcode position", steps).selectExpr(
        "*", "int(position) test_seq"
    )
    return attach_sequence(create_cleaned_df(spark, rows), sequence_df)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables as Parquet. Omitted dimension tables get default rows; others are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        rows = tables.get(name, _DIMENSION_ROWS.get(name, []))
        pq.write_table(arrow(rows, name), table_path(str(data_dir), name))
    return str(data_dir)


_OUT_OF_RANGE_TIMESTAMPS = [
    "00010101120000",
    "15821010000000",
    "20000101000000",
    "99991231235959",
]
_EDGE_CASE_ITEMS = ['a,"b"\\\n c ', "gain =3.1; rf gain;;Lens", "épaisseur"]
_DIRTY_VALUES = {
    "dt": [None, 20250601, 20250811],
    "insp_dt": [
        None,
        "",
        "20250732010101",
        "20250710250000",
        "20250812000000",
        *_OUT_OF_RANGE_TIMESTAMPS,
    ],
    "p_n": [None, "", "null", "NULL", "NO READ", "U1", "U2", "u3"],
    "model": [None, "", "m1", "M2"],
    "line_code": [None, "", "L9"],
    "bcr_ip": [None, "", "ip_A"],
    "jig": [None, "", "null"],
    "test_name": [None, "renamed µ"],
    "result": [None, "", "pass", "Fail", "PASS ", "ABORT"],
    "failitem": [None, "", "null", "TOP20", *_EDGE_CASE_ITEMS],
    "testcode": [None, "", "top42"],
    "error_code": [None, "", "null", "NULL", "e034", "E034", "E033"],
    "test_time": [None, "N/A", "12,5", " 7.25 ", "1e2", "0", "-3", "90000", "NaN"],
    "cn": [None, "", "C1", "C2", "C3"],
    "imeino": ["null", "I1", "C4"],
}
_GAP_SECONDS = (0, 0, 1, 12, 30, 30, 30, 60, 60, 60, 900, 3600, 3601, 8000, 90000)


def _generate_unit_history(
    rng: random.Random, p_n: str, model: str, seconds: int
) -> list[dict]:
    """Generate one unit's runs, including retries and rework. M3 has no fixed station order."""
    route = list(ROUTE)
    if model == "M3":
        route[:3] = rng.sample(route[:3], 3)
    rows, step, failures = [], 0, 0
    unit_fields = {
        "model": model,
        "line_code": rng.choice(["L1", "L2"]),
        "cn": f"C{p_n[1:]}",
    }
    while step < len(route) and rng.random() > 0.01:
        failures = failures + 1 if rng.random() < (0.55 if failures else 0.15) else 0
        row = run(
            p_n, route[step], seconds, "FAIL" if failures else "PASS", **unit_fields
        )
        row |= {"jig": rng.choice("AAB"), "test_time": str(rng.randrange(40, 120) / 8)}
        if failures:
            row["failitem"] = rng.choice(["GAIN", "GAIN", "LENS", "POWER"])
            row["error_code"] = "E033" if failures > 2 else "E034"
        rows.append(row)
        seconds += rng.choice(_GAP_SECONDS)
        if failures > 2 or rng.random() < 0.05:
            step, failures = rng.randrange(step + 2), 0
        elif not failures:
            step += 1
    return rows


def generate_dirty_log(seed: int = 0) -> list[dict]:
    """Generate about 3,000 shuffled rows. One hot serial has a third, many in the same second."""
    rng, rows = random.Random(seed), []
    models = ["M1"] * 4 + ["M2"] * 3 + ["M3"] * 3 + ["M4", "M5", "M6"]
    for i in range(150):
        start_seconds = rng.randrange(-2, 33) * 86400 + rng.randrange(20) * 3600
        rows += _generate_unit_history(
            rng, f"U{i % 140}", rng.choice(models), start_seconds
        )
    for _ in range(60):
        rows += _generate_unit_history(
            rng, "CHECK", rng.choice(models[:5]), rng.randrange(30) * 86400
        )
    for row in rows:
        row |= {
            column: rng.choice(values)
            for column, values in _DIRTY_VALUES.items()
            if rng.random() < 0.015
        }
    rows += rng.sample(rows, 40) + [run("CHECK", "TOP20", 500, "FAIL")] * 200
    return rng.sample(rows, len(rows))


def generate_dirty_uploads(log: list[dict], seed: int = 0) -> list[dict]:
    """Generate duplicates, corrections and new runs, many with versions tied on ``received_at``."""
    rng = random.Random(seed)
    runs = rng.sample(log, 80) + make_unit_runs("LATE") + [run("", "TOP10", 0)]
    changes = [
        {},
        {},
        {"result": "PASS"},
        {"result": "FAIL"},
        {"dt": 20250815},
        {"failitem": None},
    ]
    return [
        make_late_record(
            upload_id, rng.randrange(3), rng.choice(runs) | rng.choice(changes)
        )
        for upload_id in rng.sample(range(1000), 160)
    ]

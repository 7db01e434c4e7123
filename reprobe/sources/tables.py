"""Input tables and their explicit schemas. Tables are loaded without schema inference."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaError(ValueError):
    """Raised when an input table is missing, lacks a required column or has a type mismatch."""


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


# The subset of log columns used to build the reports.
RUN_SCHEMA = StructType(
    [
        StructField("dt", IntegerType()),
        *_string_fields(
            "insp_dt",
            "p_n",
            "model",
            "line_code",
            "bcr_ip",
            "jig",
            "test_name",
            "result",
        ),
        *_string_fields("failitem", "testcode", "error_code", "test_time"),
    ]
)
LOG_SCHEMA = StructType([*RUN_SCHEMA.fields, *_string_fields("cn", "imeino")])
LOG_COLUMNS = tuple(LOG_SCHEMA.names)

UPLOAD_SCHEMA = StructType(
    [
        StructField("upload_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        *LOG_SCHEMA.fields,
    ]
)

SCHEMAS = {
    "inspections": LOG_SCHEMA,
    "late_uploads": UPLOAD_SCHEMA,
    "line_info": StructType(_string_fields("line_code", "factory", "ltype", "maker")),
    "error_codes": StructType(_string_fields("error_code", "meaning")),
    "check_pieces": StructType(
        [StructField("piece_id", LongType()), *_string_fields("p_n", "line_code")]
    ),
    "report_periods": StructType(
        [
            StructField("period_id", LongType()),
            StructField("factory", StringType()),
            StructField("model_count", IntegerType()),
            *_string_fields("start_date", "end_date", "start_duration", "end_duration"),
        ]
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its schema from :data:`SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def filter_by_filing_date(
    log_df: DataFrame, start_date: int | None, end_date: int | None
) -> DataFrame:
    """Filter to an inclusive filing date range, or return all rows if no range is given."""
    return (
        log_df
        if start_date is None
        else log_df.filter(col("dt").between(start_date, end_date))
    )


def read_log(
    spark: SparkSession,
    path: str,
    start_date: int | None = None,
    end_date: int | None = None,
) -> DataFrame:
    """Read the raw log, optionally filtered to a filing date range.

    The filter is pushed down: it prunes partitions of a day-partitioned log, otherwise row groups.
    """
    log_df = spark.read.schema(LOG_SCHEMA).parquet(path).select(*LOG_COLUMNS)
    return filter_by_filing_date(log_df, start_date, end_date)


def read_lines(
    spark: SparkSession,
    data_dir: str,
    factory: str | None = None,
    ltype: str | None = None,
    maker: str | None = None,
) -> DataFrame:
    """Read the production line table, optionally filtered by site, line type or tester maker."""
    lines_df = read_table(spark, data_dir, "line_info")
    for col_name, value in (("factory", factory), ("ltype", ltype), ("maker", maker)):
        if value is not None:
            lines_df = lines_df.filter(col(col_name) == value)
    return lines_df


def validate_schema(
    spark: SparkSession, path: str, expected_schema: StructType
) -> None:
    """Raise :class:`SchemaError` on a schema mismatch, which Spark could silently read as nulls."""
    try:
        actual_types = {
            field.name.lower(): field.dataType
            for field in spark.read.parquet(path).schema
        }
    except AnalysisException as error:
        raise SchemaError(f"{path} holds no Parquet table") from error
    mismatches = []
    for field in expected_schema:
        if field.name not in actual_types:
            mismatches.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            mismatches.append(f"{field.name} is {actual}, not {expected}")
    if mismatches:
        raise SchemaError(f"{path}: " + "; ".join(mismatches))

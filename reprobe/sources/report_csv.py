"""CSV report readers and writers that round-trip strings unchanged.

Spark's defaults would trim whitespace, escape quotes in a way that spreadsheets misread, and turn
empty strings into null. Here quotes are doubled as in RFC 4180, null is an empty field, and an
empty string is ``""``. Headers are uppercase.
"""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reprobe.sources import files

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_name(*parts: str) -> str:
    """Join parts into a CSV file name, replacing path-unsafe characters with ``-``."""
    return re.sub(r"[^\w.-]", "-", "_".join(parts)) + ".csv"


def write_csv_folder(report_df: DataFrame, path: str) -> None:
    """Write the report in parallel as a directory of part files, overwriting existing output."""
    renamed_df = report_df.toDF(*(name.upper() for name in report_df.columns))
    renamed_df.write.csv(path, mode="overwrite", **_CSV_OPTIONS)


def write_csv_file(report_df: DataFrame, output_dir: str, file_name: str) -> None:
    """Write the report as a single CSV file for spreadsheets, preserving row order.

    The report is computed, sorted and formatted in parallel, then its part files are concatenated.
    """
    spark = report_df.sparkSession
    with files.staging_folder(spark, output_dir, "_export-") as staging_dir:
        report_df.write.csv(
            f"{staging_dir}/parts", **(_CSV_OPTIONS | {"header": False})
        )
        part_names = (
            n
            for n in files.children(spark, f"{staging_dir}/parts")
            if n.endswith(".csv")
        )
        part_paths = [
            f"{staging_dir}/parts/{n}"
            for n in sorted(part_names, key=lambda n: int(n.split("-")[1]))
        ]
        header = ",".join(report_df.columns).upper() + "\n"
        files.write_text(
            spark, f"{output_dir}/{file_name}", header, followed_by=part_paths
        )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a report from a CSV file or directory."""
    # A random nullValue matches no real string, so only unquoted empty fields are read as null.
    return spark.read.csv(
        path, schema, multiLine=True, nullValue=uuid.uuid4().hex, **_CSV_OPTIONS
    )

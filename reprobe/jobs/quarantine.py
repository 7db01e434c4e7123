"""Quarantine rows that the analysis would silently drop, recording a rejection reason for each."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from reprobe.operators.cleaning import accepted_rows, rejected_rows
from reprobe.session import run_concurrently
from reprobe.sources.tables import LOG_SCHEMA, read_log, replace_table, validate_schema


def quarantine_log(spark: SparkSession, log_path: str, output_dir: str) -> DataFrame:
    """Split the log into ``accepted`` and ``rejected``, write ``counts`` and return rejected rows.

    Rerunning overwrites all three outputs.

    Raises:
        SchemaError: if the log does not match the expected schema. Raised before any writes.
    """
    validate_schema(spark, log_path, LOG_SCHEMA)
    raw_df = read_log(spark, log_path)
    outputs = {"accepted": accepted_rows(raw_df), "rejected": rejected_rows(raw_df)}
    write_tasks = (
        partial(replace_table, df, f"{output_dir}/{name}")
        for name, df in outputs.items()
    )
    accepted_df, rejected_df = run_concurrently(spark, write_tasks)
    counts_df = rejected_df.agg(
        lit(raw_df.count()).alias("read"),
        lit(accepted_df.count()).alias("accepted"),
        count("*").alias("rejected"),
        *(
            count_if(col("reason") == reason).alias(reason)
            for reason in ("blank_serial", "bad_time")
        ),
    )
    counts_df.write.json(f"{output_dir}/counts", mode="overwrite")
    return rejected_df

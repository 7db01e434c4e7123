"""Write a copy of the log with missing serial numbers restored."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if

from reprobe.operators.lost_serials import (
    OUTCOMES,
    is_serial_missing,
    match_missing_serials,
)
from reprobe.sources.tables import replace_table, table_path


def restore_serials(raw_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the missing-serial rows (``lost``), their outcome ``counts`` and the restored log.

    The restored log keeps each original serial in ``logged_p_n``, and ``output_dir`` can be used as
    input to other jobs. A rerun overwrites all three outputs. Returns the missing-serial rows with
    their match outcomes.
    """
    missing_df = replace_table(match_missing_serials(raw_df), f"{output_dir}/lost")
    combined_df = raw_df.filter(~is_serial_missing()).unionByName(
        missing_df, allowMissingColumns=True
    )
    serial_cols = {"p_n": coalesce("restored_p_n", "p_n"), "logged_p_n": col("p_n")}
    restored_df = combined_df.withColumns(serial_cols).select(
        *raw_df.columns, "logged_p_n"
    )
    replace_table(restored_df, table_path(output_dir, "inspections"))
    counts_df = missing_df.agg(
        *(count_if(col("outcome") == name).alias(name) for name in OUTCOMES)
    )
    counts_df.write.json(f"{output_dir}/counts", mode="overwrite")
    return missing_df

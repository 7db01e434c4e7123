"""Write the list of units to recall after a jig fails a check-piece test."""

from pyspark.sql import DataFrame

from reprobe.operators.recall import recall_list
from reprobe.sources.tables import replace_table


def write_recall_list(
    runs_df: DataFrame, check_pieces_df: DataFrame, path: str
) -> DataFrame:
    """Write the recall list to ``path``, overwriting any existing list, and return it."""
    return replace_table(recall_list(runs_df, check_pieces_df), path)

"""Parsing and normalization of the string fields logged by testers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    expr,
    sort_array,
    split,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

# Sentinel strings that testers log for missing values, in addition to real nulls.
NULL_STRINGS = ("", "null")


def is_blank(col_name: str) -> Column:
    """Return true if the column is null or in ``NULL_STRINGS``. The result is never null."""
    return expr(f"{col_name} IS NULL OR {col_name} IN {NULL_STRINGS}")


def none_blank(*col_names: str) -> Column:
    """Return true if none of the columns is blank."""
    return expr(
        " AND ".join(
            f"{c} IS NOT NULL AND {c} NOT IN {NULL_STRINGS}" for c in col_names
        )
    )


def parse_decimal(col_name: str) -> Column:
    """Parse a decimal string as a finite double, returning null if it is invalid.

    A plain cast would also accept ``NaN``, ``Infinity``, ``12d`` and hexadecimal floats.
    """
    cast_expr = f"try_cast({col_name} AS double)"
    is_decimal = (
        f"abs({cast_expr}) < double('Infinity') AND {col_name} NOT RLIKE '[^0-9.eE+ -]'"
    )
    return expr(f"if({is_decimal}, {cast_expr}, NULL)")


def parse_item_names(col_name: str) -> Column:
    """Parse a failing-item string into an array of distinct, normalized item names.

    ``'rf gain=3.1; RF_GAIN;Lens'`` becomes ``['RF_GAIN', 'LENS']``: lists are split, measured
    values dropped, ASCII letters upper-cased and inner spaces replaced with underscores.
    """

    def normalize_name(item: Column) -> Column:
        item_name = trim(substring_index(item, "=", 1))
        return translate(item_name, ascii_lowercase + " ", ascii_uppercase + "_")

    return array_remove(
        array_distinct(transform(split(col_name, ";"), normalize_name)), ""
    )


def normalize_items(col_name: str) -> Column:
    """Sort the :func:`parse_item_names` result and join it with ``;``. Blank input returns null."""
    return when(
        none_blank(col_name), array_join(sort_array(parse_item_names(col_name)), ";")
    )

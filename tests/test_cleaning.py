"""Tests for parsing and cleaning raw rows. All malformed values are synthetic."""

import random
import re
from datetime import datetime

import pytest

from reprobe.functions.text import parse_decimal, parse_item_names
from reprobe.functions.times import to_epoch_seconds
from reprobe.operators.cleaning import accepted_rows, rejected_rows, with_epoch_seconds
from tests.logs import create_cleaned_df, create_raw_df, run, table
from tests.support import collect_sorted_rows


def parse_expected_epoch_seconds(text):
    if not re.fullmatch(r"[0-9]{14}", text):
        return None
    try:
        return to_epoch_seconds(
            datetime(int(text[:4]), *map(int, re.findall("..", text[4:])))
        )
    except ValueError:
        return None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_valid_14_digit_timestamps(spark, ansi):
    rng = random.Random(1)
    years = (
        "0000",
        "0001",
        "0999",
        "1582",
        "1900",
        "1969",
        "2000",
        "2024",
        "2025",
        "9999",
    )
    inputs = {
        f"{year}{month:02}{day:02}{rng.choice(['000000', '235959', '071530'])}"
        for year in years
        for month in range(14)
        for day in (0, 1, 10, 28, 29, 30, 31, 32)
    }
    inputs |= {
        f"20250710{time_of_day}" for time_of_day in ("240000", "236000", "235960")
    }
    inputs |= {"20250710", "2025071012000", "202507101200000"}
    inputs |= {prefix + "0250710120000" for prefix in " +-\t."}
    inputs |= {"1250710120000" + suffix for suffix in " \n.d"}
    inputs |= {
        "",
        "null",
        "2025-07-10 120",
        "２０２５0710120000",
        "2025071012e000",
        "2025071012.000",
    }
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    parsed_df = with_epoch_seconds(
        table(session, "insp_dt", [(text,) for text in inputs])
    )
    assert dict(collect_sorted_rows(parsed_df)) == {
        text: parse_expected_epoch_seconds(text) for text in inputs
    }


def test_parse_decimal_accepts_only_finite_decimal_numbers(spark):
    valid = {
        "12": 12,
        " 1.5 ": 1.5,
        "-3": -3,
        "+.5": 0.5,
        "7.": 7,
        "1e2": 100,
        "2.5E-1": 0.25,
    }
    invalid = [
        "",
        " ",
        "N/A",
        "12,5",
        "18.5s",
        "12d",
        "1f",
        "0x1p3",
        "NaN",
        "inf",
        "1e999",
        "1 2",
    ]
    expected = valid | dict.fromkeys(
        [*invalid, "\t4", "4\n", ".", "e5", "1e", "--1", "٣", None]
    )
    df = table(spark, "text", [(text,) for text in expected])
    assert (
        dict(collect_sorted_rows(df.withColumn("number", parse_decimal("text"))))
        == expected
    )


def test_analysis_window_bounds_are_inclusive(spark):
    timestamps = [
        "20250707065959",
        "20250707070000",
        "20250809070000",
        "20250809070001",
    ]
    rows = [
        run("U1", "TOP10", 0, insp_dt=timestamp, dt=None) for timestamp in timestamps
    ]
    actual = collect_sorted_rows(create_cleaned_df(spark, rows), "insp_dt")
    assert actual == [(datetime(2025, 7, 7, 7),), (datetime(2025, 8, 9, 7),)]


def test_uppercases_results_without_trimming_or_deduplicating(spark):
    rows = [run("U1", "TOP10", 0, result) for result in ("pass", "pass", "Fail ", None)]
    assert collect_sorted_rows(create_cleaned_df(spark, rows), "result") == [
        (None,),
        ("FAIL ",),
        ("PASS",),
        ("PASS",),
    ]


def test_each_row_is_accepted_or_rejected_with_first_validation_error(spark):
    rows = [run(p_n, "TOP10", 0) for p_n in (None, "", "null", "NULL", " ")]
    raw_df = create_raw_df(
        spark, rows + [run(p_n, "TOP10", 0, insp_dt=None) for p_n in ("", "U1")]
    )
    assert collect_sorted_rows(accepted_rows(raw_df), "p_n") == [(" ",), ("NULL",)]
    assert collect_sorted_rows(rejected_rows(raw_df), "p_n", "reason") == [
        (None, "blank_serial"),
        ("", "blank_serial"),
        ("", "blank_serial"),
        ("U1", "bad_time"),
        ("null", "blank_serial"),
    ]


def test_item_names_are_split_normalized_and_deduplicated(spark):
    df = table(spark, "text", [(" rf gain =3.1;RF_GAIN;;=5;é x",)])
    assert df.select(parse_item_names("text")).first()[0] == ["RF_GAIN", "é_X"]

"""Tests that ordered per-key transforms give the same rows with and without splitting hot keys."""

import random
from collections import Counter
from functools import partial
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from reprobe.operators import histories
from reprobe.operators.ranking import describe_histogram
from tests.logs import table
from tests.support import collect_sorted_rows

ORDER_COLUMNS = ["time", "amount"]


def make_skewed_rows():
    rng = random.Random(2)
    keys = ["long"] * 300 + [None] * 150 + [f"short{n % 80}" for n in range(400)]
    rows = [(key, rng.randrange(50), rng.randrange(5)) for key in keys]
    return rows + [("long", 25, 1)] * 200


def group_by_key(rows):
    ordered = sorted(rows, key=lambda row: (row[0] or "", *row[1:]))
    return [list(history) for _, history in groupby(ordered, key=lambda row: row[0])]


@pytest.fixture(
    params=[10**6, 2000, 100, 1],
    ids=["whole", "one sliced, one alone", "two sliced", "all sliced"],
)
def events(request, spark):
    session = spark.newSession()
    session.conf.set(histories.ROWS_PER_TASK, str(request.param))
    session.conf.set("spark.sql.shuffle.partitions", "7")
    return table(session, "key time amount", make_skewed_rows())


def test_follow_computes_lag_and_running_total(events):
    def add_window_columns(df):
        increase_flag = when(col("amount") > col("before"), 1).otherwise(0)
        return histories.follow(
            df, ["key"], ORDER_COLUMNS, {"before": "amount"}, {"rises": increase_flag}
        )

    expected = []
    for history in group_by_key(make_skewed_rows()):
        prev_amount, increase_count = None, 0
        for row in history:
            increase_count += prev_amount is not None and row[2] > prev_amount
            expected.append((*row, prev_amount, increase_count))
            prev_amount = row[2]
    assert Counter(
        collect_sorted_rows(
            histories.transform_histories(
                events, ["key"], ORDER_COLUMNS, add_window_columns
            )
        )
    ) == Counter(expected)


def test_aggregates_cover_all_rows_of_a_key(events):
    def aggregate_by_key(df):
        with_size_df = histories.with_key_aggregates(
            df, ["key"], {"size": F.count("*")}
        )
        aggregates = {"total": F.sum("amount"), "most": F.max("size")}
        return histories.reduce_to_least(with_size_df, ["key"], "time", aggregates)

    expected = {
        (*h[0][:2], sum(row[2] for row in h), len(h))
        for h in group_by_key(make_skewed_rows())
    }
    assert Counter(
        collect_sorted_rows(
            histories.transform_histories(
                events, ["key"], ORDER_COLUMNS, aggregate_by_key
            )
        )
    ) == Counter(expected)


def test_splits_all_keys_when_hot_key_limit_is_exceeded(spark):
    session = spark.newSession()
    session.conf.set(histories.ROWS_PER_TASK, "1")
    df = session.range(3300).selectExpr("id % 1100 AS key", "id")
    add_row_number = partial(
        histories.follow, keys=["key"], order=["id"], totals={"n": lit(1)}
    )
    numbered_df = histories.transform_histories(df, ["key"], ["id"], add_row_number)
    assert collect_sorted_rows(numbered_df, "id", "n") == [
        (n, n // 1100 + 1) for n in range(3300)
    ]


def count_rows_per_task(df):
    def count_rows(partitioned_df):
        return partitioned_df.groupBy(spark_partition_id().alias("task"), "key").count()

    return collect_sorted_rows(
        histories.transform_histories(df, ["key"], ["time"], count_rows)
    )


def test_hot_key_with_identical_rows_is_split_across_tasks(cramped_spark):
    duplicates_df = cramped_spark.range(6000, numPartitions=12).selectExpr(
        "0 AS key", "0 AS time"
    )
    assert max(count for _, _, count in count_rows_per_task(duplicates_df)) <= 2500


def test_hot_key_within_row_limit_gets_dedicated_task(spark):
    df = spark.range(200_000).selectExpr(
        "if(id % 4 = 0, -1, id % 997) AS key", "id AS time"
    )
    assert [key for task, key, _ in count_rows_per_task(df) if task == 0] == [-1]


def test_percentiles_are_exact(events):
    histogram_df = events.groupBy("key", "time").count()
    stats_df = describe_histogram(
        histogram_df, ["key"], "time", {"median": 50, "largest": 100}
    )
    expected = {
        (h[0][0], h[(len(h) - 1) // 2][1], h[-1][1])
        for h in group_by_key(make_skewed_rows())
    }
    assert set(collect_sorted_rows(stats_df, "key", "median", "largest")) == expected


def test_task_count_scales_with_number_of_short_histories(cramped_spark):
    for total in (2000, 8000):
        rows_per_task = Counter()
        df = cramped_spark.range(total).selectExpr("id div 4 AS key", "id AS time")
        for task, _, count in count_rows_per_task(df):
            rows_per_task[task] += count
        assert rows_per_task.total() == total
        assert max(rows_per_task.values()) <= 200

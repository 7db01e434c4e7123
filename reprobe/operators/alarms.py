"""Alarm classification for groups of repeated runs.

A *true alarm* has at least two failures and no other result: the repeat reproduced the failure.
A *false alarm* has both failures and passes. *No alarm* has only passes. Column names keep the
misspelling ``alram`` because downstream report consumers depend on it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from reprobe.functions.text import none_blank
from reprobe.operators.histories import (
    is_sliced,
    select_expr,
    with_key_aggregates,
    reduce_to_least,
)
from reprobe.operators.sessions import transform_by_session, retry_groups
from reprobe.settings import DEFAULTS, Settings

REPORTS = ("retry", "retest")
ALARM_CLASSES = ("true", "false", "no")

# These keys exclude the model, so runs of a serial logged under two models are grouped together.
RETEST_KEYS = ("p_n", "testcode", "retest_gid")
RETRY_KEYS = (*RETEST_KEYS, "retry_gid")

GROUP_ORDER = (
    "insp_dt",
    "ipjig",
    "result",
    "error_code",
    "failitem",
    "test_time",
    "test_name",
    "model",
)

GROUP_COLUMNS = (
    "model",
    "test_name",
    "insp_dt",
    "ipjig",
    "first_failitem",
    "is_true_alram",
    "is_false_alram",
    "is_no_alram",
    "is_changed_ipjig",
    "test_num",
    "test_time_sum",
)

# Per-group aggregates. The aggregation state has a fixed size, regardless of group size.
_GROUP_AGGREGATES = {
    "row_count": "count(*)",
    "test_num": "count(run.result)",
    "pass_count": "count_if(run.result = 'PASS')",
    "fail_count": "count_if(run.result = 'FAIL')",
    "test_time_sum": "sum(run.test_time)",
    "least_ipjig": "min(run.ipjig)",
    "greatest_ipjig": "max(run.ipjig)",
    # The struct distinguishes a failure with a null item from a run that didn't fail.
    "least_item": "min(if(run.result = 'FAIL', struct(run.failitem), NULL))",
    "greatest_item": "max(if(run.result = 'FAIL', struct(run.failitem), NULL))",
}

# SQL predicates for the two alarm types, based on a group's counts.
IS_TRUE_ALARM = "fail_count > 1 AND fail_count = test_num"
IS_FALSE_ALARM = "fail_count > 0 AND pass_count > 0"


def judge_groups(
    numbered: DataFrame, keys: Sequence[str], keep: Sequence[str] = (), **more: str
) -> DataFrame:
    """Aggregate a subset of numbered runs to one row per group, including unclassified groups.

    In addition to :data:`GROUP_COLUMNS`, each row has the group's ``first`` run (with the ``keep``
    columns), ``row_count``, ``pass_count``, ``fail_count`` and ``is_same_item``, which is true if
    all failures have the first run's fail item. ``more`` adds aggregates over the ``run`` column.
    """
    runs = select_expr(
        numbered, *keys, f"struct({', '.join((*GROUP_ORDER, *keep))}) AS run"
    )
    aggregates = {name: expr(sql) for name, sql in (_GROUP_AGGREGATES | more).items()}
    all_passed = "pass_count > 0 AND pass_count = test_num"
    return reduce_to_least(runs, keys, "run", aggregates).selectExpr(
        *keys,
        "run AS first",
        *(f"run.{name}" for name in ("model", "test_name", "insp_dt", "ipjig")),
        # Groups with only passes use the station's test code as their fail item.
        f"if({all_passed}, testcode, run.failitem) AS first_failitem",
        f"{IS_TRUE_ALARM} AS is_true_alram",
        f"{IS_FALSE_ALARM} AS is_false_alram",
        f"{all_passed} AS is_no_alram",
        "least_ipjig != greatest_ipjig AS is_changed_ipjig",
        "least_item <=> greatest_item AND least_item.failitem <=> run.failitem AS is_same_item",
        "row_count",
        "test_num",
        "pass_count",
        "fail_count",
        "test_time_sum",
        *more,
    )


def select_group_columns(groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the output columns of aggregated groups: ``keys`` and :data:`GROUP_COLUMNS`."""
    return groups.select(*keys, *GROUP_COLUMNS).withColumn(
        "test_num", expr("int(test_num)")
    )


def is_alarm() -> Column:
    """Return a predicate for groups that are a true or a false alarm."""
    return col("is_true_alram") | col("is_false_alram")


def is_classified() -> Column:
    """Return a predicate for groups in any of the three classes; a single failure is in none."""
    return is_alarm() | col("is_no_alram")


def class_counts() -> list[Column]:
    """Return aggregates that count ``true_alarms``, ``false_alarms`` and ``no_alarms``."""
    return [
        count_if(f"is_{kind}_alram").alias(f"{kind}_alarms") for kind in ALARM_CLASSES
    ]


def named_alarms(groups: DataFrame) -> DataFrame:
    """Filter to true and false alarms whose first run has a non-blank fail item."""
    return groups.filter(is_alarm() & none_blank("first_failitem"))


def alarm_counts() -> list[Column]:
    """Return aggregates over alarm rows that count all ``alarms`` and ``true_alarms``."""
    return [count("*").alias("alarms"), count_if("is_true_alram").alias("true_alarms")]


def classify_retry_groups(
    runs: DataFrame, settings: Settings = DEFAULTS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Return all retry groups of sequenced runs, aggregated by :func:`judge_groups`."""
    classify = partial(judge_groups, keys=RETRY_KEYS, keep=keep)
    return retry_groups(runs, settings, classify, keep=keep)


def classify_retries(
    runs: DataFrame, settings: Settings = DEFAULTS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Return the retry groups of sequenced runs that are classified as true, false or no alarm."""
    return classify_retry_groups(runs, settings, keep).filter(is_classified())


def find_retry_alarms(runs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return retry groups that are true or false alarms. Cheaper than classifying all groups."""
    classify = partial(judge_groups, keys=RETRY_KEYS)
    return retry_groups(runs, settings, classify, failures_only=True).filter(is_alarm())


def classify_retests(runs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Classify retest groups: all of a serial's runs at one station within one session."""
    classify = partial(judge_groups, keys=RETEST_KEYS)
    return transform_by_session(runs, settings, classify).filter(is_classified())


def _aggregate_both_levels(numbered: DataFrame) -> DataFrame:
    """Aggregate runs by retry group and, with a null ``retry_gid``, by session.

    Most sessions have a single retry group per station. In unsliced histories, these are
    aggregated once and emitted for both reports.
    """
    if is_sliced(numbered):
        flagged_df = numbered.withColumn("is_split", lit(True))
    else:
        flagged_df = with_key_aggregates(
            numbered, RETEST_KEYS, {"is_split": F.max(col("retry_gid") > 0)}
        )
    input_gids = expr("explode(if(is_split, array(NULL, retry_gid), array(retry_gid)))")
    output_gids = expr(
        "explode(if(is_split, array(retry_gid), array(NULL, retry_gid)))"
    )
    report = when(col("retry_gid").isNull(), "retest").otherwise("retry")
    return (
        judge_groups(
            flagged_df.withColumn("retry_gid", input_gids), [*RETRY_KEYS, "is_split"]
        )
        .withColumn("retry_gid", output_gids)
        .withColumn("report", report)
        .drop("is_split")
    )


def classify_both_levels(runs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Classify retry and retest groups in a single shuffle; ``report`` identifies the level."""
    return retry_groups(runs, settings, _aggregate_both_levels).filter(is_classified())


def find_retry_and_retest_alarms(
    runs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the true and false alarms at both levels; ``report`` identifies the level."""
    return retry_groups(
        runs, settings, _aggregate_both_levels, failures_only=True
    ).filter(is_alarm())

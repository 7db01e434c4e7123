"""Root cause analysis that attributes a rise in false alarms to a few dimension combinations.

The earlier part of the window is the baseline for each model, station, jig and item. In the recent
part, each combination's false alarms are scored against that baseline. Each iteration selects the
combinations that best explain their own false alarms and subtracts their excess from the data,
until no candidate reaches the minimum score. A fault is therefore reported once, at the right
granularity, rather than again for its line, station and day.

Subtracting false alarms can only lower scores, so all combinations are enumerated just once. Later
iterations work on pairs of ids: the remaining candidates and the cells they cover.
"""

from collections.abc import Iterator
from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from reprobe.functions.runs import STATION_KEY
from reprobe.functions.text import normalize_items
from reprobe.functions.times import timestamp_lit, work_day
from reprobe.operators.ranking import rank_within
from reprobe.sources.workspace import (
    materialize,
    materialize_table,
    empty_dataframe,
    build_bloom_filter,
)

UNKNOWN = "(unknown)"

_CELL_KEY = ("model", "testcode", "maker", "line_code", "ipjig", "work_day")
_DIMENSIONS = (*_CELL_KEY, "item")
_CAUSE_SCHEMA = (
    "model string, testcode string, maker string, line_code string, ipjig string, "
    "work_day date, item string, group_count bigint, false_alarms double, expected_false double, "
    "excess_false double, score double"
)

# Prior strength: at this many false alarms, a jig's history has the same weight as its station's.
_JIG_PRIOR = 10.0

# Log-likelihood penalty for each non-null dimension of a cause.
_DIMENSION_PENALTY = 3.0


def _grouping_sets() -> list[list[str]]:
    """Return the grouping sets to search. Maker, line and jig nest; a jig implies its station."""
    locations = [[], ["maker"], ["line_code"]]
    locations += [["testcode", *equipment] for equipment in (*locations, ["ipjig"])]
    return [
        a + b + c for a, b, c in product([[], ["model"]], locations, [[], ["work_day"]])
    ]


def _aggregate_cells(groups: DataFrame, lines: DataFrame, since: datetime) -> DataFrame:
    """Count retry groups and false alarms per cell. Only false alarms have an ``item``."""
    is_false_alarm = col("is_false_alram")
    item = when(
        is_false_alarm, coalesce(normalize_items("first_failitem"), lit(UNKNOWN))
    )
    return (
        groups.groupBy(
            *STATION_KEY,
            "ipjig",
            col("first.line_code").alias("line_code"),
            work_day().alias("work_day"),
            item.alias("item"),
            (col("insp_dt") >= timestamp_lit(since)).alias("is_recent"),
        )
        .agg(
            count("*").alias("groups"),
            count_if(is_false_alarm).cast("double").alias("seen"),
        )
        .join(lines.select("line_code", "maker"), "line_code", "left")
        .fillna(UNKNOWN, subset=["line_code", "maker"])
    )


def _with_expected_counts(
    recent: DataFrame, baseline: DataFrame, baseline_rate: float
) -> DataFrame:
    """Add each cell's ``expected`` false alarms and each item's baseline ``share`` of them."""
    station_rate = expr(
        f"(sum(seen) + 1) / (sum(groups) + {1 / baseline_rate}D) AS rate"
    )
    stations = baseline.groupBy(*STATION_KEY).agg(station_rate)
    factor = expr(
        f"(sum(seen) + {_JIG_PRIOR}) / (sum(groups * rate) + {_JIG_PRIOR}) AS factor"
    )
    jigs = (
        baseline.join(stations, list(STATION_KEY))
        .groupBy("testcode", "ipjig")
        .agg(factor)
    )
    item_totals = baseline.groupBy("testcode", "item").agg(
        F.sum("seen").alias("of_item")
    )
    station_totals = baseline.groupBy("testcode").agg(F.sum("seen").alias("of_station"))
    return (
        recent.join(stations, list(STATION_KEY), "left")
        .join(jigs, ["testcode", "ipjig"], "left")
        .join(item_totals, ["testcode", "item"], "left")
        .join(station_totals, "testcode", "left")
        .fillna(
            {"rate": baseline_rate, "factor": 1.0, "of_item": 0.0, "of_station": 0.0}
        )
        .selectExpr(
            *_CELL_KEY,
            "item",
            "groups",
            "seen",
            "groups * rate * factor AS expected",
            "(of_item + 1) / (of_station + 1) AS share",
        )
    )


def _candidates(cells: DataFrame, min_score: float) -> DataFrame:
    """Return each ``cause`` whose penalised Poisson log-likelihood ratio reaches ``min_score``."""
    sum_columns = ("groups", "seen", "expected")
    cell_window = Window.partitionBy(*_CELL_KEY)
    by_item = (
        cells.groupingSets(
            [[*names, "item"] for names in _grouping_sets()], *_CELL_KEY, "item"
        )
        .agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            F.max("share").alias("share"),
        )
        .withColumns(
            {f"all_{name}": F.sum(name).over(cell_window) for name in sum_columns}
        )
    )
    # Each group yields a candidate across all items, plus one per item if it specifies a station.
    candidates = by_item.selectExpr(
        *_CELL_KEY,
        "all_groups",
        "stack(2, NULL, all_seen, all_expected, item, seen, all_expected * share) AS (item, o, e)",
    ).filter("o > e AND (item IS NULL OR testcode IS NOT NULL)")
    metrics = candidates.selectExpr(
        f"struct({', '.join(_DIMENSIONS)}) AS cause",
        "all_groups AS group_count",
        "o AS false_alarms",
        "e AS expected_false",
    )
    # Assign ids in cause order, so breaking ties by id is the same as breaking them by cause.
    ordered = _score_causes(metrics, min_score).distinct().orderBy("cause")
    return ordered.withColumn("cause_id", monotonically_increasing_id())


def _score_causes(causes: DataFrame, min_score: float) -> DataFrame:
    """Add ``excess_false`` and ``score``, keeping only the causes that reach ``min_score``."""
    o, e = "false_alarms", "expected_false"
    dimension_count = " + ".join(
        f"int(cause.{name} IS NOT NULL)" for name in _DIMENSIONS
    )
    score = f"{o} * ln({o} / {e}) - ({o} - {e}) - {_DIMENSION_PENALTY} * ({dimension_count})"
    return (
        causes.filter(f"{o} > {e}")
        .withColumns({"excess_false": expr(f"{o} - {e}"), "score": expr(score)})
        .filter(col("score") >= min_score)
    )


def _match_cells_to_candidates(cells: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join each ``cell`` with false alarms to its covering candidates, at most one per ``kind``."""

    def build_cause_expr(names: list[str]) -> str:
        fields = (
            f"if({name in names}, {name}, NULL) AS {name}" for name in _DIMENSIONS
        )
        return f"struct({', '.join(fields)})"

    groupings = _grouping_sets()
    groupings += [[*names, "item"] for names in groupings if "testcode" in names]
    return (
        cells.filter("seen > 0")
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(map(build_cause_expr, groupings))})) AS (kind, cause)",
        )
        .transform(build_bloom_filter(candidates.select("cause")))
        .join(candidates, "cause")
        .select("cell", "seen", "kind", "cause_id")
    )


def _allocate_scores(coverage: DataFrame, candidates: DataFrame) -> DataFrame:
    """Allocate each candidate's score to its cells in proportion to false alarms, as ``claim``."""
    allocation = "score * seen / false_alarms AS claim"
    return coverage.join(candidates, "cause_id").selectExpr(
        *coverage.columns, "score", allocation
    )


def _winners(claims: DataFrame) -> DataFrame:
    """Return the causes that rank first in all their cells, so no two share a false alarm.

    Causes are ranked by their score relative to the highest score that any grouping set allocates
    to the same false alarms. Twenty worn jigs therefore outrank their station, even though the
    station scores higher than any one of them.
    """
    cell_window = Window.partitionBy("cell")
    allocations = collect_list(struct("kind", "claim")).alias("all")
    best_scores = (
        claims.groupBy("cell")
        .agg(collect_list("cause_id").alias("causes"), allocations)
        .select(explode("causes").alias("cause_id"), "all")
        .select("cause_id", inline("all"))
        .groupBy("cause_id", "kind")
        .agg(F.sum("claim").alias("claimed"))
        .groupBy("cause_id")
        .agg(F.max("claimed").alias("best"))
    )
    rank_key = expr(
        "struct(round(score / best, 6) AS share, round(score, 6) AS score, cause_id)"
    )
    return (
        claims.join(best_scores, "cause_id")
        .withColumn("leads", rank_key == F.max(rank_key).over(cell_window))
        .groupBy("cause_id")
        .agg(bool_and("leads").alias("wins"))
        .filter("wins")
    )


def _discount_explained_alarms(claims: DataFrame, causes: DataFrame) -> DataFrame:
    """Scale the false alarms covered by ``causes`` down to their expected counts."""
    scale = col("expected_false") / col("false_alarms")
    covered = claims.join(causes, "cause_id").select("cell", scale.alias("rest"))
    remaining = "seen * coalesce(rest, 1) AS seen"
    return claims.join(covered, "cell", "left").selectExpr(
        "cell", remaining, "kind", "cause_id"
    )


def _iter_cause_batches(cells: DataFrame, min_score: float) -> Iterator[DataFrame]:
    """Yield the causes selected in each iteration until no candidates remain."""
    candidates = materialize_table(_candidates(cells, min_score), "candidates")
    coverage = _match_cells_to_candidates(cells, candidates)
    while not candidates.isEmpty():
        claims = materialize_table(_allocate_scores(coverage, candidates), "claims")
        causes = materialize(candidates.join(_winners(claims), "cause_id", "semi"))
        yield causes.select("cause.*", "*")
        coverage = materialize_table(
            _discount_explained_alarms(claims, causes), "covers"
        )
        unexplained = coverage.groupBy("cause_id").agg(
            F.sum("seen").alias("false_alarms")
        )
        rescored = _score_causes(
            candidates.drop("false_alarms").join(unexplained, "cause_id"), min_score
        )
        candidates = materialize_table(rescored, "candidates")


def find_false_alarm_root_causes(
    groups: DataFrame, lines: DataFrame, since: datetime, min_score: float = 5.0
) -> DataFrame:
    """Return the causes of excess false alarms from ``since`` onward, ranked by score.

    ``groups`` are classified retry groups that include ``line_code``. Only causes that reach
    ``min_score`` are returned, and a null dimension means "any". ``false_alarms`` excludes those
    explained in earlier iterations, so ``excess_false`` is additive across rows. The result is
    empty if there is no increase or no baseline data.
    """
    if min_score <= 0:
        raise ValueError("min_score must be positive")
    cells = materialize(_aggregate_cells(groups, lines, since))
    baseline = cells.filter("NOT is_recent")
    baseline_rate = baseline.selectExpr("(sum(seen) + 1) / (sum(groups) + 1)").first()[
        0
    ]
    all_causes = empty_dataframe(groups.sparkSession, _CAUSE_SCHEMA)
    if baseline_rate is not None:
        cells = _with_expected_counts(
            cells.filter("is_recent"), baseline, baseline_rate
        )
        cells = cells.withColumn("cell", monotonically_increasing_id())
        for causes in _iter_cause_batches(materialize_table(cells, "cells"), min_score):
            all_causes = all_causes.union(causes.select(*all_causes.columns))
    order = [desc("score"), *_DIMENSIONS]
    ranked = rank_within(
        all_causes.withColumn("all", lit(0)), ["all"], order, "excess_false"
    )
    return ranked.selectExpr("int(position) AS cause_rank", *all_causes.columns)

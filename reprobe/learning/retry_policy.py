"""Learn the best action after a failure: retry in place, move to another jig, or send to repair.

This is a small Markov decision process. The state is the failing item and the number of consecutive
failures, and each action's pass probability is estimated from the logged attempts. Backward
induction from the last allowed failure finds the lowest-cost action for each state. The log is
observational: where operators moved only promising units, selection bias favours moving.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    least,
    lit,
    sequence,
    struct,
    when,
)

from reprobe.functions.runs import is_pass
from reprobe.functions.text import none_blank, parse_item_names
from reprobe.settings import DEFAULTS, Settings
from reprobe.sources.workspace import prepare_lookup, materialize

_ITEM_KEY = ["testcode", "item"]
_STATE_ACTION_KEY = ["failures", "moves"]

# Prior weight of a pooled estimate, as a pseudo-count of attempts.
_PRIOR_ATTEMPTS = 20


def _count_retries(attempts_df: DataFrame, settings: Settings) -> DataFrame:
    """Count retries and passes per failing-item text, state-action pair and duration in seconds.

    Durations are rounded, and failure counts are capped at ``max_retries``, the policy's last state.
    """
    failures = least(col("attempt") - 1, lit(settings.max_retries)).cast("int")
    return (
        attempts_df.filter("earlier_passes = 0 AND attempt > 1")
        .groupBy(
            "testcode",
            "pre_failitem",
            failures.alias("failures"),
            (col("ipjig") != col("pre_ipjig")).alias("moves"),
            when(col("test_time") > 0, F.round("test_time")).alias("seconds"),
        )
        .agg(count("*").alias("repeats"), count_if(is_pass()).alias("passes"))
    )


def _aggregate_by_item(counts_df: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate counts for every item and state-action pair. Missing items are keyed as ``''``."""
    item_names = when(none_blank("pre_failitem"), parse_item_names("pre_failitem"))
    observed_df = (
        counts_df.withColumn("item", explode_outer(item_names))
        .fillna({"item": ""})
        .groupBy(*_ITEM_KEY, *_STATE_ACTION_KEY)
        .agg(F.sum("repeats").alias("repeats"), F.sum("passes").alias("passes"))
    )
    return (
        observed_df.select(*_ITEM_KEY)
        .distinct()
        .withColumn("failures", explode(sequence(lit(1), lit(settings.max_retries))))
        .withColumn("moves", explode(lit([False, True])))
        .join(observed_df, [*_ITEM_KEY, *_STATE_ACTION_KEY], "left")
    )


def _estimate_pass_probabilities(counts_df: DataFrame, settings: Settings) -> DataFrame:
    """Estimate each item's pass ``chance`` for every state-action pair, including unobserved ones.

    The prior is the station's pass rate for the pair, scaled by the item's observed-to-expected
    pass ratio across all pairs. It is then updated with the item's own attempts for that pair.
    """
    stations_df = counts_df.groupBy("testcode").agg(
        expr("(sum(passes) + 1) / (sum(repeats) + 2) AS station_chance"),
        expr("coalesce(percentile(seconds, 0.5, repeats), 0) AS run_seconds"),
    )
    state_actions_df = counts_df.groupBy("testcode", *_STATE_ACTION_KEY).agg(
        F.sum("repeats").alias("all_repeats"), F.sum("passes").alias("all_passes")
    )
    weight = _PRIOR_ATTEMPTS
    item_window = Window.partitionBy(*_ITEM_KEY)
    pooled_rate = expr(
        f"(all_passes + {weight} * station_chance) / (all_repeats + {weight})"
    )
    item_factor = (F.sum("passes").over(item_window) + 1) / (
        F.sum(col("repeats") * pooled_rate).over(item_window) + 1
    )
    return (
        _aggregate_by_item(counts_df, settings)
        .join(
            prepare_lookup(state_actions_df), ["testcode", *_STATE_ACTION_KEY], "left"
        )
        .join(prepare_lookup(stations_df), "testcode")
        .fillna(0, subset=["repeats", "passes", "all_repeats", "all_passes"])
        .withColumn("prior", least(pooled_rate * item_factor, lit(1.0)))
        .withColumn(
            "chance", expr(f"(passes + {weight} * prior) / (repeats + {weight})")
        )
    )


def learn_retry_policy(
    attempts_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the lowest-cost ``action`` per station, item and failure count.

    ``expected_seconds`` is the expected cost of following the policy from that state, and
    ``saved_seconds`` is the saving over a baseline of retrying in place until retries are exhausted.
    A run costs its station's median test time; the other costs come from ``settings``.
    """
    states_df = (
        _estimate_pass_probabilities(
            materialize(_count_retries(attempts_df, settings)), settings
        )
        .groupBy(*_ITEM_KEY, "run_seconds", "failures")
        .agg(
            F.sum("repeats").alias("repeats"),
            expr("max(if(moves, NULL, chance)) AS stay_chance"),
            expr("max(if(moves, chance, NULL)) AS move_chance"),
        )
    )
    run_cost = col("run_seconds")
    repair_cost = lit(float(settings.repair_seconds))

    def apply_bellman_update(next_value: Column, state: Column) -> Column:
        retry_cost = run_cost + (1 - state["stay_chance"]) * next_value["best"]
        move_cost = (
            run_cost
            + settings.move_seconds
            + (1 - state["move_chance"]) * next_value["best"]
        )
        min_cost = least(repair_cost, retry_cost, move_cost)
        action = (
            when(min_cost == repair_cost, "repair")
            .when(min_cost == retry_cost, "retry")
            .otherwise("move")
        )
        baseline_cost = run_cost + (1 - state["stay_chance"]) * next_value["habit"]
        return struct(
            action.alias("action"), min_cost.alias("best"), baseline_cost.alias("habit")
        )

    backward_window = Window.partitionBy(*_ITEM_KEY).orderBy(desc("failures"))
    remaining_states = collect_list(struct("stay_chance", "move_chance")).over(
        backward_window
    )
    terminal_value = struct(
        lit("repair").alias("action"),
        repair_cost.alias("best"),
        repair_cost.alias("habit"),
    )
    return (
        states_df.withColumn("ahead", remaining_states)
        .withColumn("plan", aggregate("ahead", terminal_value, apply_bellman_update))
        .selectExpr(
            *_ITEM_KEY,
            "failures",
            "repeats",
            "run_seconds",
            "stay_chance",
            "move_chance",
            "plan.action",
            "plan.best AS expected_seconds",
            "plan.habit - plan.best AS saved_seconds",
        )
    )

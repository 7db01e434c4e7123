"""Predict a unit's remaining runs with a Markov chain over its model's stations and results."""

from pyspark.sql import DataFrame

from reprobe.functions.runs import (
    STATION_KEY,
    UNIT_KEY_SERIAL_FIRST,
    event_order,
    is_verdict,
)
from reprobe.functions.text import none_blank
from reprobe.learning.solvers import absorb_chain
from reprobe.operators.histories import follow, transform_histories

_OUTPUT_SCHEMA = (
    "model string, testcode string, result string, "
    "verdict_count bigint, remaining_runs double, pass_chance double"
)


def expected_remaining_runs(runs_df: DataFrame) -> DataFrame:
    """Estimate remaining verdicts and final pass probability per model, station and result.

    Spark counts the state transitions. A model has two states per station regardless of log size,
    so its chain is solved exactly in a single task, including rework loops of any length.
    """
    keys = UNIT_KEY_SERIAL_FIRST
    order = event_order("result")
    lag_cols = {"pre_testcode": "testcode", "pre_result": "result"}
    verdicts_df = runs_df.where(is_verdict() & none_blank(*STATION_KEY)).select(
        *keys, *order
    )
    transitions_df = transform_histories(
        verdicts_df, keys, order, lambda df: follow(df, keys, order, lag_cols)
    )
    counts_df = transitions_df.groupBy(*STATION_KEY, "result", *lag_cols).count()
    return counts_df.groupBy("model").applyInPandas(absorb_chain, _OUTPUT_SCHEMA)

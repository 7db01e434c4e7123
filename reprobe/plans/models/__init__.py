"""Model-fitting queries. Predictive models are fit only on the window's training period."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from reprobe.learning import (
    chances,
    durations,
    forecast,
    jig_clusters,
    jig_effects,
    markov,
    retry_policy,
    root_causes,
    smoothing,
)
from reprobe.operators.alarms import classify_retries
from reprobe.plans import inputs
from reprobe.settings import DEFAULTS, Settings
from reprobe.sources.tables import read_lines


def expected_remaining_runs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the remaining runs and final pass probability from each station and result."""
    return markov.expected_remaining_runs(inputs.runs(spark, data_dir, settings))


def jig_and_lot_effects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each jig's effect on the failure rate, controlling for lot quality."""
    return jig_effects.estimate_jig_and_lot_effects(
        inputs.runs(spark, data_dir, settings)
    )


def reproduction_classifier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict, as of each holdout alarm's first run, the probability that a retry reproduces it."""
    alarms_df = inputs.load_retry_alarms(spark, data_dir, settings)
    return chances.predict_reproduction_probabilities(alarms_df, settings.training_end)


def retest_risk_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each holdout unit's retest risk after its first five runs."""
    sequenced_df = inputs.load_sequenced_runs(spark, data_dir, settings)
    return chances.predict_retest_risk(sequenced_df, settings.training_end, settings)


def smoothed_reproduction_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Smooth the reproduction rates of rare items by shrinking them towards the station rate."""
    return smoothing.smoothed_reproduction_rates(
        inputs.load_retry_alarms(spark, data_dir, settings)
    )


def test_time_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the expected duration of passed holdout runs and of those with no test time."""
    runs_df = inputs.runs(spark, data_dir, settings)
    return durations.predict_durations(runs_df, settings.training_end)


def jig_behaviour_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster jigs by alarm pattern so that maintenance can be planned by failure mode."""
    return jig_clusters.cluster_jigs_by_behaviour(
        inputs.load_classified_retry_groups(spark, data_dir, settings)
    )


def retry_load_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each line's daily retries in the window's last week from the preceding days."""
    forecast_start = settings.end_duration.date() - timedelta(days=7)
    return forecast.forecast_retry_load(
        inputs.runs(spark, data_dir, settings), forecast_start, settings
    )


def false_alarm_root_causes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the main factors that explain excess false alarms after the training period."""
    groups_df = classify_retries(
        inputs.load_sequenced_runs(spark, data_dir, settings), settings, ("line_code",)
    )
    lines_df = read_lines(spark, data_dir)
    return root_causes.find_false_alarm_root_causes(
        groups_df, lines_df, settings.training_end
    )


def retry_policy_learning(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Learn a policy per failing item: retry in place, move to another jig or send to repair."""
    return retry_policy.learn_retry_policy(
        inputs.attempts(spark, data_dir, settings), settings
    )

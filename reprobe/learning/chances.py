"""Predict alarm and unit outcomes from features that are available early."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from reprobe.functions.runs import UNIT_KEY, UNIT_KEY_SERIAL_FIRST, failed
from reprobe.functions.text import normalize_items
from reprobe.functions.times import timestamp_lit
from reprobe.operators import sessions
from reprobe.operators.alarms import RETRY_KEYS, is_alarm
from reprobe.operators.histories import group_by
from reprobe.settings import DEFAULTS, Settings
from reprobe.sources.workspace import materialize

_NUM_HASHED_FEATURES = 2**15
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 5000


def predict_probability(
    examples_df: DataFrame,
    is_training: Column,
    feature_crosses: Sequence[Sequence[str]],
    label: str,
) -> DataFrame:
    """Fit a logistic regression on the training rows and score the rest in a ``chance`` column.

    Each feature cross combines columns into one categorical feature. Feature hashing needs no
    vocabulary, and a standard normal prior limits the effect of rare and unseen categories.
    Duplicate examples are fitted as one weighted row. With fewer than two label classes, every row
    gets the smoothed positive rate of the training set, which is 0.5 if that set is empty.

    Raises:
        RuntimeError: if the fit does not converge.
    """
    feature_cols = {
        f"_trait_{i}": struct(*cols).cast("string")
        for i, cols in enumerate(feature_crosses)
    }
    examples_df = materialize(examples_df).withColumns(feature_cols)
    training_df = materialize(
        examples_df.filter(is_training)
        .groupBy(*feature_cols, col(label).cast("double").alias("label"))
        .count()
    )
    total, positives = (
        n or 0
        for n in training_df.selectExpr("sum(count)", "sum(count * label)").first()
    )
    inference_df = examples_df.filter(~is_training)
    if positives in (0, total):
        return inference_df.withColumn("chance", lit((positives + 0.5) / (total + 1)))

    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=list(feature_cols),
        outputCol="features",
    )
    model = LogisticRegression(
        weightCol="count",
        regParam=1 / total,
        standardization=False,
        tol=_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
    ).fit(hasher.transform(training_df))
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"the fit of {label} has not settled after {_MAX_ITERATIONS} iterations"
        )
    scored_df = model.transform(hasher.transform(inference_df))
    return scored_df.withColumn("chance", vector_to_array(col("probability"))[1])


def predict_reproduction_probabilities(
    groups_df: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the true-alarm probability of each alarm from ``cutoff`` on, using its first run."""
    alarms_df = groups_df.filter(is_alarm()).select(
        *RETRY_KEYS,
        "model",
        "insp_dt",
        "ipjig",
        "first.result",
        "first.error_code",
        normalize_items("first_failitem").alias("item"),
        (col("retest_gid") > 0).alias("is_retest"),
        (col("retry_gid") > 0).alias("is_later_group"),
        # Only check pieces exceed this threshold; production units never do.
        (col("retest_gid") + col("retry_gid") > 10).alias("is_long_history"),
        "is_true_alram",
    )
    feature_crosses = (
        ["testcode", "item"],
        ["model"],
        ["ipjig"],
        ["result", "error_code"],
        ["is_retest", "is_later_group", "is_long_history"],
    )
    scored_df = predict_probability(
        alarms_df,
        col("insp_dt") < timestamp_lit(cutoff),
        feature_crosses,
        "is_true_alram",
    )
    return scored_df.selectExpr(
        *RETRY_KEYS, "model", "is_true_alram", "chance AS true_chance"
    )


def predict_retest_risk(
    sequenced_df: DataFrame,
    cutoff: datetime,
    settings: Settings = DEFAULTS,
    observed_runs: int = 5,
) -> DataFrame:
    """Predict retest risk after the first ``observed_runs`` of units started from ``cutoff`` on."""
    is_observed = col("run_no") <= observed_runs
    is_retest_start = sessions.starts_retest(settings.retest_gap_seconds)
    state = struct("testcode", "result", "pre_result", "error_code", "failitem")

    def build_unit_features(df: DataFrame) -> DataFrame:
        history_df = sessions.with_unit_history(
            df, {"pre_result": "result"}, {"run_no": lit(1)}
        )
        return group_by(history_df, *UNIT_KEY_SERIAL_FIRST).agg(
            F.min("insp_dt").alias("began_at"),
            F.max(when(col("run_no") == observed_runs, state)).alias("state"),
            count_if(is_observed & failed()).alias("failures"),
            (count_if(is_observed & is_retest_start) > 0).alias("was_retested"),
            (count_if(~is_observed & is_retest_start) > 0).alias("needs_retest"),
        )

    units_df = (
        sessions.transform_by_serial(
            sessions.prune_run_columns(sequenced_df, "failitem"), build_unit_features
        )
        .filter(col("state").isNotNull())
        .select("*", "state.*", normalize_items("state.failitem").alias("item"))
        .drop("state", "failitem")
    )
    feature_crosses = (
        ["model"],
        ["failures"],
        ["was_retested"],
        ["result"],
        ["result", "pre_result"],
        ["result", "error_code"],
        ["testcode", "item"],
    )
    scored_df = predict_probability(
        units_df,
        col("began_at") < timestamp_lit(cutoff),
        feature_crosses,
        "needs_retest",
    )
    return scored_df.selectExpr(*UNIT_KEY, "needs_retest", "chance AS risk")

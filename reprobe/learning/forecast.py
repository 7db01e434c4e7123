"""Forecast daily retry counts per production line."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from reprobe.functions.stats import sum_if
from reprobe.functions.text import none_blank
from reprobe.functions.times import WORK_DAY_OFFSET, work_day
from reprobe.settings import DEFAULTS, Settings, SettingsError

# Prior weight of the factory-wide weekly seasonality, in days of a line's own history.
_SEASONALITY_DAYS = 12


def _build_line_histories(
    daily_df: DataFrame, training_days: list[date], horizon: list[date]
) -> DataFrame:
    """Return actual, total training and same-weekday training retries per line and forecast day."""
    day, retries = col("day"), col("count")
    day_structs = []
    for target_day in horizon:
        same_weekdays = [
            d for d in training_days if d.weekday() == target_day.weekday()
        ]
        day_structs.append(
            struct(
                lit(target_day).alias("work_day"),
                sum_if(day == target_day, retries).alias("actual_retries"),
                sum_if(day.isin(same_weekdays), retries).alias("alike"),
                lit(len(same_weekdays)).alias("alike_days"),
            )
        )
    return (
        daily_df.groupBy("line_code")
        .agg(
            sum_if(day < horizon[0], retries).alias("trained"),
            array(*day_structs).alias("days"),
        )
        .filter("trained > 0")
        .select("line_code", "trained", inline("days"))
    )


def forecast_retry_load(
    runs_df: DataFrame,
    first_day: date,
    settings: Settings = DEFAULTS,
    horizon_days: int = 7,
) -> DataFrame:
    """Return each line's forecast and actual retries for the work days from ``first_day`` on.

    Earlier work days in the window are used for training. A line's forecast is its own weekday
    mean, shrunk towards its share of the factory-wide mean for that weekday.
    """
    training_start = (
        settings.start_duration - timedelta(seconds=WORK_DAY_OFFSET)
    ).date()
    training_days = [
        training_start + timedelta(days=n)
        for n in range((first_day - training_start).days)
    ]
    if len(training_days) < 7:
        raise SettingsError(
            "the window leaves the forecast less than a week to learn from"
        )
    daily_df = (
        runs_df.filter(
            (col("error_code") == settings.retry_code) & none_blank("line_code")
        )
        .groupBy("line_code", work_day().alias("day"))
        .count()
    )
    day_window = Window.partitionBy("work_day")
    line_share = col("trained") / F.sum("trained").over(day_window)
    seasonal_prior = line_share * F.sum("alike").over(day_window) / col("alike_days")
    forecast = (col("alike") + _SEASONALITY_DAYS * seasonal_prior) / (
        col("alike_days") + _SEASONALITY_DAYS
    )
    horizon = [first_day + timedelta(days=n) for n in range(horizon_days)]
    return _build_line_histories(daily_df, training_days, horizon).select(
        "line_code", "work_day", "actual_retries", forecast.alias("forecast_retries")
    )

"""Weekly review of skip rules, with a register of each rule's validity period.

The true-alarm rate threshold for granting a rule is higher than the one for withdrawing it. This
hysteresis keeps an item near the threshold from flapping between weeks.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from reprobe.functions.runs import ITEM_KEY
from reprobe.functions.times import WORK_DAY_OFFSET, timestamp_lit, work_day
from reprobe.operators.alarms import alarm_counts, named_alarms
from reprobe.settings import DEFAULTS, Settings
from reprobe.sources.batch_tables import KeyedTable
from reprobe.sources.report_csv import write_csv_folder
from reprobe.sources.workspace import materialize

_ITEM_KEY = ["report", *ITEM_KEY]
_RULE_KEY = [*_ITEM_KEY, "rule_no"]
_COUNT_COLUMNS = ("alarms", "true_alarms")
_REGISTER_SCHEMA = (
    "report string, model string, testcode string, first_failitem string, rule_no int, "
    "valid_from timestamp, valid_to timestamp, alarms bigint, true_alarms bigint"
)


def review_times(settings: Settings = DEFAULTS) -> list[datetime]:
    """Return Monday work day starts after the window's start, through the first after its end."""
    start = settings.start_duration
    week = timedelta(weeks=1)
    monday = datetime.combine(start.date() - timedelta(days=start.weekday()), time())
    week_start = monday + timedelta(seconds=WORK_DAY_OFFSET)
    reviews = [week_start if week_start > start else week_start + week]
    while reviews[-1] <= settings.end_duration:
        reviews.append(reviews[-1] + week)
    return reviews


def _compute_rule_changes(
    register_df: DataFrame,
    daily_df: DataFrame,
    review_time: datetime,
    settings: Settings,
) -> DataFrame:
    """Return the register rows to upsert for the rules a review grants or withdraws."""
    first_day, last_day = (
        review_time.date() - timedelta(days=offset)
        for offset in (settings.review_days, 1)
    )
    eligible_df = (
        daily_df.filter(col("work_day").between(first_day, last_day))
        .groupBy(*_ITEM_KEY)
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .filter(col("alarms") >= settings.review_min_alarms)
    )
    rule_counts_df = register_df.groupBy(*_ITEM_KEY).agg(
        count("*").alias("rules"), count("valid_to").alias("withdrawn")
    )
    granted_df = (
        eligible_df.filter(f"100 * true_alarms >= {settings.grant_percent:d} * alarms")
        .join(rule_counts_df, _ITEM_KEY, "left")
        .filter("rules <=> withdrawn")
        .selectExpr(
            *_ITEM_KEY, "int(coalesce(rules, 0) + 1) AS rule_no", *_COUNT_COLUMNS
        )
        .withColumn("valid_from", timestamp_lit(review_time))
    )
    below_threshold_df = eligible_df.filter(
        f"100 * true_alarms < {settings.withdraw_percent:d} * alarms"
    )
    end_dated_df = register_df.filter("valid_to IS NULL").withColumn(
        "valid_to", timestamp_lit(review_time)
    )
    return end_dated_df.join(below_threshold_df, _ITEM_KEY, "semi").unionByName(
        granted_df, allowMissingColumns=True
    )


def review_skip_rules(
    groups_df: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULTS,
    until: date = date.max,
) -> DataFrame:
    """Run the pending reviews through ``until`` and return the ``register`` table.

    ``groups_df`` holds the classified groups of both reports. Each review writes the resulting
    active rules to ``in-force`` before committing to the register, so an interrupted review is
    simply rerun.
    """
    table = KeyedTable(
        groups_df.sparkSession, f"{output_dir}/register", _REGISTER_SCHEMA, _RULE_KEY
    )
    daily_alarms = named_alarms(groups_df).groupBy(
        *_ITEM_KEY, work_day().alias("work_day")
    )
    daily_alarms = materialize(daily_alarms.agg(*alarm_counts()))
    for review_time in review_times(settings):
        batch_id = int(f"{review_time:%Y%m%d}")
        if table.has(batch_id) or review_time.date() > until:
            continue
        register_df = table.read()
        changes_df = materialize(
            _compute_rule_changes(register_df, daily_alarms, review_time, settings)
        )
        merged_df = register_df.join(changes_df, _RULE_KEY, "anti").union(changes_df)
        active_rules_df = merged_df.filter("valid_to IS NULL").drop("valid_to")
        write_csv_folder(
            active_rules_df, f"{output_dir}/in-force/{review_time.date()}.csv"
        )
        table.commit(batch_id, changes_df)
    return table.read()

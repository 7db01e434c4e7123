"""Incrementally maintain failure reproduction rates as runs arrive.

A run can renumber the later sessions and groups of its serial, but never affects an earlier day.
Each batch therefore recomputes a serial from the earliest day with a new run, and updates the rates
with the delta between the old and new groups. Groups are stored only for stations where a serial
has failed, so its first failure at a station triggers a recomputation of its full history.

Runs and group fragments are partitioned by day. A batch reads only the partitions it recomputes
and those that contain fragments of the same groups. It finds them through an index with a row per
serial and day, which is the only table that every batch scans.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    collect_list,
    expr,
    inline,
    lit,
    struct,
)

from reprobe.functions.runs import ITEM_KEY, failed
from reprobe.functions.times import to_utc_date, to_date_key
from reprobe.operators import group_fragments as groups
from reprobe.operators.cleaning import clean_inspections
from reprobe.operators.sessions import prune_run_columns, station_bit
from reprobe.operators.station_order import attach_sequence
from reprobe.settings import DEFAULTS, Settings
from reprobe.sources.batch_tables import BatchLog, KeyedTable
from reprobe.sources.day_store import collect_distinct_days, day_partition_filter
from reprobe.sources.workspace import prepare_lookup, materialize
from reprobe.streaming.feed import maintain_table

_RUN_COLUMNS = (
    "model string, p_n string, insp_dt timestamp, testcode string, bcr_ip string, jig string, "
    "result string, error_code string, failitem string, test_time double, test_name string, "
    "test_seq int, day int"
)
_FRAGMENT_COLUMNS = f"{groups.FRAGMENT_COLUMNS}, version int"
_INDEX_COLUMNS = (
    f"p_n string, day int, spans array<struct<{groups.SPAN_COLUMNS}>>, version int"
)
_RATE_COLUMNS = (
    "model string, testcode string, first_failitem string, "
    "true_alarms bigint, false_alarms bigint, true_rate double"
)


class _HistoryStore:
    """Storage for runs and their fragments. The highest ``version`` per serial and day is current."""

    def __init__(self, spark: SparkSession, folder: str, settings: Settings) -> None:
        self.settings = settings
        self.runs = BatchLog(spark, f"{folder}/runs", _RUN_COLUMNS, by_day=True)
        self.fragments = BatchLog(
            spark, f"{folder}/fragments", _FRAGMENT_COLUMNS, by_day=True
        )
        self.index = BatchLog(spark, f"{folder}/index", _INDEX_COLUMNS)

    def add(self, batch_id: int, sequenced_runs: DataFrame) -> DataFrame:
        """Append runs and return alarm deltas: positive for additions, negative for retractions."""
        dated_runs = prune_run_columns(sequenced_runs, "test_name").withColumn(
            "day", to_date_key(to_utc_date())
        )
        self.runs.append(batch_id, dated_runs)
        new_runs = self.runs.read(first=batch_id)
        spans = self._known_spans(batch_id, new_runs)
        earlier_spans = spans.filter("day < first_day")
        stale_spans = spans.filter("day >= first_day")

        stale_keys = prepare_lookup(stale_spans.select("p_n", "day").distinct())
        existing_runs = self.runs.read(last=batch_id - 1).filter(
            day_partition_filter(collect_distinct_days(stale_keys, "day"), "day")
        )
        affected_runs = new_runs.unionByName(
            existing_runs.join(stale_keys, ["p_n", "day"], "semi")
        )
        new_fragments = groups.build_fragments(
            affected_runs, earlier_spans, self.settings
        )
        self.fragments.append(
            batch_id, new_fragments.withColumn("version", lit(batch_id))
        )
        new_fragments = self.fragments.read(first=batch_id)

        changed_spans = stale_spans.unionByName(
            self._index(batch_id, new_fragments), allowMissingColumns=True
        )
        fragment_lookup = stale_spans.union(
            groups.filter_overlapping_spans(earlier_spans, changed_spans)
        )
        fragment_lookup = prepare_lookup(
            fragment_lookup.select("p_n", "day", "version", "first_day").distinct()
        )
        # Fragments before first_day belong to both the old and new group, so they get both signs.
        sign_expr = "explode(if(day < first_day, array(-1, 1), array(-1))) AS sign"
        old_fragments = (
            self.fragments.read(last=batch_id - 1)
            .filter(
                day_partition_filter(
                    collect_distinct_days(fragment_lookup, "day"), "day"
                )
            )
            .join(fragment_lookup, ["p_n", "day", "version"])
            .selectExpr(*new_fragments.columns, sign_expr)
        )
        return groups.signed_alarms(
            old_fragments.union(new_fragments.withColumn("sign", lit(1)))
        )

    def _known_spans(self, batch_id: int, new_runs: DataFrame) -> DataFrame:
        """Return the current spans of each serial in the batch, with its ``first_day`` to recompute."""
        serial_stats = new_runs.groupBy("p_n").agg(
            F.min("day").alias("first_day"),
            bit_or(station_bit(failed())).alias("failing"),
        )
        latest_version = F.max("version").over(Window.partitionBy("p_n", "day"))
        complete_station_mask = bit_or(station_bit(col("fails"))).over(
            Window.partitionBy("p_n")
        )
        return materialize(
            self.index.read(last=batch_id - 1)
            .join(serial_stats, "p_n")
            .withColumn("newest", latest_version)
            .filter("version = newest")
            .select("p_n", "day", "version", "first_day", "failing", inline("spans"))
            # A span that was stored without the fails flag already has all of its fragments.
            .fillna({"fails": True})
            .withColumn("complete", complete_station_mask)
            .withColumn("first_day", expr("if(failing & ~complete = 0, first_day, 0)"))
            .drop("failing", "complete")
        )

    def _index(self, batch_id: int, fragments: DataFrame) -> DataFrame:
        span = struct(*groups.SPAN_KEYS, "last", "lowest", "highest", "fails")
        grouped_spans = groups.build_spans(fragments).groupBy("p_n", "day")
        version = lit(batch_id).alias("version")
        self.index.append(
            batch_id, grouped_spans.agg(collect_list(span).alias("spans"), version)
        )
        return self.index.read(first=batch_id).select("p_n", inline("spans"))


def _apply_alarm_deltas(rates: DataFrame, alarm_deltas: DataFrame) -> DataFrame:
    """Return updated counts and rates for items with deltas. The rate is null if no alarms remain."""
    totals = (F.sum(name).alias(name) for name in ("true_alarms", "false_alarms"))
    return (
        rates.unionByName(alarm_deltas, allowMissingColumns=True)
        .groupBy(*ITEM_KEY)
        .agg(*totals, bool_or(col("true_rate").isNull()).alias("is_touched"))
        .filter("is_touched")
        .withColumn(
            "true_rate", expr("try_divide(true_alarms, true_alarms + false_alarms)")
        )
    )


def track_retry_rates(
    log: DataFrame, order: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain ``rates``: true and false retry alarms per failing item, for a fixed station order."""
    history_store = _HistoryStore(log.sparkSession, folder, settings)
    table = KeyedTable(log.sparkSession, f"{folder}/rates", _RATE_COLUMNS, ITEM_KEY)

    def update_rates(batch_df: DataFrame, batch_id: int) -> None:
        runs = attach_sequence(batch_df, order, settings)
        updated_rates = _apply_alarm_deltas(
            table.read(), history_store.add(batch_id, runs)
        )
        table.commit(batch_id, updated_rates, deleted=col("true_rate").isNull())

    # Filter and prune on the stream: operations inside foreachBatch are not pushed down to the scan.
    cleaned_stream = clean_inspections(log, settings).drop(
        "dt", "line_code", "unix_insp_dt"
    )
    return maintain_table(cleaned_stream, folder, table, update_rates)

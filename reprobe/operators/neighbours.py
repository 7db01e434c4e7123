"""A backward and forward as-of join that handles skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from reprobe.functions.stats import indicator
from reprobe.operators.histories import follow, with_key_aggregates, transform_histories
from reprobe.sources.workspace import materialize


def with_neighbours(
    rows: DataFrame, events: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Add to each row its key's last event at or ``before`` its time, and the first one ``after``.

    Both are structs of the events' non-key columns, or null. Events must be unique by key and time.
    Rows and events are unioned into one timeline, which the events split into numbered intervals.
    """
    event_struct = struct(*(name for name in events.columns if name not in keys))
    timeline = rows.select(*keys, time_column, struct("*").alias("row")).unionByName(
        events.select(*keys, time_column, event_struct.alias("mark")),
        allowMissingColumns=True,
    )
    order = [time_column, "is_row"]

    def attach_neighbours(part: DataFrame) -> DataFrame:
        # Each event belongs to both the interval it starts and the interval it ends.
        intervals = (
            follow(part, keys, order, totals={"marks": indicator(~col("is_row"))})
            .withColumn("closes", expr("explode(if(is_row, array(0), array(0, 1)))"))
            .withColumn("span", col("marks") - col("closes"))
        )
        boundary_events = {
            name: F.max(when(col("closes") == offset, col("mark")))
            for offset, name in enumerate(("before", "after"))
        }
        return (
            with_key_aggregates(intervals, [*keys, "span"], boundary_events)
            .filter("is_row")
            .select("row.*", *boundary_events)
        )

    timeline = materialize(timeline.withColumn("is_row", col("mark").isNull()))
    return transform_histories(timeline, keys, order, attach_neighbours)

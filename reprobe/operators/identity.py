"""Identity resolution: link the serials of one device through shared case or device numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, trim, upper, when

from reprobe.functions.runs import UNIT_KEY, failed
from reprobe.functions.text import none_blank
from reprobe.functions.times import seconds_between
from reprobe.operators.cleaning import clean_inspections
from reprobe.operators.histories import follow, transform_histories
from reprobe.settings import DEFAULTS, Settings
from reprobe.sources.workspace import materialize

# Values that scanners log when they cannot read a serial. These would link unrelated devices.
PLACEHOLDER_SERIALS = ("NULL", "NO READ")
DEVICE_NUMBERS = ("cn", "imeino")


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy(col("high").alias("node")).agg(F.min("low").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return links.join(_min_neighbours(links), col("low") == col("node"), "left").select(
        "high",
        coalesce("least", "low").alias("low"),
        col("least").isNotNull().alias("moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    is_changed = col("low") != col("least")
    return links.join(_min_neighbours(links), col("high") == col("node")).select(
        when(is_changed, col("low")).otherwise(col("high")).alias("high"),
        col("least").alias("low"),
        is_changed.alias("moved"),
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Rewrite links (``high`` > ``low``) until each node links only to its component's minimum.

    Alternates the two star operations of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). A chain of length n needs about log n steps. Neighbours are only ever
    reduced to their minimum and never collected, so nodes may have arbitrarily high degree.
    """
    steps = [_large_star, _small_star]
    unchanged_steps = 0
    links = materialize(links.distinct())
    while unchanged_steps < len(steps):
        updated_links = (
            steps[0](links).groupBy("high", "low").agg(bool_or("moved").alias("moved"))
        )
        updated_links = materialize(updated_links)
        links = updated_links.drop("moved")
        unchanged_steps = (
            unchanged_steps + 1 if updated_links.filter("moved").isEmpty() else 0
        )
        steps.reverse()
    return links


def device_identity_groups(raw: DataFrame) -> DataFrame:
    """Map each serial in the raw log to the smallest serial and the size of its linked group."""
    identifiers = materialize(
        raw.filter(none_blank("p_n") & ~col("p_n").isin(*PLACEHOLDER_SERIALS))
        .select("p_n", *DEVICE_NUMBERS)
        .distinct()
    )
    device_numbers = identifiers.unpivot(
        "p_n", list(DEVICE_NUMBERS), "kind", "number"
    ).filter(none_blank("number"))
    # Link serials that share a number to the smallest one, to avoid generating all pairs.
    shared_numbers = (
        device_numbers.groupBy("kind", "number")
        .agg(F.min("p_n").alias("low"), F.max("p_n").alias("last"))
        .filter(col("low") != col("last"))
    )
    links = device_numbers.join(shared_numbers, ["kind", "number"]).select(
        col("p_n").alias("high"), "low"
    )
    members = connected_components(links.filter(col("high") != col("low"))).toDF(
        "p_n", "group_serial"
    )

    group_sizes = members.groupBy("group_serial").agg(
        (count("*") + 1).alias("group_size")
    )
    linked_serials = members.join(group_sizes, "group_serial").unionByName(
        group_sizes.withColumn("p_n", col("group_serial"))
    )
    return (
        identifiers.select("p_n")
        .distinct()
        .join(linked_serials, "p_n", "left")
        .select(
            "p_n",
            coalesce("group_serial", "p_n").alias("group_serial"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def serial_changes(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find devices that left the line after a failure and returned under a new serial.

    These are board-swap repairs, which the retest report misses because it tracks serials.
    Within each :func:`device_identity_groups` group and model, serials are ordered by first run
    and compared with their predecessor. Serials are trimmed and uppercased before matching.
    """
    normalized = raw.withColumn("p_n", upper(trim("p_n")))
    runs = clean_inspections(normalized, settings)
    identities = device_identity_groups(normalized)
    spans = runs.groupBy(*UNIT_KEY).agg(
        F.min("insp_dt").alias("returned_at"),
        F.max("insp_dt").alias("last_at"),
        F.max(when(failed(), col("insp_dt"))).alias("last_failed_at"),
    )
    linked_spans = materialize(spans.join(identities.filter("group_size > 1"), "p_n"))
    keys = ["group_serial", "model"]
    order = ["returned_at", "p_n"]
    lag_columns = {
        "old_serial": "p_n",
        "left_at": "last_at",
        "failed_at": "last_failed_at",
    }
    return (
        transform_histories(
            linked_spans,
            keys,
            order,
            lambda part: follow(part, keys, order, lag_columns),
        )
        .filter("failed_at = left_at AND left_at < returned_at")
        .select(
            *keys,
            "old_serial",
            col("p_n").alias("new_serial"),
            "left_at",
            "returned_at",
            seconds_between("left_at", "returned_at").alias("away_seconds"),
        )
    )

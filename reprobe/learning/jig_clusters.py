"""Cluster jigs by their failure behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    posexplode,
    sort_array,
)

from reprobe.sources.workspace import prepare_lookup, materialize

_SHARE_FEATURES = {
    "true_share": "is_true_alram",
    "false_share": "is_false_alram",
    "changed_share": "is_changed_ipjig",
}
_MAX_FIT_ATTEMPTS = 20
_MAX_ITERATIONS = 5000


def _assign_clusters(points_df: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Assign each weighted point a ``cluster_id`` from a converged fit with no empty clusters."""
    if points_df.count() <= num_clusters:
        sorted_points_df = points_df.agg(
            sort_array(collect_list("point")).alias("points")
        )
        return sorted_points_df.select(
            posexplode("points").alias("cluster_id", "point")
        )
    features_df = points_df.withColumn("features", array_to_vector(col("point")))
    for attempt in range(_MAX_FIT_ATTEMPTS):
        # k-means|| initialization can yield fewer than k centres; distinct random points cannot.
        init_mode = "random" if attempt else "k-means||"
        kmeans = KMeans(
            k=num_clusters,
            weightCol="count",
            maxIter=_MAX_ITERATIONS,
            initMode=init_mode,
        )
        model = kmeans.setSeed(seed + attempt).fit(features_df)
        assignments_df = model.transform(features_df).selectExpr(
            "prediction AS cluster_id", "point"
        )
        if model.summary.numIter < _MAX_ITERATIONS and all(model.summary.clusterSizes):
            return assignments_df
    raise RuntimeError(
        f"k-means did not settle on {num_clusters} clusters in {_MAX_FIT_ATTEMPTS} attempts"
    )


def cluster_jigs_by_behaviour(
    groups_df: DataFrame, num_clusters: int = 4, min_groups: int = 10, seed: int = 0
) -> DataFrame:
    """Run k-means on each jig's rates of true alarms, false alarms and jig changes.

    ``distance`` is the Euclidean distance from a jig to its cluster centroid.
    """
    jigs_df = materialize(
        groups_df.groupBy("testcode", "ipjig")
        .agg(
            count("*").alias("group_count"),
            *(
                (count_if(flag) / count("*")).alias(name)
                for name, flag in _SHARE_FEATURES.items()
            ),
        )
        .filter(col("group_count") >= min_groups)
    )
    jig_points_df = jigs_df.withColumn("point", array(*_SHARE_FEATURES))
    points_df = materialize(jig_points_df.groupBy("point").count())
    clustered_df = jig_points_df.join(
        prepare_lookup(_assign_clusters(points_df, num_clusters, seed)), "point"
    )
    centroids_df = clustered_df.groupBy("cluster_id").agg(
        *(avg(n).alias(f"mean_{n}") for n in _SHARE_FEATURES)
    )
    squared_distance = " + ".join(
        f"pow({name} - mean_{name}, 2)" for name in _SHARE_FEATURES
    )
    return clustered_df.join(prepare_lookup(centroids_df), "cluster_id").selectExpr(
        *jigs_df.columns, "cluster_id", f"sqrt({squared_distance}) AS distance"
    )

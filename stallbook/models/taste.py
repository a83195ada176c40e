"""Cluster states by flavor preference, using k-means on each state's flavor shares."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.reports.geography import filter_mappable_rows
from stallbook.storage.scratch import materialize

_MAX_INIT_ATTEMPTS = 20


def cluster_states_by_flavor(
    expanded: DataFrame, clusters: int = 4, min_lines: int = 20
) -> DataFrame:
    """Return cluster and centroid distance for states with at least `min_lines` flavored lines."""
    profiles = materialize(
        _build_flavor_profiles(expanded, min_lines), "taste-profiles"
    )
    if profiles.select("profile").distinct().count() <= clusters:
        profile_index = F.dense_rank().over(Window.orderBy("profile")) - 1
        assignments = profiles.withColumn("cluster_id", profile_index)
    else:
        assignments = _fit_k_means(profiles, clusters)
    centroid = F.avg("share").over(Window.partitionBy("cluster_id", "flavor_no"))
    return (
        assignments.select("*", F.posexplode("profile").alias("flavor_no", "share"))
        .select(
            "state",
            "line_count",
            "cluster_id",
            (F.col("share") - centroid).alias("offset"),
        )
        .groupBy("state", "line_count", "cluster_id")
        .agg(F.expr("round(sqrt(sum(offset * offset)), 12) AS distance"))
    )


def _build_flavor_profiles(expanded: DataFrame, min_lines: int) -> DataFrame:
    """Build flavor share vectors, sorted by state. Aggregation leaves only states x flavors rows."""
    counts = (
        filter_mappable_rows(expanded.groupBy("platform", "state", "flavor").count())
        .filter("flavor != ''")
        .groupBy("state", "flavor")
        .agg(F.sum("count").alias("lines"))
        .withColumn("flavor_no", F.dense_rank().over(Window.orderBy("flavor")))
        .withColumn("flavors", F.max("flavor_no").over(Window.partitionBy()))
    )
    shares = F.transform(
        F.sequence(F.lit(1), "flavors"),
        lambda flavor_no: F.zeroifnull(F.try_element_at("lines", flavor_no))
        / F.col("line_count"),
    )
    return (
        counts.groupBy("state", "flavors")
        .agg(
            F.sum("lines").alias("line_count"),
            F.map_from_entries(F.collect_list(F.struct("flavor_no", "lines"))).alias(
                "lines"
            ),
        )
        .filter(F.col("line_count") >= min_lines)
        .select("state", "line_count", shares.alias("profile"))
        .orderBy("state")
    )


def _fit_k_means(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new initialization if any cluster is empty."""
    points = profiles.withColumn("features", array_to_vector("profile"))
    k_means = KMeans(
        k=num_clusters, predictionCol="cluster_id", maxIter=1000, tol=1e-12
    )
    for attempt in range(_MAX_INIT_ATTEMPTS):
        model = k_means.setSeed(attempt).setInitSteps(2 + attempt).fit(points)
        if all(model.summary.clusterSizes):
            return model.transform(points)
    raise RuntimeError(f"No start gave {num_clusters} non-empty clusters")

"""Cluster areas by service mix so that similar areas can be given similar targets."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.domain import AREA_KEYS
from closecast.operators.aggregates import drop_null_keys
from closecast.operators.joins import with_group_values
from closecast.plans.outpatient import load_mapped_facts
from closecast.runtime import materialize
from closecast.sources.warehouse import Warehouse

# With fewer authorisations than this, an area's service mix is mostly noise.
MIN_ROWS = 30

MAX_ITERATIONS = 300
MAX_KMEANS_ATTEMPTS = 10


def cluster_subzones(
    spark: SparkSession, data_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Run k-means on category shares and return each area's cluster and centroid distance."""
    warehouse = Warehouse(spark, data_dir)
    # One feature per budget category, so the manually maintained lookup sheet bounds their number.
    categories = (
        warehouse.codes("category")
        .agg(F.sort_array(F.collect_set("mapped_to")))
        .scalar()
    )
    profiles = materialize(
        drop_null_keys(load_mapped_facts(warehouse), [*AREA_KEYS, "category"])
        .groupBy(*AREA_KEYS, "category")
        .agg(F.count("*").alias("uses"))
        .groupBy(*AREA_KEYS)
        .agg(
            F.sum("uses").alias("row_count"),
            F.expr("map_from_entries(collect_list(struct(category, uses))) AS uses"),
        )
        .filter(F.col("row_count") >= MIN_ROWS)
        .withColumn("categories", categories)
        .selectExpr(
            *AREA_KEYS,
            "row_count",
            "transform(categories, name -> coalesce(uses[name], 0) / row_count) AS profile",
        )
    )
    clustered = _with_centroid_distance(_with_cluster_id(profiles, num_clusters))
    return clustered.select(*AREA_KEYS, "row_count", "cluster_id", "distance")


def _with_cluster_id(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add ``cluster_id``, retrying with a new initialisation if any cluster is empty."""
    num_clusters = profiles.select("profile").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return profiles.withColumn("cluster_id", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    for attempt in range(MAX_KMEANS_ATTEMPTS):
        model = KMeans(
            k=num_clusters,
            predictionCol="cluster_id",
            seed=attempt,
            initSteps=2 + attempt,
            maxIter=MAX_ITERATIONS,
            tol=1e-5,
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(features_df).drop("features")
    raise RuntimeError(f"k-means left a cluster empty in {MAX_KMEANS_ATTEMPTS} starts.")


def _with_centroid_distance(clustered: DataFrame) -> DataFrame:
    centroids = (
        clustered.selectExpr("cluster_id", "posexplode(profile) AS (dimension, share)")
        .groupBy("cluster_id", "dimension")
        .agg(F.avg("share").alias("share"))
        .groupBy("cluster_id")
        .agg(
            F.expr("sort_array(collect_list(struct(dimension, share))).share AS centre")
        )
    )
    squared_diffs = (
        "zip_with(profile, centre, (own, mean) -> (own - mean) * (own - mean))"
    )
    distance = F.expr(
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
    )
    return with_group_values(clustered, centroids, ["cluster_id"]).withColumn(
        "distance", distance
    )

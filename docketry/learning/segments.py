"""Segment billed entities with k-means on the mix of functions they request."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.models.mart import matched_line_counts
from docketry.operators.joins import lookup_join, with_group_total
from docketry.operators.running import OrderedGroups, sum_preceding
from docketry.runtime import map_in_parallel, materialise
from docketry.schema import build_schema

NUM_RESTARTS = 3


def segment_entities(headers: DataFrame, lines: DataFrame, k: int = 5) -> DataFrame:
    """Return each entity's k-means `segment` and its profile's `distance` from the centroid."""
    requests = (
        matched_line_counts(headers, lines, ["function"])
        .dropna(subset=["ben", "function"])
        .groupBy("ben", "function")
        .agg(F.sum("line_items").alias("lines"))
    )
    share = F.col("lines") / F.col("total")
    profiles = materialise(
        with_group_total(requests, "lines", ["ben"]).withColumn("share", share)
    )
    return _with_centroid_distances(
        materialise(profiles.join(_assign_segments(profiles, k), "ben"))
    )


def _assign_segments(profiles: DataFrame, k: int) -> DataFrame:
    """Assign segments by fitting k-means on sparse vectors with one dimension per function."""
    functions = profiles.select("function", F.hash("function").alias("draw")).distinct()
    functions = materialise(functions)
    num_features = functions.count()
    if not num_features:
        return profiles.select("ben", F.lit(0).alias("segment"))
    hash_order = OrderedGroups.sized_for(functions, [], "draw")
    feature_indices = hash_order.accumulate(
        functions, ["function"], axis=sum_preceding(F.lit(1))
    ).fillna(0)
    entries = F.sort_array(F.collect_list(F.struct("axis", "share")))
    vectors = lookup_join(profiles, feature_indices, ["function"]).groupBy("ben")
    vectors = materialise(
        vectors.agg(_sparse_vector(num_features, entries).alias("features"))
    )
    return _fit_best_kmeans(vectors, k).transform(vectors).select("ben", "segment")


def _sparse_vector(size: int, entries: Column) -> Column:
    """Build a sparse vector by parsing its serialised form, as Spark has no SQL constructor."""
    fields = {
        "type": 0,
        "size": size,
        "indices": entries["axis"],
        "values": entries["share"],
    }
    vector_struct = F.struct(
        *(F.lit(value).alias(name) for name, value in fields.items())
    )
    vector_json = F.to_json(F.struct(vector_struct.alias("vector")))
    return F.from_json(vector_json, build_schema(vector=VectorUDT()))["vector"]


def _fit_best_kmeans(vectors: DataFrame, k: int) -> KMeansModel:
    """Return the lowest-cost model of several restarts, as one run may hit a poor local optimum."""

    def fit(seed: int) -> KMeansModel:
        # The default block solver fails when there are fewer than k distinct profiles.
        kmeans = KMeans(k=k, seed=seed, solver="row", maxIter=100, tol=1e-4)
        return kmeans.setPredictionCol("segment").fit(vectors)

    models = map_in_parallel(vectors.sparkSession, fit, range(NUM_RESTARTS))
    return min(models, key=lambda model: model.summary.trainingCost)


def _with_centroid_distances(profiles: DataFrame) -> DataFrame:
    """Compute each sparse profile's Euclidean distance from its segment's centroid.

    Start from the centroid's squared norm, which is its squared distance from the zero vector,
    then correct the term for each function that the entity requests.
    """
    share, mean = F.col("share"), F.col("mean")

    # Each profile sums to 1, so a segment's total equals its entity count.
    sums = profiles.groupBy("segment", "function").agg(F.sum(share).alias("share"))
    centroids = with_group_total(sums, "share", ["segment"]).select(
        "segment", "function", (share / F.col("total")).alias("mean")
    )
    centroids = with_group_total(
        centroids.withColumn("square", mean * mean), "square", ["segment"]
    )
    centroids = materialise(centroids.withColumnRenamed("total", "from_empty"))

    squared_distance = F.max("from_empty") + F.sum(
        (share - mean) * (share - mean) - F.col("square")
    )
    return (
        lookup_join(profiles, centroids, ["segment", "function"])
        .groupBy("ben", F.col("total").alias("line_items"), "segment")
        .agg(F.sqrt(F.greatest(squared_distance, F.lit(0.0))).alias("distance"))
    )

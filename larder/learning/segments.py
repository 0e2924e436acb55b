"""Client segmentation by k-means clustering on purchases per department."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.joins import lookup
from larder.sources.named_tables import read_lines, read_products
from larder.storage.scratch import materialize, materialize_and_count

NUM_SEGMENTS = 6


def build_department_profiles(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return each buyer's `line_count` and `profile`, an array of each department's share of those order lines."""
    department_lines = lookup(
        lines,
        products.select("product_id", "department_id").dropna(),
        ["product_id"],
        "inner",
    )
    counts = materialize(department_lines.groupBy("client_id", "department_id").count())
    pivoted = counts.groupBy("client_id").pivot("department_id").sum("count").fillna(0)
    vectors = pivoted.select(
        "client_id", F.array(*pivoted.columns[1:]).cast("array<bigint>").alias("counts")
    )
    totals = vectors.withColumn(
        "line_count",
        F.aggregate("counts", F.lit(0).cast("bigint"), lambda acc, x: acc + x),
    )
    profile = F.transform("counts", lambda count: count / F.col("line_count"))
    return totals.select("client_id", "line_count", profile.alias("profile"))


def segment_clients(profiles: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Assign each buyer a `segment_id` using k-means, with the squared `distance` to the segment's centroid."""
    profiles, num_buyers = materialize_and_count(profiles)
    assignments = profiles.withColumn("segment_id", F.lit(0))
    if num_buyers:
        features = profiles.withColumn("features", array_to_vector("profile"))
        model = KMeans(
            k=num_segments, maxIter=60, tol=1e-3, seed=0, predictionCol="segment_id"
        ).fit(features)
        assignments = model.transform(features).drop("features")
    return fill_empty_segments(assignments, num_segments).select(
        "client_id", "line_count", "segment_id", "distance"
    )


def fill_empty_segments(assignments: DataFrame, num_segments: int) -> DataFrame:
    """Reseed each empty segment with the profile farthest from its centroid, then add each buyer's `distance`."""
    while True:
        mean_profile = Summarizer.mean(array_to_vector("profile"))
        centroids = {
            segment: vector.tolist()
            for segment, vector in assignments.groupBy("segment_id")
            .agg(mean_profile)
            .collect()
        }
        centroid = F.get(
            F.lit([centroids.get(segment, [0.0]) for segment in range(num_segments)]),
            "segment_id",
        )
        squared_diffs = F.zip_with(
            "profile", centroid, lambda share, mean: (share - mean) * (share - mean)
        )
        with_distance = assignments.withColumn(
            "distance", F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        )
        empty_segments = sorted(set(range(num_segments)) - set(centroids))
        if not empty_segments:
            return with_distance
        candidates = with_distance.groupBy("segment_id").agg(
            F.max(F.struct("distance", "profile")).alias("worst"),
            (F.min("profile") != F.max("profile")).alias("is_mixed"),
        )
        (farthest,) = candidates.filter("is_mixed").agg(F.max("worst")).first()
        if farthest is None:
            return with_distance
        new_segment_id = F.when(
            F.col("profile") == F.lit(farthest.profile), empty_segments[0]
        ).otherwise(F.col("segment_id"))
        assignments = assignments.withColumn("segment_id", new_segment_id)


def client_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster buyers into six segments with similar shopping habits."""
    return segment_clients(
        build_department_profiles(
            read_lines(spark, sf_dir), read_products(spark, sf_dir)
        )
    )

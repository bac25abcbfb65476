"""Cluster rows into segments of similar profiles with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, get, lit, posexplode, sqrt, zip_with

from keytide.session import materialize

# Every iteration lowers the cost, so k-means always converges and needs no iteration limit.
_UNLIMITED = 2**31 - 1
_ATTEMPTS = 10


def segment_profiles(df: DataFrame, segment_count: int) -> DataFrame:
    """Add each row's ``segment`` and the Euclidean ``distance`` from its ``profile`` array to the segment centroid.

    Produces ``segment_count`` non-empty segments, capped at the number of distinct profiles. The fit runs
    to convergence and is retried with another seed in the rare case that a cluster ends up empty.
    """
    df = materialize(df, "profiles")
    segment_count = df.select("profile").distinct().limit(segment_count).count()
    if segment_count <= 1:
        return df.withColumns({"segment": lit(0), "distance": lit(0.0)})
    vectors = df.withColumn("features", array_to_vector(col("profile")))
    for seed in range(_ATTEMPTS):
        k_means = KMeans(
            k=segment_count,
            predictionCol="segment",
            maxIter=_UNLIMITED,
            tol=1e-9,
            seed=seed,
        )
        model = k_means.fit(vectors)
        if (
            len(model.clusterCenters()) == segment_count
            and min(model.summary.clusterSizes) > 0
        ):
            break
    else:
        raise RuntimeError(
            f"k-means found no {segment_count} non-empty segments in {_ATTEMPTS} attempts"
        )
    clustered = model.transform(vectors).drop("features")
    centroid = get(lit(_compute_centroids(clustered, segment_count)), col("segment"))
    squared_diffs = zip_with(
        "profile", centroid, lambda value, mean: F.pow(value - mean, 2)
    )
    return clustered.withColumn(
        "distance", sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    )


def _compute_centroids(clustered: DataFrame, segment_count: int) -> list[list[float]]:
    """Compute each segment's exact centroid. The model's cluster centers are only accurate to its tolerance."""
    entries = clustered.select(
        "segment", posexplode("profile").alias("dimension", "entry")
    )
    centroids: list[list[float]] = [[] for _ in range(segment_count)]
    for segment, _, mean in sorted(
        entries.groupBy("segment", "dimension").avg("entry").collect()
    ):
        centroids[segment].append(mean)
    return centroids

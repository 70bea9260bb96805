"""K-means clustering of codes with correlated returns."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbell.models.vectors import dot_products, fit_centroids
from quarterbell.runtime import empty_dataframe

_ASSIGNMENT_SCHEMA = "code string, cluster_code string, distance double"
# A squared distance below this is rounding error.
_ZERO_DISTANCE_TOLERANCE = 1e-12


def cluster_vectors(vectors: DataFrame, n_clusters: int) -> DataFrame:
    """Assign each code to one of ``n_clusters`` k-means clusters, labelled by their smallest code.

    K-means can leave clusters empty. These are reseeded with the vectors farthest from their
    centroids until no cluster is empty or every distinct vector has its own cluster.
    """
    if vectors.isEmpty():
        return empty_dataframe(vectors.sparkSession, _ASSIGNMENT_SCHEMA)
    members, means = _assign_clusters(
        vectors, fit_centroids(vectors, n_clusters, maxIter=30)
    )
    for _ in range(n_clusters):
        new_centroids = _find_farthest_vectors(members, n_clusters - len(means))
        if not new_centroids:
            break
        members, means = _assign_clusters(vectors, np.vstack([means, *new_centroids]))
    return members.select("code", "cluster_code", F.sqrt("square").alias("distance"))


def _assign_clusters(
    vectors: DataFrame, centroids: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Assign each vector to its nearest centroid. Return the assignments and the cluster means."""
    nearest = F.array_position("squares", F.array_min("squares"))
    assigned = _with_squared_distances(vectors, centroids).select(
        "code", "vector", nearest.alias("cluster")
    )
    mean = Summarizer.mean(array_to_vector("vector"))
    summary = assigned.groupBy("cluster").agg(F.min("code"), mean).collect()
    cluster_ids, cluster_codes, means = map(list, zip(*sorted(summary)))
    means = np.array([mean.toArray() for mean in means])

    position = F.array_position(F.lit(cluster_ids), F.col("cluster")).cast("int")
    members = _with_squared_distances(assigned, means).select(
        "code",
        "vector",
        F.element_at(F.lit(cluster_codes), position).alias("cluster_code"),
        F.element_at("squares", position).alias("square"),
    )
    return members, means


def _with_squared_distances(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add ``squares``, the squared distances from each unit vector to the centroids."""
    norm_terms = F.lit((1 + (centroids**2).sum(axis=1)).tolist())
    sq_distances = F.zip_with(
        "dots",
        norm_terms,
        lambda dot, norm_term: F.greatest(norm_term - 2 * dot, F.lit(0.0)),
    )
    return vectors.withColumn("dots", dot_products(vectors, centroids)).withColumn(
        "squares", sq_distances
    )


def _find_farthest_vectors(members: DataFrame, n: int) -> list[list[float]]:
    if n <= 0:
        return []
    candidates = (
        members.filter(F.col("square") > _ZERO_DISTANCE_TOLERANCE)
        .groupBy("vector")
        .max("square")
    )
    return [
        row.vector
        for row in candidates.orderBy(F.desc("max(square)"), "vector").take(n)
    ]

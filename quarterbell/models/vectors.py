"""Represent each code's return history as a unit vector with one entry per date."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbell.functions.numbers import clip
from quarterbell.runtime import checkpoint

MIN_RETURNS = 100

_MAX_ABS_RETURN = 0.2


def build_return_vectors(
    returns: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Return checkpointed (code, vector) rows for codes with enough returns, not all of them zero.

    Returns are clipped so that one missed split cannot dominate a vector. The number of distinct
    dates, and therefore the vector dimension, is bounded by the calendar.
    """
    entry = F.struct(
        "quote_date", clip(F.col("log_return"), _MAX_ABS_RETURN).alias("value")
    )
    series = returns.groupBy("code").agg(
        F.sort_array(F.collect_list(entry)).alias("entries"),
        F.max(F.col("log_return") != 0).alias("moves"),
    )
    series = checkpoint(
        series.filter((F.size("entries") >= min_returns) & F.col("moves"))
    )
    dates = series.select(F.explode("entries.quote_date")).distinct().collect()
    date_index = np.array(sorted(day for (day,) in dates), "datetime64[D]")

    @F.arrow_udf("array<double>")
    def to_unit_vectors(days: pa.Array, values: pa.Array) -> pa.Array:
        matrix = np.zeros((len(days), len(date_index)))
        columns = date_index.searchsorted(days.flatten().to_numpy(zero_copy_only=False))
        matrix[pc.list_parent_indices(days), columns] = values.flatten().fill_null(0.0)
        return _to_list_array(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))

    vector = to_unit_vectors("entries.quote_date", "entries.value")
    return checkpoint(series.select("code", vector.alias("vector")))


def fit_centroids(vectors: DataFrame, k: int, **kmeans_params) -> np.ndarray:
    """Fit k-means and return up to ``k`` centroids as matrix rows. The input must not be empty."""
    features = vectors.select(array_to_vector("vector").alias("features"))
    # The block solver, which Spark may select automatically, fails on fewer than k distinct vectors.
    model = KMeans(k=max(k, 2), seed=1, solver="row", **kmeans_params).fit(features)
    return np.array(model.clusterCenters())[:k]


def dot_products(vectors: DataFrame, matrix: np.ndarray) -> Column:
    """Return an array of each ``vector``'s dot products with the rows of a small ``matrix``."""
    broadcast_matrix = vectors.sparkSession.sparkContext.broadcast(matrix)

    def multiply(batch: pa.Array) -> pa.Array:
        return _to_list_array(to_matrix(batch) @ broadcast_matrix.value.T)

    return F.arrow_udf(multiply, "array<double>")("vector")


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())

"""A statistical factor model of daily returns, fitted by truncated SVD."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbell.models.vectors import dot_products
from quarterbell.runtime import empty_dataframe

MAX_GRAM_DATES = 2_000

_EXPOSURE_SCHEMA = "code string, factor_no int, exposure double, explained_share double"
# Singular values are computed from their squares, so any below this fraction of the largest are
# numerical noise.
_RANK_TOLERANCE = 1e-6


def factor_exposures(
    vectors: DataFrame, n_factors: int, max_gram_dates: int = MAX_GRAM_DATES
) -> DataFrame:
    """Compute each code's exposure to the top right singular vectors of the return matrix.

    Fewer factors are returned if the matrix rank is below ``n_factors``. Each factor's sign is set
    so that its largest-magnitude entry is positive, which makes runs comparable.
    """
    n_codes = vectors.count()
    if not n_codes:
        return empty_dataframe(vectors.sparkSession, _EXPOSURE_SCHEMA)
    singular_values, factors = _truncated_svd(vectors, n_factors, max_gram_dates)
    factors[factors.max(axis=1) < -factors.min(axis=1)] *= -1
    explained_shares = F.lit((singular_values**2 / n_codes).tolist())
    exposures = F.posexplode(dot_products(vectors, factors)).alias("factor", "exposure")
    return vectors.select("code", exposures).select(
        "code",
        (F.col("factor") + 1).alias("factor_no"),
        "exposure",
        F.get(explained_shares, "factor").alias("explained_share"),
    )


def _truncated_svd(
    vectors: DataFrame, n_components: int, max_gram_dates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``n_components`` singular values and their right singular vectors as rows.

    For up to ``max_gram_dates`` dates, the dates-by-dates Gram matrix is computed in one pass and
    decomposed on the driver. Beyond that it would be too large, so Spark's iterative SVD is used.
    """
    rows = vectors.select(array_to_vector("vector").alias("row"))
    matrix = RowMatrix(MLUtils.convertVectorColumnsFromML(rows))
    if matrix.numCols() > max_gram_dates:
        svd = matrix.computeSVD(n_components, rCond=_RANK_TOLERANCE)
        return svd.s.toArray(), svd.V.toArray().T.copy()
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.computeGramianMatrix().toArray())
    top_indices = np.flatnonzero(eigenvalues > eigenvalues[-1] * _RANK_TOLERANCE**2)[
        ::-1
    ][:n_components]
    return np.sqrt(eigenvalues[top_indices]), eigenvectors.T[top_indices]

"""Linear models, fitted by Spark ML and applied as plain column expressions.

Features should be roughly unit scale. They are not standardised, since that would effectively
remove the regularisation from features with near-zero variance in the training data.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_regression(
    training: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a ridge regression and return its prediction of ``label`` as a column.

    If the label is constant, that value is returned. With no training rows, the prediction is zero.
    """
    examples, n_rows, label_sum, labels_vary = _prepare_training_data(
        training, features, label
    )
    if not labels_vary:
        return F.lit(label_sum / max(n_rows, 1))
    ridge = LinearRegression(
        regParam=1 / n_rows, standardization=False, solver="normal"
    )
    return _linear_predictor(ridge.fit(examples), features)


def fit_probability(
    training: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the probability that ``label`` is true as a column.

    Falls back to the Laplace-smoothed base rate if there are fewer than two classes.
    """
    examples, n_rows, n_positive, labels_vary = _prepare_training_data(
        training, features, label
    )
    if not labels_vary:
        return F.lit((n_positive + 1) / (n_rows + 2))
    model = LogisticRegression(
        regParam=1 / n_rows, standardization=False, tol=1e-4
    ).fit(examples)
    return 1 / (1 + F.exp(-_linear_predictor(model, features)))


def _prepare_training_data(
    training: DataFrame, features: Sequence[Column], label: Column
) -> tuple[DataFrame, int, float, bool]:
    """Return the training examples, their count, the label sum and whether the labels vary."""
    vector = array_to_vector(F.array(*map(_impute_zero, features)))
    examples = training.select(
        vector.alias("features"), label.cast("double").alias("label")
    )
    summary = examples.agg(
        F.count("*"), F.sum("label"), F.min("label") < F.max("label")
    )
    n_rows, label_sum, labels_vary = summary.first()
    return examples, n_rows, label_sum or 0.0, bool(labels_vary)


def _linear_predictor(model, features: Sequence[Column]) -> Column:
    terms = (
        _impute_zero(feature) * float(weight)
        for feature, weight in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))


def _impute_zero(feature: Column) -> Column:
    """Replace nulls with zero, since features are deviations from a neutral value."""
    return F.coalesce(feature.cast("double"), F.lit(0.0))

"""Linear models fitted with MLlib and applied as native column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOGISTIC_TOLERANCE = 1e-3


def _to_labelled_vectors(
    examples: DataFrame, features: Sequence[str], label: Column
) -> DataFrame:
    vector = array_to_vector(F.array(*features))
    return examples.select(
        vector.alias("features"), label.cast("double").alias("label")
    )


def _constant_prediction(train_df: DataFrame) -> Column | None:
    """Return the label as a literal if it is constant (null for empty input), otherwise None."""
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    return F.lit(min_label).cast("double") if min_label == max_label else None


def _linear_predictor(model, features: Sequence[str]) -> Column:
    terms = (
        f"{weight:.17e} * `{name}`"
        for name, weight in zip(features, model.coefficients)
    )
    return F.expr(" + ".join(terms)) + model.intercept


def fit_ridge(
    examples: DataFrame, features: Sequence[str], label: Column, penalty: float
) -> Column:
    """Fit a ridge regression and return a column expression for the predicted label."""
    train_df = _to_labelled_vectors(examples, features, label)
    if (constant := _constant_prediction(train_df)) is not None:
        return constant
    model = LinearRegression(regParam=penalty, solver="normal").fit(train_df)
    return _linear_predictor(model, features)


def fit_logistic(
    examples: DataFrame, features: Sequence[str], label: Column, penalty: float
) -> Column:
    """Fit a logistic regression and return an expression for the positive-class probability."""
    train_df = _to_labelled_vectors(examples, features, label)
    if (constant := _constant_prediction(train_df)) is not None:
        return constant
    model = LogisticRegression(regParam=penalty, tol=LOGISTIC_TOLERANCE).fit(train_df)
    return 1 / (1 + F.exp(-_linear_predictor(model, features)))

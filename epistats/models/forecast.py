"""One-week-ahead case forecasts based on recent weekly growth.

A single model is shared by all countries. Its features are the lagged weekly log growth rates and
their interactions with the sampling noise of the latest count, which lets the model discount
trends in small counts. All features predate the week being predicted.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epistats.functions.numbers import multiply_exact
from epistats.models.linear import fit_logistic, fit_ridge
from epistats.plans import weekly
from epistats.plans.weekly import series_window, previous_week_value
from epistats.runtime import materialize

TRAIN_END_DATE = date(2021, 3, 31)
NUM_LAGS = 7
MAX_LOOKBACK_DAYS = 70
L2_PENALTY = 1e-4

# Larger log changes reflect reporting backlogs and data errors rather than the epidemic.
MAX_LOG_GROWTH = 1.0
SURGE_MIN_CASES = 20

GROWTH_LAG_COLUMNS = [f"growth_{lag}" for lag in range(1, NUM_LAGS + 1)]
FEATURES = [
    *GROWTH_LAG_COLUMNS,
    *(f"noisy_{name}" for name in GROWTH_LAG_COLUMNS),
    "noise",
]


def _weekly_growth() -> Column:
    """Return the clipped log growth per week, measured from the last positive count to span gaps."""
    count = F.col("actual_count")
    preceding_window = series_window().rowsBetween(Window.unboundedPreceding, -1)
    last_positive = F.last(
        F.when(count > 0, F.struct("date", count)), ignorenulls=True
    ).over(preceding_window)
    weeks = F.greatest(F.round(F.datediff("date", last_positive.date) / 7), F.lit(1))
    growth = (F.log1p(count) - F.log1p(last_positive.actual_count)) / weeks
    return F.when(
        count > 0, F.signum(growth) * F.least(F.abs(growth), F.lit(MAX_LOG_GROWTH))
    )


def _lagged_growth(lag: int) -> Column:
    """Return the growth ``lag`` reports ago, or 0 if it is null or outside the lookback period."""
    age_days = F.datediff("date", F.lag("date", lag).over(series_window()))
    growth = F.when(
        age_days <= MAX_LOOKBACK_DAYS, F.lag("growth", lag).over(series_window())
    )
    return F.coalesce(growth, F.lit(0.0))


def _build_examples(rates: DataFrame) -> DataFrame:
    """Build the features and ``growth`` label for each week that has a previous week's count."""
    actual = F.col("actual_count")
    previous = F.col("previous_count")
    examples = (
        weekly.cases(rates)
        .withColumnRenamed("weekly_count", "actual_count")
        .withColumns(
            {
                "previous_count": previous_week_value("actual_count"),
                "growth": _weekly_growth(),
            }
        )
        .withColumns(
            {
                name: _lagged_growth(lag)
                for lag, name in enumerate(GROWTH_LAG_COLUMNS, 1)
            }
        )
        .filter(previous.isNotNull())
        .withColumn("noise", 1 / F.sqrt(F.greatest(previous, F.lit(0)) + 1.0))
        .withColumns(
            {
                f"noisy_{name}": F.col(name) * F.col("noise")
                for name in GROWTH_LAG_COLUMNS
            }
        )
    )
    output_columns = "country_code", "date", previous, actual, "growth", *FEATURES
    return materialize(examples.select(*output_columns))


def weekly_cases(rates: DataFrame, learn_until: date = TRAIN_END_DATE) -> DataFrame:
    """Return one-week-ahead forecasts and actual counts for each week after ``learn_until``."""
    examples = _build_examples(rates)
    is_training = F.col("date") <= learn_until
    train_df = examples.filter(is_training & F.col("growth").isNotNull())
    growth = F.coalesce(
        fit_ridge(train_df, FEATURES, F.col("growth"), L2_PENALTY), F.lit(0.0)
    )
    raw_prediction = F.expm1(F.log1p(F.greatest("previous_count", F.lit(0))) + growth)
    predicted = F.greatest(raw_prediction, F.lit(0.0)).alias("predicted_count")
    test_df = examples.filter(~is_training)
    return test_df.select(
        "country_code", "date", "previous_count", "actual_count", predicted
    )


def surges(rates: DataFrame, learn_until: date = TRAIN_END_DATE) -> DataFrame:
    """Predict the probability that cases rise by at least 25% in each week after ``learn_until``."""
    is_surge = multiply_exact("actual_count", 4) >= multiply_exact("previous_count", 5)
    examples = _build_examples(rates).filter(F.col("previous_count") >= SURGE_MIN_CASES)
    is_training = F.col("date") <= learn_until
    prediction = fit_logistic(
        examples.filter(is_training), FEATURES, is_surge, L2_PENALTY
    )
    probability = F.coalesce(prediction, F.lit(0.5)).alias("surge_chance")
    test_df = examples.filter(~is_training)
    return test_df.select("country_code", "date", is_surge.alias("surged"), probability)

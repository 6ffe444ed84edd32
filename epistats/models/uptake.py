"""Per-country vaccination uptake projections from logistic growth curves."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epistats.functions.dates import week_start
from epistats.plans import weekly
from epistats.plans.vaccinations import top_level_rollup
from epistats.runtime import pickle_module_by_value
from epistats.schemas import UNKNOWN_CODE

TARGET_SHARE = 0.7
MIN_WEEKS = 6
HORIZON_DAYS = 3650

# The bounds allow campaigns of one month to several years; the typical rate is the initial guess.
SLOWEST_GROWTH = 0.004
TYPICAL_GROWTH = 0.03
FASTEST_GROWTH = 0.25
REWEIGHTING_ROUNDS = 4
ITERATIONS_PER_ROUND = 10

CURVE_SCHEMA = (
    "country_code string, weeks int, last_day double, share double, exceeds_population boolean, "
    "ceiling double, growth double, midpoint double, error double"
)

pickle_module_by_value(__name__)


def compute_weekly_shares(
    rates: DataFrame, reports: DataFrame, iso_codes: DataFrame, measure: str
) -> DataFrame:
    """Return a cumulative measure as a ``share`` of the population, per country and calendar week.

    The weekly median is robust to a double-counted or mistyped day; ``day`` is the epoch day it
    represents. Values are summed across a code's prefixes, forward-filling weeks with no report.
    A share may exceed 1 because of a data error or an understated population.
    """
    persons = F.col("persons")
    country_window = Window.partitionBy("country_code").orderBy("week")
    previous_persons = F.lag(persons, 1, 0).over(
        Window.partitionBy("country_code", "prefix").orderBy("week")
    )
    share = F.sum("gain").over(country_window) / F.col("population")
    return (
        top_level_rollup(reports.where(F.col(measure) >= 0), iso_codes)
        .where(F.col("country_code") != UNKNOWN_CODE)
        .groupBy("country_code", "prefix", week_start("date").alias("week"))
        .agg(
            F.median(F.unix_date("date")).alias("day"),
            F.median(measure).alias("persons"),
        )
        .withColumn("gain", persons - previous_persons)
        .groupBy("country_code", "week")
        .agg(F.avg("day").alias("day"), F.sum("gain").alias("gain"))
        .join(weekly.get_populations(rates), "country_code")
        .select("country_code", "day", share.alias("share"))
    )


def _logistic_with_jacobian(
    params: np.ndarray, day: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Evaluate each curve and its Jacobian with respect to ceiling, growth and midpoint."""
    ceiling, growth, midpoint = params.T[:, :, None]
    sigmoid = (1 + np.tanh(growth * (day - midpoint) / 2)) / 2
    derivative = ceiling * sigmoid * (1 - sigmoid)
    return ceiling * sigmoid, np.stack(
        [sigmoid, derivative * (day - midpoint), -derivative * growth], axis=1
    )


def _fit_logistic_curves(
    day: np.ndarray, share: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one logistic curve per row by Levenberg-Marquardt and return its parameters and MAE.

    Outlier weeks are downweighted, and the ceiling is bounded between the current share and 1.
    A current share above 1 implies a wrong population, so the upper bound becomes twice that share.
    """
    current_share = np.median(share[:, -3:], axis=1)
    initial_midpoint = day[
        np.arange(len(day)), (share < current_share[:, None] / 2).sum(axis=1)
    ]
    params = np.column_stack(
        [current_share, np.full(len(day), TYPICAL_GROWTH), initial_midpoint]
    )
    lower_bounds = np.column_stack(
        np.broadcast_arrays(
            current_share, SLOWEST_GROWTH, initial_midpoint - HORIZON_DAYS
        )
    )
    max_ceiling = np.where(current_share > 1, 2 * current_share, 1)
    upper_bounds = np.column_stack(
        np.broadcast_arrays(
            max_ceiling, FASTEST_GROWTH, initial_midpoint + HORIZON_DAYS
        )
    )
    weight = np.ones_like(share)
    for _ in range(REWEIGHTING_ROUNDS):
        damping = np.full((len(day), 1, 1), 0.01)
        for _ in range(ITERATIONS_PER_ROUND):
            fitted, jacobian = _logistic_with_jacobian(params, day)
            weighted_jacobian = jacobian * weight[:, None]
            normal_matrix = (weighted_jacobian @ jacobian.mT) * (
                1 + damping * np.eye(3)
            ) + 1e-30 * np.eye(3)
            step = np.linalg.solve(
                normal_matrix, weighted_jacobian @ (share - fitted)[:, :, None]
            )[:, :, 0]
            candidate = np.clip(params + step, lower_bounds, upper_bounds)
            loss_reduction = (share - fitted) ** 2 - (
                share - _logistic_with_jacobian(candidate, day)[0]
            ) ** 2
            improved = (weight * loss_reduction).sum(axis=1) > 0
            params[improved] = candidate[improved]
            damping *= np.where(improved, 0.25, 4)[:, None, None]
        abs_error = np.abs(share - _logistic_with_jacobian(params, day)[0])
        weight = 1 / (
            1
            + (abs_error / (5 * np.median(abs_error, axis=1, keepdims=True) + 1e-9))
            ** 2
        )
    return params, abs_error.mean(axis=1)


def _fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fit curves for each batch, vectorizing over countries with the same number of weeks."""
    for batch in batches:
        for num_weeks, countries in batch.groupby(batch["days"].map(len)):
            day = np.stack(countries["days"])
            share = np.stack(countries["shares"])
            params, error = _fit_logistic_curves(day, share)
            exceeds_population = (share > 1).any(axis=1)
            observed = (
                countries["country_code"],
                num_weeks,
                day[:, -1],
                share[:, -1],
                exceeds_population,
            )
            yield pd.DataFrame(dict(enumerate([*observed, *params.T, error])))


def _as_date(day: Column) -> Column:
    return F.date_from_unix_date(F.ceil(day).try_cast("int"))


def project_uptake(shares: DataFrame, target: float = TARGET_SHARE) -> DataFrame:
    """Project uptake by fitting a logistic curve per country to :func:`compute_weekly_shares` output.

    ``target_date`` is when the curve crosses the target, or null if it never does. ``outlook`` is
    one of ``reached``, ``on_course``, ``distant`` (over ten years away), ``falls_short``,
    ``too_early`` (before the inflection point, when the ceiling estimate is unreliable) or
    ``too_few_weeks`` (projection columns are null). ``exceeds_population`` flags countries that
    have reported more vaccinated people than their population.
    """
    # The collected list is bounded because each country has one row per calendar week.
    weeks = F.sort_array(F.collect_list(F.struct("day", "share")))
    series = shares.groupBy("country_code").agg(
        weeks.day.alias("days"), weeks.share.alias("shares")
    )
    fits = series.mapInPandas(_fit_batches, CURVE_SCHEMA)
    ceiling = F.col("ceiling")
    midpoint = F.col("midpoint")
    last_day = F.col("last_day")
    target_day = midpoint - F.log(ceiling / target - 1) / F.col("growth")
    has_enough_weeks = F.col("weeks") >= MIN_WEEKS
    outlook = (
        F.when(~has_enough_weeks, "too_few_weeks")
        .when(target_day <= last_day, "reached")
        .when(midpoint > last_day, "too_early")
        .when(target_day <= last_day + HORIZON_DAYS, "on_course")
        .when(target_day.isNotNull(), "distant")
        .otherwise("falls_short")
    )
    projection = {
        "ceiling_pct": ceiling * 100,
        "growth_per_day": F.col("growth"),
        "fastest_on": _as_date(midpoint),
        "fit_error_pct": F.col("error") * 100,
        "target_date": _as_date(target_day),
    }
    return fits.select(
        "country_code",
        "weeks",
        _as_date(last_day).alias("last_reported"),
        (F.col("share") * 100).alias("vaccinated_pct"),
        *(
            F.when(has_enough_weeks, value).alias(name)
            for name, value in projection.items()
        ),
        outlook.alias("outlook"),
        "exceeds_population",
    )

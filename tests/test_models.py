"""Tests for model accuracy on held-out data, parameter recovery and absence of target leakage."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from epistats import schemas, sql_twins
from epistats.models import (
    forecast,
    nowcast,
    peer_groups,
    profiles,
    queries,
    uptake,
    vaccine_effect,
)
from epistats.plans.profiles import with_numeric_measures
from epistats.sources.inputs import Inputs
from tests import datasets
from tests.support import assert_same_rows, make_df, collect_tuples

EPOCH = date(1970, 1, 1)


@pytest.fixture(scope="module")
def inputs(spark, samples) -> Inputs:
    return Inputs(spark, str(samples / "sf0.01"))


def mean_abs_log_error(predicted, actual) -> float:
    return np.abs(np.log(predicted / actual)).mean()


def triple_column_where(df, column: str, condition):
    return df.withColumn(column, F.col(column) * F.when(condition, 3).otherwise(1))


LATER_WEEKS_SQL = f"""
    FROM ({sql_twins.statement("consecutive_weeks")})
    WHERE indicator = 'cases' AND date > '2021-03-31'
"""

# Expected output of each model, excluding the prediction in the last column.
EXPECTED_SQL = {
    "forecast_weekly_cases": f"""
        SELECT country_code, date, previous_weekly, weekly_count {LATER_WEEKS_SQL}
    """,
    "predict_case_surge": f"""
        SELECT country_code, date, 4 * weekly_count >= 5 * previous_weekly
        {LATER_WEEKS_SQL} AND previous_weekly >= 20
    """,
    "nowcast_recent_weeks": f"""
        SELECT country_code, date, first(weekly_count ORDER BY fetched_at, file_id, pos),
            first(weekly_count ORDER BY fetched_at DESC, file_id, pos)
        FROM ({sql_twins.statement("coded_records")})
        WHERE indicator = 'cases' AND weekly_count > 0 AND date > '2021-08-13'
        GROUP BY ALL HAVING min(fetched_at)::DATE - date <= 7
    """,
    "impute_profile_gdp": f"""
        SELECT profile_id, if(gpd_per_capita > 0, if(profile_id % 5, 'train', 'test'), 'missing'),
            gpd_per_capita
        FROM ({sql_twins.statement("stripped_profiles")})
    """,
}


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_model_returns_one_finite_prediction_per_example(spark, duck, data_dir, name):
    rows = collect_tuples(getattr(queries, name)(spark, data_dir))
    assert_same_rows(
        (row[:-1] for row in rows), duck.sql(EXPECTED_SQL[name]).fetchall()
    )
    assert all(0 <= row[-1] < math.inf for row in rows)


@pytest.fixture(params=["as stored", "with every third row lost"])
def weekly_rows(request, spark, samples, inputs):
    if request.param == "as stored":
        return inputs.rates_stored()
    return Inputs(spark, str(samples / "sf0.1")).rates_stored().where("row_id % 3 > 0")


def test_forecast_beats_previous_week_baseline(weekly_rows):
    result_pdf = forecast.weekly_cases(weekly_rows).toPandas()
    assert (
        np.isfinite(result_pdf.predicted_count).all()
        and (result_pdf.predicted_count >= 0).all()
    )
    counts_pdf = (
        result_pdf.query("previous_count > 0 and actual_count > 0").filter(
            like="_count"
        )
        + 1
    )
    assert len(counts_pdf) >= 1000
    baseline_error = mean_abs_log_error(
        counts_pdf.previous_count, counts_pdf.actual_count
    )
    assert (
        mean_abs_log_error(counts_pdf.predicted_count, counts_pdf.actual_count)
        <= 0.85 * baseline_error
    )


def test_surge_classifier_meets_auc_threshold(weekly_rows):
    result_pdf = forecast.surges(weekly_rows).toPandas()
    assert result_pdf.surge_chance.between(0, 1).all()
    positive_scores, negative_scores = (
        result_pdf.surge_chance[result_pdf.surged == label].to_numpy()
        for label in (True, False)
    )
    assert np.greater.outer(positive_scores, negative_scores).mean() >= 0.8


@pytest.mark.parametrize(
    ("model", "answer"),
    [(forecast.weekly_cases, "predicted_count"), (forecast.surges, "surge_chance")],
)
def test_predictions_do_not_use_current_or_future_counts(inputs, model, answer):
    week = date(2021, 4, 2)
    rates_df = inputs.rates_stored()
    original, perturbed = (
        collect_tuples(model(df).where(F.col("date") == week), "country_code", answer)
        for df in (
            rates_df,
            triple_column_where(rates_df, "weekly_count", F.col("date") >= week),
        )
    )
    assert original
    assert_same_rows(perturbed, original)


def test_nowcast_beats_first_report_baseline_without_revision_leakage(spark, inputs):
    result_df = queries.nowcast_recent_weeks(spark, inputs.root)
    revised_pdf = result_df.where("date < '2021-09-01'").toPandas()
    assert len(revised_pdf) >= 100
    baseline_error = mean_abs_log_error(
        revised_pdf.first_count, revised_pdf.latest_count
    )
    assert (
        mean_abs_log_error(revised_pdf.predicted_count, revised_pdf.latest_count)
        <= 0.6 * baseline_error
    )

    is_revision = (F.col("date") > nowcast.TRAIN_END_DATE) & (
        F.datediff("fetched_at", "date") > 7
    )
    perturbed_df = nowcast.estimate_final_counts(
        triple_column_where(inputs.feed_records(), "weekly_count", is_revision)
    )
    assert_same_rows(
        *(collect_tuples(df.drop("latest_count")) for df in (perturbed_df, result_df))
    )


def test_gdp_imputation_beats_median_baseline_without_test_set_leakage(spark, inputs):
    result_df = queries.impute_profile_gdp(spark, inputs.root)
    result_pdf = result_df.toPandas()
    assert (
        set(result_pdf.role) == {"train", "test", "missing"}
        and (result_pdf.estimated_gdp > 0).all()
    )
    train_pdf = result_pdf[result_pdf.role == "train"]
    test_pdf = result_pdf[result_pdf.role == "test"]
    baseline_error = mean_abs_log_error(
        train_pdf.gpd_per_capita.median(), test_pdf.gpd_per_capita
    )
    assert (
        mean_abs_log_error(test_pdf.estimated_gdp, test_pdf.gpd_per_capita)
        <= 0.5 * baseline_error
    )

    is_held_out = F.col("profile_id") % 5 == 0
    perturbed_df = profiles.impute_gdp(
        triple_column_where(inputs.country_profiles(), "gpd_per_capita", is_held_out)
    )
    assert_same_rows(
        *(
            collect_tuples(df, "profile_id", "estimated_gdp")
            for df in (perturbed_df, result_df)
        )
    )


@pytest.mark.parametrize(
    ("known", "estimate"), [([], None), ([100.0], 100), ([100.0, 400.0], 200)]
)
def test_gdp_imputation_handles_empty_and_tiny_training_sets(spark, known, estimate):
    rows = (
        {"profile_id": n, "gpd_per_capita": gdp}
        for n, gdp in enumerate([7.0, *known, None])
    )
    result_df = profiles.impute_gdp(make_df(spark, schemas.STORED_PROFILES, rows))
    assert collect_tuples(result_df, "estimated_gdp") == [
        (pytest.approx(estimate),)
    ] * (len(known) + 2)


@pytest.mark.parametrize("copies", [0, 400])
def test_peer_groups_converge_with_lower_inertia_than_gdp_quartiles(
    spark, inputs, copies
):
    profiles_df = inputs.country_profiles()
    template_row = profiles_df.dropna().first().asDict()
    duplicates = (template_row | {"profile_id": -i} for i in range(1, copies + 1))
    profiles_df = profiles_df.union(make_df(spark, schemas.STORED_PROFILES, duplicates))
    numeric_df = with_numeric_measures(profiles_df).select(
        "profile_id", *peer_groups.MEASURES
    )
    result_pdf = numeric_df.join(
        peer_groups.assign_peer_groups(profiles_df), "profile_id"
    ).toPandas()
    result_pdf = result_pdf.sort_values(["gpd_per_capita", "profile_id"])
    features = result_pdf[list(peer_groups.MEASURES)].dropna()
    features, cluster_ids = (features - features.mean()) / features.std(
        ddof=0
    ), result_pdf.cluster.dropna()
    assert list(cluster_ids.index) == list(features.index) and set(cluster_ids) == {
        0,
        1,
        2,
        3,
    }

    def compute_inertia(labels) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroid_offsets = (
        features.to_numpy()[:, None] - features.groupby(cluster_ids).mean().to_numpy()
    )
    assert (
        (centroid_offsets**2).sum(axis=2).argmin(axis=1) == cluster_ids
    ).mean() >= 0.98
    assert compute_inertia(cluster_ids) < compute_inertia(
        np.arange(len(features)) * 4 // len(features)
    )


def test_identical_profiles_share_one_cluster(spark):
    profile = dict.fromkeys(peer_groups.MEASURES, "0,1") | {"gpd_per_capita": 0.1}
    profiles_df = make_df(
        spark, schemas.STORED_PROFILES, (profile | {"profile_id": n} for n in range(9))
    )
    assert (
        len(set(collect_tuples(peer_groups.assign_peer_groups(profiles_df), "cluster")))
        == 1
    )


def test_regression_matches_numpy_lstsq(spark, duck, data_dir):
    countries = duck.sql(f"""
        SELECT burden, gpd_per_capita, populational_density_sqr_mi
        FROM ({sql_twins.statement("country_burdens")})
        WHERE burden > 0 AND gpd_per_capita > 0 AND populational_density_sqr_mi > 0
    """).fetchall()
    coefficients, r_squared = [None] * 3, None
    if countries:
        y, *features = np.log(countries).T
        design_matrix = np.column_stack([np.ones(len(y)), *features])
        coefficients = np.linalg.lstsq(design_matrix, y)[0]
        r_squared = np.var(design_matrix @ coefficients) / np.var(y)
    terms = zip(("intercept", "log_gdp", "log_density"), coefficients)
    expected = [(*term, len(countries), r_squared) for term in terms]
    assert_same_rows(
        collect_tuples(queries.regress_cases_on_profile(spark, data_dir)), expected
    )


def test_regression_returns_null_coefficients_for_collinear_features(spark):
    countries_df = spark.range(1, 9).selectExpr(
        "id % 3 + 1 AS burden",
        "id AS gpd_per_capita",
        "7 * id * id AS populational_density_sqr_mi",
    )
    assert set(collect_tuples(profiles.regress_burden(countries_df).drop("term"))) == {
        (None, 8, None)
    }


def test_uptake_curves_are_recovered_despite_outlier(spark):
    def make_logistic_curve(
        code: str, ceiling: float, midpoint: int, weeks: int = 30
    ) -> list[tuple]:
        days = range(0, 7 * weeks, 7)
        return [
            (code, 1.0 * d, ceiling / (1 + math.exp(-0.04 * (d - midpoint))))
            for d in days
        ]

    shares = make_logistic_curve("on_course", 0.9, 190) + make_logistic_curve(
        "reached", 0.8, 90
    )
    shares += make_logistic_curve("falls_short", 0.5, 100) + make_logistic_curve(
        "too_early", 0.8, 300
    )
    shares += make_logistic_curve(
        "too_few_weeks", 0.8, 0, weeks=1
    ) + make_logistic_curve("never_began", 0.0, 0)
    shares.append(("on_course", 100.5, 0.6))
    fits_df = uptake.project_uptake(
        spark.createDataFrame(shares, ["country_code", "day", "share"])
    )
    fits = {fit.country_code: fit for fit in fits_df.collect()}
    assert fits.pop("never_began").target_date is None
    assert [fit.outlook for fit in fits.values()] == list(fits)
    assert fits["on_course"].ceiling_pct == pytest.approx(90, abs=0.5)
    assert fits["on_course"].target_date == EPOCH + timedelta(222)


def test_uptake_projections_beat_no_change_baseline(inputs):
    reports_df = inputs.vaccinations()
    cutoff = (date(2021, 6, 20) - EPOCH).days
    rates_df = inputs.rates_stored()
    iso_codes_df = inputs.iso_codes()
    shares_df = uptake.compute_weekly_shares(
        rates_df, reports_df, iso_codes_df, schemas.VACCINATED
    )
    fits_df = uptake.project_uptake(shares_df.where(shares_df.day <= cutoff)).dropna(
        subset="ceiling_pct"
    )
    test_pdf = (
        shares_df.where(shares_df.day > cutoff + 28)
        .toPandas()
        .merge(fits_df.toPandas())
    )
    days_from_midpoint = test_pdf.day - test_pdf.fastest_on.map(
        lambda day: (day - EPOCH).days
    )
    projected_pct = test_pdf.ceiling_pct / (
        1 + np.exp(-test_pdf.growth_per_day * days_from_midpoint)
    )
    baseline_error = (test_pdf.vaccinated_pct - 100 * test_pdf.share).abs().mean()
    assert (projected_pct - 100 * test_pdf.share).abs().mean() <= 0.4 * baseline_error


def test_weekly_shares_sum_all_country_prefixes_without_capping_at_population(spark):
    monday = date(2021, 3, 1)
    counts_by_prefix = {"AA": [10, 30, 60, 90], "AB": [5, None, 20, 30]}
    reports = (
        {
            "location_key": prefix,
            "date": monday + timedelta(7 * week),
            schemas.VACCINATED: vaccinated,
        }
        for prefix, series in counts_by_prefix.items()
        for week, vaccinated in enumerate(series)
    )
    shares_df = uptake.compute_weekly_shares(
        make_df(
            spark, schemas.STORED_RATES, [{"country_code": "AAA", "population": 100}]
        ),
        make_df(spark, schemas.VACCINATIONS, reports),
        spark.createDataFrame([("AA", "AAA"), ("AB", "AAA ")], ["iso2", "iso3"]),
        schemas.VACCINATED,
    )
    assert collect_tuples(shares_df.orderBy("day"), "share") == [
        (0.15,),
        (0.35,),
        (0.8,),
        (1.2,),
    ]
    fit = uptake.project_uptake(shares_df).first()
    assert (fit.weeks, fit.vaccinated_pct, fit.exceeds_population) == (4, 120, True)


def test_target_date_is_reported_beyond_forecast_horizon(spark, monkeypatch):
    monkeypatch.setattr(uptake, "HORIZON_DAYS", 40)
    shares = [
        ("A", 1.0 * d, 0.71 / (1 + math.exp(-0.03 * (d - 150))))
        for d in range(0, 210, 7)
    ]
    fit = uptake.project_uptake(
        spark.createDataFrame(shares, ["country_code", "day", "share"])
    ).first()
    assert (fit.outlook, fit.target_date) == ("distant", EPOCH + timedelta(292))


def test_assign_peer_groups_raises_when_not_converged(inputs):
    with pytest.raises(RuntimeError, match="settled"):
        peer_groups.assign_peer_groups(inputs.country_profiles(), max_steps=1)


def test_vaccination_models_return_results_for_sample_data(spark, samples):
    sample_dir = str(samples / "sf0.01")
    reporting_countries = datasets.connect(sample_dir).sql(f"""
        SELECT DISTINCT trim(iso3) FROM vaccinations
        JOIN iso_codes ON iso2 = split_part(location_key, '_', 1)
        WHERE date IS NOT NULL AND {schemas.VACCINATED} >= 0
            AND trim(iso3) IN (SELECT trim(country_code) FROM rates_stored WHERE population > 0)
    """)
    projected_countries = collect_tuples(
        queries.project_vaccination_uptake(spark, sample_dir), "country_code"
    )
    assert projected_countries and sorted(projected_countries) == sorted(
        reporting_countries.fetchall()
    )
    standard_errors = collect_tuples(
        queries.estimate_vaccination_effect(spark, sample_dir), "standard_error"
    )
    assert len(standard_errors) == 9 and all(
        0 < error < 1 for (error,) in standard_errors
    )


def test_simulated_vaccine_effect_is_recovered_after_adjusting_for_season_and_wealth(
    spark,
):
    rng, true_effect = random.Random(1), -1.2
    rate_rows, share_rows, profile_rows = [], [], []
    for i in range(60):
        name = f"C{i}"
        wealth = rng.random()
        country_effect = rng.gauss(0, 0.5)
        uptake_rate = 0.02 + 0.05 * wealth + 0.05 * rng.random()
        gdp = math.exp(8 + wealth)
        profile_rows.append({"profile_id": i, "country": name, "gpd_per_capita": gdp})
        for month in range(12):
            day = date(2021, month + 1, 1)
            coverage = uptake_rate * max(0, month - 4)
            drift = 0.3 * math.sin(month) - 0.1 * wealth * month + rng.gauss(0, 0.02)
            cases = 100 if month == i else 10**6
            deaths = int(
                cases / 100 * math.exp(country_effect + drift + true_effect * coverage)
            )
            for indicator, count, lag_days in (
                ("cases", cases, 0),
                ("deaths", deaths, 14),
            ):
                report_date = day + timedelta(lag_days)
                row = {
                    "indicator": indicator,
                    "weekly_count": count,
                    "date": report_date,
                }
                rate_rows.append(
                    row
                    | {"row_id": len(rate_rows), "country": name, "country_code": name}
                )
            if coverage:
                share_rows.append((name, float((day - EPOCH).days), coverage))
    fits_df = vaccine_effect.estimate(
        make_df(spark, schemas.STORED_RATES, rate_rows),
        spark.createDataFrame(share_rows, ["country_code", "day", "share"]),
        make_df(spark, schemas.STORED_PROFILES, profile_rows),
        lags=[2],
    )
    _, confounded_fit, fit = fits_df.orderBy("adjusted_for").collect()
    assert (fit.adjusted_for, fit.countries) == ("country, season, wealth", 60)
    assert fit.country_months == 60 * 7
    assert confounded_fit.coefficient < true_effect - 0.5
    assert abs(fit.coefficient - true_effect) < 3 * fit.standard_error < 0.15
    assert fit.reduction_low_pct < fit.reduction_pct < fit.reduction_high_pct


@pytest.mark.parametrize(
    "query",
    [
        queries.forecast_weekly_cases,
        queries.predict_case_surge,
        queries.nowcast_recent_weeks,
        queries.impute_profile_gdp,
        queries.cluster_country_profiles,
        queries.project_vaccination_uptake,
        queries.estimate_vaccination_effect,
    ],
)
def test_empty_inputs_give_no_rows(spark, samples, tmp_path, query):
    datasets.write_empty(samples, tmp_path)
    assert collect_tuples(query(spark, str(tmp_path))) == []

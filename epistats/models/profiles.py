"""Country profile models: GDP imputation and case burden regression."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistats.functions.aggregates import has_multiple_values
from epistats.models.linear import fit_ridge
from epistats.plans.profiles import with_numeric_measures
from epistats.runtime import materialize
from epistats.schemas import TEXT_MEASURES

HOLDOUT_INTERVAL = 5
GDP_PENALTY = 0.05

# Two features are treated as collinear if their squared correlation is within this tolerance of 1.
COLLINEARITY_TOLERANCE = 1e-12


def impute_gdp(profiles: DataFrame) -> DataFrame:
    """Estimate each profile's GDP per capita from its other measures by log-scale ridge regression.

    ``role`` marks each profile's GDP as ``train``, ``test`` (held out) or ``missing``. Null
    features are filled with the training mean, and estimates are clipped to the training range.
    """
    gdp = F.col("gpd_per_capita")
    role = (
        F.when(gdp.isNull() | (gdp <= 0), "missing")
        .when(F.col("profile_id") % HOLDOUT_INTERVAL == 0, "test")
        .otherwise("train")
    )
    # asinh acts like a log transform on skewed measures but also handles zeros and negatives.
    features = (F.asinh(name).alias(name) for name in TEXT_MEASURES)
    numeric_df = with_numeric_measures(profiles)
    examples = materialize(
        numeric_df.select("profile_id", role.alias("role"), gdp, *features)
    )
    is_training = F.col("role") == "train"
    train_stats = examples.filter(is_training).agg(
        F.min(gdp), F.max(gdp), *map(F.avg, TEXT_MEASURES)
    )
    min_gdp, max_gdp, *means = train_stats.first()
    imputed_df = examples.fillna(
        {name: mean or 0.0 for name, mean in zip(TEXT_MEASURES, means)}
    )
    estimate = F.exp(
        fit_ridge(
            imputed_df.filter(is_training), TEXT_MEASURES, F.log(gdp), GDP_PENALTY
        )
    )
    clipped = F.least(F.greatest(estimate, F.lit(min_gdp)), F.lit(max_gdp))
    return imputed_df.select("profile_id", "role", gdp, clipped.alias("estimated_gdp"))


def regress_burden(countries: DataFrame) -> DataFrame:
    """Regress log burden on log GDP per capita and log density using OLS in a single aggregation.

    Coefficients are null if the solution is not unique, which a regularized solver would hide.
    """
    measures = ("burden", "gpd_per_capita", "populational_density_sqr_mi")
    log_df = countries.select(*map(F.log, measures)).toDF("y", "g", "d").dropna()
    var_g, var_d, cov_gd, cov_gy, cov_dy = (
        F.covar_pop(a, b) for a, b in ("gg", "dd", "gd", "gy", "dy")
    )
    determinant = var_g * var_d - cov_gd * cov_gd
    is_identifiable = (
        has_multiple_values("y")
        & has_multiple_values("g")
        & has_multiple_values("d")
        & (determinant > COLLINEARITY_TOLERANCE * var_g * var_d)
    )
    gdp_coef = F.when(
        is_identifiable, F.try_divide(cov_gy * var_d - cov_dy * cov_gd, determinant)
    )
    density_coef = F.when(
        is_identifiable, F.try_divide(cov_dy * var_g - cov_gy * cov_gd, determinant)
    )
    fit = log_df.agg(
        (F.avg("y") - gdp_coef * F.avg("g") - density_coef * F.avg("d")).alias(
            "intercept"
        ),
        gdp_coef.alias("log_gdp"),
        density_coef.alias("log_density"),
        F.count("*").alias("countries"),
        F.try_divide(gdp_coef * cov_gy + density_coef * cov_dy, F.var_pop("y")).alias(
            "r_squared"
        ),
    )
    terms = fit.unpivot(["countries", "r_squared"], None, "term", "coefficient")
    return terms.select("term", "coefficient", "countries", "r_squared")

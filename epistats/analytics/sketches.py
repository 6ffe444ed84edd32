"""Single-pass estimates from mergeable sketches, with shuffle size independent of input size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistats.functions import locations
from epistats.functions.aggregates import sum_or_zero
from epistats.plans import weekly
from epistats.plans.vaccinations import with_prefix

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14
DISTINCT_COUNTS = {
    "locations": ["location_key"],
    "prefixes": ["prefix"],
    "location_days": ["location_key", "date"],
}

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 1000

HEAVY_HITTER_SHARE = 0.01
# Tracking this many prefixes keeps the frequency error below 0.1 percent of the total row count.
TRACKED_PREFIXES = 4096
FREQUENCY_ERROR = 0.001
# Merge per-task sketches in this many groups first, so that no single task receives them all.
MERGE_GROUPS = 256


def estimate_distinct_locations(reports: DataFrame) -> DataFrame:
    """Estimate distinct locations, prefixes and location-days by month and overall (null month)."""
    sketches = (
        F.hll_sketch_agg(F.xxhash64(*columns), DISTINCT_SKETCH_BITS).alias(name)
        for name, columns in DISTINCT_COUNTS.items()
    )
    monthly = (
        with_prefix(reports)
        .groupBy(F.trunc("date", "month").alias("month"))
        .agg(F.count("*").alias("row_count"), *sketches)
    )
    overall = monthly.agg(
        sum_or_zero("row_count").alias("row_count"),
        *(F.hll_union_agg(name, True).alias(name) for name in DISTINCT_COUNTS),
    )
    combined = monthly.unionByName(overall, allowMissingColumns=True)
    return combined.withColumns(
        {name: _estimate_cardinality(name) for name in DISTINCT_COUNTS}
    )


def _estimate_cardinality(sketch_col: str) -> Column:
    return F.coalesce(F.hll_sketch_estimate(sketch_col), F.lit(0))


def estimate_rate_quantiles(rates: DataFrame) -> DataFrame:
    """Estimate quantiles of 14-day rates across countries, per indicator and week."""
    values = F.percentile_approx(
        "rate_14_day", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantiles = (values[index].alias(name) for index, name in enumerate(QUANTILES))
    valid_rates = weekly.filter_coded_rows(rates).filter(
        F.col("rate_14_day").isNotNull()
    )
    return valid_rates.groupBy("indicator", "date").agg(
        F.count("*").alias("row_count"), *quantiles
    )


def find_heavy_hitters(
    reports: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find all prefixes with at least ``min_share`` of the rows; may include some just below it."""
    prefixes = reports.select(locations.prefix("location_key").alias("prefix"))
    sketch_sql = f"approx_top_k_accumulate(prefix, {TRACKED_PREFIXES})"
    combine_sql = f"approx_top_k_combine(sketch, {TRACKED_PREFIXES})"
    estimate_sql = f"approx_top_k_estimate({combine_sql}, {TRACKED_PREFIXES})"
    top_k = (
        prefixes.filter(F.col("prefix").isNotNull())
        .groupBy((F.spark_partition_id() % MERGE_GROUPS).alias("merge_group"))
        .agg(F.expr(sketch_sql).alias("sketch"), F.count("*").alias("rows"))
        # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
        .groupBy(F.lit(True))
        .agg(F.expr(estimate_sql).alias("frequent"), F.sum("rows").alias("total_rows"))
    )
    counts = top_k.select(
        F.inline("frequent").alias("prefix", "estimated_rows"), "total_rows"
    )
    return counts.filter(
        F.col("estimated_rows") >= (min_share - FREQUENCY_ERROR) * F.col("total_rows")
    )

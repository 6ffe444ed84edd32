"""Tests for queries with no SQL equivalent, using brute-force references or error bounds."""

import unicodedata
from bisect import bisect_left, bisect_right
from statistics import mean

import pytest
from pyspark.sql import functions as F

from epistats import sql_twins
from epistats.analytics import queries as analytics
from epistats.analytics.sketches import find_heavy_hitters
from epistats.quality import queries as quality
from epistats.quality import tables
from epistats.quality.matching import suggest_profiles
from epistats.sources.inputs import Inputs
from tests import brute_force, datasets
from tests.support import assert_same_rows, collect_tuples


def test_verify_load(spark, data_dir):
    expected = []
    for table in ("rates_stored", "country_profiles", "vaccinations"):
        rows = datasets.read(data_dir, table)
        for column in datasets.INPUT_SCHEMAS[table]:
            values = [row[column] for row in rows]
            null_count = sum(repr(value) in ("None", "nan") for value in values)
            fill_value_count = sum(value in ("", 0) for value in values)
            expected.append(
                (table, column, len(rows), null_count, fill_value_count, True)
            )
    assert_same_rows(collect_tuples(quality.verify_load(spark, data_dir)), expected)


def test_filled_or_dropped_column_fails_verification(spark):
    source_df = spark.createDataFrame(
        [(1, None, 1)], "kept int, filled string, lost int"
    )
    report_df = tables.compare_load(source_df, source_df.fillna("").drop("lost"))
    matches_by_column = dict(collect_tuples(report_df, "column_name", "matches_input"))
    assert matches_by_column == {"kept": True, "filled": False, "lost": False}


def test_match_country_names(spark, data_dir):
    def normalize_name(name: str) -> str:
        base_chars = (
            c
            for c in unicodedata.normalize("NFD", name)
            if not unicodedata.combining(c)
        )
        return "".join(base_chars).lower().replace("&", "and")

    rate_names, profile_names = (
        {(row["country"] or "").strip() for row in datasets.read(data_dir, table)}
        - {""}
        for table in ("rates_stored", "country_profiles")
    )
    unmatched = {name: normalize_name(name) for name in rate_names - profile_names}
    candidates = {name: normalize_name(name) for name in profile_names - rate_names}
    actual = collect_tuples(quality.match_country_names(spark, data_dir))
    assert_same_rows(actual, brute_force.closest_spellings(unmatched, candidates))


def test_country_register_maps_each_identifier_to_its_connected_component(
    spark, data_dir
):
    def make_node_id(kind: str, value: str | None) -> str | None:
        node_id = f"{kind}:{(value or '').strip()}"
        return (
            None
            if node_id in (f"{kind}:", "name:EU/EEA (total)", "code:-99")
            else node_id
        )

    def read_node_groups(table: str, **column_kinds: str) -> set[tuple]:
        rows = datasets.read(data_dir, table)
        return {
            tuple(
                make_node_id(kind, row[column]) for column, kind in column_kinds.items()
            )
            for row in rows
        }

    groups = read_node_groups("rates_stored", country="name", country_code="code")
    groups |= read_node_groups("iso_codes", iso2="prefix", iso3="code")
    groups |= read_node_groups("country_profiles", country="name")
    groups |= read_node_groups("country_shapes", iso_a3="code")
    for rate_name, profile_name, _ in collect_tuples(
        quality.match_country_names(spark, data_dir)
    ):
        groups.add(
            (make_node_id("name", rate_name), make_node_id("name", profile_name))
        )
    edges = [(a, b) for group in groups for a in group for b in group if a and b]
    expected = {}
    for root in sorted({a for a, _ in edges}):
        if root not in expected:
            expected |= dict.fromkeys(brute_force.hops([root], edges), root)
    actual = collect_tuples(quality.build_country_register(spark, data_dir))
    assert_same_rows(
        ((f"{row[0]}:{row[1]}", row[2]) for row in actual), expected.items()
    )


def test_name_matching_normalizes_accents_case_and_ampersands(spark):
    rates_df = spark.createDataFrame(
        [("São & Tomé ",), ("Mali",), ("Bali",), (None,)], ["country"]
    )
    profiles_df = spark.createDataFrame(
        [("SAO AND TOME",), (" Mali",), ("",)], ["country"]
    )
    expected = [("São & Tomé", "SAO AND TOME", 0), ("Bali", None, None)]
    assert_same_rows(collect_tuples(suggest_profiles(rates_df, profiles_df)), expected)


def test_stratified_sample_is_complete_unbiased_and_independent_of_partitioning(
    spark, data_dir
):
    rates_df = Inputs(spark, data_dir).rates_stored()
    sample = collect_tuples(quality.sample_for_inspection(spark, data_dir))
    assert set(sample) <= set(collect_tuples(rates_df))
    repartitioned_df = rates_df.repartition(7)
    resampled_df = tables.stratified_sample(
        repartitioned_df, ["continent", "indicator"], "row_id", 20
    )
    assert_same_rows(collect_tuples(resampled_df), sample)

    strata = {}
    sampled_ids = {row[0] for row in sample}
    relative_ranks = []
    for row_id, *stratum in sorted(
        collect_tuples(rates_df, "row_id", "continent", "indicator")
    ):
        strata.setdefault(tuple(stratum), []).append(row_id)
    for ids in strata.values():
        assert len(sampled_ids.intersection(ids)) == min(20, len(ids))
        relative_ranks += [
            (rank + 0.5) / len(ids)
            for rank, row_id in enumerate(ids)
            if row_id in sampled_ids
        ]
    assert (
        not relative_ranks
        or abs(mean(relative_ranks) - 0.5) <= 1.5 / len(relative_ranks) ** 0.5
    )


def test_distinct_counts_are_within_five_percent(spark, duck, data_dir):
    exact_counts = duck.sql("""
        SELECT date_trunc('month', date)::DATE AS month, count(*), count(DISTINCT location_key),
            count(DISTINCT split_part(location_key, '_', 1)), count(DISTINCT (location_key, date))
        FROM vaccinations WHERE date IS NOT NULL AND location_key IS NOT NULL
        GROUP BY ROLLUP (month)
    """).fetchall()
    estimates = collect_tuples(analytics.approx_reporting_locations(spark, data_dir))
    actual = {row[0]: row[1:] for row in estimates}
    assert len(actual) == len(exact_counts)
    for month, row_count, *distinct_counts in exact_counts:
        assert actual[month][0] == row_count
        assert list(actual[month][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_quantile_rank_error_is_within_one_percent(spark, duck, data_dir):
    weekly_rates = duck.sql(f"""
        SELECT (indicator, date), list(rate_14_day ORDER BY rate_14_day)
        FROM ({sql_twins.statement("stripped_rates")})
        WHERE indicator IN ('cases', 'deaths') AND country_code <> '' AND rate_14_day IS NOT NULL
        GROUP BY ALL
    """).fetchall()
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(analytics.approx_rate_quantiles(spark, data_dir))
    }
    assert len(actual) == len(weekly_rates)
    for group_key, rates in weekly_rates:
        count, *estimates = actual[group_key]
        assert count == len(rates) and set(estimates) <= set(rates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            assert bisect_left(rates, estimate) <= (quantile + 0.01) * count
            assert bisect_right(rates, estimate) >= (quantile - 0.01) * count - 1


def test_heavy_hitters_are_within_error_bounds(spark, duck, data_dir):
    statement = "SELECT split_part(location_key, '_', 1), count(*) FROM vaccinations"
    exact_counts = dict(
        duck.sql(f"{statement} WHERE location_key IS NOT NULL GROUP BY ALL").fetchall()
    )
    total = sum(exact_counts.values())
    actual = collect_tuples(analytics.approx_heavy_reporters(spark, data_dir))
    assert {row[0] for row in actual} >= {
        prefix for prefix in exact_counts if exact_counts[prefix] >= total / 100
    }
    for prefix, estimate, row_count in actual:
        assert row_count == total
        assert (
            abs(estimate - exact_counts[prefix]) <= total / 200 <= exact_counts[prefix]
        )


def test_heavy_hitter_is_found_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN 'QX_A' WHEN id % 250 = 1 THEN 'NA' ELSE string(id) END"
    reports_df = spark.range(200_000).select(F.expr(key_expr).alias("location_key"))
    assert collect_tuples(find_heavy_hitters(reports_df)) == [
        ("QX", pytest.approx(2000, abs=1000), 200_000)
    ]

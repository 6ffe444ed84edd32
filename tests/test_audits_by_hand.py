"""Tests for audits, snapshots and repairs on small synthetic inputs with hand-computed results."""

import json
from datetime import date, datetime, timedelta

import pytest

from epistats import schemas
from epistats.analytics import cases
from epistats.geo.outbreaks import compute_neighbour_rates
from epistats.jobs import global_table
from epistats.jobs.retraction import retract_delivery
from epistats.plans import history
from epistats.quality import editions, feed
from epistats.quality.rates import reconcile_aggregate
from epistats.quality.register import country_register
from epistats.quality.vaccinations import summarize_reporting_delays
from epistats.reports.regions import weekly_rates
from epistats.sources import rates_feed
from tests.support import assert_same_rows, make_df, collect_tuples

WEEK = date(2021, 3, 5)
RUN_TIME = datetime(2027, 1, 2)


def stored(spark, *rows: dict):
    """Build a stored rates DataFrame, defaulting to cases in ``WEEK`` with sequential row IDs."""
    defaults = {"indicator": "cases", "date": WEEK, "updated_at": datetime(2021, 8, 1)}
    rows_with_ids = (
        defaults | {"row_id": row_id} | row for row_id, row in enumerate(rows)
    )
    return make_df(spark, schemas.STORED_RATES, rows_with_ids)


def create_feed_files(spark, *files: tuple[int, list[dict] | None]):
    """Build feed files with sequential IDs from (fetch day in August, records) pairs.

    Records default to cases in ``WEEK``.
    """
    defaults = {"indicator": "cases", "year_week": "2021-09"}
    rows = (
        {
            "file_id": file_id,
            "fetched_at": datetime(2021, 8, day),
            "body": records and json.dumps([defaults | record for record in records]),
        }
        for file_id, (day, records) in enumerate(files)
    )
    return make_df(spark, schemas.LANDED_DOCUMENTS, rows)


def parse_dated_records(files_df):
    return rates_feed.dated_records(rates_feed.parse_feed(files_df))


def count(code: str | None, weekly_count: int | None, **extra_fields) -> dict:
    return {"country_code": code, "weekly_count": weekly_count} | extra_fields


def test_delivery_summary_detects_duplicate_files(spark):
    records = [count("A", 1), count(" A", 2), count("B", 3, year_week="soon")]
    files_df = create_feed_files(
        spark,
        (2, records),
        (2, records),
        (2, None),
        (9, records),
        (9, None),
        (9, records[:1]),
    )
    assert collect_tuples(
        feed.summarize_deliveries(files_df).orderBy("fetched_at").drop("fetched_at")
    ) == [
        (3, 1, 1, 6, 4, 2, WEEK, WEEK),
        (3, 1, 1, 4, 3, 2, WEEK, WEEK),
    ]


@pytest.mark.parametrize(
    "totals, repaired",
    [
        ([100, 200, 300, 4, 500], [100, 200, 300, 300, 500]),
        ([100, 200, 300, 0, 4], [100, 200, 300, 300, 300]),
        ([100, 200, 300, 150, 0, 160], [100, 150, 150, 150, 150, 160]),
    ],
)
def test_only_sustained_decrease_lowers_earlier_totals(spark, totals, repaired):
    rows = (
        {
            "country_code": "A",
            "date": WEEK + timedelta(weeks=n),
            "cumulative_count": total,
        }
        for n, total in enumerate(totals)
    )
    result_df = cases.enforce_monotonic_totals(stored(spark, *rows)).orderBy("date")
    assert collect_tuples(result_df, "repaired_cumulative_count") == list(zip(repaired))


def test_neighbour_rates_keep_countries_without_borders_or_population(spark):
    country_stats = {
        "A": (10.0, 100),
        "B": (20.0, None),
        "C": (50.0, 300),
        "ISLE": (7.0, 5),
    }
    rows = (
        {"country_code": c, "rate_14_day": r, "population": p}
        for c, (r, p) in country_stats.items()
    )
    edges = [("A", "B"), ("B", "A"), ("B", "C"), ("C", "B")]
    borders_df = spark.createDataFrame(edges, ["country_code", "neighbour_code"])
    assert_same_rows(
        collect_tuples(
            compute_neighbour_rates(stored(spark, *rows), borders_df).drop("date")
        ),
        [
            ("A", 10.0, 0, None),
            ("B", 20.0, 2, 40.0),
            ("C", 50.0, 0, None),
            ("ISLE", 7.0, 0, None),
        ],
    )


def test_monthly_delay_distribution_covers_all_reports_with_location_key(spark):
    arrivals = [("A", 6, 0), ("A", 6, 23), ("B", 6, 1), ("A", 25, 0), (None, 7, 0)]
    rows = (
        {"date": WEEK, "location_key": key, "received_at": datetime(2021, 3, day, hour)}
        for key, day, hour in arrivals
    )
    delays_df = summarize_reporting_delays(make_df(spark, schemas.VACCINATIONS, rows))
    assert sorted(collect_tuples(delays_df.drop("month"))) == [
        (1, 3, 75.0),
        (20, 1, 100.0),
    ]


def test_regional_rate_is_population_weighted_over_countries_reporting_both_weeks(
    spark,
):
    country_stats = {"A": (1000, [1, 2]), "B": (9000, [3, 4]), "C": (500, [99])}
    rows = (
        count(
            name,
            weekly_count,
            country=name,
            population=population,
            date=WEEK - timedelta(weeks=lag),
        )
        for name, (population, counts) in country_stats.items()
        for lag, weekly_count in enumerate(counts)
    )
    profile_rows = (
        {"profile_id": n, "country": c, "region": "W".ljust(n)}
        for n, c in enumerate("ABC")
    )
    result_df = weekly_rates(
        stored(spark, *rows), make_df(spark, schemas.STORED_PROFILES, profile_rows)
    )
    assert collect_tuples(result_df) == [("W", "cases", WEEK, 2, 10, 10_000, 100.0)]


def test_aggregate_is_reconciled_against_distinct_country_codes_in_its_continent(spark):
    aggregate = {"country": f"{schemas.AGGREGATE_COUNTRY} ", "continent": "E"}
    rows = [
        count(None, 10, **aggregate),
        count("EU", 77, **aggregate),
        count("B", 5, continent="E "),
    ]
    rows += [
        count(code, weekly_count, continent="E")
        for code, weekly_count in (("A", 3), ("A ", 9), ("", 4))
    ]
    rows += [
        count("A", 1, indicator="deaths"),
        count(None, 2, indicator="deaths", **aggregate),
    ]
    result_df = reconcile_aggregate(stored(spark, *rows)).drop("date")
    assert sorted(collect_tuples(result_df)) == [
        ("cases", 10, 1, 3, 7),
        ("deaths", 2, 0, 0, 2),
    ]


def test_dedup_losses_are_counted_by_cause(spark):
    first_file = [
        count(None, 1, country="X"),
        count("", 2, country="Y"),
        count(None, 3, country="X"),
    ]
    second_file = [
        count(None, 4, country="X", indicator=None),
        count("A", 5, indicator=None),
    ]
    losses_df = feed.count_dedup_losses(
        parse_dated_records(create_feed_files(spark, (2, first_file), (2, second_file)))
    )
    assert sorted(collect_tuples(losses_df.drop("fetched_at"))) == [
        ("", 2, 1, 0, 1, 0),
        ("cases", 3, 1, 1, 0, 1),
    ]


def test_snapshot_prefers_feed_then_first_record_on_timestamp_tie(spark):
    as_of = datetime(2021, 8, 9)
    rates_df = stored(
        spark, count("A", 1, updated_at=as_of), count("B", 2), count("B ", 3)
    )
    on_time_records = [count("A", None), count("A", 5), count("", 6)]
    files_df = create_feed_files(spark, (9, on_time_records), (10, [count("B", 7)]))
    snapshot_df = history.snapshot_as_of(rates_df, parse_dated_records(files_df), as_of)
    assert_same_rows(
        collect_tuples(snapshot_df, "country_code", "weekly_count", "origin"),
        [("A", 0, "feed"), ("B", 2, "stored")],
    )


def test_country_register_links_codes_prefixes_and_name_variants(spark):
    countries = [
        ("Côte", "CIV"),
        ("Côte ", "CI2"),
        (schemas.AGGREGATE_COUNTRY, "EUR"),
        ("Mali", "-99"),
    ]
    register_df = country_register(
        stored(
            spark,
            *({"country": name, "country_code": code} for name, code in countries),
        ),
        spark.createDataFrame([("Cote",), (None,)], ["country"]),
        spark.createDataFrame([("C:I", " CIV")], ["iso2", "iso3"]),
        spark.createDataFrame([("-99",), ("EUR",)], ["iso_a3"]),
    )
    linked_ids = [("name", "Côte"), ("name", "Cote"), ("code", "CIV"), ("code", "CI2")]
    assert_same_rows(
        collect_tuples(register_df),
        [
            *(
                (*identifier, "code:CI2", 2, 2, 1, True)
                for identifier in [*linked_ids, ("prefix", "C:I")]
            ),
            ("code", "EUR", "code:EUR", 0, 1, 0, False),
            ("name", "Mali", "name:Mali", 1, 0, 0, False),
        ],
    )


def test_diff_editions_reports_value_changes_and_ignores_formatting(spark):
    def make_edition(*rows: tuple):
        records = (dict(zip(("country", "coastline", "region"), row)) for row in rows)
        rows_with_ids = (
            row | {"profile_id": profile_id} for profile_id, row in enumerate(records)
        )
        return make_df(spark, schemas.STORED_PROFILES, rows_with_ids)

    old_df = make_edition(
        ("A ", "1,5", "W "), ("A", "9"), ("B", "2", "W"), ("C",), (None,)
    )
    new_df = make_edition(("A", " 1.5", "W"), ("B", None, "E"), ("D",), ("",))
    rates_df = stored(spark, {"country": "A"}, {"country": " A"}, {"country": "Z"})
    assert sorted(collect_tuples(editions.diff_editions(old_df, new_df, rates_df))) == [
        ("A", "unchanged", None, 2, 1, 2),
        ("B", "changed", "coastline,region", 1, 1, 0),
        ("C", "removed", None, 1, 0, 0),
        ("D", "added", None, 0, 1, 0),
    ]

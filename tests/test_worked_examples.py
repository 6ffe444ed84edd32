"""Tests for business rule edge cases, using small synthetic inputs and hand-calculated results."""

import json
from datetime import date, datetime, timedelta

from epistats import schemas
from epistats.analytics import cases, locations
from epistats.geo.neighbours import find_borders
from epistats.operators.joins import prune_to_dates_of
from epistats.plans import history, vaccinations
from epistats.sources.inputs import Inputs
from epistats.streaming.rates import track_revisions
from tests import datasets
from tests.support import (
    assert_same_rows,
    documents,
    make_df,
    polygon,
    square,
    collect_tuples,
)

DAY = date(2021, 3, 5)
RECORD_KEY = {"country_code": "FRA", "indicator": "cases", "year_week": "2021-09"}


def reports(spark, doses: list[tuple[str, int | None]]):
    rows = (
        {"date": DAY, "location_key": key, schemas.DOSES: count} for key, count in doses
    )
    return make_df(spark, schemas.VACCINATIONS, rows)


def weeks(spark, column: str, counts: list[int | None]):
    """Build one country's weekly time series starting at ``DAY``; ``None`` marks a missing week."""
    rows = (
        RECORD_KEY
        | {
            "row_id": n,
            "date": DAY + timedelta(weeks=n),
            "population": 10**5,
            column: count,
        }
        for n, count in enumerate(counts)
        if count is not None
    )
    return make_df(spark, schemas.STORED_RATES, rows)


def make_feed_file(day: int, weekly_count: float | None) -> dict:
    body = json.dumps([RECORD_KEY | {"weekly_count": weekly_count}])
    return {"file_id": day, "fetched_at": datetime(2021, 8, day), "body": body}


def test_only_top_level_rollup_avoids_double_counting_regions(spark):
    doses = [("FR", 10), ("FR_A", 4), ("FR_A_1", 1), ("DE", None), ("DE_A", 2)]
    doses += [("NA", 7), ("ZZ", 3)]
    codes_df = spark.createDataFrame(
        [("FR", "FRA"), ("DE", "DEU"), ("NA", "NAM")], ["iso2", "iso3"]
    )
    all_level_totals, top_level_totals = (
        dict(
            collect_tuples(
                rollup(reports(spark, doses), codes_df), "country_code", schemas.DOSES
            )
        )
        for rollup in (vaccinations.rollup, vaccinations.top_level_rollup)
    )
    assert all_level_totals == {"FRA": 15, "DEU": 2, "NAM": 7, "not found": 3}
    assert top_level_totals == {"FRA": 10, "DEU": None, "NAM": 7, "not found": 3}


def test_hierarchy_rollup_prefers_reported_doses_over_child_totals(spark):
    doses = [("X_A", 100), ("X_A_1_n", 5), ("X_B_1_n", 1), ("X_B_1_s", 2), ("X_B_2", 4)]
    derived_df = locations.roll_up_doses(reports(spark, doses)).filter("derived")
    expected = {"X_A_1": 5, "X_B_1": 3, "X_B": 7, "X": 107}
    assert dict(collect_tuples(derived_df, "location_key", "doses")) == expected


def test_wave_ends_at_missing_or_below_threshold_week(spark):
    counts = [60, 60, None, 50, 90, 90, 49, 70, 70, 0, 80, 80, 80, 80]
    waves_df = cases.detect_waves(weeks(spark, "weekly_count", counts))
    assert_same_rows(
        collect_tuples(waves_df, "wave_no", "weeks", "total_cases", "peak_date"),
        [(1, 3, 230, DAY + timedelta(weeks=4)), (2, 4, 320, DAY + timedelta(weeks=10))],
    )


def test_correction_lowers_earlier_totals_but_unknown_total_does_not(spark):
    repaired_df = cases.enforce_monotonic_totals(
        weeks(spark, "cumulative_count", [0, 10, 30, 0, 25, 40])
    )
    counts = collect_tuples(
        repaired_df.orderBy("date"),
        "repaired_cumulative_count",
        "repaired_weekly_count",
    )
    assert counts == [(0, 0), (10, 10), (25, 15), (25, 0), (25, 0), (40, 15)]


def test_borders_include_enclaves_and_exclude_corner_contacts(spark):
    outlines = {
        "HOST": polygon(square(0, 0, 4), square(1, 1, 1)),
        "ENCLAVE": polygon(square(1, 1, 1)[::-1]),
        "EAST": polygon(square(4, 0, 4)),
        "CORNER": polygon(square(-1, -1, 1)),
        "-99": polygon(square(0, 4, 4)),
    }
    rows = [(shape_id, *outline) for shape_id, outline in enumerate(outlines.items())]
    borders_df = find_borders(
        spark.createDataFrame(rows, schemas.to_ddl(schemas.SHAPES))
    ).drop("locality")
    forward_pairs = [("HOST", "ENCLAVE", 4), ("HOST", "EAST", 1)]
    assert_same_rows(
        collect_tuples(borders_df),
        forward_pairs + [(b, a, shared) for a, b, shared in forward_pairs],
    )


def test_prunes_dates_without_matching_weekly_record(spark):
    dates_df = spark.createDataFrame(
        [(DAY + timedelta(n),) for n in range(-3, 12)], "date date"
    )
    pruned_df = prune_to_dates_of(dates_df, weeks(spark, "weekly_count", [1, 1]))
    assert_same_rows(collect_tuples(pruned_df), [(DAY,), (DAY + timedelta(7),)])


def test_reverting_to_previous_value_creates_new_version(spark, tmp_path):
    counts = [5, 5, None, None, 5]
    datasets.write_input_file(
        tmp_path,
        "rates_files",
        [make_feed_file(*args) for args in enumerate(counts, 1)],
    )
    history_df = history.build_revision_history(
        Inputs(spark, str(tmp_path)).feed_records()
    )
    periods_df = history_df.selectExpr(
        "version", "weekly_count", "day(valid_from)", "day(valid_to)"
    )
    assert_same_rows(
        collect_tuples(periods_df), [(1, 5.0, 1, 3), (2, None, 3, 5), (3, 5.0, 5, None)]
    )


def test_alert_closes_when_revision_drops_below_threshold(spark, warehouse, tmp_path):
    for day, (count, expected_alerts) in enumerate(
        [(200, []), (220, [(200, 220)]), (219, [])], 1
    ):
        datasets.write_input_file(tmp_path, "rates_files", [make_feed_file(day, count)])
        files_df = Inputs(spark, str(tmp_path)).rates_files_stream()
        table = track_revisions(files_df, warehouse, warehouse.checkpoint("alerts"))
        assert (
            collect_tuples(
                table.read().filter("is_open"), "first_count", "latest_count"
            )
            == expected_alerts
        )

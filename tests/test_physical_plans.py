"""Regression tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from epistats import catalogue
from tests.support import configured, explain_plan

# Maximum number of shuffles per query when no table is small enough to broadcast.
SHUFFLE_BUDGETS = {
    "report_highest_cases": 1,
    "case_fatality": 1,
    "sample_for_inspection": 1,
    "approx_rate_quantiles": 1,
    "weekly_growth": 2,
    "epidemic_waves": 2,
    "case_death_lag": 2,
    "doses_7_day_average": 2,
    "vaccination_hierarchy_check": 2,
    "rollup_vaccinations": 3,
    "continent_month_totals": 3,
    "vaccination_coverage": 6,
}


@pytest.fixture
def planned(spark, samples):
    def explain_query(name: str, mode: str = "simple") -> str:
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            return explain_plan(
                catalogue.queries()[name](spark, str(samples / "sf0.001")), mode
            )

    return explain_query


@pytest.mark.parametrize("name", SHUFFLE_BUDGETS)
def test_shuffles_stay_within_budget(planned, name):
    assert planned(name).count("Exchange ") <= SHUFFLE_BUDGETS[name]


@pytest.mark.parametrize(
    "name",
    [
        "scan_json_feed",
        "reporting_gaps",
        "join_weekly_vaccinations",
        "complete_location_tree",
        "border_neighbours",
        "nearest_countries",
    ],
)
def test_no_cross_join_forced_broadcast_or_python_udf(planned, name):
    assert not re.search("Cartesian|Broadcast|Python|Pandas", planned(name))


@pytest.mark.parametrize(
    "name",
    ["join_weekly_vaccinations", "vaccination_coverage", "vaccination_milestones"],
)
def test_reports_are_aggregated_before_iso_code_join(planned, name):
    below_join = (
        planned(name).split("SortMergeJoin [location_key")[1].split("FileScan")[0]
    )
    assert re.search(
        r"HashAggregate\(keys=\[location_key#\d+, date#\d+\].*partial_", below_join
    )


def test_feed_file_is_parsed_once(planned):
    assert planned("rates_as_of").count("from_json(") == 1


def test_stratified_sample_applies_partial_group_limit_before_shuffle(planned):
    below_shuffle = planned("sample_for_inspection").split("Exchange ")[1]
    assert re.search("WindowGroupLimit .* Partial", below_shuffle)

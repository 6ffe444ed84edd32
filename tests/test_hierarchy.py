"""Tests for reconciling locations with their subdivisions, using synthetic reports."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from epistats import schemas
from epistats.quality.vaccinations import find_hierarchy_mismatches
from tests.support import assert_same_rows, explain_plan, collect_tuples

DAY, NEXT_DAY = date(2021, 3, 5), date(2021, 3, 6)


@pytest.mark.parametrize("reports_per_task", [1, 1000])
def test_child_location_is_counted_once_regardless_of_partitioning(
    spark, reports_per_task
):
    doses = [
        ("A", 9),
        ("A_Y", -1),
        ("A_Y_1", 4),
        ("A_Z", None),
        ("A _X", 5),
        ("B", 2),
        ("B_", 2),
    ]
    doses += [("", 1), ("_X", 3), (None, 7), *[("A_X", 2)] * 12]
    rows = [(DAY, *report) for report in doses] + [(NEXT_DAY, "A_X", 1), (None, "A", 1)]
    reports_df = spark.createDataFrame(
        rows, f"date date, location_key string, {schemas.DOSES} long"
    )
    assert_same_rows(
        collect_tuples(find_hierarchy_mismatches(reports_df, reports_per_task)),
        [("A", DAY, 9, 23, 2, -14), ("A_Y", DAY, -1, 4, 1, -5), ("", DAY, 1, 3, 1, -2)],
    )


def test_partition_size_stays_bounded_as_input_grows(spark):
    key_expr = "concat(id div 2, if(id % 2 = 0, '', '_X')) AS location_key"
    date_expr = "date_from_unix_date(int(id div 2 % 7)) AS date"
    for row_count in (10_000, 40_000):
        reports_df = spark.range(row_count).selectExpr(
            date_expr, key_expr, f"id AS {schemas.DOSES}"
        )
        result_df = find_hierarchy_mismatches(reports_df, reports_per_task=1000)
        partition_sizes = [
            size
            for (size,) in collect_tuples(
                result_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        ]
        assert sum(partition_sizes) == row_count // 2 and max(partition_sizes) < 650
    assert "Aggregate" not in explain_plan(result_df).split("Exchange ")[-1]

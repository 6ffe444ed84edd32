"""Tests for column expressions against hand-computed values."""

import sys
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from epistats.functions import dates, locations, numbers, text
from epistats.functions.aggregates import pearson
from tests.support import collect_tuples

TEST_CASES = {
    text.strip: {
        " a b ": "a b",
        "\t\xa0France\u3000\n": "France",
        "Åland ": "Åland",
        "~x": "~x",
        "\u200bx": "\u200bx",
        " ": "",
        "": "",
        None: None,
    },
    text.strip_to_null: {" x": "x", "\t": None, "": None},
    numbers.parse_integer: {
        "-12": -12,
        "1.0": None,
        " 1": None,
        "9" * 20: None,
        "１": None,
    },
    numbers.parse_decimal: {
        "-1.50": -1.5,
        "1e3": None,
        "NaN": None,
        "1,204": None,
        "1\n": None,
    },
    numbers.parse_whole_part: {
        "12.7": 12,
        "-12.7": -12,
        "-0.5": 0,
        "9223372036854775807.9": 2**63 - 1,
        "9223372036854775808": None,
        ".5": None,
        "n/a": None,
    },
    numbers.parse_decimal_comma: {
        "99,5": 99.5,
        "\xa099.5 ": 99.5,
        "-3": -3.0,
        "1.204,5": None,
        "-": None,
        "": None,
        None: None,
    },
    dates.week_date: {
        "2020-01": date(2020, 1, 8),
        "2020-1": date(2020, 1, 8),
        "2020-00": date(2020, 1, 1),
        "2020-53": date(2021, 1, 6),
        "2020-W05": None,
        "2020-100": None,
        "3020-01": None,
        "2020-05\n": None,
        "": None,
        None: None,
    },
    locations.prefix: {"HR_DU_008": "HR", "NA": "NA", "_A": "", "": "", None: None},
    locations.depth: {"HR": 0, "HR_DU_008": 2, "HR__": 2, "": 0},
    locations.parent: {"HR_DU_008": "HR_DU", "HR_": "HR", "_": "", "HR": None},
    locations.path_from_country: {
        "A_B_C": ["A", "A_B", "A_B_C"],
        "__": ["", "_", "__"],
        "": [""],
    },
}


@pytest.mark.parametrize("function", TEST_CASES, ids=lambda function: function.__name__)
def test_strings_are_parsed_as_documented(spark, function):
    df = spark.createDataFrame(
        [(value,) for value in TEST_CASES[function]], "value string"
    )
    assert (
        dict(collect_tuples(df.withColumn("result", function(F.col("value")))))
        == TEST_CASES[function]
    )


def test_whitespace_matches_unicode_whitespace_excluding_control_separators():
    whitespace = {
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if chr(code_point).isspace()
    }
    assert set(text.WHITE_SPACE) == whitespace - set("\x1c\x1d\x1e\x1f")


def test_is_week_date_accepts_dates_for_all_week_numbers(spark):
    rows = [
        (date(year, 1, 1) + timedelta(weeks=n),)
        for year in (2019, 2020)
        for n in range(100)
    ]
    weeks_df = spark.createDataFrame(rows, "day date")
    assert weeks_df.filter(~dates.is_week_date(F.col("day"))).isEmpty()


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    df = spark.sql("""
        SELECT TIMESTAMP_NTZ '2021-03-14 02:30:00' AS a, TIMESTAMP_NTZ '2021-01-01 00:00:07.05' AS b
    """)
    assert collect_tuples(df.select(*map(dates.timestamp_text, (df.a, df.b)))) == [
        ("2021-03-14 02:30:00.000000", "2021-01-01 00:00:07.050000")
    ]


def test_correlation_with_a_constant_is_null(spark):
    points = [("line", x, -2.0 * x) for x in range(5)] + [
        ("flat", x, 0.1) for x in range(7)
    ]
    df = spark.createDataFrame(
        [*points, ("flat", None, 9.0)], "shape string, x int, y double"
    )
    actual = dict(collect_tuples(df.groupBy("shape").agg(pearson(df.x, df.y))))
    assert actual == {"line": pytest.approx(-1), "flat": None}

"""Tests for the source file readers, using synthetic malformed documents."""

import json
from datetime import date

import pytest

from epistats import schemas
from epistats.quality.feed import detect_schema_drift
from epistats.sources import rates_feed, shapes, vaccination_feed
from epistats.sources.downloads import standard_iso_codes
from tests.support import (
    assert_same_rows,
    documents,
    make_df,
    multipolygon,
    polygon,
    square,
    collect_tuples,
)


def test_feed_must_be_complete_json_array_of_objects(spark):
    malformed = [
        None,
        "",
        "null",
        "<html>",
        '{"country": "A"}',
        '[{"country": "A"}, {"cou',
    ]
    malformed += [
        "[{}] junk",
        "[{}][{}]",
        "[{}]]",
        "[{},]",
        "[{}, 1]",
        "[null]",
        "[[{}]]",
    ]
    malformed += ["[{'country': 'A'}]", '[{"population": NaN}]', '[{"note": "a\nb"}]']
    malformed += [
        '[{}],"x":1',
        '[{}],"x":[]',
        '[{}],"document":[{}]',
        '[{}]},{"document":[{}]',
    ]
    malformed += ['[{}],"complete":true}]', "[{}]}]"]
    feed_df = rates_feed.parse_feed(documents(spark, *malformed, "[]", " [\n{}\n]\n"))
    assert collect_tuples(rates_feed.all_records(feed_df), "file_id", "pos") == [
        (len(malformed) + 1, 0)
    ]
    assert_same_rows(
        collect_tuples(rates_feed.get_rejects(feed_df), "file_id", "reason"),
        [
            *enumerate(["unreadable_file"] * len(malformed)),
            (len(malformed) + 1, "bad_week"),
        ],
    )


def test_feed_numeric_fields_accept_only_json_numbers_or_quoted_decimals(spark):
    expected = {
        "2.9": (2, 2.9),
        '"-2.9"': (-2, -2.9),
        "1e3": (1000, 1e3),
        "1e30": (None, 1e30),
    }
    expected["9007199254740993"] = (2**53 + 1, 2.0**53)
    for invalid_value in (
        '"1e3"',
        '"NaN"',
        '"1,204"',
        '" 1"',
        '""',
        "true",
        "null",
        "[1]",
        "{}",
    ):
        expected[invalid_value] = (None, None)
    record_template = '{{"population": {0}, "weekly_count": {0}, "note": {1}}}'
    body = ",".join(
        record_template.format(value, json.dumps(value)) for value in expected
    )
    feed_df = rates_feed.parse_feed(documents(spark, f"[{body}]"))
    actual = collect_tuples(feed_df, "note", "population", "weekly_count")
    assert {
        raw_value: (population, count) for raw_value, population, count in actual
    } == expected


def test_feed_string_fields_are_unescaped_and_matched_by_exact_key(spark):
    body = """[
        {"x": {"country": "no"}, "Country": "no", "continent": " \\u00fa", "source": [1], "note": 7}
    ]"""
    feed_df = rates_feed.parse_feed(documents(spark, body))
    assert collect_tuples(feed_df, "country", "continent", "source", "note") == [
        (None, " ú", "[1]", "7")
    ]


def test_schema_drift_distinguishes_all_json_types(spark):
    body = """[
        {"s": "1", "n": 1.5, "n": 2, "b": false, "z": null, "o": {"inner": 1}, "a": []}, {"n": 1e9}
    ]"""
    actual = collect_tuples(
        detect_schema_drift(documents(spark, body)), "field", "json_type", "records"
    )
    types = {"s": "string", "b": "boolean", "z": "null", "o": "object", "a": "array"}
    assert_same_rows(
        actual,
        [
            ("n", "number", 2),
            *((key, json_type, 1) for key, json_type in types.items()),
        ],
    )


def test_schema_drift_counts_all_parseable_feed_files(spark):
    valid_body = (
        '[{"country": "A", "meta": {"a": 1, "a": 2}}, {"country": "{\\"\\\\", "": "t"}]'
    )
    files_df = documents(
        spark, valid_body, '[{"country": "A"}],"x":1', '[{"country": "A}]'
    )
    assert rates_feed.all_records(rates_feed.parse_feed(files_df)).count() == 2
    assert_same_rows(
        collect_tuples(detect_schema_drift(files_df), "field", "json_type", "records"),
        [("country", "string", 2), ("meta", "object", 1), ("", "string", 1)],
    )


def test_each_vaccination_file_is_parsed_with_its_own_header(spark):
    reordered_csv = '\ufeffnew_persons_vaccinated,"location_key",remark,date\r\n\r\n'
    reordered_csv += (
        '12.7,NA,"a, ""b""",2021-08-16\r\n"",""," ",2021-02-30\r\n1,short\r\n'
    )
    minimal_csv = '\ndate,location_key\n2021-8-1," A,""B"\n2021-08-17,x"y\n,,\n,\n'
    lines_df = vaccination_feed.parse_lines(
        documents(spark, reordered_csv, minimal_csv, "date", "", None)
    )
    assert_same_rows(
        collect_tuples(
            vaccination_feed.reports(lines_df),
            "date",
            "location_key",
            "new_persons_vaccinated",
        ),
        [
            (date(2021, 8, 16), "NA", 12),
            (None, None, None),
            (None, ' A,"B', None),
            (date(2021, 8, 17), 'x"y', None),
            (None, None, None),
        ],
    )
    assert_same_rows(
        collect_tuples(vaccination_feed.rejects(lines_df), "line"),
        [("1,short",), (",,",)],
    )


def _create_shapes_df(spark, geometries):
    rows = (
        {"shape_id": n, "iso_a3": "AAA", "geometry": g}
        for n, g in enumerate(geometries)
    )
    return make_df(spark, schemas.SHAPES, rows)


def test_malformed_geometries_produce_no_vertices(spark):
    valid_polygon = polygon(square(0, 0, 1))
    malformed = [
        None,
        "",
        valid_polygon[:-1],
        f"{valid_polygon}x",
        f"[{valid_polygon}]",
        polygon(),
        polygon([]),
    ]
    malformed += [multipolygon(), multipolygon(square(0, 0, 1)), polygon([[0, 0], [1]])]
    malformed += [polygon(square(0, 0, 1), None), polygon([[0, "1"]])]
    malformed += [
        valid_polygon.replace("Polygon", "MultiLineString"),
        f'{valid_polygon},"x":1',
    ]
    polygon_3d = polygon([[1, 2, 99], [3, 4.5, 99]])
    outlines_df = shapes.parse_outlines(
        _create_shapes_df(spark, [*malformed, polygon_3d])
    )
    assert collect_tuples(
        shapes.explode_vertices(outlines_df), "vertex_no", "x", "y"
    ) == [(0, 1, 2), (1, 3, 4.5)]
    assert shapes.rejects(outlines_df).count() == len(malformed)


def test_standard_iso_codes_include_namibia_and_kosovo(spark):
    codes = dict(collect_tuples(standard_iso_codes(spark)))
    assert (codes["NA"], codes["XK"], codes["GB"]) == ("NAM", "XKX", "GBR")

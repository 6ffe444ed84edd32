"""Helpers for building small test inputs and comparing results."""

import io
import json
import math
import zipfile
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from epistats import schemas

FETCHED_AT = datetime(2021, 8, 2)


def make_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    values = [tuple(row.get(name) for name in columns) for row in rows]
    return spark.createDataFrame(values, schemas.to_ddl(columns))


def documents(spark: SparkSession, *bodies: str | None) -> DataFrame:
    """Create a single batch of landed documents with sequential file IDs starting at 0."""
    rows = (
        {"file_id": n, "fetched_at": FETCHED_AT, "body": body}
        for n, body in enumerate(bodies)
    )
    return make_df(spark, schemas.LANDED_DOCUMENTS, rows)


def make_zip(members: Mapping[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def square(x: float, y: float, side: float) -> list[list[float]]:
    """Return a closed counterclockwise ring for a square with lower-left corner (x, y)."""
    return [[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]


def polygon(*rings: list) -> str:
    return json.dumps({"type": "Polygon", "coordinates": rings})


def multipolygon(*polygons: list) -> str:
    return json.dumps({"coordinates": polygons, "type": "MultiPolygon"})


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    table = df.select(*columns or "*").toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        if row != expected_row and not (
            len(row) == len(expected_row) and all(map(_values_match, row, expected_row))
        ):
            assert row == expected_row
    assert len(actual) == len(expected)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()

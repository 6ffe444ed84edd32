"""Tests that sink writes are atomic, fault-tolerant and safe to rerun."""

import json
import random
from datetime import date, datetime
from itertools import product
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from epistats import cli, schemas
from epistats.operators.keys import KeyViolation
from epistats.sinks import table as tables
from epistats.sinks.csv_export import CsvExport
from epistats.sinks.database import Database
from epistats.sinks.table import LoadMismatch, Table
from epistats.sinks.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    configured,
    make_df,
    explain_plan,
    collect_tuples,
)


def pairs(spark, *rows):
    return spark.createDataFrame(rows, "key string, value int").coalesce(1)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"), max_small_files=3)


def test_upserts_of_any_size_are_readable_as_plain_parquet(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MASKS_PER_REWRITE", 3)
    rng, expected = (
        random.Random(1),
        [(str(n % 200), 0) for n in range(300)] + [(None, 0)] * 2,
    )
    table.replace(pairs(spark, *expected).repartition(2))
    for batch_id, size in enumerate([6, 0, 60, 1, 250], 1):
        batch = {str(key): batch_id for key in rng.sample(range(size + 3), size)}
        expected = [row for row in expected if row[0] not in batch] + list(
            batch.items()
        )
        table.upsert(pairs(spark, *batch.items()), ["key"])
        assert_same_rows(collect_tuples(table.read()), expected)
        assert_same_rows(collect_tuples(spark.read.parquet(table.location())), expected)


@pytest.mark.parametrize("namespace", [None, "one_key"])
def test_one_key_upsert_rewrites_one_file_without_shuffle(
    spark, tmp_path, monkeypatch, namespace
):
    wide_table = Warehouse(spark, str(tmp_path), namespace=namespace).global_table
    plans, save = [], Table._save
    codes_df = spark.range(80, numPartitions=8).selectExpr("string(id) AS country_code")
    df = codes_df.unionByName(
        make_df(spark, schemas.WIDE, []).limit(0), allowMissingColumns=True
    )
    original_files = set(wide_table.replace(df).read().inputFiles())
    monkeypatch.setattr(
        Table, "_save", lambda *args: plans.append(explain_plan(args[1])) or save(*args)
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = wide_table.upsert(
            df.filter("country_code = '7'"), ["country_code"]
        ).read()
        assert "Exchange" not in explain_plan(result_df)
    assert len(plans) == 2 and not any(
        "Exchange hashpartitioning" in plan for plan in plans
    )
    (rewritten_file,) = original_files - set(result_df.inputFiles())
    assert [Path(path).name for path in wide_table.unused_paths()] == [
        Path(rewritten_file).name
    ]
    assert result_df.count() == 80


def test_compacts_small_files_and_prunes_partitions_for_late_batch(
    spark, warehouse, table
):
    def make_dates_df(*days: int):
        return spark.createDataFrame(
            [(date(2021, 1, day),) for day in days], ["date"]
        ).coalesce(1)

    partitioned = tables.DatePartitionedTable(
        spark, f"{warehouse.root}/dated", max_small_files=2
    )
    for batch_id in range(5):
        partitioned.append(make_dates_df(1, batch_id + 2), str(batch_id))
        table.append(make_dates_df(1), str(batch_id))
        assert len(table.read().inputFiles()) <= 3
    pruned_df = partitioned.on_dates_of(make_dates_df(1, 3, 30))
    assert sorted(row_date.day for (row_date,) in collect_tuples(pruned_df)) == [
        1
    ] * 5 + [3]
    assert len(pruned_df.inputFiles()) == 2
    assert (partitioned.read().count(), table.read().count()) == (10, 5)


def test_failed_writes_preserve_existing_rows(spark, table):
    table.replace(pairs(spark, ("a", 1)))
    with pytest.raises(SparkRuntimeException, match="lost"):
        table.replace(
            pairs(spark, ("b", 2)).withColumn(
                "value", F.raise_error("lost").cast("int")
            )
        )
    with pytest.raises(LoadMismatch):
        table.replace(pairs(spark, ("b", 2)), expected_rows=2)
    for invalid_keys in (["a", "a"], [None]):
        with pytest.raises(KeyViolation):
            table.upsert(pairs(spark, *((key, 2) for key in invalid_keys)), ["key"])
    assert collect_tuples(table.read()) == [("a", 1)]
    assert (
        len(table.unused_paths()) == 4 and table.location() not in table.unused_paths()
    )


def test_replace_changes_schema_and_preserves_reader_snapshot(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    snapshot_df = table.replace(pairs(spark, ("a", 1))).read()
    table.replace(snapshot_df.select(F.length("key").alias("length")))
    assert (collect_tuples(snapshot_df), collect_tuples(table.read())) == (
        [("a", 1)],
        [(1,)],
    )


def test_concurrent_write_from_stale_version_fails(spark, table, monkeypatch):
    stale_version = table.replace(pairs(spark, ("a", 1))).version()
    Table(spark, table.path).replace(pairs(spark, ("b", 2)))
    monkeypatch.setattr(table, "version", lambda: stale_version)
    with pytest.raises(FileExistsError):
        table.replace(pairs(spark, ("c", 3)))
    assert collect_tuples(Table(spark, table.path).read()) == [("b", 2)]


def test_append_is_idempotent_for_replayed_batch(spark, table):
    for batch_id in ("first", "second", "second"):
        table.append(pairs(spark, (batch_id, 1)), batch_id)
    assert_same_rows(collect_tuples(table.read()), [("first", 1), ("second", 1)])


def test_quarantine_avoids_writing_one_file_per_task(spark, warehouse):
    rejects_df = (
        warehouse.quarantine("sparse").replace(spark.range(16, numPartitions=16)).read()
    )
    assert (rejects_df.count(), len(rejects_df.inputFiles())) == (16, 1)


@pytest.mark.parametrize("namespace", [None, "shared_view"])
def test_view_reflects_upserts_without_republishing(spark, tmp_path, namespace):
    warehouse = Warehouse(spark, str(tmp_path), namespace=namespace)
    base_row = {"date": date(2020, 1, 8), "indicator": "cases"}
    df = make_df(
        spark, schemas.WIDE, (base_row | {"country_code": code} for code in "ABC")
    )
    warehouse.global_table.replace(df)
    warehouse.publish_view()
    changes = {"note": F.lit("new"), "extra": F.lit(1)}
    updates_df = df.filter("country_code = 'A'").withColumns(changes)
    warehouse.global_table.upsert(updates_df, schemas.RATES_KEY)
    view_df = (
        spark.newSession().table("shared_view.global_view")
        if namespace
        else warehouse.view()
    )
    assert view_df.columns == list(schemas.WIDE)
    assert dict(collect_tuples(view_df, "country_code", "note")) == {
        "A": "new",
        "B": None,
        "C": None,
    }


def test_view_can_be_published_to_namespace_after_upsert(spark, warehouse):
    df = make_df(spark, schemas.WIDE, ({"country_code": code} for code in "ABC"))
    updates_df = df.filter("country_code = 'A'").withColumn("note", F.lit("new"))
    assert (
        warehouse.global_table.replace(df)
        .upsert(updates_df, ["country_code"])
        .version()
        .thinned
    )
    cli.main(["publish-view", f"--warehouse={warehouse.root}", "--namespace=later"])
    view_df = spark.newSession().table("later.global_view")
    assert dict(collect_tuples(view_df, "country_code", "note")) == {
        "A": "new",
        "B": None,
        "C": None,
    }


def test_csv_export_round_trips_special_characters_and_overwrites_on_rerun(
    spark, tmp_path
):
    texts = [None, "", " ", " a\t", ",", '"', '""', '","', "\\", '\\"']
    texts += ["\n", "\r", "a\r\nb", "#", "暫⚠"]
    texts += map("".join, product('\x00"\\,\n a', repeat=4))
    rows = [(text, text, 2020 + index % 2) for index, text in enumerate(texts)]
    export = CsvExport(spark, str(tmp_path), "year")
    for _ in range(2):
        export.replace(
            spark.createDataFrame(rows, "first string, last string, year int")
        )
    assert_same_rows(collect_tuples(export.read()), rows)
    files = list(Path(export.location()).glob("*/*.csv"))
    assert {file.parent.name for file in files} == {"year=2020", "year=2021"}
    assert all(file.read_bytes().startswith(b"first,last\n") for file in files)


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory) -> Database:
    db_dir = tmp_path_factory.mktemp("database")
    settings_path = db_dir / "settings.json"
    url = Database.embedded(spark, str(db_dir)).url
    settings_path.write_text(json.dumps({"url": url, "connections": 3}))
    return Database.from_settings(spark, str(settings_path))


def test_database_preserves_keys_and_values_exactly(spark, database):
    schema = "key string, note string, at timestamp_ntz"
    dst_gap_ts = datetime(2021, 3, 14, 2, 30, 0, 5)
    unchanged = [
        ("a ", "it's\n暫", dst_gap_ts),
        ("A", "x" * 40_000, None),
        ("", "", None),
    ]
    batch = [("a", None, dst_gap_ts), (" ", "new", None)]
    database.replace("exact", pairs(spark, ("gone", 1)), ["key"])
    database.replace(
        "exact",
        spark.createDataFrame([*unchanged, ("a", "old", None)], schema),
        ["key"],
    )
    for _ in range(2):
        database.upsert("exact", spark.createDataFrame(batch, schema), ["key"])
        assert_same_rows(collect_tuples(database.read("exact")), unchanged + batch)


def test_failed_database_upsert_preserves_rows_and_drops_staging_table(spark, database):
    database.replace("whole", pairs(spark, ("a", 1)), ["key"])
    overflow_df = spark.createDataFrame(
        [("a", 2), ("b", 3), ("c", 2**40)], "key string, value long"
    )
    for batch_df in (overflow_df, pairs(spark, ("b", 1), ("b", 2))):
        with pytest.raises(Py4JJavaError):
            database.upsert("whole", batch_df, ["key"])
    assert collect_tuples(database.read("whole")) == [("a", 1)]
    tables_df = database.scan("sys.systables", ["tablename LIKE 'WHOLE%'"])
    assert collect_tuples(tables_df, "tablename") == [("WHOLE",)]


def test_reloads_staging_table_when_task_retry_inserts_duplicates(
    spark, database, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc

    def duplicate_first_write(writer, url, table, mode, properties):
        monkeypatch.undo()
        original_jdbc(writer, url, table, mode, properties)
        original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    database.replace("retried", pairs(spark, ("a", 1)), ["key"])
    assert collect_tuples(database.read("retried")) == [("a", 1)]

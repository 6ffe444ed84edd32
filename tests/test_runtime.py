"""Tests that intermediate results are materialized to storage accessible to all executors."""

import pytest

from epistats import runtime
from epistats.operators import graph
from epistats.sinks import database
from tests.support import collect_tuples


def mock_cluster_config(
    spark, monkeypatch, master: str, checkpoint_dir: str | None
) -> None:
    monkeypatch.setattr(spark.sparkContext, "master", master)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    original_get = type(spark.conf).get
    monkeypatch.setattr(
        type(spark.conf),
        "get",
        lambda conf, name, *default: (
            checkpoint_dir
            if name == runtime.CHECKPOINT_DIR
            else original_get(conf, name, *default)
        ),
    )


def test_materialize_writes_to_checkpoint_dir(spark, monkeypatch, tmp_path):
    mock_cluster_config(spark, monkeypatch, "yarn", str(tmp_path))
    df, count = runtime.materialize_and_count(spark.range(1))
    assert (collect_tuples(df), count) == ([(0,)], 1)
    assert all(str(tmp_path) in file for file in df.inputFiles())


def test_release_deletes_files_only_for_original_materialized_df(
    spark, monkeypatch, tmp_path
):
    mock_cluster_config(spark, monkeypatch, "yarn", str(tmp_path))
    df = runtime.materialize(spark.range(1))
    for derived_df in (df.select("id"), spark.read.parquet(*df.inputFiles())):
        runtime.release(derived_df)
    assert collect_tuples(df) == [(0,)]
    for _ in range(2):
        runtime.release(df)
        assert list(tmp_path.iterdir()) == []


def test_connected_components_cleans_up_unused_checkpoints(
    spark, monkeypatch, tmp_path
):
    mock_cluster_config(spark, monkeypatch, "yarn", str(tmp_path))
    edges_df = spark.range(60).selectExpr("id AS source", "id + 1 AS target")
    result_df = graph.connected_components(
        edges_df.union(edges_df.select("target", "source")), 20
    )
    assert len({component for _, component in collect_tuples(result_df)}) == 1
    input_files = " ".join(result_df.inputFiles())
    assert all(directory.name in input_files for directory in tmp_path.iterdir())


def test_local_mode_does_not_require_checkpoint_dir(spark, monkeypatch):
    mock_cluster_config(spark, monkeypatch, "local[2]", None)
    assert collect_tuples(runtime.materialize(spark.range(1))) == [(0,)]


def test_background_task_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError), runtime.meanwhile(spark, lambda: 1 / 0):
        pass


def test_cluster_does_not_fall_back_to_local_storage(spark, monkeypatch):
    mock_cluster_config(spark, monkeypatch, "yarn", None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR):
        runtime.materialize(spark.range(1))
    with pytest.raises(RuntimeError, match=database.SETTINGS_FILE):
        database.Database.for_trial(spark)

"""Utilities for Spark sessions, shared scratch space and materializing intermediate results."""

import sys
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from epistats import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Batch and streaming jobs reuse many plans, whose generated code overflows the default cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_materialized: WeakKeyDictionary[DataFrame, files.TemporaryFolder] = WeakKeyDictionary()


def session_builder(app_name: str = "epistats") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, which don't affect results."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that aren't already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in one process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def _create_shared_folder(spark: SparkSession, label: str) -> files.TemporaryFolder:
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    return files.TemporaryFolder(spark, base_dir, f"epistats-{label}")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that all executors can access for the lifetime of the application."""
    return _create_shared_folder(spark, label).path


def materialize(rows: DataFrame, folder_column: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet in shared scratch space and read it back.

    This truncates the lineage in a way that survives executor loss, and lets Spark plan later
    joins from the actual data size. The output is partitioned by ``folder_column`` if given.
    """
    folder = _create_shared_folder(rows.sparkSession, "step")
    path = f"{folder.path}/rows"
    rows.write.parquet(path, partitionBy=folder_column)
    result = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized[result] = folder
    return result


def release(rows: DataFrame) -> None:
    """Delete the scratch files of a materialized DataFrame that won't be read again.

    This is a no-op unless ``rows`` is the exact object returned by :func:`materialize`.
    """
    if folder := _materialized.pop(rows, None):
        folder.remove()


def materialize_and_count(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count all rows, or those matching ``where``, in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, F.count_if(F.lit(True) if where is None else where).alias("rows")
    )
    return materialize(observed), observation.get["rows"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions in a ``with`` block, then unpersist it."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_small_scan(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a file scan across all cores if its splits would leave at least half idle.

    Intended for highly compressed inputs with expensive per-row work. Large inputs aren't shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 > parallelism:
        return df
    return df.repartition(parallelism, unique_column)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently; wait for all, then return their results or raise."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def meanwhile(spark: SparkSession, step: Callable[[], object]) -> Iterator[None]:
    """Run a step in a background thread; on exit, wait for it and propagate any exception."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(step))
        yield
    future.result()


def pickle_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

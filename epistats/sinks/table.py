"""Versioned Parquet tables with atomic commits.

Spark can't merge into plain Parquet or overwrite a folder that it is reading. Each write therefore
goes to a new folder under ``data/`` and is committed by a manifest under ``versions/`` that lists
the table's data files. Readers see the previous version until the manifest appears, and a failed
write leaves only an orphaned folder. Reads are always plain scans. Files are never deleted.
Concurrent writers are not supported.
"""

import json
import logging
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce
from itertools import accumulate, batched, groupby
from math import ceil
from posixpath import basename, dirname
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from epistats import files, schemas
from epistats.operators.joins import lookup
from epistats.operators.keys import require_primary_key
from epistats.runtime import run_concurrently, materialize

logger = logging.getLogger(__name__)

SMALL_FILE_BYTES = 2**22
COMPACTED_FILE_BYTES = 2**27

# Rows to delete are tracked in 64-bit masks. Each rewrite broadcasts about this many masks.
MASKS_PER_REWRITE = 2**21
MAX_CONCURRENT_REWRITES = 8
MASK_KEY = ["_file", "_mask"]

# Spark estimates batch size from file size, so millions of keys can look small enough to broadcast.
MAX_BROADCAST_KEYS = 2**18


class LoadMismatch(RuntimeError):
    """Raised when the data read back after a write doesn't match what was expected."""


@dataclass(frozen=True)
class Version:
    """A table snapshot. ``sizes`` maps each file's path under ``data/`` to its size.

    ``thinned`` lists the folders that contain both active files and files removed from the table.
    """

    number: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    sizes: dict[str, int] = field(default_factory=dict)
    thinned: list[str] = field(default_factory=list)
    last_batch: str | None = None

    def adding(self, written: "Version") -> "Version":
        """Return a copy that also includes the columns and files of ``written``."""
        columns = self.columns | written.columns
        sizes = self.sizes | written.sizes
        return replace(self, columns=columns, sizes=sizes)

    def dropping(self, paths: Collection[str]) -> "Version":
        """Return a copy without the given files."""
        sizes = {path: self.sizes[path] for path in sorted(self.sizes.keys() - paths)}
        partial_folders = {*self.thinned, *map(_top_level_folder, paths)}.intersection(
            map(_top_level_folder, sizes)
        )
        return replace(self, sizes=sizes, thinned=sorted(partial_folders))

    def paths(self) -> list[str]:
        """Return the paths to scan: a folder if all its files are active, else individual files."""
        partial_folders = set(self.thinned)
        return sorted(
            {
                (
                    path
                    if _top_level_folder(path) in partial_folders
                    else _top_level_folder(path)
                )
                for path in self.sizes
            }
        )


def _top_level_folder(path: str) -> str:
    return path.partition("/")[0]


def _row_position_columns() -> list[Column]:
    return [
        F.xxhash64("_metadata.file_path").alias("_file"),
        F.expr("_metadata.row_index div 64 AS _mask"),
        F.expr("shiftleft(1L, int(_metadata.row_index % 64)) AS _bit"),
    ]


class Table:
    """A versioned table at ``path``. ``on_commit`` is called with the table after each commit.

    Small files are compacted on write once their count exceeds ``max_small_files``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        on_commit: Callable[["Table"], None] | None = None,
        max_small_files: int = 64,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._on_commit = on_commit
        self._max_small_files = max_small_files

    def version(self) -> Version:
        """Return the latest committed version, or version 0 before the first write."""
        names = files.list_directory(self.spark, f"{self.path}/versions")
        latest = max((name for name in names if name.endswith(".json")), default=None)
        if latest is None:
            return Version()
        return Version(
            **json.loads(files.read_text(self.spark, f"{self.path}/versions/{latest}"))
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version().number > 0

    def read(self) -> DataFrame:
        """Read the latest committed version. Later writes don't affect the DataFrame."""
        version = self.version()
        if not version.number:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return self._scan(version)

    def replace(self, df: DataFrame, expected_rows: int | None = None) -> Self:
        """Replace the schema and data, validating the row count before committing.

        The count read back must equal ``expected_rows``, by default the count sent to the writer.
        """
        current = self.version()
        written, row_count = self._write(df)
        self._require_rows(
            written, row_count if expected_rows is None else expected_rows
        )
        return self._commit(replace(written, number=current.number))

    def append(
        self, df: DataFrame, batch_id: str, expected_rows: int | None = None
    ) -> Self:
        """Append a batch, skipping it if ``batch_id`` matches the last appended batch."""
        current = self.version()
        if current.last_batch == batch_id:
            return self
        written, row_count = self._write(df)
        if expected_rows is not None:
            self._require_rows(written, expected_rows)
        updated = current.adding(
            written if row_count or not current.sizes else replace(written, sizes={})
        )
        return self._commit(self._gathered(replace(updated, last_batch=batch_id)))

    def upsert(self, batch_df: DataFrame, key: Sequence[str]) -> Self:
        """Insert a batch, replacing all existing rows with matching keys. This is idempotent.

        Batch keys must be unique and non-null, so existing rows with null keys never match.
        Columns missing from either side are filled with nulls. Only files that contain a matched
        row are rewritten.
        """
        current, (written, row_count) = self.version(), self._write(batch_df)
        keys_df = self._scan(written).select(*key)
        join_keys_df = (
            keys_df.hint("merge") if row_count > MAX_BROADCAST_KEYS else keys_df
        )
        _, masks_df = run_concurrently(
            self.spark,
            lambda: require_primary_key(keys_df, key),
            lambda: self._masks_of(current, join_keys_df),
        )
        return self._commit(
            self._gathered(self._without(current, masks_df).adding(written))
        )

    def exchange(self, keys_df: DataFrame, df: DataFrame) -> Self:
        """Atomically delete all rows matching ``keys_df`` (null-safe) and insert ``df``."""
        current, (written, _) = self.version(), self._write(df)
        masks_df = self._masks_of(current, keys_df)
        return self._commit(
            self._gathered(self._without(current, masks_df).adding(written))
        )

    def location(self) -> str:
        """Return a glob that any Parquet reader can use to load the latest committed version."""
        paths = self.version().paths()
        return f"{self.path}/data/" + (
            paths[0] if len(paths) == 1 else f"{{{','.join(paths)}}}"
        )

    def unused_paths(self) -> list[str]:
        """List folders and files left by old versions and uncommitted writes, for retention."""
        version = self.version()
        data_path = f"{self.path}/data"
        unused_folders = set(files.list_directory(self.spark, data_path)) - set(
            map(_top_level_folder, version.sizes)
        )
        candidate_files = {
            path for folder in version.thinned for path in self._sizes_in(folder)
        }
        return [
            f"{data_path}/{path}"
            for path in sorted(unused_folders | candidate_files - version.sizes.keys())
        ]

    def _masks_of(self, version: Version, keys_df: DataFrame) -> DataFrame | None:
        """Build deletion bitmasks for rows matching ``keys_df``, scanning only the key columns."""
        if not version.sizes:
            return None
        positions_df = self._scan(version).select(
            *keys_df.columns, "_metadata.file_name", *_row_position_columns()
        )
        matched_df = lookup(
            positions_df, keys_df, keys_df.columns, "left_semi", match_nulls=True
        )
        deletion_mask = F.bit_or("_bit").alias("_dropped")
        return materialize(
            matched_df.groupBy("file_name", *MASK_KEY).agg(deletion_mask)
        )

    def _without(self, version: Version, masks_df: DataFrame | None) -> Version:
        """Apply deletion bitmasks by rewriting the affected files (copy-on-write).

        Rows are deleted by file position, which avoids shuffling them however many are deleted.
        """
        if masks_df is None:
            return version
        mask_counts = dict(masks_df.groupBy("file_name").count().collect())
        affected_paths = [
            path for path in version.sizes if basename(path) in mask_counts
        ]
        cumulative_counts = dict(
            zip(
                affected_paths,
                accumulate(mask_counts[basename(path)] for path in affected_paths),
            )
        )
        groups = groupby(
            affected_paths, lambda path: cumulative_counts[path] // MASKS_PER_REWRITE
        )
        rewrites = [
            partial(self._rewrite, version, list(paths), masks_df)
            for _, paths in groups
        ]
        updated = version.dropping(affected_paths)
        for rewrite_batch in batched(rewrites, MAX_CONCURRENT_REWRITES):
            updated = reduce(
                Version.adding, run_concurrently(self.spark, *rewrite_batch), updated
            )
        return updated

    def _rewrite(
        self, version: Version, paths: list[str], masks_df: DataFrame
    ) -> Version:
        file_masks_df = masks_df.filter(
            F.col("file_name").isin(*map(basename, paths))
        ).drop("file_name")
        df = self._scan(version, paths).select("*", *_row_position_columns())
        retained_df = df.join(F.broadcast(file_masks_df), MASK_KEY, "left").filter(
            "(zeroifnull(_dropped) & _bit) = 0"
        )
        written, row_count = self._write(
            retained_df.drop(*MASK_KEY, "_bit", "_dropped")
        )
        return written if row_count else Version()

    def _gathered(self, version: Version) -> Version:
        """Compact small files in each partition (or unpartitioned table) that has too many."""
        small_files: dict[str, list[str]] = {}
        for path, size in version.sizes.items():
            if size < SMALL_FILE_BYTES:
                small_files.setdefault(dirname(path.partition("/")[2]), []).append(path)
        groups_to_compact = (
            group
            for group in small_files.values()
            if len(group) > self._max_small_files
        )
        if not (paths := [path for group in groups_to_compact for path in group]):
            return version
        num_partitions = ceil(
            sum(version.sizes[path] for path in paths) / COMPACTED_FILE_BYTES
        )
        written, _ = self._write(self._scan(version, paths).coalesce(num_partitions))
        return version.dropping(paths).adding(written)

    def _require_rows(self, written: Version, expected: int) -> None:
        if (actual := self._scan(written).count()) != expected:
            raise LoadMismatch(
                f"{self.path} should gain {expected} rows, but {actual} read back"
            )

    def _write(self, df: DataFrame) -> tuple[Version, int]:
        folder, observation = uuid4().hex, Observation()
        self._save(
            self._laid_out(df).observe(observation, F.count("*").alias("rows")), folder
        )
        return (
            Version(0, dict(df.dtypes), self._sizes_in(folder)),
            observation.get["rows"],
        )

    def _sizes_in(self, folder: str) -> dict[str, int]:
        sizes = files.get_data_file_sizes(self.spark, f"{self.path}/data/{folder}")
        return {f"{folder}/{name}": size for name, size in sizes.items()}

    def _scan(self, version: Version, paths: Iterable[str] | None = None) -> DataFrame:
        scan_paths = version.paths() if paths is None else paths
        return self._load(
            [f"{self.path}/data/{path}" for path in scan_paths], version.columns
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Sort each file by date so that date filters can skip whole row groups."""
        return df.sortWithinPartitions("date") if "date" in df.columns else df

    def _save(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(f"{self.path}/data/{folder}")

    def _load(self, paths: list[str], columns: dict[str, str]) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(columns)).parquet(*paths)

    def _commit(self, pending: Version) -> Self:
        """Commit ``pending`` under the next version number; fail if that version already exists."""
        version = replace(pending, number=pending.number + 1)
        manifest_path = f"{self.path}/versions/{version.number:010d}.json"
        files.write_text_atomic(self.spark, manifest_path, json.dumps(asdict(version)))
        logger.info(
            "Published %s with %d data files", manifest_path, len(version.sizes)
        )
        if self._on_commit:
            self._on_commit(self)
        return self


class JoinedTable(Table):
    """A table that stores join output without re-sorting it.

    A large join clusters rows by join key, so the joined columns contain runs of repeated values,
    which Parquet writes, stores and reads efficiently. Sorting by date would break up those runs.
    """

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df


class SideTable(Table):
    """A table for a small subset of a large input, rebalanced on write to avoid small files."""

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance")


class DatePartitionedTable(Table):
    """An incrementally loaded table partitioned by ``date``."""

    def __init__(self, spark: SparkSession, path: str, max_small_files: int = 8):
        super().__init__(spark, path, max_small_files=max_small_files)

    def on_dates_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions for the dates in ``df``.

        Dates have low cardinality, so the distinct values are safe to collect to the driver.
        """
        dates = df.agg(F.collect_set("date").cast("array<string>")).first()[0]
        version = self.version()
        partitions = {f"day={day}" for day in dates}
        return self._scan(
            version, (p for p in version.sizes if basename(dirname(p)) in partitions)
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", "date")

    def _save(self, df: DataFrame, folder: str) -> None:
        writer = df.withColumn("day", F.col("date")).write.partitionBy("day")
        writer.parquet(f"{self.path}/data/{folder}")

    def _load(self, paths: list[str], columns: dict[str, str]) -> DataFrame:
        reader = self.spark.read.schema(schemas.to_ddl(columns))
        return reader.parquet(*paths, recursiveFileLookup=True)

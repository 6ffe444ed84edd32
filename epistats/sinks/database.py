"""JDBC sink for relational database tables.

Executors write each batch to a staging table in parallel. A single transaction then applies it, so
dashboards never see a partial batch. The SQL targets PostgreSQL 15+ and Derby.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import astuple, dataclass, field, replace
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from epistats import files
from epistats.runtime import is_local, create_scratch_folder
from epistats.sinks.table import LoadMismatch

SETTINGS_FILE = "spark.epistats.database.settings"

# Databases differ in how they compare case and trailing spaces. A hash of the key compares exactly
# in all of them, and its uniform distribution gives balanced ranges for parallel reads.
ROW_KEY = "row_key"
ROW_KEY_DIGITS = 32
RANGE_DIGITS = 4

ROWS_PER_INSERT = 10_000
STAGING_ATTEMPTS = 3


def _row_key(key: Sequence[str]) -> Column:
    return F.left(F.sha2(F.to_json(F.struct(*key)), 256), F.lit(ROW_KEY_DIGITS))


@dataclass(frozen=True)
class TableNames:
    """Names of the tables and view used by the dashboards."""

    rates: str = "weekly_rates"
    profiles: str = "country_profiles"
    wide: str = "global_table"
    view: str = "global_view"


@dataclass(frozen=True)
class Database:
    """A database reachable from all executors. ``connections`` caps concurrent connections."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    tables: TableNames = TableNames()

    @classmethod
    def from_settings(cls, spark: SparkSession, path: str) -> "Database":
        """Load ``url``, ``connections`` and ``tables`` from JSON; other keys are JDBC properties."""
        settings = json.loads(files.read_text(spark, path))
        url = settings.pop("url")
        connections = int(settings.pop("connections", cls.connections))
        tables = TableNames(**settings.pop("tables", {}))
        return cls(spark, url, settings, connections, tables)

    @classmethod
    def for_trial(cls, spark: SparkSession) -> "Database":
        """Use ``_trial`` tables in the configured database, or fall back to Derby in local mode."""
        if path := spark.conf.get(SETTINGS_FILE, None):
            db = cls.from_settings(spark, path)
            return replace(
                db, tables=TableNames(*(f"{name}_trial" for name in astuple(db.tables)))
            )
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SETTINGS_FILE}: executors can't reach an embedded database"
            )
        return cls.embedded(spark, create_scratch_folder(spark, "database"))

    @classmethod
    def embedded(cls, spark: SparkSession, folder: str) -> "Database":
        """Open an embedded Derby database. It runs in-process, so it only works in local mode."""
        system_properties = spark._jvm.java.lang.System.getProperties()
        system_properties.putIfAbsent(
            "derby.stream.error.file",
            f"{create_scratch_folder(spark, 'log')}/derby.log",
        )
        return cls(
            spark, f"jdbc:derby:{folder.removeprefix('file:')}/derby;create=true"
        )

    def replace(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str] = (),
        view: str | None = None,
    ) -> None:
        """Replace a table's schema and data, optionally recreating a pass-through ``view``.

        A ``key`` enables upserts and is enforced by a unique index. Without one, the table
        contains only the columns of ``df``.
        """
        with self._staged(table, df, key) as staging, self._transaction() as connection:
            for object_type, name in (("VIEW", view), ("TABLE", table)):
                if name and self._has_table(connection, name):
                    self._execute(connection, f"DROP {object_type} {name}")
            is_derby = self.url.startswith("jdbc:derby")
            rename_sql = (
                "RENAME TABLE {} TO {}" if is_derby else "ALTER TABLE {} RENAME TO {}"
            )
            self._execute(connection, rename_sql.format(staging, table))
            if view:
                columns = ", ".join(f'"{name}"' for name in df.columns)
                self._execute(
                    connection, f"CREATE VIEW {view} AS SELECT {columns} FROM {table}"
                )

    def upsert(self, table: str, batch_df: DataFrame, key: Sequence[str]) -> None:
        """Atomically insert rows with new keys and update all columns for existing keys."""
        columns = [f'"{name}"' for name in batch_df.columns]
        assignments = ", ".join(f"{name} = s.{name}" for name in columns)
        values = ", ".join(f"s.{name}" for name in columns)
        with self._staged(
            table, batch_df, key
        ) as staging, self._transaction() as connection:
            merge_sql = f"""
                MERGE INTO {table} t USING {staging} s ON t."{ROW_KEY}" = s."{ROW_KEY}"
                WHEN MATCHED THEN UPDATE SET {assignments}
                WHEN NOT MATCHED THEN
                    INSERT ("{ROW_KEY}", {", ".join(columns)}) VALUES (s."{ROW_KEY}", {values})
            """
            self._execute(connection, merge_sql)

    def first_row(self, query: str) -> list[str | None]:
        """Return the first row of a query, with values in the database's string format."""
        with self._transaction() as connection:
            result = connection.createStatement().executeQuery(query)
            result.next()
            return [
                result.getString(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]

    def count(self, table: str, predicate: str = "1 = 1") -> int:
        """Count the rows matching a SQL predicate. The count runs in the database."""
        return int(self.first_row(f"SELECT COUNT(*) FROM {table} WHERE {predicate}")[0])

    def read_ranges(
        self, table: str, column: str, predicate: str = "1 = 1"
    ) -> DataFrame:
        """Read rows matching a SQL predicate, range-partitioned on a numeric or date column."""
        subquery = f"(SELECT * FROM {table} WHERE {predicate}) wanted"
        lower, upper = self.first_row(
            f'SELECT MIN("{column}"), MAX("{column}") FROM {subquery}'
        )
        partition_options = {
            "partitionColumn": column,
            "lowerBound": lower,
            "upperBound": upper,
        }
        options = {"numPartitions": str(self.connections)} | (
            partition_options if lower else {}
        )
        return self.spark.read.jdbc(
            self.url, subquery, properties=self._reading | options
        )

    def read(self, table: str) -> DataFrame:
        """Read a table that was written with a key, using one key range per connection."""
        num_prefixes = 16**RANGE_DIGITS
        starts = (i * num_prefixes // self.connections for i in range(self.connections))
        bounds = [*(f"{start:0{RANGE_DIGITS}x}" for start in starts), "g"]
        predicates = [
            f"\"{ROW_KEY}\" >= '{a}' AND \"{ROW_KEY}\" < '{b}'"
            for a, b in pairwise(bounds)
        ]
        return self.scan(table, predicates).drop(ROW_KEY)

    def scan(self, table: str, predicates: list[str]) -> DataFrame:
        """Read any table in parallel. Each row must match exactly one of the SQL predicates."""
        reader = self.spark.read
        return reader.jdbc(
            self.url, table, predicates=predicates, properties=self._reading
        )

    @property
    def _reading(self) -> dict[str, str]:
        return {
            "fetchsize": str(ROWS_PER_INSERT),
            "preferTimestampNTZ": "true",
            **self.properties,
        }

    @contextmanager
    def _staged(self, table: str, df: DataFrame, key: Sequence[str]) -> Iterator[str]:
        """Load a staging table, index it if a key is given, yield its name and drop it on exit."""
        staging = f"{table}_{uuid4().hex[:12]}"
        try:
            self._write_exactly_once(staging, df, key)
            if key:
                with self._transaction() as connection:
                    index_sql = (
                        f'CREATE UNIQUE INDEX {staging}_key ON {staging} ("{ROW_KEY}")'
                    )
                    self._execute(connection, index_sql)
            yield staging
        finally:
            with self._transaction() as connection:
                if self._has_table(connection, staging):
                    self._execute(connection, f"DROP TABLE {staging}")

    def _write_exactly_once(
        self, staging: str, df: DataFrame, key: Sequence[str]
    ) -> None:
        """Write to the staging table, retrying on a row count mismatch.

        A task lost just after its commit is rerun and inserts duplicate rows.
        """
        options = {"batchsize": str(ROWS_PER_INSERT)}
        if key:
            options["createTableColumnTypes"] = f"{ROW_KEY} VARCHAR({ROW_KEY_DIGITS})"
            # Store rows in key order so that indexing and merging access them sequentially.
            keyed_df = df.withColumn(ROW_KEY, _row_key(key))
            df = keyed_df.repartition(self.connections, ROW_KEY).sortWithinPartitions(
                ROW_KEY
            )
        else:
            df = df.repartition(self.connections)
        for _ in range(STAGING_ATTEMPTS):
            observation = Observation()
            observed_df = df.observe(observation, F.count("*").alias("rows"))
            observed_df.write.jdbc(
                self.url, staging, "overwrite", {**options, **self.properties}
            )
            if self.count(staging) == observation.get["rows"]:
                return
        raise LoadMismatch(f"{staging} never held as many rows as were sent to it")

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a JDBC connection that commits on success and rolls back on error."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    @staticmethod
    def _execute(connection, statement: str) -> None:
        connection.createStatement().executeUpdate(statement)

    @staticmethod
    def _has_table(connection, table: str) -> bool:
        metadata = connection.getMetaData()
        name = table.upper() if metadata.storesUpperCaseIdentifiers() else table.lower()
        matches = metadata.getTables(None, connection.getSchema(), name, None)
        while matches.next():
            if matches.getString("TABLE_NAME") == name:
                matches.close()
                return True
        return False

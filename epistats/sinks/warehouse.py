"""Warehouse layout for all stored tables, and the view that reports query."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from epistats import files, schemas
from epistats.runtime import create_scratch_folder
from epistats.sinks.table import DatePartitionedTable, JoinedTable, SideTable, Table


def quote_identifier(*parts: str) -> str:
    """Quote and escape an optionally qualified Spark SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


@dataclass(frozen=True)
class Warehouse:
    """Provides access to the tables, quarantine tables and streaming checkpoints under ``root``.

    The view is session-scoped by default. If a catalog ``namespace`` is given, the view is
    persistent and visible to all users of the catalog.
    """

    spark: SparkSession
    root: str
    view_name: str = "global_view"
    namespace: str | None = None

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space."""
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            f"global_view_{uuid4().hex}",
        )

    @property
    def rates(self) -> Table:
        """Weekly counts per country and indicator."""
        return self.table("rates")

    @property
    def profiles(self) -> Table:
        """Country profiles."""
        return self.table("profiles")

    @property
    def vaccination_reports(self) -> Table:
        """Daily reports read from landed vaccination files."""
        return self.table("vaccination_reports")

    @property
    def global_table(self) -> Table:
        """The wide table. Each commit refreshes the view."""
        return JoinedTable(self.spark, f"{self.root}/global_table", self._point_view_at)

    @property
    def withdrawn_days(self) -> Table:
        """Dates of retracted weekly feed deliveries."""
        return self.table("withdrawn_days")

    def table(self, name: str) -> Table:
        """Return the named table, which may not exist yet."""
        return Table(self.spark, f"{self.root}/{name}")

    def dated_table(self, name: str) -> DatePartitionedTable:
        """Return a date-partitioned table for streaming appends and lookups by date."""
        return DatePartitionedTable(self.spark, f"{self.root}/{name}")

    def side_table(self, name: str) -> Table:
        """Return a table for a job's small side output."""
        return SideTable(self.spark, f"{self.root}/{name}")

    def quarantine(self, name: str) -> Table:
        """Return the table for a job's rejected rows, each with a ``reason``."""
        return self.side_table(f"quarantine/{name}")

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for a streaming query."""
        return f"{self.root}/checkpoints/{name}"

    def publish_view(self) -> None:
        """Create or replace the pass-through view over the wide table's 39 columns."""
        self._point_view_at(self.global_table)
        view_type = "VIEW" if self.namespace else "TEMPORARY VIEW"
        self.spark.sql(
            f"CREATE OR REPLACE {view_type} {self._qualified(self.view_name)} "
            f"AS SELECT {', '.join(schemas.WIDE)} FROM {self._source_name}"
        )

    def view(self) -> DataFrame:
        """Read the wide table through its published view."""
        return self.spark.table(self._qualified(self.view_name))

    @property
    def _source_name(self) -> str:
        return self._qualified(f"{self.view_name}_source")

    def _qualified(self, name: str) -> str:
        return (
            quote_identifier(self.namespace, name)
            if self.namespace
            else quote_identifier(name)
        )

    def _point_view_at(self, table: Table) -> None:
        """Point the underlying source view at the table's latest committed version."""
        if not self.namespace:
            table.read().createOrReplaceTempView(self._source_name)
            return
        location = files.qualify_path(self.spark, table.location())
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(self.namespace)}"
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._source_name} "
            f"AS SELECT {', '.join(schemas.WIDE)} FROM {quote_identifier('parquet', location)}"
        )

"""Batch and streaming readers for the input datasets used by jobs and queries."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistats import files, schemas
from epistats.functions.dates import timestamp_ntz_literal
from epistats.plans.rates import with_row_ids
from epistats.runtime import repartition_small_scan
from epistats.sinks.warehouse import Warehouse
from epistats.sources import downloads, rates_feed, vaccination_feed

BYTES_PER_BATCH = 2**35


@dataclass(frozen=True)
class Inputs:
    """Reads each input from ``root`` with its declared schema.

    Each input is read from the Parquet table ``NAME.parquet``, falling back to raw downloads in
    the folder ``NAME``. The two stored tables fall back to the warehouse in the ``warehouse``
    folder instead.

    Micro-batches are limited by ``files_per_batch`` if set, otherwise by ``bytes_per_batch``.
    ``delivered_after`` lets a batch refresh skip files that it has already processed.
    """

    spark: SparkSession
    root: str
    bytes_per_batch: int = BYTES_PER_BATCH
    files_per_batch: int | None = None
    delivered_after: datetime | None = None

    def rates_files(self) -> DataFrame:
        """Read the weekly feed's landed JSON files. Files fetched together form one delivery."""
        return self._documents("rates_files")

    def feed_records(self) -> DataFrame:
        """Parse :meth:`rates_files` and return the records with a valid week."""
        return rates_feed.dated_records(rates_feed.parse_feed(self.rates_files()))

    def vaccination_files(self) -> DataFrame:
        """Read the vaccination feed's landed CSV files, each with its own header."""
        return self._documents("vaccination_files")

    def profile_archives(self) -> DataFrame:
        """Read landed ZIP archives of country profiles."""
        return self._read(
            "profile_archives", schemas.LANDED_ARCHIVES, downloads.archives
        )

    def country_shapes(self) -> DataFrame:
        """Read country outlines as GeoJSON text."""
        return repartition_small_scan(
            self._read("country_shapes", schemas.SHAPES, downloads.shapes), "shape_id"
        )

    def rates_stored(self) -> DataFrame:
        """Read historical weekly counts. ``row_id`` reflects the write order."""
        if not self.has("rates_stored"):
            return with_row_ids(self._own_warehouse.rates.read())
        return self._read("rates_stored", schemas.STORED_RATES)

    def country_profiles(self) -> DataFrame:
        """Read the stored country profiles. ``profile_id`` defines their order."""
        if not self.has("country_profiles"):
            return self._own_warehouse.profiles.read()
        return self._read("country_profiles", schemas.STORED_PROFILES)

    def vaccinations(self) -> DataFrame:
        """Read historical daily vaccination reports per location."""
        if not self.is_downloaded("vaccinations"):
            return self._read("vaccinations", schemas.VACCINATIONS)
        return vaccination_feed.reports(self._vaccination_lines()).drop("file_path")

    def vaccination_rejects(self) -> DataFrame:
        """Return the malformed CSV lines excluded from :meth:`vaccinations`, with a ``reason``."""
        malformed_df = self._vaccination_lines().dropna(subset="malformed")
        return malformed_df.selectExpr(
            "file_path", "malformed AS line", "'wrong_field_count' AS reason"
        )

    def iso_codes(self) -> DataFrame:
        """Read the lookup from location prefix to country code, defaulting to ISO 3166-1."""
        if not self.has("iso_codes"):
            return downloads.standard_iso_codes(self.spark)
        return self._read("iso_codes", schemas.ISO_CODES)

    def rates_files_stream(self) -> DataFrame:
        """Read :meth:`rates_files` as a stream."""
        return self.documents_stream("rates_files")

    def documents_stream(self, name: str) -> DataFrame:
        """Stream the named input's landed documents. Spark ingests each file path only once."""
        return self._read(
            name, schemas.LANDED_DOCUMENTS, downloads.documents, stream=True
        )

    def streamed_csv(self) -> str | None:
        """Return the CSV input name for :meth:`vaccinations_stream`, or None for typed Parquet."""
        if self.is_downloaded("vaccinations"):
            return "vaccinations"
        return None if self.has("vaccinations") else "vaccination_files"

    def vaccinations_stream(self) -> DataFrame:
        """Read :meth:`vaccinations` as a stream, falling back to :meth:`vaccination_files`."""
        if (name := self.streamed_csv()) is None:
            return self._read("vaccinations", schemas.VACCINATIONS, stream=True)
        lines_df = vaccination_feed.parse_lines(
            self.documents_stream(name), "fetched_at"
        )
        reports_df = vaccination_feed.reports(lines_df).withColumnRenamed(
            "fetched_at", "received_at"
        )
        return reports_df.select(*schemas.VACCINATION_REPORT, "received_at")

    def has(self, name: str) -> bool:
        """Return whether an input exists as a Parquet table or a folder of downloaded files."""
        return any(
            files.exists(self.spark, f"{self.root}/{name}{suffix}")
            for suffix in (".parquet", "")
        )

    def is_downloaded(self, name: str) -> bool:
        """Return whether an input exists only as a folder of downloaded files."""
        return self.has(name) and not files.exists(
            self.spark, f"{self.root}/{name}.parquet"
        )

    def _vaccination_lines(self) -> DataFrame:
        return self._read(
            "vaccinations", schemas.VACCINATIONS, downloads.vaccination_lines
        )

    @property
    def _own_warehouse(self) -> Warehouse:
        return Warehouse(self.spark, f"{self.root}/warehouse")

    def _documents(self, name: str) -> DataFrame:
        documents_df = self._read(name, schemas.LANDED_DOCUMENTS, downloads.documents)
        if self.delivered_after:
            documents_df = documents_df.filter(
                F.col("fetched_at") > timestamp_ntz_literal(self.delivered_after)
            )
        return repartition_small_scan(documents_df, "file_id")

    def _read(
        self,
        name: str,
        columns: Mapping[str, str],
        read_downloads: Callable[..., DataFrame] | None = None,
        stream: bool = False,
    ) -> DataFrame:
        reader = self.spark.read
        table_path = f"{self.root}/{name}.parquet"
        if stream:
            limit_option = (
                "maxFilesPerTrigger" if self.files_per_batch else "maxBytesPerTrigger"
            )
            limit = self.files_per_batch or self.bytes_per_batch
            reader = self.spark.readStream.option(limit_option, limit)
            # The streaming file source accepts a glob matching one file, but not its literal path.
            table_path = f"{self.root}/{{{name}.parquet}}"
        if read_downloads and self.is_downloaded(name):
            return read_downloads(
                reader, files.qualify_path(self.spark, f"{self.root}/{name}")
            )
        df = reader.schema(schemas.to_ddl(columns)).parquet(table_path)
        double_columns = (
            column for column, dtype in columns.items() if dtype == "double"
        )
        return df.withColumns(
            {column: F.nanvl(column, F.lit(None)) for column in double_columns}
        )

"""CSV exports that round-trip without data loss."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from epistats import schemas
from epistats.sinks.table import Table

# Quotes are escaped by doubling and whitespace is preserved. A null is written as an empty field
# and '' as a quoted empty field.
DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files aren't splittable, so limit the size of each file.
ROWS_PER_FILE = 1_000_000


class CsvExport(Table):
    """A table stored as CSV files with headers, partitioned by ``folder_column``."""

    def __init__(self, spark: SparkSession, path: str, folder_column: str):
        super().__init__(spark, path)
        self._folder_column = folder_column

    def _save(self, df: DataFrame, folder: str) -> None:
        writer = df.write.options(**DIALECT, maxRecordsPerFile=ROWS_PER_FILE)
        writer.partitionBy(self._folder_column).csv(f"{self.path}/data/{folder}")

    def _load(self, paths: list[str], columns: dict[str, str]) -> DataFrame:
        # Fields equal to nullValue are read as null, so use a value that won't occur in the data.
        reader = self.spark.read.options(
            **DIALECT, multiLine=True, nullValue=uuid4().hex
        )
        return reader.schema(schemas.to_ddl(columns)).csv(paths)

"""Spark catalog tables with a declared schema that is enforced on insert."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame

from epistats import files, schemas
from epistats.sinks.warehouse import quote_identifier


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def replace_declared_table(
    df: DataFrame, namespace: str, name: str, columns: Mapping[str, str], path: str
) -> DataFrame:
    """Create ``namespace.name`` if it doesn't exist, replace its data and return it.

    Rows are inserted into a staging table in a new folder under ``path``. The target table's
    location is then switched to that folder, so readers never see a partial load.
    """
    spark, load_id = df.sparkSession, uuid4().hex
    path = files.qualify_path(spark, path)
    table = quote_identifier(namespace, name)
    staging = quote_identifier(namespace, f"{name}_{load_id}")
    location = _sql_string_literal(files.make_directory(spark, f"{path}/{load_id}"))
    definition = f"({schemas.to_ddl(columns)}) USING parquet LOCATION {location}"
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(namespace)} LOCATION {_sql_string_literal(path)}"
    )
    spark.sql(f"CREATE TABLE {staging} {definition}")
    try:
        df.select(*columns).write.insertInto(staging)
    finally:
        # The staging table is external, so dropping it leaves its files in place.
        spark.sql(f"DROP TABLE {staging}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} {definition}")
    spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
    return spark.table(table)

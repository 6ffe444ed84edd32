"""Jobs that build and refresh the wide tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistats import schemas
from epistats.functions.text import strip_to_null
from epistats.operators.keys import find_key_violations
from epistats.plans import wide
from epistats.sinks.table import Table
from epistats.sinks.warehouse import Warehouse


def build(
    rates: DataFrame, context: wide.Context, warehouse: Warehouse, run_time: datetime
) -> Table:
    """Overwrite the wide table, keeping every weekly row and leaving unmatched lookups null."""
    return warehouse.global_table.replace(wide.initial_rows(rates, context, run_time))


def refresh(
    rates: DataFrame, context: wide.Context, warehouse: Warehouse, run_time: datetime
) -> Table:
    """Rebuild the wide rows, fill missing values, deduplicate and upsert."""
    batch = wide.refresh_batch(rates, context, run_time)
    return warehouse.global_table.upsert(batch, schemas.RATES_KEY)


def build_for_analysis(
    rates: DataFrame, context: wide.Context, warehouse: Warehouse, run_time: datetime
) -> Table:
    """Overwrite the wide analytics table, unless the joins changed the row count.

    Names and codes with ambiguous lookup matches are written to ``repeated_lookup_keys``.
    """
    warehouse.table("repeated_lookup_keys").replace(repeated_lookup_keys(context))
    wide_df = wide.analytic_rows(rates, context, run_time)
    return warehouse.table("global_table_typed").replace(
        wide_df, expected_rows=rates.count()
    )


def repeated_lookup_keys(context: wide.Context) -> DataFrame:
    """Find duplicate profile names and outline codes."""
    profile_names = context.profiles.select(
        F.lit("profile_name"), strip_to_null("country")
    )
    outline_codes = context.shapes.select(
        F.lit("outline_code"), F.nullif("iso_a3", F.lit(schemas.UNCODED_SHAPE))
    )
    lookup_keys = profile_names.union(outline_codes).toDF("kind", "value").dropna()
    return find_key_violations(lookup_keys, lookup_keys.columns).drop("violation")

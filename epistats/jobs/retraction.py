"""Job that rolls back a bad delivery from the rates table."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistats.jobs.ingest import without_withdrawn
from epistats.operators.joins import lookup
from epistats.plans.rates import refresh_batch
from epistats.runtime import materialize
from epistats.schemas import COUNTS, RATES_KEY
from epistats.sinks.table import Table
from epistats.sinks.warehouse import Warehouse
from epistats.sources import rates_feed


def _build_retraction_log(withdrawn: DataFrame, restored: DataFrame) -> DataFrame:
    """Build an audit log of the action taken and the values restored for each withdrawn key."""
    first_row = F.min_by(F.struct(*COUNTS), F.zeroifnull("row_id")).alias("first")
    restored_summary = restored.groupBy(*RATES_KEY).agg(
        F.max("fetched_at").alias("restored_from"),
        F.count("*").alias("restored_rows"),
        first_row,
    )
    action = (
        F.when(F.col("restored_from").isNotNull(), "earlier_delivery")
        .when(F.col("restored_rows").isNotNull(), "stored")
        .otherwise("deleted")
    )
    return lookup(withdrawn, restored_summary, RATES_KEY, match_nulls=True).select(
        *RATES_KEY,
        action.alias("action"),
        *(F.col(col_name).alias(f"withdrawn_{col_name}") for col_name in COUNTS),
        "restored_from",
        F.zeroifnull("restored_rows").alias("restored_rows"),
        "first.*",
    )


def retract_delivery(
    history: DataFrame,
    files: DataFrame,
    warehouse: Warehouse,
    day: date,
    run_time: datetime,
) -> Table:
    """Roll back the rates loaded from files fetched on ``day`` and return the retraction log.

    Each key last written by those files is restored from the latest earlier delivery and stamped
    with ``run_time``. If there is none, it falls back to its rows in ``history``, which predates
    all deliveries. Keys found in neither are deleted. Later batch loads skip that day's files.
    The operation is idempotent.
    """
    spark = warehouse.spark
    fetch_date = F.col("fetched_at").cast("date")
    warehouse.withdrawn_days.upsert(
        spark.range(1).select(F.lit(day).alias("day")), ["day"]
    )
    withdrawn = materialize(warehouse.rates.read().filter(fetch_date == day))
    withdrawn_keys = withdrawn.select(*RATES_KEY)

    feed = rates_feed.parse_feed(
        without_withdrawn(files, warehouse).filter(fetch_date < day)
    )
    earlier_records = refresh_batch(rates_feed.dated_records(feed), run_time)
    from_deliveries = materialize(
        lookup(earlier_records, withdrawn_keys, RATES_KEY, "left_semi")
    )
    unmatched_keys = withdrawn_keys.join(from_deliveries, list(RATES_KEY), "left_anti")
    from_history = lookup(
        history, unmatched_keys, RATES_KEY, "left_semi", match_nulls=True
    )
    restored = from_deliveries.unionByName(
        materialize(from_history), allowMissingColumns=True
    )

    # Write the log first, since the withdrawn rows are gone once the table is updated.
    log_table = warehouse.table(f"retractions/{day}")
    if not (log_table.exists() and withdrawn.isEmpty()):
        log_table.replace(_build_retraction_log(withdrawn, restored))
        warehouse.rates.exchange(withdrawn_keys, restored)
    return log_table

"""Trial runs that execute jobs against a temporary warehouse and return the data written."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistats import schemas
from epistats.jobs import global_table, ledger, retraction
from epistats.runtime import repartition_small_scan
from epistats.sinks.database import Database
from epistats.sinks.warehouse import Warehouse
from epistats.sources.inputs import Inputs

# Fixed run timestamps make trial runs reproducible.
FIRST_RUN = datetime(2027, 1, 1)
NEXT_RUN = datetime(2027, 1, 2)

# A separate namespace isolates trial runs from production tables in a shared catalog.
TRIAL_NAMESPACE = "epistats_trial"

RETRACTED_DAY = date(2021, 8, 23)


def _trial(spark: SparkSession, data_dir: str) -> tuple[Inputs, Warehouse]:
    return Inputs(spark, data_dir), Warehouse.temporary(spark)


def landing_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what was accepted or quarantined for every landed file and outline."""
    return ledger.write_ledger(*_trial(spark, data_dir)).read()

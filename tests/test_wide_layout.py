"""Tests for the wide table's file layout, using synthetic country data."""

from datetime import date
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from epistats.jobs import global_table
from epistats.runtime import materialize
from epistats.sinks import table as tables
from tests.support import explain_plan


def test_upsert_does_not_broadcast_large_key_set_from_small_files(
    spark, warehouse, monkeypatch
):
    plans = []

    def materialize_spy(df):
        plans.append(explain_plan(df))
        return materialize(df)

    monkeypatch.setattr(tables, "materialize", materialize_spy)
    table = warehouse.global_table.replace(spark.range(-5, 5)).upsert(
        spark.range(300_000), ["id"]
    )
    assert table.read().count() == 300_005
    assert len(plans) == 1 and "Broadcast" not in plans[0]

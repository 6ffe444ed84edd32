"""Tests that streaming matches batch results despite out-of-order data, restarts and replays."""

import random
from pathlib import Path

import pytest
from epistats.sources.inputs import Inputs
from epistats.streaming import matching, rates, runner, vaccinations
from tests import datasets
from tests.support import explain_plan, collect_tuples

FEEDS = {"rates_files", "vaccinations", "vaccination_files"}
NUM_BATCHES = 3


def _inject_failure_before_commit(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force a replay by failing after a micro-batch is written but before its checkpoint commit."""
    original_drain = runner.drain

    def drain_and_fail(stream, checkpoint, handler, mode="append"):
        def handle_and_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise ConnectionError("stopped")

        original_drain(stream, checkpoint, handle_and_fail, mode)

    for module in (runner, rates, vaccinations, matching):
        monkeypatch.setattr(module, "drain", drain_and_fail)


def _make_shuffled_batches(sample_dir: Path, feeds: set[str]) -> list[dict[str, list]]:
    tables = {name: datasets.read(sample_dir, name) for name in FEEDS}
    tables["vaccinations"] += tables["vaccinations"][::5]
    for rows in tables.values():
        random.Random(1).shuffle(rows)
    return [
        {name: tables[name][i::NUM_BATCHES] for name in feeds}
        for i in range(NUM_BATCHES)
    ]


def test_source_files_are_not_shuffled_before_parsing(spark, samples):
    assert "Exchange" not in explain_plan(
        Inputs(spark, str(samples / "sf0.001")).rates_files_stream()
    )

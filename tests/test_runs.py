"""End-to-end CLI tests, from downloaded files to reports with hand-calculated expected values.

All test data is synthetic.
"""

import json
import os
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from epistats import cli
from epistats.sinks.database import Database
from epistats.sinks.table import Table
from tests.support import multipolygon, polygon, square, collect_tuples

FIELDS = "country country_code population indicator year_week weekly_count cumulative_count".split()
FIRST_DELIVERY = [
    ("France", "FRA", 1000, "cases", "2020-29", 10, 10),
    ("France", "FRA", 1000, "cases", "2020-30", 20, 30),
    ("France", "FRA", 1000, "cases", "2020-31", 40, 70),
    ("France", "FRA", 1000, "deaths", "2020-30", 1, 1),
    ("Germany\t", "DEU", 2000, "cases", "2020-29", 50, 50),
    ("Germany", "DEU", 2000, "cases", "2020-30", -5, 45),
    ("Czechia", "CZE", 500, "cases", "2020-30", None, None),
    ("EU/EEA (total)", None, 3500, "cases", "2020-30", 15, 75),
    ("EU/EEA (total)", None, 3500, "deaths", "2020-30", 1, 1),
    ("France", "FRA", 1000, "cases", "2020-53", 2.9, 72),
    ("France", "FRA", 1000, "cases", "2020-W54", 9, 99),
]
SECOND_DELIVERY = [
    ("France", "FRA", 1000, "cases", "2020-30", 20, 31),
    ("France", "FRA", 1000, "cases", "2020-32", 1, 71),
    ("EU/EEA (total)", None, 3500, "cases", "2020-30", 15, 75),
]
PROFILES = """Country,Region,GDP ($ per capita),Literacy (%)
France ,WEST ,100,"99,5"
Germany ,WEST ,200,
Czech Republic ,EAST ,300,"98,0"
"""
VACCINATIONS = """date,location_key,new_persons_vaccinated
2020-07-29,FR,10
2020-07-29,FR_A,4
2020-07-29,FR_A_1,1
2020-07-28,FR,99
2020-07-29,DE,
,FR,5
"""
OUTLINES = {
    "FRA": multipolygon([square(0, 0, 2)], [square(10, 0, 1)]),
    "DEU": polygon(square(0, 0, 4), square(1, 1, 1)),
}
WEEK_30 = date(2020, 7, 29)


def write_source_file(
    input_dir: Path, name: str, content: str | bytes, day: int = 1
) -> None:
    path = input_dir / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    mtime = datetime(2021, 8, day, tzinfo=UTC).timestamp()
    os.utime(path, (mtime, mtime))


def deliver(input_dir: Path, records: list[tuple], day: int) -> None:
    body = json.dumps([dict(zip(FIELDS, record)) for record in records])
    write_source_file(input_dir, f"rates_files/2021-08-{day:02d}/feed.json", body, day)


def run(input_dir: Path, command: str, *options: str) -> None:
    cli.main(
        [
            command,
            f"--inputs={input_dir}",
            f"--warehouse={input_dir}/warehouse",
            *options,
        ]
    )


EXPECTED_REPORTS = {
    "highest-cases": [(WEEK_30, 50, "Germany")],
    "highest-cases --cutoff=2020-08-05 --excluded=Germany --limit=2": [
        (WEEK_30, 75, "EU/EEA (total)"),
        (date(2020, 8, 5), 70, "France"),
    ],
    "lowest-cases": [
        (WEEK_30, 0, "Czechia"),
        (WEEK_30, 30, "France"),
        (WEEK_30, 50, "Germany"),
        (WEEK_30, 75, "EU/EEA (total)"),
    ],
    "lowest-cases --indicator=deaths": [],
    "top-cases-gdp": [
        (72, "France", "GDP ($ per capita)", 100),
        (50, "Germany", "GDP ($ per capita)", 200),
        (0, "Czechia", "GDP ($ per capita)", None),
    ],
    "region-share": [(2.25, "cases", "WEST "), (1.875, "cases", None)],
    "duplicate-keys": [],
}


def test_stale_file_does_not_overwrite_in_batch_or_streaming(tmp_path, warehouse):
    def ingest(command: str, day: int, count: int) -> list[tuple]:
        deliver(
            tmp_path / str(day),
            [("France", "FRA", 9, "cases", "2020-30", count, 0)],
            day,
        )
        cli.main(
            [command, f"--inputs={tmp_path}/{day}", f"--warehouse={warehouse.root}"]
        )
        return collect_tuples(warehouse.rates.read(), "weekly_count")

    assert ingest("refresh-rates", 20, 200) == [(200,)]
    assert ingest("stream-rates", 2, 1) == ingest("refresh-rates", 3, 2) == [(200,)]


def test_list_queries_prints_available_queries(capsys):
    cli.main(["list-queries"])
    assert "weekly_growth" in capsys.readouterr().out

"""Input datasets for tests. All injected data quality issues are synthetic, meant to expose bugs."""

import json
import random
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from epistats import schemas

INPUT_SCHEMAS = {
    "rates_files": schemas.LANDED_DOCUMENTS,
    "rates_stored": schemas.STORED_RATES,
    "vaccinations": schemas.VACCINATIONS,
    "vaccination_files": schemas.LANDED_DOCUMENTS,
    "country_profiles": schemas.STORED_PROFILES,
    "profile_archives": schemas.LANDED_ARCHIVES,
    "country_shapes": schemas.SHAPES,
    "iso_codes": schemas.ISO_CODES,
}
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}


def write_input_file(folder: Path, name: str, rows: list[dict]) -> None:
    """Add one Parquet part file to an input. Columns missing from a row are written as null."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in INPUT_SCHEMAS[name].items()}
    )
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"part-{part_index}.parquet"
    )


def read(folder: Path | str, name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def connect(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each input registered as a view."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.register(name, pq.read_table(Path(folder) / f"{name}.parquet"))
    return connection


def write_empty(_sample: Path, folder: Path) -> None:
    for name in INPUT_SCHEMAS:
        write_input_file(folder, name, [])


def write_rough(sample: Path, folder: Path) -> None:
    """Copy a sample with key skew and edge-case values injected, shuffled and split across files."""
    rng = random.Random(7)
    tables = {name: read(sample, name) for name in INPUT_SCHEMAS}
    prefix, code = tables["iso_codes"][0].values()
    country = tables["country_profiles"][0]["country"]

    def inject_values(
        table: str, column: str, values: list, fraction: float = 0.02
    ) -> None:
        for row in rng.sample(
            tables[table], max(len(values), int(fraction * len(tables[table])))
        ):
            row[column] = rng.choice(values)

    inject_values("rates_stored", "country_code", [code], fraction=1 / 3)
    inject_values("rates_stored", "country", [country], fraction=1 / 3)
    inject_values(
        "rates_stored",
        "country_code",
        [None, "", "\u3000", "-99", "not found", f"\xa0{code}"],
    )
    inject_values(
        "rates_stored",
        "country",
        [None, "", "\t", " EU/EEA (total)", "𝐀land", "Ａland"],
    )
    inject_values("rates_stored", "indicator", [None, "", "cases "])
    inject_values("rates_stored", "continent", [None, "", " ", "\u2003Nimbrae"])
    inject_values("rates_stored", "population", [None, 0, -5])
    inject_values("rates_stored", "rate_14_day", [None, float("nan"), -1.0, 1e-300])
    inject_values("rates_stored", "cumulative_count", [10**15, -3], fraction=0.001)
    inject_values("rates_stored", "note", ["\r", "a\r\nb", '""', '"', "\\", '\\"'])
    inject_values("rates_stored", "note", ["#", ",", "NULL", "\ufeff"])
    inject_values(
        "rates_stored",
        "updated_at",
        [datetime(2021, 3, 14, 2, 30), datetime(2021, 8, 20)],
    )
    inject_values("vaccinations", "location_key", [prefix], fraction=1 / 3)
    inject_values("vaccinations", "location_key", [None, "", "_", "__A", "A__"])
    inject_values(
        "vaccinations", "location_key", ["A_B_C_D_E_F", "A_B_C", "NA"], fraction=0.01
    )
    for column in ("date", *schemas.VACCINATION_MEASURES):
        inject_values("vaccinations", column, [None])
    tables["vaccinations"] += rng.choices(tables["vaccinations"], k=500)
    inject_values(
        "country_profiles", "country", [None, "", " ", country], fraction=0.05
    )
    inject_values("country_profiles", "gpd_per_capita", [5000.0], fraction=1 / 3)
    inject_values(
        "country_profiles",
        "gpd_per_capita",
        [None, float("nan"), 0.0, -1.0],
        fraction=0.05,
    )
    numeric_edge_cases = ["1.204,5", "\xa07,5\t", "1e3", "-0,5", ",5", "5\n"]
    inject_values("country_profiles", "coastline", numeric_edge_cases, fraction=0.1)
    inject_values("country_shapes", "iso_a3", [code, "", "-99"], fraction=0.05)
    inject_values("iso_codes", "iso3", [f" {code}", " ", "-99"], fraction=0.05)

    latest_fetched_at = max(row["fetched_at"] for row in tables["rates_files"])
    week_key = {"country_code": code, "indicator": "cases", "year_week": "2020-60"}
    record = week_key | {"weekly_count": 1e9}
    duplicates = [
        record | {"cumulative_count": n, "rate_14_day": "1e3"} for n in range(2000)
    ]
    bodies = [
        json.dumps(duplicates),
        json.dumps(record),
        f"{json.dumps([record])} x",
        "[1]",
        "[{}]",
    ]
    tables["rates_files"] += [
        {"file_id": -index, "fetched_at": latest_fetched_at, "body": body}
        for index, body in enumerate([*bodies, json.dumps([record, None])], 1)
    ]

    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(2):
            write_input_file(folder, name, rows[part::2])

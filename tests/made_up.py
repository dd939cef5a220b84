"""Builders for small input tables. All names, URLs and texts are synthetic test data."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faunaflow.sources.tables import SCHEMAS

START_TIME = datetime(2025, 1, 1)
AUDIT_VALUES = ("landing/part_1.json", "loader", START_TIME)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all tables to `data_dir`. Rows are tuples in column order; omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    """Write one Parquet file with the schema of `table`."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def to_json_text(value: object) -> str | None:
    """Serialize to JSON. Strings and None pass through so that tests can supply malformed JSON."""
    return value if value is None or isinstance(value, str) else json.dumps(value)


def creature(
    id, name="someone", types=(), moves=(), stats=(), generation=1, past=()
) -> dict:
    """Build a processed record. `stats` holds (name, value) and `past` (generation, types) pairs."""
    return {
        "id": id,
        "name": name,
        "types": list(types),
        "moves": list(moves),
        "stats": [{"stat_name": stat, "stat_value": value} for stat, value in stats],
        "generation": generation,
        "past_types": [
            {"generation_name": gen_name, "types": list(type_names)}
            for gen_name, type_names in past
        ],
    }


def make_raw_creature(record: dict, species: str | None) -> dict:
    return {**record, "species": species, "generation": None}


def make_creature_document(record: dict, species: str | None) -> dict:
    """Build the source API document for `record`, including extra keys that extraction drops."""

    def make_slots(key: str, names: list) -> list[dict]:
        return [{key: {"name": name, "url": "dropped"}, "slot": 1} for name in names]

    return {
        "weight": 7,
        "name": record["name"],
        "id": record["id"],
        "species": {"name": species},
        "types": make_slots("type", record["types"]),
        "moves": make_slots("move", record["moves"]),
        "stats": [
            {"base_stat": stat["stat_value"], "stat": {"name": stat["stat_name"]}}
            for stat in record["stats"]
        ],
        "past_types": [
            {
                "generation": {"name": past["generation_name"]},
                "types": make_slots("type", past["types"]),
            }
            for past in record["past_types"]
        ],
    }


def make_generation_document(id, name, species=()) -> dict:
    return {
        "id": id,
        "name": name,
        "creature_species": [{"name": species_name} for species_name in species],
    }


def response(id, kind, body, status=200, url=None, run=1, seconds=None) -> tuple:
    """Build an `api_responses` row, by default fetched `id` seconds after `START_TIME`."""
    fetched_at = at(id if seconds is None else seconds)
    return id, run, kind, url or f"doc/{id}", fetched_at, status, to_json_text(body)


def page(
    id, url, next_url, urls, catalog="first", kind="move", run=1, count=None
) -> tuple:
    """Build a `catalog_pages` row, fetched `id` seconds after `START_TIME`."""
    results = None if urls is None else [{"name": "listed", "url": url} for url in urls]
    return id, run, kind, catalog, url, at(id), count, next_url, results


def change(
    id, kind, record, action="INSERT", seconds=None, filename="staged.json"
) -> tuple:
    """Build a `staged_changes` row, by default timestamped `id` seconds after `START_TIME`."""
    changed_at = at(id if seconds is None else seconds)
    return id, kind, action, to_json_text(record), filename, "loader", changed_at


def raw_file(id, kind, name, content) -> tuple:
    return (
        id,
        kind,
        f"unprocessed/{kind}/unprocessed_{name}.json",
        at(id),
        to_json_text(content),
    )


def landing_file(part, kind, content) -> tuple:
    return (
        f"landing/{kind}/processed_{kind}_part_{part}.json",
        kind,
        at(part),
        to_json_text(content),
    )

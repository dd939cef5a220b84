"""Helpers for comparing results and injecting mid-job failures."""

import itertools
import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from faunaflow.sources.folders import Folder
from faunaflow.sources.tables import SCHEMAS

# DuckDB equivalents of the Spark column types that the jobs return.
DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"create view {table} as from '{files}'")
    return connection


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect and sort the rows of `df`, selecting only `columns` if any are given."""
    return sort_rows((df.select(*columns) if columns else df).collect())


@contextmanager
def stopping_at(commit: int, where: str = "") -> Iterator[None]:
    """Inject a failure before the `commit`-th rename into `where` and assert the block raises."""
    publish_as = Folder.publish_as
    commit_counter = itertools.count(1)

    def publish_or_fail(source: Folder, target: Folder) -> None:
        if where in target.path and next(commit_counter) >= commit:
            raise RuntimeError("staged stop")
        publish_as(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="staged stop"
    ):
        patch.setattr(Folder, "publish_as", publish_or_fail)
        yield


def _with_canonical_json(rows: list[tuple]) -> list[tuple]:
    return [
        (*row[:-1], json.dumps(json.loads(row[-1]), sort_keys=True)) for row in rows
    ]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected

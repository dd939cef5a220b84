"""Tests for streaming from a real landing directory. The malformed files are synthetic."""

import json
from pathlib import Path

import pytest
from faunaflow.streaming.serving import live_mart_views
from tests.made_up import AUDIT_VALUES, at, creature, landing_file
from tests.support import collect_sorted_rows, stopping_at


def write_landing_file(folder, path: str, content: object = None) -> None:
    """Write a file as an external producer would. The file is empty if `content` is None."""
    file = Path(folder.path, path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text("" if content is None else json.dumps(content))


def test_live_views_include_new_generations_and_types_after_restart(
    spark, tables, folder
):
    data_dir = tables(
        generations=[(1, "g1", *AUDIT_VALUES)],
        lookups=[(1, "type", "old", *AUDIT_VALUES)],
        creatures=[(1, "first", 1, *AUDIT_VALUES)],
        creature_types=[(1, 1)],
        landing_files=[
            landing_file(1, "creature", creature(2, types=["old", "new"])),
            landing_file(2, "generation", {"id": 2, "name": "g2"}),
            landing_file(3, "type", {"id": 2, "name": "new"}),
        ],
    )
    with stopping_at(1, where="lookups.parquet"):
        live_mart_views(spark, data_dir, folder.path, cutoff=at(2))
    assert collect_sorted_rows(
        live_mart_views(spark, data_dir, folder.path, cutoff=at(2))
    ) == [
        (0, "old", 1, 1),
        (1, "old", 1, 2),
        (2, "new", 1, 1),
        (2, "new", 2, 1),
        (2, "old", 1, 2),
        (2, "old", 2, 2),
    ]

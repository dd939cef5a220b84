"""Tests for strict data quality checks and idempotent warehouse maintenance."""

import pytest

from faunaflow.kinds import MOVE
from faunaflow.operators.constraints import DataQualityError
from faunaflow.plans.extract.document_audits import check_required_keys
from faunaflow.plans.warehouse import upkeep
from faunaflow.plans.warehouse.model import Warehouse
from faunaflow.sources.tables import read_table
from tests.made_up import AUDIT_VALUES, change, creature
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    "check",
    [
        check_required_keys,
    ],
)
def test_strict_check_raises_only_on_violations(spark, tables, unruly_dir, check):
    check(spark, tables(), strict=True)
    with pytest.raises(DataQualityError):
        check(spark, unruly_dir, strict=True)


def test_merging_creature_changes_is_idempotent(spark, unruly_dir, folder):
    upkeep.merge_creature_changes(spark, unruly_dir, folder.path)
    merged_df = spark.read.parquet(f"{folder.path}/creatures/version=0").drop("origin")
    remerged_df = upkeep.apply_creature_changes(
        merged_df, read_table(spark, unruly_dir, "staged_changes")
    )
    assert collect_sorted_rows(remerged_df.drop("origin")) == collect_sorted_rows(
        merged_df
    )


def test_replaces_moves_only_for_changed_creatures(spark, tables, folder):
    data_dir = tables(
        lookups=[(1, "move", "old", *AUDIT_VALUES), (2, "move", "kept", *AUDIT_VALUES)],
        creature_moves=[(1, 1), (1, 1), (1, 2), (2, 2), (3, 1), (3, 1)],
        staged_changes=[
            change(1, "creature", creature(1), "DELETE"),
            change(
                2,
                "creature",
                creature(1, moves=["kept", "new", "unknown", None]),
                seconds=-9,
            ),
            change(3, "creature", creature(2, moves=["kept"]), "DELETE"),
            change(4, "move", {"id": 3, "name": "new"}),
        ],
    )
    assert collect_sorted_rows(
        upkeep.replace_changed_moves(spark, data_dir, folder.path)
    ) == [
        (1, 1, "remove"),
        (1, 3, "add"),
        (2, 2, "remove"),
    ]
    updated_df = spark.read.parquet(f"{folder.path}/creature_moves/version=0")
    assert collect_sorted_rows(updated_df) == [(1, 2), (1, 3), (3, 1), (3, 1)]
    moves_df = Warehouse(spark, data_dir).dimension(MOVE)
    changes_df = read_table(spark, data_dir, "staged_changes")
    assert upkeep.compute_move_link_changes(updated_df, moves_df, changes_df).isEmpty()


def test_repairing_double_loads_is_idempotent(spark, unruly_dir, folder):
    first_report_df = upkeep.repair_double_loads(spark, unruly_dir, folder.path)
    assert collect_sorted_rows(upkeep.repair_double_loads(spark, folder.path)) == [
        (table, count, count, 0, 0)
        for table, count in collect_sorted_rows(
            first_report_df, "table_name", "rows_after"
        )
    ]

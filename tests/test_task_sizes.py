"""Tests that high-cardinality aggregations use more partitions, not larger ones, as input grows."""

import re
from unittest.mock import patch

import pytest

from faunaflow.operators import itemsets, partitioning
from faunaflow.plans.analysis import ratings
from faunaflow.plans.warehouse.model import Warehouse
from tests.support import collect_sorted_rows

STAT_ROWS = [
    (id, stat, value) for id in range(200) for stat in range(3) for value in (0, id)
]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_PARTITION", 100)


def test_ratings_aggregation_bounds_partition_size(spark, tables):
    ratings_df = Warehouse(spark, tables(creature_stats=STAT_ROWS)).ratings()
    assert ratings_df.rdd.getNumPartitions() == len(STAT_ROWS) // 100
    assert collect_sorted_rows(ratings_df) == [(id, 3 * id) for id in range(200)]


def test_type_combinations_shuffles_stats_once_into_bounded_partitions(
    spark, tables, capsys
):
    data_dir = tables(
        creature_stats=STAT_ROWS, creature_types=[(id, id % 2) for id in range(200)]
    )
    with patch.object(
        ratings, "materialize", wraps=ratings.materialize
    ) as materialize_spy:
        actual = collect_sorted_rows(ratings.type_combinations(spark, data_dir))
    assert actual == [("0", 100, 0.5, 297.0), ("1", 100, 0.5, 300.0)]
    materialize_spy.call_args.args[0].explain()
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", capsys.readouterr().out
    )
    assert any(keys.endswith(f", {len(STAT_ROWS) // 100}") for keys in shuffles)
    assert not any("stat_id" in keys for keys in shuffles)


@pytest.mark.parametrize("creatures", [300, 2_000])
def test_type_sets_and_ratings_are_copartitioned_with_bounded_size(
    spark, tables, capsys, creatures
):
    type_rows = [(id, int(id >= 200)) for id in range(creatures)]
    data_dir = tables(creature_stats=STAT_ROWS, creature_types=type_rows)
    with patch.object(
        ratings, "materialize", wraps=ratings.materialize
    ) as materialize_spy:
        actual = collect_sorted_rows(
            ratings.type_combinations(spark, data_dir).drop("share")
        )
    assert actual == [("0", 200, 298.5), ("1", creatures - 200, None)]
    materialize_spy.call_args.args[0].explain()
    plan = capsys.readouterr().out
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(creature_id\S*, (\d+)\)", plan
    )
    assert partition_counts == [str(max(len(STAT_ROWS), len(type_rows)) // 100)] * 2
    assert not re.search("Broadcast|SortMergeJoin", plan)


def test_itemset_remainder_merge_bounds_partition_size(spark, monkeypatch):
    original_next_remainders = itemsets._next_remainders
    partition_counts = []

    def record_partition_count(*args):
        remainders_df = original_next_remainders(*args)
        partition_counts.append(remainders_df.rdd.getNumPartitions())
        return remainders_df

    monkeypatch.setattr(itemsets, "_next_remainders", record_partition_count)
    monkeypatch.setattr(itemsets, "_TASKS_PER_MERGE", 1)
    baskets_df = spark.range(0, 400, 1, 3).selectExpr("array(-1L, id % 2) as items")
    actual = collect_sorted_rows(
        itemsets.frequent_itemsets(baskets_df, "items", min_count=200)
    )
    assert actual == [
        ([-1], 400),
        ([-1, 0], 200),
        ([-1, 1], 200),
        ([0], 200),
        ([1], 200),
    ]
    assert partition_counts[0] == 8

"""Check search algorithms, sketches and models against brute-force results or holdout data."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faunaflow.operators import itemsets, recommendation
from faunaflow.operators.recommendation import recommend
from faunaflow.plans.analysis import move_models, moves, ratings, stat_profiles
from faunaflow.sql_twins import get_equivalent_sql
from tests.support import connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["sample", "unruly"])
def data(request, medium_dir, unruly_dir) -> str:
    return medium_dir if request.param == "sample" else unruly_dir


@pytest.fixture
def medium_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


def collect_id_sets(data_dir: str, table: str) -> dict[int, set[int]]:
    ids_by_creature = {}
    for creature_id, linked_id in connect_duckdb(data_dir).table(table).fetchall():
        ids_by_creature.setdefault(creature_id, set()).add(linked_id)
    return ids_by_creature


def build_core_profiles(data_dir: str):
    """Pivot the six most common stats into a pandas DataFrame by creature, with NaN if missing."""
    top_stats_sql = "select stat_id from creature_stats group by 1 order by count(*) desc, 1 limit 6"
    core_stat_ids = sorted(
        stat_id for (stat_id,) in connect_duckdb(data_dir).sql(top_stats_sql).fetchall()
    )
    stats_pdf = connect_duckdb(data_dir).sql(get_equivalent_sql("stat_values")).df()
    return stats_pdf.pivot(index="creature_id", columns="stat_id", values="stat_value")[
        core_stat_ids
    ]


def make_stat_rows(profiles: dict[int, list]) -> list[tuple]:
    return [
        (id, stat, value) for id in profiles for stat, value in enumerate(profiles[id])
    ]


def count_itemsets(baskets: list[list[int]], sizes: range) -> Counter:
    return Counter(
        s for b in baskets for size in sizes for s in itertools.combinations(b, size)
    )


@settings(deadline=None, database=None, max_examples=10)
@given(baskets=st.lists(st.sets(st.integers(-3, 8)).map(sorted), max_size=20))
def test_pair_counts_match_brute_force(spark, baskets):
    baskets_df = spark.createDataFrame(
        [(basket,) for basket in baskets], "items array<bigint>"
    )
    actual = {
        (a, b): count
        for a, b, count in itemsets.pair_counts(baskets_df, "items").collect()
    }
    assert actual == count_itemsets(baskets, range(2, 3))


def test_prunes_infrequent_items_and_merges_identical_baskets(spark, monkeypatch):
    original_next_remainders = itemsets._next_remainders
    remainders = []

    def spy_next_remainders(*args):
        remainders.append(collect_sorted_rows(original_next_remainders(*args)))
        return original_next_remainders(*args)

    monkeypatch.setattr(itemsets, "_next_remainders", spy_next_remainders)
    baskets_df = spark.range(10, 20).selectExpr("array(1L, 2L, 3L, id) as items")
    assert itemsets.frequent_itemsets(baskets_df, "items", min_count=2).count() == 7
    assert remainders == [[([1], [2, 3], 10), ([2], [3], 10)], [([1, 2], [3], 10)], []]


def test_frequent_itemsets_match_brute_force_at_every_size(spark):
    rng = random.Random(4)
    baskets = [sorted(rng.sample(range(-2, 5), rng.randint(0, 6))) for _ in range(150)]
    baskets_df = spark.createDataFrame(
        [(basket,) for basket in baskets], "items array<bigint>"
    )
    result_df = itemsets.frequent_itemsets(baskets_df, "items", min_count=13)
    expected = {
        s: n for s, n in count_itemsets(baskets, range(1, 7)).items() if n >= 13
    }
    assert max(map(len, expected)) >= 4
    assert sorted((tuple(items), n) for items, n in result_df.collect()) == sorted(
        expected.items()
    )


def test_families_transitively_link_movesets_differing_by_one_move(spark, tables):
    movesets = {
        5: range(8),
        4: range(9),
        6: range(1, 9),
        7: range(1, 9),
        1: range(7),
        2: range(11),
    }
    data_dir = tables(
        creature_moves=[(id, move) for id in movesets for move in movesets[id]]
    )
    assert collect_sorted_rows(
        moves.moveset_families(spark, data_dir), "creature_id", "family_id"
    ) == [
        (1, 1),
        (2, 2),
        *((id, 4) for id in (4, 5, 6, 7)),
    ]


def test_similar_movesets_have_high_recall_and_no_false_positives(spark, data):
    exact_pairs = set(
        connect_duckdb(data).sql(get_equivalent_sql("all_similar_movesets")).fetchall()
    )
    actual = collect_sorted_rows(moves.similar_movesets(spark, data))
    assert {pair for pair in exact_pairs if pair[3] == 1} <= set(actual) <= exact_pairs
    assert len(actual) == len(set(actual)) >= 0.95 * len(exact_pairs) > 0


def test_heavily_duplicated_moveset_yields_each_pair_once(spark, tables):
    data_dir = tables(creature_moves=list(itertools.product(range(1_100), range(8))))
    pairs_df = moves.similar_movesets(spark, data_dir)
    assert pairs_df.count() == pairs_df.distinct().count() == 1_100 * 1_099 // 2


def test_finds_similar_pairs_among_many_movesets_with_common_subset(spark, tables):
    # All movesets share 20 moves and have 10 more. Only the two in a pair also share 7 of those.
    movesets = {
        id: [
            *range(20),
            *(1_000 + id // 2 * 7 + k for k in range(7)),
            *range(-3 * id - 3, -3 * id),
        ]
        for id in range(2_400)
    }
    data_dir = tables(
        creature_moves=[(id, move) for id in movesets for move in movesets[id]]
    )
    actual = collect_sorted_rows(moves.similar_movesets(spark, data_dir))
    assert set(actual) <= {(id, id + 1, 27, 27 / 33) for id in range(0, 2_400, 2)}
    assert len(actual) == len(set(actual)) >= 0.95 * 1_200


def test_approx_distinct_creatures_per_move_is_within_tolerance(spark, data):
    exact_counts = connect_duckdb(data).sql(
        f"""select move_id, debut, count(distinct creature_id)
            from creature_moves left join ({get_equivalent_sql("earliest_debuts")}) using (creature_id)
            group by move_id, rollup (debut) having debut is not null or grouping(debut) = 1"""
    )
    expected = {(move, debut): count for move, debut, count in exact_counts.fetchall()}
    estimates = collect_sorted_rows(moves.approx_creatures_per_move(spark, data))
    assert len(estimates) == len(expected)
    for move, debut, estimate in estimates:
        assert estimate == pytest.approx(expected[move, debut], rel=0.05)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data):
    groups = connect_duckdb(data).sql(
        f"""select type_id, stat_id, list(stat_value) from ({get_equivalent_sql("stat_values")})
            join (select distinct * from creature_types) using (creature_id) group by all"""
    )
    values_by_group = {
        (type_id, stat): np.array(values) for type_id, stat, values in groups.fetchall()
    }
    estimates = ratings.approx_stat_quantiles(spark, data).collect()
    assert len(estimates) == len(values_by_group)
    for row in estimates:
        values = values_by_group[row.type_id, row.stat_id]
        assert row.creature_count == len(values)
        for name, quantile in ratings.QUANTILES.items():
            assert row[name] in values
            assert (values < row[name]).mean() - 0.005 <= quantile
            assert (values <= row[name]).mean() + 0.005 >= quantile


def test_approx_nearest_neighbours_are_close_to_exact(spark, data):
    profiles = build_core_profiles(data).dropna().astype(float)
    result_pdf = stat_profiles.nearest_stat_profiles(spark, data).toPandas()
    result_pdf = result_pdf.sort_values(["creature_id", "distance", "neighbour_id"])
    assert list(result_pdf.position) == [1, 2, 3, 4, 5] * len(profiles)
    assert (result_pdf.creature_id != result_pdf.neighbour_id).all()
    assert not result_pdf.duplicated(["creature_id", "neighbour_id"]).any()
    diffs = (
        profiles.loc[result_pdf.creature_id].values
        - profiles.loc[result_pdf.neighbour_id].values
    )
    assert np.allclose(result_pdf.distance, np.linalg.norm(diffs, axis=1))
    points = profiles.values
    exact_fifth_distances = np.array(
        [np.partition(np.linalg.norm(points - p, axis=1), 5)[5] for p in points]
    )
    assert (
        result_pdf.distance.values[4::5] <= 1.25 * exact_fifth_distances
    ).mean() >= 0.9


@pytest.mark.parametrize("creatures", [0, 1, 3, 1_500])
def test_finds_neighbours_for_any_number_of_identical_profiles(
    spark, tables, creatures
):
    data_dir = tables(
        creature_stats=make_stat_rows({id: [9] * 6 for id in range(creatures)})
    )
    distances = collect_sorted_rows(
        stat_profiles.nearest_stat_profiles(spark, data_dir), "distance"
    )
    assert distances == [(0.0,)] * (creatures * min(5, creatures - 1))


def test_clusters_explain_most_of_the_variance(spark, data):
    profiles = build_core_profiles(data).dropna().astype(float)
    result_pdf = stat_profiles.cluster_stat_profiles(spark, data).toPandas()
    result_pdf = result_pdf.set_index("creature_id").sort_index()
    assert list(result_pdf.index) == list(profiles.index) and set(
        result_pdf.cluster_id
    ) == set(range(6))
    centroids = profiles.groupby(result_pdf.cluster_id).transform("mean")
    assert np.allclose(
        result_pdf.distance, np.linalg.norm(profiles - centroids, axis=1), 1e-12, 1e-6
    )
    assert (result_pdf.stat_total == profiles.sum(axis=1)).all()
    assert (result_pdf.distance**2).sum() <= 0.4 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()


@pytest.mark.parametrize("distinct", [0, 1, 4, 6])
def test_no_cluster_is_empty_when_one_profile_dominates(spark, tables, distinct):
    values = [min(id, distinct - 1) for id in range(2_000 if distinct else 0)]
    data_dir = tables(
        creature_stats=make_stat_rows(
            {id: [value] * 6 for id, value in enumerate(values)}
        )
    )
    actual = set(
        collect_sorted_rows(
            stat_profiles.cluster_stat_profiles(spark, data_dir),
            "cluster_id",
            "distance",
        )
    )
    assert actual == {(cluster, 0.0) for cluster in range(distinct)}


def test_stat_imputation_beats_mean_baseline(spark, medium_dir):
    profiles = build_core_profiles(medium_dir)
    complete = profiles.dropna()
    result_pdf = stat_profiles.impute_missing_stats(spark, medium_dir).toPandas()
    held_out = result_pdf[result_pdf.is_held_out]
    missing = result_pdf[~result_pdf.is_held_out]
    assert sorted(held_out.creature_id) == list(complete.index[complete.index % 5 == 0])
    assert list(held_out.stat_id) == list(complete.columns[held_out.creature_id % 6])
    assert sorted(missing.creature_id) == list(
        profiles.index[profiles.isna().sum(axis=1) == 1]
    )
    true_values = np.array(
        [complete.at[key] for key in zip(held_out.creature_id, held_out.stat_id)]
    )
    means = complete[complete.index % 5 != 0].mean()[held_out.stat_id].values
    assert (
        abs(held_out.predicted_value - true_values).mean()
        <= 0.9 * abs(means - true_values).mean()
    )


@pytest.mark.parametrize("trainers", [0, 1, 4])
def test_held_out_stat_does_not_leak_into_predictions(spark, tables, trainers):
    def run_imputation(held_out_value):
        profiles = {
            id: [id * stat for stat in range(6)] for id in range(1, trainers + 1)
        }
        profiles |= {-5: [0, held_out_value, 4, 6, 8, 10], 11: [0, 1, 2, 3, 4], 12: [1]}
        data_dir = tables(creature_stats=make_stat_rows(profiles))
        return collect_sorted_rows(stat_profiles.impute_missing_stats(spark, data_dir))

    actual = run_imputation(2)
    assert [row[:3] for row in actual] == [(-5, 1, True), (11, 5, False)]
    assert np.isfinite([row[3] for row in actual]).all() and actual == run_imputation(
        10**15
    )


def test_type_prediction_beats_majority_class_baseline(spark, medium_dir):
    types = collect_id_sets(medium_dir, "creature_types")
    movesets = collect_id_sets(medium_dir, "creature_moves")
    held_out = {id for id in movesets if id in types and id % 5 == 0}
    train_counts = Counter(
        t for id in movesets.keys() & types.keys() - held_out for t in types[id]
    )
    predictions = move_models.predict_type_from_moves(spark, medium_dir).collect()
    predictions_by_id = {row.creature_id: row for row in predictions}
    assert predictions_by_id.keys() == held_out | (movesets.keys() - types.keys())
    assert all(
        0 <= row.confidence <= 1 and row[2] in train_counts
        for row in predictions_by_id.values()
    )
    accuracy = np.mean(
        [predictions_by_id[id].predicted_type_id in types[id] for id in held_out]
    )
    assert accuracy >= 0.4 + np.mean(
        [train_counts.most_common(1)[0][0] in types[id] for id in held_out]
    )


def test_held_out_types_are_never_predicted(spark, tables):
    move_rows = [(1, 1), (1, 1), (2, 2), (3, 2), (-5, 1), (10, 99), (15, 2)]
    type_rows = [(1, 7), (2, 8), (3, 8), (-5, 9), (10, 9)]
    data_dir = tables(creature_moves=move_rows, creature_types=type_rows)
    predictions_df = move_models.predict_type_from_moves(spark, data_dir).drop(
        "confidence"
    )
    assert collect_sorted_rows(predictions_df) == [
        (-5, True, 7),
        (10, True, 8),
        (15, False, 8),
    ]
    no_training_data_dir = tables(
        creature_moves=move_rows, creature_types=type_rows[3:]
    )
    assert move_models.predict_type_from_moves(spark, no_training_data_dir).isEmpty()


def test_recommendations_beat_popularity_baseline(spark, medium_dir):
    movesets = collect_id_sets(medium_dir, "creature_moves")
    held_out = {
        id: sorted(moveset)[id // 5 % len(moveset)]
        for id, moveset in movesets.items()
        if id % 5 == 0 and len(moveset) >= 2
    }
    train_sets = {id: moveset - {held_out.get(id)} for id, moveset in movesets.items()}
    counts = Counter(move for moveset in train_sets.values() for move in moveset)
    popular = sorted(counts, key=lambda move: (-counts[move], move))
    result_pdf = move_models.recommend_moves(spark, medium_dir).toPandas()
    result_pdf = result_pdf.sort_values(
        ["creature_id", "score", "move_id"], ascending=[True, False, True]
    )
    assert list(result_pdf.position) == list(range(1, 11)) * len(movesets)
    recommended = result_pdf.groupby("creature_id").move_id.agg(set)
    assert all(len(recommended[id] - train_sets[id]) == 10 for id in movesets)
    baseline_hits = sum(
        held_out[id] in [m for m in popular if m not in train_sets[id]][:10]
        for id in held_out
    )
    assert (
        sum(held_out[id] in recommended[id] for id in held_out) >= 1.2 * baseline_hits
    )


def test_move_seen_only_in_holdout_is_never_recommended(spark, tables):
    data_dir = tables(
        creature_moves=[(-5, 1), (-5, 99), (1, 1), (1, 2), (1, 2), (2, 3)]
    )
    assert collect_sorted_rows(
        move_models.recommend_moves(spark, data_dir).drop("score")
    ) == [
        (-5, 1, 2),
        (-5, 2, 3),
        (1, 1, 3),
        (2, 1, 1),
        (2, 2, 2),
    ]
    no_holdout_df = move_models.recommend_moves(
        spark, data_dir, count=1, hold_out_every=0
    )
    assert (1, 99) in collect_sorted_rows(no_holdout_df, "creature_id", "move_id")


def test_pads_short_recommendation_lists_with_unrelated_items(spark):
    baskets = [(1, [1, 2, 3]), (2, [1, 2, 3, 4]), (3, [1, 5]), (4, [6])]
    baskets_df = spark.createDataFrame(baskets, "id bigint, items array<bigint>")
    actual = collect_sorted_rows(recommend(baskets_df, count=3))
    items_by_basket = {
        id: [row[2] for row in actual if row[0] == id] for id, _ in baskets
    }
    assert items_by_basket == {1: [4, 5, 6], 2: [5, 6], 3: [2, 3, 4], 4: [1, 2, 3]}


@pytest.mark.parametrize("task_size", [None, 25])
def test_recommendations_match_brute_force_similarity_sums(
    spark, monkeypatch, task_size
):
    if task_size:
        monkeypatch.setattr(recommendation, "_ITEMS_PER_BLOCK", 10 * task_size)
        monkeypatch.setattr(recommendation, "_ITEMS_PER_TILE", task_size)
    rng = random.Random(3)
    baskets = [(id, sorted(rng.sample(range(80), id % 8))) for id in range(300)]
    counts = Counter(item for _, items in baskets for item in items)
    pair_counts = Counter(
        pair for _, items in baskets for pair in itertools.permutations(items, 2)
    )

    def similarity(a: int, b: int) -> int:
        return math.ceil(
            1e9
            * pair_counts[a, b]
            / (math.sqrt(counts[a] + 5) * math.sqrt(counts[b] + 5))
        )

    expected = []
    for id, items in baskets:
        scores = {
            b: sum(similarity(a, b) for a in items) for b in counts if b not in items
        }
        top_items = sorted(scores, key=lambda item: (-scores[item], item))[:10]
        expected += [
            (id, rank, item, scores[item] / 1e9)
            for rank, item in enumerate(top_items, 1)
        ]
    baskets_df = spark.createDataFrame(baskets, "id bigint, items array<bigint>")
    assert sorted(recommend(baskets_df, count=10).collect()) == expected


def test_recommends_co_occurring_rare_moves_among_thousands(spark, tables):
    common_rows = [(id, id // 3) for id in range(3 * 5_200)]
    rare_rows = [(-1, 9_001), (-1, 9_002), (-2, 9_001), (-3, 9_002)]
    result_df = move_models.recommend_moves(
        spark, tables(creature_moves=common_rows + rare_rows)
    )
    top_df = result_df.where("creature_id < -1 and position = 1 and score > 0")
    assert collect_sorted_rows(top_df, "creature_id", "move_id") == [
        (-3, 9_001),
        (-2, 9_002),
    ]


def test_pairs_between_large_groups_span_multiple_partitions(spark, tables, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    move_rows = [(id, move) for id in range(5_000) for move in range(20 + id % 2)]
    pairs_df = moves.similar_movesets(spark, tables(creature_moves=move_rows))
    a, b = pairs_df.columns[:2]
    by_partition = (
        pairs_df.where("jaccard < 1")
        .withColumn("task", F.spark_partition_id())
        .groupBy("task")
    )
    _, sizes, checksums = zip(
        *by_partition.agg(F.count("*"), F.sum(F.col(a) * F.col(b))).collect()
    )
    assert sum(sizes) == 2_500**2 > 1.5 * max(sizes)
    assert sum(checksums) == sum(range(0, 5_000, 2)) * sum(range(1, 5_000, 2))


def test_similarity_replication_is_proportional_to_basket_count(spark, monkeypatch):
    monkeypatch.setattr(recommendation, "_ITEMS_PER_BLOCK", 50)
    original_best_of_tile = recommendation._best_of_tile
    replicated_count = spark.sparkContext.accumulator(0)

    def spy_best_of_tile(count, baskets, candidates):
        replicated_count.add(sum(map(len, candidates["nominees"])))
        return original_best_of_tile(count, baskets, candidates)

    monkeypatch.setattr(recommendation, "_best_of_tile", spy_best_of_tile)
    rng = random.Random(5)
    baskets = [(id, sorted(rng.sample(range(40), 8))) for id in range(600)]
    baskets_df = spark.createDataFrame(baskets, "id bigint, items array<bigint>")
    assert len(recommend(baskets_df, count=2).collect()) == 2 * len(baskets)
    assert 0 < replicated_count.value <= 2 * 8 * len(baskets)


@pytest.mark.parametrize("dense_rows", [0, 2, 9])
def test_sparse_and_dense_rows_produce_same_scores(monkeypatch, dense_rows):
    monkeypatch.setattr(recommendation, "_DENSE_ROWS", dense_rows)
    candidates = {
        "nominator": [7, None, 1, 8],
        "nominees": [[3], [1, 2, 3], [2, 3], [1]],
        "similarities": [[4], [0, 0, 0], [5, 2], [1]],
    }
    baskets = {"id": [1, 2, 3], "items": [[1, 7], [], [8, 9]]}
    top_items = recommendation._best_of_tile(1, pa.table(baskets), pa.table(candidates))
    assert sorted(zip(*top_items.to_pydict().values())) == [
        (1, 3, 6 / 1e9),
        (2, 1, 0),
        (3, 1, 1 / 1e9),
    ]

"""Check that candidate pruning drops chance collisions early and never drops similar pairs."""

from fractions import Fraction

from pyspark.sql import functions as F

from faunaflow.operators import similar_sets
from tests.support import collect_sorted_rows

SETS_SCHEMA = "set_id bigint, items array<bigint>"


def candidates(spark, sets: list[tuple]) -> list[tuple]:
    sets_df = spark.createDataFrame(sets, SETS_SCHEMA)
    return collect_sorted_rows(
        similar_sets._generate_candidate_pairs(
            sets_df, Fraction(4, 5), min_size=8, recall=0.98
        )
    )


def test_sets_sharing_only_common_items_are_not_candidates(spark):
    sets = [(id, [*range(12), *range(100 * id, 100 * id + 12)]) for id in range(1, 600)]
    assert candidates(spark, [*sets, (0, [-1, *sets[0][1]])]) == [(0, 1)]


def test_prefilter_keeps_pairs_exactly_at_threshold(spark, monkeypatch):
    sets = []
    for id in range(1, 120):
        scale, start = 1 + id % 30, 1_000 * id
        sets.append((id, list(range(start, start + (9 + id % 2) * scale))))
        sets.append(
            (-id, list(range(start + (1 + id % 2) * scale, start + 10 * scale)))
        )
    filtered_pairs = candidates(spark, sets)
    all_pairs_condition = F.expr("member_a.set_id < member_b.set_id")
    monkeypatch.setattr(
        similar_sets, "_may_be_similar", lambda threshold: all_pairs_condition
    )
    assert filtered_pairs == candidates(spark, sets) and len(filtered_pairs) > 110

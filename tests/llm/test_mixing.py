"""Tests for mixing sources according to target weights."""

from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from faunaflow.llm import corpus as corpus_tables
from faunaflow.llm import queries
from faunaflow.llm.mixing import (
    MixConfig,
    allocate_capped_shares,
    mix_documents,
    plan_mix,
    apportion_sainte_lague,
)
from tests.llm.samples import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, document, generate_text
from tests.support import sort_rows, collect_sorted_rows

# The sources have 10,000, 4,000 and 1,000 words. Of the 22,500-word budget, "small" is capped
# at 2,000 and the other two split the remaining 20,500.
RECIPE = MixConfig(
    {"large": 3, "medium": 1, "small": 2}, budget=1.5, shards=4, block_words=8
)
TARGETS = {"large": 15_375, "medium": 5_125, "small": 2_000}


@pytest.fixture
def docs(spark):
    sources = ["large"] * 200 + ["medium"] * 80 + ["small"] * 20
    rows = [
        document(id, generate_text(id, 20 + id % 2 * 60), source)
        for id, source in enumerate(sources)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


@given(
    st.lists(st.integers(0, 30), min_size=1, max_size=6).filter(any), st.integers(0, 60)
)
def test_sainte_lague_matches_iterative_highest_quotient(votes, seats):
    expected = [0] * len(votes)
    for _ in range(seats):
        expected[
            max(
                range(len(votes)), key=lambda i: Fraction(votes[i], 2 * expected[i] + 1)
            )
        ] += 1
    assert apportion_sainte_lague(votes, seats) == expected


def test_sainte_lague_scales_to_large_seat_counts():
    assert apportion_sainte_lague([53, 24, 23], 10**13) == [
        53 * 10**11,
        24 * 10**11,
        23 * 10**11,
    ]


def test_redistributes_excess_until_all_shares_are_within_caps():
    assert allocate_capped_shares(Fraction(90), [1, 1, 1, 0], [10, 35, 99, 99]) == [
        10,
        35,
        45,
        0,
    ]
    assert allocate_capped_shares(Fraction(90), [1, 2], [10, 20]) == [10, 20]


def test_sources_and_shards_meet_targets_in_whole_blocks(docs, as_at_scale):
    plan = plan_mix(docs, RECIPE).collect()
    source_words, shard_words = Counter(), Counter()
    for row in plan:
        assert row.target == TARGETS[row.source] and row.taken <= 2 * row.size
        source_words[row.source] += row.taken
        for shard, first_word, word_count in row.draws:
            assert 0 <= first_word < first_word + word_count <= row.size
            shard_words[row.source, shard] += word_count
    assert all(
        abs(source_words[source] - target) <= 8 for source, target in TARGETS.items()
    )
    assert len(shard_words) == 3 * 4
    for (source, _), word_count in shard_words.items():
        assert word_count % 8 == 0 and abs(word_count - TARGETS[source] / 4) <= 16

    assert collect_sorted_rows(plan_mix(docs.repartition(5), RECIPE)) == sort_rows(plan)
    assert collect_sorted_rows(plan_mix(docs, replace(RECIPE, seed=1))) != sort_rows(
        plan
    )

    copy_counts = Counter(row.doc_id for row in mix_documents(docs, RECIPE).collect())
    for row in plan:
        covers_midpoint = [
            start <= row.size // 2 < start + word_count
            for _, start, word_count in row.draws
        ]
        assert copy_counts[row.doc_id] == sum(covers_midpoint)


def test_mixing_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    config = queries.build_production_mix_config(odd_docs)
    assert config.weights == {"books": 3, "web": 1, None: 2}
    doubled_config = replace(config, budget=2, block_words=1)
    sizes = [
        (id, len((text or "").encode().split())) for id, text, *_ in EDGE_CASE_ROWS
    ]
    assert collect_sorted_rows(
        plan_mix(odd_docs, doubled_config), "doc_id", "size", "taken"
    ) == sort_rows((id, size, 2 * size) for id, size in sizes)
    mixed_df = mix_documents(odd_docs, doubled_config)
    assert mixed_df.columns == odd_docs.columns
    assert collect_sorted_rows(mixed_df, "doc_id") == sort_rows(
        [(id,) for id, size in sizes if size] * 2
    )
    assert (
        plan_mix(no_docs, config).collect()
        == mix_documents(no_docs, config).collect()
        == []
    )


def test_unweighted_or_empty_source_gets_zero_allocation(spark):
    docs = spark.createDataFrame(
        [document(1, "a b"), document(2, "", "blank")], DOCUMENTS_SCHEMA
    )
    plan = plan_mix(docs, MixConfig({"blank": 1}))
    assert collect_sorted_rows(plan, "doc_id", "source_size", "target", "taken") == [
        (1, 2, 0, 0),
        (2, 0, 0, 0),
    ]


def test_rejects_negative_weights_and_too_many_sources(docs, monkeypatch):
    with pytest.raises(ValueError, match="negative"):
        MixConfig({"web": -1})
    monkeypatch.setattr(corpus_tables, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="more than 2 sources"):
        plan_mix(docs, RECIPE)

"""Tests for SimHash fingerprints and near-duplicate groups, checked against brute force."""

import random
import re
from collections.abc import Iterable
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from faunaflow.llm import queries, simhash
from tests.llm.samples import EDGE_CASE_ROWS, generate_text
from tests.support import collect_sorted_rows


def plain_simhash(text: str, width: int = 3) -> int:
    words = text.encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + width]), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(
    fingerprints: Iterable[int], max_distance: int = 3
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if a not in components[b]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


@settings(deadline=None)
@given(
    st.lists(st.text("aBÉé😀 \t\n\v\f\r\x1c\xa0", max_size=25), min_size=1),
    st.integers(1, 4),
)
def test_fingerprints_are_bitwise_majority_of_shingle_hashes(texts, width):
    fingerprints = simhash._compute_fingerprints(
        width, pa.array(["skipped", *texts])[1:]
    ).to_pylist()
    assert [value % 2**64 for value in fingerprints] == [
        plain_simhash(text, width) for text in texts
    ]


@pytest.mark.parametrize(
    "bucket_size, distance", [(simhash.BUCKET_SIZE, 3), (60, 3), (30, 1)]
)
def test_splitting_oversized_buckets_preserves_components(
    spark, as_at_scale, bucket_size, distance
):
    rng = random.Random(bucket_size)
    bits = [1 << bit for bit in range(0, 63, 3)] + [-(2**63)]
    fingerprints = {sum(rng.sample(bits, rng.randrange(8))) for _ in range(600)}
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = simhash.link_similar_fingerprints(df, distance, bucket_size).collect()
    expected = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )
    assert find_connected_components(fingerprints, edges) == expected and 1 < len(
        set(expected.values())
    ) < len(fingerprints)


def test_near_duplicate_groups_match_all_pairs_comparison(spark, corpus, tmp_path):
    texts = [generate_text(id % 10, 300 + id // 10 * 3) for id in range(200)]
    corpus(*texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.simhash_groups(spark, str(tmp_path)).collect()
    fingerprints = {row.doc_id: int(row.fingerprint, 16) for row in rows}
    groups = find_connected_components(
        fingerprints.values(), find_near_duplicate_pairs(set(fingerprints.values()))
    )
    assert any(len(group) > 1 for group in groups.values())
    for doc_id, fingerprint, component_id in rows:
        assert fingerprint == f"{fingerprints[doc_id]:016x}"
        assert component_id == min(
            id
            for id in fingerprints
            if fingerprints[id] in groups[fingerprints[doc_id]]
        )
    assert fingerprints == dict(enumerate(map(plain_simhash, texts)))


def test_deduplication_keeps_one_row_per_edge_case_group(odd_docs, no_docs):
    groups = collect_sorted_rows(
        simhash.near_duplicate_groups(odd_docs), "doc_id", "component_id"
    )
    assert len(groups) == len(EDGE_CASE_ROWS)
    assert [row for row in groups if row[0] != row[1]] == [
        (2, 1),
        (3, 1),
        (6, 5),
        (None, 1),
    ]
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert [id for (id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        -7,
        1,
        4,
        5,
        5,
        8,
        2**63 - 1,
        None,
    ]
    assert simhash.drop_near_duplicates(no_docs).collect() == []


def test_deduplication_shuffles_texts_once(odd_docs, as_at_scale, capsys):
    simhash.drop_near_duplicates(odd_docs).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert sum("row#" in columns for columns in exchange_inputs) == 1

"""Tests for paragraph sketches, checked against the exact paragraph difference."""

from collections import Counter

import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faunaflow.llm import sketches
from faunaflow.llm.sketches import (
    DEFAULT_NUM_CELLS,
    compare_versions,
    sketch,
    sketch_difference,
)
from tests.llm.samples import EDGE_CASE_ROWS

DIGESTS = st.lists(st.integers(-3, 3) | st.integers(-(2**63), 2**63 - 1), max_size=40)


def digest(paragraph: str) -> int:
    return int.from_bytes(xxhash.xxh64_digest(paragraph, 42), signed=True)


def make_paragraphs(numbers: range) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


@settings(deadline=None)
@given(st.lists(st.tuples(DIGESTS, DIGESTS), min_size=1, max_size=5))
def test_reconcile_recovers_full_difference(pairs):
    old, new = (pa.array(side, pa.list_(pa.int64())) for side in zip(*pairs))
    diffs = sketches._reconcile(
        old, new, sketches._tables(old, 3), sketches._tables(new, 3)
    )
    for (before, after), row in zip(pairs, diffs.to_pylist(), strict=True):
        for left, right, field in [
            (before, after, "removed"),
            (after, before, "added"),
        ]:
            assert len(row[field]) == (Counter(left) - Counter(right)).total()
            assert set(left) - set(right) <= set(row[field])


def test_sketch_size_scales_with_edit_size_not_document_size(spark):
    rows = [
        (make_paragraphs(range(50_000)), make_paragraphs(range(1, 50_001))),
        (make_paragraphs(range(300)), make_paragraphs(range(200, 400))),
        ("a\n\n b\r\nb", "b\na"),
        (None, " \n"),
    ]
    pairs_df = spark.createDataFrame(rows, "old string, new string")
    compared = compare_versions(pairs_df, "old", "new").collect()
    small_edit, large_edit, repeated, blank = (row.comparison for row in compared)
    assert (small_edit.removed, small_edit.added) == (
        [digest("paragraph 0")],
        [digest("paragraph 50000")],
    )
    assert (len(large_edit.removed), len(large_edit.added), large_edit.likeness) == (
        200,
        100,
        0.25,
    )
    assert small_edit.cells == DEFAULT_NUM_CELLS and 300 < large_edit.cells < 2_000
    assert (repeated.likeness, blank.likeness) == (pytest.approx(2 / 3), 1)

    sketches_df = pairs_df.select(
        sketch("old").alias("old"), sketch("new").alias("new")
    )
    assert sketches_df.first() == (small_edit.old_sketch, small_edit.new_sketch)
    diffs = [
        row[0] for row in sketches_df.select(sketch_difference("old", "new")).collect()
    ]
    assert (
        diffs[0] == (small_edit.removed, small_edit.added, True)
        and not diffs[1].decoded
    )


def test_comparison_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    compared_df = compare_versions(odd_docs, "text", "text")
    assert compared_df.columns == odd_docs.columns
    rows = compared_df.collect()
    assert [row.comparison.likeness for row in rows] == [1] * len(EDGE_CASE_ROWS)
    texts = {(row.text or "").strip() for row in rows}
    assert len({row.comparison.old_sketch for row in rows}) == len(texts)
    assert compare_versions(no_docs, "text", "text").collect() == []
    empty_diff = sketch_difference(F.lit(None).cast("binary"), sketch(F.lit("")))
    assert odd_docs.select(empty_diff).first()[0] == ([], [], True)

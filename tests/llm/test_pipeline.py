"""Tests for the corpus pipeline stages. The injected low-quality text and addresses are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from faunaflow.sources.scratch import materialize
from tests.llm.samples import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, document


def test_pipeline_applies_every_stage(spark, sample_root, tmp_path, monkeypatch):
    rows = spark.read.parquet(f"{sample_root}/sf0.001/documents.parquet").collect()
    labels = spark.read.parquet(f"{sample_root}/sf0.001/labels.parquet").collect()
    good_ids = {row.doc_id for row in labels if row.quality}
    good_texts = sorted((row.text for row in rows if row.doc_id in good_ids), key=len)
    junk_id, duplicate_id, near_duplicate_id, pii_id = range(1_001, 1_005)
    injected_rows = [
        document(junk_id, " | ".join(good_texts[-3].split())),
        document(duplicate_id, good_texts[-1]),
        document(near_duplicate_id, f"{good_texts[-1]} more"),
        document(pii_id, " ".join(good_texts[-2].split()[::-1]) + " jo@mail.example"),
    ]
    spark.createDataFrame(rows + injected_rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    (tmp_path / "labels.parquet").symlink_to(sample_root / "sf0.001/labels.parquet")

    stage_outputs = []

    def materialize_and_capture(df):
        stage_outputs.append(materialize(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_capture)
    corpus_pipeline.run(spark, str(tmp_path))
    filtered, deduplicated, masked, mixed, pieces = (
        df.collect() for df in stage_outputs
    )

    def count_ids(rows) -> Counter:
        return Counter(row.doc_id for row in rows)

    assert (
        junk_id not in count_ids(filtered)
        and good_ids | {duplicate_id, near_duplicate_id} <= count_ids(filtered).keys()
    )
    assert (
        count_ids(deduplicated) < count_ids(filtered)
        and not {duplicate_id, near_duplicate_id} & count_ids(deduplicated).keys()
    )
    assert count_ids(masked) == count_ids(deduplicated) and not any(
        "@" in row.text for row in masked
    )
    assert [row.text[-8:] for row in masked if row.doc_id == pii_id] == [" [EMAIL]"]
    assert all(row.n_chars == len(row.text) for row in masked)
    assert {row for row in deduplicated if not any(map(str.isdigit, row.text))} - set(
        masked
    ) <= {row for row in deduplicated if row.doc_id == pii_id}
    word_counts = [
        sum(len(row.text.split()) for row in stage_rows)
        for stage_rows in (masked, mixed)
    ]
    assert set(mixed) < set(masked) and word_counts[1] == pytest.approx(
        1.5 * word_counts[0], rel=0.05
    )
    assert max(count_ids(mixed).values()) == 2
    assert count_ids(piece for piece in pieces if piece.start == 0) == count_ids(mixed)


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_classifier", range(10)),
        ("simhash_near_dedup", [8]),
        ("pii", [len(EDGE_CASE_ROWS)]),
        ("source_mixing", range(9, 19)),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(
    spark, sample_dir, odd_docs, no_docs, name, kept
):
    stage = dict(STAGES)[name]
    result_df = stage(spark, odd_docs, sample_dir)
    assert result_df.dtypes == odd_docs.select(DOCUMENT_COLUMNS).dtypes
    rows = result_df.collect()
    assert len(rows) in kept and set(rows) <= set(EDGE_CASE_ROWS)
    assert stage(spark, no_docs, sample_dir).collect() == []


def test_packing_stage_handles_edge_cases_and_empty_input(
    spark, sample_dir, odd_docs, no_docs
):
    _, pack = STAGES[-1]
    assert pack(spark, odd_docs, sample_dir).filter("start = 0").count() == len(
        EDGE_CASE_ROWS
    )
    assert pack(spark, no_docs, sample_dir).collect() == []

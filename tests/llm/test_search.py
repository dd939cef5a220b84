"""Tests for BM25 search, checked against brute-force scoring of every document."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from faunaflow.llm import queries
from faunaflow.llm.search import build_index, search
from faunaflow.llm.texts import split_terms
from faunaflow.llm.wand import SCORE_STEP, Bm25, Segment, ShardSearch
from tests.llm.samples import EDGE_CASE_ROWS, generate_text
from tests.support import sort_rows, collect_sorted_rows


def brute_force_search(
    docs: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    def count_terms(text: str | None) -> Counter:
        return Counter(re.findall(r"[^\W_]+", (text or "").replace("İ", "i").lower()))

    term_freqs = [(id, count_terms(text)) for id, text, *_ in docs]
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    idf = {
        t: math.log(1 + (len(term_freqs) - n + 0.5) / (n + 0.5))
        for t, n in doc_freqs.items()
    }
    avg_doc_length = sum(tf.total() for _, tf in term_freqs) / len(term_freqs)

    def score(query: Counter, tf: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
        return math.fsum(
            idf[t] * tf[t] * 2.2 / (tf[t] + length_norm) for t in query if t in tf
        )

    hits = []
    for query_id, query in ((id, count_terms(text)) for id, text, *_ in query_rows):
        ranked = enumerate(
            sort_rows((-score(query, tf), id) for id, tf in term_freqs)[:k], 1
        )
        hits += [
            (query_id, rank, id, -neg_score)
            for rank, (neg_score, id) in ranked
            if neg_score
        ]
    return sort_rows(hits)


def assert_same_hits(actual: list[tuple], expected: list[tuple]) -> None:
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx(
        [hit[3] for hit in expected], abs=1e-3
    )


def search_shard(
    texts: list[str], query_texts: list[str], k: int
) -> tuple[ShardSearch, list[tuple]]:
    shard, query_block = (
        Segment.of_texts(pa.array(range(len(x))), pa.array(x))
        for x in (texts, query_texts)
    )
    doc_freqs = dict(zip(shard.terms.to_pylist(), shard.counts))
    counts = np.array([doc_freqs[term] for term in query_block.terms.to_pylist()])
    idf = np.log1p((len(texts) - counts + 0.5) / (counts + 0.5))
    searcher = ShardSearch(
        shard, query_block, idf, Bm25(shard.lengths.mean(), 1.2, 0.75)
    )
    query_indices, doc_indices, scores = searcher.top(k, np.zeros(len(query_texts)))
    ranks = list(range(1, k + 1)) * len(query_texts)
    hit_columns = (
        query_block.ids.take(query_indices).to_pylist(),
        ranks,
        shard.ids.take(doc_indices).to_pylist(),
    )
    return searcher, sort_rows(zip(*hit_columns, scores))


def test_split_terms_extracts_alphanumeric_runs():
    terms, row_indices = split_terms(
        pa.array(["skipped", "«Éa»—b_2, 日本", "", "it's"])[1:]
    )
    assert terms.to_pylist() == ["éa", "b", "2", "日本", "it", "s"]
    assert row_indices.tolist() == [0, 0, 0, 0, 2, 2]


def test_pruning_skips_documents_without_changing_hits():
    texts = [
        generate_text(id % 1_400, 5 + id % 70) + f" rare{id % 100}"
        for id in range(1_500)
    ]
    query_texts = [f"ba de fi rare{number}" for number in range(20)] + texts[:3]
    shard, query_block = (
        Segment.of_texts(pa.array(range(len(x))), pa.array(x))
        for x in (texts, query_texts)
    )
    doc_freqs = dict(zip(shard.terms.to_pylist(), shard.counts))
    counts = np.array([doc_freqs[term] for term in query_block.terms.to_pylist()])
    idf = np.log1p((len(texts) - counts + 0.5) / (counts + 0.5))
    searcher = ShardSearch(
        shard, query_block, idf, Bm25(shard.lengths.mean(), 1.2, 0.75)
    )
    query_indices, doc_indices, scores = searcher.top(2, np.zeros(len(query_texts)))

    hit_columns = (
        query_block.ids.take(query_indices).to_pylist(),
        [1, 2] * len(query_texts),
        shard.ids.take(doc_indices).to_pylist(),
    )
    expected = brute_force_search(
        list(enumerate(texts)), list(enumerate(query_texts)), 2
    )
    assert_same_hits(sort_rows(zip(*hit_columns, scores)), expected)
    assert searcher.scored < 0.6 * len(texts) * len(query_texts)


def test_prunes_other_language_despite_shared_term():
    # Two synthetic languages. Each text in B contains A's most frequent word once.
    lang_a_texts = ["the " * 20 + generate_text(id, 40 + id % 30) for id in range(512)]
    lang_b_texts = [re.sub(r"\w+", r"\g<0>x", text) + " the" for text in lang_a_texts]
    texts = lang_a_texts + lang_b_texts
    query_texts = lang_a_texts[::20]
    searcher, hits = search_shard(texts, query_texts, 10)
    assert_same_hits(
        hits,
        brute_force_search(list(enumerate(texts)), list(enumerate(query_texts)), 10),
    )
    assert searcher.scored <= len(lang_a_texts) * len(query_texts)
    assert searcher.rescored < 1.1 * len(hits)


def test_hits_are_correct_across_query_batches():
    texts = [generate_text(id % 450, 10 + id % 9) for id in range(500)]
    _, hits = search_shard(texts, texts, 2)
    assert_same_hits(
        hits, brute_force_search(list(enumerate(texts)), list(enumerate(texts)), 2)
    )


def test_ranking_is_exact_despite_float32_rounding():
    # In float32, the weights of "a b" round down and those of "c d" round up, reversing their order.
    steps = {"a": 11, "b": 3, "c": 5, "d": 5}
    shard = Segment.of_texts(pa.array(range(300)), pa.array(["c d", "a b"] * 150))
    query_block = Segment.of_texts(pa.array([0]), pa.array(["a b c d"]))
    idf = np.array(
        [4 + steps[term] * SCORE_STEP for term in query_block.terms.to_pylist()]
    )
    searcher = ShardSearch(shard, query_block, idf, Bm25(2, 0, 0.75))
    best_score = 8 + 14 * SCORE_STEP
    for min_score in (0, best_score):
        _, doc_indices, scores = searcher.top(2, np.array([min_score], float))
        assert shard.ids.take(doc_indices).to_pylist() == [1, 3]
        assert scores.tolist() == [best_score, best_score]
    assert searcher.top(2, np.array([best_score + SCORE_STEP]))[1].size == 0


def test_top_k_merge_across_shards_and_waves_is_exact_with_ties(corpus):
    docs = corpus(*(generate_text(id % 90, 5 + id % 30) for id in range(400)))
    queries_df = docs.filter("doc_id % 10 = 0").withColumnRenamed("doc_id", "query_id")
    index = build_index(docs.repartition(6), segment_bytes=30_000)
    assert index.parts == 6 < index.shards.count()
    hits = collect_sorted_rows(search(index, queries_df, k=3, segment_bytes=15_000))
    assert_same_hits(hits, brute_force_search(docs.collect(), queries_df.collect(), 3))


def test_bm25_search_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    expected = brute_force_search(
        docs, [doc for doc in docs if doc.doc_id % 20 == 0], 10
    )
    assert_same_hits(
        collect_sorted_rows(queries.bm25_search(spark, sample_dir)), expected
    )


def test_search_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    index = build_index(odd_docs)
    queries_df = odd_docs.withColumnRenamed("doc_id", "query_id")
    assert_same_hits(
        collect_sorted_rows(search(index, queries_df, k=20)),
        brute_force_search(EDGE_CASE_ROWS, EDGE_CASE_ROWS, 20),
    )
    assert search(index, queries_df.filter("query_id = 404")).collect() == []
    assert search(index, queries_df.filter("query_id in (1, 2)")).collect() == []
    assert (
        search(build_index(odd_docs.filter("doc_id in (1, 2)")), queries_df).collect()
        == []
    )
    assert search(build_index(no_docs), queries_df).collect() == []

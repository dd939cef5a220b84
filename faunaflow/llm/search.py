"""Exact top-k BM25 search over a sharded inverted index.

Shards and query blocks are materialized as rows of bounded size. Each task reads a subset of both
and searches them with block-max WAND (`wand`), so postings are never shuffled. All scores use
corpus-wide document frequencies and mean document length, so merging per-shard results is exact.

Shards are searched in waves of increasing size. A query's current k-th best score is its threshold
in the next wave, which improves pruning and limits the hits to merge to about k per query and wave.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faunaflow.llm.texts import slice_by_bytes, sanitize_text
from faunaflow.llm.wand import SEGMENT_SCHEMA, Bm25, Segment, ShardSearch
from faunaflow.sources.scratch import materialize

SEGMENT_BYTES = 32 << 20

# Added to each text's size when filling a segment, which bounds the segment's row count.
_ROW_OVERHEAD_BYTES = 512
_FIRST_WAVE, _WAVE_GROWTH = 4, 2
_HITS_SCHEMA = "block bigint, place int, query_id bigint, doc_id bigint, score double"


@dataclass(frozen=True)
class ShardedIndex:
    """Materialized shards, grouped into `parts` numbered partitions, with corpus-wide totals."""

    shards: DataFrame
    parts: int
    doc_count: int
    term_count: int


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> ShardedIndex:
    """Index the full text of every row, in shards of about `segment_bytes` of text.

    Terms are lowercased runs of letters, marks and digits. A null or empty text counts as a
    document but matches no query. Rows with a null or duplicate id, and duplicate rows, each count
    as a separate document. Other columns are ignored.
    """
    shards = _build_segments(docs.select("doc_id", "text"), segment_bytes)
    max_partition_id, doc_count, term_count = shards.agg(
        F.max("part"), F.sum(F.size("ids")), F.sum("term_count")
    ).first()
    return ShardedIndex(
        shards, (max_partition_id or 0) + 1, doc_count or 0, term_count or 0
    )


def search(
    index: ShardedIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Return the top `k` hits (query_id, rank, doc_id, score) for each query (query_id, text).

    Each distinct term of the full query counts once, with IDF weight ln(1 + (N - n + 0.5) /
    (n + 0.5)), where n of the N documents contain it. Ties are broken by ascending id, nulls last.
    Documents that share no term with the query are not returned, so a null or empty query or an
    empty index yields no hits. Queries with a null or duplicate id are evaluated independently.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_blocks = _build_query_blocks(
        queries.select("query_id", "text"), segment_bytes
    )
    idf_weights = materialize(_compute_idf(query_blocks, index))
    bm25 = Bm25(max(index.term_count, 1) / max(index.doc_count, 1), k1, b)
    rank_window = Window.partitionBy("block", "place").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )

    top_hits = queries.sparkSession.createDataFrame([], _HITS_SCHEMA).limit(0)
    wave_start = 0
    wave_end = _FIRST_WAVE
    while wave_start < index.parts:
        thresholds = (
            top_hits.groupBy("block", "place")
            .agg(
                F.when(F.count("*") == k, F.min("score")).otherwise(0.0).alias("floor")
            )
            .groupBy("block")
            .agg(F.collect_list(F.struct("place", "floor")).alias("floors"))
        )
        wave_queries = materialize(
            query_blocks.join(idf_weights, "block").join(thresholds, "block", "left")
        )
        wave_shards = index.shards.filter(
            F.col("part").between(wave_start, wave_end - 1)
        )
        # Cross join query blocks with shards. The hint avoids broadcasting or shuffling either side.
        hits = (
            wave_shards.select(_segment_struct().alias("shard"))
            .crossJoin(wave_queries.hint("shuffle_replicate_nl"))
            .select(
                "shard", _segment_struct().alias("queries"), "block", "idf", "floors"
            )
            .mapInArrow(partial(_search_shard_block_pairs, bm25, k), _HITS_SCHEMA)
        )
        ranked = (
            top_hits.drop("rank")
            .union(hits)
            .withColumn("rank", F.row_number().over(rank_window))
        )
        top_hits = materialize(ranked.filter(F.col("rank") <= k))
        wave_start = wave_end
        wave_end = wave_end * _WAVE_GROWTH
    return top_hits.select("query_id", "rank", "doc_id", "score")


def _segment_struct() -> Column:
    return F.struct("ids", "lengths", "terms", "counts", "docs", "frequencies")


def _build_segments(texts: DataFrame, segment_bytes: int) -> DataFrame:
    """Build inverted index segments from each partition of (id, text), without a shuffle."""
    sanitized_df = texts.select(
        texts[0].cast("long").alias("id"), sanitize_text().alias("text")
    )
    segments = sanitized_df.mapInArrow(
        partial(_build_inverted_segments, segment_bytes),
        f"{SEGMENT_SCHEMA}, term_count bigint",
    )
    id_columns = {
        "part": F.spark_partition_id(),
        "block": F.monotonically_increasing_id(),
    }
    return materialize(segments.withColumns(id_columns), rows_per_file=1)


def _build_query_blocks(queries: DataFrame, segment_bytes: int) -> DataFrame:
    """Pack queries into as few segments as possible, since each is joined with every shard."""
    queries = materialize(queries)
    [total_bytes] = queries.agg(
        F.sum(F.octet_length(sanitize_text()) + _ROW_OVERHEAD_BYTES)
    ).first()
    return _build_segments(
        queries.repartition(int(1.1 * (total_bytes or 0) / segment_bytes) + 1),
        segment_bytes,
    )


def _compute_idf(query_blocks: DataFrame, index: ShardedIndex) -> DataFrame:
    """Return (block, idf) with the corpus-wide IDF of each of the block's terms, in term order."""
    terms = F.split("terms", " ")
    doc_frequencies = (
        index.shards.select(F.inline(F.arrays_zip(terms.alias("term"), "counts")))
        .groupBy("term")
        .agg(F.sum("counts").alias("docs"))
    )
    doc_freq = F.coalesce("docs", F.lit(0))
    idf = F.log1p((index.doc_count - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
    return (
        query_blocks.select("block", F.posexplode(terms).alias("place", "term"))
        .join(doc_frequencies, "term", "left")
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(F.struct("place", idf)))["idf"].alias("idf"))
    )


def _build_inverted_segments(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield segment rows, buffering two segments of text so the last one is rarely tiny."""

    def flush(
        chunks: list[pa.RecordBatch], total_bytes: int
    ) -> Iterator[pa.RecordBatch]:
        for segment_chunks in batched(
            chunks, -(-len(chunks) // (1 + (total_bytes > segment_bytes)))
        ):
            segment = Segment.of_texts(*pa.concat_batches(segment_chunks).columns)
            row = segment.as_row().append_column(
                "term_count", pa.array([segment.lengths.sum()])
            )
            del segment
            yield row

    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], segment_bytes // 16 + 1):
            buffer.append(batch[row_slice])
            buffered_bytes += (
                buffer[-1].nbytes + _ROW_OVERHEAD_BYTES * buffer[-1].num_rows
            )
            if buffered_bytes >= 2 * segment_bytes:
                yield from flush(buffer, buffered_bytes)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield from flush(buffer, buffered_bytes)


def _search_shard_block_pairs(
    bm25: Bm25, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pair in (row for batch in batches for row in batch.to_struct_array()):
        shard = Segment.from_row(pair["shard"])
        queries = Segment.from_row(pair["queries"])
        thresholds = np.zeros(len(queries.ids))
        if pair["floors"].is_valid:
            query_indices, scores = pair["floors"].values.flatten()
            thresholds[query_indices.to_numpy()] = scores.to_numpy()
        searcher = ShardSearch(shard, queries, pair["idf"].values.to_numpy(), bm25)
        query_indices, doc_indices, scores = searcher.top(k, thresholds)
        del searcher
        yield pa.record_batch(
            {
                "block": pa.repeat(pair["block"], len(query_indices)),
                "place": query_indices.astype(np.int32),
                "query_id": queries.ids.take(query_indices),
                "doc_id": shard.ids.take(doc_indices),
                "score": scores,
            }
        )

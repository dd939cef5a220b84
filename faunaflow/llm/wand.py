"""Block-max WAND over one shard of an inverted index (Ding and Suel, 2011).

A document is a pivot, and gets scored, only if the upper bounds of the query's posting lists at
that document sum to at least the query's threshold, the k-th best score so far. Long lists are
bounded by their block maxima and read only at pivots. Short lists use exact scores as bounds.

Advancing one cursor at a time is far too slow in Python, so the search is vectorised: blocks cover
the same documents in every list, and a group of queries advances through them together, one stride
of blocks per step. Pivot scores are summed in single precision, with a margin for rounding error.
Only candidates that can still reach the top k are then rescored exactly.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from faunaflow.llm.texts import concat_ranges, run_starts, slice_by_bytes, split_terms

SEGMENT_SCHEMA = (
    "ids array<bigint>, lengths binary, terms string, counts array<int>, docs binary, "
    "frequencies binary"
)

_BLOCK, _QUERY_GROUP = 128, 384
# A stride merges up to this many blocks if this fraction of the query group has pivots in each.
_STRIDE, _STRIDE_SHARE = 4, 0.75
# Posting lists are padded to rows of this many postings, and fetched a whole row at a time.
_ROW = 16
# A posting list counts as long for a query group if it is among the longest and its term is shared
# by more than this fraction of all (query, document) pairs.
_LONG_POSTINGS_FRACTION = 0.003
# Size limits, in cells, for the (list x document) and (query x document) matrices.
_LONG_CELLS, _GROUP_CELLS = 10 << 20, 4 << 20
# Term scores are quantised to multiples of this, so sums are exact in any order and so are ties.
SCORE_STEP = 2.0**-24


@dataclass(frozen=True)
class Segment:
    """An inverted index segment. Term i has `counts[i]` postings in `docs` and `frequencies`."""

    ids: pa.Array
    lengths: np.ndarray
    terms: pa.Array
    counts: np.ndarray
    docs: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of_texts(cls, ids: pa.Array, texts: pa.Array):
        """Index the texts, ordered by most common term and length to tighten the block bounds.

        Only a text's dominant terms affect the order, so that an isolated word does not group it
        with texts in another language.
        """
        batch_postings = (
            _count_terms(texts[rows], rows.start) for rows in slice_by_bytes(texts)
        )
        terms, docs, frequencies = zip(*batch_postings)
        encoded = pa.chunked_array(terms).unify_dictionaries().combine_chunks()
        terms = encoded.indices.to_numpy()
        docs = np.concatenate(docs)
        counts = np.bincount(terms).astype(np.int32)
        frequencies = np.concatenate(frequencies)

        lengths, max_term_freq, max_doc_freq = np.zeros((3, len(texts)), np.int32)
        np.add.at(lengths, docs, frequencies)
        np.maximum.at(max_term_freq, docs, frequencies)
        is_dominant = frequencies > (max_term_freq // 4)[docs]
        np.maximum.at(max_doc_freq, docs[is_dominant], counts[terms[is_dominant]])
        doc_order = np.lexsort((-lengths, -max_doc_freq))
        term_order = np.argsort(terms)
        postings = (
            np.argsort(doc_order).astype(np.int32)[docs[term_order]],
            frequencies[term_order],
        )
        return cls(
            ids.take(doc_order),
            lengths[doc_order],
            encoded.dictionary,
            counts,
            *postings,
        )

    @classmethod
    def from_row(cls, row: pa.StructScalar):
        """Deserialise a segment written by `as_row`."""

        def unpack(name: str, size: int) -> np.ndarray:
            data = row[name].as_buffer()
            return np.frombuffer(data, f"<u{len(data) // size if size else 1}")

        ids = row["ids"].values
        counts = row["counts"].values.to_numpy()
        terms = pc.split_pattern(row["terms"], " ").values[: len(counts)]
        postings = (unpack(name, counts.sum()) for name in ("docs", "frequencies"))
        return cls(ids, unpack("lengths", len(ids)), terms, counts, *postings)

    def as_row(self) -> pa.RecordBatch:
        """Serialise to one `SEGMENT_SCHEMA` row, with space-separated terms and packed integers."""

        def to_list_array(values: pa.Array | np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays([0, len(values)], values)

        def pack(values: np.ndarray) -> pa.Array:
            min_dtype = np.min_scalar_type(values.max(initial=0)).newbyteorder("<")
            return pa.array([values.astype(min_dtype).tobytes()])

        return pa.record_batch(
            {
                "ids": to_list_array(self.ids),
                "lengths": pack(self.lengths),
                "terms": pc.binary_join(to_list_array(self.terms), " "),
                "counts": to_list_array(self.counts.astype(np.int32)),
                "docs": pack(self.docs),
                "frequencies": pack(self.frequencies),
            }
        )

    def postings(self, term_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents and frequencies of the terms selected by `term_mask`."""
        posting_mask = np.repeat(term_mask, self.counts)
        return self.docs[posting_mask], self.frequencies[posting_mask]

    def by_doc(self, term_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (document, term id) per posting, sorted by document; skip negative term ids."""
        term_mask = term_ids >= 0
        docs, _ = self.postings(term_mask)
        pairs = np.empty((len(docs), 2), "<i4")
        pairs[:, 0], pairs[:, 1] = (
            np.repeat(term_ids[term_mask], self.counts[term_mask]),
            docs,
        )
        pairs.view("<i8").ravel().sort()
        return pairs[:, 1], pairs[:, 0]


def _count_terms(
    texts: pa.Array, doc_offset: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the dictionary-encoded term, the document and the frequency of each posting."""
    words, rows = split_terms(texts)
    encoded = words.dictionary_encode()
    keys, frequencies = np.unique(
        rows << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    terms = pa.DictionaryArray.from_arrays(keys.astype(np.int32), encoded.dictionary)
    return (
        terms,
        (doc_offset + (keys >> 32)).astype(np.int32),
        frequencies.astype(np.int32),
    )


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters, including the mean document length across all shards."""

    mean_length: float
    k1: float
    b: float

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """Return the half-saturation term frequency. It is never 0, so absent terms score 0."""
        damping = self.k1 * (1 - self.b + lengths * (self.b / self.mean_length))
        return np.maximum(damping, np.finfo(float).tiny)

    def most_steps(self, idf: np.ndarray) -> np.ndarray:
        """Return the maximum score of terms with the given IDF, in units of `SCORE_STEP`."""
        return idf * (self.k1 + 1) / SCORE_STEP


class ShardSearch:
    """Top-k search for one batch of queries in one shard.

    `scored` counts the pairs that were not pruned, and `rescored` those that needed an exact score.
    """

    def __init__(self, shard: Segment, queries: Segment, idf: np.ndarray, bm25: Bm25):
        # Terms missing from the shard map to a sentinel slot after its last term.
        shard_indices = pc.index_in(queries.terms, shard.terms).fill_null(-1).to_numpy()
        weights = np.zeros(len(shard.terms) + 1)
        weights[shard_indices] = bm25.most_steps(idf)
        is_queried = weights[:-1] > 0
        term_ids = np.append(np.cumsum(is_queried) * is_queried - 1, -1).astype(
            np.int32
        )
        self._askers, self._terms = queries.by_doc(term_ids[shard_indices])

        self._size = -(-len(shard.ids) // _BLOCK) * _BLOCK
        self._damping = bm25.damping(shard.lengths)
        weights = weights[:-1][is_queried]
        counts = shard.counts[is_queried].astype(np.intp)
        docs, frequencies = shard.postings(is_queried)
        scores = _term_scores(
            frequencies, self._damping.take(docs), np.repeat(weights, counts)
        )

        self._row_counts = -(-counts // _ROW)
        self._first_rows = np.cumsum(self._row_counts) - self._row_counts
        run_lengths = np.column_stack([counts, -counts % _ROW]).ravel()
        is_posting = np.repeat(
            np.tile([True, False], len(counts)), run_lengths
        ).reshape(-1, _ROW)
        # Padding adds zeros to distinct documents, since additions to the same one run serially.
        self._docs = np.tile(np.arange(_ROW, dtype=docs.dtype), (len(is_posting), 1))
        self._scores = np.zeros(is_posting.shape)
        self._docs[is_posting], self._scores[is_posting] = docs, scores

        # The longest posting lists are also stored as a dense matrix, one row per list.
        is_dense = counts > np.sort(counts)[::-1][_LONG_CELLS // self._size :].max(
            initial=_ROW
        )
        self._lines = np.cumsum(is_dense) - 1
        self._shares = is_dense * counts / len(shard.ids)
        posting_mask = np.repeat(is_dense, counts)
        flat_indices = (
            np.repeat(self._lines[is_dense] * self._size, counts[is_dense])
            + docs[posting_mask]
        )
        self._long_weights = weights[is_dense, None]
        self._long_frequencies = np.zeros(
            (is_dense.sum(), self._size), frequencies.dtype
        )
        self._long_scores = np.zeros(self._long_frequencies.shape, np.float32)
        self._long_frequencies.ravel()[flat_indices] = frequencies[posting_mask]
        self._long_scores.ravel()[flat_indices] = scores[posting_mask]
        self._block_maxima = _block_maxima(self._long_scores)

        self._id_ranks = pc.rank(shard.ids, tiebreaker="first").to_numpy()
        self.scored = self.rescored = 0

    def top(self, k: int, min_scores: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return (query, document, score) for each query's top `k` hits that meet its min score."""
        group_size = min(_QUERY_GROUP, _GROUP_CELLS // self._size + 1)
        offsets = range(0, len(min_scores), group_size)
        results = [
            self._top_of_group(offset, k, min_scores[offset : offset + group_size])
            for offset in offsets
        ]
        return tuple(map(np.concatenate, zip(*results)))

    def _top_of_group(self, offset: int, k: int, min_scores: np.ndarray) -> tuple:
        start, end = (
            bisect_left(self._askers, query)
            for query in (offset, offset + len(min_scores))
        )
        query_ids = self._askers[start:end] - offset
        terms = self._terms[start:end].astype(np.intp)
        matches_per_doc = np.bincount(terms, minlength=len(self._shares)) * self._shares
        is_long = matches_per_doc > _LONG_POSTINGS_FRACTION * len(min_scores)
        long_rows = self._lines[is_long]
        long_mask = is_long[terms]
        query_matrix = np.zeros((len(min_scores), len(self._long_scores)), np.float32)
        query_matrix[query_ids[long_mask], self._lines[terms[long_mask]]] = 1
        query_matrix = query_matrix.take(long_rows, axis=1)
        short_scores = self._short_sums(
            query_ids[~long_mask], terms[~long_mask], len(min_scores)
        )

        rows, docs = self._contenders(
            query_matrix, long_rows, short_scores, k, min_scores
        )
        scores = short_scores[rows, docs] + self._long_sums(
            query_matrix, long_rows, rows, docs
        )
        self.rescored += len(scores)
        order = np.lexsort((self._id_ranks[docs], -scores, rows))
        top_indices = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        top_indices = top_indices[scores[top_indices] >= min_scores[rows[top_indices]]]
        return offset + rows[top_indices], docs[top_indices], scores[top_indices]

    def _short_sums(
        self, query_ids: np.ndarray, terms: np.ndarray, query_count: int
    ) -> np.ndarray:
        """Compute exact scores of all documents for each query, using only the given terms."""
        row_counts = self._row_counts[terms]
        rows = concat_ranges(self._first_rows[terms], row_counts)
        starts = np.append(0, np.cumsum(row_counts))[
            np.searchsorted(query_ids, np.arange(query_count + 1))
        ]
        sums = np.empty((query_count, self._size))
        for query, (start, end) in enumerate(pairwise(starts.tolist())):
            query_rows = rows[start:end]
            docs = self._docs.take(query_rows, axis=0)
            scores = self._scores.take(query_rows, axis=0)
            sums[query] = np.bincount(docs.ravel(), scores.ravel(), self._size)
        return sums

    def _contenders(
        self,
        query_matrix: np.ndarray,
        long_rows: np.ndarray,
        short_scores: np.ndarray,
        k: int,
        min_scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, document) for the pivots that may be in the top `k`, sorted by query."""
        short_maxima = _block_maxima(short_scores)
        upper_bounds = short_maxima + query_matrix @ self._block_maxima[long_rows]
        # Raise each minimum to a score that k documents reach on the short lists alone.
        min_scores = _update_top_scores(
            np.repeat(min_scores[:, None], k, axis=1), short_maxima
        )[:, :1]
        # The top k scores so far. The lowest comes first and determines the threshold.
        top_scores = np.repeat(min_scores, k, axis=1).astype(np.float32)
        thresholds = _score_lower_bound(top_scores[:, 0], len(long_rows))
        candidates = [
            (np.zeros(0, np.intp), np.zeros(0, np.intp), np.zeros(0, np.float32))
        ]
        for start, end in _block_ranges(upper_bounds >= thresholds[:, None]):
            stride = slice(start * _BLOCK, end * _BLOCK)
            active = np.flatnonzero(
                upper_bounds[:, start:end].max(axis=1) >= thresholds
            )
            # Use a slice when all queries are active to avoid copying.
            selector = active if len(active) < len(query_matrix) else slice(None)
            stride_scores = (
                query_matrix[selector] @ self._long_scores[long_rows, stride]
            )
            np.add(
                stride_scores,
                short_scores[selector, stride],
                out=stride_scores,
                dtype=np.float32,
            )
            self.scored += stride_scores.size
            has_candidate = stride_scores.max(axis=1) >= thresholds[active]
            active = active[has_candidate]
            stride_scores = stride_scores[has_candidate]
            top_scores[active] = _update_top_scores(top_scores[active], stride_scores)
            thresholds[active] = _score_lower_bound(
                top_scores[active, 0], len(long_rows)
            )
            flat_indices = np.flatnonzero(stride_scores >= thresholds[active, None])
            rows, docs = np.divmod(flat_indices, stride_scores.shape[1])
            candidates.append(
                (active[rows], stride.start + docs, stride_scores.take(flat_indices))
            )
        rows, docs, approx_scores = map(np.concatenate, zip(*candidates))
        selected = np.flatnonzero(approx_scores >= thresholds[rows])
        selected = selected[np.argsort(rows[selected])]
        return rows[selected], docs[selected]

    def _long_sums(
        self,
        query_matrix: np.ndarray,
        long_rows: np.ndarray,
        rows: np.ndarray,
        docs: np.ndarray,
    ) -> np.ndarray:
        """Compute exact scores of the given (query, document) pairs, using only the long lists."""
        (rows, row_inverse), (docs, doc_inverse) = np.unique_inverse(
            rows
        ), np.unique_inverse(docs)
        frequencies = self._long_frequencies.take(docs, axis=1)[long_rows]
        scores = _term_scores(
            frequencies, self._damping[docs], self._long_weights[long_rows]
        )
        return (query_matrix[rows] @ scores)[row_inverse, doc_inverse]


def _term_scores(
    frequencies: np.ndarray, damping: np.ndarray, max_steps: np.ndarray
) -> np.ndarray:
    steps = damping + frequencies
    np.divide(frequencies, steps, out=steps)
    steps *= max_steps
    return np.multiply(np.ceil(steps, out=steps), SCORE_STEP, out=steps)


def _block_maxima(scores: np.ndarray) -> np.ndarray:
    # Non-negative floats sort like their integer bit patterns, which are faster to compare.
    bits = scores.view(f"i{scores.itemsize}")
    starts = np.arange(0, scores.shape[1], _BLOCK)
    return np.maximum.reduceat(bits, starts, axis=1).view(scores.dtype)


def _block_ranges(pivot_mask: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the block ranges to scan, given a (query x block) mask of where pivots occur."""
    is_hot = pivot_mask.mean(axis=0) >= _STRIDE_SHARE
    blocks = np.arange(pivot_mask.shape[1])
    starts = run_starts(is_hot, np.where(is_hot, blocks // _STRIDE, blocks)).tolist()
    return (
        (a, b) for a, b in pairwise([*starts, len(is_hot)]) if pivot_mask[:, a:b].any()
    )


def _update_top_scores(top_scores: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Merge `scores` into each row of `top_scores`, keeping the top k with the lowest first."""
    k = top_scores.shape[1]
    return np.partition(np.hstack([scores, top_scores]), -k, axis=1)[:, -k:]


def _score_lower_bound(scores: np.ndarray, addition_count: int) -> np.ndarray:
    """Return a lower bound for hits as good as `scores`, when both are summed in single precision.

    Each addition or conversion can lower one sum and raise the other by a relative error of 2^-24.
    The margin is twice that.
    """
    return np.maximum(scores * (1 - (addition_count + 8) * 2.0**-22), SCORE_STEP)

"""Item-based recommendations for baskets, computed from item co-occurrence.

The scores are the product of two sparse matrices, baskets by items and items by items. Baskets are
hash-partitioned into blocks and candidates into tiles. Each task has all similarities between the
items of one block and one tile, so its sums are complete and it emits only the top N per basket.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faunaflow.operators.arrow_lists import flatten_lists, smallest_per_row
from faunaflow.operators.itemsets import item_counts, pair_counts
from faunaflow.operators.joins import join_lookup
from faunaflow.operators.ranking import top_n_per_group
from faunaflow.sources.scratch import materialize

# Added to each item's count, so that two rare items that co-occur once do not score as similar.
_SHRINKAGE = 5
# Similarities are stored as fixed-point integers with this scale, so that their sums are exact.
_FIXED_POINT_SCALE = 1e9
# These control task size and do not affect the result.
_ITEMS_PER_BLOCK, _ITEMS_PER_TILE = 32_768, 1_024
_MAX_BLOCK_GROWTH = 32
# Each task stores its `_DENSE_ROWS` longest similarity rows in a dense matrix; the rest stay sparse.
_DENSE_ROWS, _BASKETS_PER_STEP = 2_048, 64


def recommend(baskets: DataFrame, count: int) -> DataFrame:
    """Recommend `count` new items for each (id, items) basket, as (id, position, item, score).

    This is item-based top-N recommendation (Deshpande and Karypis, 2004). An item's score is the
    sum of its cosine similarities to the basket's items; ties go to the smaller item. Items that
    never co-occur with them score 0, so a basket gets fewer than `count` only if no item is left.
    """
    baskets = materialize(baskets.select("id", "items")).filter("items is not null")
    counts = materialize(item_counts(baskets, "items"))
    num_items, num_occurrences = counts.agg(
        F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
    ).first()
    num_tiles = num_items // _ITEMS_PER_TILE + 1
    similarities = _compute_item_similarities(baskets, counts, num_tiles)
    num_blocks = num_occurrences // _block_size(similarities, num_tiles) + 1

    blocked_baskets = baskets.withColumn("block", _hash_bucket("id", num_blocks))
    block_items = baskets.select(
        _hash_bucket("id", num_blocks).alias("block"),
        F.explode(F.array_append("items", None)).alias("nominator"),
    ).distinct()
    block_similarities = join_lookup(block_items, similarities, ["nominator"], "inner")
    score_schema = StructType([baskets.schema["id"], counts.schema["item"]]).add(
        "score", "double"
    )
    scores = (
        blocked_baskets.withColumn(
            "tile", F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1)))
        )
        .groupBy("block", "tile")
        .cogroup(block_similarities.groupBy("block", "tile"))
        .applyInArrow(partial(_best_of_tile, count), score_schema)
    )
    top_items = top_n_per_group(scores, ["id"], "score", "item", count)
    return top_items.select("id", "position", "item", "score")


def _block_size(similarities: DataFrame, num_tiles: int) -> int:
    """Size blocks to match a tile's similarity count, since those are replicated to every block."""
    [total] = similarities.agg(F.sum(F.size("nominees"))).first()
    return min(
        max((total or 0) // num_tiles, _ITEMS_PER_BLOCK),
        _MAX_BLOCK_GROWTH * _ITEMS_PER_BLOCK,
    )


def _hash_bucket(column: str, parts: int) -> Column:
    return F.pmod(F.hash(column), F.lit(parts))


def _compute_item_similarities(
    baskets: DataFrame, counts: DataFrame, num_tiles: int
) -> DataFrame:
    """Return the sparse item similarity matrix as (nominator, tile, nominees, similarities).

    `nominator` is the source item and `nominees` are the items that co-occur with it. The null
    source item, which is joined to every block, lists all items with similarity 0.
    """
    norms = F.sqrt(F.col("count_a") + _SHRINKAGE) * F.sqrt(
        F.col("count_b") + _SHRINKAGE
    )
    neighbours = (
        pair_counts(baskets, "items")
        .join(counts.toDF("item_a", "count_a"), "item_a")
        .join(counts.toDF("item_b", "count_b"), "item_b")
        .select(
            F.expr("stack(2, item_a, item_b, item_b, item_a) as (nominator, item)"),
            F.ceil(_FIXED_POINT_SCALE * F.col("count") / norms)
            .cast("int")
            .alias("similarity"),
        )
    )
    return materialize(
        neighbours.union(counts.selectExpr("null", "item", "0"))
        .groupBy("nominator", _hash_bucket("item", num_tiles).alias("tile"))
        .agg(F.sort_array(F.collect_list(F.struct("item", "similarity"))).alias("met"))
        .selectExpr(
            "nominator",
            "tile",
            "met.item as nominees",
            "met.similarity as similarities",
        )
    )


class _SimilarityTile:
    """Similarities from source items (`nominators`) to a tile's `candidates`, longest row first."""

    def __init__(self, nominees: pa.Table):
        sizes = pc.list_value_length(nominees["nominees"]).to_numpy()
        nominees = nominees.take(np.argsort(-sizes))
        self.nominators = nominees["nominator"].combine_chunks()
        self.candidates, _ = flatten_lists(
            nominees["nominees"].filter(self.nominators.is_null())
        )
        neighbour_items, sizes = flatten_lists(nominees["nominees"])
        self._columns = self.candidates.searchsorted(neighbour_items)
        self._values, _ = flatten_lists(nominees["similarities"])
        self._offsets = np.append(0, np.cumsum(sizes))
        # The last row stays zero, as a placeholder for items with no row in the dense matrix.
        self._dense = np.zeros(
            (min(len(sizes), _DENSE_ROWS) + 1, len(self.candidates)), np.int32
        )
        for row, target in enumerate(self._dense[:-1]):
            self._add_row(row, target)

    def sums(self, rows: np.ndarray) -> np.ndarray:
        """Sum the similarity rows that `rows` indexes for each basket. An index of -1 adds nothing."""
        sums = np.zeros((len(rows), len(self.candidates)))
        for dense_rows in np.minimum(rows, len(self._dense) - 1).T:
            sums += self._dense[dense_rows]
        for basket_idx, item_idx in np.argwhere(rows >= _DENSE_ROWS).tolist():
            self._add_row(rows[basket_idx, item_idx], sums[basket_idx])
        return sums

    def _add_row(self, row: int, target: np.ndarray) -> None:
        row_slice = slice(self._offsets[row], self._offsets[row + 1])
        target[self._columns[row_slice]] += self._values[row_slice]


def _best_of_tile(count: int, baskets: pa.Table, nominees: pa.Table) -> pa.Table:
    """Return (id, item, score) for a tile's top `count` items per basket, excluding its own items."""
    basket_items = pc.list_flatten(baskets["items"])
    if not (baskets.num_rows and nominees.num_rows and count > 0):
        empty_scores = pa.array([], pa.float64())
        return pa.table(
            {"id": baskets["id"][:0], "item": basket_items[:0], "score": empty_scores}
        )
    tile = _SimilarityTile(nominees)
    item_rows, item_cols = (
        pc.index_in(basket_items, value_set).fill_null(-1).to_numpy()
        for value_set in (tile.nominators, pa.array(tile.candidates))
    )
    results = []
    for basket_idx, item_idx in _batch_baskets_by_size(
        pc.list_value_length(baskets["items"]).to_numpy()
    ):
        costs = -tile.sums(item_rows[item_idx])
        excluded_cols = item_cols[item_idx]
        costs[np.nonzero(excluded_cols >= 0)[0], excluded_cols[excluded_cols >= 0]] = (
            np.inf
        )
        top_rows, _, top_cols, min_costs = smallest_per_row(
            costs, min(count, len(tile.candidates))
        )
        results.append(
            (
                basket_idx[top_rows],
                tile.candidates[top_cols],
                -min_costs / _FIXED_POINT_SCALE,
            )
        )
    basket_idx, items, scores = map(np.concatenate, zip(*results))
    return pa.table(
        {"id": baskets["id"].take(basket_idx), "item": items, "score": scores}
    )


def _batch_baskets_by_size(
    sizes: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-sized baskets as (basket indices, indices into the flattened items)."""
    offsets = np.cumsum(sizes) - sizes
    order = np.argsort(sizes)
    for size_group in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        for start in range(0, len(size_group), _BASKETS_PER_STEP):
            basket_idx = size_group[start : start + _BASKETS_PER_STEP]
            yield basket_idx, offsets[basket_idx, None] + np.arange(
                sizes[basket_idx[0]]
            )

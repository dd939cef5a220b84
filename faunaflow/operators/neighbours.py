"""Approximate nearest neighbour search for low-dimensional points.

Points that are close on a Z-order curve are close in space, and neighbours that one curve
separates tend to be close on a rotated and shifted one (Zhang, Li and Jestes, "Efficient parallel
kNN joins for large data in MapReduce", 2012). Each curve is split into blocks by row number, so
dense regions and duplicate points never enlarge a block, and cost is linear in the number of points.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.operators.arrow_lists import as_matrix, smallest_per_row
from faunaflow.operators.ordering import chunk_number, number_rows
from faunaflow.sources.scratch import materialize

_GRID_CENTRE = 2**31


def nearest_neighbours(
    points: DataFrame, count: int, curves: int = 3, block_size: int = 512
) -> DataFrame:
    """Return (id, neighbour_id, position, distance) for `count` neighbours of each (id, vector).

    Neighbours are approximate, but their Euclidean distances are exact. Coordinates are quantized
    to an integer grid, so scale them such that 1 is a small step. More `curves` or a larger
    `block_size` improve recall.
    """
    if not 0 < count < block_size:
        raise ValueError("count must be at least 1 and below block_size")
    keyed_points = materialize(
        points.selectExpr("id", "cast(vector as array<double>)")
    ).mapInArrow(
        partial(_compute_curve_keys, curves),
        "id bigint, vector array<double>, curve bigint, key binary",
    )
    # Merge leftover rows into the last full block, so that every point has enough neighbours.
    num_full_blocks = chunk_number(F.col("row_total") + 1, block_size) - 1
    block = F.least(chunk_number(F.col("row_number"), block_size), num_full_blocks)
    candidates = F.sort_array(F.array_distinct(F.flatten(F.collect_list("nearest"))))
    return (
        number_rows(keyed_points, ["key", "id"], within=["curve"])
        .select("id", "vector", "curve", block.alias("block"))
        .groupBy("curve", "block")
        .applyInArrow(
            lambda table: _search_block(table, count),
            "id bigint, nearest array<struct<distance: double, neighbour_id: bigint>>",
        )
        .groupBy("id")
        .agg(F.slice(candidates, 1, count).alias("nearest"))
        .select("id", F.posexplode("nearest").alias("index", "found"))
        .selectExpr(
            "id", "found.neighbour_id", "index + 1 as position", "found.distance"
        )
    )


def _compute_curve_keys(
    curves: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        vectors = as_matrix(batch["vector"])
        num_rows, num_dims = vectors.shape
        for curve in range(curves):
            rng = np.random.default_rng(curve)
            rotation = np.linalg.qr(rng.normal(size=(num_dims, num_dims))).Q
            shift = rng.uniform(0.5, 1.5, num_dims) * _GRID_CENTRE
            rotated = np.einsum("rd,de->re", vectors, rotation)
            cells = np.clip(rotated + shift, 0, 2 * _GRID_CENTRE - 1).astype(
                ">u4", order="C"
            )
            bits = np.unpackbits(
                cells.view(np.uint8).reshape(num_rows, num_dims, -1), axis=2
            )
            keys = np.packbits(bits.transpose(0, 2, 1).reshape(num_rows, -1), axis=1)
            with_curve = batch.append_column(
                "curve", pa.array(np.full(num_rows, curve))
            )
            yield with_curve.append_column(
                "key", pa.array(map(bytes, keys), pa.binary())
            )


def _search_block(block: pa.Table, count: int) -> pa.Table:
    block = block.sort_by("id")
    ids = block["id"].to_numpy()
    vectors = as_matrix(block["vector"])
    # For a fixed a, |b|^2 - 2ab ranks points b in distance order. Centring preserves precision.
    centred = vectors - np.median(vectors, axis=0)
    distance_proxy = centred @ (-2 * centred.T)
    distance_proxy += np.square(centred).sum(axis=1)
    np.fill_diagonal(distance_proxy, np.inf)
    point_idx, _, neighbour_idx, _ = smallest_per_row(distance_proxy, count)
    distances = np.linalg.norm(vectors[point_idx] - vectors[neighbour_idx], axis=1)
    neighbours = pa.StructArray.from_arrays(
        [distances, ids[neighbour_idx]], ["distance", "neighbour_id"]
    )
    offsets = np.arange(len(ids) + 1, dtype=np.int32) * (len(neighbours) // len(ids))
    neighbour_lists = pa.ListArray.from_arrays(
        offsets, neighbours.take(np.argsort(point_idx))
    )
    return pa.table({"id": ids, "nearest": neighbour_lists})

"""Helpers for processing the list columns of Arrow batches with NumPy."""

import numpy as np
import pyarrow as pa


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated elements of all lists and the length of each list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a float64 matrix with one row per list."""
    return flatten_lists(vectors)[0].astype(np.float64).reshape(len(vectors), -1)


def smallest_per_row(costs: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Return (row, rank, column, cost) for the `k` smallest finite costs in each row.

    Ranks start at 1, and ties are broken by column order. Modifies `costs` in place.
    """
    rows = np.arange(len(costs))
    minima = []
    for rank in range(1, k + 1):
        columns = costs.argmin(axis=1)
        minima.append(
            (rows, np.full(len(rows), rank, np.int32), columns, costs[rows, columns])
        )
        costs[rows, columns] = np.inf
    fields = [np.concatenate(field) for field in zip(*minima)]
    return tuple(field[np.isfinite(fields[-1])] for field in fields)

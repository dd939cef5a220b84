"""Document sketches stored as invertible Bloom lookup tables (IBLTs) of paragraph digests.

Each paragraph digest is inserted into three cells of a small table. Subtracting another version's
table cancels all shared digests, regardless of document length. A cell with a single remaining
digest is pure, and peeling that digest can make further cells pure (Eppstein, Goodrich, Uyeda and
Varghese, "What's the difference?", 2011). If decoding fails, the difference exceeds the table's
capacity, and the comparison is retried with twice as many cells.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faunaflow.llm.texts import (
    to_list_array,
    concat_ranges,
    run_starts,
    splitmix64,
    sanitize_text,
)

DEFAULT_NUM_CELLS = 24

_NUM_HASHES = 3
_CELL_DTYPE = np.dtype([("count", "<i4"), ("digests", "<u8"), ("checks", "<u4")])
_DIFFERENCE_SCHEMA = "removed array<bigint>, added array<bigint>"
# Added n times to the digest of a paragraph's nth duplicate, since equal digests cancel under XOR.
_OCCURRENCE_INCREMENT = np.uint64(0x9E3779B97F4A7C15)


def paragraph_digests(text: Column | str) -> Column:
    """Return the `xxhash64` of each paragraph, where a paragraph is a non-blank line."""
    lines = F.transform(
        F.split(sanitize_text(text), "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    return F.transform(
        F.array_remove(lines, ""), lambda paragraph: F.xxhash64(paragraph)
    )


def sketch(text: Column | str, num_cells: int = DEFAULT_NUM_CELLS) -> Column:
    """Return a text's serialized sketch: 16 bytes per cell, all zeros for a null or blank text."""
    _validate_cell_count(num_cells)

    @F.arrow_udf("binary")
    def build(digests: pa.Array) -> pa.Array:
        return _serialize_sketches(_tables(digests, num_cells))

    return build(paragraph_digests(text))


def sketch_difference(
    old: Column | str, new: Column | str, num_cells: int = DEFAULT_NUM_CELLS
) -> Column:
    """Return the digest difference (removed, added, decoded) using only two serialized sketches.

    If `decoded` is false, the lists are incomplete and larger sketches are needed. A null sketch
    is treated as an empty text.
    """

    @F.arrow_udf(f"{_DIFFERENCE_SCHEMA}, decoded boolean")
    def subtract(old_bytes: pa.Array, new_bytes: pa.Array) -> pa.Array:
        diff = _peel(
            _deserialize_sketches(old_bytes, num_cells),
            _deserialize_sketches(new_bytes, num_cells),
        )
        return diff.to_struct_array()

    return subtract(old, new)


def compare_versions(
    pairs: DataFrame, old_col: str, new_col: str, num_cells: int = DEFAULT_NUM_CELLS
) -> DataFrame:
    """Add a `comparison` struct describing how the texts in `old_col` and `new_col` differ.

    Its fields are `old_sketch` and `new_sketch`, with `num_cells` cells each; the `removed` and
    `added` digests; `cells`, the table size needed to decode them; and `likeness`, the Jaccard
    similarity of the two versions' paragraphs. Duplicate paragraphs count, and order is ignored.

    Every row, including a duplicate, is compared independently and in full, regardless of length
    or id. A null text is treated as empty, and two texts without paragraphs have a likeness of 1.
    Other columns are preserved, but an existing `comparison` column is overwritten.
    """
    _validate_cell_count(num_cells)

    @F.arrow_udf(
        f"old_sketch binary, new_sketch binary, {_DIFFERENCE_SCHEMA}, cells int, likeness double"
    )
    def compare(old_digests: pa.Array, new_digests: pa.Array) -> pa.Array:
        tables = _tables(old_digests, num_cells), _tables(new_digests, num_cells)
        diff = _reconcile(old_digests, new_digests, *tables)
        num_old, num_removed, num_added = (
            lists.value_lengths().to_numpy()
            for lists in (old_digests, diff["removed"], diff["added"])
        )
        similarity = 1 - (num_removed + num_added) / np.maximum(num_old + num_added, 1)
        return pa.StructArray.from_arrays(
            [*map(_serialize_sketches, tables), *diff.columns, pa.array(similarity)],
            ["old_sketch", "new_sketch", *diff.column_names, "likeness"],
        )

    return pairs.withColumn(
        "comparison", compare(paragraph_digests(old_col), paragraph_digests(new_col))
    )


def _validate_cell_count(num_cells: int) -> None:
    if num_cells < _NUM_HASHES or num_cells % _NUM_HASHES:
        raise ValueError(
            f"the number of cells must be a positive multiple of {_NUM_HASHES}"
        )


def _reconcile(
    old_digests: pa.Array,
    new_digests: pa.Array,
    old_tables: np.ndarray,
    new_tables: np.ndarray,
) -> pa.RecordBatch:
    """Return (removed, added, cells) per row, retrying undecoded rows with doubled table sizes."""
    num_cells = old_tables.shape[1]
    diff = _peel(old_tables, new_tables)
    failed_rows = pc.indices_nonzero(pc.invert(diff["decoded"])).to_numpy()
    diff = diff.set_column(
        2, "cells", pa.array(np.full(len(old_tables), num_cells, np.int32))
    )
    if not len(failed_rows):
        return diff
    old_digests = old_digests.take(failed_rows)
    new_digests = new_digests.take(failed_rows)
    retried = _reconcile(
        old_digests,
        new_digests,
        _tables(old_digests, 2 * num_cells),
        _tables(new_digests, 2 * num_cells),
    )
    row_indices = np.arange(len(old_tables))
    row_indices[failed_rows] = len(old_tables) + np.arange(len(failed_rows))
    return pa.concat_batches([diff, retried]).take(row_indices)


def _tables(digest_lists: pa.Array, num_cells: int) -> np.ndarray:
    """Build one IBLT, stored as a row of cells, for each list of digests."""
    rows = np.repeat(
        np.arange(len(digest_lists)), digest_lists.value_lengths().to_numpy()
    )
    digests = digest_lists.flatten().to_numpy().view(np.uint64)
    digests = digests[np.lexsort((digests, rows))]
    starts = run_starts(rows, digests)
    occurrence_indices = concat_ranges(
        np.zeros_like(starts), np.diff(starts, append=len(rows))
    ).astype(np.uint64)
    tables = np.zeros((len(digest_lists), num_cells), _CELL_DTYPE)
    _update_cells(tables, rows, digests + occurrence_indices * _OCCURRENCE_INCREMENT, 1)
    return tables


def _update_cells(
    tables: np.ndarray, rows: np.ndarray, digests: np.ndarray, signs: np.ndarray | int
):
    checksums = _checksum(digests)
    for cells in _cell_indices(digests, tables.shape[1]):
        np.add.at(tables["count"], (rows, cells), signs)
        np.bitwise_xor.at(tables["digests"], (rows, cells), digests)
        np.bitwise_xor.at(tables["checks"], (rows, cells), checksums)


def _peel(old_tables: np.ndarray, new_tables: np.ndarray) -> pa.RecordBatch:
    """Return (removed, added, decoded) for each pair of tables, vectorized across all pairs."""
    residual = old_tables.copy()
    residual["count"] -= new_tables["count"]
    residual["digests"] ^= new_tables["digests"]
    residual["checks"] ^= new_tables["checks"]

    peeled = [np.empty((0, 3), np.int64)]
    active_rows = np.arange(len(residual))
    # Each pass permanently empties at least one cell, barring a checksum collision.
    for _ in range(residual.shape[1]):
        rows, cells = np.nonzero(np.abs(residual["count"][active_rows]) == 1)
        candidates = residual[active_rows[rows], cells]
        is_pure = _checksum(candidates["digests"]) == candidates["checks"]
        is_pure &= (
            _cell_indices(candidates["digests"], residual.shape[1]) == cells
        ).any(axis=0)
        if not is_pure.any():
            break
        entries = np.column_stack(
            [
                active_rows[rows],
                candidates["digests"].view(np.int64),
                candidates["count"],
            ]
        )
        peeled.append(np.unique(entries[is_pure], axis=0))
        rows, digests, signs = peeled[-1].T
        _update_cells(residual, rows, digests.view(np.uint64), -signs)
        active_rows = np.unique(rows)

    rows, digests, signs = np.unique(np.concatenate(peeled), axis=0).T
    removed, added = (
        to_list_array(digests[signs == s], rows[signs == s], len(residual))
        for s in (1, -1)
    )
    decoded = ~residual.view(np.uint8).any(axis=1)
    return pa.record_batch({"removed": removed, "added": added, "decoded": decoded})


def _cell_indices(digests: np.ndarray, num_cells: int) -> np.ndarray:
    """Hash each digest to one cell per third of the table, seeded by size so that retries rehash."""
    subtable_size = num_cells // _NUM_HASHES
    indices = [
        i * subtable_size + splitmix64(digests, num_cells + i) % subtable_size
        for i in range(_NUM_HASHES)
    ]
    return np.array(indices, np.int64)


def _checksum(digests: np.ndarray) -> np.ndarray:
    return splitmix64(digests, 0).astype(np.uint32)


def _serialize_sketches(tables: np.ndarray) -> pa.Array:
    return pa.array([table.tobytes() for table in tables], pa.binary())


def _deserialize_sketches(sketches: pa.Array, num_cells: int) -> np.ndarray:
    serialized = sketches.fill_null(bytes(num_cells * _CELL_DTYPE.itemsize)).to_pylist()
    if any(len(table) != num_cells * _CELL_DTYPE.itemsize for table in serialized):
        raise ValueError(f"a sketch does not have {num_cells} cells")
    return np.frombuffer(b"".join(serialized), _CELL_DTYPE).reshape(-1, num_cells)

"""Helpers for running Arrow and NumPy code over a text column in slices of a few megabytes."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Kept small because intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2 << 20

_NON_ASCII_SEPARATOR = r"[^\p{L}\p{N}\p{M}\x00-\x7F]"
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)


def sanitize_text(text: Column | str = "text") -> Column:
    """Normalize text for all operators: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_text(
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    text: Column | str = "text",
) -> Column:
    """Apply `func` as an Arrow UDF to size-limited batches of complete, non-null texts."""

    def apply(texts: pa.Array) -> pa.Array:
        chunks = [
            func(texts[row_slice]).cast(return_type)
            for row_slice in slice_by_bytes(texts)
        ]
        return pa.concat_arrays(chunks or [pa.array([], return_type)])

    return F.arrow_udf(apply, from_arrow_type(return_type))(sanitize_text(text))


def slice_by_bytes(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield contiguous row slices of at most `max_bytes`, not counting each slice's last row."""
    sizes = pc.binary_length(values).to_numpy()
    starts = run_starts((np.cumsum(sizes) - sizes) // max_bytes).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the words in order, with the row index of each."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.not_equal(pc.binary_length(words), 0)
    return (
        words.filter(is_non_empty),
        pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy(),
    )


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Like `split_words`, but return lowercased runs of Unicode letters, marks and digits."""
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
    )
    validity, offsets, data = lowercased.buffers()
    cleaned_data = pa.py_buffer(data.to_pybytes().translate(_PUNCTUATION_TO_SPACE))
    buffers = [validity, offsets, cleaned_data]
    return split_words(pa.Array.from_buffers(lowercased.type, len(lowercased), buffers))


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the indices at which any of `keys` changes value, including index 0."""
    is_run_start = np.arange(len(keys[0])) == 0
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def to_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group `values` into one list per row. The input must be sorted by `row_indices`."""
    offsets = np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def splitmix64(values: np.ndarray, seed: int) -> np.ndarray:
    """Hash each integer to 64 bits with the SplitMix64 output function."""
    mixed = values.astype(np.uint64) + np.uint64(
        (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)

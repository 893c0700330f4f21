"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest


def split_lowercase_words(text: bytes) -> list[bytes]:
    """Lowercase the ASCII letters in UTF-8 text and split it on ASCII whitespace."""
    return text.lower().split()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 permutation in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def iter_values(column: pa.Array | pa.ChunkedArray) -> Iterator:
    """Lazily convert a column's values to Python objects, without copying the whole column."""
    return (value.as_py() for value in column)


def iter_chunks(
    arrays: Iterable[np.ndarray], chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Concatenate consecutive ``arrays`` into chunks of about ``chunk_size`` elements.

    Yields each chunk with the lengths of its source arrays. Chunking amortizes NumPy call overhead while keeping
    temporary arrays small.
    """
    buffer, num_elements = [], 0
    for array in arrays:
        buffer.append(array)
        num_elements += len(array)
        if num_elements >= chunk_size:
            yield np.concatenate(buffer), np.array([len(part) for part in buffer])
            buffer, num_elements = [], 0
    if buffer:
        yield np.concatenate(buffer), np.array([len(part) for part in buffer])


def to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )

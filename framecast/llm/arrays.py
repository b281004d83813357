"""Helpers for vectorized processing of a batch of texts as flat arrays."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given lengths (exclusive prefix sum)."""
    return np.cumsum(lengths) - lengths


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element in consecutive runs with the given lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    return np.repeat(starts - run_offsets(lengths), lengths) + np.arange(lengths.sum())


def split_by_weight(weights: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split a sequence into ``(start, stop)`` chunks weighing at most ``limit``, excluding their last element."""
    starts = np.flatnonzero(run_start_mask(run_offsets(weights) // limit))
    return list(pairwise([*starts.tolist(), len(weights)]))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def count_distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs and their counts. Both arrays must hold non-negative 31-bit integers."""
    packed = np.sort(major.astype(np.int64) << 32 | minor)
    starts = np.flatnonzero(run_start_mask(packed))
    distinct = packed[starts]
    return distinct >> 32, distinct & 0xFFFFFFFF, np.diff(starts, append=len(packed))


def dictionary_encode_lists(
    string_lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Dictionary-encode the non-empty strings, returning their parent list indices, codes and the dictionary."""
    flat = string_lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(flat), 0)
    encoded = flat.filter(is_non_empty).dictionary_encode()
    parent_indices = run_ids(string_lists.value_lengths().to_numpy())[
        is_non_empty.to_numpy(zero_copy_only=False)
    ]
    return parent_indices, encoded.indices.to_numpy(), encoded.dictionary

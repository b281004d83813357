"""Word shingle sets for a batch of texts, with segment partitioning and exact intersection counts."""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from framecast.llm.arrays import (
    count_distinct_pairs,
    dictionary_encode_lists,
    concat_ranges,
    run_ids,
    run_offsets,
)

FIRST_BAND_MAX_SIZE = 8
BAND_RATIO = Fraction(3, 2)
# Use more segments than the pigeonhole principle requires, so that a set can skip high-frequency segments.
SEGMENT_COUNT_FACTOR = 1.2
# A signature is the sum of a segment's hashes plus a tag below this limit. For an empty segment it is just the tag.
TAG_LIMIT = 1 << 40
COLUMNS_PER_PRODUCT = 2048


class ShingleSets:
    """The distinct shingles of each text, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle containing all of them. Entry ``i`` is shingle
    ``codes[i]`` of text ``owners[i]``. Codes are collision-free, but only comparable within one instance.
    """

    def __init__(self, texts: pa.Array, width: int):
        text_ids, word_codes, self._vocabulary = dictionary_encode_lists(
            pc.ascii_split_whitespace(pc.ascii_lower(texts))
        )
        word_counts = np.bincount(text_ids, minlength=len(texts))
        # Zero-pad each text so that short texts still fill one shingle.
        padded = np.zeros(len(word_codes) + (len(texts) + 1) * width, np.int32)
        padded[np.arange(len(word_codes)) + text_ids * width] = word_codes + 1
        counts = np.maximum(word_counts - width + 1, word_counts > 0)
        shingle_dtype = np.dtype((np.void, 4 * width))
        all_windows = np.ndarray(
            len(padded) - width + 1, shingle_dtype, padded, strides=4
        )
        windows = all_windows[
            concat_ranges(run_offsets(word_counts + width), counts)
        ].view(np.int32)
        shingles = pa.Array.from_buffers(
            pa.binary(shingle_dtype.itemsize),
            counts.sum(),
            [None, pa.py_buffer(windows)],
        )
        encoded = shingles.dictionary_encode()
        self._distinct = encoded.dictionary
        self._width = width
        self.owners, self.codes, _ = count_distinct_pairs(
            run_ids(counts), encoded.indices.to_numpy()
        )
        self.sizes = np.bincount(self.owners, minlength=len(texts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each entry's words that is stable across tasks."""
        word_bytes = self._vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, [b"", *word_bytes]), np.uint64
        )
        word_codes = np.frombuffer(
            self._distinct.buffers()[1] or b"",
            np.int32,
            len(self._distinct) * self._width,
        )
        hashes = np.zeros(len(self._distinct), np.uint64)
        for position in range(self._width):
            hashes = (
                hashes + word_hashes[word_codes[position :: self._width]]
            ) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(29)
        return hashes[self.codes]

    def overlaps(self, left: slice, right: slice) -> np.ndarray:
        """Count the shingles that each text in ``left`` shares with each other text in ``right``.

        Shingles that occur in only one text are skipped. The rest are counted by matrix multiplication in
        bounded chunks, each restricted to the texts that contain a shingle from that chunk.
        """
        is_shared = np.bincount(self.codes) > 1
        mask = is_shared[self.codes]
        columns, text_ids, _ = count_distinct_pairs(
            (np.cumsum(is_shared) - 1)[self.codes[mask]], self.owners[mask]
        )
        result = np.zeros((left.stop - left.start, right.stop - right.start), np.int64)
        splits = np.searchsorted(
            columns,
            np.arange(COLUMNS_PER_PRODUCT, is_shared.sum(), COLUMNS_PER_PRODUCT),
        )
        for chunk in zip(
            np.split(text_ids, splits), np.split(columns % COLUMNS_PER_PRODUCT, splits)
        ):
            (left_rows, left_matrix), (right_rows, right_matrix) = (
                _build_incidence_matrix(*chunk, left),
                _build_incidence_matrix(*chunk, right),
            )
            result[np.ix_(left_rows, right_rows)] += (
                left_matrix @ right_matrix.T
            ).astype(np.int64)
        return result


def _build_incidence_matrix(
    text_ids: np.ndarray, columns: np.ndarray, side: slice
) -> tuple[np.ndarray, np.ndarray]:
    in_range = (text_ids >= side.start) & (text_ids < side.stop)
    rows, row_indices = np.unique(text_ids[in_range] - side.start, return_inverse=True)
    matrix = np.zeros((len(rows), columns.max(initial=0) + 1), np.float32)
    matrix[row_indices, columns[in_range]] = 1
    return rows, matrix


class Segments(NamedTuple):
    """The segments of multiple sets, stored as flat arrays."""

    owners: np.ndarray
    numbers: np.ndarray
    signatures: np.ndarray
    # For each shingle of each set: the index of its segment in the arrays above, and its hash.
    homes: np.ndarray
    hashes: np.ndarray


class SizeBands:
    """Bands of set sizes. All sets in a band partition the shingle universe into the same segments.

    A pair is compared in the band of its larger set, so a set is also assigned to the next band if it
    could have a match there.
    """

    def __init__(self, threshold: Fraction):
        self.threshold = threshold
        upper_bounds = [FIRST_BAND_MAX_SIZE]
        while upper_bounds[-1] < 1 << 32:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(BAND_RATIO, 1 / threshold))
            )
        self.tops = np.array(upper_bounds)
        min_segments = self.max_difference(self.tops, self.tops) + 1
        self.segment_counts = np.ceil(SEGMENT_COUNT_FACTOR * (min_segments + 1)).astype(
            np.int64
        )

    def max_difference(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between two matching sets of at most these sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )

    def max_partner_size(self, sizes: np.ndarray) -> np.ndarray:
        """Return the size of the largest set that can match a set of each size."""
        return sizes * self.threshold.denominator // self.threshold.numerator

    def own_band(self, sizes: np.ndarray) -> np.ndarray:
        """Return the band that each size belongs to."""
        return np.searchsorted(self.tops, sizes)

    def placements(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return set indices and bands: each set's own band first, then any assignments to the next band."""
        bands = self.own_band(sizes)
        next_band_rows = np.flatnonzero(self.max_partner_size(sizes) > self.tops[bands])
        return np.append(np.arange(len(sizes)), next_band_rows), np.append(
            bands, bands[next_band_rows] + 1
        )

    def cut(self, sets: ShingleSets, rows: np.ndarray, bands: np.ndarray) -> Segments:
        """Partition set ``rows[i]`` into the segments of ``bands[i]``. Equal segments get equal signatures."""
        sizes = sets.sizes[rows]
        counts = self.segment_counts[bands]
        hashes = sets.hashes()[
            concat_ranges(run_offsets(sets.sizes)[rows], sizes)
        ].view(np.int64)
        segment_indices = np.repeat(run_offsets(counts), sizes) + (
            (hashes >> 33 & 0x7FFFFFFF) * np.repeat(counts, sizes) >> 31
        )
        set_indices = run_ids(counts)
        segment_numbers = concat_ranges(0, counts)
        signatures = bands[set_indices] << 32 | segment_numbers
        np.add.at(signatures, segment_indices, hashes)
        return Segments(
            set_indices, segment_numbers, signatures, segment_indices, hashes
        )

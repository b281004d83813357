"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block of 256 values is encoded as a sequence of little-endian 32-bit words:

    minimum | width + (exception count << 8) | 8 * width words of packed bits | exceptions

Values are bit-packed, least significant bit first, as offsets from the block minimum. The bit width is
chosen to fit a given percentile of the offsets. Larger offsets also get an exception word, which holds
the position in its low byte and the overflow bits in the remaining bytes.
"""

import math

import numpy as np

from framecast.llm.arrays import concat_ranges, run_ids, run_offsets

BLOCK_SIZE = 256
WORD_DTYPE = np.dtype("<u4")
HEADER_WORDS = 2
EXCEPTION_BITS = 24


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    """Pack the low ``width`` bits of each value, vectorized over 32-value groups that each fill ``width`` words."""
    lanes = np.ascontiguousarray(blocks.reshape(-1, 32).T) & np.uint32((1 << width) - 1)
    words = np.zeros((width, lanes.shape[1]), WORD_DTYPE)
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * width, 32)
        words[word] |= values << shift
        if shift + width > 32:
            words[word + 1] |= values >> (32 - shift)
    return words.T.reshape(len(blocks), -1)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.reshape(-1, width).T)
    lanes = np.empty((32, words.shape[1]), WORD_DTYPE)
    for lane in range(32):
        word, shift = divmod(lane * width, 32)
        lanes[lane] = words[word] >> shift
        if shift + width > 32:
            lanes[lane] |= words[word + 1] << (32 - shift)
    return (lanes & np.uint32((1 << width) - 1)).T.reshape(-1, BLOCK_SIZE)


def _packed_word_indices(starts: np.ndarray, width: int) -> np.ndarray:
    return starts[:, None] + np.arange(
        HEADER_WORDS, HEADER_WORDS + BLOCK_SIZE // 32 * width
    )


def _exception_indices(
    starts: np.ndarray, widths: np.ndarray, exception_counts: np.ndarray
) -> np.ndarray:
    return concat_ranges(
        starts + HEADER_WORDS + BLOCK_SIZE // 32 * widths, exception_counts
    )


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded words and each block's start index. The final block is padded with the last value."""
    blocks = (
        np.append(values, values[-1:].repeat(-len(values) % BLOCK_SIZE))
        .astype(WORD_DTYPE, copy=False)
        .reshape(-1, BLOCK_SIZE)
    )
    minima = blocks.min(axis=1)
    offsets = blocks - minima[:, None]
    rank = max(math.ceil(percentile / 100 * BLOCK_SIZE), 1) - 1
    percentile_offsets = np.partition(offsets, rank, axis=1)[:, rank]
    widths = np.maximum(
        _bit_lengths(percentile_offsets),
        _bit_lengths(offsets.max(axis=1)) - EXCEPTION_BITS,
    )
    block_ids, positions = np.divmod(
        np.flatnonzero(offsets > ((1 << widths) - 1).astype(WORD_DTYPE)[:, None]),
        BLOCK_SIZE,
    )
    exception_counts = np.bincount(block_ids, minlength=len(blocks))
    sizes = HEADER_WORDS + BLOCK_SIZE // 32 * widths + exception_counts
    starts = run_offsets(sizes)
    words = np.empty(sizes.sum(), WORD_DTYPE)
    words[starts], words[starts + 1] = minima, widths | exception_counts << 8
    for width in set(widths.tolist()) - {0}:
        has_width = widths == width
        words[_packed_word_indices(starts[has_width], width)] = _pack_bits(
            offsets[has_width], width
        )
    words[_exception_indices(starts, widths, exception_counts)] = (
        offsets[block_ids, positions] >> widths[block_ids] << 8 | positions
    )
    return words, starts


def decode_blocks(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at word indices ``starts`` into a flat array of values."""
    exception_counts, widths = np.divmod(words[starts + 1].astype(np.int64), 256)
    offsets = np.zeros((len(starts), BLOCK_SIZE), WORD_DTYPE)
    for width in set(widths.tolist()) - {0}:
        has_width = widths == width
        offsets[has_width] = _unpack_bits(
            words[_packed_word_indices(starts[has_width], width)], width
        )
    block_ids = run_ids(exception_counts)
    exceptions = words[_exception_indices(starts, widths, exception_counts)]
    offsets[block_ids, exceptions & 255] |= (
        exceptions >> 8 << widths[block_ids].astype(WORD_DTYPE)
    )
    return (offsets + words[starts][:, None]).ravel()

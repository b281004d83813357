"""Approximate passage matching using a q-gram filter followed by banded alignment.

If a passage of ``n`` characters matches a text with at most ``k`` edits, the two share at least
``n + 1 - q * (k + 1)`` q-grams (the q-gram lemma), all on ``k + 1`` adjacent diagonals. Shared q-grams
are therefore counted in overlapping diagonal bands (Rasmussen, Stoye and Myers, 2006), and only bands
that reach this threshold are aligned. The filter has no false negatives.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from framecast.llm.arrays import (
    split_by_weight,
    count_distinct_pairs,
    concat_ranges,
    run_ids,
    run_offsets,
)

GAP, SPACE = 0, ord(" ")
HITS_PER_PASS = 100_000
BANDS_PER_PASS = 20_000


@dataclass(frozen=True)
class LeakRule:
    """Leak detection settings. Lengths are in characters of normalized text.

    Each item is split into passages of ``passage_chars``, one every ``stride`` characters plus one aligned
    to its end; a shorter item is a single passage. A passage is a leak if it matches with at most
    ``error_rate`` edits per character. Items shorter than ``min_chars`` are skipped to avoid false positives.
    """

    passage_chars: int = 60
    stride: int = 10
    error_rate: float = 0.05
    min_chars: int = 24

    def __post_init__(self):
        if not (
            1 <= self.min_chars <= self.passage_chars
            and self.stride >= 1
            and 0 <= self.error_rate < 1 / 3
        ):
            raise ValueError(
                "need 1 <= min_chars <= passage_chars, a positive stride and an error rate below a third"
            )

    def edits(self, length):
        """Return the maximum edit distance allowed for a passage of this length."""
        return np.floor(length * self.error_rate + 1e-9).astype(np.int64)

    @property
    def q(self) -> int:
        """The largest q for which every match is guaranteed to share a q-gram with its passage."""
        lengths = np.arange(self.min_chars, self.passage_chars + 1)
        return int((lengths // (self.edits(lengths) + 1)).min())

    @property
    def band_step(self) -> int:
        """The number of diagonals between band starts. Bands are twice this wide, so any alignment fits in one."""
        return int(self.edits(self.passage_chars)) + 1


class NormalizedTexts:
    """Concatenated, case-folded texts with each non-alphanumeric run collapsed to one space.

    ``gap`` padding symbols, which match nothing, are inserted before each text and after the last.
    """

    def __init__(self, texts: Sequence[str], gap: int):
        self._texts, self._widths = texts, {}
        casefolded = [text.casefold() for text in texts]
        self._lengths = np.array([len(text) for text in casefolded], np.int64)
        self._offsets = run_offsets(np.append(self._lengths, 0) + gap) + gap
        code_points = np.frombuffer(
            (" " * gap).join(["", *casefolded, ""]).encode("utf-32-le"), "<u4"
        )
        alphabet = np.arange(code_points.max() + 1, dtype="<u4")
        symbols = np.where(
            np.char.isalnum(alphabet.view("<U1")), alphabet, np.uint32(SPACE)
        ).take(code_points)
        symbols[
            concat_ranges(self._offsets - gap, np.full(len(self._offsets), gap))
        ] = GAP
        self._origins = np.flatnonzero(
            (symbols != SPACE) | (np.roll(symbols, 1) > SPACE)
        )
        self.symbols = symbols.take(self._origins)
        boundaries = np.searchsorted(self._origins, self._offsets)
        self.starts = boundaries[:-1]
        ends = boundaries[1:] - gap
        self.ends = ends - (self.symbols[ends - 1] == SPACE)

    def original_position(self, row: int, position: int) -> int:
        """Map a normalized position to its code point offset in the original text at index ``row``."""
        text = self._texts[row]
        offset = self._origins[position] - self._offsets[row]
        if len(text) == self._lengths[row]:
            return int(offset)
        if row not in self._widths:
            self._widths[row] = np.cumsum([len(char.casefold()) for char in text])
        return int(np.searchsorted(self._widths[row], offset, side="right"))


class PassageIndex(NamedTuple):
    """An index of item passages sorted by position and item q-grams sorted by hash."""

    symbols: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    gram_hashes: np.ndarray
    gram_places: np.ndarray
    # Bitmap of indexed q-gram hash prefixes, used to skip the binary search for most text positions.
    is_taken: np.ndarray


class Leak(NamedTuple):
    """A span of text ``row`` covered by overlapping passages of one item, in that text's code point offsets."""

    row: int
    item: int
    start: int
    end: int


def _hash_qgrams(symbols: np.ndarray, q: int) -> np.ndarray:
    hashes = np.zeros(max(len(symbols) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += symbols[offset : offset + len(hashes)]
        hashes *= np.uint32(0x9E3779B1)
    return hashes


def _hash_slots(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return hashes >> np.uint32(33 - len(table).bit_length())


def index_passages(items: Sequence[str], rule: LeakRule) -> PassageIndex:
    """Split the items into passages and index their q-grams."""
    normalized = NormalizedTexts(items, 1)
    lengths = normalized.ends - normalized.starts
    max_offsets = np.maximum(lengths - rule.passage_chars, 0)
    is_eligible = lengths >= rule.min_chars
    counts = np.where(is_eligible, -(-max_offsets // rule.stride) + 1, 0)
    item_ids = run_ids(counts)
    starts = normalized.starts[item_ids] + np.minimum(
        concat_ranges(0, counts) * rule.stride, max_offsets[item_ids]
    )
    positions = concat_ranges(
        normalized.starts, np.where(is_eligible, lengths - rule.q + 1, 0)
    )
    hashes = _hash_qgrams(normalized.symbols, rule.q)[positions]
    order = np.argsort(hashes)
    prefix_bitmap = np.zeros(1 << min(len(positions).bit_length() + 6, 25), bool)
    prefix_bitmap[_hash_slots(hashes, prefix_bitmap)] = True
    ends = starts + (lengths - max_offsets)[item_ids]
    return PassageIndex(
        normalized.symbols,
        item_ids,
        starts,
        ends,
        hashes[order],
        positions[order],
        prefix_bitmap,
    )


def _find_candidate_bands(
    symbols: np.ndarray, index: PassageIndex, rule: LeakRule
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of passage indices and starting diagonals for bands that meet the q-gram threshold.

    A diagonal is the text position at which the passage would start.
    """
    q, step = rule.q, rule.band_step
    hashes = _hash_qgrams(symbols, q)
    positions = np.flatnonzero(index.is_taken.take(_hash_slots(hashes, index.is_taken)))
    first_hits = np.searchsorted(index.gram_hashes, hashes[positions])
    counts = (
        np.searchsorted(index.gram_hashes, hashes[positions], side="right") - first_hits
    )
    # Repetitive text produces many hits, so process them in batches that overlap by one band length.
    for begin, stop in split_by_weight(counts, HITS_PER_PASS):
        batch = slice(
            begin,
            np.searchsorted(
                positions, positions[stop - 1] + rule.passage_chars + 2 * step
            ),
        )
        text_pos = np.repeat(positions[batch], counts[batch])
        item_pos = index.gram_places[concat_ranges(first_hits[batch], counts[batch])]
        first_passage = np.searchsorted(index.ends, item_pos + q)
        passages_per_hit = np.maximum(
            np.searchsorted(index.starts, item_pos, side="right") - first_passage, 0
        )
        passages = concat_ranges(first_passage, passages_per_hit)
        bands = (
            np.repeat(text_pos - item_pos, passages_per_hit) + index.starts[passages]
        ) // step
        passages, bands, shared_counts = count_distinct_pairs(
            np.tile(passages, 2), np.maximum(np.append(bands, bands - 1), 0)
        )
        lengths = index.ends[passages] - index.starts[passages]
        candidates = np.flatnonzero(
            shared_counts >= lengths + 1 - q * (rule.edits(lengths) + 1)
        )
        for offset in range(0, len(candidates), BANDS_PER_PASS):
            candidate_batch = candidates[offset : offset + BANDS_PER_PASS]
            yield passages[candidate_batch], bands[candidate_batch] * step


def _align_passages(
    symbols: np.ndarray,
    index: PassageIndex,
    passages: np.ndarray,
    diagonals: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's minimum edit distance within its band and the match's end position in the text."""
    starts = index.starts[passages]
    lengths = index.ends[passages] - index.starts[passages]
    text = symbols.take(
        diagonals + np.arange(lengths.max() + width)[:, None], mode="clip"
    )
    band_offsets = np.arange(width, dtype=np.int32)[:, None]
    cost = np.zeros((width, len(passages)), np.int32)
    for i in range(lengths.max()):
        next_cost = cost + (
            text[i : i + width] != index.symbols.take(starts + i, mode="clip")
        )
        next_cost[:-1] = np.minimum(next_cost[:-1], cost[1:] + 1)
        cost = np.where(
            i < lengths,
            np.minimum.accumulate(next_cost - band_offsets) + band_offsets,
            cost,
        )
    return cost.min(axis=0), diagonals + cost.argmin(axis=0) + lengths


def find_leaked_passages(
    texts: Sequence[str], index: PassageIndex, rule: LeakRule
) -> list[Leak]:
    """Find all leaks in the texts. Span boundaries are accurate to within the allowed edit distance."""
    normalized = NormalizedTexts(texts, rule.passage_chars + 2 * rule.band_step)
    leaks = set()
    for passages, diagonals in _find_candidate_bands(normalized.symbols, index, rule):
        edits, ends = _align_passages(
            normalized.symbols, index, passages, diagonals, 2 * rule.band_step
        )
        lengths = index.ends[passages] - index.starts[passages]
        rows = (
            np.searchsorted(normalized.starts, ends - (lengths + 1) // 2, side="right")
            - 1
        )
        starts = np.maximum(ends - lengths, normalized.starts[rows])
        ends = np.minimum(ends, normalized.ends[rows])
        matches = np.column_stack([rows, index.items[passages], starts, ends])[
            edits <= rule.edits(lengths)
        ]
        leaks.update(_merge_leaks(map(Leak._make, matches.tolist())))
    return [
        Leak(
            row,
            item,
            normalized.original_position(row, start),
            normalized.original_position(row, end - 1) + 1,
        )
        for row, item, start, end in _merge_leaks(leaks)
    ]


def _merge_leaks(leaks: Iterable[Leak]) -> list[Leak]:
    merged = []
    for leak in sorted(leaks):
        if merged and merged[-1][:2] == leak[:2] and leak.start <= merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(merged[-1].end, leak.end))
        else:
            merged.append(leak)
    return merged

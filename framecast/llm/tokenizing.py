"""Encode texts as token ids, with a cache to avoid re-tokenizing repeated words."""

import json
import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from framecast.llm.arrays import concat_ranges, run_offsets

MAX_CACHED_PIECES = 600_000
MAX_CACHED_PIECE_CHARS = 32


def splits_at_word_ends(tokenizer: Tokenizer) -> bool:
    """Return True if no token can span a boundary marked by ``_piece_start_mask``.

    This holds for plain byte-level BPE, whose pre-tokenizer pattern already splits at those boundaries.
    """
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and not config["normalizer"]
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n.,")
            for token in config["added_tokens"]
        )
    )


def _piece_start_mask(data: np.ndarray) -> np.ndarray:
    """Mark each space or line feed after a visible character, and each period or comma after an ASCII letter."""
    after_visible = np.zeros(len(data), bool)
    after_visible[1:] = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    # No two-byte UTF-8 character at or above U+00C0 is whitespace.
    after_visible[2:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    after_letter = np.zeros(len(data), bool)
    after_letter[1:] = (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punct = (data == ord(".")) | (data == ord(","))
    return is_space & after_visible | is_punct & after_letter


class TextEncoder:
    """Produces the same ids as the tokenizer. ``cache`` stores short pieces' ids and may outlive the encoder."""

    def __init__(self, tokenizer: Tokenizer, by_pieces: bool, cache: dict[str, bytes]):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizer
        self.by_pieces = by_pieces
        self.known = cache

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the token count per text."""
        text_bytes = b"".join(texts.cast(pa.binary()).to_pylist())
        text_offsets = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        if self.by_pieces:
            is_boundary[:-1] = _piece_start_mask(np.frombuffer(text_bytes, np.uint8))
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(piece_offsets), pa.py_buffer(text_bytes)
        pieces = pa.LargeStringArray.from_buffers(
            len(piece_offsets) - 1, *buffers
        ).dictionary_encode()
        distinct_ids, distinct_sizes = self._encode_distinct(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        piece_codes = pieces.indices.to_numpy()
        sizes = distinct_sizes[piece_codes]
        token_ids = distinct_ids[
            concat_ranges(run_offsets(distinct_sizes)[piece_codes], sizes)
        ]
        token_offsets = np.append(0, np.cumsum(sizes))[
            np.searchsorted(piece_offsets, text_offsets)
        ]
        return (
            np.insert(token_ids, token_offsets[1:], end_id),
            np.diff(token_offsets) + 1,
        )

    def _encode_distinct(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        packed = list(map(self.known.get, pieces))
        cache_misses = [i for i, token_ids in enumerate(packed) if token_ids is None]
        encodings = self.tokenizer.encode_batch_fast(
            [pieces[i] for i in cache_misses], add_special_tokens=False
        )
        for i, encoding in zip(cache_misses, encodings):
            packed[i] = array("I", encoding.ids).tobytes()
            if (
                self.by_pieces
                and len(self.known) < MAX_CACHED_PIECES
                and len(pieces[i]) <= MAX_CACHED_PIECE_CHARS
            ):
                self.known[pieces[i]] = packed[i]
        return (
            np.frombuffer(b"".join(packed), np.uint32),
            np.fromiter(map(len, packed), np.int64, len(packed)) // 4,
        )

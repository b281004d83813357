"""Language-independent surface features of text: character classes, length and repetition."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from framecast.llm.arrays import count_distinct_pairs, dictionary_encode_lists

# Each punctuation mark is its own class. Unlisted bytes fall into a final catch-all class.
BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    *string.punctuation,
)


def _byte_class_features(texts: pa.Array) -> np.ndarray:
    """Return the fraction of each text's bytes in each class, square-root scaled to upweight rare classes."""
    membership = np.zeros((256, len(BYTE_CLASSES) + 1))
    for class_index, chars in enumerate(BYTE_CLASSES):
        membership[list(chars.encode()), class_index] = 1
    membership[:, -1] = 1 - membership.sum(axis=1)
    encoded = texts.cast(pa.binary()).to_pylist()
    counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in encoded]
    )
    return np.sqrt(
        counts @ membership / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    )


def _diversity_features(parts: pa.ListArray) -> list[np.ndarray]:
    """Return count, distinct ratio and concentration features for each text's words or lines."""
    text_ids, codes, _ = dictionary_encode_lists(parts)
    total = np.maximum(np.bincount(text_ids, minlength=len(parts)), 1)
    text_ids, _, counts = count_distinct_pairs(text_ids, codes)
    n_distinct = np.bincount(text_ids, minlength=len(parts))
    concentration = np.sqrt(
        np.bincount(text_ids, counts.astype(float) ** 2, minlength=len(parts))
    )
    return [np.log(total), total**-0.5, n_distinct / total, concentration / total]


def extract_surface_features(texts: pa.Array) -> np.ndarray:
    """Return one row of finite feature values per text. Requires at least one text."""
    log_length = np.log1p(pc.binary_length(texts).to_numpy())
    words = pc.ascii_split_whitespace(texts)
    lines = pc.split_pattern(texts, "\n")
    return np.column_stack(
        [
            _byte_class_features(texts),
            log_length,
            *_diversity_features(words),
            *_diversity_features(lines),
        ]
    ).astype(np.float32)

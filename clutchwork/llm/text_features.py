"""Fixed-length, document-level feature vectors for a quality classifier."""

import string

import numpy as np
import pyarrow as pa

from clutchwork.llm.ragged import offsets_to_segment_ids, run_offsets
from clutchwork.llm.words import hash_shingles, hash_words, to_utf8_bytes

# Bytes are counted per class, with one extra class for all other bytes.
_BYTE_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    *string.punctuation,
]
_NGRAM_SIZES = (1, 2, 5)
# Smoothing terms added to the denominators, so that very short texts do not produce extreme ratios.
_EXTRA_BYTES, _EXTRA_WORDS = 30, 5
_HASH_BITS = 44

NUM_FEATURES = len(_BYTE_CLASSES) + 1 + 2 * len(_NGRAM_SIZES) + 2


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per non-null text: character class, n-gram repetition and word length ratios."""
    data, byte_offsets = to_utf8_bytes(texts)
    byte_to_class = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, chars in enumerate(_BYTE_CLASSES):
        byte_to_class[list(chars.encode())] = class_id
    num_classes = len(_BYTE_CLASSES) + 1
    counts = np.bincount(
        offsets_to_segment_ids(byte_offsets) * num_classes + byte_to_class[data],
        minlength=len(texts) * num_classes,
    ).reshape(-1, num_classes)
    features = [counts / (np.diff(byte_offsets)[:, None] + _EXTRA_BYTES)]

    words = hash_words(texts)
    word_count = np.diff(words.offsets) + _EXTRA_WORDS
    text_ids = offsets_to_segment_ids(words.offsets)
    for ngram_size in _NGRAM_SIZES:
        features += [
            repeats / word_count
            for repeats in _count_repeats(*hash_shingles(words, ngram_size))
        ]
    word_lengths = words.ends - words.starts
    features += [
        np.bincount(text_ids, mask, len(texts)) / word_count
        for mask in (word_lengths == 1, word_lengths > 20)
    ]
    return np.column_stack(features).astype(np.float32)


def _count_repeats(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the duplicates in each list, both in total and of its most frequent value, excluding first occurrences."""
    keys = np.sort(
        offsets_to_segment_ids(offsets).view(np.uint64) << _HASH_BITS
        | hashes >> 64 - _HASH_BITS
    )
    runs = run_offsets(keys)
    segment_ids = (keys[runs[:-1]] >> _HASH_BITS).view(np.int64)
    repeats = np.diff(runs) - 1
    max_repeats = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(max_repeats, segment_ids, repeats)
    return np.bincount(segment_ids, repeats, len(max_repeats)), max_repeats

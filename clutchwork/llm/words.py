"""Vectorised tokenisation, hashing and shingling of text batches, without creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clutchwork.llm.ragged import (
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class HashedTokens(NamedTuple):
    """The 64-bit token hashes of a batch of texts, with each token's byte span in the concatenated texts."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class StringTokens(NamedTuple):
    """Like `HashedTokens`, but with the token strings, for operators that cannot tolerate hash collisions."""

    words: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts, and the byte offsets of the texts."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[byte_offsets[0] : byte_offsets[-1]],
        byte_offsets - byte_offsets[0],
    )


def hash_words(texts: pa.Array) -> HashedTokens:
    """Split texts on ASCII whitespace and hash each word."""
    data, byte_offsets = to_utf8_bytes(texts)
    return _build_hashed_tokens(data, byte_offsets, _is_non_whitespace(data))


def tokenize_words(texts: pa.Array) -> StringTokens:
    """Split texts into words on ASCII whitespace."""
    data, byte_offsets = to_utf8_bytes(texts)
    return _build_string_tokens(data, byte_offsets, _is_non_whitespace(data))


def tokenize_terms(texts: pa.Array) -> StringTokens:
    """Split texts into runs of lowercased ASCII letters, ASCII digits and any non-ASCII characters."""
    data, byte_offsets = to_utf8_bytes(texts)
    data = _to_ascii_lowercase(data)
    return _build_string_tokens(data, byte_offsets, _is_letter_or_digit(data))


def hash_terms(texts: pa.Array) -> HashedTokens:
    """Hash each run of letters and digits, after lowercasing ASCII letters.

    Every non-ASCII character counts as a letter, except those in the Latin-1, general and CJK punctuation blocks.
    """
    data, byte_offsets = to_utf8_bytes(texts)
    data = _to_ascii_lowercase(data)
    token_mask = _is_letter_or_digit(data)
    lead_positions = np.flatnonzero((data == 0xC2) | _in_byte_range(data, 0xE2, 0xE3))
    prefixes = data[lead_positions].astype(int) << 8 | data[lead_positions + 1]
    for punctuation_starts, width in (
        (lead_positions[prefixes < 0xC300], 2),
        (lead_positions[np.isin(prefixes, (0xE280, 0xE281, 0xE380))], 3),
    ):
        token_mask[punctuation_starts[:, None] + np.arange(width)] = False
    return _build_hashed_tokens(data, byte_offsets, token_mask)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` values starting at each position, zero-padding past the end."""
    combined = np.zeros(len(hashes), np.uint64)
    for shift, multiplier in enumerate(mix64(np.arange(min(width, len(hashes)))) | 1):
        combined[: len(hashes) - shift] += hashes[shift:] * multiplier
    return mix64(combined)


def hash_shingles(words: HashedTokens, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's `width`-word shingle hashes in order, and their offsets. A shorter non-empty text is one shingle."""
    lengths = np.diff(words.offsets)
    padding_offsets = (width - 1) * np.arange(len(lengths) + 1)
    padded = np.zeros(len(words.hashes) + padding_offsets[-1], np.uint64)
    padded[
        np.arange(len(words.hashes))
        + padding_offsets[offsets_to_segment_ids(words.offsets)]
    ] = words.hashes
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    return window_hashes(padded, width)[
        concat_ranges((words.offsets + padding_offsets)[:-1], counts)
    ], lengths_to_offsets(counts)


def _in_byte_range(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return data - np.uint8(low) <= high - low


def _is_non_whitespace(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ~_in_byte_range(data, 0x09, 0x0D)


def _to_ascii_lowercase(data: np.ndarray) -> np.ndarray:
    return data | (_in_byte_range(data, ord("A"), ord("Z")).view(np.uint8) << 5)


def _is_letter_or_digit(data: np.ndarray) -> np.ndarray:
    return (
        _in_byte_range(data, ord("a"), ord("z"))
        | _in_byte_range(data, ord("0"), ord("9"))
        | (data >= 0x80)
    )


def _find_token_spans(
    byte_offsets: np.ndarray, token_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    continues_token = np.zeros(len(token_mask) + 1, bool)
    continues_token[1:-1] = token_mask[:-1] & token_mask[1:]
    continues_token[byte_offsets] = False
    return (
        np.flatnonzero(token_mask & ~continues_token[:-1]),
        np.flatnonzero(token_mask & ~continues_token[1:]) + 1,
    )


def _build_hashed_tokens(
    data: np.ndarray, byte_offsets: np.ndarray, token_mask: np.ndarray
) -> HashedTokens:
    starts, ends = _find_token_spans(byte_offsets, token_mask)
    return HashedTokens(
        _hash_spans(data, starts, ends - starts),
        np.searchsorted(starts, byte_offsets),
        starts,
        ends,
    )


def _build_string_tokens(
    data: np.ndarray, byte_offsets: np.ndarray, token_mask: np.ndarray
) -> StringTokens:
    starts, ends = _find_token_spans(byte_offsets, token_mask)
    buffers = pa.py_buffer(lengths_to_offsets(ends - starts)), pa.py_buffer(
        data[token_mask]
    )
    words = pa.LargeStringArray.from_buffers(len(starts), *buffers)
    return StringTokens(words, np.searchsorted(starts, byte_offsets), starts, ends)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    num_tail_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, num_tail_blocks)
    block_offsets = 8 * concat_ranges(1, num_tail_blocks)
    tail_blocks = (
        blocks[starts[span_ids] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - block_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tail_blocks ^ mix64(block_offsets)),
        lengths_to_offsets(num_tail_blocks)[:-1],
    )
    return mix64(hashes + lengths.view(np.uint64))

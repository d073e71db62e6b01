"""Prefix index for an exact Jaccard similarity join on lines.

When all words are globally ordered from rare to common, two similar sets must share a word in their prefixes, so only
prefixes are indexed. Entries are then grouped by key and kept only if at least one candidate match passes the length,
positional and bitmap filters.

A single shared word is not selective if it is frequent, as in a table of numbers, or if the lines are long. In those
cases the key is a pair of words (Wang et al., 2016): prefixes extended by c words share c + 1 words, so if all words
are hashed into c classes, two of the shared words fall in the same class. The shorter line of a pair determines c, and
the longer one is indexed for every c that a match could require.

The filters produce no false negatives, and hash collisions only add candidates.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clutchwork.llm.batches import rebatch_by_bytes
from clutchwork.llm.packed import pack_records_by_group, unpack_records
from clutchwork.llm.ragged import (
    interval_mask,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_bounded_slices,
    concat_ranges,
    run_offsets,
    run_start_mask,
)
from clutchwork.llm.rarity import (
    LEVELS_PER_DOUBLING,
    hash_to_buckets,
    compute_rarity_levels,
)
from clutchwork.llm.words import hash_words

# `reach` is an upper bound on the line's overlap with any line whose first shared key is this one.
_ENTRY_DTYPE = np.dtype(
    [
        ("key", "u4"),
        ("size", "u2"),
        ("reach", "u2"),
        ("line", "i8"),
        ("low_bits", "u8"),
        ("high_bits", "u8"),
    ]
)
# Set sizes are clamped to this value. Clamped sets bypass the positional and bitmap filters.
_LARGEST_SIZE = 0xFFFF
_WORDS_PER_SHARD, _SHARDS_PER_TASK = 200_000, 6
_ENTRIES_PER_FLUSH = 500_000
_PAIRS_PER_BATCH = 100_000
# Words with at least 2 ** 11 occurrences are indexed in pairs, as are all words of lines that need this many classes.
_PAIRED_LEVEL = 11 * LEVELS_PER_DOUBLING
_LONG_LINE_CLASSES = 16
# Words with at least 2 ** 17 occurrences can be hot keys too large for one task. Their entries are salted, not filtered.
_CROWDED_LEVEL = 17 * LEVELS_PER_DOUBLING
# An entry with more candidates than this is kept, along with all its candidates, without pairwise comparison.
_MAX_SCREENED_PARTNERS = 256
# A word is encoded as its rarity level above 40 hash bits, which leaves 16 bits for the line's index in its batch.
_HASH_BITS, _WORD_BITS = 40, 48


class Threshold(NamedTuple):
    """A Jaccard similarity threshold, stored as the exact ratio of `shared` to `total` words."""

    shared: int
    total: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        """Convert a decimal similarity such as 0.8 to an exact ratio."""
        if not 0.1 <= similarity <= 1:
            raise ValueError(
                f"the similarity must be between 0.1 and 1, not {similarity}"
            )
        return cls(*Fraction(similarity).limit_denominator(10_000).as_integer_ratio())

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of a set similar to one of `size`, which is also their minimum overlap."""
        return -(-size * self.shared // self.total)

    def needed_overlap(self, size_sum: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for two sets to be similar, given the sum of their sizes."""
        return -(-size_sum * self.shared // (self.shared + self.total))

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        """Return the length of the prefix that is guaranteed to share a word with every similar set."""
        return size - self.smallest_partner(size) + 1


class _IndexEntries(NamedTuple):
    """Index records with their full keys and a flag for hot keys that may be too large for one task."""

    records: np.ndarray
    keys: np.ndarray
    crowded: np.ndarray


def build_candidate_entries(
    lines: DataFrame, threshold: Threshold, rarity_buckets: int
) -> DataFrame:
    """Return `key` and `line` rows such that any two similar lines share at least one key.

    `lines` must be materialized, with a `text` column holding at least one word and a `line` column holding its hash.
    Rows are not necessarily unique.
    """
    levels, num_words = compute_rarity_levels(lines, rarity_buckets)
    broadcast_levels = lines.sparkSession.sparkContext.broadcast(levels)
    num_tasks = (
        num_words // (_WORDS_PER_SHARD * _SHARDS_PER_TASK)
        + lines.sparkSession.sparkContext.defaultParallelism
    )
    num_shards = num_tasks * _SHARDS_PER_TASK

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in rebatch_by_bytes(batches):
            buffer.append(
                _build_prefix_entries(batch, broadcast_levels.value, threshold)
            )
            if sum(len(part.keys) for part in buffer) >= _ENTRIES_PER_FLUSH:
                yield from _partition_entries(buffer, num_shards)
                buffer = []
        if buffer:
            yield from _partition_entries(buffer, num_shards)

    def filter_shard(shard: pa.Table) -> pa.Table:
        entries = unpack_records(shard["records"], _ENTRY_DTYPE)
        candidates = (
            entries
            if shard["salt"][0].as_py()
            else _filter_candidate_entries(entries, threshold)
        )
        keys = shard["shard"][0].as_py() << 32 | candidates["key"].astype(np.int64)
        return pa.table({"key": keys, "line": candidates["line"]})

    sharded_entries = lines.select("line", "text").mapInArrow(
        index_partition, "shard long, salt long, records binary"
    )
    by_shard = sharded_entries.repartition(num_tasks, "shard", "salt").groupBy(
        "shard", "salt"
    )
    return by_shard.applyInArrow(filter_shard, "key long, line long")


def _partition_entries(
    parts: list[_IndexEntries], num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Partition entries into shards by key. Hot keys get a task-specific salt to avoid skew."""
    records, keys, is_hot_key = map(np.concatenate, zip(*parts))
    for mask, salt in (
        (~is_hot_key, 0),
        (is_hot_key, int(records["line"][:1].sum()) | 1),
    ):
        shard_ids, packed = pack_records_by_group(
            (keys[mask] >> 32) % num_shards, records.compress(mask)
        )
        yield pa.record_batch(
            {
                "shard": shard_ids,
                "salt": np.full(len(shard_ids), salt),
                "records": packed,
            }
        )


def _build_prefix_entries(
    lines: pa.RecordBatch, levels: np.ndarray, threshold: Threshold
) -> _IndexEntries:
    lines = lines.take(np.unique(lines["line"].to_numpy(), return_index=True)[1])
    words, offsets = _sort_words_by_rarity(lines["text"], levels)
    keys, rarest_words, line_index, max_overlap = map(
        np.concatenate, zip(*_keys(words, offsets, threshold))
    )
    size = np.diff(offsets)[line_index]
    # Each word flips one of 128 bits, so the Hamming distance of two bitmaps is a lower bound on the size of the sets'
    # symmetric difference.
    in_high_half, bit = words >> 6 & 1, words & 63
    low_bits, high_bits = (
        np.bitwise_xor.reduceat(half << bit, offsets[:-1])
        for half in (in_high_half ^ 1, in_high_half)
    )

    records = np.empty(len(keys), _ENTRY_DTYPE)
    records["key"], records["line"] = keys, lines["line"].to_numpy()[line_index]
    records["size"] = np.minimum(size, _LARGEST_SIZE)
    records["reach"] = np.where(
        size < _LARGEST_SIZE, np.minimum(max_overlap, size), _LARGEST_SIZE
    )
    records["low_bits"], records["high_bits"] = (
        low_bits[line_index],
        high_bits[line_index],
    )
    return _IndexEntries(records, keys, rarest_words >> _HASH_BITS >= _CROWDED_LEVEL)


def _sort_words_by_rarity(
    texts: pa.Array, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's distinct words, rarest first, and their offsets, using one sort on (line, level, hash)."""
    words = hash_words(texts)
    keys = offsets_to_segment_ids(words.offsets).view(np.uint64) << _WORD_BITS
    keys |= (
        levels[hash_to_buckets(words.hashes, len(levels))].astype(np.uint64)
        << _HASH_BITS
    )
    keys |= words.hashes >> 64 - _HASH_BITS
    keys.sort()
    keys = keys[run_start_mask(keys)]
    return keys & (1 << _WORD_BITS) - 1, np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=np.uint64) << _WORD_BITS
    )


def _compute_class_counts(size: np.ndarray, threshold: Threshold) -> np.ndarray:
    """Return the number of hash classes for each set size, or 0 if one shared word may be enough for a match.

    The count is a power of two close to half the prefix length and below the minimum overlap.
    """
    upper_bound = np.minimum(
        np.maximum(threshold.prefix_length(size) // 2, 1),
        threshold.smallest_partner(size) - 1,
    )
    return 1 << np.frexp(upper_bound)[1] >> 1


def _keys(
    words: np.ndarray, offsets: np.ndarray, threshold: Threshold
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield arrays of (key, rarest word, line index, maximum overlap), first for single words and then for pairs."""
    sizes = np.diff(offsets)
    min_classes = _compute_class_counts(threshold.smallest_partner(sizes), threshold)
    max_classes = _compute_class_counts(sizes, threshold)

    def select_prefixes(
        line_mask: np.ndarray, extra_words: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.where(
            line_mask,
            np.minimum(threshold.prefix_length(sizes) + extra_words, sizes),
            0,
        )
        positions = concat_ranges(offsets[:-1], lengths)
        return (
            positions,
            offsets_to_segment_ids(lengths_to_offsets(lengths)),
            words[positions] >> _HASH_BITS >= _PAIRED_LEVEL,
        )

    positions, line_index, is_frequent = select_prefixes(
        min_classes < _LONG_LINE_CLASSES, 0
    )
    is_repeated = words[positions] >> _HASH_BITS > LEVELS_PER_DOUBLING
    is_single_word_key = is_repeated & (~is_frequent | (min_classes[line_index] == 0))
    positions, line_index = (
        positions[is_single_word_key],
        line_index[is_single_word_key],
    )
    yield mix64(words[positions]), words[positions], line_index, offsets[
        line_index + 1
    ] - positions

    for num_classes in (
        1 << power for power in range(int(max_classes.max()).bit_length())
    ):
        positions, line_index, is_frequent = select_prefixes(
            (min_classes <= num_classes) & (num_classes <= max_classes), num_classes
        )
        if num_classes < _LONG_LINE_CLASSES:
            positions, line_index = positions[is_frequent], line_index[is_frequent]
        group = (
            line_index * num_classes
            + (words[positions] >> 7).view(np.int64) % num_classes
        )
        order = np.argsort(group, kind="stable")
        rank_in_group = concat_ranges(0, np.diff(run_offsets(group[order])))
        left = order[
            concat_ranges(np.arange(len(order)) - rank_in_group, rank_in_group)
        ]
        right = np.repeat(order, rank_in_group)
        keys = mix64(
            mix64(words[positions[left]] + np.uint64(num_classes))
            ^ words[positions[right]]
        )
        yield keys, words[positions[left]], line_index[left], offsets[
            line_index[left] + 1
        ] - positions[right] + num_classes


def _filter_candidate_entries(entries: np.ndarray, threshold: Threshold) -> np.ndarray:
    """Keep distinct entries that pass the length, positional and bitmap filters against another line with their key."""
    keys = entries["key"].astype(np.int64) << 16 | entries["size"]
    order = np.argsort(keys << 15 | entries["line"] & 0x7FFF)
    order = order[run_start_mask(keys[order], entries["line"][order])]
    keys, entries = keys[order], entries.take(order)
    size = entries["size"].astype(np.int64)
    max_overlap = entries["reach"].astype(np.int64)
    low_bits = entries["low_bits"].copy()
    high_bits = entries["high_bits"].copy()

    # Each entry probes the preceding, smaller sets with the same key, so those can be indexed on a shorter prefix.
    indexed = np.flatnonzero(max_overlap >= threshold.needed_overlap(2 * size))
    max_candidate_size = (
        max_overlap * (threshold.shared + threshold.total) // threshold.shared - size
    )
    range_start = np.searchsorted(
        keys[indexed], keys - size + threshold.smallest_partner(size)
    )
    range_end = np.searchsorted(
        keys[indexed], keys - size + np.minimum(max_candidate_size, size), "right"
    )
    candidate_counts = np.maximum(
        np.minimum(range_end, np.searchsorted(indexed, np.arange(len(keys))))
        - range_start,
        0,
    )

    keep_mask = (candidate_counts > _MAX_SCREENED_PARTNERS) | (candidate_counts > 0) & (
        size == _LARGEST_SIZE
    )
    comparison_counts = np.where(keep_mask, 0, candidate_counts)
    keep_mask[
        indexed[
            interval_mask(
                range_start[keep_mask],
                (range_start + candidate_counts)[keep_mask],
                len(indexed),
            )
        ]
    ] = True
    for batch in iter_bounded_slices(comparison_counts, _PAIRS_PER_BATCH):
        probe = np.repeat(np.arange(batch.start, batch.stop), comparison_counts[batch])
        candidate = indexed[concat_ranges(range_start[batch], comparison_counts[batch])]
        hamming_distance = sum(
            np.bitwise_count(bits[probe] ^ bits[candidate])
            for bits in (low_bits, high_bits)
        )
        size_sum = size[probe] + size[candidate]
        min_overlap = threshold.needed_overlap(size_sum)
        passed = np.flatnonzero(hamming_distance <= size_sum - 2 * min_overlap)
        passed = passed[max_overlap[candidate[passed]] >= min_overlap[passed]]
        keep_mask[probe[passed]] = keep_mask[candidate[passed]] = True
    return entries[keep_mask]

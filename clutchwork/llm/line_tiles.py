"""Find lines that are similar to an earlier line in their bucket, without materializing candidate pairs as rows.

Buckets are split into blocks of bounded size, and a tile holds one or two blocks. A single match is enough to mark a
line as a duplicate, so each block is first compared with itself, which eliminates most of a near-duplicate cluster.
The remaining lines are reassigned to new blocks for as long as each round at least halves the weight of multi-block
buckets. Only the lines still unmatched are then compared with every block of their bucket.
"""

import math
from collections.abc import Callable
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from clutchwork.llm.prefix_index import Threshold
from clutchwork.llm.ragged import (
    distinct,
    locate,
    mix64,
    factorize,
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_bounded_slices,
    concat_ranges,
    segment_sum,
)
from clutchwork.llm.words import tokenize_words
from clutchwork.operators.joins import lookup_join

# Sort columns that define a total order over the lines of a corpus.
LINE_ORDER_COLUMNS = ("unnamed", "doc_id", "key", "number")

# A line's weight is its byte length plus this overhead, which bounds a block's line count as well as its text size.
_LINE_WEIGHT = 512
_BLOCK_WEIGHT = 1 << 20
# Most tiles are tiny, so they are grouped into shards of about one block, with several shards per task.
_SHARDS_PER_TASK = 32
_PAIRS_PER_BATCH = 100_000
_WORDS_PER_BATCH = 1_000_000
_BITS_PER_WORD = 16


def find_near_duplicate_lines(
    members: DataFrame, lines: DataFrame, threshold: Threshold, store: Callable
) -> DataFrame:
    """Return the `id` of each line that is similar to an earlier line in a shared bucket. Ids may repeat.

    `members` has columns `bucket` and `line`. `lines` has `line`, a unique `id`, `text` and `LINE_ORDER_COLUMNS`.
    """
    line_weights = lines.select(
        "line", "id", (octet_length("text") + _LINE_WEIGHT).alias("weight")
    )
    unmatched = members = store(members.join(line_weights, "line").drop("line"))
    unmatched_sizes = sizes = store(_compute_bucket_sizes(members))

    def compare_tiles(tiles: DataFrame, total_weight: int) -> DataFrame:
        num_shards = math.ceil(total_weight / _BLOCK_WEIGHT)
        num_tasks = max(
            math.ceil(num_shards / _SHARDS_PER_TASK),
            lines.sparkSession.sparkContext.defaultParallelism,
        )
        sharded_df = tiles.join(lines, "id").withColumn(
            "shard", pmod("tile", lit(max(num_shards, 4 * num_tasks)))
        )
        by_shard = sharded_df.repartition(num_tasks, "shard").groupBy("shard")
        return store(
            by_shard.applyInArrow(
                lambda shard: _find_matches_in_tiles(shard, threshold), "id long"
            )
        )

    match_dfs, total_weight, multi_block_weight = [], *_sum_bucket_weights(sizes)
    for iteration in count():
        tile = xxhash64("bucket", _assign_block(iteration)).alias("tile")
        within_block_tiles = _join_bucket_sizes(unmatched, unmatched_sizes).select(
            tile, "id", *_role_flags(probe=True, target=True)
        )
        match_dfs.append(compare_tiles(within_block_tiles, total_weight))
        if not iteration and not multi_block_weight:
            return match_dfs[0]
        unmatched = store(
            _join_bucket_sizes(unmatched, sizes.filter("blocks > 1"))
            .drop("blocks")
            .join(match_dfs[-1], "id", "left_anti")
        )
        unmatched_sizes = store(_compute_bucket_sizes(unmatched))
        prev_multi_block_weight = multi_block_weight
        total_weight, multi_block_weight = _sum_bucket_weights(unmatched_sizes)
        if not 0 < multi_block_weight <= prev_multi_block_weight / 2:
            break

    grid = store(
        sizes.join(
            unmatched_sizes.toDF("bucket", "probe_weight", "probe_blocks"), "bucket"
        )
    )
    shuffle_weight = col("weight") * col("probe_blocks") + col("probe_weight") * col(
        "blocks"
    )
    match_dfs.append(
        compare_tiles(
            _build_cross_block_tiles(unmatched, members, grid),
            grid.agg(F.sum(shuffle_weight)).first()[0] or 0,
        )
    )
    return reduce(DataFrame.union, match_dfs)


def _compute_bucket_sizes(members: DataFrame) -> DataFrame:
    weight = F.sum("weight")
    return members.groupBy("bucket").agg(
        weight.alias("weight"), ceil(weight / _BLOCK_WEIGHT).alias("blocks")
    )


def _sum_bucket_weights(sizes: DataFrame) -> tuple[int, int]:
    """Return the total weight of all buckets and the total weight of multi-block buckets."""
    total_weight, multi_block_weight = sizes.agg(
        F.sum("weight"), F.sum(when(col("blocks") > 1, col("weight")))
    ).first()
    return total_weight or 0, multi_block_weight or 0


def _join_bucket_sizes(members: DataFrame, sizes: DataFrame) -> DataFrame:
    return lookup_join(
        members, sizes.drop("weight"), ["bucket"], "inner", spread_by="id"
    )


def _assign_block(seed: int, num_blocks_col: str = "blocks") -> Column:
    return pmod(xxhash64("id", lit(seed)), num_blocks_col)


def _role_flags(probe: bool, target: bool) -> tuple[Column, Column]:
    return lit(probe).alias("probe"), lit(target).alias("target")


def _build_cross_block_tiles(
    probes: DataFrame, targets: DataFrame, grid: DataFrame
) -> DataFrame:
    """Build a tile for every pair of a `probes` block and a `targets` block within each bucket."""

    def explode_block_ids(num_blocks_col: str) -> Column:
        return explode(sequence(lit(0).cast("long"), col(num_blocks_col) - 1))

    replicated_probes = (
        _join_bucket_sizes(probes, grid)
        .withColumn("column", explode_block_ids("blocks"))
        .withColumn("row", _assign_block(0, "probe_blocks"))
    )
    replicated_targets = (
        _join_bucket_sizes(targets, grid)
        .withColumn("row", explode_block_ids("probe_blocks"))
        .withColumn("column", _assign_block(0))
    )
    tile = xxhash64("bucket", "row", "column").alias("tile")
    probe_tiles = replicated_probes.select(
        tile, "id", *_role_flags(probe=True, target=False)
    )
    return probe_tiles.union(
        replicated_targets.select(tile, "id", *_role_flags(probe=False, target=True))
    )


def _find_matches_in_tiles(shard: pa.Table, threshold: Threshold) -> pa.Table:
    """Return the ids of the probes that are similar to an earlier target in their tile.

    Each probe is compared with twice as many targets on every pass, stopping once it has a match.
    """
    shard = shard.sort_by(
        [(name, "ascending") for name in ("tile", *LINE_ORDER_COLUMNS)]
    )
    ids, first_rows, line_indices = np.unique(
        shard["id"].to_numpy(), return_index=True, return_inverse=True
    )
    word_sets = _WordSets(shard["text"].take(first_rows).combine_chunks(), threshold)
    tile_ids = shard["tile"].to_numpy()
    probes, targets = (
        np.flatnonzero(shard[role].to_numpy()) for role in ("probe", "target")
    )
    cursors = np.searchsorted(tile_ids[targets], tile_ids[probes])
    ends = np.searchsorted(targets, probes)
    probes = line_indices[probes]
    targets = line_indices[targets]
    is_matched = np.zeros(len(ids), bool)
    targets_per_probe = 1
    while len(probes):
        counts = np.minimum(ends - cursors, targets_per_probe)
        for batch in iter_bounded_slices(counts, _PAIRS_PER_BATCH):
            probe_lines = np.repeat(probes[batch], counts[batch])
            target_lines = targets[concat_ranges(cursors[batch], counts[batch])]
            is_matched[word_sets.similar(probe_lines, target_lines)] = True
        is_pending = (cursors + counts < ends) & ~is_matched[probes]
        probes = probes[is_pending]
        cursors = (cursors + counts)[is_pending]
        ends = ends[is_pending]
        targets_per_probe = 2 * targets_per_probe
    return pa.table({"id": ids[is_matched]})


class _WordSets:
    """Exact word sets for a batch of lines, with parity bitmaps wide enough to prune pairs just below the threshold."""

    def __init__(self, texts: pa.Array, threshold: Threshold):
        words, offsets, *_ = tokenize_words(texts)
        self._members = distinct(
            offsets_to_segment_ids(offsets) << 32 | factorize(words)[0]
        )
        line_indices, self._words = np.divmod(self._members, 1 << 32)
        self._sizes = np.bincount(line_indices)
        self._threshold = threshold
        self._starts = lengths_to_offsets(self._sizes)
        longs_per_bitmap = math.ceil(self._sizes.mean() * _BITS_PER_WORD / 64)
        hashes = mix64(self._words)
        self._wide = np.zeros((len(texts), longs_per_bitmap), np.uint64)
        np.bitwise_xor.at(
            self._wide.ravel(),
            line_indices * longs_per_bitmap
            + (hashes >> 6).view(np.int64) % longs_per_bitmap,
            1 << (hashes & 63),
        )
        self._narrow = np.bitwise_xor.reduce(self._wide, axis=1)

    def similar(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Return the line indices in `one` that are similar to the paired line in `other`, excluding self-matches."""
        size_sums = self._sizes[one] + self._sizes[other]
        max_distance = size_sums - 2 * self._threshold.needed_overlap(size_sums)
        candidates = np.flatnonzero(
            np.bitwise_count(self._narrow[one] ^ self._narrow[other]) <= max_distance
        )
        candidates = candidates[
            (
                abs(self._sizes[one[candidates]] - self._sizes[other[candidates]])
                <= max_distance[candidates]
            )
            & (one != other)[candidates]
        ]
        matches = [one[:0]]
        for batch in iter_bounded_slices(
            self._sizes[one[candidates]] + self._wide.shape[1], _WORDS_PER_BATCH
        ):
            pairs = candidates[batch]
            hamming_distance = np.bitwise_count(
                self._wide[one[pairs]] ^ self._wide[other[pairs]]
            ).sum(axis=1, dtype=np.int64)
            pairs = pairs[hamming_distance <= max_distance[pairs]]
            matches.append(
                one[pairs][
                    size_sums[pairs] - 2 * self._shared(one[pairs], other[pairs])
                    <= max_distance[pairs]
                ]
            )
        return np.concatenate(matches)

    def _shared(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        sizes = self._sizes[one]
        lookup_keys = (
            np.repeat(other << 32, sizes)
            | self._words[concat_ranges(self._starts[one], sizes)]
        )
        return segment_sum(
            locate(self._members, lookup_keys) >= 0, lengths_to_offsets(sizes)
        )

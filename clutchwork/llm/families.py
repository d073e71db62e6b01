"""Link a large family of near-duplicates without pairwise comparisons.

A family's pivot is the set of shingles that occur in the majority of a sample of its texts. Suppose a text lacks m of
the pivot's p shingles and has e extra ones. Two texts then have an intersection of at least p - m - m' shingles and a
union of at most p + e + e'. With the distance defined as (m + t * e) / p, their Jaccard similarity is guaranteed to be
at least t if their distances sum to at most 1 - t. The texts within half of that bound form the family's core, and
are all linked to each other.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from clutchwork.llm.packed import unpack_records
from clutchwork.llm.ragged import distinct, locate, factorize, offsets_to_segment_ids
from clutchwork.llm.words import hash_shingles, hash_words


def find_family_cores(
    members: DataFrame, threshold: float, shingle_words: int, store: Callable
) -> DataFrame:
    """Return the `node`, `copies` and `family` of each text in the core of its family.

    `members` has those columns, plus `text` and `blocks`, the number of size-bounded blocks that the family needs.
    """

    def compute_pivot(sample: pa.Table) -> pa.Table:
        _, shingle_ids, hashes = _build_shingle_sets(sample, shingle_words)
        pivot = np.sort(hashes[2 * np.bincount(shingle_ids) > len(sample)])
        return sample.select(["family", "blocks"])[:1].append_column(
            "pivot", pa.array([pivot.tobytes()])
        )

    def filter_core_members(block: pa.Table, pivots: pa.Table) -> pa.Table:
        (text_idx, shingle_ids, hashes), pivot = _build_shingle_sets(
            block, shingle_words
        ), unpack_records(pivots["pivot"], np.uint64)
        n_shared = np.bincount(text_idx, (locate(pivot, hashes) >= 0)[shingle_ids])
        sizes = np.bincount(text_idx)
        distances = len(pivot) - n_shared + threshold * (sizes - n_shared)
        return block.select(["node", "copies", "family"]).filter(
            2 * distances <= (1 - threshold) * len(pivot)
        )

    partitioned = members.withColumn("block", pmod(xxhash64("node"), "blocks"))
    samples = partitioned.filter("block = 0").groupBy("family")
    pivots = store(
        samples.applyInArrow(compute_pivot, "family long, blocks long, pivot binary")
    )
    pivots = pivots.withColumn(
        "block", explode(sequence(lit(0).cast("long"), col("blocks") - 1))
    )
    cogrouped = partitioned.groupBy("family", "block").cogroup(
        pivots.groupBy("family", "block")
    )
    return cogrouped.applyInArrow(
        filter_core_members, "node long, copies long, family long"
    )


def _build_shingle_sets(
    texts: pa.Table, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text index, shingle id) pairs as two arrays, plus the hash of each shingle id."""
    hashes, offsets = hash_shingles(
        hash_words(texts["text"].combine_chunks()), shingle_words
    )
    codes, hashes = factorize(hashes)
    text_idx, shingle_ids = np.divmod(
        distinct(offsets_to_segment_ids(offsets) << 32 | codes), 1 << 32
    )
    return text_idx, shingle_ids, hashes.to_numpy()

"""Approximate word frequencies for a corpus, stored in a fixed-size table of hash buckets."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from clutchwork.llm.batches import rebatch_by_bytes
from clutchwork.llm.packed import pack_records_by_group, unpack_records
from clutchwork.llm.words import hash_words

# Counts are quantised to log-scale levels, with this many levels per doubling.
LEVELS_PER_DOUBLING = 6

_COUNT_DTYPE = np.dtype([("bucket", "u2"), ("count", "f4")])
_PARTIAL_COUNTS_SCHEMA = "section long, source long, records binary"
_BUCKETS_PER_SECTION = 1 << 16
_FAN_IN = 64


def compute_rarity_levels(
    texts_df: DataFrame, num_buckets: int
) -> tuple[np.ndarray, int]:
    """Return log-scale word counts per hash bucket and the approximate word total of a materialised `text` column.

    Partial counts are merged by tree aggregation, so no task reads more than `_FAN_IN` of them at any input size.
    """
    num_sections = math.ceil(num_buckets / _BUCKETS_PER_SECTION)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_sections * _BUCKETS_PER_SECTION, np.uint32)
        for batch in rebatch_by_bytes(batches):
            np.add.at(
                counts,
                hash_to_buckets(hash_words(batch["text"]).hashes, len(counts)),
                np.uint32(1),
            )
        yield _pack_partial_counts(counts, 0, TaskContext.get().partitionId())

    def merge_counts(parts: pa.Table) -> pa.Table:
        return pa.table(
            _pack_partial_counts(
                _sum_partial_counts(parts),
                parts["section"][0].as_py(),
                parts["source"][0].as_py(),
            )
        )

    def compute_levels(parts: pa.Table) -> pa.Table:
        counts = _sum_partial_counts(parts)
        levels = np.minimum(LEVELS_PER_DOUBLING * np.log2(counts + 1), 255).astype(
            np.uint8
        )
        return pa.table(
            {
                "section": parts["section"][:1],
                "levels": [levels.tobytes()],
                "words": [int(counts.sum())],
            }
        )

    partial_df = texts_df.select("text").mapInArrow(count_words, _PARTIAL_COUNTS_SCHEMA)
    num_sources = texts_df.rdd.getNumPartitions()
    while num_sources > _FAN_IN:
        grouped = partial_df.withColumn(
            "source", floor(col("source") / _FAN_IN)
        ).groupBy("section", "source")
        partial_df = grouped.applyInArrow(merge_counts, _PARTIAL_COUNTS_SCHEMA)
        num_sources = math.ceil(num_sources / _FAN_IN)
    section_rows = (
        partial_df.groupBy("section")
        .applyInArrow(compute_levels, "section long, levels binary, words long")
        .collect()
    )

    levels = np.zeros((num_sections, _BUCKETS_PER_SECTION), np.uint8)
    for row in section_rows:
        levels[row.section] = np.frombuffer(row.levels, np.uint8)
    return levels.ravel(), sum(row.words for row in section_rows)


def hash_to_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map word hashes to bucket indices."""
    return ((hashes & 0xFFFFFFFF) * num_buckets >> 32).view(np.int64)


def _sum_partial_counts(parts: pa.Table) -> np.ndarray:
    records = unpack_records(parts["records"], _COUNT_DTYPE)
    return np.bincount(records["bucket"], records["count"], _BUCKETS_PER_SECTION)


def _pack_partial_counts(
    counts: np.ndarray, first_section: int, source: int
) -> pa.RecordBatch:
    section, bucket = np.divmod(nonzero := np.flatnonzero(counts), _BUCKETS_PER_SECTION)
    section, records = pack_records_by_group(
        first_section + section,
        np.rec.fromarrays([bucket, counts[nonzero]], _COUNT_DTYPE),
    )
    return pa.record_batch(
        {
            "section": section,
            "source": np.full(len(section), source),
            "records": records,
        }
    )

"""Near-duplicate detection with compact MinHash sketches, for cases where estimated similarity is sufficient."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    col,
    count,
    explode,
    struct,
    when,
    xxhash64,
)

from clutchwork.llm.batches import to_struct_array
from clutchwork.llm.ragged import (
    to_list_array,
    minhash_signatures,
    mix64,
    lengths_to_offsets,
)
from clutchwork.llm.words import hash_shingles, hash_words
from clutchwork.operators.joins import match

SKETCH_SCHEMA = "struct<bits: array<long>, bands: array<int>>"

_SHINGLE_WORDS = 5
_LONGS, _BANDS, _ROWS_PER_BAND = 4, 4, 3


def compute_minhash_sketches(texts: pa.Array, min_words: int) -> pa.Array:
    """Compute 256 one-bit MinHash values (Li and König, 2010) per text, plus LSH bands built from the full values.

    Texts with fewer than `min_words` words get no bands, so they are never treated as near-duplicates.
    """
    words = hash_words(texts)
    signatures = mix64(
        minhash_signatures(*hash_shingles(words, _SHINGLE_WORDS), 64 * _LONGS)
    )
    has_bands = np.diff(words.offsets) >= min_words
    bits = to_list_array(
        np.packbits((signatures & 1 == 1).ravel()).view(np.int64),
        _LONGS * np.arange(len(texts) + 1),
    )
    bands = (
        signatures[has_bands, : _BANDS * _ROWS_PER_BAND]
        .reshape(-1, _ROWS_PER_BAND)
        .sum(axis=1)
        .astype(np.int32)
    )
    return to_struct_array(
        bits=bits, bands=to_list_array(bands, lengths_to_offsets(_BANDS * has_bands))
    )


def deduplicate_by_sketch(
    df: DataFrame, group_col: str, rank_cols: Sequence[str], min_similarity: float
) -> DataFrame:
    """Drop rows whose `sketch` is similar to that of the first row in one of their LSH buckets, within `group_col`.

    `rank_cols` must uniquely identify and order the rows of a group. Each row is compared with at most one row per
    band, so a large cluster of duplicates costs no more than the same number of unrelated rows.
    """
    bands_df = df.select(
        group_col, *rank_cols, "sketch.bits", explode("sketch.bands").alias("band")
    )
    bands_df = bands_df.withColumn("band", xxhash64(group_col, "band"))
    first_row = F.min(struct(struct(*rank_cols).alias("rank"), "bits"))
    first_rows_df = (
        bands_df.groupBy("band")
        .agg(when(count("*") > 1, first_row).alias("first"))
        .dropna()
    )
    # AQE splits a skewed key only if both sides are shuffled for the join itself, so derive a separate join key.
    join_key = bitwise_not("band").alias("key")
    joined_df = bands_df.select(join_key, group_col, *rank_cols).join(
        first_rows_df.select(join_key, "first"), "key"
    )
    candidates_df = joined_df.filter(struct(*rank_cols) != col("first.rank")).select(
        group_col, *rank_cols, col("first.bits").alias("led")
    )
    hamming_distance = sum(
        bit_count(col("sketch.bits")[i].bitwiseXOR(col("led")[i]))
        for i in range(_LONGS)
    )
    return match(
        df,
        candidates_df,
        [group_col, *rank_cols],
        "left_anti",
        also=hamming_distance <= (1 - min_similarity) / 2 * 64 * _LONGS,
    )

"""Prefiltered joins for lookups that match few rows of a large table but are too large to broadcast.

The join keys are hashed into a size-bounded Bloom filter, which is broadcast instead. A row whose bit is unset has
no match and skips the shuffle. The remaining rows are joined exactly, so false positives never change the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    get,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from clutchwork.operators.joins import can_broadcast, lookup_join, match
from clutchwork.operators.skew import HeavyGroups

_BITS_PER_KEY = 32
# The filter is a table of at most 32 MB, with an array of 64-bit words in each row.
_WORD_BITS = 64
_WORDS_PER_ROW = 16
_MAX_ROWS = 1 << 18


def split_by_key_filter(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `join_keys` may be in `keys_df` and rows whose keys definitely are not.

    Rows with equal keys end up in the same DataFrame, and null is treated as an ordinary key value.
    """
    num_filter_rows = min(
        keys_df.count() * _BITS_PER_KEY // (_WORD_BITS * _WORDS_PER_ROW) + 1, _MAX_ROWS
    )
    key_hash = xxhash64(
        *(col(name).try_cast(df.schema[name].dataType) for name in join_keys)
    )
    bit_index, word_index, row_index = (
        (shiftrightunsigned(key_hash, shift) % modulus).cast("int")
        for shift, modulus in (
            (16, _WORD_BITS),
            (24, _WORDS_PER_ROW),
            (32, num_filter_rows),
        )
    )
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bits_df = keys_df.select(
        row_index.alias("_row"), word_index.alias("word"), mask.alias("mask")
    )
    words = (
        bit_or(when(col("word") == i, col("mask")).otherwise(0))
        for i in range(_WORDS_PER_ROW)
    )
    filter_df = bits_df.groupBy("_row").agg(array(*words).alias("_words"))

    joined_df = df.join(broadcast(filter_df), row_index == col("_row"), "left")
    is_set = bit_get(get("_words", word_index), bit_index).eqNullSafe(1)
    return joined_df.filter(is_set).drop(*filter_df.columns), joined_df.filter(
        ~is_set
    ).drop(*filter_df.columns)


def prefiltered_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    *,
    spread_by: str | None = None,
    heavy: HeavyGroups | None = None,
) -> DataFrame:
    """Run a `lookup_join` optimised for lookups that match few rows of `df`. `how` is inner, left_semi or left_anti.

    Both inputs are scanned more than once, so materialize them first if they are expensive to compute.
    """
    if can_broadcast(lookup_df):
        return match(df, broadcast(lookup_df), join_keys, how)
    candidates_df, unmatched_df = split_by_key_filter(df, lookup_df, join_keys)
    joined_df = lookup_join(
        candidates_df, lookup_df, join_keys, how, spread_by=spread_by, heavy=heavy
    )
    return unmatched_df.union(joined_df) if how == "left_anti" else joined_df

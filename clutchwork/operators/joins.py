"""Null-safe equi-joins with broadcast and salting strategies for skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import BinaryType, DataType, StringType, StructType

from clutchwork.operators.skew import HeavyGroups, estimate_size_bytes

# A stream cannot be checked for skew, so every key is salted into this many buckets unless heavy keys are given.
_STREAM_SALT_BUCKETS = 16
# Skip measuring the uncompressed size when the files are at least this many times smaller than the broadcast threshold.
_MAX_EXPANSION_FACTOR = 32
_FIELD_BYTES, _HASH_ENTRY_BYTES = 8, 32


def match(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Join on `join_keys` with null-safe equality and the optional condition `also`, keeping one copy of each key."""
    right_aliases = {name: f"_right_{name}" for name in join_keys}
    key_condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in right_aliases.items())
    )
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases),
        key_condition if also is None else key_condition & also,
        how,
    )
    if how == "full":
        joined_df = joined_df.withColumns(
            {name: coalesce(name, alias) for name, alias in right_aliases.items()}
        )
    return joined_df.drop(*right_aliases.values())


def shuffled(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast.

    Spark estimates size from the files, which can be 100x smaller than the rows, and ignores growth from an explode.
    """
    return rows.hint("merge")


def hashed(rows: DataFrame) -> DataFrame:
    """Hint a shuffle hash join. Each task holds its partition of `rows` in memory, so the other side needs no sort."""
    return rows.hint("shuffle_hash")


def can_broadcast(rows: DataFrame, allowance: int = 1) -> bool:
    """Whether `rows`, once unpacked, are within `allowance` times `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        allowance
        * rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    estimated_bytes = estimate_size_bytes(rows)
    if (
        estimated_bytes > threshold
        or estimated_bytes * _MAX_EXPANSION_FACTOR <= threshold
    ):
        return estimated_bytes <= threshold
    uncompressed_bytes = F.sum(
        _estimate_uncompressed_bytes(struct("*"), rows.schema) + _HASH_ENTRY_BYTES
    )
    return (rows.agg(uncompressed_bytes).first()[0] or 0) <= threshold


def _estimate_uncompressed_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_uncompressed_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(_FIELD_BYTES),
        )
    if isinstance(data_type, StringType | BinaryType):
        return coalesce(octet_length(value), lit(0)) + _FIELD_BYTES
    return lit(_FIELD_BYTES)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: str | None = "seq",
    heavy: HeavyGroups | None = None,
    allowance: int = 1,
    if_large: Callable[[DataFrame], DataFrame] = shuffled,
) -> DataFrame:
    """Join `rows` to a lookup table with one row per key; `how` is inner, left, left_semi or left_anti.

    The lookup is broadcast if `can_broadcast` allows it. Otherwise both sides are shuffled, and rows with a
    heavy key are salted by a hash of `spread_by`, which is deterministic across task retries. Only the lookup
    rows of heavy keys are replicated. `heavy` may be keyed by any subset of `join_keys`; by default, heavy
    keys are detected from `rows`.

    Pass `spread_by=None` to skip salting when `rows` are already aggregated to a few per key, and
    `if_large=hashed` when the lookup is always much smaller than `rows`.
    """
    if can_broadcast(lookup, allowance):
        return match(rows, broadcast(lookup), join_keys, how)
    if spread_by is None:
        return match(rows, if_large(lookup), join_keys, how)
    if rows.isStreaming and heavy is None:
        num_salts = lit(_STREAM_SALT_BUCKETS)
    else:
        heavy = HeavyGroups(rows, join_keys) if heavy is None else heavy
        if not heavy:
            return match(rows, if_large(lookup), join_keys, how)
        num_salts = heavy.pieces_of_row()
    salted_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0).cast("long"), num_salts - 1))
    )
    salt_condition = pmod(xxhash64(spread_by), num_salts) == col("_salt")
    return match(
        rows, if_large(salted_lookup), join_keys, how, also=salt_condition
    ).drop("_salt")

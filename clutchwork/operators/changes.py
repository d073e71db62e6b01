"""Change data capture for corrections: select the latest row versions, apply them and diff the results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, max_by, struct

from clutchwork.functions.values import first_match
from clutchwork.operators.joins import match
from clutchwork.operators.screening import prefiltered_join
from clutchwork.session import materialize

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"

# Ordering columns that determine the latest version of a row.
CHANGE_ORDER = ("changed_at", "change_id")
RELEASE_ORDER = ("released_at", "revision_id")


def has_valid_op() -> Column:
    """Return whether `op` is insert, update or delete. The result is never null."""
    return col("op").isin(INSERT, UPDATE, DELETE).eqNullSafe(True)


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_cols`. Partial aggregation reduces hot keys before the shuffle."""
    value_struct = struct(*(name for name in df.columns if name not in key_cols))
    latest_df = df.groupBy(*key_cols).agg(
        max_by(value_struct, struct(*order_cols)).alias("_latest")
    )
    return latest_df.select(*key_cols, "_latest.*")


def filter_newer_than_stored(
    df: DataFrame,
    stored_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Keep rows that are newer by `order_cols` than the stored row with the same key, or have no stored row.

    Stored rows that were never corrected have nulls in `order_cols`, so the scan skips nearly all of the table.
    """
    corrected_df = stored_df.filter(col(order_cols[0]).isNotNull()).select(
        *key_cols, struct(*order_cols).alias("_stored")
    )
    return match(
        df,
        corrected_df,
        key_cols,
        "left_anti",
        also=col("_stored") >= struct(*order_cols),
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each log row, replacing `op` with a `deleted` flag."""
    valid_changes = (
        changes.filter(has_valid_op())
        .withColumn("deleted", col("op") == DELETE)
        .drop("op")
    )
    return get_latest_per_key(valid_changes, ["seq"], CHANGE_ORDER)


def find_nests_by_seq(df: DataFrame, seqs: DataFrame) -> DataFrame:
    """Return the distinct nests of the rows whose `seq` is in `seqs`, which must be deduplicated."""
    return prefiltered_join(df, seqs, ["seq"], "left_semi").select("nest").distinct()


def get_affected_visits_before_and_after(
    log: DataFrame, latest_changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return all visits to the nests affected by `latest_changes`, before and after applying the changes.

    A nest is affected if a change removes a visit from it or upserts one into it. Per-nest results only
    need to be recomputed for these nests.
    """
    affected_nests = materialize(
        find_nests_by_seq(
            log.union(_select_upserts(latest_changes, log.columns)),
            latest_changes.select("seq"),
        )
    )
    before_df = materialize(
        prefiltered_join(log, affected_nests, ["nest"], "left_semi", spread_by="seq")
    )
    return before_df, apply_changes(before_df, latest_changes)


def apply_changes(visits: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes in `latest_changes` to `visits`."""
    unchanged_df = prefiltered_join(
        visits, latest_changes.select("seq"), ["seq"], "left_anti"
    )
    return unchanged_df.union(_select_upserts(latest_changes, visits.columns))


def differences(
    old_df: DataFrame,
    new_df: DataFrame,
    key_cols: Sequence[str],
    compared: Sequence[str] = (),
) -> DataFrame:
    """Return the added, removed and changed keys, with the `old` and `new` rows as structs.

    Changes are detected on the `compared` columns only, which default to all non-key columns.
    """
    value_cols = [name for name in old_df.columns if name not in key_cols]
    sides = {"old": old_df, "new": new_df}
    struct_dfs = [
        df.select(*key_cols, struct(*value_cols).alias(side))
        for side, df in sides.items()
    ]
    old_values, new_values = (
        struct(*(f"{side}.{name}" for name in compared or value_cols)) for side in sides
    )
    change_type = first_match(
        [
            (isnull("old"), ADDED),
            (isnull("new"), REMOVED),
            (old_values != new_values, CHANGED),
        ]
    )
    return (
        match(*struct_dfs, key_cols, "full")
        .withColumn("change", change_type)
        .filter(isnotnull("change"))
    )


def _select_upserts(latest_changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    return latest_changes.filter(~col("deleted")).select(*columns)

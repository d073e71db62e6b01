"""Cleaning of exposure tables and validation that each nest's fate is on its last row."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from clutchwork.functions.fates import sum_fate_flags
from clutchwork.operators.distributions import summarise_numeric_columns
from clutchwork.operators.intervals import any_visit_matches
from clutchwork.operators.ordered import with_window_measures
from clutchwork.operators.screening import split_by_key_filter
from clutchwork.operators.skew import HeavyGroups


def saved_row_ordering() -> list[Column]:
    """Return the sort key for a nest's rows in a saved table. Null dates, which manual edits can cause, sort last."""
    return [isnull("visit_date").alias("undated"), col("visit_date"), col("seq")]


def drop_censored(
    exposure: DataFrame,
    key: Sequence[str] = ("nest",),
    heavy: HeavyGroups | None = None,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Keep all rows of the groups that have a row with exactly one fate flag set.

    If `store` is given to materialise intermediate tables, only the groups that may lack such a row are shuffled.
    """
    if store:
        materialised = store(exposure)
        fate_counts = materialised.groupBy(*key).agg(
            count_if(sum_fate_flags() == 1).alias("_fates")
        )
        possibly_censored, uncensored = split_by_key_filter(
            materialised, store(fate_counts.filter("_fates = 0")), key
        )
        return uncensored.union(drop_censored(possibly_censored, key, heavy))
    flagged = with_window_measures(
        exposure,
        key,
        saved_row_ordering(),
        {"_has_fate": any_visit_matches(sum_fate_flags() == 1)},
        heavy=heavy,
    )
    return flagged.filter("_has_fate").drop("_has_fate")


def fate_audit(exposure: DataFrame) -> DataFrame:
    """For each uncensored nest, sum the fate flags on its last row and on all earlier rows.

    A valid nest has `last_fate` 1 and `prev_fate_sum` 0. A null flag makes the corresponding sum null.
    The earlier sum is computed as the total minus the last row, which avoids sorting each nest.
    """
    fate_sum = col("fate_sum")
    totals = (
        exposure.withColumn("fate_sum", sum_fate_flags())
        .groupBy("nest")
        .agg(
            max_by(fate_sum, struct(*saved_row_ordering())).alias("last_fate"),
            F.sum(fate_sum).alias("all_fates"),
            count_if(fate_sum.isNull()).alias("unreadable"),
            bool_or(fate_sum == 1).alias("has_fate"),
        )
    )
    no_earlier_nulls = col("unreadable") == isnull("last_fate").cast("long")
    prev_fate_sum = when(
        no_earlier_nulls, col("all_fates") - coalesce("last_fate", lit(0))
    )
    return totals.filter("has_fate").select(
        "nest", "last_fate", prev_fate_sum.alias("prev_fate_sum")
    )


def bad_nests(audit: DataFrame) -> DataFrame:
    """Return the audited nests whose last row has no fate flag set."""
    return audit.filter(col("last_fate") == 0)


def summarise_audit(audit: DataFrame) -> DataFrame:
    """Compute summary statistics of `last_fate` and `prev_fate_sum` over all nests."""
    return summarise_numeric_columns(audit, ["last_fate", "prev_fate_sum"]).drop(
        "zero_count"
    )

"""Exact summary statistics and histograms, computed from value counts without collecting lists of values."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, greatest, lit, try_divide, when

from clutchwork.functions.values import first_match, is_finite
from clutchwork.operators.ordered import (
    with_window_measures,
    group_aggregate,
    running_sum,
)
from clutchwork.session import materialize
from clutchwork.sources.inline import create_inline_table

# (threshold, multiplier) pairs: a raw bin width of up to threshold * 10^k is rounded to multiplier * 10^k.
_NICE_WIDTH_MULTIPLIERS = ((Fraction("1.4"), 1), (Fraction("2.8"), 2), (7, 5), (10, 10))


def summarise_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column, named in `measure`, with its range, mean, exact quartiles and counts."""
    unpivoted_df = df.select(*(col(name).cast("double") for name in columns)).unpivot(
        [], None, "measure", "value"
    )
    # Add a zero-weight row per column so that each gets a summary even when the input is empty.
    placeholder_df = create_inline_table(
        df.sparkSession,
        [(name, None, 0) for name in columns],
        "measure string, value double, weight long",
    )
    return summarise_weighted_values(
        unpivoted_df.withColumn("weight", lit(1)).union(placeholder_df), ["measure"]
    )


def summarise_weighted_values(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Summarise the `value` column per key, using `weight` as each row's frequency.

    Quartiles are interpolated linearly between the two nearest ranks. Ranks come from a running count,
    which stays distributed regardless of a group's cardinality.
    """
    value, weight = col("value"), col("weight")
    counts_df = materialize(
        df.groupBy(*key_cols, "value").agg(F.sum(weight).alias("weight"))
    )

    def weight_if(condition: Column) -> Column:
        return when(condition, weight).otherwise(0)

    non_null_weight = weight_if(value.isNotNull())
    ranked_df = with_window_measures(
        counts_df,
        key_cols,
        ["value"],
        {
            "top_rank": running_sum(non_null_weight),
            "size": group_aggregate(F.sum, non_null_weight),
        },
    )

    def quantile(probability: float) -> Column:
        rank = 1 + (col("size") - 1) * probability
        lower, upper = (
            F.min(when(col("top_rank") >= round_fn(rank), value))
            for round_fn in (floor, ceil)
        )
        return when(lower == upper, lower).otherwise(
            lower + (upper - lower) * F.max(rank - floor(rank))
        )

    return ranked_df.groupBy(*key_cols).agg(
        F.min(value).alias("min_value"),
        quantile(0.25).alias("q1"),
        quantile(0.5).alias("median_value"),
        try_divide(F.sum(value * weight), F.sum(non_null_weight)).alias("mean_value"),
        quantile(0.75).alias("q3"),
        F.max(value).alias("max_value"),
        F.sum(non_null_weight).alias("value_count"),
        F.sum(weight_if(value.isNull())).alias("null_count"),
        F.sum(weight_if(value == 0)).alias("zero_count"),
    )


class ValueCounts(NamedTuple):
    """Frequency of each finite value in a column, with the total count, minimum and maximum."""

    counts: DataFrame
    size: int
    smallest: float | None
    largest: float | None


def count_values(df: DataFrame, column: str) -> ValueCounts:
    """Count the finite values of `column` and materialize the result for reuse across histograms."""
    finite_df = df.select(col(column).cast("double").alias("value")).filter(
        is_finite(col("value"))
    )
    counts_df = materialize(finite_df.groupBy("value").count())
    total_count, min_value, max_value = counts_df.agg(
        F.sum("count"), F.min("value"), F.max("value")
    ).first()
    return ValueCounts(counts_df, total_count or 0, min_value, max_value)


def choose_bin_width(value_counts: ValueCounts) -> Fraction:
    """Choose a bin width using Sturges' rule, rounded to 1, 2, 5 or 10 times a power of ten."""
    if value_counts.smallest == value_counts.largest:
        return Fraction(1)
    num_bins = (value_counts.size - 1).bit_length() + 1
    raw_width = (
        Fraction(value_counts.largest) - Fraction(value_counts.smallest)
    ) / num_bins
    magnitude = Fraction(10) ** (
        len(str(raw_width.numerator)) - len(str(raw_width.denominator))
    )
    if magnitude > raw_width:
        magnitude /= 10
    return next(
        magnitude * multiplier
        for threshold, multiplier in _NICE_WIDTH_MULTIPLIERS
        if raw_width / magnitude <= threshold
    )


def build_equal_width_histogram(
    value_counts: ValueCounts, width: Fraction | int | None = None
) -> DataFrame:
    """Build a histogram with edges at multiples of `width`, which is chosen automatically if omitted."""
    numerator, denominator = map(
        float,
        (choose_bin_width(value_counts) if width is None else width).as_integer_ratio(),
    )
    bin_offset, num_bins = 0, 0
    if value_counts.size:
        bin_offset = math.floor(value_counts.smallest * denominator / numerator)
        num_bins = max(
            1, math.ceil(value_counts.largest * denominator / numerator) - bin_offset
        )
    edges_df = value_counts.counts.sparkSession.range(num_bins).select(
        (col("id") + 1).cast("int").alias("bin"),
        ((col("id") + bin_offset) * numerator / denominator).alias("lower_edge"),
        ((col("id") + bin_offset + 1) * numerator / denominator).alias("upper_edge"),
    )
    return _count_per_bin(
        edges_df,
        value_counts,
        greatest(ceil(col("value") * denominator / numerator) - bin_offset, lit(1)),
    )


def build_histogram(
    df: DataFrame, column: str, breaks: Sequence[float] | None = None
) -> DataFrame:
    """Build a histogram with columns `bin`, `lower_edge`, `upper_edge` and `count`, including empty bins.

    Bins are right-closed, and the first also includes its lower edge. `breaks` are the edges in ascending
    order and must span the values. If omitted, equal-width bins are used.
    """
    value_counts = count_values(df, column)
    if breaks is None:
        return build_equal_width_histogram(value_counts)
    if (
        value_counts.size
        and not breaks[0] <= value_counts.smallest <= value_counts.largest <= breaks[-1]
    ):
        raise ValueError(
            f"the breaks do not span {column}, which runs from {value_counts.smallest} to {value_counts.largest}"
        )
    bins = [
        (bin_number, float(lower), float(upper))
        for bin_number, (lower, upper) in enumerate(pairwise(breaks), 1)
    ]
    edges_df = create_inline_table(
        df.sparkSession, bins, "bin int, lower_edge double, upper_edge double"
    )
    return _count_per_bin(
        edges_df,
        value_counts,
        first_match(
            (col("value") <= upper, bin_number) for bin_number, _, upper in bins
        ),
    )


def _count_per_bin(
    edges_df: DataFrame, value_counts: ValueCounts, bin_expr: Column
) -> DataFrame:
    bin_counts_df = value_counts.counts.groupBy(bin_expr.cast("int").alias("bin")).agg(
        F.sum("count").alias("count")
    )
    return edges_df.join(bin_counts_df, "bin", "left").fillna(0, subset=["count"])

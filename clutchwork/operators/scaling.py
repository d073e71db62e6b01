"""Predictor standardisation and categorical indexing for model inputs."""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    inline,
    isnull,
    lit,
    stddev_samp,
    struct,
    when,
)

from clutchwork.operators.ordered import with_window_measures, row_position
from clutchwork.session import materialize


def compute_column_scales(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the `mean` and sample standard `deviation` of each `variable`. A constant has a deviation of exactly 0."""

    def build_stats_struct(name: str) -> Column:
        stddev = when(F.min(name) == F.max(name), 0.0).otherwise(stddev_samp(name))
        return struct(
            lit(name).alias("variable"),
            avg(name).alias("mean"),
            stddev.alias("deviation"),
        )

    scales_df = df.groupBy(*group_cols).agg(
        array(*map(build_stats_struct, columns)).alias("scales")
    )
    return scales_df.select(*group_cols, inline("scales"))


def z_score(value: Column, mean: float | None, deviation: float | None) -> Column:
    """Return the z-score of `value`, or 0 for a constant variable."""
    return (value - float(mean)) / float(deviation) if deviation else lit(0.0)


def build_value_index(
    df: DataFrame, column: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct values of `column` with a consecutive 1-based `<column>_index`, ascending with nulls last."""
    distinct_df = materialize(df.select(*group_cols, column).distinct())
    return with_window_measures(
        distinct_df,
        group_cols,
        [isnull(column), column],
        {f"{column}_index": row_position()},
    )


class Moments(NamedTuple):
    """Sample size, means, standard deviations and correlation matrix of a set of variables.

    A constant variable has a standard deviation of 0 and a correlation of 0 with every variable.
    """

    size: int
    means: np.ndarray
    deviations: np.ndarray
    correlations: np.ndarray


def compute_moments(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> Moments:
    """Compute the moments of `columns`, which must be finite, using the `weight` column as a frequency weight.

    Uses two passes, because products of centred values avoid the catastrophic cancellation of raw sums.
    """
    row_weight = col(weight) if weight else lit(1)
    values = [col(name).cast("double") for name in columns]
    sample_size, sums, mins, maxs = df.agg(
        F.sum(row_weight),
        array(*(F.sum(value * row_weight) for value in values)),
        array(*map(F.min, values)),
        array(*map(F.max, values)),
    ).first()
    num_cols = len(columns)
    if not sample_size:
        return Moments(
            0, np.zeros(num_cols), np.zeros(num_cols), np.zeros((num_cols, num_cols))
        )
    means = np.array(sums) / sample_size
    ranges = np.subtract(maxs, mins)

    centred_df = df.withColumns(dict(zip(columns, map(z_score, values, means, ranges))))
    pairs = combinations_with_replacement(map(col, columns), 2)
    gram_matrix = np.zeros((num_cols, num_cols))
    gram_matrix[np.triu_indices(num_cols)] = centred_df.agg(
        *(F.sum(x * y * row_weight) for x, y in pairs)
    ).first()
    gram_matrix += np.triu(gram_matrix, 1).T
    norms = np.sqrt(np.diag(gram_matrix))
    divisors = np.where(norms > 0, norms, 1.0)
    stddevs = ranges * norms / np.sqrt(max(sample_size - 1, 1))
    return Moments(
        sample_size,
        means,
        stddevs,
        np.clip(gram_matrix / np.outer(divisors, divisors), -1, 1),
    )

"""Nonparametric confidence intervals and tests. Random seeds are derived from the data, so results are reproducible."""

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_get,
    col,
    count,
    explode,
    lit,
    sequence,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

_RESAMPLE_BATCH_SIZE = 4000
_MAX_RESAMPLES = 200_000
# Maximum Monte Carlo error of the interval bounds, as a fraction of the interval width.
_BLUR_OF_BOUNDS = 0.08

_SIGNS_PER_HASH = 32
_TIE_TOLERANCE = 1e-12


def bootstrap_daily_survival(
    outcomes_df: DataFrame,
    group_cols: Sequence[str],
    min_histories: int = 100,
    min_losses: int = 10,
) -> DataFrame:
    """Estimate daily survival per group with a 95% percentile interval, which is null for groups with too little data.

    Histories with the same exposure and outcome are interchangeable, so each resample is one multinomial draw
    over their counts. A task receives only those counts: at most two per day of exposure. `resamples` is the number
    of resamples drawn, and `converged` is false if the limit was reached before the bounds converged.
    """

    def bootstrap_interval(
        seed: int, counts: np.ndarray, days: np.ndarray, failed: np.ndarray
    ) -> tuple:
        """Resample until both bounds converge. A few very long histories can slow convergence in the tails."""
        rng = np.random.default_rng(seed)
        survival_rates = np.empty(0)
        quantiles = np.array([0.025, 0.975])
        while True:
            draws = (
                rng.multinomial(counts.sum(), counts / counts.sum())
                for _ in range(_RESAMPLE_BATCH_SIZE)
            )
            survival_rates = np.append(
                survival_rates, [1 - (draw @ failed) / (draw @ days) for draw in draws]
            )
            margin = 3 * np.sqrt(quantiles * (1 - quantiles) / len(survival_rates))
            lower, bounds, upper = np.quantile(
                survival_rates, [quantiles - margin, quantiles, quantiles + margin]
            )
            converged = max(upper - lower) <= _BLUR_OF_BOUNDS * np.ptp(bounds)
            if converged or len(survival_rates) >= _MAX_RESAMPLES:
                return *bounds, len(survival_rates), converged

    def estimate_survival(key: tuple, counts_pdf: pd.DataFrame) -> pd.DataFrame:
        counts_pdf = counts_pdf.sort_values(["exposure", "failed"])
        counts, days, failed = (
            counts_pdf[name].to_numpy("int64")
            for name in ("count", "exposure", "failed")
        )
        num_histories = counts.sum()
        num_losses = counts @ failed
        interval = (None, None, 0, True)
        if num_histories >= min_histories and num_losses >= min_losses:
            interval = bootstrap_interval(
                zlib.crc32(repr(key).encode()), counts, days, failed
            )
        return pd.DataFrame(
            [
                (
                    *key,
                    num_histories,
                    num_losses,
                    1 - num_losses / (counts @ days),
                    *interval,
                )
            ]
        )

    metrics_ddl = (
        "histories long, losses long, daily_survival double, lower_bound double, upper_bound double, "
        "resamples long, converged boolean"
    )
    schema = StructType(
        [*outcomes_df.select(*group_cols).schema, *StructType.fromDDL(metrics_ddl)]
    )
    counts_df = (
        outcomes_df.where(col("exposure") > 0)
        .groupBy(*group_cols, "exposure", "failed")
        .count()
    )
    return counts_df.groupBy(*group_cols).applyInPandas(estimate_survival, schema)


def sign_flip_test(
    df: DataFrame,
    group_col: str,
    unit_col: str,
    effect_col: str,
    num_draws: int = 16384,
) -> DataFrame:
    """Run a sign-flip permutation test per group, returning `units`, `mean_effect` and the two-sided `p_value`.

    Each hash of a unit supplies its sign for 32 draws, and every draw is a partially aggregated sum, so the
    shuffle size depends on the number of draws rather than the number of units.
    """
    num_blocks = max(1, num_draws // _SIGNS_PER_HASH)
    effect = col(effect_col)

    def sum_signed_effects(bit: int) -> Column:
        return F.sum(when(bit_get("signs", lit(bit)) == 1, effect).otherwise(-effect))

    totals_df = (
        df.withColumn("block", explode(sequence(lit(1), lit(num_blocks))))
        .withColumn("signs", xxhash64(group_col, unit_col, "block"))
        .groupBy(group_col, "block")
        .agg(
            count("*").alias("units"),
            avg(effect).alias("mean_effect"),
            array(*map(sum_signed_effects, range(_SIGNS_PER_HASH))).alias("totals"),
        )
    )
    threshold = F.abs("mean_effect") - _TIE_TOLERANCE
    extreme_totals = F.filter(
        "totals", lambda total: F.abs(total) / col("units") >= threshold
    )
    # Count the observed signs as one extra draw so the p-value is never 0.
    p_value = (F.sum("as_extreme") + 1) / (num_blocks * _SIGNS_PER_HASH + 1)
    return (
        totals_df.withColumn("as_extreme", size(extreme_totals))
        .groupBy(group_col)
        .agg(
            F.max("units").alias("units"),
            F.max("mean_effect").alias("mean_effect"),
            p_value.alias("p_value"),
        )
    )

"""Smoothed estimates of nest predation by site and year, less noisy than the raw rates."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from clutchwork.dataset import StudyData
from clutchwork.models.cells import Cells, held_cells
from clutchwork.models.likelihoods import ColumnArrays, Derivatives, gamma_poisson
from clutchwork.models.newton import OptimisationResult, maximise, maximise_hessian_free
from clutchwork.models.reports import (
    resolve_model_folder,
    save_convergence_report,
    save_report,
)
from clutchwork.operators.joins import lookup_join
from clutchwork.session import materialize
from clutchwork.sources.sinks import write_parquet
from clutchwork.storage import join_path
from clutchwork.study import DEFAULT_STUDY, Study

_SHAPE_RANGE = (0.01, 1000.0)
_TOLERANCE = 1e-10
# Each year's expected predation total must match the observed total within this relative tolerance.
_MARGIN_TOLERANCE = 1e-8
_EMPTY_FIT_RESULT = OptimisationResult(
    np.zeros(0), objective=0.0, passes=0, converged=True
)


def site_year_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Estimate expected predations, modelling the rate as a time-invariant site factor times a year factor.

    Given the year factors, each site's factor has a closed form, so only the year factors are optimised.
    Both sets of factors are saved.
    """
    folder = resolve_model_folder(spark, output_dir, "site_year_effects")
    observed_df = materialize(StudyData(spark, data_dir, study).nest_predation())
    year_totals = (
        observed_df.groupBy("year")
        .agg(F.sum("predations"), F.sum("exposure_days"))
        .collect()
    )
    years, predations, days = (
        np.array([row for row in sorted(year_totals) if row[1]], int).reshape(-1, 3).T
    )
    optimum = _EMPTY_FIT_RESULT
    if len(years):
        with held_cells(
            observed_df.filter(col("year").isin(years.tolist())),
            by_site=True,
            split_heavy=False,
        ) as cells:
            optimum = _fit_year_factors(
                cells, years, predations, np.log(predations / days)
            )
    save_convergence_report(spark, {"year_factors": optimum}, folder)

    year_factors = {row.year: 0.0 for row in year_totals} | dict(
        zip(years.tolist(), np.exp(optimum.estimates))
    )
    year_factors_df = save_report(
        spark,
        year_factors.items(),
        "year int, year_factor double",
        join_path(folder, "year_factors"),
    )
    weighted_df = lookup_join(
        observed_df, year_factors_df, ["year"], spread_by="site"
    ).withColumn("weighted_days", col("exposure_days") * col("year_factor"))
    site_factor = coalesce(
        try_divide(F.sum("predations"), F.sum("weighted_days")), lit(0.0)
    )
    site_factors_df = write_parquet(
        weighted_df.groupBy("site").agg(site_factor.alias("site_factor")),
        join_path(folder, "site_factors"),
    )
    expected = col("weighted_days") * col("site_factor")
    return weighted_df.join(site_factors_df, "site").select(
        *observed_df.columns, expected.alias("expected")
    )


def site_shrunk_predation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Shrink predation rates towards the overall rate, more strongly for site-years with fewer exposure days.

    Uses empirical Bayes: the rates share one gamma prior, whose mean and shape are estimated from all site-years.
    """
    folder = resolve_model_folder(spark, output_dir, "site_shrunk_predation")
    observed_df = materialize(StudyData(spark, data_dir, study).nest_predation())
    predations = col("predations")
    days = col("exposure_days")
    crude_rate = observed_df.agg(F.sum(predations) / F.sum(days)).first()[0]
    optimum = _EMPTY_FIT_RESULT
    mean = 0.0
    shrunk_rate = lit(0.0)
    if crude_rate:
        frequency_df = observed_df.groupBy(
            predations.alias("count"), days.alias("days")
        ).agg(count("*").alias("weight"))
        with held_cells(frequency_df) as cells:
            optimum = _fit_rate_distribution(cells, crude_rate)
        mean, shape = np.exp(optimum.estimates).tolist()
        shrunk_rate = (shape + predations) / (shape / mean + days)
    save_convergence_report(spark, {"rate_distribution": optimum}, folder)
    return observed_df.withColumns(
        {
            "raw_rate": predations / days,
            "overall_rate": lit(mean),
            "shrunk_rate": shrunk_rate,
        }
    )


def _fit_year_factors(
    cells: Cells, years: np.ndarray, predations: np.ndarray, start: np.ndarray
) -> OptimisationResult:
    """Fit the log year factors by maximum likelihood, conditional on each site's total predations."""

    def sum_by_year(batch: ColumnArrays, values: np.ndarray) -> np.ndarray:
        return np.bincount(np.searchsorted(years, batch["year"]), values, len(years))

    def sum_over_site(batch: ColumnArrays, values: np.ndarray) -> np.ndarray:
        return np.bincount(batch["site_number"], values)[batch["site_number"]]

    def compute_site_shares(batch: ColumnArrays, log_factors: np.ndarray) -> np.ndarray:
        weighted_days = batch["exposure_days"] * np.exp(
            log_factors[np.searchsorted(years, batch["year"])]
        )
        return weighted_days / sum_over_site(batch, weighted_days)

    def evaluate(log_factors: np.ndarray) -> Derivatives:
        def aggregate_batch(batch: ColumnArrays) -> dict[str, np.ndarray]:
            shares = compute_site_shares(batch, log_factors)
            observed = batch["predations"]
            return {
                "value": observed @ np.log(shares),
                "expected": sum_by_year(batch, shares * sum_over_site(batch, observed)),
            }

        sums = cells.total(aggregate_batch)
        return Derivatives(
            sums["value"], predations - sums["expected"], sums["expected"]
        )

    def apply_curvature(log_factors: np.ndarray, direction: np.ndarray) -> np.ndarray:
        def aggregate_batch(batch: ColumnArrays) -> dict[str, np.ndarray]:
            shares = compute_site_shares(batch, log_factors)
            row_direction = direction[np.searchsorted(years, batch["year"])]
            expected = shares * sum_over_site(batch, batch["predations"])
            return {
                "bent": sum_by_year(
                    batch,
                    expected
                    * (row_direction - sum_over_site(batch, shares * row_direction)),
                )
            }

        return cells.total(aggregate_batch)["bent"]

    return maximise_hessian_free(
        evaluate, apply_curvature, start - start.mean(), _MARGIN_TOLERANCE * predations
    )


def _fit_rate_distribution(cells: Cells, crude_rate: float) -> OptimisationResult:
    """Fit the gamma prior's log mean and log shape by maximum marginal likelihood."""

    def evaluate(parameters: np.ndarray) -> Derivatives:
        def aggregate_batch(batch: ColumnArrays) -> dict[str, np.ndarray]:
            cell_derivatives = gamma_poisson(
                np.tile(parameters, (len(batch["weight"]), 1)), batch
            )
            return {
                name: np.tensordot(batch["weight"], values, 1)
                for name, values in cell_derivatives._asdict().items()
            }

        return Derivatives(**cells.total(aggregate_batch))

    min_log_shape, max_log_shape = map(math.log, _SHAPE_RANGE)
    start = np.array([math.log(crude_rate), 0.0])
    return maximise(
        evaluate,
        start,
        np.array([-np.inf, min_log_shape]),
        np.array([np.inf, max_log_shape]),
        _TOLERANCE,
    )

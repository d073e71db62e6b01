"""Hierarchical Bayesian models of survival and fledging."""

from collections.abc import Callable, Mapping
from functools import partial, reduce
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from clutchwork.dataset import StudyData
from clutchwork.models.cells import Cells, held_cells
from clutchwork.models.designs import (
    aggregate_to_cells,
    aggregate_to_cells_by,
    prepare_model_broods,
    prepare_model_intervals,
)
from clutchwork.models.fits import FLEDGING_MODEL, LOSS_BY_CAUSE_MODEL
from clutchwork.models.hierarchy import SITE_EFFECT, Posterior, fit_hierarchical_model
from clutchwork.models.regression import RegressionSpec
from clutchwork.models.reports import resolve_model_folder, save_convergence_report
from clutchwork.session import materialize, run_concurrently
from clutchwork.sources.inline import create_inline_table
from clutchwork.sources.sinks import write_parquet
from clutchwork.storage import join_path
from clutchwork.study import DEFAULT_STUDY, SITE_YEAR, STAGES, Study

Z_95 = NormalDist().inv_cdf(0.975)

_NUM_DRAWS = 2000
_PARAMETER_SCHEMA = "model string, predictor string, kind string, term string"
_SUMMARY_STATS_SCHEMA = (
    "mean double, sd double, lower double, median double, upper double"
)


def survival_posterior(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Estimate the posterior of daily competing risks, with site and year effects for each stage and cause of loss.

    Returns the mean, standard deviation, median and 95% credible interval of every parameter, on the scale of
    log-odds against survival. Draws are saved for all parameters except the site effects. Missing climate values
    are treated as typical conditions.
    """
    intervals = prepare_model_intervals(StudyData(spark, data_dir, study), climate=True)
    cells_by_stage = aggregate_to_cells_by(
        intervals,
        "stage",
        STAGES,
        LOSS_BY_CAUSE_MODEL.terms,
        [*SITE_YEAR, "days", "cause"],
    )
    folder = resolve_model_folder(spark, output_dir, "survival_posterior")
    summary = _fit_and_summarise(spark, cells_by_stage, LOSS_BY_CAUSE_MODEL, folder)
    return write_parquet(
        summary.withColumnsRenamed({"model": "stage", "predictor": "cause"}),
        join_path(folder, "summary"),
    )


def brood_posterior(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Estimate the posterior of a zero-one-inflated beta regression of the proportion fledged, with site and year effects.

    Returns the mean, standard deviation, median and 95% credible interval of every parameter of the four
    components. Draws are saved for all parameters except the site effects.
    """
    cells = aggregate_to_cells(
        prepare_model_broods(StudyData(spark, data_dir, study)),
        FLEDGING_MODEL.terms,
        [*SITE_YEAR, "proportion"],
    )
    folder = resolve_model_folder(spark, output_dir, "brood_posterior")
    summary = _fit_and_summarise(spark, {"broods": cells}, FLEDGING_MODEL, folder)
    return write_parquet(
        summary.drop("model").withColumnRenamed("predictor", "component"),
        join_path(folder, "summary"),
    )


def fit_models_concurrently(
    spark: SparkSession,
    parts: Mapping[str, DataFrame],
    model: RegressionSpec,
    describe: Callable[[Posterior, Cells], DataFrame],
    drifting: bool = False,
) -> tuple[dict[str, Posterior], DataFrame]:
    """Fit `model` to each named DataFrame of cells.

    Returns the posteriors by name and the union of the `describe` outputs, with each name in the `model` column.
    """

    def fit(name: str) -> tuple[Posterior, DataFrame]:
        with held_cells(parts[name], by_site=True, split_heavy=not drifting) as cells:
            posterior = fit_hierarchical_model(cells, model, drifting)
            return posterior, materialize(describe(posterior, cells)).withColumn(
                "model", lit(name)
            )

    posteriors, summary_dfs = zip(
        *run_concurrently(spark, *(partial(fit, name) for name in parts))
    )
    return dict(zip(parts, posteriors)), reduce(DataFrame.union, summary_dfs)


def save_posterior_draws(
    spark: SparkSession, posteriors: Mapping[str, Posterior], folder: str
) -> DataFrame:
    """Save the convergence report and draws of the shared parameters, and return summary statistics of the draws."""
    save_convergence_report(spark, posteriors, folder)
    draws = [
        (model, *name, values)
        for seed, (model, posterior) in enumerate(posteriors.items())
        for name, values in posterior.draw(_NUM_DRAWS, seed).items()
    ]
    draws_df = create_inline_table(
        spark, draws, f"{_PARAMETER_SCHEMA}, draws array<double>"
    )
    write_parquet(
        draws_df.select("*", posexplode("draws").alias("draw", "value")).drop("draws"),
        join_path(folder, "draws"),
    )
    summary_rows = [
        (
            *name,
            values.mean(),
            values.std(ddof=1),
            *np.quantile(values, [0.025, 0.5, 0.975]),
        )
        for *name, values in draws
    ]
    return create_inline_table(
        spark, summary_rows, f"{_PARAMETER_SCHEMA}, {_SUMMARY_STATS_SCHEMA}"
    )


def _fit_and_summarise(
    spark: SparkSession,
    parts: Mapping[str, DataFrame],
    model: RegressionSpec,
    folder: str,
) -> DataFrame:
    posteriors, site_effects_df = fit_models_concurrently(
        spark, parts, model, Posterior.site_effects
    )
    mean, margin = col("mean"), Z_95 * col("sd")
    site_summary_df = site_effects_df.withColumnRenamed("site", "term").withColumns(
        {
            "kind": lit(SITE_EFFECT),
            "lower": mean - margin,
            "median": mean,
            "upper": mean + margin,
        }
    )
    return save_posterior_draws(spark, posteriors, folder).unionByName(site_summary_df)

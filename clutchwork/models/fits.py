"""Regressions of survival, fledging and abundance on treatments, with a unit ridge penalty.

Each job saves a convergence report and its coefficients for later scoring.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from clutchwork.dataset import StudyData
from clutchwork.functions.values import is_measured
from clutchwork.models.cells import held_cells
from clutchwork.models.designs import (
    aggregate_to_cells,
    aggregate_to_cells_by,
    prepare_model_broods,
    prepare_model_intervals,
)
from clutchwork.models.likelihoods import (
    competing_losses,
    inflated_beta,
    poisson_counts,
)
from clutchwork.models.regression import RegressionFit, RegressionSpec, fit_ridge
from clutchwork.models.reports import (
    resolve_model_folder,
    save_convergence_report,
    save_report,
)
from clutchwork.plans.model_inputs import abundance_panel
from clutchwork.session import run_concurrently
from clutchwork.storage import join_path
from clutchwork.study import DEFAULT_STUDY, LOSS_FLAGS, STAGES, TREATMENTS, Study

ANY_LOSS_MODEL = RegressionSpec(
    competing_losses,
    ("loss",),
    ("intercept", *TREATMENTS, "plover", "inside", "season"),
    {"intercept": -4.0},
)
LOSS_BY_CAUSE_MODEL = RegressionSpec(
    competing_losses,
    tuple(LOSS_FLAGS),
    ("intercept", *TREATMENTS, "plover", "season", "rain", "heat"),
    {"intercept": -5.5},
)
FLEDGING_MODEL = RegressionSpec(
    inflated_beta,
    ("boundary", "one", "mean", "precision"),
    ("intercept", *TREATMENTS, "plover", "season"),
    constant=1,
)
NEST_COUNT_MODEL = RegressionSpec(
    poisson_counts,
    ("nests",),
    ("intercept", "previous", *TREATMENTS),
    {"previous": 1.0},
)
FATE_COEFFICIENTS_SCHEMA = "stage string, cause string, term string, estimate double, intervals long, objective double"


def logistic_exposure_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Fit the log-odds of daily survival per stage as a function of treatments, species, technique and season."""
    fits = _fit_stages(
        prepare_model_intervals(StudyData(spark, data_dir, study), by_cause=False),
        ANY_LOSS_MODEL,
    )
    # Negate the log-odds of loss to get the log-odds of survival.
    rows = [
        (stage, term, -estimate, fit.observations, fit.objective)
        for stage, fit in fits.items()
        for _, term, estimate in ANY_LOSS_MODEL.labelled(fit.coefficients)
    ]
    schema = (
        "stage string, term string, estimate double, intervals long, objective double"
    )
    return _save_fit_reports(
        spark,
        resolve_model_folder(spark, output_dir, "logistic_exposure_fit"),
        fits,
        rows,
        schema,
    )


def multinomial_fate_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Fit the daily risks of the five competing causes of loss, using the intervals that have climate data."""
    intervals = intervals_with_climate(StudyData(spark, data_dir, study))
    return fit_fate_model(
        intervals, resolve_model_folder(spark, output_dir, "multinomial_fate_fit")
    )


def intervals_with_climate(data: StudyData) -> DataFrame:
    """Return the intervals with measured precipitation and temperature, used to fit the competing-risk model."""
    return prepare_model_intervals(data, climate=True).filter(
        is_measured(col("ppt")) & is_measured(col("tmax"))
    )


def fit_fate_model(intervals: DataFrame, folder: str) -> DataFrame:
    """Fit the competing-risk model to each stage, and save it in `folder`."""
    fits = _fit_stages(intervals, LOSS_BY_CAUSE_MODEL)
    rows = [
        (stage, *coefficient, fit.observations, fit.objective)
        for stage, fit in fits.items()
        for coefficient in LOSS_BY_CAUSE_MODEL.labelled(fit.coefficients)
    ]
    return _save_fit_reports(
        intervals.sparkSession, folder, fits, rows, FATE_COEFFICIENTS_SCHEMA
    )


def brood_inflated_beta_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Fit a zero-one-inflated beta regression of the fledged proportion on treatments, species and season."""
    broods = prepare_model_broods(StudyData(spark, data_dir, study))
    fit = _fit(
        aggregate_to_cells(broods, FLEDGING_MODEL.terms, ["proportion"]), FLEDGING_MODEL
    )
    rows = [
        (*coefficient, fit.observations, fit.objective)
        for coefficient in FLEDGING_MODEL.labelled(fit.coefficients)
    ]
    schema = (
        "component string, term string, estimate double, broods long, objective double"
    )
    return _save_fit_reports(
        spark,
        resolve_model_folder(spark, output_dir, "brood_inflated_beta_fit"),
        {"broods": fit},
        rows,
        schema,
    )


def abundance_dynamics_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Fit a Poisson regression, per species, of a site's nest count on the previous year's count and treatments."""
    panel = abundance_panel(spark, data_dir, study).filter(isnotnull("previous_nests"))
    counts = panel.withColumns({"count": col("nests"), "offset": lit(0.0)})
    cells_by_species = aggregate_to_cells_by(
        counts,
        "species",
        study.fledging_days,
        NEST_COUNT_MODEL.terms,
        ["count", "offset"],
    )
    fits = _fit_concurrently(spark, cells_by_species, NEST_COUNT_MODEL)
    rows = [
        (species, term, estimate, fit.observations, fit.objective)
        for species, fit in fits.items()
        for _, term, estimate in NEST_COUNT_MODEL.labelled(fit.coefficients)
    ]
    schema = "species string, term string, estimate double, site_years long, objective double"
    return _save_fit_reports(
        spark,
        resolve_model_folder(spark, output_dir, "abundance_dynamics_fit"),
        fits,
        rows,
        schema,
    )


def _fit(rows: DataFrame, model: RegressionSpec) -> RegressionFit:
    with held_cells(rows) as cells:
        return fit_ridge(cells, model)


def _fit_concurrently(
    spark: SparkSession, parts: Mapping[str, DataFrame], model: RegressionSpec
) -> dict[str, RegressionFit]:
    return dict(
        zip(
            parts,
            run_concurrently(
                spark, *(partial(_fit, cells, model) for cells in parts.values())
            ),
        )
    )


def _fit_stages(
    intervals: DataFrame, model: RegressionSpec
) -> dict[str, RegressionFit]:
    """Fit `model` to each stage, omitting stages with no intervals from the result."""
    cells_by_stage = aggregate_to_cells_by(
        intervals, "stage", STAGES, model.terms, ["days", "cause"]
    )
    return {
        stage: fit
        for stage, fit in _fit_concurrently(
            intervals.sparkSession, cells_by_stage, model
        ).items()
        if fit.observations
    }


def _save_fit_reports(
    spark: SparkSession,
    folder: str,
    fits: Mapping[str, RegressionFit],
    rows: list[tuple],
    schema: str,
) -> DataFrame:
    save_convergence_report(spark, fits, folder)
    return save_report(spark, rows, schema, join_path(folder, "coefficients"))

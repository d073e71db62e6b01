"""Predictor selection for the competing-risk model, using cross-validation grouped by year.

Each candidate is fitted once per fold. The fits are optimised as a batch, so one pass over the data advances all of
them by a step and the whole comparison takes about as many passes as two single fits.
"""

import math
from collections.abc import Mapping
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod

from clutchwork.dataset import StudyData
from clutchwork.functions.values import all_of, is_measured
from clutchwork.models.cells import Cells, held_cells
from clutchwork.models.designs import aggregate_to_cells_by, prepare_model_intervals
from clutchwork.models.fits import LOSS_BY_CAUSE_MODEL
from clutchwork.models.likelihoods import ColumnArrays, Derivatives
from clutchwork.models.newton import OptimisationResult, maximise_batched
from clutchwork.models.regression import apply_l2_penalty
from clutchwork.models.reports import (
    resolve_model_folder,
    save_convergence_report,
    save_report,
)
from clutchwork.session import run_concurrently
from clutchwork.storage import join_path
from clutchwork.study import CLIMATE, DEFAULT_STUDY, STAGES, TREATMENTS, Study

_NUM_FOLDS = 5
_BASELINE_TERMS = ("intercept", "plover", "season")
CANDIDATE_TERMS = {
    "baseline": _BASELINE_TERMS,
    "treatments": (*_BASELINE_TERMS, *TREATMENTS),
    **{name: (*_BASELINE_TERMS, *TREATMENTS, name) for name in CLIMATE},
}

# (candidate name, held-out fold)
_CandidateFold = tuple[str, int]


def fate_model_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Rank the candidate sets of terms by held-out log loss within each stage, best first.

    The baseline uses species and season. The next candidate adds the treatments, and each remaining candidate adds one
    standardised climate variable to that. All are evaluated on the intervals with complete climate data, and each
    interval is scored by the fit that holds out its fold (year modulo 5). A convergence report is also saved.
    """
    folder = resolve_model_folder(spark, output_dir, "fate_model_selection")
    terms = (*CANDIDATE_TERMS["treatments"], *CLIMATE)
    intervals = prepare_model_intervals(StudyData(spark, data_dir, study), climate=True)
    complete_intervals = intervals.filter(
        all_of(is_measured(col(name)) for name in CLIMATE)
    )
    with_folds = complete_intervals.withColumn("fold", pmod("year", lit(_NUM_FOLDS)))
    cells_by_stage = aggregate_to_cells_by(
        with_folds, "stage", STAGES, terms, ["fold", "days", "cause"]
    )
    results = run_concurrently(
        spark, *(partial(_cross_validate, cells) for cells in cells_by_stage.values())
    )

    rows, fits_by_label = [], {}
    for stage, (count, losses, fits) in zip(cells_by_stage, results):
        ranked = sorted((loss, candidate) for candidate, loss in losses.items())
        rows += [
            (stage, candidate, count, loss, rank)
            for rank, (loss, candidate) in enumerate(ranked, 1)
        ]
        fits_by_label |= {
            f"{stage} {candidate} without fold {fold}": fit
            for (candidate, fold), fit in fits.items()
        }
    save_convergence_report(spark, fits_by_label, folder)
    schema = (
        "stage string, candidate string, intervals long, log_loss double, place int"
    )
    return save_report(spark, rows, schema, join_path(folder, "candidates"))


def _cross_validate(
    rows: DataFrame,
) -> tuple[int, dict[str, float], dict[_CandidateFold, OptimisationResult]]:
    """Cross-validate one stage and return its interval count, each candidate's log loss and the per-fold fits."""
    fold_sizes = dict(rows.groupBy("fold").agg(F.sum("observations")).collect())
    if not (count := sum(fold_sizes.values())):
        return 0, {}, {}
    with held_cells(_standardise_climate(rows, count)) as cells:

        def fit_candidates(
            starts: Mapping[_CandidateFold, np.ndarray],
        ) -> dict[_CandidateFold, OptimisationResult]:
            def evaluate(
                coefficients: Mapping[_CandidateFold, np.ndarray],
            ) -> dict[_CandidateFold, Derivatives]:
                likelihoods = _compute_fold_likelihoods(
                    cells, coefficients, held_out=False
                )
                return {
                    key: apply_l2_penalty(likelihoods[key], coefs)
                    for key, coefs in coefficients.items()
                }

            return maximise_batched(
                evaluate,
                {
                    key: _resize_coefficients(start, key[0])
                    for key, start in starts.items()
                },
            )

        initial_intercepts = np.full(
            len(LOSS_BY_CAUSE_MODEL.predictors), LOSS_BY_CAUSE_MODEL.start["intercept"]
        )
        fits = fit_candidates(
            {("treatments", fold): initial_intercepts for fold in fold_sizes}
        )
        remaining = (
            (candidate, fold)
            for candidate in CANDIDATE_TERMS
            for fold in fold_sizes
            if candidate != "treatments"
        )
        fits |= fit_candidates(
            {
                (candidate, fold): fits["treatments", fold].estimates
                for candidate, fold in remaining
            }
        )
        scores = _compute_fold_likelihoods(
            cells, {key: fit.estimates for key, fit in fits.items()}, held_out=True
        )
    return (
        count,
        {
            name: -sum(float(scores[name, fold].value) for fold in fold_sizes) / count
            for name in CANDIDATE_TERMS
        },
        fits,
    )


def _standardise_climate(cells: DataFrame, count: int) -> DataFrame:
    """Z-score each climate column using its mean and sample standard deviation over intervals; constants become 0."""

    def weighted_sums(columns: Mapping[str, Column]) -> dict[str, float]:
        aggregates = (
            F.sum(value * col("observations")).alias(name)
            for name, value in columns.items()
        )
        return cells.agg(*aggregates).first().asDict()

    bounds = (
        cells.agg(*(array(F.min(name), F.max(name)).alias(name) for name in CLIMATE))
        .first()
        .asDict()
    )
    # Scale by the largest magnitude first so that squaring extreme values cannot overflow.
    scaled = {
        name: col(name) / max(-low, high) * float(low < high)
        for name, (low, high) in bounds.items()
    }
    centred = {
        name: scaled[name] - total / count
        for name, total in weighted_sums(scaled).items()
    }
    sums_of_squares = weighted_sums({name: value**2 for name, value in centred.items()})
    stddevs = {
        name: math.sqrt(total / (count - 1)) if total else 1.0
        for name, total in sums_of_squares.items()
    }
    return cells.withColumns({name: centred[name] / stddevs[name] for name in CLIMATE})


def _resize_coefficients(coefficients: np.ndarray, candidate: str) -> np.ndarray:
    """Zero-pad or truncate coefficients to warm-start `candidate`. One term list must be a prefix of the other."""
    by_cause = coefficients.reshape(len(LOSS_BY_CAUSE_MODEL.predictors), -1)
    num_terms = len(CANDIDATE_TERMS[candidate])
    return np.pad(by_cause, ((0, 0), (0, num_terms)))[:, :num_terms].ravel()


def _compute_fold_likelihoods(
    cells: Cells, coefficients: Mapping[_CandidateFold, np.ndarray], held_out: bool
) -> dict[_CandidateFold, Derivatives]:
    """Compute each fit's log-likelihood and derivatives on its held-out fold or its training folds, in one pass."""
    models = {
        candidate: replace(LOSS_BY_CAUSE_MODEL, terms=terms)
        for candidate, terms in CANDIDATE_TERMS.items()
    }

    def evaluate_batch(batch: ColumnArrays) -> dict[str, np.ndarray]:
        masks = {fold: (batch["fold"] == fold) == held_out for _, fold in coefficients}
        subsets = {
            fold: {name: column[mask] for name, column in batch.items()}
            for fold, mask in masks.items()
        }
        return {
            f"{candidate} {fold} {name}": value
            for (candidate, fold), coefs in coefficients.items()
            for name, value in models[candidate]
            .summed(coefs, subsets[fold])
            ._asdict()
            .items()
        }

    sums = cells.total(evaluate_batch)
    return {
        (candidate, fold): Derivatives(
            *(sums[f"{candidate} {fold} {name}"] for name in Derivatives._fields)
        )
        for candidate, fold in coefficients
    }

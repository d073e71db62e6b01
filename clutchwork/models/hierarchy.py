"""Bayesian regressions with site and year effects, fitted with a nested Laplace approximation.

MCMC would need thousands of passes over the data; this takes ten or twenty. The site effects, whose number
grows with the data, are marginalised out on the executors and never collected to the driver. The coefficients
and all year effects share one joint posterior, whose size depends on the number of years, not the row count.

Priors: coefficients are normal with mean 0 and standard deviation 5. Site and year effects are normal with
mean 0, and their log standard deviations are normal with mean log 0.3 and standard deviation 1.
"""

import math
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from clutchwork.models.cells import Cells
from clutchwork.models.newton import newton_step
from clutchwork.models.regression import RegressionSpec, fit_ridge
from clutchwork.models.site_effects import (
    CellBatch,
    Effects,
    Shared,
    SiteEffects,
    SiteAggregates,
    compute_batch_derivatives,
    summarise_site_groups,
    compute_hyperparameter_derivatives,
)
from clutchwork.sources.inline import create_inline_table

COEFFICIENT = "coefficient"
YEAR_EFFECT = "year_effect"
SITE_EFFECT = "site_effect"
SPREAD = "spread"

COEFFICIENT_PRIOR_SD = 5.0
LOG_SD_PRIOR_MEAN = math.log(0.3)
_AUTOCORRELATION_PRIOR_MEAN = math.atanh(0.5)

_MAX_PASSES = 60
_YEAR_SPREAD_STEPS = 25
_MIN_RELAXATION_FACTOR = 0.1
# The fit has converged when every step is within this fraction of a posterior standard deviation, or is negligible.
_SETTLED = 0.05
_STEP_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Posterior:
    """Posterior mode and covariance of the shared parameters, with standard deviations on the log scale."""

    shared: Shared
    split: Effects
    sites: int
    site_spread_covariance: np.ndarray
    year_spread: np.ndarray
    year_spread_covariance: np.ndarray
    passes: int
    converged: bool

    def coefficient(self, term: str) -> tuple[float, float]:
        """Return the mean and standard deviation of a term's coefficient in the first predictor."""
        index = self.shared.model.terms.index(term)
        return float(self.shared.coefficients[0, index]), math.sqrt(
            self.shared.covariance[index, index]
        )

    def draw(self, count: int, seed: int = 0) -> dict[tuple[str, str, str], np.ndarray]:
        """Sample the shared parameters, keyed by predictor, kind and term.

        Coefficients and year effects are sampled jointly; the hyperparameters are sampled separately.
        """
        shared = self.shared
        model = self.shared.model
        rng = np.random.default_rng(seed)

        def sample_normal(mean: np.ndarray, covariance: np.ndarray) -> np.ndarray:
            return mean[:, None] + np.linalg.cholesky(covariance) @ rng.standard_normal(
                (len(mean), count)
            )

        columns = [(COEFFICIENT, term) for term in model.terms] + [
            (YEAR_EFFECT, str(year)) for year in shared.years
        ]
        estimated = model.estimated(len(columns))
        names = [
            (model.predictors[row], *columns[column])
            for row, column in np.argwhere(estimated)
        ]
        free_mask = estimated.ravel()
        draws = dict(
            zip(
                names,
                sample_normal(
                    shared.coefficients[estimated],
                    shared.covariance[np.ix_(free_mask, free_mask)],
                ),
            )
        )

        sd_posteriors = {
            "site_sd": (shared.site_spread, self.site_spread_covariance, self.sites),
            "year_sd": (
                self.year_spread,
                self.year_spread_covariance,
                len(shared.years),
            ),
        }
        for index, predictor in enumerate(model.predictors[: model.varying]):
            for name, (modes, covariance, num_groups) in sd_posteriors.items():
                values, probabilities = _compute_sd_posterior_grid(
                    modes[index], covariance[index, index], num_groups
                )
                draws[predictor, SPREAD, name] = rng.choice(
                    values, count, p=probabilities
                )
        if shared.drifting:
            _, log_drift_sd, atanh_autocorrelation = sample_normal(
                shared.site_spread, self.site_spread_covariance
            )
            draws[model.predictors[0], SPREAD, "drift_sd"] = np.exp(log_drift_sd)
            draws[model.predictors[0], SPREAD, "persistence"] = np.tanh(
                atanh_autocorrelation
            )
        return draws

    def site_effects(self, cells: Cells) -> DataFrame:
        """Return the posterior `mean` and `sd` of each site's effect on each predictor."""
        shared = self.shared
        schema = "site string, predictor string, mean double, sd double"
        unsplit_df = cells.map(
            lambda batch: summarise_site_groups(shared, batch, CellBatch.by_site),
            schema,
        )
        if not cells.split_sites:
            return unsplit_df
        split_summary = _compute_marginal_derivatives(cells, shared, self.split)[
            1
        ].by_site(np.array(cells.split_sites, object))
        return unsplit_df.union(
            create_inline_table(
                cells.spark,
                zip(*(column.tolist() for column in split_summary.values())),
                schema,
            )
        )

    def fitted(self, cells: Cells) -> DataFrame:
        """Return the site, year and posterior `mean` and `sd` of the single predictor for each cell of unsplit sites.

        `own_sd` is the standard deviation conditional on the shared parameters.
        """
        shared = self.shared
        schema = "site string, year int, mean double, sd double, own_sd double"
        return cells.map(
            lambda batch: summarise_site_groups(shared, batch, CellBatch.by_cell),
            schema,
        )


def fit_hierarchical_model(
    cells: Cells, model: RegressionSpec, drifting: bool = False
) -> Posterior:
    """Fit `model` with site and year effects to cells partitioned by site. Empty input returns the prior.

    With `drifting`, each site's effect follows an AR(1) process around its own long-run mean.
    """
    years = np.array(cells.years(), int)
    pooled_fit = fit_ridge(cells, model, COEFFICIENT_PRIOR_SD**-2, tolerance=25.0)
    coefficients = np.hstack(
        [pooled_fit.coefficients, np.zeros((len(model.predictors), len(years)))]
    )
    year_log_sd = np.full(model.varying, LOG_SD_PRIOR_MEAN)
    hyperprior_mean = (
        np.array([LOG_SD_PRIOR_MEAN, LOG_SD_PRIOR_MEAN, _AUTOCORRELATION_PRIOR_MEAN])
        if drifting
        else year_log_sd
    )
    shared = Shared(
        model,
        years,
        coefficients,
        np.zeros((coefficients.size,) * 2),
        hyperprior_mean,
        drifting,
    )
    split_effects = Effects.at_zero(len(cells.split_sites), len(shared.prior()))
    relaxation = _AitkenRelaxation(fastest=1.0)
    hyper_relaxation = _AitkenRelaxation(fastest=3.0)

    for passes in range(1, _MAX_PASSES + 1):
        sums, site_effects = _compute_marginal_derivatives(cells, shared, split_effects)
        update = _update_coefficients_and_year_sd(shared, sums, year_log_sd)
        step = relaxation.adjusted(update.step, update.covariance)
        year_log_sd = update.year_spread

        hyper_curvature = sums.get("spread_curvature", 0) + np.eye(len(hyperprior_mean))
        hyper_covariance = np.linalg.inv(hyper_curvature)
        hyper_step = newton_step(
            sums.get("spread_score", 0) + hyperprior_mean - shared.site_spread,
            hyper_curvature,
            1.0,
        )

        inner_loops_converged = update.year_spread_settled and not sums.get(
            "unsettled_sites"
        )
        steps = [(update.step, update.covariance), (hyper_step, hyper_covariance)]
        converged = (
            passes > 1
            and inner_loops_converged
            and all(_has_converged(*args) for args in steps)
        )

        split_effects = site_effects.advanced(step) if site_effects else split_effects
        shared = replace(
            shared,
            coefficients=shared.coefficients + step.reshape(coefficients.shape),
            covariance=update.covariance,
            site_spread=shared.site_spread
            + hyper_relaxation.adjusted(hyper_step, hyper_covariance).clip(-1, 1),
        )
        if converged:
            break
    hyper_estimates = hyper_covariance, year_log_sd, update.year_spread_covariance
    return Posterior(
        shared,
        split_effects,
        round(sums.get("sites", 0)),
        *hyper_estimates,
        pooled_fit.passes + passes,
        converged,
    )


def _compute_marginal_derivatives(
    cells: Cells, shared: Shared, split_effects: Effects
) -> tuple[dict[str, np.ndarray], SiteEffects | None]:
    """Return the shared-parameter derivatives with all sites marginalised out, and the effects of the split sites."""
    sums = cells.total(
        lambda batch: compute_batch_derivatives(shared, batch, split_effects),
        shared.covariance.size,
    )
    if not cells.split_sites:
        return sums, None
    site_effects = SiteEffects(
        shared,
        split_effects.modes,
        SiteAggregates(*map(sums.pop, SiteAggregates._fields)),
    )
    return (
        sums
        | {
            name: sums.get(name, 0) + value
            for name, value in site_effects.contribution().items()
        },
        site_effects,
    )


class _AitkenRelaxation:
    """Aitken relaxation: damps oscillating steps and accelerates slowly converging ones.

    Either can occur, because the steps use approximate curvature and each update shifts the other's optimum.
    """

    def __init__(self, fastest: float):
        self._fastest = fastest
        self._pace = 1.0
        self._last_step = None

    def adjusted(self, step: np.ndarray, covariance: np.ndarray) -> np.ndarray:
        """Scale `step` by the relaxation factor estimated from it and the previous step."""
        if self._last_step is not None:
            variances = np.diag(covariance)
            delta = step - self._last_step
            weighted_delta = np.divide(
                delta, variances, out=np.zeros_like(delta), where=variances > 0
            )
            factor = (
                -self._pace
                * (self._last_step @ weighted_delta)
                / max(delta @ weighted_delta, 1e-300)
            )
            self._pace = (
                min(max(factor, _MIN_RELAXATION_FACTOR), self._fastest)
                if factor > 0
                else 1.0
            )
        self._last_step = step
        return self._pace * step


def _compute_sd_posterior_grid(
    mode: float, variance: float, num_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a fine grid of values for a random-effect standard deviation, and their posterior probabilities.

    With few groups this posterior is far from normal, even on the log scale. It is approximated by the shape it
    would have in a balanced design, matching the `mode` and `variance` of its logarithm.
    """
    offsets = math.sqrt(variance) * np.linspace(-12, 6, 3001)
    dof = max(num_groups - 1, 1)
    reliability = min(math.sqrt(max(1 / variance - 1, 0) / (2 * dof)), 1)
    relative_variance_change = np.expm1(2 * offsets)
    total_variance = 1 + reliability * relative_variance_change
    log_density = (
        -dof * (np.log(total_variance) + 1 / total_variance)
        + (mode - LOG_SD_PRIOR_MEAN) * relative_variance_change / total_variance
        - (mode + offsets - LOG_SD_PRIOR_MEAN) ** 2
    ) / 2
    density = np.exp(log_density - log_density.max())
    return np.exp(mode + offsets), density / density.sum()


def _has_converged(step: np.ndarray, covariance: np.ndarray) -> bool:
    std_devs = np.sqrt(np.diag(covariance))
    return bool(
        np.all(np.abs(step) <= np.maximum(_SETTLED * std_devs, _STEP_TOLERANCE))
    )


class _ParameterUpdate(NamedTuple):
    step: np.ndarray
    covariance: np.ndarray
    year_spread: np.ndarray
    year_spread_covariance: np.ndarray
    year_spread_settled: bool


def _update_coefficients_and_year_sd(
    shared: Shared, sums: dict[str, np.ndarray], log_sd: np.ndarray
) -> _ParameterUpdate:
    """Compute the next step for the coefficients and year effects, and the matching year-effect log standard deviation.

    `sums` approximates the likelihood around the current coefficients, so no extra pass over the data is needed.
    """
    model = shared.model
    shape = shared.coefficients.shape
    free_mask = model.estimated(shape[1]).ravel()
    free_block = np.ix_(free_mask, free_mask)
    coefficients = shared.coefficients.ravel()[free_mask]
    score = (np.zeros(free_mask.size) + sums.get("score", 0))[free_mask]
    curvature = (np.zeros((free_mask.size,) * 2) + sums.get("curvature", 0))[free_block]
    predictor_index, column_index = (
        index.ravel()[free_mask] for index in np.indices(shape)
    )
    year_mask = column_index >= len(model.terms)
    relaxation = _AitkenRelaxation(fastest=3.0)

    for _ in range(_YEAR_SPREAD_STEPS):
        variances = np.full(len(coefficients), COEFFICIENT_PRIOR_SD**2)
        variances[year_mask] = np.exp(2 * log_sd[predictor_index[year_mask]])
        precision = curvature + np.diag(1 / variances)
        step = newton_step(score - coefficients / variances, precision, 1.5)
        covariance = np.linalg.inv(precision)

        prior_derivatives = np.array(
            [
                np.diag(2 * variances[year_mask] * (predictor_index[year_mask] == i))
                for i in range(len(log_sd))
            ]
        )
        hyper_score, hyper_curvature = compute_hyperparameter_derivatives(
            (coefficients + step)[None, year_mask],
            covariance[np.ix_(year_mask, year_mask)][None],
            np.diag(1 / variances[year_mask]),
            prior_derivatives,
        )
        hyper_curvature += np.eye(len(log_sd))
        hyper_covariance = np.linalg.inv(hyper_curvature)
        hyper_step = newton_step(
            hyper_score + LOG_SD_PRIOR_MEAN - log_sd, hyper_curvature, 1.0
        )
        if converged := bool(np.abs(hyper_step).max() < 1e-3):
            break
        log_sd = log_sd + relaxation.adjusted(hyper_step, hyper_covariance).clip(-1, 1)

    full_step = np.zeros(free_mask.size)
    full_covariance = np.zeros((free_mask.size,) * 2)
    full_step[free_mask], full_covariance[free_block] = step, covariance
    return _ParameterUpdate(
        full_step, full_covariance, log_sd, hyper_covariance, converged
    )

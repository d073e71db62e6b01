"""Laplace approximation for integrating out site-level random effects.

Sites are conditionally independent given the shared parameters. A task can therefore solve for the effects of the
sites that it holds in full and return only their contribution to the shared parameters' derivatives. For a site that
is split across tasks, each task returns partial sums, and the same step is taken after they are aggregated.

A site contributes only to the years in which it has cells, and its drift over other years integrates out exactly.
Sites are therefore processed in groups, with each group's arrays restricted to its own years.
"""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from clutchwork.models.cells import design_matrix
from clutchwork.models.likelihoods import ColumnArrays, Derivatives
from clutchwork.models.regression import RegressionSpec, compute_information_matrix

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_STEPS = 60
_SETTLED = 1e-3
_FINITE_DIFFERENCE_STEP = 1e-4
# Limit on sites * years**2 per group, to which the group's working memory is proportional.
_GROUP_SIZE = 1 << 19


class Effects(NamedTuple):
    """The posterior mode and covariance of the random effects, per site."""

    modes: np.ndarray
    covariance: np.ndarray

    @classmethod
    def at_zero(cls, num_groups: int, size: int) -> "Effects":
        """Return all-zero effects as initial values for the optimiser."""
        return cls(np.zeros((num_groups, size)), np.zeros((num_groups, size, size)))


@dataclass(frozen=True)
class Shared:
    """The parameters of a hierarchical regression that all sites share.

    Attributes:
        model: The regression specification. Each varying predictor gets an effect per site and one per year.
        years: The years that have cells, in ascending order.
        coefficients: A matrix with one row per predictor and one column per term, followed by one per year.
        covariance: The posterior covariance of the flattened coefficients.
        site_spread: The log standard deviation of each predictor's site effects. With `drifting`, the log
            standard deviation of the drift and the inverse tanh of its year-to-year correlation follow.
        drifting: Whether a site's effect also has AR(1) drift over `years`. Supports single-predictor models only.
    """

    model: RegressionSpec
    years: np.ndarray
    coefficients: np.ndarray
    covariance: np.ndarray
    site_spread: np.ndarray
    drifting: bool

    def prior(self, perturbation: np.ndarray | float = 0.0) -> np.ndarray:
        """Return the prior covariance of one site's effects, indexed by predictor, or by year if they drift."""
        hyperparams = self.site_spread + perturbation
        if not self.drifting:
            return np.diag(np.exp(2 * hyperparams))
        drift = np.exp(2 * hyperparams[1]) * np.tanh(hyperparams[2]) ** np.abs(
            np.subtract.outer(self.years, self.years)
        )
        return np.exp(2 * hyperparams[0]) + drift

    def within(self, years: np.ndarray) -> tuple["Shared", np.ndarray]:
        """Return the parameters restricted to `years`, and their indices in the flattened coefficients."""
        num_terms = len(self.model.terms)
        columns = np.append(
            np.arange(num_terms), num_terms + np.searchsorted(self.years, years)
        )
        indices = (
            np.arange(self.coefficients.size)
            .reshape(self.coefficients.shape)[:, columns]
            .ravel()
        )
        coefficients = self.coefficients[:, columns]
        covariance = self.covariance[np.ix_(indices, indices)]
        return (
            replace(
                self, years=years, coefficients=coefficients, covariance=covariance
            ),
            indices,
        )


class SiteAggregates(NamedTuple):
    """Per-site sums of likelihood derivatives. They are additive over any partitioning of the cells."""

    site_score: np.ndarray
    site_skew: np.ndarray
    site_curvature: np.ndarray
    links: np.ndarray


def compute_hyperparameter_derivatives(
    modes: np.ndarray,
    covariances: np.ndarray,
    precision: np.ndarray,
    prior_gradients: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the score and expected curvature of the hyperparameters of a normal prior on group effects.

    `modes` and `covariances` describe each group's posterior, `precision` is the inverse prior covariance
    and `prior_gradients` are the derivatives of that covariance with respect to each hyperparameter.
    """
    weighted_modes = modes @ precision
    trace_terms = (precision - precision @ covariances @ precision)[
        :, None
    ] @ prior_gradients
    score = np.einsum(
        "ab,jab->j", weighted_modes.T @ weighted_modes, prior_gradients
    ) - np.einsum("gjaa->j", trace_terms)
    return (
        score / 2,
        np.einsum("gjab,gkba->jk", trace_terms, trace_terms, optimize=True) / 2,
    )


def times(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute a batched matrix-vector product."""
    return np.einsum("gab,gb->ga", matrices, vectors)


class SiteEffects:
    """The normal approximation to the posterior of site effects, built from aggregates evaluated at `modes`."""

    def __init__(self, shared: Shared, modes: np.ndarray, sums: SiteAggregates):
        self._shared = shared
        self._links = sums.links
        self.modes = modes
        self._precision = np.linalg.inv(shared.prior())
        self.conditional = np.linalg.inv(self._precision + sums.site_curvature)
        self.step = times(self.conditional, sums.site_score - modes @ self._precision)
        self.shift_to_mean = self.step + times(self.conditional, sums.site_skew)
        # Sensitivity: the decrease in a site's effects per unit increase in a shared coefficient.
        self.give = self.conditional @ sums.links

    def contribution(self) -> dict[str, np.ndarray]:
        """Return what marginalising these sites adds to the shared-coefficient and `site_spread` derivatives."""
        deltas = _FINITE_DIFFERENCE_STEP * np.eye(len(self._shared.site_spread))
        prior_gradients = np.array(
            [self._shared.prior(delta) - self._shared.prior(-delta) for delta in deltas]
        ) / (2 * _FINITE_DIFFERENCE_STEP)
        spread_score, spread_curvature = compute_hyperparameter_derivatives(
            self.modes + self.step,
            self._covariances(),
            self._precision,
            prior_gradients,
        )
        return {
            "score": -np.tensordot(self.shift_to_mean, self._links, 2),
            "curvature": -np.tensordot(self._links, self.give, ([0, 1], [0, 1])),
            "spread_score": spread_score,
            "spread_curvature": spread_curvature,
            "sites": len(self.modes),
            "unsettled_sites": (np.abs(self.step).max(axis=1) >= _SETTLED).sum(),
        }

    def advanced(self, coefficient_step: np.ndarray) -> Effects:
        """Return the effects after one Newton step, adjusted for a step in the shared coefficients."""
        return Effects(
            self.modes + _limit_step_size(self.step - self.give @ coefficient_step),
            self.conditional,
        )

    def by_site(self, site_names: np.ndarray) -> dict[str, np.ndarray]:
        """Return the posterior mean and standard deviation of each site's time-invariant effect on each predictor."""
        model = self._shared.model
        return {
            "site": np.repeat(site_names, model.varying),
            "predictor": np.tile(model.predictors[: model.varying], len(site_names)),
            "mean": (self.modes + self.shift_to_mean).ravel(),
            "sd": np.sqrt(np.einsum("saa->sa", self._covariances())).ravel(),
        }

    def _covariances(self) -> np.ndarray:
        return (
            self.conditional
            + self.give @ self._shared.covariance @ self.give.transpose(0, 2, 1)
        )


class CellBatch:
    """Cells sorted by site and year. Year terms are aggregated per site-year, never materialised per cell."""

    def __init__(
        self, shared: Shared, cells: ColumnArrays, split_effects: Effects | None = None
    ):
        """Wrap the cells of whole sites or, given the current effects of all split sites, a subset of their cells."""
        self._shared = shared
        self._cells = cells
        self._width = shared.model.varying
        self._terms = design_matrix(cells, shared.model.terms)
        self._year = np.searchsorted(shared.years, cells["year"])
        term_coefs, year_coefs = np.hsplit(
            shared.coefficients, [len(shared.model.terms)]
        )
        self._baseline = (
            term_coefs @ self._terms.T + year_coefs.take(self._year, axis=1)
        ).T

        # A slot holds one effect per varying predictor. A site has one slot, or one per year if it drifts.
        self._sites = (
            cells["site_number"][-1] + 1
            if split_effects is None
            else len(split_effects.modes)
        )
        self._slots = len(shared.years) if shared.drifting else 1
        self._slot = cells["site_number"] * self._slots + self._year % self._slots
        self._starts = np.flatnonzero(
            np.diff(cells["site_number"], prepend=-1)
            | np.diff(cells["year"], prepend=0)
        )

        if split_effects is None:
            self._at, self._fit = self._settled_effects()
        else:
            self._at, self._fit = split_effects, self._likelihood(
                self._of_cells(split_effects.modes)
            )
        self._skew = self._skew_of_cells()
        # Per site-year, the curvature between two predictors times each term. The first term is the intercept.
        by_term = [
            np.add.reduceat(self._fit.curvature * term[:, None, None], self._starts)
            for term in self._terms.T
        ]
        self._bends = np.stack(by_term, axis=-1)
        site_score, site_skew = (
            self._by_site(values[:, : self._width])
            for values in (self._fit.score, self._skew)
        )
        self._sums = SiteAggregates(
            site_score, site_skew, self._curvature_by_site(self._fit), self._links()
        )
        self._whole = (
            SiteEffects(shared, self._at.modes, self._sums)
            if split_effects is None
            else None
        )

    def contribution(self) -> dict[str, np.ndarray]:
        """Return this batch's contribution to the shared-parameter derivatives and to the split-site aggregates."""
        scores = self._fit.score + self._skew
        year_scores = _sum_by_index(scores, self._year, len(self._shared.years))
        direct = {
            "score": np.hstack([scores.T @ self._terms, year_scores.T]).ravel(),
            "curvature": self._information(),
        }
        if self._whole is None:
            return direct | self._sums._asdict()
        return direct | {
            name: direct.get(name, 0) + value
            for name, value in self._whole.contribution().items()
        }

    def by_site(self) -> dict[str, np.ndarray]:
        """Summarise the posterior of each site's effects. Requires whole sites."""
        return self._whole.by_site(
            self._cells["site"][np.diff(self._cells["site_number"], prepend=-1) > 0]
        )

    def by_cell(self) -> dict[str, np.ndarray]:
        """Return the predictor's posterior mean and standard deviation per cell. Requires whole sites and one predictor."""
        site_effects = self._whole
        cells = self._cells
        num_terms = self._terms.shape[1]
        means = self._baseline + self._of_cells(
            site_effects.modes + site_effects.shift_to_mean
        )
        conditional_var = self._of_cells(
            np.einsum("saa->sa", site_effects.conditional)
        )[:, 0]
        jacobian = -site_effects.give.reshape(-1, self._shared.coefficients.size)[
            self._slot
        ]
        jacobian[:, :num_terms] += self._terms
        jacobian[np.arange(len(jacobian)), num_terms + self._year] += 1
        propagated_var = np.einsum(
            "nq,nq->n", jacobian @ self._shared.covariance, jacobian
        )
        sd = np.sqrt(conditional_var + propagated_var)
        return {
            "site": cells["site"],
            "year": cells["year"],
            "mean": means[:, 0],
            "sd": sd,
            "own_sd": np.sqrt(conditional_var),
        }

    def _settled_effects(self) -> tuple[Effects, Derivatives]:
        precision = np.linalg.inv(self._shared.prior())
        modes = np.zeros((self._sites, len(precision)))
        derivatives = self._likelihood(self._of_cells(modes))
        for _ in range(_MAX_STEPS):
            conditional_cov = np.linalg.inv(
                precision + self._curvature_by_site(derivatives)
            )
            step = times(
                conditional_cov,
                self._by_site(derivatives.score[:, : self._width]) - modes @ precision,
            )
            unconverged = np.abs(step).max(axis=1, keepdims=True) >= _SETTLED
            if not unconverged.any():
                break
            # Freeze converged sites so that their results do not depend on the other sites in the batch.
            modes += unconverged * _limit_step_size(step)
            derivatives = self._likelihood(self._of_cells(modes))
        return Effects(modes, conditional_cov), derivatives

    def _likelihood(self, cell_effects: np.ndarray) -> Derivatives:
        predictors = self._baseline.copy(order="K")
        predictors[:, : self._width] += cell_effects
        return self._shared.model.weighted(predictors, self._cells)

    def _of_cells(self, effects: np.ndarray) -> np.ndarray:
        return effects.reshape(-1, self._width).T.take(self._slot, axis=1).T

    def _by_site(
        self, values: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Sum the `values` of the selected `rows` from shape (cells, varying predictors) to (sites, effects)."""
        return _sum_by_index(
            values, self._slot[rows], self._sites * self._slots
        ).reshape(self._sites, -1, *values.shape[2:])

    def _curvature_by_site(self, derivatives: Derivatives) -> np.ndarray:
        width = self._width
        size = self._slots * self._width
        by_slot = self._by_site(derivatives.curvature[:, :width, :width]).reshape(
            self._sites, -1, width, width
        )
        return np.einsum("stab,tu->staub", by_slot, np.eye(self._slots)).reshape(
            -1, size, size
        )

    def _covariance_by_slot(self) -> np.ndarray:
        shape = (self._sites, self._slots, self._width)
        return np.einsum("statb->stab", self._at.covariance.reshape(*shape, *shape[1:]))

    def _skew_of_cells(self) -> np.ndarray:
        """Compute each cell's skew correction: its expected score over the site effects minus its score at their mode.

        Omitting the correction biases the intercepts when sites have few losses, and more sites do not reduce the bias.
        """
        by_slot = self._covariance_by_slot()
        modes = self._of_cells(self._at.modes)
        skew = 0.0
        for predictor in range(self._width):
            perturbed = self._likelihood(
                modes
                + _FINITE_DIFFERENCE_STEP * self._of_cells(by_slot[:, :, predictor])
            )
            skew += (
                self._fit.curvature[:, predictor] - perturbed.curvature[:, predictor]
            ) / (2 * _FINITE_DIFFERENCE_STEP)
        return skew

    def _links(self) -> np.ndarray:
        """Compute the cross-curvature between each site's effects and the flattened shared coefficients."""
        varying_curvature = self._bends[:, : self._width]
        year_index = self._year[self._starts]
        term_block = self._by_site(varying_curvature, self._starts)
        year_block = np.zeros(
            (
                self._sites * self._slots,
                *varying_curvature.shape[1:3],
                len(self._shared.years),
            )
        )
        year_block[self._slot[self._starts], :, :, year_index] = varying_curvature[
            ..., 0
        ]
        cross_curvature = np.concatenate(
            [term_block, year_block.reshape(*term_block.shape[:3], -1)], axis=-1
        )
        return cross_curvature.reshape(*cross_curvature.shape[:2], -1)

    def _information(self) -> np.ndarray:
        (num_predictors, num_columns), num_terms = (
            self._shared.coefficients.shape,
            self._terms.shape[1],
        )
        by_year = _sum_by_index(
            self._bends, self._year[self._starts], num_columns - num_terms
        )
        blocks = np.zeros((num_predictors, num_columns, num_predictors, num_columns))
        blocks[:, :num_terms, :, :num_terms] = compute_information_matrix(
            self._fit.curvature, self._terms
        ).reshape((num_predictors, num_terms) * 2)
        blocks[:, num_terms:, :, :num_terms] = by_year.transpose(1, 0, 2, 3)
        blocks[:, :num_terms, :, num_terms:] = by_year.transpose(1, 3, 2, 0)
        blocks[:, num_terms:, :, num_terms:] = np.einsum(
            "ypq,yz->pyqz", by_year[..., 0], np.eye(num_columns - num_terms)
        )
        return blocks.reshape(num_predictors * num_columns, -1)


def iter_site_groups(
    shared: Shared, cells: ColumnArrays
) -> Iterator[tuple[CellBatch, np.ndarray]]:
    """Split a batch of whole sites into groups of bounded size, yielding each with its flat coefficient indices."""
    years = np.unique(cells["year"])
    num_sites = int(cells["site_number"][-1]) + 1
    if num_sites == 1 or num_sites * len(years) ** 2 <= _GROUP_SIZE:
        group_params, indices = shared.within(years)
        yield CellBatch(group_params, cells), indices
        return
    midpoint = np.searchsorted(cells["site_number"], num_sites // 2)
    for rows in (slice(midpoint), slice(midpoint, None)):
        half = {name: column[rows] for name, column in cells.items() if np.ndim(column)}
        yield from iter_site_groups(
            shared, half | {"site_number": half["site_number"] - half["site_number"][0]}
        )


def compute_batch_derivatives(
    shared: Shared, cells: ColumnArrays, split_effects: Effects
) -> dict[str, np.ndarray]:
    """Compute a batch's contribution to the shared-parameter derivatives, given the current effects of split sites."""
    if cells["is_split"]:
        return CellBatch(shared, cells, split_effects).contribution()
    sums = {
        "score": np.zeros(shared.coefficients.size),
        "curvature": np.zeros_like(shared.covariance),
    }
    for group, indices in iter_site_groups(shared, cells):
        group_sums = group.contribution()
        sums["score"][indices] += group_sums.pop("score")
        sums["curvature"][np.ix_(indices, indices)] += group_sums.pop("curvature")
        sums |= {name: sums.get(name, 0) + value for name, value in group_sums.items()}
    return sums


def summarise_site_groups(
    shared: Shared, cells: ColumnArrays, summarise: Callable[[CellBatch], ColumnArrays]
) -> ColumnArrays:
    """Apply `summarise` to each group in a batch of whole sites and concatenate the results."""
    summaries = [summarise(group) for group, _ in iter_site_groups(shared, cells)]
    return {
        name: np.concatenate([summary[name] for summary in summaries])
        for name in summaries[0]
    }


def _sum_by_index(values: np.ndarray, indices: np.ndarray, size: int) -> np.ndarray:
    """Sum `values` grouped by `indices`. Optimised for equal indices that are mostly contiguous."""
    run_starts = np.flatnonzero(np.diff(indices, prepend=-1))
    sums = np.zeros((size, *values.shape[1:]))
    np.add.at(sums, indices[run_starts], np.add.reduceat(values, run_starts))
    return sums


def _limit_step_size(steps: np.ndarray) -> np.ndarray:
    return steps / np.abs(steps).max(axis=1, keepdims=True, initial=1)

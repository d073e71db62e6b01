"""Regressions with one or more linear predictors, fitted by penalised maximum likelihood."""

import sys
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from clutchwork.models.cells import Cells, design_matrix
from clutchwork.models.likelihoods import ColumnArrays, Derivatives
from clutchwork.models.newton import maximise

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class RegressionSpec:
    """Specification of a regression whose predictors are all linear in the same terms.

    Attributes:
        likelihood: One of the functions in `likelihoods`.
        predictors: Names of the linear predictors.
        terms: Cell columns that the predictors depend on, with the intercept first.
        start: Initial coefficients by term, to reduce the number of passes. Other terms start at 0.
        constant: Number of trailing predictors that are intercept-only.
    """

    likelihood: Callable[[np.ndarray, ColumnArrays], Derivatives]
    predictors: tuple[str, ...]
    terms: tuple[str, ...]
    start: Mapping[str, float] = field(default_factory=dict)
    constant: int = 0

    @property
    def varying(self) -> int:
        """Number of leading predictors that depend on all terms."""
        return len(self.predictors) - self.constant

    def estimated(self, num_columns: int) -> np.ndarray:
        """Return a (predictors, `num_columns`) mask of the coefficients that are not fixed at 0."""
        mask = np.ones((len(self.predictors), num_columns), dtype=bool)
        mask[self.varying :, 1:] = False
        return mask

    def labelled(self, coefficients: np.ndarray) -> Iterator[tuple[str, str, float]]:
        """Yield the predictor name, term name and value of each estimated coefficient."""
        for row, column in np.argwhere(self.estimated(len(self.terms))):
            yield self.predictors[row], self.terms[column], float(
                coefficients[row, column]
            )

    def weighted(self, predictors: np.ndarray, cells: ColumnArrays) -> Derivatives:
        """Return each cell's log-likelihood and derivatives, multiplied by its `weight`."""
        value, score, curvature = self.likelihood(predictors, cells)
        weight = cells["weight"]
        return Derivatives(
            value * weight, score * weight[:, None], curvature * weight[:, None, None]
        )

    def summed(self, coefficients: np.ndarray, cells: ColumnArrays) -> Derivatives:
        """Return the total log-likelihood and its derivatives with respect to the flattened `coefficients`."""
        design = design_matrix(cells, self.terms)
        predictors = coefficients.reshape(len(self.predictors), -1) @ design.T
        (value, score, curvature), weight = self.likelihood(predictors.T, cells), cells[
            "weight"
        ].astype(float)
        total = (value * weight).sum()
        weighted_design = design * weight[:, None]
        return Derivatives(
            total,
            (score.T @ weighted_design).ravel(),
            compute_information_matrix(curvature, design, weighted_design),
        )


class RegressionFit(NamedTuple):
    """Fitted coefficients as a (predictors, terms) matrix, with convergence diagnostics."""

    coefficients: np.ndarray
    observations: int
    objective: float
    passes: int
    converged: bool


def compute_information_matrix(
    curvature: np.ndarray, design: np.ndarray, weighted_design: np.ndarray | None = None
) -> np.ndarray:
    """Aggregate per-cell curvature with respect to the predictors into the coefficients' information matrix.

    If `curvature` is unweighted, pass the design matrix multiplied by the cell weights as `weighted_design`.
    """
    num_predictors = curvature.shape[1]
    num_terms = design.shape[1]
    weighted_design = design if weighted_design is None else weighted_design
    if num_predictors == 1:
        return (weighted_design * curvature[:, 0]).T @ design
    # Pairwise term products are the same for every pair of predictors, so compute them once.
    products = np.empty((num_terms * (num_terms + 1) // 2, len(design)))
    product_index = np.empty((num_terms, num_terms), int)
    for term in range(num_terms):
        offset = term * (term + 1) // 2
        np.multiply(
            design.T[: term + 1],
            weighted_design[:, term],
            out=products[offset : offset + term + 1],
        )
        product_index[term, : term + 1] = product_index[: term + 1, term] = range(
            offset, offset + term + 1
        )
    rows, columns = np.triu_indices(num_predictors)
    blocks = np.empty((num_predictors, num_terms, num_predictors, num_terms))
    blocks[rows, :, columns] = blocks[columns, :, rows] = (
        curvature.T[columns, rows] @ products.T
    )[:, product_index]
    return blocks.reshape(num_predictors * num_terms, -1)


def apply_l2_penalty(
    likelihood: Derivatives, coefficients: np.ndarray, penalty: float = 1.0
) -> Derivatives:
    """Subtract `penalty` times half the squared L2 norm of the flattened `coefficients` from a log-likelihood."""
    return Derivatives(
        likelihood.value - penalty * coefficients @ coefficients / 2,
        likelihood.score - penalty * coefficients,
        likelihood.curvature + penalty * np.eye(coefficients.size),
    )


def fit_ridge(
    cells: Cells, model: RegressionSpec, penalty: float = 1.0, tolerance: float = 1e-7
) -> RegressionFit:
    """Maximise the log-likelihood minus `penalty` times half the squared L2 norm of the coefficients."""
    estimated = model.estimated(len(model.terms))
    shape, observations = estimated.shape, 0

    def evaluate(flat_coefficients: np.ndarray) -> Derivatives:
        nonlocal observations

        def aggregate_batch(batch: ColumnArrays) -> dict[str, np.ndarray]:
            count = batch.get("observations", batch["weight"]).sum()
            return {
                "observations": count,
                **model.summed(flat_coefficients, batch)._asdict(),
            }

        sums = cells.total(aggregate_batch)
        observations = round(sums.get("observations", 0))
        return apply_l2_penalty(
            Derivatives(*(sums.get(name, 0) for name in Derivatives._fields)),
            flat_coefficients,
            penalty,
        )

    start = estimated * np.array([model.start.get(term, 0.0) for term in model.terms])
    bounds = np.where(estimated, np.inf, 0).ravel()
    optimum = maximise(evaluate, start.ravel(), -bounds, bounds, tolerance)
    return RegressionFit(
        optimum.estimates.reshape(shape),
        observations,
        optimum.objective,
        optimum.passes,
        optimum.converged,
    )

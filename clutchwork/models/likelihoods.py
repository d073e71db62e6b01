"""Log-likelihoods of a batch of cells, with first and second derivatives with respect to the linear predictors.

Each likelihood takes the predictors as an array of shape (cells, predictors), and the batch's columns keyed by name.
"""

import math
import sys
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ColumnArrays = Mapping[str, np.ndarray]

_BERNOULLI_NUMBERS = {2: 1 / 6, 4: -1 / 30, 6: 1 / 42, 8: -1 / 30, 10: 5 / 66}
_SERIES_SHIFT = 10
_MAX_EXPONENT = 200.0


class Derivatives(NamedTuple):
    """A log-likelihood, its gradient (`score`), and its negative Hessian (`curvature`)."""

    value: np.ndarray
    score: np.ndarray
    curvature: np.ndarray


def log_gamma(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the log-gamma, digamma and trigamma functions of positive `x` using Stirling's series."""
    z = x + _SERIES_SHIFT
    value = (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi)
    digamma = np.log(z) - 0.5 / z
    trigamma = 1 / z + 0.5 / z**2
    for order, bernoulli in _BERNOULLI_NUMBERS.items():
        term = bernoulli * (1 / z) ** order
        value = value + term * z / (order * (order - 1))
        digamma = digamma - term / order
        trigamma = trigamma + term / z
    for shift in range(_SERIES_SHIFT):
        value = value - np.log(x + shift)
        digamma = digamma - 1 / (x + shift)
        trigamma = trigamma + 1 / (x + shift) ** 2
    return value, digamma, trigamma


def _clipped_exp(x: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(x, -_MAX_EXPONENT, _MAX_EXPONENT))


def competing_losses(predictors: np.ndarray, cells: ColumnArrays) -> Derivatives:
    """Compute the interval-censored competing-risks log-likelihood.

    An interval of `days` is either survived (`cause` 0) or ends, on an unknown day, in a loss to cause 1, 2, ...
    The predictors are the daily log-odds of each cause against survival. With one cause this is the
    logistic-exposure model, and with one-day intervals it is multinomial logistic regression.
    """
    days = cells["days"].astype(float)
    loss_rows = np.flatnonzero(cells["cause"] > 0)
    causes = cells["cause"][loss_rows].astype(int) - 1
    # Put cells on the last axis so each vectorised operation runs a few long loops instead of one short loop per cell.
    odds = _clipped_exp(np.ascontiguousarray(predictors.T))
    daily_odds = odds.sum(axis=0)
    risks = odds * (1 / (1 + daily_odds))
    value = -days * np.log1p(daily_odds)
    variance = np.zeros(len(days))

    interval_risk = -np.expm1(value[loss_rows])
    value[loss_rows] = np.log(
        odds[causes, loss_rows] / daily_odds[loss_rows] * interval_risk
    )
    # Time at risk is the whole interval if it was survived, otherwise only the days up to the loss.
    days[loss_rows], variance[loss_rows] = _loss_day_moments(
        days[loss_rows], daily_odds[loss_rows], interval_risk
    )

    score = -days * risks
    curvature = (-(days + variance) * risks)[:, None] * risks
    np.einsum("kkn->kn", curvature)[:] -= score
    score[causes, loss_rows] += 1
    return Derivatives(value, score.T, curvature.T)


def _loss_day_moments(
    days: np.ndarray, daily_odds: np.ndarray, interval_risk: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the mean and variance of the day of loss, given that a loss occurred within `days`."""
    survival_odds = (1 - interval_risk) / interval_risk
    mean = 1 + 1 / daily_odds - days * survival_odds
    variance = (
        1 + daily_odds
    ) / daily_odds**2 - days**2 * survival_odds / interval_risk
    return np.clip(mean, 1, days), np.clip(variance, 0, (days - 1) ** 2)


def poisson_counts(predictors: np.ndarray, cells: ColumnArrays) -> Derivatives:
    """Compute the Poisson log-likelihood of `count`, whose log mean is the single predictor plus `offset`."""
    count = cells["count"]
    log_mean = predictors[:, 0] + cells["offset"]
    mean = _clipped_exp(log_mean)
    value = count * log_mean - mean - log_gamma(count + 1.0)[0]
    return Derivatives(value, (count - mean)[:, None], mean[:, None, None])


def inflated_beta(predictors: np.ndarray, cells: ColumnArrays) -> Derivatives:
    """Compute the zero-one-inflated beta log-likelihood of `proportion`.

    The four predictors are the logit of a boundary value (0 or 1), the logit of 1 given a boundary value, the
    logit of the beta mean, and the log of the beta precision. The beta component's curvature is the expected
    (Fisher) information, which is never negative.
    """
    proportion = cells["proportion"]
    is_one = proportion == 1
    is_boundary = is_one | (proportion == 0)
    probabilities = 1 / (1 + _clipped_exp(-predictors[:, :3].T))
    complements = 1 / (1 + _clipped_exp(predictors[:, :3].T))
    (p_boundary, p_one, mean), (p_interior, p_zero, mean_complement) = (
        probabilities,
        complements,
    )

    precision = _clipped_exp(predictors[:, 3])
    alpha = mean * precision
    beta = mean_complement * precision
    safe_proportion = np.where(is_boundary, 0.5, proportion)
    (lgamma_a, psi_a, tri_a), (lgamma_b, psi_b, tri_b), (lgamma_k, psi_k, tri_k) = map(
        log_gamma, (alpha, beta, precision)
    )
    log_density = (
        lgamma_k
        - lgamma_a
        - lgamma_b
        + (alpha - 1) * np.log(safe_proportion)
        + (beta - 1) * np.log1p(-safe_proportion)
    )
    grad_alpha = psi_k - psi_a + np.log(safe_proportion)
    grad_beta = psi_k - psi_b + np.log1p(-safe_proportion)
    dalpha_dlogit = alpha * mean_complement
    is_interior = ~is_boundary

    value = np.where(
        is_boundary,
        np.log(p_boundary * np.where(is_one, p_one, p_zero)),
        np.log(p_interior) + log_density,
    )
    score = [
        is_boundary - p_boundary,
        is_boundary * (is_one - p_one),
        is_interior * dalpha_dlogit * (grad_alpha - grad_beta),
        is_interior * (alpha * grad_alpha + beta * grad_beta),
    ]
    curvature = np.zeros((len(proportion), 4, 4))
    curvature[:, 0, 0] = p_boundary * p_interior
    curvature[:, 1, 1] = is_boundary * p_one * p_zero
    curvature[:, 2, 2] = is_interior * dalpha_dlogit**2 * (tri_a + tri_b)
    curvature[:, 2, 3] = curvature[:, 3, 2] = (
        is_interior * dalpha_dlogit * (alpha * tri_a - beta * tri_b)
    )
    curvature[:, 3, 3] = is_interior * (
        alpha**2 * tri_a + beta**2 * tri_b - precision**2 * tri_k
    )
    return Derivatives(value, np.column_stack(score), curvature)


def gamma_poisson(predictors: np.ndarray, cells: ColumnArrays) -> Derivatives:
    """Compute the gamma-Poisson (negative binomial) log-likelihood of `count` events in `days`.

    The predictors are the log mean and log shape of the gamma-distributed rate.
    """
    count = cells["count"]
    mean = cells["days"] * _clipped_exp(predictors[:, 0])
    shape = _clipped_exp(predictors[:, 1])
    mean_plus_shape = mean + shape
    residual = count - mean
    lgamma_diff, psi_diff, tri_diff = np.subtract(
        log_gamma(count + shape), log_gamma(shape)
    )

    value = (
        lgamma_diff
        - log_gamma(count + 1.0)[0]
        - shape * np.log1p(mean / shape)
        - count * np.log1p(shape / mean)
    )
    grad_log_shape = shape * (
        psi_diff - np.log1p(mean / shape) - residual / mean_plus_shape
    )
    curvature = np.empty((len(count), 2, 2))
    curvature[:, 0, 0] = shape * mean * (shape + count) / mean_plus_shape**2
    curvature[:, 0, 1] = curvature[:, 1, 0] = (
        -shape * mean * residual / mean_plus_shape**2
    )
    curvature[:, 1, 1] = -grad_log_shape - shape**2 * (
        tri_diff + mean / (shape * mean_plus_shape) + residual / mean_plus_shape**2
    )
    return Derivatives(
        value,
        np.column_stack([shape * residual / mean_plus_shape, grad_log_shape]),
        curvature,
    )

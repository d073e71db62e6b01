"""Quality classifier trained with positive-unlabelled (PU) learning on trusted examples and unlabelled text.

Unlabelled text is a mixture of good and bad documents. Given the class prior (the fraction of good documents), the
negative risk equals the loss on all text minus the prior-weighted loss on trusted text. Overfitting can drive that
estimate below zero, so it is clamped at zero, giving the non-negative risk of Kiryo et al. (2017). The prior comes from
the best-bin estimator of Garg et al. (2021). Every step aggregates over all documents, and only fixed-size aggregates
leave the executors.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, exp, expr, isnotnull, lit

from clutchwork.llm.batches import map_texts, to_struct_array
from clutchwork.llm.corpus import read_corpus, sanitize_text
from clutchwork.llm.text_features import NUM_FEATURES, extract_text_features
from clutchwork.models.cells import Cells, design_matrix, held_cells
from clutchwork.session import materialize

_FEATURE_COLUMNS = [f"feature_{number}" for number in range(NUM_FEATURES)]
# Features are fractions. This floor stops near-constant features from being scaled up to unit variance.
_MIN_FEATURE_SCALE = 0.03
# The initial fit is only used to rank documents, so any prior works.
_RANKING_PRIOR, _RANKING_RIDGE = 0.5, 1e-2
_SCORE_BINS = np.linspace(-12, 12, 4801)
_BIN_CONFIDENCE = 0.1
_TOLERANCE, _MAX_PASSES = 1e-5, 100
_HELD_OUT_ONE_IN, _KEEP_FROM_SCORE = 5, 0.3


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model over `extract_text_features` output, with the class prior used to fit it."""

    intercept: float
    weights: tuple[float, ...]
    prior: float

    def score(self) -> Column:
        """Return the predicted probability that a row of `extract_document_features` output is a good document."""
        terms = " + ".join(
            f"{name} * {weight!r}D"
            for name, weight in zip(_FEATURE_COLUMNS, self.weights)
        )
        return 1 / (1 + exp(-self.intercept - expr(terms)))


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and text features. A null or empty text has all-zero features."""

    def featurize(texts: pa.Array) -> pa.Array:
        return to_struct_array(
            **dict(zip(_FEATURE_COLUMNS, extract_text_features(texts).T.copy()))
        )

    features = map_texts(
        featurize,
        sanitize_text(),
        ", ".join(f"{name} float" for name in _FEATURE_COLUMNS),
    )
    return docs.select("doc_id", features.alias("features")).select(
        "doc_id", "features.*"
    )


def fit_quality_model(
    features: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    ridge: float = 1e-3,
) -> QualityModel:
    """Minimise the non-negative risk, using rows whose `doc_id` is in `trusted` as positives and all rows as unlabelled.

    The `prior` is estimated if not provided. Null, duplicate and unmatched ids in `trusted` have no effect. If there
    are no positives, the returned model scores every document 0.5. Raises a RuntimeError if the risk has not converged
    after 100 passes.
    """
    trusted_ids = trusted.select("doc_id", lit(True).alias("trusted")).distinct()
    training_df = features.join(trusted_ids, "doc_id", "left").select(
        isnotnull("trusted").alias("trusted"), *_FEATURE_COLUMNS
    )
    with held_cells(training_df) as cells:
        moments = cells.total(_compute_moments)
        if not moments.get("positives"):
            return QualityModel(0.0, (0.0,) * NUM_FEATURES, 0.5)
        mean = moments["sums"] / moments["rows"]
        scale = np.sqrt(
            moments["squares"] / moments["rows"] - mean**2 + _MIN_FEATURE_SCALE**2
        )
        sample = _TrainingSample(
            float(moments["rows"]), float(moments["positives"]), mean, scale
        )
        if prior is None:
            prior = _estimate_best_bin_prior(
                cells,
                sample,
                _minimise_risk(cells, sample, _RANKING_PRIOR, _RANKING_RIDGE),
            )
        coefficients = _minimise_risk(cells, sample, prior, ridge)
    weights = coefficients[1:] / scale
    return QualityModel(
        float(coefficients[0] - weights @ mean), tuple(weights.tolist()), prior
    )


def score_quality(
    docs: DataFrame, trusted: DataFrame, prior: float | None = None
) -> DataFrame:
    """Fit a model on `docs` and return each row's `doc_id` and `score`, along with the model's `class_prior`.

    A score depends only on the text, so identical texts and duplicate rows tie. Null and empty texts are also scored.
    """
    features = materialize(extract_document_features(docs))
    model = fit_quality_model(features, trusted, prior)
    return features.select(
        "doc_id", model.score().alias("score"), lit(model.prior).alias("class_prior")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, using those labelled good as positives. A fifth of the labels is held out for evaluation."""
    held_out = (crc32(col("doc_id").cast("string")) % _HELD_OUT_ONE_IN).eqNullSafe(0)
    trusted = read_corpus(spark, data_dir, "labels").filter(
        (col("quality") == 1) & ~held_out
    )
    predicted = (col("score") >= _KEEP_FROM_SCORE).cast("int")
    scores = score_quality(read_corpus(spark, data_dir), trusted)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "class_prior",
    )


class _TrainingSample(NamedTuple):
    rows: float
    positives: float
    centre: np.ndarray
    scale: np.ndarray

    def design(self, batch: Mapping[str, np.ndarray]) -> np.ndarray:
        """Build the design matrix: an intercept column followed by the standardised features."""
        return np.insert(
            (design_matrix(batch, _FEATURE_COLUMNS) - self.centre) / self.scale,
            0,
            1.0,
            axis=1,
        )


def _compute_moments(batch: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
    values = design_matrix(batch, _FEATURE_COLUMNS)
    counts = {"rows": float(len(values)), "positives": float(batch["trusted"].sum())}
    return counts | {"sums": values.sum(axis=0), "squares": (values**2).sum(axis=0)}


def _logistic_loss(design: np.ndarray, weights: np.ndarray, label: int) -> np.ndarray:
    """Return the total logistic loss for `label` (1 or -1), concatenated with its gradient and flattened Hessian."""
    margins = label * (design @ weights)
    error_prob = 0.5 - 0.5 * np.tanh(margins / 2)
    hessian = (design.T * (error_prob * (1 - error_prob))) @ design
    return np.concatenate(
        [
            [np.logaddexp(0, -margins).sum()],
            -label * error_prob @ design,
            hessian.ravel(),
        ]
    )


def _minimise_risk(
    cells: Cells, sample: _TrainingSample, prior: float, ridge: float
) -> np.ndarray:
    """Minimise positive risk + max(0, negative risk), which is convex under the logistic loss, by Newton's method."""
    num_params = NUM_FEATURES + 1
    penalty = np.append(ridge / 1000, np.full(NUM_FEATURES, ridge))

    def compute_risks(
        weights: np.ndarray,
    ) -> list[tuple[float, np.ndarray, np.ndarray]]:
        def compute_batch_losses(
            batch: Mapping[str, np.ndarray],
        ) -> dict[str, np.ndarray]:
            design = sample.design(batch)
            positives = design[batch["trusted"]]
            positive_weight = prior / sample.positives
            negative_loss = _logistic_loss(
                design, weights, -1
            ) / sample.rows - positive_weight * _logistic_loss(positives, weights, -1)
            return {
                "positive": positive_weight * _logistic_loss(positives, weights, 1),
                "negative": negative_loss,
            }

        sums = cells.total(compute_batch_losses)
        parts = (
            np.split(sums[name], [1, 1 + num_params])
            for name in ("positive", "negative")
        )
        return [
            (value[0], gradient, hessian.reshape(num_params, num_params))
            for value, gradient, hessian in parts
        ]

    weights, step, best_risk, multiplier = (
        np.zeros(num_params),
        np.zeros(num_params),
        np.inf,
        1.0,
    )
    for _ in range(_MAX_PASSES):
        trial_weights = weights + step
        (pos_risk, pos_gradient, pos_hessian), (neg_risk, neg_gradient, neg_hessian) = (
            compute_risks(trial_weights)
        )
        risk = pos_risk + max(neg_risk, 0) + penalty @ trial_weights**2 / 2
        if abs(best_risk - risk) < _TOLERANCE:
            return trial_weights
        if risk > best_risk:
            step /= 2
            continue
        weights, best_risk = trial_weights, risk
        # The step may end on the kink where the negative risk is zero; `multiplier` is that risk's subgradient weight.
        hessian = pos_hessian + multiplier * neg_hessian + np.diag(penalty)
        pos_direction, neg_direction = np.linalg.solve(
            hessian, np.column_stack([pos_gradient + penalty * weights, neg_gradient])
        ).T
        multiplier = np.clip(
            (neg_risk - neg_gradient @ pos_direction)
            / max(neg_gradient @ neg_direction, 1e-300),
            0,
            1,
        )
        step = -(pos_direction + multiplier * neg_direction)
    raise RuntimeError(f"the risk was still changing after {_MAX_PASSES} passes")


def _estimate_best_bin_prior(
    cells: Cells, sample: _TrainingSample, ranking_weights: np.ndarray
) -> float:
    """Estimate the class prior with the best-bin estimator.

    Above a score that no bad document reaches, the tail fraction of all documents divided by the tail fraction of
    trusted documents equals the prior.
    """

    def compute_histograms(batch: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
        bins = np.searchsorted(_SCORE_BINS, sample.design(batch) @ ranking_weights)
        row_weights = {
            "all": np.full(len(bins), 1 / sample.rows),
            "trusted": batch["trusted"] / sample.positives,
        }
        return {
            name: np.bincount(bins, weights, len(_SCORE_BINS) + 1)
            for name, weights in row_weights.items()
        }

    histograms = cells.total(compute_histograms)
    all_tail, trusted_tail = (
        np.cumsum(histograms[name][::-1]) for name in ("all", "trusted")
    )
    confidence_margin = sum(
        np.sqrt(np.log(4 / _BIN_CONFIDENCE) / (2 * count))
        for count in (sample.rows, sample.positives)
    )
    best_bin = np.argmax(trusted_tail / (all_tail + confidence_margin))
    return min(float(all_tail[best_bin] / trusted_tail[best_bin]), 1.0)

"""Tests that the positive-unlabeled classifier detects low-quality documents without negative labels."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clutchwork.llm import quality_classifier
from clutchwork.llm.quality_classifier import (
    fit_quality_model,
    quality_scores,
    score_quality,
)
from clutchwork.llm.text_features import NUM_FEATURES
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    generate_words,
    collect_sorted_tuples,
)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_recovers_prior_and_classes_from_positive_labels_only(spark):
    rng = random.Random(1)
    # Three kinds of synthetic low-quality text.
    corruptions = [
        " ;; ".join,
        lambda words: " ".join(words[:3] * 20),
        lambda words: " 404 ".join(words).upper(),
    ]
    rows = [
        (n, (corruptions[n % 10] if n % 10 < 3 else " ".join)(generate_words(rng, 80)))
        for n in range(1500)
    ]
    positive_ids = [(n,) for n in range(600) if n % 10 >= 3] + [(3,), (None,), (10**9,)]
    scores = score_quality(
        make_documents(spark, rows + make_edge_case_rows()),
        spark.createDataFrame(positive_ids, "doc_id long"),
    ).collect()
    assert len(scores) == len(rows) + len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert scores[0].class_prior == pytest.approx(0.7, abs=0.03)
    scores_by_id = {row.doc_id: row.score for row in scores}
    assert (
        sum((scores_by_id[n] >= 0.5) == (n % 10 >= 3) for n in range(600, 1500))
        >= 0.99 * 900
    )
    assert (
        scores_by_id[9000] == scores_by_id[9001]
        and scores_by_id[9004] == scores_by_id[9005]
    )


def test_predicts_held_out_labels_without_leakage(spark, larger_sample_dir, tmp_path):
    labels = pq.read_table(f"{larger_sample_dir}/labels.parquet").to_pylist()
    scores = {
        row.doc_id: row for row in quality_scores(spark, larger_sample_dir).collect()
    }
    assert all(row.held_out == is_held_out(doc_id) for doc_id, row in scores.items())
    is_correct = [
        scores[row["doc_id"]].predicted == row["quality"]
        for row in labels
        if is_held_out(row["doc_id"])
    ]
    assert sum(is_correct) >= 0.96 * len(is_correct)

    flipped_labels = [
        row | {"quality": 1 - row["quality"]} if is_held_out(row["doc_id"]) else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    docs_table = pq.read_table(
        f"{larger_sample_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(docs_table, tmp_path / "documents.parquet")
    retrained_scores = dict(
        collect_sorted_tuples(quality_scores(spark, str(tmp_path)), "doc_id", "score")
    )
    assert retrained_scores == pytest.approx(
        {doc_id: row.score for doc_id, row in scores.items()}
    )


@pytest.fixture
def few_positives(spark):
    """Return random features with so few labeled positives that they are separable from the other rows."""
    values = np.random.default_rng(1).normal(size=(120, NUM_FEATURES))
    columns = {f"feature_{i}": column for i, column in enumerate(values.T)}
    features_df = spark.createDataFrame(
        pa.table({"doc_id": np.arange(120), **columns})
    ).coalesce(2)
    return values, features_df, features_df.filter("doc_id < 20")


def test_fit_minimizes_non_negative_risk_when_unbiased_risk_would_be_negative(
    few_positives,
):
    values, features_df, positives_df = few_positives
    design_matrix = np.insert(values - values.mean(axis=0), 0, 1, axis=1)
    penalty = 0.05 * np.append(0.001, values.var(axis=0) + 0.03**2)

    def compute_risk(weights):
        margins = design_matrix @ weights
        negative_loss = np.logaddexp(0, margins)
        positive_loss = np.logaddexp(0, -margins)
        probs = 1 / (1 + np.exp(-margins))
        positive_weights = np.where(np.arange(120) < 20, 0.5 / 20, 0)
        negative_risk = (1 / 120 - positive_weights) @ negative_loss
        gradient = (
            positive_weights * (probs - 1)
            + (negative_risk > 0) * (1 / 120 - positive_weights) * probs
        ) @ design_matrix + penalty * weights
        return (
            positive_weights @ positive_loss
            + max(negative_risk, 0)
            + penalty @ weights**2 / 2,
            gradient,
            negative_risk,
        )

    weights, min_risk = np.zeros(NUM_FEATURES + 1), np.inf
    for step in range(20_000):
        risk, gradient, _ = compute_risk(weights)
        weights, min_risk = weights - gradient / (1 + step / 20), min(min_risk, risk)
    model = fit_quality_model(features_df, positives_df, prior=0.5, ridge=0.05)
    risk, _, negative_risk = compute_risk(
        np.array(
            [model.intercept + values.mean(axis=0) @ model.weights, *model.weights]
        )
    )
    assert risk == pytest.approx(min_risk, abs=1e-3) and negative_risk == pytest.approx(
        0, abs=1e-3
    )


def test_raises_when_fit_does_not_converge(few_positives, monkeypatch):
    monkeypatch.setattr(quality_classifier, "_MAX_PASSES", 2)
    with pytest.raises(RuntimeError, match="still changing"):
        fit_quality_model(*few_positives[1:], prior=0.5)


def test_scores_default_to_one_half_without_positives(spark):
    scores_df = score_quality(
        make_documents(spark, [(1, "a"), (2, None)]), make_documents(spark, [])
    )
    assert collect_sorted_tuples(scores_df, "doc_id", "score") == [(1, 0.5), (2, 0.5)]


def test_all_positive_corpus_gets_high_scores(spark):
    docs_df = make_documents(spark, [(1, "a b"), (2, "a b"), (3, None)])
    assert all(row.score > 0.9 for row in score_quality(docs_df, docs_df).collect())


def test_empty_table(spark):
    assert (
        score_quality(
            make_documents(spark, []), make_documents(spark, [(1, "a")])
        ).collect()
        == []
    )

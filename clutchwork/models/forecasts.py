"""Classifiers trained on past seasons and evaluated on later, held-out seasons.

Both are multinomial logistic regressions with a time-invariant effect per site. Year effects prevent annual variation
from being attributed to sites or treatments. The effect of a later year is unknown and assumed to be 0.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    ln,
    struct,
    when,
)
from pyspark.sql.types import StructType

from clutchwork.dataset import StudyData
from clutchwork.functions.values import recode
from clutchwork.models.cells import held_cells
from clutchwork.models.designs import (
    aggregate_to_cells,
    term_to_column,
    with_covariates,
)
from clutchwork.models.hierarchy import fit_hierarchical_model
from clutchwork.models.likelihoods import competing_losses
from clutchwork.models.regression import RegressionSpec
from clutchwork.models.reports import (
    resolve_model_folder,
    save_convergence_report,
    save_report,
)
from clutchwork.operators.joins import lookup_join
from clutchwork.session import materialize, run_concurrently
from clutchwork.sources.csv_files import scan_typed_csv
from clutchwork.sources.sinks import write_parquet
from clutchwork.storage import join_path
from clutchwork.study import (
    CENSORED,
    DEFAULT_STUDY,
    HATCH,
    LOSS_FLAGS,
    NEST,
    SITE_YEAR,
    TREATMENTS,
    UNKNOWN,
    Study,
)

logger = logging.getLogger(__name__)

LAST_TRAINING_YEAR = 2022

_DISCOVERY_FEATURES = (
    "intercept",
    *TREATMENTS,
    "plover",
    "inside",
    "season",
    "season_squared",
    "rain",
    "heat",
)
_LOSS_FEATURES = (*_DISCOVERY_FEATURES, "season_of_loss", "watched")
_COEFFICIENTS_SCHEMA = "label string, term string, estimate double"
# Round saved values to remove floating-point noise from nondeterministic summation order, so reruns match exactly.
_DECIMALS = 4
# Clip log-odds to this magnitude so that no probability is exactly 0 or 1.
_MAX_LOG_ODDS = 15.0


def hatch_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Predict the hatch probability of each nest in the held-out seasons from features known at discovery.

    Saves the model and its mean squared error, alongside a baseline that always predicts the training hatch rate.
    """
    folder = resolve_model_folder(spark, output_dir, "hatch_forecast")
    data = StudyData(spark, data_dir, study)
    is_hatched = col("outcome") == HATCH
    labels = ("lost", HATCH)
    uncensored_nests = data.outcomes(NEST).filter(col("outcome") != CENSORED)
    nests = _with_features(
        uncensored_nests.withColumn("label", when(is_hatched, HATCH).otherwise("lost")),
        data,
    )
    is_training = col("year") <= last_training_year

    class_priors = train_classifier(
        nests.filter(is_training), labels, _DISCOVERY_FEATURES, folder
    )
    predictions = score_classifier(nests.filter(~is_training), folder)
    actual = is_hatched.cast("double")
    probability = col(f"p_{HATCH}")
    _save_holdout_metrics(
        predictions,
        "squared_error",
        (actual - probability) ** 2,
        (actual - class_priors[HATCH]) ** 2,
        folder,
    )
    return predictions.select(
        "nest",
        *SITE_YEAR,
        is_hatched.alias("hatched"),
        probability.alias("probability"),
    )


def unknown_fate_causes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Predict the probability of each cause of loss for nests whose cause is unknown.

    Later losses with a known cause are also scored and serve as the test set. Saves the model and its test
    log loss, alongside a baseline that always predicts the training class frequencies.
    """
    folder = resolve_model_folder(spark, output_dir, "unknown_fate_causes")
    data = StudyData(spark, data_dir, study)
    causes = [cause for cause in LOSS_FLAGS.values() if cause != UNKNOWN]
    outcome = col("outcome")
    failed_nests = _with_features(
        data.outcomes(NEST).filter("failed").withColumn("label", outcome), data
    )
    has_known_cause = outcome != UNKNOWN
    is_training = has_known_cause & (col("year") <= last_training_year)

    class_priors = train_classifier(
        failed_nests.filter(is_training), causes, _LOSS_FEATURES, folder
    )
    predictions = score_classifier(failed_nests.filter(~is_training), folder)
    probabilities = {cause: col(f"p_{cause}") for cause in causes}
    model_log_loss = -ln(recode(outcome, probabilities))
    baseline_log_loss = -ln(recode(outcome, class_priors))
    _save_holdout_metrics(
        predictions.filter(has_known_cause),
        "log_loss",
        model_log_loss,
        baseline_log_loss,
        folder,
    )
    return predictions.select("nest", outcome, *probabilities.values())


def train_classifier(
    nests: DataFrame, labels: Sequence[str], terms: Sequence[str], folder: str
) -> dict[str, float]:
    """Train a classifier for the `label` column, save it in `folder` and return each label's relative frequency."""
    spark = nests.sparkSession
    model = RegressionSpec(competing_losses, tuple(labels[1:]), tuple(terms))
    training_df = nests.withColumns(
        {"days": lit(1), "cause": array_position(lit(list(labels)), col("label")) - 1}
    )
    with held_cells(
        aggregate_to_cells(training_df, terms, [*SITE_YEAR, "days", "cause"]),
        by_site=True,
    ) as cells:
        posterior = fit_hierarchical_model(cells, model)
        pivoted_effects = (
            posterior.site_effects(cells)
            .groupBy("site")
            .pivot("predictor", list(labels))
        )
        site_effects = pivoted_effects.agg(F.round(F.max("mean"), _DECIMALS))
        coefficients = [
            (labels[0], "intercept", 0.0),
            *model.labelled(posterior.shared.coefficients.round(_DECIMALS)),
        ]
        label_counts, *_ = run_concurrently(
            spark,
            lambda: dict(nests.groupBy("label").count().collect()),
            lambda: write_parquet(
                site_effects.select("site", struct(*labels).alias("effect")),
                join_path(folder, "sites"),
            ),
            lambda: save_report(
                spark,
                coefficients,
                _COEFFICIENTS_SCHEMA,
                join_path(folder, "coefficients"),
            ),
            lambda: save_convergence_report(spark, {"classifier": posterior}, folder),
        )
    return {
        label: label_counts.get(label, 0) / max(sum(label_counts.values()), 1)
        for label in labels
    }


def score_classifier(nests: DataFrame, folder: str) -> DataFrame:
    """Add a `p_<label>` probability for each label of the model saved in `folder`. Unseen sites get a site effect of 0."""
    spark = nests.sparkSession
    coefficients = scan_typed_csv(
        spark,
        join_path(folder, "coefficients"),
        StructType.fromDDL(_COEFFICIENTS_SCHEMA),
    )
    log_odds: dict[str, Column] = {}
    for label, term, estimate in coefficients.collect():
        site_effect = coalesce(col("effect")[label], lit(0.0))
        log_odds[label] = log_odds.get(label, site_effect) + estimate * term_to_column(
            term
        )
    limit = lit(_MAX_LOG_ODDS)
    odds = {
        f"p_{label}": exp(greatest(-limit, least(value, limit)))
        for label, value in log_odds.items()
    }
    return (
        lookup_join(
            nests,
            spark.read.parquet(join_path(folder, "sites")),
            ["site"],
            spread_by="nest",
        )
        .withColumns(odds)
        .withColumns({name: col(name) / sum(map(col, odds)) for name in odds})
        .drop("effect")
    )


def _with_features(nests: DataFrame, data: StudyData) -> DataFrame:
    enriched_df = with_covariates(nests, data, climate=True, spread_by="nest")
    return materialize(
        enriched_df.withColumns(
            {name: (col(name) == 1).cast("int") for name in TREATMENTS}
        )
    )


def _save_holdout_metrics(
    predictions: DataFrame,
    metric_name: str,
    model_loss: Column,
    baseline_loss: Column,
    folder: str,
) -> None:
    metrics = predictions.agg(count("*"), avg(model_loss), avg(baseline_loss)).first()
    logger.info(
        "held-out %s over %d nests: %s, against %s for constant chances",
        metric_name,
        *metrics,
    )
    schema = "measure string, nests long, model double, baseline double"
    save_report(
        predictions.sparkSession,
        [(metric_name, *metrics)],
        schema,
        join_path(folder, "held_out"),
    )

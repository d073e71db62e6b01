"""Residual diagnostics for the competing-risks model: expected versus observed losses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    exp,
    expm1,
    greatest,
    inline,
    lit,
    log1p,
    raise_error,
    sqrt,
    struct,
    try_divide,
)
from pyspark.sql.types import StructType

from clutchwork.dataset import StudyData
from clutchwork.functions.text import normalize_text
from clutchwork.functions.values import first_match
from clutchwork.models.designs import term_to_column
from clutchwork.models.fits import (
    FATE_COEFFICIENTS_SCHEMA,
    LOSS_BY_CAUSE_MODEL,
    fit_fate_model,
    intervals_with_climate,
)
from clutchwork.models.reports import resolve_model_folder
from clutchwork.session import materialize
from clutchwork.sources.csv_files import scan_typed_csv
from clutchwork.storage import join_path
from clutchwork.study import DEFAULT_STUDY, LOSS_FLAGS, STAGES, TREATMENTS, Study

# Interval columns required for fitting and scoring.
_INTERVAL_INPUT_COLUMNS = (
    *(
        "stage",
        "site",
        "year",
        "species",
        "julian_day",
        "exposure",
        "days",
        "cause",
        "weight",
    ),
    *(*LOSS_FLAGS, *TREATMENTS, "ppt", "tmax"),
)


def fate_model_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    model: str | None = None,
) -> DataFrame:
    """Compare expected and observed losses per stage, site, year and cause, with standardised residuals.

    `model` is the folder where `multinomial_fate_fit` saved its coefficients. If omitted, that model is fitted
    first and saved with its convergence report.
    """
    intervals = intervals_with_climate(StudyData(spark, data_dir, study))
    if model is None:
        intervals = materialize(intervals.select(*_INTERVAL_INPUT_COLUMNS))
        model = resolve_model_folder(spark, output_dir, "fate_model_check")
        fit_fate_model(intervals, model)

    def aggregate_cause(cause: str) -> Column:
        probability = col(f"c_{cause}")
        return struct(
            lit(cause).alias("cause"),
            count("*").alias("intervals"),
            F.sum(cause).alias("observed"),
            F.sum(probability).alias("expected"),
            sqrt(F.sum(probability * (1 - probability))).alias("std_dev"),
        )

    return (
        with_loss_probabilities(intervals, model)
        .groupBy("stage", normalize_text(col("site")).alias("site"), "year")
        .agg(array(*map(aggregate_cause, LOSS_FLAGS)).alias("causes"))
        .select("stage", "site", "year", inline("causes"))
        .withColumn(
            "residual", try_divide(col("observed") - col("expected"), "std_dev")
        )
    )


def with_loss_probabilities(intervals: DataFrame, model: str) -> DataFrame:
    """Add `c_<cause>`, each interval's probability of loss to that cause, using the coefficients saved in `model`."""
    coefficients_df = scan_typed_csv(
        intervals.sparkSession,
        join_path(model, "coefficients"),
        StructType.fromDDL(FATE_COEFFICIENTS_SCHEMA),
    )
    estimates = {
        (row.stage, row.cause, row.term): row.estimate
        for row in coefficients_df.collect()
    }
    fitted_stages = [
        stage for stage in STAGES if any(key[0] == stage for key in estimates)
    ]
    missing_stage_error = raise_error(
        concat(lit(f"{model} has no coefficients for stage "), "stage")
    )

    def build_predictor(stage: str, cause: str) -> Column:
        return sum(
            estimates[stage, cause, term] * term_to_column(term)
            for term in LOSS_BY_CAUSE_MODEL.terms
        )

    stage_rules = {
        cause: [
            (col("stage") == stage, build_predictor(stage, cause))
            for stage in fitted_stages
        ]
        for cause in LOSS_FLAGS
    }
    log_odds = {
        f"c_{cause}": first_match(rules, missing_stage_error).cast("double")
        for cause, rules in stage_rules.items()
    }
    # Compute the odds relative to the most likely cause, so that extreme covariates cannot make them overflow.
    max_log_odds = greatest(*log_odds)
    relative_odds = {name: exp(col(name) - max_log_odds) for name in log_odds} | {
        "_scale": exp(max_log_odds)
    }
    total_odds = sum(map(col, log_odds))
    any_loss_probability = -expm1(-col("exposure") * log1p(col("_scale") * total_odds))
    probabilities = {
        name: col(name) / total_odds * any_loss_probability for name in log_odds
    }
    return (
        intervals.withColumns(log_odds)
        .withColumns(relative_odds)
        .withColumns(probabilities)
        .drop("_scale")
    )

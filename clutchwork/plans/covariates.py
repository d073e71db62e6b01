"""Jobs that join the site-year covariates, report missing values and profile them before modelling."""

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnan,
    isnotnull,
    isnull,
    lit,
    when,
)

from clutchwork.dataset import StudyData
from clutchwork.functions.values import all_of, is_finite, is_measured, matching_labels
from clutchwork.operators.covariates import join_climate, join_management
from clutchwork.operators.distributions import summarise_weighted_values
from clutchwork.operators.scaling import compute_moments, z_score
from clutchwork.operators.visits import filter_stage
from clutchwork.session import cached, resolve_output_folder
from clutchwork.sources.inline import create_inline_table
from clutchwork.sources.sinks import write_csv, write_parquet
from clutchwork.sources.tables import InputError
from clutchwork.storage import join_path
from clutchwork.study import CLIMATE, DEFAULT_STUDY, NEST, SITE_YEAR, TREATMENTS, Study

_JOIN_KEY = list(SITE_YEAR)


def site_year_covariates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write treatments and climate as one table, without imputing missing values.

    Raises `InputError` if either source has a duplicate (site, year) key, which would fan out visits in every join.
    """
    data = StudyData(spark, data_dir)
    management_keys, climate_keys = (
        data.table(name).select(lit(name).alias("source"), *_JOIN_KEY)
        for name in ("site_management", "site_climate")
    )
    duplicate = (
        management_keys.union(climate_keys)
        .groupBy("source", *_JOIN_KEY)
        .count()
        .filter(col("count") > 1)
        .first()
    )
    if duplicate:
        raise InputError(
            f"{duplicate.source} holds site {duplicate.site!r} and year {duplicate.year} more than once"
        )
    flag_columns = ["listed", "has_management", "has_climate"]
    covariates = (
        _join_management_and_climate(data)
        .join(data.sites.withColumn("listed", lit(True)), "site", "left")
        .fillna(False, subset=flag_columns)
        .select(*_JOIN_KEY, *flag_columns, *TREATMENTS, *CLIMATE)
    )
    return write_parquet(
        covariates,
        join_path(
            resolve_output_folder(spark, output_dir, "site_year_covariates"),
            "site_year_covariates",
        ),
    )


def covariate_gaps(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report the covariates imputed in the exposure tables for each site-year, with the reason and visit count."""
    data = StudyData(spark, data_dir, study)
    missing_covariates = matching_labels(
        {name: isnull(name) | isnan(name) for name in (*TREATMENTS, *CLIMATE)}
    )
    has_row = when(col("covariate").isin(*TREATMENTS), col("has_management")).otherwise(
        col("has_climate")
    )
    return (
        data.visits()
        .groupBy(*_JOIN_KEY)
        .agg(count("*").alias("visits"))
        .join(_join_management_and_climate(data), _JOIN_KEY, "left")
        .withColumn("covariate", explode(missing_covariates))
        .select(
            *_JOIN_KEY,
            "covariate",
            when(has_row, "no_value").otherwise("no_row").alias("reason"),
            "visits",
        )
    )


def covariate_summary(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute exact quartiles and ranges of the numeric columns of both exposure tables, including imputed zeros."""
    data = StudyData(spark, data_dir, study)
    visit_columns = ["exposure", "julian_day"]
    # Pre-aggregate by site and year so that climate is joined to the counts rather than to every visit.
    counts = (
        data.intervals()
        .groupingSets(
            [["stage", "exposure"], ["stage", "julian_day"], ["stage", *_JOIN_KEY]],
            "stage",
            *visit_columns,
            *_JOIN_KEY,
        )
        .agg(count("*").alias("weight"))
    )
    values = (
        join_climate(counts, data.climate, study.missing_covariate, spread_by=None)
        .unpivot(
            ["stage", "site", "weight"], [*visit_columns, *CLIMATE], "measure", "value"
        )
        .filter(
            when(col("measure").isin(visit_columns), isnotnull("value")).otherwise(
                isnotnull("site")
            )
        )
    )
    return summarise_weighted_values(values, ["stage", "measure"]).drop("null_count")


def covariate_correlations(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute pairwise Pearson correlations of the candidate predictors over egg-stage visits with measured climate."""
    data = StudyData(spark, data_dir, study)
    variables = sorted(["julian_day", *TREATMENTS, *CLIMATE])
    daily_counts = (
        filter_stage(data.visits(), NEST)
        .groupBy(*_JOIN_KEY, "julian_day")
        .count()
        .transform(join_management, data.management, spread_by=None)
        .transform(join_climate, data.climate, spread_by=None)
        .filter(all_of(is_measured(col(name)) for name in CLIMATE))
    )
    with cached(daily_counts.select(*variables, "count")) as df:
        row_count, _, stddevs, correlations = compute_moments(
            df, variables, weight="count"
        )
    pairs = [
        (
            variable_a,
            variable_b,
            row_count,
            float(correlations[i, j]) if stddevs[i] and stddevs[j] else None,
        )
        for (i, variable_a), (j, variable_b) in combinations(enumerate(variables), 2)
    ]
    return create_inline_table(
        spark,
        pairs,
        "variable_a string, variable_b string, row_count long, correlation double",
    )


def climate_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reduce the seven collinear climate variables to two principal components per complete site-year.

    The means, standard deviations, loadings and explained variance ratios are saved for scoring later years.
    """
    complete_climate = StudyData(spark, data_dir).climate.filter(
        all_of(is_finite(col(name)) for name in CLIMATE)
    )
    _, means, stddevs, correlations = compute_moments(complete_climate, CLIMATE)
    eigenvalues, eigenvectors = np.linalg.eigh(correlations)
    standardised = list(map(z_score, map(col, CLIMATE), means, stddevs))

    scores, loadings = [], []
    for rank, component in enumerate(("pc1", "pc2"), 1):
        weights = eigenvectors[:, -rank]
        weights = (weights * np.sign(weights[np.argmax(np.abs(weights))])).tolist()
        variance_ratio = max(eigenvalues[-rank], 0) / (eigenvalues.sum() or 1)
        scores.append(
            sum(value * weight for value, weight in zip(standardised, weights)).alias(
                component
            )
        )
        loadings += [
            (component, variance_ratio, *stats)
            for stats in zip(CLIMATE, means, stddevs, weights)
        ]

    schema = "component string, variance_share double, variable string, mean double, deviation double, weight double"
    path = join_path(
        resolve_output_folder(spark, output_dir, "climate_components"),
        "climate_loadings",
    )
    write_csv(create_inline_table(spark, loadings, schema).coalesce(1), path)
    return complete_climate.select(*_JOIN_KEY, *scores)


def _join_management_and_climate(data: StudyData) -> DataFrame:
    management = data.management.withColumn("has_management", lit(True))
    return management.join(
        data.climate.withColumn("has_climate", lit(True)), _JOIN_KEY, "full"
    )

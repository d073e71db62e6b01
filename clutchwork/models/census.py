"""Estimate abundance from the annual census with a dynamic N-mixture model (Royle, 2004).

The visit log only records nests that crews found. In the census, several observers count the same nests
independently, so the variation between their counts can be used to estimate the number of undetected nests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, hypot, lit

from clutchwork.dataset import StudyData
from clutchwork.models.abundance import fit_dynamics, species_group
from clutchwork.models.posteriors import Z_95
from clutchwork.models.reports import resolve_model_folder
from clutchwork.operators.abundance import SERIES_KEY
from clutchwork.operators.census import (
    DETECTION_KEY,
    estimate_detection_rates,
    pool_searches,
    count_searches,
    estimate_abundance,
)
from clutchwork.operators.joins import lookup_join, shuffled
from clutchwork.session import materialize
from clutchwork.sources.sinks import write_parquet
from clutchwork.storage import join_path
from clutchwork.study import DEFAULT_STUDY, Study

_MIN_PRIOR_SHAPE = 0.05


def census_detection(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate the single-search detection probability and its standard error per study species and technique."""
    return estimate_detection_rates(
        _count_searches_with_species_group(StudyData(spark, data_dir, study))
    )


def census_abundance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Estimate the true nest count per census site, year and species, with a 95% credible interval.

    Each year's searches are pooled to fit the dynamic model of `abundance_posterior`. Its prediction from the site's
    other years, treatments and climate is then used as a prior and updated with the individual counts. The interval
    accounts for detection error, and its lower bound is at least the largest count. `detection_clamped` flags rows
    whose detection probability was clamped to its limit. Detection rates and parameter draws are saved.
    """
    data = StudyData(spark, data_dir, study)
    folder = resolve_model_folder(spark, output_dir, "census_abundance")
    search_counts = materialize(_count_searches_with_species_group(data))
    detection_rates = write_parquet(
        estimate_detection_rates(search_counts), join_path(folder, "detection")
    )
    counts_with_rates = lookup_join(
        search_counts, detection_rates.drop("searches"), DETECTION_KEY, spread_by="site"
    )
    # Detection error is shared by all sites, so it should not downweight one count relative to another.
    posterior_df = fit_dynamics(
        materialize(pool_searches(counts_with_rates)).withColumn("doubt", lit(0.0)),
        data,
        folder,
    )
    priors = materialize(_with_gamma_prior(posterior_df))

    def margin_of_error(bound_col: str) -> Column:
        return hypot(
            col(bound_col) - col("abundance"),
            Z_95 * col("relative_error") * col("abundance"),
        )

    estimates = priors.join(
        shuffled(estimate_abundance(counts_with_rates, priors)), list(SERIES_KEY)
    ).select(
        *SERIES_KEY,
        col("all_searches").alias("searches"),
        "most_seen",
        "abundance",
        greatest(
            "most_seen",
            F.round(col("abundance") - margin_of_error("lower")).cast("long"),
        ).alias("lower"),
        F.round(col("abundance") + margin_of_error("upper"))
        .cast("long")
        .alias("upper"),
        "detection_clamped",
    )
    return write_parquet(estimates, join_path(folder, "abundance"))


def _count_searches_with_species_group(data: StudyData) -> DataFrame:
    search_counts = count_searches(data.table("nest_counts"), data.sites, data.study)
    return search_counts.withColumn("species_group", species_group(data.study))


def _with_gamma_prior(posterior_df: DataFrame) -> DataFrame:
    """Add a gamma prior for the expected nest count: its posterior without the year's own counts, which are reused later."""
    expected_nests = exp("mean")
    observed_nests = col("nests")
    detection = col("detection")
    prior_precision = greatest(
        col("own_sd") ** -2 - detection * expected_nests, lit(_MIN_PRIOR_SHAPE)
    )
    return posterior_df.withColumns(
        {
            "shape": greatest(
                prior_precision + detection * expected_nests - observed_nests,
                _MIN_PRIOR_SHAPE - col("most_seen"),
            ),
            "rate": prior_precision / expected_nests,
            "guess": observed_nests + (1 - detection) * expected_nests,
        }
    )

"""A dynamic model of nest abundance that accounts for imperfect detection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_distinct,
    exp,
    explode,
    floor,
    greatest,
    lit,
    ln,
    sqrt,
    to_json,
    when,
)

from clutchwork.dataset import StudyData
from clutchwork.models.designs import (
    UNKNOWN_TREATMENTS,
    aggregate_to_cells,
    with_covariates,
    with_unknown_treatment_indicators,
)
from clutchwork.models.detection import nests_found, with_detection_probability
from clutchwork.models.hierarchy import Posterior
from clutchwork.models.likelihoods import poisson_counts
from clutchwork.models.posteriors import (
    Z_95,
    fit_models_concurrently,
    save_posterior_draws,
)
from clutchwork.models.regression import RegressionSpec
from clutchwork.models.reports import resolve_model_folder
from clutchwork.operators.abundance import SERIES_KEY
from clutchwork.operators.joins import match, shuffled
from clutchwork.session import materialize
from clutchwork.sources.sinks import write_parquet
from clutchwork.storage import join_path
from clutchwork.study import DEFAULT_STUDY, SITE_YEAR, TREATMENTS, Study

ABUNDANCE_MODEL = RegressionSpec(
    poisson_counts,
    ("abundance",),
    ("intercept", *TREATMENTS, *UNKNOWN_TREATMENTS, "rain", "heat"),
    {"intercept": 1.0},
)

_OTHER_SPECIES = "other species"


def abundance_posterior(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Estimate total nests, including undetected ones, per site, year and species, with a 95% credible interval.

    Log abundance follows Gompertz dynamics: it reverts to a site-specific mean, shifted by treatment, climate and
    year effects. Observed nests are a Poisson count thinned by `detection`. Every nest in the study is included.
    Each study species has its own model, and all other species codes share one, with a series per site and code.
    Posterior draws of the model parameters are saved.
    """
    data = StudyData(spark, data_dir, study)
    model_dir = resolve_model_folder(spark, output_dir, "abundance_posterior")
    fitted_df = fit_dynamics(
        with_detection_probability(build_sighting_panel(data), data), data, model_dir
    )
    return write_parquet(
        _adjust_for_missed_nests(fitted_df), join_path(model_dir, "abundance")
    )


def species_group(study: Study) -> Column:
    """The code of a study species, and one name for all other species."""
    return when(col("species").isin(*study.fledging_days), col("species")).otherwise(
        _OTHER_SPECIES
    )


def fit_dynamics(panel_df: DataFrame, data: StudyData, model_dir: str) -> DataFrame:
    """Add the posterior `mean` and `sd` of log expected nests to the panel, and save the parameter draws."""
    panel_df = panel_df.withColumns(
        {
            "model": species_group(data.study),
            "series": to_json(array("site", "species")),
        }
    )
    model_names = [*data.study.fledging_days, _OTHER_SPECIES]
    cells_by_model = {
        name: build_abundance_cells(
            panel_df.filter(col("model") == name), data, "series"
        )
        for name in model_names
    }
    posteriors, fitted_df = fit_models_concurrently(
        data.spark, cells_by_model, ABUNDANCE_MODEL, Posterior.fitted, drifting=True
    )
    save_posterior_draws(data.spark, posteriors, model_dir)
    return panel_df.drop("model").join(
        shuffled(fitted_df.withColumnRenamed("site", "series")), ["series", "year"]
    )


def build_sighting_panel(data: StudyData) -> DataFrame:
    """Return `nests_found`, zero-filled per site and season for study species and any other recorded at that site.

    Seasons are the study's panel years, plus any year in which at least half as many sites had nests as in the peak
    year. The remaining years are mostly typos, so a missing count there is not evidence of absence.
    """
    counts_df = materialize(nests_found(data))
    study = data.study
    active_sites_by_year = dict(
        counts_df.groupBy("year").agg(count_distinct("site")).collect()
    )
    seasons = {
        year
        for year, num_sites in active_sites_by_year.items()
        if 2 * num_sites >= max(active_sites_by_year.values())
    }
    seasons.update(range(study.first_year, study.last_panel_year + 1))
    grid_df = (
        data.sites.select(
            "site", explode(lit(list(study.fledging_days))).alias("species")
        )
        .union(counts_df.select("site", "species"))
        .distinct()
        .withColumn("year", explode(lit(sorted(seasons))))
    )
    return match(grid_df, counts_df, SERIES_KEY, "full").fillna(0)


def build_abundance_cells(
    panel_df: DataFrame, data: StudyData, series: str = "site"
) -> DataFrame:
    """Convert a panel with one row per `series` and year into cells for the abundance model.

    Uncertainty in the detection probability increases a count's variance, which lowers its weight in the fit.
    """
    detection = col("detection")
    weight = 1 / (1 + col("nests") * col("doubt") * (1 / detection - 1) ** 2)
    counts_df = panel_df.withColumns(
        {"count": col("nests"), "offset": ln(detection), "weight": weight}
    )
    design_df = with_unknown_treatment_indicators(
        with_covariates(counts_df, data, climate=True, unknown_treatment=None)
    )
    return aggregate_to_cells(
        design_df.withColumn("site", col(series)),
        ABUNDANCE_MODEL.terms,
        [*SITE_YEAR, "count", "offset"],
    )


def _adjust_for_missed_nests(fitted_df: DataFrame) -> DataFrame:
    """Estimate total abundance from the `mean` and `sd` of log expected nests.

    Missed nests are Poisson with an uncertain mean. Their bounds are quantiles of the gamma distribution with the
    same mean and variance, computed with the Wilson-Hilferty approximation and rounded outwards to whole nests.
    """
    observed = col("nests")
    detection = col("detection")
    # Zero counts only bound a shared parameter from above, so its large variance must not inflate the expectation.
    expected = exp(col("mean") + col("own_sd") ** 2 / 2)
    missed = expected * (1 - detection)
    cube_root_variance = (
        1 / missed + (1 + col("sd") ** 2) * (1 + col("doubt")) - 1
    ) / 9

    def quantile(z: float) -> Column:
        return (
            missed
            * greatest(1 - cube_root_variance + z * sqrt(cube_root_variance), lit(0.0))
            ** 3
        )

    return fitted_df.select(
        *SERIES_KEY,
        observed.alias("nests_found"),
        detection,
        expected.alias("expected_nests"),
        (observed + missed).alias("abundance"),
        (observed + floor(quantile(-Z_95))).alias("lower"),
        (observed + ceil(greatest(quantile(Z_95), missed))).alias("upper"),
    )

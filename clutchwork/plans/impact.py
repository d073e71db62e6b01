"""Before-after control-impact (BACI) analyses of the effect of fences and lights on nest predation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    sqrt,
    stddev_samp,
    try_divide,
    try_subtract,
    when,
)

from clutchwork.dataset import StudyData
from clutchwork.functions.values import all_of, is_finite
from clutchwork.operators.covariates import join_management
from clutchwork.operators.joins import shuffled
from clutchwork.operators.nearest import find_nearest_neighbours
from clutchwork.operators.resampling import sign_flip_test
from clutchwork.operators.scaling import compute_column_scales, z_score
from clutchwork.operators.treatments import (
    AFTER,
    BEFORE,
    find_treatment_spells,
    compute_control_differences,
    label_periods,
    unpivot_treatment_flags,
)
from clutchwork.session import materialize
from clutchwork.study import DEFAULT_STUDY, LOSS_FLAGS, SITE_YEAR, TREATMENTS, Study

# A standard deviation of the site averages below this fraction of their mean is treated as floating-point error.
_SD_TOLERANCE = 1e-13


def treatment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive years in which a site had a treatment, and whether it was then withdrawn."""
    return find_treatment_spells(StudyData(spark, data_dir).management)


def treatment_loss_rates(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute daily loss rates by cause and treatment combination, and their ratio to the untreated rate."""
    data = StudyData(spark, data_dir, study)
    causes = list(LOSS_FLAGS.values())
    is_untreated = all_of(col(name) == 0 for name in TREATMENTS)
    baseline_rate = F.max(when(is_untreated, col("daily_rate"))).over(
        Window.partitionBy("stage", "cause")
    )
    return (
        data.intervals()
        .groupBy("stage", *SITE_YEAR)
        .agg(
            F.sum("exposure").alias("days"),
            *(count_if(col("outcome") == cause).alias(cause) for cause in causes),
        )
        .transform(join_management, data.management, spread_by=None)
        .groupBy("stage", *TREATMENTS)
        .agg(
            F.sum("days").alias("exposure_days"),
            *(F.sum(cause).alias(cause) for cause in causes),
        )
        .filter(col("exposure_days") > 0)
        .unpivot(["stage", *TREATMENTS, "exposure_days"], causes, "cause", "losses")
        .select("stage", *TREATMENTS, "cause", "exposure_days", "losses")
        .withColumn("daily_rate", col("losses") / col("exposure_days"))
        .withColumn("rate_ratio", try_divide("daily_rate", baseline_rate))
    )


def impact_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each study site's years as before, after, withdrawn or control, separately for each treatment."""
    data = StudyData(spark, data_dir)
    return label_periods(data.management, data.sites)


def impact_contrast(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate each treatment's effect per treated site as a difference-in-differences in predation rate.

    A negative effect means fewer predations per nest-day under the treatment, relative to the controls.
    """
    diffs_by_period = {
        period: when(col("period") == period, col("gap")) for period in (BEFORE, AFTER)
    }
    return (
        _load_control_differences(spark, data_dir, study)
        .groupBy("treatment", "site")
        .agg(
            *(
                count(diff).cast("int").alias(f"years_{period}")
                for period, diff in diffs_by_period.items()
            ),
            *(
                avg(diff).alias(f"gap_{period}")
                for period, diff in diffs_by_period.items()
            ),
        )
        .withColumn("effect", col("gap_after") - col("gap_before"))
        .filter(isnotnull("effect"))
    )


def impact_event_study(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Average the difference from the controls by years since treatment began, to show pre-trends or effect decay."""
    return (
        _load_control_differences(spark, data_dir, study)
        .groupBy("treatment", try_subtract("year", "start_year").alias("relative_year"))
        .agg(
            count("*").alias("sites"),
            avg("gap").alias("mean_gap"),
            (stddev_samp("gap") / sqrt(count("*"))).alias("std_error"),
        )
    )


def impact_permutation_test(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Test the significance of each treatment's mean effect by randomly flipping the signs of the site effects."""
    results = sign_flip_test(
        impact_contrast(spark, data_dir, study), "treatment", "site", "effect"
    )
    return results.withColumnRenamed("units", "sites")


def matched_control_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each treatment, match treated sites to the nearest never-treated site by mean precipitation and temperature."""
    data = StudyData(spark, data_dir)
    climate_means = (
        data.climate.filter(is_finite(col("ppt")) & is_finite(col("tmean")))
        .join(data.sites, "site", "left_semi")
        .groupBy("site")
        .agg(avg("ppt").alias("x"), avg("tmean").alias("y"))
    )
    standardised = {
        axis: z_score(
            col(axis),
            mean,
            stddev if stddev and stddev > _SD_TOLERANCE * abs(mean) else 0,
        )
        for axis, mean, stddev in compute_column_scales(
            climate_means, ["x", "y"]
        ).collect()
    }
    treatment_status = (
        unpivot_treatment_flags(data.management)
        .groupBy("treatment", "site")
        .agg((F.max("flag") == 1).alias("treated"))
    )
    sites = materialize(
        treatment_status.join(shuffled(climate_means.withColumns(standardised)), "site")
    )
    treated = sites.filter("treated")
    controls = sites.filter(~col("treated"))
    nearest = find_nearest_neighbours(treated, controls, "treatment", "site")
    pairs = treated.join(shuffled(nearest), ["treatment", "site"], "left")
    return pairs.select(
        "treatment", "site", col("neighbour").alias("control_site"), "distance"
    )


def _load_control_differences(
    spark: SparkSession, data_dir: str, study: Study
) -> DataFrame:
    data = StudyData(spark, data_dir, study)
    return compute_control_differences(
        label_periods(data.management, data.sites), data.nest_predation()
    )

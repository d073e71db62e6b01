"""Season reports for site managers: abundance, phenology, productivity, survey effort and failure episodes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lag,
    lit,
    percentile,
    try_divide,
    when,
    xxhash64,
    year,
)

from clutchwork.dataset import StudyData
from clutchwork.functions.fates import in_chick_stage
from clutchwork.functions.values import recode
from clutchwork.operators.abundance import SERIES_KEY, compute_peak_active_nests
from clutchwork.study import DEFAULT_STUDY, HATCH, NEST, SITE_YEAR, Study

# 2^13 registers give a standard error of about 1.1%.
_SKETCH_BITS = 13


def failure_episodes(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    max_gap_days: int = 3,
    min_losses: int = 3,
) -> DataFrame:
    """Sessionise losses by site and cause into episodes (e.g. floods), splitting on gaps over `max_gap_days`."""
    group_key = ("site", "outcome")
    date_window = Window.partitionBy(*group_key).orderBy("last_date")
    is_new_episode = (
        datediff("last_date", lag("last_date").over(date_window)) > max_gap_days
    )
    return (
        StudyData(spark, data_dir, study)
        .outcomes()
        .filter("failed")
        .groupBy(*group_key, "last_date")
        .agg(
            F.count("*").alias("lost"), count_if(in_chick_stage()).alias("broods_lost")
        )
        .withColumn("after_lull", is_new_episode)
        .withColumn("episode", count_if("after_lull").over(date_window))
        .groupBy(*group_key, "episode")
        .agg(
            F.min("last_date").alias("start_date"),
            F.max("last_date").alias("end_date"),
            F.sum("lost").alias("losses"),
            F.sum("broods_lost").alias("brood_losses"),
        )
        .filter(col("losses") >= min_losses)
        .drop("episode")
    )


def peak_active_nests(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate breeding pairs as the peak number of concurrently active nests, so renesting pairs count once."""
    return compute_peak_active_nests(StudyData(spark, data_dir, study).outcomes(NEST))


def site_year_productivity(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report nests, hatched nests, fledged broods and fledglings per nest for each site, year and species."""
    data = StudyData(spark, data_dir, study)
    fledglings = when(
        col("max_chicks") > 0, F.round(col("proportion") * col("max_chicks"))
    ).otherwise(0)
    nests = data.outcomes(NEST).select(*SERIES_KEY, "outcome")
    broods = data.broods().select(
        "site", year("first_date").alias("year"), "species", fledglings.alias("flown")
    )
    return (
        nests.unionByName(broods, allowMissingColumns=True)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("outcome").alias("nests"),
            count_if(col("outcome") == HATCH).alias("hatched"),
            F.count("flown").alias("fledged_broods"),
            coalesce(F.sum(col("flown").cast("long")), lit(0)).alias("fledglings"),
        )
        .withColumn("fledglings_per_nest", try_divide("fledglings", "nests"))
    )


def nesting_phenology(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute percentiles of the day nests are first seen per species and year, and the shift from the all-years median."""
    # Exact percentiles need only one counter per day of the year. Rows with a null year aggregate all years.
    day_percentiles = percentile("julian_day", [0.1, 0.5, 0.9], col("count"))
    seasons = (
        StudyData(spark, data_dir, study)
        .outcomes(NEST)
        .groupBy("species", "year", "julian_day")
        .count()
        .groupingSets([["species", "year"], ["species"]], "species", "year")
        .agg(
            F.sum("count").alias("nests"),
            *(
                day_percentiles[i].alias(name)
                for i, name in enumerate(("early_day", "median_day", "late_day"))
            ),
        )
    )
    overall_median_day = F.max(when(isnull("year"), col("median_day"))).over(
        Window.partitionBy("species")
    )
    return seasons.withColumn(
        "shift_days", col("median_day") - overall_median_day
    ).filter(isnotnull("year"))


def visit_effort(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Summarise survey days and intervals between visits per site, year and monitoring technique."""
    group_key = (*SITE_YEAR, "technique")
    interval = when(col("exposure") > 0, col("exposure"))
    count = col("count")
    return (
        StudyData(spark, data_dir, study)
        .intervals()
        .groupingSets(
            [[*group_key, "visit_date"], [*group_key, "exposure"]],
            *group_key,
            "visit_date",
            "exposure",
        )
        .count()
        .groupBy(*group_key)
        .agg(
            F.sum(when(isnotnull("visit_date"), count)).alias("visits"),
            F.count("visit_date").alias("survey_days"),
            F.sum(when(interval.isNotNull(), count).otherwise(0)).alias("intervals"),
            percentile(interval, 0.5, count).alias("median_interval"),
            F.max(interval).alias("longest_interval"),
        )
    )


def approx_distinct_nests(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate the number of distinct nest ids monitored per site and year, per site, per year and overall.

    One HyperLogLog sketch is built per site and year, and the sketches are merged for the coarser levels.
    """
    # Hash the ids first because the sketch ignores empty strings.
    nest_hash = when(isnotnull("nest"), xxhash64("nest"))
    level = recode(grouping_id(), {0: "site_year", 1: "site", 2: "year"}, "all")
    return (
        StudyData(spark, data_dir, study)
        .visits()
        .groupBy(*SITE_YEAR)
        .agg(
            F.count("*").alias("count"),
            hll_sketch_agg(nest_hash, _SKETCH_BITS).alias("sketch"),
        )
        .cube(*SITE_YEAR)
        .agg(
            level.alias("level"),
            F.sum("count").alias("visits"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("nests"),
        )
        .select("level", *SITE_YEAR, "visits", "nests")
    )

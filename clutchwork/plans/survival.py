"""Descriptive survival statistics: totals, rates and curves."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    datediff,
    grouping_id,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    sqrt,
    struct,
)

from clutchwork.dataset import StudyData
from clutchwork.functions.fates import stage_status
from clutchwork.operators.intervals import aggregate_fate_totals
from clutchwork.operators.life_tables import (
    estimate_cumulative_incidence,
    estimate_daily_survival_mle,
    estimate_kaplan_meier,
    compute_weekly_hazard,
)
from clutchwork.operators.ordered import with_window_measures, lag_value
from clutchwork.operators.resampling import bootstrap_daily_survival
from clutchwork.session import materialize, resolve_output_folder
from clutchwork.sources.sinks import write_csv
from clutchwork.storage import join_path
from clutchwork.study import DEFAULT_STUDY, VISIT_ORDER, Study

logger = logging.getLogger(__name__)

_STAGE_AND_SPECIES = ("stage", "species")
_PERCENTILES = (25, 50, 75, 95, 99)
_RANK_ACCURACY = 1000


def site_year_fates(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return total exposure days and the number of histories ending in each fate, by stage, site and year."""
    return aggregate_fate_totals(StudyData(spark, data_dir, study).intervals())


def daily_survival_rates(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return Mayfield daily survival rates per stage, cubed by species, technique and year.

    `rolled_up` is the grouping ID, a bitmask of the rolled-up dimensions: 4 for species, 2 for technique, 1 for year.
    """
    dimensions = ("species", "technique", "year")
    aggregates = {
        "histories": count("*"),
        "exposure_days": F.sum("exposure"),
        "losses": count_if("failed"),
    }
    survival = col("daily_survival")
    exposure_days = col("exposure_days")
    return (
        StudyData(spark, data_dir, study)
        .outcomes()
        .filter(col("exposure") > 0)
        .groupBy("stage", *dimensions)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .cube("stage", *dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *(F.sum(name).alias(name) for name in aggregates),
        )
        .filter(isnotnull("stage"))
        .select(
            "stage",
            "rolled_up",
            *dimensions,
            *aggregates,
            (1 - col("losses") / exposure_days).alias("daily_survival"),
        )
        .withColumn("std_error", sqrt(survival * (1 - survival) / exposure_days))
    )


def survival_curves(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return Kaplan-Meier survival curves over days under observation, by stage and species."""
    return estimate_kaplan_meier(
        StudyData(spark, data_dir, study).outcomes(), _STAGE_AND_SPECIES
    )


def cumulative_incidence(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the cumulative incidence of each competing fate over days under observation, by stage and species."""
    return estimate_cumulative_incidence(
        StudyData(spark, data_dir, study).outcomes(), _STAGE_AND_SPECIES
    )


def seasonal_hazard(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the daily hazard rate by week of the season, splitting each interval's days across the weeks it spans."""
    return compute_weekly_hazard(
        StudyData(spark, data_dir, study).intervals(), _STAGE_AND_SPECIES
    )


def site_daily_survival_fit(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate daily survival per stage and site by maximum likelihood, treating losses as interval-censored."""
    return estimate_daily_survival_mle(
        StudyData(spark, data_dir, study).intervals(), ["stage", "site"]
    )


def bootstrap_survival_intervals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Estimate daily survival per stage and species, with 95% confidence intervals from bootstrapping whole histories.

    The saved table also records whether each interval converged, and a warning is logged if any did not.
    """
    intervals = bootstrap_daily_survival(
        StudyData(spark, data_dir, study).outcomes(), _STAGE_AND_SPECIES
    )
    intervals = materialize(intervals)
    table_name = "bootstrap_survival_intervals"
    path = join_path(resolve_output_folder(spark, output_dir, table_name), table_name)
    write_csv(intervals, path)
    if unconverged_count := intervals.filter(~col("converged")).count():
        logger.warning(
            "%d intervals in %s had not converged when resampling stopped",
            unconverged_count,
            path,
        )
    return intervals.drop("resamples", "converged")


def approx_exposure_quantiles(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return approximate quantiles of exposure days by stage, species and outcome, with at most 0.1% rank error."""
    group_keys = (*_STAGE_AND_SPECIES, "outcome")
    quantiles = percentile_approx(
        "exposure", [percent / 100 for percent in _PERCENTILES], _RANK_ACCURACY
    )
    return (
        StudyData(spark, data_dir, study)
        .outcomes()
        .groupBy(*group_keys)
        .agg(
            count("*").alias("histories"),
            quantiles.alias("days"),
            lit(list(_PERCENTILES)).alias("percent"),
        )
        .select(*group_keys, "histories", inline(arrays_zip("percent", "days")))
        .select(*group_keys, "percent", "histories", "days")
    )


def status_transitions(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the count, share and mean elapsed days of each stage and status transition between consecutive visits."""
    data = StudyData(spark, data_dir, study)
    visits = data.visits().withColumn("status", stage_status())
    lag_measures = {"before": lag_value(struct("stage", "status", "visit_date"))}
    transitions = (
        with_window_measures(
            visits, ["nest"], VISIT_ORDER, lag_measures, heavy=data.heavy_nests
        )
        .filter(isnotnull("before"))
        .groupBy(
            col("before.stage").alias("from_stage"),
            col("before.status").alias("from_status"),
            col("stage").alias("to_stage"),
            col("status").alias("to_status"),
        )
        .agg(
            count("*").alias("transitions"),
            avg(datediff("visit_date", "before.visit_date")).alias("mean_days"),
        )
    )
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("from_stage", "from_status")
    )
    return transitions.withColumn("share", col("transitions") / outgoing_total)

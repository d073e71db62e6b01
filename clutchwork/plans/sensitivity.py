"""Sensitivity analyses that measure how the study tables change under alternative preparation rules."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
    year,
)

from clutchwork.dataset import StudyData
from clutchwork.functions.values import recode
from clutchwork.operators.broods import fledged_broods
from clutchwork.operators.changes import differences
from clutchwork.operators.histories import history_ends
from clutchwork.operators.joins import match
from clutchwork.sources.inline import create_inline_table
from clutchwork.study import (
    CHICK,
    DEFAULT_STUDY,
    FLEDGED,
    LOSS_STATUSES,
    NEST,
    SUCCESS,
    UNKNOWN,
    VISIT_ORDER,
    Study,
)


def hatch_gap_days(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the days between each nest's last egg visit and first chick visit, which neither exposure table counts."""

    def when_stage(stage: str, value: Column) -> Column:
        return when(col("stage") == stage, value)

    visit_date = col("visit_date")
    nests = (
        StudyData(spark, data_dir, study)
        .visits()
        .groupBy("nest")
        .agg(
            F.min(when_stage(NEST, struct(*VISIT_ORDER, "species", "site"))).alias(
                "found"
            ),
            F.max(when_stage(NEST, visit_date)).alias("last_nest_date"),
            F.min(when_stage(CHICK, visit_date)).alias("first_chick_date"),
            F.max(when_stage(CHICK, visit_date)).alias("last_chick_date"),
        )
    )
    counted_days = datediff("last_nest_date", "found.visit_date") + datediff(
        "last_chick_date", "first_chick_date"
    )
    return nests.dropna(subset=["last_nest_date", "first_chick_date"]).select(
        "nest",
        "found.species",
        "found.site",
        year("found.visit_date").alias("year"),
        "last_nest_date",
        "first_chick_date",
        datediff("first_chick_date", "last_nest_date").alias("gap_days"),
        counted_days.alias("counted_days"),
    )


def fledging_rule_conflicts(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return broods classified as fledged by either the brood table or the chick exposure table, but not both.

    In the brood table, age overrides any status; in the exposure table, it overrides only an unknown status.
    """
    data = StudyData(spark, data_dir, study)
    chick_outcomes = data.outcomes(CHICK).select(
        "nest",
        col("outcome").alias("chick_outcome"),
        col("exposure").alias("chick_days"),
    )
    broods = data.broods().select("nest", col("exposure").alias("brood_days"))
    return (
        match(chick_outcomes, broods, ["nest"], "full")
        .withColumn("in_brood_table", isnotnull("brood_days"))
        .filter(col("in_brood_table") != col("chick_outcome").eqNullSafe(SUCCESS))
        .select("nest", "chick_outcome", "chick_days", "in_brood_table", "brood_days")
    )


def blank_status_sensitivity(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the changes to the brood table when a blank chick status is treated as missing, not as a brood visit."""
    data = StudyData(spark, data_dir, study)
    compare_columns = ("exposure", "proportion", "prop_flag")
    old_df, new_df = (
        data.per_nest(
            fledged_broods, replace(study, blank_is_missing=blank_is_missing)
        ).select("nest", *compare_columns)
        for blank_is_missing in (False, True)
    )
    diff_columns = (
        col(side)[name].alias(f"{side}_{name}")
        for name in compare_columns
        for side in ("old", "new")
    )
    return differences(old_df, new_df, ["nest"]).select("nest", "change", *diff_columns)


def fledge_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    thresholds: Iterable[int] = range(15, 36),
) -> DataFrame:
    """Return fledging success per species for each age threshold above which an unknown fate counts as a success."""
    thresholds = list(thresholds)
    last_status = col("last.status")
    outcome_counts = (
        StudyData(spark, data_dir, study)
        .per_nest(history_ends, CHICK)
        .groupBy(
            col("last.species").alias("species"),
            "exposure",
            (last_status == FLEDGED).alias("fledged"),
            (recode(last_status, LOSS_STATUSES) == UNKNOWN).alias("unknown"),
        )
        .count()
    )
    is_upgraded = col("unknown") & (col("exposure") > col("threshold"))
    count_conditions = {
        "broods": lit(True),
        "unknown_broods": col("unknown"),
        "upgraded": is_upgraded,
        "successes": is_upgraded | col("fledged"),
    }
    totals = (
        outcome_counts.withColumn("threshold", explode(lit(thresholds)))
        .groupBy("species", "threshold")
        .agg(
            *(
                F.sum(when(condition, col("count"))).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    sweep_grid = [
        (species, threshold)
        for species in study.fledging_days
        for threshold in thresholds
    ]
    return (
        create_inline_table(spark, sweep_grid, "species string, threshold int")
        .join(totals, ["species", "threshold"], "left")
        .fillna(0, subset=list(count_conditions))
        .withColumn("success_share", try_divide("successes", "broods"))
    )

"""Compute exposure intervals: the days a nest or brood was at risk between consecutive visits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit

from clutchwork.functions.fates import in_chick_stage
from clutchwork.operators.fates import name_outcomes, one_hot_encode_fates
from clutchwork.operators.ordered import (
    Measure,
    with_window_measures,
    is_last_row,
    group_aggregate,
    lag_value,
    running_min,
)
from clutchwork.operators.skew import HeavyGroups
from clutchwork.operators.visits import (
    date_features,
    filter_stage,
    project,
    tag_technique,
)
from clutchwork.study import (
    CHICK,
    DEFAULT_STUDY,
    FATE_FLAGS,
    SITE_YEAR,
    VISIT_ORDER,
    Study,
)

INTERVAL_COLUMNS = (
    *(
        "seq",
        "nest",
        "stage",
        "species",
        "site",
        "year",
        "technique",
        "visit_date",
        "julian_day",
    ),
    *("exposure", "total_exposure", "is_last", "ever_chick", "outcome", "failed"),
)
TOTALS_KEY = ("stage", *SITE_YEAR)
FATE_TOTAL_COLUMNS = ("visits", "nests", "exposure_days", *FATE_FLAGS)


def exposure_days(date_col: str = "visit_date") -> Measure:
    """Return the days since the previous visit, or 0 for the first visit."""
    return lag_value(col(date_col)).then(
        lambda previous_date: coalesce(datediff(date_col, previous_date), lit(0))
    )


def cumulative_exposure(date_col: str = "visit_date") -> Measure:
    """Return the running total of exposure, computed as the days since the first visit."""
    return running_min(col(date_col)).then(
        lambda first_date: datediff(date_col, first_date)
    )


def is_last_visit() -> Measure:
    """Flag the last visit of each history. Exactly one visit is flagged, and only it can have a fate."""
    return is_last_row()


def any_visit_matches(condition: Column) -> Measure:
    """Return whether any visit to the nest, in either stage, satisfies `condition`."""
    return group_aggregate(F.max, condition)


def build_intervals(
    visits: DataFrame,
    study: Study = DEFAULT_STUDY,
    stage: str | None = None,
    heavy_nests: HeavyGroups | None = None,
) -> DataFrame:
    """Add exposure and outcome columns to the in-scope visits of one stage, or both if `stage` is None.

    Exposure resets at each stage, so the days between the last nest-stage visit and the first chick-stage
    visit count towards neither.
    """
    measures = {
        "exposure": exposure_days(),
        "total_exposure": cumulative_exposure(),
        "is_last": is_last_visit(),
    }
    # The nest stage needs chick visits to detect a hatch; the chick stage can be filtered up front.
    if stage == CHICK:
        visits = filter_stage(visits, CHICK).withColumn("ever_chick", lit(True))
    else:
        measures["ever_chick"] = any_visit_matches(in_chick_stage())
    return (
        with_window_measures(
            visits,
            ["nest"],
            VISIT_ORDER,
            measures,
            restart=["stage"],
            heavy=heavy_nests,
        )
        .transform(filter_stage, stage)
        .transform(name_outcomes, study.fledging_days)
        # Recomputing these columns is cheaper than carrying them through the shuffle.
        .transform(date_features)
        .transform(tag_technique, study.technique_prefixes, study.default_technique)
        .transform(project, INTERVAL_COLUMNS)
    )


def aggregate_fates_by_nest(intervals: DataFrame) -> DataFrame:
    """Compute per-nest subtotals for each stage, site and year."""
    return (
        one_hot_encode_fates(intervals)
        .groupBy(*TOTALS_KEY, "nest")
        .agg(
            count("*").alias("visits"),
            lit(1).alias("nests"),
            F.sum("exposure").alias("exposure_days"),
            *(F.sum(flag).alias(flag) for flag in FATE_FLAGS),
        )
    )


def aggregate_fate_totals(intervals: DataFrame) -> DataFrame:
    """Compute total visits, nests, exposure days and fates per stage, site and year."""
    return (
        aggregate_fates_by_nest(intervals)
        .groupBy(*TOTALS_KEY)
        .agg(*(F.sum(name).alias(name) for name in FATE_TOTAL_COLUMNS))
    )

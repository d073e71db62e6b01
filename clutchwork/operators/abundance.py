"""Nest counts per site, year and species."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    explode,
    inline,
    lit,
    min_by,
    struct,
)

from clutchwork.study import DEFAULT_STUDY, SITE_YEAR, VISIT_ORDER, Study

SERIES_KEY = (*SITE_YEAR, "species")


def first_sightings(visits: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per nest with `aggregates`, attributed to the site, year and species of its first visit."""
    first_visit = F.min(struct(*VISIT_ORDER, *SERIES_KEY))
    return visits.groupBy("nest").agg(
        *(first_visit[name].alias(name) for name in SERIES_KEY), *aggregates
    )


def complete_panel(
    counts: DataFrame, sites: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Expand `counts` to every study site, panel year and study species, filling missing counts with 0."""
    grid = (
        sites.select("site")
        .withColumn(
            "year",
            explode(lit(list(range(study.first_year, study.last_panel_year + 1)))),
        )
        .withColumn("species", explode(lit(list(study.fledging_days))))
    )
    return grid.join(counts, list(SERIES_KEY), "left").fillna(0)


def compute_peak_active_nests(outcomes: DataFrame) -> DataFrame:
    """Count nest histories per site, year and species, with the peak number active on one day and its earliest date."""
    start_event = struct(col("first_date").alias("day"), lit(1).alias("step"))
    end_event = struct(date_add("last_date", 1).alias("day"), lit(-1).alias("step"))
    daily_changes = (
        outcomes.select(*SERIES_KEY, inline(array(start_event, end_event)))
        .groupBy(*SERIES_KEY, "day")
        .agg(F.sum("step").alias("net"), count_if(col("step") > 0).alias("found"))
    )
    return (
        daily_changes.withColumn(
            "active", F.sum("net").over(Window.partitionBy(*SERIES_KEY).orderBy("day"))
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("found").alias("nests"),
            F.max("active").alias("peak_nests"),
            min_by("day", struct(-col("active"), "day")).alias("peak_date"),
        )
    )

"""Aggregate and order visit histories. A history is the set of visits to one nest in one stage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, expr, inline, isnull

from clutchwork.functions.fates import in_chick_stage
from clutchwork.operators.fates import name_outcomes
from clutchwork.operators.joins import lookup_join
from clutchwork.operators.ordered import with_window_measures, row_position, running_sum
from clutchwork.operators.skew import HeavyGroups
from clutchwork.operators.visits import (
    date_features,
    filter_stage,
    project,
    tag_technique,
)
from clutchwork.session import materialize
from clutchwork.study import CHICK, DEFAULT_STUDY, STAGES, VISIT_ORDER, Study

OUTCOME_COLUMNS = (
    *("nest", "stage", "species", "site", "year", "technique", "julian_day"),
    *("first_date", "last_date", "visits", "exposure", "outcome", "failed"),
)

_STAGE_ENDPOINTS_SQL = """struct(
    '{stage}' AS stage,
    min(if(stage = '{stage}', struct(visit_date, seq, species, site), NULL)) AS first,
    max(if(stage = '{stage}', struct(visit_date, seq, species, {stage}_status AS status), NULL)) AS last,
    count_if(stage = '{stage}') AS visits
)"""


def history_ends(visits: DataFrame, stage: str | None = None) -> DataFrame:
    """Return the `first` and `last` visit structs, `visits`, `exposure` and `ever_chick` per nest and stage.

    Uses a single aggregation with fixed-size state per nest, so skewed nests are partially aggregated
    before the shuffle and the same code works for streaming DataFrames.
    """
    endpoints = array(
        *(
            expr(_STAGE_ENDPOINTS_SQL.format(stage=stage_name))
            for stage_name in STAGES
            if stage in (None, stage_name)
        )
    )
    return (
        (filter_stage(visits, CHICK) if stage == CHICK else visits)
        .groupBy("nest")
        .agg(F.max(in_chick_stage()).alias("ever_chick"), endpoints.alias("ends"))
        .select("nest", "ever_chick", inline("ends"))
        .filter(col("visits") > 0)
        .withColumn("exposure", datediff("last.visit_date", "first.visit_date"))
    )


def collapse_histories(
    visits: DataFrame, study: Study = DEFAULT_STUDY, stage: str | None = None
) -> DataFrame:
    """Aggregate in-scope visits to one row per nest and stage, with first-visit attributes, exposure and outcome."""
    passthrough_cols = ("nest", "stage", "visits", "exposure")
    # The outcome is derived from the last visit, while the reported species and site come from the first.
    last_visit_exprs = (
        "true AS is_last",
        "last.species",
        "last.status AS nest_status",
        "last.status AS chick_status",
    )
    attribute_exprs = (
        "first.species",
        "first.site",
        "first.visit_date AS first_date",
        "last.visit_date AS last_date",
    )
    return (
        history_ends(visits, stage)
        .selectExpr(
            *passthrough_cols,
            *last_visit_exprs,
            "exposure AS total_exposure",
            "ever_chick",
            "first",
            "last"
        )
        .transform(name_outcomes, study.fledging_days)
        .selectExpr(*passthrough_cols, *attribute_exprs, "outcome", "failed")
        .transform(date_features, "first_date")
        .transform(tag_technique, study.technique_prefixes, study.default_technique)
        .transform(project, OUTCOME_COLUMNS)
    )


def with_visit_number(
    visits: DataFrame, heavy_nests: HeavyGroups | None = None
) -> DataFrame:
    """Add `visit_number`, the row number of each visit within its nest across both stages."""
    return with_window_measures(
        visits,
        ["nest"],
        VISIT_ORDER,
        {"visit_number": row_position()},
        heavy=heavy_nests,
    )


def with_sort_position(
    visits: DataFrame, heavy_nests: HeavyGroups | None = None
) -> DataFrame:
    """Add `visit_number` and `sort_position`, the global row number by nest (nulls last), date and `seq`.

    Only the nests are sorted globally. A visit's position is its `visit_number` plus its nest's offset,
    the number of visits to all preceding nests.
    """
    visit_counts = materialize(visits.groupBy("nest").count())
    preceding_visits = running_sum(col("count")).then(
        lambda running_total: running_total - col("count")
    )
    offsets = materialize(
        with_window_measures(
            visit_counts, [], [isnull("nest"), "nest"], {"_earlier": preceding_visits}
        ).drop("count")
    )
    joined_df = lookup_join(
        with_visit_number(visits, heavy_nests), offsets, ["nest"], heavy=heavy_nests
    )
    return joined_df.withColumn(
        "sort_position", col("_earlier") + col("visit_number")
    ).drop("_earlier")


def get_nest_history(visits: DataFrame, nest_id: str | None) -> DataFrame:
    """Return the visits to one nest, ordered by `visit_number`. Pass None for visits with a null nest id."""
    return with_visit_number(visits.filter(col("nest").eqNullSafe(nest_id))).orderBy(
        "visit_number"
    )

"""The brood table: one row per fledged brood, with the proportion of its chicks that reached fledging age."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    dayofyear,
    greatest,
    least,
    lit,
    struct,
    when,
)

from clutchwork.functions.fates import fledging_ratio
from clutchwork.functions.values import first_match, recode
from clutchwork.operators.visits import filter_not_null
from clutchwork.study import DEFAULT_STUDY, FLEDGED, VISIT_ORDER, Study

BROOD_COLUMNS = (
    *(
        "nest",
        "species",
        "site",
        "technique",
        "first_date",
        "last_date",
        "julian_day",
        "exposure",
    ),
    *("max_chicks", "proportion", "prop_flag"),
)


def brood_first_last_aggs() -> list[Column]:
    """Return aggregates for the first visit's species, site and technique and the last visit's status, even if null."""
    attribute_columns = ("species", "site", "technique")
    first_visit = F.min(struct(*VISIT_ORDER, *attribute_columns))
    last_visit = F.max(struct(*VISIT_ORDER, "chick_status"))
    return [
        *(first_visit[name].alias(name) for name in attribute_columns),
        last_visit["chick_status"].alias("last_status"),
    ]


def brood_span_aggs() -> list[Column]:
    """Return aggregates for the first and last date, the day of year of the first, and the days between them."""
    first_date = F.min("visit_date")
    last_date = F.max("visit_date")
    return [
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        dayofyear(first_date).alias("julian_day"),
        datediff(last_date, first_date).alias("exposure"),
    ]


def brood_max_count_aggs() -> list[Column]:
    """Return aggregates for the maximum chick counts at 15 days and at fledging age, possibly from different visits."""
    return [
        F.max("n_15day").alias("max_chicks"),
        F.max("n_fledge_age").alias("max_fledged"),
    ]


def summarise_broods(visits: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Aggregate the visits that have any chick status, recognised or not, to one row per nest."""
    brood_visits = filter_not_null(visits, "chick_status", study.blank_is_missing)
    return brood_visits.groupBy("nest").agg(
        *brood_first_last_aggs(), *brood_span_aggs(), *brood_max_count_aggs()
    )


def brood_final_status(
    broods: DataFrame, fledging_days: Mapping[str, int]
) -> DataFrame:
    """Add `final_status`. A brood observed past fledging age counts as fledged, even if its last status is a loss."""
    past_fledging_age = col("exposure") > recode(col("species"), fledging_days)
    return broods.withColumn(
        "final_status", when(past_fledging_age, FLEDGED).otherwise(col("last_status"))
    )


def has_fledged() -> Column:
    """Return a null-safe predicate for broods whose final status is fledged."""
    return col("final_status").eqNullSafe(FLEDGED)


def filter_fledged(broods: DataFrame) -> DataFrame:
    """Keep the broods that fledged."""
    return broods.filter(has_fledged())


def flag_proportion(
    broods: DataFrame, fledged: str = "max_fledged", chicks: str = "max_chicks"
) -> DataFrame:
    """Add `prop_flag`, which records whether the raw fledging ratio is outside [0, 1]."""
    ratio = fledging_ratio(col(fledged), col(chicks))
    return broods.withColumn(
        "prop_flag",
        first_match([(ratio > 1, "Above 1"), (ratio < 0, "Negative")], "Good"),
    )


def bounded_proportion(
    broods: DataFrame, fledged: str = "max_fledged", chicks: str = "max_chicks"
) -> DataFrame:
    """Add `proportion`, the share of chicks that reached fledging age, clamped to [0, 1]."""
    ratio = fledging_ratio(col(fledged), col(chicks))
    return broods.withColumn("proportion", least(greatest(ratio, lit(0.0)), lit(1.0)))


def assess_broods(visits: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Return every brood in the scoped visits with its final status and proportion. `visits` may be a stream."""
    return (
        summarise_broods(visits, study)
        .transform(brood_final_status, study.fledging_days)
        .transform(flag_proportion)
        .transform(bounded_proportion)
    )


def fledged_broods(visits: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Build the table of fledged broods, before treatments are joined."""
    return filter_fledged(assess_broods(visits, study)).select(*BROOD_COLUMNS)

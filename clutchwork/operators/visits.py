"""Transformations that filter the raw visit log to the study's scope and add derived columns."""

import datetime
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, dayofyear, explode, lit, when
from pyspark.sql.types import StringType

from clutchwork.functions.dates import parse_date
from clutchwork.functions.values import first_match
from clutchwork.operators.joins import hashed, lookup_join
from clutchwork.operators.skew import HeavyGroups
from clutchwork.study import CHICK, CHICK_STATUSES, DEFAULT_STUDY, NEST, Study

SCOPED_COLUMNS = (
    *(
        "seq",
        "nest",
        "species",
        "site",
        "visit_date",
        "year",
        "julian_day",
        "technique",
        "stage",
    ),
    *("nest_status", "chick_status", "n_15day", "n_fledge_age"),
)
# Broadcasting the site names avoids shuffling the whole log, so they get a higher size limit than other lookups.
_SITE_LIST_BROADCAST_FACTOR = 8


def _is_string_column(rows: DataFrame, column: str) -> bool:
    return isinstance(rows.schema[column].dataType, StringType)


def _with_parsed_date(rows: DataFrame, column: str) -> DataFrame:
    # Spark would inline a plain expression into every filter on the date. A single-element explode evaluates it once.
    return rows.withColumn(column, explode(array(parse_date(col(column)))))


def date_features(rows: DataFrame, column: str = "visit_date") -> DataFrame:
    """Parse `column` as a date, null if invalid, and add its `year` and `julian_day` (day of year)."""
    if _is_string_column(rows, column):
        rows = _with_parsed_date(rows, column)
    return rows.withColumns({"year": F.year(column), "julian_day": dayofyear(column)})


def filter_min_year(
    rows: DataFrame, year: int, column: str = "visit_date"
) -> DataFrame:
    """Keep rows dated `year` or later, parsing `column` as a date. Rows without a valid date are dropped."""
    if _is_string_column(rows, column):
        # Valid dates start with the year, so a string comparison can be pushed down to the file scan.
        rows = _with_parsed_date(rows.filter(col(column) >= f"{year:04d}"), column)
    return rows.filter(
        col(column) >= lit(datetime.date(year, 1, 1).isoformat()).cast("date")
    )


def filter_sites(
    visits: DataFrame,
    sites: DataFrame | Iterable[str],
    heavy: HeavyGroups | None = None,
) -> DataFrame:
    """Keep visits whose site exactly matches one in `sites`, a DataFrame with a `site` column or a short name list."""
    if not isinstance(sites, DataFrame):
        return visits.filter(col("site").isin(*sites))
    names_df = filter_not_null(sites.select("site"), "site")
    return lookup_join(
        visits,
        names_df,
        ["site"],
        "left_semi",
        heavy=heavy,
        allowance=_SITE_LIST_BROADCAST_FACTOR,
        if_large=hashed,
    )


def filter_stage(rows: DataFrame, stage: str | None) -> DataFrame:
    """Keep the rows of one life stage, or all rows if `stage` is None."""
    return rows if stage is None else rows.filter(col("stage") == stage)


def filter_not_null(
    rows: DataFrame, column: str, blank_is_missing: bool = False
) -> DataFrame:
    """Keep rows where `column` is not null. Empty strings are also dropped if `blank_is_missing` is set."""
    return rows.filter(
        col(column) != "" if blank_is_missing else col(column).isNotNull()
    )


def project(
    rows: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns in order (all columns by default), excluding those in `drop`."""
    return rows.selectExpr(
        *(f"`{name}`" for name in keep or rows.columns if name not in drop)
    )


def tag_technique(
    rows: DataFrame, prefixes: Mapping[str, str], default: str
) -> DataFrame:
    """Add the monitoring `technique` based on the nest id prefix."""
    rules = (
        (col("nest").startswith(prefix), technique)
        for prefix, technique in prefixes.items()
    )
    return rows.withColumn("technique", first_match(rules, default))


def classify_stage(
    visits: DataFrame, chick_statuses: Sequence[str] = CHICK_STATUSES
) -> DataFrame:
    """Add the life `stage`. Visits are classified independently, so an egg-stage visit can follow a chick-stage one."""
    return visits.withColumn(
        "stage", when(col("chick_status").isin(*chick_statuses), CHICK).otherwise(NEST)
    )


def scope_visits(
    log_df: DataFrame,
    sites: DataFrame | Iterable[str],
    study: Study = DEFAULT_STUDY,
    skewed_sites: HeavyGroups | None = None,
) -> DataFrame:
    """Filter to the study's sites and years and add date, technique and stage columns. `log_df` may be streaming."""
    return (
        log_df.transform(filter_min_year, study.first_year)
        .transform(filter_sites, sites, skewed_sites)
        .transform(date_features)
        .transform(tag_technique, study.technique_prefixes, study.default_technique)
        .transform(classify_stage)
        .transform(project, SCOPED_COLUMNS)
    )

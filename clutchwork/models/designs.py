"""Model term definitions and helpers that aggregate the study data into weighted cells for fitting."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofyear, isnull, lit, log1p, when

from clutchwork.dataset import StudyData
from clutchwork.functions.fates import loss_flag_index
from clutchwork.functions.values import is_measured
from clutchwork.operators.covariates import (
    join_climate,
    join_cohort_management,
    join_management,
)
from clutchwork.session import materialize
from clutchwork.study import PLOVER, TREATMENTS

UNKNOWN_TREATMENTS = tuple(f"unknown_{name}" for name in TREATMENTS)


def _scale_day_of_year(day: Column) -> Column:
    return (day - 170) / 30


def _standardised_anomaly(col_name: str, centre: float, scale: float) -> Column:
    return when(is_measured(col(col_name)), (col(col_name) - centre) / scale).otherwise(
        0.0
    )


# Centring and scaling by fixed constants keeps coefficients comparable across fits.
_DERIVED_TERMS = {
    "intercept": lambda: lit(1),
    "plover": lambda: col("species").eqNullSafe(PLOVER),
    "inside": lambda: col("technique") == "inside",
    "season": lambda: _scale_day_of_year(col("julian_day")),
    "season_squared": lambda: _scale_day_of_year(col("julian_day")) ** 2,
    "season_of_loss": lambda: _scale_day_of_year(dayofyear("last_date")),
    "watched": lambda: log1p("exposure") - 2,
    "rain": lambda: _standardised_anomaly("ppt", 25, 10),
    "heat": lambda: _standardised_anomaly("tmax", 65, 5),
    "previous": lambda: log1p("previous_nests"),
}


def term_to_column(term: str) -> Column:
    """Return a model term as a double column. Non-derived terms resolve to the column of the same name."""
    return (_DERIVED_TERMS[term]() if term in _DERIVED_TERMS else col(term)).cast(
        "double"
    )


def with_covariates(
    df: DataFrame,
    data: StudyData,
    climate: bool,
    spread_by: str | None = None,
    unknown_treatment: int | None = 0,
) -> DataFrame:
    """Join treatments and, optionally, climate. `spread_by` is required unless `df` is already aggregated."""
    df = join_management(
        df,
        data.management,
        unknown_treatment,
        spread_by=spread_by,
        heavy=data.heavy_sites,
    )
    return (
        join_climate(df, data.climate, spread_by=spread_by, heavy=data.heavy_sites)
        if climate
        else df
    )


def with_unknown_treatment_indicators(df: DataFrame) -> DataFrame:
    """Add a null indicator per treatment flag and fill nulls with 0, so that unknown stays distinct from untreated."""
    null_indicators = {
        term: isnull(treatment)
        for term, treatment in zip(UNKNOWN_TREATMENTS, TREATMENTS)
    }
    return df.withColumns(null_indicators).fillna(0, subset=list(TREATMENTS))


def aggregate_to_cells(
    df: DataFrame, terms: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Group by `group_cols` and `terms`, returning the total `weight` and row count of each group."""
    total_weight = F.sum("weight") if "weight" in df.columns else count("*")
    grouped = df.groupBy(
        *group_cols, *(term_to_column(term).alias(term) for term in terms)
    )
    return grouped.agg(total_weight.alias("weight"), count("*").alias("observations"))


def aggregate_to_cells_by(
    df: DataFrame,
    split_col: str,
    values: Iterable[str],
    terms: Sequence[str],
    group_cols: Sequence[str],
) -> dict[str, DataFrame]:
    """Return a DataFrame of cells for each of the `values` of `split_col`, aggregating `df` in a single pass."""
    cells = materialize(aggregate_to_cells(df, terms, [split_col, *group_cols]))
    return {
        value: cells.filter(col(split_col) == value).drop(split_col) for value in values
    }


def prepare_model_intervals(
    data: StudyData,
    climate: bool = False,
    by_cause: bool = True,
    unknown_treatment: int | None = 0,
) -> DataFrame:
    """Return the cleaned intervals with their covariates, length in `days` and loss `cause` (0 if survived).

    If `by_cause` is false, every loss has cause 1. Surviving t days has the same likelihood as surviving one day t
    times, so survived intervals are encoded as one day with `weight` t, which aggregates into far fewer cells.
    """
    failed = col("failed")
    exposure = col("exposure")
    intervals = data.model_intervals().withColumns(
        {
            "cause": loss_flag_index() if by_cause else failed.cast("int"),
            "days": when(failed, exposure).otherwise(1),
            "weight": when(failed, 1).otherwise(exposure),
        }
    )
    return with_covariates(intervals, data, climate, "seq", unknown_treatment)


def prepare_model_broods(
    data: StudyData, unknown_treatment: int | None = 0
) -> DataFrame:
    """Return the fledged broods with the year they were first seen and that year's treatments."""
    return join_cohort_management(
        data.broods(), data.management, unknown_treatment, data.heavy_sites
    )

"""Join site-year covariates: predator treatments and climate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import year

from clutchwork import schemas
from clutchwork.operators.fates import one_hot_encode_fates
from clutchwork.operators.joins import lookup_join
from clutchwork.operators.skew import HeavyGroups
from clutchwork.operators.visits import project
from clutchwork.study import CLIMATE, DEFAULT_STUDY, SITE_YEAR, TREATMENTS, Study


def fill_missing(
    rows: DataFrame, columns: Sequence[str], fill_value: float | None = 0
) -> DataFrame:
    """Replace null and NaN in `columns` with `fill_value`. Pass None to leave them unchanged."""
    return rows if fill_value is None else rows.fillna(fill_value, subset=list(columns))


def join_management(
    rows: DataFrame,
    management: DataFrame,
    fill: int | None = 0,
    *,
    spread_by: str | None = "seq",
    heavy: HeavyGroups | None = None,
) -> DataFrame:
    """Join the treatment flags on site and year, replacing missing values with `fill`."""
    treatment_lookup = management.select(*SITE_YEAR, *TREATMENTS)
    return fill_missing(
        lookup_join(
            rows, treatment_lookup, SITE_YEAR, spread_by=spread_by, heavy=heavy
        ),
        TREATMENTS,
        fill,
    )


def join_climate(
    rows: DataFrame,
    climate: DataFrame,
    fill: float | None = 0,
    *,
    spread_by: str | None = "seq",
    heavy: HeavyGroups | None = None,
) -> DataFrame:
    """Join the climate columns on site and year, replacing missing values with `fill`."""
    climate_lookup = climate.select(*SITE_YEAR, *CLIMATE)
    return fill_missing(
        lookup_join(rows, climate_lookup, SITE_YEAR, spread_by=spread_by, heavy=heavy),
        CLIMATE,
        fill,
    )


def join_cohort_management(
    broods: DataFrame,
    management: DataFrame,
    fill: int | None = 0,
    heavy: HeavyGroups | None = None,
) -> DataFrame:
    """Add the `year` each brood was first observed and join the treatments for that site and year."""
    cohorts = broods.withColumn("year", year("first_date"))
    return join_management(cohorts, management, fill, spread_by="nest", heavy=heavy)


def build_exposure_table(
    intervals: DataFrame,
    management: DataFrame,
    climate: DataFrame,
    study: Study = DEFAULT_STUDY,
    heavy_sites: HeavyGroups | None = None,
) -> DataFrame:
    """Build the survival model input: intervals with their stage, fate flags, treatments and climate."""
    return (
        one_hot_encode_fates(intervals)
        .transform(
            join_management, management, study.missing_covariate, heavy=heavy_sites
        )
        .transform(join_climate, climate, study.missing_covariate, heavy=heavy_sites)
        .transform(project, schemas.STAGED_EXPOSURE.names)
    )

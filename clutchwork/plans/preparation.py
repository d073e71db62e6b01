"""Build the exposure tables and the brood table from the raw visit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clutchwork.dataset import StudyData
from clutchwork.operators.distributions import build_equal_width_histogram, count_values
from clutchwork.operators.histories import get_nest_history, with_sort_position
from clutchwork.session import materialize, resolve_output_folder
from clutchwork.sources.sinks import write_csv
from clutchwork.storage import join_path
from clutchwork.study import CHICK, DEFAULT_STUDY, NEST, Study

_BIN_WIDTHS = {"auto": None, "weekly": 7}


def scoped_visits(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the visit log filtered to the study's sites and years, with parsed dates, technique and stage."""
    return StudyData(spark, data_dir, study).visits()


def visit_intervals(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each visit with the days since the previous visit in its stage, cumulative exposure and outcome."""
    return StudyData(spark, data_dir, study).intervals()


def stage_outcomes(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return one row per nest and stage with its observation period, total exposure and outcome."""
    return StudyData(spark, data_dir, study).outcomes()


def visit_history(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    nest: str | None = None,
) -> DataFrame:
    """Return each visit's global row number, ordered by nest and date, and its row number within its nest.

    Visits without a nest id sort last. If `nest` is given, only that nest's visits are read and returned, in order.
    """
    data = StudyData(spark, data_dir, study)
    columns = ["seq", "nest", "visit_date", "stage", "nest_status", "chick_status"]
    visits = data.visits().select(*columns)
    if nest is not None:
        return get_nest_history(visits, nest)
    return with_sort_position(visits, data.heavy_nests).select(
        *columns, "sort_position", "visit_number"
    )


def nest_exposure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Save the egg-stage exposure table: one row per visit, with competing fates, treatments and climate."""
    return _save_table_output(
        StudyData(spark, data_dir, study).exposure(NEST).drop("stage"),
        output_dir,
        "nest_exposure",
    )


def chick_exposure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Save the chick-stage exposure table, counting broods of unknown fate past the age threshold as fledged."""
    return _save_table_output(
        StudyData(spark, data_dir, study).exposure(CHICK).drop("stage"),
        output_dir,
        "chick_exposure",
    )


def brood_proportions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Save the table of fledged broods, with the proportion of each brood's chicks that reached fledging age."""
    return _save_table_output(
        StudyData(spark, data_dir, study).brood_table(), output_dir, "brood_proportions"
    )


def brood_exposure_histogram(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return histograms of exposure days for fledged broods, with automatic and weekly bin widths."""
    return bin_brood_exposure(StudyData(spark, data_dir, study).broods())


def bin_brood_exposure(broods: DataFrame) -> DataFrame:
    """Return the union of a brood table's automatic and weekly exposure histograms, labelled by `binning`."""
    exposure_counts = count_values(broods, "exposure")
    auto_histogram, weekly_histogram = (
        build_equal_width_histogram(exposure_counts, width).select(
            lit(binning).alias("binning"), "*"
        )
        for binning, width in _BIN_WIDTHS.items()
    )
    return auto_histogram.union(weekly_histogram).withColumnRenamed("count", "broods")


def _save_table_output(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    # Return a typed copy instead of reloading the CSV, which cannot distinguish the string "NA" from null.
    materialized_df = materialize(df)
    write_csv(
        materialized_df,
        join_path(resolve_output_folder(df.sparkSession, output_dir, name), name),
    )
    return materialized_df

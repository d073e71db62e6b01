"""Jobs that clean saved exposure tables for modelling and audit which visits their fates are recorded on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, dayofyear, lit, year

from clutchwork import schemas
from clutchwork.dataset import StudyData
from clutchwork.functions.fates import sum_fate_flags
from clutchwork.functions.values import all_of
from clutchwork.operators import audit
from clutchwork.operators.histories import with_visit_number
from clutchwork.operators.intervals import exposure_days, is_last_visit
from clutchwork.operators.joins import lookup_join
from clutchwork.operators.ordered import with_window_measures, row_position
from clutchwork.operators.skew import HeavyGroups
from clutchwork.operators.visits import filter_not_null, filter_stage
from clutchwork.session import (
    cached,
    materialize,
    resolve_output_folder,
    run_concurrently,
    scratch_tables,
)
from clutchwork.sources.csv_files import scan_typed_csv
from clutchwork.sources.sinks import is_write_complete, write_csv
from clutchwork.storage import join_path
from clutchwork.study import CHICK, DEFAULT_STUDY, NEST, Study


def clean_nest_exposure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Save and reload the egg-stage table, drop censored nests (no recorded fate), then save and audit the result.

    The audit is report-only: nests that fail it stay in the table.
    """
    data = StudyData(spark, data_dir, study)
    folder = resolve_output_folder(spark, output_dir, "clean_nest_exposure")
    cleaned_df = _save_and_clean(data, folder, NEST)
    run_concurrently(
        spark,
        lambda: write_csv(
            cleaned_df, join_path(folder, "clean_nest_exposure"), data.is_large
        ),
        lambda: write_audit_reports(cleaned_df, folder),
    )
    return cleaned_df


def clean_chick_exposure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Save and reload the chick-stage table, drop censored broods (no recorded fate), then save the result."""
    data = StudyData(spark, data_dir, study)
    folder = resolve_output_folder(spark, output_dir, "clean_chick_exposure")
    cleaned_df = _save_and_clean(data, folder, CHICK)
    write_csv(cleaned_df, join_path(folder, "clean_chick_exposure"), data.is_large)
    return cleaned_df


def clean_nest_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    nest: str | None = "UNK",
) -> DataFrame:
    """Return one nest's rows from the cleaned egg-stage table, numbered in order, with exposure and fate flags.

    The table is read from `data_dir` if it was already saved there; otherwise it is built first. The nest id must
    match exactly. A null id, an unknown id or one dropped during cleaning returns no rows.
    """
    if is_write_complete(spark, join_path(data_dir, "clean_nest_exposure")):
        cleaned_df = reload_exposure(spark, data_dir, "clean_nest_exposure")
    else:
        cleaned_df = clean_nest_exposure(spark, data_dir, output_dir, study)
    visits_df = materialize(cleaned_df.filter(col("nest") == lit(nest)))
    return (
        with_visit_number(visits_df)
        .select("visit_number", *cleaned_df.columns)
        .orderBy("visit_number")
    )


def archive_cleaning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the hand-edited exposure tables of other teams, save one table per stage and audit the nests."""
    folder = resolve_output_folder(spark, output_dir, "archive_cleaning")
    cleaned_df = materialize(
        audit.drop_censored(StudyData(spark, data_dir).archive, ["stage", "nest"])
    )
    run_concurrently(
        spark,
        lambda: write_csv(
            filter_stage(cleaned_df, NEST).drop("stage"),
            join_path(folder, "clean_nest_archive"),
        ),
        lambda: write_csv(
            filter_stage(cleaned_df, CHICK).drop("stage"),
            join_path(folder, "clean_chick_archive"),
        ),
        lambda: write_audit_reports(filter_stage(cleaned_df, NEST), folder),
    )
    return cleaned_df


def exposure_csv_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the archive to CSV and read it back as a consumer would, with the schema applied and strings cleaned."""
    path = join_path(
        resolve_output_folder(spark, output_dir, "exposure_csv_reload"),
        "exposure_handover",
    )
    write_csv(StudyData(spark, data_dir).archive, path)
    return scan_typed_csv(spark, path, schemas.STAGED_EXPOSURE)


def fate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each archived nest with a fate, sum the fate flags on its last visit (expect 1) and before it (expect 0)."""
    return audit.fate_audit(filter_stage(StudyData(spark, data_dir).archive, NEST))


def bad_nests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived nests that have a fate, but not on their last visit."""
    return audit.bad_nests(fate_audit(spark, data_dir))


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, mean and quartiles of the two audit metrics over all archived nests."""
    return audit.summarise_audit(fate_audit(spark, data_dir))


def bad_nest_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every visit to the archived nests that fail the audit, numbered for manual review."""
    visits_df = filter_stage(StudyData(spark, data_dir).archive, NEST)
    skewed_nests = HeavyGroups(visits_df, ["nest"])
    bad_nests_df = audit.bad_nests(audit.fate_audit(visits_df)).select("nest")
    histories_df = lookup_join(
        visits_df, materialize(bad_nests_df), ["nest"], "left_semi", heavy=skewed_nests
    )
    measures = {"visit_number": row_position(), "is_last": is_last_visit()}
    return (
        with_window_measures(
            histories_df,
            ["nest"],
            audit.saved_row_ordering(),
            measures,
            heavy=skewed_nests,
        )
        .withColumn("fate_sum", sum_fate_flags())
        .select(
            "seq",
            "nest",
            "species",
            "site",
            "visit_date",
            "exposure",
            "visit_number",
            "fate_sum",
            "is_last",
        )
    )


def archive_interval_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dated archive rows whose exposure, year or day of year is inconsistent with the visit dates."""
    dated_df = filter_not_null(StudyData(spark, data_dir).archive, "visit_date")
    check_cols = ("exposure", "year", "julian_day")
    return (
        with_window_measures(
            dated_df,
            ["stage", "nest"],
            ["visit_date", "seq"],
            {"expected_exposure": exposure_days()},
        )
        .withColumns(
            {
                "expected_year": year("visit_date"),
                "expected_julian_day": dayofyear("visit_date"),
            }
        )
        .filter(
            ~all_of(
                col(name).eqNullSafe(col(f"expected_{name}")) for name in check_cols
            )
        )
        .select(
            "seq",
            "stage",
            "nest",
            "visit_date",
            *(prefix + name for name in check_cols for prefix in ("", "expected_")),
        )
    )


def reload_exposure(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stage's saved exposure table from `folder`."""
    return scan_typed_csv(spark, join_path(folder, name), schemas.EXPOSURE)


def clean_saved_exposure(data: StudyData, folder: str, stage: str) -> DataFrame:
    """Read a stage's exposure table from `folder` and drop censored histories (no recorded fate)."""
    saved_df = reload_exposure(data.spark, folder, f"{stage}_exposure")
    with scratch_tables(data.spark) as scratch:
        # A scratch copy is far smaller than a shuffle of these wide rows, but not worth the extra jobs on small tables.
        store = scratch if data.is_large else None
        return materialize(
            audit.drop_censored(saved_df, heavy=data.heavy_tidied_nests, store=store)
        )


def write_audit_reports(nest_stage_df: DataFrame, folder: str) -> None:
    """Write the `fate_audit`, `audit_summary` and `bad_nests` reports for an egg-stage table's uncensored nests."""
    with cached(audit.fate_audit(nest_stage_df)) as audit_df:
        run_concurrently(
            nest_stage_df.sparkSession,
            lambda: write_csv(audit_df, join_path(folder, "fate_audit")),
            lambda: write_csv(
                audit.summarise_audit(audit_df), join_path(folder, "audit_summary")
            ),
            lambda: write_csv(
                audit.bad_nests(audit_df), join_path(folder, "bad_nests")
            ),
        )


def _save_and_clean(data: StudyData, folder: str, stage: str) -> DataFrame:
    skewed_nests = data.heavy_tidied_nests
    run_concurrently(
        data.spark,
        lambda: write_csv(
            data.exposure(stage).drop("stage"),
            join_path(folder, f"{stage}_exposure"),
            data.is_large,
        ),
        skewed_nests.probe,
    )
    return clean_saved_exposure(data, folder, stage)

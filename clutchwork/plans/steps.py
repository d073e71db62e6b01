"""Individual preparation steps, for tracing an unexpected value in a study table back to its source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from clutchwork import schemas
from clutchwork.dataset import StudyData
from clutchwork.functions.fates import sum_fate_flags, in_chick_stage
from clutchwork.operators import (
    audit,
    broods,
    covariates,
    distributions,
    fates,
    intervals,
    visits,
)
from clutchwork.operators.ordered import Measure, with_window_measures
from clutchwork.plans.preparation import brood_proportions
from clutchwork.session import resolve_output_folder
from clutchwork.sources.csv_files import scan_typed_csv
from clutchwork.sources.inline import create_inline_table
from clutchwork.sources.sinks import write_csv
from clutchwork.storage import join_path
from clutchwork.study import (
    CHICK,
    CLIMATE,
    DEFAULT_STUDY,
    FATE_FLAGS,
    NEST,
    SITE_YEAR,
    VISIT_ORDER,
    Study,
)


def dated_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log row's raw and parsed date, with its year and day of year."""
    raw_dates = StudyData(spark, data_dir).log.select(
        "seq", col("visit_date").alias("written"), "visit_date"
    )
    return visits.date_features(raw_dates)


def log_since_first_year(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return log rows with a parseable date in or after the study's first year, without filtering by site."""
    return visits.filter_min_year(log_without_notes(spark, data_dir), study.first_year)


def log_at_study_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log rows at the study's sites, without filtering by date."""
    data = StudyData(spark, data_dir)
    return visits.filter_sites(data.log.drop("notes"), data.sites, data.heavy_sites)


def log_without_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log without `notes`, leaving only the columns used to build the study tables."""
    return visits.project(StudyData(spark, data_dir).log, drop=["notes"])


def log_techniques(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each log row's monitoring technique, derived from its nest id."""
    nest_ids = StudyData(spark, data_dir).log.select("seq", "nest")
    return visits.tag_technique(
        nest_ids, study.technique_prefixes, study.default_technique
    )


def log_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log row's life stage, derived from its chick status."""
    return visits.classify_stage(
        StudyData(spark, data_dir).log.select("seq", "nest", "chick_status")
    )


def chick_stage_visits(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return visits with a recognised chick status, which are the input to the chick exposure table."""
    return visits.filter_stage(StudyData(spark, data_dir, study).visits(), CHICK)


def brood_visits(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return visits with any non-missing chick status, which are the input to the brood table."""
    return visits.filter_not_null(
        StudyData(spark, data_dir, study).visits(),
        "chick_status",
        study.blank_is_missing,
    )


def days_between_visits(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each visit with the days since the previous visit in its stage."""
    return _with_visit_measures(
        StudyData(spark, data_dir, study), exposure=intervals.exposure_days()
    )


def days_since_first_visit(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each visit with its cumulative exposure within its stage."""
    return _with_visit_measures(
        StudyData(spark, data_dir, study),
        total_exposure=intervals.cumulative_exposure(),
    )


def last_visit_marks(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Flag whether each visit is the last in its stage."""
    return _with_visit_measures(
        StudyData(spark, data_dir, study), is_last=intervals.is_last_visit()
    )


def hatch_marks(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Flag whether each visit's nest has any chick-stage visit."""
    return _with_visit_measures(
        StudyData(spark, data_dir, study),
        ever_chick=intervals.any_visit_matches(in_chick_stage()),
    )


def nest_visit_outcomes(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each egg-stage visit's outcome with the columns it was derived from."""
    measures = {
        "is_last": intervals.is_last_visit(),
        "ever_chick": intervals.any_visit_matches(in_chick_stage()),
    }
    visits_df = _with_visit_measures(
        StudyData(spark, data_dir, study), "nest_status", **measures
    )
    return fates.nest_outcome(visits.filter_stage(visits_df, NEST))


def recorded_chick_outcomes(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each chick-stage visit's outcome as recorded by field crews, before applying the age threshold."""
    measures = {
        "is_last": intervals.is_last_visit(),
        "total_exposure": intervals.cumulative_exposure(),
    }
    visits_df = _with_visit_measures(
        StudyData(spark, data_dir, study), "species", "chick_status", **measures
    )
    return fates.chick_outcome(visits.filter_stage(visits_df, CHICK))


def resolved_chick_outcomes(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each chick-stage visit's outcome before and after unknown fates past the age threshold become fledged."""
    recorded_df = recorded_chick_outcomes(spark, data_dir, study).withColumn(
        "recorded_outcome", col("outcome")
    )
    return fates.resolve_unknown_fate(recorded_df, study.fledging_days)


def visit_fate_marks(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each visit's outcome and its one-hot encoding as six fate flags."""
    return fates.one_hot_encode_fates(
        StudyData(spark, data_dir, study)
        .intervals()
        .select("seq", "nest", "stage", "outcome")
    )


def visit_treatments(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Join treatments to each visit, leaving missing values null."""
    data = StudyData(spark, data_dir, study)
    visit_keys = data.visits().select("seq", *SITE_YEAR)
    return covariates.join_management(
        visit_keys, data.management, fill=None, heavy=data.heavy_sites
    )


def visit_climate(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Join climate covariates to each visit, leaving missing values null."""
    data = StudyData(spark, data_dir, study)
    visit_keys = data.visits().select("seq", *SITE_YEAR)
    return covariates.join_climate(
        visit_keys, data.climate, fill=None, heavy=data.heavy_sites
    )


def filled_visit_climate(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each visit's climate covariates with missing values filled, as in the exposure tables."""
    return covariates.fill_missing(
        visit_climate(spark, data_dir, study), CLIMATE, study.missing_covariate
    )


def brood_identities(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each brood's first species, site and technique, and its last status."""
    return _aggregate_per_brood(spark, data_dir, study, broods.brood_first_last_aggs())


def brood_spans(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each brood's observation period and its duration."""
    return _aggregate_per_brood(spark, data_dir, study, broods.brood_span_aggs())


def brood_counts(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each brood's maximum chick counts at 15 days and at fledging age."""
    return _aggregate_per_brood(spark, data_dir, study, broods.brood_max_count_aggs())


def flagged_brood_counts(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each brood's chick counts, flagging those that give an invalid fledging proportion."""
    return broods.flag_proportion(brood_counts(spark, data_dir, study))


def brood_shares(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each brood's chick counts and its fledging proportion, clamped to [0, 1]."""
    return broods.bounded_proportion(brood_counts(spark, data_dir, study))


def brood_statuses(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each brood's summary, with its status before and after applying the age threshold."""
    summaries = StudyData(spark, data_dir, study).per_nest(
        broods.summarise_broods, study
    )
    return broods.brood_final_status(summaries, study.fledging_days)


def fledged_brood_statuses(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the summaries of the fledged broods included in the brood table."""
    return broods.filter_fledged(brood_statuses(spark, data_dir, study))


def brood_treatments(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Join treatments to each brood by site and year of first observation, leaving missing values null."""
    data = StudyData(spark, data_dir, study)
    cohorts = data.per_nest(broods.summarise_broods, study).select(
        "nest", "site", "first_date"
    )
    return covariates.join_cohort_management(
        cohorts, data.management, fill=None, heavy=data.heavy_sites
    )


def brood_size_histogram(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return a histogram of 15-day chick counts for fledged broods, to help detect data entry errors."""
    return distributions.build_histogram(
        StudyData(spark, data_dir, study).broods(), "max_chicks"
    )


def reloaded_broods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write the brood table to CSV and read it back, as a downstream consumer would."""
    folder = resolve_output_folder(spark, output_dir, "reloaded_broods")
    brood_proportions(spark, data_dir, folder, study)
    return scan_typed_csv(spark, join_path(folder, "brood_proportions"), schemas.BROODS)


def saved_treatment_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the treatment table as CSV for site managers to edit, and return the distinct lines written."""
    path = join_path(
        resolve_output_folder(spark, output_dir, "saved_treatment_lines"),
        "site_management.csv",
    )
    write_csv(StudyData(spark, data_dir).management, path)
    return spark.read.text(path).toDF("line").distinct()


def fate_legend(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the mapping from outcome to fate flag, with the number of histories per outcome."""
    outcome_flags = [
        (outcome, flag) for flag, outcomes in FATE_FLAGS.items() for outcome in outcomes
    ]
    outcome_counts = (
        StudyData(spark, data_dir, study)
        .outcomes()
        .groupBy("outcome")
        .agg(count("*").alias("histories"))
    )
    return (
        create_inline_table(spark, outcome_flags, "outcome string, mark string")
        .join(outcome_counts, "outcome", "left")
        .fillna(0)
    )


def archive_fate_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of the fate flags for each archived row."""
    return StudyData(spark, data_dir).archive.select(
        "seq", "stage", "nest", sum_fate_flags().alias("fate_sum")
    )


def uncensored_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived rows that remain after dropping censored records, without writing any output."""
    return audit.drop_censored(StudyData(spark, data_dir).archive, ["stage", "nest"])


def archive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranges and exact quartiles of the archive's measurement columns, to help detect manual editing errors."""
    return distributions.summarise_numeric_columns(
        StudyData(spark, data_dir).archive, ["exposure", "julian_day", *CLIMATE]
    )


def _with_visit_measures(
    data: StudyData, *extra_columns: str, **measures: Measure
) -> DataFrame:
    visits_df = data.visits().select(
        "seq", "nest", "stage", "visit_date", *extra_columns
    )
    return with_window_measures(
        visits_df,
        ["nest"],
        VISIT_ORDER,
        measures,
        restart=["stage"],
        heavy=data.heavy_nests,
    )


def _aggregate_per_brood(
    spark: SparkSession, data_dir: str, study: Study, aggregates: list[Column]
) -> DataFrame:
    def aggregate_visits(visits_df: DataFrame) -> DataFrame:
        return (
            visits.filter_not_null(visits_df, "chick_status", study.blank_is_missing)
            .groupBy("nest")
            .agg(*aggregates)
        )

    return StudyData(spark, data_dir, study).per_nest(aggregate_visits)

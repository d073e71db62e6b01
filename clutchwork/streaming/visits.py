"""Tables maintained incrementally from the visit log stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, broadcast, col, count, count_if, lit

from clutchwork import schemas
from clutchwork.dataset import StudyData
from clutchwork.functions.dates import week_start_date, parse_date
from clutchwork.functions.fates import in_chick_stage, stage_status
from clutchwork.functions.values import recode
from clutchwork.operators.broods import assess_broods, has_fledged
from clutchwork.operators.covariates import join_cohort_management, join_management
from clutchwork.operators.histories import OUTCOME_COLUMNS, collapse_histories
from clutchwork.operators.joins import match
from clutchwork.operators.visits import scope_visits
from clutchwork.session import resolve_output_folder, run_concurrently
from clutchwork.streaming.arrivals import (
    append_to_table,
    read_input_stream,
    upsert_to_table,
)
from clutchwork.study import DEFAULT_STUDY, LOSS_STATUSES, PREDATION, Study


def stream_visit_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Append in-scope visits, enriched with their treatments, to a table; quarantine rows without a valid date."""
    data = StudyData(spark, data_dir, study)
    folder = resolve_output_folder(spark, output_dir, "stream_visit_ingest")
    log = read_input_stream(data, "nest_visits", folder)
    scoped_visits = scope_visits(log, data.sites, study, data.heavy_sites)
    enriched_visits = join_management(
        scoped_visits, data.management, study.missing_covariate, heavy=data.heavy_sites
    )
    undated_visits = log.filter(parse_date(col("visit_date")).isNull())
    table, _ = run_concurrently(
        spark,
        lambda: append_to_table(enriched_visits, folder, "study_visits"),
        lambda: append_to_table(undated_visits, folder, "undated_visits"),
    )
    return table


def stream_visit_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Append deduplicated visits to a table, regardless of how late a duplicate arrives.

    Rows are duplicates if all observation columns match; notes and date formatting may differ.
    """
    data = StudyData(spark, data_dir, study)
    folder = resolve_output_folder(spark, output_dir, "stream_visit_dedup")
    visits = _read_visit_stream(data, folder).select(*schemas.OBSERVATION.names, "seq")
    return append_to_table(
        visits, folder, "distinct_visits", unseen=_deduplicate_new_visits
    )


def stream_stage_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Upsert the exposure and outcome of each nest and stage, retracting fates that later visits supersede."""
    data = StudyData(spark, data_dir, study)
    folder = resolve_output_folder(spark, output_dir, "stream_stage_outcomes")
    outcomes = collapse_histories(_read_visit_stream(data, folder), study)
    return upsert_to_table(
        outcomes, folder, "current_outcomes", ["nest", "stage"], OUTCOME_COLUMNS
    )


def stream_brood_proportions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Maintain the table of fledged broods, inserting, updating and deleting rows as visits arrive."""
    data = StudyData(spark, data_dir, study)
    folder = resolve_output_folder(spark, output_dir, "stream_brood_proportions")
    broods = assess_broods(_read_visit_stream(data, folder), study)
    enriched_broods = join_cohort_management(
        broods, data.management, study.missing_covariate, data.heavy_sites
    )
    return upsert_to_table(
        enriched_broods,
        folder,
        "current_broods",
        ["nest"],
        schemas.BROODS.names,
        removed=~has_fledged(),
    )


def stream_weekly_site_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Maintain counts of visits and reported losses per site and week, to surface problems during the season."""
    data = StudyData(spark, data_dir, study)
    folder = resolve_output_folder(spark, output_dir, "stream_weekly_site_activity")
    status = stage_status()
    weekly_counts = (
        _read_visit_stream(data, folder)
        .groupBy("site", week_start_date(col("visit_date")).alias("week_start"))
        .agg(
            count("*").alias("visits"),
            count_if(in_chick_stage()).alias("chick_visits"),
            count_if(status.startswith("Failed-")).alias("loss_reports"),
            count_if(recode(status, LOSS_STATUSES) == PREDATION).alias(
                "predation_reports"
            ),
        )
    )
    return upsert_to_table(
        weekly_counts,
        folder,
        "weekly_activity",
        ["site", "week_start"],
        weekly_counts.columns,
    )


def _deduplicate_new_visits(arrived: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one row for each distinct visit in `arrived` that is not already in `stored`.

    A state store would duplicate the whole table and need a lookup per row. Duplicates share a date, so only stored
    visits on the batch's dates are shuffled, and partial aggregation collapses heavy duplication before the shuffle.
    """
    stored_on_batch_dates = match(
        stored,
        broadcast(arrived.select("visit_date").distinct()),
        ["visit_date"],
        "left_semi",
    )
    return (
        arrived.withColumn("is_new", lit(True))
        .unionByName(stored_on_batch_dates.withColumn("is_new", lit(False)))
        .groupBy(*schemas.OBSERVATION.names)
        .agg(F.min("seq").alias("seq"), bool_and("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def _read_visit_stream(data: StudyData, folder: str) -> DataFrame:
    return scope_visits(
        read_input_stream(data, "nest_visits", folder),
        data.sites,
        data.study,
        data.heavy_sites,
    )

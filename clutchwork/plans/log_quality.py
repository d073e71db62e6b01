"""Data quality reports on the raw visit log, including issues that preparation handles silently."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    trim,
    unix_date,
    when,
    year,
)

from clutchwork.dataset import StudyData
from clutchwork.functions.dates import parse_date
from clutchwork.functions.fates import in_chick_stage, reports_loss
from clutchwork.functions.values import any_of, first_match, matching_labels
from clutchwork.operators.joins import lookup_join, match
from clutchwork.operators.ordered import (
    with_window_measures,
    group_aggregate,
    running_min,
)
from clutchwork.operators.spelling import find_closest_spelling
from clutchwork.operators.visits import classify_stage, date_features, filter_not_null
from clutchwork.session import materialize, resolve_output_folder, run_concurrently
from clutchwork.sources.inline import create_inline_table
from clutchwork.sources.sinks import write_parquet
from clutchwork.storage import join_path
from clutchwork.study import (
    CENSORED,
    CHICK_STATUSES,
    DEFAULT_STUDY,
    FLEDGED,
    LIVE_CHICKS,
    LOSS_FLAGS,
    LOSS_STATUSES,
    VISIT_ORDER,
    Study,
)

_STATUS_COLUMNS = ("nest_status", "chick_status")


def status_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the log's status values with the recognised codes. Unrecognised values silently count as censored."""
    flag_by_cause = {cause: flag for flag, cause in LOSS_FLAGS.items()}
    codes = [
        (field, status, flag_by_cause[cause])
        for field in _STATUS_COLUMNS
        for status, cause in LOSS_STATUSES.items()
    ]
    codes += [("chick_status", FLEDGED, "s"), ("chick_status", LIVE_CHICKS, None)]
    recognised_codes = create_inline_table(
        spark, codes, "field string, status string, indicator string"
    )
    status_counts = (
        StudyData(spark, data_dir)
        .log.unpivot([], list(_STATUS_COLUMNS), "field", "status")
        .groupBy("field", "status")
        .agg(count("*").alias("visits"))
    )
    return (
        match(
            status_counts,
            recognised_codes.withColumn("recognised", lit(True)),
            ["field", "status"],
            "full",
        )
        .fillna({"recognised": False, "visits": 0})
        .select("field", "status", "recognised", "indicator", "visits")
    )


def _row_quality_checks() -> dict[str, Column]:
    def is_blank(name: str) -> Column:
        return isnull(name) | (trim(name) == "")

    text_columns = [col(name) for name in ("nest", "species", "site", *_STATUS_COLUMNS)]
    return {
        "no_nest": is_blank("nest"),
        "no_site": is_blank("site"),
        "bad_date": parse_date(col("visit_date")).isNull(),
        "padded_text": any_of(
            column.startswith(" ") | column.endswith(" ") for column in text_columns
        ),
        "unrecognised_chick_status": ~col("chick_status").isin("", *CHICK_STATUSES),
        "negative_count": (col("n_15day") < 0) | (col("n_fledge_age") < 0),
    }


def visit_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the log into valid and quarantined rows; return one row per failed check."""
    folder = resolve_output_folder(spark, output_dir, "visit_validation")
    visit_log = StudyData(spark, data_dir).log
    checks = _row_quality_checks()
    is_invalid = any_of(checks.values()).eqNullSafe(True)
    rejected = visit_log.filter(is_invalid).withColumn(
        "problems", matching_labels(checks)
    )
    quarantine, _ = run_concurrently(
        spark,
        lambda: write_parquet(rejected, join_path(folder, "visit_quarantine")),
        lambda: write_parquet(
            visit_log.filter(~is_invalid), join_path(folder, "sound_visits")
        ),
    )
    return quarantine.select(
        "seq", explode("problems").alias("problem"), "nest", "site"
    )


def scope_attrition(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count each year's visits and nests by filter result: undated, too early, unlisted site, censored or kept."""
    data = StudyData(spark, data_dir, study)
    listed_sites = data.sites.withColumn("listed", lit(True))
    drop_reason = first_match(
        [
            (isnull("year"), "no_date"),
            (col("year") < study.first_year, f"before_{study.first_year}"),
            (isnull("listed"), "unlisted_site"),
        ]
    )
    visit_counts = (
        lookup_join(
            classify_stage(date_features(data.log)),
            listed_sites,
            ["site"],
            heavy=data.heavy_sites,
        )
        .groupBy("nest", "stage", "year", drop_reason.alias("dropped_as"))
        .agg(count("*").alias("visits"))
    )
    bucket = coalesce(
        "dropped_as", when(col("outcome") == CENSORED, "censored").otherwise("kept")
    )
    return (
        match(
            visit_counts,
            data.outcomes().select("nest", "stage", "outcome"),
            ["nest", "stage"],
            "left",
        )
        .groupBy("year", bucket.alias("bucket"), "nest")
        .agg(F.sum("visits").alias("visits"))
        .groupBy("year", "bucket")
        .agg(F.sum("visits").alias("visits"), count("*").alias("nests"))
    )


def same_day_visits(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find nests logged more than once a day. One version means duplicates; conflicts are resolved by log order."""
    versions = (
        StudyData(spark, data_dir, study)
        .visits()
        .groupBy("nest", "visit_date", *_STATUS_COLUMNS, "n_15day", "n_fledge_age")
        .agg(
            count("*").alias("copies"),
            F.min("seq").alias("first_copy"),
            F.max("seq").alias("last_copy"),
        )
    )
    nest_days = versions.groupBy("nest", "visit_date").agg(
        F.sum("copies").alias("visits"),
        count("*").alias("versions"),
        F.min("first_copy").alias("first_seq"),
        F.max("last_copy").alias("last_seq"),
        *(max_by(name, "last_copy").alias(name) for name in _STATUS_COLUMNS),
    )
    return nest_days.filter(col("visits") > 1)


def nest_identity_conflicts(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find nest ids with multiple species, sites or years. Their visits are still treated as a single history."""
    dimensions = ("species", "site", "visit_date")
    distinct_values = (
        StudyData(spark, data_dir, study)
        .visits()
        .groupingSets(
            [["nest", dimension] for dimension in dimensions], "nest", *dimensions
        )
        .agg(count("*").alias("visits"))
    )
    # A window partition holds at most one row per distinct visit date of a nest, so its size is bounded.
    date_window = Window.partitionBy("nest", "species", "site").orderBy("visit_date")
    is_first_in_year = isnotnull("visit_date") & ~year("visit_date").eqNullSafe(
        year("date_before")
    )
    nests = (
        distinct_values.withColumn("date_before", lag("visit_date").over(date_window))
        .groupBy("nest")
        .agg(
            count("species").alias("species_count"),
            count("site").alias("site_count"),
            count_if(is_first_in_year).alias("year_count"),
            F.sum(when(isnotnull("visit_date"), col("visits"))).alias("visits"),
            F.min("visit_date").alias("first_date"),
            F.max("visit_date").alias("last_date"),
            coalesce(F.max(datediff("visit_date", "date_before")), lit(0)).alias(
                "longest_gap"
            ),
        )
    )
    return nests.filter(greatest("species_count", "site_count", "year_count") > 1)


def history_anomalies(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Flag visits inconsistent with their nest's history: active after a fate, eggs after chicks, or entered late."""
    data = StudyData(spark, data_dir, study)
    is_chick_stage = in_chick_stage()
    visits = data.visits().withColumn(
        "terminal", reports_loss() | col("chick_status").eqNullSafe(FLEDGED)
    )
    sort_key = struct(*VISIT_ORDER)
    is_terminal = col("terminal")
    measures = {
        "nest_fate": group_aggregate(
            F.min, when(is_terminal & ~is_chick_stage, sort_key)
        ),
        "chick_fate": group_aggregate(
            F.min, when(is_terminal & is_chick_stage, sort_key)
        ),
        "first_chicks": group_aggregate(F.min, when(is_chick_stage, sort_key)),
        "first_entry_since": running_min(col("seq")),
    }
    latest_first = [-unix_date("visit_date"), bitwise_not("seq")]
    anomalies = {
        "after_fate": ~is_terminal
        & (
            when(is_chick_stage, col("chick_fate")).otherwise(col("nest_fate"))
            < sort_key
        ),
        "stage_regression": ~is_chick_stage & (col("first_chicks") < sort_key),
        "late_entry": col("first_entry_since") < col("seq"),
    }
    return with_window_measures(
        visits, ["nest"], latest_first, measures, heavy=data.heavy_nests
    ).select(
        "seq",
        explode(matching_labels(anomalies)).alias("anomaly"),
        "nest",
        "stage",
        "visit_date",
    )


def unlisted_site_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the site names dropped by the exact-match filter, suggesting a study site within edit distance 1 if any."""
    data = StudyData(spark, data_dir)
    site_counts = (
        filter_not_null(data.log, "site")
        .groupBy("site")
        .agg(count("*").alias("visits"))
    )
    unlisted = materialize(site_counts.join(data.sites, "site", "left_anti"))
    matches = find_closest_spelling(unlisted, data.sites, "site").withColumnRenamed(
        "suggestion", "suggested_site"
    )
    return unlisted.join(matches, "site", "left")

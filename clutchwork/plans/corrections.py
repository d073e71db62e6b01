"""Jobs that apply visit log corrections and climate revisions incrementally, without a full rebuild.

The jobs that persist tables can share one `output_dir`. The first run initialises it from the input tables;
later runs merge their change feed into the stored tables. Each job is safe to rerun after an interruption.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct

from clutchwork.dataset import StudyData
from clutchwork.operators.changes import (
    REMOVED,
    get_affected_visits_before_and_after,
    differences,
    get_latest_changes,
)
from clutchwork.operators.covariates import fill_missing
from clutchwork.operators.joins import shuffled
from clutchwork.operators.screening import prefiltered_join
from clutchwork.operators.skew import estimate_size_bytes
from clutchwork.session import (
    materialize,
    resolve_output_folder,
    run_concurrently,
    scratch_tables,
)
from clutchwork.sources.sinks import write_parquet
from clutchwork.sources.store import StudyStore
from clutchwork.storage import join_path
from clutchwork.study import CLIMATE, DEFAULT_STUDY, FATE_FLAGS, SITE_YEAR, Study

# Approximate size of the exposure tables, including treatment and climate columns, relative to the log.
_EXPOSURE_TO_LOG_SIZE_RATIO = 2


def visit_log_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed (inserts, updates and deletes) into the stored log and return the result.

    The latest change to each row takes precedence. Changes with an invalid op are quarantined.
    """
    data = StudyData(spark, data_dir)
    store = StudyStore(
        spark, resolve_output_folder(spark, output_dir, "visit_log_upsert")
    )
    store.start_log(data.log)
    store.merge_changes(data.changes)
    return store.visits()


def exposure_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Merge the change feed, recompute stored exposure for the affected nests only, and return the changed rows.

    A correction can also alter the exposure or fate of other visits, in both the visit's old nest and its
    new one. Any other feeds merged since the last refresh are processed too.
    The diff is written to `exposure_differences`, partitioned by its starting log version. A rerun after an
    interruption returns the full diff, including rows that were already applied.
    """
    data = StudyData(spark, data_dir, study)
    store = StudyStore(
        spark, resolve_output_folder(spark, output_dir, "exposure_incremental_refresh")
    )
    pre_merge_data = _with_stored_tables(data, store)
    run_concurrently(
        spark,
        lambda: _initialise_exposure_table(pre_merge_data, store),
        lambda: store.start_log(data.log),
    )
    store.merge_changes(data.changes)

    since_version = store.refreshed_version()
    baseline_version = store.refresh_baseline()
    with scratch_tables(spark) as scratch:
        affected_nests = scratch(store.nests_touched(since_version))
        visits = scratch(store.visits(nests=affected_nests).drop("notes"))
        recomputed = (
            _with_stored_tables(data, store).replacing(nest_visits=visits).exposure()
        )

        def diff_against(version: int | None) -> DataFrame:
            diff = differences(
                store.exposure.rows_with(affected_nests, version),
                recomputed,
                ["stage", "seq"],
            )
            return diff.withColumn("row", coalesce("new", "old")).select(
                "stage", "seq", "change", "row.*"
            )

        changed = write_parquet(
            diff_against(baseline_version),
            join_path(store.folder, "exposure_differences", f"since={since_version}"),
        )
        is_first_attempt = baseline_version == store.exposure.next_version() - 1
        store.commit_refresh(
            changed if is_first_attempt else diff_against(None),
            col("change") == REMOVED,
        )
    store.mark_refreshed()
    return changed.select(
        "stage",
        "seq",
        "change",
        "nest",
        "species",
        "site",
        "visit_date",
        "exposure",
        *FATE_FLAGS,
    )


def fate_revisions(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the nest histories that are added, removed or change outcome when the change feed is applied."""
    data = StudyData(spark, data_dir, study)
    latest_changes = materialize(get_latest_changes(data.changes.drop("notes")))
    old_outcomes, new_outcomes = (
        data.replacing(nest_visits=visits)
        .outcomes()
        .select("nest", "stage", "outcome", "exposure")
        for visits in get_affected_visits_before_and_after(
            data.log.drop("notes"), latest_changes
        )
    )
    return differences(
        old_outcomes, new_outcomes, ["nest", "stage"], compared=["outcome"]
    ).select(
        "nest",
        "stage",
        *(
            col(side)[name].alias(f"{side}_{name}")
            for name in ("outcome", "exposure")
            for side in ("old", "new")
        ),
    )


def climate_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Merge late-arriving climate data, backfill the stored exposure, and return the rows of the revised site-years.

    Only rows whose values changed are written. `was_missing` flags site-years that were absent from the
    original climate table.
    """
    data = StudyData(spark, data_dir, study)
    store = StudyStore(
        spark, resolve_output_folder(spark, output_dir, "climate_backfill")
    )
    revisions = data.table("climate_revisions")
    pre_merge_data = _with_stored_tables(data, store)

    def update_climate() -> DataFrame:
        store.start_climate(data.climate)
        store.merge_revisions(revisions)
        join_key = list(SITE_YEAR)
        return materialize(
            fill_missing(store.climate.read(), CLIMATE, study.missing_covariate)
            .join(
                shuffled(revisions.select(*join_key).distinct()), join_key, "left_semi"
            )
            .join(
                shuffled(data.climate.select(*join_key, lit(True).alias("known"))),
                join_key,
                "left",
            )
            .select(
                *join_key,
                struct(*CLIMATE).alias("revised"),
                isnull("known").alias("was_missing"),
            )
        )

    revised_climate, _ = run_concurrently(
        spark, update_climate, lambda: _initialise_exposure_table(pre_merge_data, store)
    )

    stored_exposure = store.exposure.read()
    backfilled = materialize(
        prefiltered_join(
            stored_exposure,
            revised_climate,
            SITE_YEAR,
            "inner",
            spread_by="seq",
            heavy=pre_merge_data.heavy_sites,
        )
        .withColumn("was_outdated", struct(*CLIMATE) != col("revised"))
        .withColumns({name: col("revised")[name] for name in CLIMATE})
        .drop("revised")
    )
    store.exposure.commit(backfilled.filter("was_outdated"))
    return backfilled.select(
        "seq", "stage", "nest", *SITE_YEAR, *CLIMATE, "was_missing"
    )


def _with_stored_tables(data: StudyData, store: StudyStore) -> StudyData:
    """Return `data` with its log and climate tables replaced by the current stored versions, if they exist."""
    if store.log.exists():
        data = data.replacing(nest_visits=store.visits())
    if store.climate.exists():
        data = data.replacing(site_climate=store.climate.read())
    return data


def _initialise_exposure_table(data: StudyData, store: StudyStore) -> None:
    if not store.exposure.exists():
        store.exposure.start(
            data.exposure(),
            size=_EXPOSURE_TO_LOG_SIZE_RATIO * estimate_size_bytes(data.log),
        )

"""Totals maintained incrementally from the visit change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, when

from clutchwork.dataset import StudyData
from clutchwork.operators.changes import apply_changes
from clutchwork.operators.intervals import (
    FATE_TOTAL_COLUMNS,
    TOTALS_KEY,
    aggregate_fates_by_nest,
    aggregate_fate_totals,
)
from clutchwork.operators.joins import lookup_join
from clutchwork.session import resolve_output_folder, run_concurrently, scratch_tables
from clutchwork.sources.keyed_table import KeyedTable
from clutchwork.sources.store import StudyStore
from clutchwork.storage import join_path
from clutchwork.streaming.arrivals import for_each_batch, read_input_stream
from clutchwork.study import DEFAULT_STUDY, Study

_TABLE = "current_site_year_fates"


def stream_site_year_fates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Incrementally update exposure days and fate counts per site and year as log corrections arrive.

    Every total is a sum over nests. Each micro-batch is merged into the stored log; then the affected nests'
    previous contributions are retracted and their new contributions are added.
    """
    data = StudyData(spark, data_dir, study)
    folder = resolve_output_folder(spark, output_dir, "stream_site_year_fates")
    # Both the log and totals versions are derived from batch IDs, so this store must not be shared with other jobs.
    store = StudyStore(spark, join_path(folder, "followed_log"))
    initial_totals = aggregate_fate_totals(data.intervals())
    totals = KeyedTable(
        spark, join_path(folder, _TABLE), initial_totals.schema, TOTALS_KEY
    )
    changes, *_ = run_concurrently(
        spark,
        lambda: read_input_stream(data, "visit_changes", folder),
        lambda: store.start_log(data.log),
        lambda: totals.commit(initial_totals, version=0),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        store.merge_changes(batch, version)
        updated_columns = {
            name: coalesce(name, lit(0)) + col("shift")[name]
            for name in FATE_TOTAL_COLUMNS
        }
        with scratch_tables(spark) as persist:
            affected_nests = persist(store.nests_touched(version - 1, version))
            old_visits = persist(
                store.visits(version - 1, affected_nests).drop("notes", "changed")
            )
            deltas = _compute_total_deltas(
                data,
                old_visits,
                apply_changes(old_visits, store.log.committed_rows(version)),
            )
            updated_totals = lookup_join(
                deltas, totals.read(version - 1), TOTALS_KEY, spread_by=None
            ).withColumns(updated_columns)
            totals.commit(updated_totals, removed=col("visits") == 0, version=version)

    for_each_batch(changes, folder, _TABLE, process_batch)
    return totals.read()


def _compute_total_deltas(data: StudyData, *visit_states: DataFrame) -> DataFrame:
    """Compute the change in each total between the old and new visits of some nests, as a `shift` struct column."""
    # Prefix nest IDs with a sign to keep the old and new states separate, so both are aggregated in one shuffle.
    retractions, additions = (
        visits.withColumn("nest", concat_ws(" ", lit(sign), "nest"))
        for sign, visits in zip("-+", visit_states)
    )
    contributions = aggregate_fates_by_nest(
        data.replacing(nest_visits=retractions.union(additions)).intervals()
    )
    sign = when(col("nest").startswith("+"), 1).otherwise(-1)
    delta = struct(
        *(F.sum(col(name) * sign).alias(name) for name in FATE_TOTAL_COLUMNS)
    )
    return contributions.groupBy(*TOTALS_KEY).agg(delta.alias("shift"))

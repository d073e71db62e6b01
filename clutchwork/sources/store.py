"""The stored log, climate and exposure tables that corrections are merged into."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from clutchwork import schemas
from clutchwork.operators.changes import (
    CHANGE_ORDER,
    RELEASE_ORDER,
    has_valid_op,
    get_latest_per_key,
    find_nests_by_seq,
    filter_newer_than_stored,
    get_latest_changes,
)
from clutchwork.operators.skew import estimate_size_bytes
from clutchwork.session import run_concurrently
from clutchwork.sources.keyed_table import KeyedTable
from clutchwork.storage import join_path, read_text_file, write_text_file
from clutchwork.study import SITE_YEAR


class StudyStore:
    """A directory of study tables that are updated incrementally from corrections.

    Log and climate rows record the change that last updated them, and deleted visits are retained as
    tombstones. Stale out-of-order changes and duplicate changes therefore have no effect.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._refresh_note = join_path(folder, "_refreshed_log_version")
        self._baseline_note = join_path(folder, "_refresh_baseline")
        self.folder = folder
        self.log = KeyedTable(
            spark, join_path(folder, "visit_log"), schemas.STORED_LOG, ["seq"], "nest"
        )
        self.quarantine = KeyedTable(
            spark,
            join_path(folder, "change_quarantine"),
            schemas.VISIT_CHANGES,
            ["change_id"],
        )
        self.climate = KeyedTable(
            spark, join_path(folder, "climate"), schemas.CLIMATE_REVISIONS, SITE_YEAR
        )
        self.exposure = KeyedTable(
            spark,
            join_path(folder, "exposure"),
            schemas.STAGED_EXPOSURE,
            ["stage", "seq"],
            "nest",
        )
        self._first_nests = KeyedTable(
            spark,
            join_path(folder, "first_nests"),
            schemas.VISIT_LOG[:2],
            ["seq"],
            "seq",
        )

    def start_log(self, log: DataFrame) -> None:
        """Write the initial visit log and its `seq`-to-nest index, unless they already exist."""
        if not self.log.exists():
            self.log.start(
                log.withColumn("deleted", lit(False)).to(schemas.STORED_LOG),
                size=estimate_size_bytes(log),
            )
        if not self._first_nests.exists():
            self._first_nests.commit(self.log.read(0))

    def start_climate(self, climate: DataFrame) -> None:
        """Write the initial climate release, unless the climate table already exists."""
        if not self.climate.exists():
            self.climate.commit(climate.to(schemas.CLIMATE_REVISIONS))

    def visits(
        self, version: int | None = None, nests: DataFrame | None = None
    ) -> DataFrame:
        """Return non-deleted visits, optionally filtered to `nests`; `changed` flags rows written by a change."""
        rows = (
            self.log.read(version)
            if nests is None
            else self.log.rows_with(nests, version)
        )
        active_rows = rows.filter(~col("deleted"))
        return active_rows.select(
            *schemas.VISIT_LOG.names, isnotnull("change_id").alias("changed")
        )

    def merge_changes(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert the changes that are newer than the stored log rows, and quarantine invalid changes."""
        newer_changes = filter_newer_than_stored(
            get_latest_changes(changes), self.log.read(), ["seq"], CHANGE_ORDER
        )
        invalid_changes = changes.filter(~has_valid_op()).distinct()
        run_concurrently(
            self._spark,
            lambda: self.log.commit(newer_changes, version=version),
            lambda: self.quarantine.commit(invalid_changes),
        )

    def nests_touched(self, since: int, until: int | None = None) -> DataFrame:
        """Return the nests that may have gained or lost a visit after version `since`. Requires a later merge."""
        versions = range(
            since + 1, self.log.next_version() if until is None else until + 1
        )
        merged_changes = reduce(DataFrame.union, map(self.log.committed_rows, versions))
        changed_seqs = merged_changes.select("seq").distinct()
        # A visit belongs to its original nest or to one assigned by a change. The scan skips never-changed rows.
        corrected_visits = (
            self.log.read(since)
            .filter(isnotnull("change_id"))
            .union(merged_changes)
            .filter(~col("deleted"))
        )
        return find_nests_by_seq(
            self._first_nests.rows_with(changed_seqs).union(
                corrected_visits.select("seq", "nest")
            ),
            changed_seqs,
        )

    def refreshed_version(self) -> int:
        """Return the log version that the exposure table is known to reflect."""
        return int(read_text_file(self._spark, self._refresh_note) or 0)

    def refresh_baseline(self) -> int:
        """Return the exposure version to diff against: the latest, or the one before an interrupted refresh."""
        log_version, _, baseline = (
            read_text_file(self._spark, self._baseline_note) or ""
        ).partition(" ")
        was_interrupted = baseline and int(log_version) == self.refreshed_version()
        return int(baseline) if was_interrupted else self.exposure.next_version() - 1

    def commit_refresh(self, rows: DataFrame, removed: Column) -> None:
        """Commit exposure changes, keeping the prior version as the baseline until `mark_refreshed` is called."""
        write_text_file(
            self._spark,
            self._baseline_note,
            f"{self.refreshed_version()} {self.refresh_baseline()}",
        )
        self.exposure.commit(rows, removed)

    def mark_refreshed(self) -> None:
        """Record that the exposure table is up to date with the stored log."""
        write_text_file(
            self._spark, self._refresh_note, str(self.log.next_version() - 1)
        )

    def merge_revisions(self, revisions: DataFrame) -> None:
        """Upsert the climate revisions that are newer than the stored rows."""
        latest_revisions = get_latest_per_key(revisions, SITE_YEAR, RELEASE_ORDER)
        self.climate.commit(
            filter_newer_than_stored(
                latest_revisions, self.climate.read(), SITE_YEAR, RELEASE_ORDER
            )
        )

"""A merge-on-read Parquet table with one row per key, supporting upserts and deletes without a full rewrite."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from clutchwork import storage
from clutchwork.operators.changes import get_latest_per_key
from clutchwork.operators.screening import prefiltered_join
from clutchwork.operators.skew import estimate_size_bytes
from clutchwork.session import scratch_tables
from clutchwork.sources.inline import create_inline_table
from clutchwork.sources.sinks import is_write_complete, write_parquet

# Session config for the target size in bytes of each snapshot bucket (one partition directory).
BUCKET_BYTES_CONF = "spark.clutchwork.bucketBytes"
_DEFAULT_BUCKET_BYTES = 256 << 20

_SNAPSHOT, _DELTA = "snapshot", "delta"
_REMOVED = "_removed"
_BUCKET = "first_hash"
_WIDTH = "_bucket_width"
# The number of hash values. Caps both a snapshot's partition count and the bucket IDs collected for pruning.
_HASH_SPACE_SIZE = 1 << 16
# Each task writes to every bucket without a shuffle, unless that would produce files smaller than this.
_MIN_FILE_BYTES = 256 << 10


class KeyedTable:
    """A versioned table stored as a snapshot directory followed by numbered delta directories.

    A commit writes only the changed rows and becomes visible only once complete, so readers never see a
    partial commit and an interrupted one can be retried. Completed directories are never modified or deleted;
    those older than the latest snapshot are no longer read and may be expired.

    Large snapshots are partitioned by hash range of the `found_by` column, so `rows_with` can prune partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: Sequence[str],
        found_by: str | None = None,
        max_deltas: int = 32,
    ):
        self._found_by = found_by
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._key = list(key)
        self._max_deltas = max_deltas

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._live_versions())

    def next_version(self) -> int:
        """Return the version number of the next commit, starting at 0."""
        return max(self._live_versions(), default=-1) + 1

    def start(self, rows: DataFrame, size: int) -> None:
        """Write `rows` as version 0 unless the table exists. The estimated `size` in bytes avoids a staging copy."""
        if not self.exists():
            self._write_snapshot(rows.select(*self._schema.names), 0, size)

    def commit(
        self, rows: DataFrame, removed: Column | None = None, version: int | None = None
    ) -> None:
        """Upsert `rows` by key, deleting the keys for which `removed` is true.

        An already committed `version` is skipped, which makes replaying a micro-batch idempotent.
        """
        live_versions = self._live_versions()
        next_version = max(live_versions, default=-1) + 1
        version = next_version if version is None else version
        if version < next_version:
            return
        changes = rows.select(
            *self._schema.names,
            (lit(False) if removed is None else removed).alias(_REMOVED),
        )
        if not live_versions:
            self._write_snapshot(_drop_tombstones(changes), version)
            return
        write_parquet(changes, self._path(_DELTA, version))
        if len(live_versions) >= self._max_deltas:
            self._write_snapshot(self.read(), version)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, defaulting to the latest."""
        return self._read(version, None)

    def rows_with(
        self, lookup_keys: DataFrame, version: int | None = None
    ) -> DataFrame:
        """Return the rows whose `found_by` value is in the distinct `lookup_keys`, using partition pruning."""
        rows = self._read(version, lookup_keys)
        return prefiltered_join(
            rows, lookup_keys, [self._found_by], "left_semi", spread_by=self._key[-1]
        )

    def committed_rows(self, version: int) -> DataFrame:
        """Return the rows upserted or deleted by `version`, which must not be the first commit."""
        return self._delta(version).drop(_REMOVED)

    def _read(self, version: int | None, lookup_keys: DataFrame | None) -> DataFrame:
        live_versions = self._live_versions(version)
        if not live_versions:
            return create_inline_table(self._spark, [], self._schema)
        snapshot = self._read_snapshot(
            self._path(_SNAPSHOT, live_versions[0]), lookup_keys
        )
        if len(live_versions) == 1:
            return snapshot
        deltas = reduce(
            DataFrame.union,
            (self._delta(v).withColumn("_version", lit(v)) for v in live_versions[1:]),
        )
        unchanged_rows = prefiltered_join(
            snapshot, deltas.select(*self._key), self._key, "left_anti"
        )
        latest_changes = (
            deltas
            if len(live_versions) == 2
            else get_latest_per_key(deltas, self._key, ["_version"])
        )
        return unchanged_rows.union(
            _drop_tombstones(latest_changes).select(*self._schema.names)
        )

    def _bucket(self, bucket_width: int) -> Column:
        hash_value = pmod(xxhash64(self._found_by), lit(_HASH_SPACE_SIZE)).cast("int")
        return hash_value - hash_value % bucket_width

    def _write_snapshot(
        self, rows: DataFrame, version: int, size: int | None = None
    ) -> None:
        path = self._path(_SNAPSHOT, version)
        bucket_bytes = int(
            self._spark.conf.get(BUCKET_BYTES_CONF, str(_DEFAULT_BUCKET_BYTES))
        )
        if (
            self._found_by is None
            or (size or estimate_size_bytes(rows)) <= bucket_bytes
        ):
            write_parquet(rows, path)
            return
        with scratch_tables(self._spark) as persist:
            if not size:
                # Size estimates are only reliable for materialized tables.
                rows = persist(rows)
                size = estimate_size_bytes(rows)
            bucket_width = math.ceil(
                _HASH_SPACE_SIZE * bucket_bytes / max(size, bucket_bytes)
            )
            bucketed = rows.withColumns(
                {_WIDTH: lit(bucket_width), _BUCKET: self._bucket(bucket_width)}
            )
            if (
                bucket_width < _HASH_SPACE_SIZE
                and bucket_bytes < _MIN_FILE_BYTES * self._tasks_for(size)
            ):
                bucketed = bucketed.hint("rebalance", _BUCKET)
            write_parquet(bucketed, path, [_BUCKET])

    def _tasks_for(self, size: int) -> float:
        split_bytes = (
            self._spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        return max(size / split_bytes, self._spark.sparkContext.defaultParallelism)

    def _read_snapshot(self, path: str, lookup_keys: DataFrame | None) -> DataFrame:
        schema = StructType(
            [
                *self._schema,
                StructField(_WIDTH, IntegerType()),
                StructField(_BUCKET, IntegerType()),
            ]
        )
        rows = self._spark.read.schema(schema).parquet(path)
        # All rows in a snapshot share the same bucket width. A snapshot without one is scanned in full.
        width_row = None if lookup_keys is None else rows.select(_WIDTH).first()
        if width_row and width_row[_WIDTH]:
            buckets = (
                lookup_keys.select(self._bucket(width_row[_WIDTH])).distinct().collect()
            )
            rows = rows.filter(col(_BUCKET).isin([bucket for (bucket,) in buckets]))
        return rows.select(*self._schema.names)

    def _delta(self, version: int) -> DataFrame:
        schema = StructType([*self._schema, StructField(_REMOVED, BooleanType())])
        return self._spark.read.schema(schema).parquet(self._path(_DELTA, version))

    def _path(self, kind: str, version: int) -> str:
        return storage.join_path(self._folder, f"{version:010d}-{kind}")

    def _live_versions(self, max_version: int | None = None) -> list[int]:
        """Return the version of the latest complete snapshot, followed by those of later complete deltas."""
        versions = []
        for name in reversed(storage.list_directory(self._spark, self._folder)):
            version_str, _, kind = name.partition("-")
            if kind not in (_SNAPSHOT, _DELTA) or (
                max_version is not None and int(version_str) > max_version
            ):
                continue
            if is_write_complete(self._spark, storage.join_path(self._folder, name)):
                versions.insert(0, int(version_str))
                if kind == _SNAPSHOT:
                    return versions
        if versions:
            raise FileNotFoundError(
                f"{self._folder} has lost the snapshot before version {versions[0]}"
            )
        return versions


def _drop_tombstones(changes: DataFrame) -> DataFrame:
    return changes.filter(~col(_REMOVED)).drop(_REMOVED)

"""Detection of skewed (heavy) groups that are too large for one task.

Placeholder nest ids such as UNK and the largest colony account for a fixed fraction of the log, however large it
grows. Skew detection only affects how work is distributed across tasks; it never changes a result.
"""

import math
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from clutchwork.functions.values import all_of

# Session config: groups of up to this many rows are never split.
MIN_HEAVY_ROWS_CONF = "spark.clutchwork.minHeavyGroupRows"
_DEFAULT_MIN_HEAVY_ROWS = 20_000
# Session config: if a task would read more rows than this, from files or a shuffle, repartition before sorting.
MAX_SORTED_ROWS_CONF = "spark.clutchwork.maxSortedRows"
_DEFAULT_MAX_SORTED_ROWS = 3_000_000
# Hash partitioning is uneven, so partitions are sized at this fraction of that limit.
_SORT_FILL_FACTOR = 1 / 3
# A partial aggregate holds both a first and a last row, so it counts as this many rows in a sort.
_ROWS_PER_PARTIAL_RESULT = 2

_MIN_BYTES_PER_ROW = 4
_SAMPLES_PER_HEAVY_GROUP = 40
# Chunks are hash-partitioned across tasks, which balances the load only if each task gets several.
_CHUNKS_PER_HEAVY_GROUP = 8
# These cap the skew metadata that is collected and broadcast, regardless of data size.
_MAX_TASKS = 8192
_MAX_CHUNKS = 65_536


class _SplitPlan(NamedTuple):
    pieces: dict[int, int]
    rows_per_piece: float
    keys: Sequence[Row] = ()


def get_min_heavy_rows(spark: SparkSession) -> int:
    """Return the session's row count threshold at or below which a group is never split."""
    return int(spark.conf.get(MIN_HEAVY_ROWS_CONF, str(_DEFAULT_MIN_HEAVY_ROWS)))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`, which is based on the source file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_sort_partitions(rows: DataFrame) -> int | None:
    """Return the partition count `rows` needs before a sort-based aggregation, or None if no repartition is needed.

    The input split size does not bound a task, because a Parquet row group is always read whole. Nor does it bound
    the fixed number of tasks that merge partial aggregates, which are as numerous as the rows if groups are scattered.
    """
    spark = rows.sparkSession
    row_limit = int(spark.conf.get(MAX_SORTED_ROWS_CONF, str(_DEFAULT_MAX_SORTED_ROWS)))
    if estimate_size_bytes(rows) < row_limit * _MIN_BYTES_PER_ROW:
        return None
    partition_counts_df = (
        rows.select().select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    total_rows, max_partition_rows = partition_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    shuffle_partitions = (
        spark._jsparkSession.sessionState().conf().numShufflePartitions()
    )
    if (
        not total_rows
        or max(
            max_partition_rows,
            total_rows * _ROWS_PER_PARTIAL_RESULT / shuffle_partitions,
        )
        <= row_limit
    ):
        return None
    return min(
        max(
            math.ceil(total_rows / (row_limit * _SORT_FILL_FACTOR)),
            spark.sparkContext.defaultParallelism,
        ),
        _MAX_TASKS,
    )


class HeavyGroups:
    """Detects skewed values of `key`, those exceeding half an average task's rows, and plans how to split each.

    Group sizes are estimated lazily, in one pass over the key columns. Run detection on the raw table and reuse
    the result for everything derived from it: a group that is not skewed there stays that way after filtering
    and under any superset of the key. Pass `num_tasks` if the rows do not use the session's shuffle partitions.
    """

    def __init__(
        self, rows: DataFrame, key: Sequence[str], num_tasks: int | None = None
    ):
        self._rows = rows
        self._key = list(key)
        self._tasks = num_tasks

    def __bool__(self) -> bool:
        return self.probe() > 0

    def probe(self) -> int:
        """Run skew detection if it has not run yet, and return the number of skewed groups."""
        return len(self._split.pieces)

    @property
    def rows_per_piece(self) -> float:
        """The target number of rows per chunk of a skewed group."""
        return self._split.rows_per_piece

    def contains_row(self) -> Column:
        """Return a predicate for rows in skewed groups. String keys are listed as literals for predicate pushdown."""

        def has_skewed_value(name: str) -> Column:
            values = {key[name] for key in self._split.keys}
            in_values = col(name).isin(sorted(values - {None}))
            return (
                isnull(name) | in_values
                if None in values
                else isnotnull(name) & in_values
            )

        return all_of(map(has_skewed_value, self._text_key())) & self._group_id().isin(
            *self._split.pieces
        )

    def pieces_of_row(self) -> Column:
        """Return the number of chunks to split the row's group into, which is 1 for a non-skewed group."""
        group_ids, chunk_counts = (
            lit(list(values)) for values in zip(*self._split.pieces.items())
        )
        return when(
            self.contains_row(),
            map_from_arrays(group_ids, chunk_counts)[self._group_id()],
        ).otherwise(1)

    def _text_key(self) -> list[str]:
        return [
            name
            for name, dtype in self._rows.select(*self._key).dtypes
            if dtype == "string"
        ]

    def _group_id(self) -> Column:
        # A hash collision is harmless: it only splits a non-skewed group unnecessarily.
        return xxhash64(lit(0), *self._key)

    @cached_property
    def _split(self) -> _SplitPlan:
        spark = self._rows.sparkSession
        min_rows = get_min_heavy_rows(spark)
        if estimate_size_bytes(self._rows) < min_rows * _MIN_BYTES_PER_ROW:
            return _SplitPlan({}, min_rows)
        num_partitions = self._tasks or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        num_tasks = min(
            max(num_partitions, spark.sparkContext.defaultParallelism), _MAX_TASKS
        )
        fraction = min(1.0, _SAMPLES_PER_HEAVY_GROUP / min_rows)
        # Fewer than 2 * num_tasks groups can each exceed half a task, so the limit never drops a skewed group.
        largest_groups = (
            self._rows.sample(fraction, seed=1)
            .select(
                struct(self._group_id().alias("_id"), *self._text_key()).alias("group")
            )
            .rollup("group")
            .count()
            .orderBy(desc("count"))
            .limit(2 * num_tasks + 1)
            .collect()
        )
        sizes = {
            group: sample_count / fraction for group, sample_count in largest_groups
        }
        total_rows = sizes.pop(None, 0)
        skew_threshold = max(min_rows, total_rows / (2 * num_tasks))
        chunk_size = max(
            skew_threshold / _CHUNKS_PER_HEAVY_GROUP, total_rows / _MAX_CHUNKS
        )
        skewed = [group for group, size in sizes.items() if size > skew_threshold]
        return _SplitPlan(
            {group["_id"]: math.ceil(sizes[group] / chunk_size) for group in skewed},
            chunk_size,
            skewed,
        )

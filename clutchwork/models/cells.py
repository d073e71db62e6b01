"""Distributed NumPy computations over the cached training data of a model."""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, pmod, spark_partition_id, xxhash64

from clutchwork.functions.values import recode
from clutchwork.models.likelihoods import ColumnArrays
from clutchwork.operators.skew import get_min_heavy_rows
from clutchwork.session import cached, materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCKS_SCHEMA = "years array<long>, block binary"
_SUMS_SCHEMA = "name string, shape array<long>, values binary"
_SUMS_PER_TASK, _NUMBERS_PER_TASK = 64, 1 << 24
# A site is split only if it has more than this fraction of the cells, which bounds the number of split sites.
_SKEW_SPLIT_FRACTION = 1 / 128
_WORKING_MEMORY_BYTES = 24 << 20


class Cells:
    """Cached rows for iterative fitting, where each row (cell) represents `weight` identical observations.

    Rows are stored as compressed Arrow blocks, since converting them to Arrow costs several times as much as a pass.
    """

    def __init__(
        self, blocks: DataFrame, by_site: bool, split_sites: Sequence[str] = ()
    ):
        self.spark = blocks.sparkSession
        self.split_sites = split_sites
        self._blocks = blocks
        self._by_site = by_site
        self._partitions = blocks.rdd.getNumPartitions()

    def years(self) -> list[int]:
        """Return the distinct years in ascending order."""
        return sorted(
            year
            for (year,) in self._blocks.select(explode("years")).distinct().collect()
        )

    def total(
        self, batch_fn: Callable[[ColumnArrays], ColumnArrays], size: int = 1
    ) -> dict[str, np.ndarray]:
        """Apply `batch_fn` to each batch and sum the resulting arrays by name. Return an empty dict if there are no rows.

        `size` is the number of elements in one result. Larger sizes reduce the fan-in of the aggregation.
        """
        by_site = self._by_site
        fan_in = min(max(_NUMBERS_PER_TASK // size, 2), _SUMS_PER_TASK)
        partial_sums = self._blocks.mapInArrow(
            lambda batches: _serialize_partial_sums(
                map(batch_fn, _deserialize_blocks(batches, by_site))
            ),
            _SUMS_SCHEMA,
        )
        # With many partitions, tree-aggregate the partial sums before collecting them to the driver.
        num_partitions = self._partitions
        while num_partitions > fan_in:
            num_partitions = math.ceil(num_partitions / fan_in)
            partial_sums = partial_sums.repartition(
                num_partitions, spark_partition_id()
            )
            partial_sums = partial_sums.mapInArrow(
                lambda batches: _serialize_partial_sums(
                    _deserialize_partial_sums(batches)
                ),
                _SUMS_SCHEMA,
            )
        return _added(_decode_named_array(*row) for row in partial_sums.collect())

    def map(
        self, batch_fn: Callable[[ColumnArrays], ColumnArrays], schema: str
    ) -> DataFrame:
        """Apply `batch_fn` to each batch of unsplit sites and return the results as a DataFrame."""

        def transform_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            unsplit_batches = (
                columns
                for columns in _deserialize_blocks(batches, True)
                if not columns["is_split"]
            )
            return (
                pa.record_batch(dict(batch_fn(columns))) for columns in unsplit_batches
            )

        return self._blocks.mapInArrow(transform_batches, schema)


@contextmanager
def held_cells(
    rows: DataFrame, by_site: bool = False, split_heavy: bool = True
) -> Iterator[Cells]:
    """Cache `rows` as `Cells` for the duration of a fit.

    With `by_site`, each batch contains complete sites sorted by year and indexed from 0 in `site_number`. Skewed sites
    with too many cells for one task are instead salted into separate batches, flagged by `is_split` and indexed by
    their position in `split_sites`. If sites have one cell per year, salting can be disabled with `split_heavy=False`.
    """
    salt_buckets = {}
    if by_site and split_heavy:
        rows = materialize(rows)
        salt_buckets = _plan_skewed_site_splits(rows)
    if by_site:
        salt = pmod(xxhash64(*rows.columns), recode(col("site"), salt_buckets, 1))
        rows = rows.withColumn(
            "split_site",
            recode(
                col("site"),
                {site: index for index, site in enumerate(salt_buckets)},
                -1,
            ),
        )
        rows = rows.repartition("site", salt).sortWithinPartitions(
            "split_site", "site", "year"
        )
    with cached(
        rows.mapInArrow(
            lambda batches: _serialize_blocks(batches, by_site), _BLOCKS_SCHEMA
        )
    ) as cached_blocks:
        yield Cells(cached_blocks, by_site, list(salt_buckets))


def design_matrix(cells: ColumnArrays, terms: Sequence[str]) -> np.ndarray:
    """Stack the `terms` columns into a column-major matrix."""
    return np.array([cells[term] for term in terms], float).T


def _plan_skewed_site_splits(rows: DataFrame) -> dict[str, int]:
    spark, num_cells = rows.sparkSession, rows.count()
    skew_threshold = max(get_min_heavy_rows(spark), num_cells * _SKEW_SPLIT_FRACTION)
    skewed_sites = (
        rows.groupBy("site").count().filter(col("count") > skew_threshold).collect()
        if num_cells > skew_threshold
        else []
    )
    bucket_size = (
        min(
            skew_threshold,
            num_cells / int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        / 4
    )
    return {
        site: math.ceil(count / bucket_size) for site, count in sorted(skewed_sites)
    }


def _serialize_blocks(
    batches: Iterable[pa.RecordBatch], by_site: bool
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    for table in (
        map(pa.Table.combine_chunks, _by_site(batches)) if by_site else batches
    ):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
            writer.write(table)
        years = (
            pc.unique(table["year"]).to_pylist() if "year" in table.schema.names else []
        )
        yield pa.record_batch(
            {
                "years": pa.array([years], pa.list_(pa.int64())),
                "block": [bytes(sink.getvalue())],
            }
        )


def _deserialize_blocks(
    batches: Iterable[pa.RecordBatch], by_site: bool
) -> Iterator[ColumnArrays]:
    # Allocate and free a large buffer so that glibc reuses the working arrays' memory instead of calling mmap each time.
    np.empty(_WORKING_MEMORY_BYTES, np.uint8)
    for block in (block for batch in batches for block in batch["block"].to_pylist()):
        table = pa.ipc.open_stream(
            block, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_all()
        columns = {
            name: table[name].to_numpy(zero_copy_only=False)
            for name in table.schema.names
        }
        if by_site:
            columns["is_split"] = columns["split_site"][0] >= 0
            local_site_indices = pc.dictionary_encode(
                table["site"].combine_chunks()
            ).indices.to_numpy()
            columns["site_number"] = (
                columns["split_site"] if columns["is_split"] else local_site_indices
            )
        yield columns


def _by_site(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that split sites are emitted separately and no unsplit site spans two tables."""
    pending_batches = []
    for input_batch in batches:
        num_unsplit_rows = pc.sum(pc.less(input_batch["split_site"], 0)).as_py()
        if num_unsplit_rows < len(input_batch):
            yield pa.Table.from_batches([input_batch[num_unsplit_rows:]])
        if not num_unsplit_rows:
            continue
        unsplit_batch = input_batch[:num_unsplit_rows]
        last_site_offset = pc.index(
            unsplit_batch["site"], unsplit_batch["site"][-1]
        ).as_py()
        if last_site_offset:
            yield pa.Table.from_batches(
                [*pending_batches, unsplit_batch[:last_site_offset]]
            )
            pending_batches = []
        pending_batches.append(unsplit_batch[last_site_offset:])
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _added(parts: Iterable[Mapping[str, np.ndarray]]) -> dict[str, np.ndarray]:
    totals = {}
    for part in parts:
        for name, values in part.items():
            totals[name] = totals.get(name, 0.0) + values
    return totals


def _serialize_partial_sums(
    parts: Iterable[Mapping[str, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    for name, values in _added(parts).items():
        shape = pa.array([np.shape(values)], pa.list_(pa.int64()))
        yield pa.record_batch(
            {
                "name": [name],
                "shape": shape,
                "values": [np.asarray(values, float).tobytes()],
            }
        )


def _deserialize_partial_sums(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[dict[str, np.ndarray]]:
    return (
        _decode_named_array(**row) for batch in batches for row in batch.to_pylist()
    )


def _decode_named_array(
    name: str, shape: Sequence[int], values: bytes
) -> dict[str, np.ndarray]:
    return {name: np.frombuffer(values).reshape(shape)}

"""Helpers for running Arrow and NumPy code over texts in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from clutchwork.llm.ragged import iter_bounded_slices

# Intermediate arrays are several times larger than their text; at this chunk size they fit in the CPU cache.
MAX_CHUNK_BYTES = 1 << 20
# Added to the size of each text, which also bounds the number of rows per chunk.
_ROW_OVERHEAD_BYTES = 64


def iter_text_slices(
    texts: pa.Array, max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of non-null `texts` of about `max_bytes` each. Individual texts are never split."""
    return iter_bounded_slices(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, max_bytes
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into batches with about `max_bytes` of `text` each."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_text_slices(batch["text"], max_bytes)
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column,
    result_type: str,
    max_bytes: int = MAX_CHUNK_BYTES,
) -> Column:
    """Apply `func` to chunks of a non-null `text` column as an Arrow UDF. It must return one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_text_slices(texts, max_bytes):
                yield func(texts[chunk])

    return arrow_udf(process_batches, result_type)(text)


@contextmanager
def large_rows(spark: SparkSession, batch_bytes: int) -> Iterator[None]:
    """Temporarily cap Arrow batches and Parquet row groups at `batch_bytes`, and let a page end after any row.

    Each is buffered in full and in several copies, which matters for rows of many megabytes.
    """
    conf_overrides = {
        "spark.sql.execution.arrow.maxBytesPerBatch": batch_bytes,
        "parquet.block.size": batch_bytes,
        "parquet.page.size.row.check.min": 1,
    }
    previous_conf = {name: spark.conf.get(name, None) for name in conf_overrides}
    try:
        for name, value in conf_overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def to_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length arrays into a struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class PerWorker:
    """An object that each Python worker builds once from broadcast data and caches across tasks."""

    def __init__(self, spark: SparkSession, source: Any, factory: Callable[[Any], Any]):
        self._slot = spark.sparkContext.broadcast({"source": source})
        self._build = factory

    def get(self) -> Any:
        """Return this worker's instance, building it on first use. It is freed together with the broadcast."""
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(cache["source"])
        return cache["built"]

    def __enter__(self) -> "PerWorker":
        return self

    def __exit__(self, *_) -> None:
        """Destroy the broadcast immediately, for callers that create many in sequence."""
        self._slot.destroy()

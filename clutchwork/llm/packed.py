"""Serialize arrays as binary values, since Spark shuffles and file I/O cost far more per row than per byte."""

import io
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import zstandard

from clutchwork.llm.ragged import run_offsets


def pack_records_by_group(
    group_ids: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct `group_ids` and each group's records as one binary value. Ids must be non-negative."""
    order = np.argsort(downcast_unsigned(group_ids), kind="stable")
    offsets = run_offsets(group_ids[order])
    byte_offsets = (offsets * records.itemsize).astype(np.int32)
    data = records.take(order).view(np.uint8)
    packed = pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )
    return group_ids[order[offsets[:-1]]].astype(np.int64), packed


def unpack_records(values: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Unpack binary values into a single concatenated array of records."""
    return np.frombuffer(b"".join(values.to_pylist()), dtype)


def arrays_to_bytes(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialize arrays into one binary value, preserving their dtypes and shapes."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def arrays_from_bytes(value: pa.Scalar) -> list[np.ndarray]:
    """Deserialize the arrays written by `arrays_to_bytes`."""
    reader = pa.BufferReader(value.as_buffer())
    arrays = []
    while reader.tell() < reader.size():
        arrays.append(np.lib.format.read_array(reader))
    return arrays


def compress_texts(texts: Iterable[str]) -> pa.Array:
    """Compress each text with zstd. Spark's default codec lacks entropy coding, so this cuts shuffle size by a third."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array([compress(text.encode()) for text in texts], pa.binary())


def decompress_texts(values: pa.ChunkedArray) -> pa.Array:
    """Decompress the values produced by `compress_texts`."""
    return pa.array(
        list(map(zstandard.ZstdDecompressor().decompress, values.to_pylist())),
        pa.string(),
    )


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned dtype that can hold them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))

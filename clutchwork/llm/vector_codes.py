"""Deterministic product quantisation (Jégou et al., 2011) of embeddings to one byte per subvector.

Components are scaled to integers and all later arithmetic is exact, so neither partitioning nor task retries can
change a code. Codebooks are trained on all vectors. Each training round is a single pass that shuffles only each
task's partial sums per centroid.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    every,
    floor,
    forall,
    isnotnull,
    lit,
    lower,
    size,
    struct,
    transform,
    when,
)

from clutchwork.llm.batches import to_struct_array
from clutchwork.llm.corpus import read_corpus
from clutchwork.llm.hadamard import find_nearest_codewords
from clutchwork.llm.ragged import to_list_array
from clutchwork.operators.joins import lookup_join
from clutchwork.session import materialize, scratch_tables

_COMPONENTS_PER_BATCH = 1 << 21
_INT64_MAX = (1 << 63) - 1


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids (`entries`) indexed by subvector, centroid and dimension, and the quantisation `scale`."""

    entries: np.ndarray
    scale: int

    def fingerprint(self) -> str:
        """Return the SHA-256 of the comma-separated decimal components. Codes are comparable only if it matches."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()


def train_codebooks(
    vectors_df: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> Codebooks:
    """Train a codebook for each of `parts` equal subvectors of `embedding` with Lloyd's algorithm. Requires `vec_id`.

    A component x is quantised to floor(scale * x), clamped to 64 bits. Vectors that are null or contain a null,
    infinite or NaN component are ignored. The rest are zero-padded to the longest, rounded up to a multiple of `parts`.

    Centroids are initialised from the vectors with the smallest ids, with nulls last and ties broken by components.
    With fewer vectors than `entries`, there is one centroid per vector. Each round updates a centroid to the floored
    mean of its assigned subvectors, counting duplicate rows separately; a centroid with no assignments is unchanged.
    """
    if not 1 <= entries <= 256:
        raise ValueError(
            "a code has one byte per part, so a codebook has from 1 to 256 entries"
        )
    with scratch_tables(vectors_df.sparkSession) as store:
        quantized_df = store(
            _quantize_embeddings(vectors_df, scale).select("row.vec_id", "integers")
        )
        subvector_dim = math.ceil(
            (quantized_df.agg(F.max(size("integers"))).first()[0] or 0) / parts
        )
        initial_vectors = (
            quantized_df.orderBy(asc_nulls_last("vec_id"), "integers")
            .limit(entries)
            .toArrow()
        )
        centroids = _parts(
            initial_vectors["integers"].combine_chunks(), parts, subvector_dim
        )
        for _ in range(rounds if centroids.size else 0):
            centroids = _update_centroids(quantized_df.select("integers"), centroids)
    return Codebooks(centroids, scale)


def encode_vectors(vectors_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Return the rows with a valid `embedding`, adding or replacing the binary `code` and squared `error` columns.

    The code holds the index of each subvector's nearest centroid, with ties going to the lower index. The error is in
    scaled units, and is null if it overflows 64 bits. Vectors shorter than the codebooks cover are zero-padded; longer
    ones raise an error.
    """
    centroids = codebooks.entries

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for subvectors in _steps(batches, centroids):
            nearest = [
                find_nearest_codewords(part, codebook)
                for part, codebook in zip(subvectors, centroids)
            ]
            codes = np.stack([result.entries for result in nearest], axis=1).astype(
                np.uint8
            )
            errors = sum(result.distances.astype(object) for result in nearest)
            errors[errors > _INT64_MAX] = None
            yield to_struct_array(
                code=pa.array(map(bytes, codes), pa.binary()),
                error=pa.array(errors, pa.int64()),
            )

    encoded_col = arrow_udf(encode, "code binary, error long")("integers")
    encoded_df = _quantize_embeddings(vectors_df, codebooks.scale).select(
        "row", encoded_col.alias("coded")
    )
    row = (
        col("row")
        .withField("code", col("coded.code"))
        .withField("error", col("coded.error"))
    )
    return encoded_df.select(row.alias("row")).select("row.*")


def decode_vectors(codes_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add the `embedding` reconstructed from each `code`, including padding. A null code gives a null embedding."""
    centroids = codebooks.entries
    scale = codebooks.scale
    parts, _, subvector_dim = centroids.shape

    def decode(codes: pa.Array) -> pa.Array:
        indices = np.frombuffer(
            b"".join(codes.drop_null().to_pylist()), np.uint8
        ).reshape(-1, parts)
        components = centroids[np.arange(parts), indices].ravel() / scale
        is_valid = codes.is_valid().to_numpy(zero_copy_only=False)
        vectors = to_list_array(
            components, parts * subvector_dim * np.arange(len(indices) + 1)
        )
        return vectors.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

    return codes_df.withColumn("embedding", arrow_udf(decode, "array<double>")("code"))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's hex code and error, the total error for its label and the codebooks' fingerprint.

    Null labels form a single group. A total that overflows 64 bits is null.
    """
    vectors_df = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = train_codebooks(vectors_df)
    encoded_df = materialize(encode_vectors(vectors_df, codebooks).drop("embedding"))
    total_error = when(
        every(isnotnull("error")),
        F.sum(col("error").cast("decimal(38, 0)")).try_cast("long"),
    )
    label_errors_df = materialize(
        encoded_df.groupBy("label").agg(total_error.alias("label_error"))
    )
    return lookup_join(
        encoded_df, label_errors_df, ["label"], spread_by="vec_id"
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.fingerprint()).alias("codebooks_sha256"),
    )


def _quantize_embeddings(vectors_df: DataFrame, scale: int) -> DataFrame:
    components = col("embedding").cast("array<double>")
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    is_finite = forall(components, lambda component: F.abs(component) < math.inf)
    quantized = transform(components, lambda component: floor(component * scale))
    return vectors_df.filter(is_finite).select(
        struct("*").alias("row"), quantized.alias("integers")
    )


def _parts(vectors: pa.Array, parts: int, subvector_dim: int) -> np.ndarray:
    """Zero-pad the vectors and split them into an array of shape `(parts, len(vectors), subvector_dim)`."""
    lengths = vectors.value_lengths().to_numpy()
    if lengths.max(initial=0) > parts * subvector_dim:
        raise ValueError(
            f"a vector has {lengths.max()} components, but the codebooks cover {parts * subvector_dim}"
        )
    padded = np.zeros((len(vectors), parts * subvector_dim), np.int64)
    padded[np.arange(parts * subvector_dim) < lengths[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return padded.reshape(len(vectors), parts, subvector_dim).swapaxes(0, 1)


def _steps(batches: Iterator[pa.Array], centroids: np.ndarray) -> Iterator[np.ndarray]:
    parts, _, subvector_dim = centroids.shape
    chunk_size = _COMPONENTS_PER_BATCH // (parts * subvector_dim + 1) + 1
    return (
        _parts(batch[start : start + chunk_size], parts, subvector_dim)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    )


def _update_centroids(vectors_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centroids.shape, object)
        counts = np.zeros(centroids.shape, np.int64)
        for subvectors in _steps((batch["integers"] for batch in batches), centroids):
            for part, codebook, part_sums, part_counts in zip(
                subvectors, centroids, sums, counts
            ):
                nearest = find_nearest_codewords(part, codebook)
                # A dtype wide enough for the squared distances is also wide enough for the sums of one chunk.
                chunk_sums = np.zeros(codebook.shape, nearest.distances.dtype)
                np.add.at(chunk_sums, nearest.entries, part.astype(chunk_sums.dtype))
                part_sums += chunk_sums.astype(object)
                part_counts += np.bincount(nearest.entries, minlength=len(codebook))[
                    :, None
                ]
        nonzero = np.flatnonzero(counts)
        totals = pa.array(sums.ravel()[nonzero].tolist(), pa.decimal128(38, 0))
        yield pa.record_batch(
            {"place": nonzero, "total": totals, "count": counts.ravel()[nonzero]}
        )

    partial_df = vectors_df.mapInArrow(
        compute_partial_sums, "place long, total decimal(38, 0), count long"
    )
    new_centroids = centroids.copy()
    for flat_index, total, count in (
        partial_df.groupBy("place").agg(F.sum("total"), F.sum("count")).collect()
    ):
        new_centroids.flat[flat_index] = int(total) // count
    return new_centroids

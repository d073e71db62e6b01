"""Tests that product quantization in the Hadamard domain matches Lloyd's algorithm with Euclidean distances."""

import hashlib
import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from clutchwork.llm.hadamard import find_nearest_codewords, walsh_hadamard_transform
from clutchwork.llm.vector_codes import (
    compressed_embeddings,
    decode_vectors,
    encode_vectors,
    train_codebooks,
)
from tests.llm.support import sort_rows, collect_sorted_tuples

INT64_RANGE = range(-(2**63), 2**63)


def reference_nearest_centroid(subvector, codebook):
    return min(
        (sum((x - y) ** 2 for x, y in zip(subvector, centroid)), index)
        for index, centroid in enumerate(codebook)
    )


def reference_compressed_embeddings(rows):
    def to_fixed_point(vector):
        scaled = [
            min(max(math.floor(4096 * x), INT64_RANGE[0]), INT64_RANGE[-1])
            for x in vector
        ]
        return scaled + [0] * (8 * width - len(vector))

    rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    width = math.ceil(max(len(row[1]) for row in rows) / 8)
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0, to_fixed_point(row[1])))
    vectors = [to_fixed_point(row[1]) for row in rows]
    components = []
    nearest = []
    for subspace in range(8):
        subvectors = [vector[subspace * width :][:width] for vector in vectors]
        codebook = subvectors[:16]
        for _ in range(6):
            assignments = [
                reference_nearest_centroid(subvector, codebook)[1]
                for subvector in subvectors
            ]
            for index in set(assignments):
                members = [
                    subvector
                    for subvector, cluster in zip(subvectors, assignments)
                    if cluster == index
                ]
                codebook[index] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        components += [str(x) for centroid in codebook for x in centroid]
        nearest.append(
            [
                reference_nearest_centroid(subvector, codebook)
                for subvector in subvectors
            ]
        )
    digest = hashlib.sha256(",".join(components).encode()).hexdigest()
    codes = [
        "".join(f"{index:02x}" for _, index in matches) for matches in zip(*nearest)
    ]
    errors = [sum(distance for distance, _ in matches) for matches in zip(*nearest)]
    for (vec_id, _, label), code, error in zip(rows, codes, errors):
        label_error = sum(
            row_error for row, row_error in zip(rows, errors) if row[2] == label
        )
        yield vec_id, code, *(
            value if value in INT64_RANGE else None for value in (error, label_error)
        ), digest


def make_embeddings(rows):
    ids, vectors, labels = zip(*rows) if rows else ([], [], [])
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
        "label": pa.array(labels, pa.int32()),
    }
    conflicting_columns = (
        "row",
        "integers",
        "coded",
        "code",
        "error",
        "label_error",
        "odd.name",
    )
    return pa.table(
        columns
        | {
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in conflicting_columns
        }
    )


def collect_compressed_embeddings(spark, rows, data_dir):
    pq.write_table(make_embeddings(rows), data_dir / "embeddings.parquet")
    return sort_rows(map(tuple, compressed_embeddings(spark, str(data_dir)).collect()))


def test_hadamard_transform_is_orthogonal_and_in_sequency_order():
    for width in (1, 2, 8, 64):
        basis = walsh_hadamard_transform(np.eye(width, dtype=np.int64))
        assert (basis @ basis.T == width * np.eye(width)).all()
        assert np.count_nonzero(np.diff(basis), axis=1).tolist() == list(range(width))
    assert walsh_hadamard_transform(np.array([[1, 2, 4]])).ravel().tolist() == [
        7,
        -1,
        -5,
        3,
    ]


@pytest.mark.parametrize(
    ("width", "largest"),
    [(1, 3), (3, 1), (8, 2), (8, 5000), (5, 2**27), (13, 2**40), (8, 2**62)],
)
def test_nearest_codewords_match_brute_force(width, largest):
    rng = np.random.default_rng(width)
    vectors, codebook = (
        rng.integers(-largest, largest, (count, width), endpoint=True)
        for count in (300, 16)
    )
    vectors[0], codebook[0] = largest, -largest
    result = find_nearest_codewords(vectors, codebook)
    expected = [
        reference_nearest_centroid(vector, codebook.tolist())
        for vector in vectors.tolist()
    ]
    assert list(zip(result.distances.tolist(), result.entries.tolist())) == expected


def test_smooth_vectors_need_few_coefficients():
    random_walks = np.random.default_rng(1).integers(-50, 51, (2064, 16)).cumsum(axis=1)
    assert (
        find_nearest_codewords(random_walks[64:], random_walks[:64]).terms_summed
        < 0.2 * 2000 * 64 * 16
    )


def test_sample_data_matches_reference(spark, sample_dir):
    table = pq.read_table(
        f"{sample_dir}/embeddings.parquet", columns=["vec_id", "embedding", "label"]
    )
    expected = sort_rows(
        reference_compressed_embeddings(list(zip(*table.to_pydict().values())))
    )
    assert (
        sort_rows(map(tuple, compressed_embeddings(spark, sample_dir).collect()))
        == expected
    )


def test_edge_case_rows_match_reference(crowded_spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (
            n // 2,
            [rng.randrange(-3, 3) / 8192 for _ in range(24)],
            rng.choice([None, 1, 1, 2]),
        )
        for n in range(150)
    ]
    rows += [
        (-n, vector, 3)
        for n, vector in enumerate(
            [None, [1.0, None], [math.nan], [-math.inf], [math.inf]], 1
        )
    ]
    rows += [
        rows[0],
        rows[0],
        (None, [0.5] * 24, None),
        (200, [], 4),
        (201, [-0.00001] * 19, 4),
    ]
    assert collect_compressed_embeddings(crowded_spark, rows, tmp_path) == sort_rows(
        reference_compressed_embeddings(rows)
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(2, [0.25] * 5000, 1), (None, [0.5] * 9, 1), (1, [0.25] * 5000, None)],
        [(1, [], 1)],
        [(n, [(-1) ** n * 10.0 ** (n % 23)] * 8, n % 9) for n in range(40)],
    ],
    ids=["few and long", "no components", "beyond 64 bits"],
)
def test_extreme_inputs_match_reference(spark, rows, tmp_path):
    assert collect_compressed_embeddings(spark, rows, tmp_path) == sort_rows(
        reference_compressed_embeddings(rows)
    )


def test_reconstruction_error_matches_reported_error(spark):
    rng = random.Random(2)
    rows = [
        (n, [rng.randrange(-99, 99) / 64 for _ in range(12)], None) for n in range(200)
    ]
    vectors_df = spark.createDataFrame(make_embeddings(rows)).repartition(5)
    codebooks = train_codebooks(vectors_df, parts=4, entries=40, rounds=2, scale=64)
    encoded_df = encode_vectors(vectors_df, codebooks)
    assert encoded_df.columns == vectors_df.columns
    for vec_id, decoded, error in collect_sorted_tuples(
        decode_vectors(encoded_df, codebooks), "vec_id", "embedding", "error"
    ):
        assert (
            sum(
                (64 * x - 64 * y) ** 2
                for x, y in zip(decoded, rows[vec_id][1], strict=True)
            )
            == error
        )
    assert decode_vectors(
        spark.createDataFrame([(None,)], "code binary"), codebooks
    ).collect() == [(None, None)]
    with pytest.raises(PythonException, match="the codebooks cover 12"):
        encode_vectors(
            spark.createDataFrame(make_embeddings([(1, [0.0] * 13, 1)])), codebooks
        ).collect()


def test_handles_empty_table_and_rejects_oversized_codebook(spark, tmp_path):
    assert collect_compressed_embeddings(spark, [], tmp_path) == []
    with pytest.raises(ValueError, match="256 entries"):
        train_codebooks(spark.createDataFrame(make_embeddings([])), entries=257)

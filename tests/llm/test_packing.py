"""Tests that sequence packing preserves all tokens, respects capacity and needs little padding."""

import itertools
import math
import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clutchwork.llm.corpus import resolve_tokenizer_path
from clutchwork.llm.cutting_stock import (
    find_best_pattern,
    solve_cutting_stock,
    solve_lp_relaxation,
)
from clutchwork.llm.packing import (
    chunk_documents,
    pack_chunks,
    packing_layout,
    build_padded_sequences,
)
from tests.llm.support import make_documents, sort_rows, make_edge_case_rows


def reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            yield doc_id, start, len(ids), struct.pack(f"<{len(chunk)}I", *chunk)


def sequence_lengths(chunks, capacity):
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return lengths


def test_knapsack_matches_brute_force():
    rng = np.random.default_rng(1)
    sizes = np.array([3, 4, 7, 11])
    patterns = np.array(
        [row for row in itertools.product(range(8), repeat=4) if sizes @ row <= 23]
    )
    for prices in rng.uniform(-0.3, 1, (200, 4)):
        best = find_best_pattern(sizes, prices, 23)
        assert sizes @ best <= 23 and best @ prices == pytest.approx(
            (patterns @ prices).max()
        )


def test_lp_relaxation_matches_basis_enumeration():
    rng = np.random.default_rng(2)
    sizes = np.array([5, 7, 9, 12])
    patterns = [
        row
        for row in itertools.product(range(5), repeat=4)
        if 23 - 5 < sizes @ row <= 23
    ]
    # A basis may also include surplus variables, which have zero cost.
    columns = np.vstack([patterns, -np.eye(4)])
    costs = np.append(np.ones(len(patterns)), np.zeros(4))
    bases = np.array(list(itertools.combinations(range(len(columns)), 4)))
    bases = bases[np.abs(np.linalg.det(columns[bases])) > 0.5]
    for counts in rng.integers(1, 10_000, (40, 4)):
        basic_solutions = counts @ np.linalg.inv(columns[bases])
        min_bins = (
            (basic_solutions * costs[bases])
            .sum(axis=1)[(basic_solutions > -1e-9).all(axis=1)]
            .min()
        )
        selected_patterns, bins = solve_lp_relaxation(sizes, counts, 23)
        assert (
            selected_patterns @ sizes <= 23
        ).all() and bins @ selected_patterns == pytest.approx(counts, abs=1e-3)
        assert bins.sum() == pytest.approx(min_bins, abs=0.5)


def test_column_generation_beats_first_fit_decreasing():
    # First-fit decreasing needs 11,000 bins for these items.
    patterns = solve_cutting_stock({51: 6000, 27: 6000, 26: 6000, 23: 12_000}, 100)
    assert sum(pattern.bins for pattern in patterns) == 9000


@settings(deadline=None, max_examples=200, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**10)))
def test_patterns_satisfy_demand_exactly(demand):
    packed_counts = Counter()
    for items, bins in solve_cutting_stock(demand, 40):
        assert 0 < sum(size * count for size, count in items.items()) <= 40
        packed_counts.update({size: count * bins for size, count in items.items()})
    assert packed_counts == demand


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rng = random.Random(1)
    lengths = [62, 63, 64, 127, *(rng.randrange(90) for _ in range(99))]
    rows = [
        *make_edge_case_rows(),
        *enumerate("a " * num_words for num_words in lengths),
    ]
    packed_df = pack_chunks(
        chunk_documents(make_documents(spark, rows), sequence_tokens=64), 64
    ).cache()
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row
        for row in build_padded_sequences(packed_df, 64, 7).collect()
    }
    unpacked = [
        (
            c.doc_id,
            c.start,
            c.doc_tokens,
            bytes(
                sequences[c.sequence_id].ids[4 * c.offset : 4 * (c.offset + c.length)]
            ),
        )
        for c in chunks
    ]
    assert sort_rows(unpacked) == sort_rows(reference_chunks(rows, 64))
    for sequence_id, num_tokens in sequence_lengths(chunks, 64).items():
        padding = 0 if num_tokens.bit_count() == 1 else 64 - num_tokens
        assert (
            sequences[sequence_id].ids[4 * num_tokens :]
            == struct.pack("<I", 7) * padding
        )


def test_sample_data_layout_is_complete_and_near_optimal(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    chunks = packing_layout(spark, sample_dir).collect()
    expected = [
        (*chunk[:3], zlib.crc32(chunk[3])) for chunk in reference_chunks(rows, 2048)
    ]
    assert sorted(
        (c.doc_id, c.start, c.doc_tokens, c.ids_crc32) for c in chunks
    ) == sorted(expected)
    lengths = sequence_lengths(chunks, 2048)
    assert len(lengths) <= math.ceil(sum(lengths.values()) / 2048) + 1


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    chunks_df = spark.sql(
        "SELECT 1 AS doc_id, 0 AS start, 5 AS length, 'a' AS size, 'b' AS rank, 'c' AS offset"
    )
    assert pack_chunks(chunks_df).collect() == [(1, 0, 5, "a", "b", 0, 0)]
    with pytest.raises(ValueError, match="between 1 and 4"):
        pack_chunks(chunks_df, 4)


def test_empty_table(spark):
    assert (
        build_padded_sequences(
            pack_chunks(chunk_documents(make_documents(spark, [])))
        ).collect()
        == []
    )

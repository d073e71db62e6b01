"""Tests that line deduplication exactly matches a brute-force, all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clutchwork.llm import line_tiles, prefix_index, rarity
from clutchwork.llm.line_dedup import deduplicated_lines, remove_repeated_lines
from clutchwork.llm.prefix_index import Threshold, build_candidate_entries
from clutchwork.session import materialize
from tests.llm.support import (
    make_documents,
    apply_random_edits,
    sort_rows,
    make_edge_case_rows,
    generate_words,
    collect_sorted_tuples,
    split_words,
)


def reference_line_dedup(rows, threshold=0.8):
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    seen_word_sets, results = [], {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        kept_lines = []
        for line in (text or "").split("\n"):
            words = frozenset(split_words(line))
            overlaps = (
                (len(words & other), len(words) + len(other))
                for other in seen_word_sets
            )
            if not words or not any(
                overlap * denominator >= numerator * (size_sum - overlap)
                for overlap, size_sum in overlaps
            ):
                kept_lines.append(line)
            seen_word_sets.append(words)
        results[doc_id, text] = text and "\n".join(kept_lines)
    return sort_rows((row[0], results[row]) for row in rows)


def make_near_duplicate_line_docs(seed):
    """Generate documents of near-duplicate lines with similarities above and below any threshold."""
    rng, lines = random.Random(seed), []
    for length in [1, 2, 4, 5, 9, 10, 20, 45, 80, 100, 200, 600] * 3:
        original = generate_words(rng, length)
        lines += [
            " ".join(apply_random_edits(rng, original, rng.randrange(length // 3 + 2)))
            for _ in range(18)
        ]
    lines += [
        " ".join(rng.sample("abcdefghijkl", rng.randrange(3, 9))) for _ in range(300)
    ]
    rng.shuffle(lines)
    return [
        (start, "\n".join(lines[start : start + 6]))
        for start in range(0, len(lines), 6)
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1])
def test_matches_all_pairs_reference(spark, threshold):
    rows = make_near_duplicate_line_docs(threshold) + make_edge_case_rows()
    docs_df = make_documents(spark, rows)
    result_df = remove_repeated_lines(docs_df, threshold, rarity_buckets=1)
    assert result_df.columns == docs_df.columns
    assert collect_sorted_tuples(result_df, "doc_id", "text") == reference_line_dedup(
        rows, threshold
    )


def test_high_frequency_words_do_not_drop_matches(crowded_spark, monkeypatch):
    monkeypatch.setattr(prefix_index, "_CROWDED_LEVEL", 26)
    monkeypatch.setattr(prefix_index, "_MAX_SCREENED_PARTNERS", 2)
    rows = make_near_duplicate_line_docs(7)
    result_df = remove_repeated_lines(make_documents(crowded_spark, rows))
    assert collect_sorted_tuples(result_df, "doc_id", "text") == reference_line_dedup(
        rows
    )


@pytest.mark.parametrize(
    ("threshold", "paired_level"), [(0.3, 0), (0.8, 0), (0.8, 20), (0.95, 0)]
)
def test_similar_lines_share_a_key_when_words_are_paired(
    spark, monkeypatch, threshold, paired_level
):
    monkeypatch.setattr(prefix_index, "_PAIRED_LEVEL", paired_level)
    monkeypatch.setattr(prefix_index, "_LARGEST_SIZE", 150)
    texts = sorted(
        {
            line
            for _, text in make_near_duplicate_line_docs(8)
            for line in text.split("\n")
            if line
        }
    )
    lines_df = materialize(
        make_documents(spark, enumerate(texts)).selectExpr("doc_id AS line", "text")
    )
    keys_by_line = [set() for _ in texts]
    for key, line in build_candidate_entries(
        lines_df, Threshold.of(threshold), 1
    ).collect():
        keys_by_line[line].add(key)
    word_sets, (numerator, denominator) = [
        set(text.split()) for text in texts
    ], Threshold.of(threshold)
    for i, j in combinations(range(len(texts)), 2):
        if len(word_sets[i] & word_sets[j]) * denominator >= numerator * len(
            word_sets[i] | word_sets[j]
        ):
            assert keys_by_line[i] & keys_by_line[j]


def test_small_tiles_do_not_drop_matches(crowded_spark, monkeypatch):
    monkeypatch.setattr(prefix_index, "_CROWDED_LEVEL", 0)
    monkeypatch.setattr(line_tiles, "_BLOCK_WEIGHT", 12_000)
    rng = random.Random(9)
    original = generate_words(rng, 30)
    texts = [" ".join([*original, f"own{i}"]) for i in range(900)]
    texts += [" ".join(apply_random_edits(rng, original, 7)) for _ in range(40)]
    texts += [" ".join(rng.sample("abcdefghijklmn", 7)) for _ in range(300)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert collect_sorted_tuples(
        remove_repeated_lines(make_documents(crowded_spark, rows)), "doc_id", "text"
    ) == reference_line_dedup(rows)


def test_large_numeric_table_is_deduplicated_with_short_posting_lists(
    spark, monkeypatch
):
    numbers = np.random.default_rng(1).random((20_000, 100)).argsort()[:, :12]
    numbers[10_000::100, :11] = numbers[:100, :11]
    rows = [(doc_id, " ".join(map(str, row))) for doc_id, row in enumerate(numbers)]
    multi_hot = np.zeros((len(rows), 100), np.float32)
    np.put_along_axis(multi_hot, numbers, 1, axis=1)
    overlaps = (
        np.tril(multi_hot[start : start + 1000] @ multi_hot.T, start - 1).max(axis=1)
        for start in range(0, len(rows), 1000)
    )
    duplicate_ids = np.flatnonzero(np.concatenate(list(overlaps)) >= 11).tolist()
    emptied_df = remove_repeated_lines(make_documents(spark, rows)).filter("text = ''")
    assert (
        len(duplicate_ids) >= 100
        and sorted(row.doc_id for row in emptied_df.collect()) == duplicate_ids
    )

    monkeypatch.setattr(prefix_index, "_CROWDED_LEVEL", 0)
    lines_df = materialize(
        make_documents(spark, rows).selectExpr("doc_id AS line", "text")
    )
    key_counts_df = (
        build_candidate_entries(lines_df, Threshold.of(0.8), 1).groupBy("key").count()
    )
    assert key_counts_df.agg(F.max("count")).first()[0] < len(rows) / 50


def test_tree_aggregation_matches_single_level_aggregation(spark, monkeypatch):
    docs_df = make_documents(spark, make_near_duplicate_line_docs(10), partitions=11)
    levels, word_count = rarity.compute_rarity_levels(docs_df, 1 << 18)
    monkeypatch.setattr(rarity, "_FAN_IN", 2)
    tree_levels, tree_word_count = rarity.compute_rarity_levels(docs_df, 1 << 18)
    assert (levels == tree_levels).all()
    assert (
        word_count
        == tree_word_count
        == sum(len(split_words(text)) for _, text in make_near_duplicate_line_docs(10))
    )


def test_threshold_is_inclusive_and_removed_lines_still_match(spark):
    rows = [
        (1, "a b c d\n\nd c b a a"),
        (2, "a b c d e\n "),
        (3, "a b c d e f\nx"),
        (4, "a b c"),
        (5, None),
    ]
    result_df = remove_repeated_lines(make_documents(spark, rows), keep_empty=False)
    assert collect_sorted_tuples(result_df, "doc_id", "text") == [
        (1, "a b c d\n"),
        (3, "x"),
        (4, "a b c"),
    ]


def test_sample_data_matches_reference(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    result = deduplicated_lines(spark, sample_dir).collect()
    assert sort_rows(row[:2] for row in result) == reference_line_dedup(rows)
    for row in result:
        assert row.n_lines - row.n_removed_lines == sum(
            bool(line.strip()) for line in row.text.split("\n")
        )


def test_empty_table(spark):
    assert remove_repeated_lines(make_documents(spark, [])).collect() == []

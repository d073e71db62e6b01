"""Tests that the chosen-path similarity join finds the same links and clusters as a brute-force all-pairs join."""

import random
from itertools import combinations

import pyarrow.parquet as pq

from clutchwork.llm import chosen_path
from clutchwork.llm.chosen_path import (
    SimilarityJoinSettings,
    keep_one_per_class,
    near_duplicate_classes,
    cluster_similar_documents,
)
from clutchwork.llm.components import find_connected_components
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

RESULT_COLUMNS = ("doc_id", "class_id", "n_links")


def reference_classes(rows):
    def build_shingles(words):
        return (
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            if words
            else set()
        )

    shingle_sets = [build_shingles(split_words(text)) for _, text in rows]
    link_counts = [0] * len(rows)
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        is_similar = overlap and 5 * overlap >= 4 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )
        if is_similar or (rows[i][1] or "") == (rows[j][1] or ""):
            link_counts[i] += 1
            link_counts[j] += 1
            if labels[i] != labels[j]:
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    min_id_by_label = {}
    for doc_id, label in sorted(
        (row[0], label) for row, label in zip(rows, labels) if row[0] is not None
    ):
        min_id_by_label.setdefault(label, doc_id)
    return sort_rows(
        (row[0], min_id_by_label.get(label), count)
        for row, label, count in zip(rows, labels, link_counts)
    )


def make_duplicate_and_similar_rows():
    rng, texts = random.Random(1), []
    for _ in range(25):
        original = generate_words(rng, rng.randrange(20, 300))
        texts += [apply_random_edits(rng, original, rng.randrange(8)) for _ in range(4)]
    cluster_base, shared_prefix, chain_words = (
        generate_words(rng, 200),
        generate_words(rng, 70),
        generate_words(rng, 150),
    )
    texts += [
        apply_random_edits(rng, cluster_base, rng.randrange(5)) for _ in range(120)
    ]
    texts += [shared_prefix + generate_words(rng, 25) for _ in range(120)]
    texts += [chain_words := apply_random_edits(rng, chain_words, 2) for _ in range(30)]
    # These two texts share 40 of 50 shingles, so their Jaccard similarity is exactly at the threshold.
    texts += [[f"w{n}" for n in range(length)] for length in (44, 54)]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def test_matches_brute_force(spark):
    rows = make_duplicate_and_similar_rows() + make_edge_case_rows()
    assert collect_sorted_tuples(
        cluster_similar_documents(make_documents(spark, rows)), *RESULT_COLUMNS
    ) == reference_classes(rows)


def test_deep_recursion_and_small_tiles_match_brute_force(crowded_spark, monkeypatch):
    monkeypatch.setattr(chosen_path, "_UNIFORM_SIMILARITY", 2)
    rows = make_duplicate_and_similar_rows()
    join_settings = SimilarityJoinSettings(small_bucket=3, block_texts=30)
    assert collect_sorted_tuples(
        cluster_similar_documents(make_documents(crowded_spark, rows), join_settings),
        *RESULT_COLUMNS,
    ) == reference_classes(rows)


def make_near_duplicates(size, max_edits, seed=2):
    rng = random.Random(seed)
    original = generate_words(rng, 200)
    return [
        " ".join(
            [*apply_random_edits(rng, original, rng.randint(0, max_edits)), f"copy{i}"]
        )
        for i in range(size)
    ]


def test_dense_clusters_with_outliers_and_duplicates_match_brute_force(crowded_spark):
    texts = make_near_duplicates(260, 5) + make_near_duplicates(90, 1, seed=3)
    texts += [
        f"{text} and a closing line that only some have" for text in texts[:80]
    ] + texts[:300:7]
    rows = list(enumerate(texts))
    clusters_df = cluster_similar_documents(
        make_documents(crowded_spark, rows), SimilarityJoinSettings(block_texts=40)
    )
    assert collect_sorted_tuples(clusters_df, *RESULT_COLUMNS) == reference_classes(
        rows
    )


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(chosen_path, "compare_tile", None)
    clusters_df = cluster_similar_documents(
        make_documents(spark, enumerate(make_near_duplicates(3000, 1)))
    )
    assert clusters_df.groupBy("class_id", "n_links").count().collect() == [
        (0, 2999, 3000)
    ]


def test_pairs_at_threshold_reach_target_recall(spark, monkeypatch):
    monkeypatch.setattr(chosen_path, "_UNIFORM_SIMILARITY", 2)
    texts = [
        " ".join(f"{pair}-{n}" for n in range(length))
        for pair in range(400)
        for length in (44, 54)
    ]
    low_recall_settings = SimilarityJoinSettings(target_recall=0.8, small_bucket=1)
    linked_count = (
        cluster_similar_documents(
            make_documents(spark, enumerate(texts)), low_recall_settings
        )
        .filter("n_links = 1")
        .count()
    )
    assert 0.78 <= linked_count / len(texts) < 0.97
    assert low_recall_settings.runs < SimilarityJoinSettings().runs


def test_keeps_one_row_per_class(spark):
    rows = make_edge_case_rows()
    docs = make_documents(
        spark, [*rows, (None, rows[-2][1]), (9500, rows[-2][1] + " more")]
    )
    deduplicated_df = keep_one_per_class(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_rows(
        set(rows) - {(9001, ""), (9005, "tie tie")}
    )


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    assert collect_sorted_tuples(
        near_duplicate_classes(spark, sample_dir), *RESULT_COLUMNS
    ) == reference_classes(rows)


def test_randomly_ordered_chain_forms_one_component(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = spark.createDataFrame(
        [*zip(chain, chain[1:]), (50, 51), (51, 50), (60, 60)], "one long, other long"
    )
    assert dict(find_connected_components(edges, materialize).collect()) == {
        node: 0 for node in range(1, 40)
    } | {51: 50}


def test_empty_input(spark):
    assert keep_one_per_class(make_documents(spark, [])).collect() == []

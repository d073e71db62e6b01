"""Tests that FM-index decontamination matches a brute-force sliding-window search."""

import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from clutchwork.llm.decontamination import (
    OverlapSettings,
    contamination_report,
    find_contamination,
    remove_contamination,
)
from clutchwork.llm.fm_index import FmIndex, WaveletTree
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    make_edge_case_rows,
    generate_words,
    collect_sorted_tuples,
)

WORD_PATTERN = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def reference_contamination(rows, items, window_words=10):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = WORD_PATTERN.findall((text or "").encode().lower())
        for start in range(max(len(words) - window_words + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window_words]), set()
            ).add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        matches = list(WORD_PATTERN.finditer((text or "").encode().lower()))
        words, hit_mask, item_ids = (
            [match[0] for match in matches],
            ["."] * len(matches),
            set(),
        )
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_mask[start : start + length] = "x" * length
                    item_ids |= matched_ids
        word_ranges = (hit.span() for hit in re.finditer("x+", "".join(hit_mask)))
        spans = [
            (first, end, matches[first].start(), matches[end - 1].end())
            for first, end in word_ranges
        ]
        yield doc_id, len(words), spans, sorted(map(str, item_ids - {None}))


def make_benchmark(spark, items):
    return make_documents(spark, items).withColumnRenamed("doc_id", "item_id")


def collect_contamination(spark, rows, items, settings=OverlapSettings()):
    results = find_contamination(
        make_documents(spark, rows), make_benchmark(spark, items), settings
    ).collect()
    return sort_rows(
        (doc_id, n_words, list(map(tuple, spans)), item_ids)
        for doc_id, n_words, spans, item_ids in results
    )


def make_contaminated_corpus():
    rng = random.Random(1)
    story = generate_words(rng, 300)
    prompt = generate_words(rng, 12)
    texts = [story[start : start + rng.randrange(3, 40)] for start in range(0, 280, 14)]
    texts += [prompt + generate_words(rng, 9) for _ in range(5)]
    items = [(3 * i, " ".join(words)) for i, words in enumerate(texts)]
    items += [
        (900, "Fi!"),
        (901, "la " * 12),
        (None, "only a nameless item"),
        items[0],
        (0, "tie, TIE"),
    ]
    items += enumerate(EDGE_CASE_TEXTS, 1000)
    rows = []
    for doc_id in range(120):
        excerpts = [
            words[rng.randrange(4) :][: rng.randrange(8, 50)]
            for words in rng.sample([*texts, story], 3)
        ]
        words = [
            word
            for excerpt in excerpts[: doc_id % 4]
            for word in excerpt + generate_words(rng, rng.randrange(3))
        ]
        rows.append(
            (
                doc_id,
                "".join(
                    word.title() + rng.choice([" ", ",\n", "_"])
                    for word in generate_words(rng, 9) + words
                ),
            )
        )
    rows += [
        (200, "La " * 500),
        (201, "é Only a nameless item."),
        (202, " ".join(story)),
        rows[1],
        (None, rows[2][1]),
    ]
    # A window must not match across the boundary between adjacent documents.
    return [
        *rows,
        (203, " ".join(prompt[:6])),
        (204, " ".join(prompt[6:])),
        *make_edge_case_rows(),
    ], items


@pytest.mark.parametrize("alphabet", [1, 2, 5, 300])
def test_wavelet_ranks_match_naive_counts(alphabet):
    symbols = np.random.default_rng(alphabet).integers(0, alphabet + 1, 256)
    tree = WaveletTree(symbols)
    positions = np.arange(257)
    for symbol in np.unique(symbols):
        expected = np.sum(symbols < symbol) + np.append(0, np.cumsum(symbols == symbol))
        assert (tree.sorted_rank(positions, np.full(257, symbol)) == expected).all()
    assert (
        tree.sorted_rank(positions[:-1])
        == np.argsort(np.argsort(symbols, kind="stable"))
    ).all()


@pytest.mark.parametrize(
    ("alphabet", "sample_every"), [(1, 7), (2, 1), (3, 32), (40, 5000)]
)
def test_search_and_locate_match_linear_scan(alphabet, sample_every):
    rng = np.random.default_rng(alphabet)
    text = rng.integers(1, alphabet + 1, 700)
    index = FmIndex(text, sample_every)
    queries = np.concatenate([text[-9:], text[:9], rng.choice(text, 60)])
    ends = np.arange(6, len(queries))
    lengths = rng.integers(1, 7, len(queries) - 6)
    for end, length, first, count in zip(
        ends, lengths, *index.search(queries, ends, lengths)
    ):
        windows = np.lib.stride_tricks.sliding_window_view(text, length)
        expected = np.flatnonzero((windows == queries[end - length : end]).all(axis=1))
        assert (
            sorted(index.locate(np.arange(first, first + count))) == expected.tolist()
        )


@pytest.mark.parametrize(
    "settings",
    [
        OverlapSettings(),
        OverlapSettings(4, shard_bytes=300, sample_every=3),
        OverlapSettings(block_bytes=2000),
    ],
)
def test_matches_sliding_window_reference(spark, settings):
    rows, items = make_contaminated_corpus()
    assert collect_contamination(spark, rows, items, settings) == sort_rows(
        reference_contamination(rows, items, settings.window_words)
    )


def test_large_benchmark_is_not_collected_and_job_count_does_not_scale_with_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(
        type(spark.range(1)),
        "toArrow",
        lambda _: pytest.fail("the benchmark was fetched"),
    )
    (rows, items), sc, job_counts = make_contaminated_corpus(), spark.sparkContext, []
    items = [item for item in items if len(item[1] or "") < 1000]
    for block_bytes in (3000, 300):
        sc.setJobGroup(job_group := f"blocks of {block_bytes} bytes", job_group)
        actual = collect_contamination(
            spark,
            rows,
            items,
            OverlapSettings(shard_bytes=5000, block_bytes=block_bytes),
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert actual == sort_rows(reference_contamination(rows, items))
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(job_group)))
    assert 0 < job_counts[1] <= job_counts[0] + 1


@pytest.mark.parametrize(
    "settings", [OverlapSettings(), OverlapSettings(block_bytes=5000)]
)
def test_removes_only_contaminated_spans(spark, settings):
    rows, items = make_contaminated_corpus()
    expected = []
    for (doc_id, text), (_, _, spans, _) in zip(
        rows, reference_contamination(rows, items)
    ):
        content = bytearray((text or "").encode())
        for *_, first_byte, end_byte in reversed(spans):
            del content[first_byte:end_byte]
        expected.append((doc_id, text and content.decode(), "extra"))
    docs = make_documents(spark, rows)
    cleaned_df = remove_contamination(docs, make_benchmark(spark, items), settings)
    assert cleaned_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text", "key") == sort_rows(
        expected
    )


def test_sample_report_matches_reference(spark, larger_sample_dir):
    rows, items = (
        list(
            zip(
                *pq.read_table(
                    f"{larger_sample_dir}/{table_name}.parquet",
                    columns=[id_column, "text"],
                )
                .to_pydict()
                .values()
            )
        )
        for table_name, id_column in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    expected = []
    for doc_id, n_words, spans, item_ids in reference_contamination(rows, items):
        n_hit_words = sum(end - first for first, end, *_ in spans)
        digest = hashlib.sha256(",".join(item_ids).encode())
        expected.append(
            (
                doc_id,
                n_words,
                n_hit_words,
                len(item_ids),
                digest.hexdigest(),
                n_hit_words > 0,
            )
        )
    assert sort_rows(
        map(tuple, contamination_report(spark, larger_sample_dir).collect())
    ) == sort_rows(expected)
    assert 0 < sum(row[-1] for row in expected) < len(expected) / 10


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(None, "a")])],
)
@pytest.mark.parametrize(
    "settings", [OverlapSettings(), OverlapSettings(block_bytes=10)]
)
def test_empty_corpus_or_benchmark(spark, rows, items, settings):
    assert collect_contamination(spark, rows, items, settings) == list(
        reference_contamination(rows, items)
    )

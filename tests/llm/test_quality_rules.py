"""Tests for the quality rules against a pure-Python reference, and for shrinkage of host failure rates."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clutchwork.llm.quality_rules import (
    filter_documents,
    evaluate_host_quality,
    judge_documents,
    quality_verdicts,
)
from tests.llm.support import (
    make_documents,
    sort_rows,
    make_edge_case_rows,
    generate_words,
    collect_sorted_tuples,
    split_words,
)

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choice(["a ", "a ", "b\n", "#\t"]) for _ in range(n)))
        for n in range(80)
    ] + make_edge_case_rows()
    result_df = judge_documents(make_documents(spark, rows))
    assert collect_sorted_tuples(result_df, *METRIC_COLUMNS) == sort_rows(
        reference_metrics(*row) for row in rows
    )


def test_metrics_match_reference_on_sample_data(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected = sort_rows(reference_metrics(row["doc_id"], row["text"]) for row in rows)
    assert (
        collect_sorted_tuples(quality_verdicts(spark, sample_dir), *METRIC_COLUMNS)
        == expected
    )


def test_value_exactly_at_threshold_passes(spark):
    def make_text(num_filler_words):
        return " ".join(
            ["a b c d e", *(f"w{n}" for n in range(num_filler_words)), "a b c d e"]
        )

    rows = [
        (1, make_text(40)),
        (2, make_text(39)),
        (3, "a b c d e f g h i j"),
        (4, "a b c d e f g h i"),
    ]
    result_df = judge_documents(make_documents(spark, [(*row, None) for row in rows]))
    assert collect_sorted_tuples(result_df, "doc_id", "kept") == [
        (1, True),
        (2, False),
        (3, True),
        (4, False),
    ]


def test_drops_valid_pages_of_low_quality_host_but_not_of_small_host(spark):
    rng = random.Random(2)
    hosts = {f"good{n}": (30, n % 4) for n in range(30)} | {
        "spam": (30, 27),
        "small": (3, 2),
        None: (30, 29),
    }
    pages = [
        ("junk" if page < num_failed else " ".join(generate_words(rng, 30)), host)
        for host, (num_pages, num_failed) in hosts.items()
        for page in range(num_pages)
    ]
    docs_df = make_documents(spark, [(n, *row) for n, row in enumerate(pages)])
    rates = dict(
        collect_sorted_tuples(judge_documents(docs_df), "host", "host_failure_rate")
    )
    assert (
        0.5 < rates["spam"] < 0.9
        and 0.08 < rates["small"] < 0.5
        and 0 < rates["good0"] < 0.08
    )
    filtered_df = filter_documents(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = {
        host: num_pages - num_failed
        for host, (num_pages, num_failed) in hosts.items()
        if host != "spam"
    }
    assert dict(filtered_df.groupBy("source").count().collect()) == expected


def test_shrinkage_estimates_match_document_level_anova(spark):
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 40, 1500)
    true_rates = rng.beta(2, 8, 1500)
    host_ids = np.repeat(np.arange(1500), sizes)
    failed = rng.random(len(host_ids)) < true_rates[host_ids]
    observed_rates = np.bincount(host_ids, failed) / sizes
    ms_within = np.sum((failed - observed_rates[host_ids]) ** 2) / (
        len(host_ids) - 1500
    )
    ms_between = np.sum((observed_rates[host_ids] - failed.mean()) ** 2) / 1499
    prior_weight = (
        ms_within
        / (ms_between - ms_within)
        * np.sum(1 - sizes[host_ids] / len(host_ids))
        / 1499
    )

    metrics_df = spark.createDataFrame(pa.table({"host": host_ids, "failed": failed}))
    rates = np.array(
        [
            row.host_failure_rate
            for row in sorted(evaluate_host_quality(metrics_df).collect())
        ]
    )
    assert rates == pytest.approx(
        (sizes * observed_rates + prior_weight * failed.mean()) / (sizes + prior_weight)
    )
    assert rates == pytest.approx((sizes * observed_rates + 2) / (sizes + 10), abs=0.03)


def test_filter_evaluates_each_edge_case_row_independently(spark):
    rows = [
        (*row, None)
        for row in [
            *make_edge_case_rows(),
            (9100, "same id but short"),
            (None, "no id and short"),
        ]
    ]
    expected = sort_rows(
        row[:2]
        for row in rows
        if not reference_metrics(*row[:2])[-1] and "<|" not in row[1]
    )
    assert (
        collect_sorted_tuples(
            filter_documents(make_documents(spark, rows)), "doc_id", "text"
        )
        == expected
    )


@pytest.mark.parametrize("operator", [judge_documents, filter_documents])
def test_empty_table(spark, operator):
    assert operator(make_documents(spark, [])).count() == 0

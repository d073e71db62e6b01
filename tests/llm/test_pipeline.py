"""Tests for each pipeline stage and for end-to-end runs, including edge-case and empty inputs."""

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from clutchwork.session import materialize
from tests.llm.support import (
    make_documents,
    sort_rows,
    make_edge_case_rows,
    generate_words,
    collect_sorted_tuples,
    split_words,
)


def test_each_stage_produces_expected_output(spark):
    rng = random.Random(10)
    words_a, words_b, words_c = (generate_words(rng, 200) for _ in range(3))
    rows = [
        (1, " ".join(words_a)),
        (2, "too short"),
        (3, " ".join(words_a)),
        (4, " ".join(words_b) + "\n" + " ".join(words_a[1:])),
        # Same words with different line breaks, which only document-level deduplication detects.
        (5, " ".join(words_a[:100]) + "\n" + " ".join(words_a[100:])),
        # The password is a dummy test value.
        (
            6,
            " ".join(words_c)
            + f" commit {hashlib.sha1().hexdigest()} password=swordfish",
        ),
        (7, " ".join(words_a) + "\nUpdated edition 8"),
    ]
    docs_df = make_documents(
        spark, [(*row, None) for row in rows + make_edge_case_rows()]
    ).withColumn("n_chars", lit(None).cast("long"))
    expected_dtypes = docs_df.dtypes
    texts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, "unused"))
        assert docs_df.dtypes == expected_dtypes
        texts_by_stage[name] = dict(
            collect_sorted_tuples(docs_df.filter("doc_id < 10"), "doc_id", "text")
        )
    assert [sorted(texts) for texts in texts_by_stage.values()] == [
        [1, 3, 4, 5, 6, 7],
        [1, 4, 5, 6],
        [1, 4, 6],
        [1, 4, 6],
    ]
    assert texts_by_stage["line_dedup"][4] == " ".join(words_b)
    assert texts_by_stage["secret_scan"][6].endswith(
        f"commit {hashlib.sha1().hexdigest()} password=[REDACTED]"
    )
    assert docs_df.filter(~length("text").eqNullSafe(col("n_chars"))).count() == 0
    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, "unused")
    assert collect_sorted_tuples(
        chunks_df.filter("start = 0"), "doc_id"
    ) == collect_sorted_tuples(docs_df, "doc_id")


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, name):
    rows = make_edge_case_rows()
    docs_df = make_documents(spark, rows)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "unused")
    if name == "packing":
        assert collect_sorted_tuples(
            result_df.filter("start = 0"), "doc_id"
        ) == collect_sorted_tuples(docs_df, "doc_id")
        return
    expected = {
        "line_dedup": [row for row in rows if split_words(row[1]) and row[0] != 9005],
        "ngram_jaccard_join": set(rows) - {(9001, ""), (9005, "tie tie")},
        "secret_scan": rows,
    }
    assert result_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(result_df, "doc_id", "text") == sort_rows(
        expected[name]
    )


def test_sample_data_is_packed_without_short_documents_or_duplicate_lines(
    spark, sample_dir, tmp_path
):
    chunks_df = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    cleaned_docs = pq.read_table(tmp_path / "secret_scan").to_pylist()
    assert (
        0.6
        < len(cleaned_docs)
        / pq.read_metadata(f"{sample_dir}/documents.parquet").num_rows
        < 0.9
    )
    assert collect_sorted_tuples(chunks_df.filter("start = 0"), "doc_id") == sort_rows(
        (doc["doc_id"],) for doc in cleaned_docs
    )
    assert all(
        len(split_words(doc["text"])) >= 10 and doc["n_chars"] == len(doc["text"])
        for doc in cleaned_docs
    )
    lines = [
        line
        for doc in cleaned_docs
        for line in doc["text"].split("\n")
        if line.strip() and "[REDACTED]" not in line
    ]
    assert len(lines) == len(set(lines))


def test_empty_table(spark, sample_dir, tmp_path):
    schema = pq.read_schema(f"{sample_dir}/documents.parquet")
    pq.write_table(pa.Table.from_pylist([], schema), tmp_path / "documents.parquet")
    chunks_df = corpus_pipeline.run(spark, str(tmp_path))
    assert chunks_df.columns == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    ]
    assert chunks_df.count() == 0

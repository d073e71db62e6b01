"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Lines are compared as word sets using an exact set-similarity join (PPJoin; Xiao et al., 2008). `prefix_index`
groups the lines into candidate buckets, `line_tiles` verifies the candidates against their actual words, and this
module rewrites the documents.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    isnull,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from clutchwork.llm.corpus import (
    document_key,
    has_word,
    evaluate_once,
    read_corpus,
    sanitize_text,
    split_on_whitespace,
    wrap_rows_with_key,
)
from clutchwork.llm.line_tiles import LINE_ORDER_COLUMNS, find_near_duplicate_lines
from clutchwork.llm.prefix_index import Threshold, build_candidate_entries
from clutchwork.operators.joins import lookup_join
from clutchwork.session import materialize, scratch_tables


def remove_repeated_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    keep_empty: bool = True,
    rarity_buckets: int = 1 << 22,
    min_words: int = 0,
) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of at least `threshold` to an earlier line.

    Lines are ordered by `doc_id` (nulls last), then by position in the text. An earlier line counts even if it is
    itself removed. Lines without words and null texts are preserved, and a text that loses every line becomes empty.
    If `keep_empty` is false, all rows left without words are dropped. Rows with the same id and text are treated as
    one document and rewritten identically; rows that share only an id are ordered by a hash.

    A near-duplicate document shrinks to the few words in which it differs. Such stubs, meaning texts that lost lines
    and have fewer than `min_words` words left, are dropped.

    `rarity_buckets` is the number of word frequency counters and should be close to the vocabulary size. Each counter
    adds one byte to a broadcast. The value affects only performance.
    """
    retained_lines = find_retained_lines(docs, Threshold.of(threshold), rarity_buckets)
    joined_df = wrap_rows_with_key(docs, document_key()).join(
        _narrow(retained_lines), "key", "left" if keep_empty else "inner"
    )
    text = when(
        col("row.text").isNotNull(),
        evaluate_once(split(sanitize_text("row.text"), "\n"), _remaining_text),
    )
    rewritten_row = col("row").withField("text", text)
    if min_words:
        # Filter inside an array, because a DataFrame filter would evaluate the text expression twice.
        rewritten_row = explode(
            F.filter(
                array(rewritten_row), lambda row: ~_is_stub(row["text"], min_words)
            )
        )
    return joined_df.select(rewritten_row.alias("row")).select("row.*")


def find_retained_lines(
    docs: DataFrame, threshold: Threshold, rarity_buckets: int
) -> DataFrame:
    """Return the numbers of the lines that match no earlier line, per document `key`. Keys with none are omitted."""
    with scratch_tables(docs.sparkSession) as store:
        lines = store(_explode_lines(docs))
        bucket_members = store(
            _build_candidate_buckets(
                store(build_candidate_entries(lines, threshold, rarity_buckets)), store
            )
        )
        first_occurrences = store(_get_first_occurrences(lines))
        candidate_occurrences = store(
            first_occurrences.join(
                _narrow(bucket_members.select("line").distinct()), "line", "left_semi"
            )
        )
        candidates = store(
            lines.select("id", "text").join(_narrow(candidate_occurrences), "id")
        )
        near_duplicates = candidate_occurrences.join(
            find_near_duplicate_lines(bucket_members, candidates, threshold, store),
            "id",
            "left_semi",
        )
        combined_df = first_occurrences.unionByName(
            near_duplicates.selectExpr("key", "number AS removed"),
            allowMissingColumns=True,
        )
        retained_numbers = array_except(collect_list("number"), collect_list("removed"))
        return materialize(
            combined_df.groupBy("key")
            .agg(retained_numbers.alias("kept"))
            .filter("size(kept) > 0")
        )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its duplicate lines removed, along with the number of lines removed."""
    line_count = size(F.filter(split(sanitize_text(), "\n"), has_word)).cast("long")
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", line_count.alias("n_lines")
    )
    return remove_repeated_lines(docs).withColumn(
        "n_removed_lines", col("n_lines") - line_count
    )


def _narrow(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with the narrow `df` as the build side, to avoid sorting the much wider text rows."""
    return df.hint("shuffle_hash")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return a row per non-blank line, with its position, a unique `id`, and a 128-bit digest (`line`, `checksum`)."""
    split_docs = docs.select(
        isnull("doc_id").alias("unnamed"),
        col("doc_id").cast("long"),
        document_key().alias("key"),
        split(sanitize_text(), "\n").alias("texts"),
    )
    lines = split_docs.select(
        "unnamed", "doc_id", "key", posexplode_outer("texts").alias("number", "text")
    )
    digest_cols = {
        "line": xxhash64("text"),
        "checksum": xxhash64(octet_length("text"), "text"),
    }
    return lines.filter(has_word(col("text"))).withColumns(
        {**digest_cols, "id": monotonically_increasing_id()}
    )


def _get_first_occurrences(lines: DataFrame) -> DataFrame:
    """Return the first occurrence of each distinct line, without its text. Exact duplicates need no further checks."""
    first_occurrences = lines.groupBy("line", "checksum").agg(
        F.min(struct(*LINE_ORDER_COLUMNS, "id")).alias("first")
    )
    return first_occurrences.select("line", "first.*")


def _build_candidate_buckets(entries: DataFrame, store: Callable) -> DataFrame:
    """Group the lines that share a key into a `bucket`.

    Near duplicates share many keys, so groups with the same minimum and maximum line hash are merged.
    """
    min_line, max_line = F.min("line"), F.max("line")
    key_buckets = (
        entries.groupBy("key")
        .agg(when(min_line < max_line, xxhash64(min_line, max_line)).alias("bucket"))
        .dropna()
    )
    return (
        lookup_join(entries, store(key_buckets), ["key"], "inner", spread_by="line")
        .select("bucket", "line")
        .distinct()
    )


def _is_stub(remaining_text: Column, min_words: int) -> Column:
    has_removed_lines = (
        octet_length(remaining_text) < octet_length("row.text")
    ).eqNullSafe(True)
    return has_removed_lines & (size(split_on_whitespace(remaining_text)) < min_words)


def _remaining_text(lines: Column) -> Column:
    blank_numbers = array_compact(
        transform(lines, lambda line, number: when(~has_word(line), number))
    )
    retained_numbers = sort_array(concat(blank_numbers, coalesce("kept", array())))
    return array_join(transform(retained_numbers, lambda number: lines[number]), "\n")

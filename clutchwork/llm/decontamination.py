"""Detect and remove passages that training documents share with a benchmark.

Each task splits its documents into shards and builds a word-level FM-index for each. The word windows (n-grams) of the
benchmark items are looked up by backward search, and their occurrences are located and merged into spans. Words are
matched exactly, and documents are not shuffled.

A benchmark within the size limit is broadcast, and each index is discarded after it is searched. A larger one is never
collected to the driver: the indexes are built once, stored, and cross-joined with blocks of the benchmark.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    flatten,
    length,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from clutchwork.llm.batches import (
    PerWorker,
    large_rows,
    map_texts,
    rebatch_by_bytes,
    to_struct_array,
)
from clutchwork.llm.corpus import (
    document_key,
    evaluate_once,
    read_corpus,
    sanitize_text,
    wrap_rows_with_key,
)
from clutchwork.llm.fm_index import FmIndex
from clutchwork.llm.packed import downcast_unsigned
from clutchwork.llm.ragged import (
    to_list_array,
    interval_mask,
    distinct,
    factorize,
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_bounded_slices,
    concat_ranges,
)
from clutchwork.llm.words import tokenize_terms, to_utf8_bytes
from clutchwork.operators.joins import lookup_join
from clutchwork.session import materialize, scratch_tables

# Separator symbol appended to each document. It never occurs in a window, and word symbols start above it.
_SEPARATOR_ID = 1
_BYTES_PER_ITEM = 64
_PAIRS_PER_BATCH = 1 << 20
_SPANS_SCHEMA = (
    "array<struct<first_word: long, end_word: long, first_byte: long, end_byte: long>>"
)


@dataclass(frozen=True)
class OverlapSettings:
    """The number of consecutive words that counts as contamination, plus memory limits that never affect results.

    Each index covers `shard_bytes` of text and stores one suffix position in every `sample_every`. A benchmark of up to
    `block_bytes` is broadcast; a larger one is searched in blocks of about that size.
    """

    window_words: int = 10
    shard_bytes: int = 2 << 20
    sample_every: int = 8
    block_bytes: int = 16 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Return each row's `doc_id` and `n_words`, the `spans` it shares with the benchmark, and the matching `item_ids`.

    `benchmark` has `item_id` and `text` columns. Words are runs of ASCII letters (either case), ASCII digits and
    non-ASCII characters. A window is `window_words` consecutive words of an item, or the whole item if it is shorter. A
    span is a maximal run of words covered by window matches, given as half-open ranges of words and of UTF-8 bytes.

    Null and empty texts have no words, in either input. Item ids are deduplicated and sorted as strings, so rows with
    the same id count as one item; an item with a null id produces spans but is not listed. Duplicate documents and null
    ids each get a row, other columns are ignored, and a text longer than a shard is indexed whole in its own shard.
    """
    return _join_contamination_matches(docs, benchmark, settings).select(
        "row.doc_id", "n_words", "spans", "item_ids"
    )


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Remove the spans reported by `find_contamination` from `text`. All rows are kept, and null texts stay null."""

    def remove_spans(content: Column) -> Column:
        starts = array_prepend(col("spans.end_byte"), lit(0).cast("long"))
        ends = array_append(col("spans.first_byte"), length(content).cast("long"))
        segments = zip_with(
            starts,
            ends,
            lambda start, end: content.substr(start + 1, end - start).cast("string"),
        )
        return array_join(segments, "")

    cleaned_text = when(
        size("spans") > 0,
        evaluate_once(sanitize_text("row.text").cast("binary"), remove_spans),
    )
    cleaned_row = col("row").withField("text", cleaned_text.otherwise(col("row.text")))
    return (
        _join_contamination_matches(docs, benchmark, settings)
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of contaminated words and the matching benchmark items for each document."""
    matches = find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return matches.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def _join_contamination_matches(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings
) -> DataFrame:
    items = materialize(
        benchmark.select(
            col("item_id").cast("string"), sanitize_text().alias("text")
        ).distinct()
    )
    total_bytes = (
        items.agg(F.sum(octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 1
    )
    n_blocks = math.ceil(total_bytes / settings.block_bytes)
    rows = wrap_rows_with_key(docs, document_key())
    text = sanitize_text("row.text")
    if n_blocks == 1:
        windows = PerWorker(
            docs.sparkSession,
            items.toArrow(),
            lambda table: _QueryWindows(table, settings),
        )
        schema = f"n_words long, spans {_SPANS_SCHEMA}, item_ids array<string>"
        matches = map_texts(
            lambda texts: windows.get().find(_ShardIndex(texts, settings)),
            text,
            schema,
            settings.shard_bytes,
        )
        return rows.withColumn("found", matches).select("row", "found.*")

    matches = _search_in_blocks(
        rows.select("key", text.alias("text")), items, n_blocks, settings
    )
    return lookup_join(rows, matches, ["key"], spread_by=None).select(
        "row",
        map_texts(
            lambda texts: pa.array(np.diff(tokenize_terms(texts)[1]), pa.int64()),
            text,
            "long",
        ).alias("n_words"),
        *(coalesce(name, array()).alias(name) for name in ("spans", "item_ids")),
    )


def _search_in_blocks(
    texts: DataFrame, items: DataFrame, n_blocks: int, settings: OverlapSettings
) -> DataFrame:
    """Return the `spans` and `item_ids` of each `key` whose text has a match. A single job searches all blocks."""

    def index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_bytes(batches, settings.shard_bytes):
            keyed_shard = rows["key"].to_pylist(), _ShardIndex(rows["text"], settings)
            yield pa.record_batch({"shard": [cloudpickle.dumps(keyed_shard)]})

    def serialize_block(block: pa.Table) -> pa.Table:
        return pa.table(
            {
                "block": block["block"][:1],
                "items": [cloudpickle.dumps(block.drop_columns("block"))],
            }
        )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for batch in batches for pair in batch.to_struct_array())
        for _, block_pairs in groupby(pairs, lambda pair: pair["block"].as_py()):
            windows = None
            for pair in block_pairs:
                windows = windows or _QueryWindows(
                    cloudpickle.loads(pair["items"].as_buffer()), settings
                )
                keys, shard = cloudpickle.loads(pair["shard"].as_buffer())
                _, spans, item_ids = windows.find(shard).flatten()
                matches = pa.record_batch(
                    {"key": keys, "spans": spans, "item_ids": item_ids}
                )
                yield matches.filter(pc.greater(spans.value_lengths(), 0))

    spark = texts.sparkSession
    array_cols = ("spans", "item_ids")
    with scratch_tables(spark) as store, large_rows(spark, settings.shard_bytes):
        shards = store(texts.mapInArrow(index_shards, "shard binary"))
        items_by_block = items.withColumn(
            "block", pmod(xxhash64("item_id", "text"), lit(n_blocks))
        ).groupBy("block")
        serialized_blocks = store(
            items_by_block.applyInArrow(serialize_block, "block long, items binary")
        )
        # Cross join with no shuffle or broadcast: a task pairs each block of one partition with all shards of another.
        pairs = serialized_blocks.join(shards.hint("shuffle_replicate_nl"))
        matches = pairs.mapInArrow(
            search_shards, f"key binary, spans {_SPANS_SCHEMA}, item_ids array<string>"
        )
        spans, item_ids = (
            sort_array(flatten(collect_set(name))) for name in array_cols
        )
        merged = aggregate(
            spans, array().cast(_SPANS_SCHEMA), _merge_span
        ), array_distinct(item_ids)
        return materialize(
            matches.groupBy("key").agg(
                *(column.alias(name) for column, name in zip(merged, array_cols))
            )
        )


def _merge_span(merged: Column, span: Column) -> Column:
    last = try_element_at(merged, lit(-1))
    extended = last.withField("end_word", span.end_word).withField(
        "end_byte", span.end_byte
    )
    return (
        when(span.end_word <= last.end_word, merged)
        .when(
            span.first_word <= last.end_word,
            array_append(F.slice(merged, 1, size(merged) - 1), extended),
        )
        .otherwise(array_append(merged, span))
    )


class _ShardIndex:
    """A word-level FM-index over a shard of texts, with its vocabulary and word offsets. The texts are not stored."""

    def __init__(self, texts: pa.Array, settings: OverlapSettings):
        words, self.offsets, first_bytes, end_bytes = tokenize_terms(texts)
        word_ids, self.vocabulary = factorize(words)
        self.index = FmIndex(
            np.insert(word_ids + _SEPARATOR_ID + 1, self.offsets[1:], _SEPARATOR_ID),
            settings.sample_every,
        )
        self._steps = downcast_unsigned(np.diff(first_bytes, prepend=0))
        self._sizes = downcast_unsigned(end_bytes - first_bytes)
        self._text_bytes = to_utf8_bytes(texts)[1]

    def spans(
        self, text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.StructArray:
        """Convert shard-level word ranges to word and byte offsets relative to the start of each range's text."""
        first_bytes = np.cumsum(self._steps, dtype=np.int64)
        return to_struct_array(
            first_word=starts - self.offsets[text_idx],
            end_word=ends - self.offsets[text_idx],
            first_byte=first_bytes[starts] - self._text_bytes[text_idx],
            end_byte=first_bytes[ends - 1]
            + self._sizes[ends - 1]
            - self._text_bytes[text_idx],
        )


class _QueryWindows:
    """The word windows of a block of benchmark items, precomputed for searching multiple shards."""

    def __init__(self, items: pa.Table, settings: OverlapSettings):
        items = items.sort_by("item_id")
        words, offsets, *_ = tokenize_terms(items["text"].combine_chunks())
        self._words, self._vocabulary = factorize(words)
        self._ids = pc.unique(items["item_id"]).drop_null()
        lengths = np.minimum(np.diff(offsets), settings.window_words)
        counts = np.where(lengths > 0, np.diff(offsets) - lengths + 1, 0)
        self._ends = concat_ranges(offsets[:-1] + lengths, counts)
        self._lengths = np.repeat(lengths, counts)
        self._items = np.repeat(
            pc.index_in(items["item_id"], self._ids).fill_null(-1).to_numpy(), counts
        )

    def find(self, shard: _ShardIndex) -> pa.Array:
        """Return the word count, merged spans and matching item ids for each text in the shard."""
        index, offsets = shard.index, shard.offsets
        windows, first_rows, counts = self._search(index, shard.vocabulary)

        # Deduplicate identical windows across items, so that each distinct phrase is located only once.
        keys = first_rows << 32 | self._lengths[windows]
        _, unique_idx, phrase_of_window = np.unique(
            keys, return_index=True, return_inverse=True
        )
        phrases = offsets_to_segment_ids(lengths_to_offsets(counts[unique_idx]))
        positions = index.locate(
            concat_ranges(first_rows[unique_idx], counts[unique_idx])
        )

        text_starts = offsets + np.arange(len(offsets))
        match_mask = interval_mask(
            positions,
            positions + self._lengths[windows[unique_idx]][phrases],
            text_starts[-1],
        )
        starts, ends = (
            np.flatnonzero(np.diff(match_mask, prepend=False)).reshape(-1, 2).T
        )
        span_offsets = np.searchsorted(starts, text_starts)
        text_idx = offsets_to_segment_ids(span_offsets)
        spans = shard.spans(text_idx, starts - text_idx, ends - text_idx)
        text_phrase_pairs = distinct(
            np.searchsorted(text_starts[1:], positions, "right") << 32 | phrases
        )
        phrase_item_pairs = distinct(
            (phrase_of_window << 32 | self._items[windows])[self._items[windows] >= 0]
        )
        item_ids = self._item_ids(
            text_phrase_pairs, phrase_item_pairs, len(offsets) - 1
        )
        return to_struct_array(
            n_words=np.diff(offsets),
            spans=to_list_array(spans, span_offsets),
            item_ids=item_ids,
        )

    def _search(
        self, index: FmIndex, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the windows that occur in a shard, with the first FM-index row and the row count of each."""
        word_ids = (
            pc.index_in(self._vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[self._words]
        )
        oov_cumsum = lengths_to_offsets(word_ids < 0)
        windows = np.flatnonzero(
            oov_cumsum[self._ends] == oov_cumsum[self._ends - self._lengths]
        )
        first_rows, counts = index.search(
            word_ids + _SEPARATOR_ID + 1, self._ends[windows], self._lengths[windows]
        )
        return windows[counts > 0], first_rows[counts > 0], counts[counts > 0]

    def _item_ids(
        self, text_phrase_pairs: np.ndarray, phrase_item_pairs: np.ndarray, n_texts: int
    ) -> pa.Array:
        """Join sorted (text, phrase) pairs to sorted (phrase, item) pairs, and return the item ids of each text."""
        (text_idx, phrase), (item_phrase, item_idx) = np.divmod(
            text_phrase_pairs, 1 << 32
        ), np.divmod(phrase_item_pairs, 1 << 32)
        starts = np.searchsorted(item_phrase, phrase)
        counts = np.searchsorted(item_phrase, phrase, "right") - starts
        pairs = [text_idx[:0]]
        for batch in iter_bounded_slices(counts, _PAIRS_PER_BATCH):
            pairs.append(
                distinct(
                    np.repeat(text_idx[batch], counts[batch]) << 32
                    | item_idx[concat_ranges(starts[batch], counts[batch])]
                )
            )
        text_idx, item_idx = np.divmod(distinct(np.concatenate(pairs)), 1 << 32)
        return to_list_array(
            self._ids.take(item_idx), np.searchsorted(text_idx, np.arange(n_texts + 1))
        )

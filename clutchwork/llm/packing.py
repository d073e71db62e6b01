"""Pack tokenised documents into training sequences with minimal padding.

Only documents longer than a sequence are split. Packing is solved as a cutting-stock problem on the histogram of chunk
lengths, whose size is bounded by the sequence length. Spark then ranks the chunks of each length, and a chunk's rank
alone determines which sequence it is assigned to.
"""

import math
import os
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    inline_outer,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from clutchwork.llm.batches import PerWorker, map_texts, to_struct_array
from clutchwork.llm.corpus import read_corpus, sanitize_text
from clutchwork.llm.cutting_stock import CuttingPattern, solve_cutting_stock
from clutchwork.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from clutchwork.llm.word_cache import (
    ENCODING_CHUNK_BYTES,
    WordCache,
    load_word_tokenizer_definition,
)
from clutchwork.session import materialize

SEQUENCE_TOKENS = 2048

_ID_BYTES = 4
_ORDER_COLUMNS = ("doc_id", "start", "length")
_PIECES_SCHEMA = (
    "array<struct<start: long, length: long, ids: binary, doc_tokens: long>>"
)


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenise each document, append `eos_id` and split the result into full-length chunks plus a remainder.

    Each chunk has `doc_id`, `start`, `length`, `doc_tokens` and its token `ids` as little-endian 32-bit integers. A
    null or empty text yields only the EOS token. Duplicate rows each produce their own chunks.
    """
    encoder = PerWorker(
        docs.sparkSession,
        load_word_tokenizer_definition(tokenizer_path),
        _build_cached_encoder,
    )

    def tokenize_and_chunk(texts: pa.Array) -> pa.Array:
        encoded = encoder.get().encode(texts)
        token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
        ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(token_counts), eos_id
        ).astype("<u4")
        offsets = lengths_to_offsets(token_counts // sequence_tokens + 1)
        doc_tokens = token_counts[offsets_to_segment_ids(offsets)] + 1
        start = sequence_tokens * concat_ranges(0, np.diff(offsets))
        length = np.minimum(doc_tokens - start, sequence_tokens)
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(length * _ID_BYTES).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        chunk_ids = pa.Array.from_buffers(pa.binary(), len(length), buffers)
        return to_list_array(
            to_struct_array(
                start=start, length=length, ids=chunk_ids, doc_tokens=doc_tokens
            ),
            offsets,
        )

    # Use inline_outer so that Spark does not tokenise a second time just to filter out empty arrays.
    return docs.select(
        "doc_id",
        inline_outer(
            map_texts(
                tokenize_and_chunk,
                sanitize_text(),
                _PIECES_SCHEMA,
                ENCODING_CHUNK_BYTES,
            )
        ),
    )


def pack_chunks(
    chunks: DataFrame,
    sequence_tokens: int = SEQUENCE_TOKENS,
    length_buckets: int = 1024,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` in that sequence, replacing any columns with those names.

    Chunks require `doc_id`, `start` and a `length` from 1 to `sequence_tokens`; any other length raises a ValueError.
    Sequence ids and offsets are contiguous. For planning, lengths are rounded up into `length_buckets` equal-width
    buckets, which wastes less than one bucket width per chunk. Chunks that tie on all three columns are placed in
    arbitrary order.
    """
    num_buckets = min(length_buckets, sequence_tokens)
    size = ceil(col("length").cast("long") * num_buckets / sequence_tokens).alias(
        "size"
    )
    row_id = monotonically_increasing_id().alias("number")
    bucketed = materialize(
        chunks.drop("sequence_id", "offset").select(
            struct("*").alias("piece"), size, row_id
        )
    )
    valid_size = when(col("size").between(1, num_buckets), col("size"))
    demand = dict(bucketed.groupBy(valid_size).count().collect())
    if None in demand:
        raise ValueError(
            f"{demand[None]} pieces are not between 1 and {sequence_tokens} tokens long"
        )
    # There are at most two patterns per length bucket, so the slot table is small enough to broadcast for any corpus.
    slots = _slots(chunks.sparkSession, solve_cutting_stock(demand, num_buckets))
    assigned = (
        _rank_within_size(
            bucketed.select(
                "number", "size", *(f"piece.{name}" for name in _ORDER_COLUMNS)
            ),
            demand,
        )
        .join(broadcast(slots), "size")
        .filter((col("rank") >= col("first_rank")) & (col("rank") < col("end_rank")))
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) div per_sequence")
        )
    )
    preceding_rows = (
        Window.partitionBy("sequence_id")
        .orderBy(*_ORDER_COLUMNS, "number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    layout = assigned.select(
        "number",
        "sequence_id",
        coalesce(F.sum("length").over(preceding_rows), lit(0)).alias("offset"),
    )
    # The layout is computed on a narrow projection, so the token ids are shuffled only once.
    return bucketed.join(layout, "number").select("piece.*", "sequence_id", "offset")


def build_padded_sequences(
    packed: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Aggregate `pack_chunks` output into one row per sequence with `ids`, unpadded `tokens` count and chunk `offsets`.

    A sequence is padded to `sequence_tokens` unless its length is a power of two, which already batches well.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts"), F.sum("length").alias("tokens")
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    padded = rpad(
        ids, sequence_tokens * _ID_BYTES, lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        when(bit_count("tokens") == 1, ids).otherwise(padded).alias("ids"),
        "tokens",
        col("parts.offset").alias("offsets"),
    )


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add a CRC-32 of each chunk's token ids so that a data loader can verify what it reads."""
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset of every chunk in the corpus, with a checksum in place of its token ids."""
    return pack_chunks(
        with_checksums(chunk_documents(read_corpus(spark, data_dir))).drop("ids")
    )


def _build_cached_encoder(definition: str) -> WordCache:
    # Disable tokenizer parallelism because Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return WordCache(
        lambda words: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ]
    )


def _rank_within_size(bucketed: DataFrame, demand: Mapping[int, int]) -> DataFrame:
    """Rank the chunks of each size from 0, hashing n chunks into sqrt(n) groups to keep window partitions small."""
    group_counts = lit(
        [math.isqrt(demand.get(size, 0)) for size in range(max(demand, default=0) + 1)]
    )
    grouped = bucketed.withColumn(
        "group", pmod(xxhash64(*_ORDER_COLUMNS), group_counts[col("size").cast("int")])
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("size").orderBy("group")
    ) - col("count")
    group_offsets = (
        grouped.groupBy("size", "group")
        .count()
        .select("size", "group", preceding_count.alias("before"))
    )
    rank_in_group = row_number().over(
        Window.partitionBy("size", "group").orderBy(*_ORDER_COLUMNS, "number")
    )
    return grouped.join(group_offsets, ["size", "group"]).withColumn(
        "rank", col("before") + rank_in_group - 1
    )


def _slots(spark: SparkSession, patterns: Sequence[CuttingPattern]) -> DataFrame:
    """Build a lookup table with the range of chunk ranks assigned to each size in each cutting pattern."""
    rows = []
    next_rank = defaultdict(int)
    next_sequence_id = 0
    for items, num_bins in patterns:
        for size, per_sequence in items.items():
            rows.append(
                (
                    size,
                    next_rank[size],
                    next_rank[size] + num_bins * per_sequence,
                    per_sequence,
                    next_sequence_id,
                )
            )
            next_rank[size] += num_bins * per_sequence
        next_sequence_id += num_bins
    columns = ["size", "first_rank", "end_rank", "per_sequence", "first_sequence"]
    return spark.createDataFrame(
        pa.table(list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns)
    )

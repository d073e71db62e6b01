"""Byte-pair encoding and decoding for vocabularies with an end-of-word suffix."""

import json
import re
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    from_json,
    get,
    lit,
    rtrim,
    sha2,
    size,
    transform,
)
from tokenizers import Tokenizer

from clutchwork.llm.batches import PerWorker, map_texts
from clutchwork.llm.corpus import read_corpus, sanitize_text
from clutchwork.llm.word_cache import (
    ENCODING_CHUNK_BYTES,
    WordCache,
    load_word_tokenizer_definition,
)

# Maps a pair of adjacent token ids to (merge rank, merged token id).
Merges = dict[tuple[int, int], tuple[int, int]]

_NO_SYMBOL = -1
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def apply_merges(symbols: list[int], merges: Merges) -> list[int]:
    """Merge adjacent symbols in O(n log n), lowest rank first, with ties going to the leftmost pair.

    The symbols form a doubly linked list, and a heap holds the candidate merges. A merge makes the heap entries for
    its neighbors stale; these are detected and skipped when popped.
    """
    heap = [
        (*merge, left)
        for left, pair in enumerate(zip(symbols, symbols[1:]))
        if (merge := merges.get(pair))
    ]
    heapify(heap)
    # One trailing sentinel guards both ends, since index -1 also refers to it.
    symbols = [*symbols, _NO_SYMBOL]
    next_indices = list(range(1, len(symbols) + 1))
    prev_indices = list(range(-1, len(symbols) - 1))
    while heap:
        rank, merged_id, left = heappop(heap)
        right = next_indices[left]
        if merges.get((symbols[left], symbols[right])) != (rank, merged_id):
            continue
        prev_index = prev_indices[left]
        next_index = next_indices[right]
        symbols[left], symbols[right] = merged_id, _NO_SYMBOL
        next_indices[left], prev_indices[next_index] = next_index, left
        if merge := merges.get((symbols[prev_index], merged_id)):
            heappush(heap, (*merge, prev_index))
        if merge := merges.get((merged_id, symbols[next_index])):
            heappush(heap, (*merge, left))
    return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


class BpeWordEncoder:
    """Encodes individual words, running the tokenizer's own normalizer and pre-tokenizer before `apply_merges`."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        model = config["model"]
        if unsupported := [
            option for option in _UNSUPPORTED_OPTIONS if model.get(option)
        ]:
            raise ValueError(f"unsupported BPE options: {', '.join(unsupported)}")
        self._ids = model["vocab"]
        self._word_end = model["end_of_word_suffix"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = {
            (self._ids[left], self._ids[right]): (rank, self._ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_tokens_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({added_tokens_pattern or '(?!)'})").split
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Return the token ids for each word."""
        return list(map(self._encode, words))

    def _encode(self, word: str) -> list[int]:
        ids = []
        for segment in self._around_added(word):
            if segment in self._added:
                ids.append(self._added[segment])
                continue
            for pre_token, _ in self._split(self._normalise(segment)):
                symbols = map(
                    self._ids.get, [*pre_token[:-1], pre_token[-1] + self._word_end]
                )
                ids += apply_merges(
                    [symbol for symbol in symbols if symbol is not None], self._merges
                )
        return ids


def encode_documents(
    docs_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Add or replace the `ids` column with each document's token ids. Null, empty or blank text gives an empty array.

    Nothing is truncated, padded or added. A special token's string that appears in the text is encoded as that token.
    """
    tokenizer_json = load_word_tokenizer_definition(tokenizer_path)
    cache = PerWorker(
        docs_df.sparkSession,
        tokenizer_json,
        lambda source: WordCache(BpeWordEncoder(source).encode_words),
    )
    ids = map_texts(
        lambda texts: cache.get().encode(texts),
        sanitize_text(),
        "array<int>",
        ENCODING_CHUNK_BYTES,
    )
    return docs_df.withColumn("ids", ids)


def decode_documents(
    encoded_df: DataFrame, tokenizer_path: str | None = None, plain: bool = False
) -> DataFrame:
    """Add or replace the `decoded` column with the token strings for `ids`.

    Tokens are joined with spaces and keep their end-of-word suffixes, matching a tokenizer without a decoder. With
    `plain`, they are concatenated and the suffixes become spaces. Null and unknown ids are skipped; a null or empty
    `ids` array gives an empty string.
    """
    config = json.loads(load_word_tokenizer_definition(tokenizer_path))
    end_of_word_suffix = config["model"]["end_of_word_suffix"]
    id_to_token = {
        token_id: token for token, token_id in config["model"]["vocab"].items()
    }
    id_to_token |= {token["id"]: token["content"] for token in config["added_tokens"]}
    if plain:
        id_to_token = {
            token_id: token.replace(end_of_word_suffix, " ")
            for token_id, token in id_to_token.items()
        }
    vocabulary_json = json.dumps(
        [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
    )
    vocabulary = from_json(lit(vocabulary_json), "array<string>")
    tokens = transform(
        coalesce("ids", array()), lambda token_id: get(vocabulary, token_id)
    )
    return encoded_df.withColumn(
        "decoded", rtrim(array_join(tokens, "")) if plain else array_join(tokens, " ")
    )


def round_trip_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of its ids and decoded text."""
    return decode_documents(encode_documents(read_corpus(spark, data_dir))).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )

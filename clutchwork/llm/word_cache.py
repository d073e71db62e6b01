"""Word-level tokenisation cache, so that a worker tokenises each distinct word only once."""

import json
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clutchwork.llm.corpus import resolve_tokenizer_path
from clutchwork.llm.ragged import to_list_array, lengths_to_offsets

# Every chunk of text scans the whole cache, so larger chunks than usual amortise that cost.
ENCODING_CHUNK_BYTES = 6 << 20

_VOCABULARY_FILE = "word_bpe_49k.json"
_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 10_000
_ID_LIST_TYPE = pa.list_(pa.int32())


def load_word_tokenizer_definition(path: str | None) -> str:
    """Read a tokenizer file and validate that it defines a BPE model with an end-of-word suffix.

    Such a model has no whitespace tokens, so a text's token ids are the concatenated ids of its words.
    """
    definition = Path(path or resolve_tokenizer_path(_VOCABULARY_FILE)).read_text(
        encoding="utf-8"
    )
    model = json.loads(definition)["model"]
    if model.get("type") != "BPE" or not model.get("end_of_word_suffix"):
        raise ValueError(f"{path} is not a BPE tokenizer with an end-of-word suffix")
    return definition


class WordCache:
    """Encodes texts as token ids, calling `encode_words` only for cache misses."""

    def __init__(
        self,
        encode_words: Callable[[list[str]], list[list[int]]],
        max_bytes: int = _CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each non-null text."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = pc.dictionary_encode(word_lists.flatten())
        ids_per_word = self._ids_of(words.dictionary).take(words.indices)
        word_offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        return to_list_array(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[word_offsets]
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses[start : start + _WORDS_PER_CALL]
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        encoded = [
            pa.array(self._encode_words(words.to_pylist()), _ID_LIST_TYPE)
            for words in batches
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._ids, *encoded])
        ids = self._ids.take(cache_indices)
        # Frequent words tend to be cached early, so evict the newer half.
        while (
            len(self._words) and self._words.nbytes + self._ids.nbytes > self._max_bytes
        ):
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        return ids

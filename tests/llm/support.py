"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Names that the operators use for their own intermediate and output columns.
CLASHING_COLUMNS = "key row kept line place size rank node digest host score count features matches words".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n\x0b\x0c ",
    "one",
    "tie tie",
    "tie tie",
    "İstanbul ΟΔΟΣ Straße é J̌ ﬁn 漢字。😀 a b a b a\x1cb a\x85b nul\x00nul",
    "it's we'LL 'tis 1234 3.14 <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> </w>",
]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source), with extra columns to expose name collisions."""
    rows = [(*row, "web")[:3] for row in rows]
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "source": pa.array([row[2] for row in rows], pa.string()),
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in [*CLASHING_COLUMNS, "odd.name"]
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        partitions
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering edge-case texts, a very long text, a duplicate row, a duplicate id and a null id."""
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(random.Random(0), 30_000))]
    duplicate_row = (first_id + 100, " ".join(generate_words(random.Random(1), 40)))
    bad_id_rows = [
        (first_id + 100, " ".join(generate_words(random.Random(2), 40))),
        (None, " ".join(generate_words(random.Random(3), 40))),
    ]
    return [*enumerate(texts, first_id), duplicate_row, duplicate_row, *bad_id_rows]


def generate_words(
    rng: random.Random, length: int, vocab_size: int = 20_000
) -> list[str]:
    """Generate synthetic words with a long-tailed distribution: a few are common and most are rare."""
    syllables = "ba de fi go hu ka le mi no pu".split()
    word_ids = (int(vocab_size ** rng.random()) for _ in range(length))
    return [
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = [
            f"edit{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return words


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows: Iterable) -> list:
    """Sort rows by their repr, which is null-safe."""
    return sorted(rows, key=repr)

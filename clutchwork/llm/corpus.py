"""Access to the corpus tables, and column expressions shared by all operators."""

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    ltrim,
    make_valid_utf8,
    md5,
    regexp_extract_all,
    struct,
    to_json,
    transform,
    unhex,
)

from clutchwork import storage
from clutchwork.session import apply_tuning_settings

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ASCII_WHITESPACE = " \t\n\v\f\r"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the `documents`, `pages`, `labels`, `benchmark` or `embeddings` table from `data_dir`."""
    apply_tuning_settings(spark)
    return spark.read.parquet(storage.join_path(data_dir, f"{table}.parquet"))


def resolve_tokenizer_path(filename: str) -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    return make_valid_utf8(coalesce(F.col(column).cast("string"), lit("")))


def split_on_whitespace(text: Column) -> Column:
    """Split `text` into non-empty tokens on ASCII whitespace."""
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def has_word(text: Column) -> Column:
    """Return whether `text` contains any character other than ASCII whitespace."""
    return ltrim(text, lit(_ASCII_WHITESPACE)) != ""


def document_key(*extra_cols: Column) -> Column:
    """Build a non-null 128-bit hash key, shared only by rows with equal `doc_id`, `text` and `extra_cols`."""
    id_json = to_json(
        array(*(col.cast("string") for col in (F.col("doc_id"), *extra_cols)))
    )
    return unhex(md5(concat(id_json, sanitize_text())))


def wrap_rows_with_key(docs: DataFrame, key: Column) -> DataFrame:
    """Nest each row in a `row` struct next to its `key`, so intermediate columns cannot collide with input columns."""
    return docs.select(struct("*").alias("row"), key.alias("key"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row. Spark would recompute it per element inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]

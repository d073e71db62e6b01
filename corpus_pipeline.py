"""Pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, data_dir). Its output is written to Parquet and read back as the next stage's input,
so losing an executor only requires recomputing the current stage.

Each stage can also run on its own. It processes texts of any length without truncation and returns an empty DataFrame
for empty input. All stages except packing preserve the input columns, including extra ones, and keep `n_chars` up to
date if it is present.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from clutchwork.llm.chosen_path import keep_one_per_class
from clutchwork.llm.corpus import read_corpus
from clutchwork.llm.line_dedup import remove_repeated_lines
from clutchwork.llm.packing import chunk_documents, pack_chunks, with_checksums
from clutchwork.llm.quality_rules import QualityThresholds, filter_documents
from clutchwork.llm.secret_scan import redact_secrets
from clutchwork.session import resolve_output_folder, apply_tuning_settings
from clutchwork.sources.sinks import write_parquet
from clutchwork.storage import join_path


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty ones) or come from a mostly failing source."""
    apply_tuning_settings(spark)
    return filter_documents(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents with no words, including null ones.

    A document that shrinks below the quality rules' minimum word count is also dropped: it is the remainder of a
    near-duplicate that the next stage could no longer detect. Duplicate rows are rewritten identically.
    """
    apply_tuning_settings(spark)
    return _recompute_char_count(
        remove_repeated_lines(
            docs, keep_empty=False, min_words=QualityThresholds().min_words
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and deduplicate identical rows.

    Null and empty texts form a single cluster.
    """
    apply_tuning_settings(spark)
    return keep_one_per_class(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials, but not known digests, with a placeholder. All rows and null texts are preserved."""
    apply_tuning_settings(spark)
    return _recompute_char_count(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise every row and return its token id chunks with their positions in the packed sequences.

    Null texts are treated as empty.
    """
    apply_tuning_settings(spark)
    packed = pack_chunks(with_checksums(chunk_documents(docs)))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `data_dir`, writing each stage's output to a directory named after it."""
    docs = read_corpus(spark, data_dir)
    output_root = resolve_output_folder(spark, output_dir, "corpus_pipeline")
    for stage_name, stage in STAGES:
        docs = write_parquet(
            stage(spark, docs, data_dir), join_path(output_root, stage_name)
        )
    return docs


def _recompute_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )

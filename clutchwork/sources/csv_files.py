"""CSV readers for raw field crew exports and saved output tables."""

import logging
import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    replace,
    size,
    struct,
    substring_index,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

from clutchwork.functions import text as csv_text
from clutchwork.functions.text import NA_MARKER, normalize_text
from clutchwork.functions.values import any_of, first_match
from clutchwork.operators.exports import EXPORT_HEADERS
from clutchwork.operators.joins import lookup_join
from clutchwork.operators.ordered import with_window_measures, running_sum
from clutchwork.session import materialize, resolve_output_folder, scratch_tables
from clutchwork.sources.csv_records import merge_multiline_records
from clutchwork.sources.sinks import write_parquet

logger = logging.getLogger(__name__)

# Quotes are escaped only by doubling; by default the parser also treats NUL as an escape character.
_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "enforceSchema": False,
}
_TRIM_OPTIONS = {"ignoreLeadingWhiteSpace": True, "ignoreTrailingWhiteSpace": True}
# The only problem code that is reported without dropping the record from the result.
_AMBIGUOUS_QUOTES = "doubtful_quotes"


def scan_raw_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    rename: Mapping[str, str] = EXPORT_HEADERS,
    quarantine: str | None = None,
    *,
    max_record_lines: int | None = None,
    trust_quotes: bool = False,
) -> DataFrame:
    """Read raw CSV files that share a header. NA is read as null; blank strings are preserved untrimmed.

    Even a single file with multiline quoted fields is read in parallel. Empty lines are skipped. Records with a
    stray quote, the wrong field count or a value of the wrong type are quarantined, and a warning logs the location.

    Two stray quotes would merge all the rows between them into one valid quoted field. If both lines with the quotes
    and most lines between them match the header's field count, those two are quarantined and the rest are read as rows.
    If only the lines with the quotes match, as when they are adjacent, a typo is indistinguishable from a two-line note.
    The record is then parsed as written, but also added to the quarantine as `doubtful_quotes`, with a warning.

    Args:
        spark: The Spark session.
        path: A file or a folder of files.
        schema: The columns to return, matched by name. Columns missing from the files are null, except `seq`,
            which is generated as the row number in file order. Defaults to `seq` plus every column as a string.
        rename: Mapping from header, with punctuation replaced by dots, to column name. Other headers are lowercased.
        quarantine: Output path for the `file_name`, `line_no`, `line_text` and `problem` of quarantined records.
            Defaults to a new folder under the shared folder, created only if there are such records.
        max_record_lines: Treat a quote that is still open after this many lines as stray. Unlimited by default.
        trust_quotes: Accept every valid quoted field, even if it looks like multiple rows. For machine-generated files.
    """
    headers = spark.read.options(**_READ_OPTIONS).csv(str(path)).columns
    column_indexes = {
        name: headers.index(header)
        for name, header in _map_columns_to_headers(headers, rename).items()
    }
    if schema is None:
        string_fields = [
            StructField(name, StringType()) for name in column_indexes if name != "seq"
        ]
        schema = StructType([StructField("seq", LongType()), *string_fields])

    with scratch_tables(spark) as materialize_fn:
        lines = _with_line_numbers(
            spark.read.text(str(path), lineSep="\n"), materialize_fn
        )
        header_rows = lines.filter("line_no = 1").select(
            transform(_fields(), csv_text.unquote)
        )
        if header_rows.distinct().count() > 1:
            raise ValueError(f"the files in {path} differ in their headers")
        records = merge_multiline_records(
            lines.filter("line_no > 1"),
            len(headers),
            max_record_lines,
            trust_quotes,
            materialize_fn,
        )
        parsed = materialize(
            _parse_records(
                records.filter(~col("line_text").isin("", "\r")),
                schema,
                column_indexes,
                len(headers),
            )
        )

    rejects = parsed.filter(isnotnull("reject.problem")).select("reject.*")
    quarantine_count, ambiguous_count = rejects.agg(
        count("*"), count_if(col("problem") == _AMBIGUOUS_QUOTES)
    ).first()
    if quarantine_count or quarantine:
        quarantine = resolve_output_folder(spark, quarantine, "csv_quarantine")
        write_parquet(rejects, quarantine)
    if quarantine_count > ambiguous_count:
        logger.warning(
            "set %d records of %s aside in %s",
            quarantine_count - ambiguous_count,
            path,
            quarantine,
        )
    if ambiguous_count:
        logger.warning(
            "kept %d records of %s that may each be several rows; see %s",
            ambiguous_count,
            path,
            quarantine,
        )
    return parsed.filter(
        isnull("reject.problem") | (col("reject.problem") == _AMBIGUOUS_QUOTES)
    ).select("row.*")


def get_raw_csv_columns(spark: SparkSession, path: str) -> set[str]:
    """Return the columns that `scan_raw_csv` can populate from these files, based only on their header."""
    return {
        "seq",
        *_map_columns_to_headers(
            spark.read.options(**_READ_OPTIONS).csv(str(path)).columns, EXPORT_HEADERS
        ),
    }


def scan_typed_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a saved CSV table, casting dates and numbers and normalizing strings.

    A header that does not match `schema` raises an error, as does a value of the wrong type in Spark's
    default ANSI mode. Without a schema, types are inferred, which requires an extra pass over the files.
    """

    def build_reader(**options: bool) -> DataFrameReader:
        null_options = {"nullValue": NA_MARKER, "emptyValue": NA_MARKER}
        return spark.read.options(
            **_READ_OPTIONS, **null_options, **options, multiLine=True, mode="FAILFAST"
        )

    if schema is None:
        schema = build_reader(**_TRIM_OPTIONS).csv(str(path), inferSchema=True).schema
    raw_df = build_reader().csv(
        str(path),
        StructType([StructField(name, StringType()) for name in schema.names]),
    )
    return raw_df.select(
        *(
            _cast_text(_quoted_column(field.name), field.dataType).alias(field.name)
            for field in schema
        )
    )


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the text files in a folder as `file_name`, `line_no` (1-based) and `line_text`."""
    lines = _with_line_numbers(spark.read.text(str(path)), materialize)
    return lines.select(_file_name(), col("line_no").cast("int"), "line_text")


def _map_columns_to_headers(
    headers: Sequence[str], rename: Mapping[str, str]
) -> dict[str, str]:
    header_by_column: dict[str, str] = {}
    for header in headers:
        sanitized = ("" if header[:1].isalpha() else "X") + re.sub(
            r"[^\w.]", ".", header
        )
        header_by_column.setdefault(
            rename.get(sanitized, sanitized.lower().replace(".", "_")), header
        )
    return header_by_column


def _quoted_column(header: str) -> Column:
    return col("`" + header.replace("`", "``") + "`")


def _cast_text(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return normalize_text(text)
    # Casts ignore padding, so normalize only the values that fail to cast, to distinguish missing from invalid.
    return coalesce(text.try_cast(data_type), normalize_text(text).cast(data_type))


def _file_name() -> Column:
    # Paths are percent-encoded with literal plus signs, which url_decode would otherwise turn into spaces.
    return url_decode(
        replace(substring_index("file", "/", -1), lit("+"), lit("%2B"))
    ).alias("file_name")


def _fields() -> Column:
    return csv_text.split_csv_line(csv_text.strip_carriage_return(col("line_text")))


def _with_line_numbers(
    text_df: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each `line_text` with its `file`, per-file `line_no`, and `seq`, which numbers data lines across files.

    The numbers come from running totals of the line counts per input split, which avoids sorting the lines.
    """
    split_keys = ["file", "offset"]
    # Row ids are consecutive within a split. Materialize them so that every downstream read sees the same ids.
    lines = materialize_fn(
        text_df.select(
            col("value").alias("line_text"),
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("offset"),
            monotonically_increasing_id().alias("id"),
        )
    )
    split_sizes = materialize_fn(
        lines.groupBy(*split_keys).agg(
            count("*").alias("lines"), F.max("id").alias("last_id")
        )
    )
    data_line_count = col("lines") - (col("offset") == 0).cast("int")
    split_ends = with_window_measures(
        split_sizes, ["file"], split_keys, {"line_no": running_sum(col("lines"))}
    )
    split_ends = materialize_fn(
        with_window_measures(
            split_ends, [], split_keys, {"seq": running_sum(data_line_count)}
        )
    )
    row_numbers = (
        (col(name) - (col("last_id") - col("id"))).alias(name)
        for name in ("line_no", "seq")
    )
    return lookup_join(lines, split_ends, split_keys, "inner", spread_by="id").select(
        "file", *row_numbers, "line_text"
    )


def _parse_records(
    records: DataFrame,
    schema: StructType,
    column_indexes: Mapping[str, int],
    field_count: int,
) -> DataFrame:
    """Parse each record into a typed `row` struct, plus a `reject` struct with the raw record if it fails validation."""
    typed_columns, cast_failures = [], []
    for field in schema:
        if field.name in column_indexes:
            text = csv_text.unquote(get("fields", column_indexes[field.name]))
            text = (
                nullif(text, lit(NA_MARKER))
                if isinstance(field.dataType, StringType)
                else normalize_text(text)
            )
            cast_failures.append(
                text.isNotNull() & text.try_cast(field.dataType).isNull()
            )
        else:
            text = col("seq") if field.name == "seq" else lit(None)
        typed_columns.append(text.try_cast(field.dataType).alias(field.name))
    problem = first_match(
        [
            (isnull("fields"), "bad_quote"),
            (size("fields") != field_count, "field_count"),
            (any_of(cast_failures), "bad_value"),
            (col("doubtful"), _AMBIGUOUS_QUOTES),
        ]
    )
    reject = when(
        isnotnull("problem"), struct(_file_name(), "line_no", "line_text", "problem")
    )
    validated_df = records.withColumn("fields", _fields()).withColumn(
        "problem", problem
    )
    return validated_df.select(
        struct(*typed_columns).alias("row"), reject.alias("reject")
    )

"""Column expressions for parsing and normalizing CSV text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

NA_MARKER = "NA"

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_VALID_CSV_LINE_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"


def normalize_text(text: Column) -> Column:
    """Trim spaces and tabs and convert blank or NA values to null, as a CSV round trip does."""
    trimmed = btrim(text, lit(" \t"))
    return when(~trimmed.isin("", NA_MARKER), trimmed)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, keeping their quotes. Return null on a misplaced or unclosed quote.

    `from_csv` is unsuitable here: it requires a schema up front and silently repairs malformed quoting.
    """
    quoted_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({_CSV_FIELD_PATTERN})"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_CSV_LINE_PATTERN), quoted_fields
    )


def has_unbalanced_quotes(line: Column) -> Column:
    """Return whether a CSV line has an odd number of quotes and so cannot be a complete record."""
    return line.contains('"') & (regexp_count(line, lit('"')) % 2 == 1)


def ends_inside_quotes(line: Column) -> Column:
    """Return whether a CSV line could be the first line of a record with a multiline quoted field."""
    return concat(line, lit('"')).rlike(_VALID_CSV_LINE_PATTERN)


def starts_inside_quotes(line: Column) -> Column:
    """Return whether a CSV line could be the last line of a record with a multiline quoted field."""
    return concat(lit('"'), strip_carriage_return(line)).rlike(_VALID_CSV_LINE_PATTERN)


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed CSV field and unescape doubled quotes."""
    inner_text = field.substr(lit(2), length(field) - 2)
    return when(
        field.startswith('"'), replace(inner_text, lit('""'), lit('"'))
    ).otherwise(field)


def normalize_header(name: Column) -> Column:
    """Replace special characters in a header with dots, and prefix it with X unless it starts with a letter."""
    sanitized = regexp_replace(name, r"[^\p{L}\p{Nd}._]", ".")
    return when(name.rlike(r"^\p{L}"), sanitized).otherwise(concat(lit("X"), sanitized))

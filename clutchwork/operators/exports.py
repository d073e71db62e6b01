"""Parse field crews' CSV exports into visits. Each file has its own header and column order."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    get,
    lit,
    nullif,
    transform,
    when,
)

from clutchwork import schemas
from clutchwork.functions.text import (
    NA_MARKER,
    split_csv_line,
    normalize_header,
    unquote,
)
from clutchwork.functions.values import any_of, first_match
from clutchwork.operators.joins import lookup_join
from clutchwork.operators.skew import HeavyGroups
from clutchwork.session import materialize

# Maps normalized export headers (punctuation replaced with dots) to log column names.
EXPORT_HEADERS = {
    "Nest": "nest",
    "Species": "species",
    "Site": "site",
    "Visit.Date": "visit_date",
    "Nest.Status": "nest_status",
    "Chick.Status": "chick_status",
    "X..15.Day": "n_15day",
    "LT.21....PP.28.": "n_fledge_age",
}
FILE_ORDER = ("file_name", "line_no")

_COUNT_COLUMNS = ("n_15day", "n_fledge_age")
_COUNT_OR_BLANK_PATTERN = r"\A(-?[0-9]{1,9})?\z"


def _parse_header_layouts(
    lines: DataFrame, header_mapping: Mapping[str, str]
) -> DataFrame:
    """Return each file's expected field count and the 1-based position of each log column (0 if absent)."""
    header_names = transform(
        split_csv_line(col("line_text")), lambda field: normalize_header(unquote(field))
    )
    return (
        lines.filter(col("line_no") == 1)
        .select("file_name", header_names.alias("names"))
        .select(
            "file_name",
            array_size("names").alias("width"),
            *(
                array_position("names", header).cast("int").alias(f"{name}_at")
                for header, name in header_mapping.items()
            ),
        )
    )


def parse_exports(
    lines: DataFrame, header_mapping: Mapping[str, str] = EXPORT_HEADERS
) -> DataFrame:
    """Parse each data line, returning its raw text and either its typed values or an error code in `problem`.

    The error codes, in order of precedence, are `bad_quote`, `field_count` and `bad_count`.
    """
    records = lookup_join(
        lines.filter(col("line_no") > 1),
        materialize(_parse_header_layouts(lines, header_mapping)),
        ["file_name"],
        spread_by="line_no",
        heavy=HeavyGroups(lines, ["file_name"]),
    )
    columns = schemas.OBSERVATION.names
    error_code = first_match(
        [
            (col("fields").isNull(), "bad_quote"),
            (~array_size("fields").eqNullSafe(col("width")), "field_count"),
            (
                any_of(
                    ~col(name).rlike(_COUNT_OR_BLANK_PATTERN) for name in _COUNT_COLUMNS
                ),
                "bad_count",
            ),
        ]
    )
    typed_values = {
        name: (
            nullif(name, lit("")).try_cast("int")
            if name in _COUNT_COLUMNS
            else col(name)
        )
        for name in columns
    }
    return (
        records.withColumn("fields", split_csv_line(col("line_text")))
        .withColumns(
            {name: unquote(get("fields", col(f"{name}_at") - 1)) for name in columns}
        )
        .withColumns({name: nullif(name, lit(NA_MARKER)) for name in columns})
        .withColumn("problem", error_code)
        .withColumns(
            {
                name: when(col("problem").isNull(), value)
                for name, value in typed_values.items()
            }
        )
        .select(*FILE_ORDER, *columns, "problem", "line_text")
    )

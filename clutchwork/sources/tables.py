"""Locate, validate and read a study's input tables by name."""

from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from clutchwork import schemas, storage
from clutchwork.sources.csv_files import get_raw_csv_columns, scan_lines, scan_raw_csv

_SUFFIXES = (".parquet", ".csv")
# No study table depends on these columns, so inputs may omit them.
_OPTIONAL_COLUMNS = {"notes"}


class InputError(ValueError):
    """Raised when an input table is missing or invalid."""


def locate_table(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of `<name>.parquet`, falling back to `<name>.csv`. Either may be a file or a directory."""
    for suffix in _SUFFIXES:
        path = storage.join_path(folder, name + suffix)
        if storage.exists(spark, path):
            return path
    raise InputError(f"{folder} holds neither {name}.parquet nor {name}.csv")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Raise InputError on a missing column or type mismatch."""
    check_tables(spark, folder, [name])
    path = locate_table(spark, folder, name)
    schema = schemas.INPUT_TABLES[name]
    if path.endswith(".parquet"):
        return spark.read.schema(schema).parquet(path)
    return scan_raw_csv(spark, path, schema)


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read crew export lines from the CSV files in `visit_exports/`, falling back to `visit_export_lines`."""
    exports_dir = storage.join_path(folder, "visit_exports")
    if storage.exists(spark, exports_dir):
        return scan_lines(spark, exports_dir)
    return read_table(spark, folder, "visit_export_lines")


def check_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> None:
    """Validate the named tables' schemas, raising an InputError that lists all missing columns and type mismatches.

    Reading with an explicit schema would otherwise silently fill a missing column with nulls.
    """
    errors = []
    for name in names:
        path = locate_table(spark, folder, name)
        errors += _cached_schema_errors(
            spark, path, name, storage.get_modification_time(spark, path)
        )
    if errors:
        raise InputError("; ".join(errors))


@lru_cache(maxsize=256)
def _cached_schema_errors(
    spark: SparkSession, path: str, name: str, modified_at: int
) -> tuple[str, ...]:
    """Return a table's schema errors, cached by modification time because reading the schema runs a Spark job."""
    return tuple(f"{name}: {error}" for error in _find_schema_errors(spark, path, name))


def _find_schema_errors(spark: SparkSession, path: str, name: str) -> Iterable[str]:
    is_parquet = path.endswith(".parquet")
    actual_types = (
        dict(spark.read.parquet(path).dtypes)
        if is_parquet
        else dict.fromkeys(get_raw_csv_columns(spark, path))
    )
    for field in schemas.INPUT_TABLES[name]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            if field.name not in _OPTIONAL_COLUMNS:
                yield f"no column {field.name}"
        elif is_parquet and actual_types[field.name] != expected_type:
            yield f"{field.name} is {actual_types[field.name]}, not {expected_type}"

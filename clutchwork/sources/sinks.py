"""Table writers. Each table is a directory of part files, and every write overwrites it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from clutchwork import storage
from clutchwork.functions.text import NA_MARKER

# CSV files that may contain quoted line breaks are not splittable, so cap the rows per file.
_ROWS_PER_CSV_FILE = 1_000_000
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has the `_SUCCESS` marker of a completed write."""
    return storage.exists(spark, storage.join_path(path, "_SUCCESS"))


def _create_overwrite_writer(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Create an overwrite-mode writer, raising FileExistsError if `path` contains anything but table files."""
    allowed_prefixes = (
        "part-",
        "_SUCCESS",
        "_temporary",
        *(f"{name}=" for name in partition_by),
    )
    names = storage.list_directory(rows.sparkSession, path)
    unexpected_names = [
        name
        for name in names
        if not name.removeprefix(".").startswith(allowed_prefixes)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} is not a saved table and will not be replaced: it holds {unexpected_names[0]}"
        )
    writer = rows.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    return writer.partitionBy(*partition_by) if partition_by else writer


def write_csv(rows: DataFrame, path: str, compressed: bool = False) -> None:
    """Write CSV files with a header, nulls as NA and whitespace preserved, gzipped if `compressed`."""
    _create_overwrite_writer(rows, path).options(
        header=True,
        nullValue=NA_MARKER,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=_ROWS_PER_CSV_FILE,
        **(_GZIP_OPTIONS if compressed else {}),
    ).csv(str(path))


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: object
) -> DataFrame:
    """Write `rows` as Parquet and return a DataFrame backed by the written files."""
    _create_overwrite_writer(rows, path, partition_by).options(**options).parquet(
        str(path)
    )
    written = rows.sparkSession.read.schema(rows.schema).parquet(str(path))
    return written.select(*rows.columns) if partition_by else written

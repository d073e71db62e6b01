"""Helpers for reading input tables as file streams and writing streams to tables."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from clutchwork import schemas, storage
from clutchwork.dataset import StudyData
from clutchwork.session import materialize
from clutchwork.sources.keyed_table import KeyedTable
from clutchwork.sources.sinks import is_write_complete, write_parquet
from clutchwork.sources.tables import InputError, locate_table

_MIN_BATCHES = 3
_MAX_FILES_PER_BATCH = 4096
_IN_PLACE = "followed in place"
_DELIVERY = "delivery-"
_BATCH = "batch="


def read_input_stream(data: StudyData, name: str, folder: str) -> DataFrame:
    """Read the input table `name` as a stream with its declared schema.

    A directory of multiple Parquet files is streamed in place, so the next run picks up new files. Any other table is
    staged as multiple files in an inbox under `folder`, so that it is also read in micro-batches. Later runs append new
    rows to the inbox. Deleted or updated source rows raise an InputError, because the stream cannot retract them.
    """
    spark, table = data.spark, data.table(name)
    source_path, inbox_dir = locate_table(
        spark, data.data_dir, name
    ), storage.join_path(folder, "inbox", name)
    # Persist the mode chosen by the first run, because the checkpoint tracks processed files by path.
    mode_path = storage.join_path(inbox_dir, "_choice")
    if not storage.read_text_file(spark, mode_path):
        in_place = (
            source_path.endswith(".parquet")
            and storage.is_directory(spark, source_path)
            and _count_data_files(spark, source_path) > 1
        )
        storage.write_text_file(spark, mode_path, _IN_PLACE if in_place else "copied")
    if storage.read_text_file(spark, mode_path) == _IN_PLACE:
        num_files = _count_data_files(spark, source_path)
    else:
        num_files = sum(
            _count_data_files(spark, staged_dir)
            for staged_dir in _sync_inbox(table, source_path, inbox_dir)
        )
        source_path = storage.join_path(inbox_dir, f"{_DELIVERY}*")
    files_per_batch = min(
        max(1, math.ceil(num_files / _MIN_BATCHES)), _MAX_FILES_PER_BATCH
    )
    return (
        spark.readStream.schema(schemas.INPUT_TABLES[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_path)
    )


def append_to_table(
    stream: DataFrame,
    folder: str,
    name: str,
    unseen: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Append each row of `stream` exactly once to a Parquet table, and return the table.

    If `unseen` is given, each micro-batch appends only the result of `unseen(batch, table)`, in its own directory.
    """
    spark = stream.sparkSession
    path = storage.join_path(folder, name)
    if unseen is None:
        _run_available_now(
            stream.writeStream.format("parquet").option("path", path), folder, name
        )
        return spark.read.schema(stream.schema).parquet(path)
    if storage.exists(spark, storage.join_path(path, "_spark_metadata")):
        raise InputError(
            f"{path} is not stored in a folder per batch and cannot be resumed; use a new output folder"
        )

    def read_committed(session: SparkSession) -> DataFrame:
        return session.read.schema(stream.schema).parquet(
            *_list_complete_folders(session, path, _BATCH)
        )

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        batch_path = storage.join_path(path, f"{_BATCH}{batch_id}")
        if not is_write_complete(spark, batch_path):
            write_parquet(unseen(batch, read_committed(batch.sparkSession)), batch_path)

    for_each_batch(stream, folder, name, append_batch)
    return read_committed(spark)


def upsert_to_table(
    stream: DataFrame,
    folder: str,
    name: str,
    key: Sequence[str],
    columns: Sequence[str],
    removed: Column | None = None,
) -> DataFrame:
    """Upsert a streaming aggregation into a keyed table, deleting `removed` rows, and return the table."""
    table = KeyedTable(
        stream.sparkSession,
        storage.join_path(folder, name),
        stream.select(*columns).schema,
        key,
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id < table.next_version():
            # This batch is already committed, but it must still be evaluated to advance the aggregation state.
            batch.write.format("noop").mode("append").save()
        else:
            table.commit(batch, removed, batch_id)

    _run_available_now(
        stream.writeStream.outputMode("update").foreachBatch(upsert_batch), folder, name
    )
    return table.read()


def for_each_batch(
    stream: DataFrame,
    folder: str,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call `process_batch` with each micro-batch and its ID. The last batch may be replayed after a restart."""
    _run_available_now(stream.writeStream.foreachBatch(process_batch), folder, name)


def _count_data_files(spark: SparkSession, folder: str) -> int:
    return sum(
        not name.startswith(("_", "."))
        for name in storage.list_directory(spark, folder)
    )


def _list_complete_folders(spark: SparkSession, parent: str, prefix: str) -> list[str]:
    folders = (
        storage.join_path(parent, name)
        for name in storage.list_directory(spark, parent)
        if name.startswith(prefix)
    )
    return [path for path in folders if is_write_complete(spark, path)]


def _sync_inbox(table: DataFrame, source_path: str, inbox_dir: str) -> list[str]:
    """Stage the new rows of `table` in a new inbox subdirectory, and return all staged directories."""
    spark = table.sparkSession
    fingerprint_path = storage.join_path(inbox_dir, "_source_stamp")
    staged_dirs = _list_complete_folders(spark, inbox_dir, _DELIVERY)
    fingerprint = str(storage.fingerprint_files(spark, [source_path]))
    if storage.read_text_file(spark, fingerprint_path) == fingerprint:
        return staged_dirs
    if staged_dirs:
        staged_rows = spark.read.schema(table.schema).parquet(*staged_dirs)
        if not staged_rows.exceptAll(table).isEmpty():
            raise InputError(
                f"{source_path} has lost or changed rows that the stream has taken in; use a new output folder"
            )
        table = materialize(table.exceptAll(staged_rows))
    staged_dirs.append(
        storage.join_path(inbox_dir, f"{_DELIVERY}{len(staged_dirs):06d}")
    )
    target_file_count = _MIN_BATCHES * spark.sparkContext.defaultParallelism
    write_parquet(
        table,
        staged_dirs[-1],
        maxRecordsPerFile=math.ceil(table.count() / target_file_count),
    )
    storage.write_text_file(spark, fingerprint_path, fingerprint)
    return staged_dirs


def _run_available_now(writer: DataStreamWriter, folder: str, name: str) -> None:
    checkpoint_dir = storage.join_path(folder, "checkpoints", name)
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

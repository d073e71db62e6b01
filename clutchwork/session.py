"""Spark session setup, the shared working folder, and helpers to materialize and cache intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from clutchwork import storage

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated code across job steps and streaming micro-batches.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# These affect speed and memory only, never results.
_TUNING_SETTINGS = {
    # A visit takes about 8 bytes in Parquet, so Spark's default minimum split size of 4 MB would leave cores idle.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Multi-step jobs would otherwise retain every step's shuffle files until the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Model fitting scans its cached input many times, and each extra partition costs one Python task per pass.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Streams accept arbitrarily late visits, so their state grows with the log and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for running the jobs standalone. The jobs also work in any other session."""
    builder = SparkSession.builder.appName("clutchwork").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_tuning_settings(
    spark: SparkSession, extra_settings: Mapping[str, str] | None = None
) -> None:
    """Apply the common performance settings and `extra_settings`, without overriding values set on the session."""
    settings = {**_TUNING_SETTINGS, **(extra_settings or {})}
    if (
        _is_local(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        # Streams cannot coalesce partitions, and 200 state stores overload one machine. Batch queries still use 200.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = "200"
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not _is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="clutchwork-"))
    return context.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, prefix: str
) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared folder."""
    return (
        str(output_dir)
        if output_dir
        else storage.join_path(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table in the shared folder and return a DataFrame that reads from it.

    Unlike a cache, the table survives executor loss and gives the join planner accurate size statistics.
    """
    folder = resolve_output_folder(rows.sparkSession, None, "scratch")
    storage.create_temp_directory(rows.sparkSession, folder)
    return _write_and_reload(rows, folder)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialize` whose tables are deleted when the context exits."""
    with storage.scratch_folder(
        spark, resolve_output_folder(spark, None, "scratch")
    ) as folder:
        yield lambda rows: _write_and_reload(
            rows, storage.join_path(folder, uuid.uuid4().hex)
        )


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` on the executors until the context exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

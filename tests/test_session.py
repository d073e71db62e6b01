"""Test the storage location of intermediate tables and Spark session tuning."""

from types import SimpleNamespace

import pytest

from clutchwork import storage
from clutchwork.session import materialize, get_shared_folder, apply_tuning_settings


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in path for path in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    unconfigured_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(unconfigured_session)


def test_create_temp_directory_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        storage.create_temp_directory(spark, tmp_path)


def test_tuning_preserves_explicit_session_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "8m")
    apply_tuning_settings(session)
    assert session.conf.get("spark.sql.files.openCostInBytes") == "8m"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    assert (
        session.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        is None
    )


def test_local_session_defaults_to_one_shuffle_partition_per_core(spark):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    apply_tuning_settings(session)
    assert session.conf.get("spark.sql.shuffle.partitions") == str(
        spark.sparkContext.defaultParallelism
    )

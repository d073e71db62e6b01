"""Test that skewed groups are detected and split without changing results."""

from random import Random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from clutchwork import storage
from clutchwork.dataset import StudyData
from clutchwork.operators import ordered
from clutchwork.operators.audit import drop_censored
from clutchwork.operators.joins import lookup_join, match
from clutchwork.operators.skew import MIN_HEAVY_ROWS_CONF, HeavyGroups
from clutchwork.plans.cleaning import clean_chick_exposure
from clutchwork.plans.preparation import (
    brood_proportions,
    chick_exposure,
    nest_exposure,
)
from clutchwork.session import get_shared_folder
from clutchwork.sources.inline import create_inline_table
from clutchwork.sources.sinks import write_parquet
from clutchwork.streaming.arrivals import append_to_table
from tests.support import assert_same_rows, get_physical_plan

SCHEMA = "seq long, key string, part int, day int, value int"


def make_random_rows(seed, num_rows=900):
    rng = Random(seed)
    keys = ["hot"] * 30 + [None] * 30 + [f"k{i}" for i in range(30)]
    days = [None, 1, 1, 1, 1, *range(9)]
    return [
        (
            seq,
            rng.choice(keys),
            rng.choice([0, 0, 0, 1, None]),
            rng.choice(days),
            rng.randint(-99, 99),
        )
        for seq in rng.sample(range(10**12), num_rows)
    ]


def reference_window_metrics(rows, partition_by_key):
    column_names = [column.split()[0] for column in SCHEMA.split(", ")]
    records = [dict(zip(column_names, row)) for row in rows]
    records.sort(key=lambda row: (row["day"] is not None, row["day"], row["seq"]))
    for row in records:
        group = [
            other
            for other in records
            if not partition_by_key or other["key"] == row["key"]
        ]
        subgroup = [other for other in group if other["part"] == row["part"]]
        frame_values = [other["value"] for other in subgroup[: subgroup.index(row) + 1]]
        yield row | {
            "before": frame_values[-2] if len(frame_values) > 1 else None,
            "final": len(frame_values) == len(subgroup),
            "least": min(frame_values),
            "total": sum(frame_values),
            "place": len(frame_values),
            "most": max(other["value"] for other in group),
            "all": sum(other["value"] for other in group),
        }


@pytest.mark.parametrize("session", ["spark", "crowded_spark"])
@pytest.mark.parametrize("key", [["key"], []])
@pytest.mark.usefixtures("spark")
def test_window_measures_match_python_reference(request, session, key):
    rows = make_random_rows(seed=len(key))
    value = col("value")
    df = create_inline_table(request.getfixturevalue(session), rows, SCHEMA)
    measures = {
        "before": ordered.lag_value(value),
        "final": ordered.is_last_row(),
        "least": ordered.running_min(value),
        "total": ordered.running_sum(value),
        "place": ordered.row_position(),
        "most": ordered.group_aggregate(F.max, value),
        "all": ordered.group_aggregate(F.sum, value),
    }
    assert bool(HeavyGroups(df, key)) == (session == "crowded_spark")
    result_df = ordered.with_window_measures(
        df, key, ["day", "seq"], measures, restart=["part"]
    )
    assert_same_rows(result_df, reference_window_metrics(rows, bool(key)))


def test_only_large_groups_are_detected_as_skewed(crowded_spark):
    df = create_inline_table(crowded_spark, make_random_rows(seed=3), SCHEMA)
    skewed_df = df.filter(HeavyGroups(df, ["key"]).contains_row())
    assert {row.key for row in skewed_df.collect()} == {"hot", None}


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return 60,000 rows, half with a null key, in a session with 32 shuffle partitions and no AQE coalescing."""
    session = spark.newSession()
    session.conf.set(MIN_HEAVY_ROWS_CONF, "500")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    key = when(col("id") >= 30_000, floor(col("id") / 10))
    return session.range(60_000).select(col("id").alias("seq"), key.alias("key"))


def largest_partition_share(df):
    partition_sizes = [
        size
        for _, size in df.groupBy(spark_partition_id())
        .agg(count(df.columns[-1]))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_skewed_window_is_balanced_across_partitions(lopsided):
    assert (
        largest_partition_share(
            ordered.with_window_measures(
                lopsided, ["key"], ["seq"], {"place": ordered.row_position()}
            )
        )
        < 0.08
    )


def test_skewed_join_is_balanced_across_partitions(lopsided):
    joined_df = lookup_join(lopsided, lopsided.groupBy("key").count(), ["key"])
    assert joined_df.filter(isnotnull("count")).count() == 60_000
    assert largest_partition_share(joined_df) < 0.08


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_broadcast_join(spark, crowded_spark, how):
    def run_join(session):
        lookup_df = create_inline_table(
            session, [(None, 1), ("k1", 2), ("absent", 3)], "key string, found int"
        )
        return lookup_join(
            create_inline_table(session, make_random_rows(seed=4), SCHEMA),
            lookup_df,
            ["key"],
            how,
        )

    broadcast_df = run_join(spark)
    salted_df = run_join(crowded_spark)
    assert "Broadcast" in get_physical_plan(broadcast_df)
    assert "Broadcast" not in get_physical_plan(
        salted_df
    ) and "_salt" in get_physical_plan(salted_df)
    assert_same_rows(salted_df, broadcast_df)


def test_salted_stream_join_with_unknown_skew_does_not_duplicate_rows(
    crowded_spark, tmp_path
):
    batch_df = write_parquet(
        create_inline_table(crowded_spark, make_random_rows(seed=5), SCHEMA),
        tmp_path / "arrivals",
    )
    lookup_df = create_inline_table(
        crowded_spark, [(None, 1), ("hot", 2)], "key string, found int"
    )
    stream_df = crowded_spark.readStream.schema(SCHEMA).parquet(
        str(tmp_path / "arrivals")
    )
    joined_df = append_to_table(
        lookup_join(stream_df, lookup_df, ["key"]), tmp_path, "joined"
    )
    assert_same_rows(joined_df, match(batch_df, lookup_df, ["key"], "left"))


def test_edge_case_study_has_skewed_nests_and_sites(crowded_spark, odd_dir):
    data = StudyData(crowded_spark, odd_dir)
    assert data.heavy_nests and data.heavy_sites


@pytest.mark.parametrize("table", ["exposure", "outcomes", "brood_table"])
def test_study_tables_use_one_shuffle_and_no_python_udfs(spark, sample_dir, table):
    plan = get_physical_plan(getattr(StudyData(spark, sample_dir), table)())
    assert plan.count("Exchange hashpartitioning") == 1
    assert "GreaterThanOrEqual(visit_date,2010)" in plan
    assert not any(
        term in plan
        for term in ("notes", "Python", "Cartesian", "NestedLoop", "SinglePartition")
    )


def test_skewed_nests_add_one_scan_with_key_filter_pushdown(
    crowded_spark, odd_dir, monkeypatch
):
    write_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        write_plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans = "\n".join(
        [get_physical_plan(StudyData(crowded_spark, odd_dir).exposure()), *write_plans]
    )
    pushed_filters = [
        line.partition("PushedFilters")[2]
        for line in plans.splitlines()
        if "nest_visits.parquet" in line
    ]
    assert (
        len(pushed_filters) == 2
        and sum("UNK" in filters for filters in pushed_filters) == 1
    )


def test_skewed_window_takes_three_scans_including_detection_and_leaves_no_temp_files(
    lopsided,
):
    session = lopsided.sparkSession
    rows_read = lopsided.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    entries_before = storage.list_directory(session, get_shared_folder(session))
    df = lopsided.mapInArrow(count_rows, lopsided.schema)
    numbered_df = ordered.with_window_measures(
        df, ["key"], ["seq"], {"place": ordered.row_position()}
    )
    assert numbered_df.agg(F.max("place")).first()[0] == 30_000
    assert rows_read.value == 3 * 60_000
    assert storage.list_directory(session, get_shared_folder(session)) == entries_before


def test_window_measures_handle_filtered_out_skewed_groups(crowded_spark):
    df = create_inline_table(crowded_spark, make_random_rows(seed=6), SCHEMA)
    non_skewed_df = df.filter(col("key") == "k1")
    measures = {"before": ordered.lag_value(struct("seq", lit(1)))}
    rows = sorted(
        ordered.with_window_measures(
            non_skewed_df, ["key"], ["seq"], measures, heavy=HeavyGroups(df, ["key"])
        ).collect()
    )
    assert len(rows) > 1
    assert [row.before and row.before.seq for row in rows] == [
        None,
        *(row.seq for row in rows[:-1]),
    ]


def test_drop_censored_splits_skewed_nests_without_range_boundaries(
    crowded_spark, odd_dir
):
    plan = get_physical_plan(drop_censored(StudyData(crowded_spark, odd_dir).archive))
    assert "_piece" in plan and "_place" not in plan


@pytest.mark.parametrize(
    "job", [nest_exposure, chick_exposure, brood_proportions, clean_chick_exposure]
)
def test_saved_table_is_returned_without_recomputation(spark, sample_dir, job):
    assert not any(
        term in get_physical_plan(job(spark, sample_dir))
        for term in ("Exchange", "Window", "csv")
    )

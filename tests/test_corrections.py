"""Incrementally merging corrections matches a full rebuild, including across multiple feeds, reruns and failures."""

from operator import itemgetter

import pytest
from pyspark.sql.functions import col, isnull, lit, nullif

from clutchwork.plans.corrections import (
    climate_backfill,
    exposure_incremental_refresh,
    fate_revisions,
    visit_log_upsert,
)
from clutchwork.plans.sensitivity import blank_status_sensitivity
from clutchwork.sources.inline import create_inline_table
from clutchwork.sources.keyed_table import BUCKET_BYTES_CONF, KeyedTable
from clutchwork.sources.store import StudyStore
from tests.support import (
    assert_same_rows,
    copy_study,
    reference_corrected_log,
    make_input_table,
    read_input,
    collect_rows,
    run_reference_sql,
    run_reference_sql_rows,
)

SETUPS = [("spark", "sample_dir"), ("crowded_spark", "odd_dir")]


def list_scanned_files(df):
    """Return the files read by the Parquet scans of `df`. Unlike `inputFiles`, this excludes pruned partitions."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    return {
        file.urlEncodedPath()
        for scan in scans
        for partition in scan.inputRDD().partitions()
        for file in partition.files()
    }


def diff_sql_results(name, data_dir, new_log, key_columns):
    """Run the reference SQL on the old and new logs and yield (key, old row, new row, change type) for every key."""
    old_rows, new_rows = (
        {tuple(row[column] for column in key_columns): row for row in rows}
        for rows in (
            run_reference_sql_rows(name, data_dir),
            run_reference_sql_rows(name, data_dir, nest_visits=new_log),
        )
    )
    for key in old_rows.keys() | new_rows.keys():
        change_type = (
            "added"
            if key not in old_rows
            else "removed" if key not in new_rows else "changed"
        )
        yield dict(zip(key_columns, key)), old_rows.get(key, {}), new_rows.get(
            key, {}
        ), change_type


def make_old_new_columns(old, new, columns):
    return {
        f"{prefix}_{column}": row.get(column)
        for column in columns
        for prefix, row in (("old", old), ("new", new))
    }


def reference_revised_climate(data_dir):
    revisions = sorted(
        read_input(data_dir, "climate_revisions"),
        key=itemgetter("released_at", "revision_id"),
    )
    latest_by_key = {
        (row["site"], row["year"]): row
        for row in read_input(data_dir, "site_climate") + revisions
    }
    return make_input_table("site_climate", latest_by_key.values())


@pytest.mark.parametrize("session, data", SETUPS)
def test_refresh_reports_changes_and_matches_full_rebuild(
    request, session, data, tmp_path
):
    spark = request.getfixturevalue(session)
    data_dir = request.getfixturevalue(data)
    corrected_log = reference_corrected_log(data_dir)
    report_df = exposure_incremental_refresh(spark, data_dir, tmp_path)
    expected = [
        {column: (new or old).get(column, change_type) for column in report_df.columns}
        for _, old, new, change_type in diff_sql_results(
            "staged_exposure", data_dir, corrected_log, ["stage", "seq"]
        )
        if old != new
    ]
    assert_same_rows(report_df, expected)
    full_rebuild = run_reference_sql(
        "staged_exposure", data_dir, nest_visits=corrected_log
    )
    assert_same_rows(StudyStore(spark, tmp_path).exposure.read(), full_rebuild)


def test_shared_store_stays_consistent_across_feeds_failures_and_reruns(
    spark, odd_dir, tmp_path, monkeypatch
):
    changes = read_input(odd_dir, "visit_changes")
    store_dir = tmp_path / "store"
    first_feed, upsert_only_feed, second_feed = (
        copy_study(odd_dir, tmp_path / f"feed{i}", visit_changes=changes[i::3])
        for i in range(3)
    )
    exposure_incremental_refresh(spark, first_feed, store_dir)
    visit_log_upsert(spark, upsert_only_feed, store_dir)
    climate_backfill(spark, odd_dir, store_dir)
    with monkeypatch.context() as patch:
        patch.setattr("clutchwork.plans.corrections.differences", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            exposure_incremental_refresh(spark, second_feed, store_dir)
    assert exposure_incremental_refresh(spark, second_feed, store_dir).count() > 0
    assert exposure_incremental_refresh(spark, odd_dir, store_dir).count() == 0
    climate_backfill(spark, odd_dir, store_dir)

    store = StudyStore(spark, store_dir)
    climate = reference_revised_climate(odd_dir)
    full_rebuild = run_reference_sql(
        "staged_exposure",
        odd_dir,
        nest_visits=reference_corrected_log(odd_dir),
        site_climate=climate,
    )
    assert_same_rows(store.exposure.read(), full_rebuild)
    assert store.exposure.committed_rows(store.exposure.next_version() - 1).count() == 0
    assert_same_rows(store.climate.read().select(climate.column_names), climate)
    assert_same_rows(
        visit_log_upsert(spark, odd_dir, store_dir),
        run_reference_sql("visit_log_upsert", odd_dir),
    )
    invalid_change_ids = {
        change["change_id"]
        for change in changes
        if change["op"] not in ("insert", "update", "delete")
    }
    assert sorted(
        row["change_id"] for row in collect_rows(store.quarantine.read())
    ) == sorted(invalid_change_ids)


def test_refresh_retry_reports_all_changes_after_failure_in_last_step(
    spark, odd_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(StudyStore, "mark_refreshed", lambda _: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            exposure_incremental_refresh(spark, odd_dir, tmp_path)
    corrected_log = reference_corrected_log(odd_dir)
    expected = [
        key
        for key, old, new, _ in diff_sql_results(
            "staged_exposure", odd_dir, corrected_log, ["stage", "seq"]
        )
        if old != new
    ]
    assert_same_rows(
        exposure_incremental_refresh(spark, odd_dir, tmp_path).select("stage", "seq"),
        expected,
    )
    full_rebuild = run_reference_sql(
        "staged_exposure", odd_dir, nest_visits=corrected_log
    )
    assert_same_rows(StudyStore(spark, tmp_path).exposure.read(), full_rebuild)


@pytest.mark.parametrize("session, data", SETUPS)
def test_fate_revisions_returns_changed_outcomes(request, session, data):
    spark = request.getfixturevalue(session)
    data_dir = request.getfixturevalue(data)
    expected = [
        key | make_old_new_columns(old, new, ["outcome", "exposure"])
        for key, old, new, _ in diff_sql_results(
            "stage_outcomes",
            data_dir,
            reference_corrected_log(data_dir),
            ["nest", "stage"],
        )
        if old.get("outcome") != new.get("outcome")
    ]
    assert_same_rows(fate_revisions(spark, data_dir), expected)


@pytest.mark.parametrize("session, data", SETUPS)
def test_blank_status_sensitivity_matches_nullifying_empty_statuses(
    request, session, data
):
    spark = request.getfixturevalue(session)
    data_dir = request.getfixturevalue(data)
    visits = [
        visit | {"chick_status": visit["chick_status"] or None}
        for visit in read_input(data_dir, "nest_visits")
    ]
    compared_columns = ["exposure", "proportion", "prop_flag"]
    expected = [
        key | {"change": change_type} | make_old_new_columns(old, new, compared_columns)
        for key, old, new, change_type in diff_sql_results(
            "brood_proportions",
            data_dir,
            make_input_table("nest_visits", visits),
            ["nest"],
        )
        if any(old.get(column) != new.get(column) for column in compared_columns)
    ]
    assert_same_rows(blank_status_sensitivity(spark, data_dir), expected)


def test_keyed_table_preserves_version_history_across_compaction(spark, tmp_path):
    commits = [
        {"a": 1, None: 2, "b": None},
        {"a": None, "c": 3},
        {None: 4},
        {"a": 5, None: None},
        {},
        {"c": 6},
    ]
    batches = [
        create_inline_table(spark, commit.items(), "key string, value int")
        for commit in commits
    ]
    table = KeyedTable(spark, tmp_path, batches[0].schema, ["key"], max_deltas=3)
    expected_states = [{}]
    for commit, batch in zip(commits, batches):
        table.commit(batch, removed=isnull("value"))
        expected_states.append(
            {
                key: value
                for key, value in (expected_states[-1] | commit).items()
                if value is not None
            }
        )
    table.commit(batches[0], version=2)
    for version, state in enumerate(expected_states[1:]):
        assert_same_rows(
            table.read(version),
            [{"key": key, "value": value} for key, value in state.items()],
        )
    assert len(list(tmp_path.glob("*-snapshot"))) == 2


def test_keyed_table_supports_partition_pruning(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BUCKET_BYTES_CONF, "500")
    df = session.range(300).withColumn("nest", nullif(col("id") % 100, lit(0)))
    table = KeyedTable(session, tmp_path, df.schema, ["id"], "nest")
    table.commit(df)
    lookup_keys_df = create_inline_table(session, [(7,), (None,), (1000,)], "nest long")
    matched_df = table.rows_with(lookup_keys_df)
    assert_same_rows(matched_df, df.filter("nest = 7 OR nest IS NULL"))
    assert 0 < len(list_scanned_files(matched_df)) <= 3 < len(matched_df.inputFiles())
    assert table.rows_with(lookup_keys_df.limit(0)).isEmpty()
    assert_same_rows(table.read(), df)


def test_keyed_table_ignores_and_overwrites_incomplete_commit(spark, tmp_path):
    df = spark.range(3).withColumn("value", lit("first"))
    table = KeyedTable(spark, tmp_path, df.schema, ["id"])
    table.commit(df)
    table.commit(df.withColumn("value", lit("stopped")))
    next(tmp_path.glob("*-delta/_SUCCESS")).unlink()
    assert_same_rows(table.read(), df)
    table.commit(df.filter("id = 0").withColumn("value", lit("redone")))
    assert sorted(table.read().collect()) == [(0, "redone"), (1, "first"), (2, "first")]

"""Test that streaming jobs match batch results regardless of micro-batch boundaries, failures and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clutchwork import schemas, storage
from clutchwork.catalog import discover_jobs
from clutchwork.session import get_shared_folder
from clutchwork.sources.keyed_table import KeyedTable
from clutchwork.sources.store import StudyStore
from clutchwork.sources.tables import InputError
from clutchwork.streaming.corrections import stream_site_year_fates
from clutchwork.streaming.visits import (
    stream_visit_dedup,
    stream_visit_ingest,
    stream_weekly_site_activity,
)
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


def run_with_crash_and_restart(job, spark, source_dir, work_dir: Path):
    """Run the job on part of the log, delete the last checkpoint commit to simulate a crash, add the rest and restart."""
    data_dir = copy_study(source_dir, work_dir / "data")
    output_dir = work_dir / "output"
    landing_dir = Path(data_dir, "nest_visits.parquet")
    visit_log = read_input(source_dir, "nest_visits")
    landing_dir.unlink()
    landing_dir.mkdir()
    for part in (0, 1):
        pq.write_table(
            make_input_table("nest_visits", visit_log[part::3]),
            landing_dir / f"{part}.parquet",
        )
    job(spark, data_dir, output_dir)
    commit_files = [
        *output_dir.glob("checkpoints/*/commits/1"),
        *output_dir.glob("checkpoints/*/commits/.1.crc"),
    ]
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    pq.write_table(
        make_input_table("nest_visits", visit_log[2::3]), landing_dir / "2.parquet"
    )
    return job(spark, data_dir, output_dir)


@pytest.mark.parametrize(
    "name",
    [
        "stream_stage_outcomes",
        "stream_brood_proportions",
        "stream_weekly_site_activity",
    ],
)
def test_aggregations_resume_without_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, name
):
    assert_same_rows(
        run_with_crash_and_restart(discover_jobs()[name], spark, odd_dir, tmp_path),
        run_reference_sql(name, odd_dir),
    )


def test_ingest_resumes_and_quarantines_undated_rows_once(spark, odd_dir, tmp_path):
    ingested_df = run_with_crash_and_restart(
        stream_visit_ingest, spark, odd_dir, tmp_path
    )
    assert_same_rows(ingested_df, run_reference_sql("stream_visit_ingest", odd_dir))
    undated_seqs = {
        row["seq"]
        for row in run_reference_sql_rows("dated_log", odd_dir)
        if row["visit_date"] is None
    }
    quarantine_df = spark.read.parquet(str(tmp_path / "output" / "undated_visits"))
    assert_same_rows(
        quarantine_df,
        [
            visit
            for visit in read_input(odd_dir, "nest_visits")
            if visit["seq"] in undated_seqs
        ],
    )


def test_dedup_keeps_one_source_record_per_visit(spark, odd_dir, tmp_path):
    def get_dedup_key(row):
        return tuple(row[name] for name in schemas.OBSERVATION.names)

    keys_by_seq = {
        row["seq"]: get_dedup_key(row)
        for row in run_reference_sql_rows("scoped_visits", odd_dir)
    }
    deduped_rows = collect_rows(
        run_with_crash_and_restart(stream_visit_dedup, spark, odd_dir, tmp_path)
    )
    assert all(keys_by_seq[row["seq"]] == get_dedup_key(row) for row in deduped_rows)
    assert (
        len(deduped_rows)
        == len(set(map(get_dedup_key, deduped_rows)))
        == len(set(keys_by_seq.values()))
        < len(keys_by_seq)
    )


@pytest.mark.parametrize(
    "file", ["nest_visits.parquet", "nest_visits.parquet/only.parquet"]
)
def test_single_file_source_is_micro_batched_and_allows_inserts_but_not_deletes(
    spark, odd_dir, tmp_path, file
):
    data_dir = copy_study(odd_dir, tmp_path / "data")
    output_dir = tmp_path / "output"
    visit_log = read_input(odd_dir, "nest_visits")
    Path(data_dir, "nest_visits.parquet").unlink()
    Path(data_dir, file).parent.mkdir(exist_ok=True)

    def write_input_and_run(visits):
        pq.write_table(make_input_table("nest_visits", visits), Path(data_dir, file))
        return stream_weekly_site_activity(spark, data_dir, output_dir)

    write_input_and_run(visit_log[::2])
    assert len(list(output_dir.glob("checkpoints/*/commits/[0-9]"))) > 1
    assert_same_rows(
        write_input_and_run(visit_log),
        run_reference_sql("stream_weekly_site_activity", odd_dir),
    )
    with pytest.raises(InputError, match="lost or changed rows"):
        write_input_and_run(visit_log[1:])


def test_totals_recover_from_failure_between_log_and_totals_commits(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_commit = KeyedTable.commit

    def fail_on_second_batch(table, rows, removed=None, version=None):
        if version == 2 and "exposure_days" in rows.columns:
            raise RuntimeError("stopped for the test")
        original_commit(table, rows, removed, version)

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "commit", fail_on_second_batch)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            stream_site_year_fates(spark, odd_dir, tmp_path)
    entries_before = storage.list_directory(spark, get_shared_folder(spark))
    totals_df = stream_site_year_fates(spark, odd_dir, tmp_path)
    assert storage.list_directory(spark, get_shared_folder(spark)) == entries_before
    assert_same_rows(
        totals_df,
        run_reference_sql(
            "site_year_fates", odd_dir, nest_visits=reference_corrected_log(odd_dir)
        ),
    )
    assert_same_rows(
        StudyStore(spark, tmp_path / "followed_log").visits(),
        run_reference_sql("visit_log_upsert", odd_dir),
    )


def test_totals_match_corrected_log_when_skewed_groups_are_split(
    crowded_spark, odd_dir
):
    expected = run_reference_sql(
        "site_year_fates", odd_dir, nest_visits=reference_corrected_log(odd_dir)
    )
    assert_same_rows(stream_site_year_fates(crowded_spark, odd_dir), expected)


def test_dedup_uses_no_state_store_and_replays_partially_written_batch(
    spark, odd_dir, tmp_path
):
    data_dir = copy_study(odd_dir, tmp_path / "data", study_sites=[("A",)])
    output_dir = tmp_path / "output"
    landing_dir = Path(data_dir, "nest_visits.parquet")
    landing_dir.unlink()
    landing_dir.mkdir()

    def write_input_file(part, visit_date, nests):
        rows = [
            {"seq": 10 * part + i, "nest": nest, "site": "A", "visit_date": visit_date}
            for i, nest in enumerate(nests)
        ]
        pq.write_table(
            make_input_table("nest_visits", rows), landing_dir / f"{part}.parquet"
        )

    write_input_file(0, "2020-06-04", [None, "a", "a"])
    write_input_file(1, "2020/6/4", [None, "", "b"])
    stream_visit_dedup(spark, data_dir, output_dir)
    assert not list(output_dir.glob("checkpoints/*/state"))
    for pattern in (
        "checkpoints/*/commits/1",
        "checkpoints/*/commits/.1.crc",
        "distinct_visits/batch=1/_SUCCESS",
    ):
        next(output_dir.glob(pattern)).unlink()
    write_input_file(2, "2020-06-04", ["", "a", "b", "B"])
    deduped_nests = [
        row.nest for row in stream_visit_dedup(spark, data_dir, output_dir).collect()
    ]
    assert len(deduped_nests) == 5 and set(deduped_nests) == {None, "", "a", "b", "B"}


def test_dedup_rejects_incompatible_output_layout(spark, odd_dir, tmp_path):
    (tmp_path / "distinct_visits" / "_spark_metadata").mkdir(parents=True)
    with pytest.raises(InputError, match="new output folder"):
        stream_visit_dedup(spark, odd_dir, tmp_path)

"""Tests for job outputs, restartable runs, input validation and the CLI."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clutchwork import Study
from clutchwork.cli import main
from clutchwork.plans.cleaning import (
    archive_cleaning,
    clean_nest_exposure,
    clean_nest_lookup,
)
from clutchwork.plans.covariates import site_year_covariates
from clutchwork.plans.full_run import site_list_study, study_full_run
from clutchwork.plans.log_quality import visit_validation
from clutchwork.plans.model_inputs import brood_model_inputs
from clutchwork.sources.tables import InputError
from tests.support import (
    assert_same_rows,
    copy_study,
    read_csv,
    read_input,
    collect_rows,
    run_reference_sql_rows,
)


def list_part_files(output_dir):
    """Return the part file names of each output table. Spark generates new names on every write."""
    return {
        table.name: {part.name for part in table.glob("part-*")}
        for table in output_dir.glob("[a-z]*")
    }


def test_restart_rewrites_only_incomplete_tables_unless_settings_change(
    spark, odd_dir, tmp_path
):
    manifest = collect_rows(study_full_run(spark, odd_dir, tmp_path))
    assert all(
        len(read_csv(tmp_path / entry["table_name"])) == entry["row_count"]
        for entry in manifest
    )
    assert len(read_csv(tmp_path / "brood_exposure_histogram")) == len(
        run_reference_sql_rows("brood_exposure_histogram", odd_dir)
    )
    initial_files = list_part_files(tmp_path)
    assert {"audit_summary", "bad_nests"} < initial_files.keys()

    (tmp_path / "clean_chick_exposure" / "_SUCCESS").unlink()
    assert_same_rows(study_full_run(spark, odd_dir, tmp_path), manifest)
    restart_files = list_part_files(tmp_path)
    assert [
        name for name in initial_files if initial_files[name] != restart_files[name]
    ] == ["clean_chick_exposure"]

    new_manifest_df = study_full_run(spark, odd_dir, tmp_path, Study(first_year=2023))
    assert {entry.first_year for entry in new_manifest_df.collect()} == {2023}
    assert all(
        files.isdisjoint(restart_files[name])
        for name, files in list_part_files(tmp_path).items()
    )


def test_schema_mismatch_or_missing_table_fails_before_writing(
    spark, odd_dir, tmp_path
):
    data_dir = copy_study(odd_dir, tmp_path / "data")
    pq.write_table(
        pa.table({"site": ["Gull Bar"], "year": ["2021"]}),
        f"{data_dir}/site_management.parquet",
    )
    with pytest.raises(InputError, match="year is string, not int.*no column lights"):
        study_full_run(spark, data_dir, tmp_path / "output")
    with pytest.raises(InputError, match="nest_visits"):
        study_full_run(spark, tmp_path / "nowhere", tmp_path / "output")
    assert not (tmp_path / "output").exists()


def test_duplicate_site_year_raises_input_error(spark, odd_dir, tmp_path):
    climate = read_input(odd_dir, "site_climate")
    with pytest.raises(InputError, match="site_climate holds site 'Gull Bar'"):
        site_year_covariates(
            spark, copy_study(odd_dir, tmp_path, site_climate=climate + climate[:1])
        )


def test_archive_cleaning_writes_both_stages_and_reports(spark, sample_dir, tmp_path):
    stages = [
        row["stage"]
        for row in collect_rows(archive_cleaning(spark, sample_dir, tmp_path))
    ]
    for stage in ("nest", "chick"):
        assert len(read_csv(tmp_path / f"clean_{stage}_archive")) == stages.count(stage)
    for report in ("fate_audit", "audit_summary", "bad_nests"):
        assert (
            len(read_csv(tmp_path / report))
            == len(run_reference_sql_rows(report, sample_dir))
            > 0
        )


def test_validation_writes_each_row_unchanged_to_exactly_one_table(
    spark, odd_dir, tmp_path
):
    problems = visit_validation(spark, odd_dir, tmp_path).collect()
    valid, quarantined = (
        pq.read_table(tmp_path / name).to_pylist()
        for name in ("sound_visits", "visit_quarantine")
    )
    saved_problems = [
        (row["seq"], problem) for row in quarantined for problem in row.pop("problems")
    ]
    assert sorted(saved_problems) == sorted(row[:2] for row in problems)
    assert_same_rows(valid + quarantined, read_input(odd_dir, "nest_visits"))


def test_saved_indexes_and_scales_decode_model_inputs(spark, odd_dir, tmp_path):
    inputs = brood_model_inputs(spark, odd_dir, tmp_path).collect()
    sites, scales = (
        pq.read_table(tmp_path / "brood_model" / name).to_pylist()
        for name in ("site_index", "scales")
    )
    site_by_index = {row["site_index"]: row["site"] for row in sites}
    (scale,) = (row for row in scales if row["variable"] == "exposure")
    decoded = {
        row.nest: (
            site_by_index[row.site_index],
            round(scale["mean"] + scale["deviation"] * row.z_exposure),
        )
        for row in inputs
    }
    assert decoded == {
        row["nest"]: (row["site"], row["exposure"])
        for row in run_reference_sql_rows("brood_proportions", odd_dir)
    }


@pytest.mark.usefixtures("spark")
def test_cli_passes_settings_and_writes_reports(sample_dir, tmp_path, capsys):
    main(
        [
            "fledge_threshold_sweep",
            sample_dir,
            "--output",
            str(tmp_path),
            "--fledging-days",
            "KILL=25",
            "--show",
            "1",
        ]
    )
    assert "success_share" in capsys.readouterr().out
    assert {
        row["species"] for row in read_csv(tmp_path / "fledge_threshold_sweep")
    } == {"PIPL", "LETE", "KILL"}
    main(
        [
            "brood_proportions",
            sample_dir,
            "--output",
            str(tmp_path),
            "--first-year",
            "2026",
            "--keep-missing",
        ]
    )
    assert {
        (row["year"], row["lights"]) for row in read_csv(tmp_path / "brood_proportions")
    } == {("2026", "NA")}


@pytest.mark.parametrize(
    "arguments",
    [
        ["nothing", "x"],
        ["bad_nests", "x", "--nest", "1"],
        ["bad_nests", "x", "--fledging-days", "27"],
    ],
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments)


@pytest.mark.usefixtures("spark")
def test_cli_reports_missing_table_or_column(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["treatment_spells", str(tmp_path)])
    assert (
        "neither site_management.parquet nor site_management.csv"
        in capsys.readouterr().err
    )
    (tmp_path / "site_management.csv").write_text(
        "Site,Year,exterior_fence,entry_fence,interior_fence,lamps\n"
    )
    with pytest.raises(SystemExit):
        main(["treatment_spells", str(tmp_path)])
    assert capsys.readouterr().err == "clutchwork: site_management: no column lights\n"

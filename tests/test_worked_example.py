"""Test each error-prone rule on a small visit log against manually calculated results."""

import datetime
import math

import pytest
from pyspark.sql.functions import col, to_date

from clutchwork import Study
from clutchwork.dataset import StudyData
from clutchwork.functions.dates import parse_date
from clutchwork.operators import audit
from clutchwork.operators.broods import bounded_proportion, flag_proportion
from clutchwork.operators.visits import scope_visits
from clutchwork.plans.cleaning import clean_chick_exposure, clean_nest_exposure
from clutchwork.plans.preparation import visit_history
from clutchwork.sources.inline import create_inline_table
from clutchwork.study import CHICK, CLIMATE, FATE_FLAGS, NEST, TREATMENTS
from tests.support import assert_same_rows, read_csv, collect_rows, write_study

VISIT_LOG = [
    (1, "I-1", "PIPL", "Long Spit", "2021-05-10", "Active", None, None, None),
    (2, "I-1", "PIPL", "Long Spit", "2021-05-14", "Failed-Predation", None, None, None),
    (3, "I-1", "PIPL", "Long Spit", "2021-05-20", None, "Live Chicks", 4, None),
    (4, "I-1", "PIPL", "Long Spit", "2021-06-17", None, "Unknown Outcome", None, 3),
    (5, "O-2", "PIPL", "Old Pit", "2020-06-01", None, "Live Chicks", 2, None),
    (6, "O-2", "PIPL", "Old Pit", "2020-06-28", None, "Failed-Unknown", None, None),
    (7, "O-3", "LETE", "Old Pit", "2020-06-01", None, "Live Chicks", 2, None),
    (8, "O-3", "LETE", "Old Pit", "2020-06-22", None, "Failed-Predation", None, None),
    (9, "O-4", "LETE", "Old Pit", "2020-06-01", None, "Live Chicks", None, None),
    (10, "O-4", "LETE", "Old Pit", "2020-06-21", None, "Unknown Outcome", None, None),
    (11, "5", "LETE", "Old Pit", "2020-05-08", "Active", None, None, None),
    (12, "5", "LETE", "Old Pit", "2020-05-08", "Failed-Flooded", None, None, None),
    (13, "5", "LETE", "Old Pit", "2020-05-03", "Active", None, None, None),
    (14, "O-6", "PIPL", "Old Pit", "2026-05-01", "Failed-Weather", None, None, None),
    (15, "O-6", "PIPL", "Old Pit", "2026-05-04", "Active", None, None, None),
    (16, "O-7", "PIPL", "Old Pit", "2009-12-31", "Failed-Abandoned", None, None, None),
    (
        17,
        "O-8",
        "PIPL",
        "Elsewhere",
        "2020-06-01",
        "Failed-Abandoned",
        None,
        None,
        None,
    ),
    (18, "O-9", "LETE", "Old Pit", "2020-05-01", "Active", "", None, None),
    (19, "O-9", "LETE", "Old Pit", "2020-05-23", "Failed-Abandoned", "", None, None),
    (20, "I-10", "LETE", "Long Spit", "2021-07-01", None, "Fledged", 0, 2),
    (21, "I-11", "LETE", "Long Spit", "2021-07-01", None, "Live Chicks", None, None),
]
KNOWN_YEARS = [("Old Pit", 2020), ("Long Spit", 2021)]


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_study(
        tmp_path_factory.mktemp("example"),
        nest_visits=VISIT_LOG,
        study_sites=[("Old Pit",), ("Long Spit",)],
        site_management=[(*key, 1, 1, 1, 1) for key in KNOWN_YEARS],
        site_climate=[(*key, *[9.5] * len(CLIMATE)) for key in KNOWN_YEARS],
    )


def collect_exposure_and_fates(exposure_df):
    rows = collect_rows(exposure_df)
    return {
        row["seq"]: (row["exposure"], "".join(flag * row[flag] for flag in FATE_FLAGS))
        for row in rows
    }


def test_nest_fate_is_set_only_on_last_visit_and_chick_visits_imply_hatch(
    spark, example_dir
):
    assert collect_exposure_and_fates(StudyData(spark, example_dir).exposure(NEST)) == {
        **{1: (0, ""), 2: (4, "s")},
        **{13: (0, ""), 11: (5, ""), 12: (0, "f")},
        **{14: (0, ""), 15: (3, "")},
        **{18: (0, ""), 19: (22, "a")},
    }


def test_chick_exposure_resets_and_fledging_age_resolves_only_unknown_fates(
    spark, example_dir
):
    assert collect_exposure_and_fates(
        StudyData(spark, example_dir).exposure(CHICK)
    ) == {
        **{3: (0, ""), 4: (28, "s")},
        **{5: (0, ""), 6: (27, "u")},
        **{7: (0, ""), 8: (21, "p")},
        **{9: (0, ""), 10: (20, "u")},
        **{20: (0, "s"), 21: (0, "")},
    }


def test_fledging_age_overrides_any_status_in_brood_table(spark, example_dir):
    broods_df = StudyData(spark, example_dir).brood_table()
    assert sorted(
        broods_df.select(
            "nest", "exposure", "max_chicks", "proportion", "prop_flag"
        ).collect()
    ) == [
        ("I-1", 28, 4, 0.75, "Good"),
        ("I-10", 0, 0, 1.0, "Above 1"),
        ("O-3", 21, 2, 0.0, "Negative"),
        ("O-9", 22, None, 0.0, "Good"),
    ]


def test_blank_is_missing_excludes_broods_with_blank_chick_status(spark, example_dir):
    broods_df = StudyData(spark, example_dir, Study(blank_is_missing=True)).broods()
    assert {row.nest for row in broods_df.collect()} == {"I-1", "I-10", "O-3"}


@pytest.mark.parametrize("stand_in", [0, None])
def test_missing_covariates_use_configured_fill_value(spark, example_dir, stand_in):
    exposure_df = StudyData(
        spark, example_dir, Study(missing_covariate=stand_in)
    ).exposure(NEST)
    for row in exposure_df.collect():
        assert {row[name] for name in TREATMENTS + CLIMATE} == (
            {stand_in} if row.year == 2026 else {1, 9.5}
        )


def test_first_year_and_fledging_days_are_configurable(spark, example_dir):
    study = Study(first_year=2009, fledging_days={"PIPL": 26})
    fates = collect_exposure_and_fates(StudyData(spark, example_dir, study).exposure())
    assert (fates[16], fates[6], fates[10]) == ((0, "a"), (27, "s"), (20, "u"))


def test_scope_visits_accepts_site_list_and_date_typed_column(spark, example_dir):
    data = StudyData(spark, example_dir)
    typed_df = data.log.withColumn("visit_date", to_date("visit_date"))
    assert_same_rows(scope_visits(typed_df, ["Old Pit", "Long Spit"]), data.visits())


def test_cleaning_drops_censored_histories_and_writes_audit(
    spark, example_dir, tmp_path
):
    nests_df = clean_nest_exposure(spark, example_dir, tmp_path)
    chicks_df = clean_chick_exposure(spark, example_dir, tmp_path)
    assert {row.nest for row in nests_df.collect()} == {"I-1", "5", "O-9"}
    assert {row.nest for row in chicks_df.collect()} == {
        "I-1",
        "O-2",
        "O-3",
        "O-4",
        "I-10",
    }
    assert len(read_csv(tmp_path / "nest_exposure")) == 9
    assert len(read_csv(tmp_path / "clean_nest_exposure")) == 7
    assert [
        (row["last_fate"], row["prev_fate_sum"])
        for row in read_csv(tmp_path / "fate_audit")
    ] == [("1", "0")] * 3
    assert read_csv(tmp_path / "bad_nests") == []


def test_visit_history_is_sorted_chronologically(spark, example_dir):
    history = visit_history(spark, example_dir, nest="5").collect()
    assert [(row.visit_number, row.seq) for row in history] == [
        (1, 13),
        (2, 11),
        (3, 12),
    ]


def test_audit_detects_misplaced_fates(spark):
    # Synthetic fate flags, most of them intentionally invalid.
    flags_by_nest = {
        "sound": [0, 1],
        "single": [1],
        "early": [1, 0],
        "twice": [1, 1],
        "none": [0, 0],
        "double": [0, 2],
    }
    flags_by_nest |= {"lost last": [1, None], "lost earlier": [None, 1]}
    rows = [
        (nest, None, seq, flag, 0, 0, 0, 0, 0)
        for nest, flags in flags_by_nest.items()
        for seq, flag in enumerate(flags)
    ]
    schema = "nest string, visit_date date, seq long, s int, p int, a int, w int, f int, u int"
    df = create_inline_table(spark, rows, schema)
    audit_df = audit.fate_audit(df)
    assert {
        nest: (last_fate, prev_fate_sum)
        for nest, last_fate, prev_fate_sum in audit_df.collect()
    } == {
        "sound": (1, 0),
        "single": (1, 0),
        "early": (0, 1),
        "twice": (1, 1),
        "lost last": (None, 1),
        "lost earlier": (1, None),
    }
    assert [row.nest for row in audit.bad_nests(audit_df).collect()] == ["early"]
    assert {
        row.nest for row in audit.drop_censored(df).collect()
    } == flags_by_nest.keys() - {"none", "double"}


def test_proportion_handles_null_zero_and_negative_counts(spark):
    expected = {
        (1, 4): (0.25, "Good"),
        (3, 2): (1, "Above 1"),
        (2, 0): (1, "Above 1"),
        (0, 0): (0, "Good"),
        (-1, 0): (0, "Negative"),
        (None, 0): (0, "Negative"),
        (None, 2): (0, "Negative"),
        (2, None): (0, "Good"),
        (None, None): (0, "Good"),
        (None, -2): (1, "Above 1"),
        (-1, -2): (0.5, "Good"),
        (0, -2): (0, "Good"),
    }
    counts_df = create_inline_table(spark, expected, "max_fledged int, max_chicks int")
    rows = flag_proportion(bounded_proportion(counts_df)).collect()
    assert {tuple(row[:2]): tuple(row[2:]) for row in rows} == expected
    assert all(math.copysign(1, row.proportion) == 1 for row in rows)


def test_parse_date_matches_only_at_start_of_string(spark):
    valid_dates = [
        "2021-06-04",
        "2021/06/04",
        "2021-6-4",
        "2021-06-04 07:45",
        "2021/6/4T9",
        "2021-06-4x",
        "2021-06-04-05",
    ]
    invalid_dates = [
        None,
        "",
        "20210604",
        "2021-06",
        "6/4/2021",
        "2021-06/04",
        " 2021-06-04",
        "2021-06-041",
    ]
    invalid_dates += [
        "2021-02-29",
        "2021-00-10",
        "12021-06-04",
        "+021-06-04",
        "2021-6 -04",
        "２０２１-06-04",
    ]
    df = create_inline_table(
        spark, [(text,) for text in valid_dates + invalid_dates], "text string"
    )
    assert dict(df.select("text", parse_date(col("text"))).collect()) == {
        **dict.fromkeys(valid_dates, datetime.date(2021, 6, 4)),
        **dict.fromkeys(invalid_dates),
    }

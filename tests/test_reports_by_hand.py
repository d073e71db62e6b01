"""Test reports on a synthetic seven-nest study against manually calculated results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from math import log, sqrt

import pytest

from clutchwork.catalog import discover_jobs
from clutchwork.study import CLIMATE, FATE_FLAGS
from tests.support import assert_same_rows, write_study

PREDATION_STATUS = "Failed-Predation"
VISIT_LOG = [
    (1, "a1", "LETE", "A", "2020-06-01", "Active"),
    (2, "a1", "LETE", "A", "2020-06-05", PREDATION_STATUS),
    # Two records on the same day; the later one determines the fate.
    (3, "a2", "LETE", "A", "2020-06-01", "Active"),
    (4, "a2", "LETE", "A", "2020-06-05", "Active"),
    (5, "a2", "LETE", "A", "2020-06-05", PREDATION_STATUS),
    # Entered out of order.
    (6, "a3", "LETE", "A", "2020-06-07", PREDATION_STATUS),
    (7, "a3", "LETE", "A", "2020-06-05", "Active"),
    # Brood failed after reaching fledging age.
    (8, "I-h", "LETE", "A", "2021-06-01", "Active"),
    (9, "I-h", "LETE", "A", "2021-06-05", "Hatched"),
    (10, "I-h", "LETE", "A", "2021-06-08", None, "Live Chicks"),
    (11, "I-h", "LETE", "A", "2021-06-30", None, "Failed-Weather", 2, 1),
    # Null nest ID, inconsistent species, and a null-status visit after the fate was recorded.
    (12, None, None, "B", "2020-06-01", "Active"),
    (13, None, "PIPL", "B", "2020-06-03", "Failed-Flooded"),
    (14, None, "", "B", "2020-06-06", None),
    (15, "b1", "LETE", "B", "2021-06-01", "Active"),
    (16, "b1", "LETE", "B", "2021-06-06", PREDATION_STATUS),
    # First observed after hatching.
    (17, "b2", "PIPL", "B", "2021-06-11", None, "Live Chicks"),
    (18, "b2", "PIPL", "B", "2021-06-28", None, "Unknown Outcome"),
    # Outside the study scope.
    (19, "x", "LETE", "A", None, "Active"),
    (20, "x", "LETE", "A", "2009-06-01", "Active"),
    (21, "x", "LETE", None, "2020-06-01", "Active"),
]
LIGHTS = [
    ("A", 2020, 0),
    ("A", 2021, 1),
    ("A", 2022, 0),
    ("B", 2020, 0),
    ("B", 2021, 0),
]
RAIN = [("A", 2020, 10), ("A", 2021, 20), ("B", 2020, 30)]
# Each row is (nest, day of June 2020, exposure, fate flags).
ARCHIVE = [
    *[("sound", 1, 0, {}), ("sound", 5, 4, {"p": 1})],
    *[(None, 1, 0, {}), (None, 3, 2, {"w": 1}), (None, 3, 2, {})],
    *[("holed", 1, None, {"s": None}), ("holed", 2, 1, {"s": 1})],
]


def june_date(year, day):
    return date(year, 6, day)


# Expected output per report: a list of all rows, or a tuple of a SQL filter followed by the matching rows.
EXPECTED = {
    "stage_outcomes": [
        (
            "a1",
            "nest",
            "LETE",
            "A",
            2020,
            "outside",
            153,
            june_date(2020, 1),
            june_date(2020, 5),
            2,
            4,
            "predation",
            True,
        ),
        (
            "a2",
            "nest",
            "LETE",
            "A",
            2020,
            "outside",
            153,
            june_date(2020, 1),
            june_date(2020, 5),
            3,
            4,
            "predation",
            True,
        ),
        (
            "a3",
            "nest",
            "LETE",
            "A",
            2020,
            "outside",
            157,
            june_date(2020, 5),
            june_date(2020, 7),
            2,
            2,
            "predation",
            True,
        ),
        (
            "I-h",
            "nest",
            "LETE",
            "A",
            2021,
            "inside",
            152,
            june_date(2021, 1),
            june_date(2021, 5),
            2,
            4,
            "hatch",
            False,
        ),
        (
            "I-h",
            "chick",
            "LETE",
            "A",
            2021,
            "inside",
            159,
            june_date(2021, 8),
            june_date(2021, 30),
            2,
            22,
            "weather",
            True,
        ),
        (
            None,
            "nest",
            None,
            "B",
            2020,
            "outside",
            153,
            june_date(2020, 1),
            june_date(2020, 6),
            3,
            5,
            "censored",
            False,
        ),
        (
            "b1",
            "nest",
            "LETE",
            "B",
            2021,
            "outside",
            152,
            june_date(2021, 1),
            june_date(2021, 6),
            2,
            5,
            "predation",
            True,
        ),
        (
            "b2",
            "chick",
            "PIPL",
            "B",
            2021,
            "outside",
            162,
            june_date(2021, 11),
            june_date(2021, 28),
            2,
            17,
            "unknown",
            True,
        ),
    ],
    "site_year_fates": [
        ("nest", "A", 2020, 7, 3, 10, 0, 3, 0, 0, 0, 0),
        ("nest", "A", 2021, 2, 1, 4, 1, 0, 0, 0, 0, 0),
        ("nest", "B", 2020, 3, 1, 5, 0, 0, 0, 0, 0, 0),
        ("nest", "B", 2021, 2, 1, 5, 0, 1, 0, 0, 0, 0),
        ("chick", "A", 2021, 2, 1, 22, 0, 0, 0, 1, 0, 0),
        ("chick", "B", 2021, 2, 1, 17, 0, 0, 0, 0, 0, 1),
    ],
    "daily_survival_rates": (
        "stage = 'nest' AND rolled_up IN (3, 7)",
        ("nest", 3, "LETE", None, None, 5, 19, 4, 15 / 19, sqrt(15 * 4 / 19**3)),
        ("nest", 3, None, None, None, 1, 5, 0, 1.0, 0.0),
        ("nest", 7, None, None, None, 6, 24, 4, 20 / 24, sqrt(20 * 4 / 24**3)),
    ),
    "survival_curves": [
        ("nest", "LETE", 2, 5, 1, 0, 0.8),
        ("nest", "LETE", 4, 4, 2, 1, 0.4),
        ("nest", "LETE", 5, 1, 1, 0, 0.0),
        ("nest", None, 5, 1, 0, 1, 1.0),
        ("chick", "LETE", 22, 1, 1, 0, 0.0),
        ("chick", "PIPL", 17, 1, 1, 0, 0.0),
    ],
    "cumulative_incidence": [
        ("nest", "LETE", "predation", 2, 5, 1, 0.2),
        ("nest", "LETE", "predation", 4, 4, 2, 0.6),
        ("nest", "LETE", "hatch", 4, 4, 1, 0.2),
        ("nest", "LETE", "predation", 5, 1, 1, 0.8),
        ("chick", "LETE", "weather", 22, 1, 1, 1.0),
        ("chick", "PIPL", "unknown", 17, 1, 1, 1.0),
    ],
    "seasonal_hazard": (
        "stage = 'nest'",
        ("nest", "LETE", 22, 6, 0, 0, 0.0),
        ("nest", "LETE", 23, 13, 3, 3, 3 / 13),
        ("nest", "PIPL", 22, 1, 0, 0, 0.0),
        ("nest", "PIPL", 23, 1, 0, 0, 0.0),
        ("nest", "", 23, 3, 0, 0, 0.0),
    ),
    "status_transitions": [
        ("nest", "Active", "nest", PREDATION_STATUS, 4, 2.75, 4 / 7),
        ("nest", "Active", "nest", "Active", 1, 4.0, 1 / 7),
        ("nest", "Active", "nest", "Hatched", 1, 4.0, 1 / 7),
        ("nest", "Active", "nest", "Failed-Flooded", 1, 2.0, 1 / 7),
        ("nest", "Failed-Flooded", "nest", None, 1, 3.0, 1.0),
        ("nest", "Hatched", "chick", "Live Chicks", 1, 3.0, 1.0),
        ("chick", "Live Chicks", "chick", "Failed-Weather", 1, 22.0, 0.5),
        ("chick", "Live Chicks", "chick", "Unknown Outcome", 1, 17.0, 0.5),
    ],
    "impact_design": [
        ("lights", "A", 2020, 2021, "before"),
        ("lights", "A", 2021, 2021, "after"),
        ("lights", "A", 2022, 2021, "withdrawn"),
        ("lights", "B", 2020, None, "control"),
        ("lights", "B", 2021, None, "control"),
    ],
    "impact_contrast": [("lights", "A", 1, 1, 0.3, -0.2, -0.5)],
    "impact_event_study": [("lights", -1, 1, 0.3, None), ("lights", 0, 1, -0.2, None)],
    "treatment_spells": [("A", "lights", 2021, 2021, 1, 1, True)],
    "treatment_loss_rates": (
        "cause = 'predation'",
        ("nest", 0, 0, 0, 0, "predation", 20, 4, 0.2, 1.0),
        ("nest", 0, 0, 0, 1, "predation", 4, 0, 0.0, 0.0),
        ("chick", 0, 0, 0, 0, "predation", 17, 0, 0.0, None),
        ("chick", 0, 0, 0, 1, "predation", 22, 0, 0.0, None),
    ),
    "failure_episodes": [
        ("A", "predation", june_date(2020, 5), june_date(2020, 7), 3, 0)
    ],
    "peak_active_nests": [
        ("A", 2020, "LETE", 3, 3, june_date(2020, 5)),
        ("A", 2021, "LETE", 1, 1, june_date(2021, 1)),
        ("B", 2020, None, 1, 1, june_date(2020, 1)),
        ("B", 2021, "LETE", 1, 1, june_date(2021, 1)),
    ],
    "site_year_productivity": [
        ("A", 2020, "LETE", 3, 0, 0, 0, 0.0),
        ("A", 2021, "LETE", 1, 1, 1, 1, 1.0),
        ("B", 2020, None, 1, 0, 0, 0, 0.0),
        ("B", 2021, "LETE", 1, 0, 0, 0, 0.0),
    ],
    "nesting_phenology": [
        ("LETE", 2020, 3, 153.0, 153.0, 156.2, 0.0),
        ("LETE", 2021, 2, 152.0, 152.0, 152.0, -1.0),
        (None, 2020, 1, 153.0, 153.0, 153.0, 0.0),
    ],
    "visit_effort": [
        ("A", 2020, "outside", 7, 3, 3, 4.0, 4),
        ("A", 2021, "inside", 4, 4, 2, 13.0, 22),
        ("B", 2020, "outside", 3, 3, 2, 2.5, 3),
        ("B", 2021, "outside", 4, 4, 2, 11.0, 17),
    ],
    "abundance_panel": (
        "nests > 0 OR previous_nests > 0",
        ("A", 2020, "LETE", 3, 0, log(4), 0, 0, 0, 0),
        ("A", 2021, "LETE", 1, 3, log(0.5), 0, 0, 0, 1),
        ("A", 2022, "LETE", 0, 1, log(0.5), 0, 0, 0, 0),
        ("B", 2021, "LETE", 1, 0, log(2), 0, 0, 0, 0),
        ("B", 2022, "LETE", 0, 1, log(0.5), 0, 0, 0, 0),
        ("B", 2021, "PIPL", 1, 0, log(2), 0, 0, 0, 0),
        ("B", 2022, "PIPL", 0, 1, log(0.5), 0, 0, 0, 0),
    ),
    "survival_model_inputs": (
        "stage = 'chick'",
        (11, "chick", 1, 1, 1, 22, 4, *[sqrt(0.5)] * 8),
        (18, "chick", 2, 2, 1, 17, 6, *[-sqrt(0.5)] * 8),
    ),
    "covariate_gaps": (
        "covariate NOT IN ('exterior_fence', 'interior_fence')",
        ("A", 2020, "entry_fence", "no_value", 7),
        ("A", 2021, "entry_fence", "no_value", 4),
        ("B", 2020, "entry_fence", "no_value", 3),
        ("B", 2021, "entry_fence", "no_value", 4),
        *[("B", 2021, name, "no_row", 4) for name in CLIMATE],
    ),
    "covariate_summary": (
        "measure = 'exposure'",
        ("nest", "exposure", 0.0, 0.0, 1.0, 24 / 14, 3.75, 5.0, 14, 7),
        ("chick", "exposure", 0.0, 0.0, 8.5, 9.75, 18.25, 22.0, 4, 2),
    ),
    "covariate_correlations": (
        "variable_a = 'lights' AND variable_b IN ('ppt', 'tmax')",
        ("lights", "ppt", 12, 80 / sqrt(10_400 * 20)),
        ("lights", "tmax", 12, None),
    ),
    "hatch_gap_days": [
        ("I-h", "LETE", "A", 2021, june_date(2021, 5), june_date(2021, 8), 3, 26)
    ],
    "fledging_rule_conflicts": [("I-h", "weather", 22, True, 22)],
    "fledge_threshold_sweep": (
        "threshold IN (16, 17)",
        ("PIPL", 16, 1, 1, 1, 1, 1.0),
        ("PIPL", 17, 1, 1, 0, 0, 0.0),
        ("LETE", 16, 1, 0, 0, 0, 0.0),
        ("LETE", 17, 1, 0, 0, 0, 0.0),
    ),
    "status_code_audit": (
        "field = 'nest_status' AND (visits > 0 OR indicator = 'w')",
        ("nest_status", "Active", False, None, 10),
        ("nest_status", "Hatched", False, None, 1),
        ("nest_status", None, False, None, 5),
        ("nest_status", PREDATION_STATUS, True, "p", 4),
        ("nest_status", "Failed-Flooded", True, "f", 1),
        ("nest_status", "Failed-Weather", True, "w", 0),
    ),
    "scope_attrition": [
        (None, "no_date", 1, 1),
        (2009, "before_2010", 1, 1),
        (2020, "unlisted_site", 1, 1),
        (2020, "censored", 3, 1),
        (2020, "kept", 7, 3),
        (2021, "kept", 8, 3),
    ],
    "same_day_visits": [("a2", june_date(2020, 5), 2, 2, 4, 5, PREDATION_STATUS, None)],
    "nest_identity_conflicts": [
        (None, 2, 1, 1, 3, june_date(2020, 1), june_date(2020, 6), 3)
    ],
    "history_anomalies": [
        (7, "late_entry", "a3", "nest", june_date(2020, 5)),
        (14, "after_fate", None, "nest", june_date(2020, 6)),
    ],
    "archive_interval_check": [
        (5, "nest", None, june_date(2020, 3), 2, 0, 2020, 2020, 155, 155),
        (6, "nest", "holed", june_date(2020, 1), None, 0, 2020, 2020, 153, 153),
    ],
    "bad_nest_histories": [
        (3, None, None, "A", june_date(2020, 1), 0, 1, 0, False),
        (4, None, None, "A", june_date(2020, 3), 2, 2, 1, False),
        (5, None, None, "A", june_date(2020, 3), 2, 3, 0, True),
    ],
    "audit_summary": [
        ("last_fate", 0.0, 0.5, 1.0, 2 / 3, 1.0, 1.0, 3, 0),
        ("prev_fate_sum", 0.0, 0.25, 0.5, 0.5, 0.75, 1.0, 2, 1),
    ],
    "archive_summary": (
        "measure = 'exposure'",
        ("exposure", 0.0, 0.25, 1.5, 1.5, 2.0, 4.0, 6, 1, 2),
    ),
}


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    """Run all reports concurrently, since a single job cannot saturate the cores on data this small."""
    archive_rows = [
        dict(seq=seq, stage="nest", nest=nest, site="A", year=2020, exposure=exposure)
        | dict(
            visit_date=june_date(2020, day),
            julian_day=152 + day,
            **dict.fromkeys(FATE_FLAGS, 0) | fate_flags,
        )
        for seq, (nest, day, exposure, fate_flags) in enumerate(ARCHIVE, 1)
    ]
    data_dir = write_study(
        tmp_path_factory.mktemp("by_hand"),
        nest_visits=VISIT_LOG,
        study_sites=[("A",), ("B",)],
        site_management=[
            (site, year, None, None, None, lights) for site, year, lights in LIGHTS
        ],
        site_climate=[(*rain, 1, 1, 1, 1, 1, 1) for rain in RAIN],
        exposure_archive=archive_rows,
    )

    def run_report(name):
        condition = EXPECTED[name][0] if isinstance(EXPECTED[name], tuple) else "true"
        return discover_jobs()[name](spark, data_dir).filter(condition).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(run_report, name) for name in EXPECTED}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(reports, name):
    report = reports[name].result()
    expected_rows = [
        dict(zip(report.column_names, row, strict=True))
        for row in EXPECTED[name]
        if not isinstance(row, str)
    ]
    assert_same_rows(report, expected_rows)

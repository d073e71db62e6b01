"""The census jobs recover simulated detection probabilities and abundance, and match a brute-force calculation."""

import datetime
import math

import numpy as np
import pytest

from clutchwork.models.census import census_abundance, census_detection
from clutchwork.operators.census import estimate_abundance
from tests.support import collect_rows, run_reference_sql_rows, write_study

DETECTION_PROBABILITIES = {
    ("LETE", "inside"): 0.8,
    ("LETE", "outside"): 0.55,
    ("PIPL", "inside"): 0.7,
    ("PIPL", "outside"): 0.45,
}


@pytest.fixture(scope="module")
def simulated(tmp_path_factory):
    """Simulate a census and return its data directory and true nest totals.

    One colony has thousands of nests, and some years have no census.
    """
    rng = np.random.default_rng(5)
    counts = []
    true_totals = {}
    sites = [f"site {i}" for i in range(120)]
    for site in sites:
        for species in ("LETE", "PIPL"):
            log_baseline = 8 if site == sites[0] else rng.normal(1.2, 0.9)
            drift = 0
            for year in range(2012, 2024):
                drift = 0.6 * drift + rng.normal(0, 0.3)
                num_nests = int(rng.poisson(math.exp(log_baseline + drift)))
                for technique in rng.choice(
                    ["inside", "outside"], rng.integers(0, 7)
                ).tolist():
                    nests_seen = int(
                        rng.binomial(
                            num_nests, DETECTION_PROBABILITIES[species, technique]
                        )
                    )
                    counts.append(
                        (
                            len(counts),
                            site,
                            datetime.date(year, 7, 10),
                            technique,
                            species,
                            nests_seen,
                        )
                    )
                    true_totals[site, year, species] = num_nests
    data_dir = tmp_path_factory.mktemp("census")
    return (
        write_study(
            data_dir,
            nest_counts=counts + counts[::20],
            study_sites=[(site,) for site in sites],
        ),
        true_totals,
    )


def test_detection_matches_manual_calculation(spark, tmp_path):
    survey_date = datetime.date(2020, 7, 10)
    valid_rows = [
        (1, "A", survey_date, None, "LETE", 8),
        (2, "A", survey_date, "outside", " lete", 10),
    ]
    valid_rows += [(3, "A", survey_date, "inside", "KILL", 0)]
    excluded_rows = [
        (4, "A", survey_date, None, "LETE", -9),
        (5, "A", None, None, "LETE", 3),
        (6, "B", survey_date, None, "LETE", 3),
    ]
    excluded_rows += [
        (7, "A", survey_date, None, None, 3),
        (8, "A", survey_date, None, "LETE", None),
        valid_rows[0],
    ]
    rates_df = census_detection(
        spark,
        write_study(
            tmp_path, nest_counts=valid_rows + excluded_rows, study_sites=[("A",)]
        ),
    )
    # Counts of 8 and 10 have variance 2 and mean 9, so the miss rate including the prior is 2.5 / 10.
    assert sorted(row[:5] for row in rates_df.collect()) == [
        ("LETE", "outside", 2, 2, 0.75),
        ("other species", "inside", 1, 0, 0.5),
    ]


def test_clamped_detection_is_flagged_in_detection_and_abundance(spark, tmp_path):
    species_counts = [("LETE", 0), ("LETE", 90), ("PIPL", 8), ("PIPL", 10)]
    counts = [
        (count_id, "A", datetime.date(2020, 7, 10), None, *count)
        for count_id, count in enumerate(species_counts)
    ]
    data_dir = write_study(tmp_path, nest_counts=counts, study_sites=[("A",)])
    rates_df = census_detection(spark, data_dir).select(
        "species_group", "detection", "clamped"
    )
    assert sorted(rates_df.collect()) == [("LETE", 0.05, True), ("PIPL", 0.75, False)]
    flags_df = census_abundance(spark, data_dir).select("species", "detection_clamped")
    assert sorted(flags_df.collect()) == [("LETE", True), ("PIPL", False)]


def test_recovers_simulated_detection_probabilities(spark, simulated):
    rates = {
        (row.species_group, row.technique): row
        for row in census_detection(spark, simulated[0]).collect()
    }
    assert rates.keys() == DETECTION_PROBABILITIES.keys()
    for key, detection_prob in DETECTION_PROBABILITIES.items():
        assert (
            abs(rates[key].detection - detection_prob)
            < 3 * rates[key].standard_error
            < 0.1
        )


def test_recovers_simulated_abundance(spark, simulated):
    data_dir, true_totals = simulated
    rows = {
        (row["site"], row["year"], row["species"]): row
        for row in collect_rows(census_abundance(spark, data_dir))
    }
    assert rows.keys() == true_totals.keys()
    assert (
        np.mean(
            [
                rows[key]["lower"] <= num_nests <= rows[key]["upper"]
                for key, num_nests in true_totals.items()
            ]
        )
        >= 0.95
    )

    small_colony_keys = [
        key for key, num_nests in true_totals.items() if num_nests < 500
    ]
    expected = np.array([true_totals[key] for key in small_colony_keys])
    estimated, max_counts = (
        np.array([rows[key][name] for key in small_colony_keys])
        for name in ("abundance", "most_seen")
    )
    assert estimated.sum() == pytest.approx(expected.sum(), rel=0.05)
    assert (
        np.mean((estimated - expected) ** 2) < np.mean((max_counts - expected) ** 2) / 2
    )
    assert sum(row["abundance"] for row in rows.values()) == pytest.approx(
        sum(true_totals.values()), rel=0.05
    )


@pytest.mark.parametrize(
    "counts", [[0], [0, 0, 1], [3, 3, 5], [30_000, 30_150, 29_900], [400_000]]
)
def test_abundance_matches_brute_force_posterior(spark, counts):
    detection_prob = 0.6
    initial_estimate = max(sum(counts) / len(counts) / 0.6, 1.0)
    shape, rate = 2.0, 2 / initial_estimate

    def log_weight(total: int) -> float:
        log_permutations = sum(
            math.lgamma(total + 1) - math.lgamma(total - count + 1) for count in counts
        )
        log_prior = (
            math.lgamma(total + shape)
            - math.lgamma(total + 1)
            - total * math.log1p(rate)
        )
        return (
            log_permutations
            + len(counts) * total * math.log(1 - detection_prob)
            + log_prior
        )

    totals = np.arange(max(counts), 3 * max(counts) + 200)
    log_weights = np.array([log_weight(total) for total in totals])
    weights = np.exp(log_weights - log_weights.max())
    weights /= weights.sum()
    lower, upper = totals[np.searchsorted(np.cumsum(weights), [0.025, 0.975])]

    key = {"site": "A", "year": 2020, "species": "LETE"}
    counts_df = spark.createDataFrame(
        [
            {**key, "nests_seen": count, "searches": 1, "detection": detection_prob}
            for count in counts
        ]
    )
    prior = {
        **key,
        "most_seen": max(counts),
        "detection": detection_prob,
        "shape": shape,
        "rate": rate,
        "guess": initial_estimate,
    }
    result = estimate_abundance(counts_df, spark.createDataFrame([prior])).first()
    assert result.abundance == pytest.approx(weights @ totals, abs=1e-3)
    assert (result.lower, result.upper) == (lower, upper)


def test_abundance_handles_edge_case_counts(crowded_spark, odd_dir):
    rows = collect_rows(census_abundance(crowded_spark, odd_dir))
    assert sum(row["searches"] for row in rows) == sum(
        row["searches"] for row in run_reference_sql_rows("census_detection", odd_dir)
    )
    assert {row["species"] for row in rows} == {"KILL", "LETE", "PIPL"}
    assert all(
        row["most_seen"] <= row["lower"] <= round(row["abundance"]) <= row["upper"]
        for row in rows
    )

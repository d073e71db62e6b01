"""Check reports that cannot be expressed in plain SQL against brute-force reference implementations."""

import math
from collections import defaultdict
from fractions import Fraction
from itertools import product
from random import Random

import numpy as np
import pandas as pd
import pytest

from clutchwork.operators.distributions import (
    ValueCounts,
    choose_bin_width,
    build_histogram,
)
from clutchwork.operators.nearest import find_nearest_neighbours
from clutchwork.operators.resampling import sign_flip_test
from clutchwork.operators.spelling import find_closest_spelling
from clutchwork.plans.covariates import climate_components
from clutchwork.plans.impact import impact_permutation_test, matched_control_sites
from clutchwork.plans.monitoring import approx_distinct_nests
from clutchwork.plans.steps import brood_size_histogram
from clutchwork.plans.survival import (
    approx_exposure_quantiles,
    bootstrap_survival_intervals,
    site_daily_survival_fit,
)
from clutchwork.sources.inline import create_inline_table
from clutchwork.study import CLIMATE
from tests.support import (
    assert_same_rows,
    read_csv,
    read_csv,
    read_input,
    collect_rows,
    run_reference_sql_rows,
    write_study,
)


def group_rows(rows, *key_cols):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_cols)].append(row)
    return groups


@pytest.mark.parametrize(
    "size, span, width",
    [
        (1, 0, "1"),
        (16, 7, "1"),
        (16, 8, "2"),
        (16, 14, "2"),
        (16, 35, "5"),
        (16, 36, "10"),
        (17, 1, "0.2"),
        (512, 1, "0.1"),
    ],
)
def test_automatic_bin_width_changes_exactly_at_thresholds(size, span, width):
    assert choose_bin_width(ValueCounts(None, size, 3.0, 3.0 + span)) == Fraction(width)


def test_histogram_bins_are_right_closed_and_may_be_empty(spark):
    days_df = create_inline_table(
        spark, [(day,) for day in (0, 0, 0, 0, 21, 22, 28, None)], "days int"
    )
    assert [
        row["count"]
        for row in sorted(
            build_histogram(days_df, "days", [0, 7, 14, 21, 28]).collect()
        )
    ] == [4, 0, 1, 2]
    narrow_bins = sorted(
        build_histogram(days_df.where("days between 21 and 22"), "days").collect()
    )
    assert narrow_bins == [(1, 21.0, 21.5, 1), (2, 21.5, 22.0, 1)]
    with pytest.raises(ValueError, match="do not span"):
        build_histogram(days_df, "days", [0, 7])


def test_brood_size_histogram_counts_all_non_null_sizes(spark, odd_dir):
    sizes = [
        row["max_chicks"]
        for row in run_reference_sql_rows("brood_proportions", odd_dir)
        if row["max_chicks"] is not None
    ]
    bins = brood_size_histogram(spark, odd_dir).collect()
    for bin_number, lower, upper, count in bins:
        assert count == sum(
            lower < size <= upper or (bin_number == 1 and size == lower)
            for size in sizes
        )
    assert sum(row["count"] for row in bins) == len(sizes)


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_closest_spelling_matches_brute_force(spark):
    rng = Random(5)
    names, candidates = (
        {"".join(rng.choices("abAÉé🐣 :1", k=rng.randint(0, 5))) for _ in range(size)}
        for size in (700, 90)
    )
    expected = []
    for name in names:
        distance, best = min(
            (edit_distance(name.strip().lower(), other.strip().lower()), other)
            for other in candidates
        )
        expected += [{"site": name, "suggestion": best, "distance": distance}] * (
            distance <= 1
        )
    dfs = (
        create_inline_table(spark, [(name,) for name in side], "site string")
        for side in (names, candidates)
    )
    assert_same_rows(find_closest_spelling(*dfs, "site"), expected)


def test_nearest_neighbours_match_brute_force(crowded_spark):
    rng = Random(6)

    def generate_points(prefix, size, groups):
        std_devs = rng.choices([0, 1e-7, 1, 40], k=size)
        return [
            (
                rng.choice(groups),
                f"{prefix}{i}",
                rng.gauss(2, std_dev),
                rng.gauss(-1, std_dev),
            )
            for i, std_dev in enumerate(std_devs)
        ]

    points = generate_points("p", 200, "abc")
    candidates = generate_points("c", 300, "aaab")
    schema = "kind string, id string, x double, y double"
    dfs = (
        create_inline_table(crowded_spark, rows, schema)
        for rows in (points, candidates)
    )
    matches = {
        row.id: row
        for row in find_nearest_neighbours(*dfs, "kind", "id", fan_out=6).collect()
    }
    for kind, point_id, *coords in points:
        distances = {
            other_id: math.dist(coords, other_coords)
            for other_kind, other_id, *other_coords in candidates
            if other_kind == kind
        }
        assert (point_id in matches) == bool(distances)
        if distances:
            min_distance = pytest.approx(min(distances.values()), rel=1e-12, abs=0)
            assert (
                matches[point_id].distance == min_distance
                and distances[matches[point_id].neighbour] == min_distance
            )


def test_treated_sites_are_matched_to_nearest_control_by_climate(spark, odd_dir):
    study_sites = [row["site"] for row in read_input(odd_dir, "study_sites")]
    climate = (
        pd.DataFrame(read_input(odd_dir, "site_climate"))
        .set_index("site")[["ppt", "tmean"]]
        .loc[study_sites]
    )
    site_means = climate[np.isfinite(climate).all(axis=1)].groupby("site").mean()
    site_means /= site_means.std()
    control_flags = {
        (row["treatment"], row["site"]): row["period"] == "control"
        for row in run_reference_sql_rows("impact_design", odd_dir)
    }
    pairs = matched_control_sites(spark, odd_dir).collect()
    assert sorted(pair[:2] for pair in pairs) == sorted(
        key for key, is_control in control_flags.items() if not is_control
    )
    for treatment, site, control_site, distance in pairs:
        controls = [
            other for other in study_sites if control_flags.get((treatment, other))
        ]
        best = min(
            (
                (math.dist(site_means.loc[site], site_means.loc[other]), other)
                for other in controls
            ),
            default=(None, None),
        )
        assert (distance, control_site) == (pytest.approx(best[0]), best[1])


def test_matching_ignores_zero_variance_climate_column(spark, tmp_path):
    tmean_by_site = {"treated": 50.0, "like": 51.0, "unlike": 55.0}
    data_dir = write_study(
        tmp_path,
        study_sites=[(site,) for site in tmean_by_site],
        site_management=[
            {"site": site, "year": 2020, "lights": int(site == "treated")}
            for site in tmean_by_site
        ],
        site_climate=[
            {"site": site, "year": 2020 + year_offset, "ppt": 0.1, "tmean": tmean}
            for site, tmean in tmean_by_site.items()
            for year_offset in range(len(site))
        ],
    )
    distance = pytest.approx(1 / np.std(list(tmean_by_site.values()), ddof=1))
    assert matched_control_sites(spark, data_dir).collect() == [
        ("lights", "treated", "like", distance)
    ]


def exact_p_value(effects):
    means = np.abs(
        np.array(list(product([-1, 1], repeat=len(effects)))) @ effects / len(effects)
    )
    return np.mean(means >= abs(np.mean(effects)) - 1e-12)


def test_sign_flip_approximates_exact_p_value_and_is_deterministic(spark):
    rng = Random(7)
    groups = {
        "one": [0.4],
        "zeros": [0.0] * 4,
        "ties": [0.1, 0.1, -0.1, 0.2],
        "clear": [1.0 + i for i in range(15)],
    }
    groups["mixed"] = [rng.gauss(0.3, 1) for _ in range(14)]
    rows = [
        (group, f"site {i}", effect)
        for group, effects in groups.items()
        for i, effect in enumerate(effects)
    ]
    df = create_inline_table(spark, rows, "kind string, site string, effect double")
    result_df = sign_flip_test(df, "kind", "site", "effect")
    for kind, _, _, p_value in result_df.collect():
        assert 0 < p_value <= 1 and p_value == pytest.approx(
            exact_p_value(groups[kind]), abs=0.015
        )
    assert_same_rows(
        sign_flip_test(df.repartition(5), "kind", "site", "effect"), result_df
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_permutation_test_includes_all_treated_sites(request, spark, data):
    data_dir = request.getfixturevalue(data)
    contrasts = group_rows(
        run_reference_sql_rows("impact_contrast", data_dir), "treatment"
    )
    results = impact_permutation_test(spark, data_dir).collect()
    assert len(results) == len(contrasts) > 0
    for treatment, site_count, mean_effect, p_value in results:
        effects = [row["effect"] for row in contrasts[treatment,]]
        assert (site_count, mean_effect) == (
            len(effects),
            pytest.approx(np.mean(effects)),
        )
        assert p_value == pytest.approx(exact_p_value(effects), abs=0.015)


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_bootstrap_matches_row_level_resampling(request, spark, crowded_spark, data):
    data_dir = request.getfixturevalue(data)
    groups = group_rows(
        (
            row
            for row in run_reference_sql_rows("stage_outcomes", data_dir)
            if row["exposure"] > 0
        ),
        "stage",
        "species",
    )
    estimates = collect_rows(bootstrap_survival_intervals(spark, data_dir))
    assert len(estimates) == len(groups) and any(
        row["lower_bound"] for row in estimates
    )
    for row in estimates:
        days, failed = np.array(
            [
                (history["exposure"], history["failed"])
                for history in groups[row["stage"], row["species"]]
            ]
        ).T
        assert (row["histories"], row["losses"]) == (len(days), failed.sum())
        assert row["daily_survival"] == pytest.approx(1 - failed.sum() / days.sum())
        expected_bounds = [None, None]
        if len(days) >= 100 and failed.sum() >= 10:
            indices = np.random.default_rng(0).integers(
                len(days), size=(20_000, len(days))
            )
            bounds = np.quantile(
                1 - failed[indices].sum(axis=1) / days[indices].sum(axis=1),
                [0.025, 0.975],
            )
            expected_bounds = pytest.approx(list(bounds), abs=np.ptp(bounds) / 10)
        assert [row["lower_bound"], row["upper_bound"]] == expected_bounds
    assert_same_rows(
        bootstrap_survival_intervals(crowded_spark, data_dir), estimates, tolerance=0
    )


def test_approx_distinct_nests_are_within_tolerance_at_every_grouping_level(
    spark, odd_dir
):
    visits = run_reference_sql_rows("scoped_visits", odd_dir)
    levels = {
        "site_year": ["site", "year"],
        "site": ["site"],
        "year": ["year"],
        "all": [],
    }
    groups = {
        (level, *key): rows
        for level, key_cols in levels.items()
        for key, rows in group_rows(visits, *key_cols).items()
    }
    estimates = approx_distinct_nests(spark, odd_dir).collect()
    assert len(estimates) == len(groups)
    for *key, visit_count, nest_count in estimates:
        rows = groups[tuple(part for part in key if part is not None)]
        assert visit_count == len(rows)
        assert nest_count == pytest.approx(
            len({row["nest"] for row in rows} - {None}), rel=0.04
        )


def test_exposure_quantiles_are_within_one_percent_rank_error(spark, odd_dir):
    groups = group_rows(
        run_reference_sql_rows("stage_outcomes", odd_dir), "stage", "species", "outcome"
    )
    quantiles = approx_exposure_quantiles(spark, odd_dir).collect()
    assert len(quantiles) == 5 * len(groups)
    for *key, percent, histories, days in quantiles:
        exposures = np.array([row["exposure"] for row in groups[tuple(key)]])
        assert histories == len(exposures) and days in exposures
        assert (
            100 * np.mean(exposures < days) <= percent + 1
            and 100 * np.mean(exposures <= days) >= percent - 1
        )


def test_fitted_daily_survival_maximises_likelihood_over_grid(spark, odd_dir):
    groups = group_rows(
        (
            row
            for row in run_reference_sql_rows("visit_intervals", odd_dir)
            if row["exposure"] > 0
        ),
        "stage",
        "site",
    )
    fits = site_daily_survival_fit(spark, odd_dir).collect()
    assert len(fits) == len(groups)
    for stage, site, intervals, losses, survival in fits:
        rows = groups[stage, site]
        grid = np.array(
            [survival, survival - 1e-6, survival + 1e-6, *np.linspace(0.5, 0.9999, 500)]
        )
        log_likelihood = sum(
            (
                np.log1p(-(grid ** row["exposure"]))
                if row["failed"]
                else row["exposure"] * np.log(grid)
            )
            for row in rows
        )
        assert (intervals, losses, log_likelihood.argmax()) == (
            len(rows),
            sum(row["failed"] for row in rows),
            0,
        )


def test_daily_survival_is_exactly_one_or_zero_when_all_survive_or_all_fail(
    spark, tmp_path
):
    status_by_site = {"safe": "Active", "doomed": "Failed-Flooded"}
    visits = [
        (site, "LETE", site, f"2021-06-0{day}", status)
        for site, status in status_by_site.items()
        for day in (1, 4)
    ]
    visit_log = [(seq, *visit) for seq, visit in enumerate(visits)]
    fits_df = site_daily_survival_fit(
        spark,
        write_study(
            tmp_path, nest_visits=visit_log, study_sites=[("safe",), ("doomed",)]
        ),
    )
    assert {row.site: row.daily_survival for row in fits_df.collect()} == {
        "safe": 1.0,
        "doomed": 0.0,
    }


def test_climate_components_match_svd(spark, odd_dir, tmp_path):
    original = read_input(odd_dir, "site_climate")
    rows = [
        row | {"dew": 0.1, "tmin": row["tmin"] and row["tmin"] + 1e6}
        for row in original
    ]
    climate = pd.DataFrame(rows).set_index(["site", "year"])[list(CLIMATE)]
    features = climate[np.isfinite(climate).all(axis=1)].drop(columns="dew")
    standardised = (features - features.mean()) / features.std()
    _, singular_values, components = np.linalg.svd(standardised)
    pc1_loadings, pc2_loadings = (
        loadings * np.sign(loadings[np.abs(loadings).argmax()])
        for loadings in components[:2]
    )
    expected = pd.DataFrame(
        {"pc1": standardised @ pc1_loadings, "pc2": standardised @ pc2_loadings}
    ).reset_index()
    scores_df = climate_components(
        spark, write_study(tmp_path, site_climate=rows), tmp_path
    )
    assert_same_rows(scores_df, expected.to_dict("records"), tolerance=1e-7)
    saved = read_csv(tmp_path / "climate_loadings")
    assert len(saved) == 14
    assert float(saved[0]["variance_share"]) == pytest.approx(
        singular_values[0] ** 2 / (singular_values @ singular_values)
    )


def test_bootstrap_reports_non_convergence_at_max_resamples(
    spark, sample_dir, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr("clutchwork.operators.resampling._BLUR_OF_BOUNDS", 0)
    monkeypatch.setattr("clutchwork.operators.resampling._MAX_RESAMPLES", 1)
    bootstrap_survival_intervals(spark, sample_dir, tmp_path)
    saved = read_csv(tmp_path / "bootstrap_survival_intervals")
    assert {row["converged"] for row in saved if row["lower_bound"] != "NA"} == {
        "false"
    }
    assert "had not converged" in caplog.text

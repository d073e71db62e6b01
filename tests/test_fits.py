"""Check that fitted coefficients maximise their objective, using per-observation reference likelihoods."""

import math

import numpy as np
import pandas as pd
import pytest

from clutchwork.models import fits, likelihoods
from clutchwork.models.cells import Cells, held_cells
from clutchwork.models.model_check import fate_model_check
from clutchwork.models.newton import maximise
from clutchwork.models.predation import site_shrunk_predation, site_year_effects
from clutchwork.models.selection import CANDIDATE_TERMS, fate_model_selection
from clutchwork.study import CLIMATE, LOSS_FLAGS
from tests.support import assert_same_rows, read_csv, run_reference_sql, write_study

log_gamma = np.vectorize(math.lgamma)


def observations(name, data_dir):
    df = (
        run_reference_sql(name, data_dir)
        .to_pandas()
        .assign(intercept=1, plover=lambda rows: rows.species == "PIPL")
    )
    if "julian_day" in df:
        df = df.assign(
            season=(df.julian_day - 170) / 30, inside=df.technique == "inside"
        )
    return df


def linear_predictor(rows, coefficients):
    return (
        rows[list(coefficients.term)].to_numpy(float) @ coefficients.estimate.to_numpy()
    )


def assert_is_maximum(fit, log_likelihood, output_dir):
    """Assert that the estimates give the reported objective, are a local maximum, and were saved as converged."""

    def objective(delta):
        estimates = fit.estimate + delta
        return (
            log_likelihood(fit.assign(estimate=estimates)).sum()
            - (estimates**2).sum() / 2
        )

    assert list(fit.objective.unique()) == [pytest.approx(objective(0), rel=1e-9)]
    for perturbation in 1e-4 * np.eye(len(fit)):
        assert objective(perturbation) < objective(0) > objective(-perturbation)
    assert {row["converged"] for row in read_csv(output_dir / "convergence")} == {
        "true"
    }
    assert set(fit.estimate) <= {
        float(row["estimate"]) for row in read_csv(output_dir / "coefficients")
    }


def test_logistic_exposure(crowded_spark, odd_dir, tmp_path):
    result = fits.logistic_exposure_fit(crowded_spark, odd_dir, tmp_path).toPandas()
    for stage, rows in (
        observations("clean_staged_exposure", odd_dir)
        .query("exposure > 0")
        .groupby("stage")
    ):

        def log_likelihood(fit, rows=rows):
            survival_prob = (1 + np.exp(-linear_predictor(rows, fit))) ** -rows.exposure
            return np.log(
                np.where(
                    rows[list(LOSS_FLAGS)].any(axis=1), 1 - survival_prob, survival_prob
                )
            )

        fit = result[result.stage == stage]
        assert list(fit.intervals) == [len(rows)] * 8
        assert_is_maximum(fit, log_likelihood, tmp_path / "logistic_exposure_fit")


def test_competing_risks(spark, odd_dir, tmp_path):
    result = fits.multinomial_fate_fit(spark, odd_dir, tmp_path).toPandas()
    intervals = observations("clean_staged_exposure", odd_dir).query(
        "exposure > 0 and ppt != 0 and tmax != 0"
    )
    for stage, rows in intervals.eval(
        "rain = (ppt - 25) / 10\nheat = (tmax - 65) / 5"
    ).groupby("stage"):

        def log_likelihood(fit, rows=rows):
            odds = {
                cause: np.exp(linear_predictor(rows, terms))
                for cause, terms in fit.groupby("cause")
            }
            daily_survival = 1 / (1 + sum(odds.values()))
            risk = sum(rows[cause] * odds[cause] * daily_survival for cause in odds)
            return np.log(
                np.where(
                    risk > 0,
                    risk * (1 - daily_survival**rows.exposure) / (1 - daily_survival),
                    daily_survival**rows.exposure,
                )
            )

        fit = result[result.stage == stage]
        assert list(fit.intervals) == [len(rows)] * 45
        assert_is_maximum(fit, log_likelihood, tmp_path / "multinomial_fate_fit")


def held_out_loss(rows, terms):
    """Return the cross-validated log loss, fitting each fold separately with BFGS and complex-step gradients."""
    design, loss_flags, days = (
        rows[columns].to_numpy(float)
        for columns in (list(terms), list(LOSS_FLAGS), "exposure")
    )

    def log_likelihoods(predictors):
        odds = np.exp(predictors)
        daily_survival = 1 / (1 + odds.sum(axis=-1))
        risk = (
            (loss_flags * odds).sum(axis=-1)
            * daily_survival
            * (1 - daily_survival**days)
            / (1 - daily_survival)
        )
        return np.where(
            loss_flags.any(axis=1),
            np.log(risk + ~loss_flags.any(axis=1)),
            days * np.log(daily_survival),
        )

    def objective(params, train_mask):
        perturbed = (
            log_likelihoods(
                design @ params.reshape(5, -1).T + 1e-20j * np.eye(5)[:, None]
            )
            * train_mask
        )
        return (
            perturbed[0].real.sum() - params @ params / 2,
            (1e20 * perturbed.imag @ design).ravel() - params,
        )

    total_loss = 0
    inv_hessian = np.eye(5 * len(terms)) / 100
    params = np.tile(np.where(np.array(terms) == "intercept", -4.0, 0), 5)
    for train_mask in (rows.year.to_numpy() % 5 != fold for fold in range(5)):
        value, gradient = objective(params, train_mask)
        while np.abs(gradient).max() > 1e-5:
            step = inv_hessian @ gradient
            while (
                not (trial := objective(params + step, train_mask))[0] >= value - 1e-9
            ):
                step /= 2
            projection = np.eye(len(params)) - np.outer(
                step, grad_diff := gradient - trial[1]
            ) / (step @ grad_diff)
            inv_hessian = projection @ inv_hessian @ projection.T + np.outer(
                step, step
            ) / (step @ grad_diff)
            params, (value, gradient) = params + step, trial
        total_loss -= log_likelihoods(design @ params.reshape(5, -1).T)[
            ~train_mask
        ].sum()
    return total_loss / len(rows)


def test_model_selection_matches_sequential_cross_validation(
    crowded_spark, odd_dir, tmp_path
):
    result = fate_model_selection(crowded_spark, odd_dir, tmp_path).toPandas()
    intervals = observations("clean_staged_exposure", odd_dir).query("exposure > 0")
    climate_cols = list(CLIMATE)
    has_climate = (
        np.isfinite(intervals[climate_cols]) & (intervals[climate_cols] != 0)
    ).all(axis=1)
    for stage, rows in intervals[has_climate].groupby("stage"):
        rows = rows.assign(
            **(
                (rows[climate_cols] - rows[climate_cols].mean())
                / rows[climate_cols].std()
            ).fillna(0)
        )
        ranking = result[result.stage == stage].sort_values(["log_loss", "candidate"])
        assert list(ranking.place) == list(range(1, 10)) and set(ranking.intervals) == {
            len(rows)
        }
        expected = [
            held_out_loss(rows, CANDIDATE_TERMS[candidate])
            for candidate in ranking.candidate
        ]
        assert list(ranking.log_loss) == pytest.approx(expected, rel=1e-5)
    assert len(result) == 18
    assert {
        row["converged"]
        for row in read_csv(tmp_path / "fate_model_selection" / "convergence")
    } == {"true"}


def test_model_selection_with_single_year_predicts_uniform_probabilities(
    spark, tmp_path
):
    visits = [
        (1, "a", "LETE", "A", "2020-06-01", "Active"),
        (2, "a", "LETE", "A", "2020-06-02", "Failed-Flooded"),
    ]
    data_dir = write_study(
        tmp_path,
        nest_visits=visits,
        study_sites=[("A",)],
        site_climate=[("A", 2020, *[1e300] * 7)],
    )
    rows = sorted(fate_model_selection(spark, data_dir).collect())
    assert [row[:4] for row in rows] == [
        ("nest", name, 1, pytest.approx(math.log(6)))
        for name in sorted(CANDIDATE_TERMS)
    ]


def test_model_check_sums_per_interval_probabilities(spark, odd_dir, tmp_path):
    check_df = fate_model_check(spark, odd_dir, tmp_path)
    model_dir = tmp_path / "fate_model_check"
    saved = pd.DataFrame(read_csv(model_dir / "coefficients")).astype(
        {"estimate": float}
    )
    intervals = observations("clean_staged_exposure", odd_dir).query(
        "exposure > 0 and ppt != 0 and tmax != 0"
    )
    expected = []
    for (stage, site, year), rows in intervals.fillna({"site": ""}).groupby(
        ["stage", "site", "year"]
    ):
        rows = rows.assign(rain=(rows.ppt - 25) / 10, heat=(rows.tmax - 65) / 5)
        odds = {
            cause: np.exp(linear_predictor(rows, terms))
            for cause, terms in saved[saved.stage == stage].groupby("cause")
        }
        daily_survival = 1 / (1 + sum(odds.values()))
        for cause in odds:
            loss_prob = (
                odds[cause]
                * daily_survival
                * (1 - daily_survival**rows.exposure)
                / (1 - daily_survival)
            )
            observed = int(rows[cause].sum())
            std_dev = math.sqrt(loss_prob @ (1 - loss_prob))
            metrics = (
                len(rows),
                observed,
                float(loss_prob.sum()),
                std_dev,
                float(observed - loss_prob.sum()) / std_dev,
            )
            expected.append(
                dict(
                    zip(
                        check_df.columns,
                        (stage, site or None, int(year), cause, *metrics),
                    )
                )
            )
    assert_same_rows(check_df, expected)
    assert {row["converged"] for row in read_csv(model_dir / "convergence")} == {"true"}
    assert_same_rows(
        fate_model_check(spark, odd_dir, tmp_path / "unused", model=model_dir), expected
    )
    assert not (tmp_path / "unused").exists()


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_inflated_beta(request, spark, data, tmp_path):
    data_dir = request.getfixturevalue(data)
    result = fits.brood_inflated_beta_fit(spark, data_dir, tmp_path).toPandas()
    rows = observations("brood_proportions", data_dir)

    def log_likelihood(fit):
        predictors = {
            component: linear_predictor(rows, terms)
            for component, terms in fit.groupby("component")
        }
        p_boundary, p_one, mean = (
            1 / (1 + np.exp(-predictors[name])) for name in ("boundary", "one", "mean")
        )
        a = mean * np.exp(predictors["precision"])
        b = (1 - mean) * np.exp(predictors["precision"])
        proportion = rows.proportion.clip(1e-9, 1 - 1e-9)
        density = (
            proportion ** (a - 1)
            * (1 - proportion) ** (b - 1)
            * np.exp(log_gamma(a + b) - log_gamma(a) - log_gamma(b))
        )
        boundary_masks = [rows.proportion == 0, rows.proportion == 1]
        return np.log(
            np.select(
                boundary_masks,
                [p_boundary * (1 - p_one), p_boundary * p_one],
                (1 - p_boundary) * density,
            )
        )

    assert list(result.broods) == [len(rows)] * 22
    assert_is_maximum(result, log_likelihood, tmp_path / "brood_inflated_beta_fit")


def test_abundance_dynamics(spark, odd_dir, tmp_path):
    result = fits.abundance_dynamics_fit(spark, odd_dir, tmp_path).toPandas()
    panel = (
        observations("abundance_panel", odd_dir)
        .query("year > 2010")
        .eval("previous = log(previous_nests + 1)")
    )
    for species, rows in panel.groupby("species"):

        def log_likelihood(fit, rows=rows):
            return (
                rows.nests * linear_predictor(rows, fit)
                - np.exp(linear_predictor(rows, fit))
                - log_gamma(rows.nests + 1)
            )

        fit = result[result.species == species]
        assert list(fit.site_years) == [len(rows)] * 6
        assert_is_maximum(fit, log_likelihood, tmp_path / "abundance_dynamics_fit")


def write_study_with_predations(directory, counts):
    """Write a study with 20 nests per site-year, each monitored for a week, and the given predation counts."""
    visits = [
        (
            f"{site}-{year}-{nest}",
            "LETE",
            site,
            f"{year}-06-0{day}",
            "Failed-Predation" if nest < predations else "Active",
        )
        for (site, year), predations in counts.items()
        for nest in range(20)
        for day in (1, 8)
    ]
    visit_log = [(seq, *visit) for seq, visit in enumerate(visits)]
    return write_study(
        directory, nest_visits=visit_log, study_sites={(site,) for site, _ in counts}
    )


def assert_margins_match(fitted):
    for margin in ("site", "year"):
        totals = fitted.groupby(margin)[["expected", "predations"]].sum()
        assert list(totals.expected) == pytest.approx(
            list(totals.predations), rel=1e-7, abs=0
        )


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_site_and_year_factors_reproduce_marginal_totals(
    request, spark, data, tmp_path
):
    data_dir = request.getfixturevalue(data)
    fitted = site_year_effects(spark, data_dir, tmp_path).toPandas()
    assert_margins_match(fitted)
    site_factors = (
        pd.read_parquet(tmp_path / "site_year_effects" / "site_factors")
        .set_index("site")
        .site_factor
    )
    saved_years = read_csv(tmp_path / "site_year_effects" / "year_factors")
    year_factors = {int(row["year"]): float(row["year_factor"]) for row in saved_years}
    predicted = (
        fitted.exposure_days
        * fitted.site.map(site_factors)
        * fitted.year.map(year_factors)
    )
    assert list(fitted.expected) == pytest.approx(list(predicted))


def test_site_and_year_factors_converge_when_no_finite_mle_exists(spark, tmp_path):
    counts = {
        ("a", 2020): 3,
        ("a", 2021): 0,
        ("b", 2021): 2,
        ("b", 2022): 0,
        ("c", 2022): 1,
    }
    counts |= {("apart", 2024): 4, ("safe", 2020): 0, ("a", 2019): 0}
    assert_margins_match(
        site_year_effects(
            spark, write_study_with_predations(tmp_path, counts), tmp_path
        ).toPandas()
    )
    assert (
        read_csv(tmp_path / "site_year_effects" / "convergence")[0]["converged"]
        == "true"
    )


def test_site_year_effects_collects_only_vectors_for_thousands_of_years(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(1)
    collected = []
    original_total = Cells.total
    site_years = [
        (f"site {site}", year)
        for year in range(2010, 5010)
        for site in rng.integers(50, size=2)
    ]
    counts = {site_year: rng.integers(4) for site_year in site_years}
    monkeypatch.setattr(
        Cells,
        "total",
        lambda cells, batch_fn: collected.append(original_total(cells, batch_fn))
        or collected[-1],
    )
    assert_margins_match(
        site_year_effects(
            spark, write_study_with_predations(tmp_path, counts)
        ).toPandas()
    )
    assert max(values.size for sums in collected for values in sums.values()) <= 3000


@pytest.mark.parametrize(
    "taken, shape_at_limit", [([0, 1, 9, 3, 0, 14], False), ([4, 4, 5, 4], True)]
)
def test_shrinkage_uses_maximum_likelihood_gamma_prior(
    spark, tmp_path, taken, shape_at_limit
):
    counts = {(f"site {i}", 2020): count for i, count in enumerate(taken)}
    rates = site_shrunk_predation(
        spark, write_study_with_predations(tmp_path, counts)
    ).toPandas()
    # With equal exposure the MLE of the mean is the sample mean, so only the shape needs a grid search.
    mean = np.mean(taken)
    shapes = np.geomspace(0.01, 1000, 100_001)
    log_marginal = sum(
        log_gamma(count + shapes)
        - log_gamma(shapes)
        - shapes * np.log1p(mean / shapes)
        - count * np.log(shapes + mean)
        for count in taken
    )
    shape = shapes[log_marginal.argmax()]
    assert (shape == 1000) == shape_at_limit
    assert list(rates.overall_rate) == pytest.approx([mean / 140] * len(taken))
    expected_rates = (shape + rates.predations) / (shape / mean + 1) / 140
    assert list(rates.shrunk_rate) == pytest.approx(list(expected_rates), rel=1e-4)


def test_gamma_functions():
    x = np.geomspace(1e-3, 1e6, 50)
    value, digamma, trigamma = likelihoods.log_gamma(x)
    forward = likelihoods.log_gamma(x * (1 + 1e-5))
    backward = likelihoods.log_gamma(x * (1 - 1e-5))
    assert value == pytest.approx(log_gamma(x), rel=1e-12, abs=1e-12)
    assert digamma == pytest.approx((forward[0] - backward[0]) / (2e-5 * x), rel=1e-6)
    assert trigamma == pytest.approx((forward[1] - backward[1]) / (2e-5 * x), rel=1e-6)


@pytest.mark.parametrize(
    "name, width",
    [
        ("competing_losses", 3),
        ("poisson_counts", 1),
        ("gamma_poisson", 2),
        ("inflated_beta", 4),
    ],
)
def test_derivatives_match_finite_differences(name, width):
    rng = np.random.default_rng(1)
    likelihood = getattr(likelihoods, name)
    cells = {
        "days": rng.integers(1, 30, 60),
        "cause": rng.integers(0, 4, 60),
        "count": rng.integers(0, 9, 60),
    }
    cells |= {
        "offset": rng.normal(size=60),
        "proportion": rng.choice([0, 0.25, 0.5, 0.9, 1], 60),
    }
    predictors = rng.normal(-1, 1.5, (60, width))
    analytic = likelihood(predictors, cells)
    # For proportions strictly between 0 and 1, the inflated beta returns expected rather than observed information.
    exact_mask = np.isin(cells["proportion"], [0, 1]) | (name != "inflated_beta")
    for i, perturbation in enumerate(1e-5 * np.eye(width)):
        forward = likelihood(predictors + perturbation, cells)
        backward = likelihood(predictors - perturbation, cells)
        assert analytic.score[:, i] == pytest.approx(
            (forward.value - backward.value) / 2e-5, abs=1e-6
        )
        assert analytic.curvature[exact_mask, i] == pytest.approx(
            (backward.score - forward.score)[exact_mask] / 2e-5, abs=1e-6
        )


def test_newton_escapes_convex_region_and_reports_non_convergence_at_max_passes():
    def gaussian(x):
        value = np.exp(-x @ x / 2)
        return likelihoods.Derivatives(
            value, -x * value, (np.eye(2) - np.outer(x, x)) * value
        )

    optimum = maximise(gaussian, np.array([1.01, 2.0]))
    assert optimum.converged and optimum.estimates == pytest.approx([0, 0], abs=1e-6)
    assert not maximise(gaussian, np.array([1.01, 2.0]), max_passes=2).converged


def test_aggregation_does_not_split_sites_across_arrow_batches_or_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.shuffle.partitions", "70")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(150**2).selectExpr(
        "string(floor(sqrt(id))) AS site", "2020 AS year"
    )
    with held_cells(df, by_site=True) as cells:
        sums = cells.total(
            lambda batch: {
                "sizes": np.bincount(np.bincount(batch["site_number"]), minlength=300)
            }
        )
    assert list(sums["sizes"]) == [0, 1] * 150

"""Validate the hierarchical models against MCMC, simulated ground truth and held-out seasons."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from clutchwork.models import forecasts, hierarchy, posteriors, site_effects
from clutchwork.models.abundance import abundance_posterior
from clutchwork.models.cells import held_cells
from clutchwork.models.hierarchy import (
    COEFFICIENT_PRIOR_SD,
    LOG_SD_PRIOR_MEAN,
    fit_hierarchical_model,
)
from clutchwork.models.likelihoods import competing_losses, poisson_counts
from clutchwork.models.regression import RegressionSpec
from clutchwork.models.treatment_effects import impact_posterior
from clutchwork.operators.skew import MIN_HEAVY_ROWS_CONF
from clutchwork.study import LOSS_STATUSES
from tests.support import (
    assert_same_rows,
    copy_study,
    read_csv,
    read_input,
    run_reference_sql,
    run_reference_sql_rows,
    write_study,
)


def to_spark_df(spark, cells_pdf: pd.DataFrame):
    typed_pdf = cells_pdf.astype({"site": str, "year": "int32"})
    return spark.createDataFrame(pa.Table.from_pandas(typed_pdf, preserve_index=False))


def sample_metropolis(log_density, num_params, rng, chains=200, steps=6000):
    """Run random-walk Metropolis chains, adapting proposals to the cross-chain covariance in the first half (warm-up)."""
    points = rng.normal(0, 0.3, (chains, num_params))
    log_densities = log_density(points)
    proposal_scale = 0.1 * np.eye(num_params)
    samples = []
    for step in range(steps):
        if step < steps // 2 and step % 100 == 99:
            proposal_scale = (
                np.linalg.cholesky(np.cov(points.T)).T * 1.2 / math.sqrt(num_params)
            )
        proposals = points + rng.standard_normal((chains, num_params)) @ proposal_scale
        proposal_log_densities = log_density(proposals)
        accepted = np.log(rng.random(chains)) < proposal_log_densities - log_densities
        points[accepted], log_densities[accepted] = (
            proposals[accepted],
            proposal_log_densities[accepted],
        )
        if step >= steps // 2 and step % 50 == 0:
            samples.append(points.copy())
    return np.concatenate(samples)


def test_laplace_approximation_matches_mcmc(spark):
    rng = np.random.default_rng(2)
    num_sites = 14
    num_years = 6
    days = 4
    trials = 12
    site, year, treated = (
        axis.ravel() for axis in np.indices((num_sites, num_years, 2))
    )
    true_log_odds = (
        -3
        - 0.5 * treated
        + rng.normal(0, 0.7, num_sites)[site]
        + rng.normal(0, 0.4, num_years)[year]
    )
    losses = rng.binomial(trials, 1 - (1 + np.exp(true_log_odds)) ** -days)

    def unpack_params(points):
        coefficients, log_sds, site_z, year_z = np.split(
            points, [2, 4, 4 + num_sites], axis=1
        )
        sds = np.exp(log_sds + LOG_SD_PRIOR_MEAN)
        return coefficients, sds, site_z * sds[:, :1], year_z * sds[:, 1:]

    def log_density(points):
        coefficients, _, site_terms, year_terms = unpack_params(points)
        log_odds = (
            coefficients[:, :1]
            + coefficients[:, 1:] * treated
            + site_terms[:, site]
            + year_terms[:, year]
        )
        log_survival = -days * np.log1p(np.exp(log_odds))
        prior_penalty = (coefficients**2).sum(axis=1) / COEFFICIENT_PRIOR_SD**2 + (
            points[:, 2:] ** 2
        ).sum(axis=1)
        return (
            log_survival @ (trials - losses)
            + np.log(-np.expm1(log_survival)) @ losses
            - prior_penalty / 2
        )

    coefficients, sds, site_terms, _ = unpack_params(
        sample_metropolis(log_density, 4 + num_sites + num_years, rng)
    )
    base = pd.DataFrame(
        {"site": site, "year": year, "intercept": 1.0, "treated": treated, "days": days}
    )
    df = to_spark_df(
        spark,
        pd.concat(
            [
                base.assign(cause=1, weight=losses),
                base.assign(cause=0, weight=trials - losses),
            ]
        ),
    )
    with held_cells(df, by_site=True) as cells:
        posterior = fit_hierarchical_model(
            cells, RegressionSpec(competing_losses, ("loss",), ("intercept", "treated"))
        )
        effects = {
            int(row.site): (row.mean, row.sd)
            for row in posterior.site_effects(cells).collect()
        }
    site_sd = posterior.draw(4000)["loss", "spread", "site_sd"]

    assert posterior.converged
    approximations = [
        posterior.coefficient("intercept"),
        posterior.coefficient("treated"),
    ]
    approximations += [
        (site_sd.mean(), site_sd.std()),
        *(effects[i] for i in range(num_sites)),
    ]
    for (mean, sd), draws in zip(
        approximations, [*coefficients.T, sds[:, 0], *site_terms.T], strict=True
    ):
        assert mean == pytest.approx(draws.mean(), abs=0.2 * draws.std())
        assert sd == pytest.approx(draws.std(), rel=0.2)


def test_abundance_drift_model_recovers_simulated_parameters(spark):
    rng = np.random.default_rng(3)
    num_sites = 400
    num_years = 12
    true_params = {"site_sd": 0.8, "drift_sd": 0.4, "persistence": 0.6}
    drift = rng.normal(0, 0.4, (num_years, num_sites))
    for i in range(1, num_years):
        drift[i] = 0.6 * drift[i - 1] + 0.8 * drift[i]
    log_mean = (1.2 + rng.normal(0, 0.8, num_sites) + drift).ravel()
    year, site = (axis.ravel() for axis in np.indices((num_years, num_sites)))
    offset = np.log(rng.uniform(0.5, 1, len(site)))
    counts = rng.poisson(np.exp(log_mean + offset))
    cells_pdf = pd.DataFrame(
        {"site": site, "year": year, "offset": offset, "count": counts}
    )
    with held_cells(
        to_spark_df(spark, cells_pdf.assign(intercept=1.0, weight=1)), by_site=True
    ) as cells:
        posterior = fit_hierarchical_model(
            cells,
            RegressionSpec(poisson_counts, ("nests",), ("intercept",)),
            drifting=True,
        )
        fitted = (
            posterior.fitted(cells)
            .toPandas()
            .astype({"site": int})
            .sort_values(["year", "site"])
        )
    draws = posterior.draw(2000)

    assert posterior.converged
    for name, value in true_params.items():
        assert draws["nests", "spread", name].mean() == pytest.approx(value, abs=0.08)
    assert np.mean(
        np.abs(fitted["mean"] - log_mean) < 1.96 * fitted.sd
    ) == pytest.approx(0.95, abs=0.02)


@pytest.mark.parametrize("group_size", [1 << 19, 1])
def test_sixty_year_drift_model_matches_dense_joint_fit(spark, monkeypatch, group_size):
    monkeypatch.setattr(site_effects, "_GROUP_SIZE", group_size)
    rng = np.random.default_rng(8)
    years = np.append(np.arange(2000, 2057), [2102, 2201, 3020])
    site, year_index = np.nonzero(rng.random((16, 60)) < np.linspace(0.9, 0.3, 60))
    year = years[year_index]
    same_site = site[:, None] == site

    def build_site_covariance(site_sd, drift_sd, persistence):
        return same_site * (
            site_sd**2 + drift_sd**2 * persistence ** np.abs(year[:, None] - year)
        )

    site_year_effects = np.linalg.cholesky(
        build_site_covariance(0.6, 0.4, 0.7)
    ) @ rng.standard_normal(len(site))
    counts = rng.poisson(
        np.exp(4.5 + rng.normal(0, 0.5, 60)[year_index] + site_year_effects)
    )
    cells_pdf = pd.DataFrame({"site": site, "year": year, "count": counts})
    with held_cells(
        to_spark_df(spark, cells_pdf.assign(intercept=1.0, offset=0.0, weight=1)),
        by_site=True,
    ) as cells:
        posterior = fit_hierarchical_model(
            cells,
            RegressionSpec(poisson_counts, ("nests",), ("intercept",)),
            drifting=True,
        )
        fitted = (
            posterior.fitted(cells)
            .toPandas()
            .astype({"site": int})
            .sort_values(["site", "year"])
        )

    hyperparams = [
        *np.exp(posterior.shared.site_spread[:2]),
        np.tanh(posterior.shared.site_spread[2]),
    ]
    design = np.column_stack(
        [np.ones(len(site)), np.eye(60)[year_index], np.eye(len(site))]
    )
    prior_cov = np.pad(build_site_covariance(*hyperparams), (61, 0))
    prior_cov[:61, :61] = np.diag(
        [COEFFICIENT_PRIOR_SD**2, *np.repeat(np.exp(2 * posterior.year_spread), 60)]
    )
    log_means = np.log(counts + 0.5)
    precision = np.linalg.inv(prior_cov)
    for _ in range(6):
        means = np.exp(log_means)
        covariance = np.linalg.inv(precision + design.T * means @ design)
        effects = covariance @ design.T @ (means * log_means + counts - means)
        log_means = design @ effects

    assert posterior.converged and hyperparams[1:] == pytest.approx([0.4, 0.7], abs=0.1)
    assert posterior.shared.coefficients[0] == pytest.approx(effects[:61], abs=0.02)
    assert posterior.shared.covariance == pytest.approx(
        covariance[:61, :61], rel=0.02, abs=1e-4
    )
    assert fitted["mean"].to_numpy() == pytest.approx(log_means, abs=0.03)
    assert fitted.sd.to_numpy() == pytest.approx(
        np.sqrt(np.diag(design @ covariance @ design.T)), rel=0.02
    )


def test_recovers_year_effects_for_hundreds_of_years(spark):
    rng = np.random.default_rng(5)
    site = rng.integers(40, size=3000)
    year = np.arange(3000) % 300
    true_effects = rng.normal(0, 0.6, 300)
    counts = rng.poisson(
        np.exp(2.5 + rng.normal(0, 0.4, 40)[site] + true_effects[year])
    )
    cells_pdf = pd.DataFrame({"site": site, "year": 3000 + year, "count": counts})
    with held_cells(
        to_spark_df(spark, cells_pdf.assign(intercept=1.0, offset=0.0, weight=1)),
        by_site=True,
    ) as cells:
        posterior = fit_hierarchical_model(
            cells, RegressionSpec(poisson_counts, ("nests",), ("intercept",))
        )
        assert posterior.fitted(cells).count() == 3000
    draws = posterior.draw(500)
    effects = [draws["nests", "year_effect", str(3000 + i)].mean() for i in range(300)]
    assert posterior.converged and np.std(effects - true_effects) < 0.15
    assert draws["nests", "spread", "year_sd"].mean() == pytest.approx(0.6, abs=0.08)


@pytest.fixture(scope="module")
def lopsided_cells():
    """Return skewed synthetic cells (two loss causes, half of all cells at one site) and their model spec."""
    rng = np.random.default_rng(6)
    site = np.maximum(rng.integers(-30, 30, 4000), 0)
    year = rng.integers(8, size=4000)
    season = rng.normal(size=4000)
    risk = 0.08 * np.exp(rng.normal(0, 0.5, 30)[site] + 0.3 * season)
    cause = (rng.random(4000) < risk) * rng.integers(1, 3, 4000)
    cells_pdf = pd.DataFrame(
        {"site": site, "year": year, "season": season, "cause": cause}
    )
    spec = RegressionSpec(competing_losses, ("p", "w"), ("intercept", "season"))
    return cells_pdf.assign(intercept=1.0, days=3, weight=1), spec


def test_skewed_site_is_split_across_tasks_without_changing_fit(spark, lopsided_cells):
    cells_pdf, spec = lopsided_cells
    split_session = spark.newSession()
    split_session.conf.set(MIN_HEAVY_ROWS_CONF, "300")
    split_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    results = []
    for session in (spark, split_session):
        with held_cells(to_spark_df(session, cells_pdf), by_site=True) as cells:
            posterior = fit_hierarchical_model(cells, spec)
            effects = [
                row[2:] for row in sorted(posterior.site_effects(cells).collect())
            ]
            sum_squares = cells.total(
                lambda batch: {"squares": np.sum(batch["site"] == "0") ** 2.0}
            )["squares"]
        assert posterior.converged
        results.append(
            (
                sum_squares / sum(cells_pdf.site == 0) ** 2,
                [posterior.coefficient("season"), *effects],
            )
        )
    (unsplit_concentration, unsplit_estimates), (
        split_concentration,
        split_estimates,
    ) = results
    assert unsplit_concentration == pytest.approx(1) and split_concentration < 0.3
    assert np.array(split_estimates) == pytest.approx(
        np.array(unsplit_estimates), abs=0.02
    )


@pytest.mark.parametrize(
    "module, limit", [(site_effects, "_MAX_STEPS"), (hierarchy, "_YEAR_SPREAD_STEPS")]
)
def test_reports_not_converged_when_inner_loop_hits_iteration_limit(
    spark, lopsided_cells, monkeypatch, module, limit
):
    monkeypatch.setattr(module, limit, 1)
    monkeypatch.setattr(hierarchy, "_MAX_PASSES", 2)
    monkeypatch.setattr(hierarchy, "_SETTLED", math.inf)
    with held_cells(to_spark_df(spark, lopsided_cells[0]), by_site=True) as cells:
        assert not fit_hierarchical_model(cells, lopsided_cells[1]).converged
        monkeypatch.setattr(module, limit, 60)
        assert fit_hierarchical_model(cells, lopsided_cells[1]).converged


@pytest.fixture(scope="module")
def simulated(tmp_path_factory):
    """Write a synthetic study and return its data directory and true nest counts.

    Lights are assigned to the sites with the highest predation and reduce it by 60%, with no other effect. Daily
    detection probability is 1/6, so many nests that fail early are missed. Some records are duplicated or invalid.
    """
    rng, visit_log, management, nest_counts = np.random.default_rng(4), [], [], {}
    for site, risk in enumerate(np.sort(rng.lognormal(math.log(0.035), 0.4, 24))):
        for year in range(2010, 2026):
            lights = int(site >= 12 and year >= 2016 + site % 4)
            management.append((f"site {site}", year, 0, 0, 0, lights))
            nest_counts[f"site {site}", year] = rng.poisson(8 + site % 5)
            for number in range(nest_counts[f"site {site}", year]):
                survival_days = min(rng.geometric(risk * 0.4**lights), 24)
                visits = [
                    (f"{year}-05-{day + 1}", "Active")
                    for day in range(survival_days)
                    if rng.random() < 1 / 6
                ]
                if visits and survival_days < 24:
                    visits.append(
                        (f"{year}-05-{survival_days + 1}", "Failed-Predation")
                    )
                elif visits:
                    visits.append((f"{year}-05-25", "Hatched"))
                    visits.append(
                        (f"{year}-06-20", None, "Fledged", 3, rng.binomial(3, 0.6))
                    )
                visit_log += [
                    (f"{site}-{year}-{number}", "LETE", f"site {site}", *visit)
                    for visit in visits
                ]
    visit_log += visit_log[::50] + [
        (None, None, "site 0", "2020-05-01"),
        ("UNK", "LETE", None, "2020-05-01"),
        ("", "", "site 1"),
    ]
    data_dir = write_study(
        tmp_path_factory.mktemp("simulated"),
        nest_visits=[(seq, *visit) for seq, visit in enumerate(visit_log)],
        study_sites={(site,) for site, _ in nest_counts},
        site_management=management,
    )
    return data_dir, pd.Series(nest_counts)


def test_impact_recovers_true_effect_despite_selection_bias(spark, simulated, tmp_path):
    effects = (
        impact_posterior(spark, simulated[0], tmp_path)
        .toPandas()
        .set_index(["treatment", "outcome"])
    )
    lights = effects.loc["lights"]
    true_effects = pd.Series(
        {
            "nest_survival": -math.log(0.4),
            "brood_survival": 0,
            "fledging": 0,
            "abundance": 0,
        }
    )
    assert len(effects) == 16
    assert (
        (lights.effect - true_effects).abs() < 3 * lights.sd
    ).all() and lights.lower["nest_survival"] > 0.5
    assert list(effects.loc["entry_fence"].prob_benefit) == pytest.approx([0.5] * 4)
    assert {
        row["converged"]
        for row in read_csv(tmp_path / "impact_posterior" / "convergence")
    } == {"true"}


def test_abundance_corrects_for_most_undetected_nests(spark, simulated):
    data_dir, true_counts = simulated
    estimates = abundance_posterior(spark, data_dir).toPandas()
    assert estimates.eval("nests_found <= lower <= abundance <= upper").all()
    assert estimates.species.count() == 2 * len(true_counts)
    terns = (
        estimates.query("species == 'LETE'")
        .set_index(["site", "year"])
        .loc[true_counts.index]
    )
    assert abs(terns.abundance.sum() - true_counts.sum()) < 0.35 * (
        true_counts.sum() - terns.nests_found.sum()
    )
    assert true_counts.between(terns.lower, terns.upper).mean() > 0.93


@pytest.fixture(scope="module")
def fully_found(tmp_path_factory):
    """Write a synthetic study in which every nest is detected on its lay date and visited every four days.

    Lights only reduce predation. They remain active in 2026, which has no treatment records.
    """
    rng, visit_log, management = np.random.default_rng(7), [], []
    for site, year in np.ndindex(24, 17):
        lights = int(site % 2 and year >= 6 + site % 5)
        management += [(f"site {site}", 2010 + year, 0, 0, 0, lights)] * (year < 16)
        for number in range(rng.poisson(12)):
            lay_date = pd.Timestamp(2010 + year, 5, rng.integers(1, 28))
            survival_days = rng.geometric(0.05 * 0.4**lights)
            for day in range(0, min(survival_days + 4, 25), 4):
                status = "Failed-Predation" if day >= survival_days else "Active"
                visit_date = str(lay_date + pd.Timedelta(days=day))
                visit_log.append(
                    (
                        f"{site}-{year}-{number}",
                        "LETE",
                        f"site {site}",
                        visit_date,
                        status,
                    )
                )
            if status == "Active":
                visit_log.append((*visit_log[-1][:4], None, "Live Chicks"))
    visits = [(seq, *visit) for seq, visit in enumerate(visit_log)]
    data_dir = tmp_path_factory.mktemp("found")
    sites = {row[:1] for row in management}
    return write_study(
        data_dir, nest_visits=visits, study_sites=sites, site_management=management
    )


def test_early_losses_are_not_counted_as_undetected_nests(spark, fully_found):
    num_nests = len({visit["nest"] for visit in read_input(fully_found, "nest_visits")})
    estimates = abundance_posterior(spark, fully_found).toPandas()
    assert estimates.nests_found.sum() == num_nests
    assert estimates.abundance.sum() == pytest.approx(num_nests, rel=0.01)
    assert (estimates.lower == estimates.nests_found).all()


def test_predation_only_treatment_has_no_effect_on_abundance(spark, fully_found):
    lights = (
        impact_posterior(spark, fully_found)
        .toPandas()
        .query("treatment == 'lights'")
        .set_index("outcome")
    )
    assert lights.lower["abundance"] < 0 < lights.upper["abundance"]
    assert (
        lights.lower["nest_survival"]
        < math.log(0.98 / 0.02 * 0.05 / 0.95)
        < lights.upper["nest_survival"]
    )


def test_abundance_counts_nests_for_all_years_and_species(crowded_spark, odd_dir):
    estimates = abundance_posterior(crowded_spark, odd_dir).toPandas()
    assert estimates.nests_found.sum() == len(
        {visit["nest"] for visit in run_reference_sql_rows("scoped_visits", odd_dir)}
    )
    assert not estimates.duplicated(["site", "year", "species"]).any()


def test_survival_summary_matches_saved_draws_and_covers_all_sites(
    spark, odd_dir, tmp_path
):
    summary = posteriors.survival_posterior(spark, odd_dir, tmp_path).toPandas()
    key_cols = ["stage", "cause", "kind", "term"]
    output_dir = tmp_path / "survival_posterior"
    assert (
        summary.eval("lower < median < upper and sd > 0").all()
        and not summary.duplicated(key_cols).any()
    )
    intervals = (
        run_reference_sql("clean_staged_exposure", odd_dir)
        .to_pandas()
        .query("exposure > 0")
    )
    visits = (
        run_reference_sql("scoped_visits", odd_dir)
        .to_pandas()
        .set_index("seq")
        .loc[intervals.seq]
    )
    sites = summary.query("kind == 'site_effect' and cause == 'p'")
    assert set(zip(sites.stage, sites.term)) == set(zip(visits.stage, visits.site))
    means = (
        pd.read_parquet(output_dir / "draws")
        .groupby(["model", "predictor", "kind", "term"])
        .value.mean()
    )
    assert list(means) == pytest.approx(
        list(summary.query("kind != 'site_effect'").sort_values(key_cols)["mean"])
    )
    assert {row["converged"] for row in read_csv(output_dir / "convergence")} == {
        "true"
    }


def test_brood_posterior_recovers_probabilities_of_none_and_all_fledging(
    spark, simulated
):
    summary = posteriors.brood_posterior(spark, simulated[0]).toPandas()
    intercepts = summary.query("term == 'intercept'").set_index("component")
    p_none, p_all = 0.4**3, 0.6**3
    for component, odds in {
        "boundary": 1 / (1 - p_none - p_all) - 1,
        "one": p_all / p_none,
    }.items():
        assert (
            intercepts.lower[component] < math.log(odds) < intercepts.upper[component]
        )
        assert intercepts.sd[component] < 0.3
    assert len(summary.query("component == 'precision'")) == 1


def test_hatch_forecast_beats_baseline_on_held_out_seasons(
    spark, larger_sample_dir, tmp_path
):
    outcomes = run_reference_sql("stage_outcomes", larger_sample_dir).to_pandas()
    nests = outcomes.query("stage == 'nest' and outcome != 'censored'")
    scored = forecasts.hatch_forecast(spark, larger_sample_dir, tmp_path).toPandas()
    brier_score = ((scored.hatched - scored.probability) ** 2).mean()
    baseline = (
        (scored.hatched - (nests.query("year <= 2022").outcome == "hatch").mean()) ** 2
    ).mean()
    assert (
        len(scored) == len(nests.query("year > 2022"))
        and scored.probability.between(0, 1, "neither").all()
    )
    assert brier_score < baseline
    (report,) = read_csv(tmp_path / "hatch_forecast" / "held_out")
    assert [float(report["model"]), float(report["baseline"])] == pytest.approx(
        [brier_score, baseline]
    )


def test_hatch_forecast_scores_edge_case_nests_without_label_leakage(
    spark, odd_dir, tmp_path
):
    nests = [
        row
        for row in run_reference_sql_rows("stage_outcomes", odd_dir)
        if row["stage"] == "nest"
    ]
    held_out_nests = [
        nest for nest in nests if nest["year"] > 2022 and nest["outcome"] != "censored"
    ]
    fledged_fields = {"visit_date": "2032-06-01", "chick_status": "Fledged"}
    chick_visits = [
        nest | fledged_fields | {"seq": 10**6 + i}
        for i, nest in enumerate(held_out_nests)
    ]
    all_hatched_dir = copy_study(
        odd_dir, tmp_path, nest_visits=read_input(odd_dir, "nest_visits") + chick_visits
    )
    scored_df = forecasts.hatch_forecast(spark, odd_dir)
    expected = [
        {"nest": nest["nest"], "hatched": nest["outcome"] == "hatch"}
        for nest in held_out_nests
    ]
    assert_same_rows(
        scored_df.where("probability > 0 AND probability < 1").select(
            "nest", "hatched"
        ),
        expected,
    )
    assert_same_rows(
        forecasts.hatch_forecast(spark, all_hatched_dir).drop("hatched"),
        scored_df.drop("hatched"),
        tolerance=0,
    )


def test_cause_predictions_beat_baseline_on_held_out_seasons(
    spark, larger_sample_dir, tmp_path
):
    failures = (
        run_reference_sql("stage_outcomes", larger_sample_dir)
        .to_pandas()
        .query("stage == 'nest' and failed")
    )
    train = failures.query("year <= 2022 and outcome != 'unknown'")
    scored = forecasts.unknown_fate_causes(
        spark, larger_sample_dir, tmp_path
    ).toPandas()
    assert list(scored.filter(like="p_").sum(axis=1)) == pytest.approx(
        [1] * (len(failures) - len(train))
    )
    labeled = scored.query("outcome != 'unknown'")
    log_loss = -np.log(
        [row[f"p_{row.outcome}"] for _, row in labeled.iterrows()]
    ).mean()
    baseline = -np.log(
        labeled.outcome.map(train.outcome.value_counts(normalize=True))
    ).mean()
    assert log_loss < baseline
    (report,) = read_csv(tmp_path / "unknown_fate_causes" / "held_out")
    assert [float(report["model"]), float(report["baseline"])] == pytest.approx(
        [log_loss, baseline]
    )


def test_cause_predictions_are_deterministic_without_label_leakage(
    spark, odd_dir, tmp_path
):
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    held_out_nests = set(
        run_reference_sql("stage_outcomes", odd_dir)
        .to_pandas()
        .query("stage == 'nest' and year > 2022")
        .nest
    )
    visit_log = read_input(odd_dir, "nest_visits")
    for visit in visit_log:
        if visit["nest"] in held_out_nests and visit["nest_status"] in LOSS_STATUSES:
            visit["nest_status"] = "Failed-Weather"
    original_df = forecasts.unknown_fate_causes(spark, odd_dir)
    altered_df = forecasts.unknown_fate_causes(
        no_coalesce_session, copy_study(odd_dir, tmp_path, nest_visits=visit_log)
    )
    assert_same_rows(
        altered_df.drop("outcome"), original_df.drop("outcome"), tolerance=0
    )

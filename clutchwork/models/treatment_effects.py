"""Treatment effects on survival, fledging and abundance, with credible intervals."""

import math
from collections.abc import Mapping
from dataclasses import replace
from functools import partial
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, lit

from clutchwork.dataset import StudyData
from clutchwork.models.abundance import (
    ABUNDANCE_MODEL,
    build_abundance_cells,
    build_sighting_panel,
)
from clutchwork.models.cells import held_cells
from clutchwork.models.designs import (
    UNKNOWN_TREATMENTS,
    aggregate_to_cells,
    aggregate_to_cells_by,
    prepare_model_broods,
    prepare_model_intervals,
    with_unknown_treatment_indicators,
)
from clutchwork.models.detection import with_detection_probability
from clutchwork.models.fits import ANY_LOSS_MODEL, FLEDGING_MODEL
from clutchwork.models.hierarchy import Posterior, fit_hierarchical_model
from clutchwork.models.likelihoods import competing_losses
from clutchwork.models.posteriors import Z_95
from clutchwork.models.regression import RegressionSpec
from clutchwork.models.reports import (
    resolve_model_folder,
    save_convergence_report,
    save_report,
)
from clutchwork.operators.joins import lookup_join
from clutchwork.session import run_concurrently
from clutchwork.storage import join_path
from clutchwork.study import CHICK, DEFAULT_STUDY, NEST, SITE_YEAR, TREATMENTS, Study

_DAILY_LOSS_MODEL = replace(
    ANY_LOSS_MODEL, terms=(*ANY_LOSS_MODEL.terms, *UNKNOWN_TREATMENTS)
)
_CHICK_LOSS_MODEL = RegressionSpec(
    competing_losses, ("loss",), (*FLEDGING_MODEL.terms, *UNKNOWN_TREATMENTS)
)
_EFFECTS_SCHEMA = (
    "treatment string, outcome string, effect double, sd double, lower double, upper double, ratio double, "
    "prob_benefit double, prob_benefit_all double"
)


def impact_posterior(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Estimate each treatment's before-after, control-impact (BACI) effect on survival, fledging and abundance.

    Year effects control for changes common to all sites. Site effects and each site's share of treated years control
    for baseline differences between sites. `effect` comes from the treatment flag's coefficient. It is on the log-odds
    scale for daily survival and fledging and the log scale for abundance, and is positive if the treatment helps.
    `prob_benefit_all` is the probability that it improves all four outcomes, whose models share no parameters. Years
    in which a flag is unknown have their own indicator term and do not inform the effect.
    """
    data = StudyData(spark, data_dir, study)
    folder = resolve_model_folder(spark, output_dir, "impact_posterior")
    fit_tasks = (
        partial(fit, data) for fit in (_fit_survival, _fit_fledging, _fit_abundance)
    )
    (nest_survival, brood_survival), fledging, abundance = run_concurrently(
        spark, *fit_tasks
    )
    posteriors = {
        "nest_survival": nest_survival,
        "brood_survival": brood_survival,
        "fledging": fledging,
        "abundance": abundance,
    }
    save_convergence_report(spark, posteriors, folder)
    rows = [
        row
        for treatment in TREATMENTS
        for row in _summarise_treatment_benefits(treatment, posteriors)
    ]
    return save_report(spark, rows, _EFFECTS_SCHEMA, join_path(folder, "effects"))


def _fit_within_sites(
    data: StudyData, cells: DataFrame, model: RegressionSpec, drifting: bool = False
) -> Posterior:
    """Fit `model` controlling for each site's share of treated years, so the flags measure only within-site change."""
    share_aggs = {
        f"usual_{name}": avg((col(name) == 1).cast("double")) for name in TREATMENTS
    }
    site_shares = data.management.groupBy("site").agg(
        *(share.alias(name) for name, share in share_aggs.items())
    )
    with_shares = lookup_join(cells, site_shares, ["site"], spread_by=None).fillna(
        0.0, subset=list(share_aggs)
    )
    # A site that is usually treated was probably also treated in the years where its flag is unknown.
    interactions = {
        f"{flag}_{share}": col(flag) * col(share)
        for flag, share in zip(UNKNOWN_TREATMENTS, share_aggs)
    }
    with held_cells(
        with_shares.withColumns(interactions), by_site=True, split_heavy=not drifting
    ) as cached_cells:
        return fit_hierarchical_model(
            cached_cells,
            replace(model, terms=(*model.terms, *share_aggs, *interactions)),
            drifting,
        )


def _fit_survival(data: StudyData) -> list[Posterior]:
    intervals = with_unknown_treatment_indicators(
        prepare_model_intervals(data, by_cause=False, unknown_treatment=None)
    )
    stage_cells = aggregate_to_cells_by(
        intervals,
        "stage",
        (NEST, CHICK),
        _DAILY_LOSS_MODEL.terms,
        [*SITE_YEAR, "days", "cause"],
    ).values()
    return run_concurrently(
        data.spark,
        *(
            partial(_fit_within_sites, data, cells, _DAILY_LOSS_MODEL)
            for cells in stage_cells
        ),
    )


def _fit_fledging(data: StudyData) -> Posterior:
    """Fit chick loss. Each brood with a chick count is one trial, split into fledged and lost rows by `proportion`."""
    weighted_outcomes = (
        with_unknown_treatment_indicators(
            prepare_model_broods(data, unknown_treatment=None)
        )
        .filter(col("max_chicks") > 0)
        .withColumn("cause", explode(lit([0, 1])))
        .withColumns(
            {"days": lit(1), "weight": F.abs(col("cause") - col("proportion"))}
        )
        .filter(col("weight") > 0)
    )
    return _fit_within_sites(
        data,
        aggregate_to_cells(
            weighted_outcomes, _CHICK_LOSS_MODEL.terms, [*SITE_YEAR, "days", "cause"]
        ),
        _CHICK_LOSS_MODEL,
    )


def _fit_abundance(data: StudyData) -> Posterior:
    totals = (F.sum(name).alias(name) for name in ("nests", "seen_again"))
    all_species = build_sighting_panel(data).groupBy(*SITE_YEAR).agg(*totals)
    return _fit_within_sites(
        data,
        build_abundance_cells(with_detection_probability(all_species, data), data),
        ABUNDANCE_MODEL,
        drifting=True,
    )


def _summarise_treatment_benefits(
    treatment: str, posteriors: Mapping[str, Posterior]
) -> list[tuple]:
    rows, prob_benefit_all = [], 1.0
    for outcome, posterior in posteriors.items():
        mean, sd = posterior.coefficient(treatment)
        effect = -mean if posterior.shared.model.predictors == ("loss",) else mean
        prob_benefit = NormalDist().cdf(effect / sd)
        prob_benefit_all *= prob_benefit
        rows.append(
            (
                treatment,
                outcome,
                effect,
                sd,
                effect - Z_95 * sd,
                effect + Z_95 * sd,
                math.exp(effect),
                prob_benefit,
            )
        )
    return [(*row, prob_benefit_all) for row in rows]

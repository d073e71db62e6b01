"""Jobs that build numeric model inputs: responses, contiguous group indexes and standardised predictors."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, lag, ln

from clutchwork.dataset import StudyData
from clutchwork.functions.fates import loss_flag_index
from clutchwork.functions.text import normalize_text
from clutchwork.functions.values import all_of, first_match, recode
from clutchwork.operators.abundance import SERIES_KEY, complete_panel, first_sightings
from clutchwork.operators.covariates import join_climate, join_management
from clutchwork.operators.joins import lookup_join
from clutchwork.operators.scaling import (
    compute_column_scales,
    build_value_index,
    z_score,
)
from clutchwork.operators.skew import HeavyGroups
from clutchwork.session import materialize, resolve_output_folder, run_concurrently
from clutchwork.sources.sinks import write_parquet
from clutchwork.storage import join_path
from clutchwork.study import CLIMATE, DEFAULT_STUDY, TREATMENTS, Study


def survival_model_inputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write the cleaned intervals of each stage as input for a multinomial survival model.

    `response` is 1 for a survived interval and 2 to 6 for predation, abandonment, weather, flooding and an
    unknown cause. Indexes and scaling parameters are computed per stage and saved, so estimates can be mapped back.
    """
    data = StudyData(spark, data_dir, study)
    folder = join_path(
        resolve_output_folder(spark, output_dir, "survival_model_inputs"),
        "survival_model",
    )
    group_columns = ("nest", "site", "year")
    predictors = ("julian_day", *CLIMATE)
    intervals = materialize(
        join_climate(data.model_intervals(), data.climate, heavy=data.heavy_sites)
        .withColumns(
            {"site": normalize_text(col("site")), "response": loss_flag_index() + 1}
        )
        .select("seq", "stage", *group_columns, "exposure", "response", *predictors)
    )
    model_inputs = _encode(
        intervals, folder, group_columns, predictors, within=["stage"], spread_by="seq"
    ).select(
        "seq",
        "stage",
        *_index_columns(group_columns),
        "exposure",
        "response",
        *(f"z_{name}" for name in predictors),
    )
    return write_parquet(
        model_inputs, join_path(folder, "inputs"), partition_by=["stage"]
    )


def brood_model_inputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write the brood table as input for a zero-one-inflated beta model, with its indexes and scaling parameters."""
    folder = join_path(
        resolve_output_folder(spark, output_dir, "brood_model_inputs"), "brood_model"
    )
    group_columns = ("species", "site", "year")
    predictors = ("julian_day", "exposure")
    broods = materialize(StudyData(spark, data_dir, study).brood_table())
    model_inputs = _encode(
        broods, folder, group_columns, predictors, within=[], spread_by="nest"
    ).select(
        "nest",
        "proportion",
        recode(col("proportion"), {0.0: "zero", 1.0: "one"}, "between").alias(
            "response_part"
        ),
        *_index_columns(group_columns),
        *(f"z_{name}" for name in predictors),
        *TREATMENTS,
    )
    return write_parquet(model_inputs, join_path(folder, "inputs"))


def abundance_panel(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count nests for every study site, year and species, adding the prior year's count, log growth and treatments."""
    data = StudyData(spark, data_dir, study)
    counts = (
        data.per_nest(first_sightings)
        .groupBy(*SERIES_KEY)
        .agg(count("*").alias("nests"))
    )
    return (
        complete_panel(counts, data.sites, study)
        .withColumn(
            "previous_nests",
            lag("nests").over(Window.partitionBy("site", "species").orderBy("year")),
        )
        .withColumn("log_growth", ln((col("nests") + 1) / (col("previous_nests") + 1)))
        .transform(join_management, data.management, spread_by=None)
    )


def _index_columns(group_columns: Sequence[str]) -> list[Column]:
    return [
        col(f"{name}_index").cast("int" if name == "year" else "long")
        for name in group_columns
    ]


def _encode(
    rows: DataFrame,
    folder: str,
    group_columns: Sequence[str],
    predictors: Sequence[str],
    within: list[str],
    spread_by: str,
) -> DataFrame:
    """Add `<group>_index` and `z_<predictor>` columns, and save the lookup tables and scaling parameters used."""

    def save_index(name: str) -> DataFrame:
        return write_parquet(
            build_value_index(rows, name, within), join_path(folder, f"{name}_index")
        )

    def save_scales() -> list:
        return write_parquet(
            compute_column_scales(rows, predictors, within), join_path(folder, "scales")
        ).collect()

    scales, *indexes = run_concurrently(
        rows.sparkSession,
        save_scales,
        *(partial(save_index, name) for name in group_columns),
    )

    def standardise(name: str) -> Column:
        cases = (
            (
                all_of(col(key) == scale[key] for key in within),
                z_score(col(name), scale.mean, scale.deviation),
            )
            for scale in scales
            if scale.variable == name
        )
        return first_match(cases, 0.0)

    encoded = rows
    for name, index in zip(group_columns, indexes):
        encoded = lookup_join(
            encoded,
            index,
            [*within, name],
            spread_by=spread_by,
            heavy=HeavyGroups(rows, [name]),
        )
    return encoded.withColumns({f"z_{name}": standardise(name) for name in predictors})

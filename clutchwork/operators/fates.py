"""Classify the outcome of each history's last visit and encode it for modelling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from clutchwork.functions.fates import in_chick_stage, is_loss
from clutchwork.functions.values import recode
from clutchwork.study import (
    CENSORED,
    FATE_FLAGS,
    FLEDGED,
    HATCH,
    LOSS_STATUSES,
    SUCCESS,
    UNKNOWN,
)


def _set_final_outcome(
    rows: DataFrame, condition: Column, outcome: Column
) -> DataFrame:
    current_outcome = col("outcome") if "outcome" in rows.columns else lit(CENSORED)
    return rows.withColumn(
        "outcome", when(col("is_last") & condition, outcome).otherwise(current_outcome)
    )


def nest_outcome(
    rows: DataFrame, losses: Mapping[str, str] = LOSS_STATUSES
) -> DataFrame:
    """Set `outcome` on last nest-stage visits. Any chick visit implies a hatch, regardless of nest status."""
    outcome = when(col("ever_chick"), HATCH).otherwise(
        recode(col("nest_status"), losses, CENSORED)
    )
    return _set_final_outcome(rows, ~in_chick_stage(), outcome)


def chick_outcome(
    rows: DataFrame, losses: Mapping[str, str] = LOSS_STATUSES
) -> DataFrame:
    """Set `outcome` on last chick-stage visits from their chick status."""
    return _set_final_outcome(
        rows,
        in_chick_stage(),
        recode(col("chick_status"), {FLEDGED: SUCCESS, **losses}, CENSORED),
    )


def resolve_unknown_fate(
    rows: DataFrame, fledging_days: Mapping[str, int]
) -> DataFrame:
    """Reclassify a brood of unknown fate as a success if its exposure exceeds the species' fledging age."""
    past_fledging_age = col("total_exposure") > recode(col("species"), fledging_days)
    return _set_final_outcome(
        rows,
        in_chick_stage() & (col("outcome") == UNKNOWN) & past_fledging_age,
        lit(SUCCESS),
    )


def name_outcomes(rows: DataFrame, fledging_days: Mapping[str, int]) -> DataFrame:
    """Add `outcome` and `failed` for both stages. All visits before the last in a history are censored."""
    return (
        rows.transform(nest_outcome)
        .transform(chick_outcome)
        .transform(resolve_unknown_fate, fledging_days)
        .withColumn("failed", is_loss(col("outcome")))
    )


def one_hot_encode_fates(
    rows: DataFrame, fate_flags: Mapping[str, Sequence[str]] = FATE_FLAGS
) -> DataFrame:
    """Add a 0/1 indicator column per fate. Censored rows have 0 in all of them."""
    outcome = col("outcome")
    return rows.withColumns(
        {
            flag: outcome.isin(*outcomes).cast("int")
            for flag, outcomes in fate_flags.items()
        }
    )

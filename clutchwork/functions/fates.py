"""Column expressions for statuses, outcomes, fate flags and chick counts."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

from clutchwork.functions.values import first_match
from clutchwork.study import CHICK, FATE_FLAGS, LOSS_FLAGS, LOSS_STATUSES


def in_chick_stage() -> Column:
    """Return whether the row belongs to the chick stage."""
    return expr(f"stage = '{CHICK}'")


def stage_status() -> Column:
    """Return `chick_status` for chick-stage visits and `nest_status` otherwise."""
    return when(in_chick_stage(), col("chick_status")).otherwise(col("nest_status"))


def reports_loss() -> Column:
    """Return whether the visit's status is a recognized loss; never null."""
    return stage_status().isin(*LOSS_STATUSES).eqNullSafe(True)


def is_loss(outcome: Column) -> Column:
    """Return whether the outcome is a loss of eggs or chicks from any cause."""
    return outcome.isin(*LOSS_FLAGS.values())


def sum_fate_flags(flags: Iterable[str] = tuple(FATE_FLAGS)) -> Column:
    """Sum a row's fate flags. The result is null if any flag is null."""
    return reduce(add, (col(flag).cast("long") for flag in flags))


def loss_flag_index() -> Column:
    """Return the 1-based index in `LOSS_FLAGS` of the first flag that is set, or 0 if none is."""
    return first_match(
        ((col(flag) == 1, index) for index, flag in enumerate(LOSS_FLAGS, 1)), 0
    )


def fledging_ratio(fledged: Column, chicks: Column) -> Column:
    """Return the unclamped ratio of chicks at fledging age to chicks at 15 days.

    A null chick count gives 0, as does 0 / 0. A null numerator is treated as negative infinity, and any
    other division by 0 is infinite, so both cases stand out when ratios are flagged.
    """
    numerator = coalesce(fledged.cast("double"), lit(-math.inf))
    return (
        when(chicks.isNull() | (numerator == 0), 0.0)
        .when(chicks == 0, numerator * math.inf)
        .otherwise(numerator / chicks)
    )

"""Estimate nest detection probability from the days on which a nest is known to have been alive."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    percentile,
    when,
)

from clutchwork.dataset import StudyData
from clutchwork.functions.fates import reports_loss
from clutchwork.operators.abundance import SERIES_KEY, first_sightings
from clutchwork.operators.covariates import join_management
from clutchwork.operators.joins import lookup_join, shuffled
from clutchwork.session import materialize
from clutchwork.study import SITE_YEAR, TREATMENTS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Weight of the pooled rate, in observations, when it is used as the prior for a site-year.
_PRIOR_PSEUDO_COUNT = 20
# The length of a site's survey round is estimated as this quantile of the gaps between sightings of its nests.
_SURVEY_ROUND_QUANTILE = 0.1
# Sets of days are stored as bitmaps with one bit per day of the year.
_WORD_BITS, _WORDS_PER_YEAR = 64, 6
_GAP_COUNTS_SCHEMA = (
    "site string, year int, days int, survey_days int, gaps long, last_gaps long"
)


def nests_found(data: StudyData) -> DataFrame:
    """Count the `nests` found, and those `seen_again` alive on a later day, per site, year and species."""
    last_alive_date = F.max(when(~reports_loss(), col("visit_date")))
    return (
        data.per_nest(
            first_sightings, (last_alive_date > F.min("visit_date")).alias("lasted")
        )
        .groupBy(*SERIES_KEY)
        .agg(count("*").alias("nests"), count_if("lasted").alias("seen_again"))
    )


def count_sighting_opportunities(visits: DataFrame) -> DataFrame:
    """Count `sightings` and opportunities (`chances`) between each nest's first and last live sighting, per site-year.

    The nest is known to be alive in that window, so survival does not affect the counts. A day is an opportunity only
    if crews were at the site and a survey round had elapsed: a nest checked every fourth day does not count as missed
    on the other three.
    """
    day_bitmaps = _aggregate_visit_days(lit(True)).alias(
        "visited"
    ), _aggregate_visit_days(~reports_loss()).alias("alive")
    nests = materialize(
        visits.groupBy(*SITE_YEAR, "nest").agg(*day_bitmaps).drop("nest")
    )
    survey_bitmap = array(
        *(bit_or(col("visited")[word_index]) for word_index in range(_WORDS_PER_YEAR))
    )
    surveys = nests.groupBy(*SITE_YEAR).agg(survey_bitmap.alias("surveyed"))
    gap_counts = materialize(
        nests.drop("visited")
        .join(shuffled(surveys), list(SITE_YEAR))
        .mapInArrow(_count_gaps, _GAP_COUNTS_SCHEMA)
    )
    round_lengths = gap_counts.groupBy("site").agg(
        percentile("days", _SURVEY_ROUND_QUANTILE, col("gaps")).alias("round_days")
    )
    opportunities_per_gap = greatest(
        least("survey_days", floor(col("days") / col("round_days"))), lit(1)
    )
    return (
        gap_counts.join(shuffled(round_lengths), "site")
        .groupBy(*SITE_YEAR)
        .agg(
            F.sum(col("gaps") - col("last_gaps")).alias("sightings"),
            F.sum(opportunities_per_gap * col("gaps") - col("last_gaps")).alias(
                "chances"
            ),
        )
    )


def with_detection_probability(panel: DataFrame, data: StudyData) -> DataFrame:
    """Add the `detection` probability and its uncertainty (`doubt`) to the counts from `nests_found`.

    A nest missed at the first opportunity is assumed to be found later with the same probability that a nest just seen
    is seen alive again. If crews miss no opportunities, detection is 1 regardless of how many nests are lost. `doubt`
    is the squared coefficient of variation of the probability of missing a nest.
    """
    opportunities = lookup_join(
        panel, count_sighting_opportunities(data.visits()), SITE_YEAR, spread_by=None
    ).fillna(0)
    counts_df = materialize(
        join_management(opportunities, data.management, fill=None, spread_by=None)
    )
    rate_cols = {"sightings": "chances", "seen_again": "nests"}
    # Treatments affect nest survival, so only site-years with the same treatments are pooled.
    pooled_rates = (
        ((F.sum(successes_col) + 1) / (F.sum(trials_col) + 2)).alias(
            f"pooled_{successes_col}"
        )
        for successes_col, trials_col in rate_cols.items()
    )
    pooled_df = lookup_join(
        counts_df,
        materialize(counts_df.groupBy(*TREATMENTS).agg(*pooled_rates)),
        TREATMENTS,
        spread_by="site",
    )
    (miss_rate, miss_cv_squared), (no_resight_rate, no_resight_cv_squared) = (
        _estimate_failure_rate(*col_pair) for col_pair in rate_cols.items()
    )
    detection_cols = (1 - miss_rate * no_resight_rate).alias("detection"), (
        miss_cv_squared + no_resight_cv_squared
    ).alias("doubt")
    return materialize(pooled_df.select(*panel.columns, *detection_cols))


def _aggregate_visit_days(condition: Column) -> Column:
    """Return an aggregate expression that builds a bitmap of the days of the year with a visit matching `condition`."""
    day = col("julian_day")
    day_bit = call_function("shiftleft", condition.cast("long"), day % _WORD_BITS)
    word_offsets = range(0, _WORDS_PER_YEAR * _WORD_BITS, _WORD_BITS)
    words = (
        when(day.between(offset, offset + _WORD_BITS - 1), day_bit).otherwise(0)
        for offset in word_offsets
    )
    return array(*map(bit_or, words))


def _to_day_indicator_matrix(bitmaps: pa.ListArray) -> np.ndarray:
    """Unpack day bitmaps into a 0/1 matrix with one row per bitmap and one column per day."""
    packed_bytes = bitmaps.flatten().to_numpy().astype("<i8").view(np.uint8)
    return np.unpackbits(packed_bytes, bitorder="little").reshape(
        -1, _WORDS_PER_YEAR * _WORD_BITS
    )


def _count_gaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each batch's gaps between live sightings, grouped by site-year and length in calendar and survey days."""
    group_cols = [*SITE_YEAR, "days", "survey_days"]
    aggregations = [("last", "count"), ("last", "sum")]
    for batch in batches:
        nest_index, day = np.nonzero(_to_day_indicator_matrix(batch["alive"]))
        cumulative_survey_days = _to_day_indicator_matrix(batch["surveyed"]).cumsum(
            axis=1, dtype=np.int16
        )[nest_index, day]
        is_last_sighting = np.diff(nest_index, append=-1) != 0
        gap_starts = np.flatnonzero(~is_last_sighting)
        gap_lengths = (
            np.diff(day_numbers)[gap_starts].astype(np.int32)
            for day_numbers in (day, cumulative_survey_days)
        )
        site_year_arrays = (
            batch[name].take(nest_index[gap_starts]) for name in SITE_YEAR
        )
        gaps = pa.table(
            [
                *site_year_arrays,
                *gap_lengths,
                is_last_sighting[gap_starts + 1].astype(np.int64),
            ],
            [*group_cols, "last"],
        )
        counts = (
            gaps.group_by(group_cols, use_threads=False)
            .aggregate(aggregations)
            .select([*group_cols, "last_count", "last_sum"])
        )
        yield from counts.rename_columns(
            [*group_cols, "gaps", "last_gaps"]
        ).to_batches()


def _estimate_failure_rate(
    successes_col: str, trials_col: str
) -> tuple[Column, Column]:
    """Return the posterior mean failure rate and its squared coefficient of variation."""
    effective_trials = col(trials_col) + _PRIOR_PSEUDO_COUNT
    failure_rate = (
        1
        - (col(successes_col) + col(f"pooled_{successes_col}") * _PRIOR_PSEUDO_COUNT)
        / effective_trials
    )
    return failure_rate, (1 - failure_rate) / (failure_rate * (effective_trials + 1))

"""Survival estimators that do not require fitting a regression model.

Histories are aggregated by day before any window function runs, so window size is bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    date_from_unix_date,
    date_sub,
    desc,
    explode,
    inline,
    isnotnull,
    lag,
    lit,
    product,
    rank,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
)

from clutchwork.functions.dates import week_of_season
from clutchwork.study import CENSORED, PREDATION

_BISECTION_ITERATIONS = 56


def estimate_kaplan_meier(outcomes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate Kaplan-Meier curves by `days` of exposure. A history is still at risk on the day it exits."""
    daily_counts = outcomes.groupBy(*group_cols, col("exposure").alias("days")).agg(
        count_if("failed").alias("losses"), count_if(~col("failed")).alias("exits")
    )
    group_window = Window.partitionBy(*group_cols)
    return (
        daily_counts.withColumn(
            "at_risk",
            F.sum(col("losses") + col("exits")).over(
                group_window.orderBy(desc("days"))
            ),
        )
        .withColumn(
            "survival",
            product(1 - col("losses") / col("at_risk")).over(
                group_window.orderBy("days")
            ),
        )
        .select(*group_cols, "days", "at_risk", "losses", "exits", "survival")
    )


def estimate_cumulative_incidence(
    outcomes: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Estimate the Aalen-Johansen cumulative incidence of each competing outcome by `days` of exposure."""
    event_counts = outcomes.groupBy(
        *group_cols, "outcome", col("exposure").alias("days")
    ).agg(F.count("*").alias("events"))
    group_window = Window.partitionBy(*group_cols)
    time_window = group_window.orderBy("days")
    is_event = col("outcome") != CENSORED
    events = col("events")
    at_risk = col("at_risk")

    daily_events = F.sum(when(is_event, events).otherwise(0)).over(
        time_window.rangeBetween(0, 0)
    )
    # Each day has one row per outcome, so only its first row contributes the day's survival factor to the product.
    is_first_row_of_day = row_number().over(time_window) == rank().over(time_window)
    event_free_survival = product("factor").over(
        time_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        event_counts.withColumn(
            "at_risk", F.sum(events).over(group_window.orderBy(desc("days")))
        )
        .withColumn(
            "factor",
            when(is_first_row_of_day, 1 - daily_events / at_risk).otherwise(1.0),
        )
        .withColumn("gain", coalesce(event_free_survival, lit(1.0)) * events / at_risk)
        .filter(is_event)
        .withColumn(
            "incidence",
            F.sum("gain").over(
                Window.partitionBy(*group_cols, "outcome").orderBy("days")
            ),
        )
        .select(*group_cols, "outcome", "days", "at_risk", "events", "incidence")
    )


def compute_weekly_hazard(intervals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute exposure days, losses and daily hazard per week of the season, pooled across years.

    Uses a sweep line to avoid exploding each interval into days. Interval boundaries increment and decrement
    a running count of nests at risk, and the days between boundaries are exploded only once per group.
    """

    def make_boundary(day: Column, delta: int, is_end: Column) -> Column:
        return struct(
            day.alias("edge"),
            lit(delta).alias("opened"),
            (is_end & col("failed")).cast("int").alias("losses"),
            (is_end & (col("outcome") == PREDATION)).cast("int").alias("predations"),
        )

    start = make_boundary(date_sub("visit_date", "exposure"), 1, lit(False))
    end = make_boundary(col("visit_date"), -1, lit(True))
    boundaries = (
        intervals.filter(col("exposure") > 0)
        .select(*group_cols, inline(array(start, end)))
        .groupBy(*group_cols, "edge")
        .agg(*(F.sum(name).alias(name) for name in ("opened", "losses", "predations")))
    )
    time_window = Window.partitionBy(*group_cols).orderBy("edge")
    segments = boundaries.withColumns(
        {
            "since": lag("edge").over(time_window),
            "watched": F.sum("opened").over(time_window) - col("opened"),
        }
    )

    def sum_on_visit_day(name: str) -> Column:
        return F.sum(when(col("day") == col("edge"), col(name)).otherwise(0)).alias(
            name
        )

    return (
        segments.filter(col("watched") > 0)
        .withColumn("day", explode(sequence(unix_date("since") + 1, unix_date("edge"))))
        .withColumn("day", date_from_unix_date("day"))
        .groupBy(*group_cols, week_of_season(col("day")).alias("week"))
        .agg(
            F.sum("watched").alias("exposure_days"),
            sum_on_visit_day("losses"),
            sum_on_visit_day("predations"),
        )
        .withColumn("daily_hazard", col("losses") / col("exposure_days"))
    )


def estimate_daily_survival_mle(
    intervals: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Estimate the maximum likelihood daily survival rate per group, treating losses as interval-censored.

    At the estimate q, the known survived days equal the sum of t q^t / (1 - q^t) over the failed intervals,
    where t is the interval length. The sum increases with q, so each group is solved by bisection.
    """
    failed = col("failed")
    exposure = col("exposure")
    count = col("count")
    group_stats = (
        intervals.filter(exposure > 0)
        .groupBy(*group_cols, when(failed, exposure).alias("lost_within"))
        .agg(
            F.count("*").alias("count"),
            F.sum(when(~failed, exposure)).alias("survived"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum(count).alias("intervals"),
            F.sum(when(isnotnull("lost_within"), count).otherwise(0)).alias("losses"),
            F.sum("survived").alias("survived"),
            # The list has one entry per distinct interval length, regardless of the number of intervals.
            collect_list(
                when(isnotnull("lost_within"), struct("lost_within", count))
            ).alias("lost"),
        )
    )

    def implied_survived_days(daily_survival: Column) -> Column:
        def add_term(acc: Column, loss: Column) -> Column:
            interval_survival = F.pow(daily_survival, loss["lost_within"])
            return acc + try_divide(
                loss["count"] * loss["lost_within"] * interval_survival,
                1 - interval_survival,
            )

        return aggregate("lost", lit(0.0), add_term)

    def bisect_step(lower_bound: Column, step: Column) -> Column:
        return when(
            implied_survived_days(lower_bound + step) < col("survived"),
            lower_bound + step,
        ).otherwise(lower_bound)

    root = aggregate(
        lit([0.5**power for power in range(1, _BISECTION_ITERATIONS)]),
        lit(0.0),
        bisect_step,
    )
    estimate = when(col("losses") == 0, 1.0).otherwise(root)
    return group_stats.select(
        *group_cols, "intervals", "losses", estimate.alias("daily_survival")
    )

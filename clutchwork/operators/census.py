"""Detection probability and abundance estimates from repeated independent counts of the same nests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    ln,
    log1p,
    sequence,
    sqrt,
    trim,
    upper,
    when,
    year,
)

from clutchwork.functions.values import any_of
from clutchwork.operators.abundance import SERIES_KEY
from clutchwork.operators.joins import shuffled
from clutchwork.operators.visits import filter_min_year, filter_sites
from clutchwork.study import DEFAULT_STUDY, Study

DETECTION_KEY = ("species_group", "technique")

# Without clamping, overdispersed counts could give a detection probability of zero or less.
_DETECTION_RANGE = (0.05, 0.99)
# Candidate totals span _REACH standard deviations on each side and are summed in chunks of _STRETCH values.
_REACH, _STRETCH = 7, 256
_TAIL_PROBABILITY = 0.025


def count_searches(
    counts: DataFrame, sites: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the `searches` per study site, year, species, technique and value of `nests_seen`.

    Records delivered more than once are deduplicated. Abandoned searches, whose count is null or negative, and those
    without a date or species are dropped. Species codes are trimmed and upper-cased, since a variant spelling would
    count the same nests again as another species. Unknown techniques fall back to the study's default.
    """
    is_known_technique = col("technique").isin(*study.technique_prefixes.values())
    searches = filter_min_year(
        counts.filter(col("nests_seen") >= 0), study.first_year, "survey_date"
    ).select(
        col("count_id").alias("seq"),
        "site",
        year("survey_date").alias("year"),
        upper(trim("species")).alias("species"),
        when(is_known_technique, col("technique"))
        .otherwise(study.default_technique)
        .alias("technique"),
        "nests_seen",
    )
    deduplicated = filter_sites(searches.filter(col("species") != ""), sites).distinct()
    return deduplicated.groupBy(*SERIES_KEY, "technique", "nests_seen").agg(
        count("*").alias("searches")
    )


def estimate_detection_rates(search_counts: DataFrame) -> DataFrame:
    """Estimate the probability that one search detects a given nest, per `species_group` and `technique`.

    Counts of the same nests are binomial, so their variance-to-mean ratio is the miss probability, however the nests
    are distributed over sites and years. Large colonies have higher variance and are down-weighted. Their size is taken
    from other years to keep the weight independent of the sample variance. Without repeated counts the estimate is 0.5.

    Estimates outside [0.05, 0.99] are clamped to that range and flagged as `clamped`.
    """
    nests_seen = col("nests_seen").cast("double")
    searches = col("searches")
    moments = search_counts.groupBy(*SERIES_KEY, *DETECTION_KEY).agg(
        F.sum(searches).alias("searches"),
        F.sum(searches * nests_seen).alias("total"),
        F.sum(searches * nests_seen**2).alias("squares"),
    )

    def sum_other_years(name: str) -> Column:
        window = Window.partitionBy("site", "species")
        return F.sum(name).over(window) - F.sum(name).over(
            window.orderBy("year").rangeBetween(0, 0)
        )

    mean = col("total") / searches
    weight = 1 / (
        1 + sum_other_years("total") / greatest(sum_other_years("searches"), lit(1))
    )
    terms = moments.withColumns(
        {
            "scatter": weight * (col("squares") - searches * mean**2),
            "level": weight * (searches - 1) * mean,
        }
    )
    variance_term = col("scatter")
    mean_term = col("level")
    # A uniform prior, with mean 1/2 and variance 1/12, counts as one more observation.
    denominator = F.sum(mean_term) + 1
    miss_rate = (F.sum(variance_term) + 1 / 2) / denominator
    squared_residuals = (
        F.sum(variance_term**2)
        - 2 * miss_rate * F.sum(variance_term * mean_term)
        + miss_rate**2 * F.sum(mean_term**2)
    )
    min_detection, max_detection = map(lit, _DETECTION_RANGE)
    return terms.groupBy(*DETECTION_KEY).agg(
        F.sum(searches).alias("searches"),
        F.sum(when(searches > 1, searches).otherwise(0)).alias("repeated_searches"),
        least(greatest(1 - miss_rate, min_detection), max_detection).alias("detection"),
        (sqrt(greatest(squared_residuals, lit(0)) + 1 / 12) / denominator).alias(
            "standard_error"
        ),
        (~(1 - miss_rate).between(min_detection, max_detection)).alias("clamped"),
    )


def pool_searches(counts_with_rates: DataFrame) -> DataFrame:
    """Pool all searches of a site, year and species into a single, equally informative search.

    `counts_with_rates` holds search counts joined to the output of `estimate_detection_rates`. The pooled `nests` has
    the mean and variance of a Poisson count thinned by the pooled `detection`, which accounts for all searches
    sampling the same nests.
    """
    searches = col("searches")
    detection = col("detection")
    effort = F.sum(searches * detection)
    pooled_detection = 1 / (
        1 + F.sum(searches * detection * (1 - detection)) / effort**2
    )
    return counts_with_rates.groupBy(*SERIES_KEY).agg(
        F.sum(searches).alias("all_searches"),
        F.max("nests_seen").cast("long").alias("most_seen"),
        (
            pooled_detection
            * F.sum(searches * col("nests_seen").cast("double"))
            / effort
        ).alias("nests"),
        pooled_detection.alias("detection"),
        (F.sum(searches * col("standard_error")) / effort).alias("relative_error"),
        bool_or("clamped").alias("detection_clamped"),
    )


def estimate_abundance(counts_with_rates: DataFrame, priors: DataFrame) -> DataFrame:
    """Estimate the posterior mean `abundance` and 95% credible interval (`lower`, `upper`) per site, year and species.

    `priors` holds pooled searches with the `shape` and `rate` of a gamma prior on the expected nests, and an initial
    `guess` of the total. Each candidate total is weighted by the binomial likelihood of all its observed counts.
    Weights are summed per chunk, and the chunks that contain the interval bounds are then re-evaluated total by total.
    """
    initial_total = greatest("guess", "most_seen")
    pooled_detection = col("detection")
    half_width = _REACH * (
        sqrt(initial_total * (1 / pooled_detection - 1)) + 1 / pooled_detection
    )
    min_total = greatest("most_seen", floor(initial_total - half_width))
    max_total = ceil(initial_total + half_width)
    chunk_starts = explode(sequence(min_total, max_total, lit(_STRETCH))).alias("start")
    chunks = priors.select(
        *SERIES_KEY, "shape", "rate", max_total.alias("last"), chunk_starts
    )

    chunk_window = Window.partitionBy(*SERIES_KEY, "start")
    series_window = Window.partitionBy(*SERIES_KEY)
    weight = col("weight")
    log_weights = _compute_log_posterior_weights(counts_with_rates, chunks).withColumn(
        "peak", F.max("log_weight").over(chunk_window)
    )
    relative_weight = exp(col("log_weight") - col("peak"))
    chunk_sums = log_weights.groupBy(*chunks.columns, "peak").agg(
        F.sum(relative_weight).alias("weight"),
        (F.sum(relative_weight * col("total")) / F.sum(relative_weight)).alias("mean"),
    )
    max_log_weight = F.max("peak").over(series_window)
    rescaled = chunk_sums.withColumns(
        {"weight": weight * exp(col("peak") - max_log_weight), "peak": max_log_weight}
    )
    preceding_chunks_weight = F.sum(weight).over(
        series_window.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative = rescaled.select(
        *chunks.columns,
        *("peak", "weight"),
        coalesce(preceding_chunks_weight, lit(0.0)).alias("before"),
        F.sum(weight).over(series_window).alias("whole"),
        (
            F.sum(weight * col("mean")).over(series_window)
            / F.sum(weight).over(series_window)
        ).alias("abundance"),
    )

    def is_below_quantile(quantile: float, weight_in_chunk: Column) -> Column:
        return col("before") + weight_in_chunk < quantile * col("whole")

    quantiles = {"lower": _TAIL_PROBABILITY, "upper": 1 - _TAIL_PROBABILITY}
    boundary_chunks = cumulative.filter(
        any_of(
            is_below_quantile(q, lit(0)) & ~is_below_quantile(q, weight)
            for q in quantiles.values()
        )
    )
    preceding_totals_weight = F.sum(relative_weight).over(
        chunk_window.orderBy("total").rowsBetween(Window.unboundedPreceding, -1)
    )
    refined = _compute_log_posterior_weights(
        counts_with_rates, boundary_chunks
    ).withColumn("earlier", coalesce(preceding_totals_weight, lit(0.0)))
    bounds = (
        F.max(when(is_below_quantile(q, col("earlier")), col("total"))).alias(name)
        for name, q in quantiles.items()
    )
    return refined.groupBy(*SERIES_KEY, "abundance").agg(*bounds)


def _compute_log_posterior_weights(
    counts_with_rates: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Explode `chunks` to one row per candidate `total`, with its log posterior up to a per-series constant."""
    total = col("total")
    nests_seen = col("nests_seen")
    log_likelihood = (
        _log_gamma(total + 1)
        - _log_gamma(total - nests_seen + 1)
        + total * log1p(-col("detection"))
    )
    log_prior = (
        _log_gamma(total + col("shape")) - _log_gamma(total + 1) - total * log1p("rate")
    )
    return (
        counts_with_rates.select(*SERIES_KEY, "nests_seen", "searches", "detection")
        .join(shuffled(chunks), list(SERIES_KEY))
        .repartition(*SERIES_KEY, "start")
        .withColumn(
            "total",
            explode(sequence("start", least("last", col("start") + _STRETCH - 1))),
        )
        .groupBy(*chunks.columns, "total")
        .agg((F.sum(col("searches") * log_likelihood) + log_prior).alias("log_weight"))
    )


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma of positive `x` up to a constant, using Stirling's series at `x + 3` and the recurrence."""
    z = x + 3.0
    return (
        (z - 0.5) * ln(z)
        - z
        + (1 - 1 / (30 * z * z)) / (12 * z)
        - ln(x * (x + 1.0) * (x + 2.0))
    )

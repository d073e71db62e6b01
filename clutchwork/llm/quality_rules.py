"""Rule-based quality filters for documents and their hosts, using only built-in Spark functions.

If a host serves mostly low-quality pages, its passing pages are rejected too. Each host's failure rate is shrunk
towards the global rate using a beta prior fitted to all hosts, so a small host is not rejected for a couple of bad
pages.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from clutchwork.llm.corpus import (
    document_key,
    has_word,
    evaluate_once,
    read_corpus,
    sanitize_text,
    split_on_whitespace,
    wrap_rows_with_key,
)
from clutchwork.operators.joins import lookup_join
from clutchwork.session import materialize

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the document-level and host-level quality rules.

    `prior_documents` bounds the weight of the fitted prior, measured in documents. By default the prior is at least as
    strong as a uniform prior and never outweighs the data of a large host.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.5
    max_dup_line_share: float = 0.5
    max_host_failure_rate: float = 0.5
    prior_documents: tuple[float, float] = (2.0, 1000.0)


def judge_documents(
    docs: DataFrame,
    host: str | Column = "source",
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return one row per document with its quality metrics, its host's smoothed failure rate and a `kept` flag.

    `base_failed` flags texts that are too short or too repetitive, including null and empty ones. `failed` also flags
    texts dominated by symbols or duplicate lines. A document is kept unless it or its host fails; a value exactly at a
    threshold passes. Documents with a null host skip the host check. Duplicate rows are counted separately.
    """
    return _apply_quality_rules(docs, host, rules).drop("key")


def filter_documents(
    docs: DataFrame,
    host: str | Column = "source",
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows of `docs` that `judge_documents` keeps, with all their original columns."""
    rejected_keys = (
        _apply_quality_rules(docs, host, rules)
        .filter(~col("kept"))
        .select("key")
        .distinct()
    )
    return (
        wrap_rows_with_key(docs, document_key(_to_column(host)))
        .join(rejected_keys, "key", "left_anti")
        .select("row.*")
    )


def evaluate_host_quality(
    metrics: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return each non-null `host`'s posterior mean rate of `failed` rows and whether it is within the threshold."""
    host_counts = materialize(
        metrics.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").cast("double").alias("documents"),
            count_if("failed").cast("double").alias("failures"),
        )
    )
    prior_mean, prior_weight = _fit_beta_prior(host_counts, *rules.prior_documents)
    failure_rate = (col("failures") + prior_mean * prior_weight) / (
        col("documents") + prior_weight
    )
    is_acceptable = failure_rate <= rules.max_host_failure_rate
    return host_counts.select(
        "host",
        failure_rate.alias("host_failure_rate"),
        is_acceptable.alias("host_kept"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the document and host quality rules to the corpus, using `source` as the host."""
    return judge_documents(read_corpus(spark, data_dir))


def _to_column(host: str | Column) -> Column:
    return col(host) if isinstance(host, str) else host


def _apply_quality_rules(
    docs: DataFrame, host: str | Column, rules: QualityThresholds
) -> DataFrame:
    # Materialize the narrow metrics so that the host aggregation and the final output share one scan of the texts.
    metrics = materialize(
        docs.select(
            "doc_id",
            inline(transform(array(sanitize_text()), _compute_text_metrics)),
            _to_column(host).cast("string").alias("host"),
            document_key(_to_column(host)).alias("key"),
        )
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    too_many_symbols = col("n_symbols") > rules.max_symbols_per_word * n_words
    too_many_dup_lines = col("n_dup_lines") > rules.max_dup_line_share * col("n_lines")
    metrics = metrics.withColumns(
        {
            "base_failed": base_failed,
            "failed": base_failed | too_many_symbols | too_many_dup_lines,
        }
    )
    host_quality = evaluate_host_quality(metrics, rules)
    return lookup_join(metrics, host_quality, ["host"], spread_by="key").select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        (~col("failed") & coalesce("host_kept", lit(True))).alias("kept"),
        *("failed", "host", "host_failure_rate", "host_kept", "key"),
    )


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > _WINDOW_WORDS,
                evaluate_once(_windows(words), _count_repeated_words),
            ).otherwise(0),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines = F.filter(split(text, "\n"), has_word)
    return evaluate_once(
        struct(split_on_whitespace(text).alias("words"), lines.alias("lines")),
        build_metrics,
    )


def _windows(words: Column) -> Column:
    starts = sequence(lit(0), size(words) - _WINDOW_WORDS)
    return transform(
        starts,
        lambda start: concat_ws(
            " ", *(words[start + offset] for offset in range(_WINDOW_WORDS))
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once. Texts with no such n-gram skip the sort."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["words"].isin(
                get(sorted_windows, index - 1)["words"],
                get(sorted_windows, index + 1)["words"],
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, index: get(starts, index + 1) - start)
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(_WINDOW_WORDS))
        )

    indexed_windows = transform(
        windows, lambda words, start: struct(words.alias("words"), start.alias("start"))
    )
    n_repeat_words = evaluate_once(
        evaluate_once(sort_array(indexed_windows), find_duplicate_starts),
        count_covered_words,
    )
    return when(
        size(array_distinct(windows)) < size(windows), n_repeat_words
    ).otherwise(0)


def _fit_beta_prior(
    host_counts: DataFrame, min_weight: float, max_weight: float
) -> tuple[float, float]:
    """Fit a beta prior to the hosts' failure rates and return its mean and its weight, measured in documents.

    This is the ANOVA estimator for a beta-binomial model: the more the hosts vary beyond sampling noise, the lower the
    prior's weight.
    """
    host_size = col("documents")
    host_failures = col("failures")
    n_hosts, n_documents, n_failures, sum_squared_sizes, sum_weighted_squared_rates = (
        host_counts.agg(
            F.count("*"),
            F.sum(host_size),
            F.sum(host_failures),
            F.sum(host_size * host_size),
            F.sum(host_failures * host_failures / host_size),
        ).first()
    )
    mean = n_failures / n_documents if n_hosts else 0.0
    if n_hosts < 2 or n_documents == n_hosts:
        return mean, min_weight
    mean_square_between = (sum_weighted_squared_rates - n_failures * mean) / (
        n_hosts - 1
    )
    mean_square_within = (n_failures - sum_weighted_squared_rates) / (
        n_documents - n_hosts
    )
    if mean_square_between <= mean_square_within:
        return mean, max_weight
    effective_host_size = (n_documents - sum_squared_sizes / n_documents) / (
        n_hosts - 1
    )
    return mean, min(
        max(
            effective_host_size
            * mean_square_within
            / (mean_square_between - mean_square_within),
            min_weight,
        ),
        max_weight,
    )

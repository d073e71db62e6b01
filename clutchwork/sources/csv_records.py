"""Detect and merge multiline CSV records without parsing each file sequentially.

Only a line with an odd number of quotes can start or end a multiline record. Each span between two such lines is
validated with aggregates over its lines, so text is only collected into a single task for confirmed records.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    every,
    explode,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
)

from clutchwork.functions import text as csv_text
from clutchwork.operators.joins import lookup_join
from clutchwork.operators.ordered import (
    with_window_measures,
    row_position,
    lag_value,
    running_min,
)
from clutchwork.operators.screening import prefiltered_join

_LINES_PER_CHUNK = 65_536


def merge_multiline_records(
    lines: DataFrame,
    num_fields: int,
    max_lines: int | None,
    trust_quotes: bool,
    persist: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge each run of lines that forms a valid record of `num_fields` fields into its first line.

    `lines` must have `file`, `line_no`, `line_text` and a `seq` that is consecutive across all files. The result adds
    `doubtful`, which is true for a merged record that could also be two rows with one stray quote each.
    """
    text = col("line_text")
    quote_flags = {
        "opens": csv_text.ends_inside_quotes(text),
        "closes": csv_text.starts_inside_quotes(text),
    }
    unbalanced_lines = persist(
        lines.filter(csv_text.has_unbalanced_quotes(text))
        .withColumns(quote_flags)
        .select("file", "seq", *quote_flags)
    )
    single_lines = lines.withColumn("doubtful", lit(False))
    if unbalanced_lines.isEmpty():
        return single_lines

    def explode_spans(spans: DataFrame) -> DataFrame:
        chunk = explode(sequence("first", "last", lit(_LINES_PER_CHUNK))).alias("chunk")
        seq = explode(
            sequence("chunk", least("last", col("chunk") + _LINES_PER_CHUNK - 1))
        ).alias("seq")
        return persist(
            spans.select("first", "last", chunk)
            .repartition(num_partitions, "chunk")
            .select("first", "last", seq)
        )

    num_partitions = lines.sparkSession.sparkContext.defaultParallelism
    span_lines = persist(
        prefiltered_join(
            lines,
            explode_spans(_find_quoted_spans(unbalanced_lines, max_lines)),
            ["seq"],
            "inner",
        )
    )
    is_ambiguous = lit(False) if trust_quotes else _ends_look_like_rows(num_fields)
    is_record = _is_well_formed(num_fields) & ~(
        is_ambiguous & _has_mostly_full_width_lines(num_fields)
    )
    valid_spans = persist(
        span_lines.groupBy("file", "first", "last")
        .agg(is_record.alias("is_record"))
        .filter("is_record")
    )
    record_spans = persist(_drop_overlapping_spans(valid_spans, persist))

    record_text = array_join(
        sort_array(collect_list(struct("seq", "line_text")))["line_text"], "\n"
    )
    merged_records = (
        lookup_join(span_lines, record_spans, ["first"], "left_semi")
        .groupBy("file", col("first").alias("seq"))
        .agg(
            F.min("line_no").alias("line_no"),
            record_text.alias("line_text"),
            is_ambiguous.alias("doubtful"),
        )
    )
    return prefiltered_join(
        single_lines, explode_spans(record_spans), ["seq"], "left_anti"
    ).unionByName(merged_records)


def _find_quoted_spans(unbalanced_lines: DataFrame, max_lines: int | None) -> DataFrame:
    """Return candidate records as consecutive unbalanced lines where `first` opens a quote and `last` closes it."""
    with_previous = with_window_measures(
        unbalanced_lines,
        ["file"],
        ["seq"],
        {"before": lag_value(struct("seq", "opens"))},
    )
    spans = with_previous.filter("before.opens AND closes").selectExpr(
        "before.seq AS first", "seq AS last"
    )
    return (
        spans
        if max_lines is None
        else spans.filter(col("last") - col("first") < max_lines)
    )


def _is_well_formed(num_fields: int) -> Column:
    """Check whether a span's lines would merge into `num_fields` correctly quoted fields."""
    text, quote = col("line_text"), lit('"')
    closed_text = when(col("seq") < col("last"), concat(text, quote)).otherwise(
        csv_text.strip_carriage_return(text)
    )
    delimiter_count = (
        _field_count(
            when(col("seq") > col("first"), concat(quote, closed_text)).otherwise(
                closed_text
            )
        )
        - 1
    )
    return F.sum(coalesce(delimiter_count, lit(num_fields))) == num_fields - 1


def _ends_look_like_rows(num_fields: int) -> Column:
    """Check whether a span's first and last lines each have `num_fields` fields, ignoring the unbalanced quote."""
    text = csv_text.strip_carriage_return(col("line_text"))
    is_row = _field_count(concat(text, lit('"'))).eqNullSafe(num_fields) | (
        size(split(text, ",")) == num_fields
    )
    return lit(num_fields > 1) & every(_is_inner_line() | is_row)


def _has_mostly_full_width_lines(num_fields: int) -> Column:
    """Check whether most of a span's non-empty inner lines have `num_fields` fields."""
    text = csv_text.strip_carriage_return(col("line_text"))
    full_width_count = count_if(
        _is_inner_line() & _field_count(text).eqNullSafe(num_fields)
    )
    return 2 * full_width_count > count_if(_is_inner_line() & (text != ""))


def _is_inner_line() -> Column:
    return ~col("seq").isin(col("first"), col("last"))


def _field_count(line: Column) -> Column:
    return array_size(csv_text.split_csv_line(line))


def _drop_overlapping_spans(
    spans: DataFrame, persist: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Keep alternate spans in each overlapping chain, since a line that closes one record cannot open the next."""
    numbered_spans = persist(
        with_window_measures(
            spans,
            ["file"],
            ["first"],
            {"before": lag_value(col("last")), "place": row_position()},
        )
    )
    negated_chain_start = running_min(
        when(~col("before").eqNullSafe(col("first")), -col("place"))
    )
    chain_offset = negated_chain_start.then(
        lambda negated_start: col("place") + negated_start
    )
    with_offset = with_window_measures(
        numbered_spans, ["file"], ["first"], {"in_chain": chain_offset}
    )
    return with_offset.filter(col("in_chain") % 2 == 0).select("first", "last")

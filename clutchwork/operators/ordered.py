"""Window calculations that stay exact and parallel on skewed data.

A plain window sends each group to one task. `with_window_measures` does the same for non-skewed groups, but
splits a skewed group into consecutive chunks. Each chunk gets its own window, and a small carryover table with
one row per chunk supplies the state from other chunks: the previous row, the running total so far, and so on.

The few columns this requires are materialized once for the rows of skewed groups. The chunk boundaries and the
carryover values both come from that copy, so skewed groups cost one extra scan of the table.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    collect_list,
    from_json,
    get,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    pmod,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from clutchwork.operators.joins import match
from clutchwork.operators.skew import HeavyGroups
from clutchwork.session import scratch_tables

_PIECE, _PLACE = "_piece", "_place"
_SAMPLES_PER_CHUNK = 16


class _WindowSpecs(NamedTuple):
    ordered: WindowSpec
    whole: WindowSpec

    def up_to(self, offset: int) -> WindowSpec:
        return self.ordered.rowsBetween(Window.unboundedPreceding, offset)


@dataclass(frozen=True)
class Measure:
    """A window calculation and the functions that combine its partial results across chunks.

    Attributes:
        value: The per-row input expression.
        within: Computes the partial result within the row's own chunk.
        summary: Aggregates a chunk's values into the summary that other chunks need.
        across: Computes each chunk's carryover value from the chunk summaries of its group.
        merge: Combines the partial result with the carryover value, which is null in non-skewed groups.
        finish: Derives the output column from the merged value.
        ordered: Whether the result depends on row order.
    """

    value: Column
    within: Callable[[_WindowSpecs], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, _WindowSpecs], Column]
    merge: Callable[[Column, Column], Column] = coalesce
    finish: Callable[[Column], Column] = lambda value: value
    ordered: bool = True

    def then(self, finish: Callable[[Column], Column]) -> "Measure":
        """Return a copy of this measure with `finish` applied to its result."""
        return replace(self, finish=lambda value: finish(self.finish(value)))


def lag_value(value: Column) -> Measure:
    """Build a measure for the previous row's `value`, null on the first row. Wrap nullable values in a struct."""
    return Measure(
        value=value,
        within=lambda windows: lag(value).over(windows.ordered),
        summary=lambda values: max_by(values, _PLACE),
        across=lambda last_value, windows: lag(last_value).over(windows.ordered),
    )


def is_last_row() -> Measure:
    """Build a measure that is true only on the last row."""
    return Measure(
        value=lit(True),
        within=lambda windows: lead(lit(True)).over(windows.ordered),
        summary=F.max,
        across=lambda has_rows, windows: lead(has_rows).over(windows.ordered),
        finish=lambda has_next: has_next.isNull(),
    )


def running_min(value: Column) -> Measure:
    """Build a measure for the minimum of `value` up to and including the current row."""
    return Measure(
        value=value,
        within=lambda windows: F.min(value).over(windows.up_to(0)),
        summary=F.min,
        across=lambda chunk_min, windows: F.min(chunk_min).over(windows.up_to(-1)),
        merge=least,
    )


def running_sum(value: Column) -> Measure:
    """Build a measure for the sum of a non-null `value` up to and including the current row."""
    return Measure(
        value=value,
        within=lambda windows: F.sum(value).over(windows.up_to(0)),
        summary=F.sum,
        across=lambda chunk_sum, windows: F.sum(chunk_sum).over(windows.up_to(-1)),
        merge=lambda partial, carryover: partial + coalesce(carryover, lit(0)),
    )


def row_position() -> Measure:
    """Build a measure for the 1-based row number, as a 64-bit integer."""
    return running_sum(lit(1))


def group_aggregate(agg_func: Callable[[Column], Column], value: Column) -> Measure:
    """Build a measure for `F.min`, `F.max` or `F.sum` of `value` over the whole group, ignoring `restart` columns."""
    return Measure(
        value=value,
        within=lambda windows: agg_func(value).over(windows.whole),
        summary=agg_func,
        across=lambda partial, windows: agg_func(partial).over(windows.whole),
        merge=lambda partial, group_result: coalesce(group_result, partial),
        ordered=False,
    )


def with_window_measures(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str | Column],
    measures: Mapping[str, Measure],
    *,
    restart: Sequence[str] = (),
    heavy: HeavyGroups | None = None,
) -> DataFrame:
    """Add one column per measure, computed over each `key_cols` group, with a single shuffle of the rows.

    Args:
        df: The input. It is scanned more than once, so materialize it first if it is expensive to compute.
        key_cols: The grouping columns, possibly empty. Null keys form a group.
        order_by: The sort columns, ascending with nulls first. They must uniquely order the rows of each group.
        measures: The measures to compute, keyed by output column name.
        restart: Ordered measures reset for each value of these columns within a group.
        heavy: The skewed groups for `key_cols` or a subset of them, if known. Detected from `df` by default.
    """
    heavy = HeavyGroups(df, key_cols) if heavy is None else heavy
    if heavy:
        if any(measure.ordered for measure in measures.values()):
            chunked_df, carryover_df = _split_skewed_groups(
                df, key_cols, restart, order_by, measures, heavy
            )
        else:
            chunked_df = df.withColumn(
                _PIECE, pmod(xxhash64(*order_by), heavy.pieces_of_row())
            )
            inputs_df = chunked_df.filter(heavy.contains_row()).select(
                *key_cols, *restart, _PIECE, *_measure_input_columns(measures)
            )
            carryover_df = _compute_chunk_carryover(
                inputs_df, key_cols, restart, measures
            )
        # The carryover has one row per chunk and restart value, so it scales with the task count, not the data size.
        measured_df = match(
            _with_chunk_measures(
                chunked_df, [*key_cols, _PIECE], restart, order_by, measures
            ),
            broadcast(carryover_df),
            [*key_cols, *restart, _PIECE],
            "left",
        )
    else:
        measured_df = _with_chunk_measures(df, key_cols, restart, order_by, measures)

    def finalize(name: str, measure: Measure) -> Column:
        partial = F.col(f"_within_{name}")
        return measure.finish(
            measure.merge(partial, F.col(f"_carried_{name}")) if heavy else partial
        )

    temp_cols = [
        _PIECE,
        _PLACE,
        *(f"_{prefix}_{name}" for prefix in ("within", "carried") for name in measures),
    ]
    return measured_df.withColumns(
        {name: finalize(name, measure) for name, measure in measures.items()}
    ).drop(*temp_cols)


def _windows(
    key_cols: Sequence[str], restart: Sequence[str], order_by: Sequence[str | Column]
) -> _WindowSpecs:
    return _WindowSpecs(
        Window.partitionBy(*key_cols, *restart).orderBy(*order_by),
        Window.partitionBy(*key_cols),
    )


def _with_chunk_measures(
    df: DataFrame,
    key_cols: Sequence[str],
    restart: Sequence[str],
    order_by: Sequence[str | Column],
    measures: Mapping[str, Measure],
) -> DataFrame:
    windows = _windows(key_cols, restart, order_by)
    if (
        key_cols
        and restart
        and len({measure.ordered for measure in measures.values()}) > 1
    ):
        # Repartition and sort up front so the whole-group and ordered windows share one shuffle and one sort.
        df = df.repartition(*key_cols).sortWithinPartitions(
            *key_cols, *restart, *order_by
        )
    return df.withColumns(
        {
            f"_within_{name}": measure.within(windows)
            for name, measure in measures.items()
        }
    )


def _measure_input_columns(measures: Mapping[str, Measure]) -> list[Column]:
    return [
        measure.value.alias(f"_carried_{name}") for name, measure in measures.items()
    ]


def _compute_chunk_carryover(
    inputs_df: DataFrame,
    key_cols: Sequence[str],
    restart: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    windows = _windows(key_cols, restart, [_PIECE])
    measures_by_col = {
        f"_carried_{name}": measure for name, measure in measures.items()
    }
    return (
        inputs_df.groupBy(*key_cols, *restart, _PIECE)
        .agg(
            *(
                measure.summary(F.col(name)).alias(name)
                for name, measure in measures_by_col.items()
            )
        )
        .withColumns(
            {
                name: measure.across(F.col(name), windows)
                for name, measure in measures_by_col.items()
            }
        )
    )


def _split_skewed_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    restart: Sequence[str],
    order_by: Sequence[str | Column],
    measures: Mapping[str, Measure],
    heavy: HeavyGroups,
) -> tuple[DataFrame, DataFrame]:
    """Split skewed groups into consecutive chunks and return `df` with chunk ids, plus the carryover per chunk."""
    sort_cols = [
        F.col(col) if isinstance(col, str) else col for col in (*key_cols, *order_by)
    ]
    sort_key = struct(*(col.alias(f"_{i}") for i, col in enumerate(sort_cols)))
    is_skewed = heavy.contains_row()
    keyed_df = df.withColumn(_PLACE, when(is_skewed, sort_key))
    with scratch_tables(df.sparkSession) as store:
        inputs_df = store(
            keyed_df.filter(is_skewed).select(
                *key_cols, *restart, _PLACE, *_measure_input_columns(measures)
            )
        )
        chunk_id = _assign_chunk_id(inputs_df.select(_PLACE), heavy.rows_per_piece)
        carryover_df = _compute_chunk_carryover(
            inputs_df.withColumn(_PIECE, chunk_id), key_cols, restart, measures
        )
        # The broadcast would collect these rows anyway. Collecting now frees the scratch table, which would
        # otherwise accumulate with every micro-batch of a stream.
        return keyed_df.withColumn(_PIECE, chunk_id), df.sparkSession.createDataFrame(
            carryover_df.toArrow(), carryover_df.schema
        )


def _assign_chunk_id(sort_keys_df: DataFrame, rows_per_chunk: float) -> Column:
    """Return each row's chunk id, given the sort keys of all rows in skewed groups. A non-skewed group is one chunk.

    Boundaries are evenly spaced over a random sample, as in range partitioning. They are embedded in the plan
    as a literal, so every scan and every task retry assigns a row to the same chunk.
    """
    fraction = min(1.0, _SAMPLES_PER_CHUNK / rows_per_chunk)
    stride = max(1, round(fraction * rows_per_chunk))
    boundary_keys = F.filter(
        sort_array(collect_list(_PLACE)), lambda _, i: (i + 1) % stride == 0
    )
    keys_json, count = (
        sort_keys_df.sample(fraction, seed=2)
        .agg(to_json(boundary_keys), size(boundary_keys))
        .first()
    )
    boundaries = sort_array(
        from_json(lit(keys_json), ArrayType(sort_keys_df.schema[_PLACE].dataType))
    )
    return when(
        isnotnull(_PLACE), _count_boundaries_below(F.col(_PLACE), boundaries, count)
    ).otherwise(0)


def _count_boundaries_below(
    sort_key: Column, boundaries: Column, num_boundaries: int
) -> Column:
    """Count the sorted `boundaries` that are less than `sort_key`, using binary search."""
    steps = lit([2**power for power in range(num_boundaries.bit_length(), -1, -1)])
    return aggregate(
        steps,
        lit(0),
        lambda low, step: when(
            get(boundaries, low + step - 1) < sort_key, low + step
        ).otherwise(low),
    )

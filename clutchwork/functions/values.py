"""General-purpose column expression helpers."""

import math
from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import chain
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    lit,
    try_element_at,
    when,
)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND; true if there are none."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with OR; false if there are none."""
    return reduce(or_, conditions, lit(False))


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first matching (condition, value) rule, or `default` if none matches."""
    case_expr = None
    for condition, value in rules:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def recode(value: Column, mapping: Mapping, default: object = None) -> Column:
    """Look up `value` in a small mapping by exact match, falling back to `default`."""
    if not mapping:
        return lit(default)
    mapped_value = try_element_at(
        create_map(*map(lit, chain.from_iterable(mapping.items()))), value
    )
    return mapped_value if default is None else coalesce(mapped_value, lit(default))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true."""
    empty_array = array().cast("array<string>")
    return concat(
        *(
            when(condition, array(lit(label))).otherwise(empty_array)
            for label, condition in conditions.items()
        )
    )


def is_finite(value: Column) -> Column:
    """Return whether `value` is neither NaN nor infinite; null for null input."""
    return F.abs(value) < math.inf


def is_measured(value: Column) -> Column:
    """Return whether a climate value is finite and non-zero. Exposure tables use 0 as the missing-value sentinel."""
    return is_finite(value) & (value != 0)

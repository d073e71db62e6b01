"""Column expressions for parsing manually entered dates and bucketing them by week."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_sub,
    dayofyear,
    floor,
    lit,
    regexp_substr,
    replace,
    weekday,
    when,
)

_DATE_PREFIX_PATTERN = r"^[0-9]{4}([-/])[0-9]{1,2}\1[0-9]{1,2}(?![0-9])"


def parse_date(text: Column) -> Column:
    """Parse a leading year-first date, such as 2021-06-04 or 2021/6/4, or return null if there is none.

    Anything after the date, usually a time, is ignored.
    """

    def cast_to_date(date_text: Column) -> Column:
        return replace(date_text, lit("/"), lit("-")).try_cast("date")

    # Fast path: when both separators are in the expected positions, a cast is much faster than the regex fallback.
    separator = text.substr(5, 1)
    has_separators = separator.isin("-", "/") & text.substr(7, 2).contains(separator)
    return coalesce(
        when(has_separators, cast_to_date(text)),
        cast_to_date(regexp_substr(text, lit(_DATE_PREFIX_PATTERN))),
    )


def week_start_date(date: Column) -> Column:
    """Return the Monday of the week containing `date`."""
    return date_sub(date, weekday(date))


def week_of_season(date: Column) -> Column:
    """Return the week number (1 to 53) in seven-day blocks from 1 January, so that years can be pooled."""
    return (floor((dayofyear(date) - 1) / 7) + 1).cast("int")

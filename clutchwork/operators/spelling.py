"""Fuzzy matching of misspelt names to reference names within edit distance 1, without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    explode,
    floor,
    left,
    length,
    lit,
    lower,
    sequence,
    sha2,
    struct,
    substr,
    trim,
    unhex,
    when,
)

from clutchwork.operators.joins import shuffled


def _normalise_name(column: str) -> Column:
    return lower(trim(column))


def _patterns(names_df: DataFrame, column: str, other_df: DataFrame) -> DataFrame:
    """Return one row per name and `pattern`: the normalised name as is, or with a wildcard on or beside one character.

    Two names share a pattern if and only if they differ by at most one insertion, deletion or substitution.
    Names too long to match any in `other_df` are skipped, so long outlier strings generate no patterns.
    """
    max_length = other_df.agg(F.max(length(_normalise_name(column)))).first()[0] or 0
    # Even slots are between characters and odd slots are on them; slot -1 means no wildcard.
    slot, normalised = col("slot"), col("folded")
    prefix = left(normalised, floor(slot / 2).cast("int"))
    suffix = substr(normalised, (ceil(slot / 2) + 1).cast("int"))
    pattern = when(slot < 0, concat(lit(":"), normalised)).otherwise(
        concat(length(prefix).cast("string"), lit(":"), prefix, suffix)
    )
    return (
        names_df.select(column, _normalise_name(column).alias("folded"))
        .withColumn("length", length(normalised))
        .filter(col("length") <= max_length + 1)
        .withColumn("slot", explode(sequence(lit(-1), 2 * col("length"))))
        .select(
            column,
            unhex(sha2(pattern, 256)).alias("pattern"),
            (slot >= 0).cast("int").alias("distance"),
        )
    )


def find_closest_spelling(
    names_df: DataFrame, reference_df: DataFrame, column: str
) -> DataFrame:
    """Return the closest `suggestion` and its `distance` for each distinct name within one edit of a reference name.

    Case and surrounding spaces are ignored. Ties go to the first name in code point order. That name is chosen
    per pattern before the join, so many similar reference names do not cause join fan-out.
    """
    suggestions_df = (
        _patterns(reference_df, column, names_df)
        .groupBy("pattern")
        .agg(F.min(column).alias("suggestion"))
    )
    return (
        _patterns(names_df, column, reference_df)
        .join(shuffled(suggestions_df), "pattern")
        .groupBy(column)
        .agg(F.min(struct("distance", "suggestion")).alias("best"))
        .select(column, "best.suggestion", "best.distance")
    )

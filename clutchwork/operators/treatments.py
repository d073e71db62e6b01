"""Before-after control-impact (BACI) design for predator treatments with staggered start years."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lead, row_number, when

from clutchwork.functions.values import first_match
from clutchwork.operators.joins import lookup_join
from clutchwork.session import materialize
from clutchwork.study import SITE_YEAR, TREATMENTS

CONTROL = "control"
BEFORE = "before"
AFTER = "after"
WITHDRAWN = "withdrawn"


def unpivot_treatment_flags(management_df: DataFrame) -> DataFrame:
    """Unpivot to one row per site, year and `treatment`, keeping rows whose `flag` is 0 or 1."""
    flags_df = management_df.unpivot(
        list(SITE_YEAR), list(TREATMENTS), "treatment", "flag"
    )
    return flags_df.filter(col("flag").isin(0, 1))


def find_treatment_spells(management_df: DataFrame) -> DataFrame:
    """Find runs of consecutive treated years per site and treatment, marked `withdrawn` if the next year's flag is 0."""
    year_window = Window.partitionBy("site", "treatment").orderBy("year")
    year = col("year").cast("long")
    is_treated = col("flag") == 1
    is_untreated_next_year = (lead(year).over(year_window) == year + 1) & ~lead(
        is_treated
    ).over(year_window)
    return (
        unpivot_treatment_flags(management_df)
        .withColumn("withdrawn", is_untreated_next_year.eqNullSafe(True))
        .filter(is_treated)
        .withColumn("spell", year - row_number().over(year_window))
        .groupBy("site", "treatment", "spell")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            count("*").cast("int").alias("years"),
            row_number()
            .over(Window.partitionBy("site", "treatment").orderBy("spell"))
            .alias("spell_number"),
            bool_or("withdrawn").alias("withdrawn"),
        )
        .drop("spell")
    )


def label_periods(management_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """For each treatment, label the study sites' years as control, before, after or withdrawn."""
    is_treated = col("flag") == 1
    start = col("start_year")
    first_treated_year = F.min(when(is_treated, col("year"))).over(
        Window.partitionBy("treatment", "site")
    )
    period = first_match(
        [(start.isNull(), CONTROL), (col("year") < start, BEFORE), (is_treated, AFTER)],
        WITHDRAWN,
    )
    return (
        unpivot_treatment_flags(management_df.join(sites_df, "site", "left_semi"))
        .withColumn("start_year", first_treated_year)
        .select("treatment", *SITE_YEAR, start, period.alias("period"))
    )


def compute_control_differences(
    periods_df: DataFrame, predation_df: DataFrame
) -> DataFrame:
    """Return the before and after years with `gap`: the site's predation rate minus that year's pooled control rate."""
    observed_df = materialize(periods_df.join(predation_df, list(SITE_YEAR)))
    control_rates_df = (
        observed_df.filter(col("period") == CONTROL)
        .groupBy("treatment", "year")
        .agg((F.sum("predations") / F.sum("exposure_days")).alias("control_rate"))
    )
    impact_df = observed_df.filter(col("period").isin(BEFORE, AFTER))
    joined_df = lookup_join(
        impact_df, control_rates_df, ["treatment", "year"], "inner", spread_by="site"
    )
    return joined_df.withColumn(
        "gap", col("predations") / col("exposure_days") - col("control_rate")
    )

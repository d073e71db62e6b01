"""A study's input tables and the tables derived from them, as lazy DataFrames."""

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, pmod, xxhash64

from clutchwork import schemas
from clutchwork.functions.text import normalize_text
from clutchwork.operators.audit import drop_censored
from clutchwork.operators.broods import fledged_broods
from clutchwork.operators.covariates import build_exposure_table, join_cohort_management
from clutchwork.operators.fates import one_hot_encode_fates
from clutchwork.operators.histories import collapse_histories
from clutchwork.operators.intervals import build_intervals
from clutchwork.operators.skew import (
    HeavyGroups,
    estimate_size_bytes,
    estimate_sort_partitions,
)
from clutchwork.operators.visits import scope_visits
from clutchwork.session import apply_tuning_settings
from clutchwork.sources.inline import create_inline_table
from clutchwork.sources.tables import read_table
from clutchwork.study import DEFAULT_STUDY, NEST, PREDATION, SITE_YEAR, Study

# Session config key for the log size, in bytes, above which the cleaning step gzips its CSV output.
LARGE_LOG_BYTES_KEY = "spark.clutchwork.largeLogBytes"
_DEFAULT_LARGE_LOG_BYTES = 32 << 20

_STUDY_SPARK_CONF = {
    # The JVM does not JIT-compile larger methods, which whole-stage codegen emits for wide tables like the exposure table.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Jobs write several copies of log-sized tables, and zstd compresses them better than the default codec.
    "spark.sql.parquet.compression.codec": "zstd",
    # 16 MB of log is about two million visits, which a single task sorts to collapse their histories.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Shuffle sizes are measured compressed; intervals need ten times that space to sort, join and aggregate into cells.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


class StudyData:
    """Shared input for all jobs: the tables in one data directory under one study configuration.

    Skew detection for nests and sites runs on the log at most once, and every step reuses the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        study: Study = DEFAULT_STUDY,
        tables: Mapping[str, DataFrame] | None = None,
    ):
        apply_tuning_settings(spark, _STUDY_SPARK_CONF)
        self.spark = spark
        self.data_dir = str(data_dir)
        self.study = study
        self._tables = dict(tables or {})
        self._first_log = None

    def table(self, name: str) -> DataFrame:
        """Return the input table `name`, loading it on first access."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    def replacing(self, **tables: DataFrame) -> "StudyData":
        """Return a copy with the given input tables replaced, for example by their corrected versions."""
        updated = StudyData(
            self.spark, self.data_dir, self.study, {**self._tables, **tables}
        )
        updated._first_log = (
            self._tables.get("nest_visits")
            if self._first_log is None
            else self._first_log
        )
        return updated

    @property
    def log(self) -> DataFrame:
        """The raw visit log."""
        return self.table("nest_visits")

    @property
    def sites(self) -> DataFrame:
        """The sites included in the study."""
        if self.study.sites is None:
            return self.table("study_sites")
        return create_inline_table(
            self.spark, [(site,) for site in self.study.sites], schemas.STUDY_SITES
        )

    @property
    def management(self) -> DataFrame:
        """Predator treatments by site and year."""
        return self.table("site_management")

    @property
    def climate(self) -> DataFrame:
        """Climate by site and year."""
        return self.table("site_climate")

    @property
    def changes(self) -> DataFrame:
        """The change feed of corrections to the log."""
        return self.table("visit_changes")

    @property
    def archive(self) -> DataFrame:
        """Archived exposure tables that other teams saved and edited manually."""
        return self.table("exposure_archive")

    @cached_property
    def is_large(self) -> bool:
        """Whether the log is large enough to justify extra CPU time to save disk space."""
        return estimate_size_bytes(self.log) > int(
            self.spark.conf.get(LARGE_LOG_BYTES_KEY, str(_DEFAULT_LARGE_LOG_BYTES))
        )

    @cached_property
    def heavy_nests(self) -> HeavyGroups:
        """Skewed nest ids, which have too many visits for one task."""
        return HeavyGroups(self.log, ["nest"])

    @cached_property
    def heavy_tidied_nests(self) -> HeavyGroups:
        """Skewed nest ids after normalization, which merges some ids just as a CSV round trip does."""
        return HeavyGroups(
            self.log.withColumn("nest", normalize_text(col("nest"))), ["nest"]
        )

    @cached_property
    def heavy_sites(self) -> HeavyGroups:
        """Skewed sites, which have too many visits for one task."""
        return HeavyGroups(self.log, ["site"])

    @cached_property
    def _sorting_tasks(self) -> int | None:
        # Estimate from the original log: a corrected log has the same scan tasks, and probing it would rerun its joins.
        return estimate_sort_partitions(
            self.log if self._first_log is None else self._first_log
        )

    @cached_property
    def _heavy_sorted_nests(self) -> HeavyGroups:
        return HeavyGroups(self.log, ["nest"], self._sorting_tasks)

    def visits(self) -> DataFrame:
        """Return the visits in the study's scope, with parsed dates and tags."""
        # A list of site names is pushed down as a scan filter, whereas a table requires a join.
        return scope_visits(
            self.log, self.study.sites or self.sites, self.study, self.heavy_sites
        )

    def sortable_visits(self) -> DataFrame:
        """Return the visits in partitions of bounded size, for the sort that finds each nest's first or last visit."""
        visits_df = self.visits()
        num_partitions = self._sorting_tasks
        skewed_nests = self._heavy_sorted_nests
        if num_partitions is None:
            return visits_df
        salt_cols = (
            [pmod(xxhash64("seq"), skewed_nests.pieces_of_row())]
            if skewed_nests
            else []
        )
        return visits_df.repartition(num_partitions, "nest", *salt_cols)

    def per_nest(self, aggregate: Callable[..., DataFrame], *args) -> DataFrame:
        """Apply `aggregate(visits, *args)` with bounded sort sizes. It must aggregate each nest independently.

        In a large log, each non-skewed nest is fully aggregated within one partition. Only the salted partial results
        of skewed nests are merged in a second shuffle, whose task count does not grow with the log.
        """
        visits_df = self.visits()
        num_partitions = self._sorting_tasks
        skewed_nests = self._heavy_sorted_nests
        if num_partitions is None or not skewed_nests:
            return aggregate(self.sortable_visits(), *args)
        non_skewed_df = visits_df.filter(~skewed_nests.contains_row()).repartition(
            num_partitions, "nest"
        )
        salted_df = self.sortable_visits().filter(skewed_nests.contains_row())
        return aggregate(non_skewed_df, *args).unionByName(aggregate(salted_df, *args))

    def intervals(self, stage: str | None = None) -> DataFrame:
        """Return every visit with its exposure and outcome, for one stage or both."""
        return build_intervals(self.visits(), self.study, stage, self.heavy_nests)

    def outcomes(self, stage: str | None = None) -> DataFrame:
        """Return one row per history, for one stage or both."""
        return self.per_nest(collapse_histories, self.study, stage)

    def exposure(self, stage: str | None = None) -> DataFrame:
        """Return the exposure table for one stage or both."""
        return build_exposure_table(
            self.intervals(stage),
            self.management,
            self.climate,
            self.study,
            self.heavy_sites,
        )

    def model_intervals(self) -> DataFrame:
        """Return the intervals that pass cleaning and last at least a day, with one-hot fate flags.

        `nest` and `species` are normalized as in a CSV round trip. `site` is not, so it still joins to the covariates.
        """
        normalized_cols = {
            name: normalize_text(col(name)) for name in ("nest", "species")
        }
        encoded_df = one_hot_encode_fates(self.intervals()).withColumns(normalized_cols)
        return drop_censored(
            encoded_df, ["stage", "nest"], self.heavy_tidied_nests
        ).filter(col("exposure") > 0)

    def broods(self) -> DataFrame:
        """Return the fledged broods, without treatment columns."""
        return self.per_nest(fledged_broods, self.study)

    def brood_table(self) -> DataFrame:
        """Return the fledged broods joined to the treatments for the year each was first observed."""
        joined_df = join_cohort_management(
            self.broods(),
            self.management,
            self.study.missing_covariate,
            self.heavy_sites,
        )
        return joined_df.select(*schemas.BROODS.names)

    def nest_predation(self) -> DataFrame:
        """Return nest-stage `exposure_days` and `predations` for each site and year with positive exposure."""
        agg_exprs = F.sum("exposure").alias("exposure_days"), count_if(
            col("outcome") == PREDATION
        ).alias("predations")
        return (
            self.intervals(NEST)
            .groupBy(*SITE_YEAR)
            .agg(*agg_exprs)
            .filter(col("exposure_days") > 0)
        )

"""Jobs that build all five study tables and their reports in a single resumable run."""

import dataclasses
import hashlib
import json
import logging
from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit, struct

from clutchwork import storage
from clutchwork.dataset import StudyData
from clutchwork.plans.cleaning import clean_saved_exposure, write_audit_reports
from clutchwork.plans.preparation import bin_brood_exposure
from clutchwork.session import materialize, resolve_output_folder, run_concurrently
from clutchwork.sources.inline import create_inline_table
from clutchwork.sources.sinks import is_write_complete, write_csv
from clutchwork.sources.tables import check_tables, locate_table
from clutchwork.study import CHICK, DEFAULT_STUDY, NEST, Study

logger = logging.getLogger(__name__)

# Default sites for `site_list_study`, used when the study settings do not specify any.
CORE_SITES = (
    "Zelsoholt Flats",
    "Greronesk Shoal West",
    "Ovemawyn Lagoon North",
    "Yarkalorn Pit No. 2",
    "Galdedun Shoal East",
    "Osknowold Lagoon",
    "Wenlavelt Pit, Upper",
    "Fentomarl Island South",
    "Vormofell Pit West",
    "Falvotarn Island North",
)

_INPUT_TABLE_NAMES = ("nest_visits", "site_management", "site_climate")
_AUDIT_REPORTS = ("fate_audit", "audit_summary", "bad_nests")
_COVERAGE_SCHEMA = "exposure_days long, first_year int, last_year int"


def study_full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Build and write both exposure tables, their cleaned versions and the brood table; return a manifest.

    The audit reports and the brood histogram are written alongside them. A rerun with the same `output_dir`
    rebuilds only the outputs that are missing, incomplete, or were built from different inputs or settings.
    """

    def describe(df: DataFrame) -> list[Sequence]:
        return df.agg(*_summary_aggs(count_distinct("site"))).collect()

    folder = resolve_output_folder(spark, output_dir, "study_full_run")
    manifest = _save_missing_outputs(
        StudyData(spark, data_dir, study), folder, describe
    )
    return create_inline_table(
        spark,
        manifest,
        f"table_name string, row_count long, sites long, {_COVERAGE_SCHEMA}",
    )


def site_list_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write the five study tables for the configured sites and return summary statistics per table and site.

    No site table is required. Site names must match exactly; an unmatched name is reported with zero counts.
    """
    study = (
        dataclasses.replace(study, sites=CORE_SITES) if study.sites is None else study
    )

    def describe(df: DataFrame) -> list[Sequence]:
        # Wrap the id in a struct so that the distinct count includes null ids.
        per_site = df.groupBy("site").agg(
            *_summary_aggs(count_distinct(struct("nest")))
        )
        stats_by_site = {site: stats for site, *stats in per_site.collect()}
        return [
            (site, *stats_by_site.get(site, (0, 0, 0, None, None)))
            for site in study.sites
        ]

    folder = resolve_output_folder(spark, output_dir, "site_list_study")
    report = _save_missing_outputs(StudyData(spark, data_dir, study), folder, describe)
    return create_inline_table(
        spark,
        report,
        f"table_name string, site string, row_count long, nests long, {_COVERAGE_SCHEMA}",
    )


def _save_missing_outputs(
    data: StudyData, folder: str, describe: Callable[[DataFrame], list[Sequence]]
) -> list[Sequence]:
    """Write missing or stale outputs to `folder`. Return each table's `describe` rows, prefixed with its name."""
    spark = data.spark
    input_tables = (
        [*_INPUT_TABLE_NAMES, "study_sites"]
        if data.study.sites is None
        else _INPUT_TABLE_NAMES
    )
    check_tables(spark, data.data_dir, input_tables)
    run = _ResumableRun(
        spark, folder, _compute_fingerprint(data, input_tables, describe.__qualname__)
    )

    def save_table(name: str, build: Callable[[], DataFrame]) -> list[Sequence]:
        def build_and_write() -> list[Sequence]:
            df = build()
            write = partial(write_csv, df, run.path(name), data.is_large)
            summary_rows, _ = run_concurrently(spark, lambda: describe(df), write)
            return [(name, *row) for row in summary_rows]

        return run.step([name], build_and_write)

    def save_stage_tables(stage: str) -> list[Sequence]:
        get_cleaned = cache(lambda: clean_saved_exposure(data, folder, stage))
        summary_rows = save_table(
            f"{stage}_exposure", lambda: materialize(data.exposure(stage).drop("stage"))
        )
        summary_rows += save_table(f"clean_{stage}_exposure", get_cleaned)
        if stage == NEST:
            run.step(_AUDIT_REPORTS, lambda: write_audit_reports(get_cleaned(), folder))
        return summary_rows

    def save_brood_tables() -> list[Sequence]:
        get_broods = cache(lambda: materialize(data.brood_table()))
        histogram_name = "brood_exposure_histogram"
        summary_rows = save_table("brood_proportions", get_broods)
        run.step(
            [histogram_name],
            lambda: write_csv(
                bin_brood_exposure(get_broods()), run.path(histogram_name)
            ),
        )
        return summary_rows

    results = run_concurrently(
        spark,
        partial(save_stage_tables, NEST),
        partial(save_stage_tables, CHICK),
        save_brood_tables,
    )
    return [row for summary_rows in results for row in summary_rows]


@dataclasses.dataclass(frozen=True)
class _ResumableRun:
    """Tracks completed steps with marker files in the output folder, so that a rerun can skip them."""

    spark: SparkSession
    folder: str
    fingerprint: str

    def path(self, name: str) -> str:
        return storage.join_path(self.folder, name)

    def step(
        self, outputs: Sequence[str], task: Callable[[], list | None]
    ) -> list | None:
        """Run `task`, or return its saved result if `outputs` were already built from the same inputs and settings."""
        marker_path = storage.join_path(self.folder, "_receipts", outputs[0])
        # The fingerprint is written last, so a truncated marker file never matches.
        result, _, fingerprint = (
            storage.read_text_file(self.spark, marker_path) or ""
        ).partition("\n")
        if fingerprint == self.fingerprint and all(
            is_write_complete(self.spark, self.path(name)) for name in outputs
        ):
            logger.info("kept %s", ", ".join(outputs))
            return json.loads(result)
        storage.write_text_file(self.spark, marker_path, "unfinished")
        result = task()
        storage.write_text_file(
            self.spark, marker_path, f"{json.dumps(result)}\n{self.fingerprint}"
        )
        logger.info("saved %s", ", ".join(outputs))
        return result


def _summary_aggs(distinct_count: Column) -> list[Column]:
    return [
        count("*"),
        distinct_count,
        coalesce(F.sum("exposure"), lit(0)),
        F.min("year"),
        F.max("year"),
    ]


def _compute_fingerprint(
    data: StudyData, input_tables: Sequence[str], report_type: str
) -> str:
    """Return a hash that changes whenever an input file, a study setting or the report type changes."""
    files_fingerprint = storage.fingerprint_files(
        data.spark,
        [locate_table(data.spark, data.data_dir, name) for name in input_tables],
    )
    return hashlib.sha256(
        json.dumps(
            [files_fingerprint, dataclasses.asdict(data.study), report_type]
        ).encode()
    ).hexdigest()

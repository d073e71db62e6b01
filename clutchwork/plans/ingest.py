"""Jobs that ingest the field crews' CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, struct

from clutchwork.dataset import StudyData
from clutchwork.operators.exports import FILE_ORDER, parse_exports
from clutchwork.operators.visits import filter_stage
from clutchwork.session import (
    cached,
    materialize,
    resolve_output_folder,
    run_concurrently,
)
from clutchwork.sources.sinks import write_csv, write_parquet
from clutchwork.sources.tables import read_export_lines
from clutchwork.storage import join_path
from clutchwork.study import CHICK, DEFAULT_STUDY, NEST, Study


def visit_export_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the exports into a typed visit table and a quarantine table; return each line's values or error."""
    visits, quarantine = _ingest(
        spark, data_dir, resolve_output_folder(spark, output_dir, "visit_export_ingest")
    )
    return visits.unionByName(quarantine.drop("line_text"), allowMissingColumns=True)


def exposure_from_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Build and write both exposure tables directly from the exports. File name and line order break ties."""
    folder = resolve_output_folder(spark, output_dir, "exposure_from_exports")
    visits, _ = _ingest(spark, data_dir, folder)
    visit_log = visits.withColumn("seq", struct(*FILE_ORDER))
    exposure = StudyData(spark, data_dir, study, {"nest_visits": visit_log}).exposure()
    flattened = materialize(exposure.select("seq.*", "*").drop("seq"))
    run_concurrently(
        spark,
        lambda: write_csv(
            filter_stage(flattened, NEST).drop("stage"),
            join_path(folder, "export_nest_exposure"),
        ),
        lambda: write_csv(
            filter_stage(flattened, CHICK).drop("stage"),
            join_path(folder, "export_chick_exposure"),
        ),
    )
    return flattened


def _ingest(spark: SparkSession, data_dir: str, folder: str) -> list[DataFrame]:
    """Write and return the visits parsed from valid lines, and the rejected lines with their raw text."""
    is_valid = isnull("problem")
    with cached(parse_exports(read_export_lines(spark, data_dir))) as parsed:
        visits = parsed.filter(is_valid).drop("problem", "line_text")
        rejected = parsed.filter(~is_valid).select(*FILE_ORDER, "line_text", "problem")
        return run_concurrently(
            spark,
            lambda: write_parquet(visits, join_path(folder, "export_visits")),
            lambda: write_parquet(rejected, join_path(folder, "export_quarantine")),
        )

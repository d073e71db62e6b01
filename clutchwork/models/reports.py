"""Writers for small model outputs: coefficients, convergence reports and held-out scores."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from clutchwork.session import resolve_output_folder
from clutchwork.sources.inline import create_inline_table
from clutchwork.sources.sinks import write_csv
from clutchwork.storage import join_path

logger = logging.getLogger(__name__)


class IterativeFit(Protocol):
    """A fit result that reports its pass count and convergence status."""

    passes: int
    converged: bool


def resolve_model_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the output folder for the named model."""
    return join_path(resolve_output_folder(spark, output_dir, name), name)


def save_report(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, path: str
) -> DataFrame:
    """Write a small set of rows to a single CSV file and return them as a DataFrame."""
    report_df = create_inline_table(spark, rows, schema)
    write_csv(report_df.coalesce(1), path)
    return report_df


def save_convergence_report(
    spark: SparkSession, fits: Mapping[str, IterativeFit], folder: str
) -> None:
    """Write each named fit's status to the `convergence` report, and log a warning for any that did not converge."""
    for name, fit in fits.items():
        if not fit.converged:
            logger.warning(
                "the %s fit in %s had not converged after %d passes",
                name,
                folder,
                fit.passes,
            )
    rows = [(name, fit.converged, fit.passes) for name, fit in fits.items()]
    save_report(
        spark,
        rows,
        "model string, converged boolean, passes int",
        join_path(folder, "convergence"),
    )

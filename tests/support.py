"""Helpers for building small test datasets and comparing results."""

import csv
import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from clutchwork.plain_sql import build_sql_statement
from clutchwork.schemas import INPUT_TABLES


def make_input_table(name: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow input table from dicts or tuples, filling missing columns with nulls."""
    schema = to_arrow_schema(INPUT_TABLES[name])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_study(output_dir: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write the input tables to `output_dir` as Parquet and return its path. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_input_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_input(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def copy_study(
    data_dir: str, output_dir: Path, **overrides: Iterable[Mapping | Sequence]
) -> str:
    """Copy the input tables to `output_dir`, replacing those given in `overrides`."""
    return write_study(
        output_dir,
        **{name: read_input(data_dir, name) for name in INPUT_TABLES} | overrides,
    )


def run_reference_sql(name: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run the reference SQL statement `name` in DuckDB on `data_dir`, replacing the tables given in `overrides`."""
    with duckdb.connect() as conn:
        for table_name in INPUT_TABLES:
            table = (
                overrides[table_name]
                if table_name in overrides
                else pq.read_table(f"{data_dir}/{table_name}.parquet")
            )
            conn.register(table_name, table)
        return conn.sql(build_sql_statement(name)).to_arrow_table()


def run_reference_sql_rows(
    name: str, data_dir: str, **overrides: pa.Table
) -> list[dict]:
    """Return the result of `run_reference_sql` as a list of dicts."""
    return run_reference_sql(name, data_dir, **overrides).to_pylist()


def reference_corrected_log(data_dir: str) -> pa.Table:
    """Return the visit log with its change feed applied by the reference SQL."""
    return run_reference_sql("visit_log_upsert", data_dir).drop_columns("changed")


def collect_rows(table: DataFrame | pa.Table | Iterable[Mapping]) -> list[dict]:
    """Convert a DataFrame, Arrow table or iterable of mappings to a list of dicts."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return table.to_pylist() if isinstance(table, pa.Table) else list(map(dict, table))


def read_csv(csv_dir: Path) -> list[dict[str, str]]:
    """Read the CSV part files in `csv_dir` without Spark, keeping all values as strings."""
    rows = []
    for part_file in sorted(csv_dir.glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both tables have the same rows, ignoring order and comparing floats within `tolerance`."""
    actual = collect_rows(actual)
    expected = collect_rows(expected)
    assert len(actual) == len(expected)

    def sort_key(row: dict) -> tuple:
        values = [row[name] for name in sorted(row)]
        non_float_key = [
            "" if isinstance(value, float) else repr(value) for value in values
        ]
        return non_float_key, [
            f"{value:.6g}" for value in values if isinstance(value, float)
        ]

    def values_match(left, right) -> bool:
        if not (isinstance(left, float) and isinstance(right, float)):
            return left == right
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} is not {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan of `df` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()

"""Test helpers for writing small input tables and comparing results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from gradeloom.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


def write_table(path: Path, name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file using the named input table's declared schema."""
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(directory: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables and return the directory path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(directory / f"{name}.parquet", name, tables.get(name, []))
    return str(directory)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-8
) -> None:
    """Assert that rows match, ignoring order. The float tolerance is relative, or absolute below magnitude 1."""

    def sort_key(row: Sequence) -> str:
        return repr(
            [str(value) for value in row if not isinstance(value, float | list | None)]
        )

    def values_match(left, right) -> bool:
        if isinstance(left, list | tuple) and isinstance(right, list | tuple):
            return len(left) == len(right) and all(map(values_match, left, right))
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert values_match(
            actual_row, expected_row
        ), f"{str(actual_row):.600} is not {str(expected_row):.600}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(collect_tuples(df), rows)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory, for detecting rewrites."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def fail(*args, **kwargs):
    """Raise InterruptedError. Patch this over a step to check that it is skipped or to interrupt a run there."""
    raise InterruptedError("stopped by the test")

"""Test helpers for building small datasets and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from epilake.sources.tables import TABLES

day = date.fromisoformat
at = datetime.fromisoformat

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def make_arrow_table(name: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table with the named table's schema.

    Rows are tuples or dicts. Columns omitted from a dict are null.
    """
    schema = to_arrow_schema(TABLES[name])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, name: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame with the named table's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def append_table_file(
    tables_dir: Path, name: str, rows: Iterable[Mapping | Sequence]
) -> None:
    """Append rows to the named table as a new Parquet file."""
    table_path = tables_dir / f"{name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), table_path / f"{uuid4().hex}.parquet")


def write_files(folder: Path, files: Mapping[str, str | bytes]) -> None:
    """Write files to paths relative to the folder, without newline translation."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )


def read_files(folder: Path) -> dict[str, bytes]:
    """Return the contents of every file under the folder, keyed by relative path."""
    files = (path for path in folder.rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in files}


def get_modification_times(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under the folder."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def run_sql(sql: str, tables_dir: str | Path) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the Parquet tables in `tables_dir`."""
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        if path.stem in TABLES:
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
    return connection.sql(sql)


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match, including duplicates, ignoring order and float rounding error."""
    actual_rows = _sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert matches, f"found {actual_row}, expected {expected_row}"
    extra = actual_rows[len(expected_rows) :]
    missing = expected_rows[len(actual_rows) :]
    assert not extra and not missing, f"surplus {extra[:3]}, missing {missing[:3]}"


def assert_matches_sql(actual: DataFrame, sql: str, tables_dir: str | Path) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""
    expected = run_sql(sql, tables_dir)
    spark_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, spark_types))
    assert (
        actual.dtypes == expected_dtypes
    ), f"found {actual.dtypes}, expected {expected_dtypes}"
    assert_rows_equal(actual, expected.fetchall())


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [str(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted

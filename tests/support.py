"""Shared test helpers."""

import math
import os
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.crosscheck import SqlStatementRegistry
from tallyhouse.sources import masters
from tallyhouse.sources.extracts import EXTRACTS
from tallyhouse.sources.staging import Extract, ColumnKind


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_extract(
    path: Path, extract: Extract, rows: Sequence[Mapping[str, object]]
) -> None:
    """Write raw rows to Parquet with all values typed as strings. Columns missing from a row are null."""

    def to_arrow_type(kind: ColumnKind | Mapping[str, ColumnKind]) -> pa.DataType:
        return (
            pa.string()
            if isinstance(kind, ColumnKind)
            else pa.list_(pa.struct([(field, pa.string()) for field in kind]))
        )

    unknown_columns = {name for row in rows for name in row} - set(extract.columns)
    assert not unknown_columns, f"{extract.name} has no columns {unknown_columns}"
    schema = pa.schema(
        [(name, to_arrow_type(kind)) for name, kind in extract.columns.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_extracts(
    output_dir: Path, **rows_by_extract: Sequence[Mapping[str, object]]
) -> str:
    """Write all twelve extracts (empty by default) and any given master data, and return the directory path."""
    extracts_by_name = {
        obj.name: obj
        for obj in (*EXTRACTS, *vars(masters).values())
        if isinstance(obj, Extract)
    }
    for name, rows in (
        {extract.name: [] for extract in EXTRACTS} | rows_by_extract
    ).items():
        write_extract(output_dir / f"{name}.parquet", extracts_by_name[name], rows)
    return str(output_dir)


def records(
    columns: str, *rows: Sequence[object], **shared: object
) -> list[dict[str, object]]:
    """Build raw row dicts from tuples. A column such as ``total_*`` expands to ``total_local`` and ``total_gbp``."""
    result = []
    for row in rows:
        values = dict(zip(columns.split(), row, strict=True))
        expanded = {
            name.replace("*", suffix): value
            for name, value in values.items()
            for suffix in ("local", "gbp")
        }
        result.append(shared | expanded)
    return result


def collect_dicts(df: DataFrame) -> list[dict[str, object]]:
    return df.toArrow().to_pylist()


def run_all(
    spark: SparkSession, queries: Mapping[str, Callable], source_dir: str
) -> dict[str, Future]:
    """Run queries concurrently and return a future per query name, holding its rows or its exception."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda fn: collect_dicts(fn(spark, source_dir)), query)
            for name, query in queries.items()
        }


def collect_sorted_tuples(df: DataFrame, columns: str) -> list[tuple]:
    """Collect the space-separated ``columns`` as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns.split()).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: Sequence[Mapping[str, object]], expected: Sequence[Mapping[str, object]]
) -> None:
    """Assert that the rows are equal, ignoring order and allowing for rounding error in float columns."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    columns = list(actual[0])
    assert set(columns) == set(
        expected[0]
    ), f"Columns differ: {set(columns) ^ set(expected[0])}"
    float_columns = {
        name for name in columns if any(isinstance(row[name], float) for row in actual)
    }

    def sort_key(row: Mapping[str, object]) -> list[tuple]:
        return [
            (row[name] is not None, row[name])
            for name in columns
            if name not in float_columns
        ]

    def values_match(name: str, left: object, right: object) -> bool:
        if name in float_columns and left is not None and right is not None:
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in columns
            if not values_match(name, actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


class DuckDBReference:
    """Runs the library's reference SQL statements in DuckDB against a source directory."""

    def __init__(self, source_dir: str, *extra_sql_paths: Path) -> None:
        self.statements = SqlStatementRegistry(*extra_sql_paths)
        self._database = duckdb.connect()
        self._source_dir = source_dir
        self.register(*(extract.name for extract in EXTRACTS))

    def register(self, *tables: str) -> None:
        for name in tables:
            self._database.read_parquet(
                f"{self._source_dir}/{name}.parquet"
            ).create_view(name)

    def rows(self, name: str) -> list[dict[str, object]]:
        return self.query(f"SELECT * FROM {name}", name)

    def query(self, sql: str, *dependencies: str) -> list[dict[str, object]]:
        for table in (
            table
            for name in dependencies
            for table in [*self.statements.inputs(name), name]
        ):
            self._database.execute(
                f"CREATE TABLE IF NOT EXISTS {table} AS {self.statements[table]}"
            )
        result = self._database.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]

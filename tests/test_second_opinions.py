"""Parity tests: every query with a reference SQL file must return exactly the same rows as that SQL."""

from collections.abc import Callable
from importlib import import_module
from pathlib import Path

import pytest

import tallyhouse
from tests.support import DuckDBReference, assert_same_rows, run_all, sample_dir


def find_queries_with_sql() -> dict[str, Callable]:
    queries = {}
    for sql_path in Path(tallyhouse.__file__).parent.glob("*/*.sql"):
        for module_path in sql_path.parent.glob("[a-z]*.py"):
            module = import_module(
                f"tallyhouse.{module_path.parent.name}.{module_path.stem}"
            )
            if hasattr(module, sql_path.stem):
                queries[sql_path.stem] = getattr(module, sql_path.stem)
    return queries


QUERIES = find_queries_with_sql()


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def compared(request, spark):
    source_dir = (
        sample_dir("sf0.001")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_dir")
    )
    return run_all(spark, QUERIES, source_dir), DuckDBReference(source_dir)


def test_discovers_queries_with_reference_sql():
    assert {"trial_balance", "mart_arr_movement", "month_end_close"} <= set(QUERIES)


def test_standalone_sql_depends_only_on_raw_extracts(messy_dir):
    reference = DuckDBReference(messy_dir)
    standalone_rows = DuckDBReference(messy_dir).query(
        reference.statements.standalone("subledger_tieout")
    )
    assert_same_rows(standalone_rows, reference.rows("subledger_tieout"))

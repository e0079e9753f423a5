"""Tests for shuffles, sorts and writes on large extracts. The size threshold is zeroed so every extract is large."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.ledger.actuals import FCT_GL_ACTUALS
from tallyhouse.ledger.publishing import audited_ledger_publish
from tallyhouse.ledger.reconciliation import document_ledger_reconciliation
from tallyhouse.plans import warehouse as plans
from tallyhouse.plans.build import build_warehouse
from tallyhouse.sources import folder
from tallyhouse.sources.extracts import LEDGER
from tests.support import DuckDBReference, assert_same_rows, records, collect_dicts


@pytest.fixture(autouse=True)
def every_extract_is_large(monkeypatch):
    monkeypatch.setattr(folder, "SMALL_EXTRACT_BYTES", 0)


@pytest.fixture
def written(monkeypatch):
    written_dfs = []
    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda self, df: written_dfs.append(df) or original_init(self, df),
    )
    return written_dfs


@pytest.fixture
def awkward(warehouse_of):
    """Return a warehouse with differently formatted duplicates, conflicting rows for one ID, and missing IDs."""
    rows = [
        ("A", "1"),
        (" a", "1.00"),
        ("B", "2"),
        ("B", "3"),
        ("C", "4"),
        (None, "5"),
        ("", "5"),
        (None, None),
    ]
    return warehouse_of(gl_journal_lines=records("journal_line_id debit_*", *rows))


def get_optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def compares_only_duplicate_lines(df) -> bool:
    aggregate_subplans = re.findall(
        r"(?s)Aggregate \[[^\]]*journal_line_id.*?Relation", get_optimized_plan(df)
    )
    return bool(aggregate_subplans) and all(
        "Join LeftSemi" in subplan for subplan in aggregate_subplans
    )


@pytest.mark.parametrize("broadcast_ids", [0, 100])
@pytest.mark.parametrize("extract", [LEDGER, LEDGER.stated(), LEDGER.only("currency")])
def test_duplicate_id_prefilter_does_not_change_results(
    awkward, monkeypatch, extract, broadcast_ids
):
    monkeypatch.setattr(folder, "BROADCAST_IDS", broadcast_ids)
    assert_same_rows(
        collect_dicts(awkward.frame(extract)),
        collect_dicts(extract.stage(awkward.source.read(extract))),
    )


def test_duplicates_over_broadcast_limit_use_one_shuffle_sized_by_row_count(
    warehouse_of, monkeypatch
):
    monkeypatch.setattr(folder, "BROADCAST_IDS", 10)
    monkeypatch.setattr(folder, "ROWS_PER_TASK", 1)
    rows = records("journal_line_id", *((f"L{i // 2}",) for i in range(2000)))
    plan = (
        warehouse_of(gl_journal_lines=rows)
        .frame(LEDGER)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1 and ", 2001), REPARTITION_BY_NUM" in plan


def test_build_compares_only_duplicate_lines_and_hashes_keys_after_sort(
    spark, messy_dir, written
):
    warehouse = plans.Warehouse(spark, messy_dir)
    build_warehouse(warehouse, [FCT_GL_ACTUALS])
    staged_df, fact_df = (df for df in written if "journal_line_id" in df.columns)
    assert compares_only_duplicate_lines(staged_df)
    _, sort_node, sort_input_plan = get_optimized_plan(fact_df).partition(
        "Sort [posting_period"
    )
    assert sort_node and "md5" not in sort_input_plan
    assert_same_rows(
        collect_dicts(warehouse.frame(FCT_GL_ACTUALS)),
        DuckDBReference(messy_dir).rows("fct_gl_actuals"),
    )


@pytest.mark.parametrize("extract", [LEDGER, LEDGER.typed()])
def test_materializing_parsed_table_compares_only_duplicate_lines(
    awkward, written, extract
):
    (restaged_df,) = awkward.frames(extract, keep=[plans.PARSED_TABLES[LEDGER.name]])
    assert compares_only_duplicate_lines(written[-1])
    assert_same_rows(
        collect_dicts(restaged_df),
        collect_dicts(extract.stage(awkward.source.read(extract))),
    )


def test_publish_compares_only_duplicate_lines(spark, messy_dir, written):
    audit_df = audited_ledger_publish(spark, messy_dir)
    (draft_df,) = (df for df in written if "CollectMetrics" in get_optimized_plan(df))
    assert compares_only_duplicate_lines(draft_df)
    assert_same_rows(
        collect_dicts(audit_df),
        DuckDBReference(messy_dir).rows("audited_ledger_publish"),
    )


def test_reconciliation_compares_only_duplicate_lines(spark, messy_dir):
    reconciled_df = document_ledger_reconciliation(spark, messy_dir)
    assert compares_only_duplicate_lines(reconciled_df)
    assert_same_rows(
        collect_dicts(reconciled_df),
        DuckDBReference(messy_dir).rows("document_ledger_reconciliation"),
    )


def test_ledger_fact_compares_only_duplicate_lines_and_finds_them_once_per_run(
    spark, messy_dir, written
):
    warehouse = plans.Warehouse(spark, messy_dir)
    fact_df = warehouse.frame(FCT_GL_ACTUALS)
    warehouse.frame(LEDGER.stated())
    assert compares_only_duplicate_lines(fact_df) and len(written) == 1
    assert_same_rows(
        collect_dicts(fact_df), DuckDBReference(messy_dir).rows("fct_gl_actuals")
    )

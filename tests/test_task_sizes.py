"""Memory-intensive steps scale their task count with the row count, keeping task size bounded."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.ledger import publishing
from tallyhouse.ledger.actuals import FCT_GL_ACTUALS
from tallyhouse.ledger.reconciliation import DOCUMENT_LEDGER_RECONCILIATION
from tallyhouse.sources.extracts import LEDGER
from tests.support import records, collect_sorted_tuples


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


def test_publish_splits_large_month_from_single_scan_task_across_tasks(
    warehouse_of, written, monkeypatch
):
    monkeypatch.setattr(publishing, "LINES_PER_TASK", 100)
    rows = [
        (f"L{number}" if number % 2 else None, f"2026-{min(number, 3)}", str(number))
        for number in range(1, 2001)
    ]
    common_fields = dict(
        journal_id="J1",
        account_code="1100",
        currency="GBP",
        dc_indicator="D",
        credit_local="0",
    )
    lines = records(
        "journal_line_id posting_period debit_*", *rows, **common_fields, credit_gbp="0"
    )
    warehouse = warehouse_of(gl_journal_lines=lines)
    audit_df = publishing.publish_ledger(
        warehouse.store, warehouse.frame(LEDGER.stated())
    )
    assert collect_sorted_tuples(audit_df, "row_count published_rows") == [
        (1, 1),
        (1, 1),
        (1998, 1998),
    ]
    (staged_df,) = (
        df
        for df in written
        if "CollectMetrics" in df._jdf.queryExecution().analyzed().toString()
    )
    partition_sizes = staged_df.rdd.glom().map(len).collect()
    assert max(partition_sizes) < 150
    assert (
        len(warehouse.store.read(publishing.PUBLISHED_LEDGER_TABLE).inputFiles())
        <= len(partition_sizes) + 2
    )


def get_aggregate_partition_counts(df, key: str) -> set[int]:
    """Return the repartition counts upstream of each aggregation on the key, or 0 where there is no repartition."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    input_nodes = re.findall(
        rf"Aggregate\(keys=\[[^\]]*{key}(?=(?s:.*?)((?:Exchange|FileScan).*))", plan
    )
    return {
        (
            int(match[1])
            if (match := re.search(r"(\d+)\), REPARTITION_BY_NUM", node))
            else 0
        )
        for node in input_nodes
    }


def test_reconciliation_bounds_task_size_and_counts_distinct_journals(
    warehouse_of, monkeypatch
):
    monkeypatch.setattr("tallyhouse.ledger.reconciliation.ROWS_PER_TASK", 20)
    rows = [
        (f"L{n}", f"J{n % 50}" if n % 50 else None, ("I1", None, "unassigned")[n % 3])
        for n in range(600)
    ]
    common_fields = dict(
        source_document_type="Invoice", account_code="1100", debit_gbp="1"
    )
    reconciliation_df = warehouse_of(
        gl_journal_lines=records(
            "journal_line_id journal_id source_document_id",
            *rows,
            *rows[:9],
            **common_fields,
        ),
        billing_invoices=records("invoice_id total_gbp", ("I1", "200"), ("I2", "5")),
    ).frame(DOCUMENT_LEDGER_RECONCILIATION)
    assert (
        min(
            get_aggregate_partition_counts(
                reconciliation_df, r"(?:\bdocument_id|_groupingexpression)"
            )
        )
        > 30
    )
    assert collect_sorted_tuples(
        reconciliation_df, "document_id line_count journal_count ledger_gbp status"
    ) == [
        ("I1", 200, 49, 200, "Matched"),
        ("I2", 0, 0, 0, "Not Posted"),
        ("UNASSIGNED", 400, 49, 400, "No Document"),
    ]


def test_duplicate_id_detection_bounds_task_size(warehouse_of, written, monkeypatch):
    monkeypatch.setattr("tallyhouse.sources.folder.SMALL_EXTRACT_BYTES", 0)
    monkeypatch.setattr("tallyhouse.sources.folder.ROWS_PER_TASK", 20)
    rows = records("journal_line_id", *((f"L{number % 590}",) for number in range(600)))
    fact_df = warehouse_of(gl_journal_lines=rows).frame(FCT_GL_ACTUALS)
    assert (
        min(
            get_aggregate_partition_counts(*written, "(?:_id_hash|_groupingexpression)")
        )
        > 30
    )
    assert collect_sorted_tuples(fact_df, "journal_line_id") == sorted(
        (f"L{number}",) for number in range(590)
    )

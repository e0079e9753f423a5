"""Tests for publishing and incrementally rebuilding the ledger by monthly partition."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.ledger.actuals import FCT_GL_ACTUALS
from tallyhouse.ledger.publishing import (
    PUBLISH_AUDIT_TABLE,
    PUBLISHED_LEDGER_TABLE,
    REJECTED_LINES_TABLE,
    publish_ledger,
)
from tallyhouse.ledger.rebuild import REBUILD_LOG_TABLE, MonthlyLedger
from tallyhouse.sources.extracts import LEDGER
from tallyhouse.sources.store import TableStore
from tests.support import (
    assert_same_rows,
    records,
    collect_dicts,
    collect_sorted_tuples,
)

JAN, FEB, MAR = (date(2026, month, 1) for month in (1, 2, 3))


def make_journal_lines(*rows: tuple) -> list[dict]:
    columns = "journal_line_id posting_period dc_indicator debit_* credit_* currency"
    return records(columns, *rows, journal_id="J1", account_code="1100")


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


@pytest.fixture
def publish(store, warehouse_of):
    def publish_rows(*rows: tuple, **options):
        return publish_ledger(
            store,
            warehouse_of(gl_journal_lines=make_journal_lines(*rows)).frame(
                LEDGER.stated()
            ),
            **options,
        )

    return publish_rows


@pytest.mark.parametrize("months_per_pass", [64, 2])
def test_publishes_only_months_that_pass_validation(store, publish, months_per_pass):
    audit_df = publish(
        *[("L1", "2026-01", "D", "10", "0", "GBP")] * 2,
        ("L2", "2026-01", "C", "0", "9", "usd"),
        ("L3", "2026-02", "D", "5", "0", "GBP"),
        ("L4", "2026-02", "D", "0", "2", "AUD"),
        ("L5", "2026-02", None, "1", None, "GBP"),
        ("L6", None, "D", "3", "0", "GBP"),
        months_per_pass=months_per_pass,
    )
    assert collect_sorted_tuples(audit_df, " ".join(audit_df.columns[:-1])) == [
        ("2026-01", 2, 10, 9, 0, 0, 0, 0, "PUBLISHED", 2),
        ("2026-02", 3, 6, 2, 1, 1, 1, 2, "REFUSED", 0),
        ("UNDATED", 1, 3, 0, 1, 0, 0, 1, "REFUSED", 0),
    ]
    assert collect_sorted_tuples(
        store.read(PUBLISHED_LEDGER_TABLE), "journal_line_id posting_period"
    ) == [("L1", JAN), ("L2", JAN)]
    assert collect_sorted_tuples(
        store.read(REJECTED_LINES_TABLE), "journal_line_id broken_rules"
    ) == [
        (
            "L4",
            [
                "accepted_values(currency)",
                "rule(amount is on the side of its indicator)",
            ],
        ),
        (
            "L5",
            [
                "not_null(dc_indicator)",
                "not_null(credit_local)",
                "not_null(credit_gbp)",
            ],
        ),
        ("L6", ["not_null(posting_period)"]),
    ]


def test_republish_overwrites_valid_month_and_keeps_previous_version_of_rejected_month(
    store, publish
):
    publish(
        *((f"L{month}", f"2026-{month}", "D", "1", "0", "GBP") for month in (1, 2, 3))
    )
    audit_df = publish(
        ("L4", "2026-01", "D", "1", "0", "GBP"), ("L5", "2026-02", "D", "1", "1", "GBP")
    )
    assert collect_sorted_tuples(audit_df, "status published_rows") == [
        ("PUBLISHED", 1),
        ("REFUSED", 1),
    ]
    assert collect_sorted_tuples(
        store.read(PUBLISHED_LEDGER_TABLE), "posting_period journal_line_id"
    ) == [
        (JAN, "L4"),
        (FEB, "L2"),
        (MAR, "L3"),
    ]
    assert store.read(PUBLISH_AUDIT_TABLE).count() == 5


@pytest.fixture
def ledger_lines(warehouse_of):
    rows = records(
        "journal_line_id journal_id posting_period debit_* credit_*",
        ("A", "J1", "2026-01", "10", "0"),
        ("B", "J1", "2026-02", "0", "10"),
        ("C", None, None, "1", "0"),
        ("D", "J2", "2026-01", "0", "4"),
        ("E", "J3", "2026-03", "7", "0"),
    )
    conformed_df = warehouse_of(gl_journal_lines=rows + rows[:1]).frame(
        MonthlyLedger.reads
    )
    return lambda line_ids: conformed_df.filter(
        f"contains('{line_ids}', journal_line_id)"
    )


def test_late_arriving_line_rebuilds_only_its_partition(spark, tmp_path, ledger_lines):
    ledger = MonthlyLedger(spark, str(tmp_path))
    ledger.apply(ledger_lines("ABC"), 1)
    paths_before = ledger.store.month_paths(FCT_GL_ACTUALS.name)
    for line_ids, batch_id in [("BDE", 2), ("", 3), ("BDE", 2), ("AC", 4)]:
        MonthlyLedger(spark, str(tmp_path)).apply(ledger_lines(line_ids), batch_id)

    paths_after = ledger.store.month_paths(FCT_GL_ACTUALS.name)
    assert {
        month for month in paths_after if paths_after[month] != paths_before.get(month)
    } == {JAN, MAR}
    assert collect_sorted_tuples(ledger.log(), " ".join(ledger.log().columns)) == [
        (1, "2026-01", 1, 1, 1, 10, 10, False),
        (1, "2026-02", 1, 1, 1, 0, -10, False),
        (1, "UNDATED", 1, 1, 0, 1, 1, False),
        (2, "2026-01", 1, 2, 2, 10, 6, True),
        (2, "2026-03", 1, 1, 1, 7, 7, False),
    ]
    assert paths_before[JAN] in (
        superseded_paths := ledger.store.superseded_paths(FCT_GL_ACTUALS.name)
    )
    for path in superseded_paths:
        shutil.rmtree(path)
    assert_same_rows(
        collect_dicts(ledger.current()),
        collect_dicts(FCT_GL_ACTUALS(ledger_lines("ABCDE"))),
    )


def test_incremental_update_of_full_build_does_not_read_unaffected_partitions(
    spark, store, ledger_lines
):
    store.commit(
        store.draft(
            FCT_GL_ACTUALS.name, FCT_GL_ACTUALS(ledger_lines("AB")), "posting_period"
        )
    )
    (february_file,) = Path(store.month_paths(FCT_GL_ACTUALS.name)[FEB]).glob(
        "*.parquet"
    )
    original_bytes = february_file.read_bytes()
    # Corrupt the February file while the batch is applied, so any attempt to read it fails.
    february_file.write_bytes(bytes(len(original_bytes)))
    MonthlyLedger(spark, store.root).apply(ledger_lines("D"), 1)
    february_file.write_bytes(original_bytes)
    assert collect_sorted_tuples(
        store.read(FCT_GL_ACTUALS.name), "journal_line_id net_gbp"
    ) == [("A", 10), ("B", -10), ("D", -4)]


@pytest.mark.parametrize("stops_at", [FCT_GL_ACTUALS.name, REBUILD_LOG_TABLE])
def test_retrying_failed_batch_does_not_lose_or_duplicate_rows(
    spark, tmp_path, ledger_lines, monkeypatch, stops_at
):
    failing_ledger = MonthlyLedger(spark, str(tmp_path))
    failing_ledger.apply(ledger_lines("A"), 1)
    original_commit = failing_ledger.store.commit

    def failing_commit(draft, *args):
        if draft.table == stops_at:
            raise OSError("storage is unavailable")
        return original_commit(draft, *args)

    monkeypatch.setattr(failing_ledger.store, "commit", failing_commit)
    with pytest.raises(OSError, match="unavailable"):
        failing_ledger.apply(ledger_lines("D"), 2)
    ledger = MonthlyLedger(spark, str(tmp_path))
    ledger.apply(ledger_lines("D"), 2)
    assert collect_sorted_tuples(ledger.current(), "journal_line_id") == [
        ("A",),
        ("D",),
    ]
    assert collect_sorted_tuples(ledger.log(), "delivery rows_added row_count") == [
        (1, 1, 1),
        (2, 1, 2),
    ]


def test_hash_keys_are_written_once_and_never_shuffled(
    spark, tmp_path, ledger_lines, monkeypatch
):
    ledger = MonthlyLedger(spark, str(tmp_path))
    ledger.apply(ledger_lines("A"), 1)
    written_dfs = []
    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda self, df: written_dfs.append(df) or original_init(self, df),
    )
    ledger.apply(ledger_lines("DE"), 2)
    (actuals_df,) = (df for df in written_dfs if "gl_actual_hk" in df.columns)
    _, exchange, shuffle_subplan = (
        actuals_df._jdf.queryExecution().executedPlan().toString().partition("Exchange")
    )
    assert exchange and "_hk" not in shuffle_subplan

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.ledger import close, posting
from tallyhouse.ledger.actuals import ledger_activity_profile
from tallyhouse.ledger.balances import LINES_WITHOUT_PERIOD, TRIAL_BALANCE
from tallyhouse.ledger.controls import CONTROL_FINDINGS_REGISTER
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.revenue.recognition import POSTING_SCHEDULE
from tests.support import (
    DuckDBReference,
    assert_same_rows,
    records,
    collect_dicts,
    sample_dir,
    collect_sorted_tuples,
)

LEDGER_LINE_COLUMNS = (
    "journal_line_id posting_period account_code account_class debit_* credit_*"
)


def test_residual_is_allocated_to_last_line_and_invalid_invoices_are_fully_rejected(
    warehouse_of,
):
    warehouse = warehouse_of(
        billing_invoices=records(
            "invoice_id currency subtotal_* tax_amount_* total_*",
            ("GOOD", "gbp", "100", "0", "100"),
            ("BARE", "GBP", "100", "0", "100"),
            ("FOREIGN", "AUD", "100", "0", "100"),
            ("MISADDED", "GBP", "100", "20", "121"),
            ("OVERLINED", "GBP", "100", "0", "100"),
            invoice_date="2026-01-05",
        ),
        billing_invoice_lines=records(
            "invoice_line_id invoice_id line_amount_*",
            ("L1", "GOOD", "33.33"),
            ("L2", "GOOD", "-5"),
            ("L3", "MISADDED", "100"),
            ("L4", "OVERLINED", "101"),
            ("L5", "OVERLINED", "1"),
        ),
    )
    entries_df, rejected_df = warehouse.frames(
        posting.INVOICE_ENTRIES, posting.REJECTED_INVOICES
    )
    assert collect_sorted_tuples(
        entries_df, "account_code source_id dc_indicator amount_gbp"
    ) == [
        ("1100", "GOOD", "D", 100),
        ("2100", "L1", "C", Decimal("33.33")),
        ("2100", "L2", "C", Decimal("66.67")),
    ]
    assert collect_sorted_tuples(rejected_df, "document_id reason") == [
        ("BARE", "NO_LINES"),
        ("FOREIGN", "UNSUPPORTED_CURRENCY"),
        ("MISADDED", "TOTAL_DOES_NOT_ADD_UP"),
        ("OVERLINED", "NEGATIVE_ENTRY"),
    ]


def test_receipt_over_allocation_tolerance_is_one_penny(warehouse_of):
    payments = records(
        "payment_id payment_amount_*", ("P1", "10"), ("P2", "10"), ("P3", "10")
    )
    warehouse = warehouse_of(
        billing_payments=[
            payment | {"currency": "EUR", "payment_date": "2026-01-05"}
            for payment in payments
        ],
        payment_allocations=records(
            "allocation_id payment_id allocated_amount_*",
            ("A1", "P1", "4"),
            ("A2", "P2", "10.01"),
            ("A3", "P3", "10.02"),
        ),
    )
    entries_df, rejected_df = warehouse.frames(
        posting.RECEIPT_ENTRIES, posting.REJECTED_RECEIPTS
    )
    assert collect_sorted_tuples(entries_df, "journal_id account_code amount_gbp") == [
        ("GL-PAY-P1", "1030", 10),
        ("GL-PAY-P1", "1100", 4),
        ("GL-PAY-P1", "2200", 6),
        ("GL-PAY-P2", "1030", 10),
        ("GL-PAY-P2", "1100", Decimal("10.01")),
    ]
    assert collect_sorted_tuples(rejected_df, "document_id reason") == [
        ("P3", "OVER_ALLOCATED")
    ]


def test_resumed_close_posts_or_rejects_each_document_exactly_once(
    spark, messy_dir, tmp_path
):
    Warehouse(spark, messy_dir, str(tmp_path), run_id="june").publish(
        POSTING_SCHEDULE, close.JOURNAL
    )
    resumed_warehouse = Warehouse(spark, messy_dir, str(tmp_path), run_id="june")
    assert_same_rows(
        collect_dicts(close.run_month_end_close(resumed_warehouse)),
        DuckDBReference(messy_dir).rows("month_end_close"),
    )

    store = resumed_warehouse.store
    assert store.tables() == sorted(table.name for table in close.CLOSE_OUTPUTS)
    assert len(store.history(close.JOURNAL.name)) == 1
    journal_df = store.read(close.JOURNAL.name)
    rejected_df = store.read(close.REJECTED_DOCUMENTS.name)
    assert journal_df.select("entry_id").distinct().count() == journal_df.count()
    processed_df = (
        journal_df.select("document_type", "journal_id")
        .distinct()
        .union(rejected_df.select("document_type", "document_id"))
    )
    assert dict(processed_df.groupBy("document_type").count().collect()) == {
        "Invoice": 300,
        "Payment": 200,
        "RevenueRecognition": store.read(POSTING_SCHEDULE.name).count(),
        "VendorInvoice": 250,
        "VendorPayment": 250,
    }


def test_trial_balance_fills_missing_months_and_reports_lines_without_period(
    warehouse_of,
):
    lines = records(
        LEDGER_LINE_COLUMNS,
        ("J1", "2026-1", "1010", "Asset", "10", None),
        ("J1", "2026-1", "1010", "Asset", "10", None),
        ("J2", "2026-03", "1010", "Asset", None, "4"),
        ("J3", "2026-13", "1010", "Asset", "99", None),
    )
    warehouse = warehouse_of(gl_journal_lines=lines)
    assert collect_sorted_tuples(
        warehouse.publish(TRIAL_BALANCE, LINES_WITHOUT_PERIOD),
        "month opening_gbp closing_gbp",
    ) == [
        (date(2026, 1, 1), 0, 10),
        (date(2026, 2, 1), 10, 10),
        (date(2026, 3, 1), 10, 6),
    ]
    assert collect_sorted_tuples(
        warehouse.store.read(LINES_WITHOUT_PERIOD.name), "journal_line_id"
    ) == [("J3",)]


@pytest.mark.parametrize(("credit", "findings"), [("100.01", 0), ("100.02", 4)])
def test_control_variance_tolerance_is_one_penny(warehouse_of, credit, findings):
    lines = records(
        LEDGER_LINE_COLUMNS,
        ("J1", "2026-01", "1010", "Asset", "100", "0"),
        ("J2", "2026-01", "3100", "Equity", "0", credit),
        journal_id="J",
    )
    assert (
        warehouse_of(gl_journal_lines=lines).publish(CONTROL_FINDINGS_REGISTER).count()
        == findings
    )


@pytest.mark.parametrize("is_messy", [False, True], ids=["sample", "messy"])
def test_activity_estimates_are_within_five_percent(spark, messy_dir, is_messy):
    source_dir = messy_dir if is_messy else sample_dir("sf0.1")
    expected_rows = DuckDBReference(source_dir).query(
        """SELECT account_code, coalesce(strftime(posting_period, '%Y-%m'), 'ALL') AS period,
            count(DISTINCT journal_id) AS journals, count(DISTINCT nullif(customer_id, 'UNASSIGNED')) AS customers,
            min(journal_date) AS first_date, max(journal_date) AS last_date
        FROM clean_gl_journal_lines WHERE posting_period IS NOT NULL GROUP BY account_code, ROLLUP (posting_period)""",
        "clean_gl_journal_lines",
    )
    estimates = {
        (row.account_code, row.period): row
        for row in ledger_activity_profile(spark, source_dir).collect()
    }
    assert len(estimates) == len(expected_rows)
    for expected in expected_rows:
        row = estimates[expected["account_code"], expected["period"]]
        assert (row.first_date, row.last_date) == (
            expected["first_date"],
            expected["last_date"],
        )
        for measure in ("journals", "customers"):
            assert abs(row[measure] - expected[measure]) <= (
                max(2, 0.05 * expected[measure]) if expected[measure] else 0
            )


def test_every_failed_control_gets_a_numbered_finding(spark):
    controls_df = spark.sql(
        """SELECT 'CHECK_' || id AS control_check, '2026-01' AS period, 'GBP' AS currency, id AS variance_gbp,
            'FAIL' AS status FROM range(10)"""
    )
    findings = collect_sorted_tuples(
        CONTROL_FINDINGS_REGISTER(controls_df), "control_check finding_number"
    )
    assert findings == [(f"CHECK_{i}", i + 1) for i in range(10)]

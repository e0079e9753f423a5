"""Tests for document-to-ledger reconciliation, billing audit rules and revenue schedule assurance."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.dimensions.dates import FISCAL_CALENDAR
from tallyhouse.ledger.reconciliation import DOCUMENT_LEDGER_RECONCILIATION
from tallyhouse.operators.frames import assign, constant_rows
from tallyhouse.operators.matching import (
    ReconciliationSide,
    compare_totals_by_key,
    reconcile_sides,
)
from tallyhouse.receivables.audit import BILLING_AUDIT
from tallyhouse.receivables.disputes import DISPUTES_AND_WRITE_OFFS
from tallyhouse.revenue.assurance import REVENUE_ASSURANCE
from tallyhouse.revenue.recognition import REVENUE_RECOGNITION_SCHEDULE
from tests.support import records, collect_sorted_tuples


def add_sequential_ids(id_column: str, rows: list[dict]) -> list[dict]:
    return [{id_column: f"N{i:02d}", **row} for i, row in enumerate(rows)]


def test_reconcile_sides_distinguishes_missing_side_from_zero_total(spark):
    left_df = constant_rows(
        spark, "key string, amount int", [("a", 5), ("a", -5), (None, 1)]
    )
    right_df = constant_rows(spark, "key string, amount int", [("b", 0), (None, 2)])
    reconciled_df = reconcile_sides(
        "key",
        left=ReconciliationSide(left_df, {"sent": "amount"}),
        right=ReconciliationSide(right_df, {"seen": "amount"}),
    )
    assert collect_sorted_tuples(reconciled_df, "key has_left has_right sent seen") == [
        (None, True, True, 1, 2),
        ("a", True, False, 0, 0),
        ("b", False, True, 0, 0),
    ]


@pytest.mark.parametrize(("tolerance", "failing"), [("0", [2, 3, 4]), ("0.01", [4])])
def test_totals_are_compared_after_rounding_to_pence(spark, tolerance, failing):
    differences = enumerate(map(Decimal, ["0.0049", "-0.005", "0.0149", "0.015"]), 1)
    actual_df = constant_rows(spark, "unit int, amount decimal(18,4)", differences)
    comparison_df = compare_totals_by_key(
        actual_df, actual_df.limit(0), {"amount": "amount"}, "unit", tolerance
    )
    assert collect_sorted_tuples(comparison_df, "unit fails") == [
        (unit, unit in failing) for unit in (1, 2, 3, 4)
    ]


def test_assigns_first_matching_status_to_each_document(warehouse_of):
    lines = add_sequential_ids(
        "journal_line_id",
        records(
            "source_document_type source_document_id journal_id account_code debit_* credit_* is_reversal",
            ("Invoice", " i1", "J1", "1100", "100.01", "0", "no"),
            ("Invoice", "I1", "J1", "2100", "0", "100.01", "no"),
            ("Invoice", "I3", "J2", "1100", "70", "0", "no"),
            ("Invoice", "I3", "J3", "1100", "0", "70", "yes"),
            ("Invoice", "I4", None, "1100", "50.02", "0", "no"),
            ("Invoice", None, "J4", "1100", "8", "0", "no"),
            ("Invoice", None, "J5", "1100", "0", "8", "yes"),
            ("Payment", "I1", "J6", "1020", "30", "0", "no"),
            ("VendorInvoice", "V1", "J7", "2300", "0", "12", "yes"),
            ("VendorPayment", "W1", "J8", "2300", "12", "0", "no"),
            ("VendorPayment", "W1", "J8", "1010", "0", "12", "no"),
            ("Manual", "I2", "J9", "1100", "1", "0", "no"),
        ),
    )
    warehouse = warehouse_of(
        gl_journal_lines=lines + lines[:1],
        billing_invoices=records(
            "invoice_id total_* is_defect_flag",
            *[
                ("I1", "100", "0"),
                ("I2", "0", "1"),
                ("I3", "70", "0"),
                ("I4", "50", ""),
            ],
        ),
        billing_payments=records(
            "payment_id payment_amount_*", ("I1", "30"), ("I1", "30")
        ),
        vendor_invoices=records("vendor_invoice_id total_*", ("V1", "12")),
        vendor_payments=records("vendor_payment_id payment_amount_*", ("W1", "12")),
    )
    reconciled_df = warehouse.frame(DOCUMENT_LEDGER_RECONCILIATION)
    assert collect_sorted_tuples(
        reconciled_df,
        "document_type document_id line_count journal_count variance_gbp status is_defect",
    ) == [
        ("Invoice", "I1", 2, 1, Decimal("0.01"), "Matched", False),
        ("Invoice", "I2", 0, 0, 0, "Not Posted", True),
        ("Invoice", "I3", 2, 2, -70, "Reversed", False),
        ("Invoice", "I4", 1, 0, Decimal("0.02"), "Amount Differs", False),
        ("Invoice", "UNASSIGNED", 2, 2, 0, "No Document", False),
        ("Payment", "I1", 1, 1, 0, "Matched", False),
        ("VendorInvoice", "V1", 1, 1, 0, "Matched", False),
        ("VendorPayment", "W1", 2, 1, 0, "Matched", False),
    ]
    assert (
        reconciled_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("FileScan parquet [journal_line_id")
        == 1
    )


def test_duplicate_invoice_requires_same_multiset_of_lines(warehouse_of):
    lines_by_invoice = {
        "I1": [("S1", "10"), (None, "5"), (None, "5")],
        "I2": [(None, "5.00"), ("s1", "10"), (None, "5")],
        "I3": [("S1", "10"), (None, "5")],
        "I4": [("S1", "5"), (None, "5"), (None, "10")],
        "I5": [],
        "I6": [],
        "I7": [("S1", "10")],
        "I8": [("S1", "10")],
    }
    line_tuples = (
        (invoice_id, *line)
        for invoice_id in lines_by_invoice
        for line in lines_by_invoice[invoice_id]
    )
    lines = records("invoice_id subscription_id line_amount_*", *line_tuples)
    invoices = records(
        "invoice_id invoice_date",
        *(
            (invoice_id, "2026-01-01" if invoice_id < "I7" else None)
            for invoice_id in lines_by_invoice
        ),
        total_gbp="1",
    )
    warehouse = warehouse_of(
        billing_invoices=invoices,
        billing_invoice_lines=add_sequential_ids("invoice_line_id", lines),
    )
    assert collect_sorted_tuples(
        warehouse.frame(BILLING_AUDIT), "invoice_id finding"
    ) == [("I2", "DUPLICATE_INVOICE")]


def test_invoice_after_churn_uses_latest_non_defective_event_before_invoice_date(
    warehouse_of,
):
    events = records(
        "event_date event_sequence event_type is_defect_flag",
        ("2026-01-02", "2", "CHURN", "0"),
        ("2026-01-02", None, "expansion", "0"),
        ("2026-01-03", "3", "new", "1"),
        ("2026-01-04", "4", None, "0"),
        subscription_id="S1",
    )
    days = range(1, 6)
    lines = records(
        "invoice_line_id invoice_id",
        *((f"L{n}", f"I{n}") for n in days),
        subscription_id="S1",
    )
    warehouse = warehouse_of(
        subscription_events=add_sequential_ids("event_id", events),
        billing_invoices=records(
            "invoice_id invoice_date",
            *((f"I{n}", f"2026-1-{n}") for n in days),
            total_gbp="1",
        ),
        billing_invoice_lines=lines,
    )
    assert collect_sorted_tuples(
        warehouse.frame(BILLING_AUDIT), "invoice_id finding"
    ) == [
        ("I3", "INVOICE_AFTER_CHURN"),
        ("I4", "INVOICE_AFTER_CHURN"),
    ]


def test_audits_tax_terms_value_and_currency_regardless_of_defect_label(warehouse_of):
    invoices = records(
        "invoice_id currency subtotal_* tax_amount_* total_* payment_terms due_date defect_type",
        (
            "I1",
            "GBP",
            "10.03",
            "2.02",
            "1",
            "due on RECEIPT, or 90",
            "2026-01-01",
            "TAX_CALCULATION_ERROR",
        ),
        (
            "I2",
            "EUR",
            "100",
            "20",
            "1",
            "Net 45",
            "2026-01-31",
            "TAX_CALCULATION_ERROR",
        ),
        ("I3", "USD", "0", "0", "0", "60 or 90", "2026-03-02", "ZERO_VALUE_INVOICE"),
        ("I4", "USD", "0", "0", "1", None, None, None),
        invoice_date="2026-01-01",
    )
    lines = records(
        "invoice_line_id invoice_id currency",
        ("L1", "I1", "gbp"),
        ("L2", "I4", "USD"),
        ("L3", "I4", None),
    )
    findings_df = warehouse_of(
        billing_invoices=invoices, billing_invoice_lines=lines
    ).frame(BILLING_AUDIT)
    assert collect_sorted_tuples(findings_df, "invoice_id finding is_labelled") == [
        ("I2", "TAX_CALCULATION_ERROR", True),
        ("I3", "PAYMENT_TERM_MISMATCH", False),
        ("I3", "ZERO_VALUE_INVOICE", True),
        ("I4", "CURRENCY_MISMATCH", False),
    ]


def test_overpaid_dispute_does_not_offset_other_open_balances(warehouse_of):
    invoices = records(
        "invoice_id invoice_status total_*",
        *[
            ("I1", "Disputed", "100"),
            ("I2", "Disputed", "50"),
            ("I3", "Written Off", "7"),
            ("I4", "disputed", "1"),
        ],
        invoice_date="2026-02-03",
    )
    allocations = records(
        "invoice_id allocated_amount_*", ("I1", "40"), ("I1", "-10"), ("I2", "80")
    )
    warehouse = warehouse_of(
        billing_invoices=invoices,
        payment_allocations=add_sequential_ids("allocation_id", allocations),
    )
    assert collect_sorted_tuples(
        warehouse.frame(DISPUTES_AND_WRITE_OFFS),
        "region_id invoice_count billed_gbp disputed_count disputed_gbp disputed_open_gbp written_off_open_gbp",
    ) == [("UNASSIGNED", 4, 158, 2, 150, 70, 7)]


def test_revenue_assurance_detects_offsetting_schedule_errors(warehouse_of):
    warehouse = warehouse_of(
        billing_invoices=records("invoice_id invoice_date", ("I1", "2026-08-01")),
        billing_invoice_lines=records(
            "invoice_line_id line_amount_*",
            ("L1", "10"),
            ("L2", "20"),
            invoice_id="I1",
            line_type="One-Time Service",
        ),
    )
    schedule_df = warehouse.frame(REVENUE_RECOGNITION_SCHEDULE)
    warehouse.provide(
        REVENUE_RECOGNITION_SCHEDULE,
        assign(schedule_df, recognised_gbp="30 - recognised_gbp"),
    )
    assert collect_sorted_tuples(
        warehouse.frame(REVENUE_ASSURANCE),
        "month variance_lines recognition_variance_gbp has_exception",
    ) == [(date(2026, 8, 1), 2, 0, True)]


def test_null_invalid_and_out_of_range_dates_map_to_unassigned_date_key(warehouse_of):
    payment_dates = [
        "2017-12-31",
        "2018-01-01",
        "2027-12-31",
        "2028-01-01",
        "2026-02-30",
        None,
    ]
    payments = add_sequential_ids(
        "payment_id", records("payment_date", *([day] for day in payment_dates))
    )
    referenced_dates_df = (
        warehouse_of(billing_payments=payments * 2)
        .publish(FISCAL_CALENDAR)
        .filter("payment_rows > 0")
    )
    assert collect_sorted_tuples(referenced_dates_df, "date_key payment_rows") == [
        (-1, 4),
        (20180101, 1),
        (20271231, 1),
    ]

"""Tests that master data in the source directory overrides values the warehouse would otherwise derive."""

from datetime import date

from tallyhouse.dimensions.organisation import DIM_GL_ACCOUNT
from tallyhouse.dimensions.parties import DIM_VENDOR
from tallyhouse.executive.readiness import (
    CONTROL_HISTORY,
    CONTROL_POLICY,
    MODEL_READINESS,
)
from tallyhouse.ledger.balances import MART_OPENING_BALANCE_SHEET
from tallyhouse.operators.frames import constant_rows
from tallyhouse.revenue.deferred import MART_DEFERRED_REVENUE_CONTROL
from tests.support import records, collect_sorted_tuples


def test_dimensions_prefer_master_data(warehouse_of):
    warehouse = warehouse_of(
        gl_journal_lines=records(
            "journal_line_id account_code account_name", ("J1", "1010", "bank??")
        ),
        chart_of_accounts=records(
            "account_code account_name account_class", ("1010", "Bank", "Asset")
        ),
        vendor_invoices=records(
            "vendor_invoice_id vendor_id vendor_name", ("I1", "V1", "acme")
        ),
        vendor_master=records(
            "vendor_id vendor_name", ("V1", "Acme Ltd"), ("V2", "Unused Ltd")
        ),
    )
    accounts_df, vendors_df = warehouse.frames(DIM_GL_ACCOUNT, DIM_VENDOR)
    assert collect_sorted_tuples(accounts_df, "account_code account_name statement")[
        0
    ] == ("1010", "Bank", "Balance Sheet")
    assert collect_sorted_tuples(vendors_df, "vendor_name invoice_rows") == [
        ("Acme Ltd", 1),
        ("Unassigned Vendor", 0),
        ("Unused Ltd", 0),
    ]


def test_supplied_balances_are_validated_without_adjustment(warehouse_of):
    warehouse = warehouse_of(
        opening_balances=records(
            "as_of_date cash_gbp debt_gbp total_equity_gbp",
            ("2024-12-31", "100", "30", "69"),
        ),
        deferred_revenue_report=records(
            "report_line_id month opening_gbp billings_gbp recognised_gbp closing_gbp",
            ("R1", "2026-01", "0", "100", "10", "90"),
            ("R2", "2026-02", "95", "0", "10", "80"),
        ),
    )
    opening_df, control_df = warehouse.frames(
        MART_OPENING_BALANCE_SHEET, MART_DEFERRED_REVENUE_CONTROL
    )
    assert collect_sorted_tuples(opening_df, "as_of_date variance_gbp is_balanced") == [
        (date(2024, 12, 31), 1, False)
    ]
    assert collect_sorted_tuples(
        control_df, "rollforward_variance continuity_variance has_exception"
    ) == [(0, 0, False), (5, 5, True)]


def test_control_that_is_neither_blocking_nor_accepted_requires_review(
    spark, warehouse_of
):
    warehouse = warehouse_of(
        control_rules=records(
            "control_key severity is_blocking is_accepted",
            ("fatal", "High", "yes", "yes"),
            ("known", "High", "no", "yes"),
            ("minor", "Low", None, None),
        )
    )
    counts = [
        (1, "fatal", 1),
        (1, "minor", 1),
        (2, "minor", 2),
        (2, "new", 1),
        (3, "known", 4),
        (4, "fatal", 0),
    ]
    history = [(date(2026, month, 1), key, count) for month, key, count in counts]
    warehouse.provide(
        CONTROL_HISTORY, constant_rows(spark, CONTROL_HISTORY.columns, history)
    )
    policy_df, readiness_df = warehouse.frames(CONTROL_POLICY, MODEL_READINESS)
    assert dict(collect_sorted_tuples(policy_df, "control_key treatment")) == {
        "fatal": "Model Blocking",
        "known": "Accepted Limitation",
        "minor": "Monitor",
    }
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            readiness_df, "month readiness_status review_controls"
        )
    ] == [
        ("Blocked", "minor"),
        ("Usable with review", "minor; new"),
        ("Accepted limitation", None),
        ("Ready", None),
    ]

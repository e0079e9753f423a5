"""Test data for a fictional company, small enough to verify every report by hand. All amounts are in GBP.

Acme (UK) has two subscriptions in different segments and cancels one. Bolt (US) has one and downgrades it.
The extract date is 3 June 2026, and the books are closed through March.
"""

from tests.support import records

_GBP_CURRENCY = {"currency": "GBP"}

_EVENTS = [
    ("S1", "C1", "2025-12-10", "new", 0, 100),
    ("S2", "C1", "2026-01-05", "new", 0, 50),
    ("S3", "C2", "2026-01-20", "new", 0, 200),
    ("S1", "C1", "2026-02-10", "expansion", 100, 120),
    ("S2", "C1", "2026-02-15", "churn", 50, 0),
    ("S3", "C2", "2026-03-01", "contraction", 200, 150),
]

_LEDGER = [
    ("J1", "2026-01", "Invoice", "1100", "Asset", "120", "0"),
    ("J1", "2026-01", "Invoice", "2100", "Liability", "0", "120"),
    ("J2", "2026-01", "RevenueRecognition", "2100", "Liability", "61", "0"),
    ("J2", "2026-01", "RevenueRecognition", "4100", "Revenue", "0", "61"),
    ("J3", "2026-03", "Manual", "1100", "Asset", "500", "0"),
    ("J3", "2026-03", "Manual", "4100", "Revenue", "0", "490"),
    ("J3", "2026-03", "Manual", "2100", "Liability", "0", "10"),
    ("J4", "2026-03", "VendorInvoice", "5100", "Expense", "300", "0"),
    ("J4", "2026-03", "VendorInvoice", "6200", "Expense", "100", "0"),
    ("J4", "2026-03", "VendorInvoice", "6800", "Expense", "5", "0"),
    ("J4", "2026-03", "VendorInvoice", "2300", "Liability", "0", "405"),
]


def _event_amounts(old_mrr: int, new_mrr: int) -> list[str]:
    return [
        str(months * amount)
        for months in (1, 12)
        for amount in (old_mrr, new_mrr, new_mrr - old_mrr)
    ]


SMALL_COMPANY = {
    "billing_customers": records(
        "customer_id customer_name region_id customer_segment",
        ("C1", "Acme", "UK", "SMB"),
        ("C2", "Bolt", "US", "Enterprise"),
    ),
    "billing_subscriptions": records(
        "subscription_id customer_id product_id customer_segment",
        ("S1", "C1", "100", "SMB"),
        ("S2", "C1", "103", "Enterprise"),
        ("S3", "C2", "100", "Enterprise"),
    ),
    "subscription_events": records(
        """event_id subscription_id customer_id event_date event_type
        previous_mrr_* new_mrr_* mrr_delta_* previous_arr_* new_arr_* arr_delta_*""",
        *(
            (f"E{i}", *event, *_event_amounts(old_mrr, new_mrr))
            for i, (*event, old_mrr, new_mrr) in enumerate(_EVENTS)
        ),
    ),
    "billing_invoices": records(
        "invoice_id customer_id invoice_date due_date total_* invoice_status is_defect_flag",
        ("I1", "C1", "2026-01-10", "2026-02-09", "120", "Paid", "no"),
        ("I2", "C2", "2026-03-05", "2026-04-04", "200", "Overdue", "no"),
        ("I3", "C1", "2026-03-20", "2026-04-19", "60", "Disputed", "yes"),
        ("I4", "C2", "2026-06-01", "2026-06-02", "80", "Overdue", "no"),
        ("I5", "C1", "2026-06-02", "2026-07-02", "10", "Written Off", "no"),
        **_GBP_CURRENCY,
    ),
    "billing_invoice_lines": records(
        "invoice_line_id invoice_id customer_id line_type service_period_start service_period_end line_amount_*",
        ("L1", "I1", "C1", "Recurring SaaS", "2026-01-01", "2026-03-31", "90"),
        ("L2", "I1", "C1", "One-Time Service", None, None, "30"),
        ("L3", "I2", "C2", "Recurring SaaS", "2026-03-01", "2026-07-31", "153"),
        ("L4", "I2", "C2", "Recurring SaaS", None, None, "47"),
        ("L5", "I3", "C1", "One-Time Service", None, None, "60"),
        **_GBP_CURRENCY,
    ),
    "payment_allocations": records(
        "allocation_id invoice_id allocation_date allocated_amount_* allocation_status",
        ("A1", "I1", "2026-02-01", "120", "Applied"),
        ("A2", "I2", "2026-04-10", "50", "Partially Applied"),
        ("A3", "I3", "2026-03-25", "70", "Over Applied"),
        ("A4", "I5", "2026-06-02", "15", "Over Applied"),
        **_GBP_CURRENCY,
    ),
    "gl_journal_lines": records(
        """journal_line_id journal_date journal_id posting_period source_document_type account_code account_class
        debit_* credit_*""",
        *((f"G{i}", f"{line[1]}-15", *line) for i, line in enumerate(_LEDGER)),
        **_GBP_CURRENCY,
    ),
    "vendor_invoices": records(
        "vendor_invoice_id vendor_id vendor_name invoice_date due_date total_* is_defect_flag defect_type",
        ("V1", "X", "Xeno", "2026-03-01", "2026-03-31", "300", "no", None),
        ("V2", "Y", "Yarn", "2026-03-10", "2026-06-30", "100", "no", None),
        (
            "V3",
            "X",
            "Xeno",
            "2026-06-01",
            "2026-06-02",
            "40",
            "yes",
            "DUPLICATE_VENDOR_INVOICE",
        ),
        **_GBP_CURRENCY,
    ),
    "vendor_payments": records(
        "vendor_payment_id vendor_invoice_id vendor_id payment_date payment_amount_* payment_status",
        ("P1", "V1", "X", "2026-03-21", "100", "Cleared"),
        **_GBP_CURRENCY,
    ),
    "hr_employees": records(
        "employee_id department_id region_id seniority_level hire_date base_salary_*",
        ("H1", "DEPT_SALES", "UK", "Junior", "2026-01-01", "12000"),
        ("H2", "DEPT_PRODUCT", "US", "Mid", "2026-03-01", "24000"),
        ("H3", "DEPT_SALES", "UK", "Junior", "2026-11-01", "12000"),
        currency_code="GBP",
    ),
    "budget_lines": records(
        "budget_line_id posting_period department_id account_code account_class budget_amount_* planning_driver",
        (
            "B1",
            "2026-03",
            "DEPT_SALES",
            "4100",
            "Revenue",
            "400",
            "SUBSCRIPTION_REVENUE_TARGET",
        ),
        (
            "B2",
            "2026-03",
            "DEPT_PRODUCT",
            "5100",
            "Expense",
            "250",
            "HOSTING_COGS_PERCENT_OF_REVENUE",
        ),
        (
            "B3",
            "2026-03",
            "DEPT_SALES",
            "6100",
            "Expense",
            "1100",
            "PAYROLL_BASE_SALARY",
        ),
        (
            "B4",
            "2026-04",
            "DEPT_SALES",
            "4100",
            "Revenue",
            "600",
            "SUBSCRIPTION_REVENUE_TARGET",
        ),
        (
            "B5",
            "2026-04",
            "DEPT_SALES",
            "6600",
            "Expense",
            "200",
            "TRAVEL_PERCENT_OF_PAYROLL",
        ),
        budget_version_code="AOP_FY2026_BOARD_APPROVED",
        **_GBP_CURRENCY,
    ),
}

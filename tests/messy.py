"""Synthetic extracts, far dirtier than real data, for comparing each job with its reference implementation.

Values are sampled from small pools so that keys collide, amounts land exactly on tolerances, and dates fall on
month ends, leap days and cut-off dates. Foreign keys are skewed: a third of all rows reference one hot key.
"""

from datetime import date, timedelta
from decimal import Decimal
from random import Random

from tallyhouse.sources.extracts import EXTRACTS
from tallyhouse.sources.staging import Columns, ColumnKind

ROW_COUNTS = {
    "customer_id": 30,
    "subscription_id": 60,
    "event_id": 500,
    "invoice_id": 300,
    "invoice_line_id": 500,
    "payment_id": 200,
    "allocation_id": 400,
    "journal_line_id": 1200,
    "vendor_invoice_id": 250,
    "vendor_payment_id": 250,
    "employee_id": 80,
    "budget_line_id": 500,
    "journal_id": 400,
    "vendor_id": 20,
}

AMOUNTS = (
    "0",
    "0.00",
    "0.0049",
    "0.005",
    "0.01",
    "0.0101",
    "0.015",
    "0.05",
    "0.0501",
    "-0.05",
    "-0.005",
    "33.3333",
    "100",
    "100",
    "100",
    "100.01",
    "99.99",
    "50",
    "50",
    "-100",
    "1,250.00",
    "125e-2",
    "12.34565",
    "987654321.1234",
)
UNPARSEABLE_VALUES = {
    ColumnKind.NUMBER: ("(12.00)", "NaN", "1e15", "£5", "1 000", "12\t", "--1", "."),
    ColumnKind.INTEGER: ("?", "3000000000"),
    ColumnKind.DAY: (
        "2025-02-30",
        "07/03/2025",
        "2025-03-07 00:00:00",
        "2025-03",
        "25-3-7",
    ),
    ColumnKind.PERIOD: ("2026-13", "202601", "2026-01-01"),
    ColumnKind.FLAG: ("1.0", "maybe", "2"),
}
EDGE_CASE_DATES = (
    "2017-12-31",
    "2021-12-31",
    "2022-12-31",
    "2023-1-1",
    "2024-2-29",
    "2024-01-31",
    "2025-11-30",
    "2025-12-1",
    "2025-12-31",
    "2026-1-1",
    "2026-03-31",
    "2026-04-01",
    "2026-05-27",
    "2026-06-01",
    "2026-06-03",
    "2026-06-04",
    "2026-12-31",
    "2027-1-1",
    "2028-01-01",
)
CURRENCIES = ("GBP", "GBP", "GBP", "USD", "usd", "EUR", "SGD", "AUD", "XXX")
VALUES_BY_COLUMN = {
    "currency": CURRENCIES,
    "currency_code": CURRENCIES,
    "region_id": ("UK", "us", "DE", "SG", "NA", "FR"),
    "product_id": ("100", "104", "107", "110", "112", "999"),
    "department_id": (
        "DEPT_SALES_1",
        "dept_engineering",
        "DEPT_SUPPORT",
        "DEPT_HR",
        "DEPT_UNKNOWN",
        "DEPT_ENG",
    ),
    "account_code": (
        "1010",
        "1100",
        "1200",
        "1590",
        "2100",
        "2100",
        "2300",
        "2700",
        "3100",
        "4100",
        "4110",
        "5100",
        "6100",
        "6100",
        "6200",
        "6800",
        "9999",
    ),
    "account_class": (
        "Asset",
        "Liability",
        "Equity",
        "Revenue",
        "Revenue",
        "Expense",
        "Expense",
        "expense",
    ),
    "budget_version_code": (
        *["AOP_FY2026_BOARD_APPROVED"] * 4,
        "AOP_FY2025_ORIGINAL",
        "actuals",
    ),
    "planning_driver": (
        "PAYROLL_BASE_SALARY",
        "PAYROLL_BENEFITS",
        "PAYROLLXBONUS",
        "TRAVEL_PERCENT_OF_PAYROLL",
        "MANUAL_PROVISION",
        "MARKETING_SPEND_PERCENT_OF_REVENUE",
        "HOSTING_COGS_PERCENT_OF_REVENUE",
        "PRODUCT_CLOUD_COGS_PERCENT_OF_REVENUE",
        "CUSTOMER_SUPPORT_COGS_PERCENT_OF_REVENUE",
    ),
    "customer_segment": ("SMB", "Mid-Market", "Enterprise", "Strategic", "smb"),
    "billing_frequency": ("Monthly", "Monthly", "Annual", "Quarterly"),
    "contract_status": ("Active", "Active", "Churned"),
    "payment_terms": ("Due on Receipt", "Net 30", "Net 60", "Net 90", "Net 45"),
    "event_type": (
        "new",
        "NEW",
        "renewal",
        "expansion",
        "expansion",
        "Expansion",
        "contraction",
        "contraction",
        "price_increase",
        "price increase",
        "churn",
        "Pause",
    ),
    "invoice_status": (
        "Paid",
        "Open",
        "Open",
        "Overdue",
        "Overdue",
        "Void",
        "Voided",
        "Written Off",
    ),
    "line_type": (
        "Recurring SaaS",
        "Recurring SaaS",
        "Legacy Subscription",
        "One-Time Service",
        "Hardware",
    ),
    "revenue_category": ("Subscription Revenue", "Services Revenue"),
    "payment_status": (
        "Cleared",
        "cleared",
        "CLEARED",
        "Pending",
        "Fully Applied",
        "Unapplied",
    ),
    "payment_method": ("Card", "Wire"),
    "allocation_status": ("Applied", "Applied", "Applied", "Over Applied"),
    "source_document_type": ("Invoice", "RevenueRecognition", "Manual"),
    "dc_indicator": ("D", "C", "d"),
    "invoice_number": ("N1", "N2", "n1"),
    "defect_type": (
        "DUPLICATE_VENDOR_INVOICE",
        "AP_CUTOFF_FAILURE",
        "CURRENCY_MISMATCH",
        "Ünusual",
        *[None] * 8,
    ),
    "seniority_level": ("Executive", "Senior", "Junior", "Intern"),
    "employment_status": ("Active", "Active", "Terminated", "TERMINATED", "On Leave"),
}
EDGE_CASE_TEXT = (
    "plain",
    "NA",
    'say "hi", twice',
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "Zoë 請求 📎",
    "a/b\tc\x1f",
    "#1",
)


def _id(column: str, index: int) -> str:
    return f"{column.removesuffix('_id').upper()}-{index:04d}"


def _random_date(rng: Random) -> str:
    if rng.random() < 0.25:
        return rng.choice(EDGE_CASE_DATES)
    return str(date(2026, 6, 20) - timedelta(days=int(rng.expovariate(1 / 250))))


def _value(rng: Random, name: str, kind: ColumnKind | Columns) -> object:
    if not isinstance(kind, ColumnKind):
        entries = [
            None if rng.random() < 0.05 else _record(rng, kind)
            for _ in range(rng.randrange(4))
        ]
        return None if rng.random() < 0.05 else entries
    if rng.random() < 0.07:
        return rng.choice((None, "", "  ", *UNPARSEABLE_VALUES.get(kind, ())))
    parent_key = name.removeprefix("manager_")
    if parent_key in ROW_COUNTS:
        text = _id(
            parent_key,
            0 if rng.random() < 1 / 3 else rng.randrange(ROW_COUNTS[parent_key] + 3),
        )
        text = text.lower() if rng.random() < 0.1 else text
    elif kind is ColumnKind.NUMBER:
        text = rng.choice(AMOUNTS)
    elif kind is ColumnKind.INTEGER:
        text = rng.choice(("-1", "0", "1", "02", "2.5", "2.49995", "2026"))
    elif kind is ColumnKind.DAY:
        text = _random_date(rng)
    elif kind is ColumnKind.PERIOD:
        text = _random_date(rng).rsplit("-", 1)[0]
    elif kind is ColumnKind.FLAG:
        is_true = rng.random() < (0.1 if name == "is_defect_flag" else 0.6)
        text = rng.choice(
            ("1", "True", "y", "YES", "t")
            if is_true
            else ("0", "False", "n", "No", "F")
        )
    else:
        text = rng.choice(VALUES_BY_COLUMN.get(name, EDGE_CASE_TEXT))
    return f" {text}  " if text and rng.random() < 0.1 else text


def _record(rng: Random, columns: Columns) -> dict[str, object]:
    record = {name: _value(rng, name, kind) for name, kind in columns.items()}
    # Make subtotal + tax equal the total on most documents so that the posting rules have valid input.
    if "subtotal_gbp" in record and rng.random() < 0.7:
        for suffix in ("local", "gbp"):
            subtotal = rng.choice(("100", "250.5", "2000"))
            tax = rng.choice(("0", "0", "20.005", "20", "-1"))
            amounts = {
                "subtotal": subtotal,
                "tax_amount": tax,
                "total": str(Decimal(subtotal) + Decimal(tax)),
            }
            record |= {f"{name}_{suffix}": amount for name, amount in amounts.items()}
    # MRR ratios compound over a subscription's event history, so keep the amounts within a narrow range.
    if "previous_mrr_gbp" in record:
        for name in (
            "previous_mrr_local",
            "new_mrr_local",
            "previous_mrr_gbp",
            "new_mrr_gbp",
        ):
            record[name] = rng.choice(
                (
                    "0",
                    None,
                    "-50",
                    "33.3333",
                    "50",
                    "99.995",
                    "100",
                    "100",
                    "100.01",
                    "150",
                )
            )
    return record


def generate_messy_extracts(seed: int) -> dict[str, list[dict[str, object]]]:
    rng = Random(seed)
    tables = {}
    for extract in EXTRACTS:
        id_column = extract.id_column
        rows = [
            _record(rng, extract.columns) | {id_column: _id(id_column, i)}
            for i in range(ROW_COUNTS[id_column])
        ]
        if extract.repeats:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        tables[extract.name] = rows
    return tables

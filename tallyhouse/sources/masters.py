"""Master data that a source directory may contain in addition to the twelve extracts.

Pricing and currency conversion require their master data. If any other dataset is missing, the
warehouse derives it from the transactions or falls back to a default.
"""

from tallyhouse.functions.sql import names
from tallyhouse.sources.staging import Extract, ColumnKind


def _numeric_columns(columns: str) -> dict[str, ColumnKind]:
    return dict.fromkeys(names(columns), ColumnKind.NUMBER)


CHART_OF_ACCOUNTS = Extract(
    "accounting",
    "chart_of_accounts",
    {
        "account_code": ColumnKind.CODE,
        "account_name": ColumnKind.TEXT,
        "account_class": ColumnKind.TEXT,
    },
)

OPENING_BALANCES = Extract(
    "accounting",
    "opening_balances",
    {
        "as_of_date": ColumnKind.DAY,
        **_numeric_columns(
            "cash_gbp, receivables_gbp, prepaids_gbp, net_equipment_gbp"
        ),
        **_numeric_columns(
            "payables_gbp, deferred_revenue_gbp, debt_gbp, total_equity_gbp"
        ),
    },
)

DEFERRED_REVENUE_REPORT = Extract(
    "revenue",
    "deferred_revenue_report",
    {
        "report_line_id": ColumnKind.CODE,
        "month": ColumnKind.PERIOD,
        "currency": ColumnKind.CODE,
        **_numeric_columns("opening_gbp, billings_gbp, recognised_gbp, closing_gbp"),
        "defect_types": ColumnKind.TEXT,
    },
)

VENDOR_MASTER = Extract(
    "procurement",
    "vendor_master",
    {"vendor_id": ColumnKind.CODE, "vendor_name": ColumnKind.TEXT},
)

CONTROL_RULES = Extract(
    "governance",
    "control_rules",
    {
        "control_key": ColumnKind.TEXT,
        "severity": ColumnKind.TEXT,
        "is_blocking": ColumnKind.FLAG,
        "is_accepted": ColumnKind.FLAG,
    },
)

PRICES = Extract(
    "products",
    "price_book",
    {
        "price_id": ColumnKind.CODE,
        "product_id": ColumnKind.CODE,
        "customer_segment": ColumnKind.TEXT,
        "currency": ColumnKind.CODE,
        "effective_date": ColumnKind.DAY,
        "list_price": ColumnKind.NUMBER,
        "is_active": ColumnKind.FLAG,
    },
)

# Rates have six decimal places, two more than amounts, so they stay strings until used to avoid losing precision.
RATES = Extract(
    "treasury",
    "exchange_rates",
    {
        "rate_id": ColumnKind.CODE,
        "currency": ColumnKind.CODE,
        "rate_date": ColumnKind.DAY,
        "rate_to_gbp": ColumnKind.TEXT,
    },
)

"""Accounts payable by vendor and month: spend, payments, open balance, DPO and vendor concentration."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import trunc_to_month
from tallyhouse.functions.money import safe_divide
from tallyhouse.functions.sql import literal, sum_columns
from tallyhouse.operators.frames import stack, aggregate_by
from tallyhouse.operators.joins import with_group_totals
from tallyhouse.payables.ageing import FCT_AP_AGEING_SNAPSHOT
from tallyhouse.payables.facts import FCT_VENDOR_INVOICES, FCT_VENDOR_PAYMENTS
from tallyhouse.periods import Calendar
from tallyhouse.plans.tables import Materialization, Table, reconciliation_check
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import VENDOR_INVOICES, VENDOR_PAYMENTS


def total_vendor_months(
    invoices: DataFrame, payments: DataFrame, ageing: DataFrame, calendar: Calendar
) -> DataFrame:
    """Union invoices, payments and open items, then aggregate them by vendor and month in a single pass.

    All open items are assigned to the current month.
    """
    spend = invoices.selectExpr(
        "vendor_id",
        f"{trunc_to_month('invoice_date')} AS month",
        "total_gbp AS spend_gbp",
        "if(is_duplicate, total_gbp, 0) AS duplicate_gbp",
        "if(is_cutoff_failure, total_gbp, 0) AS cutoff_gbp",
        "is_defect AS has_exception",
    )
    paid = payments.selectExpr(
        "vendor_id",
        f"{trunc_to_month('payment_date')} AS month",
        "payment_amount_gbp AS paid_gbp",
        "cycle_days",
        "has_exception",
    )
    open_items = ageing.selectExpr(
        "vendor_id",
        f"{literal(calendar.current_month)} AS month",
        "open_gbp AS open_ap_gbp",
        "if(days_past_due > 0, open_gbp, 0) AS overdue_ap_gbp",
        "has_exception",
    )
    return aggregate_by(
        stack(spend, paid, open_items).filter("month IS NOT NULL"),
        "vendor_id, month",
        "count(spend_gbp) AS invoice_count",
        *sum_columns(
            "spend_gbp",
            "duplicate_gbp",
            "cutoff_gbp",
            "paid_gbp",
            "open_ap_gbp",
            "overdue_ap_gbp",
        ),
        "avg(cycle_days) AS avg_cycle_days",
        "min(cycle_days) AS min_cycle_days",
        "max(cycle_days) AS max_cycle_days",
        "bool_or(has_exception) AS has_exception",
    )


VENDOR_MONTHS = Table(
    "vendor_months",
    total_vendor_months,
    [FCT_VENDOR_INVOICES, FCT_VENDOR_PAYMENTS, FCT_AP_AGEING_SNAPSHOT, Calendar],
    key="vendor_id, month",
    keep=Materialization.ALWAYS,
)


def measure_working_capital(vendor_months: DataFrame) -> DataFrame:
    """Add days payable outstanding (DPO) and each vendor's percentage of the month's spend and open balance."""
    return with_group_totals(
        vendor_months, "month", all_spend="spend_gbp", all_open="open_ap_gbp"
    ).selectExpr(
        "*",
        f"{safe_divide('open_ap_gbp', 'spend_gbp')} * day(last_day(month)) AS dpo_days",
        f"100 * {safe_divide('spend_gbp', 'all_spend', otherwise='0')} AS spend_share_pct",
        f"100 * {safe_divide('open_ap_gbp', 'all_open', otherwise='0')} AS open_share_pct",
    )


MART_AP_WORKING_CAPITAL = Table(
    "mart_ap_working_capital",
    measure_working_capital,
    [VENDOR_MONTHS],
    key="vendor_id, month",
    columns="""vendor_id string, month date, invoice_count bigint, spend_gbp money, duplicate_gbp money,
        cutoff_gbp money, paid_gbp money, open_ap_gbp money, overdue_ap_gbp money, avg_cycle_days double,
        min_cycle_days int, max_cycle_days int, dpo_days double, spend_share_pct double, open_share_pct double,
        has_exception boolean""",
    checks=[
        reconciliation_check(
            VENDOR_INVOICES.only("invoice_date, total_gbp"),
            {"spend_gbp": "total_gbp"},
            where="invoice_date IS NOT NULL",
        ),
        reconciliation_check(
            VENDOR_PAYMENTS.only("payment_date, payment_amount_gbp"),
            {"paid_gbp": "payment_amount_gbp"},
            where="payment_date IS NOT NULL",
        ),
        reconciliation_check(FCT_AP_AGEING_SNAPSHOT, {"open_ap_gbp": "open_gbp"}),
    ],
)


def mart_ap_working_capital(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish payables by vendor and month, reconciled to invoices, payments and the ageing snapshot."""
    return Warehouse(spark, source_dir, target_dir).publish(MART_AP_WORKING_CAPITAL)

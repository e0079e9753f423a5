"""Reconcile each mart's monthly totals against its unfiltered sources to expose amounts missing from the mart."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import trunc_to_month, format_period
from tallyhouse.functions.money import beyond, verdict
from tallyhouse.functions.sql import literal, sum_columns
from tallyhouse.operators.frames import stack, aggregate_by, unpivot
from tallyhouse.operators.joins import lookup
from tallyhouse.payables.working_capital import MART_AP_WORKING_CAPITAL
from tallyhouse.plans.tables import Materialization, Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.receivables.collections import MART_CUSTOMER_COLLECTIONS
from tallyhouse.revenue.waterfall import MART_REVENUE_WATERFALL
from tallyhouse.sources.extracts import (
    ALLOCATIONS,
    EVENTS,
    INVOICE_LINES,
    INVOICES,
    VENDOR_INVOICES,
    VENDOR_PAYMENTS,
)
from tallyhouse.subscriptions.arr import MART_ARR_MOVEMENT

# For each mart, maps the tie-out name to the amount column to sum.
MART_AMOUNTS = {
    MART_CUSTOMER_COLLECTIONS: {"billed": "billed_gbp", "collected": "allocated_gbp"},
    MART_REVENUE_WATERFALL: {"billed_lines": "billed_gbp"},
    MART_ARR_MOVEMENT: {"arr": "net_arr"},
    MART_AP_WORKING_CAPITAL: {"spend": "spend_gbp", "paid": "paid_gbp"},
}


def _mart_totals_table(mart: Table) -> Table:
    def aggregate_by_month(df: DataFrame) -> DataFrame:
        monthly_totals = aggregate_by(
            df, "month", *sum_columns(*MART_AMOUNTS[mart].values())
        )
        return monthly_totals.selectExpr(
            "month", unpivot("tieout", "mart_gbp", MART_AMOUNTS[mart])
        )

    return Table(
        f"totals_of_{mart.name}",
        aggregate_by_month,
        [mart],
        keep=Materialization.ALWAYS,
    )


def total_sources(
    invoices: DataFrame,
    allocations: DataFrame,
    lines: DataFrame,
    events: DataFrame,
    vendor_invoices: DataFrame,
    vendor_payments: DataFrame,
) -> DataFrame:
    """Sum source amounts by tie-out and month. Allocations and lines use their invoice's date."""
    invoice_dates = invoices.selectExpr("invoice_id", "invoice_date")
    sources = {
        "billed": (invoices, "invoice_date", "total_gbp"),
        "collected": (
            lookup(allocations, invoice_dates, "invoice_id"),
            "invoice_date",
            "allocated_amount_gbp",
        ),
        "billed_lines": (
            lookup(lines, invoice_dates, "invoice_id"),
            "invoice_date",
            "line_amount_gbp",
        ),
        "arr": (events, "event_date", "arr_delta_gbp"),
        "spend": (vendor_invoices, "invoice_date", "total_gbp"),
        "paid": (vendor_payments, "payment_date", "payment_amount_gbp"),
    }
    amount_dfs = (
        df.selectExpr(
            f"{literal(name)} AS tieout",
            f"{trunc_to_month(date_col)} AS month",
            f"{amount_col} AS source_gbp",
        )
        for name, (df, date_col, amount_col) in sources.items()
    )
    return aggregate_by(stack(*amount_dfs), "tieout, month", *sum_columns("source_gbp"))


SOURCE_TOTALS = Table(
    "source_totals",
    total_sources,
    [
        INVOICES.only("invoice_date, total_gbp"),
        ALLOCATIONS.only("invoice_id, allocated_amount_gbp"),
        INVOICE_LINES.only("invoice_id, line_amount_gbp"),
        EVENTS.only("event_date, arr_delta_gbp"),
        VENDOR_INVOICES.only("invoice_date, total_gbp"),
        VENDOR_PAYMENTS.only("payment_date, payment_amount_gbp"),
    ],
    keep=Materialization.ALWAYS,
)


def compare_totals(*sides: DataFrame) -> DataFrame:
    period_expr = f"coalesce({format_period('month')}, 'UNDATED') AS period"
    return aggregate_by(
        stack(*sides), ["tieout", period_expr], *sum_columns("mart_gbp", "source_gbp")
    ).selectExpr(
        "*",
        "mart_gbp - source_gbp AS variance_gbp",
        f"{verdict(beyond('variance_gbp'))} AS status",
    )


SOURCE_TO_MART_TIEOUTS = Table(
    "source_to_mart_tieouts",
    compare_totals,
    [SOURCE_TOTALS, *map(_mart_totals_table, MART_AMOUNTS)],
    key="tieout, period",
    columns="tieout string, period string, mart_gbp money, source_gbp money, variance_gbp money, status string",
)


def source_to_mart_tieouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare mart and source totals per month. Source rows with a null date go in the ``UNDATED`` period."""
    return Warehouse(spark, source_dir).frame(SOURCE_TO_MART_TIEOUTS)

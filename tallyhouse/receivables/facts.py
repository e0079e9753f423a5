"""Fact tables for customer invoices, invoice lines, receipts and allocations. Invalid rows are flagged, not dropped."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.keys import hash_key, coalesce_unassigned
from tallyhouse.functions.money import both, any_currency_matches
from tallyhouse.functions.sql import holds, is_in, coalesce_zero
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.tables import Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import (
    ALLOCATIONS,
    CUSTOMERS,
    INVOICE_LINES,
    INVOICES,
    PAYMENTS,
)

# Payment statuses that indicate the cash has been received.
REALISED_STATUSES = ("Fully Applied", "Partially Applied", "Unapplied")


def conform_invoices(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the invoice fact. An unmatched customer keeps its own hash key but gets the unassigned region."""
    return lookup(
        invoices, customers.selectExpr("customer_id", "region_id"), "customer_id"
    ).selectExpr(
        "*",
        f"{hash_key('invoice_id')} AS invoice_hk",
        f"{hash_key('customer_id')} AS customer_hk",
        f"{hash_key('region_id')} AS region_hk",
        f"{hash_key('invoice_date')} AS invoice_date_hk",
        f"{hash_key('due_date')} AS due_date_hk",
        *both("total_* - subtotal_* - tax_amount_* AS rounding_delta_*"),
        f"{holds('due_date < invoice_date')} AS due_before_invoice",
        f"{holds('billing_period_end < billing_period_start')} AS invalid_period",
        "is_defect_flag AS is_defect",
    )


FCT_BILLING_INVOICES = Table(
    "fct_billing_invoices",
    conform_invoices,
    [INVOICES, CUSTOMERS.only("region_id")],
    key="invoice_id",
    columns="""invoice_id string, invoice_hk string, customer_hk string, region_hk string, invoice_date_hk string,
        due_date_hk string, customer_id string, invoice_date date, due_date date, invoice_status string,
        currency string, total_gbp decimal(18,4), rounding_delta_local money, rounding_delta_gbp money,
        due_before_invoice boolean, invalid_period boolean, is_defect boolean""",
)


def conform_invoice_lines(
    lines: DataFrame, invoices: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build the invoice line fact. The region comes from the line's customer, which may differ from the invoice's."""
    headers = invoices.selectExpr(
        "invoice_id", "invoice_date", "invoice_status", "true AS has_invoice"
    )
    regions = customers.selectExpr("customer_id", "region_id AS known_region_id")
    return lookup(
        lookup(lines, headers, "invoice_id"), regions, "customer_id"
    ).selectExpr(
        "*",
        f"{coalesce_unassigned('known_region_id')} AS region_id",
        *both("line_amount_* - quantity * unit_price_* AS rounding_delta_*"),
        f"{holds('service_period_end < service_period_start')} AS invalid_service_period",
        "has_invoice IS NULL AS is_orphan",
        "is_defect_flag AS is_defect",
    )


FCT_BILLING_INVOICE_LINES = Table(
    "fct_billing_invoice_lines",
    conform_invoice_lines,
    [
        INVOICE_LINES,
        INVOICES.only("invoice_date, invoice_status"),
        CUSTOMERS.only("region_id"),
    ],
    key="invoice_line_id",
    columns="""invoice_line_id string, invoice_id string, customer_id string, region_id string, product_id string,
        line_type string, currency string, invoice_date date, invoice_status string, line_amount_gbp decimal(18,4),
        rounding_delta_local decimal(38,8), rounding_delta_gbp decimal(38,8), invalid_service_period boolean,
        is_orphan boolean, is_defect boolean""",
)


def conform_payments(stated_payments: DataFrame) -> DataFrame:
    """Build the payment fact. Expects input without defaults applied, so null amounts are not flagged as zero."""
    return stated_payments.selectExpr(
        "payment_id",
        f"{hash_key('payment_id')} AS payment_hk",
        f"{hash_key('customer_id')} AS customer_hk",
        f"{hash_key('payment_date')} AS date_hk",
        f"{coalesce_unassigned('customer_id')} AS customer_id",
        "payment_date",
        "payment_method",
        "payment_status",
        "coalesce(currency, 'UNKNOWN') AS currency",
        *coalesce_zero(*both("payment_amount_*")),
        f"{holds(is_in('payment_status', REALISED_STATUSES))} AS is_cash_realised",
        f"{holds(any_currency_matches('payment_amount_* < 0'))} AS is_negative",
        f"{holds(any_currency_matches('payment_amount_* = 0'))} AS is_zero",
        f"{holds('is_defect_flag')} AS is_defect",
    )


FCT_BILLING_PAYMENTS = Table(
    "fct_billing_payments",
    conform_payments,
    [
        PAYMENTS.only(
            """customer_id, payment_date, payment_method, payment_status, currency, payment_amount_local,
            payment_amount_gbp, is_defect_flag"""
        ).stated()
    ],
    key="payment_id",
    columns="""payment_id string, payment_hk string, customer_hk string, date_hk string, customer_id string,
        payment_date date, payment_method string, payment_status string, currency string,
        payment_amount_local decimal(18,4), payment_amount_gbp decimal(18,4), is_cash_realised boolean,
        is_negative boolean, is_zero boolean, is_defect boolean""",
)


def conform_allocations(
    allocations: DataFrame, invoices: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build the allocation fact. Day counts may be negative, as cash is sometimes recorded before its invoice."""
    invoice_lookup = invoices.selectExpr(
        "invoice_id", "invoice_date", "due_date", "total_gbp AS invoice_total_gbp"
    )
    payment_lookup = payments.selectExpr(
        "payment_id", "payment_date", "payment_amount_gbp"
    )
    return lookup(
        lookup(allocations, invoice_lookup, "invoice_id"), payment_lookup, "payment_id"
    ).selectExpr(
        "*",
        "datediff(allocation_date, invoice_date) AS days_from_invoice",
        "datediff(allocation_date, due_date) AS days_from_due",
        "datediff(allocation_date, payment_date) AS days_from_payment",
        "invoice_total_gbp IS NULL AS orphan_invoice",
        "payment_amount_gbp IS NULL AS orphan_payment",
    )


FCT_PAYMENT_ALLOCATIONS = Table(
    "fct_payment_allocations",
    conform_allocations,
    [
        ALLOCATIONS.only(
            "payment_id, invoice_id, customer_id, allocation_date, allocation_status, allocated_amount_gbp"
        ),
        INVOICES.only("invoice_date, due_date, total_gbp"),
        PAYMENTS.only("payment_date, payment_amount_gbp"),
    ],
    key="allocation_id",
    columns="""allocation_id string, payment_id string, invoice_id string, customer_id string, allocation_date date,
        allocation_status string, allocated_amount_gbp decimal(18,4), invoice_total_gbp decimal(18,4),
        payment_amount_gbp decimal(18,4), days_from_invoice int, days_from_due int, days_from_payment int,
        orphan_invoice boolean, orphan_payment boolean""",
)


def fct_billing_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customer invoices with hash keys, region, rounding differences and invalid-date flags."""
    return Warehouse(spark, source_dir).frame(FCT_BILLING_INVOICES)


def fct_billing_invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return invoice lines with their header's date and status, rounding differences and an orphan flag."""
    return Warehouse(spark, source_dir).frame(FCT_BILLING_INVOICE_LINES)


def fct_billing_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customer receipts with hash keys and flags for realised cash and negative or zero amounts."""
    return Warehouse(spark, source_dir).frame(FCT_BILLING_PAYMENTS)


def fct_payment_allocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return cash allocations with the days elapsed since the invoice date, due date and payment date."""
    return Warehouse(spark, source_dir).frame(FCT_PAYMENT_ALLOCATIONS)

"""Fact tables for vendor invoices, invoice lines and payments. Invalid records are flagged, never filtered out."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import trunc_to_month
from tallyhouse.functions.keys import hash_key
from tallyhouse.functions.money import PENNY, both, round_money
from tallyhouse.functions.sql import holds, coalesce_zero
from tallyhouse.operators.checks import find_duplicate_keys
from tallyhouse.operators.frames import assign, aggregate_by
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.tables import Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import VENDOR_INVOICES, VENDOR_PAYMENTS

IS_DUPLICATE = "defect_type <=> 'DUPLICATE_VENDOR_INVOICE'"
IS_CUTOFF_FAILURE = "defect_type <=> 'AP_CUTOFF_FAILURE'"

LINE_COUNT = "coalesce(array_size(invoice_lines), 0)"


def sum_invoice_lines(amount_field: str) -> str:
    """Return a SQL expression that sums ``amount_field`` over a vendor invoice's ``invoice_lines`` array."""
    return f"aggregate(invoice_lines, cast(0 AS decimal(38,4)), (sum, line) -> sum + line.{amount_field})"


def conform_vendor_invoices(invoices: DataFrame) -> DataFrame:
    """Add hash keys, the posting month, variances and data quality flags to vendor invoices.

    The duplicate and cut-off flags are derived from ``defect_type``, even when ``is_defect_flag`` is not set.
    """
    return assign(
        invoices, payment_status="coalesce(payment_status, 'Unknown')"
    ).selectExpr(
        "*",
        f"{hash_key('vendor_invoice_id')} AS vendor_invoice_hk",
        f"{hash_key('vendor_id')} AS vendor_hk",
        f"{trunc_to_month('posting_date')} AS posting_month",
        *both(f"{round_money('subtotal_* + tax_amount_* - total_*')} AS variance_*"),
        f"{IS_DUPLICATE} AS is_duplicate",
        f"{IS_CUTOFF_FAILURE} AS is_cutoff_failure",
        "total_gbp <= 0 AS is_not_positive",
        "is_defect_flag AS is_defect",
    )


FCT_VENDOR_INVOICES = Table(
    "fct_vendor_invoices",
    conform_vendor_invoices,
    [VENDOR_INVOICES],
    key="vendor_invoice_id",
    columns="""vendor_invoice_id string, vendor_invoice_hk string, vendor_hk string, vendor_id string,
        invoice_date date, due_date date, posting_month date, currency string, payment_status string,
        total_gbp decimal(18,4), variance_local money, variance_gbp money, is_duplicate boolean,
        is_cutoff_failure boolean, is_not_positive boolean, is_defect boolean""",
)


def flatten_vendor_lines(invoices: DataFrame) -> DataFrame:
    """Explode invoices into one row per line. Totals are computed on the nested array first to avoid a shuffle."""
    with_totals = invoices.selectExpr(
        "*",
        f"{LINE_COUNT} AS line_count",
        f"{sum_invoice_lines('line_amount_gbp')} AS lines_total_gbp",
    )
    return with_totals.selectExpr(
        "*", "posexplode(invoice_lines) AS (position, line)"
    ).selectExpr(
        "*",
        "line.*",
        "position + 1 AS line_number",
        f"{round_money('lines_total_gbp - subtotal_gbp')} AS subtotal_variance_gbp",
        f"{holds('line.service_period_end < line.service_period_start')} AS invalid_service_period",
        "is_defect_flag AS header_defect",
    )


FCT_VENDOR_INVOICE_LINES = Table(
    "fct_vendor_invoice_lines",
    flatten_vendor_lines,
    [VENDOR_INVOICES],
    key="vendor_invoice_id, line_number",
    columns="""vendor_invoice_id string, line_number int, vendor_id string, invoice_date date, currency string,
        account_code string, expense_category string, line_amount_gbp decimal(18,4), line_count int,
        lines_total_gbp money, subtotal_variance_gbp money, invalid_service_period boolean, header_defect boolean""",
)


def match_vendor_payments(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Join each payment to its invoice and the total paid on that invoice, and flag exceptions."""
    linked_payments = payments.filter("vendor_invoice_id IS NOT NULL")
    paid = aggregate_by(
        linked_payments,
        "vendor_invoice_id",
        "sum(payment_amount_gbp) AS invoice_paid_gbp",
    )
    billed = invoices.selectExpr(
        "vendor_invoice_id",
        "invoice_date",
        "total_gbp AS invoice_total_gbp",
        "is_defect_flag AS invoice_defect",
    )
    joined = lookup(
        payments, paid.join(billed, "vendor_invoice_id", "left"), "vendor_invoice_id"
    ).selectExpr(
        *payments.columns,
        *coalesce_zero("invoice_total_gbp", "invoice_paid_gbp"),
        "datediff(payment_date, invoice_date) AS cycle_days",
        "invoice_defect",
        "invoice_defect IS NULL AS is_orphan",
    )
    return joined.selectExpr(
        "*",
        f"invoice_paid_gbp - invoice_total_gbp > {PENNY} AS is_overpaid",
        "is_orphan OR invoice_defect OR is_defect_flag OR is_overpaid OR payment_amount_gbp <= 0 AS has_exception",
    )


FCT_VENDOR_PAYMENTS = Table(
    "fct_vendor_payments",
    match_vendor_payments,
    [
        VENDOR_PAYMENTS.only(
            "vendor_invoice_id, vendor_id, payment_date, payment_amount_gbp, is_defect_flag"
        ),
        VENDOR_INVOICES.only("invoice_date, total_gbp, is_defect_flag"),
    ],
    key="vendor_payment_id",
    columns="""vendor_payment_id string, vendor_invoice_id string, vendor_id string, payment_date date,
        payment_amount_gbp decimal(18,4), invoice_total_gbp decimal(18,4), invoice_paid_gbp money, cycle_days int,
        is_orphan boolean, is_overpaid boolean, has_exception boolean""",
)

_INVOICE_DEDUP_KEY = "vendor_id, invoice_number, currency, total_gbp"


def find_duplicate_invoices(invoices: DataFrame) -> DataFrame:
    """Return groups of suspected duplicate invoices, with the overpayment exposure if every copy were paid."""
    candidates = assign(
        invoices.filter("invoice_number IS NOT NULL"),
        total_gbp=round_money("total_gbp"),
    )
    return find_duplicate_keys(
        candidates,
        _INVOICE_DEDUP_KEY,
        f"count_if({IS_DUPLICATE}) AS flagged_count",
        "min(vendor_invoice_id) AS first_invoice_id",
    ).selectExpr(
        "*",
        "row_count AS invoice_count",
        "flagged_count = row_count AS is_fully_flagged",
        "total_gbp * (row_count - 1) AS exposure_gbp",
    )


DUPLICATE_VENDOR_INVOICES = Table(
    "duplicate_vendor_invoices",
    find_duplicate_invoices,
    [VENDOR_INVOICES.only(f"{_INVOICE_DEDUP_KEY}, defect_type")],
    key=_INVOICE_DEDUP_KEY,
    columns="""vendor_id string, invoice_number string, currency string, total_gbp money, invoice_count bigint,
        flagged_count bigint, is_fully_flagged boolean, first_invoice_id string, exposure_gbp money""",
)


def fct_vendor_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return vendor invoices with hash keys, arithmetic variances, and duplicate and cut-off flags."""
    return Warehouse(spark, source_dir).frame(FCT_VENDOR_INVOICES)


def fct_vendor_invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return vendor invoice lines with the variance between each invoice's line total and its subtotal."""
    return Warehouse(spark, source_dir).frame(FCT_VENDOR_INVOICE_LINES)


def fct_vendor_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return vendor payments with their cycle time, flagging overpayments, orphans and invoice defects."""
    return Warehouse(spark, source_dir).frame(FCT_VENDOR_PAYMENTS)


def duplicate_vendor_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return groups of duplicate vendor invoices and whether the source system flagged them."""
    return Warehouse(spark, source_dir).frame(DUPLICATE_VENDOR_INVOICES)

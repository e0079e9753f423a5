"""Accounts payable ageing for supplier invoices still open at the extract date."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import beyond, both, any_currency_matches
from tallyhouse.functions.sql import case_when, literal, total
from tallyhouse.operators.frames import aggregate_by
from tallyhouse.periods import Calendar
from tallyhouse.plans.tables import Materialization, Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import VENDOR_INVOICES, VENDOR_PAYMENTS

# An open amount within this tolerance of zero counts as settled.
SETTLEMENT_TOLERANCE = "0.05"

# Maps each ageing bucket to its summary column and its condition on days past due.
BUCKETS = {
    "Current": ("current_gbp", "days_past_due <= 0"),
    "1-30 Days Overdue": ("days_1_30_gbp", "days_past_due <= 30"),
    "31-60 Days Overdue": ("days_31_60_gbp", "days_past_due <= 60"),
    "61-90 Days Overdue": ("days_61_90_gbp", "days_past_due <= 90"),
    "91+ Days Overdue": ("days_91_plus_gbp", "days_past_due > 90"),
    "Unknown": ("unknown_gbp", "days_past_due IS NULL"),
}

IS_CLEARED = "lower(payment_status) <=> 'cleared'"


def age_payables(
    invoices: DataFrame, payments: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the open invoices with their outstanding amount and ageing bucket.

    Only cleared payments dated up to the extract date settle an invoice; any others are reported as a variance.
    """
    as_of_date = literal(calendar.extract_date)
    payment_totals_df = aggregate_by(
        payments,
        "vendor_invoice_id",
        *both(
            f"{total('payment_amount_*', f'{IS_CLEARED} AND payment_date <= {as_of_date}')} AS cleared_*"
        ),
        "sum(payment_amount_gbp) AS recorded_gbp",
    )
    aged_df = invoices.join(payment_totals_df, "vendor_invoice_id", "left").selectExpr(
        "*",
        "coalesce(cleared_gbp, 0) AS paid_gbp",
        *both("total_* - coalesce(cleared_*, 0) AS open_*"),
        f"datediff({as_of_date}, due_date) AS days_past_due",
        f"{case_when({bucket: condition for bucket, (_, condition) in BUCKETS.items()})} AS bucket",
        "coalesce(cleared_gbp - recorded_gbp, 0) AS payment_variance_gbp",
        f"is_defect_flag OR {beyond('payment_variance_gbp')} AS has_exception",
    )
    return aged_df.filter(any_currency_matches(beyond("open_*", SETTLEMENT_TOLERANCE)))


FCT_AP_AGEING_SNAPSHOT = Table(
    "fct_ap_ageing_snapshot",
    age_payables,
    [
        VENDOR_INVOICES.only(
            "vendor_id, currency, due_date, total_local, total_gbp, is_defect_flag"
        ),
        VENDOR_PAYMENTS.only(
            "vendor_invoice_id, payment_date, payment_status, payment_amount_local, payment_amount_gbp"
        ),
        Calendar,
    ],
    key="vendor_invoice_id",
    columns="""vendor_invoice_id string, vendor_id string, currency string, paid_gbp money, open_local money,
        open_gbp money, days_past_due int, bucket string, payment_variance_gbp money, has_exception boolean""",
    keep=Materialization.IF_SHARED,
)


def summarise_ageing(ageing_df: DataFrame, by: str = "") -> DataFrame:
    """Sum open and overdue payables per group or overall, with one column per ageing bucket."""
    return aggregate_by(
        ageing_df,
        by,
        f"{total('open_gbp')} AS open_ap_gbp",
        f"{total('open_gbp', 'days_past_due > 0')} AS overdue_ap_gbp",
        *(
            f"{total('open_gbp', f'bucket = {literal(bucket)}')} AS {column}"
            for bucket, (column, _) in BUCKETS.items()
        ),
        "max(days_past_due) AS max_days_past_due",
    )


def fct_ap_ageing_snapshot(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the open supplier invoices with their ageing bucket, reconciled to all recorded payments."""
    return Warehouse(spark, source_dir, target_dir).publish(FCT_AP_AGEING_SNAPSHOT)

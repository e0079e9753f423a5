"""Receivables ageing at every month end, and collection status at the extract date."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import trunc_to_month, month_diff
from tallyhouse.functions.keys import hash_bucket
from tallyhouse.functions.money import both
from tallyhouse.functions.sql import case_when, literal, is_in, sum_columns
from tallyhouse.operators.checks import reconcile_totals
from tallyhouse.operators.frames import spread, stack, aggregate_by
from tallyhouse.operators.months import (
    explode_months,
    valid_to_month,
    running_aggregate,
)
from tallyhouse.periods import Calendar
from tallyhouse.plans.tables import Check, Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import ALLOCATIONS, INVOICES

# An open amount within this tolerance of zero (in GBP) counts as settled.
SETTLEMENT_TOLERANCE = "0.05"

# Maps each ageing bucket to its maximum days past due (inclusive).
BUCKETS = {"Current": 0, "1-30": 30, "31-60": 60, "61-90": 90, "91-120": 120}
OLDEST_BUCKET = "120+"

# Invoice defects that give the customer grounds to dispute.
DISPUTABLE_DEFECTS = (
    "TAX_CALCULATION_ERROR",
    "PAYMENT_TERM_MISMATCH",
    "INVOICE_AFTER_CHURN",
    "DUPLICATE_INVOICE",
    "CURRENCY_MISMATCH",
)

# Collection policy: balances above the minimum are pursued, and a deterministic 35% sample of the
# long-overdue ones get a payment plan.
MIN_COLLECTION_AMOUNT_GBP = 100
PAYMENT_PLAN_AFTER_DAYS = 90
PAYMENT_PLANS_PER_10000 = 3500
WRITE_OFF_AFTER_DAYS = 120

_AGEING_EXPRS = (
    "greatest(datediff(snapshot_date, due_date), 0) AS days_past_due",
    case_when(
        {
            "Overpaid": f"open_gbp < -{SETTLEMENT_TOLERANCE}",
            "Closed": f"open_gbp <= {SETTLEMENT_TOLERANCE}",
            **{
                bucket: f"days_past_due <= {max_days}"
                for bucket, max_days in BUCKETS.items()
            },
        },
        OLDEST_BUCKET,
    )
    + " AS bucket",
)


def _first_snapshot_month(date_col: str, calendar: Calendar) -> str:
    return f"greatest({trunc_to_month(date_col)}, {literal(calendar.billing_start)})"


def trace_balances(
    invoices: DataFrame, allocations: DataFrame, calendar: Calendar
) -> DataFrame:
    """Build each invoice's balance history, with each row valid for month ends from ``month`` to ``last_month``.

    A balance changes only when the invoice is raised or paid, so a single window accumulates those few changes.
    """
    extract_date = literal(calendar.extract_date)
    raised_invoices = invoices.filter(f"invoice_date <= {extract_date}").selectExpr(
        "invoice_id",
        f"{_first_snapshot_month('invoice_date', calendar)} AS month",
        "struct(customer_id, currency, due_date, total_local, total_gbp) AS header",
    )
    monthly_receipts = aggregate_by(
        allocations.filter(
            f"invoice_id IS NOT NULL AND allocation_date <= {extract_date}"
        ),
        [
            "invoice_id",
            f"{_first_snapshot_month('allocation_date', calendar)} AS month",
        ],
        *both("sum(allocated_amount_*) AS received_*"),
    )
    order_by = "month, is_raised"
    changes = spread(stack(raised_invoices, monthly_receipts), "invoice_id").selectExpr(
        "*", "header IS NOT NULL AS is_raised"
    )
    balances = changes.selectExpr(
        "invoice_id",
        "month",
        "is_raised",
        f"{running_aggregate('first(header, true)', 'invoice_id', order_by)} AS invoice",
        *both(
            f"coalesce({running_aggregate('sum(received_*)', 'invoice_id', order_by)}, 0) AS paid_*"
        ),
    )
    # Receipt rows that precede the invoice can be dropped: the running total on the invoice row includes them.
    invoiced_balances = balances.filter("invoice IS NOT NULL").selectExpr(
        "invoice_id",
        "month",
        "is_raised",
        "invoice.*",
        "paid_gbp",
        *both("invoice.total_* - paid_* AS open_*"),
    )
    last_month = valid_to_month("invoice_id", literal(calendar.current_month), order_by)
    return invoiced_balances.selectExpr("*", f"{last_month} AS last_month")


INVOICE_BALANCES = Table(
    "invoice_balances",
    trace_balances,
    [
        INVOICES,
        ALLOCATIONS.only(
            "invoice_id, allocation_date, allocated_amount_local, allocated_amount_gbp"
        ),
        Calendar,
    ],
)


def age_receivables(balances: DataFrame, calendar: Calendar) -> DataFrame:
    """Explode balances into aged month-end snapshots, using the extract date for the current month.

    The exploded rows are never shuffled.
    """
    snapshot_date = (
        f"least(last_day(month), {literal(calendar.extract_date)}) AS snapshot_date"
    )
    return explode_months(balances, "month", "last_month").selectExpr(
        "*", snapshot_date, *_AGEING_EXPRS
    )


def profile_receivables(balances: DataFrame, calendar: Calendar) -> DataFrame:
    """Aggregate open balances by snapshot date, currency and ageing bucket.

    To limit fan-out, settled balances are filtered out and those that age identically are pre-aggregated
    before exploding into months.
    """
    grouped_balances = aggregate_by(
        balances.filter(f"abs(open_gbp) > {SETTLEMENT_TOLERANCE}"),
        ["month", "last_month", "currency", "due_date", "open_gbp < 0 AS is_overpaid"],
        "count(*) AS invoice_count",
        *sum_columns("open_local", "open_gbp"),
    )
    snapshots = age_receivables(grouped_balances, calendar)
    return aggregate_by(
        snapshots,
        "snapshot_date, currency, bucket",
        *sum_columns("invoice_count", "open_local", "open_gbp"),
    )


def find_misstated_balances(
    snapshots: DataFrame, invoices: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return invoices with an unexpected snapshot count, or a snapshot where open plus paid differs from the total."""
    months_elapsed = month_diff(
        _first_snapshot_month("invoice_date", calendar), literal(calendar.current_month)
    )
    return reconcile_totals(
        snapshots.selectExpr(
            "invoice_id", "try_cast(open_gbp + paid_gbp AS decimal(18,4)) AS total_gbp"
        ),
        invoices.filter(f"invoice_date <= {literal(calendar.extract_date)}"),
        {"1": f"{months_elapsed} + 1"},
        by="invoice_id, total_gbp",
    )


AR_AGEING_SNAPSHOTS = Table(
    "ar_ageing_snapshots",
    age_receivables,
    [INVOICE_BALANCES, Calendar],
    key="invoice_id, snapshot_date",
    columns="""invoice_id string, snapshot_date date, customer_id string, currency string, paid_gbp money,
        open_gbp money, open_local money, days_past_due int, bucket string""",
    checks=[
        Check(
            "open is total less paid",
            find_misstated_balances,
            [INVOICES.only("invoice_date, total_gbp"), Calendar],
        )
    ],
)


def classify_collections(
    invoices: DataFrame, allocations: DataFrame, calendar: Calendar
) -> DataFrame:
    """Age each invoice as of the extract date and apply the collection policy."""
    extract_date = literal(calendar.extract_date)
    paid_totals = aggregate_by(
        allocations.filter(f"allocation_date <= {extract_date}"),
        "invoice_id",
        "sum(allocated_amount_gbp) AS paid_gbp",
    )
    is_above_minimum = f"open_gbp > {MIN_COLLECTION_AMOUNT_GBP}"
    sample_bucket = hash_bucket("'COLLECTION_ACTION_' || invoice_id", 10000)
    status_expr = case_when(
        {
            "Voided": "invoice_status IN ('Void', 'Voided')",
            "Written Off": "invoice_status = 'Written Off'",
            "Overpaid": "bucket = 'Overpaid'",
            "Closed": "bucket = 'Closed'",
            "Disputed": is_in("defect_type", DISPUTABLE_DEFECTS),
            "Payment Plan": f"""{is_above_minimum} AND days_past_due > {PAYMENT_PLAN_AFTER_DAYS}
                AND {sample_bucket} < {PAYMENT_PLANS_PER_10000}""",
            "Not Due": "days_past_due = 0",
            "Write-Off Candidate": f"days_past_due > {WRITE_OFF_AFTER_DAYS}",
        },
        "Overdue",
    )
    finding_expr = case_when(
        {
            "NEGATIVE_OPEN_AR": "bucket = 'Overpaid'",
            "STALE_OVERDUE_INVOICE": f"collection_status = 'Write-Off Candidate' AND {is_above_minimum}",
        }
    )
    balances = invoices.filter(f"invoice_date <= {extract_date}").join(
        paid_totals, "invoice_id", "left"
    )
    return balances.selectExpr(
        "*",
        f"{extract_date} AS snapshot_date",
        "total_gbp - coalesce(paid_gbp, 0) AS open_gbp",
        *_AGEING_EXPRS,
        f"{status_expr} AS collection_status",
        f"{finding_expr} AS finding",
    )


AR_COLLECTION_STATUS = Table(
    "ar_collection_status",
    classify_collections,
    [
        INVOICES,
        ALLOCATIONS.only("invoice_id, allocation_date, allocated_amount_gbp"),
        Calendar,
    ],
    key="invoice_id",
    columns="""invoice_id string, customer_id string, open_gbp money, days_past_due int, collection_status string,
        finding string""",
)


def ar_ageing_snapshots(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish each invoice's paid amount, open amount and ageing bucket at every month end."""
    return Warehouse(spark, source_dir, target_dir).publish(AR_AGEING_SNAPSHOTS)


def ar_collection_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each invoice's collection status and ageing control finding as of the extract date."""
    return Warehouse(spark, source_dir).frame(AR_COLLECTION_STATUS)

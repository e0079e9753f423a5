"""Collection rates and payment delays for customer invoices."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import trunc_to_month
from tallyhouse.functions.keys import coalesce_unassigned
from tallyhouse.functions.money import PENNY, safe_divide_signed
from tallyhouse.functions.sql import case_when, total, sum_columns
from tallyhouse.operators.checks import reconcile_totals
from tallyhouse.operators.frames import assign, aggregate_by
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.months import running_aggregate
from tallyhouse.plans.tables import Check, Materialization, Table, reconciliation_check
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import ALLOCATIONS, CUSTOMERS, INVOICE_LINES, INVOICES

DELAY_PERCENTILES = (50, 90, 99)

_HAS_INVOICE_DATE = "invoice_date IS NOT NULL"


def summarise_collections(
    invoices: DataFrame, lines: DataFrame, allocations: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate order-to-cash metrics by customer and invoice month.

    Lines and allocations are aggregated to one row per invoice before joining to the headers, to avoid fan-out.
    Exposure is floored at zero per invoice, so an overpayment on one never offsets the open balance of another.
    """
    line_totals = aggregate_by(lines, "invoice_id", "sum(line_amount_gbp) AS line_gbp")
    is_over_applied = "allocation_status = 'Over Applied'"
    allocation_totals = aggregate_by(
        allocations,
        "invoice_id",
        "sum(allocated_amount_gbp) AS allocated_gbp",
        f"{total('allocated_amount_gbp', is_over_applied)} AS over_applied_gbp",
        "sum(unix_date(allocation_date)) AS cash_days",
        "count(allocation_date) AS dated_allocations",
    )
    joined = (
        invoices.filter(_HAS_INVOICE_DATE)
        .join(line_totals, "invoice_id", "left")
        .join(allocation_totals, "invoice_id", "left")
    )
    days_to_cash = "try_divide(cash_days - dated_allocations * unix_date(invoice_date), dated_allocations)"
    monthly_totals = aggregate_by(
        assign(joined, allocated_gbp="coalesce(allocated_gbp, 0)"),
        ["customer_id", f"{trunc_to_month('invoice_date')} AS month"],
        "count(*) AS invoice_count",
        "count_if(is_defect_flag) AS defective_count",
        "count_if(invoice_status = 'Overdue') AS overdue_count",
        f"count_if(total_gbp - allocated_gbp > {PENNY}) AS under_allocated_count",
        f"count_if(allocated_gbp - total_gbp > {PENNY}) AS over_allocated_count",
        "sum(total_gbp) AS billed_gbp",
        *sum_columns("line_gbp", "allocated_gbp", "over_applied_gbp"),
        "sum(greatest(total_gbp - allocated_gbp, 0)) AS open_exposure_gbp",
        f"avg({days_to_cash}) AS avg_days_to_cash",
    )
    status_conditions = {
        "No Collections": "allocated_gbp = 0",
        "Partially Collected": f"billed_gbp - allocated_gbp > {PENNY}",
        "Over Collected": f"allocated_gbp - billed_gbp > {PENNY}",
    }
    return assign(
        lookup(
            monthly_totals,
            customers.selectExpr("customer_id", "region_id"),
            "customer_id",
        ),
        region_id=coalesce_unassigned("region_id"),
        collection_rate=safe_divide_signed(
            "allocated_gbp", "billed_gbp", otherwise="0"
        ),
        capped_rate=safe_divide_signed(
            "least(allocated_gbp, billed_gbp)", "billed_gbp", otherwise="0"
        ),
        collection_status=case_when(status_conditions, "Fully Collected"),
    )


def find_lost_allocations(
    mart: DataFrame, allocations: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return a row if the mart's allocated total differs from the total allocated to dated invoices."""
    matched_allocations = lookup(
        allocations, invoices.filter(_HAS_INVOICE_DATE), "invoice_id", "left_semi"
    )
    return reconcile_totals(
        mart, matched_allocations, {"allocated_gbp": "allocated_amount_gbp"}
    )


MART_CUSTOMER_COLLECTIONS = Table(
    "mart_customer_collections",
    summarise_collections,
    [
        INVOICES.only(
            "customer_id, invoice_date, invoice_status, total_gbp, is_defect_flag"
        ),
        INVOICE_LINES.only("invoice_id, line_amount_gbp"),
        ALLOCATIONS.only(
            "invoice_id, allocation_date, allocation_status, allocated_amount_gbp"
        ),
        CUSTOMERS.only("region_id"),
    ],
    key="customer_id, month",
    columns="""customer_id string, month date, region_id string, invoice_count bigint, defective_count bigint,
        overdue_count bigint, under_allocated_count bigint, over_allocated_count bigint, billed_gbp money,
        line_gbp money, allocated_gbp money, over_applied_gbp money, open_exposure_gbp money,
        collection_rate double, capped_rate double, avg_days_to_cash double, collection_status string""",
    checks=[
        reconciliation_check(
            INVOICES.only("invoice_date, total_gbp"),
            {"billed_gbp": "total_gbp"},
            where=_HAS_INVOICE_DATE,
        ),
        Check(
            "ties to payment_allocations",
            find_lost_allocations,
            [
                ALLOCATIONS.only("invoice_id, allocated_amount_gbp"),
                INVOICES.only("invoice_date"),
            ],
        ),
    ],
    keep=Materialization.IF_SHARED,
)


def find_delay_percentiles(allocations: DataFrame, invoices: DataFrame) -> DataFrame:
    """Compute exact percentiles of the days from due date to allocation date.

    Delays are whole days, so a per-day histogram is as compact as a quantile sketch, with no approximation error.
    """
    daily_counts = aggregate_by(
        allocations.filter("allocated_amount_gbp > 0 AND allocation_date IS NOT NULL"),
        "invoice_id, allocation_date",
        "count(*) AS allocations",
    )
    delay_histogram = aggregate_by(
        daily_counts.join(
            invoices.filter(f"{_HAS_INVOICE_DATE} AND due_date IS NOT NULL"),
            "invoice_id",
        ),
        [
            f"{trunc_to_month('invoice_date')} AS month",
            "currency",
            "datediff(allocation_date, due_date) AS delay",
        ],
        *sum_columns("allocations"),
    )
    cumulative_counts = delay_histogram.selectExpr(
        "*",
        f"{running_aggregate('sum(allocations)', 'month, currency', order='delay')} AS rank",
        "sum(allocations) OVER (PARTITION BY month, currency) AS allocation_count",
    )
    return aggregate_by(
        cumulative_counts,
        "month, currency, allocation_count",
        *(
            f"min(if(100 * rank >= {percentile} * allocation_count, delay, NULL)) AS p{percentile}_days"
            for percentile in DELAY_PERCENTILES
        ),
    )


PAYMENT_DELAY_PERCENTILES = Table(
    "payment_delay_percentiles",
    find_delay_percentiles,
    [
        ALLOCATIONS.only("invoice_id, allocation_date, allocated_amount_gbp"),
        INVOICES.only("invoice_date, due_date, currency"),
    ],
    key="month, currency",
    columns="month date, currency string, allocation_count bigint, p50_days int, p90_days int, p99_days int",
)


def mart_customer_collections(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish billed, collected and open amounts per customer and invoice month."""
    return Warehouse(spark, source_dir, target_dir).publish(MART_CUSTOMER_COLLECTIONS)


def payment_delay_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return payment delay percentiles by invoice month and currency."""
    return Warehouse(spark, source_dir).frame(PAYMENT_DELAY_PERCENTILES)

"""Disputed and written-off customer invoices."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import trunc_to_month
from tallyhouse.functions.keys import coalesce_unassigned
from tallyhouse.functions.sql import literal, total
from tallyhouse.operators.frames import assign, aggregate_by
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.tables import Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import ALLOCATIONS, CUSTOMERS, INVOICES

# Invoice statuses that put revenue at risk, keyed by output column prefix.
DISPUTE_STATUSES = {"disputed": "Disputed", "written_off": "Written Off"}


def count_disputes(
    invoices: DataFrame, allocations: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate invoices by customer and month, keeping groups with a disputed or written-off invoice.

    The grain matches the collections mart, and statuses are as of the extract date. Open amounts are floored at
    zero per invoice, so an overpayment on one never offsets the open balance of another.
    """
    conditions = {
        prefix: f"invoice_status = {literal(status)}"
        for prefix, status in DISPUTE_STATUSES.items()
    }
    allocation_totals = aggregate_by(
        allocations, "invoice_id", "sum(allocated_amount_gbp) AS allocated_gbp"
    )
    open_amount = "greatest(total_gbp - coalesce(allocated_gbp, 0), 0)"
    monthly_totals = aggregate_by(
        invoices.filter("invoice_date IS NOT NULL").join(
            allocation_totals, "invoice_id", "left"
        ),
        ["customer_id", f"{trunc_to_month('invoice_date')} AS month"],
        "count(*) AS invoice_count",
        "sum(total_gbp) AS billed_gbp",
        *(
            f"count_if({condition}) AS {prefix}_count"
            for prefix, condition in conditions.items()
        ),
        *(
            f"{total('total_gbp', condition)} AS {prefix}_gbp"
            for prefix, condition in conditions.items()
        ),
        *(
            f"{total(open_amount, condition)} AS {prefix}_open_gbp"
            for prefix, condition in conditions.items()
        ),
    )
    at_risk = monthly_totals.filter(
        " OR ".join(f"{prefix}_count > 0" for prefix in DISPUTE_STATUSES)
    )
    with_region = lookup(
        at_risk, customers.select("customer_id", "region_id"), "customer_id"
    )
    return assign(with_region, region_id=coalesce_unassigned("region_id"))


DISPUTES_AND_WRITE_OFFS = Table(
    "disputes_and_write_offs",
    count_disputes,
    [
        INVOICES.only("customer_id, invoice_date, invoice_status, total_gbp"),
        ALLOCATIONS.only("invoice_id, allocated_amount_gbp"),
        CUSTOMERS.only("region_id"),
    ],
    key="customer_id, month",
    columns="""customer_id string, month date, region_id string, invoice_count bigint, disputed_count bigint,
        written_off_count bigint, billed_gbp money, disputed_gbp money, written_off_gbp money,
        disputed_open_gbp money, written_off_open_gbp money""",
)


def disputes_and_write_offs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the count, value and open amount of disputed and written-off invoices per customer and invoice month."""
    return Warehouse(spark, source_dir).frame(DISPUTES_AND_WRITE_OFFS)

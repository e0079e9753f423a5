"""Cash application: match unapplied receipts to the same customer's open invoices.

While cash stays unapplied, customers are chased for amounts they have already paid. The output is a proposal for
the collections team to book; it does not modify any other table.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.keys import UNASSIGNED
from tallyhouse.functions.money import PENNY
from tallyhouse.functions.sql import holds, literal, is_in
from tallyhouse.operators.frames import aggregate_by
from tallyhouse.operators.matching import ReconciliationSide, reconcile_sides
from tallyhouse.operators.queues import Queue, match_fifo
from tallyhouse.plans.tables import Check, Materialization, Table, row_rule_check
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.receivables.facts import FCT_BILLING_PAYMENTS
from tallyhouse.sources.extracts import ALLOCATIONS, INVOICES

# Invoices with these statuses (case-insensitive) are not owed or are disputed, so cash is never applied to them.
NON_COLLECTABLE_STATUSES = ("draft", "void", "voided", "written off", "disputed")

_ACCOUNT_KEY = "customer_id, currency"
_HAS_ACCOUNT = f"customer_id <> {literal(UNASSIGNED)} AND currency <> 'UNKNOWN'"


def _filter_unallocated(
    documents: DataFrame,
    allocations: DataFrame,
    key: str,
    date_col: str,
    amount_col: str,
) -> DataFrame:
    """Return documents with more than a penny unallocated, with the unallocated amount as ``remainder``."""
    allocated_totals = aggregate_by(
        allocations, key, "sum(allocated_amount_local) AS allocated"
    )
    joined = documents.filter(_HAS_ACCOUNT).join(allocated_totals, key, "left")
    remainder_expr = f"{amount_col} - coalesce(allocated, 0) AS remainder"
    return joined.selectExpr(
        key, "customer_id", "currency", date_col, remainder_expr
    ).filter(f"remainder > {PENNY}")


def find_unapplied_receipts(payments: DataFrame, allocations: DataFrame) -> DataFrame:
    realised_payments = payments.filter("is_cash_realised")
    return _filter_unallocated(
        realised_payments,
        allocations,
        "payment_id",
        "payment_date",
        "payment_amount_local",
    )


def find_collectable_invoices(invoices: DataFrame, allocations: DataFrame) -> DataFrame:
    eligible_invoices = invoices.filter(
        f"NOT {holds(is_in('lower(invoice_status)', NON_COLLECTABLE_STATUSES))}"
    )
    return _filter_unallocated(
        eligible_invoices, allocations, "invoice_id", "due_date", "total_local"
    )


UNAPPLIED_RECEIPTS = Table(
    "unapplied_receipts",
    find_unapplied_receipts,
    [FCT_BILLING_PAYMENTS, ALLOCATIONS.only("payment_id, allocated_amount_local")],
    key="payment_id",
    keep=Materialization.ALWAYS,
)

COLLECTABLE_INVOICES = Table(
    "collectable_invoices",
    find_collectable_invoices,
    [
        INVOICES.only(f"{_ACCOUNT_KEY}, due_date, invoice_status, total_local"),
        ALLOCATIONS.only("invoice_id, allocated_amount_local"),
    ],
    key="invoice_id",
    keep=Materialization.ALWAYS,
)


def propose_applications(receipts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Match receipts to invoices FIFO within each customer and currency: oldest receipt to earliest due date."""
    matches = match_fifo(
        _ACCOUNT_KEY,
        supply=Queue(receipts, "payment_date", "payment_id", "remainder"),
        demand=Queue(invoices, "due_date", "invoice_id", "remainder"),
    )
    return matches.selectExpr(
        "customer_id",
        "currency",
        "supply.payment_id",
        "supply.payment_date",
        "demand.invoice_id",
        "demand.due_date",
        "amount AS applied_local",
        "supply_left AS still_unapplied_local",
        "demand_left AS still_open_local",
    )


def find_unfinished_accounts(
    proposals: DataFrame, receipts: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return accounts whose proposed total differs from the lesser of their unapplied cash and open balance."""
    account_totals = reconcile_sides(
        _ACCOUNT_KEY,
        proposal=ReconciliationSide(proposals, {"applied": "applied_local"}),
        receipt=ReconciliationSide(receipts, {"cash": "remainder"}),
        invoice=ReconciliationSide(invoices, {"debt": "remainder"}),
    )
    return account_totals.filter("applied <> least(cash, debt)")


CASH_APPLICATION_PROPOSALS = Table(
    "cash_application_proposals",
    propose_applications,
    [UNAPPLIED_RECEIPTS, COLLECTABLE_INVOICES],
    key="payment_id, invoice_id",
    columns="""payment_id string, invoice_id string, customer_id string, currency string, payment_date date,
        due_date date, applied_local money, still_unapplied_local money, still_open_local money""",
    checks=[
        row_rule_check(
            "nothing is over-applied",
            "least(still_unapplied_local, still_open_local) >= 0",
        ),
        Check(
            "cash or debt is used up",
            find_unfinished_accounts,
            [UNAPPLIED_RECEIPTS, COLLECTABLE_INVOICES],
        ),
    ],
)


def cash_application_proposals(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish proposed receipt-to-invoice matches, with the amount applied and the remaining balance of each."""
    return Warehouse(spark, source_dir, target_dir).publish(CASH_APPLICATION_PROPOSALS)

"""Monthly billing run."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import both, all_currencies_match, round_money
from tallyhouse.functions.sql import holds, literal, map_lookup, is_in
from tallyhouse.operators.frames import aggregate_by
from tallyhouse.operators.months import forward_fill_months
from tallyhouse.periods import Calendar
from tallyhouse.plans.tables import Table, reconciliation_check
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import EVENTS, SUBSCRIPTIONS

# Sales tax rate by invoice currency. Unlisted currencies are not taxed.
TAX_RATES = {"GBP": Decimal("0.20"), "EUR": Decimal("0.19")}

# Days until an invoice is due, by payment terms.
TERM_DAYS = {"Due on Receipt": 0, "Net 30": 30, "Net 60": 60, "Net 90": 90}
DEFAULT_TERM_DAYS = 30

_INVOICE_KEY = "bill_date, customer_id, currency"


def bill_subscriptions(
    subscriptions: DataFrame, events: DataFrame, calendar: Calendar
) -> DataFrame:
    """Generate one line per due subscription and bill date (the first of each month).

    Each line is priced from the latest non-defective event as of the bill date. To avoid a range join, each event is
    assigned to the first bill date on or after it, and the latest event per bill date is forward-filled.
    """
    first_bill_date = (
        f"greatest(last_day(event_date - 1) + 1, {literal(calendar.billing_start)})"
    )
    has_ended = holds(is_in("lower(event_type)", ["churn", "pause"]))
    billing_states = aggregate_by(
        events.filter(
            f"NOT is_defect_flag AND event_date <= {literal(calendar.current_month)}"
        ),
        ["subscription_id", f"{first_bill_date} AS month"],
        f"""max(struct(event_date, coalesce(event_sequence, 0), event_id,
            NOT {has_ended} AND {all_currencies_match('new_mrr_* > 0')} AS is_billable,
            new_mrr_local, new_mrr_gbp, new_arr_local, new_arr_gbp)) AS state""",
    )
    contracts = subscriptions.filter("billing_frequency IN ('Monthly', 'Annual')")
    monthly_states = forward_fill_months(
        billing_states.join(contracts, "subscription_id"),
        "subscription_id",
        literal(calendar.current_month),
    )
    due_subscriptions = monthly_states.filter(
        """state.is_billable AND contract_start_date <= month
        AND (billing_frequency = 'Monthly' OR month(month) = month(contract_start_date))"""
    )
    return due_subscriptions.selectExpr(
        "month AS bill_date",
        "subscription_id",
        "customer_id",
        "currency",
        "payment_terms",
        *both(
            "if(billing_frequency = 'Monthly', state.new_mrr_*, state.new_arr_*) AS amount_*"
        ),
    )


BILLING_RUN_LINES = Table(
    "billing_run_lines",
    bill_subscriptions,
    [
        SUBSCRIPTIONS.only(
            "customer_id, currency, payment_terms, billing_frequency, contract_start_date"
        ),
        EVENTS.loose(),
        Calendar,
    ],
    key="bill_date, subscription_id",
)


def raise_invoices(lines: DataFrame) -> DataFrame:
    """Aggregate lines into one invoice per bill date, customer and currency.

    Payment terms come from the line with the lowest ``subscription_id``.
    """
    term_days_expr = map_lookup("payment_terms", TERM_DAYS, DEFAULT_TERM_DAYS)
    tax_expr = round_money(
        f"cast(subtotal_* AS decimal(28,4)) * {map_lookup('currency', TAX_RATES, Decimal('0.00'))}"
    )
    return aggregate_by(
        lines,
        _INVOICE_KEY,
        "count(*) AS line_count",
        *both("sum(amount_*) AS subtotal_*"),
        f"min_by({term_days_expr}, subscription_id) AS term_days",
    ).selectExpr(
        "*",
        *both(f"subtotal_* + {tax_expr} AS total_*"),
        "bill_date + term_days AS due_date",
    )


BILLING_RUN = Table(
    "billing_run",
    raise_invoices,
    [BILLING_RUN_LINES],
    key=_INVOICE_KEY,
    columns="""bill_date date, customer_id string, currency string, line_count bigint, subtotal_local money,
        subtotal_gbp money, total_local money, total_gbp money, due_date date""",
    checks=[
        reconciliation_check(
            BILLING_RUN_LINES,
            {"subtotal_local": "amount_local", "subtotal_gbp": "amount_gbp"},
            by=_INVOICE_KEY,
        )
    ],
)


def billing_run(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish invoice headers and lines. Reruns overwrite both tables, so nothing is billed twice."""
    return Warehouse(spark, source_dir, target_dir).publish(
        BILLING_RUN, BILLING_RUN_LINES
    )

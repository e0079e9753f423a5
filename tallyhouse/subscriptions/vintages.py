"""Customer retention by monthly acquisition cohort (vintage) over the full history.

A yearly cohort mixes customers of different tenure. A vintage contains customers of the same tenure, so vintages can be
compared at the same age. Customers have rows only for months with ARR changes; only vintages get a row per month.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import month_diff
from tallyhouse.functions.money import safe_divide
from tallyhouse.operators.frames import assign, fan_out, aggregate_by
from tallyhouse.operators.months import valid_to_month, running_aggregate
from tallyhouse.operators.spells import sum_intervals_by_month
from tallyhouse.plans.tables import Table, row_rule_check, reconciliation_check
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.subscriptions.states import (
    FCT_SUBSCRIPTION_MONTHLY_STATES,
    STATE_CHANGES,
)

_CUSTOMER_KEY = "customer_id"


def total_customer_arr(changes: DataFrame) -> DataFrame:
    """Sum each customer's ``active_arr`` across subscriptions, as intervals from ``month`` through ``last_month``.

    Deltas are aggregated by month before the running sum, so resellers with many subscriptions do not skew the window.
    """
    active_arr_expr = "if(is_active, ending_arr, 0)"
    deltas_expr = fan_out(
        "month, step",
        ["month", active_arr_expr],
        ["add_months(last_month, 1)", f"-{active_arr_expr}"],
    )
    monthly_deltas = aggregate_by(
        changes.selectExpr(_CUSTOMER_KEY, deltas_expr),
        f"{_CUSTOMER_KEY}, month",
        "sum(step) AS step",
    )
    return monthly_deltas.selectExpr(
        _CUSTOMER_KEY,
        "month",
        f"{valid_to_month(_CUSTOMER_KEY, 'NULL')} AS last_month",
        f"{running_aggregate('sum(step)', _CUSTOMER_KEY)} AS active_arr",
    ).filter("last_month IS NOT NULL")


CUSTOMER_ARR = Table(
    "customer_arr_spells",
    total_customer_arr,
    [STATE_CHANGES],
    key=f"{_CUSTOMER_KEY}, month",
)


def follow_vintages(spells: DataFrame) -> DataFrame:
    """Compute monthly retention metrics for each vintage.

    A customer's vintage is its first month with active ARR, and that amount is its opening ARR. A customer that churns
    and reactivates stays in its vintage and counts in ``retained_customers`` again, but not in ``unbroken_customers``.
    Gross retention is capped per customer, so one customer's expansion never offsets another's contraction. Customers
    missing from the master data count as a single customer.
    """
    first_active_expr = running_aggregate(
        "min(if(active_arr > 0, struct(month, active_arr), NULL))", _CUSTOMER_KEY
    )
    since_acquisition = assign(spells, won=first_active_expr).filter("won IS NOT NULL")
    metrics = {
        "opening_customers": "1",
        "retained_customers": "int(active_arr > 0)",
        "unbroken_customers": f"int({running_aggregate('min(active_arr)', _CUSTOMER_KEY)} > 0)",
        "opening_arr": "won.active_arr",
        "closing_arr": "active_arr",
        "gross_retained_arr": "least(won.active_arr, active_arr)",
    }
    return sum_intervals_by_month(
        assign(since_acquisition, vintage="won.month", **metrics),
        "vintage",
        list(metrics),
    ).selectExpr(
        "*",
        f"{month_diff('vintage', 'month')} AS age_months",
        f"{safe_divide('closing_arr', 'opening_arr')} AS nrr",
        f"{safe_divide('gross_retained_arr', 'opening_arr')} AS grr",
        f"{safe_divide('retained_customers', 'opening_customers')} AS logo_retention",
    )


VINTAGE_RETENTION = Table(
    "vintage_retention",
    follow_vintages,
    [CUSTOMER_ARR],
    key="vintage, month",
    columns="""vintage date, month date, age_months int, opening_customers bigint, retained_customers bigint,
        unbroken_customers bigint, opening_arr money, closing_arr money, gross_retained_arr money, nrr double,
        grr double, logo_retention double""",
    checks=[
        row_rule_check(
            "a vintage opens whole", "age_months > 0 OR closing_arr = opening_arr"
        ),
        reconciliation_check(
            FCT_SUBSCRIPTION_MONTHLY_STATES, {"closing_arr": "active_arr"}, by="month"
        ),
    ],
)


def vintage_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customer and ARR retention for each monthly acquisition cohort in every month since acquisition."""
    return Warehouse(spark, source_dir).frame(VINTAGE_RETENTION)

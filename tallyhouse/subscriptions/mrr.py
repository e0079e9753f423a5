"""Monthly recurring revenue for the company and for each region, segment and product."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import literal, total, sum_columns
from tallyhouse.operators.checks import reconcile_totals
from tallyhouse.operators.frames import assign, stack, aggregate_by, unpivot
from tallyhouse.operators.spells import sum_intervals_by_month, merge_intervals
from tallyhouse.plans.tables import (
    Check,
    Materialization,
    Table,
    balance_continuity_check,
)
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.subscriptions.states import EVENT_MONTHS, STATE_CHANGES

_COMPANY_SCOPE = "Company Total"

# Each scope is a separate grouping of all subscriptions, so summing rows across scopes would double count.
SCOPES = {
    _COMPANY_SCOPE: "'ALL'",
    "Region Total": "region_id",
    "Segment Total": "customer_segment",
    "Product Total": "product_id",
}

_SCOPE_KEY = "scope, member"
_UNPIVOT_SCOPES = unpivot("scope", "member", SCOPES)
_BALANCE_COLUMNS = ("subscription_count", "active_count", "ending_mrr", "active_mrr")

# MRR needs its own active condition: MRR and ARR are recorded separately, and either can be wrong independently.
_HAS_ACTIVE_MRR = "ending_mrr >= 0.005 AND NOT (is_churned OR is_paused)"


def find_customer_spells(changes: DataFrame) -> DataFrame:
    """Return non-overlapping month intervals in which a customer has an active subscription, per scope and member."""
    active_intervals = changes.filter("is_active").selectExpr(
        "customer_id", "month", "last_month", _UNPIVOT_SCOPES
    )
    return merge_intervals(active_intervals, f"{_SCOPE_KEY}, customer_id")


CUSTOMER_ACTIVE_PERIODS = Table(
    "active_customer_spells",
    find_customer_spells,
    [STATE_CHANGES],
    key=f"{_SCOPE_KEY}, customer_id, month",
)


def roll_mrr_forward(changes: DataFrame, customer_spells: DataFrame) -> DataFrame:
    """Build the MRR roll-forward by summing intervals, without exploding subscriptions or customers into months.

    Balances are valid until the next state change, while each net change is treated as a single-month interval.
    """
    state_totals = aggregate_by(
        changes,
        "region_id, customer_segment, product_id, month, last_month",
        "count(*) AS subscription_count",
        "count_if(is_active) AS active_count",
        f"{total('ending_mrr', _HAS_ACTIVE_MRR)} AS active_mrr",
        *sum_columns("ending_mrr", "net_mrr"),
    ).selectExpr("*", _UNPIVOT_SCOPES)
    intervals = stack(
        state_totals.drop("net_mrr"),
        assign(state_totals.drop(*_BALANCE_COLUMNS), last_month="month"),
        assign(customer_spells, active_customers="1"),
    )
    monthly_totals = sum_intervals_by_month(
        intervals, _SCOPE_KEY, [*_BALANCE_COLUMNS, "net_mrr", "active_customers"]
    )
    return monthly_totals.selectExpr("*", "ending_mrr - net_mrr AS beginning_mrr")


def find_incomplete_scopes(movement: DataFrame, event_months: DataFrame) -> DataFrame:
    """Return the months and scopes whose total net MRR does not reconcile to the events."""
    event_totals = aggregate_by(event_months, "month", *sum_columns("net_mrr"))
    expected_totals = event_totals.selectExpr(
        "*", f"explode(array({', '.join(map(literal, SCOPES))})) AS scope"
    )
    return reconcile_totals(
        movement, expected_totals, {"net_mrr": "net_mrr"}, by="month, scope"
    )


MRR_MOVEMENT = Table(
    "mrr_movement",
    roll_mrr_forward,
    [STATE_CHANGES, CUSTOMER_ACTIVE_PERIODS],
    key=f"month, {_SCOPE_KEY}",
    columns="""month date, scope string, member string, subscription_count bigint, active_count bigint,
        active_customers bigint, beginning_mrr money, net_mrr money, ending_mrr money, active_mrr money""",
    checks=[
        balance_continuity_check(_SCOPE_KEY, {"beginning_mrr": "ending_mrr"}),
        Check("every scope ties to the events", find_incomplete_scopes, [EVENT_MONTHS]),
    ],
)


def select_company(movement: DataFrame) -> DataFrame:
    return movement.filter(f"scope = {literal(_COMPANY_SCOPE)}").drop("scope", "member")


COMPANY_MRR = Table(
    "company_mrr",
    select_company,
    [MRR_MOVEMENT],
    key="month",
    keep=Materialization.IF_SHARED,
)


def mrr_movement(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish opening, net, closing and active MRR by month and scope, with distinct customer counts per member."""
    return Warehouse(spark, source_dir, target_dir).publish(MRR_MOVEMENT)

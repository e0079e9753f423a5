"""Reconciliation checks between tables that are built by different transforms but must agree."""

from pyspark.sql import DataFrame

from tallyhouse.executive.command_center import (
    IS_COMPANY_SCOPE,
    MART_EXECUTIVE_COMMAND_CENTER,
)
from tallyhouse.functions.dates import trunc_to_month
from tallyhouse.functions.sql import between
from tallyhouse.operators.checks import reconcile_totals
from tallyhouse.operators.frames import stack
from tallyhouse.operators.months import previous
from tallyhouse.periods import Calendar
from tallyhouse.plans.tables import Check, reconciliation_check
from tallyhouse.revenue.deferred import DEFERRED_REVENUE_ROLLFORWARD
from tallyhouse.revenue.recognition import FCT_REVENUE_RECOGNITION
from tallyhouse.subscriptions.arr import MART_ARR_MOVEMENT, MART_CUSTOMER_RETENTION
from tallyhouse.subscriptions.events import FCT_SUBSCRIPTION_EVENTS, MOVEMENT_COLUMNS
from tallyhouse.subscriptions.states import FCT_SUBSCRIPTION_MONTHLY_STATES

_STATE = "subscription_id, month"


def _dated_events_with_month(events: DataFrame, calendar: Calendar) -> DataFrame:
    in_date_range = between("event_date", calendar.first_day, calendar.last_day)
    return events.filter(f"subscription_id IS NOT NULL AND {in_date_range}").selectExpr(
        "*", f"{trunc_to_month('event_date')} AS month"
    )


def find_untied_movements(
    states: DataFrame, events: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the subscription months whose movements differ from the sum of their events."""
    amounts = {"event_count": "1"} | {
        name: name for name in (*MOVEMENT_COLUMNS, "net_arr")
    }
    states_with_movement = states.filter(
        " OR ".join(f"{name} <> 0" for name in amounts)
    )
    return reconcile_totals(
        states_with_movement,
        _dated_events_with_month(events, calendar),
        amounts,
        by=_STATE,
    )


def find_mrr_jumps(
    states: DataFrame, events: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the subscription months whose month-over-month MRR change differs from the net MRR of their events."""
    mrr_changes = states.selectExpr(
        "*",
        f"ending_mrr - coalesce({previous('ending_mrr', 'subscription_id')}, 0) AS change",
    )
    return reconcile_totals(
        mrr_changes.filter("change <> 0"),
        _dated_events_with_month(events, calendar),
        {"change": "net_mrr"},
        by=_STATE,
    )


def find_untied_arr(
    center: DataFrame, movement: DataFrame, retention: DataFrame, calendar: Calendar
) -> DataFrame:
    """The command centre generates only its own year's states. They must equal that year in the full marts."""
    movement_cols = ["beginning_arr", "net_arr", "ending_arr", "active_arr"]
    retention_cols = ["gross_retained_arr", "net_retained_arr"]
    marts = stack(
        movement.select("month", *movement_cols),
        retention.select("month", *retention_cols),
    ).filter(calendar.in_year())
    return reconcile_totals(
        center.filter(IS_COMPANY_SCOPE),
        marts,
        {name: name for name in movement_cols + retention_cols},
        by="month",
    )


CROSS_TABLE_CHECKS = {
    FCT_REVENUE_RECOGNITION: [
        reconciliation_check(
            DEFERRED_REVENUE_ROLLFORWARD,
            {"recognised_gbp": "recognised_gbp"},
            by="month",
        )
    ],
    FCT_SUBSCRIPTION_MONTHLY_STATES: [
        Check(
            "ties to fct_subscription_events",
            find_untied_movements,
            [FCT_SUBSCRIPTION_EVENTS, Calendar],
        ),
        Check(
            "MRR continues from month to month",
            find_mrr_jumps,
            [FCT_SUBSCRIPTION_EVENTS, Calendar],
        ),
    ],
    MART_EXECUTIVE_COMMAND_CENTER: [
        Check(
            "ties to the full ARR marts",
            find_untied_arr,
            [MART_ARR_MOVEMENT, MART_CUSTOMER_RETENTION, Calendar],
        )
    ],
}

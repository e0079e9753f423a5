"""Gap-filled monthly ARR balance and status for each subscription."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import trunc_to_month
from tallyhouse.functions.sql import between, case_when, literal, sum_columns
from tallyhouse.operators.frames import (
    spread,
    stack,
    aggregate_by,
    with_global_aggregates,
)
from tallyhouse.operators.months import (
    explode_months,
    valid_to_month,
    running_aggregate,
)
from tallyhouse.periods import Calendar
from tallyhouse.plans.tables import Materialization, Table, balance_continuity_check
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import EVENTS
from tallyhouse.subscriptions.events import (
    ACCOUNT_SOURCES,
    EVENT_AMOUNT_COLUMNS,
    MOVEMENT_COLUMNS,
    join_account_attributes,
    split_movements,
)

_SUBSCRIPTION_KEY = "subscription_id"
_FLOW_COLUMNS = ("event_count", *MOVEMENT_COLUMNS, "net_arr")


def _filter_to_calendar(events: DataFrame, calendar: Calendar) -> DataFrame:
    return events.filter(
        f"{_SUBSCRIPTION_KEY} IS NOT NULL AND {between('event_date', calendar.first_day, calendar.last_day)}"
    )


def total_event_months(events: DataFrame, calendar: Calendar) -> DataFrame:
    """Aggregate events to one row per subscription and month."""
    return aggregate_by(
        split_movements(_filter_to_calendar(events, calendar)),
        [_SUBSCRIPTION_KEY, f"{trunc_to_month('event_date')} AS month"],
        "count(*) AS event_count",
        *sum_columns(*MOVEMENT_COLUMNS, "net_arr", "net_mrr"),
        "bool_or(event_type <=> 'Churn') AS churns",
        "bool_or(event_type <=> 'Pause') AS pauses",
        "bool_or(identity_break) AS identity_break",
    )


EVENT_MONTHS = Table(
    "subscription_event_months",
    total_event_months,
    [
        EVENTS.only(f"subscription_id, event_date, event_type, {EVENT_AMOUNT_COLUMNS}"),
        Calendar,
    ],
    key="subscription_id, month",
)


def accumulate_states(
    event_months: DataFrame,
    events: DataFrame,
    subscriptions: DataFrame,
    customers: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Compute each subscription's state after every month with events, valid through ``last_month``.

    A subscription is attributed to the customer on its latest event. Churn and pause are terminal states: the billing
    system has no event that resumes a subscription.
    """
    valid_events = _filter_to_calendar(events, calendar)
    latest_events = aggregate_by(
        valid_events,
        _SUBSCRIPTION_KEY,
        "max(struct(event_date, event_sequence, event_id, customer_id)) AS latest",
    )
    accounts = join_account_attributes(
        latest_events.select(_SUBSCRIPTION_KEY, "latest.customer_id"),
        subscriptions,
        customers,
    )
    # The account row has a null month and sorts first, so the window can forward-fill its attributes without a join.
    timeline = spread(stack(accounts, event_months), _SUBSCRIPTION_KEY)
    balances = with_global_aggregates(
        timeline, latest_events, latest_month=trunc_to_month("max(latest.event_date)")
    ).selectExpr(
        *event_months.columns,
        *(
            f"{running_aggregate(f'first({column})', _SUBSCRIPTION_KEY)} AS {column}"
            for column in accounts.columns
            if column != _SUBSCRIPTION_KEY
        ),
        f"{valid_to_month(_SUBSCRIPTION_KEY, 'latest_month')} AS last_month",
        f"{running_aggregate('sum(net_arr)', _SUBSCRIPTION_KEY)} AS ending_arr",
        f"{running_aggregate('sum(net_mrr)', _SUBSCRIPTION_KEY)} AS ending_mrr",
        f"{running_aggregate('max(churns)', _SUBSCRIPTION_KEY)} AS is_churned",
        f"{running_aggregate('max(pauses)', _SUBSCRIPTION_KEY)} AS is_paused",
    )
    return balances.filter("month IS NOT NULL").selectExpr(
        "*",
        "NOT (is_churned OR is_paused) AND ending_arr >= 0.005 AS is_active",
        "missing_subscription OR least(ending_arr, ending_mrr) <= -0.005 AS has_lasting_issue",
    )


STATE_CHANGES = Table(
    "subscription_state_changes",
    accumulate_states,
    [
        EVENT_MONTHS,
        EVENTS.only("subscription_id, customer_id, event_date, event_sequence").loose(),
        *ACCOUNT_SOURCES,
        Calendar,
    ],
    key="subscription_id, month",
    keep=Materialization.IF_SHARED,
)


def fill_quiet_months(
    changes: DataFrame, first: str = "month", last: str = "last_month"
) -> DataFrame:
    """Forward-fill each state through months without events, setting their movements to zero."""
    return explode_months(
        changes.selectExpr("*", "month AS event_month"), first, last
    ).selectExpr(
        _SUBSCRIPTION_KEY,
        "month",
        "customer_id",
        "region_id",
        "product_id",
        "customer_segment",
        "if(month = event_month, ending_arr - net_arr, ending_arr) AS beginning_arr",
        *(
            f"if(month = event_month, {column}, 0) AS {column}"
            for column in _FLOW_COLUMNS
        ),
        "ending_arr",
        "ending_mrr",
        "if(is_active, ending_arr, 0) AS active_arr",
        "is_churned",
        "is_paused",
        "is_active",
        "has_lasting_issue OR (month = event_month AND identity_break) AS has_control_issue",
    )


FCT_SUBSCRIPTION_MONTHLY_STATES = Table(
    "fct_subscription_monthly_states",
    fill_quiet_months,
    [STATE_CHANGES],
    key="subscription_id, month",
    columns="""subscription_id string, month date, customer_id string, region_id string, product_id string,
        customer_segment string, event_count bigint, beginning_arr money, new_arr money, expansion_arr money,
        price_increase_arr money, contraction_arr money, churn_arr money, pause_arr money, renewal_arr money,
        net_arr money, ending_arr money, ending_mrr money, active_arr money, is_churned boolean,
        is_paused boolean, is_active boolean, has_control_issue boolean""",
    checks=[
        balance_continuity_check(_SUBSCRIPTION_KEY, {"beginning_arr": "ending_arr"})
    ],
    partition_by="month",
)


def fill_reporting_year(changes: DataFrame, calendar: Calendar) -> DataFrame:
    """Generate monthly states for the reporting year only."""
    first_month = literal(calendar.year_start)
    last_month = literal(calendar.final_month)
    return fill_quiet_months(
        changes, f"greatest(month, {first_month})", f"least(last_month, {last_month})"
    )


STATES_OF_YEAR = Table(
    "subscription_states_of_year",
    fill_reporting_year,
    [STATE_CHANGES, Calendar],
    key=FCT_SUBSCRIPTION_MONTHLY_STATES.key,
    columns=FCT_SUBSCRIPTION_MONTHLY_STATES.columns,
)


def list_events_left_out(events: DataFrame, calendar: Calendar) -> DataFrame:
    rejection_rules = {
        "NO_SUBSCRIPTION": f"{_SUBSCRIPTION_KEY} IS NULL",
        "BAD_DATE": "event_date IS NULL",
        "BEFORE_CALENDAR": f"event_date < {literal(calendar.first_day)}",
        "AFTER_CALENDAR": f"event_date > {literal(calendar.last_day)}",
    }
    return events.selectExpr("*", f"{case_when(rejection_rules)} AS reason").filter(
        "reason IS NOT NULL"
    )


EVENTS_WITHOUT_STATE = Table(
    "subscription_events_without_state",
    list_events_left_out,
    [EVENTS.only("subscription_id, event_date, arr_delta_gbp"), Calendar],
    key="event_id",
)


def fct_subscription_monthly_states(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish each subscription's monthly ARR balance and status, along with the rejected events."""
    return Warehouse(spark, source_dir, target_dir).publish(
        FCT_SUBSCRIPTION_MONTHLY_STATES, EVENTS_WITHOUT_STATE
    )

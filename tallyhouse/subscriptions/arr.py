"""ARR waterfall and revenue retention."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import round_money, safe_divide
from tallyhouse.functions.sql import case_when, total, sum_columns
from tallyhouse.operators.frames import fan_out, aggregate_by, with_global_aggregates
from tallyhouse.plans.tables import Materialization, Table, reconciliation_check
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.subscriptions.events import EXPLAINED_ARR_CHANGE, LOST, MOVEMENT_COLUMNS
from tallyhouse.subscriptions.states import (
    FCT_SUBSCRIPTION_MONTHLY_STATES,
    STATES_OF_YEAR,
)

_BALANCE_COLUMNS = ("beginning_arr", "ending_arr", "active_arr")
_MOVEMENT_RATES = {
    "expansion_rate": "expansion_arr + price_increase_arr",
    "contraction_rate": "contraction_arr",
    "churn_rate": "churn_arr",
    "pause_rate": "pause_arr",
    "net_movement_rate": EXPLAINED_ARR_CHANGE,
}

# Retention is always a ratio of summed amounts, never an average of per-customer rates.
NET_RETENTION = safe_divide("net_retained_arr", "beginning_arr")
GROSS_RETENTION = safe_divide(
    "least(greatest(gross_retained_arr, 0), beginning_arr)", "beginning_arr"
)

# SQL expression for a customer's monthly logo status, evaluated on aggregated subscription amounts.
LOGO_STATUS = case_when(
    {
        "Retained": "beginning_arr > 0 AND active_arr > 0",
        "Churned": "beginning_arr > 0 AND churn_arr > 0",
        "Paused": "beginning_arr > 0 AND pause_arr > 0",
        "Inactive": "beginning_arr > 0",
        "New": "beginning_arr = 0 AND active_arr > 0 AND new_arr > 0",
    },
    "None",
)


def build_arr_waterfall(states: DataFrame) -> DataFrame:
    """Aggregate opening ARR, movements and closing ARR, and compute the unexplained variance and movement rates."""
    return aggregate_by(
        states,
        "month, customer_id, product_id, customer_segment, region_id",
        "count(*) AS subscription_count",
        "count_if(is_active) AS active_count",
        *sum_columns(*_BALANCE_COLUMNS, *MOVEMENT_COLUMNS, "net_arr"),
        "bool_or(has_control_issue) AS has_control_issue",
    ).selectExpr(
        "*",
        f"{round_money(f'ending_arr - beginning_arr - {EXPLAINED_ARR_CHANGE}')} AS waterfall_variance",
        *(
            f"{safe_divide(amount, 'beginning_arr', otherwise='0')} AS {rate}"
            for rate, amount in _MOVEMENT_RATES.items()
        ),
    )


MART_ARR_MOVEMENT = Table(
    "mart_arr_movement",
    build_arr_waterfall,
    [FCT_SUBSCRIPTION_MONTHLY_STATES],
    key="month, customer_id, product_id, customer_segment",
    columns="""month date, customer_id string, product_id string, customer_segment string, region_id string,
        subscription_count bigint, active_count bigint, beginning_arr money, new_arr money, expansion_arr money,
        price_increase_arr money, contraction_arr money, churn_arr money, pause_arr money, renewal_arr money,
        net_arr money, ending_arr money, active_arr money, waterfall_variance money, expansion_rate double,
        contraction_rate double, churn_rate double, pause_rate double, net_movement_rate double,
        has_control_issue boolean""",
    checks=[
        reconciliation_check(
            FCT_SUBSCRIPTION_MONTHLY_STATES,
            {"net_arr": "net_arr", "ending_arr": "ending_arr"},
            by="month",
        )
    ],
)


def measure_retention(states: DataFrame) -> DataFrame:
    """Compute monthly gross and net retention of each customer's opening ARR, excluding new business."""
    customer_totals = aggregate_by(
        states,
        "month, customer_id, customer_segment, region_id",
        *sum_columns("beginning_arr", "active_arr", *MOVEMENT_COLUMNS),
        "bool_or(has_control_issue) AS inherits_issue",
    )
    return customer_totals.selectExpr(
        "*",
        f"greatest(beginning_arr - {LOST}, 0) AS gross_retained_arr",
        f"beginning_arr + expansion_arr + price_increase_arr - {LOST} AS net_retained_arr",
        f"{GROSS_RETENTION} AS grr",
        f"{NET_RETENTION} AS nrr",
        f"{safe_divide('net_retained_arr + renewal_arr', 'beginning_arr')} AS nrr_with_renewal",
        f"{LOGO_STATUS} AS logo_status",
        "inherits_issue OR logo_status = 'Inactive' AS has_control_issue",
    )


MART_CUSTOMER_RETENTION = Table(
    "mart_customer_retention",
    measure_retention,
    [FCT_SUBSCRIPTION_MONTHLY_STATES],
    key="month, customer_id, customer_segment",
    columns="""month date, customer_id string, customer_segment string, region_id string, beginning_arr money,
        active_arr money, gross_retained_arr money, net_retained_arr money, grr double, nrr double,
        nrr_with_renewal double, logo_status string, has_control_issue boolean""",
    checks=[
        reconciliation_check(
            FCT_SUBSCRIPTION_MONTHLY_STATES,
            {"beginning_arr": "beginning_arr", "active_arr": "active_arr"},
            by="month",
        )
    ],
)

# Variants of the two marts restricted to the reporting year.
ARR_MOVEMENT_OF_YEAR = replace(
    MART_ARR_MOVEMENT, name="arr_movement_of_year", inputs=[STATES_OF_YEAR], checks=()
)
RETENTION_OF_YEAR = replace(
    MART_CUSTOMER_RETENTION,
    name="retention_of_year",
    inputs=[STATES_OF_YEAR],
    checks=(),
)


def total_year_by_region(states: DataFrame) -> DataFrame:
    return aggregate_by(
        states, "month, region_id", *sum_columns(*_BALANCE_COLUMNS, *MOVEMENT_COLUMNS)
    )


YEAR_BY_REGION = Table(
    "arr_year_by_region",
    total_year_by_region,
    [STATES_OF_YEAR],
    keep=Materialization.ALWAYS,
)


def walk_arr(year: DataFrame) -> DataFrame:
    """Build the ARR bridge from the first to the last month of the year in which the company has active ARR.

    Movements are summed across months; balances come from the first and last months only.
    """
    active_months = aggregate_by(
        year, "month", "sum(active_arr) AS company_arr"
    ).filter("company_arr > 0")
    with_bounds = with_global_aggregates(
        year.join(active_months, "month", "left_semi"),
        active_months,
        first_month="min(month)",
        last_month="max(month)",
    )
    scopes_expr = fan_out(
        "is_company, member", ["true", "'ALL'"], ["false", "region_id"]
    )
    return aggregate_by(
        with_bounds.selectExpr("*", scopes_expr),
        ["is_company", "member AS region_id"],
        f"{total('beginning_arr', 'month = first_month')} AS opening_arr",
        *sum_columns(*MOVEMENT_COLUMNS),
        f"{total('ending_arr', 'month = last_month')} AS closing_arr",
        f"{total('active_arr', 'month = last_month')} AS active_arr",
    ).selectExpr(
        "*", f"closing_arr - opening_arr - {EXPLAINED_ARR_CHANGE} AS unexplained_arr"
    )


ARR_WALK = Table(
    "arr_walk",
    walk_arr,
    [YEAR_BY_REGION],
    key="is_company, region_id",
    columns="""is_company boolean, region_id string, opening_arr money, new_arr money, expansion_arr money,
        price_increase_arr money, contraction_arr money, churn_arr money, pause_arr money, renewal_arr money,
        unexplained_arr money, closing_arr money, active_arr money""",
)


def mart_arr_movement(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the monthly ARR waterfall by customer, product and segment."""
    return Warehouse(spark, source_dir, target_dir).publish(MART_ARR_MOVEMENT)


def mart_customer_retention(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish each customer's monthly gross and net retention and logo status."""
    return Warehouse(spark, source_dir, target_dir).publish(MART_CUSTOMER_RETENTION)


def arr_walk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the year-to-date bridge from opening to closing ARR for the company and each region."""
    return Warehouse(spark, source_dir).frame(ARR_WALK)

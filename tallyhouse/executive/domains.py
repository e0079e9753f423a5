"""Monthly aggregates for each finance domain.

Company-wide reports combine these summaries instead of the detailed marts, which prevents join fan-out
and double counting. The summaries are independent of each other and are computed concurrently.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from tallyhouse.dimensions.organisation import BUSINESS_UNIT_EXPR
from tallyhouse.functions.sql import literal, total, sum_columns
from tallyhouse.operators.frames import aggregate_by
from tallyhouse.payables.working_capital import MART_AP_WORKING_CAPITAL
from tallyhouse.periods import Calendar
from tallyhouse.planning.forecast import SCENARIO_LINES
from tallyhouse.planning.variance import IS_BASE_CASE
from tallyhouse.plans.tables import Materialization, Table
from tallyhouse.receivables.collections import MART_CUSTOMER_COLLECTIONS
from tallyhouse.revenue.deferred import MART_DEFERRED_REVENUE_CONTROL
from tallyhouse.revenue.waterfall import MART_REVENUE_WATERFALL
from tallyhouse.subscriptions.arr import (
    ARR_MOVEMENT_OF_YEAR,
    MART_ARR_MOVEMENT,
    MART_CUSTOMER_RETENTION,
    RETENTION_OF_YEAR,
)
from tallyhouse.workforce.payroll import MART_WORKFORCE_COST

# Maps each plan measure to its source amount column and account class.
PLAN_MEASURES = {
    f"{amount_type}_{account_class.lower()}": (f"{amount_type}_gbp", account_class)
    for amount_type in ("actual", "budget", "forecast")
    for account_class in ("Revenue", "Expense")
}

LOGO_COUNT_CONDITIONS = {
    "beginning_customers": "beginning_arr > 0",
    "retained_customers": "logo_status = 'Retained'",
    "churned_customers": "logo_status = 'Churned'",
    "paused_customers": "logo_status = 'Paused'",
    "new_customers": "logo_status = 'New'",
    "active_customers": "active_arr > 0",
}

_BUSINESS_UNIT_GROUP_KEYS = ["month", f"{BUSINESS_UNIT_EXPR} AS business_unit"]


def total_plan(scenario_lines: DataFrame) -> DataFrame:
    """Aggregate base-case revenue and expense by month and business unit."""
    return aggregate_by(
        scenario_lines.filter(IS_BASE_CASE),
        _BUSINESS_UNIT_GROUP_KEYS,
        *(
            f"{total(amount_column, f'account_class = {literal(account_class)}')} AS {measure}"
            for measure, (amount_column, account_class) in PLAN_MEASURES.items()
        ),
        "count_if(is_defect) AS exception_count",
    )


def total_workforce(departments: DataFrame) -> DataFrame:
    return aggregate_by(
        departments,
        _BUSINESS_UNIT_GROUP_KEYS,
        *sum_columns(
            "payroll_gbp",
            "headcount",
            "ghost_count",
            "open_positions",
            "open_salary_gbp",
        ),
        "count_if(has_control_issue) AS exception_count",
    )


def total_collections(collections: DataFrame) -> DataFrame:
    return aggregate_by(
        collections,
        "month, region_id",
        *sum_columns(
            "billed_gbp", "allocated_gbp", "open_exposure_gbp", "over_applied_gbp"
        ),
        *sum_columns("overdue_count", "defective_count"),
        "count_if(over_applied_gbp > 0) AS over_applied_count",
    )


def total_revenue(waterfall: DataFrame) -> DataFrame:
    return aggregate_by(
        waterfall,
        "month, region_id",
        *sum_columns(
            "billed_gbp",
            "recognised_actual_gbp",
            "recognised_scheduled_gbp",
            "leakage_gbp",
        ),
        "count_if(is_backlog) AS backlog_count",
        "count_if(has_exception) AS exception_count",
    )


def total_arr(waterfall: DataFrame) -> DataFrame:
    return aggregate_by(
        waterfall,
        "month, region_id",
        *sum_columns("net_arr", "ending_arr", "active_arr"),
        "count_if(has_control_issue) AS exception_count",
    )


def total_retention(retention: DataFrame) -> DataFrame:
    """Aggregate retained ARR and customer counts, so retention rates can be derived at any coarser grain."""
    return aggregate_by(
        retention,
        "month, region_id, customer_segment",
        *sum_columns(
            "beginning_arr", "active_arr", "gross_retained_arr", "net_retained_arr"
        ),
        *(
            f"count_if({condition}) AS {name}"
            for name, condition in LOGO_COUNT_CONDITIONS.items()
        ),
        "count_if(has_control_issue) AS exception_count",
    )


def total_payables(vendors: DataFrame) -> DataFrame:
    return aggregate_by(
        vendors,
        "month",
        *sum_columns(
            "spend_gbp", "paid_gbp", "duplicate_gbp", "open_ap_gbp", "overdue_ap_gbp"
        ),
        "count_if(has_exception) AS exception_count",
    )


def total_deferred_exceptions(control: DataFrame) -> DataFrame:
    return aggregate_by(control, "month", "count_if(has_exception) AS exception_count")


def _define_summary(
    name: str, build: Callable[[DataFrame], DataFrame], detail_table: Table
) -> Table:
    return Table(name, build, [detail_table], keep=Materialization.IF_SHARED)


def project_summary(
    summary: Table, columns: Iterable[str], this_year_only: bool = False
) -> Table:
    """Define a projection of a summary. Only the selected data is computed unless another report shares the summary."""
    selected_columns = ["month", *columns]

    def project(df: DataFrame, calendar: Calendar) -> DataFrame:
        return (df.filter(calendar.in_year()) if this_year_only else df).select(
            selected_columns
        )

    return Table(
        f"excerpt_of_{summary.name}",
        project,
        [summary, Calendar],
        keep=Materialization.IF_DEEP,
    )


PLAN_BY_UNIT = _define_summary("plan_by_unit", total_plan, SCENARIO_LINES)
WORKFORCE_BY_UNIT = _define_summary(
    "workforce_by_unit", total_workforce, MART_WORKFORCE_COST
)
COLLECTIONS_BY_REGION = _define_summary(
    "collections_by_region", total_collections, MART_CUSTOMER_COLLECTIONS
)
REVENUE_BY_REGION = _define_summary(
    "revenue_by_region", total_revenue, MART_REVENUE_WATERFALL
)
ARR_BY_REGION = _define_summary("arr_by_region", total_arr, MART_ARR_MOVEMENT)
RETENTION_BY_REGION = _define_summary(
    "retention_by_region", total_retention, MART_CUSTOMER_RETENTION
)
CURRENT_YEAR_ARR_BY_REGION = _define_summary(
    "year_arr_by_region", total_arr, ARR_MOVEMENT_OF_YEAR
)
CURRENT_YEAR_RETENTION_BY_REGION = _define_summary(
    "year_retention_by_region", total_retention, RETENTION_OF_YEAR
)
PAYABLES_BY_MONTH = _define_summary(
    "payables_by_month", total_payables, MART_AP_WORKING_CAPITAL
)
DEFERRED_EXCEPTIONS = _define_summary(
    "deferred_exceptions", total_deferred_exceptions, MART_DEFERRED_REVENUE_CONTROL
)

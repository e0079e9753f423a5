"""Company-wide trends and ageing profiles for management packs."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.dimensions.organisation import BUSINESS_UNIT_EXPR
from tallyhouse.executive.domains import (
    LOGO_COUNT_CONDITIONS,
    PAYABLES_BY_MONTH,
    RETENTION_BY_REGION,
    WORKFORCE_BY_UNIT,
)
from tallyhouse.functions.money import round_money, safe_divide
from tallyhouse.functions.sql import literal, total, sum_columns
from tallyhouse.operators.frames import stack, aggregate_by
from tallyhouse.payables.ageing import FCT_AP_AGEING_SNAPSHOT, summarise_ageing
from tallyhouse.periods import Calendar
from tallyhouse.planning.variance import IS_BASE_CASE, MART_FINANCIAL_PERFORMANCE
from tallyhouse.plans.tables import Table, same_rows
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.receivables.ageing import INVOICE_BALANCES, profile_receivables
from tallyhouse.serving.slices import RETENTION_RATES
from tallyhouse.subscriptions.arr import LOGO_STATUS, MART_ARR_MOVEMENT
from tallyhouse.subscriptions.events import MOVEMENT_COLUMNS
from tallyhouse.subscriptions.mrr import COMPANY_MRR

_MRR_COLUMNS = ("beginning_mrr", "net_mrr", "ending_mrr", "active_mrr")


def trace_recurring_revenue(
    arr: DataFrame, retention: DataFrame, mrr: DataFrame
) -> DataFrame:
    """Aggregate ARR, MRR, customer counts and retention rates by month.

    Each customer is counted once, and counts as lost only when it has no subscriptions left in any segment.
    """
    measure_columns = [
        "subscription_count",
        "active_count",
        "beginning_arr",
        *MOVEMENT_COLUMNS,
        "net_arr",
        "ending_arr",
        "active_arr",
    ]
    customer_arr = aggregate_by(
        arr,
        "month, customer_id",
        *sum_columns(*measure_columns),
        "count_if(has_control_issue) AS exception_count",
    )
    retention_columns = ["gross_retained_arr", "net_retained_arr"]
    return aggregate_by(
        stack(
            customer_arr.selectExpr("*", f"{LOGO_STATUS} AS logo_status"),
            retention.select("month", *retention_columns),
            mrr.select("month", *_MRR_COLUMNS),
        ),
        "month",
        *sum_columns(
            *measure_columns, *retention_columns, *_MRR_COLUMNS, "exception_count"
        ),
        *(
            f"count_if({condition}) AS {name}"
            for name, condition in LOGO_COUNT_CONDITIONS.items()
        ),
    ).selectExpr(
        "*",
        *RETENTION_RATES,
        f"{safe_divide('churn_arr', 'beginning_arr')} AS gross_churn_rate",
    )


RECURRING_REVENUE_TREND = Table(
    "recurring_revenue_trend",
    trace_recurring_revenue,
    [MART_ARR_MOVEMENT, RETENTION_BY_REGION, COMPANY_MRR],
    key="month",
    columns="""month date, subscription_count bigint, active_count bigint, beginning_customers bigint,
        new_customers bigint, churned_customers bigint, paused_customers bigint, active_customers bigint,
        beginning_arr money, new_arr money, expansion_arr money, price_increase_arr money, contraction_arr money,
        churn_arr money, pause_arr money, renewal_arr money, net_arr money, ending_arr money, active_arr money,
        beginning_mrr money, net_mrr money, ending_mrr money, active_mrr money, grr double, nrr double,
        logo_retention double, logo_churn double, gross_churn_rate double, exception_count bigint""",
)

PAYABLES_TREND = Table(
    "payables_trend",
    same_rows,
    [PAYABLES_BY_MONTH],
    key="month",
    columns="""month date, spend_gbp money, paid_gbp money, duplicate_gbp money, open_ap_gbp money,
        overdue_ap_gbp money, exception_count bigint""",
)


def trace_workforce(workforce: DataFrame, calendar: Calendar) -> DataFrame:
    return aggregate_by(
        workforce,
        "month",
        *sum_columns(
            "payroll_gbp",
            "headcount",
            "ghost_count",
            "open_positions",
            "open_salary_gbp",
            "exception_count",
        ),
    ).selectExpr(
        "*",
        f"if(month <= {literal(calendar.current_month)}, 'Actual', 'Plan') AS period_type",
        f"{safe_divide('payroll_gbp', 'headcount')} AS cost_per_head",
        f"{round_money('open_salary_gbp / 12')} AS open_monthly_salary_gbp",
    )


WORKFORCE_TREND = Table(
    "workforce_trend",
    trace_workforce,
    [WORKFORCE_BY_UNIT, Calendar],
    key="month",
    columns="""month date, period_type string, payroll_gbp money, headcount bigint, cost_per_head double,
        ghost_count bigint, open_positions bigint, open_monthly_salary_gbp money, exception_count bigint""",
)


def total_department_variances(performance: DataFrame) -> DataFrame:
    """Aggregate base-case expenses against budget by month and department. A positive variance is an overspend."""
    return aggregate_by(
        performance.filter(f"{IS_BASE_CASE} AND account_class = 'Expense'"),
        "month, department_id, period_status",
        *sum_columns("actual_gbp", "budget_gbp", "forecast_gbp"),
        f"{total('coalesce(actual_vs_budget, forecast_vs_budget)')} AS variance_gbp",
    ).selectExpr("*", f"{BUSINESS_UNIT_EXPR} AS business_unit")


DEPARTMENT_COST_VARIANCE = Table(
    "department_cost_variance",
    total_department_variances,
    [MART_FINANCIAL_PERFORMANCE],
    key="month, department_id",
    columns="""month date, department_id string, business_unit string, period_status string, actual_gbp money,
        budget_gbp money, forecast_gbp money, variance_gbp money""",
)


def profile_payables(ageing: DataFrame) -> DataFrame:
    return summarise_ageing(ageing, "currency")


AP_AGEING_PROFILE = Table(
    "ap_ageing_profile",
    profile_payables,
    [FCT_AP_AGEING_SNAPSHOT],
    key="currency",
    columns="""currency string, open_ap_gbp money, overdue_ap_gbp money, current_gbp money, days_1_30_gbp money,
        days_31_60_gbp money, days_61_90_gbp money, days_91_plus_gbp money, unknown_gbp money,
        max_days_past_due int""",
)


AR_AGEING_PROFILE = Table(
    "ar_ageing_profile",
    profile_receivables,
    [INVOICE_BALANCES, Calendar],
    key="snapshot_date, currency, bucket",
    columns="""snapshot_date date, currency string, bucket string, invoice_count bigint, open_local money,
        open_gbp money""",
)


def recurring_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the company's ARR waterfall, MRR, customer counts and retention rates by month."""
    return Warehouse(spark, source_dir).frame(RECURRING_REVENUE_TREND)


def payables_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the company's monthly vendor spend, payments, duplicate invoice amounts and open payables."""
    return Warehouse(spark, source_dir).frame(PAYABLES_TREND)


def workforce_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return payroll, headcount and the monthly cost of open positions, for actual and planned months."""
    return Warehouse(spark, source_dir).frame(WORKFORCE_TREND)


def department_cost_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return department costs against budget, using actuals for closed months and the base forecast thereafter."""
    return Warehouse(spark, source_dir).frame(DEPARTMENT_COST_VARIANCE)


def ap_ageing_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return open payables by invoice currency, with one column per ageing bucket."""
    return Warehouse(spark, source_dir).frame(AP_AGEING_PROFILE)


def ar_ageing_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the AR ageing report for each month end: open invoices by currency and ageing bucket."""
    return Warehouse(spark, source_dir).frame(AR_AGEING_PROFILE)

"""Variance analysis of actuals, budget and forecast, with each variance classified as favourable or adverse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.sql import case_when, literal, sum_columns
from tallyhouse.operators.frames import aggregate_by
from tallyhouse.operators.ordered import top
from tallyhouse.planning.forecast import BASE_CASE, SCENARIO_LINES
from tallyhouse.plans.tables import Table, row_rule_check
from tallyhouse.plans.warehouse import Warehouse

# Maximum absolute variance, in GBP, that is classified as on plan.
ON_PLAN_TOLERANCE = "0.05"

# Planning drivers are named <spend category>_PERCENT_OF_<base>. Variances are attributed to the spend category only.
_SPEND_CATEGORY = "regexp_replace(substring_index(upper(planning_driver), '_PERCENT_OF_', 1), '_(COGS|COST|SPEND)$', '')"

# Every scenario repeats the same actuals and budget, so filter to one scenario to avoid double counting.
IS_BASE_CASE = f"scenario = {literal(BASE_CASE)}"


def judge_performance(lines: DataFrame) -> DataFrame:
    """Compute variances and classify each line, using actuals for closed months and the forecast for open months."""

    def build_variance_exprs(measure: str, baseline: str, condition: str) -> list[str]:
        alias = f"{measure}_vs_{baseline}"
        return [
            f"if({condition}, {measure}_gbp - {baseline}_gbp, NULL) AS {alias}",
            f"if(abs({baseline}_gbp) >= 0.005, double({alias}) / double({baseline}_gbp), NULL) AS {alias}_pct",
        ]

    favourability = case_when(
        {
            "On Plan": f"abs(judged) <= {ON_PLAN_TOLERANCE}",
            "Adverse": "(judged > 0) = (account_class <=> 'Expense')",
        },
        "Favourable",
    )
    category = case_when(
        {
            "Revenue Outperformance": "account_class = 'Revenue' AND favourability = 'Favourable'",
            "Revenue Shortfall": "account_class = 'Revenue' AND favourability = 'Adverse'",
            "Cost Underspend": "account_class = 'Expense' AND favourability = 'Favourable'",
            "Cost Overspend": "account_class = 'Expense' AND favourability = 'Adverse'",
        }
    )
    return lines.selectExpr(
        "*",
        "if(is_closed, 'Actual', 'Forecast') AS period_status",
        *build_variance_exprs("actual", "budget", "is_closed"),
        *build_variance_exprs("actual", "forecast", "is_closed"),
        *build_variance_exprs("forecast", "budget", "true"),
        "coalesce(actual_vs_budget, forecast_vs_budget) AS judged",
        f"{favourability} AS favourability",
        f"coalesce({category}, favourability) AS category",
    )


MART_FINANCIAL_PERFORMANCE = Table(
    "mart_financial_performance",
    judge_performance,
    [SCENARIO_LINES],
    key="scenario, budget_line_id",
    columns="""scenario string, budget_line_id string, month date, department_id string, account_code string,
        account_class string, period_status string, actual_gbp money, budget_gbp decimal(18,4), forecast_gbp money,
        actual_vs_budget money, actual_vs_forecast money, forecast_vs_budget money, actual_vs_budget_pct double,
        actual_vs_forecast_pct double, forecast_vs_budget_pct double, favourability string, category string""",
    checks=[
        row_rule_check(
            "future periods carry no actuals",
            "period_status = 'Actual' OR actual_gbp = 0",
        )
    ],
)


def rank_variances(performance: DataFrame, count: int = 12) -> DataFrame:
    """Return the top ``count`` variances in each closed month, ranked by absolute value."""
    variances = aggregate_by(
        performance.filter(f"{IS_BASE_CASE} AND period_status = 'Actual'"),
        "month, department_id, account_code",
        *sum_columns("actual_gbp", "budget_gbp"),
    ).selectExpr("*", "actual_gbp - budget_gbp AS variance_gbp")
    return top(
        variances,
        count,
        F.abs("variance_gbp").desc(),
        "department_id",
        "account_code",
        per="month",
    )


TOP_ACCOUNT_VARIANCES = Table(
    "top_account_variances",
    rank_variances,
    [MART_FINANCIAL_PERFORMANCE],
    key="month, department_id, account_code",
    columns="""month date, department_id string, account_code string, position int, actual_gbp money,
        budget_gbp money, variance_gbp money""",
)


def explain_variances(lines: DataFrame) -> DataFrame:
    """Aggregate the profit impact of budget variances by scenario, month and driver group.

    All revenue forms one group. Costs are grouped by their driver's spend category, with payroll components combined.
    """
    categorised = judge_performance(lines).selectExpr(
        "*", f"replace({_SPEND_CATEGORY}, '_', ' ') AS spent_on"
    )
    driver_group = """CASE
        WHEN account_class = 'Revenue' THEN 'Revenue'
        WHEN startswith(spent_on, 'PAYROLL ') THEN 'Payroll'
        WHEN spent_on NOT IN ('', 'REVENUE') THEN left(spent_on, 1) || lower(substring(spent_on, 2))
        ELSE 'Other' END"""
    return aggregate_by(
        categorised,
        ["scenario", "month", f"{driver_group} AS driver_group", "period_status"],
        "count(*) AS line_count",
        "count_if(favourability = 'Adverse') AS adverse_lines",
        "sum(if(account_class = 'Expense', -judged, judged)) AS profit_effect_gbp",
    )


VARIANCE_BY_CAUSE = Table(
    "variance_by_cause",
    explain_variances,
    [SCENARIO_LINES],
    key="scenario, month, driver_group",
    columns="""scenario string, month date, driver_group string, period_status string, line_count bigint,
        adverse_lines bigint, profit_effect_gbp money""",
)


def mart_financial_performance(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish actual, budget and forecast with their variances for every plan line and scenario."""
    return Warehouse(spark, source_dir, target_dir).publish(MART_FINANCIAL_PERFORMANCE)


def top_account_variances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the 12 largest budget variances by department and account in each closed month."""
    return Warehouse(spark, source_dir).frame(TOP_ACCOUNT_VARIANCES)


def variance_by_cause(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the variance bridge from budgeted to actual or forecast profit, by planning driver group."""
    return Warehouse(spark, source_dir).frame(VARIANCE_BY_CAUSE)

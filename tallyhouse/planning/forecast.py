"""Actuals allocated to the grain of the approved budget, and a full-year reforecast in three scenarios."""

from fractions import Fraction
from math import prod

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import beyond, round_money, prorate
from tallyhouse.functions.sql import case_when, literal, is_in
from tallyhouse.ledger import accounts
from tallyhouse.operators.checks import reconcile_totals
from tallyhouse.operators.frames import fan_out, aggregate_by
from tallyhouse.operators.joins import lookup, with_group_totals
from tallyhouse.periods import Calendar
from tallyhouse.plans.tables import Check, Materialization, Table, same_rows
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import BUDGET_LINES, LEDGER
from tallyhouse.workforce.payroll import CLOSED_PAYROLL

# Values of the basis column, which records the source of a line's amount.
SOURCE_PAYROLL = "ACTUAL_WORKFORCE_SUBLEDGER"
SOURCE_LEDGER = "ACTUAL_FS_ALLOCATED_TO_AOP_GRAIN"
SOURCE_SCENARIO = "SCENARIO_DRIVER_FORECAST"

BASE_CASE = "FC_BASE_CASE"
SCENARIOS = (BASE_CASE, "FC_UPSIDE_CASE", "FC_DOWNSIDE_CASE")

# Budget multipliers for the base, upside and downside scenarios.
REVENUE = ("1", "1.25", "0.5")
PAYROLL_FACTORS = ("0.85", "1.1", "0.8")
MARKETING_FACTORS = ("0.9", "1.2", "0.6")
HOSTING_FACTORS = ("110/145", "125/145", "130/145")
PRODUCT_CLOUD_FACTORS = ("35/45", "40/45", "40/45")
SUPPORT_FACTORS = ("0.95", "1.1", "0.8")
OVERHEAD_FACTORS = ("0.9", "1.08", "0.82")

# The first matching rule determines a budget line's multipliers. Unmatched lines keep their budget amount.
SCENARIO_RULES = (
    (
        is_in("account_code", [accounts.SUBSCRIPTION_REVENUE, accounts.LEGACY_REVENUE]),
        [REVENUE],
    ),
    (
        f"account_code = {literal(accounts.PAYROLL)} OR startswith(planning_driver, 'PAYROLL_')",
        [PAYROLL_FACTORS],
    ),
    (
        "planning_driver = 'MARKETING_SPEND_PERCENT_OF_REVENUE'",
        [REVENUE, MARKETING_FACTORS],
    ),
    ("planning_driver = 'HOSTING_COGS_PERCENT_OF_REVENUE'", [REVENUE, HOSTING_FACTORS]),
    (
        "planning_driver = 'PRODUCT_CLOUD_COGS_PERCENT_OF_REVENUE'",
        [REVENUE, PRODUCT_CLOUD_FACTORS],
    ),
    (
        "planning_driver = 'CUSTOMER_SUPPORT_COGS_PERCENT_OF_REVENUE'",
        [REVENUE, SUPPORT_FACTORS],
    ),
    (
        "contains(planning_driver, 'PERCENT_OF_PAYROLL')",
        [PAYROLL_FACTORS, OVERHEAD_FACTORS],
    ),
)


def select_plan_lines(budget: DataFrame, calendar: Calendar) -> DataFrame:
    """Select the approved budget lines for the reporting year and flag those in closed months."""
    approved = budget.filter(
        f"budget_version_code = {literal(calendar.approved_budget)} AND {calendar.in_year('posting_period')}"
    )
    return approved.selectExpr(
        "budget_line_id",
        "posting_period AS month",
        f"posting_period <= {literal(calendar.cutover_month)} AS is_closed",
        "department_id",
        "account_code",
        "account_class",
        "currency",
        "planning_driver",
        "budget_amount_gbp AS budget_gbp",
        "is_defect_flag AS is_defect",
    )


PLAN_LINES = Table(
    "plan_lines", select_plan_lines, [BUDGET_LINES, Calendar], key="budget_line_id"
)


def total_closed_results(ledger: DataFrame, calendar: Calendar) -> DataFrame:
    """Sum revenue and expense by account for each closed month of the year, both as positive amounts."""
    closed_entries = ledger.filter(
        f"""account_class IN ('Revenue', 'Expense')
        AND posting_period BETWEEN {literal(calendar.year_start)} AND {literal(calendar.cutover_month)}"""
    )
    return aggregate_by(
        closed_entries,
        ["posting_period AS month", "account_code"],
        "sum(if(account_class = 'Revenue', credit_gbp - debit_gbp, debit_gbp - credit_gbp)) AS ledger_gbp",
        "sum(if(account_class = 'Revenue', credit_gbp - debit_gbp, 0)) AS ledger_revenue_gbp",
    )


CLOSED_RESULTS = Table(
    "closed_account_results",
    total_closed_results,
    [
        LEDGER.only(
            "posting_period, account_code, account_class, debit_gbp, credit_gbp"
        ),
        Calendar,
    ],
    key="month, account_code",
    keep=Materialization.IF_SHARED,
)


def allocate_actuals(
    lines: DataFrame, results: DataFrame, payroll: DataFrame
) -> DataFrame:
    """Allocate actuals to plan lines: payroll by direct join, other accounts pro rata by share of the account budget.

    Lines in open months have no matching actuals and get 0. Rounding differences are not redistributed.
    """
    wages = payroll.selectExpr(
        "month",
        "department_id",
        "currency",
        "'PAYROLL_' || component AS planning_driver",
        "debit_gbp AS payroll_gbp",
    )
    with_totals = with_group_totals(
        lines, "month, account_code", account_budget="budget_gbp"
    )
    joined = lookup(
        lookup(with_totals, results, "month, account_code"),
        wages,
        "month, department_id, currency, planning_driver",
    )
    is_payroll = f"account_code = {literal(accounts.PAYROLL)}"
    prorated = f"if({beyond('account_budget', '0.005')}, {prorate('ledger_gbp', 'budget_gbp', 'account_budget')}, 0)"
    return joined.selectExpr(
        *lines.columns,
        f"if({is_payroll}, {literal(SOURCE_PAYROLL)}, {literal(SOURCE_LEDGER)}) AS actual_basis",
        f"if({is_payroll}, payroll_gbp IS NOT NULL, ledger_gbp IS NOT NULL) AS has_source",
        f"coalesce(if({is_payroll}, payroll_gbp, {prorated}), 0) AS actual_gbp",
    )


PLAN_ACTUALS = Table(
    "plan_actuals",
    allocate_actuals,
    [PLAN_LINES, CLOSED_RESULTS, CLOSED_PAYROLL],
    key="budget_line_id",
    keep=Materialization.IF_SHARED,
)


def select_closed_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("is_closed").withColumnRenamed("actual_basis", "basis")


ACTUALS_ALLOCATION = Table(
    "actuals_allocation",
    select_closed_lines,
    [PLAN_ACTUALS],
    key="budget_line_id",
    columns="""budget_line_id string, month date, department_id string, account_code string, basis string,
        budget_gbp decimal(18,4), actual_gbp money, has_source boolean""",
)


def forecast_scenarios(lines: DataFrame) -> DataFrame:
    """Return one row per plan line and scenario: actuals in closed months, budget times multipliers in open months.

    Multipliers are kept as exact fractions so that each amount is rounded only once.
    """

    def build_ratio_exprs(scenario_idx: int) -> list[str]:
        factors = [
            prod(Fraction(m[scenario_idx]) for m in multipliers)
            for _, multipliers in SCENARIO_RULES
        ]
        ratios = [factor.as_integer_ratio() for factor in [*factors, Fraction(1)]]
        return [
            f"array({', '.join(map(str, values))})[rule]" for values in zip(*ratios)
        ]

    rule_expr = case_when(
        {i: condition for i, (condition, _) in enumerate(SCENARIO_RULES)},
        len(SCENARIO_RULES),
    )
    scenario_rows = (
        [literal(scenario), *build_ratio_exprs(i)]
        for i, scenario in enumerate(SCENARIOS)
    )
    scenario_lines = lines.selectExpr("*", f"{rule_expr} AS rule").selectExpr(
        "*", fan_out("scenario, numerator, denominator", *scenario_rows)
    )
    return scenario_lines.selectExpr(
        "scenario",
        *lines.columns,
        f"if(is_closed, actual_basis, {literal(SOURCE_SCENARIO)}) AS basis",
        f"""CASE WHEN NOT is_closed THEN {round_money('budget_gbp * numerator / denominator')}
            WHEN has_source THEN actual_gbp ELSE budget_gbp END AS forecast_gbp""",
    )


SCENARIO_LINES = Table(
    "scenario_lines", forecast_scenarios, [PLAN_ACTUALS], key="scenario, budget_line_id"
)


def find_uncovered_lines(forecast: DataFrame, lines: DataFrame) -> DataFrame:
    expected_counts = {
        f"int(scenario = {literal(scenario)})": "1" for scenario in SCENARIOS
    }
    return reconcile_totals(forecast, lines, expected_counts, by="budget_line_id")


FCT_FORECAST = Table(
    "fct_forecast",
    same_rows,
    [SCENARIO_LINES],
    key="scenario, budget_line_id",
    columns="""scenario string, budget_line_id string, month date, department_id string, account_code string,
        account_class string, basis string, budget_gbp decimal(18,4), forecast_gbp money""",
    checks=[
        Check(
            "each scenario covers every budget line once",
            find_uncovered_lines,
            [PLAN_LINES],
        )
    ],
)


def describe_forecast_versions(forecast: DataFrame) -> DataFrame:
    return aggregate_by(
        forecast,
        ["scenario AS version_code"],
        "count(*) AS line_rows",
        "min(month) AS first_month",
        "max(month) AS last_month",
        "count(DISTINCT basis) AS basis_count",
        f"count_if(basis <> {literal(SOURCE_SCENARIO)}) AS actual_rows",
    )


FORECAST_VERSIONS = Table(
    "forecast_versions", describe_forecast_versions, [FCT_FORECAST], key="version_code"
)


def actuals_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return closed-month actuals allocated to the lines of the approved budget."""
    return Warehouse(spark, source_dir).frame(ACTUALS_ALLOCATION)


def fct_forecast(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the base, upside and downside forecasts for every budget line, and a version row for each scenario."""
    return Warehouse(spark, source_dir, target_dir).publish(
        FCT_FORECAST, FORECAST_VERSIONS
    )

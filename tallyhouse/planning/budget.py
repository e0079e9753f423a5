"""The budget fact table and a driver-based operating plan built from targets and ratios."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.keys import hash_key
from tallyhouse.functions.money import beyond, round_money
from tallyhouse.functions.sql import literal, is_in, total
from tallyhouse.ledger import accounts
from tallyhouse.operators.frames import (
    constant_rows,
    fan_out,
    stack,
    aggregate_by,
    unpivot,
)
from tallyhouse.periods import Calendar
from tallyhouse.plans.tables import Check, Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import BUDGET_LINES
from tallyhouse.workforce.payroll import FCT_PAYROLL_EXPENSE_LINES

# Board-approved revenue target for each budget version, in GBP.
REVENUE_TARGETS = {
    "AOP_FY2025_ORIGINAL": 72_000_000,
    "AOP_FY2026_BOARD_APPROVED": 96_000_000,
}

SALES_DEPARTMENT = "DEPT_SALES"


@dataclass(frozen=True)
class PlanAssumptions:
    """Inputs to the operating plan. Shares and rates are decimal strings to avoid floating-point error."""

    revenue_target: int = REVENUE_TARGETS["AOP_FY2026_BOARD_APPROVED"]

    seasonality: Sequence[int] = (65, 66, 71, 78, 80, 105, 78, 79, 83, 86, 89, 120)
    """The weight of each month from January to December."""

    revenue_mix: Mapping[str, str] = field(
        default_factory=lambda: {
            accounts.SUBSCRIPTION_REVENUE: "0.92",
            accounts.LEGACY_REVENUE: "0.08",
        }
    )

    revenue_linked_costs: Sequence[tuple[str, str, str]] = (
        ("DEPT_ENG", "5100", "0.145"),
        ("DEPT_PRODUCT", "5100", "0.045"),
        ("DEPT_CS", "5200", "0.035"),
        ("DEPT_MARKETING", "6200", "0.175"),
    )
    """Tuples of (department, account, share of monthly revenue)."""

    payroll_uplift: str = "1.055"

    overheads: Sequence[tuple[str, str, str]] = (
        ("6300", "0.08", "0.08"),
        ("6400", "0.045", "0.045"),
        ("6500", "0.03", "0.03"),
        ("6600", "0.01", "0.025"),
        ("6900", "0.018", "0.018"),
    )
    """Tuples of (account, default share of department payroll, share for sales departments)."""


def conform_budget(lines: DataFrame) -> DataFrame:
    """Add hash keys to budget lines. Lines without a valid period or code are kept with the unassigned member's key."""
    return lines.selectExpr(
        "*",
        f"{hash_key('budget_version_code')} AS version_hk",
        f"{hash_key('department_id')} AS department_hk",
        f"{hash_key('account_code')} AS account_hk",
        f"{hash_key('posting_period')} AS date_hk",
        "posting_period AS month",
        "is_locked_flag AS is_locked",
        "is_defect_flag AS is_defect",
    )


FCT_BUDGET = Table(
    "fct_budget",
    conform_budget,
    [BUDGET_LINES],
    key="budget_line_id",
    columns="""budget_line_id string, version_hk string, department_hk string, account_hk string, date_hk string,
        month date, fiscal_year int, account_class string, planning_driver string, currency string,
        budget_amount_local decimal(18,4), budget_amount_gbp decimal(18,4), is_locked boolean, is_defect boolean""",
)


def build_operating_plan(
    payroll: DataFrame, calendar: Calendar, plan: PlanAssumptions = PlanAssumptions()
) -> DataFrame:
    """Phase the revenue target by month, uplift the payroll run-rate, and derive revenue- and payroll-linked costs."""
    weights = (
        (calendar.year_start.replace(month=month), weight)
        for month, weight in enumerate(plan.seasonality, 1)
    )
    months = constant_rows(
        payroll.sparkSession, "month date, weight decimal(9,0)", weights
    )
    revenue_shares = [
        (SALES_DEPARTMENT, account, share)
        for account, share in plan.revenue_mix.items()
    ]
    share_rows = (
        [literal(dept), literal(account), share]
        for dept, account, share in [*revenue_shares, *plan.revenue_linked_costs]
    )
    revenue_driven = months.selectExpr(
        "month",
        f"{round_money(f'{plan.revenue_target} * weight / {sum(plan.seasonality)}')} AS base",
        fan_out("department_id, account_code, share", *share_rows),
    )

    payroll_budget = payroll.filter(calendar.in_year()).selectExpr(
        "month",
        "department_id",
        "account_code",
        "currency",
        "component",
        f"{round_money(f'cast(debit_gbp AS decimal(30,4)) * {plan.payroll_uplift}')} AS budget_gbp",
    )
    is_sales = f"startswith(department_id, {literal(SALES_DEPARTMENT)})"
    overheads = {
        account: f"if({is_sales}, {sales_share}, {share})"
        for account, share, sales_share in plan.overheads
    }
    payroll_driven = (
        aggregate_by(
            payroll_budget,
            "month, department_id",
            "cast(sum(budget_gbp) AS decimal(30,2)) AS base",
        )
        .filter("base > 0")
        .selectExpr("*", unpivot("account_code", "share", overheads))
    )

    derived_lines = stack(revenue_driven, payroll_driven).selectExpr(
        "month",
        "department_id",
        "account_code",
        "'GBP' AS currency",
        "'NONE' AS component",
        f"{round_money('base * share')} AS budget_gbp",
    )
    return payroll_budget.unionByName(derived_lines)


def find_missed_target(
    budget: DataFrame, plan: PlanAssumptions = PlanAssumptions()
) -> DataFrame:
    """Return one row if planned revenue differs from the annual target by more than 1 GBP."""
    revenue = budget.selectExpr(
        f"{total('budget_gbp', is_in('account_code', plan.revenue_mix))} AS revenue_gbp"
    )
    return revenue.filter(beyond(f"revenue_gbp - {plan.revenue_target}", "1"))


OPERATING_PLAN = Table(
    "budget_from_drivers",
    build_operating_plan,
    [FCT_PAYROLL_EXPENSE_LINES, Calendar],
    key="month, department_id, account_code, currency, component",
    columns="""month date, department_id string, account_code string, currency string, component string,
        budget_gbp money""",
    checks=[Check("revenue meets the annual target", find_missed_target)],
)


def describe_plan_version(budget: DataFrame, calendar: Calendar) -> DataFrame:
    year = calendar.year_start.year
    return budget.selectExpr(
        f"'AOP_FY{year}_DRIVER_BASED' AS budget_version_code",
        f"{year} AS fiscal_year",
        "min(month) AS first_month",
        "max(month) AS last_month",
        "count(*) AS line_count",
    )


OPERATING_PLAN_VERSION = Table(
    "operating_plan_version",
    describe_plan_version,
    [OPERATING_PLAN, Calendar],
    key="budget_version_code",
)


def fct_budget(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the budget lines of all versions, with hash keys."""
    return Warehouse(spark, source_dir).frame(FCT_BUDGET)


def budget_from_drivers(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the year's operating plan, built from a revenue target, payroll and cost ratios, and its version row."""
    return Warehouse(spark, source_dir, target_dir).publish(
        OPERATING_PLAN, OPERATING_PLAN_VERSION
    )

"""Month-end headcount, the position plan and the reporting hierarchy."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import trunc_to_month, month_diff
from tallyhouse.functions.money import both, round_money
from tallyhouse.functions.sql import between, case_when, holds, literal
from tallyhouse.operators.frames import spread
from tallyhouse.operators.hierarchy import roll_up
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.months import explode_months
from tallyhouse.periods import Calendar
from tallyhouse.plans.tables import Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import EMPLOYEES

# Half-width of a position's salary band, as a fraction of its midpoint.
SALARY_BAND = Decimal("0.10")


def find_employment_spells(employees: DataFrame, calendar: Calendar) -> DataFrame:
    """Add each employee's monthly salary and the first and last month they count towards month-end headcount.

    A terminated employee who is still flagged active (a ghost employee) stays on the payroll through the final month.
    """
    final_month = literal(calendar.final_month)
    month_before_termination = (
        f"if(active_flag, NULL, add_months({trunc_to_month('termination_date')}, -1))"
    )
    return employees.selectExpr(
        "*",
        f"""if(hire_date IS NULL, NULL, greatest({trunc_to_month('hire_date')}, {literal(calendar.workforce_start)}))
            AS first_month""",
        f"least({month_before_termination}, {final_month}) AS last_month",
        f"greatest({month_diff('first_month', 'last_month')} + 1, 0) AS months_employed",
        *both(f"{round_money('base_salary_* / 12')} AS monthly_salary_*"),
    )


EMPLOYMENT_SPELLS = Table(
    "employment_spells",
    find_employment_spells,
    [EMPLOYEES, Calendar],
    key="employee_id",
)


def count_heads(spells: DataFrame) -> DataFrame:
    """Return one row (one FTE) per employee and month end, flagging a terminated status as a mismatch."""
    flagged_df = spells.selectExpr(
        "*", "lower(employment_status) <=> 'terminated' AS is_status_mismatch"
    )
    return explode_months(
        spread(flagged_df, "employee_id"), "first_month", "last_month"
    ).selectExpr(
        "*",
        "last_day(month) AS snapshot_date",
        f"{holds('termination_date <= snapshot_date')} AS is_ghost",
    )


FCT_HEADCOUNT_SNAPSHOT = Table(
    "fct_headcount_snapshot",
    count_heads,
    [EMPLOYMENT_SPELLS],
    key="employee_id, snapshot_date",
    columns="""employee_id string, snapshot_date date, department_id string, region_id string, currency_code string,
        monthly_salary_local decimal(18,4), monthly_salary_gbp decimal(18,4), is_ghost boolean,
        is_status_mismatch boolean""",
)


def plan_positions(spells: DataFrame, calendar: Calendar) -> DataFrame:
    """Return a filled position for each employee on the payroll at year end and an open one for each future hire.

    An open position is a backfill if an employee with the same department and seniority has left this year.
    """
    role_key = "department_id, seniority_level"
    leavers = spells.filter(
        between("termination_date", calendar.year_start, calendar.extract_date)
    )
    vacated_roles = leavers.selectExpr(
        "department_id", "seniority_level", "true AS was_vacated"
    ).distinct()
    final_month = literal(calendar.final_month)
    positions = spells.selectExpr(
        "*", f"hire_date > {literal(calendar.extract_date)} AS is_open"
    ).filter(f"is_open OR (months_employed > 0 AND last_month = {final_month})")
    return lookup(positions, vacated_roles, role_key).selectExpr(
        "if(is_open, 'POS-OPEN-', 'POS-ACTIVE-') || employee_id AS position_id",
        "if(is_open, NULL, employee_id) AS employee_id",
        "department_id",
        f"{case_when({'ACTIVE': 'NOT is_open', 'BACKFILL': 'was_vacated'}, 'OPEN_BUDGETED')} AS plan_status",
        "is_open",
        f"if(is_open, {trunc_to_month('hire_date')}, {final_month}) AS start_month",
        f"{round_money(f'base_salary_local * {1 - SALARY_BAND}')} AS salary_low_local",
        f"{round_money(f'base_salary_local * {1 + SALARY_BAND}')} AS salary_high_local",
        *both("base_salary_* AS salary_mid_*"),
    )


FCT_HEADCOUNT_PLAN = Table(
    "fct_headcount_plan",
    plan_positions,
    [EMPLOYMENT_SPELLS, Calendar],
    key="position_id",
    columns="""position_id string, employee_id string, department_id string, plan_status string, is_open boolean,
        start_month date, salary_low_local money, salary_mid_local money, salary_high_local money,
        salary_mid_gbp money""",
)


def cost_management_chains(employees: DataFrame) -> DataFrame:
    """Roll up team size and salary through the reporting hierarchy.

    Inactive managers remain in the hierarchy, but only active employees count towards the totals.
    """
    nodes = employees.selectExpr(
        "employee_id AS node",
        "manager_employee_id AS parent",
        "bigint(active_flag) AS team_size",
        "cast(if(active_flag, base_salary_gbp, 0) AS decimal(38,4)) AS team_salary_gbp",
    )
    return roll_up(nodes, ["team_size", "team_salary_gbp"]).selectExpr(
        "*",
        "node AS employee_id",
        "root AS top_employee_id",
        f"{case_when({'CYCLE': 'root IS NULL', 'ORPHANED': 'is_broken'}, 'ROOTED')} AS chain_status",
    )


MANAGEMENT_CHAIN_COST = Table(
    "management_chain_cost",
    cost_management_chains,
    [EMPLOYEES.only("manager_employee_id, active_flag, base_salary_gbp")],
    key="employee_id",
    columns="""employee_id string, chain_status string, top_employee_id string, depth int, team_size bigint,
        team_salary_gbp money""",
)


def fct_headcount_snapshot(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish one row per employee and month end, flagging terminated employees who are still on the payroll."""
    return Warehouse(spark, source_dir, target_dir).publish(FCT_HEADCOUNT_SNAPSHOT)


def fct_headcount_plan(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the filled and open positions with their start month and salary band."""
    return Warehouse(spark, source_dir, target_dir).publish(FCT_HEADCOUNT_PLAN)


def management_chain_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return total headcount and salary under each manager, flagging orphaned and cyclic reporting lines."""
    return Warehouse(spark, source_dir).frame(MANAGEMENT_CHAIN_COST)

"""Workforce costs by employee, payroll line and department."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import trunc_to_month
from tallyhouse.functions.keys import hash_key
from tallyhouse.functions.money import both, round_money, safe_divide
from tallyhouse.functions.sql import literal, map_lookup, total, sum_columns
from tallyhouse.ledger import accounts
from tallyhouse.operators.frames import (
    assign,
    fan_out,
    spread,
    stack,
    aggregate_by,
    unpivot,
)
from tallyhouse.operators.joins import with_group_totals
from tallyhouse.operators.months import (
    forward_fill_months,
    explode_months,
    running_aggregate,
)
from tallyhouse.periods import Calendar
from tallyhouse.plans.tables import (
    Check,
    Materialization,
    Table,
    row_rule_check,
    reconciliation_check,
)
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.workforce.headcount import (
    EMPLOYMENT_SPELLS,
    FCT_HEADCOUNT_PLAN,
    FCT_HEADCOUNT_SNAPSHOT,
)

# Employment costs as a fraction of base salary. Unlisted regions default to the UK rates.
EMPLOYER_TAX_RATES = {
    "UK": "0.138",
    "US": "0.0765",
    "NA": "0.0765",
    "DE": "0.195",
    "SG": "0.17",
}
BENEFIT_RATES = {"UK": "0.08", "US": "0.12", "NA": "0.12", "DE": "0.10", "SG": "0.07"}
BONUS_RATES = {
    "Executive": "0.20",
    "Director": "0.15",
    "Manager": "0.10",
    "Senior": "0.07",
    "Mid": "0.05",
    "Junior": "0.03",
}
DEFAULT_BONUS_RATE = "0.04"

# Maps each pay component to the column holding its total in the workforce mart.
COMPONENT_COLUMNS = {
    "BASE_SALARY": "base_salary_gbp",
    "EMPLOYER_TAX": "employer_tax_gbp",
    "BENEFITS": "benefits_gbp",
    "BONUS_ACCRUAL": "bonus_gbp",
}

UNKNOWN_DEPARTMENT = "DEPT_UNKNOWN"

_PAYROLL_SERIES_KEY = "department_id, currency, component"
_PAYROLL_LINE_KEY = f"month, {_PAYROLL_SERIES_KEY}"


def price_components(spells: DataFrame) -> DataFrame:
    """Compute the monthly amount per employee and pay component, which is constant throughout employment."""

    def build_rate_expr(column: str, rates: dict[str, str], default: str) -> str:
        return map_lookup(
            column,
            {key: Decimal(value) for key, value in rates.items()},
            Decimal(default),
        )

    rate_exprs = {
        "BASE_SALARY": "1.0",
        "EMPLOYER_TAX": build_rate_expr(
            "region_id", EMPLOYER_TAX_RATES, EMPLOYER_TAX_RATES["UK"]
        ),
        "BENEFITS": build_rate_expr("region_id", BENEFIT_RATES, BENEFIT_RATES["UK"]),
        "BONUS_ACCRUAL": build_rate_expr(
            "seniority_level", BONUS_RATES, DEFAULT_BONUS_RATE
        ),
    }
    return spells.selectExpr("*", unpivot("component", "rate", rate_exprs)).selectExpr(
        "*",
        "currency_code AS currency",
        *both(
            f"cast({round_money('monthly_salary_* * rate')} AS decimal(18,4)) AS amount_*"
        ),
    )


PAY_COMPONENTS = Table(
    "pay_components",
    price_components,
    [EMPLOYMENT_SPELLS],
    key="employee_id, component",
)


def cost_employees(components: DataFrame) -> DataFrame:
    return explode_months(
        spread(components, "employee_id"), "first_month", "last_month"
    )


FCT_EMPLOYEE_COMPENSATION = Table(
    "fct_employee_compensation",
    cost_employees,
    [PAY_COMPONENTS],
    key="employee_id, month, component",
    columns="""employee_id string, month date, component string, department_id string, currency string,
        rate decimal(18,4), amount_local decimal(18,4), amount_gbp decimal(18,4)""",
)


def roll_up_payroll(components: DataFrame) -> DataFrame:
    """Aggregate pay components into monthly payroll lines.

    A line changes only on a hire or termination, so it is computed as a running sum of those deltas and forward-filled.
    """
    deltas_expr = fan_out(
        "month, heads, change_local, change_gbp",
        ["first_month", "1", *both("amount_*")],
        ["add_months(last_month, 1)", "-1", *both("-amount_*")],
    )
    monthly_deltas = aggregate_by(
        components.filter("months_employed > 0").selectExpr("*", deltas_expr),
        _PAYROLL_LINE_KEY,
        *sum_columns("heads", *both("change_*")),
    )
    running_totals = monthly_deltas.selectExpr(
        "*",
        f"{running_aggregate('sum(heads)', _PAYROLL_SERIES_KEY)} AS employee_count",
        *both(f"{running_aggregate('sum(change_*)', _PAYROLL_SERIES_KEY)} AS debit_*"),
        f"{hash_key('department_id')} AS department_hk",
        f"{literal(accounts.PAYROLL)} AS account_code",
    )
    return forward_fill_months(running_totals, _PAYROLL_SERIES_KEY, "month").filter(
        "employee_count > 0"
    )


FCT_PAYROLL_EXPENSE_LINES = Table(
    "fct_payroll_expense_lines",
    roll_up_payroll,
    [PAY_COMPONENTS],
    key=_PAYROLL_LINE_KEY,
    columns="""month date, department_id string, currency string, component string, department_hk string,
        account_code string, employee_count bigint, debit_local money, debit_gbp money""",
    checks=[
        reconciliation_check(
            PAY_COMPONENTS,
            dict(
                zip(both("debit_*"), both("amount_* * months_employed")),
                employee_count="months_employed",
            ),
            by=_PAYROLL_SERIES_KEY,
        )
    ],
    keep=Materialization.IF_SHARED,
)


def roll_up_closed_months(components: DataFrame, calendar: Calendar) -> DataFrame:
    """Build payroll lines for the reporting year's closed months, without generating rows for other months."""
    start = literal(calendar.year_start)
    end = literal(calendar.cutover_month)
    in_period_df = components.filter(f"first_month <= {end} AND last_month >= {start}")
    clamped_df = assign(
        in_period_df,
        first_month=f"greatest(first_month, {start})",
        last_month=f"least(last_month, {end})",
    )
    return roll_up_payroll(clamped_df)


CLOSED_PAYROLL = Table(
    "closed_payroll_lines",
    roll_up_closed_months,
    [PAY_COMPONENTS, Calendar],
    key=_PAYROLL_LINE_KEY,
    columns=FCT_PAYROLL_EXPENSE_LINES.columns,
)


def total_department_months(
    payroll: DataFrame, snapshots: DataFrame, positions: DataFrame
) -> DataFrame:
    """Aggregate payroll, headcount and open positions by department and month.

    The inputs are unioned before aggregating, so a department-month present in only one of them still gets a row.
    """
    payroll_amounts = payroll.selectExpr(
        "department_id", "month", "component", "debit_gbp AS payroll_gbp"
    )
    headcount = snapshots.selectExpr(
        "department_id",
        f"{trunc_to_month('snapshot_date')} AS month",
        "is_ghost",
        "is_status_mismatch",
    )
    open_positions = positions.filter("is_open").selectExpr(
        "department_id", "start_month AS month", "salary_mid_gbp AS open_salary_gbp"
    )
    return aggregate_by(
        stack(payroll_amounts, headcount, open_positions),
        "department_id, month",
        *sum_columns("payroll_gbp", "open_salary_gbp"),
        *(
            f"{total('payroll_gbp', f'component = {literal(name)}')} AS {column}"
            for name, column in COMPONENT_COLUMNS.items()
        ),
        "count(is_ghost) AS headcount",
        "count_if(is_ghost) AS ghost_count",
        "count_if(is_status_mismatch) AS mismatch_count",
        "count(open_salary_gbp) AS open_positions",
    )


DEPARTMENT_MONTHS = Table(
    "department_months",
    total_department_months,
    [FCT_PAYROLL_EXPENSE_LINES, FCT_HEADCOUNT_SNAPSHOT, FCT_HEADCOUNT_PLAN],
    key="department_id, month",
    keep=Materialization.ALWAYS,
)


def measure_workforce_cost(departments: DataFrame) -> DataFrame:
    """Add cost per head, each department's share of monthly payroll and headcount, and a control issue flag."""
    return with_group_totals(
        departments, "month", all_payroll="payroll_gbp", all_heads="headcount"
    ).selectExpr(
        "*",
        f"{safe_divide('payroll_gbp', 'headcount', otherwise='0')} AS cost_per_head",
        f"{safe_divide('payroll_gbp', 'all_payroll', otherwise='0')} AS payroll_share",
        f"{safe_divide('headcount', 'all_heads', otherwise='0')} AS headcount_share",
        f"""department_id = {literal(UNKNOWN_DEPARTMENT)} OR ghost_count > 0 OR mismatch_count > 0
            OR (payroll_gbp > 0 AND headcount = 0) AS has_control_issue""",
    )


def find_incomplete_shares(mart: DataFrame) -> DataFrame:
    """Return months with payroll or headcount whose shares do not sum to one within floating-point tolerance."""

    def build_mismatch_condition(share_col: str, amount_col: str) -> str:
        return f"sum({amount_col}) > 0 AND abs(sum({share_col}) - 1) > 1e-6 * sum(abs({share_col}))"

    has_mismatch = f"{build_mismatch_condition('payroll_share', 'payroll_gbp')} OR {build_mismatch_condition('headcount_share', 'headcount')}"
    return aggregate_by(mart, "month", f"{has_mismatch} AS is_off").filter("is_off")


MART_WORKFORCE_COST = Table(
    "mart_workforce_cost",
    measure_workforce_cost,
    [DEPARTMENT_MONTHS],
    key="department_id, month",
    columns="""department_id string, month date, payroll_gbp money, base_salary_gbp money, employer_tax_gbp money,
        benefits_gbp money, bonus_gbp money, headcount bigint, ghost_count bigint, mismatch_count bigint,
        open_positions bigint, open_salary_gbp money, cost_per_head double, payroll_share double,
        headcount_share double, has_control_issue boolean""",
    checks=[
        row_rule_check(
            "components sum to payroll",
            f"{' + '.join(COMPONENT_COLUMNS.values())} = payroll_gbp",
        ),
        Check("shares sum to one", find_incomplete_shares),
    ],
)


def fct_employee_compensation(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish base salary, employer tax, benefits and bonus accrual for every employee and month."""
    return Warehouse(spark, source_dir, target_dir).publish(FCT_EMPLOYEE_COMPENSATION)


def fct_payroll_expense_lines(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish payroll expense by month, department, currency and component, reconciled to compensation."""
    return Warehouse(spark, source_dir, target_dir).publish(FCT_PAYROLL_EXPENSE_LINES)


def mart_workforce_cost(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish each department's monthly payroll, headcount, open positions and share of company totals."""
    return Warehouse(spark, source_dir, target_dir).publish(MART_WORKFORCE_COST)

"""Region, department, account and plan version dimensions, derived from the tables that reference them."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.keys import UNASSIGNED, hash_key
from tallyhouse.functions.sql import case_when, holds, literal, map_lookup, sum_columns
from tallyhouse.ledger.accounts import STATEMENT_BY_CLASS
from tallyhouse.operators.frames import (
    constant_rows,
    stack,
    aggregate_by,
    append_constant_row,
)
from tallyhouse.operators.joins import count_rows_by
from tallyhouse.planning.forecast import FORECAST_VERSIONS
from tallyhouse.plans.tables import Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import BUDGET_LINES, CUSTOMERS, EMPLOYEES, LEDGER
from tallyhouse.sources.masters import CHART_OF_ACCOUNTS

# Maps each region id to (name, operating region, currency).
MARKETS = {
    "UK": ("United Kingdom", "EMEA", "GBP"),
    "US": ("United States", "Americas", "USD"),
    "DE": ("Germany", "EMEA", "EUR"),
    "SG": ("Singapore", "APAC", "SGD"),
    UNASSIGNED: ("Unassigned Region", "Unassigned", UNASSIGNED),
}
UNKNOWN_MARKET = ("Unknown Region", "Unknown", "UNKNOWN")
HOME_MARKET = "UK"

# Keywords are matched as substrings of the department id. The first matching business unit takes precedence.
BUSINESS_UNIT_KEYWORDS = {
    "SALES_MARKETING": ("sales", "marketing", "gtm"),
    "PRODUCT_ENGINEERING": ("product", "engineering", "r&d", "research"),
    "CUSTOMER_SUCCESS": ("customer", "success", "support"),
    "G_AND_A": ("finance", "people", "hr", "legal", "admin", "g&a", "general"),
}
UNKNOWN_BUSINESS_UNIT = "UNKNOWN"
BUSINESS_UNITS = (*BUSINESS_UNIT_KEYWORDS, UNKNOWN_BUSINESS_UNIT)

# SQL expression that derives the business unit from ``department_id`` alone, so fact tables need no join.
BUSINESS_UNIT_EXPR = case_when(
    {
        unit: " OR ".join(
            f"contains(lower(department_id), {literal(keyword)})"
            for keyword in keywords
        )
        for unit, keywords in BUSINESS_UNIT_KEYWORDS.items()
    },
    UNKNOWN_BUSINESS_UNIT,
)


def describe_regions(customers: DataFrame, employees: DataFrame) -> DataFrame:
    """Build one row per region in use. Regions missing from ``MARKETS`` are kept and labelled as unknown."""
    region_counts_df = count_rows_by(
        "region_id", customer_rows=customers, employee_rows=employees
    )
    regions_df = append_constant_row(
        region_counts_df.filter(f"region_id <> '{UNASSIGNED}'"),
        region_id=UNASSIGNED,
        customer_rows=0,
        employee_rows=0,
    )
    attribute_exprs = (
        f"{map_lookup('region_id', {code: market[i] for code, market in MARKETS.items()}, UNKNOWN_MARKET[i])} AS {name}"
        for i, name in enumerate(["region_name", "operating_region", "currency"])
    )
    return regions_df.selectExpr(
        "*",
        f"{hash_key('region_id')} AS region_hk",
        *attribute_exprs,
        f"region_id = {literal(HOME_MARKET)} AS is_home_market",
    )


DIM_REGION = Table(
    "dim_region",
    describe_regions,
    [CUSTOMERS.only("region_id"), EMPLOYEES.only("region_id")],
    key="region_id",
    columns="""region_id string, region_hk string, region_name string, operating_region string, currency string,
        is_home_market boolean, customer_rows bigint, employee_rows bigint""",
)


def describe_departments(employees: DataFrame, budget: DataFrame) -> DataFrame:
    """Build one row per department, even if its employees have conflicting functional groups."""
    return aggregate_by(
        append_constant_row(stack(employees, budget), department_id=UNASSIGNED),
        "department_id",
        "coalesce(min(functional_group), 'Unknown') AS functional_group",
        "count(employee_id) AS employee_rows",
        "count(budget_line_id) AS budget_rows",
    ).selectExpr(
        "*",
        f"{hash_key('department_id')} AS department_hk",
        f"{BUSINESS_UNIT_EXPR} AS business_unit",
    )


DIM_DEPARTMENT = Table(
    "dim_department",
    describe_departments,
    [
        EMPLOYEES.only("department_id, functional_group"),
        BUDGET_LINES.only("department_id"),
    ],
    key="department_id",
    columns="""department_id string, department_hk string, functional_group string, business_unit string,
        employee_rows bigint, budget_rows bigint""",
)

_ACCOUNT_COLUMNS = "account_code, account_name, account_class"


def gather_accounts(ledger: DataFrame, budget: DataFrame) -> DataFrame:
    """Derive the chart of accounts in use. Conflicting names or classes resolve to the minimum value."""
    # min() on strings forces a sort, so first reduce the lines to their few distinct code/name/class combinations.
    # The filter on the count prevents Spark from collapsing the two aggregations into one.
    variants_df = aggregate_by(
        stack(ledger, budget), _ACCOUNT_COLUMNS, "count(*) AS lines"
    ).filter("lines > 0")
    return aggregate_by(
        variants_df.filter(f"account_code <> '{UNASSIGNED}'"),
        "account_code",
        "min(account_name) AS account_name",
        "min(account_class) AS account_class",
    )


ACCOUNTS_IN_USE = Table(
    "accounts_in_use",
    gather_accounts,
    [LEDGER.only(_ACCOUNT_COLUMNS).loose(), BUDGET_LINES.only(_ACCOUNT_COLUMNS)],
    key="account_code",
    stands_in_for=CHART_OF_ACCOUNTS,
)


def describe_accounts(chart: DataFrame) -> DataFrame:
    """Add the financial statement and reporting sort order to each account in the chart of accounts."""
    class_order = {
        name: position for position, name in enumerate(STATEMENT_BY_CLASS, 1)
    }
    classified_df = chart.selectExpr(
        "*",
        f"{map_lookup('account_class', STATEMENT_BY_CLASS)} AS statement",
        f"{map_lookup('account_class', class_order, 99)} AS class_sort",
    )
    return append_constant_row(
        classified_df,
        account_code=UNASSIGNED,
        account_name="Unassigned GL Account",
        account_class="Unassigned",
        statement="Unassigned",
        class_sort=-1,
    ).selectExpr("*", f"{hash_key('account_code')} AS account_hk")


DIM_GL_ACCOUNT = Table(
    "dim_gl_account",
    describe_accounts,
    [ACCOUNTS_IN_USE],
    key="account_code",
    columns="""account_code string, account_hk string, account_name string, account_class string, statement string,
        class_sort int""",
)


def describe_plan_versions(budget: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Combine budget versions and forecast scenarios. Both plan types always have actuals and unassigned members."""
    budget_versions_df = budget.filter(
        f"budget_version_code <> '{UNASSIGNED}'"
    ).selectExpr(
        "'Budget' AS plan_type",
        "budget_version_code AS version_code",
        "1 AS line_rows",
        "posting_period AS first_month",
        "posting_period AS last_month",
        "is_locked_flag",
    )
    default_members_df = constant_rows(
        budget.sparkSession,
        "plan_type string, version_code string",
        [
            (plan_type, code)
            for plan_type in ("Budget", "Forecast")
            for code in ("ACTUALS", UNASSIGNED)
        ],
    )
    return aggregate_by(
        stack(
            budget_versions_df,
            forecasts.selectExpr("'Forecast' AS plan_type", "*"),
            default_members_df,
        ),
        "plan_type, version_code",
        *sum_columns("line_rows", "basis_count", "actual_rows"),
        "min(first_month) AS first_month",
        "max(last_month) AS last_month",
        f"{holds('bool_and(is_locked_flag)')} AS is_locked",
    ).selectExpr("*", f"{hash_key('version_code')} AS version_hk")


DIM_PLAN_VERSION = Table(
    "dim_plan_version",
    describe_plan_versions,
    [
        BUDGET_LINES.only("budget_version_code, posting_period, is_locked_flag"),
        FORECAST_VERSIONS,
    ],
    key="plan_type, version_code",
    columns="""plan_type string, version_code string, version_hk string, line_rows bigint, first_month date,
        last_month date, is_locked boolean, basis_count bigint, actual_rows bigint""",
)


def dim_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customer and employee regions with their market attributes."""
    return Warehouse(spark, source_dir).frame(DIM_REGION)


def dim_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the departments in employee and budget data, classified into business units."""
    return Warehouse(spark, source_dir).frame(DIM_DEPARTMENT)


def dim_gl_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return ledger and budget accounts with their class, financial statement and sort order."""
    return Warehouse(spark, source_dir).frame(DIM_GL_ACCOUNT)


def dim_plan_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return budget versions and forecast scenarios with their period range, lock status and forecast basis counts."""
    return Warehouse(spark, source_dir).frame(DIM_PLAN_VERSION)

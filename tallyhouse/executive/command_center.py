"""Monthly executive mart covering all finance domains, and the KPI scorecard derived from it."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.dimensions.organisation import BUSINESS_UNITS
from tallyhouse.executive import domains
from tallyhouse.functions.money import safe_divide, safe_divide_signed
from tallyhouse.functions.sql import literal, is_in, sum_columns
from tallyhouse.operators.checks import reconcile_totals
from tallyhouse.operators.frames import constant_rows, fan_out, stack, aggregate_by
from tallyhouse.operators.months import explode_months
from tallyhouse.payables.working_capital import MART_AP_WORKING_CAPITAL
from tallyhouse.periods import Calendar
from tallyhouse.planning.variance import IS_BASE_CASE, MART_FINANCIAL_PERFORMANCE
from tallyhouse.plans.tables import Check, Materialization, Table, row_rule_check
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.receivables.collections import MART_CUSTOMER_COLLECTIONS
from tallyhouse.revenue.deferred import DEFERRED_BY_MONTH, DEFERRED_REVENUE_ROLLFORWARD
from tallyhouse.revenue.waterfall import MART_REVENUE_WATERFALL
from tallyhouse.subscriptions.arr import (
    ARR_MOVEMENT_OF_YEAR,
    GROSS_RETENTION,
    NET_RETENTION,
    RETENTION_OF_YEAR,
)
from tallyhouse.workforce.payroll import MART_WORKFORCE_COST

COMPANY = "Company Total"
REGION = "Region Total"
BUSINESS_UNIT = "Business Unit Total"

# Scopes overlap, so summing rows across scopes would double-count.
IS_COMPANY_SCOPE = f"scope = {literal(COMPANY)}"

# Grouping column for each scope. The company scope has a single member and needs none.
_SCOPE_COLUMNS = {REGION: "region_id", BUSINESS_UNIT: "business_unit"}
ALL_MEMBERS = "ALL"

# Maps each domain summary to the scopes it supports and the measures it provides.
MEASURE_SOURCES = {
    domains.PLAN_BY_UNIT: ([COMPANY, BUSINESS_UNIT], list(domains.PLAN_MEASURES)),
    domains.WORKFORCE_BY_UNIT: ([COMPANY, BUSINESS_UNIT], ["payroll_gbp", "headcount"]),
    domains.COLLECTIONS_BY_REGION: (
        [COMPANY, REGION],
        ["billed_gbp", "allocated_gbp", "open_exposure_gbp"],
    ),
    domains.REVENUE_BY_REGION: ([COMPANY, REGION], ["recognised_actual_gbp"]),
    domains.CURRENT_YEAR_ARR_BY_REGION: ([COMPANY, REGION], ["net_arr", "ending_arr"]),
    domains.CURRENT_YEAR_RETENTION_BY_REGION: (
        [COMPANY, REGION],
        ["beginning_arr", "active_arr", "gross_retained_arr", "net_retained_arr"],
    ),
    DEFERRED_BY_MONTH: ([COMPANY], ["deferred_gbp"]),
    domains.PAYABLES_BY_MONTH: ([COMPANY], ["open_ap_gbp", "overdue_ap_gbp"]),
}
MEASURES = [measure for _, measures in MEASURE_SOURCES.values() for measure in measures]

_SUMMARY_PROJECTIONS = [
    domains.project_summary(
        summary,
        [*filter(None, map(_SCOPE_COLUMNS.get, scopes)), *measures],
        this_year_only=True,
    )
    for summary, (scopes, measures) in MEASURE_SOURCES.items()
]


def build_command_center(calendar: Calendar, *summaries: DataFrame) -> DataFrame:
    """Aggregate the current year's domain summaries by month, scope and member.

    Each input row contributes once to each of its scopes. ``summaries`` must be in ``MEASURE_SOURCES`` order.
    """

    def explode_scopes(scopes: list[str]) -> str:
        scope_member_pairs = (
            [literal(scope), _SCOPE_COLUMNS.get(scope, literal(ALL_MEMBERS))]
            for scope in scopes
        )
        return fan_out("scope, member", *scope_member_pairs)

    summary_by_source = dict(zip(MEASURE_SOURCES, summaries, strict=True))
    measure_dfs = [
        summary_by_source[source].selectExpr("month", *measures, explode_scopes(scopes))
        for source, (scopes, measures) in MEASURE_SOURCES.items()
    ]
    regions_df = summary_by_source[domains.CURRENT_YEAR_RETENTION_BY_REGION].selectExpr(
        f"{literal(REGION)} AS scope", "region_id AS member"
    )
    default_members = [
        (COMPANY, ALL_MEMBERS),
        *((BUSINESS_UNIT, unit) for unit in BUSINESS_UNITS),
    ]
    members_df = regions_df.unionByName(
        constant_rows(
            regions_df.sparkSession, "scope string, member string", default_members
        )
    )
    month_spine_df = explode_months(
        members_df, literal(calendar.year_start), literal(calendar.year_end)
    )
    return aggregate_by(
        stack(
            month_spine_df.selectExpr(
                "month", "scope", "member", "true AS is_reported"
            ),
            *measure_dfs,
        ),
        "month, scope, member",
        "bool_or(is_reported) AS is_reported",
        *sum_columns(*MEASURES),
    ).filter("is_reported")


def _identity_mapping(*columns: str) -> dict[str, str]:
    return {column: column for column in columns}


# For each domain mart, maps company-level measures to the expressions whose sums they must reconcile with.
MART_AMOUNTS = {
    MART_FINANCIAL_PERFORMANCE: {
        measure: f"if({IS_BASE_CASE} AND account_class = {literal(account_class)}, {amount}, 0)"
        for measure, (amount, account_class) in domains.PLAN_MEASURES.items()
    },
    MART_WORKFORCE_COST: _identity_mapping("payroll_gbp", "headcount"),
    MART_CUSTOMER_COLLECTIONS: _identity_mapping(
        "billed_gbp", "allocated_gbp", "open_exposure_gbp"
    ),
    MART_REVENUE_WATERFALL: _identity_mapping("recognised_actual_gbp"),
    ARR_MOVEMENT_OF_YEAR: _identity_mapping("net_arr", "ending_arr"),
    RETENTION_OF_YEAR: _identity_mapping(
        "beginning_arr", "active_arr", "gross_retained_arr", "net_retained_arr"
    ),
    DEFERRED_REVENUE_ROLLFORWARD: {"deferred_gbp": "closing_gbp"},
    MART_AP_WORKING_CAPITAL: _identity_mapping("open_ap_gbp", "overdue_ap_gbp"),
}


def _define_control_totals(mart: Table) -> Table:
    """Define monthly control totals from a mart's own rows, independent of the summary the command centre reads."""

    def sum_by_month(df: DataFrame, calendar: Calendar) -> DataFrame:
        sum_exprs = (
            f"sum({amount}) AS {measure}"
            for measure, amount in MART_AMOUNTS[mart].items()
        )
        return aggregate_by(df.filter(calendar.in_year()), "month", *sum_exprs)

    return Table(
        f"control_totals_of_{mart.name}",
        sum_by_month,
        [mart, Calendar],
        key="month",
        keep=Materialization.IF_DEEP,
    )


def find_untied_totals(center: DataFrame, *control_totals: DataFrame) -> DataFrame:
    return reconcile_totals(
        center.filter(IS_COMPANY_SCOPE),
        stack(*control_totals),
        _identity_mapping(*MEASURES),
        by="month",
    )


_MEASURES_IN_SCOPE_CONDITION = " AND ".join(
    f"({is_in('scope', scopes)} OR {measure} = 0)"
    for scopes, measures in MEASURE_SOURCES.values()
    for measure in measures
)

MART_EXECUTIVE_COMMAND_CENTER = Table(
    "mart_executive_command_center",
    build_command_center,
    [Calendar, *_SUMMARY_PROJECTIONS],
    key="month, scope, member",
    columns="""month date, scope string, member string, actual_revenue money, actual_expense money,
        budget_revenue money, budget_expense money, forecast_revenue money, forecast_expense money,
        payroll_gbp money, headcount bigint, billed_gbp money, allocated_gbp money, open_exposure_gbp money,
        recognised_actual_gbp money, net_arr money, ending_arr money, beginning_arr money, active_arr money,
        gross_retained_arr money, net_retained_arr money, deferred_gbp money, open_ap_gbp money,
        overdue_ap_gbp money""",
    checks=[
        Check(
            "company totals tie to the domain marts",
            find_untied_totals,
            list(map(_define_control_totals, MART_AMOUNTS)),
        ),
        row_rule_check(
            "no measure appears outside its scopes", _MEASURES_IN_SCOPE_CONDITION
        ),
    ],
    keep=Materialization.IF_SHARED,
)


def score_company(center: DataFrame) -> DataFrame:
    """Compute monthly KPIs for the company scope only. Ratios without a valid denominator are null."""
    latest_actuals_month_expr = (
        "max(if(actual_revenue > 0, month, NULL)) OVER (PARTITION BY member)"
    )
    return center.filter(IS_COMPANY_SCOPE).selectExpr(
        "month",
        "actual_revenue - actual_expense AS operating_result",
        "budget_revenue - budget_expense AS budget_result",
        "forecast_revenue - forecast_expense AS forecast_result",
        "open_exposure_gbp - open_ap_gbp AS net_working_capital",
        "open_exposure_gbp + overdue_ap_gbp + payroll_gbp - allocated_gbp AS cash_pressure",
        f"{safe_divide('operating_result', 'actual_revenue')} AS operating_margin",
        f"{NET_RETENTION} AS nrr",
        f"{GROSS_RETENTION} AS grr",
        f"{safe_divide_signed('allocated_gbp', 'billed_gbp')} AS collection_rate",
        f"{safe_divide_signed('allocated_gbp', 'payroll_gbp')} AS cash_to_payroll",
        f"{safe_divide_signed('active_arr', 'headcount')} AS arr_per_head",
        f"{safe_divide_signed('deferred_gbp', 'active_arr')} AS deferred_to_arr",
        f"month <=> {latest_actuals_month_expr} AS is_latest_actuals",
    )


EXECUTIVE_KPIS = Table(
    "executive_kpis",
    score_company,
    [MART_EXECUTIVE_COMMAND_CENTER],
    key="month",
    columns="""month date, operating_result money, budget_result money, forecast_result money,
        net_working_capital money, cash_pressure money, operating_margin double, nrr double, grr double,
        collection_rate double, cash_to_payroll double, arr_per_head double, deferred_to_arr double,
        is_latest_actuals boolean""",
)


def mart_executive_command_center(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the current year's monthly measures for all domains at company, region and business unit level."""
    return Warehouse(spark, source_dir, target_dir).publish(
        MART_EXECUTIVE_COMMAND_CENTER
    )


def executive_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the company's monthly KPIs: margin, retention, productivity, working capital and cash pressure."""
    return Warehouse(spark, source_dir).frame(EXECUTIVE_KPIS)

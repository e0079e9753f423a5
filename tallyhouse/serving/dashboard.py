"""Dashboard queries, which run only against exported files."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.dimensions.organisation import DIM_REGION
from tallyhouse.executive.command_center import (
    EXECUTIVE_KPIS,
    IS_COMPANY_SCOPE,
    MART_EXECUTIVE_COMMAND_CENTER,
)
from tallyhouse.executive.readiness import CONTROL_HISTORY
from tallyhouse.functions.sql import literal, names, coalesce_zero
from tallyhouse.operators.frames import stack
from tallyhouse.planning.variance import TOP_ACCOUNT_VARIANCES
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.revenue.assurance import HAS_DEFERRED_BREAK, REVENUE_ASSURANCE
from tallyhouse.serving import slices, trends
from tallyhouse.serving.exports import (
    MANIFEST,
    MANIFEST_COLUMNS,
    export_tables,
    read_export,
)
from tallyhouse.serving.tiles import DASHBOARD_TILES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.formats import CSV
from tallyhouse.sources.scratch import materialise, new_scratch_path
from tallyhouse.sources.store import TableStore
from tallyhouse.subscriptions.arr import ARR_WALK
from tallyhouse.subscriptions.cohorts import COHORT_RETENTION
from tallyhouse.workforce.payroll import MART_WORKFORCE_COST

# The dashboard's source tables, grouped by export format.
DATASETS_BY_FORMAT = {
    "parquet": (
        MART_EXECUTIVE_COMMAND_CENTER,
        EXECUTIVE_KPIS,
        DASHBOARD_TILES,
        ARR_WALK,
        COHORT_RETENTION,
        TOP_ACCOUNT_VARIANCES,
        MART_WORKFORCE_COST,
        DIM_REGION,
        slices.TOP_OVERDUE_VENDORS,
        REVENUE_ASSURANCE,
        trends.AP_AGEING_PROFILE,
        trends.DEPARTMENT_COST_VARIANCE,
        *slices.SLICES,
    ),
    "csv": (CONTROL_HISTORY, trends.RECURRING_REVENUE_TREND, trends.WORKFORCE_TREND),
}


class DashboardQuery(NamedTuple):
    key: str
    """Key columns that identify a row and define the sort order; empty for single-row results."""
    sql: str


# The month to display: the :month parameter, defaulting to the latest month with actuals.
_SELECTED_MONTH = (
    "coalesce(:month, (SELECT max(month) FROM executive_kpis WHERE is_latest_actuals))"
)
_IN_REPORTING_YEAR = "month IN (SELECT month FROM executive_kpis)"


def _latest(view: str, condition: str) -> str:
    return f"month = (SELECT max(month) FROM {view} WHERE {condition})"


def _coalesce_to_zero(columns: str) -> str:
    return ", ".join(coalesce_zero(*names(columns)))


DASHBOARD_QUERIES = {
    "reporting_months": DashboardQuery(
        "month",
        """SELECT month, date_format(month, 'MMM yyyy') AS label, actual_revenue > 0 AS has_actuals,
            active_arr > 0 AS has_subscriptions FROM company_months""",
    ),
    "headline_tiles": DashboardQuery(
        "",
        f"""SELECT month, actual_revenue, budget_revenue, forecast_revenue, operating_result, budget_result,
            forecast_result, operating_margin, active_arr, nrr, net_working_capital, cash_pressure, payroll_gbp,
            headcount, active_mrr, active_customers, flagged_domains, {_coalesce_to_zero("controls_with_exceptions")}
        FROM company_months
        JOIN (SELECT month, active_mrr, active_customers, flagged_domains FROM dashboard_tiles) USING (month)
        LEFT JOIN (
            SELECT month, count_if(exception_count > 0) AS controls_with_exceptions FROM control_history GROUP BY month
        ) USING (month) WHERE month = {_SELECTED_MONTH}""",
    ),
    "revenue_trend": DashboardQuery(
        "month",
        """SELECT month, if(actual_revenue > 0, actual_revenue, NULL) AS actual_revenue, budget_revenue,
            forecast_revenue FROM company_months""",
    ),
    "profit_and_loss": DashboardQuery(
        "",
        f"""SELECT month, actual_revenue, budget_revenue, forecast_revenue, actual_expense, budget_expense,
            forecast_expense FROM company_months WHERE month = {_SELECTED_MONTH}""",
    ),
    "department_variances": DashboardQuery(
        "department_id",
        f"SELECT * FROM department_cost_variance WHERE month = {_SELECTED_MONTH}",
    ),
    "account_variances": DashboardQuery(
        "position",
        f"SELECT * FROM top_account_variances WHERE month = {_SELECTED_MONTH}",
    ),
    "subscription_tiles": DashboardQuery(
        "",
        f"SELECT * FROM recurring_revenue_trend WHERE {_latest('company_months', 'active_arr > 0')}",
    ),
    "subscription_trend": DashboardQuery(
        "month", "SELECT * FROM recurring_revenue_trend"
    ),
    "arr_walk": DashboardQuery(
        "", "SELECT * EXCEPT (is_company, region_id) FROM arr_walk WHERE is_company"
    ),
    "arr_by_region": DashboardQuery(
        "region_id",
        f"""SELECT member AS region_id, coalesce(region_name, member) AS region_name, active_arr,
            if(beginning_arr > 0, double(net_retained_arr) / double(beginning_arr), NULL) AS nrr
        FROM mart_executive_command_center LEFT JOIN dim_region ON member = region_id
        WHERE scope = 'Region Total' AND {_latest('company_months', 'active_arr > 0')}""",
    ),
    "arr_by_product_and_segment": DashboardQuery(
        "product_family, customer_segment",
        f"""SELECT product_family, customer_segment, active_arr FROM slice_arr_by_product_segment
        WHERE {_latest('company_months', 'active_arr > 0')}""",
    ),
    "arr_movement_by_product": DashboardQuery(
        "product_family",
        f"""SELECT product_family, sum(gain_arr) AS gain_arr, sum(loss_arr) AS loss_arr, sum(net_arr) AS net_arr
        FROM slice_arr_by_product_segment WHERE {_IN_REPORTING_YEAR} GROUP BY ALL""",
    ),
    "product_trend": DashboardQuery(
        "month, product_family",
        """SELECT month, product_family, sum(active_arr) AS active_arr, sum(gain_arr) AS gain_arr,
            sum(loss_arr) AS loss_arr, sum(net_arr) AS net_arr FROM slice_arr_by_product_segment GROUP BY ALL""",
    ),
    "retention_by_segment": DashboardQuery(
        "customer_segment",
        f"""SELECT customer_segment, sum(beginning_arr) AS beginning_arr, sum(gross_retained_arr) AS gross_retained_arr,
            sum(net_retained_arr) AS net_retained_arr, sum(beginning_customers) AS beginning_customers,
            sum(retained_customers) AS retained_customers, sum(churned_customers) AS churned_customers
        FROM slice_retention_by_segment WHERE {_IN_REPORTING_YEAR} GROUP BY ALL""",
    ),
    "retention_of_the_year": DashboardQuery(
        "customer_segment",
        f"SELECT * FROM cohort_retention WHERE {_latest('company_months', 'active_arr > 0')}",
    ),
    "segment_trend": DashboardQuery(
        "month, customer_segment",
        """SELECT month, customer_segment, beginning_arr, nrr, grr, logo_retention, churned_customers
        FROM slice_retention_by_segment""",
    ),
    "revenue_tiles": DashboardQuery(
        "",
        f"""SELECT slice_revenue_quality.*, {_coalesce_to_zero("recognition_variance_gbp, deferred_exceptions")},
            deferred_gbp - billed_gbp + recognised_actual_gbp + recognised_scheduled_gbp AS opening_deferred_gbp
        FROM slice_revenue_quality LEFT JOIN (
            SELECT month, sum(recognition_variance_gbp) AS recognition_variance_gbp,
                count_if({HAS_DEFERRED_BREAK}) AS deferred_exceptions FROM revenue_assurance GROUP BY month
        ) USING (month) WHERE {_latest('company_months', 'recognised_actual_gbp > 0')}""",
    ),
    "revenue_quality_trend": DashboardQuery(
        "month",
        "SELECT *, recognised_actual_gbp + recognised_scheduled_gbp AS recognised_gbp FROM slice_revenue_quality",
    ),
    "working_capital_tiles": DashboardQuery(
        "",
        """SELECT month, open_exposure_gbp, open_ap_gbp, overdue_ap_gbp, net_working_capital, allocated_gbp,
            cash_pressure, collection_rate, over_applied_gbp, overdue_count, disputed_count, duplicate_ap_gbp
        FROM company_months JOIN (
            SELECT month, over_applied_gbp, overdue_count, disputed_count, duplicate_gbp AS duplicate_ap_gbp
            FROM dashboard_tiles WHERE is_latest_working_capital
        ) USING (month)""",
    ),
    "cash_conversion_trend": DashboardQuery(
        "month",
        """SELECT month, sum(billed_gbp) AS billed_gbp, sum(allocated_gbp) AS allocated_gbp,
            sum(open_exposure_gbp) AS open_exposure_gbp, sum(over_applied_gbp) AS over_applied_gbp,
            sum(overdue_count) AS overdue_count, sum(defective_count) AS defective_count,
            if(sum(billed_gbp) > 0, double(sum(allocated_gbp)) / double(sum(billed_gbp)), NULL) AS collection_rate
        FROM slice_cash_conversion GROUP BY month""",
    ),
    "collections_by_region_and_segment": DashboardQuery(
        "region_id, customer_segment",
        f"""SELECT region_id, customer_segment, sum(billed_gbp) AS billed_gbp, sum(allocated_gbp) AS allocated_gbp
        FROM slice_cash_conversion WHERE {_IN_REPORTING_YEAR} GROUP BY ALL""",
    ),
    "top_debtors": DashboardQuery("position", "SELECT * FROM slice_top_ar_customers"),
    "top_creditors": DashboardQuery("position", "SELECT * FROM top_overdue_vendors"),
    "payables_ageing": DashboardQuery("currency", "SELECT * FROM ap_ageing_profile"),
    "workforce_trend": DashboardQuery("month", "SELECT * FROM workforce_trend"),
    "workforce_departments": DashboardQuery(
        "department_id",
        f"""SELECT department_id, payroll_gbp, headcount, open_positions, has_control_issue
        FROM mart_workforce_cost WHERE month = {_SELECTED_MONTH}""",
    ),
    "control_summary": DashboardQuery(
        "control_key",
        f"""SELECT control_key, sum(exception_count) AS exception_count, count_if(exception_count > 0) AS months_flagged
        FROM control_history WHERE {_IN_REPORTING_YEAR} GROUP BY ALL""",
    ),
    "control_trend": DashboardQuery(
        "month, control_key", "SELECT * FROM control_history"
    ),
    "scope_counts": DashboardQuery(
        "scope",
        "SELECT scope, count(*) AS row_count FROM mart_executive_command_center GROUP BY ALL",
    ),
    "data_as_at": DashboardQuery(
        "",
        """SELECT max(if(is_latest_actuals, month, NULL)) AS latest_actuals_month, max(month) AS latest_reporting_month,
            (SELECT max(exported_on) FROM export_manifest) AS exported_on FROM executive_kpis""",
    ),
    "provenance": DashboardQuery(
        "table_name, format",
        "SELECT table_name, format, row_count, column_count FROM export_manifest",
    ),
}


def register_views(spark: SparkSession, export_dir: str) -> None:
    """Register each exported dataset as a temporary view named after its table.

    ``company_months`` is filtered to the company scope, so queries on it cannot double count overlapping scopes.
    """
    for format_name, tables in DATASETS_BY_FORMAT.items():
        for table in tables:
            read_export(spark, export_dir, format_name, table).createOrReplaceTempView(
                table.name
            )
    CSV.read(
        spark, [f"{export_dir}/{MANIFEST}"], MANIFEST_COLUMNS
    ).createOrReplaceTempView("export_manifest")
    company_df = spark.table(MART_EXECUTIVE_COMMAND_CENTER.name).filter(
        IS_COMPANY_SCOPE
    )
    company_df.join(spark.table(EXECUTIVE_KPIS.name), "month").createOrReplaceTempView(
        "company_months"
    )


def run_dashboard_query(
    spark: SparkSession, query_name: str, month: date | None = None
) -> DataFrame:
    """Run the named dashboard query against the registered views."""
    return spark.sql(DASHBOARD_QUERIES[query_name].sql, args={"month": month})


def run_all_dashboard_queries(
    spark: SparkSession, month: date | None = None
) -> DataFrame:
    """Run every dashboard query and union the results as ``read_name``, ``row_key`` and a JSON ``payload``."""

    def run_and_serialise(query_name: str) -> DataFrame:
        key_args = "".join(
            f", string({column})" for column in names(DASHBOARD_QUERIES[query_name].key)
        )
        result_df = run_dashboard_query(spark, query_name, month).selectExpr(
            f"{literal(query_name)} AS read_name",
            f"concat_ws('|'{key_args}) AS row_key",
            "to_json(struct(*), map('ignoreNullFields', 'false')) AS payload",
        )
        return materialise(result_df, query_name)

    return stack(*run_concurrently(spark, run_and_serialise, DASHBOARD_QUERIES))


def build_query_pack(warehouse: Warehouse, export_dir: str) -> DataFrame:
    """Export the datasets, run every query against the exported files and publish the results alongside them."""
    spark = warehouse.spark
    export_tables(warehouse, export_dir, DATASETS_BY_FORMAT)
    register_views(spark, export_dir)
    return TableStore(spark, export_dir).replace(
        "dashboard_answers", run_all_dashboard_queries(spark)
    )


def dashboard_query_pack(
    spark: SparkSession, source_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export the dashboard's datasets, register the files as views and run every query."""
    return build_query_pack(
        Warehouse(spark, source_dir), export_dir or new_scratch_path(spark, "dashboard")
    )

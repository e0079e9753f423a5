"""The dashboard's headline and working-capital tiles for every month of the reporting year."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.executive import domains
from tallyhouse.executive.readiness import CONTROL_DOMAIN_EXPR, CONTROL_HISTORY
from tallyhouse.functions.sql import literal, sum_columns
from tallyhouse.operators.frames import constant_rows, stack, aggregate_by
from tallyhouse.operators.months import explode_months
from tallyhouse.periods import Calendar
from tallyhouse.plans.tables import Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.receivables.disputes import DISPUTES_AND_WRITE_OFFS
from tallyhouse.subscriptions.mrr import COMPANY_MRR


def total_disputes(disputes: DataFrame) -> DataFrame:
    return aggregate_by(disputes, "month", *sum_columns("disputed_count"))


DISPUTES_BY_MONTH = Table(
    "disputes_by_month", total_disputes, [DISPUTES_AND_WRITE_OFFS], key="month"
)


def flag_domains(history: DataFrame) -> DataFrame:
    """Sum exceptions by month and domain, flagging a domain once if any of its controls has exceptions."""
    return aggregate_by(
        history,
        ["month", f"{CONTROL_DOMAIN_EXPR} AS domain"],
        *sum_columns("exception_count"),
        "int(bool_or(exception_count > 0)) AS flagged_domains",
    )


DOMAIN_FLAGS = Table(
    "control_domain_flags", flag_domains, [CONTROL_HISTORY], key="month, domain"
)

# Measure columns to read from each monthly summary table.
TILE_MEASURES_BY_SOURCE = {
    domains.ARR_BY_REGION: ["active_arr"],
    COMPANY_MRR: ["active_mrr", "active_customers"],
    domains.REVENUE_BY_REGION: ["recognised_actual_gbp"],
    domains.COLLECTIONS_BY_REGION: [
        "open_exposure_gbp",
        "over_applied_gbp",
        "overdue_count",
    ],
    DISPUTES_BY_MONTH: ["disputed_count"],
    domains.PAYABLES_BY_MONTH: ["open_ap_gbp", "duplicate_gbp"],
    DOMAIN_FLAGS: ["exception_count", "flagged_domains"],
}

# The sources end in different months, so each dashboard page defaults to its own latest month with data.
LATEST_MONTH_CONDITIONS = {
    "is_latest_saas": "active_arr > 0",
    "is_latest_revenue": "recognised_actual_gbp > 0",
    "is_latest_working_capital": "open_exposure_gbp > 0 OR open_ap_gbp > 0",
}


def lay_out_tiles(
    spark: SparkSession, calendar: Calendar, *summaries: DataFrame
) -> DataFrame:
    """Return one row of company totals for each month of the reporting year.

    ``summaries`` must already be filtered to that year. They are unioned and aggregated once to avoid join fan-out.
    """
    year_start_df = constant_rows(spark, "month date", [[calendar.year_start]])
    monthly_totals = aggregate_by(
        stack(
            explode_months(year_start_df, "month", literal(calendar.year_end)),
            *summaries,
        ),
        "month",
        *sum_columns(
            *(
                measure
                for measures in TILE_MEASURES_BY_SOURCE.values()
                for measure in measures
            )
        ),
    )
    return monthly_totals.selectExpr(
        "*",
        "flagged_domains > 0 AS has_control_issue",
        *(
            f"month <=> max(if({condition}, month, NULL)) OVER (PARTITION BY year(month)) AS {flag}"
            for flag, condition in LATEST_MONTH_CONDITIONS.items()
        ),
    )


DASHBOARD_TILES = Table(
    "dashboard_tiles",
    lay_out_tiles,
    [
        SparkSession,
        Calendar,
        *(
            domains.project_summary(summary, measures, this_year_only=True)
            for summary, measures in TILE_MEASURES_BY_SOURCE.items()
        ),
    ],
    key="month",
    columns="""month date, active_arr money, active_mrr money, active_customers bigint, recognised_actual_gbp money,
        open_exposure_gbp money, over_applied_gbp money, overdue_count bigint, disputed_count bigint,
        open_ap_gbp money, duplicate_gbp money, exception_count bigint, flagged_domains int,
        has_control_issue boolean, is_latest_saas boolean, is_latest_revenue boolean,
        is_latest_working_capital boolean""",
)


def dashboard_tiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return recurring revenue, receivables, payables and flagged control domains for each month of the year."""
    return Warehouse(spark, source_dir).frame(DASHBOARD_TILES)

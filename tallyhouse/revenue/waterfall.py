"""Revenue waterfall comparing billed and recognised revenue, including leakage (billed but never scheduled)."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import trunc_to_month
from tallyhouse.functions.keys import coalesce_unassigned
from tallyhouse.functions.sql import case_when, total, sum_columns
from tallyhouse.operators.frames import assign, stack, aggregate_by
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.tables import Check, Table, reconciliation_check
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.revenue.recognition import (
    EARNING_LINES,
    IS_BILLED,
    IS_SCHEDULED,
    REVENUE_RECOGNITION_SCHEDULE,
)
from tallyhouse.sources.extracts import CUSTOMERS

_WATERFALL_KEY = "customer_id, month, currency"
_TOTAL_RECOGNISED = "recognised_actual_gbp + recognised_scheduled_gbp"


def build_revenue_waterfall(
    lines: DataFrame, schedule: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate billed and recognised revenue by customer, month and currency.

    The inputs are unioned before aggregating, so months present in only one of them need no outer join.
    """
    billed = aggregate_by(
        lines.filter(IS_BILLED),
        [
            "customer_id",
            f"{trunc_to_month('invoice_date')} AS month",
            "currency",
            "invoice_id",
        ],
        "count(*) AS line_count",
        f"count_if(NOT {IS_SCHEDULED}) AS unscheduled_lines",
        "sum(line_amount_gbp) AS billed_gbp",
        f"{total('line_amount_gbp', f'NOT {IS_SCHEDULED}')} AS leakage_gbp",
    )
    recognised = schedule.selectExpr(
        "customer_id",
        "month",
        "currency",
        "status = 'Actual' AS is_actual",
        "recognised_gbp",
    )
    monthly_totals = aggregate_by(
        stack(billed, recognised),
        _WATERFALL_KEY,
        "count(invoice_id) AS invoice_count",
        *sum_columns("line_count", "unscheduled_lines", "billed_gbp", "leakage_gbp"),
        f"{total('recognised_gbp', 'is_actual')} AS recognised_actual_gbp",
        f"{total('recognised_gbp', 'NOT is_actual')} AS recognised_scheduled_gbp",
        "count(is_actual) AS schedule_rows",
        "count_if(NOT is_actual) AS future_rows",
        "count_if(recognised_gbp = 0) AS empty_rows",
    )
    return assign(
        lookup(
            monthly_totals,
            customers.selectExpr("customer_id", "region_id"),
            "customer_id",
        ),
        region_id=coalesce_unassigned("region_id"),
        lifecycle=case_when(
            {"Billing Only": "schedule_rows = 0", "Recognition Only": "line_count = 0"},
            "Both",
        ),
        is_backlog="future_rows > 0 AND line_count = 0",
        has_exception="unscheduled_lines > 0 OR empty_rows > 0",
    )


def find_schedule_gaps(
    mart: DataFrame, schedule: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return a summary row if any scheduled line is not recognised in full or the mart and schedule totals differ.

    Both checks share a single scan of the schedule.
    """
    expected = lines.filter(IS_SCHEDULED).select("invoice_line_id", "line_amount_gbp")
    line_totals = aggregate_by(
        stack(schedule, expected),
        "invoice_line_id",
        *sum_columns("recognised_gbp", "line_amount_gbp"),
    )
    discrepancies = stack(
        line_totals, mart.selectExpr(f"{_TOTAL_RECOGNISED} AS reported_gbp")
    ).selectExpr(
        "count_if(recognised_gbp <> line_amount_gbp) AS misrecognised_lines",
        f"{total('reported_gbp')} - {total('recognised_gbp')} AS gap_gbp",
    )
    return discrepancies.filter("misrecognised_lines > 0 OR gap_gbp <> 0")


MART_REVENUE_WATERFALL = Table(
    "mart_revenue_waterfall",
    build_revenue_waterfall,
    [EARNING_LINES, REVENUE_RECOGNITION_SCHEDULE, CUSTOMERS.only("region_id")],
    key=_WATERFALL_KEY,
    columns="""customer_id string, month date, currency string, region_id string, invoice_count bigint,
        line_count bigint, unscheduled_lines bigint, billed_gbp money, leakage_gbp money,
        recognised_actual_gbp money, recognised_scheduled_gbp money, lifecycle string, is_backlog boolean,
        has_exception boolean""",
    checks=[
        reconciliation_check(
            EARNING_LINES,
            {
                "billed_gbp": "line_amount_gbp",
                f"{_TOTAL_RECOGNISED} + leakage_gbp": "line_amount_gbp",
            },
            where=IS_BILLED,
        ),
        Check(
            "ties to the schedule, which recognises each line in full",
            find_schedule_gaps,
            [REVENUE_RECOGNITION_SCHEDULE, EARNING_LINES],
        ),
    ],
)


def mart_revenue_waterfall(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish billed and recognised revenue by customer, month and currency."""
    return Warehouse(spark, source_dir, target_dir).publish(MART_REVENUE_WATERFALL)

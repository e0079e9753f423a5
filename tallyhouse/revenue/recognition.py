"""Revenue recognition: allocate invoice line amounts to the months in which they are earned, exact to the penny."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import trunc_to_month
from tallyhouse.functions.keys import UNASSIGNED, coalesce_unassigned
from tallyhouse.functions.money import both
from tallyhouse.functions.sql import case_when, literal, map_lookup
from tallyhouse.ledger import accounts
from tallyhouse.operators.frames import assign
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.months import explode_months
from tallyhouse.periods import Calendar
from tallyhouse.plans.tables import Materialization, Table, reconciliation_check
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import CUSTOMERS, INVOICE_LINES, INVOICES

OVER_TIME = "Daily Pro-Rata Straight Line"
POINT_IN_TIME = "Point in Time"

# Recognition method for each invoice line type.
RECOGNITION_METHODS = {
    "Recurring SaaS": OVER_TIME,
    "Legacy Subscription": OVER_TIME,
    "One-Time Service": POINT_IN_TIME,
}

IS_BILLED = "invoice_date IS NOT NULL"
IS_SCHEDULED = "unscheduled_reason IS NULL"

_MONTH_LENGTHS = (28, 29, 30, 31)
_FEBRUARY = (2,)
_THIRTY_DAY_MONTHS = (4, 6, 9, 11)


def find_earning_periods(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Derive each invoice line's recognition period, or the reason it cannot be scheduled."""
    headers = invoices.selectExpr(
        "invoice_id",
        "invoice_date",
        "invoice_status",
        "is_defect_flag AS invoice_defect",
    )
    is_point_in_time = f"method = {literal(POINT_IN_TIME)}"
    reason_expr = case_when(
        {
            "NO_INVOICE": "invoice_defect IS NULL",
            "UNDATED_INVOICE": "invoice_date IS NULL",
            "UNKNOWN_LINE_TYPE": "method IS NULL",
            "MISSING_SERVICE_PERIOD": "earned_from IS NULL OR earned_to IS NULL",
            "REVERSED_SERVICE_PERIOD": "earned_to < earned_from",
        }
    )
    return lookup(lines, headers, "invoice_id").selectExpr(
        "invoice_line_id",
        "invoice_id",
        "invoice_date",
        "invoice_status",
        "invoice_defect",
        "is_defect_flag AS line_defect",
        "customer_id",
        "currency",
        "line_type",
        "coalesce(revenue_category, 'Unknown') AS revenue_category",
        *both("line_amount_*"),
        f"{map_lookup('line_type', RECOGNITION_METHODS)} AS method",
        f"if({is_point_in_time}, invoice_date, service_period_start) AS earned_from",
        f"if({is_point_in_time}, invoice_date, service_period_end) AS earned_to",
        f"{reason_expr} AS unscheduled_reason",
    )


EARNING_LINES = Table(
    "earning_lines",
    find_earning_periods,
    [INVOICE_LINES, INVOICES.only("invoice_date, invoice_status, is_defect_flag")],
    key="invoice_line_id",
    keep=Materialization.IF_SHARED,
)


def spread_over_months(lines: DataFrame, calendar: Calendar) -> DataFrame:
    """Explode each scheduled line into one row per month, prorating its amount by days.

    Amounts are rounded to pence and the final month absorbs the remainder, which requires the sum of the
    prior rounded amounts. Computing that with a window function would shuffle every schedule row. Instead,
    since all months between the first and last are full months with only four possible lengths, the sum is
    derived by counting the months of each length.
    """
    periods = lines.selectExpr(
        "*",
        f"if({IS_SCHEDULED}, datediff(earned_to, earned_from) + 1, NULL) AS period_days",
        f"if({IS_SCHEDULED}, {trunc_to_month('earned_from')}, NULL) AS _first_month",
        "last_day(earned_from) + 1 AS _second_month",
        "month(earned_from) AS _offset",
    )
    line_months = explode_months(
        _add_monthly_amounts(periods), "_first_month", "earned_to"
    ).selectExpr(
        "*",
        "last_day(month) AS _month_end",
        "datediff(least(_month_end, earned_to), greatest(month, earned_from)) + 1 AS days",
        "months_elapsed - 1 AS _whole_months",
        f"{_count_prior_months_sql(_THIRTY_DAY_MONTHS)} AS _of_30",
        f"{_count_prior_months_sql(_FEBRUARY)} AS _februaries",
        "_whole_months - _of_30 - _februaries AS _of_31",
        "datediff(month, _second_month) - 31 * _of_31 - 30 * _of_30 - 28 * _februaries AS _of_29",
        "_februaries - _of_29 AS _of_28",
    )
    prior_full_months_sum = " + ".join(
        f"_of_{length} * _share_{length}_*" for length in _MONTH_LENGTHS
    )
    current_month_cases = " ".join(
        f"WHEN days = {length} THEN _share_{length}_*" for length in _MONTH_LENGTHS
    )
    amounts = line_months.selectExpr(
        "*",
        *both(
            f"100 * if(months_elapsed = 0, 0, _share_first_* + {prior_full_months_sum}) AS _earlier_*",
            f"""if(_month_end >= earned_to, _units_* - _earlier_*,
                100 * CASE WHEN months_elapsed = 0 THEN _share_first_* {current_month_cases} END) AS _current_*""",
            "_current_* * 0.0001 AS recognised_*",
        ),
        "(_units_gbp - _earlier_gbp - _current_gbp) * 0.0001 AS deferred_after_gbp",
        f"{calendar.period_status()} AS status",
    )
    return amounts.drop(
        *(column for column in amounts.columns if column.startswith("_"))
    )


def _add_monthly_amounts(periods: DataFrame) -> DataFrame:
    """Add each line's prorated amount, in pence, for its first month and for a full month of each length.

    Amounts are scaled to integer ten-thousandths and divided before multiplying, so 64-bit integer
    arithmetic rounds any decimal(18,4) exactly (half away from zero) without overflow.
    """
    day_counts = {"first": "datediff(_second_month, earned_from)"} | {
        length: length for length in _MONTH_LENGTHS
    }
    return periods.selectExpr(
        "*",
        "100L * period_days AS _divisor",
        *both(
            "bigint(line_amount_* * 10000) AS _units_*",
            "_units_* DIV _divisor AS _daily_*",
            "_units_* % _divisor AS _rest_*",
            "if(_units_* < 0, -50L, 50L) * period_days AS _half_*",
            *(
                f"_daily_* * {days} + (_rest_* * {days} + _half_*) DIV _divisor AS _share_{name}_*"
                for name, days in day_counts.items()
            ),
        ),
    )


def _count_prior_months_sql(months_of_year: tuple[int, ...]) -> str:
    """Return a SQL expression counting the line's prior full months that fall in ``months_of_year``."""
    prefix_counts = f"array({', '.join(str(sum(month <= cutoff for month in months_of_year)) for cutoff in range(13))})"
    end_offset = "(_offset + _whole_months)"
    return f"{end_offset} DIV 12 * {len(months_of_year)} + {prefix_counts}[{end_offset} % 12] - {prefix_counts}[_offset]"


REVENUE_RECOGNITION_SCHEDULE = Table(
    "revenue_recognition_schedule",
    spread_over_months,
    [EARNING_LINES, Calendar],
    key="invoice_line_id, month",
    columns="""invoice_line_id string, month date, customer_id string, currency string, revenue_category string,
        method string, status string, days int, recognised_local money, recognised_gbp money,
        deferred_after_gbp money""",
    checks=[
        reconciliation_check(
            EARNING_LINES,
            {
                "recognised_local": "line_amount_local",
                "recognised_gbp": "line_amount_gbp",
            },
            by="invoice_line_id",
            where=IS_SCHEDULED,
        )
    ],
)

# The recognition schedule plus line_type, which determines the revenue account at posting time.
POSTING_SCHEDULE = replace(
    REVENUE_RECOGNITION_SCHEDULE,
    name="revenue_posting_schedule",
    columns=f"{REVENUE_RECOGNITION_SCHEDULE.columns}, line_type string",
)


def list_unscheduled_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(f"NOT {IS_SCHEDULED}").selectExpr(
        "invoice_line_id",
        "invoice_id",
        "line_amount_gbp",
        "unscheduled_reason AS reason",
    )


UNSCHEDULED_LINES = Table(
    "unscheduled_invoice_lines",
    list_unscheduled_lines,
    [EARNING_LINES],
    "invoice_line_id",
)


def enrich_schedule(
    lines: DataFrame, customers: DataFrame, calendar: Calendar
) -> DataFrame:
    """Build the recognition schedule with invoice, region and account attributes.

    Customers are joined before lines are exploded into months, so the join processes fewer rows.
    """
    lines_with_region = lookup(
        lines, customers.selectExpr("customer_id", "region_id"), "customer_id"
    )
    return assign(
        spread_over_months(lines_with_region, calendar),
        orphan_customer="region_id IS NULL",
        region_id=coalesce_unassigned("region_id"),
        account_code=map_lookup(
            "revenue_category",
            {"Subscription Revenue": accounts.SUBSCRIPTION_REVENUE},
            UNASSIGNED,
        ),
        day_ratio="days / period_days",
    )


FCT_REVENUE_RECOGNITION = Table(
    "fct_revenue_recognition",
    enrich_schedule,
    [EARNING_LINES, CUSTOMERS.only("region_id"), Calendar],
    key="invoice_line_id, month",
    columns="""invoice_line_id string, month date, invoice_id string, invoice_date date, invoice_status string,
        customer_id string, region_id string, account_code string, status string, recognised_gbp money,
        day_ratio double, orphan_customer boolean, invoice_defect boolean, line_defect boolean""",
    partition_by="month",
)


def revenue_recognition_schedule(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the recognition schedule, along with the unscheduled lines and their reason codes."""
    return Warehouse(spark, source_dir, target_dir).publish(
        REVENUE_RECOGNITION_SCHEDULE, UNSCHEDULED_LINES
    )


def fct_revenue_recognition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the recognition schedule with each row's invoice, region, revenue account and upstream defect flags."""
    return Warehouse(spark, source_dir).frame(FCT_REVENUE_RECOGNITION)

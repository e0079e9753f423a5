"""Date dimension. Each fiscal year is labelled with the calendar year in which it ends."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import trunc_to_month, format_period
from tallyhouse.functions.keys import hash_key
from tallyhouse.functions.sql import between, literal, sum_columns
from tallyhouse.ledger.actuals import FCT_GL_ACTUALS
from tallyhouse.operators.frames import aggregate_by, append_constant_row
from tallyhouse.operators.joins import lookup, with_row_counts
from tallyhouse.periods import Calendar
from tallyhouse.plans.tables import Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import BUDGET_LINES, INVOICES, LEDGER, PAYMENTS

FISCAL_YEAR_START_MONTH = 4

# Maps each row count column of the calendar to its source extract and that extract's date column.
COVERAGE_SOURCES = {
    "ledger_rows": (LEDGER, "journal_date"),
    "invoice_rows": (INVOICES, "invoice_date"),
    "payment_rows": (PAYMENTS, "payment_date"),
    "budget_rows": (BUDGET_LINES, "posting_period"),
}


def _date_key_expr(date_col: str, condition: str = "true") -> str:
    """Return SQL for the yyyymmdd integer key, or -1 (unassigned) if the date is null or fails ``condition``."""
    return f"coalesce(if({condition}, year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col}), NULL), -1) AS date_key"


def add_date_attributes(
    days: DataFrame, fiscal_start_month: int = FISCAL_YEAR_START_MONTH
) -> DataFrame:
    """Derive calendar and fiscal attributes from ``date_day``. A null date becomes the unassigned member."""
    # Shift the date forward so that its calendar year and month equal the original date's fiscal year and month.
    fiscal_date_expr = f"add_months(date_day, {(13 - fiscal_start_month) % 12})"
    attributes_df = days.selectExpr(
        f"{hash_key('date_day')} AS date_hk",
        _date_key_expr("date_day"),
        "date_day",
        "string(date_day) AS date_label",
        "year(date_day) AS calendar_year",
        "quarter(date_day) AS calendar_quarter",
        "'Q' || calendar_quarter AS quarter_label",
        "month(date_day) AS calendar_month",
        "date_format(date_day, 'MMMM') AS month_name",
        "monthname(date_day) AS month_abbreviation",
        f"{format_period('date_day')} AS period",
        "coalesce(calendar_year * 100 + calendar_month, -1) AS period_sort",
        f"{trunc_to_month('date_day')} AS month_start",
        "last_day(date_day) AS month_end",
        "date_day - weekday(date_day) AS week_start",
        "week_start + 6 AS week_end",
        "day(date_day) AS day_of_month",
        "weekday(date_day) + 1 AS day_of_week",
        "date_format(date_day, 'EEEE') AS day_name",
        "dayname(date_day) AS day_abbreviation",
        f"year({fiscal_date_expr}) AS fiscal_year",
        f"quarter({fiscal_date_expr}) AS fiscal_quarter",
        f"month({fiscal_date_expr}) AS fiscal_month",
        "'FY' || fiscal_year AS fiscal_year_label",
        "'FQ' || fiscal_quarter AS fiscal_quarter_label",
        "fiscal_year_label || '-M' || lpad(string(fiscal_month), 2, '0') AS fiscal_period",
        "coalesce(fiscal_year * 100 + fiscal_month, -1) AS fiscal_period_sort",
        "day_of_week >= 6 AS is_weekend",
        "day_of_month = 1 AS is_month_start",
        "date_day = month_end AS is_month_end",
        "is_month_start AND calendar_month % 3 = 1 AS is_quarter_start",
        "is_month_end AND calendar_month % 3 = 0 AS is_quarter_end",
        "is_month_start AND calendar_month = 1 AS is_year_start",
        "is_month_end AND calendar_month = 12 AS is_year_end",
        "is_month_start AND fiscal_month = 1 AS is_fiscal_year_start",
        "is_month_end AND fiscal_month = 12 AS is_fiscal_year_end",
        "date_day IS NULL AS is_unassigned",
    )
    return attributes_df.fillna("Unassigned").fillna(False)


def list_days(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Return one row per day in the calendar's date range, plus the unassigned member."""
    day_count = (calendar.last_day - calendar.first_day).days + 1
    days = spark.range(day_count, numPartitions=1).selectExpr(
        f"{literal(calendar.first_day)} + int(id) AS date_day"
    )
    return add_date_attributes(append_constant_row(days, date_day=None))


CALENDAR_DAYS = Table(
    "calendar_days", list_days, [SparkSession, Calendar], key="date_hk"
)


def count_coverage(
    days: DataFrame, calendar: Calendar, *sources: DataFrame
) -> DataFrame:
    """Add daily row counts for each source. ``sources`` must be in ``COVERAGE_SOURCES`` order.

    Rows with a null or out-of-range date count towards the unassigned member, so each count column sums to its
    source's total row count.
    """
    date_key_dfs = {
        count_col: df.selectExpr(
            _date_key_expr(
                date_col, between(date_col, calendar.first_day, calendar.last_day)
            )
        )
        for df, (count_col, (_, date_col)) in zip(
            sources, COVERAGE_SOURCES.items(), strict=True
        )
    }
    return with_row_counts(
        days.withColumnRenamed("fiscal_period", "fiscal_label"),
        "date_key",
        **date_key_dfs,
    )


FISCAL_CALENDAR = Table(
    "fiscal_calendar",
    count_coverage,
    [
        CALENDAR_DAYS,
        Calendar,
        *(extract.only(date_col) for extract, date_col in COVERAGE_SOURCES.values()),
    ],
    key="date_key",
    columns="""date_key int, date_day date, date_hk string, month_name string, day_name string, day_of_week int,
        week_start date, is_weekend boolean, is_month_end boolean, is_quarter_end boolean, fiscal_year int,
        fiscal_quarter int, fiscal_month int, fiscal_label string, ledger_rows bigint, invoice_rows bigint,
        payment_rows bigint, budget_rows bigint""",
)


def total_fiscal_periods(ledger: DataFrame, days: DataFrame) -> DataFrame:
    """Aggregate account movements by the journal date's fiscal period, with weekend and month-end line counts.

    Lines are pre-aggregated by day before the calendar join. Lines with a null or out-of-range date are
    grouped under 'Unassigned'.
    """
    daily_df = aggregate_by(
        ledger,
        ["journal_date AS date_day", "account_code"],
        "count(*) AS line_count",
        *sum_columns("net_gbp"),
    )
    period_totals_df = aggregate_by(
        lookup(daily_df, days, "date_day"),
        [
            "coalesce(fiscal_period, 'Unassigned') AS fiscal_period",
            "fiscal_year",
            "fiscal_quarter",
            "account_code",
        ],
        *sum_columns("line_count", "net_gbp"),
        "sum(if(is_weekend, line_count, 0)) AS weekend_lines",
        "sum(if(is_month_end, line_count, 0)) AS month_end_lines",
    )
    return period_totals_df.selectExpr(
        "*",
        "sum(net_gbp) OVER (PARTITION BY account_code, fiscal_year ORDER BY fiscal_period) AS year_to_date_gbp",
    )


LEDGER_BY_FISCAL_PERIOD = Table(
    "ledger_by_fiscal_period",
    total_fiscal_periods,
    [FCT_GL_ACTUALS, CALENDAR_DAYS],
    key="fiscal_period, account_code",
    columns="""fiscal_period string, account_code string, fiscal_year int, fiscal_quarter int, line_count bigint,
        weekend_lines bigint, month_end_lines bigint, net_gbp money, year_to_date_gbp money""",
)


def fiscal_calendar(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the date dimension with daily row counts for the ledger, invoices, payments and budget."""
    return Warehouse(spark, source_dir, target_dir).publish(FISCAL_CALENDAR)


def ledger_by_fiscal_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each account's net movement per fiscal period and for the fiscal year to date."""
    return Warehouse(spark, source_dir).frame(LEDGER_BY_FISCAL_PERIOD)

"""Annual cohort retention for the customers active at the start of each year.

Monthly retention rates cannot be compounded into an annual rate, because each month's opening base includes customers
that the previous month's did not. Instead, cohort membership is fixed in December and each later month is compared
with that baseline.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import safe_divide
from tallyhouse.functions.sql import coalesce_zero, total
from tallyhouse.operators.frames import aggregate_by
from tallyhouse.plans.tables import Materialization, Table, row_rule_check
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.subscriptions.arr import MART_CUSTOMER_RETENTION

_IS_OPENING_MONTH = "year(month) < cohort_year"


def follow_members(retention: DataFrame) -> DataFrame:
    """Aggregate retained members and their ARR by cohort year, segment and month.

    A member is a (customer, segment) pair. December belongs to two cohorts, as the last month of its own year and the
    baseline for the next, so each window partition has at most 13 rows. Gross retention is capped per member, so that
    one member's expansion never offsets another's loss.
    """
    years_expr = "explode(if(month(month) = 12, array(year(month), year(month) + 1), array(year(month)))) AS cohort_year"
    member_window = "PARTITION BY customer_id, customer_segment, cohort_year"
    member_months = retention.selectExpr(
        "customer_id", "customer_segment", "month", "active_arr", years_expr
    )
    return aggregate_by(
        member_months.selectExpr(
            "*",
            f"max(if({_IS_OPENING_MONTH}, active_arr, 0)) OVER ({member_window}) AS opening",
        ),
        "cohort_year, customer_segment, month",
        "count_if(opening > 0 AND active_arr > 0) AS retained_customers",
        f"{total('active_arr', 'opening > 0')} AS closing_arr",
        f"{total('least(opening, active_arr)', 'opening > 0')} AS gross_retained_arr",
    )


COHORT_MONTHS = Table(
    "cohort_months",
    follow_members,
    [MART_CUSTOMER_RETENTION],
    key="cohort_year, customer_segment, month",
    keep=Materialization.ALWAYS,
)


def rate_cohorts(followed: DataFrame) -> DataFrame:
    """Compute retention against each cohort's baseline for every reported month, even if no members remain."""
    cohorts = followed.filter(
        f"{_IS_OPENING_MONTH} AND retained_customers > 0"
    ).selectExpr(
        "cohort_year",
        "customer_segment",
        "retained_customers AS opening_customers",
        "closing_arr AS opening_arr",
    )
    month_spine = (
        followed.filter(f"NOT {_IS_OPENING_MONTH}")
        .select("cohort_year", "month")
        .distinct()
    )
    cohort_months = cohorts.join(month_spine, "cohort_year").join(
        followed, ["cohort_year", "customer_segment", "month"], "left"
    )
    return cohort_months.selectExpr(
        *cohorts.columns,
        "month",
        *coalesce_zero("retained_customers", "closing_arr", "gross_retained_arr"),
    ).selectExpr(
        "*",
        f"{safe_divide('closing_arr', 'opening_arr')} AS nrr",
        f"{safe_divide('gross_retained_arr', 'opening_arr')} AS grr",
        f"{safe_divide('retained_customers', 'opening_customers')} AS logo_retention",
    )


COHORT_RETENTION = Table(
    "cohort_retention",
    rate_cohorts,
    [COHORT_MONTHS],
    key="month, customer_segment",
    columns="""month date, customer_segment string, opening_customers bigint, retained_customers bigint,
        opening_arr money, closing_arr money, gross_retained_arr money, nrr double, grr double,
        logo_retention double""",
    checks=[
        row_rule_check(
            "gross retention exceeds neither 1 nor net",
            "gross_retained_arr <= least(opening_arr, closing_arr)",
        ),
        row_rule_check(
            "a cohort never gains members", "retained_customers <= opening_customers"
        ),
    ],
)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue and logo retention for each year's opening cohort, by month and segment."""
    return Warehouse(spark, source_dir).frame(COHORT_RETENTION)

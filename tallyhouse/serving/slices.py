"""Small pre-aggregated tables that a dashboard reads instead of customer-level detail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.dimensions.parties import DIM_VENDOR
from tallyhouse.executive.domains import (
    LOGO_COUNT_CONDITIONS,
    RETENTION_BY_REGION,
    REVENUE_BY_REGION,
)
from tallyhouse.functions.money import safe_divide
from tallyhouse.functions.sql import case_when, is_in, total, sum_columns
from tallyhouse.operators.frames import assign, aggregate_by
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import top
from tallyhouse.payables.ageing import FCT_AP_AGEING_SNAPSHOT, summarise_ageing
from tallyhouse.periods import Calendar
from tallyhouse.plans.tables import Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.receivables.collections import MART_CUSTOMER_COLLECTIONS
from tallyhouse.revenue.deferred import DEFERRED_BY_MONTH
from tallyhouse.sources.extracts import CUSTOMERS
from tallyhouse.subscriptions.arr import (
    GROSS_RETENTION,
    MART_ARR_MOVEMENT,
    NET_RETENTION,
)
from tallyhouse.subscriptions.events import TOTAL_ARR_GAIN, LOST

# Product IDs by family. Unlisted IDs map to 'Other'.
PRODUCT_FAMILIES = {
    "Core": ("100", "101", "102"),
    "Analytics": ("103", "104", "105"),
    "AI": ("106", "107", "108"),
    "Professional Services": ("109", "110", "111"),
    "Legacy": ("112",),
}


def rank_debtors(
    collections: DataFrame, customers: DataFrame, calendar: Calendar, count: int = 25
) -> DataFrame:
    """Return the top customers by open balance in the reporting year's latest billed month.

    Names come from the customer master, falling back to the customer ID.
    """
    year_collections = collections.filter(calendar.in_year())
    latest_billed_month = (
        year_collections.filter("billed_gbp > 0").selectExpr("max(month)").scalar()
    )
    debtors = year_collections.filter("open_exposure_gbp > 0").filter(
        F.col("month") == latest_billed_month
    )
    top_debtors = top(debtors, count, F.desc("open_exposure_gbp"), "customer_id")
    return assign(
        top_debtors.join(
            customers.select("customer_id", "customer_name", "customer_segment"),
            "customer_id",
            "left",
        ),
        customer_name="coalesce(customer_name, customer_id)",
        customer_segment="coalesce(customer_segment, 'Unknown')",
    )


SLICE_TOP_AR_CUSTOMERS = Table(
    "slice_top_ar_customers",
    rank_debtors,
    [
        MART_CUSTOMER_COLLECTIONS,
        CUSTOMERS.only("customer_name, customer_segment"),
        Calendar,
    ],
    key="customer_id",
    columns="""customer_id string, position int, month date, customer_name string, customer_segment string,
        region_id string, billed_gbp money, allocated_gbp money, open_exposure_gbp money, overdue_count bigint,
        collection_status string""",
)


def total_cash_conversion(collections: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate collections by month, region and customer segment.

    The collection rate is a ratio of group totals, not an average of per-customer rates.
    """
    return aggregate_by(
        lookup(
            collections,
            customers.select("customer_id", "customer_segment"),
            "customer_id",
        ),
        [
            "month",
            "region_id",
            "coalesce(customer_segment, 'Unknown') AS customer_segment",
        ],
        "count(*) AS customer_count",
        *sum_columns("invoice_count", "overdue_count", "defective_count"),
        *sum_columns(
            "billed_gbp", "allocated_gbp", "over_applied_gbp", "open_exposure_gbp"
        ),
    ).selectExpr(
        "*", f"{safe_divide('allocated_gbp', 'billed_gbp')} AS collection_rate"
    )


SLICE_CASH_CONVERSION = Table(
    "slice_cash_conversion",
    total_cash_conversion,
    [MART_CUSTOMER_COLLECTIONS, CUSTOMERS.only("customer_segment")],
    key="month, region_id, customer_segment",
    columns="""month date, region_id string, customer_segment string, customer_count bigint, invoice_count bigint,
        overdue_count bigint, defective_count bigint, billed_gbp money, allocated_gbp money, over_applied_gbp money,
        open_exposure_gbp money, collection_rate double""",
)


def total_product_families(waterfall: DataFrame) -> DataFrame:
    """Aggregate ARR movements by month, product family and customer segment.

    Gains and losses are both positive amounts. Renewals and unexplained changes count only towards ``net_arr``.
    """
    family_expr = case_when(
        {name: is_in("product_id", ids) for name, ids in PRODUCT_FAMILIES.items()},
        "Other",
    )
    return aggregate_by(
        waterfall,
        ["month", f"{family_expr} AS product_family", "customer_segment"],
        *sum_columns("active_count", "active_arr", "ending_arr", "net_arr"),
        f"{total(TOTAL_ARR_GAIN)} AS gain_arr",
        f"{total(LOST)} AS loss_arr",
        "count_if(has_control_issue) AS exception_count",
    )


SLICE_ARR_BY_PRODUCT_SEGMENT = Table(
    "slice_arr_by_product_segment",
    total_product_families,
    [MART_ARR_MOVEMENT],
    key="month, product_family, customer_segment",
    columns="""month date, product_family string, customer_segment string, active_count bigint, active_arr money,
        ending_arr money, gain_arr money, loss_arr money, net_arr money, exception_count bigint""",
)


# Revenue and logo retention rate expressions, computed from summed amounts and counts at any grain.
RETENTION_RATES = (
    f"{GROSS_RETENTION} AS grr",
    f"{NET_RETENTION} AS nrr",
    f"{safe_divide('retained_customers', 'beginning_customers')} AS logo_retention",
    f"{safe_divide('churned_customers', 'beginning_customers')} AS logo_churn",
)


def pool_retention(retention: DataFrame) -> DataFrame:
    measures = sum_columns(
        "beginning_arr",
        "gross_retained_arr",
        "net_retained_arr",
        *LOGO_COUNT_CONDITIONS,
    )
    return aggregate_by(retention, "month, customer_segment", *measures).selectExpr(
        "*", *RETENTION_RATES
    )


SLICE_RETENTION_BY_SEGMENT = Table(
    "slice_retention_by_segment",
    pool_retention,
    [RETENTION_BY_REGION],
    key="month, customer_segment",
    columns="""month date, customer_segment string, beginning_arr money, gross_retained_arr money,
        net_retained_arr money, beginning_customers bigint, retained_customers bigint, churned_customers bigint,
        paused_customers bigint, new_customers bigint, grr double, nrr double, logo_retention double,
        logo_churn double""",
)


def total_revenue_quality(
    revenue: DataFrame, deferred: DataFrame, calendar: Calendar
) -> DataFrame:
    """Aggregate revenue by month and join the deferred revenue balance.

    The deferred balance changes each month by billed less recognised revenue.
    """
    monthly_revenue = aggregate_by(
        revenue,
        "month",
        *sum_columns(
            "billed_gbp",
            "recognised_actual_gbp",
            "recognised_scheduled_gbp",
            "leakage_gbp",
        ),
        *sum_columns("backlog_count", "exception_count"),
    )
    return assign(
        monthly_revenue.join(deferred, "month", "left"),
        deferred_gbp="coalesce(deferred_gbp, 0)",
        period_status=calendar.period_status(),
    )


SLICE_REVENUE_QUALITY = Table(
    "slice_revenue_quality",
    total_revenue_quality,
    [REVENUE_BY_REGION, DEFERRED_BY_MONTH, Calendar],
    key="month",
    columns="""month date, period_status string, billed_gbp money, recognised_actual_gbp money,
        recognised_scheduled_gbp money, leakage_gbp money, deferred_gbp money, backlog_count bigint,
        exception_count bigint""",
)


def rank_creditors(ageing: DataFrame, vendors: DataFrame, count: int = 10) -> DataFrame:
    """Return the top vendors with a positive net AP balance, ranked by overdue amount and then open amount."""
    creditors = summarise_ageing(ageing, "vendor_id").filter("open_ap_gbp > 0")
    with_vendor_names = creditors.join(
        vendors.select("vendor_id", "vendor_name"), "vendor_id", "left"
    )
    top_creditors = top(
        with_vendor_names,
        count,
        F.desc("overdue_ap_gbp"),
        F.desc("open_ap_gbp"),
        "vendor_id",
    )
    return top_creditors.selectExpr("*", "days_91_plus_gbp > 0 AS is_critical")


TOP_OVERDUE_VENDORS = Table(
    "top_overdue_vendors",
    rank_creditors,
    [FCT_AP_AGEING_SNAPSHOT, DIM_VENDOR],
    key="vendor_id",
    columns="""vendor_id string, position int, vendor_name string, open_ap_gbp money, overdue_ap_gbp money,
        current_gbp money, days_1_30_gbp money, days_31_60_gbp money, days_61_90_gbp money, days_91_plus_gbp money,
        unknown_gbp money, max_days_past_due int, is_critical boolean""",
)

SLICES = (
    SLICE_TOP_AR_CUSTOMERS,
    SLICE_CASH_CONVERSION,
    SLICE_ARR_BY_PRODUCT_SEGMENT,
    SLICE_RETENTION_BY_SEGMENT,
    SLICE_REVENUE_QUALITY,
)


def slice_top_ar_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 25 customers by open receivables from the year's latest billed month."""
    return Warehouse(spark, source_dir).frame(SLICE_TOP_AR_CUSTOMERS)


def slice_cash_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return billing, collections and open receivables by month, region and customer segment."""
    return Warehouse(spark, source_dir).frame(SLICE_CASH_CONVERSION)


def slice_arr_by_product_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return ARR balance, gains and losses by month, product family and customer segment."""
    return Warehouse(spark, source_dir).frame(SLICE_ARR_BY_PRODUCT_SEGMENT)


def slice_retention_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue retention and customer retention by month and segment."""
    return Warehouse(spark, source_dir).frame(SLICE_RETENTION_BY_SEGMENT)


def slice_revenue_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly billed, recognised, scheduled and deferred revenue, with leakage and backlog."""
    return Warehouse(spark, source_dir).frame(SLICE_REVENUE_QUALITY)


def top_overdue_vendors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten vendors owed the most overdue money, each with its ageing profile."""
    return Warehouse(spark, source_dir).frame(TOP_OVERDUE_VENDORS)

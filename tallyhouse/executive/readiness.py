"""Monthly control exception counts and readiness checks for the financial model's actuals feed."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.executive import domains
from tallyhouse.functions.sql import (
    case_when,
    concat_distinct,
    literal,
    total,
    sum_columns,
)
from tallyhouse.operators.frames import constant_rows, stack, aggregate_by, unpivot
from tallyhouse.periods import Calendar
from tallyhouse.plans.tables import Materialization, Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.revenue.deferred import DEFERRED_BY_MONTH
from tallyhouse.sources.masters import CONTROL_RULES
from tallyhouse.subscriptions.arr import NET_RETENTION

# Maps each domain summary to its control keys and their exception count columns.
CONTROL_SOURCES = {
    domains.PLAN_BY_UNIT: {"financial_performance_defects": "exception_count"},
    domains.COLLECTIONS_BY_REGION: {
        "o2c_over_applied_cash": "over_applied_count",
        "o2c_collection_defects": "defective_count",
    },
    domains.REVENUE_BY_REGION: {"revenue_governance_exceptions": "exception_count"},
    domains.DEFERRED_EXCEPTIONS: {
        "deferred_revenue_control_exceptions": "exception_count"
    },
    domains.PAYABLES_BY_MONTH: {"ap_control_exceptions": "exception_count"},
    domains.WORKFORCE_BY_UNIT: {"workforce_control_issues": "exception_count"},
    domains.ARR_BY_REGION: {"saas_arr_control_issues": "exception_count"},
    domains.RETENTION_BY_REGION: {"saas_retention_control_issues": "exception_count"},
}

# SQL expression that extracts the owning finance domain from the control key's prefix.
CONTROL_DOMAIN_EXPR = "substring_index(control_key, '_', 1)"

BLOCKING = "Model Blocking"
ACCEPTED = "Accepted Limitation"

# Default policy: controls that block a month, and controls whose exceptions are accepted as known limitations.
BLOCKING_CONTROLS = (
    "financial_performance_defects",
    "deferred_revenue_control_exceptions",
)
ACCEPTED_CONTROLS = (
    "ap_control_exceptions",
    "workforce_control_issues",
    "saas_arr_control_issues",
    "saas_retention_control_issues",
)

# Maps each domain summary to the measures it supplies to the financial model.
FEED_SOURCES = {
    domains.REVENUE_BY_REGION: ["recognised_actual_gbp"],
    domains.COLLECTIONS_BY_REGION: ["billed_gbp", "allocated_gbp", "open_exposure_gbp"],
    DEFERRED_BY_MONTH: ["deferred_gbp"],
    domains.PAYABLES_BY_MONTH: ["spend_gbp", "paid_gbp", "open_ap_gbp"],
    domains.WORKFORCE_BY_UNIT: ["payroll_gbp", "headcount"],
    domains.ARR_BY_REGION: ["active_arr"],
    domains.PLAN_BY_UNIT: ["actual_revenue", "actual_expense"],
    domains.RETENTION_BY_REGION: ["net_retained_arr", "beginning_arr"],
}


def count_exceptions(*summaries: DataFrame) -> DataFrame:
    """Count exceptions by month and control. ``summaries`` must follow the order of ``CONTROL_SOURCES``."""
    unpivoted_dfs = (
        df.selectExpr("month", unpivot("control_key", "exception_count", count_columns))
        for df, count_columns in zip(summaries, CONTROL_SOURCES.values(), strict=True)
    )
    return aggregate_by(
        stack(*unpivoted_dfs), "month, control_key", *sum_columns("exception_count")
    )


CONTROL_HISTORY = Table(
    "control_history",
    count_exceptions,
    [
        domains.project_summary(summary, count_columns.values())
        for summary, count_columns in CONTROL_SOURCES.items()
    ],
    key="month, control_key",
    columns="month date, control_key string, exception_count bigint",
    keep=Materialization.IF_SHARED,
)


def list_default_rules(spark: SparkSession) -> DataFrame:
    control_keys = [
        key for count_columns in CONTROL_SOURCES.values() for key in count_columns
    ]
    return constant_rows(
        spark,
        "control_key string, is_blocking boolean, is_accepted boolean",
        [
            (key, key in BLOCKING_CONTROLS, key in ACCEPTED_CONTROLS)
            for key in control_keys
        ],
    ).selectExpr("*", "if(is_blocking, 'High', 'Medium') AS severity")


DEFAULT_RULES = Table(
    "default_control_rules",
    list_default_rules,
    [SparkSession],
    stands_in_for=CONTROL_RULES,
)


def decide_treatments(rules: DataFrame) -> DataFrame:
    """Derive each control's treatment from its flags, falling back to its severity."""
    treatment_conditions = {
        BLOCKING: "is_blocking",
        ACCEPTED: "is_accepted",
        "Usable with review": "severity IN ('High', 'Medium')",
    }
    return rules.selectExpr(
        "*", f"{case_when(treatment_conditions, 'Monitor')} AS treatment"
    )


CONTROL_POLICY = Table(
    "control_policy",
    decide_treatments,
    [DEFAULT_RULES],
    key="control_key",
    columns="control_key string, severity string, treatment string",
)


def judge_readiness(history: DataFrame, policy: DataFrame) -> DataFrame:
    """Derive each month's readiness status from its most severe exception.

    Exceptions that are neither blocking nor accepted require review.
    """
    is_blocking = f"treatment <=> {literal(BLOCKING)}"
    is_accepted = f"treatment <=> {literal(ACCEPTED)}"
    needs_review = f"NOT ({is_blocking} OR {is_accepted})"

    def concat_failed_controls(condition: str) -> str:
        return concat_distinct(
            f"if({condition} AND exception_count > 0, control_key, NULL)", "; "
        )

    status_conditions = {
        "Blocked": "blocking_count > 0",
        "Usable with review": "review_count > 0",
        "Accepted limitation": "accepted_count > 0",
    }
    return aggregate_by(
        history.join(policy, "control_key", "left"),
        "month",
        f"{total('exception_count', is_blocking)} AS blocking_count",
        f"{total('exception_count', is_accepted)} AS accepted_count",
        f"{total('exception_count', needs_review)} AS review_count",
        f"{concat_failed_controls(is_blocking)} AS blocking_controls",
        f"{concat_failed_controls(needs_review)} AS review_controls",
    ).selectExpr("*", f"{case_when(status_conditions, 'Ready')} AS readiness_status")


MODEL_READINESS = Table(
    "model_readiness",
    judge_readiness,
    [CONTROL_HISTORY, CONTROL_POLICY],
    key="month",
    columns="""month date, blocking_count bigint, accepted_count bigint, review_count bigint,
        blocking_controls string, review_controls string, readiness_status string""",
)


def build_actuals_feed(
    readiness: DataFrame, calendar: Calendar, *summaries: DataFrame
) -> DataFrame:
    """Build the monthly actuals feed, flagging past, unblocked months whose core measures are all positive as usable.

    ``summaries`` must follow the order of ``FEED_SOURCES``.
    """
    measure_dfs = [
        df.selectExpr("month", *names)
        for df, names in zip(summaries, FEED_SOURCES.values(), strict=True)
    ]
    monthly_df = aggregate_by(
        stack(readiness.selectExpr("month", "readiness_status"), *measure_dfs),
        "month",
        "max(readiness_status) AS readiness_status",
        *sum_columns(*(name for names in FEED_SOURCES.values() for name in names)),
    )
    return monthly_df.filter("readiness_status IS NOT NULL").selectExpr(
        "*",
        f"{calendar.period_status()} AS period_status",
        "actual_revenue - actual_expense AS operating_profit_gbp",
        f"{NET_RETENTION} AS nrr",
        """period_status = 'Actual' AND readiness_status <> 'Blocked'
            AND least(recognised_actual_gbp, billed_gbp, allocated_gbp, actual_revenue, actual_expense) > 0
            AS use_as_actuals""",
    )


MART_MODEL_ACTUALS_FEED = Table(
    "mart_model_actuals_feed",
    build_actuals_feed,
    [
        MODEL_READINESS,
        Calendar,
        *(
            domains.project_summary(summary, names)
            for summary, names in FEED_SOURCES.items()
        ),
    ],
    key="month",
    columns="""month date, period_status string, readiness_status string, recognised_actual_gbp money,
        billed_gbp money, allocated_gbp money, open_exposure_gbp money, deferred_gbp money, spend_gbp money,
        paid_gbp money, open_ap_gbp money, payroll_gbp money, headcount bigint, active_arr money,
        actual_revenue money, actual_expense money, operating_profit_gbp money, nrr double, use_as_actuals boolean""",
)


def control_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return exception counts by month and control."""
    return Warehouse(spark, source_dir).frame(CONTROL_HISTORY)


def model_readiness(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the control policy and each month's readiness status."""
    return Warehouse(spark, source_dir, target_dir).publish(
        MODEL_READINESS, CONTROL_POLICY
    )


def mart_model_actuals_feed(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish one row of governed company actuals per month, flagging the months that are safe to use."""
    return Warehouse(spark, source_dir, target_dir).publish(MART_MODEL_ACTUALS_FEED)

"""Reconcile the revenue recognition schedule against billed lines and the ledger."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import trunc_to_month
from tallyhouse.functions.money import beyond, both, round_money
from tallyhouse.functions.sql import holds, literal, sum_columns
from tallyhouse.operators.frames import stack, aggregate_by
from tallyhouse.periods import Calendar
from tallyhouse.plans.tables import Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.revenue.deferred import (
    DEFERRED_REVENUE_LOCAL_CONTROL,
    MART_DEFERRED_REVENUE_CONTROL,
)
from tallyhouse.revenue.recognition import EARNING_LINES, REVENUE_RECOGNITION_SCHEDULE

_DEFERRED_VARIANCES = both("rollforward_variance_*", "continuity_variance_*")

# SQL predicate: true when the ledger's deferred balance does not roll forward, in GBP or local currency.
HAS_DEFERRED_BREAK = " OR ".join(map(beyond, _DEFERRED_VARIANCES))


def find_line_variances(lines: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return each scheduled line's total recognised revenue minus its billed amount, in its invoice month."""
    recognised_totals = aggregate_by(
        schedule, "invoice_line_id", *sum_columns("recognised_gbp")
    )
    return lines.join(recognised_totals, "invoice_line_id").selectExpr(
        "invoice_line_id",
        f"{trunc_to_month('invoice_date')} AS month",
        "currency",
        f"{round_money('recognised_gbp - line_amount_gbp')} AS recognition_variance_gbp",
    )


def assure_revenue(
    lines: DataFrame,
    schedule: DataFrame,
    in_pounds: DataFrame,
    in_local: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Reconcile the schedule to the lines and the ledger, and check the ledger rollforward, per month and currency.

    Variances are checked per line before aggregation, so offsetting errors are still detected. The ledger has no
    data after the extract month, so the tie-out variance is null for later months.
    """

    def select_ledger_columns(control: DataFrame, suffix: str) -> DataFrame:
        variance_exprs = (
            f"{name} AS {name}_{suffix}"
            for name in ("rollforward_variance", "continuity_variance")
        )
        return control.selectExpr(
            "month",
            "currency",
            f"recognised_{suffix} AS ledger_{suffix}",
            *variance_exprs,
        )

    line_variances = find_line_variances(lines, schedule)
    scheduled_revenue = schedule.selectExpr(
        "month", "currency", *both("recognised_* AS schedule_*")
    )
    monthly_totals = aggregate_by(
        stack(
            line_variances,
            scheduled_revenue,
            select_ledger_columns(in_pounds, "gbp"),
            select_ledger_columns(in_local, "local"),
        ),
        "month, currency",
        "count(recognition_variance_gbp) AS scheduled_lines",
        f"count_if({beyond('recognition_variance_gbp')}) AS variance_lines",
        *sum_columns(
            "recognition_variance_gbp",
            *both("schedule_*", "ledger_*"),
            *_DEFERRED_VARIANCES,
        ),
    )
    tieout_variance = f"if(month <= {literal(calendar.current_month)}, {round_money('schedule_* - ledger_*')}, NULL)"
    has_tieout_break = holds(" OR ".join(both(beyond("tieout_variance_*"))))
    return monthly_totals.selectExpr(
        "*",
        *both(f"{tieout_variance} AS tieout_variance_*"),
        f"variance_lines > 0 OR {HAS_DEFERRED_BREAK} OR {has_tieout_break} AS has_exception",
    )


REVENUE_ASSURANCE = Table(
    "revenue_assurance",
    assure_revenue,
    [
        EARNING_LINES,
        REVENUE_RECOGNITION_SCHEDULE,
        MART_DEFERRED_REVENUE_CONTROL,
        DEFERRED_REVENUE_LOCAL_CONTROL,
        Calendar,
    ],
    key="month, currency",
    columns="""month date, currency string, scheduled_lines bigint, variance_lines bigint,
        recognition_variance_gbp money, schedule_local money, schedule_gbp money, ledger_local money, ledger_gbp money,
        tieout_variance_local money, tieout_variance_gbp money, rollforward_variance_local money,
        rollforward_variance_gbp money, continuity_variance_local money, continuity_variance_gbp money,
        has_exception boolean""",
)


def revenue_assurance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return scheduled revenue per month and currency, reconciled against billed lines and the ledger."""
    return Warehouse(spark, source_dir).frame(REVENUE_ASSURANCE)

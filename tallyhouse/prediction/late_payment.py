"""Predict which new invoices will be paid late.

The model is trained on invoices whose outcome was known before the reporting year began, and is
back-tested on that year's invoices whose grace period has expired.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import month_diff
from tallyhouse.functions.money import PENNY
from tallyhouse.functions.sql import literal, total
from tallyhouse.operators.frames import aggregate_by
from tallyhouse.operators.joins import lookup
from tallyhouse.periods import Calendar
from tallyhouse.plans.tables import Materialization, Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.prediction.logistic import back_test, fit_logistic
from tallyhouse.sources.extracts import ALLOCATIONS, CUSTOMERS, INVOICES

GRACE_DAYS = 7

FEATURES = {
    "late_odds_so_far": "ln((late_before + 1) / (judged_before - late_before + 1.5))",
    "invoices_so_far": "log1p(judged_before)",
    "is_new_customer": "judged_before IS NULL",
    "has_no_credit_period": "due_date <= invoice_date",
    "invoice_size": "round(ln(total_gbp))",
    "is_small_business": "customer_segment = 'SMB'",
}


def judge_invoices(
    invoices: DataFrame, allocations: DataFrame, calendar: Calendar
) -> DataFrame:
    """Label each valid invoice past its grace period as late if it was not fully paid by the end of that period."""
    eligible_invoices = invoices.selectExpr(
        "*", f"due_date + {GRACE_DAYS} AS deadline"
    ).filter(
        f"""NOT is_defect_flag AND total_gbp > 0 AND deadline <= {literal(calendar.extract_date)}
        AND invoice_date <= {literal(calendar.year_end)}"""
    )
    # Pre-aggregate to one row per invoice and day to limit join skew from invoices with many allocations.
    daily_allocations = aggregate_by(
        allocations,
        "invoice_id, allocation_date",
        "sum(allocated_amount_gbp) AS amount",
    )
    return aggregate_by(
        eligible_invoices.join(daily_allocations, "invoice_id", "left"),
        "invoice_id, customer_id, invoice_date, due_date, deadline, total_gbp",
        f"total_gbp - {total('amount', 'allocation_date <= deadline')} > {PENNY} AS paid_late",
    )


LABELLED_INVOICES = Table(
    "judged_invoices",
    judge_invoices,
    [
        INVOICES.only("customer_id, invoice_date, due_date, total_gbp, is_defect_flag"),
        ALLOCATIONS.only("invoice_id, allocation_date, allocated_amount_gbp"),
        Calendar,
    ],
    key="invoice_id",
    keep=Materialization.ALWAYS,
)


def add_payment_records(
    judged: DataFrame, customers: DataFrame, calendar: Calendar
) -> DataFrame:
    """Join each invoice to its customer's payment history as of the start of the invoice's half-year.

    ``half`` is the offset in half-years from the cut-off. It is negative before the cut-off and 0 for the whole
    reporting year, so outcomes from that year cannot leak into the payment history.
    """

    def half_year_offset(date_expr: str) -> str:
        return f"int(floor({month_diff(literal(calendar.year_start), date_expr)} / 6))"

    min_offset = f"-int({literal(calendar.training_half_years)})"
    outcome_counts = aggregate_by(
        judged,
        [
            "customer_id",
            f"greatest({half_year_offset('greatest(deadline, invoice_date)')} + 1, {min_offset}) AS known_from",
        ],
        "count(*) AS judged",
        "count_if(paid_late) AS late",
    )
    payment_history = aggregate_by(
        outcome_counts.filter("known_from <= 0").selectExpr(
            "*", "explode(sequence(known_from, 0)) AS half"
        ),
        "customer_id, half",
        "sum(judged) AS judged_before",
        "sum(late) AS late_before",
    )
    invoices = judged.selectExpr(
        "*", f"least({half_year_offset('invoice_date')}, 0) AS half"
    )
    invoices_in_window = invoices.filter(f"half >= coalesce({min_offset}, half)")
    return lookup(
        lookup(invoices_in_window, payment_history, "customer_id, half"),
        customers,
        "customer_id",
    )


INVOICE_OBSERVATIONS = Table(
    "invoice_observations",
    add_payment_records,
    [LABELLED_INVOICES, CUSTOMERS.only("customer_segment"), Calendar],
    key="invoice_id",
)


def score_late_payment(observations: DataFrame, calendar: Calendar) -> DataFrame:
    """Train on invoices whose outcome was known before the cut-off, and score those issued on or after it."""
    known_before_cutoff = f"half < 0 AND deadline < {literal(calendar.year_start)}"
    model = fit_logistic(
        observations.filter(known_before_cutoff), FEATURES, "paid_late"
    )
    return observations.filter("half = 0").selectExpr(
        "*", f"{model.probability} AS late_probability"
    )


LATE_PAYMENT_RISK = Table(
    "late_payment_model",
    score_late_payment,
    [INVOICE_OBSERVATIONS, Calendar],
    key="invoice_id",
    columns="""invoice_id string, customer_id string, total_gbp decimal(18,4), paid_late boolean,
        late_probability double""",
)


def back_test_lateness(scored: DataFrame) -> DataFrame:
    return back_test(scored, "late_probability", "paid_late")


LATE_PAYMENT_BACK_TEST = Table(
    "late_payment_back_test", back_test_lateness, [LATE_PAYMENT_RISK]
)


def late_payment_model(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    training_half_years: int | None = None,
) -> DataFrame:
    """Publish each recent invoice's late-payment probability and actual outcome, plus the back-test metrics.

    The model is trained on all history, or on the last ``training_half_years`` before the reporting year if given.
    """
    calendar = Calendar(training_half_years=training_half_years)
    return Warehouse(spark, source_dir, target_dir, calendar).publish(
        LATE_PAYMENT_RISK, LATE_PAYMENT_BACK_TEST
    )

"""Predict which active subscriptions will churn in the next six months.

The model is back-tested on the last six complete months: it is trained on data available before
that period, and its predicted probabilities are compared with the actual outcomes.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import month_diff
from tallyhouse.functions.sql import holds, literal, total
from tallyhouse.operators.frames import aggregate_by
from tallyhouse.periods import Calendar
from tallyhouse.plans.tables import Materialization, Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.prediction.logistic import back_test, fit_logistic
from tallyhouse.sources.extracts import SUBSCRIPTIONS
from tallyhouse.subscriptions.states import (
    FCT_SUBSCRIPTION_MONTHLY_STATES,
    STATE_CHANGES,
)

HORIZON_MONTHS = 6

FEATURES = {
    "renews_automatically": "auto_renew_flag",
    "is_small_business": "customer_segment = 'SMB'",
    "is_large_account": "customer_segment IN ('Enterprise', 'Strategic')",
    "is_billed_monthly": "billing_frequency = 'Monthly'",
    "has_no_contract": "auto_renew_flag IS NULL",
    "has_contracted": "contractions > 0",
    "contractions": "log1p(contractions)",
    "recent_contractions": "recent_contractions",
    "expansions": "log1p(expansions)",
    "recent_expansions": "recent_expansions",
    "tenure": "log1p(tenure_months)",
}


def _cutoff(calendar: Calendar, horizons_back: str = "0") -> str:
    return f"add_months({literal(calendar.current_month)}, -{HORIZON_MONTHS} * ({horizons_back} + 1))"


def observe_subscriptions(
    event_months: DataFrame, subscriptions: DataFrame, calendar: Calendar
) -> DataFrame:
    """Build point-in-time features and a churn label for each active subscription at the latest and earlier cut-offs."""
    max_horizons_back = f"greatest(int(ceil({month_diff('month', _cutoff(calendar))} / {HORIZON_MONTHS})), 0)"
    capped_horizons_back = (
        f"least({max_horizons_back}, {literal(calendar.training_half_years)})"
    )
    events_by_cutoff = event_months.selectExpr(
        "*", f"explode(sequence(0, {capped_horizons_back})) AS horizons_back"
    ).selectExpr(
        "*", f"{month_diff('month', _cutoff(calendar, 'horizons_back'))} AS age"
    )
    is_before_cutoff = "age > 0"
    is_recent = f"age BETWEEN 1 AND {HORIZON_MONTHS}"
    observations = aggregate_by(
        events_by_cutoff.filter(f"age > -{HORIZON_MONTHS}"),
        "subscription_id, horizons_back",
        "max(age) AS tenure_months",
        f"count_if({is_before_cutoff} AND (churns OR pauses)) = 0 AND {total('net_arr', is_before_cutoff)} > 0 AS was_active",
        f"count_if({is_before_cutoff} AND contraction_arr > 0) AS contractions",
        f"count_if({is_recent} AND contraction_arr > 0) AS recent_contractions",
        f"count_if({is_before_cutoff} AND expansion_arr > 0) AS expansions",
        f"count_if({is_recent} AND expansion_arr > 0) AS recent_expansions",
        f"bool_or(NOT {is_before_cutoff} AND churns) AS churned",
    )
    return observations.filter("was_active").join(
        subscriptions, "subscription_id", "left"
    )


CHURN_OBSERVATIONS = Table(
    "churn_observations",
    observe_subscriptions,
    [
        STATE_CHANGES,
        SUBSCRIPTIONS.only("auto_renew_flag, customer_segment, billing_frequency"),
        Calendar,
    ],
    key="subscription_id, horizons_back",
    keep=Materialization.ALWAYS,
)


def score_churn_risk(
    observations: DataFrame, states: DataFrame, calendar: Calendar
) -> DataFrame:
    """Train on the earlier horizons and score the subscriptions active at the cut-off.

    Every training horizon ends before the cut-off, so later events cannot leak into the model.
    """
    model = fit_logistic(observations.filter("horizons_back > 0"), FEATURES, "churned")
    active_states = states.filter(
        f"is_active AND month = add_months({_cutoff(calendar)}, -1)"
    )
    test_df = active_states.select("subscription_id", "active_arr").join(
        observations.filter("horizons_back = 0"), "subscription_id", "left"
    )
    return test_df.selectExpr(
        "subscription_id",
        "active_arr",
        f"{holds('churned')} AS churned",
        f"{model.probability} AS churn_probability",
    )


CHURN_RISK = Table(
    "churn_risk_model",
    score_churn_risk,
    [CHURN_OBSERVATIONS, FCT_SUBSCRIPTION_MONTHLY_STATES, Calendar],
    key="subscription_id",
    columns="subscription_id string, active_arr money, churned boolean, churn_probability double",
)


def back_test_churn(scored: DataFrame) -> DataFrame:
    return back_test(scored, "churn_probability", "churned")


CHURN_BACK_TEST = Table("churn_risk_back_test", back_test_churn, [CHURN_RISK])


def churn_risk_model(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    training_half_years: int | None = None,
) -> DataFrame:
    """Publish each active subscription's churn probability and actual outcome, plus the back-test metrics.

    The model is trained on all history, or on the last ``training_half_years`` before the cut-off if given.
    """
    calendar = Calendar(training_half_years=training_half_years)
    return Warehouse(spark, source_dir, target_dir, calendar).publish(
        CHURN_RISK, CHURN_BACK_TEST
    )

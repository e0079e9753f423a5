"""Monthly consistency assertions across events, states, the recognition schedule, the rollforward and the marts.

A check returns only failing rows. An assertion also counts the records that passed, so a month with nothing
to compare cannot be mistaken for one in which everything reconciled.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.executive.command_center import (
    IS_COMPANY_SCOPE,
    MART_EXECUTIVE_COMMAND_CENTER,
)
from tallyhouse.functions.dates import trunc_to_month, format_period_or_undated
from tallyhouse.functions.money import PENNY, both, round_money, verdict
from tallyhouse.functions.sql import literal, total
from tallyhouse.operators.frames import stack, aggregate_by
from tallyhouse.operators.matching import compare_totals_by_key
from tallyhouse.plans.tables import Materialization, Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.receivables.collections import MART_CUSTOMER_COLLECTIONS
from tallyhouse.revenue.deferred import DEFERRED_REVENUE_ROLLFORWARD
from tallyhouse.revenue.recognition import REVENUE_RECOGNITION_SCHEDULE
from tallyhouse.subscriptions.arr import MART_ARR_MOVEMENT, MART_CUSTOMER_RETENTION
from tallyhouse.subscriptions.events import FCT_SUBSCRIPTION_EVENTS, MOVEMENT_COLUMNS
from tallyhouse.subscriptions.states import FCT_SUBSCRIPTION_MONTHLY_STATES

_STATE = "subscription_id, month"


class Assertion(NamedTuple):
    """A cross-table assertion.

    ``compare`` takes the ``tables`` and returns one row per compared record, with ``month`` and ``fails`` columns.
    """

    name: str
    compare: Callable[..., DataFrame]
    tables: Sequence[Table]

    def outcomes(self) -> Table:
        """Return a table of failing records with JSON ``evidence``, plus one row per period counting passes in ``units``."""

        def summarise_results(*dfs: DataFrame) -> DataFrame:
            comparison_df = self.compare(*dfs)
            evidence_cols = ", ".join(
                name for name in comparison_df.columns if name != "fails"
            )
            evidence_expr = f"if(fails, to_json(struct({evidence_cols}), map('ignoreNullFields', 'false')), NULL) AS evidence"
            counts_df = aggregate_by(
                comparison_df,
                [f"{format_period_or_undated('month')} AS period", evidence_expr],
                "count(*) AS units",
            )
            return counts_df.selectExpr(f"{literal(self.name)} AS assertion", "*")

        return Table(
            f"outcomes_of_{self.name}",
            summarise_results,
            self.tables,
            keep=Materialization.ALWAYS,
        )


def _identity_mapping(*columns: str) -> dict[str, str]:
    return dict(zip(columns, columns))


def _with_event_month(events: DataFrame) -> DataFrame:
    return events.selectExpr("*", f"{trunc_to_month('event_date')} AS month")


def compare_movements(states: DataFrame, events: DataFrame) -> DataFrame:
    """Compare states with events for each subscription month that has movements on either side.

    Events without a date or subscription ID match no state, so they fail.
    """
    amounts = {"event_count": "1"} | _identity_mapping(*MOVEMENT_COLUMNS, "net_arr")
    states_with_movement = states.filter(
        " OR ".join(f"{name} <> 0" for name in amounts)
    )
    return compare_totals_by_key(
        states_with_movement, _with_event_month(events), amounts, _STATE
    )


def compare_mrr(states: DataFrame, events: DataFrame) -> DataFrame:
    """Compare each state's ending MRR with the previous month's MRR plus the net change from its events."""
    opening_mrr = states.selectExpr(
        "subscription_id", "add_months(month, 1) AS month", "ending_mrr AS mrr"
    )
    mrr_changes = _with_event_month(events).selectExpr(
        "subscription_id", "month", "net_mrr AS mrr"
    )
    return compare_totals_by_key(
        states, stack(opening_mrr, mrr_changes), {"ending_mrr": "mrr"}, _STATE
    ).filter("has_actual")


def compare_balances(states: DataFrame, mart: DataFrame) -> DataFrame:
    """Compare monthly opening and active ARR between the states and a mart."""
    return compare_totals_by_key(
        states, mart, _identity_mapping("beginning_arr", "active_arr"), "month"
    ).filter("has_actual")


def compare_waterfall(movement: DataFrame) -> DataFrame:
    """Flag rows whose movements do not sum to their change in ARR."""
    return movement.selectExpr(
        "month",
        "customer_id",
        "product_id",
        "customer_segment",
        "waterfall_variance",
        f"NOT {round_money('waterfall_variance')} <=> 0 AS fails",
    )


def compare_recognition(rollforward: DataFrame, schedule: DataFrame) -> DataFrame:
    """Compare recognised revenue in each rollforward row with the schedule, with a one-penny tolerance."""
    amounts = _identity_mapping(*both("recognised_*"))
    keys = DEFERRED_REVENUE_ROLLFORWARD.key
    return compare_totals_by_key(rollforward, schedule, amounts, keys, PENNY).filter(
        "has_actual"
    )


def compare_collections(center: DataFrame, collections: DataFrame) -> DataFrame:
    """Compare the command centre's monthly company-level totals with the customer collections mart."""
    amounts = _identity_mapping("billed_gbp", "allocated_gbp", "open_exposure_gbp")
    return compare_totals_by_key(
        center.filter(IS_COMPANY_SCOPE), collections, amounts, "month"
    ).filter("has_actual")


ASSERTIONS = (
    Assertion(
        "state_event_tieout",
        compare_movements,
        [FCT_SUBSCRIPTION_MONTHLY_STATES, FCT_SUBSCRIPTION_EVENTS],
    ),
    Assertion(
        "mrr_continuity",
        compare_mrr,
        [FCT_SUBSCRIPTION_MONTHLY_STATES, FCT_SUBSCRIPTION_EVENTS],
    ),
    Assertion(
        "arr_state_tieout",
        compare_balances,
        [FCT_SUBSCRIPTION_MONTHLY_STATES, MART_ARR_MOVEMENT],
    ),
    Assertion(
        "retention_state_tieout",
        compare_balances,
        [FCT_SUBSCRIPTION_MONTHLY_STATES, MART_CUSTOMER_RETENTION],
    ),
    Assertion("arr_waterfall", compare_waterfall, [MART_ARR_MOVEMENT]),
    Assertion(
        "recognition_rollforward",
        compare_recognition,
        [DEFERRED_REVENUE_ROLLFORWARD, REVENUE_RECOGNITION_SCHEDULE],
    ),
    Assertion(
        "executive_collections",
        compare_collections,
        [MART_EXECUTIVE_COMMAND_CENTER, MART_CUSTOMER_COLLECTIONS],
    ),
)

_OUTCOMES = Table(
    "assertion_outcomes", stack, [assertion.outcomes() for assertion in ASSERTIONS]
)


def count_units(outcomes: DataFrame) -> DataFrame:
    return aggregate_by(
        outcomes,
        "assertion, period",
        "sum(units) AS checked",
        f"{total('units', 'evidence IS NOT NULL')} AS failures",
    ).selectExpr("*", f"{verdict('failures > 0')} AS status")


CROSS_TABLE_ASSERTIONS = Table(
    "cross_table_assertions",
    count_units,
    [_OUTCOMES],
    key="assertion, period",
    columns="assertion string, period string, checked bigint, failures bigint, status string",
)


def list_failing_units(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter("evidence IS NOT NULL")


FAILING_UNITS = Table(
    "cross_table_failures",
    list_failing_units,
    [_OUTCOMES],
    columns="assertion string, period string, evidence string",
)


def run_assertions(warehouse: Warehouse) -> DataFrame:
    """Publish the assertion counts and failing records. Assertion failures do not stop the run.

    Tables that the warehouse has already published are compared as stored; the others are computed first.
    """
    warehouse.attach({table for assertion in ASSERTIONS for table in assertion.tables})
    return warehouse.publish(
        CROSS_TABLE_ASSERTIONS, FAILING_UNITS, keep=[FCT_SUBSCRIPTION_EVENTS]
    )


def cross_table_assertions(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the number of compared and failing records for each assertion and month."""
    return run_assertions(Warehouse(spark, source_dir, target_dir))

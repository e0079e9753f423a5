"""Tests for cross-table reconciliation assertions on the small company dataset, with and without injected errors."""

import json

import pytest

from tallyhouse.executive.command_center import MART_EXECUTIVE_COMMAND_CENTER
from tallyhouse.operators.frames import assign, aggregate_by
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.agreement import ASSERTIONS, FAILING_UNITS, run_assertions
from tallyhouse.receivables.collections import MART_CUSTOMER_COLLECTIONS
from tallyhouse.revenue.deferred import DEFERRED_REVENUE_ROLLFORWARD
from tallyhouse.revenue.recognition import REVENUE_RECOGNITION_SCHEDULE
from tallyhouse.subscriptions.arr import MART_ARR_MOVEMENT, MART_CUSTOMER_RETENTION
from tallyhouse.subscriptions.events import FCT_SUBSCRIPTION_EVENTS
from tallyhouse.subscriptions.states import FCT_SUBSCRIPTION_MONTHLY_STATES
from tests.small_company import SMALL_COMPANY
from tests.support import records, collect_sorted_tuples, write_extracts

COMPARED_TABLES = list(
    {table: None for assertion in ASSERTIONS for table in assertion.tables}
)

# Events that match no monthly state: two in the same month with a null subscription_id, and one with a null date.
ORPHAN_EVENTS = records(
    "event_id subscription_id event_date arr_delta_*",
    *[
        ("X1", None, "2026-01-03", "5"),
        ("X2", None, "2026-01-04", "-5"),
        ("X3", "S1", None, "0"),
    ],
)


@pytest.fixture(scope="module")
def company(spark, tmp_path_factory):
    extracts = SMALL_COMPANY | {
        "subscription_events": SMALL_COMPANY["subscription_events"] + ORPHAN_EVENTS
    }
    warehouse = Warehouse(
        spark, write_extracts(tmp_path_factory.mktemp("company"), **extracts)
    )
    warehouse.frames(*COMPARED_TABLES, keep=COMPARED_TABLES)
    return warehouse


def test_assertions_count_checked_units_and_persist_failures(company):
    results = run_assertions(company)
    summary_df = aggregate_by(
        results,
        "assertion",
        "count(*) AS periods",
        "sum(checked) AS units",
        "sum(failures) AS failed",
    )
    assert collect_sorted_tuples(summary_df, "assertion periods units failed") == [
        ("arr_state_tieout", 4, 4, 0),
        ("arr_waterfall", 4, 10, 0),
        ("executive_collections", 12, 12, 0),
        ("mrr_continuity", 4, 10, 0),
        ("recognition_rollforward", 7, 7, 0),
        ("retention_state_tieout", 4, 4, 0),
        ("state_event_tieout", 5, 8, 2),
    ]
    assert collect_sorted_tuples(
        results.filter("status = 'FAIL'"), "period checked failures"
    ) == [("2026-01", 3, 1), ("UNDATED", 1, 1)]
    failing_units = [
        json.loads(evidence)
        for _, evidence in collect_sorted_tuples(
            company.store.read(FAILING_UNITS.name), "period evidence"
        )
    ]
    assert [
        (unit["subscription_id"], unit["has_actual"], unit["expected_event_count"])
        for unit in failing_units
    ] == [
        (None, False, 2),
        ("S1", False, 1),
    ]


@pytest.mark.parametrize(
    ("name", "table", "column", "error", "failing_months"),
    [
        (
            "state_event_tieout",
            FCT_SUBSCRIPTION_MONTHLY_STATES,
            "churn_arr",
            "0.005",
            [2, 2, 2],
        ),
        (
            "state_event_tieout",
            FCT_SUBSCRIPTION_MONTHLY_STATES,
            "churn_arr",
            "0.004",
            [],
        ),
        (
            "mrr_continuity",
            FCT_SUBSCRIPTION_MONTHLY_STATES,
            "ending_mrr",
            "1",
            [2, 2, 2, 3, 3, 3],
        ),
        ("mrr_continuity", FCT_SUBSCRIPTION_EVENTS, "net_mrr", "1", [2, 2]),
        ("arr_state_tieout", MART_ARR_MOVEMENT, "active_arr", "1", [2]),
        ("retention_state_tieout", MART_CUSTOMER_RETENTION, "beginning_arr", "1", [2]),
        ("arr_waterfall", MART_ARR_MOVEMENT, "waterfall_variance", "0.01", [2, 2, 2]),
        (
            "recognition_rollforward",
            DEFERRED_REVENUE_ROLLFORWARD,
            "recognised_gbp",
            "0.01",
            [],
        ),
        (
            "recognition_rollforward",
            REVENUE_RECOGNITION_SCHEDULE,
            "recognised_local",
            "0.02",
            [2],
        ),
        (
            "executive_collections",
            MART_EXECUTIVE_COMMAND_CENTER,
            "billed_gbp",
            "1",
            [2],
        ),
    ],
)
def test_error_injected_in_february_fails_expected_units(
    company, name, table, column, error, failing_months
):
    (assertion,) = (candidate for candidate in ASSERTIONS if candidate.name == name)
    date_column = "event_date" if table is FCT_SUBSCRIPTION_EVENTS else "month"
    corrupted_df = assign(
        company.frame(table),
        **{column: f"{column} + if(month({date_column}) = 2, {error}, 0)"},
    )
    units_df = assertion.compare(
        *(
            corrupted_df if input_table is table else company.frame(input_table)
            for input_table in assertion.tables
        )
    )
    failing_rows = collect_sorted_tuples(
        units_df.filter("fails AND month > '2026-01-01'"), "month"
    )
    assert [month.month for (month,) in failing_rows] == failing_months


def test_assertions_read_stored_tables_without_rebuilding(spark, company, tmp_path):
    warehouse = Warehouse(spark, "no source is read", str(tmp_path))
    for table in COMPARED_TABLES:
        predicate = (
            "customer_id = 'C1'" if table is MART_CUSTOMER_COLLECTIONS else "true"
        )
        warehouse.store.replace(table.name, company.frame(table).filter(predicate))
    failed_df = run_assertions(warehouse).filter(
        "status = 'FAIL' AND assertion <> 'state_event_tieout'"
    )
    assert collect_sorted_tuples(failed_df, "assertion period") == [
        ("executive_collections", f"2026-0{month}") for month in (3, 6)
    ]

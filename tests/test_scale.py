"""Tests for query plan properties that determine whether the jobs scale on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.ledger.balances import trial_balance
from tallyhouse.operators.frames import aggregate_by
from tallyhouse.operators.joins import salted_lookup, with_group_totals
from tallyhouse.plans.catalog import LAYER_BY_TABLE, REPORTS
from tallyhouse.plans.tables import Table, collect_upstream
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.receivables.ageing import AR_AGEING_SNAPSHOTS
from tallyhouse.revenue.recognition import REVENUE_RECOGNITION_SCHEDULE
from tallyhouse.serving.slices import SLICES
from tallyhouse.serving.trends import AR_AGEING_PROFILE
from tallyhouse.sources.staging import Extract
from tallyhouse.subscriptions.events import stg_subscription_events
from tallyhouse.subscriptions.states import (
    FCT_SUBSCRIPTION_MONTHLY_STATES,
    STATES_OF_YEAR,
)
from tallyhouse.workforce.payroll import CLOSED_PAYROLL, FCT_PAYROLL_EXPENSE_LINES
from tests.messy import generate_messy_extracts
from tests.support import sample_dir, write_extracts


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session


@pytest.fixture(scope="module")
def plans(large, tmp_path_factory):
    """Return each table's physical plan, built on materialised inputs to exclude upstream transformations."""
    source_dir = write_extracts(
        tmp_path_factory.mktemp("all"),
        **generate_messy_extracts(seed=1),
        price_book=[],
        exchange_rates=[]
    )
    tables = [
        source
        for source in collect_upstream([*LAYER_BY_TABLE, *REPORTS, *SLICES])
        if isinstance(source, Table)
    ]
    inputs = list({source for table in tables for source in table.inputs})
    input_dfs = dict(
        zip(inputs, Warehouse(large, source_dir).frames(*inputs, keep=tables))
    )
    return {
        table: get_physical_plan(table(*map(input_dfs.get, table.inputs)))
        for table in tables
    }


@pytest.mark.parametrize(
    "operator",
    ["CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "collect_list"],
)
def test_plans_avoid_unscalable_operators(plans, operator):
    assert [table.name for table, plan in plans.items() if operator in plan] == []


def test_plans_have_no_python_or_pandas_udfs(plans):
    assert [
        table for table, plan in plans.items() if re.search("Arrow|Pandas|Python", plan)
    ] == []


@pytest.mark.parametrize(
    ("table", "step"),
    [
        (STATES_OF_YEAR, r"least\(last_month#\d+, 2026-12-01\)"),
        (CLOSED_PAYROLL, r"Filter .*first_month#\d+ <= 2026-03-01"),
        (FCT_PAYROLL_EXPENSE_LINES, "HashAggregate"),
        (AR_AGEING_PROFILE, r"(?s)HashAggregate.*Filter .*abs\(open_gbp"),
    ],
    ids=["year's states", "closed payroll", "payroll", "ageing profile"],
)
def test_rows_are_bounded_or_aggregated_before_monthly_explode(plans, table, step):
    assert re.search(step, plans[table].partition("Generate explode")[2])


@pytest.mark.parametrize(
    "table",
    [
        REVENUE_RECOGNITION_SCHEDULE,
        AR_AGEING_SNAPSHOTS,
        FCT_SUBSCRIPTION_MONTHLY_STATES,
    ],
    ids=repr,
)
def test_no_shuffle_after_monthly_explode(plans, table):
    after_explode, explode_node, _ = plans[table].partition("Generate explode")
    assert explode_node and "Exchange" not in after_explode


def test_ledger_is_scanned_once_with_free_text_columns_pruned(
    large, messy_dir, monkeypatch
):
    staged_names = []
    written_dfs = []
    original_stage = Extract.stage
    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(
        Extract,
        "stage",
        lambda extract, raw: staged_names.append(extract.name)
        or original_stage(extract, raw),
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda self, df: written_dfs.append(df) or original_init(self, df),
    )
    trial_balance(large, messy_dir)
    (ledger_df,) = (
        df for df in written_dfs if "gl_journal_lines" in get_physical_plan(df)
    )
    assert (
        staged_names == ["gl_journal_lines"]
        and "journal_line_id" not in ledger_df.columns
    )
    assert get_physical_plan(ledger_df).count(
        "FileScan"
    ) == 1 and "description" not in get_physical_plan(ledger_df)


def test_skew_join_splits_hot_key_between_aggregations_on_same_key(large):
    skewed_df = large.range(0, 60000, numPartitions=8).selectExpr(
        "if(id % 3 < 2, 0, id) AS key", "xxhash64(id) % 1000 AS amount"
    )
    weighted_df = aggregate_by(
        with_group_totals(skewed_df, "key", whole="amount"),
        "key",
        "sum(amount * whole) AS weighted",
    )
    weighted_df.collect()
    assert "skew=true" in get_physical_plan(weighted_df)


def test_salted_lookup_spreads_hot_key_across_partitions_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(30000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = session.range(30000).selectExpr("id DIV 2 AS key", "key * 10 AS value")
    joined_df = salted_lookup(skewed_df, lookup_df, "key", "id", repeats=True)
    rows = joined_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert len(rows) == 30000
    assert all(
        row.value == (row.key * 10 if row.key is not None and row.key < 15000 else None)
        for row in rows
    )
    assert (
        min(
            len({row.task for row in rows if row.key == hot_key})
            for hot_key in (7, None)
        )
        > 3
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_casting_extract_needs_no_shuffle_at_any_scale(spark, scale):
    assert "Exchange" not in get_physical_plan(
        stg_subscription_events(spark, sample_dir(scale))
    )

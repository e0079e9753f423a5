"""Tests for querying the warehouse through the SQL catalog, sharing one build of the messy extracts."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import main
from tallyhouse.ledger.rebuild import MonthlyLedger
from tallyhouse.plans.catalog import LAYER_BY_TABLE
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.serving.sql_catalog import (
    build_collections_from_catalog,
    publish_catalog,
    register_warehouse,
)
from tallyhouse.sources.store import TableStore
from tests.support import (
    DuckDBReference,
    assert_same_rows,
    records,
    collect_dicts,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def warehouse(spark, messy_dir, tmp_path_factory):
    return Warehouse(spark, messy_dir, str(tmp_path_factory.mktemp("named tables")))


@pytest.fixture(scope="module", autouse=True)
def dictionary(warehouse):
    return publish_catalog(warehouse, buckets=4)


@pytest.fixture(scope="module")
def second_opinion(messy_dir):
    return DuckDBReference(messy_dir)


@pytest.mark.parametrize(
    "table", ["dim_customer", "fct_gl_actuals", "fct_billing_invoices"]
)
def test_plain_partitioned_and_bucketed_tables_use_zstd_compression(warehouse, table):
    footers = [
        pq.read_metadata(path)
        for path in Path(warehouse.store.root, table).rglob("*.parquet")
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_bucketed_billing_facts_join_without_shuffle_and_mart_matches_reference(
    spark, warehouse, second_opinion
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    mart_df = build_collections_from_catalog(TableStore(session, warehouse.store.root))
    joined_df = session.sql(
        """SELECT * FROM gold.fct_billing_invoices JOIN gold.fct_billing_invoice_lines USING (invoice_id)
        JOIN gold.fct_payment_allocations USING (invoice_id)"""
    )
    mart_plan, join_plan = (
        df._jdf.queryExecution().executedPlan().toString()
        for df in (mart_df, joined_df)
    )
    assert "Exchange" not in join_plan and not re.search(
        r"Exchange \w+\(invoice_id", mart_plan
    )
    for df in (mart_df, spark.table("gold.mart_customer_collections")):
        assert_same_rows(
            collect_dicts(df), second_opinion.rows("mart_customer_collections")
        )


def test_reregistering_picks_up_rebuilt_partitions(
    spark, messy_dir, warehouse, warehouse_of, capsys
):
    initial_count = spark.table("gold.fct_gl_actuals").count()
    late_warehouse = warehouse_of(
        gl_journal_lines=records(
            "journal_line_id posting_period", ("LATE", "2026-1"), ("LOST", None)
        )
    )
    MonthlyLedger(spark, warehouse.store.root).apply(
        late_warehouse.frame(MonthlyLedger.reads), 1
    )
    statement = "SELECT count(*) FROM gold.fct_gl_actuals"
    assert (
        main(
            ["sql", statement, "--source", messy_dir, "--target", warehouse.store.root]
        )
        == 0
    )
    assert str(initial_count + 2) in capsys.readouterr().out


def test_registration_never_drops_table_it_does_not_own(spark, warehouse):
    spark.sql("DROP TABLE gold.dim_region")
    spark.range(3).write.saveAsTable("gold.dim_region")
    with pytest.raises(FileExistsError, match="gold.dim_region"):
        register_warehouse(warehouse)
    assert spark.table("gold.dim_region").count() == 3
    spark.sql("DROP TABLE gold.dim_region")

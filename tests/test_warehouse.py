from dataclasses import replace
from datetime import date

import pytest

from tallyhouse.dimensions.organisation import DIM_REGION
from tallyhouse.ledger.actuals import FCT_GL_ACTUALS
from tallyhouse.operators.expectations import accepted_values, not_null
from tallyhouse.operators.gauges import ObservedMetrics
from tallyhouse.periods import Calendar
from tallyhouse.plans import build
from tallyhouse.plans.build import RUN_REPORT, BuildError, build_warehouse, measure_key
from tallyhouse.plans.tables import Materialization, Table, row_rule_check, same_rows
from tallyhouse.plans.warehouse import SkippedError, ValidationError, Warehouse
from tallyhouse.receivables.ageing import AR_COLLECTION_STATUS
from tallyhouse.receivables.facts import FCT_BILLING_INVOICES, FCT_BILLING_PAYMENTS
from tallyhouse.sources.extracts import CUSTOMERS, INVOICES, PAYMENTS
from tallyhouse.sources.store import TableStore
from tests.support import records, collect_sorted_tuples, write_extract

CUSTOMER_ROWS = records("customer_id region_id", ("C1", "UK"), ("C2", "US"))
NAMES_TABLE = Table("names", same_rows, [CUSTOMERS.only("")], key="customer_id")


def test_failed_check_preserves_existing_table_contents(warehouse_of):
    warehouse = warehouse_of(billing_customers=CUSTOMER_ROWS)
    warehouse.publish(NAMES_TABLE)
    failing_table = replace(
        NAMES_TABLE,
        build=lambda df: df.limit(1),
        checks=[row_rule_check("is a vendor", "customer_id LIKE 'V%'")],
    )
    with pytest.raises(ValidationError, match=r"is a vendor \(1\)"):
        warehouse.publish(failing_table)
    assert warehouse.store.read("names").count() == 2


def test_failure_skips_only_downstream_tables(warehouse_of):
    failing_table = replace(
        NAMES_TABLE, name="broken", checks=[row_rule_check("never", "false")]
    )
    downstream_table = Table(
        "dependant", same_rows, [Table("step", same_rows, [failing_table])]
    )
    warehouse = warehouse_of(billing_customers=CUSTOMER_ROWS)
    errors = warehouse.run(publish=[downstream_table, failing_table, NAMES_TABLE])
    assert {table.name: type(error) for table, error in errors.items()} == {
        "broken": ValidationError,
        "dependant": SkippedError,
        "names": type(None),
    }
    assert warehouse.store.tables() == ["names"]


@pytest.mark.parametrize(
    ("keep", "builds"),
    [
        (Materialization.NEVER, 2),
        (Materialization.IF_SHARED, 1),
        (Materialization.ALWAYS, 1),
    ],
)
def test_materialized_shared_step_is_computed_once_even_when_read_indirectly(
    warehouse_of, keep, builds
):
    calls = []
    shared = Table("shared", lambda df: calls.append(1) or df, [CUSTOMERS], keep=keep)
    view = Table("view", same_rows, [shared])
    doubled = Table("doubled", lambda left, right: left.union(right), [view, view])
    assert warehouse_of(billing_customers=CUSTOMER_ROWS).frame(doubled).count() == 4
    assert len(calls) == builds


def test_measure_key_counts_rows_duplicates_and_nulls(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1, 1), (1, 1), (1, 1), (1, 2), (2, NULL) AS keys(a, b)"
    )
    assert measure_key(df, "a, b") == (5, 2, 1)


def test_observed_metrics_are_collected_from_consuming_job(spark):
    for row_count, expected in [
        (100, {"rows": 100, "top": 99}),
        (0, {"rows": 0, "top": None}),
    ]:
        observation = ObservedMetrics(
            spark.range(row_count).distinct(), {"rows": "count(*)", "top": "max(id)"}
        )
        observation.rows.write.format("noop").mode("append").save()
        assert observation.read() == expected


def test_observed_metrics_are_recomputed_only_on_timeout(spark, tmp_path, monkeypatch):
    spark.range(5).write.parquet(str(tmp_path / "numbers"))
    observation = ObservedMetrics(
        spark.read.parquet(str(tmp_path / "numbers")), {"sum": "sum(id)"}
    )
    with monkeypatch.context() as patch:
        patch.setattr("tallyhouse.operators.gauges.PATIENCE_SECONDS", 0.1)
        assert observation.read() == {"sum": 10}
    observation.rows.write.format("noop").mode("append").save()
    (tmp_path / "numbers").rename(tmp_path / "out of reach")
    assert observation.read() == {"sum": 10}


def test_ledger_fact_reuses_staging_partitioning_and_key_check(
    warehouse_of, monkeypatch
):
    checked_keys = []
    plans = {}
    original_write = TableStore.write_folder

    def record_plan(store, table, df, *args):
        plans[table] = df._jdf.queryExecution().executedPlan().toString()
        original_write(store, table, df, *args)

    monkeypatch.setattr(TableStore, "write_folder", record_plan)
    monkeypatch.setattr(
        build,
        "measure_key",
        lambda df, key: checked_keys.append(key) or measure_key(df, key),
    )
    lines = records(
        "journal_line_id posting_period", ("L1", "2026-01"), ("L2", None), ("L2", None)
    )
    report = build_warehouse(warehouse_of(gl_journal_lines=lines), [FCT_GL_ACTUALS])
    assert collect_sorted_tuples(
        report.filter("layer = 'fact'"), "row_count duplicate_keys"
    ) == [(2, 0)]
    assert (
        checked_keys.count("journal_line_id") == 1
        and "Exchange" not in plans["fct_gl_actuals"]
    )


def test_fact_with_duplicate_keys_is_rejected_even_if_row_count_matches_staging(
    warehouse_of,
):
    warehouse = warehouse_of(
        billing_payments=records("payment_id", ["P1"], ["P2"], ["P3"])
    )
    duplicate_keys_df = warehouse.frame(FCT_BILLING_PAYMENTS).replace(
        "P3", "P2", "payment_id"
    )
    warehouse.provide(FCT_BILLING_PAYMENTS, duplicate_keys_df)
    with pytest.raises(BuildError, match="1 repeated"):
        build_warehouse(warehouse, [FCT_BILLING_PAYMENTS])


def test_failed_expectation_rejects_table_and_quarantines_failing_rows(warehouse_of):
    payments = records(
        "payment_id currency payment_date",
        ("P1", "GBP", "2026-1-1"),
        ("P2", "XXX", None),
    )
    warehouse = warehouse_of(billing_payments=payments)
    expectations = {
        FCT_BILLING_PAYMENTS: [
            *not_null("payment_date"),
            accepted_values("currency", ["GBP"]),
        ]
    }
    with pytest.raises(BuildError, match="1 failing rows"):
        build_warehouse(warehouse, expectations, expectations)
    assert not warehouse.store.exists("fct_billing_payments")
    assert collect_sorted_tuples(
        warehouse.store.read("refused_fct_billing_payments"), "payment_id failed_tests"
    ) == [("P2", ["not_null(payment_date)", "accepted_values(currency)"])]


def test_building_selected_tables_stages_only_their_dependencies(warehouse_of):
    warehouse = warehouse_of(billing_customers=CUSTOMER_ROWS)
    report = build_warehouse(warehouse, [DIM_REGION])
    assert collect_sorted_tuples(report, "table_name status row_count") == [
        ("calendar_days", "BUILT", 3653),
        ("dim_region", "BUILT", 3),
        ("stg_billing_customers", "BUILT", 2),
        ("stg_hr_employees", "BUILT", 0),
    ]


def test_failed_build_reports_skipped_tables_and_resumes(spark, tmp_path):
    source = tmp_path / "source"
    target = str(tmp_path / "target")
    selected_tables = [FCT_BILLING_INVOICES, FCT_BILLING_PAYMENTS]
    write_extract(source / "billing_customers.parquet", CUSTOMERS, CUSTOMER_ROWS)
    write_extract(
        source / "billing_payments.parquet", FCT_BILLING_PAYMENTS.inputs[0], []
    )
    write_extract(
        source / "billing_invoices.parquet", INVOICES, records("invoice_id", ["I1"])
    )

    with pytest.raises(BuildError, match="lacks the column") as exc_info:
        build_warehouse(
            Warehouse(spark, str(source), target, run_id="june"), selected_tables
        )
    statuses = dict(collect_sorted_tuples(exc_info.value.report, "table_name status"))
    assert (statuses["stg_billing_payments"], statuses["fct_billing_payments"]) == (
        "FAILED",
        "SKIPPED",
    )
    assert statuses["fct_billing_invoices"] == "BUILT"

    write_extract(
        source / "billing_payments.parquet",
        PAYMENTS,
        records("payment_id", ["P1"], ["P1"]),
    )
    resumed_warehouse = Warehouse(spark, str(source), target, run_id="june")
    report = build_warehouse(resumed_warehouse, selected_tables).filter(
        "layer = 'fact'"
    )
    assert collect_sorted_tuples(report, "table_name status row_count") == [
        ("fct_billing_invoices", "REUSED", 1),
        ("fct_billing_payments", "BUILT", 1),
    ]
    assert len(resumed_warehouse.store.history(RUN_REPORT)) == 2


def test_calendar_extract_date_controls_cutoff(warehouse_of):
    invoices = records(
        "invoice_id invoice_date due_date total_*",
        ("I1", "2026-05-01", "2026-05-31", "50"),
    )
    warehouse = warehouse_of(billing_invoices=invoices)
    assert collect_sorted_tuples(
        warehouse.frame(AR_COLLECTION_STATUS), "days_past_due"
    ) == [(3,)]
    warehouse.calendar = Calendar(extract_date=date(2026, 7, 1))
    assert collect_sorted_tuples(
        warehouse.frame(AR_COLLECTION_STATUS), "days_past_due"
    ) == [(31,)]

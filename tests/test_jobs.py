"""Integration tests for warehouse-wide jobs, run sequentially against a shared build of the messy extracts."""

import json
import re
from dataclasses import replace
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from tallyhouse.dimensions.parties import DIM_CUSTOMER
from tallyhouse.planning.forecast import CLOSED_RESULTS
from tallyhouse.plans.build import warehouse_build
from tallyhouse.plans.catalog import LAYER_BY_TABLE, REPORTS
from tallyhouse.plans.warehouse import STAGING_TABLES, ValidationError, Warehouse
from tallyhouse.quality.assertions import CROSS_TABLE_CHECKS
from tallyhouse.quality.suite import TABLE_TEST_SPECS, run_suite, warehouse_test_suite
from tallyhouse.serving import exports
from tallyhouse.serving.folders import list_superseded_exports
from tallyhouse.sources.extracts import EXTRACTS
from tallyhouse.sources.files import FileSystemClient
from tallyhouse.sources.formats import CSV
from tallyhouse.sources.staging import Extract
from tallyhouse.sources.store import TableStore
from tallyhouse.subscriptions.arr import MART_ARR_MOVEMENT
from tests.support import DuckDBReference, records, collect_sorted_tuples


@pytest.fixture(scope="module")
def target_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("warehouse"))


@pytest.fixture(scope="module")
def report(spark, messy_dir, target_dir):
    return warehouse_build(spark, messy_dir, target_dir)


@pytest.fixture
def built(spark, messy_dir, target_dir, report):
    warehouse = Warehouse(spark, messy_dir, target_dir)
    warehouse.attach(LAYER_BY_TABLE)
    return warehouse


@pytest.fixture(scope="module")
def second_opinion(messy_dir):
    return DuckDBReference(messy_dir)


def test_source_data_issues_only_warn_and_persist_failing_rows(
    spark, messy_dir, target_dir, report
):
    results = warehouse_test_suite(spark, messy_dir, target_dir)
    assert (
        collect_sorted_tuples(results.filter("status = 'FAIL'"), "table_name subject")
        == []
    )
    assert collect_sorted_tuples(
        results.select("overall_verdict").distinct(), "overall_verdict"
    ) == [("PASS",)]
    assert results.count() == sum(len(spec.declared()) for spec in TABLE_TEST_SPECS)
    failure_counts_df = (
        TableStore(spark, target_dir)
        .read("test_failures")
        .groupBy("table_name", "test", "subject")
        .sum()
    )
    warning_rows = collect_sorted_tuples(
        results.filter("status = 'WARN'"), "table_name test subject failing_rows"
    )
    assert len(warning_rows) > 50
    assert sorted(map(tuple, failure_counts_df.collect())) == warning_rows


def test_screening_preserves_all_failing_rows(spark, messy_dir, built, tmp_path):
    def collect_failures(dir_name, specs):
        warehouse = Warehouse(spark, messy_dir, str(tmp_path / dir_name))
        for table in LAYER_BY_TABLE:
            warehouse.provide(table, built.frame(table))
        run_suite(warehouse, specs)
        return collect_sorted_tuples(
            warehouse.store.read("test_failures"),
            "table_name test subject failing_rows evidence",
        )

    screened_specs = [spec for spec in TABLE_TEST_SPECS if spec.layer == "dimension"]
    unscreened_specs = [
        replace(spec, required=(), desired=[*spec.required, *spec.desired])
        for spec in screened_specs
    ]
    assert (
        collect_failures("screened", screened_specs)
        == collect_failures("unscreened", unscreened_specs)
        != []
    )


def test_closed_results_prune_staged_ledger_partitions(built):
    built.attach(STAGING_TABLES.values())
    plan = built.frame(CLOSED_RESULTS)._jdf.queryExecution().executedPlan().toString()
    assert re.search(
        r"PartitionFilters: \[[^\]]*posting_period#\d+ >= 2026-01-01", plan
    )


def test_suite_parses_each_raw_extract_once(spark, messy_dir, monkeypatch):
    parsed_names, original_stage = [], Extract.stage
    monkeypatch.setattr(
        Extract,
        "stage",
        lambda extract, raw_df: parsed_names.append(extract.name)
        or original_stage(extract, raw_df),
    )
    results = warehouse_test_suite(spark, messy_dir)
    assert sorted(parsed_names) == sorted(extract.name for extract in EXTRACTS)
    assert results.filter("status = 'FAIL'").isEmpty()


@pytest.mark.parametrize(
    ("table", "check"),
    [
        pytest.param(table, check, id=check.name)
        for table, checks in CROSS_TABLE_CHECKS.items()
        for check in checks
    ],
)
def test_cross_table_checks_detect_corrupted_amounts(built, table, check):
    df = built.frame(table)
    doubled_df = df.selectExpr(
        *(
            f"{'2 * ' * dtype.startswith('decimal')}{name} AS {name}"
            for name, dtype in df.dtypes
        )
    )
    assert not check.find(doubled_df, *built.frames(*check.inputs)).isEmpty()


def test_suite_fails_on_corrupted_table(spark, messy_dir, built, tmp_path):
    corrupted_df = built.frame(MART_ARR_MOVEMENT).selectExpr(
        "* EXCEPT (ending_arr)", "ending_arr + 1 AS ending_arr"
    )
    warehouse = Warehouse(spark, messy_dir, str(tmp_path))
    warehouse.store.replace(MART_ARR_MOVEMENT.name, corrupted_df)
    results = run_suite(
        warehouse,
        [spec for spec in TABLE_TEST_SPECS if spec.source is MART_ARR_MOVEMENT],
    )
    assert collect_sorted_tuples(
        results.filter("status = 'FAIL'"), "subject overall_verdict"
    ) == [
        ("ties to fct_subscription_monthly_states", "FAIL"),
        ("waterfall closes", "FAIL"),
    ]


def test_every_table_with_checks_rejects_corrupted_amounts(spark, messy_dir, tmp_path):
    def corrupt_table(table):
        def build(*inputs):
            df = table(*inputs)
            corrupted_exprs = (
                (
                    f"{name} + {offset} AS {name}"
                    if dtype.startswith(("decimal", "bigint"))
                    else name
                )
                for offset, (name, dtype) in enumerate(df.dtypes, 2)
            )
            return df.selectExpr(*corrupted_exprs, "explode(array(1, 2)) AS copy")

        return replace(table, build=build)

    tables = [
        corrupt_table(table) for table in (*LAYER_BY_TABLE, *REPORTS) if table.checks
    ]
    errors = Warehouse(spark, messy_dir, str(tmp_path)).run(publish=tables)
    assert len(tables) > 15
    assert [
        table.name for table in tables if not isinstance(errors[table], ValidationError)
    ] == []


def read_exported_customers(output_dir: Path, format_name: str) -> list[str]:
    relation = duckdb.sql(
        f"SELECT customer_id FROM '{output_dir}/{format_name}/dim_customer/**/*.{format_name}'"
    )
    return sorted(customer_id for (customer_id,) in relation.fetchall())


def export_customers(
    warehouse_of, output_dir: Path, *customers: tuple[str, str]
) -> None:
    warehouse = warehouse_of(
        billing_customers=records("customer_id industry", *customers)
    )
    exports.export_tables(
        warehouse, str(output_dir), dict.fromkeys(exports.FORMATS, [DIM_CUSTOMER])
    )


def test_reexport_replaces_files_at_same_path(spark, warehouse_of, tmp_path):
    export_customers(warehouse_of, tmp_path, ("C1", "Retail"), ("C2", "Retail"))
    export_customers(warehouse_of, tmp_path, ("C3", "Retail"))
    assert (
        read_exported_customers(tmp_path, "csv")
        == read_exported_customers(tmp_path, "parquet")
        == ["C3", "UNASSIGNED"]
    )
    assert spark.read.parquet(f"{tmp_path}/parquet/dim_customer").count() == 2
    (superseded_dir,) = list_superseded_exports(spark, str(tmp_path))
    assert read_exported_customers(Path(superseded_dir), "csv") == [
        "C1",
        "C2",
        "UNASSIGNED",
    ]


def test_source_checksum_is_computed_once_for_all_formats(
    warehouse_of, tmp_path, monkeypatch
):
    checksum_calls = []
    original_checksum = exports.checksum
    monkeypatch.setattr(
        exports,
        "checksum",
        lambda df: checksum_calls.append(df) or original_checksum(df),
    )
    export_customers(warehouse_of, tmp_path, ("C1", "Retail"))
    assert len(checksum_calls) == 1 + len(exports.FORMATS)


def test_lossy_export_is_rejected_and_preserves_previous_export(
    warehouse_of, tmp_path, monkeypatch
):
    export_customers(warehouse_of, tmp_path, ("C1", "Retail"))
    monkeypatch.setitem(
        exports.FORMATS, "csv", replace(CSV, options={**CSV.options, "nullValue": "NA"})
    )
    with pytest.raises(ValidationError, match="dim_customer does not read back"):
        export_customers(warehouse_of, tmp_path, ("C2", "NA"))
    assert (
        read_exported_customers(tmp_path, "csv")
        == read_exported_customers(tmp_path, "parquet")
        == ["C1", "UNASSIGNED"]
    )


def test_failed_directory_swap_rolls_back_to_previous_export(
    warehouse_of, tmp_path, monkeypatch
):
    export_customers(warehouse_of, tmp_path, ("C1", "Retail"))
    original_move = FileSystemClient.move

    def fail_on_manifest_move(self, path, target):
        if "_drafts" in path and target.endswith(exports.MANIFEST):
            raise OSError("storage is unavailable")
        original_move(self, path, target)

    monkeypatch.setattr(FileSystemClient, "move", fail_on_manifest_move)
    with pytest.raises(OSError, match="unavailable"):
        export_customers(warehouse_of, tmp_path, ("C2", "Retail"))
    assert (
        read_exported_customers(tmp_path, "csv")
        == read_exported_customers(tmp_path, "parquet")
        == ["C1", "UNASSIGNED"]
    )


def test_export_does_not_overwrite_unmanaged_directory(warehouse_of, tmp_path):
    unmanaged_file = tmp_path / "csv" / "dim_customer" / "notes.txt"
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("mine")
    with pytest.raises(FileExistsError):
        export_customers(warehouse_of, tmp_path, ("C1", "Retail"))
    assert list(unmanaged_file.parent.iterdir()) == [unmanaged_file]


def test_refresh_overwrites_single_file_even_when_slice_is_empty(
    built, warehouse_of, tmp_path
):
    table = exports.SLICES[0]
    first, second = (
        exports.refresh_slices(warehouse, str(tmp_path), [table]).first()
        for warehouse in (built, warehouse_of())
    )
    assert first.row_count > 0 and (second.row_count, second.first_month) == (0, None)
    assert (
        list(map(str, (tmp_path / table.name).rglob("*.parquet")))
        == [first.path]
        == [second.path]
    )
    assert (
        pq.read_schema(second.path).names,
        pq.read_metadata(second.path).num_rows,
    ) == (table.schema().names, 0)

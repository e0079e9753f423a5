import json

import pytest

from tallyhouse.operators.frames import constant_rows
from tallyhouse.session import run_concurrently
from tallyhouse.sources.extracts import PAYMENTS, VENDOR_INVOICES
from tallyhouse.sources.folder import SourceFolder
from tallyhouse.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialise,
    temporary_scratch,
)
from tallyhouse.sources.staging import MissingColumnError
from tallyhouse.sources.store import TableStore
from tests.support import collect_sorted_tuples


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def test_draft_is_not_visible_until_committed(spark, store):
    store.replace("numbers", spark.range(1))
    draft = store.draft("numbers", spark.range(3))
    assert store.read("numbers").count() == 1
    store.commit(draft)
    assert store.read("numbers").count() == 3


def test_appends_accumulate_until_table_is_replaced(spark, store):
    store.append("numbers", spark.range(1), "batch 1/2.x")
    store.append("numbers", spark.range(2))
    assert store.read("numbers").count() == 3
    previous_paths = store.current_paths("numbers")
    store.replace("numbers", spark.range(5))
    assert store.read("numbers").count() == 5
    assert store.superseded_paths("numbers") == previous_paths
    assert all(map(store.files.exists, previous_paths))
    assert store.has_applied("numbers", "batch 1/2.x") and not store.has_applied(
        "numbers", "batch 1"
    )


def test_missing_table_error_includes_table_name(store):
    assert store.tables() == []
    with pytest.raises(FileNotFoundError, match="numbers"):
        store.read("numbers")


def test_materialise_writes_to_shared_checkpoint_dir(spark):
    files = materialise(spark.range(1), "probe").inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_staging_modes_cast_deduplicate_and_fill_defaults(spark):
    payments = PAYMENTS.only("currency, payment_amount_gbp")
    raw_df = constant_rows(
        spark,
        "payment_id string, currency string, payment_amount_gbp string, _row_hash string",
        [
            ("P1", " usd", "1,000", "h1"),
            ("P1", " usd", "1,000", "h1"),
            ("P2", "", "n/a", "h2"),
        ],
    )
    columns = "payment_id currency payment_amount_gbp"
    assert collect_sorted_tuples(
        payments.typed().stage(raw_df), f"{columns} _row_hash"
    ) == [
        ("P1", "USD", 1000, "h1"),
        ("P1", "USD", 1000, "h1"),
        ("P2", None, None, "h2"),
    ]
    assert collect_sorted_tuples(payments.stated().stage(raw_df), columns) == [
        ("P1", "USD", 1000),
        ("P2", None, None),
    ]
    assert collect_sorted_tuples(payments.stage(raw_df), columns) == [
        ("P1", "USD", 1000),
        ("P2", "UNKNOWN", 0),
    ]


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(
        MissingColumnError, match="billing_payments lacks the column.*currency"
    ):
        PAYMENTS.only("currency").stage(
            constant_rows(spark, "payment_id string", [("P1",)])
        )


def test_parses_vendor_invoice_lines_from_json(spark):
    lines_json = json.dumps([{"account_code": "6100", "line_amount_gbp": "5"}, None])
    raw_df = constant_rows(
        spark, "vendor_invoice_id string, invoice_lines string", [("V1", lines_json)]
    )
    staged_df = (
        VENDOR_INVOICES.only("invoice_lines")
        .stage(raw_df)
        .selectExpr("inline(invoice_lines)")
    )
    assert collect_sorted_tuples(staged_df, "account_code line_amount_gbp") == [
        ("6100", 5),
        ("UNASSIGNED", 0),
    ]


def test_temporary_scratch_deletes_only_files_created_in_its_scope(spark, store):
    existing_df = materialise(spark.range(1), "before")
    with temporary_scratch(spark):
        (temp_path,) = run_concurrently(
            spark,
            lambda name: materialise(spark.range(1), name).inputFiles()[0],
            ["inside"],
        )
        assert store.files.exists(temp_path)
    assert not store.files.exists(temp_path)
    assert existing_df.count() == materialise(spark.range(1), "after").count() == 1


def test_missing_extract_error_includes_extract_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no extract billing_payments"):
        SourceFolder(spark, str(tmp_path)).read(PAYMENTS)

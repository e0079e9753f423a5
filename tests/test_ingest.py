from collections import Counter
from pathlib import Path

import pytest
from tallyhouse.ingest.typing_report import build_staging
from tallyhouse.quality.source_tests import source_contract_tests
from tallyhouse.sources.extracts import EXTRACTS
from tallyhouse.sources.formats import CSV
from tallyhouse.sources.staging import ColumnKind
from tallyhouse.sources.store import TableStore
from tests.messy import generate_messy_extracts
from tests.plain_python import typed
from tests.support import collect_sorted_tuples

# Synthetic CSV with a byte-order mark, padding, quotes, a backslash, line breaks and a duplicate row.
EDGE_CASE_CSV = '﻿id,note\n1, padded \n2,NA\n3,\n4,"a, ""b"" \\ c\r\nd\né📎"\n2,NA\n'


def write_landing_files(base_dir: Path, **files: str) -> str:
    for name, content in files.items():
        path = base_dir / "landing" / f"{name.replace('__', '/')}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
    return str(base_dir / "landing")


@pytest.fixture
def raw(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "raw"))


def test_typing_report_matches_python_reference(spark, messy_dir, tmp_path):
    tables = generate_messy_extracts(seed=1)
    expected = []
    for extract in EXTRACTS:
        for column in extract.columns_of(
            ColumnKind.DAY,
            ColumnKind.PERIOD,
            ColumnKind.NUMBER,
            ColumnKind.INTEGER,
            ColumnKind.FLAG,
        ):
            kind, raw_values = extract.columns[column], [
                row[column] for row in tables[extract.name]
            ]
            parsed_values = [
                value for text in raw_values if (value := typed(text, kind)) is not None
            ]
            blank_count = sum(
                typed(text, ColumnKind.TEXT) is None for text in raw_values
            )
            stats = (
                (None, min(parsed_values), max(parsed_values))
                if kind in (ColumnKind.DAY, ColumnKind.PERIOD)
                else (sum(parsed_values), None, None)
            )
            expected.append(
                (
                    extract.name,
                    column,
                    len(raw_values),
                    blank_count,
                    len(raw_values) - blank_count - len(parsed_values),
                    *stats,
                )
            )
    report_df = build_staging(spark, messy_dir, str(tmp_path))
    assert collect_sorted_tuples(report_df, " ".join(report_df.columns)) == sorted(
        expected
    )
    stored_df = TableStore(spark, str(tmp_path)).read("typed_gl_journal_lines")
    assert (
        stored_df.count()
        == spark.table("typed_gl_journal_lines").count()
        == len(tables["gl_journal_lines"])
    )


def test_source_contract_tests_match_python_reference(spark, messy_dir):
    tables, expected = generate_messy_extracts(seed=1), []
    accepted_values = {
        "currency": {"GBP", "USD", "EUR", "SGD", "AUD", "CAD"},
        "currency_code": {"GBP", "USD", "EUR", "SGD", "AUD", "CAD"},
        "customer_segment": {"SMB", "Mid-Market", "Enterprise", "Strategic"},
        "customer_id": {row["customer_id"] for row in tables["billing_customers"]},
    }
    for extract in EXTRACTS:
        for column in extract.columns_of(*ColumnKind):
            kind = extract.columns[column]
            value_counts = Counter(
                typed(row[column], kind) for row in tables[extract.name]
            )
            if column == extract.id_column:
                expected += [
                    (
                        extract.name,
                        column,
                        "unique",
                        value_counts.total() - len(value_counts),
                    ),
                    (extract.name, column, "not_null", 0),
                ]
            elif (
                kind in (ColumnKind.DAY, ColumnKind.PERIOD, ColumnKind.NUMBER)
                and column != "termination_date"
            ):
                expected.append((extract.name, column, "not_null", value_counts[None]))
            elif column in accepted_values:
                invalid_count = sum(
                    count
                    for value, count in value_counts.items()
                    if value not in {None, *accepted_values[column]}
                )
                expected.append(
                    (
                        extract.name,
                        column,
                        (
                            "relationship"
                            if column == "customer_id"
                            else "accepted_values"
                        ),
                        invalid_count,
                    )
                )
    results = collect_sorted_tuples(
        source_contract_tests(spark, messy_dir),
        "table_name column_name test failing_rows status",
    )
    assert results == sorted((*row, "FAIL" if row[-1] else "PASS") for row in expected)


@pytest.fixture(scope="module")
def long_landing(spark, tmp_path_factory):
    """Write a single-partition CSV extract of 250,000 two-line records and return its landing directory."""
    landing_dir = tmp_path_factory.mktemp("landing")
    CSV.write(
        spark.range(0, 250_000, numPartitions=1).selectExpr("id", r"'a\nb' AS note"),
        f"{landing_dir}/notes.csv",
    )
    return str(landing_dir)


def max_records_per_task(df) -> int:
    partition_counts = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    return max(count for _, count in partition_counts.collect())

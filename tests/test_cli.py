import csv
import json

import pytest

from tallyhouse.cli import COMMANDS, main, parse_args
from tallyhouse.sources.extracts import EXTRACTS, LEDGER
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.journal_monitor import JournalMonitor
from tests.messy import generate_messy_extracts
from tests.support import (
    DuckDBReference,
    assert_same_rows,
    records,
    collect_dicts,
    write_extract,
)


def test_builds_table_from_csv_files_end_to_end(spark, messy_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    raw_dir = str(tmp_path / "raw")
    target_dir = str(tmp_path / "warehouse")
    tables = generate_messy_extracts(seed=1)
    for extract in EXTRACTS:
        (landing_dir / extract.domain).mkdir(parents=True, exist_ok=True)
        with open(
            landing_dir / extract.domain / f"{extract.name}.csv",
            "w",
            encoding="utf-8",
            newline="",
        ) as file:
            writer = csv.writer(file, lineterminator="\n")
            writer.writerow(extract.columns)
            for row in tables[extract.name]:
                writer.writerow(
                    json.dumps(value) if isinstance(value, list) else value
                    for value in row.values()
                )

    assert main(["inventory", "--landing", str(landing_dir)]) == 0
    assert main(["load", "--landing", str(landing_dir), "--target", raw_dir]) == 0
    assert main(["validate", "--landing", str(landing_dir), "--target", raw_dir]) == 0
    assert (
        main(
            [
                "build",
                "--source",
                raw_dir,
                "--target",
                target_dir,
                "--tables",
                "dim_vendor",
            ]
        )
        == 0
    )
    assert_same_rows(
        collect_dicts(TableStore(spark, target_dir).read("dim_vendor")),
        DuckDBReference(messy_dir).rows("dim_vendor"),
    )


def test_failed_quality_gate_exits_with_one_and_persists_verdict(
    spark, empty_dir, tmp_path, capsys
):
    assert main(["gate", "--source", empty_dir, "--target", str(tmp_path)]) == 1
    assert "budget_targets" in capsys.readouterr().out
    assert tuple(
        TableStore(spark, str(tmp_path)).read("source_quality_verdict").first()
    ) == (10, 1, 0, "FAIL")


def test_missing_directory_is_reported_without_traceback(spark, tmp_path, capsys):
    assert main(["inventory", "--landing", str(tmp_path / "nowhere")]) == 1
    assert "does not exist" in capsys.readouterr().err


def test_superseded_versions_are_listed_for_retention(
    spark, empty_dir, tmp_path, capsys
):
    for _ in range(2):
        assert (
            main(
                [
                    "publish",
                    "unbalanced_journals",
                    "--source",
                    empty_dir,
                    "--target",
                    str(tmp_path),
                ]
            )
            == 0
        )
    capsys.readouterr()
    assert main(["superseded", "--target", str(tmp_path)]) == 0
    assert len(capsys.readouterr().out.split()) == 1


def test_follow_streams_available_files_and_exits(spark, tmp_path):
    lines = records("journal_line_id journal_id debit_*", ("L1", "J1", "5"))
    write_extract(tmp_path / "arrivals" / LEDGER.name / "first.parquet", LEDGER, lines)
    assert (
        main(
            [
                "follow",
                "journals",
                "--arrivals",
                str(tmp_path / "arrivals"),
                "--target",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert JournalMonitor(spark, str(tmp_path)).unbalanced().count() == 1


def test_batch_merge_is_idempotent(spark, tmp_path):
    lines = records("journal_line_id posting_period debit_*", ("L1", "2026-01", "5"))
    write_extract(tmp_path / "batch" / f"{LEDGER.name}.parquet", LEDGER, lines)
    argv = [
        "merge",
        "balances",
        "--source",
        str(tmp_path / "batch"),
        "--target",
        str(tmp_path),
        "--batch",
        "1",
    ]
    assert main(argv) == main(argv) == 0
    assert (
        TableStore(spark, str(tmp_path)).read("running_balances").first().closing_gbp
        == 5
    )


def test_publishes_and_merges_ledger_from_part_files_end_to_end(
    spark, tmp_path, capsys
):
    landing_dir = tmp_path / "landing"
    raw_dir = str(tmp_path / "raw")
    target_dir = str(tmp_path / "ledger")
    base_row = {
        "journal_id": "J1",
        "account_code": "1100",
        "currency": "GBP",
        "dc_indicator": "D",
    }
    landing_dir.mkdir()
    (landing_dir / "empty.csv").touch()
    for row in records(
        "journal_line_id posting_period debit_* credit_*",
        ("L1", "2026-01", 5, 0),
        ("L2", "", 5, 0),
    ):
        with open(
            landing_dir / f"{row['journal_line_id']}.csv", "w", newline=""
        ) as file:
            writer = csv.DictWriter(file, LEDGER.columns)
            writer.writeheader()
            writer.writerow(base_row | row)

    assert (
        main(["parts", LEDGER.name, "--landing", str(landing_dir), "--target", raw_dir])
        == 1
    )
    assert "empty or unreadable" in capsys.readouterr().out
    assert main(["release", "--source", raw_dir, "--target", target_dir]) == 1
    assert (
        main(
            [
                "merge",
                "ledger",
                "--source",
                raw_dir,
                "--target",
                target_dir,
                "--batch",
                "1",
            ]
        )
        == 0
    )
    store = TableStore(spark, target_dir)
    assert [
        store.read(name).count() for name in ("published_ledger", "fct_gl_actuals")
    ] == [1, 2]


def test_strict_build_accepts_messy_sources_and_agree_reports_mismatches(
    spark, messy_dir, tmp_path, capsys
):
    assert (
        main(["build", "--strict", "--source", messy_dir, "--target", str(tmp_path)])
        == 0
    )
    assert (
        main(
            ["--rows", "999", "agree", "--source", messy_dir, "--target", str(tmp_path)]
        )
        == 1
    )
    assert "state_event_tieout|UNDATED" in capsys.readouterr().out


@pytest.mark.parametrize("command", [command.__name__ for command in COMMANDS])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        parse_args([command, "--help"])
    assert f"tallyhouse {command}" in capsys.readouterr().out

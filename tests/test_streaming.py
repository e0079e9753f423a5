import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.operators.frames import constant_rows
from tallyhouse.sources.extracts import ALLOCATIONS, EVENTS, INVOICES, LEDGER
from tallyhouse.sources.staging import Extract
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming import sinks
from tallyhouse.streaming.balances import RunningBalances
from tallyhouse.streaming.event_intake import ACCEPTED, QUARANTINE_TABLE, EventIntake
from tallyhouse.streaming.journal_monitor import JournalMonitor
from tallyhouse.streaming.settlement import InvoiceSettlement
from tallyhouse.streaming.subscription_state import SubscriptionStates
from tests.support import records, collect_sorted_tuples, write_extract


def write_landing_file(base_dir: Path, extract: Extract, rows: list[dict]) -> str:
    landing_dir = base_dir / extract.name
    write_extract(
        landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet", extract, rows
    )
    return str(landing_dir)


def fail(*arguments):
    raise OSError("storage is unavailable")


def test_ingests_events_exactly_once_despite_redelivery_and_crash(
    spark, tmp_path, monkeypatch
):
    first, late, undated = records(
        "event_id event_date event_type arr_delta_*",
        ("E1", "2026-05-01", "NEW", "120"),
        ("E2", "2019-01-01", "churn", "-12"),
        ("E3", "TBC", "new", "1"),
        subscription_id="S1",
    )
    target_dir = str(tmp_path / "target")
    EventIntake(spark, target_dir).start(
        write_landing_file(tmp_path, EVENTS, [first, first])
    ).awaitTermination()

    landing_dir = write_landing_file(tmp_path, EVENTS, [first, late, undated])
    failing_ingestor = EventIntake(spark, target_dir)
    original_append = failing_ingestor.store.append

    def fail_on_quarantine_append(table, *arguments):
        if table == QUARANTINE_TABLE:
            raise OSError("storage is unavailable")
        return original_append(table, *arguments)

    monkeypatch.setattr(failing_ingestor.store, "append", fail_on_quarantine_append)
    with pytest.raises(StreamingQueryException):
        failing_ingestor.start(landing_dir).awaitTermination()

    ingestor = EventIntake(spark, target_dir)
    ingestor.start(
        write_landing_file(tmp_path, EVENTS, [late, undated])
    ).awaitTermination()
    assert collect_sorted_tuples(ingestor.store.read(ACCEPTED), "event_id") == [
        ("E1",),
        ("E2",),
    ]
    assert collect_sorted_tuples(
        ingestor.store.read(QUARANTINE_TABLE), "event_id reason"
    ) == [("E3", "BAD_DATE")]
    assert collect_sorted_tuples(
        ingestor.movement(), "outcome period event_type event_count arr_delta_gbp"
    ) == [
        ("ACCEPTED", "2019-01", "churn", 1, -12),
        ("ACCEPTED", "2026-05", "new", 1, 120),
        ("BAD_DATE", "NONE", "NONE", 1, 1),
    ]


def test_settlement_handles_allocation_arriving_before_invoice(spark, tmp_path):
    early, remainder = records(
        "allocation_id invoice_id allocated_amount_*",
        ("A1", "i1", "60"),
        ("A2", "I1", "39.99"),
    )

    def run_settlement(invoices: list[dict], allocations: list[dict]) -> list[tuple]:
        job = InvoiceSettlement(spark, str(tmp_path / "target"))
        job.start(
            write_landing_file(tmp_path, INVOICES, invoices),
            write_landing_file(tmp_path, ALLOCATIONS, allocations),
        ).awaitTermination()
        return collect_sorted_tuples(
            job.invoices.read(), "invoice_id allocation_count settlement"
        )

    assert run_settlement([], [early]) == [("I1", 1, "No Invoice")]
    assert run_settlement(records("invoice_id total_*", ("I1", "100")), [early]) == [
        ("I1", 1, "Partial")
    ]
    assert run_settlement([], [remainder, early]) == [("I1", 2, "Full")]


def test_journal_is_no_longer_unbalanced_once_all_lines_arrive(spark, tmp_path):
    debit, credit, unmatched_credit = records(
        "journal_line_id journal_id posting_period debit_* credit_*",
        ("L1", "J1", "2026-05", "10", "0"),
        ("L2", "j1", "2026-04", "0", "10"),
        ("L3", "J2", None, "0", "3"),
    )

    def run_monitor(*lines: dict) -> JournalMonitor:
        monitor = JournalMonitor(spark, str(tmp_path / "target"))
        monitor.start(
            write_landing_file(tmp_path, LEDGER, list(lines))
        ).awaitTermination()
        return monitor

    assert collect_sorted_tuples(
        run_monitor(debit, unmatched_credit).unbalanced(), "journal_id net_gbp"
    ) == [("J1", 10), ("J2", -3)]
    monitor = run_monitor(debit, credit)
    assert collect_sorted_tuples(monitor.unbalanced(), "journal_id net_gbp") == [
        ("J2", -3)
    ]
    assert collect_sorted_tuples(
        monitor.by_period(), "period line_count unbalanced_count gap_gbp"
    ) == [("2026-04", 2, 0, 0), ("NONE", 1, 1, 3)]


def test_imbalances_within_tolerance_accumulate_across_batches(spark, tmp_path):
    for line in records(
        "journal_line_id", ["L1"], ["L2"], journal_id="J1", debit_gbp="0.01"
    ):
        landing_dir = write_landing_file(tmp_path, LEDGER, [line])
    monitor = JournalMonitor(spark, str(tmp_path / "target"))
    monitor.start(landing_dir, files_per_batch=1).awaitTermination()
    assert collect_sorted_tuples(monitor.unbalanced(), "journal_id net_gbp") == [
        ("J1", Decimal("0.02"))
    ]


def test_upsert_table_skips_replayed_batches_and_auto_compacts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "MERGE_FAN_IN", 3)
    table = sinks.UpsertTable(
        TableStore(spark, str(tmp_path)), "scores", "name", "name string, score int"
    )
    for batch_id, rows in [
        ("1", [("a", 1), ("b", 1)]),
        ("2", [("a", 2)]),
        ("3", [("c", 3)]),
        ("1", [("a", 0)]),
        ("4", [("b", 4)]),
    ]:
        table.upsert(constant_rows(spark, table.columns, rows), batch_id)
    assert collect_sorted_tuples(table.read(), "name score") == [
        ("a", 2),
        ("b", 4),
        ("c", 3),
    ]
    assert len(table.store.current_paths("scores")) == 2


def test_append_batch_compacts_to_limit_directory_count(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), sole_writer=True)
    dir_counts = []
    for number in range(50):
        sinks.append_batch(
            store,
            "log",
            constant_rows(spark, "number int", [[number]]),
            f"batch-{number}",
        )
        dir_counts.append(len(store.current_paths("log")))
    assert (max(dir_counts), dir_counts[-1]) == (8, 5)
    assert collect_sorted_tuples(
        TableStore(spark, str(tmp_path)).read("log"), "number"
    ) == [(number,) for number in range(50)]


def test_key_lookup_prunes_bucket_partitions(spark, tmp_path):
    table = sinks.UpsertTable(
        TableStore(spark, str(tmp_path)),
        "scores",
        "id",
        "id long, score long",
        "id % 5",
    )
    table.upsert(spark.range(100).selectExpr("id", "0 AS score"), "first")
    table.upsert(spark.range(10).selectExpr("id", "1 AS score"), "second")
    matched_df = table.rows_for(constant_rows(spark, "id long", [[7], [12], [502]]))
    assert collect_sorted_tuples(matched_df, "id score") == [(7, 1), (12, 0)]
    filters = re.findall(
        r"PartitionFilters: \[(.*?)\]",
        matched_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert len(filters) == 2 and all(
        re.search(r"bucket#\d+ = 2", predicate) for predicate in filters
    )


def test_monitor_counts_batch_once_after_failure_between_table_writes(
    spark, tmp_path, monkeypatch
):
    landing_dir = write_landing_file(
        tmp_path,
        LEDGER,
        records("journal_line_id journal_id debit_*", ("L1", "J1", "5")),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(sinks.UpsertTable, "upsert", fail)
        JournalMonitor(spark, str(tmp_path / "target")).start(
            landing_dir
        ).awaitTermination()
    monitor = JournalMonitor(spark, str(tmp_path / "target"))
    monitor.start(landing_dir).awaitTermination()
    assert collect_sorted_tuples(
        monitor.by_period(), "journal_count line_count gap_gbp"
    ) == [(1, 1, 5)]


def test_out_of_order_event_does_not_overwrite_newer_subscription_state(
    spark, warehouse_of, tmp_path
):
    events = records(
        "event_id subscription_id event_date event_type is_defect_flag",
        ("E1", "S1", "2025-06-01", "churn", "0"),
        ("E2", "S1", "2025-01-01", "new", "0"),
        ("E3", "S2", "2025-01-01", "new", "0"),
        ("E4", "S2", "2025-02-01", "Pause", "0"),
        ("E5", "S2", "2025-03-01", "new", "1"),
    )
    events_df = warehouse_of(subscription_events=events).frame(EVENTS)
    for batch_id, event_ids in [
        (1, "'E1', 'E3'"),
        (2, "'E2', 'E4', 'E5'"),
        (3, "'E1', 'E3'"),
    ]:
        states = SubscriptionStates(spark, str(tmp_path))
        states.apply(events_df.filter(f"event_id IN ({event_ids})"), batch_id)
    assert collect_sorted_tuples(
        states.current(), "subscription_id event_id state"
    ) == [("S1", "E1", "Churned"), ("S2", "E4", "Paused")]


def test_batch_does_not_read_rows_written_by_earlier_batches(
    spark, warehouse_of, tmp_path, monkeypatch
):
    events = records(
        "event_id event_date",
        *((f"E{n}", f"2025-{9 - n}-1") for n in range(5)),
        subscription_id="S1",
    )
    events_df = warehouse_of(subscription_events=events).frame(EVENTS)
    states = SubscriptionStates(spark, str(tmp_path))
    monitor = JournalMonitor(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(sinks.UpsertTable, "_revisions", fail)
        for batch_id in range(5):
            states.apply(events_df.filter(f"event_id = 'E{batch_id}'"), batch_id)
        for line in records(
            "journal_line_id", ["L1"], ["L2"], journal_id="J1", debit_gbp="1"
        ):
            landing_dir = write_landing_file(tmp_path, LEDGER, [line])
        monitor.start(landing_dir, files_per_batch=1).awaitTermination()
    assert collect_sorted_tuples(states.current(), "event_id") == [("E0",)]
    assert collect_sorted_tuples(monitor.by_period(), "line_count gap_gbp") == [(2, 2)]


def test_late_posting_restates_later_months_once(spark, warehouse_of, tmp_path):
    lines = records(
        "journal_line_id posting_period debit_*",
        ("L1", "2026-03", "10"),
        ("L2", "2026-01", "5"),
    )
    ledger_df = warehouse_of(gl_journal_lines=lines).frame(LEDGER)
    for batch_id in (1, 2, 2, 1):
        balances = RunningBalances(spark, str(tmp_path))
        balances.apply(ledger_df.filter(f"journal_line_id = 'L{batch_id}'"), batch_id)
    assert collect_sorted_tuples(
        balances.current(), "month closing_gbp last_batch"
    ) == [
        (date(2026, 1, 1), 5, 2),
        (date(2026, 3, 1), 15, 1),
    ]


def test_redelivered_line_is_counted_once_after_failed_batch(
    spark, warehouse_of, tmp_path, monkeypatch
):
    lines = records(
        "journal_line_id debit_*",
        ("L1", "1"),
        ("L2", "20"),
        ("L3", "300"),
        posting_period="2026-01",
    )
    ledger_df = warehouse_of(gl_journal_lines=lines).frame(LEDGER)

    def apply_batch(batch_id: int, line_ids: str) -> None:
        RunningBalances(spark, str(tmp_path)).apply(
            ledger_df.filter(f"contains('{line_ids}', journal_line_id)"), batch_id
        )

    apply_batch(1, "L1")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="unavailable"):
        patch.setattr(sinks.SnapshotTable, "update", fail)
        apply_batch(2, "L1 L2 L3")
    apply_batch(3, "L1 L2")
    apply_batch(2, "L1 L2 L3")
    apply_batch(4, "L2 L3")
    assert collect_sorted_tuples(
        RunningBalances(spark, str(tmp_path)).current(), "line_count closing_gbp"
    ) == [(3, 321)]

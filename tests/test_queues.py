"""Tests for FIFO matching and the two jobs that use it to clear reconciliation breaks."""

from collections import defaultdict, deque
from random import Random

from tallyhouse.ledger.rematching import REMATCHED_JOURNALS
from tallyhouse.operators import ordered
from tallyhouse.operators.frames import constant_rows
from tallyhouse.operators.queues import Queue, match_fifo
from tallyhouse.receivables.application import (
    CASH_APPLICATION_PROPOSALS,
    find_unfinished_accounts,
)
from tests.support import records, collect_sorted_tuples


def allocate_fifo_reference(supplies: list[tuple], demands: list[tuple]) -> set[tuple]:
    queues = defaultdict(lambda: (deque(), deque()))
    for side, entries in enumerate([supplies, demands]):
        for key, _, entry_id, amount in sorted(
            entries, key=lambda entry: (entry[1] is None, entry[1] or 0, entry[2])
        ):
            if (amount or 0) > 0:
                queues[key][side].append((entry_id, amount))
    allocations = set()
    for key, (supply_queue, demand_queue) in queues.items():
        while supply_queue and demand_queue:
            (supply_id, supply_amount), (demand_id, demand_amount) = (
                supply_queue.popleft(),
                demand_queue.popleft(),
            )
            amount = min(supply_amount, demand_amount)
            allocations.add(
                (
                    key,
                    supply_id,
                    demand_id,
                    amount,
                    supply_amount - amount,
                    demand_amount - amount,
                )
            )
            if supply_amount > amount:
                supply_queue.appendleft((supply_id, supply_amount - amount))
            if demand_amount > amount:
                demand_queue.appendleft((demand_id, demand_amount - amount))
    return allocations


def test_match_fifo_equals_sequential_reference(spark, monkeypatch):
    # A small block size splits the hot key's queues across many blocks, as happens on a large table.
    monkeypatch.setattr(ordered, "ROWS_PER_BLOCK", 8)
    rng = Random(3)
    keys = [None, *[0] * 10, *range(20)]
    days = [None, *range(9)]
    amounts = [None, -2, 0, 1, 1, 2, 3, 5, 60]
    sides = [
        [
            (rng.choice(keys), rng.choice(days), n, rng.choice(amounts))
            for n in range(300)
        ]
        for _ in "ab"
    ]
    supply, demand = (
        Queue(
            constant_rows(spark, "k int, day int, id int, n int", rows),
            "day",
            "id",
            "n",
        )
        for rows in sides
    )
    actual = collect_sorted_tuples(
        match_fifo("k", supply, demand),
        "k supply.id demand.id amount supply_left demand_left",
    )
    assert (
        set(actual) == allocate_fifo_reference(*sides)
        and len(actual) == len(set(actual)) > 150
    )


def test_applies_oldest_payment_to_earliest_due_invoice(warehouse_of):
    payments = records(
        "payment_id customer_id currency payment_date payment_status payment_amount_*",
        ("P1", "C1", "GBP", "2026-01-10", "Partially Applied", "150"),
        ("P2", "C1", "GBP", "2026-01-05", "Unapplied", "30"),
        ("P2", "C1", "GBP", "2026-01-05", "Unapplied", "30"),
        ("P3", "C1", "GBP", "2026-01-01", "Failed", "500"),
        ("P4", "C1", "USD", "2026-01-01", "Unapplied", "500"),
        ("P5", None, "GBP", "2026-01-01", "Unapplied", "500"),
    )
    invoices = records(
        "invoice_id customer_id due_date invoice_status total_*",
        ("I1", "C1", "2026-02-01", "Partially Paid", "100"),
        ("I2", "C1", None, None, "90"),
        ("I3", "C1", "2026-01-01", "DISPUTED", "70"),
        ("I4", "C1", "2026-01-01", "Open", "0.01"),
        ("I5", None, "2026-01-01", "Open", "70"),
        currency="GBP",
    )
    allocations = records(
        "allocation_id payment_id invoice_id allocated_amount_*",
        ("A1", "P1", "I1", "50"),
    )
    warehouse = warehouse_of(
        billing_payments=payments,
        billing_invoices=invoices,
        payment_allocations=allocations,
    )
    proposals_df = warehouse.publish(CASH_APPLICATION_PROPOSALS)
    assert collect_sorted_tuples(
        proposals_df,
        "payment_id invoice_id applied_local still_unapplied_local still_open_local",
    ) == [
        ("P1", "I1", 20, 80, 0),
        ("P1", "I2", 80, 0, 10),
        ("P2", "I1", 30, 0, 20),
    ]
    open_balance_dfs = warehouse.frames(*CASH_APPLICATION_PROPOSALS.inputs)
    assert (
        find_unfinished_accounts(
            proposals_df.filter("payment_id = 'P1'"), *open_balance_dfs
        ).count()
        == 1
    )


def test_rematches_orphan_journals_without_reusing_documents(warehouse_of):
    invoices = records(
        "invoice_id customer_id invoice_date total_*",
        ("POSTED", "C1", "2026-03-01", "100"),
        ("JANUARY", "C1", "2026-01-01", "100"),
        ("MARCH", "C1", "2026-03-01", "100"),
        ("ALONE", "C2", "2026-01-01", "100.004"),
        ("NOBODYS", None, "2026-01-01", "100"),
    )
    lines = records(
        "journal_line_id journal_id source_document_id customer_id journal_date debit_*",
        ("L0", "J0", "POSTED", "C1", "2026-03-01", "100"),
        ("L1", "J1", None, "C1", "2026-03-01", "100"),
        ("L2", "J2", None, "C1", "2026-04-01", "100"),
        ("L3", "J3", None, "C1", None, "100"),
        ("L4", "J4", "ALOEN", "C2", "2026-01-09", "60"),
        ("L5", "J4", "ALOEN", None, "2026-01-09", "40"),
        ("L6", "J0", None, "C1", "2026-03-01", "100"),
        ("L7", None, None, None, "2026-01-01", "100"),
        source_document_type="Invoice",
        account_code="1100",
    )
    matches_df = warehouse_of(billing_invoices=invoices, gl_journal_lines=lines).frame(
        REMATCHED_JOURNALS
    )
    assert collect_sorted_tuples(
        matches_df,
        "journal_id booked_as document_id like_journals like_documents status",
    ) == [
        (None, "UNASSIGNED", None, 1, 0, "Unmatched"),
        ("J0", "UNASSIGNED", "POSTED", None, None, "Same Journal"),
        ("J1", "UNASSIGNED", "MARCH", 3, 2, "Same Day"),
        ("J2", "UNASSIGNED", "JANUARY", 3, 2, "By Date Order"),
        ("J3", "UNASSIGNED", None, 3, 2, "Unmatched"),
        ("J4", "ALOEN", "ALONE", 1, 1, "Only Candidate"),
    ]

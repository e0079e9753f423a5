"""Tests for LIFO matching and for matching reversals to their original journals."""

from collections import defaultdict
from datetime import date
from random import Random

from tallyhouse.ledger.reversals import JOURNAL_REVERSALS
from tallyhouse.operators import ordered
from tallyhouse.operators.frames import constant_rows
from tallyhouse.operators.stacks import match_lifo
from tests.support import records, collect_sorted_tuples

SALE_LINES = [("1100", 120), ("2100", -50), ("2100", -50), ("2500", -20)]


def test_match_lifo_agrees_with_python_stack_across_hot_key_blocks(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_BLOCK", 16)
    rng = Random(3)
    keys = [rng.choice([None, None, rng.randrange(30)]) for _ in range(900)]
    entries = [
        (position, key, rng.choice([True, True, False, None]))
        for position, key in enumerate(keys)
    ]
    stacks, expected = defaultdict(list), []
    for position, key, is_closing in entries:
        if is_closing:
            expected.append((position, stacks[key].pop() if stacks[key] else None))
        else:
            stacks[key].append(position)

    df = constant_rows(spark, "place int, key int, step boolean", entries)
    matched_df = match_lifo(df, "key", "place", closes="step")
    assert collect_sorted_tuples(matched_df, "closing.place opening.place") == expected
    assert 0 < sum(opening is None for _, opening in expected) < len(expected) / 2


def make_journal(
    journal_id: str, document_id: str | None, journal_date: str | None, lines=SALE_LINES
) -> list[dict]:
    """Build journal lines. An ID starting with R produces a reversal of `lines`, flagged on its first line only."""
    is_reversal = journal_id.startswith("R")
    signed_lines = (
        [(account, -net) for account, net in reversed(lines)] if is_reversal else lines
    )
    return records(
        "journal_line_id account_code debit_* credit_* is_reversal",
        *(
            (
                f"{journal_id}-{index}",
                account,
                str(max(net, 0)),
                str(max(-net, 0)),
                str(is_reversal and not index),
            )
            for index, (account, net) in enumerate(signed_lines)
        ),
        journal_id=journal_id,
        source_document_id=document_id,
        journal_date=journal_date,
        posting_period=journal_date and journal_date[:7],
    )


def test_reversal_matches_latest_unreversed_journal_with_opposite_lines(warehouse_of):
    lines = [
        # Posted twice and reversed three times. J2 is also duplicated in the extract.
        *make_journal("J1", "A", "2026-01-30"),
        *make_journal("J2", "A", "2026-02-02") * 2,
        *make_journal("R1", "A", "2026-02-02"),
        *make_journal("R2", " a", "2026-02-09"),
        *make_journal("R3", "A", "2026-02-10"),
        # R4 predates the posting; R5 has the same totals but different line amounts.
        *make_journal("R4", "B", "2026-03-01"),
        *make_journal("J3", "B", "2026-03-02"),
        *make_journal(
            "R5",
            "B",
            "2026-03-03",
            [("1100", 120), ("2100", -40), ("2100", -60), ("2500", -20)],
        ),
        *make_journal("J4", None, "2026-04-01"),
        *make_journal("R6", None, None),
    ]
    reversals_df = warehouse_of(gl_journal_lines=lines).publish(JOURNAL_REVERSALS)
    assert collect_sorted_tuples(
        reversals_df,
        "journal_id document_id original_journal_id original_period days_standing status",
    ) == [
        ("R1", "A", "J2", date(2026, 2, 1), 0, "Same Period"),
        ("R2", "A", "J1", date(2026, 1, 1), 10, "Other Period"),
        ("R3", "A", None, None, None, "No Original"),
        ("R4", "B", None, None, None, "No Original"),
        ("R5", "B", None, None, None, "No Original"),
        ("R6", "UNASSIGNED", "J4", date(2026, 4, 1), None, "Period Unknown"),
    ]
    assert set(collect_sorted_tuples(reversals_df, "line_count amount_gbp")) == {
        (4, 120)
    }

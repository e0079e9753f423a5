"""Tests for counting distinct customers across overlapping intervals and for annual cohort retention."""

from collections import Counter
from datetime import date
from random import Random

import pytest

from tallyhouse.operators.frames import assign, constant_rows
from tallyhouse.operators.spells import sum_intervals_by_month, merge_intervals
from tallyhouse.subscriptions.cohorts import COHORT_MONTHS, COHORT_RETENTION
from tallyhouse.subscriptions.mrr import COMPANY_MRR
from tests.support import records, collect_sorted_tuples


def month(offset: int) -> date:
    """Return the first day of the month that is `offset` months after December 2024."""
    return date(2024 + (offset + 11) // 12, (offset + 11) % 12 + 1, 1)


@pytest.fixture(scope="module")
def spells():
    rng = Random(5)
    starts = ((rng.randrange(12), rng.randrange(40)) for _ in range(90))
    return [
        (key, start, start + rng.choice([-1, 0, 0, 1, 2, 9]), rng.randint(-3, 3))
        for key, start in starts
    ]


@pytest.fixture(scope="module")
def spell_rows(spark, spells):
    rows = [
        (key, month(start), month(end), amount) for key, start, end, amount in spells
    ]
    return constant_rows(
        spark, "key int, month date, last_month date, amount int", rows
    )


def test_interval_sums_match_brute_force_monthly_totals(spells, spell_rows):
    expected = Counter()
    for key, start, end, amount in spells:
        expected.update(
            {(key, month(offset)): amount for offset in range(start, end + 1)}
        )
    totals_df = sum_intervals_by_month(spell_rows, "key", ["amount"])
    assert collect_sorted_tuples(totals_df, "key month amount") == sorted(
        (*key_month, amount) for key_month, amount in expected.items()
    )


def test_merged_intervals_cover_each_month_exactly_once(spells, spell_rows):
    expected = {
        (key, month(offset), 1)
        for key, start, end, _ in spells
        for offset in range(start, end + 1)
    }
    merged_df = assign(merge_intervals(spell_rows, "key"), times="1")
    assert collect_sorted_tuples(
        sum_intervals_by_month(merged_df, "key", ["times"]), "key month times"
    ) == sorted(expected)


def test_active_mrr_does_not_depend_on_arr(warehouse_of):
    events = records(
        "event_id subscription_id event_type mrr_delta_* arr_delta_*",
        ("E1", "S1", "new", "10", "0"),
        ("E2", "S2", "new", "0.0049", "12"),
        ("E3", "S3", "pause", "7", "84"),
        event_date="2026-01-05",
    )
    assert collect_sorted_tuples(
        warehouse_of(subscription_events=events).frame(COMPANY_MRR),
        "active_count active_mrr",
    ) == [(1, 10)]


def follow(spark, **arr_by_customer: list[int | None]) -> list[tuple]:
    rows = [
        (customer, "SMB" if customer != "other" else "Enterprise", month(offset), arr)
        for customer, monthly_arr in arr_by_customer.items()
        for offset, arr in enumerate(monthly_arr)
        if arr is not None
    ]
    schema = "customer_id string, customer_segment string, month date, active_arr decimal(38,4)"
    retention_df = COHORT_RETENTION(COHORT_MONTHS(constant_rows(spark, schema, rows)))
    assert retention_df.filter("grr > least(1, nrr)").isEmpty()
    return collect_sorted_tuples(
        retention_df,
        "month opening_customers retained_customers opening_arr closing_arr gross_retained_arr",
    )


def test_retention_includes_reactivations_excludes_new_customers_and_caps_gross_arr(
    spark,
):
    assert follow(
        spark, returning=[100, 0, 60], growing=[50, 200, 200], newcomer=[0, 500, 500]
    ) == [
        (month(1), 2, 1, 150, 200, 50),
        (month(2), 2, 2, 150, 260, 110),
    ]


def test_cohort_is_reported_for_month_with_no_active_members(spark):
    assert follow(spark, gone=[100], other=[None, None, 5]) == [
        (month(2), 1, 0, 100, 0, 0)
    ]


def test_december_closes_one_cohort_and_opens_the_next(spark):
    rows = follow(spark, old=[100] * 12 + [80, 80], won=[None] * 6 + [40] * 7 + [10])
    assert rows[-2:] == [(month(12), 1, 1, 100, 80, 80), (month(13), 2, 2, 120, 90, 90)]

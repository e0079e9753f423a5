"""Tests for customer retention by vintage (monthly acquisition cohort)."""

from datetime import date

from tallyhouse.subscriptions.vintages import VINTAGE_RETENTION
from tests.support import records, collect_sorted_tuples

JANUARY = date(2026, 1, 1)
MARCH = date(2026, 3, 1)


def test_customer_stays_in_vintage_of_first_active_month(warehouse_of):
    events = records(
        "event_id customer_id subscription_id event_date event_type arr_delta_*",
        ("E1", "RETURNING", "S1", "2026-01-05", "new", "100"),
        ("E2", "RETURNING", "S1", "2026-02-05", "churn", "-100"),
        ("E3", "RETURNING", "S2", "2026-04-05", "new", "60"),
        ("E4", "GROWING", "S3", "2026-01-10", "new", "30"),
        ("E5", "GROWING", "S4", "2026-01-20", "new", "20"),
        ("E6", "GROWING", "S3", "2026-03-01", "expansion", "150"),
        ("E7", "TRIAL", "S5", "2026-01-15", "new", "0"),
        ("E8", "TRIAL", "S5", "2026-03-15", "expansion", "40"),
        ("E9", "FLEETING", "S6", "2026-02-01", "new", "500"),
        ("EA", "FLEETING", "S6", "2026-02-20", "churn", "-500"),
    )
    customers = [
        {"customer_id": customer_id}
        for customer_id in ("RETURNING", "GROWING", "TRIAL", "FLEETING")
    ]
    retention_df = warehouse_of(
        subscription_events=events, billing_customers=customers
    ).publish(VINTAGE_RETENTION)
    count_columns = "opening_customers retained_customers unbroken_customers"
    assert collect_sorted_tuples(
        retention_df,
        f"vintage age_months {count_columns} opening_arr closing_arr gross_retained_arr",
    ) == [
        (JANUARY, 0, 2, 2, 2, 150, 150, 150),
        (JANUARY, 1, 2, 1, 1, 150, 50, 50),
        (JANUARY, 2, 2, 1, 1, 150, 200, 50),
        (JANUARY, 3, 2, 2, 1, 150, 260, 110),
        (MARCH, 0, 1, 1, 1, 40, 40, 40),
        (MARCH, 1, 1, 1, 1, 40, 40, 40),
    ]
    assert collect_sorted_tuples(
        retention_df.filter("age_months = 2"), "nrr grr logo_retention"
    ) == [(200 / 150, 50 / 150, 0.5)]

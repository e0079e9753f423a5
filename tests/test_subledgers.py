from datetime import date, timedelta
from decimal import Decimal

from tallyhouse.payables.ageing import FCT_AP_AGEING_SNAPSHOT
from tallyhouse.receivables.ageing import AR_AGEING_SNAPSHOTS
from tallyhouse.receivables.collections import (
    MART_CUSTOMER_COLLECTIONS,
    payment_delay_percentiles,
)
from tallyhouse.receivables.exchange import CONVERTED_RECEIPTS, MISSING_RATES
from tests.support import DuckDBReference, records, sample_dir, collect_sorted_tuples


def test_later_allocations_do_not_change_earlier_snapshots(warehouse_of):
    warehouse = warehouse_of(
        billing_invoices=records(
            "invoice_id invoice_date due_date total_*",
            ("I1", "2026-03-10", "2026-03-31", "100"),
        ),
        payment_allocations=records(
            "allocation_id allocation_date allocated_amount_*",
            ("A1", "2026-01-05", "10"),
            ("A2", "2026-05-31", "89.95"),
            ("A2", "2026-05-31", "89.95"),
            ("A3", "2026-06-03", "1"),
            ("A4", "2026-06-04", "500"),
            ("A5", None, "500"),
            invoice_id="I1",
        ),
    )
    assert collect_sorted_tuples(
        warehouse.publish(AR_AGEING_SNAPSHOTS),
        "snapshot_date open_gbp days_past_due bucket",
    ) == [
        (date(2026, 3, 31), 90, 0, "Current"),
        (date(2026, 4, 30), 90, 30, "1-30"),
        (date(2026, 5, 31), Decimal("0.05"), 61, "Closed"),
        (date(2026, 6, 3), Decimal("-0.95"), 64, "Overpaid"),
    ]


def test_overpayment_does_not_offset_exposure_on_other_invoices(warehouse_of):
    warehouse = warehouse_of(
        billing_invoices=records(
            "invoice_id total_*",
            ("I1", "100"),
            ("I2", "100"),
            invoice_date="2026-01-01",
        ),
        payment_allocations=records(
            "allocation_id allocation_date allocated_amount_*",
            ("A1", "2026-01-11", "150"),
            ("A2", "2026-01-22", "50"),
            invoice_id="I1",
        ),
    )
    mart_df = warehouse.publish(MART_CUSTOMER_COLLECTIONS)
    assert collect_sorted_tuples(
        mart_df, "collection_status open_exposure_gbp avg_days_to_cash"
    ) == [("Fully Collected", 100, 15.5)]


def test_ap_ageing_bucket_boundaries(warehouse_of):
    expected = {
        -1: "Current",
        0: "Current",
        1: "1-30 Days Overdue",
        30: "1-30 Days Overdue",
        31: "31-60 Days Overdue",
        60: "31-60 Days Overdue",
        61: "61-90 Days Overdue",
        90: "61-90 Days Overdue",
        91: "91+ Days Overdue",
    }
    dated_rows = (
        (f"V{days}", str(date(2026, 6, 3) - timedelta(days)), "10") for days in expected
    )
    invoices = records(
        "vendor_invoice_id due_date total_*",
        *dated_rows,
        ("UNDATED", None, "10"),
        ("SETTLED", None, "0.05"),
    )
    ageing_df = warehouse_of(vendor_invoices=invoices).frame(FCT_AP_AGEING_SNAPSHOT)
    assert collect_sorted_tuples(ageing_df, "days_past_due bucket") == [
        (None, "Unknown"),
        *expected.items(),
    ]


def test_missing_exchange_rate_is_reported_and_not_defaulted_to_one(warehouse_of):
    warehouse = warehouse_of(
        billing_payments=records(
            "payment_id currency payment_date payment_amount_*",
            ("P1", "usd", "2026-01-31", "100"),
            ("P2", "USD", "2026-02-01", "100"),
            ("P3", "GBP", None, "100.005"),
            ("P4", "EUR", "2026-01-01", "0.005"),
        ),
        exchange_rates=records(
            "rate_id currency rate_date rate_to_gbp",
            ("R1", "USD", "2026-01-02", "1.234549"),
            ("R2", "USD", "2026-01-30", "1.234551"),
            ("R3", "USD", "2026-02-02", "n/a"),
            ("R4", "EUR", "2026-01-02", "0.999999"),
        ),
    )
    converted_df = warehouse.publish(CONVERTED_RECEIPTS, MISSING_RATES)
    assert collect_sorted_tuples(
        converted_df, "payment_id converted_gbp rate_missing"
    ) == [
        ("P1", Decimal("123.46"), False),
        ("P2", None, True),
        ("P3", Decimal("100.01"), False),
        ("P4", 0, False),
    ]
    assert collect_sorted_tuples(
        warehouse.store.read("missing_rates"), "currency month"
    ) == [("USD", date(2026, 2, 1))]


def test_delay_percentile_rank_error_is_within_half_a_percent(spark):
    source_dir = sample_dir("sf0.1")
    groups = DuckDBReference(source_dir).query(
        """SELECT date_trunc('month', invoice_date)::date AS month, i.currency,
            list(allocation_date - due_date) AS delays
        FROM clean_payment_allocations JOIN clean_billing_invoices i USING (invoice_id)
        WHERE allocated_amount_gbp > 0 AND allocation_date - due_date IS NOT NULL AND invoice_date IS NOT NULL
        GROUP BY ALL""",
        "clean_payment_allocations",
        "clean_billing_invoices",
    )
    estimates = {
        (row.month, row.currency): row
        for row in payment_delay_percentiles(spark, source_dir).collect()
    }
    assert len(estimates) == len(groups)
    for group in groups:
        delays, row = group["delays"], estimates[group["month"], group["currency"]]
        assert row.allocation_count == len(delays)
        for quantile, value in (
            (0.5, row.p50_days),
            (0.9, row.p90_days),
            (0.99, row.p99_days),
        ):
            assert value in delays
            assert sum(delay < value for delay in delays) <= (quantile + 0.005) * len(
                delays
            )
            assert sum(delay <= value for delay in delays) >= (quantile - 0.005) * len(
                delays
            )

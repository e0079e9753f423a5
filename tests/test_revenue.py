from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from random import Random

from tallyhouse.revenue.deferred import DEFERRED_REVENUE_ROLLFORWARD
from tallyhouse.revenue.recognition import (
    REVENUE_RECOGNITION_SCHEDULE,
    UNSCHEDULED_LINES,
)
from tests.support import records, collect_sorted_tuples

INVOICE_LINE_COLUMNS = "invoice_line_id invoice_id line_type service_period_start service_period_end line_amount_*"
INVOICE_ROWS = records("invoice_id invoice_date", ("I1", "2026-05-20"), ("I2", "TBC"))


def prorate_daily_reference(
    start_date: date, end_date: date, amount: Decimal
) -> list[tuple]:
    days_by_month = Counter(
        (start_date + timedelta(n)).replace(day=1)
        for n in range((end_date - start_date).days + 1)
    )
    rows, deferred = [], amount
    for month, day_count in days_by_month.items():
        exact_pence = Fraction(amount) * day_count / days_by_month.total() * 100
        prorated_amount = (
            Decimal(int(abs(exact_pence) + Fraction(1, 2))).scaleb(-2).copy_sign(amount)
        )
        recognised = deferred if month == max(days_by_month) else prorated_amount
        deferred -= recognised
        rows.append((month, day_count, recognised, deferred))
    return rows


def test_schedule_matches_daily_proration_reference(warehouse_of):
    rng = Random(11)
    amounts = [
        "99999999999999.9999",
        "-99999999999999.9999",
        "0",
        "0.0001",
        "0.05",
        "-0.31",
        "100",
        "1234.5678",
    ]
    periods = [
        (date(2099, 12, 31), date(2101, 3, 1)),
        (date(1999, 1, 31), date(2009, 2, 28)),
        (date(2024, 2, 29),) * 2,
    ]
    for _ in range(40):
        start_date = date(2023, 1, 1) + timedelta(rng.randrange(800))
        periods.append(
            (start_date, start_date + timedelta(rng.choice([1, 30, 61, 364, 1095])))
        )
    lines = {
        f"L{n:03d}-{amount}": (*period, amount)
        for n, period in enumerate(periods)
        for amount in amounts
    }
    warehouse = warehouse_of(
        billing_invoices=INVOICE_ROWS,
        billing_invoice_lines=records(
            INVOICE_LINE_COLUMNS,
            *(
                (line_id, "I1", "Recurring SaaS", *map(str, line))
                for line_id, line in lines.items()
            ),
        ),
    )
    schedule_df = warehouse.publish(REVENUE_RECOGNITION_SCHEDULE)
    assert collect_sorted_tuples(
        schedule_df, "invoice_line_id month days recognised_gbp deferred_after_gbp"
    ) == sorted(
        (line_id, *row)
        for line_id, (start_date, end_date, amount) in lines.items()
        for row in prorate_daily_reference(start_date, end_date, Decimal(amount))
    )


def test_unscheduled_lines_are_reported_and_remain_deferred(warehouse_of):
    warehouse = warehouse_of(
        billing_invoices=INVOICE_ROWS,
        billing_invoice_lines=records(
            INVOICE_LINE_COLUMNS,
            ("L1", "I1", "Recurring SaaS", "2026-06-16", "2026-07-15", "100"),
            ("L2", "i1 ", "One-Time Service", None, None, "40"),
            ("L3", "I1", "Hardware", "2026-06-01", "2026-06-30", "1"),
            ("L4", "I1", "Recurring SaaS", "2026-06-01", None, "2"),
            ("L5", "I1", "Recurring SaaS", "2026-06-02", "2026-06-01", "4"),
            ("L6", "I2", "One-Time Service", None, None, "8"),
            ("L7", None, "One-Time Service", None, None, "16"),
        ),
    )
    assert collect_sorted_tuples(
        warehouse.frame(REVENUE_RECOGNITION_SCHEDULE),
        "invoice_line_id month status recognised_gbp",
    ) == [
        ("L1", date(2026, 6, 1), "Actual", 50),
        ("L1", date(2026, 7, 1), "Scheduled", 50),
        ("L2", date(2026, 5, 1), "Actual", 40),
    ]
    assert collect_sorted_tuples(
        warehouse.frame(UNSCHEDULED_LINES), "invoice_line_id reason"
    ) == [
        ("L3", "UNKNOWN_LINE_TYPE"),
        ("L4", "MISSING_SERVICE_PERIOD"),
        ("L5", "REVERSED_SERVICE_PERIOD"),
        ("L6", "UNDATED_INVOICE"),
        ("L7", "NO_INVOICE"),
    ]
    rollforward = collect_sorted_tuples(
        warehouse.publish(DEFERRED_REVENUE_ROLLFORWARD), "month opening_gbp closing_gbp"
    )
    assert [row[1:] for row in rollforward] == [(0, 107), (107, 57), (57, 7)]

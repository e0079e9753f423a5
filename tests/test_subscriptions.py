from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import batched
from random import Random

from tallyhouse.operators import ordered
from tallyhouse.operators.frames import constant_rows
from tallyhouse.periods import Calendar
from tallyhouse.sources.store import TableStore
from tallyhouse.subscriptions import replay
from tallyhouse.subscriptions.arr import MART_ARR_MOVEMENT, MART_CUSTOMER_RETENTION
from tallyhouse.subscriptions.billing import BILLING_RUN, BILLING_RUN_LINES, billing_run
from tallyhouse.subscriptions.pricing import look_up_prices
from tallyhouse.subscriptions.replay import (
    SUBSCRIPTION_TIMELINE_REPLAY,
    UNREPLAYED_EVENTS,
)
from tallyhouse.subscriptions.states import (
    EVENTS_WITHOUT_STATE,
    FCT_SUBSCRIPTION_MONTHLY_STATES,
)
from tests.support import records, collect_sorted_tuples, write_extracts


def test_replay_with_hot_key_matches_python_reference(warehouse_of, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_BLOCK", 64)
    monkeypatch.setattr(replay, "EVENTS_PER_CHUNK", 7)
    monkeypatch.setattr(replay, "CHUNKS_PER_SEGMENT", 4)
    rng = Random(2)
    event_types = ["expansion", "contraction", "price_increase", "renewal"] * 30 + [
        "new",
        "new",
        "churn",
        "pause",
    ]
    events = [
        (
            f"E{n:04d}",
            rng.choice(["HOT", "HOT", f"S{n % 9}"]),
            rng.choice(event_types),
            *rng.choices(["0", "97", "100.005", "103"], [1, 99, 99, 99], k=2),
        )
        for n in range(1500)
    ]
    expected, current_mrr, counts = [], {}, {}
    for event_id, subscription_id, event_type, old_mrr, new_mrr in events:
        before = after = current_mrr.get(subscription_id, Decimal(0))
        if event_type in ("new", "churn", "pause"):
            after = Decimal(new_mrr if event_type == "new" else 0)
        elif event_type != "renewal":
            scaled = (
                before * Decimal(new_mrr) / Decimal(old_mrr)
                if Decimal(old_mrr) > 0
                else before
            )
            after = scaled.quantize(Decimal("0.01"), ROUND_HALF_UP)
        current_mrr[subscription_id], counts[subscription_id] = (
            after,
            counts.get(subscription_id, 0) + 1,
        )
        expected.append(
            (event_id, counts[subscription_id], before, after, 12 * (after - before))
        )

    rng.shuffle(events)
    rows = records(
        "event_id subscription_id event_type previous_mrr_* new_mrr_*",
        *events,
        event_date="2025-01-01",
    )
    replayed_df = warehouse_of(subscription_events=rows + rows[:50]).publish(
        SUBSCRIPTION_TIMELINE_REPLAY
    )
    assert (
        collect_sorted_tuples(
            replayed_df,
            "event_id position previous_mrr_local new_mrr_local arr_delta_gbp",
        )
        == expected
    )


def test_mrr_is_null_after_overflow_until_reset(warehouse_of):
    event_types = ["new", "expansion", "expansion", "renewal", "churn"]
    events = (
        (f"E{n}", event_type, "0.0001", "1e13")
        for n, event_type in enumerate(event_types)
    )
    rows = records(
        "event_id event_type previous_mrr_* new_mrr_*",
        *events,
        subscription_id="S1",
        event_date="2025-1-1",
    )
    replayed_df, unreplayed_df = warehouse_of(subscription_events=rows).frames(
        SUBSCRIPTION_TIMELINE_REPLAY, UNREPLAYED_EVENTS
    )
    assert [
        mrr for _, mrr in collect_sorted_tuples(replayed_df, "position new_mrr_gbp")
    ] == [10**13, 10**30, None, None, 0]
    assert collect_sorted_tuples(unreplayed_df, "event_id reason") == [
        ("E2", "MRR_OVERFLOW"),
        ("E3", "MRR_OVERFLOW"),
    ]


def test_mrr_scaling_rounds_half_up_for_any_magnitude_and_sign(warehouse_of):
    rng = Random(3)
    amounts = batched(
        (
            Decimal(rng.randrange(1, 10 ** rng.randint(1, 18))).scaleb(-4)
            for _ in range(900)
        ),
        3,
    )
    cases = [
        (mrr * rng.choice([1, -1]), old_mrr, new_mrr * rng.choice([1, -1]))
        for mrr, old_mrr, new_mrr in amounts
    ]
    cases += [
        tuple(map(Decimal, case))
        for case in [("0.01", "2", "1"), ("-0.01", "2", "1"), ("0.0099", "2", "1")]
    ]
    events, expected = [], []
    for index, (mrr, old_mrr, new_mrr) in enumerate(cases):
        events += [(f"A{index:03d}", f"S{index}", "new", "0", str(mrr))]
        events += [
            (f"B{index:03d}", f"S{index}", "expansion", str(old_mrr), str(new_mrr))
        ]
        with localcontext(prec=80):
            expected.append(
                (
                    f"B{index:03d}",
                    (mrr * new_mrr / old_mrr).quantize(Decimal("0.01"), ROUND_HALF_UP),
                )
            )
    rows = records(
        "event_id subscription_id event_type previous_mrr_* new_mrr_*",
        *events,
        event_date="2025-01-01",
    )
    replayed_df = warehouse_of(subscription_events=rows).frame(
        SUBSCRIPTION_TIMELINE_REPLAY
    )
    assert (
        collect_sorted_tuples(
            replayed_df.filter("position = 2"), "event_id new_mrr_gbp"
        )
        == expected
    )


def test_calendar_extends_with_extract_date_and_out_of_range_events_are_reported(
    warehouse_of,
):
    events = records(
        "event_id event_date arr_delta_*",
        ("E1", "2027-12-05", "100"),
        ("E2", "2028-01-05", "20"),
        ("E3", "2017-12-31", "3"),
        ("E4", "soon", "4"),
        subscription_id="S1",
    )
    warehouse = warehouse_of(subscription_events=events)
    always_excluded = [("E3", "BEFORE_CALENDAR"), ("E4", "BAD_DATE")]
    assert collect_sorted_tuples(
        warehouse.frame(EVENTS_WITHOUT_STATE), "event_id reason"
    ) == [("E2", "AFTER_CALENDAR"), *always_excluded]
    warehouse.calendar = Calendar(extract_date=date(2028, 2, 3))
    states_df, excluded_df = warehouse.frames(
        FCT_SUBSCRIPTION_MONTHLY_STATES, EVENTS_WITHOUT_STATE
    )
    assert collect_sorted_tuples(states_df, "month ending_arr") == [
        (date(2027, 12, 1), 100),
        (date(2028, 1, 1), 120),
    ]
    assert collect_sorted_tuples(excluded_df, "event_id reason") == always_excluded


def test_events_that_cannot_be_replayed_are_reported(warehouse_of):
    events = records(
        "event_id subscription_id event_date event_type",
        ("E1", " ", None, None),
        ("E2", "S1", "2025-02-30", "new"),
        ("E3", "S1", "2025-02-01", "price increase"),
        ("E4", "S1", "2025-02-01", None),
        ("E5", "S1", "2025-02-01", "NEW"),
    )
    reasons = collect_sorted_tuples(
        warehouse_of(subscription_events=events).frame(UNREPLAYED_EVENTS),
        "event_id reason",
    )
    assert reasons == [
        ("E1", "NO_SUBSCRIPTION"),
        ("E2", "BAD_DATE"),
        ("E3", "BAD_TYPE"),
        ("E4", "BAD_TYPE"),
    ]


def test_arr_waterfall_and_retention_track_customer_lifecycle(warehouse_of):
    events = records(
        "event_id event_date event_type arr_delta_*",
        ("E1", "2025-01-15", "new", "1200"),
        ("E2", "2025-03-01", "contraction", "-300"),
        ("E3", "2025-03-02", "expansion", "-100"),
        ("E4", "2025-04-30", "churn", "-800"),
        ("E5", "2025-05-01", "expansion", "50"),
        subscription_id="S1",
    )
    waterfall_df, retention_df = warehouse_of(subscription_events=events).frames(
        MART_ARR_MOVEMENT, MART_CUSTOMER_RETENTION
    )
    balances = [
        row[1:]
        for row in collect_sorted_tuples(
            waterfall_df, "month beginning_arr ending_arr active_arr waterfall_variance"
        )
    ]
    assert balances == [
        (0, 1200, 1200, 0),
        (1200, 1200, 1200, 0),
        (1200, 800, 800, -100),
        (800, 0, 0, 0),
        (0, 50, 0, 0),
    ]
    retention_rows = [
        row[1:] for row in collect_sorted_tuples(retention_df, "month logo_status grr")
    ]
    assert retention_rows == [
        ("New", None),
        ("Retained", 1),
        ("Retained", 0.75),
        ("Churned", 0),
        ("None", None),
    ]


def test_billing_run_uses_latest_valid_event_and_is_idempotent(spark, tmp_path):
    source_dir = write_extracts(
        tmp_path / "source",
        billing_subscriptions=records(
            "subscription_id billing_frequency contract_start_date payment_terms",
            ("S1", "Annual", "2025-04-01", "Net 90"),
            ("S2", "Monthly", "2026-02-15", "Due on Receipt"),
            currency="GBP",
        ),
        subscription_events=records(
            "event_id subscription_id event_date event_type new_mrr_* new_arr_* is_defect_flag",
            ("E1", "S1", "2025-04-02", "new", "100", "1200", "0"),
            ("E2", "S2", "2026-02-01", "new", "10", "120", "0"),
            ("E3", "S2", "2026-04-01", "expansion", "20", "240", "0"),
            ("E4", "S2", "2026-04-20", "expansion", "999", "0", "1"),
            ("E5", "S2", "2026-05-02", "CHURN", "20", "240", "0"),
        ),
    )
    store = TableStore(spark, str(tmp_path / "target"))
    for _ in range(2):
        billing_run(spark, source_dir, store.root)
    assert collect_sorted_tuples(
        store.read(BILLING_RUN.name), "bill_date line_count total_gbp due_date"
    ) == [
        (date(2026, 3, 1), 1, 12, date(2026, 3, 1)),
        (date(2026, 4, 1), 2, 1464, date(2026, 6, 30)),
        (date(2026, 5, 1), 1, 24, date(2026, 5, 1)),
    ]
    assert store.read(BILLING_RUN_LINES.name).count() == 4


def test_price_lookup_uses_latest_active_price_and_falls_back_to_gbp(spark):
    price_book_df = constant_rows(
        spark,
        "price_id int, currency string, effective_date date, list_price int, is_active boolean",
        [
            (1, "GBP", date(2025, 1, 1), 10, True),
            (2, "GBP", date(2025, 1, 1), 11, True),
            (3, "GBP", date(2026, 1, 1), 12, False),
            (4, "USD", date(2024, 1, 1), 13, True),
        ],
    ).selectExpr("*", "'100' AS product_id", "'SMB' AS customer_segment")
    subscriptions_df = constant_rows(
        spark,
        "subscription_id string, product_id string, customer_segment string, currency string",
        [
            ("S1", "100", "SMB", "USD"),
            ("S2", "100", "SMB", "EUR"),
            ("S3", "100", None, "GBP"),
        ],
    )
    assert collect_sorted_tuples(
        look_up_prices(subscriptions_df, price_book_df),
        "subscription_id price_source price_currency list_price",
    ) == [
        ("S1", "LOCAL", "USD", 13),
        ("S2", "GBP_FALLBACK", "GBP", 11),
        ("S3", "MISSING", None, None),
    ]

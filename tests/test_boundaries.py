"""Boundary-value tests for jobs, with hand-computed results and a row on each side of a boundary."""

from datetime import date, datetime, timedelta

from tests.comparing import assert_rows_equal
from tillmark.plans.insights import behaviour, campaigns, sales
from tillmark.plans.relational.summaries import latency_quantiles
from tillmark.plans.warehouse import accounts, payments, tracking

MONDAY = datetime(2025, 1, 6)
MICROSECOND = timedelta(microseconds=1)


def day(offset: float) -> datetime:
    return MONDAY + timedelta(days=offset)


def make_records(fields: str, *rows: tuple) -> list[dict]:
    return [dict(zip(fields.split(), row, strict=True)) for row in rows]


def make_records_with_ids(id_field: str, fields: str, *rows: tuple) -> list[dict]:
    return make_records(
        f"{id_field} {fields}", *((n, *row) for n, row in enumerate(rows, start=1))
    )


def make_changes(*rows: tuple) -> list[dict]:
    return make_records_with_ids(
        "change_id", "shopper_id change_type changed_ts country segment", *rows
    )


def test_shopper_history_creates_version_only_on_state_change(spark, shop):
    change_log = make_changes(
        (1, "update", day(1), "DE", None),
        (1, "UPDATE", day(2), "XX", None),
        (1, "update", day(4), "de", None),
        (1, "delete", day(3), None, None),
        (1, "insert", day(5), "de", None),
        (2, "delete", day(1), None, None),
        (2, "update", day(1), None, None),
    )
    data_dir = shop(
        shoppers=[{"shopper_id": 1, "country": "DE"}], shopper_changes=change_log * 2
    )

    assert_rows_equal(
        accounts.shopper_history(spark, data_dir),
        [
            (1, 1, "DE", None, None, day(4), False),
            (1, 2, "de", None, day(4), day(3), False),
            (1, 3, "de", None, day(5), None, True),
            (2, 1, None, None, day(1), None, True),
        ],
    )


def test_preview_includes_only_accounts_with_net_changes(spark, shop):
    shoppers = make_records(
        "shopper_id country", (1, "DE"), (2, "DE"), (3, "DE"), (4, None)
    )
    change_log = make_changes(
        (1, "update", day(1), "FR", None),
        (1, "update", day(0), "DE", None),
        (2, "update", day(1), None, "plus"),
        (3, "delete", day(1), None, None),
        (4, "update", day(1), None, None),
        (5, "insert", day(1), None, None),
        (6, "insert", day(1), "DE", None),
        (6, "delete", day(2), None, None),
    )
    assert_rows_equal(
        accounts.preview_account_changes(
            spark, shop(shoppers=shoppers, shopper_changes=change_log)
        ),
        [
            (2, "changed", ["country", "segment"]),
            (3, "removed", None),
            (5, "added", None),
        ],
    )


def test_payments_are_reconciled_to_the_cent(spark, shop):
    # These payments are synthetic test data.
    payment_rows = [
        ("a", "exact", "9.00"),
        ("a", "exact", "1.00"),
        ("a", "exact", "5.0"),
    ]
    payment_rows += [
        ("b", "short", "0.99"),
        ("c", "over", "1.01"),
        ("d", "stray", "1.00"),
    ]
    payment_rows += [
        ("e", "refunded", "1.00"),
        ("f", "refunded", "-1.00"),
        ("g", "shared", "2.00"),
    ]
    feed_lines = [
        ("f", f"{ref},{order},2025-01-06 10:00:00,{amount},,")
        for ref, order, amount in payment_rows
    ]
    purchase_rows = [
        (order, None, 100)
        for order in "exact short over refunded open shared shared".split()
    ]
    purchase_rows += [
        ("shared", "cancelled", None),
        ("void", "cancelled", 7),
        ("loud", "CANCELLED", 7),
    ]
    purchase_rows += [("vague", None, 100), ("vague", None, None)]
    data_dir = shop(
        payment_feed=make_records_with_ids(
            "line_id", "file_name raw_line", *feed_lines
        ),
        purchases=make_records_with_ids(
            "purchase_id", "order_ref status total_cents", *purchase_rows
        ),
    )

    assert_rows_equal(
        payments.reconcile_payments(spark, data_dir),
        [
            ("exact", 1, 100, 100, "settled"),
            ("short", 1, 99, 100, "underpaid"),
            ("over", 1, 101, 100, "overpaid"),
            ("stray", 1, 100, None, "unknown_order"),
            ("refunded", 2, 0, 100, "underpaid"),
            ("open", 0, 0, 100, "unpaid"),
            ("shared", 1, 200, 200, "settled"),
            ("void", 0, 0, 0, "settled"),
            ("loud", 0, 0, 7, "unpaid"),
            ("vague", 0, 0, None, "unknown_total"),
        ],
    )


def test_delivery_is_confirmed_only_within_time_tolerance(spark, shop):
    delivery_times = {
        "a": day(1),
        "b": day(1) + MICROSECOND,
        "c": day(-1),
        "d": day(-1) - MICROSECOND,
    }
    scans = '[{"at": "2025-01-06T01:00:00+01:00", "status": "delivered"}]'
    messages = [
        (f'{{"order_ref": "{order}", "scans": {scans}}}',) for order in delivery_times
    ]
    data_dir = shop(
        tracking_feed=make_records_with_ids("message_id", "payload", *messages),
        purchases=make_records_with_ids(
            "purchase_id", "order_ref delivered_ts", *delivery_times.items()
        ),
    )

    assert_rows_equal(
        tracking.reconcile_deliveries(spark, data_dir).select("order_ref", "outcome"),
        zip("abcd", ["confirmed", "time_mismatch"] * 2),
    )


def test_open_delivery_interval_includes_order_time_and_excludes_delivery_time(
    spark, shop
):
    purchases = make_records_with_ids(
        "purchase_id",
        "channel placed_ts delivered_ts",
        ("web", day(0), day(1)),
        ("web", day(0), day(1) + MICROSECOND),
        ("web", day(0.5), day(0.5)),
        ("web", day(0.5), None),
        ("web", day(1), day(2)),
        ("web", day(1.5), day(2)),
        (None, day(1) - MICROSECOND, day(1)),
    )
    assert_rows_equal(
        sales.open_deliveries(spark, shop(purchases=purchases)),
        [
            ("web", date(2025, 1, 6), 2, 2, day(0)),
            ("web", date(2025, 1, 7), 2, 2, day(1)),
            (None, date(2025, 1, 6), 1, 1, day(1) - MICROSECOND),
        ],
    )


def test_active_shopper_windows_span_exactly_7_and_28_days(spark, shop):
    event_rows = [
        (1, day(1) - MICROSECOND),
        (2, day(6)),
        (2, day(7)),
        (None, day(27)),
        (None, day(28)),
    ]
    events = make_records_with_ids("event_id", "shopper_id received_ts", *event_rows)
    expected = [(0, 1, 1, 1), (6, 1, 2, 2), (7, 1, 1, 2), (27, 0, 0, 2), (28, 0, 0, 1)]

    assert_rows_equal(
        behaviour.rolling_active_shoppers(spark, shop(shop_events=events * 2)),
        [(day(offset).date(), *counts) for offset, *counts in expected],
    )


def test_cohort_weeks_begin_at_start_of_monday(spark, shop):
    purchases = make_records_with_ids(
        "purchase_id",
        "shopper_id placed_ts status",
        (1, day(0) - MICROSECOND, None),
        (1, day(0), "CANCELLED"),
        (1, day(7) - MICROSECOND, None),
        (2, day(-7), "placed"),
        (3, day(-7), "cancelled"),
        (3, day(7), None),
        (None, day(-7), None),
    )
    assert_rows_equal(
        behaviour.cohort_retention(spark, shop(purchases=purchases)),
        [
            (date(2024, 12, 30), 0, 2, 2, 1.0),
            (date(2024, 12, 30), 1, 1, 2, 0.5),
            (date(2025, 1, 13), 0, 1, 1, 1.0),
        ],
    )


def test_quantiles_interpolate_between_valid_latencies(spark, shop):
    latencies = [
        0.0,
        10.0,
        20.0,
        20.0,
        30.0,
        130.0,
        -1e-9,
        float("nan"),
        float("inf"),
        None,
    ]
    rows = [("view", latency) for latency in latencies] + [(None, 7.0), ("cart", -1.0)]
    events = make_records_with_ids("event_id", "event_type latency_ms", *rows)

    assert_rows_equal(
        latency_quantiles(spark, shop(shop_events=events + events[:1] * 5)),
        [("view", 6, 20.0, 80.0, 125.0), (None, 1, 7.0, 7.0, 7.0)],
    )


def test_daily_price_uses_latest_valid_from_and_breaks_ties_by_highest_id(spark, shop):
    prices = make_records_with_ids(
        "price_id",
        "product_id valid_from price_cents",
        (1, day(-30), 100),
        (1, day(2) - MICROSECOND, 200),
        (1, day(2) - MICROSECOND, 210),
        (1, day(1), 999),
        (1, day(2), None),
        (2, day(2), 50),
    )
    expected = [(1, 0, 1, 100), (1, 1, 3, 210), (1, 2, 5, None), (2, 2, 6, 50)]

    assert_rows_equal(
        sales.daily_list_prices(spark, shop(price_history=prices), days=3),
        [
            (product_id, day(offset).date(), *price)
            for product_id, offset, *price in expected
        ],
    )


def test_segment_is_effective_from_its_change_timestamp(spark, shop):
    purchase_rows = [
        (1, day(1) - MICROSECOND, 1),
        (1, day(1), 20),
        (1, day(2) - MICROSECOND, 300),
        (1, day(2), 4_000),
    ]
    data_dir = shop(
        shoppers=[{"shopper_id": 1, "segment": "basic"}],
        shopper_changes=make_changes(
            (1, "update", day(1), None, "plus"), (1, "delete", day(2), "", "")
        ),
        purchases=make_records_with_ids(
            "purchase_id",
            "shopper_id placed_ts total_cents",
            *purchase_rows,
            (None, day(0), None),
        ),
    )
    assert_rows_equal(
        sales.revenue_by_segment_at_purchase(spark, data_dir),
        [(True, "basic", 1, 1), (True, "plus", 2, 320), (False, None, 2, 4_000)],
    )


def test_attribution_splits_revenue_across_clicks_in_inclusive_168_hour_window(
    spark, shop
):
    def make_click(event_ts: datetime, campaign: str) -> tuple:
        return 1, "click", event_ts, None, f'{{"campaign": {campaign}}}'

    events = make_records_with_ids(
        "event_id",
        "shopper_id event_type event_ts amount_cents props",
        make_click(day(0.5) - MICROSECOND, '"early"'),
        make_click(day(0.5), '"spring"'),
        make_click(day(3), "7"),
        make_click(day(7.5), '"spring"'),
        make_click(day(7.5) + MICROSECOND, '"late"'),
        (1, "purchase", day(7.5), 900, None),
        (2, "purchase", day(7.5), None, None),
        (1, "purchase", None, 50, None),
    )
    assert_rows_equal(
        campaigns.attribute_revenue(spark, shop(shop_events=events * 2)),
        [
            (date(2025, 1, 13), False, "spring", 2 / 3, 600.0),
            (date(2025, 1, 13), False, None, 1 / 3, 300.0),
            (date(2025, 1, 13), True, None, 1.0, 0.0),
            (None, True, None, 1.0, 50.0),
        ],
    )

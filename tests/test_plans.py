"""Test the query plan properties that job performance depends on."""

from datetime import datetime, timedelta

import pytest

from tests.comparing import max_partition_fraction, get_physical_plan
from tillmark.catalog import discover_jobs
from tillmark.operators import baskets
from tillmark.operators.skew import find_hot_keys
from tillmark.session import session_settings
from tillmark.sources.tables import read_table

JOBS = discover_jobs()


@pytest.fixture
def plan(spark, sample_shop):
    return lambda name: get_physical_plan(JOBS[name](spark, sample_shop))


def test_predicate_pushdown_and_column_pruning(plan):
    physical_plan = plan("error_events")

    assert "EqualTo(event_type,error)" in physical_plan
    assert (
        "GreaterThanOrEqual(received_ts," in physical_plan
        and "LessThan(received_ts," in physical_plan
    )
    assert "props" not in physical_plan


def test_nested_schema_pruning(plan):
    assert "ship_to:struct<postcode:string>" in plan("undelivered_online_purchases")


@pytest.mark.parametrize(
    "name",
    [
        "tidy_purchases",
        "clean_contacts",
        "purchase_calendar",
        "describe_embeddings",
        "product_tags",
        "barcode_verdicts",
        "largest_purchases",
    ],
)
def test_shuffle_free_jobs_have_no_exchange(plan, name):
    assert "Exchange" not in plan(name)


@pytest.mark.parametrize(
    ("name", "step"),
    [
        ("event_properties", "parseJson"),
        ("reconcile_deliveries", "parseJson"),
        ("reconcile_payments", "regexp_extract_all"),
        ("url_parameters", "ArrowEvalPython"),
        ("median_price_paid", "ArrowEvalPython"),
    ],
)
def test_expensive_operations_are_evaluated_once(spark, sample_shop, name, step):
    optimized_plan = (
        JOBS[name](spark, sample_shop)._jdf.queryExecution().optimizedPlan()
    )
    assert optimized_plan.toString().count(step) == 1


def test_best_sellers_apply_window_group_limit_before_shuffle(plan):
    assert "row_number(), 3, Partial" in plan("category_best_sellers")


@pytest.mark.usefixtures("at_scale")
def test_event_deduplication_shares_shuffle_with_first_join(plan):
    assert plan("enrich_events").count("Exchange") == 4


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_single_device_event_burst_does_not_skew_partitions(
    spark, shop, broadcast_limit
):
    def make_event(event_id: int, device_id: int) -> dict:
        event_ts = datetime(2025, 1, 1) + timedelta(seconds=event_id % 480)
        event_type = "view" if event_id % 5 else "error"
        return {
            "event_id": event_id,
            "device_id": device_id,
            "event_ts": event_ts,
            "event_type": event_type,
        }

    data_dir = shop(shop_events=[make_event(n, max(n, 1_999)) for n in range(100_000)])
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert (
            max_partition_fraction(JOBS["events_before_errors"](spark, data_dir))
            < 1 / 3
        )


def test_large_basket_pairs_do_not_skew_partitions(spark, monkeypatch):
    max_fractions = []
    original_pair_tiles = baskets._pair_tiles

    def pair_tiles_spy(tiles):
        max_fractions.append(max_partition_fraction(original_pair_tiles(tiles)))
        return original_pair_tiles(tiles)

    monkeypatch.setattr(baskets, "_pair_tiles", pair_tiles_spy)
    lines_df = spark.range(10 * 400).selectExpr(
        "id div 400 AS cart", "id % 400 AS item"
    )

    pairs_df = baskets.frequent_pairs(lines_df, "cart", "item", 3)

    assert pairs_df.where("pair_count = 10").count() == 400 * 399 / 2
    assert max_fractions[0] < 1 / 3


def test_find_hot_keys_does_not_call_count_on_file_backed_table(
    spark, large_shop, monkeypatch
):
    events_df = read_table(
        spark, large_shop, "shop_events", "shopper_id", "event_ts", "event_id"
    )
    monkeypatch.setattr(type(events_df), "count", None)
    assert find_hot_keys(events_df, ["shopper_id"], ["event_ts", "event_id"])

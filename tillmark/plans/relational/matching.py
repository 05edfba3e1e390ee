"""Jobs built on outer, semi, anti, range, interval and as-of joins."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from tillmark.functions.times import micros_between
from tillmark.operators.joins import asof_join, interval_join, range_join, skew_join
from tillmark.plans.definitions import is_cancelled
from tillmark.sources.tables import ROW_INDEX_COLUMN, read_table


def purchases_with_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join purchases to their lines, preserving duplicate lines."""
    purchases = read_table(
        spark, data_dir, "purchases", "purchase_id", "order_ref", "true AS has_purchase"
    )
    lines = read_table(spark, data_dir, "purchase_lines", "*", ROW_INDEX_COLUMN)
    match_status = (
        when(isnull("has_purchase"), "line_only")
        .when(isnull("line_no"), "purchase_only")
        .otherwise("both")
    )
    return skew_join(
        lines.drop("unit_cents"), purchases, ["purchase_id"], "full"
    ).select(
        "purchase_id",
        match_status.alias("side"),
        "order_ref",
        "line_no",
        "product_id",
        "quantity",
    )


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events and enrich them with shopper segment and product brand."""
    events = read_table(
        spark, data_dir, "shop_events", "event_id", "shopper_id", "product_id"
    )
    shoppers = read_table(
        spark, data_dir, "shoppers", "shopper_id", "segment", "true AS has_shopper"
    )
    products = read_table(
        spark, data_dir, "products", "product_id", "brand", "true AS has_product"
    )
    with_shopper = skew_join(events, shoppers, ["shopper_id"], "left", deduplicate=True)
    return skew_join(
        with_shopper, products, ["product_id"], "left", like=events
    ).selectExpr(
        *events.columns,
        "has_shopper IS NOT NULL AS shopper_known",
        "has_product IS NOT NULL AS product_known",
        "segment",
        "brand",
    )


def carted_but_never_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shoppers who have a cart event but no non-cancelled purchase.

    The right side of each join is deduplicated by shopper ID first, so hot keys do not cause skew.
    """
    cart_events = read_table(spark, data_dir, "shop_events").where(
        "event_type = 'cart'"
    )
    purchases = read_table(spark, data_dir, "purchases").where(~is_cancelled())
    return (
        read_table(spark, data_dir, "shoppers", "shopper_id", "email", "segment")
        .join(cart_events.select("shopper_id").distinct(), "shopper_id", "left_semi")
        .join(purchases.select("shopper_id").distinct(), "shopper_id", "left_anti")
    )


def eligible_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase to the promotions it qualifies for by time, country and minimum spend."""
    purchases = read_table(
        spark,
        data_dir,
        "purchases",
        "purchase_id",
        "placed_ts",
        "total_cents",
        "ship_to.country AS ship_country",
    )
    promotions = read_table(spark, data_dir, "promotions")
    return (
        range_join(
            purchases, promotions, at="placed_ts", start="starts_ts", end="ends_ts"
        )
        .where("country IS NULL OR country = ship_country")
        .where("min_cents IS NULL OR min_cents <= total_cents")
        .select("purchase_id", "promo_id", "percent_off")
    )


def events_before_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each error to the other events on the same device in the preceding ten minutes."""
    events = read_table(
        spark,
        data_dir,
        "shop_events",
        "device_id",
        "event_ts",
        "event_id",
        "event_type",
    )
    errors = (
        events.where("event_type = 'error'")
        .selectExpr("device_id", "event_ts AS error_ts", "event_id AS error_id")
        .distinct()
    )
    pairs = interval_join(
        events,
        errors,
        ["device_id"],
        event_time="event_ts",
        anchor_time="error_ts",
        before=timedelta(minutes=10),
        deduplicate=True,
    )
    gap = micros_between("event_ts", "error_ts").alias("gap_micros")
    return pairs.where("event_id <> error_id").select(
        "error_id", "event_id", "event_type", gap
    )


def last_click_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase event to the shopper's latest campaign click at or before it."""
    events = read_table(spark, data_dir, "shop_events")
    purchases = events.where("event_type = 'purchase'").select(
        "event_id", "shopper_id", "event_ts"
    )
    clicks = events.where("event_type = 'click'").selectExpr(
        "shopper_id", "event_id AS click_id", "event_ts AS click_ts"
    )
    return asof_join(
        purchases,
        clicks,
        ["shopper_id"],
        left_order=("event_ts", "event_id"),
        right_order=("click_ts", "click_id"),
        deduplicate=True,
    )

"""Pricing, market basket and delivery analytics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, to_date, xxhash64

from tillmark.operators.baskets import frequent_pairs
from tillmark.operators.joins import asof_join, skew_join
from tillmark.operators.timelines import forward_fill_daily, with_open_count
from tillmark.plans.definitions import (
    to_account_changes,
    to_account_snapshot,
    is_cancelled,
)
from tillmark.sources.scratch import materialize
from tillmark.sources.tables import read_table


def price_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each line's price with the list price as of the purchase timestamp.

    When price records share a ``valid_from``, the highest ``price_id`` is a correction and takes
    precedence. A product withdrawn from sale has a null list price.
    """
    lines = skew_join(
        read_table(spark, data_dir, "purchase_lines"),
        read_table(spark, data_dir, "purchases", "purchase_id", "placed_ts"),
        ["purchase_id"],
        deduplicate=True,
    )
    # Add a tiebreaker: a purchase can have any number of lines with the same product and timestamp.
    lines = materialize(lines).withColumn(
        "line_hash", xxhash64("purchase_id", "line_no")
    )
    priced_lines = asof_join(
        lines,
        read_table(spark, data_dir, "price_history"),
        ["product_id"],
        left_order=("placed_ts", "line_hash"),
        right_order=("valid_from", "price_id"),
    )
    return priced_lines.selectExpr(
        "purchase_id",
        "line_no",
        "price_id",
        "price_cents AS list_cents",
        "(price_cents - unit_cents) * quantity AS markdown_cents",
    )


def daily_list_prices(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Forward-fill end-of-day list prices per product over the last ``days`` days of history."""
    prices = read_table(spark, data_dir, "price_history")
    end_date = prices.selectExpr("date(max(valid_from))").scalar()
    return forward_fill_daily(
        prices, ["product_id"], "valid_from", "price_id", end_date, days
    ).selectExpr("product_id", "day AS price_date", "price_id", "price_cents")


def revenue_by_segment_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate non-cancelled purchases by the shopper's segment as of the purchase timestamp.

    Joining current accounts instead would restate past revenue whenever a shopper changes segment.
    """
    snapshot = to_account_snapshot(read_table(spark, data_dir, "shoppers"))
    changes = to_account_changes(read_table(spark, data_dir, "shopper_changes"))
    account_history = snapshot.unionByName(changes).selectExpr(
        "shopper_id",
        "coalesce(changed_ts, TIMESTAMP_NTZ '0001-01-01') AS since",
        "last_change_id",
        "is_deleted",
        "segment",
    )
    purchases = read_table(spark, data_dir, "purchases").where(~is_cancelled())
    joined = asof_join(
        purchases.select("purchase_id", "shopper_id", "placed_ts", "total_cents"),
        account_history,
        ["shopper_id"],
        left_order=("placed_ts", "purchase_id"),
        right_order=("since", "last_change_id"),
        deduplicate=True,
    )
    return joined.groupBy(expr("is_deleted <=> false AS had_account"), "segment").agg(
        expr("count(*) AS purchase_count"),
        expr("coalesce(sum(total_cents), 0) AS total_cents"),
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_baskets`` baskets, with their lift."""
    lines = read_table(spark, data_dir, "purchase_lines").where("quantity > 0")
    pairs = frequent_pairs(lines, "purchase_id", "product_id", min_baskets)
    return pairs.withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})


def open_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrent deliveries and its timestamp per channel and day.

    Concurrency is measured each time a purchase is placed.
    """
    purchases = read_table(spark, data_dir, "purchases")
    return (
        with_open_count(
            purchases, ["channel"], "placed_ts", "delivered_ts", "purchase_id"
        )
        .groupBy("channel", to_date("placed_ts").alias("placed_date"))
        .agg(
            count("*").alias("placed_count"),
            F.max("open_count").alias("peak_open"),
            expr("min_by(placed_ts, struct(-open_count, placed_ts)) AS peak_ts"),
        )
    )

"""Running cart state per shopper: cart events add to the cart and a purchase resets it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, last, lit, max_by, struct

from tillmark.operators.aggregates import latest_per_key
from tillmark.operators.changes import filter_by_batch_keys
from tillmark.operators.joins import skew_join
from tillmark.operators.skew import find_hot_keys
from tillmark.streaming.state import StateTable

_CART_SCHEMA = """
    shopper_id bigint, event_count bigint, purchase_count bigint, cart_cents bigint,
    peak_cart_cents bigint, last_event struct<received_ts: timestamp_ntz, event_id: bigint>"""

_ARRIVAL_ORDER = ["received_ts", "event_id"]

# A segment of events (`stretch`) can be applied to any starting cart. Until its first purchase it
# adds to the starting value, peaking `rise` above it; after that the starting value is irrelevant.
_APPLY_SEGMENTS_SQL = """
    aggregate(
        sort_array(collect_list(
            struct(stretch, purchase_count, cart_cents, rise, peak_cart_cents))),
        named_struct('cart_cents', 0L, 'peak_cart_cents', 0L),
        (cart, next) -> named_struct(
            'cart_cents', next.cart_cents + if(next.purchase_count = 0, cart.cart_cents, 0),
            'peak_cart_cents',
            greatest(cart.peak_cart_cents, cart.cart_cents + next.rise, next.peak_cart_cents)))"""


def cart_table(spark: SparkSession, path: str) -> StateTable:
    """Return the cart state table, with one row per shopper, updated by batches of events."""
    return StateTable(spark, path, _CART_SCHEMA, _get_latest_carts, _update_carts)


def _get_latest_carts(stored: DataFrame) -> DataFrame:
    return latest_per_key(stored, ["shopper_id"], "event_count")


def _update_carts(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Apply a batch of ``events`` and return the updated carts of the shoppers in it.

    First deliveries arrive in order per shopper, so any event at or before the last applied one is
    a duplicate. A hot shopper's events are split into segments that are summarized in parallel.
    Only those summaries, a bounded number per shopper, are then applied sequentially.
    """
    hot_keys = find_hot_keys(events, ["shopper_id"], _ARRIVAL_ORDER)
    carts = _get_latest_carts(filter_by_batch_keys(stored, events, ["shopper_id"]))
    last_applied = carts.select("shopper_id", "last_event")
    new_events = (
        skew_join(
            events,
            last_applied,
            ["shopper_id"],
            "left",
            like=hot_keys,
            right_bound=stored,
            deduplicate=True,
        )
        .where(isnull("last_event") | (struct(_ARRIVAL_ORDER) > col("last_event")))
        .drop("last_event")
    )
    segments = _summarize_segments(
        hot_keys.with_slice(new_events, "stretch", _ARRIVAL_ORDER)
    )
    return _apply_segments(segments, carts)


def _apply_segments(segments: DataFrame, carts: DataFrame) -> DataFrame:
    return (
        carts.withColumn("stretch", lit(-1))
        .unionByName(segments, allowMissingColumns=True)
        .groupBy("shopper_id")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.sum("purchase_count").alias("purchase_count"),
            expr(_APPLY_SEGMENTS_SQL).alias("cart"),
            F.max("last_event").alias("last_event"),
        )
        .select("shopper_id", "event_count", "purchase_count", "cart.*", "last_event")
    )


def _summarize_segments(events: DataFrame) -> DataFrame:
    """Summarize each segment starting from an empty cart, whose value is ``added - bought``."""
    running_window = (
        Window.partitionBy("shopper_id", "stretch")
        .orderBy(_ARRIVAL_ORDER)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    added = F.sum(expr("if(event_type = 'cart', coalesce(amount_cents, 0), 0)")).over(
        running_window
    )
    bought = last(expr("if(event_type = 'purchase', added, NULL)"), True).over(
        running_window
    )
    return (
        events.withColumns({"added": added, "step": count("*").over(running_window)})
        .withColumn("bought", bought)
        .groupBy("shopper_id", "stretch")
        .agg(
            expr("count(*) AS event_count"),
            expr("count_if(event_type = 'purchase') AS purchase_count"),
            expr("max_by(added - coalesce(bought, 0), step) AS cart_cents"),
            expr("max(if(bought IS NULL, added, NULL)) AS rise"),
            expr("max(added - bought) AS peak_cart_cents"),
            struct(
                *(max_by(name, "step").alias(name) for name in _ARRIVAL_ORDER)
            ).alias("last_event"),
        )
    )

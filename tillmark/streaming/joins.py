"""Stream-stream and stream-static joins on events."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, count, expr, unix_micros

from tillmark.functions.numbers import integer_divide
from tillmark.functions.times import timedelta_to_micros
from tillmark.operators.joins import fits_broadcast, salt_count, skew_join
from tillmark.streaming.events import deduplicate_on_time_events, to_stream_time
from tillmark.streaming.state import StateTable

_DEVICE_EVENT_FILTER = "event_type = '{}' AND device_id IS NOT NULL"


def find_hot_device_buckets(
    past_events: DataFrame, max_gap: timedelta, rows_per_salt: int
) -> DataFrame:
    """Return salt counts (``lanes``) per device and time bucket above ``rows_per_salt`` carts."""
    bucket = integer_divide(
        unix_micros(to_stream_time("event_ts")), timedelta_to_micros(max_gap)
    ).alias("bucket")
    return (
        past_events.where(_DEVICE_EVENT_FILTER.format("cart"))
        .groupBy("device_id", bucket)
        .agg(salt_count(ceil(count("*") / rows_per_salt)).alias("lanes"))
        .where("lanes > 1")
    )


def join_carts_with_purchases(
    events: DataFrame, max_gap: timedelta, hot_buckets: DataFrame | None = None
) -> DataFrame:
    """Left join each cart event to the purchases on the same device up to ``max_gap`` later.

    An unmatched cart is emitted once, with nulls, when no on-time purchase can still arrive.
    The join key includes a time bucket, so a hot device is distributed across tasks and each of
    its carts is compared with the purchases from only two buckets.

    Carts in ``hot_buckets`` (see :func:`find_hot_device_buckets`) are also salted, with purchases
    replicated to every salt. Salts are part of the state, so that table must not change on restart.
    """
    gap_micros = timedelta_to_micros(max_gap)
    carts = deduplicate_on_time_events(
        events, _DEVICE_EVENT_FILTER.format("cart")
    ).selectExpr(
        "event_id",
        "event_time",
        "device_id",
        f"unix_micros(event_time) div {gap_micros} AS bucket",
    )
    bucket_bounds = (
        f"(unix_micros(event_time) - {lookback}) div {gap_micros}"
        for lookback in (gap_micros, 0)
    )
    purchases = deduplicate_on_time_events(
        events, _DEVICE_EVENT_FILTER.format("purchase")
    ).selectExpr(
        "event_id",
        "event_time",
        "device_id",
        f"explode(sequence({', '.join(bucket_bounds)})) AS bucket",
    )
    join_keys = ["device_id", "bucket"]
    if hot_buckets is not None and not hot_buckets.isEmpty():
        salt = expr("pmod(xxhash64(event_id), coalesce(lanes, 1))")
        all_salts = expr("explode(sequence(0, coalesce(lanes, 1) - 1))")
        hot_buckets = (
            broadcast(hot_buckets) if fits_broadcast(hot_buckets) else hot_buckets
        )
        carts = carts.join(hot_buckets, join_keys, "left").withColumn("lane", salt)
        purchases = purchases.join(hot_buckets, join_keys, "left").withColumn(
            "lane", all_salts
        )
        join_keys.append("lane")

    # Use null-safe equality: with "=" the optimizer would filter out null devices too early,
    # dropping the end-of-stream sentinel row.
    condition = f"""
        {" AND ".join(f"cart.{key} <=> purchase.{key}" for key in join_keys)}
        AND purchase.event_time >= cart.event_time
        AND purchase.event_time <= cart.event_time + INTERVAL {gap_micros} MICROSECONDS"""
    return (
        carts.alias("cart")
        .join(purchases.alias("purchase"), expr(condition), "left")
        .selectExpr(
            "cart.event_id AS cart_event_id",
            "purchase.event_id AS purchase_event_id",
            "cart.device_id",
            "unix_micros(purchase.event_time) - unix_micros(cart.event_time) AS gap_micros",
        )
    )


def category_cart_table(path: str, products: DataFrame) -> StateTable:
    """Return a state table that totals deduplicated cart events per day and product category.

    Missing timestamps and unknown products are grouped under null. Each batch stores its own
    partial totals, so a late cart updates its day. The catalog join salts hot products per batch.
    """

    def sum_totals(totals: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("cart_count", "cart_cents"))
        return totals.groupBy("window_start", "category_id").agg(*sums)

    def aggregate_batch(_: DataFrame, carts: DataFrame) -> DataFrame:
        catalog = products.select("product_id", "category_id")
        return sum_totals(
            skew_join(carts, catalog, ["product_id"], "left").selectExpr(
                "CAST(date(event_ts) AS timestamp_ntz) AS window_start",
                "category_id",
                "1L AS cart_count",
                "coalesce(amount_cents, 0) AS cart_cents",
            )
        )

    schema = "window_start timestamp_ntz, category_id bigint, cart_count bigint, cart_cents bigint"
    return StateTable(products.sparkSession, path, schema, sum_totals, aggregate_batch)

"""Extracts that use column pruning and predicate pushdown in the Parquet scan."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.text import is_digits
from tillmark.plans.definitions import is_cancelled
from tillmark.sources.tables import read_table


def error_events(
    spark: SparkSession,
    data_dir: str,
    since: str = "2025-01-01",
    until: str = "2025-02-01",
) -> DataFrame:
    """Extract raw error events received from ``since`` (inclusive) to ``until`` (exclusive)."""
    events = read_table(spark, data_dir, "shop_events")
    return (
        events.where("event_type = 'error'")
        .where((events.received_ts >= since) & (events.received_ts < until))
        .select("event_id", "received_ts", "device_id", "url")
    )


def undelivered_online_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select mid-sized web and app purchases awaiting delivery to a five-digit postcode."""
    return (
        read_table(spark, data_dir, "purchases")
        .where("total_cents BETWEEN 1000 AND 50000")
        .where("channel IN ('web', 'app') AND delivered_ts IS NULL")
        .where(~is_cancelled() & is_digits("ship_to.postcode", 5, 5))
        .select("purchase_id", "channel", "status", "total_cents", "ship_to.postcode")
    )

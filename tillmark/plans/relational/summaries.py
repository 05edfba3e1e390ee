"""Exact summary statistics for events and purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    grouping_id,
    isnotnull,
    stddev_samp,
    when,
)

from tillmark.functions.numbers import is_finite, is_finite_non_negative
from tillmark.functions.times import week_start
from tillmark.operators.aggregates import (
    correlation,
    count_distinct_ids,
    exact_quantiles,
)
from tillmark.operators.joins import skew_join
from tillmark.operators.sets import apply_set_operations
from tillmark.plans.definitions import CHANNELS, is_cancelled
from tillmark.sources.tables import read_table

LATENCY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct events, shoppers, devices, products and shopper-product pairs per day.

    The counts are exact.
    """
    events = read_table(
        spark, data_dir, "shop_events", "*", "date(received_ts) AS received_date"
    )
    count_specs = {
        "event_count": ["event_id"],
        "shopper_count": ["shopper_id"],
        "device_count": ["device_id"],
        "product_count": ["product_id"],
        "pair_count": ["shopper_id", "product_id"],
    }
    return count_distinct_ids(events, ["received_date"], count_specs)


def channel_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and correlation of purchase totals and weights per channel."""
    return (
        read_table(spark, data_dir, "purchases")
        .where(isnotnull("total_cents") & is_finite("weight_kg"))
        .groupBy("channel")
        .agg(
            count("*").alias("purchase_count"),
            avg("total_cents").alias("mean_cents"),
            stddev_samp("total_cents").alias("stddev_cents"),
            stddev_samp("weight_kg").alias("stddev_kg"),
            correlation("total_cents", "weight_kg").alias("correlation"),
        )
    )


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p90 and p99 latency per event type over deduplicated events."""
    events = (
        read_table(
            spark, data_dir, "shop_events", "event_id", "event_type", "latency_ms"
        )
        .where(is_finite_non_negative("latency_ms"))
        .distinct()
    )
    return exact_quantiles(events, ["event_type"], "latency_ms", LATENCY_QUANTILES)


def purchase_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase subtotals as a cube over month, channel and status.

    ``grouping_level`` is a bitmask of the rolled-up dimensions (month 4, channel 2, status 1),
    which distinguishes subtotals from real nulls. Rows are pre-aggregated before the cube.
    """
    return (
        read_table(spark, data_dir, "purchases")
        .groupBy(
            expr("trunc(date(placed_ts), 'month') AS placed_month"), "channel", "status"
        )
        .agg(
            count("*").alias("purchases"),
            expr("coalesce(sum(total_cents), 0) AS cents"),
        )
        .cube("placed_month", "channel", "status")
        .agg(
            grouping_id().cast("int").alias("grouping_level"),
            F.sum("purchases").alias("purchase_count"),
            F.sum("cents").alias("total_cents"),
        )
        .select(
            "grouping_level",
            "placed_month",
            "channel",
            "status",
            "purchase_count",
            "total_cents",
        )
    )


def weekly_revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot non-cancelled revenue, in cents, to one row per week and one column per channel.

    The pivot values are explicit to keep the schema stable; unknown channels map to ``other``.
    """
    channel = when(col("channel").isin(*CHANNELS), col("channel")).otherwise("other")
    return (
        read_table(spark, data_dir, "purchases")
        .where(~is_cancelled())
        .withColumn("channel", channel)
        .groupBy(week_start("placed_ts").alias("week_start"))
        .pivot("channel", [*CHANNELS, "other"])
        .sum("total_cents")
        .fillna(0)
    )


def carted_versus_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare carted and purchased shopper-product pairs using set and multiset operations."""
    pair_columns = ["shopper_id", "product_id"]
    carted = (
        read_table(spark, data_dir, "shop_events")
        .where("event_type = 'cart'")
        .select("event_id", *pair_columns)
        .distinct()
    )
    bought = skew_join(
        read_table(
            spark, data_dir, "purchase_lines", "purchase_id", "line_no", "product_id"
        ),
        read_table(spark, data_dir, "purchases", "purchase_id", "shopper_id"),
        ["purchase_id"],
        deduplicate=True,
    )
    return apply_set_operations(
        carted.select(pair_columns), bought.select(pair_columns)
    )

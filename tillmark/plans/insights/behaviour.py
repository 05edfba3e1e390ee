"""Sessionization, conversion funnels and retention."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, to_date

from tillmark.functions.times import week_start
from tillmark.operators.aggregates import rolling_distinct_count
from tillmark.operators.timelines import funnel_depth, sessionize
from tillmark.plans.definitions import SESSION_GAP, is_cancelled
from tillmark.sources.tables import read_table


def sessionize_events(
    spark: SparkSession, data_dir: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Assign each event to a session, keyed by shopper ID or, when signed out, by device ID."""
    events = (
        read_table(spark, data_dir, "shop_events")
        .selectExpr(
            "event_id",
            "event_ts",
            "shopper_id IS NULL AS is_device",
            "coalesce(shopper_id, device_id) AS visitor_id",
        )
        .where("visitor_id IS NOT NULL AND event_ts IS NOT NULL")
    )
    visitor_keys = ["visitor_id", "is_device"]
    sessions = sessionize(
        events, visitor_keys, "event_ts", "event_id", gap, deduplicate=True
    )
    return sessions.select("event_id", "session_id", "step_no", "session_events")


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shoppers per day at each step of the ordered view, cart and purchase funnel."""
    events = (
        read_table(spark, data_dir, "shop_events")
        .where("shopper_id IS NOT NULL AND event_ts IS NOT NULL")
        .withColumn("event_date", to_date("event_ts"))
    )
    steps = [
        col("event_type") == event_type for event_type in ("view", "cart", "purchase")
    ]
    return (
        funnel_depth(
            events, ["shopper_id", "event_date"], "event_ts", "event_id", steps
        )
        .groupBy("event_date")
        .agg(
            expr("count(*) AS viewed"),
            expr("count_if(depth >= 2) AS carted"),
            expr("count_if(depth >= 3) AS purchased"),
        )
        .withColumn("conversion", expr("purchased / viewed"))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts of shoppers grouped by week of first purchase.

    Each window partition holds at most one row per calendar week, regardless of purchase volume.
    """
    active_weeks = (
        read_table(spark, data_dir, "purchases")
        .where(isnotnull("shopper_id") & ~is_cancelled())
        .select("shopper_id", week_start("placed_ts").alias("week"))
        .distinct()
    )
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("shopper_id"))
        )
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) div 7) AS week_no")
        )
        .agg(count("*").alias("active_shoppers"))
        .withColumn(
            "cohort_size",
            F.max("active_shoppers").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", expr("active_shoppers / cohort_size"))
    )


def rolling_active_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct shopper counts over trailing 1-, 7- and 28-day windows."""
    activity = read_table(
        spark,
        data_dir,
        "shop_events",
        "date(received_ts) AS received_date",
        "shopper_id",
    )
    window_days = {"active_1d": 1, "active_7d": 7, "active_28d": 28}
    return rolling_distinct_count(activity, "received_date", "shopper_id", window_days)

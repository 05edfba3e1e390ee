"""Approximate aggregations over the event table, with bounded error and fixed memory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, percentile_approx, to_date

from tillmark.functions.numbers import is_finite_non_negative
from tillmark.functions.times import week_start
from tillmark.operators import sketches
from tillmark.plans.relational.summaries import LATENCY_QUANTILES
from tillmark.sources.scratch import new_scratch_path
from tillmark.sources.tables import read_table
from tillmark.sources.versions import VersionedFolder


def estimate_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct device and URL counts per event type, typically within 1%."""
    return (
        read_table(spark, data_dir, "shop_events")
        .groupBy("event_type")
        .agg(
            count("*").alias("row_count"),
            sketches.distinct_estimate("device_id").alias("device_estimate"),
            sketches.distinct_estimate("url").alias("url_estimate"),
        )
    )


def estimate_daily_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily median and tail latency, with a rank error of at most 0.05%."""
    estimates = percentile_approx(
        "latency_ms", list(LATENCY_QUANTILES.values()), accuracy=2_000
    )
    return (
        read_table(spark, data_dir, "shop_events")
        .where(is_finite_non_negative("latency_ms"))
        .groupBy(to_date("received_ts").alias("received_date"))
        .agg(count("*").alias("value_count"), estimates.alias("estimates"))
        .selectExpr(
            "received_date",
            "value_count",
            *(
                f"estimates[{index}] AS {name}"
                for index, name in enumerate(LATENCY_QUANTILES)
            ),
        )
    )


def frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter products with at least 0.2% of product events, for any catalog size."""
    events = read_table(spark, data_dir, "shop_events")
    return sketches.frequent_items(events, "product_id", share=0.002, error=0.0004)


def device_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish daily distinct-device sketches and estimate daily, weekly and total reach."""
    daily_sketches = (
        read_table(spark, data_dir, "shop_events")
        .where("device_id IS NOT NULL")
        .groupBy(to_date("received_ts").alias("day"))
        .agg(sketches.distinct_sketch("device_id").alias("devices"))
    )
    published = VersionedFolder(
        spark, out_dir or new_scratch_path(spark, "device-reach")
    ).publish(daily_sketches)
    return reach_by_period(published)


def reach_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge the sketches from :func:`device_reach` by period, without rescanning the events."""
    periods = expr(
        "explode(map('day', day, 'week', week, 'all', NULL)) AS (period, first_day)"
    )
    return (
        daily_sketches.withColumn("week", week_start("day"))
        .select("day", "devices", periods)
        .groupBy("period", "first_day")
        .agg(
            coalesce("first_day", F.min("day")).alias("period_start"),
            count("*").alias("day_count"),
            sketches.estimate_distinct_from_sketches("devices").alias(
                "device_estimate"
            ),
        )
        .drop("first_day")
    )

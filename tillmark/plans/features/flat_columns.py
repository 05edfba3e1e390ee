"""Feature columns derived from strings, timestamps and numbers. No job here shuffles its table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    last_day,
    ln,
    quarter,
    substring_index,
    to_date,
    weekofyear,
    when,
    year,
)

from tillmark.functions import numbers, text, times
from tillmark.sources.tables import read_table


def tidy_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each purchase's normalized country, numeric postcode, exact total and size band."""
    postcode = col("ship_to.postcode")
    size_band = """
        CASE WHEN total_cents < 2000 THEN 'small'
             WHEN total_cents < 20000 THEN 'medium'
             WHEN total_cents >= 20000 THEN 'large' END"""
    return read_table(spark, data_dir, "purchases").select(
        "purchase_id",
        text.normalize_country_code("ship_to.country").alias("country"),
        when(text.is_digits(postcode, 1, 9), postcode.try_cast("int")).alias(
            "postcode_number"
        ),
        numbers.cents_to_amount("total_cents").alias("total"),
        expr(size_band).alias("size_band"),
    )


def clean_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize shopper names, add word and character counts, and null out malformed emails."""
    cleaned = read_table(spark, data_dir, "shoppers").select(
        "shopper_id",
        text.squeeze_spaces("full_name").alias("clean_name"),
        text.clean_email("email").alias("clean_email"),
    )
    return cleaned.select(
        "shopper_id",
        "clean_name",
        text.word_count("clean_name").alias("name_words"),
        expr("coalesce(length(clean_name), 0) AS name_length"),
        "clean_email",
        substring_index("clean_email", "@", -1).alias("email_domain"),
    )


def purchase_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar fields, ISO week fields and delivery duration for each purchase."""
    delivery_hours = times.count_intervals_between(
        "placed_ts", "delivered_ts", timedelta(hours=1)
    )
    purchases = read_table(spark, data_dir, "purchases").withColumn(
        "day", to_date("placed_ts")
    )
    return purchases.select(
        "purchase_id",
        year("day").alias("placed_year"),
        quarter("day").alias("placed_quarter"),
        expr("extract(YEAROFWEEK FROM day) AS iso_year"),
        weekofyear("day").alias("iso_week"),
        expr("weekday(day) + 1 AS iso_weekday"),
        times.week_start("day").alias("week_start"),
        last_day("day").alias("month_end"),
        expr("bigint(datediff(date(delivered_ts), day)) AS delivery_days"),
        delivery_hours.alias("delivery_hours"),
    )


def scale_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive rounded (nearest 100 cents), log and min-max scaled totals, and a weight bucket."""
    purchases = read_table(spark, data_dir, "purchases")
    bounds = purchases.selectExpr(
        "struct(min(total_cents) least, max(total_cents) greatest)"
    )
    scaled = numbers.min_max_scale(
        "total_cents", col("totals.least"), col("totals.greatest")
    )
    return purchases.withColumn("totals", bounds.scalar()).select(
        "purchase_id",
        F.round("total_cents", -2).alias("rounded_cents"),
        ln("total_cents").alias("log_total"),
        scaled.alias("scaled_total"),
        numbers.fixed_width_bucket("weight_kg", step=0.5, buckets=20).alias(
            "weight_bucket"
        ),
    )

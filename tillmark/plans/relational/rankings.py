"""Top-k and ranking reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tillmark.functions.columns import desc_nulls_last_keys
from tillmark.operators.ranking import tile_number, top_k, top_k_per_group, with_ranks
from tillmark.plans.definitions import read_sold_lines
from tillmark.sources.tables import read_table


def largest_purchases(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the top ``count`` purchases by total, breaking ties by ascending purchase ID."""
    purchases = read_table(
        spark, data_dir, "purchases", "purchase_id", "shopper_id", "total_cents"
    )
    order_by = [desc("total_cents"), "purchase_id"]
    return top_k(purchases.where("total_cents IS NOT NULL"), order_by, count)


def category_best_sellers(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the top ``count`` products by revenue in each category."""
    product_revenue = (
        read_sold_lines(spark, data_dir)
        .groupBy("product_id")
        .agg(F.sum("revenue_cents").alias("revenue_cents"))
        .join(read_table(spark, data_dir, "products"), "product_id")
    )
    order_by = [desc("revenue_cents"), "product_id"]
    return top_k_per_group(product_revenue, ["category_id"], order_by, count).select(
        "category_id", "place", "product_id", "title", "revenue_cents"
    )


def rank_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank purchases by total within each channel, handling the low-cardinality partition key."""
    purchases = read_table(
        spark, data_dir, "purchases", "purchase_id", "channel", "total_cents"
    )
    return with_ranks(
        purchases, ["channel"], desc_nulls_last_keys("total_cents"), "purchase_id"
    ).select(
        "purchase_id",
        "channel",
        "row_no",
        col("rank").alias("total_rank"),
        col("dense_rank").alias("total_dense_rank"),
        tile_number(col("row_no"), col("group_size"), 10).alias("decile"),
    )

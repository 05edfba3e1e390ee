"""Data marts for analyst reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillmark.operators.joins import skew_join
from tillmark.plans.definitions import is_cancelled, read_sold_lines
from tillmark.sources.layout import read_partitioned
from tillmark.sources.scratch import new_scratch_path
from tillmark.sources.tables import read_table
from tillmark.sources.versions import VersionedFolder


def build_revenue_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish revenue from non-cancelled purchases by date, product category and shopper segment.

    Lines with an unknown product or shopper are kept with a null category or segment. The table
    is partitioned by date. A rerun atomically replaces all partitions, so dates that no longer
    have sales are dropped.
    """
    shoppers = read_table(spark, data_dir, "shoppers", "shopper_id", "segment")
    products = read_table(spark, data_dir, "products", "product_id", "category_id")
    categories = read_table(
        spark, data_dir, "categories", "category_id", "category_name"
    )
    non_cancelled = (
        read_table(spark, data_dir, "purchases")
        .where(~is_cancelled())
        .selectExpr("purchase_id", "shopper_id", "date(placed_ts) AS placed_date")
    )
    purchases = skew_join(non_cancelled, shoppers, ["shopper_id"], "left")
    lines = read_sold_lines(spark, data_dir, deduplicate=False).drop("unit_cents")

    # Pre-aggregate to one row per purchase and category to avoid hot keys and a distinct count.
    sales = (
        skew_join(lines, products, ["product_id"], "left", deduplicate=True)
        .groupBy("purchase_id", "category_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("revenue_cents").alias("revenue_cents"),
        )
    )
    grain = ["placed_date", "category_id", "segment"]
    mart = (
        sales.join(purchases, "purchase_id")
        .groupBy(grain)
        .agg(
            count("*").alias("purchase_count"),
            F.sum("units").alias("units"),
            F.sum("revenue_cents").alias("revenue_cents"),
        )
        .join(categories, "category_id", "left")
        .select(*grain, "category_name", "purchase_count", "units", "revenue_cents")
    )
    with VersionedFolder(
        spark, out_dir or new_scratch_path(spark, "revenue-mart")
    ).publishing() as path:
        mart.hint("rebalance", "placed_date").write.partitionBy("placed_date").parquet(
            path
        )
    return read_partitioned(spark, path, mart.schema)

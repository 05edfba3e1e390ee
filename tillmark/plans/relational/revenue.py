"""Reports on the wholesale order tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from tillmark.functions.numbers import finite_or_null, round_to_hundredths
from tillmark.operators.joins import skew_join
from tillmark.sources.tables import ROW_INDEX_COLUMN, read_table


def revenue_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the discounted revenue of non-returned order lines by customer region and order year.

    Prices and discounts are rounded to two decimals and summed as scaled integers, so the total is
    independent of row order. A line with an invalid amount is counted but adds no revenue. Orders
    are joined to customers first, so lines need only one join; regions are joined after aggregating
    by nation.
    """
    price = round_to_hundredths("l_extendedprice", digits=12)
    discount = round_to_hundredths("l_discount", digits=4)
    lines = (
        read_table(spark, data_dir, "lineitem")
        .where("l_returnflag <> 'R'")
        .selectExpr(
            "l_orderkey AS orderkey", "l_extendedprice", "l_discount", ROW_INDEX_COLUMN
        )
    )
    orders = read_table(
        spark,
        data_dir,
        "orders",
        "o_orderkey AS orderkey",
        "o_custkey AS custkey",
        "o_orderdate",
    )
    customers = read_table(
        spark, data_dir, "customer", "c_custkey AS custkey", "c_nationkey"
    )
    orders_with_nation = skew_join(orders, customers, ["custkey"]).selectExpr(
        "orderkey", "c_nationkey", "bigint(year(o_orderdate)) AS order_year"
    )
    by_nation = (
        skew_join(lines, orders_with_nation, ["orderkey"], right_bound=orders)
        .groupBy("c_nationkey", "order_year")
        .agg(
            count("*").alias("lines"),
            F.sum((price * (100 - discount)).cast("decimal(22,0)")).alias(
                "ten_thousandths"
            ),
        )
    )
    return (
        by_nation.join(
            read_table(spark, data_dir, "nation"), expr("c_nationkey = n_nationkey")
        )
        .join(read_table(spark, data_dir, "region"), expr("n_regionkey = r_regionkey"))
        .groupBy("r_name", "order_year")
        .agg(
            F.sum("lines").alias("line_count"),
            expr("double(sum(ten_thousandths) * 0.0001) AS revenue"),
        )
    )


def line_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order lines by return flag and line status, skipping NaN and infinite values."""
    price = finite_or_null("l_extendedprice")
    return (
        read_table(spark, data_dir, "lineitem")
        .groupBy("l_returnflag", "l_linestatus")
        .agg(
            count("*").alias("line_count"),
            F.sum(finite_or_null("l_quantity")).alias("quantity_sum"),
            avg(price).alias("price_mean"),
            F.min(price).alias("price_min"),
            F.max(price).alias("price_max"),
            F.max("l_shipdate").alias("last_shipdate"),
        )
    )

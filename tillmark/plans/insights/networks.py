"""Graph jobs: category hierarchy rollups, referral chains and device-based identity resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillmark.operators.graphs import (
    build_closure_table,
    connected_components,
    find_roots,
)
from tillmark.operators.joins import skew_join
from tillmark.plans.definitions import read_sold_lines
from tillmark.sources.scratch import drop_scratch_tables, materialize
from tillmark.sources.tables import read_table


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up category count, product count and revenue over each category and its descendants.

    Sales are pre-aggregated to one row per category before the join to the closure table.
    """
    product_sales = (
        read_sold_lines(spark, data_dir)
        .groupBy("product_id")
        .agg(F.sum("revenue_cents").alias("cents"))
    )
    category_sales = (
        read_table(spark, data_dir, "products")
        .join(product_sales, "product_id", "left")
        .groupBy("category_id")
        .agg(count("*").alias("products"), F.sum("cents").alias("cents"))
    )
    return (
        build_closure_table(
            read_table(spark, data_dir, "categories"), "category_id", "parent_id"
        )
        .join(category_sales, "category_id", "left")
        .groupBy("ancestor_id")
        .agg(
            expr("count(*) AS category_count"),
            expr("coalesce(sum(products), 0) AS product_count"),
            expr("coalesce(sum(cents), 0) AS revenue_cents"),
        )
        .withColumnRenamed("ancestor_id", "category_id")
    )


def referral_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root of each shopper's referral chain, flagging chains that lead to a cycle."""
    roots = find_roots(
        read_table(spark, data_dir, "shoppers"), "shopper_id", "referred_by"
    )
    tree_sizes = roots.groupBy("root_id").agg(count("*").alias("tree_size"))
    return skew_join(roots, tree_sizes, ["root_id"], "left").selectExpr(
        "shopper_id", "root_id", "depth", "tree_size", "root_id IS NULL AS reaches_loop"
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by shared devices.

    Each device is represented by its minimum shopper ID, so a kiosk with a million users adds a
    million edges rather than one per pair. The cluster ID is the component's minimum shopper ID.
    """
    events = read_table(spark, data_dir, "shop_events", "shopper_id", "device_id")
    links = materialize(events.where("shopper_id IS NOT NULL").distinct())
    device_links = links.where("device_id IS NOT NULL")
    devices = materialize(
        device_links.groupBy("device_id").agg(F.min("shopper_id").alias("owner"))
    )
    shoppers = (
        links.selectExpr("shopper_id", "0 AS devices")
        .union(devices.selectExpr("owner", "1"))
        .groupBy("shopper_id")
        .agg(F.sum("devices").alias("devices"))
    )
    edges = skew_join(device_links, devices, ["device_id"]).select(
        "shopper_id", "owner"
    )
    members = materialize(connected_components(shoppers, edges, "shopper_id"))
    drop_scratch_tables(links, devices)
    clusters = members.groupBy("component").agg(
        F.min("shopper_id").alias("cluster_id"),
        count("*").alias("shopper_count"),
        F.sum("devices").alias("device_count"),
    )
    return skew_join(members, clusters, ["component"]).drop("component", "devices")

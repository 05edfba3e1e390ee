"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "shop_events": """
        event_id bigint, received_ts timestamp_ntz, event_ts timestamp_ntz, shopper_id bigint,
        device_id bigint, event_type string, product_id bigint, amount_cents bigint,
        latency_ms double, url string, props string""",
    "shoppers": """
        shopper_id bigint, full_name string, email string, country string, segment string,
        signup_ts timestamp_ntz, referred_by bigint""",
    "shopper_changes": """
        change_id bigint, shopper_id bigint, change_type string, changed_ts timestamp_ntz,
        email string, country string, segment string""",
    "products": """
        product_id bigint, title string, brand string, category_id bigint, barcode string,
        tags array<string>""",
    "price_history": """
        price_id bigint, product_id bigint, valid_from timestamp_ntz, price_cents bigint""",
    "purchases": """
        purchase_id bigint, order_ref string, shopper_id bigint, placed_ts timestamp_ntz,
        channel string, status string, total_cents bigint, weight_kg double, distance_km double,
        ship_to struct<country: string, city: string, postcode: string>, gift_note string,
        delivered_ts timestamp_ntz, returned boolean""",
    "purchase_lines": """
        purchase_id bigint, line_no int, product_id bigint, quantity int, unit_cents bigint""",
    "payment_feed": "line_id bigint, file_name string, raw_line string",
    "tracking_feed": "message_id bigint, received_ts timestamp_ntz, payload string",
    "categories": "category_id bigint, parent_id bigint, category_name string",
    "promotions": """
        promo_id bigint, starts_ts timestamp_ntz, ends_ts timestamp_ntz, country string,
        min_cents bigint, percent_off int""",
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": """
        c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string""",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int,
        l_quantity double, l_extendedprice double, l_discount double, l_tax double,
        l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz""",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Select this column to distinguish identical rows, so a salted join can distribute duplicates too.
ROW_INDEX_COLUMN = "_metadata.row_index"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read ``columns`` (default: all) from the file or directory ``<data_dir>/<name>.parquet``.

    The explicit schema avoids a schema inference job and keeps empty tables readable.
    """
    table = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return table.selectExpr(*columns) if columns else table

"""Ingestion of parcel scans from the carriers' JSON feed and reconciliation against orders."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, posexplode_outer, struct

from tillmark.functions.columns import prevent_filter_pushdown
from tillmark.functions.json_objects import (
    extract_array,
    extract_string,
    with_json_object,
)
from tillmark.functions.times import timedelta_to_micros, parse_offset_timestamp
from tillmark.sources.scratch import drop_scratch_tables, materialize, new_scratch_path
from tillmark.sources.tables import read_table
from tillmark.sources.versions import VersionedFolder

SCAN_COLUMNS = ("order_ref", "scan_status", "scanned_ts")


def parse_tracking_messages(messages: DataFrame) -> DataFrame:
    """Explode messages into one row per scan; a rejected message yields one row with ``scan_no`` 0.

    ``reason`` holds the validation error for rows that cannot be loaded.
    """
    rejection = """
        CASE WHEN NOT is_object THEN 'bad_json'
             WHEN order_ref IS NULL OR order_ref = '' THEN 'no_order'
             WHEN scans IS NULL OR size(scans) = 0 THEN 'no_scans' END"""
    validated = (
        with_json_object(messages, "payload", "document")
        .select(
            "message_id",
            isnotnull("document").alias("is_object"),
            extract_string("document", "$.order_ref").alias("order_ref"),
            extract_array("document", "$.scans").alias("scans"),
        )
        .withColumn("rejection", expr(rejection))
    )
    accepted_scans = expr("if(rejection IS NULL, scans, NULL)")
    return (
        validated.select("*", posexplode_outer(accepted_scans).alias("index", "scan"))
        .withColumn("scan_status", extract_string("scan", "$.status"))
        .withColumn("at", extract_string("scan", "$.at"))
        .withColumn("scanned_ts", parse_offset_timestamp("at"))
        .selectExpr(
            "message_id",
            "coalesce(index + 1, 0) AS scan_no",
            "if(scanned_ts IS NULL, coalesce(rejection, 'bad_time'), NULL) AS reason",
            "if(rejection IS NULL, order_ref, NULL) AS order_ref",
            "scan_status",
            "scanned_ts",
        )
    )


def ingest_tracking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the tracking feed and return the outcome of each message and scan.

    Valid scans are written to ``scans`` with UTC timestamps, and invalid rows to ``quarantine``
    with their reason. ``quarantined_payloads`` stores each affected message once, regardless of
    how many of its scans are invalid. All three tables are published atomically. Redelivered
    messages are deduplicated.
    """
    messages = _read_distinct_messages(spark, data_dir)
    parsed = materialize(parse_tracking_messages(messages))
    scans = parsed.where("reason IS NULL").drop("reason")
    rejected = parsed.where("reason IS NOT NULL")
    payloads = messages.join(
        rejected.select("message_id").distinct(), "message_id", "left_semi"
    )

    tables = VersionedFolder(spark, out_dir or new_scratch_path(spark, "tracking"))
    with tables.publishing() as path:
        scans.write.parquet(f"{path}/scans")
        rejected.write.parquet(f"{path}/quarantine")
        payloads.write.parquet(f"{path}/quarantined_payloads")
    drop_scratch_tables(parsed)

    return (
        tables.read("scans", scans.schema)
        .unionByName(tables.read("quarantine", parsed.schema), allowMissingColumns=True)
        .selectExpr(
            "message_id",
            "scan_no",
            "coalesce(reason, 'loaded') AS outcome",
            *SCAN_COLUMNS,
        )
    )


def reconcile_deliveries(
    spark: SparkSession, data_dir: str, tolerance: timedelta = timedelta(days=1)
) -> DataFrame:
    """Reconcile carrier scans with the shop's recorded delivery for each order.

    A delivery is confirmed only if the two timestamps differ by at most ``tolerance``.
    """
    parsed = parse_tracking_messages(_read_distinct_messages(spark, data_dir))
    purchases = read_table(
        spark, data_dir, "purchases", "order_ref", "purchase_id", "delivered_ts"
    )
    outcome = f"""
        CASE WHEN purchase_count = 0 THEN 'unknown_order'
             WHEN last_scan IS NULL THEN 'untracked'
             WHEN carrier_delivered_ts IS NULL AND delivered_ts IS NULL THEN 'under_way'
             WHEN carrier_delivered_ts IS NULL THEN 'not_confirmed'
             WHEN delivered_ts IS NULL THEN 'not_recorded'
             WHEN abs(carrier_delivered_ts - delivered_ts)
                  > INTERVAL {timedelta_to_micros(tolerance)} MICROSECONDS THEN 'time_mismatch'
             ELSE 'confirmed' END AS outcome"""
    return (
        parsed.select(prevent_filter_pushdown(*SCAN_COLUMNS))
        .where("scanned_ts IS NOT NULL")
        .withColumn("scan", struct("scanned_ts", "scan_status"))
        .unionByName(purchases, allowMissingColumns=True)
        .groupBy("order_ref")
        .agg(
            expr("count(purchase_id) AS purchase_count"),
            expr("min(delivered_ts) AS delivered_ts"),
            expr(
                "min(if(scan_status = 'delivered', scanned_ts, NULL)) AS carrier_delivered_ts"
            ),
            expr("max(scan) AS last_scan"),
        )
        .selectExpr(
            "order_ref",
            "last_scan.scan_status AS last_status",
            "carrier_delivered_ts",
            "delivered_ts",
            outcome,
        )
    )


def _read_distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, data_dir, "tracking_feed", "message_id", "payload"
    ).distinct()

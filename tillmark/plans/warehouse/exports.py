"""Table exports in other file formats and storage layouts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, count, lit

from tillmark.functions.columns import asc_nulls_last_keys
from tillmark.functions.id_bits import id_bits, id_block
from tillmark.sources.formats import read_files, write_files
from tillmark.sources.layout import (
    read_partitioned,
    overwrite_partitions,
    write_with_row_numbers,
)
from tillmark.sources.scratch import new_scratch_path
from tillmark.sources.tables import read_table
from tillmark.sources.versions import VersionedFolder

EXPORT_FORMATS = ("csv", "json", "orc")


def export_purchases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export purchases as CSV, JSON Lines and ORC, and return the rows read back from each."""
    purchases = read_table(spark, data_dir, "purchases").select(
        "purchase_id", "placed_ts", "total_cents", "weight_kg", "returned", "gift_note"
    )
    exports = VersionedFolder(
        spark, out_dir or new_scratch_path(spark, "purchase-exports")
    )
    with exports.publishing() as path:
        for file_format in EXPORT_FORMATS:
            write_files(purchases, f"{path}/{file_format}", file_format)

    def read_export(file_format: str) -> DataFrame:
        df = read_files(spark, f"{path}/{file_format}", file_format, purchases.schema)
        return df.select(lit(file_format).alias("file_format"), "*")

    return reduce(DataFrame.unionByName, map(read_export, EXPORT_FORMATS))


def partition_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write events partitioned by event date and return per-partition statistics."""
    events = read_table(
        spark, data_dir, "shop_events", "*", "date(event_ts) AS event_date"
    )
    path = out_dir or new_scratch_path(spark, "events-by-date")
    overwrite_partitions(events, path, "event_date")
    return (
        read_partitioned(spark, path, events.schema)
        .groupBy("event_date", id_block("event_id"))
        .agg(
            id_bits("event_id"),
            count("*").alias("rows"),
            F.max("received_ts").alias("latest"),
        )
        .groupBy("event_date")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(bit_count("id_bits")).alias("event_count"),
            F.max("latest").alias("last_received_ts"),
        )
    )


def export_sorted_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export deduplicated events sorted by shopper and time, and return their row numbers."""
    events = read_table(spark, data_dir, "shop_events")
    sort_keys = [
        *asc_nulls_last_keys("shopper_id"),
        *asc_nulls_last_keys("event_ts"),
        "event_id",
    ]
    with VersionedFolder(
        spark, out_dir or new_scratch_path(spark, "sorted-events")
    ).publishing() as path:
        exported = write_with_row_numbers(events, path, sort_keys, deduplicate=True)
    return exported.select("row_no", "event_id", "shopper_id", "event_ts")

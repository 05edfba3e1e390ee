"""Business definitions shared by several jobs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillmark.sources.tables import read_table

CHANNELS = ("web", "app", "kiosk", "phone", "market")
SESSION_GAP = timedelta(minutes=30)


def is_cancelled() -> Column:
    """Return whether a purchase is cancelled. A null status counts as not cancelled."""
    return expr("status <=> 'cancelled'")


def read_sold_lines(
    spark: SparkSession, data_dir: str, deduplicate: bool = True
) -> DataFrame:
    """Read purchase lines with a price and a positive quantity, and add ``revenue_cents``.

    Disable ``deduplicate`` if a downstream shuffle already removes duplicate lines.
    """
    lines = read_table(spark, data_dir, "purchase_lines")
    lines = lines.where("quantity > 0 AND unit_cents IS NOT NULL")
    if deduplicate:
        lines = lines.distinct()
    return lines.withColumn("revenue_cents", expr("quantity * unit_cents"))


def to_account_changes(change_log: DataFrame) -> DataFrame:
    """Convert batch or streaming ``shopper_changes`` rows into the resulting account states.

    Unknown change types are ignored. A delete produces a tombstone row with null attributes.
    """
    attribute_exprs = (
        f"if(change_type = 'delete', NULL, {name}) AS {name}"
        for name in ("email", "country", "segment")
    )
    return change_log.where("change_type IN ('insert', 'update', 'delete')").selectExpr(
        "shopper_id",
        "change_id AS last_change_id",
        "changed_ts",
        "change_type = 'delete' AS is_deleted",
        *attribute_exprs,
    )


def to_account_snapshot(shoppers: DataFrame) -> DataFrame:
    """Project the ``shoppers`` snapshot to the output schema of :func:`to_account_changes`."""
    return shoppers.selectExpr(
        "shopper_id",
        "CAST(NULL AS bigint) AS last_change_id",
        "CAST(NULL AS timestamp_ntz) AS changed_ts",
        "false AS is_deleted",
        "email",
        "country",
        "segment",
    )

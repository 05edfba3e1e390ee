"""Current-state and history tables for shopper accounts."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators.changes import build_scd2_history, merge_changes
from tillmark.operators.inspection import diff_tables
from tillmark.plans.definitions import to_account_changes, to_account_snapshot
from tillmark.sources.scratch import new_scratch_path
from tillmark.sources.tables import read_table
from tillmark.sources.versions import VersionedFolder


def upsert_shoppers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the change log into the account table and return the non-deleted accounts.

    The first run seeds the table from the snapshot. Each merge is published atomically as a new
    version, so an interrupted run leaves either the old table or the new one. Deleted accounts
    are kept as tombstones so that an older change in a later log cannot restore them.
    """
    snapshot = to_account_snapshot(read_table(spark, data_dir, "shoppers"))
    changes = to_account_changes(read_table(spark, data_dir, "shopper_changes"))

    table = VersionedFolder(spark, out_dir or new_scratch_path(spark, "shoppers"))
    current = table.read_or_publish(snapshot)
    merged = table.publish(
        merge_changes(current, changes, ["shopper_id"], "last_change_id")
    )
    return merged.where("NOT is_deleted").select(
        "shopper_id", "email", "country", "segment", "last_change_id"
    )


def preview_account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts the change log would insert, delete or update, with changed columns."""
    snapshot = to_account_snapshot(read_table(spark, data_dir, "shoppers"))
    changes = to_account_changes(read_table(spark, data_dir, "shopper_changes"))
    merged = merge_changes(snapshot, changes, ["shopper_id"], "last_change_id")
    columns = ["shopper_id", "email", "country", "segment"]
    return diff_tables(
        snapshot.select(columns),
        merged.where("NOT is_deleted").select(columns),
        ["shopper_id"],
    )


def shopper_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of each shopper's country and segment.

    The table is rebuilt from the snapshot and the full change log because a late-arriving change
    may split any validity period.
    """
    snapshot = to_account_snapshot(read_table(spark, data_dir, "shoppers"))
    changes = to_account_changes(read_table(spark, data_dir, "shopper_changes"))
    history = build_scd2_history(
        snapshot.unionByName(changes),
        ["shopper_id"],
        ["country", "segment"],
        version="last_change_id",
        time="changed_ts",
        is_deleted="is_deleted",
    )
    return VersionedFolder(
        spark, out_dir or new_scratch_path(spark, "shopper-history")
    ).publish(history)

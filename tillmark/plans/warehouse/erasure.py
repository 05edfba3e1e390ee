"""Erasure of deleted accounts from the tables that reference them."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillmark.operators.aggregates import latest_per_key
from tillmark.operators.joins import skew_join
from tillmark.plans.definitions import to_account_changes
from tillmark.sources.scratch import drop_scratch_tables, materialize, new_scratch_path
from tillmark.sources.tables import ROW_INDEX_COLUMN, read_table
from tillmark.sources.versions import VersionedFolder


class _AccountReference(NamedTuple):
    """A column that references an account, and the columns to set to null when it is erased.

    If ``blanked`` is empty, the whole row is removed instead.
    """

    column: str
    blanked: tuple[str, ...] = ()


_ACCOUNT_REFERENCES = {
    "shoppers": [
        _AccountReference("shopper_id"),
        _AccountReference("referred_by", ("referred_by",)),
    ],
    "shopper_changes": [_AccountReference("shopper_id")],
    "shop_events": [_AccountReference("shopper_id")],
    "purchases": [
        _AccountReference("shopper_id", ("shopper_id", "ship_to", "gift_note"))
    ],
}


def erase_shoppers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Erase deleted accounts from shoppers, changes, events and purchases; return the audit log.

    An account is deleted if its latest change is a delete. Its account, change and event rows are
    removed. Its purchases and the accounts it referred are kept, with identifying columns redacted.
    The source tables are not modified. The cleaned tables and ``audit`` are read back, verified
    and then published atomically.
    """
    changes = to_account_changes(read_table(spark, data_dir, "shopper_changes"))
    changes = changes.select("shopper_id", "last_change_id", "is_deleted")
    latest_changes = latest_per_key(changes, ["shopper_id"], "last_change_id")
    erased = materialize(latest_changes.where("is_deleted").select("shopper_id"))
    flagged_tables = {
        name: _read_with_erasure_actions(spark, data_dir, name, erased)
        for name in _ACCOUNT_REFERENCES
    }
    audit = _build_audit(flagged_tables)

    with VersionedFolder(
        spark, out_dir or new_scratch_path(spark, "erasure")
    ).publishing() as path:
        for name, df in flagged_tables.items():
            _cleaned(df, name).write.parquet(f"{path}/{name}.parquet")
        audit.write.parquet(f"{path}/audit")
        audit = spark.read.schema(audit.schema).parquet(f"{path}/audit")
        _verify_erasure(data_dir, path, erased, audit)
    drop_scratch_tables(erased)
    return audit


def _read_with_erasure_actions(
    spark: SparkSession, folder: str, name: str, erased: DataFrame
) -> DataFrame:
    """Read a table, adding the first ``erased_id`` each row references and its ``action``."""
    df = source_df = read_table(spark, folder, name, "*", ROW_INDEX_COLUMN)
    findings = []
    for column, redacted_columns in _ACCOUNT_REFERENCES[name]:
        match_column = f"erased_{column}"
        lookup = erased.selectExpr(
            f"shopper_id AS {column}", f"shopper_id AS {match_column}"
        )
        df = skew_join(
            df, lookup, [column], "left", like=source_df.select(column, "row_index")
        )
        action = lit("redacted" if redacted_columns else "removed").alias("action")
        finding = struct(action, col(match_column).alias("erased_id"))
        findings.append(when(isnotnull(match_column), finding))
    df = df.withColumn("finding", coalesce(*findings))
    return df.select(*source_df.drop("row_index").columns, "finding.*")


def _cleaned(flagged_df: DataFrame, name: str) -> DataFrame:
    to_redact = (
        column
        for reference in _ACCOUNT_REFERENCES[name]
        for column in reference.blanked
    )
    return (
        flagged_df.where("action IS DISTINCT FROM 'removed'")
        .withColumns(
            {column: when(isnull("action"), col(column)) for column in to_redact}
        )
        .drop("action", "erased_id")
    )


def _build_audit(flagged_tables: dict[str, DataFrame]) -> DataFrame:
    affected_dfs = (
        df.where("action IS NOT NULL").selectExpr(
            f"'{name}' AS table_name",
            f"{df.columns[0]} AS row_id",
            "action",
            "erased_id",
        )
        for name, df in flagged_tables.items()
    )
    entries = reduce(DataFrame.union, affected_dfs)
    return entries.groupBy(entries.columns).agg(count("*").alias("row_count"))


def _verify_erasure(
    data_dir: str, written_dir: str, erased: DataFrame, audit: DataFrame
) -> None:
    """Raise if the output still references an erased account or row counts do not reconcile."""
    spark = erased.sparkSession
    if not _build_audit(
        {
            name: _read_with_erasure_actions(spark, written_dir, name, erased)
            for name in _ACCOUNT_REFERENCES
        }
    ).isEmpty():
        raise RuntimeError(f"an erased account is still named in {written_dir}")
    signed_counts = (
        read_table(
            spark, folder, name, f"'{name}' AS table_name", f"{sign}L AS row_count"
        )
        for name in _ACCOUNT_REFERENCES
        for folder, sign in ((written_dir, 1), (data_dir, -1))
    )
    removed = audit.where("action = 'removed'").select("table_name", "row_count")
    deltas = (
        reduce(DataFrame.union, signed_counts, removed)
        .groupBy("table_name")
        .sum("row_count")
    )
    if mismatched_tables := [name for name, delta in deltas.collect() if delta]:
        raise RuntimeError(
            f"rows of {mismatched_tables} were lost or repeated in {written_dir}"
        )

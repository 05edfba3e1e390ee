"""Change data capture (CDC) operators: upserts and SCD Type 2 history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillmark.functions.id_bits import id_bits, id_block
from tillmark.operators import windows
from tillmark.operators.aggregates import latest_per_key
from tillmark.operators.joins import fits_broadcast

# Packed into 64-bit words, a bitmap of this size takes at most about a million rows.
_KEY_BITMAP_BITS = 2**26


def filter_by_batch_keys(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``target`` whose key occurs in ``batch``, without shuffling the others.

    If there are too many keys to broadcast, the table is first prefiltered with a bounded-size
    bitmap of their hashes.
    """
    keys = list(keys)
    batch_keys = batch.select(keys).distinct()
    if fits_broadcast(batch_keys):
        return target.join(broadcast(batch_keys), keys, "left_semi").select(
            target.columns
        )
    key_hash = pmod(xxhash64(*keys), lit(_KEY_BITMAP_BITS))
    bitmap = (
        batch.select(key_hash.alias("_hash"))
        .groupBy(id_block("_hash"))
        .agg(id_bits("_hash"))
    )
    is_set = expr(
        "shiftright(_hash, 6) = id_block AND getbit(id_bits, int(_hash & 63)) = 1"
    )
    candidates = target.withColumn("_hash", key_hash).join(
        broadcast(bitmap), is_set, "left_semi"
    )
    return candidates.join(batch_keys, keys, "left_semi").select(target.columns)


def merge_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], version: str
) -> DataFrame:
    """Upsert ``changes`` into ``target``, keeping the row with the highest ``version`` per key.

    Both inputs must have the same columns. Changes older than the existing row are ignored, so
    duplicate and out-of-order changes are safe as long as deletes are retained as tombstones. When
    a small batch is merged into a large table, unaffected rows are copied without a shuffle.
    """
    keys = list(keys)
    changed_keys = changes.select(keys).distinct()
    if fits_broadcast(target) or not fits_broadcast(changed_keys):
        return latest_per_key(target.unionByName(changes), keys, version)
    merged = latest_per_key(
        filter_by_batch_keys(target, changes, keys).unionByName(changes), keys, version
    )
    unchanged = target.join(broadcast(changed_keys), keys, "left_anti")
    return unchanged.unionByName(merged).select(target.columns)


def build_scd2_history(
    change_log: DataFrame,
    keys: Sequence[str],
    tracked_columns: Sequence[str],
    *,
    version: str,
    time: str,
    is_deleted: str,
) -> DataFrame:
    """Build an SCD Type 2 table from a change log, with one row per key and validity period.

    Changes are applied in ``version`` order, with null versions (snapshots) first. Duplicates and
    updates that leave ``tracked_columns`` unchanged do not open a period; a delete closes the
    current one. The output columns are ``keys``, ``version_no``, ``tracked_columns``,
    ``valid_from``, ``valid_to`` and ``is_current``.
    """
    is_active = ~col(is_deleted)
    state = when(is_active, struct(*tracked_columns))
    changes = change_log.select(*keys, version, time, is_deleted, *tracked_columns)
    return (
        windows.ordered_groups(changes, keys, [version], deduplicate=True)
        .with_columns(_previous=windows.lag(state))
        .where(~state.eqNullSafe(col("_previous")))
        .with_columns(
            version_no=windows.running(windows.SUM, is_active.cast("int")),
            _next=windows.lead(struct(time)),
        )
        .rows.where(is_active)
        .select(
            *keys,
            "version_no",
            *tracked_columns,
            col(time).alias("valid_from"),
            col("_next")[time].alias("valid_to"),
            isnull("_next").alias("is_current"),
        )
    )

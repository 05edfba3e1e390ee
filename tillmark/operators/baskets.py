"""Frequent item pair mining for market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    struct,
)

from tillmark.operators.joins import skew_join
from tillmark.operators.ranking import top_k_per_group
from tillmark.session import shuffle_partitions
from tillmark.sources.scratch import drop_scratch_tables, materialize

# SQL template that deterministically hashes a column to a value in [0, 1).
_HASH_FRACTION_SQL = "(shiftrightunsigned(xxhash64({}), 40) / pow(2, 24))"


def frequent_pairs(
    rows: DataFrame,
    basket_col: str,
    item_col: str,
    min_baskets: int,
    tile_items: int = 64,
) -> DataFrame:
    """Return all item pairs that co-occur in at least ``min_baskets`` baskets, with exact counts.

    The columns are ``item_a < item_b``, ``pair_count``, ``count_a``, ``count_b`` and ``lift``.

    Three optimizations avoid expanding every basket into all of its pairs:

    - Items in fewer than ``min_baskets`` baskets cannot form a frequent pair and are pruned first.
    - Each item is *inactive* (``rests``) in its ``min_baskets - 1`` largest baskets, and two
      inactive items are not paired. A frequent pair is still found in another basket, and the
      skipped baskets are then added to its count. The very largest baskets thus generate no pairs.
      This is the prefix filter used in set-similarity joins.
    - The remaining items of a large basket are split into tiles of about ``tile_items`` items,
      which are paired in separate tasks.
    """
    deduplicated = materialize(
        rows.select(basket_col, item_col).toDF("basket", "item").dropna().distinct()
    )
    basket_sizes = deduplicated.groupBy("basket").agg(count("*").alias("size"))
    basket_count = basket_sizes.count()
    basket_items = materialize(skew_join(deduplicated, basket_sizes, ["basket"]))
    frequent_items = materialize(_find_frequent_items(basket_items, min_baskets))
    tiles = materialize(_split_into_tiles(basket_items, frequent_items, tile_items))
    candidate_pairs = materialize(
        _pair_tiles(tiles).groupBy("item_a", "item_b").count()
    )
    drop_scratch_tables(deduplicated, basket_items, tiles)

    with_item_a_stats = skew_join(
        candidate_pairs, frequent_items.toDF("item_a", "count_a", "rests_a"), ["item_a"]
    )
    return (
        skew_join(
            with_item_a_stats,
            frequent_items.toDF("item_b", "count_b", "rests_b"),
            ["item_b"],
            like=candidate_pairs,
        )
        .withColumn(
            "pair_count", expr("count + size(array_intersect(rests_a, rests_b))")
        )
        .where(col("pair_count") >= min_baskets)
        .select("item_a", "item_b", "pair_count", "count_a", "count_b")
        .withColumn(
            "lift", expr(f"pair_count * {basket_count}D / (double(count_a) * count_b)")
        )
    )


def _find_frequent_items(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return each frequent ``item``, its ``baskets`` count and where it is inactive (``rests_in``)."""
    largest_baskets = top_k_per_group(
        basket_items, ["item"], [desc("size"), "basket"], min_baskets - 1
    )
    inactive_baskets = largest_baskets.groupBy("item").agg(
        collect_list("basket").alias("rests_in")
    )
    item_counts = basket_items.groupBy("item").agg(count("*").alias("baskets"))
    return (
        item_counts.where(col("baskets") >= min_baskets)
        .join(inactive_baskets, "item", "left")
        .withColumn("rests_in", coalesce("rests_in", array()))
    )


def _split_into_tiles(
    basket_items: DataFrame, frequent_items: DataFrame, tile_items: int
) -> DataFrame:
    """Partition each basket's items by hash range and return the ``members`` of each ``tile``."""
    is_inactive = expr("array_contains(rests_in, basket) AS rests")
    return (
        skew_join(basket_items, frequent_items.drop("baskets"), ["item"])
        .withColumn("tiles", expr(f"ceil(size / {tile_items})"))
        .groupBy(
            "basket",
            "tiles",
            expr(f"floor({_HASH_FRACTION_SQL.format('item')} * tiles) AS tile"),
        )
        .agg(collect_list(struct("item", is_inactive)).alias("members"))
    )


def _pair_tiles(tiles: DataFrame) -> DataFrame:
    """Return ``item_a < item_b`` once for each basket in which at least one of them is active.

    Each tile's active items are replicated to all tiles of its basket. Tiles are small but produce
    many pairs, so partitions are assigned explicitly; the planner would coalesce them by input
    size. Each partition covers one range of item hashes, so identical pairs from large baskets are
    partially aggregated before the shuffle.
    """
    active_items = expr("filter(members, member -> NOT member.rests).item AS visitors")
    other_tiles = "explode(array_remove(sequence(0, tiles - 1), home)) AS tile"
    replicated_items = (
        tiles.where("tiles > 1 AND exists(members, member -> NOT member.rests)")
        .select("basket", "tiles", col("tile").alias("home"), active_items)
        .selectExpr("basket", "visitors", other_tiles)
    )
    cross_tile_rows = tiles.where("tiles > 1").join(
        replicated_items, ["basket", "tile"]
    )
    num_partitions = shuffle_partitions(tiles.sparkSession)
    partition_id = expr(
        f"int((tile + {_HASH_FRACTION_SQL.format('basket')}) / tiles * {num_partitions})"
    )
    return (
        cross_tile_rows.unionByName(tiles.select("*", active_items))
        .repartitionById(num_partitions, partition_id)
        .selectExpr("visitors", "inline(members)")
        .selectExpr("item", "rests", "explode(visitors) AS visitor")
        .where("rests OR visitor < item")
        .selectExpr(
            "least(visitor, item) AS item_a", "greatest(visitor, item) AS item_b"
        )
    )

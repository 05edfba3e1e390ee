"""Ranking and top-k operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tillmark.functions.columns import ColumnOrName
from tillmark.functions.numbers import integer_divide
from tillmark.operators import windows


def top_k(df: DataFrame, order: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top ``k`` rows, numbered in ``place``. Each task keeps only its local top k."""
    row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.orderBy(*order).limit(k).select(row_number.alias("place"), "*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key, numbered in ``place``.

    For ``k`` up to 1,000, Spark also applies the limit before the shuffle, which mitigates skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = df.withColumn("place", row_number).where(col("place") <= k)
    return top_rows.withColumn("place", col("place").cast("bigint"))


def with_ranks(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], tiebreaker: str
) -> DataFrame:
    """Add ``row_no``, ``rank``, ``dense_rank`` and ``group_size`` within groups of any size.

    Rows tied on ``order`` share both ranks; the unique ``tiebreaker`` column determines ``row_no``.
    """
    groups = windows.ordered_groups(df, keys, [*order, tiebreaker])
    sort_key = struct(*groups.order[:-1])
    is_new_rank = ~sort_key.eqNullSafe(col("_previous"))
    return (
        groups.with_columns(
            row_no=windows.row_number(),
            group_size=windows.group_size(),
            _previous=windows.lag(sort_key),
        )
        .with_columns(
            rank=windows.running(windows.MAX, when(is_new_rank, col("row_no"))),
            dense_rank=windows.running(windows.SUM, is_new_rank.cast("int")),
        )
        .rows.drop("_previous")
    )


def tile_number(row_number: Column, group_size: Column, num_tiles: int) -> Column:
    """Compute SQL's ``ntile``: 1-based tiles whose sizes differ by at most one, largest first."""
    small_size = integer_divide(group_size, num_tiles)
    large_count = group_size % num_tiles
    index = row_number - 1
    in_large_tile = index < large_count * (small_size + 1)
    tile = when(in_large_tile, integer_divide(index, small_size + 1)).otherwise(
        integer_divide(index - large_count, small_size)
    )
    return (tile + 1).cast("int")

"""Exact aggregations that never collect an entire group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    covar_pop,
    date_add,
    datediff,
    expr,
    floor,
    isnotnull,
    lead,
    least,
    lit,
    max_by,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tillmark.functions.id_bits import id_bits, id_block
from tillmark.operators import windows
from tillmark.sources.scratch import materialize


def latest_per_key(rows: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Return the row with the highest ``version`` for each key, treating null as the oldest.

    Rows are partially aggregated before the shuffle, so a key may have any number of versions.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(version)).alias("_latest")
    return (
        rows.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(rows.columns)
    )


def count_distinct_ids(
    rows: DataFrame, keys: Sequence[str], counts: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute exact distinct counts per key for several integer columns or column tuples.

    Tuples containing a null are skipped. Ids are shuffled as bitmaps, partitioned by key and id
    block, which spreads a hot key across all tasks.
    """
    max_width = max(map(len, counts.values()))
    prefix_cols = [f"_id_{position}" for position in range(max_width - 1)]
    stack_args = []
    for index, id_cols in enumerate(counts.values()):
        stack_args += [
            str(index),
            *["0L"] * (max_width - len(id_cols)),
            *(f"bigint(`{name}`)" for name in id_cols),
        ]
    stacked = expr(f"stack({len(counts)}, {', '.join(stack_args)})")
    count_exprs = (
        expr(f"sum(if(_count_no = {index}, bit_count(id_bits), 0))").alias(name)
        for index, name in enumerate(counts)
    )
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in [*prefix_cols, "_id"])
    # Keep the first count's tuples that contain nulls, with no bit set, so that no key is dropped.
    return (
        rows.select(*keys, stacked.alias("_count_no", *prefix_cols, "_id"))
        .where(f"_count_no = 0 OR {all_not_null}")
        .withColumn("_id", expr(f"if({all_not_null}, _id, NULL)"))
        .groupBy(*keys, "_count_no", *prefix_cols, id_block("_id"))
        .agg(id_bits("_id"))
        .groupBy(*keys)
        .agg(*count_exprs)
    )


def varies(value: str) -> Column:
    """Return whether a group is non-constant. Avoids variance, which may not be exactly zero."""
    return F.min(value) < F.max(value)


def correlation(x: str, y: str) -> Column:
    """Return Pearson's correlation of two non-null columns, or null if either is constant."""
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(varies(x) & varies(y), try_divide(covar_pop(x, y), stddev_product))


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return ``value_count`` and the named, linearly interpolated quantiles per key.

    Spark's ``percentile`` holds all distinct values of a group in one task's memory. This builds a
    histogram instead and uses a cumulative count over slices to find the values at the target ranks.
    """
    value_counts = (
        rows.where(isnotnull(value))
        .groupBy(*keys, value)
        .agg(count("*").alias("_count"))
    )
    histogram = windows.ordered_groups(
        materialize(value_counts), keys, [value]
    ).with_columns(
        _through=windows.running(windows.SUM, "_count"),
        _total=windows.overall(windows.SUM, "_count"),
    )

    def value_at(index: Column) -> Column:
        return F.min(when(col("_through") > index, col(value)))

    def quantile(probability: float) -> Column:
        position = (col("_total") - 1) * probability
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.min(position % 1)

    return histogram.rows.groupBy(*keys).agg(
        F.min("_total").alias("value_count"),
        *(quantile(probability).alias(name) for name, probability in quantiles.items()),
    )


def rolling_distinct_count(
    rows: DataFrame, day_col: str, item_col: str, window_days: Mapping[str, int]
) -> DataFrame:
    """Count distinct items over trailing windows of days, for each date present in ``day_col``.

    Each occurrence of an item is valid until its next occurrence, so an item is counted once per
    window. Occurrences are aggregated by date and validity length before being exploded into days,
    which keeps the exploded row count independent of the number of items.
    """
    next_day = lead(day_col).over(Window.partitionBy(item_col).orderBy(day_col))
    valid_days = least(datediff(next_day, day_col), lit(max(window_days.values())))
    occurrences = (
        rows.select(day_col, item_col)
        .dropna(subset=day_col)
        .distinct()
        .withColumn("_days", valid_days)
        .groupBy(day_col, "_days")
        .agg(count(item_col).alias("_items"))
    )
    count_exprs = (
        expr(f"sum(if(_age < {length}, _items, 0))").alias(name)
        for name, length in window_days.items()
    )
    return (
        occurrences.withColumn("_age", expr("explode(sequence(0, _days - 1))"))
        .groupBy(date_add(day_col, "_age").alias(day_col))
        .agg(*count_exprs, F.min("_age").alias("_age"))
        .where("_age = 0")
        .drop("_age")
    )

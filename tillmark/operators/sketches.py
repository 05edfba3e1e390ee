"""Approximate aggregates in fixed memory."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tillmark.functions.columns import ColumnOrName
from tillmark.session import shuffle_partitions

# 2**14 registers: at most 16 KB per sketch and a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch that can be stored and merged.

    Values are hashed first to support every data type, as well as empty strings, which the sketch
    would otherwise skip.
    """
    return hll_sketch_agg(when(isnotnull(value), xxhash64(value)), _REGISTER_BITS)


def distinct_estimate(value: ColumnOrName) -> Column:
    """Estimate the number of distinct non-null values in a group."""
    return hll_sketch_estimate(distinct_sketch(value))


def estimate_distinct_from_sketches(sketch: ColumnOrName) -> Column:
    """Merge a group's sketches and estimate the distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch))


def frequent_items(
    df: DataFrame, item_col: str, share: float, error: float
) -> DataFrame:
    """Return ``item_col``, ``row_estimate`` and ``total_rows`` for the most frequent items.

    Estimates are accurate to within ``error * total_rows``. Every item with a relative frequency of
    at least ``share`` is returned, and none below ``share - 2 * error``. Memory usage depends only
    on ``error``. Sketches are merged in two stages so that no task receives one per input file.
    """
    # The sketch's error is at most 3.5 / num_counters of the total row count.
    num_counters = math.ceil(3.5 / error)
    max_items = min(num_counters, math.ceil(1 / (share - 2 * error)))
    sketches = (
        df.select(col(item_col).alias("item"))
        .where("item IS NOT NULL")
        .withColumn("lane", spark_partition_id() % shuffle_partitions(df.sparkSession))
        .groupBy("lane")
        .agg(expr(f"approx_top_k_accumulate(item, {num_counters})"), count("*"))
        .toDF("lane", "sketch", "row_count")
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {max_items})"
    return (
        sketches.groupBy(lit("all"))
        .agg(expr(top_k_sql).alias("top"), F.sum("row_count").alias("total_rows"))
        .select(inline("top").alias(item_col, "row_estimate"), "total_rows")
        .where(col("row_estimate") >= col("total_rows") * (share - error))
    )

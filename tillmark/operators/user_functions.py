"""Apply user-defined Python functions as column maps, grouped aggregates or flat maps.

Only the columns that the function needs are transferred from the JVM, in Arrow batches.
"""

import pickle
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, posexplode, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

from tillmark.operators import windows
from tillmark.operators.joins import skew_join
from tillmark.sources.scratch import drop_scratch_tables, materialize

# Receives the distinct values in ascending order and the total weight of each.
WeightedFunction = Callable[[np.ndarray, np.ndarray], Any]

_SORTED_ENTRIES_SQL = "sort_array(collect_list(struct(value, weight))) AS entries"


class RankSelection(NamedTuple):
    """An aggregate, such as a quantile, that selects a value only by the weight on either side."""

    pick: WeightedFunction


class MergeableAggregate(NamedTuple):
    """A three-phase aggregate whose ``merge`` function must be associative.

    ``partial`` computes a partial aggregate for a contiguous chunk of a group's values, ``merge``
    combines the partials of two consecutive chunks, and ``finish`` converts the fully merged
    partial into the result.
    """

    partial: WeightedFunction
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]


WeightedAggregate = WeightedFunction | RankSelection | MergeableAggregate


def map_column(
    df: DataFrame,
    input_col: str,
    func: Callable[[pd.Series], pd.Series],
    result_type: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` by applying ``func`` to batches of ``input_col``.

    Nulls map to null and are never passed to ``func``, so pandas does not upcast integers to float.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def apply(values: pa.Array) -> pa.Array:
        is_null = values.is_null().to_numpy(zero_copy_only=False)
        if is_null.all():
            return pa.nulls(len(values), arrow_type)
        results = pa.array(func(values.drop_null().to_pandas()), arrow_type)
        return results.take(pa.array(np.cumsum(~is_null) - 1, mask=is_null))

    return df.withColumn(output_col, apply(input_col))


def expand_column(
    df: DataFrame,
    input_col: str,
    func: Callable[[Any], Iterable[tuple]],
    schema: str,
    position_col: str,
) -> DataFrame:
    """Explode ``input_col`` into one row per tuple that ``func`` yields for its value.

    ``schema`` declares the tuple's fields, and ``position_col`` holds each tuple's 1-based
    position. ``input_col`` is dropped, and nulls produce no rows. ``func`` is called once per
    distinct value in a batch.
    """
    result_type = ArrayType(DataType.fromDDL(schema))
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def apply(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        results = [list(func(value)) for value in encoded.dictionary.to_pylist()]
        return pa.array(results, arrow_type).take(encoded.indices)

    other_cols = df.drop(input_col).columns
    exploded = df.select(
        *other_cols, posexplode(apply(input_col)).alias("_index", "_fields")
    )
    return exploded.select(
        *other_cols, (col("_index") + 1).alias(position_col), "_fields.*"
    )


def aggregate_weighted(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    aggregate: WeightedAggregate,
    result_type: str,
    *,
    values_per_call: int = 100_000,
) -> DataFrame:
    """Return ``keys``, ``total_weight`` and the exact ``result`` of ``aggregate`` per group.

    Non-null values are pre-aggregated into a histogram of summed weights, so a group may have any
    number of rows. A plain function receives all of a group's distinct values in one call, and
    therefore in one task. If they may not fit in memory, use a :class:`RankSelection` or
    :class:`MergeableAggregate`, which gives the same result with at most ``values_per_call`` values
    per call.
    """
    if values_per_call < 4:
        raise ValueError("values_per_call must be at least 4")
    weighted = df.select(struct(*keys), value, weight).toDF("key", "value", "weight")
    weighted = weighted.where("value IS NOT NULL AND weight IS NOT NULL")
    histogram = weighted.groupBy("key", "value").agg(F.sum("weight").alias("weight"))
    match aggregate:
        case RankSelection(selector):
            results = _apply_rank_selection(
                materialize(histogram), selector, result_type, values_per_call
            )
        case MergeableAggregate():
            results = _tree_aggregate(
                materialize(histogram), aggregate, result_type, values_per_call
            )
        case _:
            results = _apply_per_group(histogram, ["key"], aggregate, result_type)
    return results.selectExpr("key.*", "weight AS total_weight", "result")


def _apply_per_group(
    histogram: DataFrame,
    group_cols: list[str],
    func: WeightedFunction,
    result_type: str,
) -> DataFrame:
    """Call ``func`` once per group. Unlike in a grouped UDF, many groups share an Arrow batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def apply(entry_lists: pa.Array) -> pa.Array:
        entries = entry_lists.flatten()
        values, weights = (
            field.to_numpy(zero_copy_only=False) for field in entries.flatten()
        )
        end_offsets = np.cumsum(entry_lists.value_lengths().to_numpy()).tolist()
        spans = map(slice, [0, *end_offsets], end_offsets)
        return pa.array(
            [func(values[span], weights[span]) for span in spans], arrow_type
        )

    grouped = histogram.groupBy(group_cols).agg(
        F.sum("weight").alias("weight"), expr(_SORTED_ENTRIES_SQL)
    )
    return grouped.select(*group_cols, "weight", apply("entries").alias("result"))


def _apply_rank_selection(
    histogram: DataFrame, selector: WeightedFunction, result_type: str, limit: int
) -> DataFrame:
    """Apply ``selector`` per group, recursively narrowing groups with over ``limit`` values."""
    oversized_keys = histogram.groupBy("key").count().where(col("count") > limit)
    if oversized_keys.isEmpty():
        return _apply_per_group(histogram, ["key"], selector, result_type)
    flagged = materialize(skew_join(histogram, oversized_keys, ["key"], "left"))
    narrowed = _narrow_histogram(
        flagged.where("count IS NOT NULL").drop("count"), selector, limit
    )
    drop_scratch_tables(histogram)
    small_group_results = _apply_per_group(
        flagged.where("count IS NULL"), ["key"], selector, result_type
    )
    return small_group_results.unionByName(
        _apply_rank_selection(narrowed, selector, result_type, limit)
    )


def _narrow_histogram(
    histogram: DataFrame, selector: WeightedFunction, limit: int
) -> DataFrame:
    """Bucket the values, select a bucket, and collapse each side of it into a single entry."""
    numbered = windows.ordered_groups(histogram, ["key"], ["value"]).with_columns(
        row_no=windows.row_number(), size=windows.group_size()
    )
    bucket_sql = f"(row_no - 1) * {limit} div size AS run"
    bucketed = materialize(
        numbered.rows.selectExpr("key", "value", "weight", bucket_sql)
    )
    bucket_aggs = (F.max("value").alias("value"), F.sum("weight").alias("weight"))
    buckets = bucketed.groupBy("key", "run").agg(*bucket_aggs)
    value_type = histogram.schema["value"].dataType.simpleString()
    selected_values = _apply_per_group(
        buckets, ["key"], selector, value_type
    ).selectExpr("key", "result AS value")
    selected_buckets = materialize(
        buckets.join(selected_values, ["key", "value"]).selectExpr(
            "key", "run AS picked"
        )
    )
    narrowed = materialize(
        skew_join(bucketed, selected_buckets, ["key"])
        .groupBy(
            "key", expr("sign(run - picked)"), expr("if(run = picked, value, NULL)")
        )
        .agg(*bucket_aggs)
        .select("key", "value", "weight")
    )
    drop_scratch_tables(bucketed, selected_buckets)
    return narrowed


def _tree_aggregate(
    histogram: DataFrame, aggregate: MergeableAggregate, result_type: str, limit: int
) -> DataFrame:
    """Aggregate chunks of ``limit`` values, then tree-merge the partials ``limit`` at a time."""

    def compute_partial(values: np.ndarray, weights: np.ndarray) -> bytes:
        return cloudpickle.dumps(aggregate.partial(values, weights))

    def merge_level(
        partials: DataFrame, finalize: Callable[[Any], Any], output_type: str
    ) -> DataFrame:
        sorted_partials = expr(
            "sort_array(collect_list(struct(run, result))).result AS parts"
        )
        by_parent = partials.groupBy("key", expr(f"run div {limit} AS parent"))
        grouped = by_parent.agg(F.sum("weight").alias("weight"), sorted_partials)
        result = _make_merge_udf(aggregate.merge, finalize, output_type)("parts").alias(
            "result"
        )
        return grouped.select("key", col("parent").alias("run"), "weight", result)

    max_group_size = (
        histogram.groupBy("key").count().agg(F.max("count")).first()[0] or 0
    )
    groups = windows.ordered_groups(histogram, ["key"], ["value"])
    chunked = groups.with_columns(row_no=windows.row_number()).rows
    chunked = chunked.withColumn("run", expr(f"(row_no - 1) div {limit}"))
    partials = _apply_per_group(chunked, ["key", "run"], compute_partial, "binary")
    while (max_group_size := -(-max_group_size // limit)) > limit:
        partials = merge_level(partials, cloudpickle.dumps, "binary")
    return merge_level(partials, aggregate.finish, result_type)


def _make_merge_udf(
    merge: Callable, finalize: Callable, result_type: str
) -> Callable[[str], Column]:
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def apply(partial_lists: pa.Array) -> pa.Array:
        merged = (
            reduce(merge, map(pickle.loads, partials))
            for partials in partial_lists.to_pylist()
        )
        return pa.array(list(map(finalize, merged)), arrow_type)

    return apply

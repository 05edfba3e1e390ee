"""Detect skewed keys that are too large for one task and compute boundaries to split them.

The target partition size is the table's row count divided by a target partition count, normally
twice the session's shuffle partitions. A key that exceeds this size is *hot* and is split into
ranges called *slices*. Sampling only affects how work is distributed: every row is processed, and
the result does not depend on the sample.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    expr,
    from_json,
    get,
    isnull,
    lit,
    rand,
    row_number,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, IntegerType, StructField, StructType

from tillmark.functions.columns import ColumnOrName, as_column
from tillmark.session import shuffle_partitions
from tillmark.sources.formats import TIMESTAMP_FORMAT_OPTIONS

MIN_PARTITION_ROWS_SETTING = "spark.tillmark.minShareRows"
_DEFAULT_MIN_PARTITION_ROWS = 5_000

# These bound the sample size and everything collected or broadcast from it. A sample is accepted
# if its size is within the tolerance factor of the target size.
_MAX_PARTITIONS = 20_000
_SAMPLES_PER_PARTITION = 96
_SAMPLE_TOLERANCE_FACTOR = 3

# Typical on-disk row size as a fraction of the planner's estimated row width.
_COMPRESSION_RATIO = 0.25
_ROW_OVERHEAD_BYTES = 8
_UNKNOWN_SIZE_BYTES = 2**60


@dataclass(frozen=True)
class HotKeys:
    """A table's hot keys and their slice boundaries, in a form that can be evaluated per row.

    Attributes:
        rank: 1 for rows of the hottest key, 2 for the next, and 0 for all non-hot keys.
        slice_counts: Number of slices for each hot key, ordered by rank.
        cuts: Slice boundaries (rank and sort key) in ascending order, as JSON of ``cut_type``.
        has_hot_ties: Whether so many rows tie on one sort key that no boundary can spread them.
    """

    rank: Column = field(default_factory=lambda: lit(0))
    slice_counts: Sequence[int] = ()
    cuts: Sequence[str] = ()
    cut_type: StructType | None = None
    has_hot_ties: bool = False

    def __bool__(self) -> bool:
        return bool(self.slice_counts)

    def slice_count(self) -> Column:
        """Return the number of slices for a row's key, or 1 for a non-hot key."""
        return get(
            expr(f"array({', '.join(map(str, (1, *self.slice_counts)))})"), self.rank
        )

    def with_slice(
        self, df: DataFrame, slice_col: str, order: Sequence[ColumnOrName]
    ) -> DataFrame:
        """Add a slice ID column: 0 for non-hot keys, and consecutive from 1 across all hot keys.

        Uses a binary search with one projection per step to stay within generated code. Each step
        computes one more bit of the number of boundaries at or before the row.
        """
        df = df.withColumn(slice_col, self.rank)
        if not self:
            return df
        search_key = struct(slice_col, *order).cast(self.cut_type)
        df = df.withColumns({"_target": search_key, "_passed": lit(0)})
        reached_boundary_sql = f"{slice_col} > 0 AND get(_cuts, _passed) <= _target"
        next_index = expr(f"2 * _passed + if({reached_boundary_sql}, 1, 0)")
        for bit in reversed(range(len(self.cuts).bit_length())):
            pivots = _literal_array(
                self.cuts[2**bit - 1 :: 2 ** (bit + 1)], self.cut_type
            )
            df = df.withColumn("_cuts", pivots).withColumn("_passed", next_index)

        # The explode blocks predicate pushdown. Otherwise, a filter on the slice ID would double
        # in size at every search step.
        slice_id = expr(f"explode(array({slice_col} + _passed))")
        return df.withColumn(slice_col, slice_id).drop("_cuts", "_target", "_passed")


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> HotKeys:
    """Sample ``df`` and split each hot key by ``order`` into roughly partition-sized slices.

    If ``keys`` is empty, the whole table is treated as one key. The row count is estimated from the
    table size and corrected using the sample, so one scan is enough unless the estimate is far off
    and an exact count is needed. ``df`` should be cheap to compute: a stored table rather than the
    output of a shuffle.
    """
    spark = df.sparkSession
    row_bytes = _COMPRESSION_RATIO * (
        _ROW_OVERHEAD_BYTES + df._jdf.schema().defaultSize()
    )
    size_bytes = estimate_size_bytes(df)
    row_estimate = math.ceil(size_bytes / row_bytes)
    if (
        size_bytes < _UNKNOWN_SIZE_BYTES
        and (num_partitions := target_partition_count(spark, row_estimate)) > 1
    ):
        target_size = min(row_estimate, num_partitions * _SAMPLES_PER_PARTITION)
        num_partitions_sql = _partition_count_sql(
            spark, f"floor(sampled * {row_estimate / target_size}D)"
        )
        limit = target_size * _SAMPLE_TOLERANCE_FACTOR
        hot_keys, sample_size = _sample_hot_keys(
            df, keys, order, target_size / row_estimate, limit, num_partitions_sql
        )
        if target_size / _SAMPLE_TOLERANCE_FACTOR < sample_size < limit:
            return hot_keys
    row_count = df.count()
    return split_hot_keys(
        df, keys, order, row_count, target_partition_count(spark, row_count)
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate for ``df`` (the compressed size for stored tables)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def target_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the target number of partitions for ``row_count`` rows, at least 1."""
    min_partition_rows, max_partitions = _get_partition_limits(spark)
    return max(1, min(row_count // min_partition_rows, max_partitions))


def _partition_count_sql(spark: SparkSession, row_count_sql: str) -> str:
    min_partition_rows, max_partitions = _get_partition_limits(spark)
    return f"greatest(1, least({row_count_sql} div {min_partition_rows}, {max_partitions}))"


def _get_partition_limits(spark: SparkSession) -> tuple[int, int]:
    min_partition_rows = int(
        spark.conf.get(MIN_PARTITION_ROWS_SETTING, str(_DEFAULT_MIN_PARTITION_ROWS))
    )
    return min_partition_rows, min(2 * shuffle_partitions(spark), _MAX_PARTITIONS)


def split_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    row_count: int,
    num_partitions: int,
) -> HotKeys:
    """Split hot keys like :func:`find_hot_keys`, given a known row count and partition count."""
    if num_partitions < 2:
        return HotKeys()
    target_size = min(row_count, num_partitions * _SAMPLES_PER_PARTITION)
    return _sample_hot_keys(
        df, keys, order, target_size / row_count, 2 * target_size, str(num_partitions)
    )[0]


def _sample_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    fraction: float,
    limit: int,
    num_partitions_sql: str,
) -> tuple[HotKeys, int]:
    """Sample ``df`` and return its hot keys and the sample size.

    ``num_partitions_sql`` may reference the sample size as the ``sampled`` column.
    """
    key = _as_struct(keys or [lit(0)])
    sample = df.where(rand(0) < fraction).select(key, _as_struct(order)).limit(limit)
    key_stats = _compute_slice_boundaries(
        sample.toDF("key", "position"), num_partitions_sql
    )
    sample_size = key_stats[0].sampled if key_stats else 0
    if not (key_stats := [row for row in key_stats if row.cuts]):
        return HotKeys(), sample_size

    # A constant-time hash check lets rows of non-hot keys skip the linear array search.
    key_type, order_type = (column.dataType for column in sample.schema)
    hot_key_array = _literal_array([row.key for row in key_stats], key_type)
    may_be_hot = xxhash64(key).isin([row.fingerprint for row in key_stats])
    rank = when(may_be_hot, array_position(hot_key_array, key).cast("int")).otherwise(0)
    hot_keys = HotKeys(
        rank=rank if keys else lit(1),
        slice_counts=[len(row.cuts) + 1 for row in key_stats],
        cuts=[
            boundary.replace("{", f'{{"rank":{key_rank},', 1)
            for key_rank, row in enumerate(key_stats, start=1)
            for boundary in row.cuts
        ],
        cut_type=StructType(
            [StructField("rank", IntegerType()), *order_type.toNullable()]
        ),
        has_hot_ties=any(row.has_ties for row in key_stats),
    )
    return hot_keys, sample_size


def _compute_slice_boundaries(sample: DataFrame, num_partitions_sql: str) -> list[Row]:
    """Return the sample's hot keys, hottest first, with evenly spaced slice boundaries.

    The largest key is always included so that the caller can read the sample size (``sampled``).
    """
    json_options = {**TIMESTAMP_FORMAT_OPTIONS, "ignoreNullFields": "false"}
    indices_sql = "array_remove(sequence(0, slices - 1), 0)"
    boundaries = expr(
        f"transform({indices_sql}, n -> seen[int(n * size(seen) div slices)])"
    )
    has_ties_sql = "size(filter(seen, (at, i) -> at = get(seen, i + per_share))) > 0"
    size_window = Window.partitionBy(isnull("seen")).orderBy(size("seen").desc())
    full_window = size_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    key_stats = (
        sample.groupBy("key")
        .agg(expr("sort_array(collect_list(position)) AS seen"))
        .withColumn("sampled", F.sum(size("seen")).over(full_window))
        .withColumn("place", row_number().over(size_window))
        .selectExpr(
            "*", f"int(greatest(1, sampled div {num_partitions_sql})) AS per_share"
        )
        .selectExpr("*", "ceil(size(seen) / per_share) AS slices")
        .where("slices > 1 OR place = 1")
        .select(
            to_json("key", json_options),
            xxhash64("key"),
            transform(boundaries, lambda boundary: to_json(boundary, json_options)),
            expr(has_ties_sql),
            "sampled",
        )
        .toDF("key", "fingerprint", "cuts", "has_ties", "sampled")
    )
    return sorted(key_stats.collect(), key=lambda row: (-len(row.cuts), row.key))


def _as_struct(columns: Sequence[ColumnOrName]) -> Column:
    return struct(
        *(as_column(column).alias(f"c{index}") for index, column in enumerate(columns))
    )


def _literal_array(json_elements: Sequence[str], element_type: DataType) -> Column:
    """Return an array of any element type that the optimizer can constant-fold."""
    json_array = lit(f"[{','.join(json_elements)}]")
    return from_json(json_array, ArrayType(element_type), TIMESTAMP_FORMAT_OPTIONS)

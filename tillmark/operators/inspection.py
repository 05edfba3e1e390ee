"""Column profiling and table diffs."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DataType, DoubleType, FloatType, StructType

from tillmark.functions.numbers import finite_or_null
from tillmark.operators.sketches import distinct_estimate


def profile_columns(df: DataFrame) -> DataFrame:
    """Return statistics for each column and nested struct field, in one scan and constant memory.

    Row, null and non-finite counts are exact. So are the minimum (``least``) and maximum
    (``greatest``), which are cast to strings and exclude NaN and infinities.
    """

    def build_profile(name: str, dtype: DataType) -> Column:
        value = (
            finite_or_null(name)
            if isinstance(dtype, DoubleType | FloatType)
            else col(name)
        )
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            (count(name) - count(value)).alias("non_finite_count"),
            distinct_estimate(name).alias("distinct_estimate"),
            F.min(value).cast("string").alias("least"),
            F.max(value).cast("string").alias("greatest"),
        )

    profiles = array(*(build_profile(*leaf) for leaf in _flatten_schema(df.schema)))
    return df.agg(profiles.alias("profiles")).select(inline("profiles"))


def _flatten_schema(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, DataType]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _flatten_schema(field.dataType, f"{prefix}{field.name}.")
        else:
            yield prefix + field.name, field.dataType


def diff_tables(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare two tables with the same columns by their unique, non-null ``keys``.

    Returns the keys that differ, ``difference`` (``added``, ``removed`` or ``changed``) and, for
    changed rows, the names of the ``changed_columns``. Comparisons are null-safe.
    """
    value_cols = old.drop(*keys).columns
    before, after = col("_old"), col("_new")
    joined = old.select(*keys, struct(value_cols).alias("_old")).join(
        new.select(*keys, struct(value_cols).alias("_new")), list(keys), "full"
    )
    status = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    names = array(
        *(when(~before[name].eqNullSafe(after[name]), name) for name in value_cols)
    )
    return joined.where(~before.eqNullSafe(after)).select(
        *keys,
        status.alias("difference"),
        when(status == "changed", array_compact(names)).alias("changed_columns"),
    )

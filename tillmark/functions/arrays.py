"""Row-level expressions for array columns that require no shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_size,
    coalesce,
    get,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
)

from tillmark.functions.columns import ColumnOrName, bind_once
from tillmark.functions.numbers import finite_or_null


def nullify_non_finite_elements(values: ColumnOrName) -> Column:
    """Cast the array elements to double, replacing NaN and infinities with null."""
    return transform(values, lambda x: finite_or_null(x.cast("double")))


def positive_count(values: ColumnOrName) -> Column:
    return array_size(F.filter(values, lambda x: x > 0))


def l2_norm(values: ColumnOrName) -> Column:
    """Return the Euclidean norm of an array of doubles, ignoring nulls."""
    sum_of_squares = aggregate(
        values, lit(0.0), lambda acc, x: coalesce(acc + x * x, acc)
    )
    return sqrt(sum_of_squares)


def top_position(values: ColumnOrName) -> Column:
    """Return the 1-based position of the first maximum element, or null if there is none."""
    return array_position(values, array_max(values)).cast("int")


def flag_duplicate_elements(values: ColumnOrName) -> Column:
    """Return an array of structs with ``value``, 1-based ``position`` and ``is_repeat``.

    ``is_repeat`` is true if the value occurs earlier in the input. The result is sorted by value,
    so duplicates are found by comparing adjacent elements instead of scanning the array for each.
    """

    def flag_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (i > 0) & entry["value"].eqNullSafe(
                get(sorted_entries, i - 1)["value"]
            )

        return transform(
            sorted_entries, lambda x, i: x.withField("is_repeat", is_duplicate(x, i))
        )

    indexed_entries = transform(
        values, lambda value, i: struct(value.alias("value"), (i + 1).alias("position"))
    )
    return bind_once(sort_array(indexed_entries), flag_duplicates)

"""Skew-aware window functions that stay parallel when one key dominates the table.

``Window.partitionBy(key)`` sorts all rows of a key in one task. This module range-partitions each
hot key into slices and applies a regular window to each. One summary row per slice then propagates
state between slices, such as the running total or the preceding row. Non-hot keys form a single
slice and need no summary; without hot keys the plan is a plain window.

    groups = ordered_groups(events, ["shopper_id"], ["event_ts", "event_id"])
    groups.with_columns(spent=running(SUM, "amount_cents"), before=lag("event_type")).rows
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    collect_list,
    concat,
    desc,
    flatten,
    get,
    greatest,
    isnotnull,
    last,
    least,
    lit,
    max_by,
    min_by,
    reverse,
    size,
    struct,
    when,
)

from tillmark.functions.columns import ColumnOrName, as_column
from tillmark.operators.skew import HotKeys, find_hot_keys

_SLICE_COLUMN = "_slice"
_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class Reducer(NamedTuple):
    """An aggregate that can be reapplied to its partial results, and its pairwise equivalent."""

    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]


SUM = Reducer(F.sum, lambda left, right: coalesce(left + right, left, right))
MIN = Reducer(F.min, least)
MAX = Reducer(F.max, greatest)


@dataclass(frozen=True)
class WindowFunction:
    """A window function decomposed into steps so that it can be computed across slices.

    Attributes:
        within: Computes a row's slice-local value, given a window over its slice.
        summarize: Aggregates a slice into a summary, given the local value and the sort key.
        carry: Computes the state carried into a slice, given the summary column and a window over
            the key's slices.
        merge: Combines the local value with the carried state, which is null if there is none.
        finish: Converts the merged value into the result.
        is_backward: Whether the function is evaluated from the last row to the first.
    """

    within: Callable[[WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column] = coalesce
    finish: Callable[[Column], Column] = as_column
    is_backward: bool = False


def running(reducer: Reducer, value: ColumnOrName) -> WindowFunction:
    """Aggregate ``value`` from the key's first row through the current row."""
    return WindowFunction(
        within=lambda window: reducer.aggregate(value).over(
            window.rowsBetween(*_RUNNING_FRAME)
        ),
        summarize=lambda local, sort_key: reducer.aggregate(value),
        carry=lambda summary, window: reducer.aggregate(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        merge=reducer.merge,
    )


def reverse_running(reducer: Reducer, value: ColumnOrName) -> WindowFunction:
    """Aggregate ``value`` from the current row through the key's last row."""
    return replace(running(reducer, value), is_backward=True)


def overall(reducer: Reducer, value: ColumnOrName) -> WindowFunction:
    """Aggregate ``value`` over all rows of the key."""
    return WindowFunction(
        within=lambda window: reducer.aggregate(value).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        summarize=lambda local, sort_key: reducer.aggregate(value),
        carry=lambda summary, window: reducer.aggregate(summary).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        merge=lambda local, carried: coalesce(carried, local),
    )


def row_number() -> WindowFunction:
    """Number the key's rows from 1, as a bigint because a key's row count may overflow an int."""
    return running(SUM, lit(1))


def group_size() -> WindowFunction:
    return overall(SUM, lit(1))


def lag(value: ColumnOrName) -> WindowFunction:
    """Return ``value`` from the previous row."""
    return _offset_function(value, F.lag, max_by)


def lead(value: ColumnOrName) -> WindowFunction:
    """Return ``value`` from the next row."""
    return _offset_function(value, F.lead, min_by)


def _offset_function(
    value: ColumnOrName, offset_func: Callable, boundary_agg: Callable
) -> WindowFunction:
    # The struct distinguishes a null value in the adjacent row from no adjacent row in this slice.
    wrapped = struct(as_column(value).alias("value"))
    return WindowFunction(
        within=lambda window: offset_func(wrapped).over(window),
        summarize=lambda local, sort_key: boundary_agg(wrapped, sort_key),
        carry=lambda summary, window: offset_func(summary).over(window),
        finish=lambda merged: merged["value"],
    )


def last_non_null(value: ColumnOrName) -> WindowFunction:
    """Return the last non-null ``value`` at or before the current row."""
    return WindowFunction(
        within=lambda window: last(value, True).over(
            window.rowsBetween(*_RUNNING_FRAME)
        ),
        summarize=lambda local, sort_key: max_by(
            value, when(isnotnull(value), sort_key)
        ),
        carry=lambda summary, window: last(summary, True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
    )


def recent_values(value: ColumnOrName, count: int) -> WindowFunction:
    """Collect ``value`` from up to ``count`` rows ending at the current row, newest first."""

    def within(window: WindowSpec) -> Column:
        lagged_values = (
            F.lag(value, offset).over(window) for offset in range(1, count)
        )
        return F.slice(array(value, *lagged_values), 1, F.row_number().over(window))

    def carry(summary: Column, window: WindowSpec) -> Column:
        return flatten(
            reverse(collect_list(summary).over(window.rowsBetween(-count, -1)))
        )

    def merge(local: Column, carried: Column) -> Column:
        needs_carry = carried.isNotNull() & (size(local) < count)
        return when(needs_carry, F.slice(concat(local, carried), 1, count)).otherwise(
            local
        )

    return WindowFunction(within, max_by, carry, merge)


def nth_value(value: ColumnOrName, n: int) -> WindowFunction:
    """Return ``value`` from the key's ``n``-th row (1-based). Intended for small ``n``."""

    def collect_first_n(column: ColumnOrName, window: WindowSpec) -> Column:
        full_window = window.rowsBetween(*_UNBOUNDED_FRAME)
        values = array(
            *(F.nth_value(column, index + 1).over(full_window) for index in range(n))
        )
        return F.slice(
            values, 1, least(F.count("*").over(full_window), lit(n)).cast("int")
        )

    return WindowFunction(
        within=lambda window: collect_first_n(value, window),
        summarize=min_by,
        carry=lambda summary, window: flatten(collect_first_n(summary, window)),
        merge=lambda local, carried: coalesce(carried, local),
        finish=lambda merged: get(merged, n - 1),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key and ordered. Created by :func:`ordered_groups`.

    Operations can be chained and share a single shuffle of the table.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    hot: HotKeys
    helper_columns: Sequence[str]

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(*self.helper_columns)

    def sorted_rows(self) -> DataFrame:
        """Return the rows sorted within each partition."""
        sorted_df = self.sliced.sortWithinPartitions(
            *self.keys, _SLICE_COLUMN, *self.order
        )
        return sorted_df.drop(*self.helper_columns)

    def slice_window(self) -> WindowSpec:
        """Return a per-slice window over ``sliced``. The caller must handle slice boundaries."""
        return Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(*self.order)

    def where(self, condition: Column) -> "OrderedGroups":
        return replace(self, sliced=self.sliced.where(condition))

    def with_columns(self, **functions: WindowFunction) -> "OrderedGroups":
        """Add one new column per window function."""
        window_specs = _build_window_specs(
            [*self.keys, _SLICE_COLUMN], self.order, functions.values()
        )
        df = self.sliced.withColumns(
            {
                name: func.within(window_specs[func.is_backward])
                for name, func in functions.items()
            }
        )
        values = {name: F.col(name) for name in functions}
        if self.hot:
            # Safe to broadcast: one row per hot-key slice, bounded by the target partition count.
            df = df.join(broadcast(self._carried(df, functions)), _SLICE_COLUMN, "left")
            values = {
                name: func.merge(values[name], F.col(f"_carried_{name}"))
                for name, func in functions.items()
            }
        output_cols = (
            functions[name].finish(value).alias(name) for name, value in values.items()
        )
        return replace(self, sliced=df.select(*self.sliced.columns, *output_cols))

    def _carried(
        self, df: DataFrame, functions: dict[str, WindowFunction]
    ) -> DataFrame:
        """Return the state carried into each slice of a hot key from the key's other slices.

        If no summary uses the slice-local values, the optimizer prunes the window from this branch
        and the rows are partially aggregated before any shuffle.
        """
        sort_key = struct(*self.order)
        summary_cols = (
            func.summarize(F.col(name), sort_key).alias(name)
            for name, func in functions.items()
        )
        window_specs = _build_window_specs(
            self.keys, [_SLICE_COLUMN], functions.values()
        )
        carried_cols = (
            func.carry(F.col(name), window_specs[func.is_backward]).alias(
                f"_carried_{name}"
            )
            for name, func in functions.items()
        )
        summaries = (
            df.where(self.hot.rank > 0)
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(*summary_cols)
        )
        return summaries.select(_SLICE_COLUMN, *carried_cols)


def ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    deduplicate: bool = False,
) -> OrderedGroups:
    """Prepare ``df`` for window functions per ``keys``, ascending by ``order`` with nulls first.

    ``order`` should end in a unique column so that a key can be split even if all its timestamps
    tie. ``deduplicate`` drops duplicate rows, reusing the shuffle that the window already needs.
    ``df`` is sampled eagerly and rescanned for each step, so materialize it first if it is
    expensive to compute.
    """
    order_cols = [
        col if isinstance(col, str) else f"_order_{i}" for i, col in enumerate(order)
    ]
    derived_cols = {
        name: col for name, col in zip(order_cols, order) if not isinstance(col, str)
    }
    df = df.withColumns(derived_cols)
    hot_keys = find_hot_keys(df, keys, order_cols)

    if deduplicate and hot_keys.has_hot_ties:
        df, deduplicate = df.distinct(), False
    df = hot_keys.with_slice(df, _SLICE_COLUMN, order_cols)
    if hot_keys and not keys:
        # One partition per slice, in order, so a sorted table can be written without reshuffling.
        df = df.withColumn(_SLICE_COLUMN, F.col(_SLICE_COLUMN) - 1)
        df = df.repartitionById(sum(hot_keys.slice_counts), _SLICE_COLUMN)
    elif deduplicate and keys:
        df = df.repartition(*keys, _SLICE_COLUMN) if hot_keys else df.repartition(*keys)
    if deduplicate:
        df = df.distinct()
    return OrderedGroups(df, keys, order_cols, hot_keys, [_SLICE_COLUMN, *derived_cols])


def _build_window_specs(
    keys: Sequence[str], order: Sequence[str], functions: Iterable[WindowFunction]
) -> dict[bool, WindowSpec]:
    """Return the window specs that ``functions`` need, keyed by ``is_backward``."""
    base_window = Window.partitionBy(*keys)
    return {
        is_backward: base_window.orderBy(*map(desc if is_backward else str, order))
        for is_backward in {func.is_backward for func in functions}
    }

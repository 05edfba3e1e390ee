"""Per-key event sequence operators: sessionization, funnels, concurrency and rolling windows.

``time`` names a non-null ``timestamp_ntz`` column and ``row_id`` a unique tiebreaker column.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    to_date,
    when,
)

from tillmark.functions import times
from tillmark.functions.columns import ColumnOrName, as_column
from tillmark.functions.numbers import floor_to_multiple
from tillmark.operators import windows
from tillmark.operators.aggregates import latest_per_key
from tillmark.operators.joins import find_hot_join_keys, skew_join


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    row_id: str,
    gap: timedelta,
    deduplicate: bool = False,
) -> DataFrame:
    """Group each key's events into sessions, starting a new one after inactivity exceeds ``gap``.

    Adds ``session_id`` (the ``row_id`` of the session's first event), ``step_no`` (1-based) and
    ``session_events``. Each slice of a hot key is sessionized independently. A second pass treats
    each session at a slice boundary as one long event and merges those that the boundary split, so
    a session can span any number of tasks.
    """
    groups = windows.ordered_groups(events, keys, [time, row_id], deduplicate)
    event_segments = groups.sliced.selectExpr(
        "*",
        f"`{row_id}` AS _id",
        f"`{time}` AS _from",
        f"`{time}` AS _to",
        "1 AS _size",
    )
    sessions = _split_at_gaps(event_segments, groups.slice_window(), gap)
    output_exprs = ["_run_id", "_run_offset + 1", "_run_size"]
    if groups.hot:
        # Only a slice's first and last events are needed to measure the gaps to adjacent slices.
        boundary_sessions = (
            sessions.where((groups.hot.rank > 0) & expr("_offset IN (0, _total - 1)"))
            .groupBy(*keys, "_run_id")
            .agg(
                F.min(time),
                F.max(time),
                F.max("_run_size"),
                F.min(struct(time, row_id)),
            )
            .toDF(*keys, "_id", "_from", "_to", "_size", "_place")
        )
        merged = _split_at_gaps(
            boundary_sessions, Window.partitionBy(*keys).orderBy("_place"), gap
        )
        merged = merged.select("_id", struct("_run_id", "_run_offset", "_run_size"))
        # At most two rows per slice of a hot key, so this is safe to broadcast.
        sessions = sessions.join(
            broadcast(merged.toDF("_run_id", "_whole")), "_run_id", "left"
        )
        output_exprs = [
            "coalesce(_whole._run_id, _run_id)",
            "coalesce(_whole._run_offset, 0) + _run_offset + 1",
            "coalesce(_whole._run_size, _run_size)",
        ]
    return sessions.select(*events.columns, *map(expr, output_exprs)).toDF(
        *events.columns, "session_id", "step_no", "session_events"
    )


def _split_at_gaps(
    segments: DataFrame, window: WindowSpec, gap: timedelta
) -> DataFrame:
    """Group consecutive segments that are at most ``gap`` apart into runs (gaps and islands).

    Each segment holds ``_size`` events between the timestamps ``_from`` and ``_to``. Adds
    ``_run_id`` (the run's first ``_id``), ``_run_offset`` (the run's events before the segment) and
    ``_run_size`` (the run's total events). ``_offset`` and ``_total`` hold the same two counts for
    the whole window partition.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_within_gap = col("_from") - lag("_to").over(window) <= times.interval_literal(
        gap
    )
    return (
        segments.select(
            "*",
            is_within_gap.alias("_continues"),
            (F.sum("_size").over(running_window) - col("_size")).alias("_offset"),
            F.sum("_size").over(full_window).alias("_total"),
        )
        .select(
            "*",
            expr("last(if(_continues, NULL, _id), true)")
            .over(running_window)
            .alias("_run_id"),
            expr("max(if(_continues, NULL, _offset))")
            .over(running_window)
            .alias("_start"),
            expr("lead(if(_continues, NULL, _offset)) IGNORE NULLS")
            .over(window)
            .alias("_end"),
        )
        .selectExpr(
            "*",
            "_offset - _start AS _run_offset",
            "coalesce(_end, _total) - _start AS _run_size",
        )
    )


def funnel_depth(
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    row_id: str,
    steps: Sequence[Column],
) -> DataFrame:
    """Return ``depth``, the number of ``steps`` completed in order, per key that took the first.

    Each step depends only on the earliest time the previous one was reached, so it needs just a
    join and a min aggregate. No key's full history is collected in one task. Keys must not be null.
    """
    events = events.withColumn("_at", struct(time, row_id))
    progress = events.where(steps[0]).groupBy(*keys).agg(F.min("_at").alias("_reached"))
    progress = progress.withColumn("depth", lit(1))
    later_step_events = events.where(reduce(or_, steps[1:], lit(False)))
    hot_keys = find_hot_join_keys(later_step_events.select(*keys, row_id), keys)
    for step in steps[1:]:
        candidates = events.where(step).select(*keys, "_at")
        progress = (
            skew_join(
                candidates,
                progress,
                keys,
                "right",
                like=hot_keys,
                deduplicate=hot_keys.has_hot_ties,
            )
            .groupBy(*keys, "depth")
            .agg(expr("min(_at) FILTER (WHERE _at > _reached) AS _reached"))
            .withColumn("depth", expr("depth + int(_reached IS NOT NULL)"))
        )
    return progress.drop("_reached")


def with_open_count(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str, row_id: str
) -> DataFrame:
    """Count each key's concurrent intervals immediately after each interval starts.

    Returns ``keys``, ``row_id``, ``start`` and ``open_count``. Intervals are half-open:
    ``[start, end)``. Those with the same start open in ``row_id`` order, so the last one has the
    full count for that instant. Uses a running sum of start and end events (a sweep line) to avoid
    joining overlapping intervals.
    """
    start_event = struct(col(start).alias("_time"), lit(1).alias("_change"))
    end_event = struct(col(end).alias("_time"), lit(-1).alias("_change"))
    deltas = intervals.where(col(end) > col(start)).select(
        *keys, row_id, inline(array(start_event, end_event))
    )
    return (
        windows.ordered_groups(deltas, keys, ["_time", "_change", row_id])
        .with_columns(open_count=windows.running(windows.SUM, "_change"))
        .rows.where("_change = 1")
        .select(*keys, row_id, col("_time").alias(start), "open_count")
    )


def trailing_totals(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    row_id: str,
    span: timedelta,
    measures: Mapping[str, tuple[windows.Reducer, ColumnOrName]],
) -> DataFrame:
    """Return ``row_id``, ``keys`` and ``measures`` over the key's rows in ``(time - span, time]``.

    A sliding range frame is re-aggregated for every row, which is quadratic for a hot key. Instead,
    time is bucketed into blocks of length ``span``, so each trailing window is a prefix of the
    row's block plus a suffix of the previous block. With the two blocks aligned by offset, these
    are a forward and a reverse running aggregate.
    """
    span_micros = times.timedelta_to_micros(span)
    time_micros = times.epoch_micros(time)
    bucketed = df.select(
        *keys,
        row_id,
        floor_to_multiple(time_micros, span_micros).alias("_block"),
        pmod(time_micros, lit(span_micros)).alias("_offset"),
        *(as_column(value).alias(f"_{name}") for name, (_, value) in measures.items()),
    )

    # Explode each row into a value for its own block, a value for the next block, and a query row.
    # Query rows sort last at their offset, so they include all ties from the current block and
    # none from the previous block.
    current_role, previous_role, query_role = range(3)
    role = col("_role")
    exploded = bucketed.withColumn(
        "_role", explode(lit([current_role, previous_role, query_role]))
    ).withColumn(
        "_block", col("_block") + when(role == previous_role, span_micros).otherwise(0)
    )
    partial_aggs, totals = {}, []
    for name, (reducer, _) in measures.items():
        value, prefix_col, suffix_col = (
            col(f"_{name}"),
            f"_front_{name}",
            f"_back_{name}",
        )
        partial_aggs[prefix_col] = windows.running(
            reducer, when(role == current_role, value)
        )
        partial_aggs[suffix_col] = windows.reverse_running(
            reducer, when(role == previous_role, value)
        )
        totals.append(reducer.merge(col(prefix_col), col(suffix_col)).alias(name))
    groups = windows.ordered_groups(
        exploded, [*keys, "_block"], ["_offset", "_role", row_id]
    )
    return (
        groups.with_columns(**partial_aggs)
        .rows.where(role == query_role)
        .select(row_id, *keys, *totals)
    )


def forward_fill_daily(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    row_id: str,
    last_day: Column,
    num_days: int,
) -> DataFrame:
    """Forward-fill each key's latest record over the ``num_days`` days ending on ``last_day``.

    Adds a ``day`` column. A key has no rows before its first record. Older records are clamped to
    the first day and the input is deduplicated by key and day, so each window partition has at
    most ``num_days`` rows.
    """
    day = greatest(to_date(time), date_sub("_last_day", num_days - 1))
    dated = (
        df.withColumn("_last_day", last_day)
        .withColumns({"day": day, "_order": struct(time, row_id)})
        .where("day <= _last_day")
    )
    next_record_day = lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    return (
        latest_per_key(dated, [*keys, "day"], "_order")
        .withColumn("_last_day", coalesce(date_sub(next_record_day, 1), "_last_day"))
        .select(*df.columns, explode(sequence("day", "_last_day")).alias("day"))
    )

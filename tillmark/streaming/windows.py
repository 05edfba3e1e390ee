"""Event-time window aggregations over a stream of ``shop_events`` rows, for append output mode.

Each window is emitted once, and its state evicted, when no more on-time events can fall into it.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, count, expr, session_window

from tillmark.functions.columns import ColumnOrName
from tillmark.functions.id_bits import id_bits, id_block
from tillmark.functions.times import timedelta_to_micros
from tillmark.streaming.events import (
    format_duration,
    from_stream_time,
    deduplicate_on_time_events,
    filter_on_time_rows,
    time_window,
)


def totals_by_type(events: DataFrame, size: timedelta) -> DataFrame:
    """Count events and sum their amounts per event type in tumbling windows of ``size``."""
    return (
        _partial_counts(events, size, "event_type", "amount_cents")
        .groupBy("window", "event_type")
        .agg(
            expr("sum(events) AS event_count"),
            expr("sum(events * amount_cents) AS cents"),
        )
        .select(
            from_stream_time("window.start").alias("window_start"),
            "event_type",
            "event_count",
            expr("coalesce(cents, 0) AS amount_cents"),
        )
    )


def error_rates(events: DataFrame, size: timedelta, slide: timedelta) -> DataFrame:
    """Compute the error rate in sliding windows of ``size`` that start every ``slide``.

    Events are counted once, in tumbling panes, which are then summed into the sliding windows.
    """
    pane_size = timedelta(
        microseconds=math.gcd(timedelta_to_micros(size), timedelta_to_micros(slide))
    )
    return (
        _partial_counts(events, pane_size, expr("event_type <=> 'error' AS is_error"))
        .groupBy(time_window("window", size, slide))
        .agg(
            expr("sum(events) AS event_count"),
            expr("sum(if(is_error, events, 0)) AS error_count"),
        )
        .select(
            from_stream_time("window.start").alias("window_start"),
            from_stream_time("window.end").alias("window_end"),
            "event_count",
            "error_count",
            expr("error_count / event_count AS error_rate"),
        )
    )


def shopper_sessions(events: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate each shopper's events into sessions with an inactivity gap of at most ``gap``."""
    return (
        deduplicate_on_time_events(events, "shopper_id IS NOT NULL")
        .groupBy("shopper_id", session_window("event_time", format_duration(gap)))
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            count("*").alias("event_count"),
            expr("count_if(event_type = 'purchase') AS purchase_count"),
        )
        .drop("session_window")
    )


def _partial_counts(
    events: DataFrame, size: timedelta, *group_cols: ColumnOrName
) -> DataFrame:
    """Return partial distinct counts (``events``) to be summed per ``window`` and ``group_cols``.

    Event IDs are tracked in bitmaps, which need far less state than one entry per event and merge
    duplicates before the shuffle.
    """
    return (
        filter_on_time_rows(events)
        .groupBy(
            time_window("event_time", size, size), *group_cols, id_block("event_id")
        )
        .agg(id_bits("event_id"))
        .withColumn("events", bit_count("id_bits"))
    )

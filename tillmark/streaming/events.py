"""Deduplication and watermarking for an at-least-once stream of ``shop_events`` rows.

Deduplication uses aggregation rather than ``dropDuplicates``, because partial aggregation merges
any number of duplicates before the shuffle.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from tillmark.functions.columns import ColumnOrName
from tillmark.functions.times import (
    epoch_micros,
    from_epoch_micros,
    interval_literal,
    timedelta_to_micros,
)
from tillmark.streaming.replay import end_of_stream_timestamp

MAX_LATENESS = timedelta(hours=2)
MAX_REDELIVERY_DELAY = timedelta(days=3)

# Watermarks start at the Unix epoch and drop earlier rows, so stream time shifts year 1 past 1970.
_STREAM_TIME_OFFSET = timedelta(days=720_720)


def format_duration(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for watermarks and time windows."""
    return f"{duration.total_seconds():.6f} seconds"


def to_stream_time(timestamp: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the offset ``timestamp`` for watermarks and windows."""
    return timestamp_micros(
        epoch_micros(timestamp) + timedelta_to_micros(_STREAM_TIME_OFFSET)
    )


def from_stream_time(stream_time: ColumnOrName) -> Column:
    return from_epoch_micros(
        unix_micros(stream_time) - timedelta_to_micros(_STREAM_TIME_OFFSET)
    )


def time_window(time_col: str, size: timedelta, slide: timedelta) -> Column:
    """Return windows over a stream time column, aligned to 1970-01-01 in unshifted time."""
    return window(
        time_col,
        format_duration(size),
        format_duration(slide),
        format_duration(_STREAM_TIME_OFFSET % slide),
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events regardless of event time, evicting state after the redelivery window.

    Requires update output mode, which emits each event in the batch where it first appears.
    """
    timestamped = events.withColumn("arrival_time", to_stream_time("received_ts"))
    return (
        _with_inclusive_watermark(timestamped, "arrival_time", MAX_REDELIVERY_DELAY)
        .withColumn("batch_time", current_timestamp())
        .groupBy(timestamped.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
        .select(events.columns)
    )


def deduplicate_on_time_events(events: DataFrame, condition: str = "true") -> DataFrame:
    """Deduplicate :func:`filter_on_time_rows`, emitting each event once the watermark passes it."""
    on_time_events = filter_on_time_rows(events, condition)
    return (
        on_time_events.groupBy(on_time_events.columns)
        .count()
        .select(on_time_events.columns)
    )


def filter_on_time_rows(events: DataFrame, condition: str = "true") -> DataFrame:
    """Return the rows that match ``condition`` and arrived within ``MAX_LATENESS``.

    Adds the watermarked column ``event_time``, in stream time. Lateness is computed from the row's
    event and arrival times, not the watermark, so results do not depend on batch boundaries. This
    also stops a device with a fast clock from advancing the watermark past all other events.

    Pass filters as ``condition`` instead of applying them afterwards: the optimizer would push
    such a filter below the watermark, where it would drop the end-of-stream sentinel row.
    """
    received_ts = col("received_ts")
    event_ts = col("event_ts")
    is_sentinel = received_ts == end_of_stream_timestamp()
    is_on_time = event_ts.between(
        received_ts - interval_literal(MAX_LATENESS), received_ts
    )
    timestamped = events.where(is_sentinel | (is_on_time & expr(condition))).withColumn(
        "event_time", to_stream_time(when(is_sentinel, received_ts).otherwise(event_ts))
    )
    watermarked = _with_inclusive_watermark(
        timestamped.drop("received_ts"), "event_time", MAX_LATENESS
    )
    return watermarked.where(
        col("event_time") < to_stream_time(end_of_stream_timestamp())
    )


def _with_inclusive_watermark(
    events: DataFrame, time_col: str, max_delay: timedelta
) -> DataFrame:
    # Spark drops rows exactly at the watermark, so add a second to keep rows exactly at max_delay.
    return events.withWatermark(
        time_col, format_duration(max_delay + timedelta(seconds=1))
    )

"""Streaming jobs that replay a stored table, which may keep growing.

Each job keeps its inbox, checkpoint and result table under ``out_dir``. Rerunning a job with the
same ``out_dir`` resumes it and processes newly added rows, with exactly-once results.

The window, session and join jobs buffer results that later events could still change. ``close``
permanently ends the stream and flushes those results; pass ``close=False`` if more rows are coming.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators.aggregates import latest_per_key
from tillmark.operators.skew import target_partition_count
from tillmark.plans.definitions import SESSION_GAP, to_account_changes
from tillmark.sources.scratch import new_scratch_path
from tillmark.sources.tables import read_table
from tillmark.sources.versions import VersionedFolder
from tillmark.streaming import windows
from tillmark.streaming.carts import cart_table
from tillmark.streaming.events import MAX_REDELIVERY_DELAY, deduplicate_events
from tillmark.streaming.joins import (
    find_hot_device_buckets,
    join_carts_with_purchases,
    category_cart_table,
)
from tillmark.streaming.replay import Replay
from tillmark.streaming.state import StateTable

_HOUR = timedelta(hours=1)


def stream_hourly_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, close: bool = True
) -> DataFrame:
    """Count on-time events and sum their amounts per hourly tumbling window and event type."""
    replay = _replay_events(
        spark, data_dir, out_dir, "event_ts", "event_type", "amount_cents"
    )
    return replay.append_to_table(windows.totals_by_type(replay.stream, _HOUR), close)


def stream_error_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, close: bool = True
) -> DataFrame:
    """Compute the error rate over one-hour windows that slide every 15 minutes."""
    replay = _replay_events(spark, data_dir, out_dir, "event_ts", "event_type")
    rates = windows.error_rates(replay.stream, size=_HOUR, slide=timedelta(minutes=15))
    return replay.append_to_table(rates, close)


def stream_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, close: bool = True
) -> DataFrame:
    """Sessionize each shopper's on-time events with a 30-minute inactivity gap."""
    replay = _replay_events(
        spark, data_dir, out_dir, "event_ts", "shopper_id", "event_type"
    )
    return replay.append_to_table(
        windows.shopper_sessions(replay.stream, SESSION_GAP), close
    )


def stream_unique_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once event stream into a table with one row per event."""
    columns = ("event_ts", "shopper_id", "event_type")
    replay = _replay_events(
        spark, data_dir, out_dir, *columns, max_backdating=MAX_REDELIVERY_DELAY
    )
    events_table = StateTable(
        spark, f"{replay.folder}/table", replay.rows.schema.toDDL()
    )
    replay.for_each_batch(deduplicate_events(replay.stream), events_table.apply_batch)
    return events_table.read()


def stream_cart_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, close: bool = True
) -> DataFrame:
    """Join carts to purchases on the same device within an hour, keeping abandoned carts."""
    replay = _replay_events(
        spark, data_dir, out_dir, "event_ts", "device_id", "event_type"
    )
    # At most one row per target partition. Persisted so that a resumed run uses the same salts.
    row_count = replay.loads.progress().row_count
    hot_buckets = VersionedFolder(
        spark, f"{replay.folder}/busy_devices"
    ).read_or_publish(
        find_hot_device_buckets(
            replay.rows,
            _HOUR,
            row_count // target_partition_count(spark, row_count) + 1,
        )
    )
    return replay.append_to_table(
        join_carts_with_purchases(replay.stream, _HOUR, hot_buckets), close
    )


def stream_category_carts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join streamed cart events to the product catalog and total them per day and category.

    Each cart event is counted once, under its event date, no matter how late it arrives.
    """
    columns = ("event_ts", "event_type", "product_id", "amount_cents")
    replay = _replay_events(
        spark, data_dir, out_dir, *columns, max_backdating=MAX_REDELIVERY_DELAY
    )
    totals = category_cart_table(
        f"{replay.folder}/table", read_table(spark, data_dir, "products")
    )
    carts = deduplicate_events(replay.stream.where("event_type = 'cart'"))
    replay.for_each_batch(carts, totals.apply_batch)
    return totals.read()


def stream_running_carts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each shopper's cart value, peak cart value and event counts across batches."""
    replay = _replay_events(
        spark, data_dir, out_dir, "shopper_id", "event_type", "amount_cents"
    )
    carts = cart_table(spark, f"{replay.folder}/table")
    replay.for_each_batch(
        replay.stream.where("shopper_id IS NOT NULL"), carts.apply_batch
    )
    return carts.read().selectExpr(
        "* EXCEPT (last_event)", "last_event.event_id AS last_event_id"
    )


def stream_latest_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each account's latest state, tolerating out-of-order and duplicate changes."""
    change_log = read_table(spark, data_dir, "shopper_changes")
    job_dir = out_dir or new_scratch_path(spark, "account-stream")
    replay = Replay(change_log, "changed_ts", job_dir, max_backdating=None)
    changes = to_account_changes(replay.stream)
    get_latest = partial(latest_per_key, keys=["shopper_id"], version="last_change_id")
    accounts = StateTable(spark, f"{job_dir}/table", changes.schema.toDDL(), get_latest)
    replay.for_each_batch(changes, accounts.apply_batch)
    return accounts.read()


def _replay_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    *columns: str,
    max_backdating: timedelta = timedelta(0),
) -> Replay:
    events = read_table(
        spark, data_dir, "shop_events", "event_id", "received_ts", *columns
    )
    job_dir = out_dir or new_scratch_path(spark, "event-stream")
    return Replay(events, "received_ts", job_dir, max_backdating=max_backdating)

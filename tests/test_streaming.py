"""Tests that streams match batch results across batch boundaries and restarts, and evict state."""

import inspect
import itertools
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, input_file_name, lit, regexp_extract

from tests.building import LARGE_SCALE_CONF, Stop, write_table
from tests.comparing import assert_matches_sql, assert_rows_equal
from tillmark.operators.aggregates import latest_per_key
from tillmark.operators.skew import MIN_PARTITION_ROWS_SETTING
from tillmark.session import session_settings
from tillmark.sources import folders
from tillmark.streaming import jobs, replay, windows
from tillmark.streaming.carts import cart_table
from tillmark.streaming.events import deduplicate_events
from tillmark.streaming.joins import join_carts_with_purchases
from tillmark.streaming.replay import Replay
from tillmark.streaming.state import StateTable

STREAM_JOBS = [
    jobs.stream_hourly_totals,
    jobs.stream_error_rates,
    jobs.stream_sessions,
    jobs.stream_unique_events,
    jobs.stream_cart_outcomes,
    jobs.stream_category_carts,
    jobs.stream_running_carts,
    jobs.stream_latest_accounts,
]
MIDNIGHT = datetime(2025, 1, 1)
MINUTE = timedelta(minutes=1)
MINUTES_PER_DAY = 24 * 60


def timestamp_at_minute(minute: int) -> datetime:
    return MIDNIGHT + minute * MINUTE


def make_replay(spark, folder, rows: list[tuple]) -> Replay:
    """Build a replay of one shopper's (batch, event_id, received minute, event minute, type) rows."""
    events = [
        (
            timestamp_at_minute(batch),
            event_id,
            timestamp_at_minute(received_minute),
            timestamp_at_minute(event_minute),
            event_type,
            1,
            1,
        )
        for batch, event_id, received_minute, event_minute, event_type in rows
    ]
    schema = """arrival timestamp_ntz, event_id bigint, received timestamp_ntz,
                event_ts timestamp_ntz, event_type string, shopper_id bigint, device_id bigint"""
    events_df = spark.createDataFrame(events, schema).coalesce(1)
    for batch in range(rows[-1][0] + 1):
        replayer = Replay(
            events_df.where(f"minute(arrival) = {batch}"), "arrival", str(folder), 1
        )
    received_ts = expr("coalesce(received, arrival)")
    replayer.stream = replayer.stream.withColumn("received_ts", received_ts).drop(
        "arrival"
    )
    return replayer


def read_state_store(spark, folder, operator_id: int, **options):
    reader = spark.read.format("statestore").options(operatorId=operator_id, **options)
    return reader.load(f"{folder}/checkpoint")


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_result_is_independent_of_batch_boundaries_and_restarts(
    spark, awkward_shop, tmp_path, monkeypatch, job
):
    move_counter = itertools.count(1)
    original_move = folders.move

    def move_then_fail(*args):
        original_move(*args)
        if next(move_counter) == 2 or not list(tmp_path.glob("waiting/*/load=*")):
            raise Stop

    monkeypatch.setattr(folders, "move", move_then_fail)
    monkeypatch.setattr(jobs, "Replay", partial(Replay, min_loads=7))
    for _ in range(2):
        with pytest.raises(Stop):
            job(spark, awkward_shop, str(tmp_path))

    assert_matches_sql(job(spark, awkward_shop, str(tmp_path)), job, awkward_shop)
    assert_matches_sql(job(spark, awkward_shop, str(tmp_path)), job, awkward_shop)
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) >= 5
    assert not spark.streams.active


def test_uses_session_state_store_config_on_storage_without_atomic_moves(
    spark, small_shop, tmp_path, monkeypatch
):
    monkeypatch.setattr(replay, "_ATOMIC_MOVES", ())
    state_settings = replay.ROCKSDB_STATE_SETTINGS | {
        replay.STATE_PARTITIONS_SETTING: "3"
    }

    with session_settings(spark, state_settings):
        conf_before = spark.conf.getAll
        sessions_df = jobs.stream_sessions(spark, small_shop, str(tmp_path))
        assert spark.conf.getAll == conf_before

    assert_matches_sql(sessions_df, jobs.stream_sessions, small_shop)
    assert len(list(tmp_path.glob("checkpoint/state/0/*/1.changelog"))) == 3


def test_retried_batch_is_not_applied_twice(spark, small_shop, tmp_path, monkeypatch):
    original_apply_batch = StateTable.apply_batch

    def apply_then_fail(table, batch_df, batch_id):
        original_apply_batch(table, batch_df, batch_id)
        if batch_id == 1:
            raise Stop

    with monkeypatch.context() as patch, pytest.raises(Exception, match="Stop"):
        patch.setattr(StateTable, "apply_batch", apply_then_fail)
        jobs.stream_running_carts(spark, small_shop, str(tmp_path))

    carts_df = jobs.stream_running_carts(spark, small_shop, str(tmp_path))
    assert_matches_sql(carts_df, jobs.stream_running_carts, small_shop)


def test_drops_out_of_order_duplicates_and_evicts_expired_ids(spark, tmp_path):
    rows = [
        (0, 1, 0, 0, "view"),
        (1, 2, 3 * MINUTES_PER_DAY, -900 * MINUTES_PER_DAY, "view"),
        (2, 3, 3 * MINUTES_PER_DAY, 900 * MINUTES_PER_DAY, "view"),
        (3, 1, 0, 0, "view"),
        (4, 4, 9 * MINUTES_PER_DAY, 0, "view"),
        (5, 5, 9 * MINUTES_PER_DAY, 0, "view"),
    ]
    replayer = make_replay(spark, tmp_path, rows)
    table = StateTable(spark, f"{tmp_path}/table", "event_id bigint")

    replayer.for_each_batch(deduplicate_events(replayer.stream), table.apply_batch)

    assert_rows_equal(table.read(), [(1,), (2,), (3,), (4,), (5,)])
    assert_rows_equal(
        read_state_store(spark, tmp_path, 0).select("key.event_id"), [(4,), (5,)]
    )


def test_event_exactly_at_lateness_bound_merges_two_sessions(spark, tmp_path):
    rows = [
        (0, 1, 0, 0, "view"),
        (0, 2, 60, 60, "view"),
        (1, 3, 150, 150, "view"),
        (2, 3, 150, 150, "view"),
        (3, 4, 150, 30, "purchase"),
        (3, 5, 150, 29, "purchase"),
    ]
    replayer = make_replay(spark, tmp_path, rows)

    result_df = replayer.append_to_table(
        windows.shopper_sessions(replayer.stream, 30 * MINUTE), close=True
    )

    assert_rows_equal(
        result_df,
        [
            (1, timestamp_at_minute(0), timestamp_at_minute(60), 3, 1),
            (1, timestamp_at_minute(150), timestamp_at_minute(150), 1, 0),
        ],
    )
    assert read_state_store(spark, tmp_path, 0).isEmpty()
    assert read_state_store(spark, tmp_path, 1).isEmpty()


def test_windows_deduplicate_across_batches_and_evict_all_state(spark, tmp_path):
    rows = [
        (0, 1, 10, 10, "error"),
        (0, 1, 10, 10, "error"),
        (1, 1, 10, 10, "error"),
        (1, 2, 14, 14, None),
        (2, 3, MINUTES_PER_DAY, MINUTES_PER_DAY, "view"),
        (3, 1, 10, 10, "error"),
        (4, 1, 10, 10, "error"),
        (5, 2, 14, 14, None),
    ]
    replayer = make_replay(spark, tmp_path, rows)
    rates_df = windows.error_rates(replayer.stream, size=30 * MINUTE, slide=20 * MINUTE)

    result_df = replayer.append_to_table(rates_df, close=True)

    assert_rows_equal(
        result_df.select("window_start", "event_count", "error_count"),
        [
            (timestamp_at_minute(0), 2, 1),
            (timestamp_at_minute(MINUTES_PER_DAY - 20), 1, 0),
            (timestamp_at_minute(MINUTES_PER_DAY), 1, 0),
        ],
    )
    assert read_state_store(spark, tmp_path, 0).isEmpty()
    assert read_state_store(spark, tmp_path, 1).isEmpty()


def test_carts_ignore_duplicate_events_from_earlier_batches(spark, tmp_path):
    def make_batch(*rows):
        schema = """shopper_id bigint, received_ts timestamp_ntz, event_id bigint,
                    event_type string, amount_cents bigint"""
        return spark.createDataFrame([(7, MIDNIGHT, *row) for row in rows], schema)

    carts = cart_table(spark, str(tmp_path))
    carts.apply_batch(make_batch((1, "cart", 500), (2, "cart", 300)), 0)
    carts.apply_batch(
        make_batch((2, "cart", 300), (3, "cart", 1), (4, "purchase", 9)), 1
    )
    carts.apply_batch(
        make_batch((1, "cart", 500), (5, "cart", -20), (5, "cart", -20)), 2
    )

    assert_rows_equal(carts.read().drop("last_event"), [(7, 5, 1, -20, 801)])


def test_purchase_joins_late_arriving_cart(spark, tmp_path):
    rows = [
        (0, 1, 70, 70, "purchase"),
        (1, 2, 129, 129, "cart"),
        (2, 3, 129, 9, "cart"),
        (3, 4, 130, 10, "cart"),
    ]
    replayer = make_replay(spark, tmp_path, rows)

    result_df = replayer.append_to_table(
        join_carts_with_purchases(replayer.stream, 60 * MINUTE), close=True
    )

    assert_rows_equal(
        result_df, [(4, 1, 1, 3_600_000_000), (3, None, 1, None), (2, None, 1, None)]
    )
    for side in ("left", "right"):
        assert read_state_store(spark, tmp_path, 0, joinSide=side).isEmpty()


def test_resumed_run_closes_stream_without_pending_loads(spark, tmp_path):
    def run_stream(close: bool):
        replayer = make_replay(
            spark, tmp_path, [(0, 1, 0, 0, "purchase"), (1, 2, 5, 5, "cart")]
        )
        return replayer.append_to_table(
            join_carts_with_purchases(replayer.stream, 60 * MINUTE), close
        )

    assert run_stream(close=False).isEmpty()
    assert_rows_equal(run_stream(close=True), [(2, None, 1, None)])


def test_skewed_device_hour_is_distributed_across_tasks(spark, shop, tmp_path):
    def make_events(event_type: str, device_id: int, minutes: list[int]) -> list[dict]:
        return [
            {
                "event_type": event_type,
                "device_id": device_id,
                "event_ts": timestamp_at_minute(minute),
            }
            for minute in minutes
        ]

    rows = make_events("cart", 1, list(range(60)) * 20) + make_events(
        "purchase", 1, [5, 70, 100, 200]
    )
    rows += make_events("cart", 2, [0, 150]) + make_events("purchase", 2, [60])
    data_dir = shop(
        shop_events=[
            row | {"event_id": event_id, "received_ts": row["event_ts"]}
            for event_id, row in enumerate(rows)
        ]
    )

    with session_settings(spark, {MIN_PARTITION_ROWS_SETTING: "1"}):
        result_df = jobs.stream_cart_outcomes(spark, data_dir, str(tmp_path))

    assert_matches_sql(result_df, jobs.stream_cart_outcomes, data_dir)
    task_id = regexp_extract(input_file_name(), r"part-(\d+)", 1).alias("task")
    max_task_rows = (
        result_df.select(task_id).groupBy("task").count().agg(F.max("count")).first()[0]
    )
    assert max_task_rows < 0.6 * result_df.count()
    assert read_state_store(spark, tmp_path, 0, joinSide="right").isEmpty()


def make_event(event_id: int, timestamp: datetime, event_type: str = "cart") -> dict:
    ids = {"event_id": event_id, "shopper_id": 1, "device_id": 1}
    return ids | {
        "received_ts": timestamp,
        "event_ts": timestamp,
        "event_type": event_type,
        "amount_cents": 10,
    }


def make_change(change_id: int, changed_ts: datetime) -> dict:
    return {
        "change_id": change_id,
        "shopper_id": 1,
        "change_type": "update",
        "changed_ts": changed_ts,
    }


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_open_stream_ingests_appended_rows_once_with_pre_epoch_timestamps(
    spark, shop, tmp_path, job
):
    initial_events = [
        make_event(1, datetime(1, 1, 2)),
        make_event(2, datetime(1969, 12, 31, 23, 50)),
    ]
    appended_events = [
        initial_events[1],
        make_event(3, datetime(1970, 1, 1), "purchase"),
        make_event(4, MIDNIGHT),
    ]
    data_dir = shop(
        shop_events=initial_events,
        shopper_changes=[make_change(1, MIDNIGHT)],
        products=[],
    )
    keep_open_kwargs = (
        {"close": False} if "close" in inspect.signature(job).parameters else {}
    )

    with session_settings(
        spark, replay.ROCKSDB_STATE_SETTINGS | {replay.STATE_PARTITIONS_SETTING: "1"}
    ):
        job(spark, data_dir, str(tmp_path), **keep_open_kwargs)
        write_table(data_dir, "shop_events", appended_events)
        write_table(
            data_dir,
            "shopper_changes",
            [make_change(2, timestamp_at_minute(-MINUTES_PER_DAY))],
        )
        result_df = job(spark, data_dir, str(tmp_path))

    assert_matches_sql(result_df, job, data_dir)


def test_raises_when_stream_is_closed_or_new_rows_are_too_late(spark, shop, tmp_path):
    data_dir = shop(shop_events=[make_event(1, MIDNIGHT)])
    closed_dir = str(tmp_path / "closed")
    open_dir = str(tmp_path / "open")
    jobs.stream_hourly_totals(spark, data_dir, closed_dir)
    jobs.stream_unique_events(spark, data_dir, open_dir)

    write_table(
        data_dir,
        "shop_events",
        [make_event(2, timestamp_at_minute(-3 * MINUTES_PER_DAY))],
    )
    assert jobs.stream_unique_events(spark, data_dir, open_dir).count() == 2
    with pytest.raises(ValueError, match="closed, but its source has 1 new rows"):
        jobs.stream_hourly_totals(spark, data_dir, closed_dir)

    write_table(
        data_dir,
        "shop_events",
        [make_event(3, timestamp_at_minute(-3 * MINUTES_PER_DAY - 1))],
    )
    with pytest.raises(ValueError, match="arrived before those already taken"):
        jobs.stream_unique_events(spark, data_dir, open_dir)


def test_late_and_undated_carts_are_grouped_by_event_date(spark, shop):
    on_time = make_event(1, timestamp_at_minute(5)) | {"product_id": 7}
    late = on_time | {
        "event_id": 2,
        "received_ts": timestamp_at_minute(40 * MINUTES_PER_DAY),
    }
    undated = make_event(3, timestamp_at_minute(MINUTES_PER_DAY)) | {"event_ts": None}
    products = [{"product_id": 7, "category_id": 70}]
    data_dir = shop(shop_events=[on_time, late, late, undated], products=products)

    totals_df = jobs.stream_category_carts(spark, data_dir)

    assert_rows_equal(totals_df, [(MIDNIGHT, 70, 2, 20), (None, None, 1, 10)])


@pytest.mark.parametrize(
    "settings", [{}, LARGE_SCALE_CONF], ids=["keys broadcast", "keys screened"]
)
def test_small_batch_writes_only_updated_carts(spark, tmp_path, settings):
    def make_batch(num_shoppers: int, event_id: int):
        return spark.range(num_shoppers).selectExpr(
            "id AS shopper_id",
            "TIMESTAMP_NTZ '2025-01-01' AS received_ts",
            f"{event_id}L AS event_id",
            "'cart' AS event_type",
            "5L AS amount_cents",
        )

    carts = cart_table(spark, str(tmp_path))
    carts.apply_batch(make_batch(100_000, 1), 0)
    with session_settings(spark, settings):
        carts.apply_batch(make_batch(10, 2), 1)

    assert carts.versions.read().count() == 10
    assert_rows_equal(
        carts.read().groupBy("cart_cents").count(), [(5, 99_990), (10, 10)]
    )


def test_state_table_compaction_preserves_rows_and_prunes_old_versions(spark, tmp_path):
    keep_latest = partial(latest_per_key, keys=["id"], version="batch")
    table = StateTable(
        spark, str(tmp_path), "id bigint, batch int", keep_latest, compact_after=2
    )
    for batch_id in range(6):
        table.apply_batch(
            spark.range(batch_id, 6).withColumn("batch", lit(batch_id)), batch_id
        )

    assert_rows_equal(table.read(), [(batch_id, batch_id) for batch_id in range(6)])
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2
    assert len(list(tmp_path.iterdir())) == 4

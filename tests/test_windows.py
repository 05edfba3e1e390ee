"""Tests that sliced windows exactly match Spark's native windows and stay balanced under skew."""

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    dense_rank,
    desc_nulls_last,
    lag,
    last,
    lead,
    nth_value,
    ntile,
    rank,
    reverse,
    row_number,
    struct,
)

from tests.comparing import assert_rows_equal, get_physical_plan
from tillmark.functions.columns import desc_nulls_last_keys
from tillmark.operators import windows
from tillmark.operators.ranking import tile_number, with_ranks
from tillmark.operators.skew import find_hot_keys
from tillmark.operators.timelines import funnel_depth, sessionize, trailing_totals
from tillmark.session import session_settings

pytestmark = pytest.mark.usefixtures("at_scale")

NOON = datetime(2025, 1, 1, 12)
MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def skewed(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"key {rng.randrange(40)}"]),
            rng.choice([None, -math.inf, math.nan, 0.5, 0.5, rng.random()]),
            row_id,
            rng.choice([None, None, None, rng.randint(-9, 9)]),
        )
        for row_id in range(600)
    ]
    return spark.createDataFrame(rows, "key string, at double, id bigint, value bigint")


@pytest.fixture(params=[4, 150], ids=["long slices", "slices of two rows"])
def partitions(request, spark, at_scale):
    settings = {
        "spark.sql.shuffle.partitions": str(request.param),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    with session_settings(spark, settings):
        yield request.param


def test_all_functions_match_native_window(skewed, partitions):
    window_spec = Window.partitionBy("key").orderBy("at", "id")
    following_window = window_spec.rowsBetween(0, Window.unboundedFollowing)
    unbounded_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    expected = skewed.select(
        "*",
        row_number().over(window_spec),
        count("*").over(unbounded_window),
        F.sum("value").over(window_spec),
        F.min("value").over(following_window),
        F.max("value").over(unbounded_window),
        lag("value").over(window_spec),
        lead("value").over(window_spec),
        last("value", True).over(window_spec),
        nth_value("id", 3).over(unbounded_window),
        reverse(
            collect_list(struct("value")).over(window_spec.rowsBetween(-4, 0))["value"]
        ),
    ).collect()

    groups = windows.ordered_groups(skewed, ["key"], ["at", "id"])
    result = groups.with_columns(
        number=windows.row_number(),
        size=windows.group_size(),
        total=windows.running(windows.SUM, "value"),
        least_ahead=windows.reverse_running(windows.MIN, "value"),
        greatest=windows.overall(windows.MAX, "value"),
        before=windows.lag("value"),
        after=windows.lead("value"),
        known=windows.last_non_null("value"),
        third=windows.nth_value("id", 3),
        recent=windows.recent_values("value", 5),
    )
    assert max(groups.hot.slice_counts) >= partitions * 0.8
    assert_rows_equal(result.rows, expected)


def test_hot_key_is_sliced_evenly_when_all_timestamps_tie(spark):
    df = spark.range(90_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "7 AS at", "id")
    hot_keys = find_hot_keys(df, ["key"], ["at", "id"])
    slice_sizes_df = (
        hot_keys.with_slice(df, "slice", ["at", "id"]).groupBy("key", "slice").count()
    )

    assert len(hot_keys.slice_counts) == 1
    assert not hot_keys.has_hot_ties
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 1.5 * 90_000 / 16


def test_heavily_duplicated_row_is_detected_and_deduplicated(spark):
    df = spark.range(3_000).selectExpr("1 AS key", "if(id % 3 = 0, 0, id) AS id")
    groups = windows.ordered_groups(df, ["key"], ["id"], deduplicate=True)
    row_numbers_df = groups.with_columns(number=windows.row_number()).rows.select(
        "number"
    )

    assert groups.hot.has_hot_ties
    assert_rows_equal(row_numbers_df, [(row_no,) for row_no in range(1, 2_002)])


def test_plan_without_hot_keys_has_one_shuffle_and_no_join(spark):
    df = spark.range(5_000).selectExpr("id div 5 AS key", "id")
    groups = windows.ordered_groups(df, ["key"], ["id"], deduplicate=True)
    plan = get_physical_plan(
        groups.with_columns(a=windows.lag("id")).with_columns(b=windows.lag("a")).rows
    )

    assert plan.count("Exchange") == 1
    assert "Join" not in plan


def test_filter_on_slice_column_keeps_plan_size_bounded(spark):
    df = spark.range(50_000)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        sliced_df = find_hot_keys(df, [], ["id"]).with_slice(df, "slice", ["id"])

    assert len(get_physical_plan(sliced_df.where("slice = 7"))) < 100_000


def test_ranks_and_tiles_match_spark(skewed):
    rank_window = Window.partitionBy("key").orderBy(desc_nulls_last("value"))
    row_number_window = Window.partitionBy("key").orderBy(
        desc_nulls_last("value"), "id"
    )
    ranked_df = with_ranks(skewed, ["key"], desc_nulls_last_keys("value"), "id")
    tile = tile_number(col("row_no"), col("group_size"), 7)

    assert_rows_equal(
        ranked_df.select("id", "row_no", "rank", "dense_rank", tile),
        skewed.select(
            "id",
            row_number().over(row_number_window),
            rank().over(rank_window),
            dense_rank().over(rank_window),
            ntile(7).over(row_number_window),
        ),
    )


def test_session_spans_all_slices_and_ends_only_when_gap_is_exceeded(spark):
    gap = timedelta(minutes=30)
    rows = [(1, NOON + step * gap, 500 - step) for step in range(200)]
    rows.append((1, NOON + 200 * gap + MICROSECOND, 7))
    events_df = spark.createDataFrame(rows, "key int, at timestamp_ntz, id bigint")

    assert_rows_equal(
        sessionize(events_df, ["key"], "at", "id", gap).drop("key", "at"),
        [(500 - step, 500, step + 1, 200) for step in range(200)] + [(7, 7, 1, 1)],
    )


@pytest.mark.usefixtures("partitions")
def test_sessionize_matches_reference_implementation(spark):
    rng = random.Random(3)
    gap = timedelta(minutes=2)
    rows = [
        (
            rng.choice([1, 1, rng.randrange(30)]),
            NOON + rng.randrange(400) * gap / 2,
            row_id,
        )
        for row_id in range(600)
    ]
    sessions = []
    for row in sorted(rows):
        previous = sessions[-1][-1] if sessions else None
        if not previous or previous[0] != row[0] or row[1] - previous[1] > gap:
            sessions.append([])
        sessions[-1].append(row)
    events_df = spark.createDataFrame(
        rows + rows[:50], "key int, at timestamp_ntz, id bigint"
    )

    assert_rows_equal(
        sessionize(events_df, ["key"], "at", "id", gap, deduplicate=True),
        [
            (*row, session[0][2], step, len(session))
            for session in sessions
            for step, row in enumerate(session, start=1)
        ],
    )


def test_trailing_totals_match_brute_force_around_unix_epoch(spark):
    rng = random.Random(2)
    lookback = timedelta(hours=3)
    rows = [
        (
            rng.choice([1, 1, None]),
            datetime(1970, 1, 1) + rng.randint(-9, 9) * lookback / 3,
            row_id,
        )
        for row_id in range(150)
    ]
    measures = {"total": (windows.SUM, "id"), "least": (windows.MIN, "id")}
    df = spark.createDataFrame(rows, "key int, at timestamp_ntz, id bigint")

    def compute_expected(key, timestamp, row_id):
        window_ids = [
            other[2]
            for other in rows
            if other[0] == key and timestamp - lookback < other[1] <= timestamp
        ]
        return row_id, key, sum(window_ids), min(window_ids)

    result_df = trailing_totals(df, ["key"], "at", "id", lookback, measures)
    assert_rows_equal(result_df, [compute_expected(*row) for row in rows])


def test_funnel_steps_count_only_in_order_and_may_repeat(spark):
    paths = {
        "all": "xabxab",
        "twice": "aab",
        "backward": "ba",
        "none": "bb",
        "three": "abba",
    }
    rows = [
        (key, 0, position, event_type)
        for key, path in paths.items()
        for position, event_type in enumerate(path)
    ]
    events_df = spark.createDataFrame(rows, "key string, at int, id int, kind string")
    steps = [col("kind") == event_type for event_type in "abab"]

    assert_rows_equal(
        funnel_depth(events_df, ["key"], "at", "id", steps),
        [("all", 4), ("twice", 2), ("backward", 1), ("three", 3)],
    )

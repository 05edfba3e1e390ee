"""Check custom joins against built-in Spark joins and nested-loop reference implementations."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.comparing import assert_rows_equal, get_physical_plan
from tillmark.operators.joins import asof_join, interval_join, range_join, skew_join
from tillmark.operators.sets import apply_set_operations
from tillmark.session import session_settings

pytestmark = pytest.mark.usefixtures("at_scale")

MINUTE = timedelta(minutes=1)


def generate_timestamped_rows(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    timestamps = [
        None,
        *(datetime(1970, 1, 1) + minutes * MINUTE for minutes in range(-15, 15)),
    ]
    return [
        (rng.choice([1, 1, 1, 2, None]), rng.choice(timestamps), n)
        for n in range(count)
    ]


@pytest.mark.parametrize(
    "how", ["inner", "left", "right", "full", "left_semi", "left_anti"]
)
@pytest.mark.parametrize("deduplicate", [False, True])
def test_skew_join_matches_builtin_join(spark, how, deduplicate):
    left_rows = (
        [(1, n) for n in range(90)] + [(None, n) for n in range(60)] + [(2, 0)] * 60
    )
    left = spark.createDataFrame([*left_rows, (3, 0), (4, 0), (4, 0)], "key int, a int")
    right_rows = [(1, "x"), (1, "y"), (2, "z"), (None, "null"), (4, None), (5, "alone")]
    right = spark.createDataFrame(right_rows, "key int, b string")

    joined = skew_join(left, right, ["key"], how, deduplicate=deduplicate)
    expected = (left.distinct() if deduplicate else left).join(right, "key", how)

    assert "_salt" in get_physical_plan(joined)
    assert joined.columns == expected.columns
    assert_rows_equal(joined, expected)


def test_skew_join_is_correct_with_inaccurate_skew_profile(spark):
    left = spark.createDataFrame([(1, 10), (2, 20)], "key bigint, a int")
    right = spark.createDataFrame([(2, "x"), (9, "y")], "key bigint, b string")
    inaccurate_profile = spark.range(500).selectExpr("9L AS key", "id")

    assert_rows_equal(
        skew_join(left, right, ["key"], "full", like=inaccurate_profile),
        [(1, 10, None), (2, 20, "x"), (9, None, "y")],
    )


def test_skew_join_distributes_hot_key_across_partitions(spark):
    left = spark.range(60_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined = skew_join(left, spark.range(60_000).toDF("key"), ["key"])
        partition_sizes = (
            joined.select(spark_partition_id().alias("task")).groupBy("task").count()
        )

        assert partition_sizes.agg(F.max("count")).first()[0] < 6_000


def test_skew_join_respects_broadcast_threshold(spark):
    left = spark.range(100_000)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert "Broadcast" in get_physical_plan(
            skew_join(left, spark.range(100), ["id"])
        )
        assert "Broadcast" not in get_physical_plan(
            skew_join(left, spark.range(10_000), ["id"])
        )


def test_asof_join_matches_nested_loop(spark):
    left = generate_timestamped_rows(1, 150)
    right = generate_timestamped_rows(2, 60)

    def find_latest_match(key, ts):
        candidates = [
            row[1:] for row in right if None not in (key, ts, row[1]) and row[0] == key
        ]
        return max((row for row in candidates if row[0] <= ts), default=(None, None))

    joined = asof_join(
        spark.createDataFrame(left, "key int, at timestamp_ntz, id bigint"),
        spark.createDataFrame(right, "key int, since timestamp_ntz, entry bigint"),
        ["key"],
        left_order=("at", "id"),
        right_order=("since", "entry"),
    )
    assert_rows_equal(joined, [(*row, *find_latest_match(*row[:2])) for row in left])


def test_interval_join_matches_nested_loop(spark):
    events = generate_timestamped_rows(3, 150)
    anchors = generate_timestamped_rows(4, 40)
    joined = interval_join(
        spark.createDataFrame(events, "key int, at timestamp_ntz, id bigint"),
        spark.createDataFrame(
            anchors, "key int, anchor_at timestamp_ntz, anchor bigint"
        ),
        ["key"],
        event_time="at",
        anchor_time="anchor_at",
        before=3 * MINUTE,
        after=MINUTE,
    )
    expected = [
        (event_id, anchor_id)
        for key, event_ts, event_id in events
        for anchor_key, anchor_ts, anchor_id in anchors
        if None not in (key, event_ts, anchor_ts) and key == anchor_key
        if -3 * MINUTE <= event_ts - anchor_ts <= MINUTE
    ]
    assert_rows_equal(joined.select("id", "anchor"), expected)


@pytest.mark.parametrize(
    "range_count", [1, 900], ids=["one range", "more ends than segments"]
)
def test_range_join_matches_nested_loop(spark, range_count):
    rng = random.Random(5)
    ranges = [(0, 5, None), (1, None, 9), (2, 7, 7), (3, 9, 2)][:range_count]
    for range_id in range(4, range_count):
        start = rng.randrange(3_000)
        ranges.append((range_id, start, start + rng.randrange(40)))
    points = [None, *range(-5, 3_100, 3)]

    joined = range_join(
        spark.createDataFrame([(point,) for point in points], "point int"),
        spark.createDataFrame(ranges, "number int, low int, high int"),
        at="point",
        start="low",
        end="high",
    )
    expected = [
        (point, range_id)
        for point in points[1:]
        for range_id, low, high in ranges
        if low is not None and low <= point and (high is None or point < high)
    ]
    assert_rows_equal(joined.select("point", "number"), expected)


def test_set_operations_match_spark_builtins(spark):
    left = spark.createDataFrame(
        [(value,) for value in [1, 1, 1, 2, None, None, 4]], "value int"
    )
    right = spark.createDataFrame(
        [(value,) for value in [1, 2, 2, None, 3]], "value int"
    )
    builtin_results = {
        "union": left.union(right).distinct(),
        "union_all": left.union(right),
        "intersect": left.intersect(right),
        "intersect_all": left.intersectAll(right),
        "except": left.subtract(right),
        "except_all": left.exceptAll(right),
    }
    expected = [
        (operation, *row)
        for operation, df in builtin_results.items()
        for row in df.groupBy("value").count().collect()
    ]
    assert_rows_equal(apply_set_operations(left, right), expected)

"""Skew-aware joins, and join types that Spark does not provide natively."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillmark.functions import times
from tillmark.functions.numbers import integer_divide
from tillmark.operators import windows
from tillmark.operators.skew import (
    HotKeys,
    split_hot_keys,
    find_hot_keys,
    estimate_size_bytes,
)
from tillmark.session import shuffle_partitions
from tillmark.sources.scratch import drop_scratch_tables, materialize

_JOIN_TYPES = ("inner", "left", "right", "full", "left_semi", "left_anti")
_MAX_SEGMENTS = 1_024
_MAX_LOW_FANOUT = 32
_PAIRS_PER_SALT = 10_000
_SALTS_PER_TASK = 16


def fits_broadcast(df: DataFrame, copies: int = 1) -> bool:
    """Return whether ``copies`` times the estimated size of ``df`` is within the broadcast limit.

    The size comes from the planner, and the limit is the session's
    ``spark.sql.autoBroadcastJoinThreshold``.
    """
    limit = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) * copies <= limit


def find_hot_join_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect the hot join keys in ``df`` for :func:`skew_join`."""
    return find_hot_keys(df, keys, [xxhash64(*df.columns)])


def salt_count(slice_count: Column) -> Column:
    """Return the number of salts for a key with ``slice_count`` slices; non-hot keys get one.

    Salts are hash-partitioned and may collide, so using more salts than slices evens out the load.
    """
    return 2 * slice_count - 1


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    like: DataFrame | HotKeys | None = None,
    right_bound: DataFrame | None = None,
    deduplicate: bool = False,
) -> DataFrame:
    """Return ``left.join(right, keys, how)``, salting the hot keys of ``left`` to avoid skew.

    ``right`` is broadcast if it is small enough. Otherwise the rows of each hot key, including
    null, are salted, and only that key's ``right`` rows are replicated per salt. Unlike AQE skew
    handling, this also covers full joins and joins with an aggregate.

    Args:
        how: ``inner``, ``left``, ``right``, ``full``, ``left_semi`` or ``left_anti``.
        like: A proxy for ``left`` in hot key detection: either a table that is cheaper to scan and
            has a similar key distribution, or a previous result of :func:`find_hot_join_keys`.
        right_bound: A materialized table at least as large as ``right``, used for the broadcast
            size check instead, because the planner cannot estimate the size of a join result.
        deduplicate: Drop duplicate ``left`` rows, reusing the join's shuffle.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
    keys = list(keys)
    preserves_right = how in ("right", "full")
    if not preserves_right and fits_broadcast(
        right if right_bound is None else right_bound
    ):
        return (left.distinct() if deduplicate else left).join(
            broadcast(right), keys, how
        )

    like = left if like is None else like
    hot_keys = like if isinstance(like, HotKeys) else find_hot_join_keys(like, keys)
    unsalted_left = left
    if deduplicate and hot_keys.has_hot_ties:
        left, deduplicate = left.distinct(), False
    join_keys = keys
    if hot_keys:
        # Derive the salt from the row's content so that task retries partition it the same way.
        num_salts = salt_count(hot_keys.slice_count())
        salt = when(
            hot_keys.rank > 0, pmod(xxhash64(*left.columns), num_salts).cast("int")
        )
        left = left.withColumn("_salt", coalesce(salt, lit(0)))
        right = right.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
        join_keys = [*keys, "_salt"]
        # Pin the partition count, or AQE would coalesce partitions by input size rather than work.
        left = left.repartition(shuffle_partitions(left.sparkSession), *join_keys)
    if deduplicate:
        left = (left if hot_keys else left.repartition(*join_keys)).distinct()
    if not (hot_keys and preserves_right):
        return left.join(right, join_keys, how).drop("_salt")

    joined = left.withColumn("_has_left", lit(True)).join(right, join_keys, how)
    return _deduplicate_unmatched_rows(joined, unsalted_left, keys, hot_keys)


def _deduplicate_unmatched_rows(
    joined: DataFrame, left: DataFrame, keys: list[str], hot_keys: HotKeys
) -> DataFrame:
    """Keep one unmatched replica of each right row, and only if none of its replicas matched."""
    # At most one row per hot key, so this is safe to broadcast.
    matched = (
        left.where(hot_keys.rank > 0)
        .select(*keys, lit(True).alias("_matched"))
        .distinct()
    )
    return (
        joined.join(broadcast(matched), keys, "left")
        .where("_has_left OR (_salt = 0 AND _matched IS NULL)")
        .drop("_salt", "_has_left", "_matched")
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], deduplicate: bool = False
) -> DataFrame:
    """Return the inner join, balancing tasks by each key's output rows rather than its input rows.

    Low-fanout keys (few ``right`` rows) cost in proportion to their ``left`` rows and go through
    :func:`skew_join`. High-fanout keys are salted according to their output size and shuffled to a
    fixed number of partitions, because the planner would coalesce partitions with small inputs.
    """
    keys = list(keys)
    right_fanout = right.groupBy(keys).agg(count("*").alias("_partners"))
    high_fanout_keys = materialize(
        right_fanout.where(col("_partners") > _MAX_LOW_FANOUT)
    )
    if high_fanout_keys.isEmpty():
        drop_scratch_tables(high_fanout_keys)
        return skew_join(left, right, keys, deduplicate=deduplicate)

    num_tasks = shuffle_partitions(left.sparkSession)
    hot_keys = find_hot_join_keys(left, keys)
    num_salts = f"least(ceil(sum(_partners / {_PAIRS_PER_SALT})), {_SALTS_PER_TASK * num_tasks})"
    left_with_fanout = skew_join(left, high_fanout_keys, keys, like=hot_keys)
    salt_counts = materialize(
        left_with_fanout.groupBy(keys).agg(expr(num_salts).alias("_lanes"))
    )
    low_fanout_right = skew_join(right, high_fanout_keys, keys, "left_anti")
    low_fanout = skew_join(
        left,
        low_fanout_right,
        keys,
        like=hot_keys,
        right_bound=right,
        deduplicate=deduplicate,
    )

    def repartition_by_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.withColumn("_lane", salt)
            .drop("_lanes")
            .repartition(num_tasks, *keys, "_lane")
        )

    row_salt = pmod(F.hash(*left.columns), col("_lanes"))
    all_salts = expr("explode(sequence(0, _lanes - 1))")
    salted_left = skew_join(left, salt_counts, keys, like=hot_keys)
    salted_left = repartition_by_salt(
        salted_left.distinct() if deduplicate else salted_left, row_salt
    )
    right_fanout = repartition_by_salt(skew_join(right, salt_counts, keys), all_salts)
    return low_fanout.unionByName(
        salted_left.join(right_fanout.hint("merge"), [*keys, "_lane"]).drop("_lane")
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    left_order: tuple[str, str],
    right_order: tuple[str, str],
    deduplicate: bool = False,
) -> DataFrame:
    """Join each ``left`` row to the latest ``right`` row with the same key at or before its time.

    Each order names a time column and a unique integer tiebreaker; among ``right`` rows with the
    same time, the highest tiebreaker is used. Null keys and times never match, and unmatched rows
    get nulls. Other than ``keys``, the two sides must not share column names.

    Both sides are unioned and sorted, and the last ``right`` row is forward-filled. No candidate
    pairs are generated, so either side may be skewed.
    """

    def align_columns(
        df: DataFrame, order: tuple[str, str], is_left: bool
    ) -> DataFrame:
        other_cols = [name for name in df.columns if name not in (*keys, *order)]
        time = col(order[0]).alias("_time")
        tiebreaker = col(order[1]).alias("_number")
        return df.select(
            *keys, time, lit(is_left).alias("_is_left"), tiebreaker, *other_cols
        )

    def restore_columns(
        df: DataFrame, order: tuple[str, str], skip: Sequence[str]
    ) -> list[Column]:
        aliases = dict(zip(order, ("_time", "_number")))
        return [
            col(aliases.get(name, name)).alias(name) for name in df.drop(*skip).columns
        ]

    candidates = right.dropna(subset=[*keys, right_order[0]])
    unioned = align_columns(left, left_order, True).unionByName(
        align_columns(candidates, right_order, False), allowMissingColumns=True
    )
    right_row = when(
        ~col("_is_left"), struct(*restore_columns(right, right_order, skip=keys))
    )
    return (
        windows.ordered_groups(
            unioned, keys, ["_time", "_is_left", "_number"], deduplicate
        )
        .with_columns(_match=windows.last_non_null(right_row))
        .rows.where("_is_left")
        .select(*restore_columns(left, left_order, skip=[]), "_match.*")
    )


def interval_join(
    events: DataFrame,
    anchors: DataFrame,
    keys: Sequence[str],
    *,
    event_time: str,
    anchor_time: str,
    before: timedelta,
    after: timedelta = timedelta(0),
    deduplicate: bool = False,
) -> DataFrame:
    """Join each anchor to its key's events in ``[anchor_time - before, anchor_time + after]``.

    Time is bucketed by the interval length, so each anchor is compared with two buckets of events
    rather than its key's full history. ``deduplicate`` drops duplicate ``events`` rows.
    """
    bucket_width = max(1, times.timedelta_to_micros(before + after))
    start = col(anchor_time) - times.interval_literal(before)
    end = col(anchor_time) + times.interval_literal(after)

    def bucket(time: Column) -> Column:
        return integer_divide(times.epoch_micros(time), bucket_width)

    events = events.dropna(subset=[*keys, event_time])
    events = events.withColumn("_bucket", bucket(col(event_time)))
    anchors = anchors.withColumn(
        "_bucket", explode(sequence(bucket(start), bucket(end)))
    )
    pairs = many_to_many_join(events, anchors, [*keys, "_bucket"], deduplicate)
    return pairs.where(col(event_time).between(start, end)).drop("_bucket")


def range_join(
    points: DataFrame, ranges: DataFrame, *, at: str, start: str, end: str
) -> DataFrame:
    """Join each point to every range with ``start <= at < end``; a null end is unbounded.

    The range boundaries split the axis into segments, which serve as an equi-join key. The ranges
    are broadcast if they would fit even when each spans every segment; otherwise a salted shuffle
    join is used. Filter the result to apply further conditions.
    """
    ranges = ranges.where(coalesce(col(start) < col(end), isnotnull(start)))
    boundaries = ranges.select(explode(array(start, end)).alias("edge"))
    boundary_count = boundaries.count()
    if not boundary_count:
        return points.join(ranges, lit(False))
    splits = split_hot_keys(
        boundaries, [], ["edge"], boundary_count, min(boundary_count, _MAX_SEGMENTS)
    )

    segment_count = sum(splits.slice_counts)
    last_segment = when(isnull(end), segment_count).otherwise(col("_last"))
    range_segments = (
        splits.with_slice(splits.with_slice(ranges, "_first", [start]), "_last", [end])
        .withColumn("_segment", explode(sequence("_first", last_segment)))
        .drop("_first", "_last")
    )
    points = splits.with_slice(points, "_segment", [at])
    if fits_broadcast(ranges, copies=segment_count):
        candidates = points.join(broadcast(range_segments), "_segment")
    else:
        # Materialize, because the planner's size estimate ignores the rows added by explode.
        candidates = skew_join(points, materialize(range_segments), ["_segment"])
    in_range = (col(at) >= col(start)) & (isnull(end) | (col(at) < col(end)))
    return candidates.where(in_range).drop("_segment")

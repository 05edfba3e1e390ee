"""Window functions over each shopper's time-ordered events and purchases."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillmark.functions.numbers import is_finite_non_negative
from tillmark.functions.times import micros_between
from tillmark.operators import windows
from tillmark.operators.timelines import trailing_totals
from tillmark.sources.tables import read_table

_MOVING_WINDOW_EVENTS = 5


def event_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lag and lead event types, time since the previous event and last non-null product ID."""
    timelines = _read_shopper_timelines(
        spark, data_dir, "event_type", "product_id"
    ).with_columns(
        previous_type=windows.lag("event_type"),
        next_type=windows.lead("event_type"),
        previous_ts=windows.lag("event_ts"),
        second_event_id=windows.nth_value("event_id", 2),
        last_product_id=windows.last_non_null("product_id"),
    )
    return timelines.rows.select(
        "event_id",
        "shopper_id",
        "previous_type",
        "next_type",
        micros_between("previous_ts", "event_ts").alias("gap_micros"),
        "second_event_id",
        "last_product_id",
    )


def running_event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shopper's running amount total and five-event moving mean and max latency.

    An event with a null or invalid latency still occupies a row in the window frame.
    """
    latency = when(is_finite_non_negative("latency_ms"), col("latency_ms"))
    timelines = _read_shopper_timelines(
        spark, data_dir, "amount_cents", "latency_ms"
    ).with_columns(
        cents=windows.running(windows.SUM, "amount_cents"),
        latencies=windows.recent_values(latency, _MOVING_WINDOW_EVENTS),
    )
    latency_exprs = [
        f"get(latencies, {index})" for index in range(_MOVING_WINDOW_EVENTS)
    ]
    sum_expr = " + ".join(f"coalesce({expr}, 0)" for expr in latency_exprs)
    count_expr = " + ".join(f"int({expr} IS NOT NULL)" for expr in latency_exprs)
    return timelines.rows.selectExpr(
        "event_id",
        "shopper_id",
        "coalesce(cents, 0) AS running_cents",
        f"try_divide({sum_expr}, {count_expr}) AS moving_mean_ms",
        "array_max(latencies) AS moving_max_ms",
    )


def trailing_week_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum and max of a shopper's purchases over a trailing 168-hour window."""
    return trailing_totals(
        read_table(spark, data_dir, "purchases").where("shopper_id IS NOT NULL"),
        ["shopper_id"],
        time="placed_ts",
        row_id="purchase_id",
        span=timedelta(hours=168),
        measures={
            "week_count": (windows.SUM, lit(1)),
            "week_cents": (windows.SUM, F.expr("coalesce(total_cents, 0)")),
            "week_max_cents": (windows.MAX, "total_cents"),
        },
    )


def _read_shopper_timelines(
    spark: SparkSession, data_dir: str, *columns: str
) -> windows.OrderedGroups:
    events = read_table(
        spark, data_dir, "shop_events", "shopper_id", "event_ts", "event_id", *columns
    ).where("shopper_id IS NOT NULL AND event_ts IS NOT NULL")
    return windows.ordered_groups(
        events, ["shopper_id"], ["event_ts", "event_id"], deduplicate=True
    )

"""Revenue attribution for marketing campaigns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillmark.functions.json_objects import extract_string, with_json_object
from tillmark.operators import windows
from tillmark.sources.scratch import materialize
from tillmark.sources.tables import read_table

_ATTRIBUTABLE_FILTER = "shopper_id IS NOT NULL AND event_ts IS NOT NULL"


def attribute_revenue(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Compute linear multi-touch revenue attribution by sale date and campaign.

    Each sale is split equally across the shopper's clicks in a lookback window of ``days`` days. A
    sale with no such clicks is direct. Sales are never joined to clicks, since one shopper may have
    millions of both. Instead, running totals compute the touchpoint count for each sale, and then
    the credit for each click per sale date.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    events = read_table(spark, data_dir, "shop_events")
    clicks = events.where(f"event_type = 'click' AND {_ATTRIBUTABLE_FILTER}")
    clicks = clicks.select("event_id", "shopper_id", "event_ts", "props").distinct()
    campaign = extract_string("document", "$.campaign").alias("campaign")
    clicks = with_json_object(clicks, "props", "document")
    clicks = materialize(clicks.select("event_id", "shopper_id", "event_ts", campaign))
    sales = events.where("event_type = 'purchase'").selectExpr(
        "event_id", "shopper_id", "event_ts", "coalesce(amount_cents, 0) AS cents"
    )
    sales = materialize(_with_touchpoint_counts(sales, clicks, days))

    direct_sales = sales.where("touches = 0").selectExpr(
        "date(event_ts) AS sale_date",
        "true AS is_direct",
        "1D AS sales",
        "double(cents) AS cents",
    )
    return (
        _compute_click_credits(clicks, sales.where("touches > 0"), days)
        .unionByName(direct_sales, allowMissingColumns=True)
        .groupBy("sale_date", "is_direct", "campaign")
        .agg(
            F.sum("sales").alias("credited_sales"),
            F.sum("cents").alias("credited_cents"),
        )
    )


def _with_touchpoint_counts(
    sales: DataFrame, clicks: DataFrame, days: int
) -> DataFrame:
    """Deduplicate sales and add the number of clicks in each sale's lookback window.

    The count is the running click total at the window end minus the total at the window start.
    """
    bounds = f"stack(2, event_ts - INTERVAL {days} DAYS, -1, event_ts, 1) AS (at, side)"
    events = clicks.selectExpr(
        "event_id", "shopper_id", "event_ts AS at", "0 AS side"
    ).unionByName(sales.selectExpr("*", bounds), allowMissingColumns=True)
    timelines = windows.ordered_groups(
        events, ["shopper_id"], ["at", "side", "event_id"], True
    )
    return (
        timelines.with_columns(
            clicks=windows.running(windows.SUM, expr("int(side = 0)"))
        )
        .rows.where("side <> 0")
        .groupBy(sales.columns)
        .agg(expr("sum(side * clicks) AS touches"))
    )


def _compute_click_credits(clicks: DataFrame, sales: DataFrame, days: int) -> DataFrame:
    """Return the sales and revenue credited to each click on each sale date.

    On the click date, credit is a reverse running total of the sales from the click onward. On
    later dates, it is a running total up to the end of the attribution window. Neither subtracts
    running totals, which would lose precision on a long timeline.
    """
    shares = sales.selectExpr(
        "shopper_id",
        "date(event_ts) AS sale_date",
        "event_ts AS at",
        "0 AS side",
        "event_id",
        "1 / touches AS sale_share",
        "cents / touches AS cent_share",
    )
    click_days = clicks.selectExpr(
        "*", f"explode(sequence(0, {days})) AS days_later"
    ).selectExpr(
        "shopper_id",
        "date(event_ts) + days_later AS sale_date",
        f"if(days_later = 0, event_ts, event_ts + INTERVAL {days} DAYS) AS at",
        "if(days_later = 0, -1, 1) AS side",
        "event_id",
        "campaign",
    )
    events = shares.unionByName(click_days, allowMissingColumns=True)
    groups = windows.ordered_groups(
        events, ["shopper_id", "sale_date"], ["at", "side", "event_id"]
    )
    return (
        groups.with_columns(
            sales_so_far=windows.running(windows.SUM, "sale_share"),
            cents_so_far=windows.running(windows.SUM, "cent_share"),
            sales_to_come=windows.reverse_running(windows.SUM, "sale_share"),
            cents_to_come=windows.reverse_running(windows.SUM, "cent_share"),
        )
        .rows.where("side <> 0")
        .selectExpr(
            "sale_date",
            "false AS is_direct",
            "campaign",
            "if(side < 0, sales_to_come, sales_so_far) AS sales",
            "if(side < 0, cents_to_come, cents_so_far) AS cents",
        )
        .where("sales IS NOT NULL")
    )

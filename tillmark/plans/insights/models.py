"""Machine learning models trained on purchase data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    date_add,
    datediff,
    expr,
    isnotnull,
    lit,
    ln,
    log1p,
    stddev_pop,
    struct,
    to_date,
    when,
)

from tillmark.functions.numbers import is_finite, is_finite_non_negative
from tillmark.functions.text import normalize_country_code
from tillmark.functions.times import micros_between
from tillmark.operators import windows
from tillmark.operators.classification import fit_logistic
from tillmark.operators.clustering import k_means
from tillmark.operators.forecasting import forecast_daily
from tillmark.operators.joins import skew_join
from tillmark.operators.recommendation import recommend_next
from tillmark.operators.regression import fit_linear
from tillmark.plans.definitions import is_cancelled
from tillmark.sources.scratch import drop_scratch_tables, materialize
from tillmark.sources.tables import read_table

_MICROS_PER_HOUR = 3_600_000_000


def fit_delivery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress delivery hours on distance and weight for each channel with 10 or more deliveries."""
    deliveries = (
        read_table(spark, data_dir, "purchases")
        .where("delivered_ts > placed_ts")
        .where(is_finite("distance_km") & is_finite("weight_kg"))
        .withColumn(
            "hours", micros_between("placed_ts", "delivered_ts") / _MICROS_PER_HOUR
        )
    )
    models = fit_linear(
        deliveries, ["channel"], ["distance_km", "weight_kg"], "hours", min_rows=10
    )
    return models.selectExpr(
        "channel",
        "row_count AS purchase_count",
        "intercept AS base_hours",
        "slopes[0] AS hours_per_km",
        "slopes[1] AS hours_per_kg",
        "rmse AS rmse_hours",
    )


def predict_returns(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-01-06"
) -> DataFrame:
    """Train a return classifier on purchases before ``cutoff`` and score those on or after it.

    All features are known at checkout. Status and delivery time are excluded to avoid leakage.
    """
    numeric = {
        f"log_{name}": when(is_finite_non_negative(name), ln(name))
        for name in ("total_cents", "weight_kg", "distance_km")
    }
    categorical = {
        "channel": col("channel"),
        "country": normalize_country_code("ship_to.country"),
        "gift": when(isnotnull("gift_note"), "with note"),
    }
    purchases = read_table(spark, data_dir, "purchases").withColumns(
        numeric | categorical
    )
    purchases = purchases.select(
        "purchase_id", "placed_ts", "returned", *numeric, *categorical
    )
    is_train = col("placed_ts") < cutoff
    model = fit_logistic(
        purchases.where(is_train), list(numeric), list(categorical), "returned"
    )
    scored = model.score(purchases.where(~is_train), "return_probability")
    return scored.select("purchase_id", "return_probability")


def recommend_products(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Recommend new products to each buyer and flag hits against a leave-last-out holdout.

    Each buyer's products are deduplicated and ordered by first purchase. The last product is held
    out only if the buyer has more than one.
    """
    first_line = F.min(struct("placed_ts", "purchase_id", "line_no")).alias(
        "first_line"
    )
    lines = _read_non_cancelled_lines(spark, data_dir).where("shopper_id IS NOT NULL")
    interactions = materialize(
        lines.groupBy("shopper_id", "product_id").agg(first_line)
    )
    numbered = windows.ordered_groups(
        interactions, ["shopper_id"], ["first_line"]
    ).with_columns(step=windows.row_number(), length=windows.group_size())
    histories = materialize(numbered.rows.drop("first_line"))
    drop_scratch_tables(interactions)

    is_held_out = expr("step = length AND length > 1")
    recs = recommend_next(
        histories.where(~is_held_out), "shopper_id", "product_id", "step", count
    )
    return recs.join(
        histories.where(is_held_out), ["shopper_id", "product_id"], "left"
    ).selectExpr("shopper_id", "place", "product_id", "step IS NOT NULL AS is_hit")


def forecast_demand(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-01-13", days: int = 14
) -> DataFrame:
    """Return forecast and actual daily units per product, starting at ``cutoff``."""
    products = read_table(spark, data_dir, "products", "product_id")
    start_date = lit(cutoff).cast("date")
    demand = materialize(
        _read_non_cancelled_lines(spark, data_dir)
        .groupBy("product_id", datediff(to_date("placed_ts"), start_date).alias("day"))
        .agg(F.sum("quantity").alias("units"))
        .where(col("day") < days)
        .join(products, "product_id", "left_semi")
    )
    actuals = expr("map_from_entries(collect_list(struct(day, units))) AS sold")
    return (
        products.join(forecast_daily(demand, "product_id", days), "product_id", "left")
        .join(
            demand.where("day >= 0").groupBy("product_id").agg(actuals),
            "product_id",
            "left",
        )
        .withColumn("day", expr(f"explode(sequence(0, {days - 1}))"))
        .select(
            "product_id",
            date_add(start_date, "day").alias("forecast_date"),
            expr("coalesce(forecasts[day], 0) AS forecast_units"),
            expr("coalesce(sold[day], 0) AS actual_units"),
        )
    )


def cluster_shoppers(
    spark: SparkSession, data_dir: str, clusters: int = 8
) -> DataFrame:
    """Cluster buyers with k-means on recency, frequency and monetary value (RFM).

    The features are log-transformed and standardized so that they have equal weight.
    """
    purchases = read_table(spark, data_dir, "purchases").where(~is_cancelled())
    purchases = purchases.where("shopper_id IS NOT NULL")
    max_date = expr("date(max(placed_ts))")
    rfm = materialize(
        purchases.groupBy("shopper_id").agg(
            datediff(purchases.agg(max_date).scalar(), max_date).alias("recency_days"),
            F.count("*").alias("purchase_count"),
            expr("sum(greatest(total_cents, 0)) AS spend_cents"),
        )
    )
    log_features = {f"scaled_{name}": log1p(name) for name in rfm.columns[1:]}
    moments = rfm.agg(
        *(array(avg(x), stddev_pop(x)) for x in log_features.values())
    ).first()
    # Round to 12 significant digits for reproducibility; the rest depend on task completion order.
    scaled = {
        name: (
            (value - float(f"{mean:.12g}")) / float(f"{stddev:.12g}")
            if stddev
            else lit(0.0)
        )
        for (name, value), (mean, stddev) in zip(log_features.items(), moments)
    }
    return k_means(rfm.withColumns(scaled), list(scaled), clusters).drop(*scaled)


def _read_non_cancelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, positive-quantity lines of non-cancelled purchases.

    Each line includes the purchase's ``shopper_id`` and ``placed_ts``.
    """
    lines = read_table(spark, data_dir, "purchase_lines").drop("unit_cents")
    purchases = read_table(spark, data_dir, "purchases").where(~is_cancelled())
    return skew_join(
        lines.where("quantity > 0 AND product_id IS NOT NULL"),
        purchases.select("purchase_id", "shopper_id", "placed_ts"),
        ["purchase_id"],
        deduplicate=True,
    )

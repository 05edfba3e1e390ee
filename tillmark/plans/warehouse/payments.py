"""Ingestion of the payment provider's CSV feed and reconciliation against orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, replace, when

from tillmark.functions.columns import prevent_filter_pushdown
from tillmark.functions.csv_records import field_value, split_csv_record
from tillmark.functions.times import parse_naive_timestamp
from tillmark.operators.aggregates import latest_per_key
from tillmark.plans.definitions import is_cancelled
from tillmark.sources.scratch import materialize, new_scratch_path
from tillmark.sources.tables import read_table
from tillmark.sources.versions import VersionedFolder

FEED_FIELDS = ("payment_ref", "order_ref", "paid_at", "amount", "method", "memo")
PAYMENT_COLUMNS = (
    "payment_ref",
    "order_ref",
    "paid_ts",
    "amount_cents",
    "method",
    "memo",
)
_AMOUNT_PATTERN = r"\A-?[0-9]{1,12}\.[0-9]{2}\z"


def parse_payment_lines(feed: DataFrame) -> DataFrame:
    """Parse lines into typed payment columns, with the first validation error in ``reason``."""
    fields = col("fields")
    amount = col("amount")
    cents = when(
        amount.rlike(_AMOUNT_PATTERN), replace(amount, lit(".")).try_cast("bigint")
    )
    reason = f"""
        CASE WHEN raw_line IS NULL OR raw_line = '' THEN 'blank'
             WHEN raw_line = '{",".join(FEED_FIELDS)}' THEN 'header'
             WHEN fields IS NULL THEN 'bad_shape'
             WHEN payment_ref IS NULL OR order_ref IS NULL THEN 'no_ref'
             WHEN paid_ts IS NULL THEN 'bad_time'
             WHEN amount_cents IS NULL THEN 'bad_amount' END"""
    return (
        feed.withColumn("fields", split_csv_record("raw_line", len(FEED_FIELDS)))
        .withColumns(
            {name: field_value(fields[index]) for index, name in enumerate(FEED_FIELDS)}
        )
        .withColumns(
            {"paid_ts": parse_naive_timestamp("paid_at"), "amount_cents": cents}
        )
        .select(*feed.columns, expr(reason).alias("reason"), *PAYMENT_COLUMNS)
    )


def ingest_payments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the CSV payment feed and return the outcome of each line.

    The latest valid line per payment is written to ``payments``. Invalid lines are written to
    ``quarantine`` with their source file, raw text and reason. Both are published atomically.
    """
    parsed = parse_payment_lines(read_table(spark, data_dir, "payment_feed"))
    lines = materialize(
        parsed.withColumn("raw_line", expr("if(reason IS NULL, NULL, raw_line)"))
    )
    payments = _get_latest_payments(lines).select("line_id", *PAYMENT_COLUMNS)
    rejected = lines.where("reason IS NOT NULL").drop(*PAYMENT_COLUMNS)

    tables = VersionedFolder(spark, out_dir or new_scratch_path(spark, "payments"))
    with tables.publishing() as path:
        payments.write.parquet(f"{path}/payments")
        rejected.write.parquet(f"{path}/quarantine")

    outcome = (
        "coalesce(reason, if(payment_ref IS NULL, 'superseded', 'loaded')) AS outcome"
    )
    return (
        lines.select("line_id", "reason")
        .join(tables.read("payments", payments.schema), "line_id", "left")
        .selectExpr("line_id", outcome, *PAYMENT_COLUMNS)
    )


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the amount paid with the amount due per order; cancelled orders owe nothing.

    Payments and purchases are unioned and aggregated rather than joined, so an order may have any
    number of payments. If purchases share an ``order_ref``, their amounts due are summed.
    """
    parsed = parse_payment_lines(read_table(spark, data_dir, "payment_feed"))
    projection = prevent_filter_pushdown(
        "line_id", "reason", "payment_ref", "order_ref", "amount_cents"
    )
    paid = _get_latest_payments(parsed.select(projection)).select(
        "order_ref", "amount_cents"
    )
    due = read_table(spark, data_dir, "purchases").select(
        "order_ref",
        lit(True).alias("is_purchase"),
        when(is_cancelled(), 0).otherwise(col("total_cents")).alias("due"),
    )
    outcome = """
        CASE WHEN purchase_count = 0 THEN 'unknown_order'
             WHEN due_cents IS NULL THEN 'unknown_total'
             WHEN paid_cents = due_cents THEN 'settled'
             WHEN payment_count = 0 THEN 'unpaid'
             WHEN paid_cents < due_cents THEN 'underpaid'
             ELSE 'overpaid' END AS outcome"""
    return (
        paid.unionByName(due, allowMissingColumns=True)
        .groupBy("order_ref")
        .agg(
            expr("count(amount_cents) AS payment_count"),
            expr("coalesce(sum(amount_cents), 0) AS paid_cents"),
            expr("count(is_purchase) AS purchase_count"),
            expr("if(count(due) = count(is_purchase), sum(due), NULL) AS due_cents"),
        )
        .selectExpr("order_ref", "payment_count", "paid_cents", "due_cents", outcome)
    )


def _get_latest_payments(lines: DataFrame) -> DataFrame:
    return latest_per_key(lines.where("reason IS NULL"), ["payment_ref"], "line_id")

"""Data quality: table profiling and quarantining of invalid purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, when

from tillmark.operators.inspection import profile_columns
from tillmark.operators.joins import skew_join
from tillmark.sources.scratch import new_scratch_path
from tillmark.sources.tables import read_table
from tillmark.sources.versions import VersionedFolder

# Maps each rule name to its violation condition, in reporting order.
# A condition that evaluates to null is not a violation.
PURCHASE_RULES = {
    "no_lines": "has_bad_line IS NULL",
    "bad_status": "(status IN ('placed', 'shipped', 'delivered', 'cancelled')) IS NOT TRUE",
    "bad_total": "total_cents IS NULL OR total_cents < 0",
    "bad_line": "has_bad_line",
    "total_mismatch": "NOT has_bad_line AND total_cents >= 0 AND total_cents <> line_cents",
    "early_delivery": "delivered_ts < placed_ts",
}
_VALID_LINE_CONDITION = "product_id IS NOT NULL AND quantity > 0 AND unit_cents >= 0"


def profile_table(
    spark: SparkSession, data_dir: str, table: str = "purchases"
) -> DataFrame:
    """Report each column's null count, distinct count, min and max to catch bad exports early."""
    return profile_columns(read_table(spark, data_dir, table))


def with_violations(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the names of violated rules, plus a row for each purchase ID found only in ``lines``."""
    line_totals = (
        lines.distinct()
        .groupBy("purchase_id")
        .agg(
            expr(f"bool_or(({_VALID_LINE_CONDITION}) IS NOT TRUE) AS has_bad_line"),
            expr("sum(quantity * CAST(unit_cents AS decimal(19,0))) AS line_cents"),
        )
    )
    failed_rules = (
        when(expr(condition), name) for name, condition in PURCHASE_RULES.items()
    )
    violations = when(col("is_known"), concat_ws(",", *failed_rules)).otherwise(
        "no_purchase"
    )
    return (
        purchases.withColumn("is_known", lit(True))
        .join(line_totals, "purchase_id", "full")
        .select(*purchases.columns, violations.alias("violations"))
    )


def validate_purchases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate purchases and lines, publish them as clean or quarantined, and report violations.

    ``purchases`` and ``purchase_lines`` are each written in one pass, partitioned into
    ``verdict=clean`` and ``verdict=quarantine``. Lines inherit the verdict and violations of
    their purchase.
    """
    lines = read_table(spark, data_dir, "purchase_lines")
    validated = with_violations(read_table(spark, data_dir, "purchases"), lines)

    tables = VersionedFolder(
        spark, out_dir or new_scratch_path(spark, "validated-purchases")
    )
    with tables.publishing() as path:
        _write_by_verdict(validated, f"{path}/purchases")
        written = spark.read.schema(validated.schema).parquet(f"{path}/purchases")
        results = written.select("purchase_id", "violations")
        validated_lines = skew_join(lines, results, ["purchase_id"], deduplicate=True)
        _write_by_verdict(validated_lines, f"{path}/purchase_lines")
    return results.selectExpr(
        "purchase_id", "violations = '' AS is_valid", "violations"
    )


def _write_by_verdict(df: DataFrame, path: str) -> None:
    verdict = expr("if(violations = '', 'clean', 'quarantine')")
    df.withColumn("verdict", verdict).write.partitionBy("verdict").parquet(path)

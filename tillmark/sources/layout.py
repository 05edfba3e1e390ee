"""Partitioned and sorted table layouts that enable partition pruning and data skipping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillmark.functions.columns import ColumnOrName
from tillmark.operators import windows


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``df`` partitioned by ``partition_by``, overwriting only the partitions it contains.

    The rebalance hint avoids small files and splits skewed partitions across multiple tasks.
    """
    writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned table with its columns in the order of ``schema``."""
    return spark.read.schema(schema).parquet(path).select(schema.names)


def write_with_row_numbers(
    df: DataFrame, path: str, order: Sequence[ColumnOrName], deduplicate: bool = False
) -> DataFrame:
    """Write ``df`` to a new directory with a 1-based ``row_no`` and return the written table.

    Each file holds a contiguous ascending range of row numbers, and file names sort in the same
    order. The data is shuffled once.
    """
    groups = windows.ordered_groups(df, [], order, deduplicate)
    numbered = groups.with_columns(row_no=windows.row_number()).sorted_rows()
    numbered.write.parquet(path)
    return df.sparkSession.read.schema(numbered.schema).parquet(path)

"""The corpus tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators.skew import estimate_size_bytes

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
_MIN_BYTES_PER_TASK = 2 << 20
_ROW_GROUP_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``.

    A single small file typically has one row group, which a scan cannot split. It is repartitioned
    across the available cores, because processing the text costs far more than the shuffle.
    """
    table = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    size_bytes = estimate_size_bytes(table)
    num_partitions = min(
        size_bytes // _MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    if (
        num_partitions > 1
        and size_bytes < _ROW_GROUP_BYTES
        and len(table.inputFiles()) == 1
    ):
        return table.repartition(num_partitions)
    return table

"""Columns and rows derived from arrays and JSON strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, inline_outer, isnotnull

from tillmark.functions import arrays, json_objects
from tillmark.sources.tables import read_table


def describe_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each embedding's dimension count, positive element count, L2 norm and argmax.

    Null, NaN and infinite elements are included in the dimension count but otherwise ignored.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    return vectors.withColumn(
        "usable", arrays.nullify_non_finite_elements("embedding")
    ).select(
        "vec_id",
        array_size("usable").alias("dimensions"),
        arrays.positive_count("usable").alias("positive_count"),
        arrays.l2_norm("usable").alias("l2_norm"),
        arrays.top_position("usable").alias("top_position"),
    )


def product_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode product tags into one row per position, flagging duplicates.

    A product with no tags yields a single row with ``tag_no`` 0.
    """
    products = read_table(spark, data_dir, "products")
    tags = products.select(
        "product_id", inline_outer(arrays.flag_duplicate_elements("tags"))
    )
    return tags.selectExpr(
        "product_id",
        "coalesce(position, 0) AS tag_no",
        "value AS tag",
        "coalesce(is_repeat, false) AS is_repeat",
    )


def event_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event's JSON properties into a key list and typed columns.

    A type mismatch yields null in the affected column only. Input that is not exactly one JSON
    object yields null in all extracted columns.
    """
    events = read_table(spark, data_dir, "shop_events", "event_id", "props").distinct()
    return json_objects.with_json_object(events, "props", "document").select(
        "event_id",
        isnotnull("document").alias("is_object"),
        json_objects.get_object_keys("document").alias("prop_keys"),
        json_objects.extract_string("document", "$.campaign").alias("campaign"),
        json_objects.extract_integer("document", "$.position").alias("list_position"),
        json_objects.extract_integer("document", "$.screen.width").alias(
            "screen_width"
        ),
        array_size(json_objects.extract_array("document", "$.flags")).alias(
            "flag_count"
        ),
    )

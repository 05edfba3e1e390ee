"""Strict, typed access to JSON text through Spark's variant type.

``from_json`` and ``get_json_object`` accept invalid JSON and do not distinguish ``5`` from ``"5"``.
These helpers parse a document once and extract a value only if it has the expected type.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    map_keys,
    schema_of_variant,
    sort_array,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import VariantType

from tillmark.functions.columns import ColumnOrName
from tillmark.functions.oversize_json import parse_oversize_json


def with_json_object(df: DataFrame, text_col: str, output_col: str) -> DataFrame:
    """Parse ``text_col`` into the variant ``output_col``; null unless it is exactly one JSON object.

    Spark's parser also rejects some valid objects: those with very deep nesting, very long numbers
    or keys or, unless the session allows them, duplicate keys. Rejected text that starts and ends
    with braces therefore falls back to a strict Python parser. No other text leaves the JVM. For
    duplicate keys, the last value is kept.
    """
    # The parser ignores trailing content after the first value. Parse "[text,sentinel]" to detect
    # it: the sentinel is the second element only if there is no trailing content.
    sentinel = xxhash64(text_col)
    wrapped = concat(lit("["), text_col, lit(","), sentinel.cast("string"), lit("]"))
    is_fully_parsed = try_variant_get(output_col, "$[1]", "bigint") == sentinel
    trimmed = btrim(text_col, lit(" \t\r\n"))
    needs_fallback = (
        isnull(output_col) & trimmed.startswith("{") & trimmed.endswith("}")
    )
    fallback_udf = arrow_udf(_parse_json_fallback, VariantType())
    return (
        df.withColumn(
            output_col, when(trimmed.startswith("{"), try_parse_json(wrapped))
        )
        .withColumn(
            output_col,
            when(is_fully_parsed, try_variant_get(output_col, "$[0]", "variant")),
        )
        .withColumn(
            output_col,
            coalesce(output_col, fallback_udf(when(needs_fallback, col(text_col)))),
        )
    )


def get_object_keys(document: ColumnOrName) -> Column:
    """Return the distinct top-level keys, sorted by code point."""
    return sort_array(map_keys(try_variant_get(document, "$", "map<string,variant>")))


def extract_string(document: ColumnOrName, path: str) -> Column:
    """Return the value at ``path`` if it is a string."""
    return _extract_scalar(document, path, "STRING")


def extract_integer(document: ColumnOrName, path: str) -> Column:
    """Return the value at ``path`` if it is a 64-bit integer with no fraction or exponent."""
    return _extract_scalar(document, path, "BIGINT")


def extract_array(document: ColumnOrName, path: str) -> Column:
    """Return the elements at ``path``, as variants, if the value is an array."""
    return try_variant_get(document, path, "array<variant>")


def _parse_json_fallback(texts: pa.Array) -> pa.Array:
    encoded = texts.dictionary_encode()
    variants = [parse_oversize_json(text) for text in encoded.dictionary.to_pylist()]
    return pa.array(variants, to_arrow_type(VariantType())).take(encoded.indices)


def _extract_scalar(document: ColumnOrName, path: str, sql_type: str) -> Column:
    actual_type = schema_of_variant(try_variant_get(document, path, "variant"))
    return when(actual_type == sql_type, try_variant_get(document, path, sql_type))

"""Lossless reading and writing of tables as CSV, JSON Lines, ORC or Parquet."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StringType, StructType

# Spark's text formats truncate timestamps to milliseconds by default.
TIMESTAMP_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}

FORMAT_OPTIONS = {
    "csv": {
        **TIMESTAMP_FORMAT_OPTIONS,
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": TIMESTAMP_FORMAT_OPTIONS,
    "orc": {},
    "parquet": {},
}


def write_files(df: DataFrame, path: str, file_format: str) -> None:
    """Write ``df`` to a new directory.

    CSV quoting follows RFC 4180. Null is an unquoted empty field and an empty string is ``""``.
    """
    df.write.format(file_format).options(**FORMAT_OPTIONS[file_format]).save(path)


def read_files(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read a directory written by :func:`write_files`; a malformed record fails the job."""
    options = FORMAT_OPTIONS[file_format]
    reader = (
        spark.read.format(file_format)
        .schema(schema)
        .options(mode="FAILFAST", **options)
    )
    if file_format != "csv":
        return reader.load(path)

    # This option defaults to NUL, which makes the reader drop NUL characters from quoted fields.
    reader = reader.option("charToEscapeQuoteEscaping", '"')
    # The reader would parse "" as null, so read it as a unique sentinel and restore it afterwards.
    sentinel = uuid4().hex
    string_columns = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    df = reader.option("emptyValue", sentinel).load(path)
    return df.withColumns(
        {
            name: when(col(name) == sentinel, "").otherwise(col(name))
            for name in string_columns
        }
    )

"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = (
    "ta",
    "ren",
    "mo",
    "li",
    "sun",
    "ka",
    "por",
    "vé",
    "ni",
    "gul",
    "ost",
    "e",
)
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", *_SYLLABLES[:5])
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "İ\u00a0É\u2003😀 \x00 x\x1fy",
]
EDGE_CASE_TEXTS += ["\n\na\n\n"]


def generate_text(seed: int, word_count: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=word_count))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Return a DataFrame of ``texts`` with sequential ``doc_id`` values starting at 0."""
    return table(spark, list(enumerate(texts)), "doc_id bigint, text string")


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row[0])

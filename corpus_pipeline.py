"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the data directory containing ``documents.parquet`` and ``labels.parquet``. Every stage
except the last preserves its input columns, including extra ones. Texts are never truncated.
Null and empty texts are non-toxic, count as duplicates of each other, and are dropped during mixing
because they have no words. Duplicate rows are deduplicated, a null source is treated as a separate
source, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillmark.llm import jobs
from tillmark.llm.mixing import apply_mix, plan_mix
from tillmark.llm.near_duplicates import drop_near_duplicates
from tillmark.llm.secret_scan import redact_secrets
from tillmark.llm.tables import read_corpus_table
from tillmark.llm.toxicity import drop_toxic
from tillmark.sources.scratch import drop_scratch_tables, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return drop_toxic(docs, jobs.train_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep, once, the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``, without dropping any documents."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share; copies keep their ``doc_id``."""
    return apply_mix(docs, plan_mix(docs, jobs.SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of every row, including duplicates, a position in a training sequence."""
    return jobs.packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each output as a Parquet table in the shared directory."""
    docs = source_df = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_df = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if previous_df is not source_df:
            drop_scratch_tables(previous_df)
    return docs

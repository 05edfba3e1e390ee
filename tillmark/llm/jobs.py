"""Jobs that run each operator with production settings on a full table in a data directory."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    transform,
)

from tillmark.llm import personal_patterns, secret_scan
from tillmark.llm.kneser_ney import train_ngram_model
from tillmark.llm.mixing import plan_mix, round_robin_weights
from tillmark.llm.near_duplicates import near_duplicate_groups
from tillmark.llm.neighbours import build_index
from tillmark.llm.packing import pack_pieces
from tillmark.llm.perplexity import evaluate_perplexity
from tillmark.llm.personal_data import find_personal_data, fit_tagger
from tillmark.llm.personal_examples import build_weakly_labelled_examples
from tillmark.llm.repetition import judge_repetition
from tillmark.llm.selection import select_by_id
from tillmark.llm.tables import read_corpus_table
from tillmark.llm.tokens import TextEncoder, tokenize_into_pieces
from tillmark.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tillmark.llm.url_filter import UrlRule, contains_any_word, classify_urls

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
SOURCE_WEIGHTS = round_robin_weights(5, 2, 1)
MAX_SEQUENCE_TOKENS = 2_048
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
# Keywords that label a URL as gambling, adult, drug or advertising spam when no rule matches.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every document its SimHash fingerprint, in hex, and its group of near duplicates."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def rate_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics for each document and flag whether to keep it."""
    return judge_repetition(read_corpus_table(spark, data_dir, "documents"))


def search_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each vector whose ID is a multiple of ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % query_every == 0)
    index = build_index(vectors)
    tuning = index.tune(queries, k)
    return index.search(queries, k, tuning.ratio).withColumn(
        "tuned_recall", lit(tuning.recall)
    )


def scan_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document, with counts and a digest of the pattern matches."""
    detections = secret_scan.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    )
    pattern_spans = F.filter(
        "spans", lambda span: span["kind"].isin(*secret_scan.PATTERN_KINDS)
    )
    return _build_span_report(detections, pattern_spans, secret_scan.PATTERN_KINDS)


def rate_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag the 20% held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, train_toxicity_model(docs, data_dir))
    return scored.select("doc_id", _is_held_out(), "score", "predicted", "passages")


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece to a training sequence and a position within it."""
    return packing_manifest(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    taken_expr = "size * copies AS taken"
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", taken_expr, "source", "copies"
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its path template if none matches."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(
        pages, URL_RULES, is_bad=contains_any_word(col("url"), SPAM_WORDS)
    )


def scan_for_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document's personal data, with counts and a digest of what patterns found."""
    docs = read_corpus_table(spark, data_dir, "documents")
    detections = find_personal_data(
        docs, fit_tagger(build_weakly_labelled_examples(docs))
    )
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    return _build_span_report(
        detections, pattern_spans, personal_patterns.PATTERN_KINDS
    )


def rate_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a model trained on the high-quality ones; flag whether to keep it."""
    docs = read_corpus_table(spark, data_dir, "documents")
    high_quality_labels = read_corpus_table(spark, data_dir, "labels").where(
        "quality = 1"
    )
    return evaluate_perplexity(
        docs, train_ngram_model(select_by_id(docs, high_quality_labels))
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled ``docs``, excluding the held-out set."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.where(~_is_held_out()))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into sequences, replacing each piece's token IDs with a checksum.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    encoder = TextEncoder.from_file(path, end_id=0, by_word=True)
    pieces = tokenize_into_pieces(docs, encoder, MAX_SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), MAX_SEQUENCE_TOKENS
    )


def _is_held_out() -> Column:
    return expr("crc32(string(doc_id)) % 5 = 0").alias("held_out")


def _build_span_report(
    detections: DataFrame, pattern_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    def serialize_spans(spans_col: str) -> Column:
        formatted = transform(
            spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    count_exprs = (
        f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
        for kind in kinds
    )
    return detections.withColumn("base", pattern_spans).select(
        "doc_id",
        *map(expr, count_exprs),
        sha2(serialize_spans("base"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )

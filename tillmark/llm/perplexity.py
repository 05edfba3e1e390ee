"""Perplexity-based quality filtering with an n-gram model that is too large to broadcast.

Documents are hash-partitioned into blocks, and the model's counts into shards. Each block
deduplicates its n-grams before looking them up, so frequent phrases do not create hot keys. Counts
are sharded by the last two bytes of their context. This co-locates all counts of order three and
above that an n-gram needs, so a single join resolves each lookup request.
"""

from collections.abc import Iterator
from math import ceil
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from zstandard import ZstdCompressor, ZstdDecompressor

from tillmark.llm.batches import to_list_array, make_text_udf
from tillmark.llm.kneser_ney import (
    NgramModel,
    count_ngrams,
    interpolate_probabilities,
    make_lookup,
    iter_ngrams,
)
from tillmark.operators.aggregates import exact_quantiles
from tillmark.operators.joins import skew_join
from tillmark.session import shuffle_partitions
from tillmark.sources.scratch import materialize

_Grams = TypeVar("_Grams", Column, np.ndarray)
_SHARD_HASH_MODULUS = 65_537
# Target lookup volume per task, measured in full blocks' worth of requests.
_BLOCKS_PER_TASK = 4


def evaluate_perplexity(
    docs: DataFrame, model: NgramModel, keep_quantile: float = 0.9
) -> DataFrame:
    """Return :func:`score_perplexity` with a per-language ``threshold`` and a ``kept`` flag.

    The threshold is the exact ``keep_quantile`` of the language's perplexities, and is inclusive.
    Scores are deduplicated first, so duplicate documents cannot skew it. A null language forms its
    own group. A null or empty text is never kept.
    """
    # Wrap the language in a struct to make the join key null-safe.
    scores = materialize(score_perplexity(docs, model)).withColumn(
        "key", struct("lang")
    )
    distinct_scores = scores.select("key", "perplexity").distinct()
    thresholds = exact_quantiles(
        distinct_scores, ["key"], "perplexity", {"threshold": keep_quantile}
    )
    joined = skew_join(
        scores, materialize(thresholds.drop("value_count")), ["key"], "left"
    )
    return joined.drop("key").withColumn(
        "kept", expr("nvl(perplexity <= threshold, false)")
    )


def score_perplexity(
    docs: DataFrame,
    model: NgramModel,
    block_bytes: int = 32 << 20,
    shard_entries: int = 500_000,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_bytes`` and the per-byte ``perplexity`` for every row.

    Texts are never truncated; a null or empty text has a null perplexity. Duplicate rows are
    preserved, and empty input returns no rows. ``block_bytes`` (text per block) and
    ``shard_entries`` (counts per shard) affect only the partitioning, never the result.
    """
    spark = docs.sparkSession
    total_bytes = docs.selectExpr(
        "nvl(sum(octet_length(text)), 0) + 64 * count(*)"
    ).first()[0]
    block_count = max(
        ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )
    shard_count = max(ceil(model.entries / shard_entries), shuffle_partitions(spark))
    shard_count = min(shard_count, _SHARD_HASH_MODULUS)
    replica_count = ceil(block_count / shard_count / _BLOCKS_PER_TASK)
    order = model.order
    discounts = model.discounts
    bigrams = model.bigram_probabilities

    def build_requests(block: pa.Table) -> pa.Table:
        return _build_lookup_requests(block, order, shard_count, replica_count)

    def score_requests(requests: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_lookup_requests(requests, counts, discounts, bigrams)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _compute_block_perplexities(block, responses, order)

    # The texts are compressed and shuffled only once; the shuffle output is read twice.
    block_id = pmod(xxhash64("doc_id"), lit(block_count)).alias("block")
    compressed = make_text_udf(_compress_texts, "binary")("text").alias("packed")
    blocks = docs.select(block_id, "doc_id", "lang", compressed).groupBy("block")
    requests = blocks.applyInArrow(
        build_requests, "task bigint, asker bigint, grams array<bigint>"
    )

    first_task_id = _compute_shard_id(col("gram"), shard_count) * replica_count
    task_ids = explode(sequence(first_task_id, first_task_id + replica_count - 1))
    counts = model.counts.where("n > 2").withColumn("task", task_ids)
    responses = (requests.groupBy("task").cogroup(counts.groupBy("task"))).applyInArrow(
        score_requests, "asker bigint, grams array<bigint>, costs array<float>"
    )
    schema = f"{docs.select('doc_id', 'lang').schema.toDDL()}, n_bytes bigint, perplexity double"
    return blocks.cogroup(responses.groupBy("asker")).applyInArrow(score_block, schema)


def _compute_shard_id(ngrams: _Grams, shard_count: int) -> _Grams:
    """Hash the last two context bytes, using arithmetic that works in both Spark and NumPy."""
    return (ngrams % 256**3 - ngrams % 256) * 40_503 % _SHARD_HASH_MODULUS % shard_count


def _compress_texts(texts: pa.Array) -> list[bytes]:
    return list(map(ZstdCompressor().compress, texts.cast(pa.binary()).to_pylist()))


def _decompress_texts(block: pa.Table) -> Iterator[bytes]:
    decompress = ZstdDecompressor().decompress
    return (decompress(compressed.as_py()) for compressed in block["packed"])


def _build_lookup_requests(
    block: pa.Table, order: int, shard_count: int, replica_count: int
) -> pa.Table:
    """Group the block's distinct n-grams by shard and route each group to one shard replica."""
    block_id = block["block"][0].as_py()
    ngrams, _ = count_ngrams(_decompress_texts(block), order)
    shard_ids = _compute_shard_id(ngrams, shard_count)
    shards, sizes = np.unique(shard_ids, return_counts=True)
    return pa.table(
        {
            "task": shards * replica_count + block_id % replica_count,
            "asker": np.full(len(shards), block_id),
            "grams": to_list_array(sizes, ngrams[np.argsort(shard_ids, kind="stable")]),
        }
    )


def _score_lookup_requests(
    requests: pa.Table, counts: pa.Table, discounts: np.ndarray, bigrams: np.ndarray
) -> pa.Table:
    """Add the negative log probability of each requested n-gram."""
    ngram_indices, ngrams = pd.factorize(pc.list_flatten(requests["grams"]).to_numpy())
    higher_orders = range(3, len(discounts) + 1)
    probabilities = interpolate_probabilities(
        ngrams, bigrams[ngrams % 256**2], counts, discounts, higher_orders
    )
    costs = -np.log(probabilities).astype(np.float32)[ngram_indices]
    sizes = pc.list_value_length(requests["grams"]).to_numpy()
    return requests.drop_columns("task").append_column(
        "costs", to_list_array(sizes, costs)
    )


def _compute_block_perplexities(
    block: pa.Table, responses: pa.Table, order: int
) -> pa.Table:
    scored_ngrams, costs = (
        pc.list_flatten(responses[name]).to_numpy() for name in ("grams", "costs")
    )
    lookup_costs = make_lookup(scored_ngrams, costs, np.nan)
    batch_results = []
    for ngrams, lengths in iter_ngrams(_decompress_texts(block), order):
        starts = np.cumsum(lengths) - lengths
        total_costs = np.add.reduceat(lookup_costs(ngrams), starts)
        batch_results.append((lengths - 1, np.exp(total_costs / lengths)))
    n_bytes, perplexities = map(np.concatenate, zip(*batch_results))
    scored = block.select(["doc_id", "lang"]).append_column(
        "n_bytes", pa.array(n_bytes)
    )
    return scored.append_column("perplexity", pa.array(perplexities, mask=n_bytes == 0))

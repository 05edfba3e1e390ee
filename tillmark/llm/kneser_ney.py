"""An interpolated modified Kneser-Ney n-gram model over UTF-8 bytes (Chen and Goodman, 1998).

A byte-level model needs no tokenizer and has no out-of-vocabulary tokens. Each n-gram is packed
into one big-endian integer: its context is ``gram >> 8``, and a bit mask drops its earliest bytes.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillmark.llm.hashing import GOLDEN_RATIO
from tillmark.sources.scratch import drop_scratch_tables, materialize

# Start-of-text and end-of-text markers. Neither byte occurs in valid UTF-8.
_START, _END = b"\xfe", b"\xff"
_MAX_BYTES_PER_BATCH = 400_000
_MERGE_FAN_IN = 8
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)


@dataclass(frozen=True)
class NgramModel:
    """A trained n-gram model, returned by :func:`train_ngram_model`.

    Attributes:
        counts: A materialized table of ``n``, ``gram`` and ``count`` that grows with the corpus.
            Lower orders hold continuation counts: the number of distinct preceding bytes.
        entries: The number of rows in ``counts``.
        discounts: The discounts for counts of 0, 1, 2 and 3 or more, indexed by ``n - 1``.
        bigram_probabilities: The two lowest orders, interpolated for all 65,536 byte pairs.
    """

    counts: DataFrame
    entries: int
    discounts: np.ndarray
    bigram_probabilities: np.ndarray

    @property
    def order(self) -> int:
        return len(self.discounts)


def train_ngram_model(training_docs: DataFrame, order: int = 5) -> NgramModel:
    """Train a model on the ``text`` column; empty input gives a uniform distribution over bytes."""
    if not 3 <= order <= 7:
        raise ValueError("order must be from 3 to 7")
    texts = training_docs.select(col("text").cast("binary")).dropna()
    partial_counts = texts.mapInArrow(
        partial(_count, order=order), "gram bigint, count bigint"
    )
    highest_order_counts = materialize(
        partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
    )

    suffix_exprs = ", ".join(f"{n}, gram % {256**n}L" for n in range(2, order + 1))
    continuation_counts = (
        highest_order_counts.selectExpr(
            f"stack({order - 1}, {suffix_exprs}) AS (n, gram)"
        )
        .distinct()
        .groupBy(expr("n - 1 AS n"), expr("gram % shiftleft(1L, 8 * (n - 1)) AS gram"))
        .count()
    )
    counts = materialize(
        continuation_counts.unionByName(
            highest_order_counts.withColumn("n", lit(order))
        )
    )
    drop_scratch_tables(highest_order_counts)

    count_of_counts = np.zeros((order, 6), np.int64)
    for n, count, num_ngrams in (
        counts.groupBy("n", expr("least(count, 5)")).count().collect()
    ):
        count_of_counts[n - 1, count] = num_ngrams
    discounts = np.array([_estimate_discounts(row) for row in count_of_counts])
    low_order_counts = counts.where("n <= 2").toArrow()
    bigram_probabilities = interpolate_probabilities(
        np.arange(256**2), 1 / 256, low_order_counts, discounts, (1, 2)
    )
    return NgramModel(
        counts, int(count_of_counts.sum()), discounts, bigram_probabilities
    )


def iter_ngrams(
    texts: Iterable[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the flattened n-grams and the per-text n-gram counts for each batch of texts.

    Each text has one n-gram per byte, plus one for the end-of-text marker.
    """
    for batch in _batch_texts(texts):
        lengths = np.array([len(text) + 1 for text in batch], np.int64)
        data = bytes(7) + b"".join(_START * (order - 1) + text + _END for text in batch)
        ngrams = np.ndarray(len(data) - 7, ">i8", data, strides=1) & (256**order - 1)
        segment_lengths = np.column_stack([np.full_like(lengths, order - 1), lengths])
        is_predicted = np.repeat(
            np.tile([False, True], len(batch)), segment_lengths.ravel()
        )
        yield ngrams[is_predicted], lengths


def count_ngrams(texts: Iterable[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in ascending order, with their counts."""
    ngrams = counts = np.zeros(0, np.int64)
    for partial_counts in batched(
        (np.unique_counts(batch) for batch, _ in iter_ngrams(texts, order)),
        _MERGE_FAN_IN,
    ):
        ngrams, counts = map(np.concatenate, zip((ngrams, counts), *partial_counts))
        sort_indices = np.argsort(ngrams, kind="stable")
        group_starts = np.flatnonzero(np.diff(ngrams[sort_indices], prepend=-1))
        ngrams = ngrams[sort_indices[group_starts]]
        counts = np.add.reduceat(counts[sort_indices], group_starts)
    return ngrams, counts


def interpolate_probabilities(
    ngrams: np.ndarray,
    probabilities: np.ndarray | float,
    counts: pa.Table,
    discounts: np.ndarray,
    orders: Sequence[int],
) -> np.ndarray:
    """Interpolate the ``probabilities`` of each n-gram's last byte through the ascending ``orders``.

    ``counts`` must contain every row of those orders that shares a context with any of ``ngrams``.
    """
    for n in orders:
        order_rows = counts.filter(counts["n"].to_numpy() == n)
        observed_ngrams = order_rows["gram"].to_numpy()
        observed_counts = order_rows["count"].to_numpy()
        ngram_discounts = discounts[n - 1, np.minimum(observed_counts, 3)]
        contexts, context_indices = np.unique(observed_ngrams >> 8, return_inverse=True)
        context_totals = np.bincount(context_indices, observed_counts)

        suffixes = ngrams & (256**n - 1)
        get_discounted_probability = make_lookup(
            observed_ngrams,
            (observed_counts - ngram_discounts) / context_totals[context_indices],
            0,
        )
        get_backoff_weight = make_lookup(
            contexts, np.bincount(context_indices, ngram_discounts) / context_totals, 1
        )
        probabilities = (
            get_discounted_probability(suffixes)
            + get_backoff_weight(suffixes >> 8) * probabilities
        )
    return probabilities


def make_lookup(
    ngrams: np.ndarray, values: np.ndarray, default: float
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a vectorized lookup from unique ``ngrams`` to ``values``; misses return ``default``."""

    def mix_keys(keys: np.ndarray) -> np.ndarray:
        # N-grams are too similar for the index's built-in hash, so apply a bijective mix first.
        return (keys.view(np.uint64) * GOLDEN_RATIO).byteswap()

    index, values = pd.Index(mix_keys(ngrams)), np.append(values.astype(float), default)
    return lambda keys: values[index.get_indexer(mix_keys(keys))]


def _batch_texts(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    batch, batch_bytes = [], 0
    for text in texts:
        if batch_bytes >= _MAX_BYTES_PER_BATCH:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(text)
        batch_bytes += len(text) + 1
    if batch:
        yield batch


def _count(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = (text.as_py() for text in batch["text"])
        yield pa.record_batch([*count_ngrams(texts, order)], ["gram", "count"])


def _estimate_discounts(count_of_counts: np.ndarray) -> Sequence[float]:
    """Estimate discounts from the count-of-counts, using defaults if the data is too sparse."""
    if not count_of_counts[1:5].all():
        return _FALLBACK_DISCOUNTS
    scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
    estimates = [
        k - (k + 1) * scale * count_of_counts[k + 1] / count_of_counts[k]
        for k in (1, 2, 3)
    ]
    return (0.0, *estimates) if min(estimates) > 0 else _FALLBACK_DISCOUNTS

"""Detect toxic passages with a maximum-scoring segment search over token log-odds.

Each token is scored by its log-odds of appearing in toxic versus clean text, under a Dirichlet
prior. Tokens without significant evidence share a pooled score slightly below zero. A linear scan
finds all maximal segments, an extreme-value distribution fitted on clean texts assigns each a
length-adjusted p-value, and logistic calibration turns the combined evidence into a probability.
The distribution and the calibration are both fitted on out-of-fold scores.

Tokens are lowercased runs of letters and digits. Scores depend only on the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import log
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, expr, when, xxhash64

from tillmark.functions.columns import ColumnOrName
from tillmark.llm.batches import iter_text_chunks, make_text_udf
from tillmark.llm.hashing import (
    GOLDEN_RATIO,
    hash_spans,
    salt_hashes,
    mix64,
    find_true_runs,
)
from tillmark.llm.segments import ExtremeValueLaw, Segment, find_maximal_segments
from tillmark.sources.scratch import drop_scratch_tables, materialize

_NUM_FOLDS = 5
_SHINGLE_TOKENS = 5
# Dirichlet prior per token: a fixed pseudo-count plus a fraction of its document frequency.
_PRIOR_TEXTS, _PRIOR_SHARE = 1.0, 0.001
# Minimum G statistic (p = 0.001) and log-odds for a token to get its own, unpooled score.
_MIN_G_STATISTIC, _MIN_LOG_ODDS = 10.83, 1.5
_MAX_POOLED_SCORE = -0.005
# Evidence is dampened above this value, so one mislabelled outlier cannot distort the calibration.
_SIGNIFICANT_SURPRISAL = 10.0
_RESULT_SCHEMA = """score double, predicted int,
    passages array<struct<start: int, end: int, log_odds: double, p_value: double>>"""

# Maps each letter or digit in the Basic Multilingual Plane to lowercase, and everything else to 0.
_CHAR_NORMALIZATION_TABLE = np.array(
    [ord(c.lower()[0]) * c.isalnum() for c in map(chr, range(2**16))], np.uint16
)


class _TokenBatch(NamedTuple):
    """The concatenated tokens of a batch of texts; text ``i`` starts at offset ``firsts[i]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    firsts: np.ndarray


class TokenScores(NamedTuple):
    """Log-odds per token hash, plus a final entry for out-of-vocabulary tokens."""

    hashes: np.ndarray
    log_odds: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """The model returned by :func:`fit_toxicity`. Its size is bounded by ``max_vocabulary``."""

    tokens: TokenScores
    law: ExtremeValueLaw
    significance: float
    slope: float = 0.0
    intercept: float = 0.0

    def judge(self, text: ColumnOrName) -> Column:
        """Score ``text`` and return a struct with the fields described in :func:`score_toxicity`."""
        return make_text_udf(self._judge_texts, _RESULT_SCHEMA)(text)

    def evidence(self, p_values: np.ndarray) -> float:
        """Combine a text's significant p-values into one score, falling back to the smallest."""
        is_included = p_values <= max(self.significance, p_values.min(initial=1))
        surprisal = -np.log(p_values[is_included]).sum()
        return float(
            _SIGNIFICANT_SURPRISAL * np.arcsinh(surprisal / _SIGNIFICANT_SURPRISAL)
        )

    def _judge_texts(self, texts: pa.Array) -> list[tuple]:
        tokens = _tokenize(texts)
        results = []
        for length, segments in zip(
            np.diff(tokens.firsts), _find_maximal_segments(tokens, self.tokens)
        ):
            p_values = self.law.p_values(
                np.array([segment.score for segment in segments]), length
            )
            score = float(
                _sigmoid(self.intercept + self.slope * self.evidence(p_values))
            )
            passages = [
                (
                    tokens.starts[segment.first],
                    tokens.ends[segment.last],
                    segment.score,
                    p_value,
                )
                for segment, p_value in zip(segments, p_values)
                if p_value <= self.significance
            ]
            results.append((score, int(score >= 0.5), passages))
        return results


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labelled: int = 50_000,
    max_vocabulary: int = 20_000,
    significance: float = 0.01,
) -> ToxicityModel:
    """Fit a model on the ``docs`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Other labels and null texts are ignored. Exact duplicates and most near-duplicates count once.
    If there are no toxic examples, every text gets the same score, which is below 0.5.

    Args:
        max_labelled: Maximum number of labelled rows to use, sampled by a hash of their id.
        max_vocabulary: Maximum number of tokens with their own log-odds, most significant first.
        significance: Maximum p-value of a reported passage.
    """
    valid_labels = labels.where("toxic IN (0, 1)").selectExpr(
        "doc_id", "toxic = 1 AS toxic"
    )
    sampled_labels = broadcast(
        valid_labels.orderBy(xxhash64("doc_id"), "toxic").limit(max_labelled)
    )
    signature = make_text_udf(_compute_minhashes, "bigint")("text").alias("signature")
    examples = materialize(
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .where("text IS NOT NULL")
        .select("text", "toxic", signature)
        .groupBy("signature", "toxic")
        .agg(F.min("text").alias("text"))
        .selectExpr("text", "toxic", f"pmod(xxhash64(signature), {_NUM_FOLDS}) AS fold")
    )
    *out_of_fold_scores, final_scores = _fit_token_scores(examples, max_vocabulary)
    score_held_out = partial(_score_held_out_folds, without_fold=out_of_fold_scores)
    held_out = examples.mapInArrow(
        score_held_out, "toxic boolean, length bigint, scores array<double>"
    )
    held_out = held_out.toArrow().to_pandas()
    drop_scratch_tables(examples)

    clean = held_out[~held_out["toxic"]]
    null_distribution = ExtremeValueLaw.fit(
        np.concatenate([[], *clean["scores"]]), clean["length"].sum()
    )
    model = ToxicityModel(final_scores, null_distribution, significance)
    evidence = map(
        model.evidence,
        map(null_distribution.p_values, held_out["scores"], held_out["length"]),
    )
    intercept, slope = _fit_logistic(
        np.fromiter(evidence, float), held_out["toxic"].to_numpy()
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` and ``passages`` for every row.

    ``score`` is the probability that the text is toxic, and ``predicted`` is 1 if ``score >= 0.5``.
    Each significant passage has ``start`` and ``end`` code point offsets, ``log_odds`` and
    ``p_value``. Texts are never truncated; a null or empty text scores the same as any text with
    no evidence. Duplicate rows are preserved, and empty input returns no rows.
    """
    return docs.select("doc_id", model.judge("text").alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` predicts to be toxic."""
    return docs.where(model.judge("text")["predicted"] == 0)


def _tokenize(texts: pa.Array) -> _TokenBatch:
    strings = texts.to_pylist()
    text_starts = np.cumsum([0, *(len(text) + 1 for text in strings)])
    code_points = np.frombuffer(" ".join(strings).encode("utf-32-le"), np.uint32)
    normalized = _CHAR_NORMALIZATION_TABLE.take(code_points, mode="clip")
    starts, ends = find_true_runs(normalized > 0)
    offsets = np.searchsorted(starts, text_starts)
    text_indices = np.repeat(np.arange(len(strings)), np.diff(offsets))
    hashes = hash_spans(normalized.tobytes(), 2 * starts, 2 * ends)
    return _TokenBatch(
        hashes,
        starts - text_starts[text_indices],
        ends - text_starts[text_indices],
        text_indices,
        offsets,
    )


def _find_maximal_segments(
    tokens: _TokenBatch, scores: TokenScores
) -> Iterator[list[Segment]]:
    """Yield the maximal segments of each text."""
    log_odds = scores.log_odds[
        pd.Index(scores.hashes).get_indexer(tokens.hashes.view(np.int64))
    ]
    for offset, text_scores in zip(
        tokens.firsts, np.split(log_odds, tokens.firsts[1:-1])
    ):
        positive_indices = np.flatnonzero(text_scores > 0)
        prefix_sums = text_scores.cumsum()[positive_indices]
        positions = (offset + positive_indices).tolist()
        seed_segments = map(
            Segment,
            positions,
            positions,
            (prefix_sums - text_scores[positive_indices]).tolist(),
            prefix_sums.tolist(),
        )
        yield find_maximal_segments(list(seed_segments))


def _compute_minhashes(texts: pa.Array) -> list[int]:
    """Return each text's minimum shingle hash, which near-duplicates are likely to share."""
    tokens = _tokenize(texts)
    weights = GOLDEN_RATIO ** np.arange(_SHINGLE_TOKENS, dtype=np.uint64)
    return [
        (
            mix64(np.convolve(token_hashes, weights, "valid")).view(np.int64).min()
            if len(token_hashes)
            else 0
        )
        for token_hashes in np.split(tokens.hashes, tokens.firsts[1:-1])
    ]


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the texts containing each token, so that one repetitive text cannot inflate a count."""
    for batch in batches:
        for fold in range(_NUM_FOLDS):
            for toxic in (False, True):
                mask = (batch["fold"].to_numpy() == fold) & (
                    np.array(batch["toxic"]) == toxic
                )
                deduplicated_hashes = [
                    tokens.hashes[
                        ~pd.Index(
                            salt_hashes(tokens.hashes, tokens.owners)
                        ).duplicated()
                    ]
                    for tokens in map(
                        _tokenize, iter_text_chunks(batch["text"].filter(mask))
                    )
                ]
                hashes, counts = np.unique_counts(
                    np.concatenate(deduplicated_hashes).view(np.int64)
                )
                columns = [
                    hashes,
                    np.full(len(hashes), fold),
                    counts * toxic,
                    counts * (not toxic),
                ]
                yield pa.record_batch(columns, ["token", "fold", "toxic", "clean"])


def _fit_token_scores(examples: DataFrame, max_vocabulary: int) -> list[TokenScores]:
    """Return token scores fitted with each fold held out, followed by those fitted on all folds."""
    schema = "token bigint, fold bigint, toxic bigint, clean bigint"
    splits = range(_NUM_FOLDS + 1)
    sums = (
        expr(f"sum(if(fold = {held_out_fold}, 0, {label})) AS {label}_{held_out_fold}")
        for held_out_fold in splits
        for label in ("toxic", "clean")
    )
    counts = materialize(
        examples.mapInArrow(_count_document_frequencies, schema)
        .groupBy("token")
        .agg(*sums)
    )
    totals = counts.selectExpr(
        [f"nvl(sum({c}), 0) + 1 AS {c}" for c in counts.columns[1:]]
    ).first()

    def compute_token_stats(split: int) -> tuple[Column, Column]:
        count_cols = f"toxic_{split}", f"clean_{split}"
        return _log_odds(
            *map(col, count_cols),
            totals[count_cols[0]] / sum(totals[c] for c in count_cols),
        )

    log_odds, g_statistics = zip(*map(compute_token_stats, splits))
    vocabulary = (
        counts.withColumns({f"log_odds_{split}": log_odds[split] for split in splits})
        .where(coalesce(*log_odds).isNotNull())
        .orderBy(desc(g_statistics[-1]), "token")
        .limit(max_vocabulary)
        .toArrow()
        .to_pandas()
    )
    drop_scratch_tables(counts)

    def build_token_scores(split: int) -> TokenScores:
        split_vocab = vocabulary.dropna(subset=f"log_odds_{split}")
        count_cols = f"toxic_{split}", f"clean_{split}"
        toxic_oov_rate, clean_oov_rate = (
            1 - split_vocab[c].sum() / totals[c] for c in count_cols
        )
        pooled_score = min(log(toxic_oov_rate / clean_oov_rate), _MAX_POOLED_SCORE)
        return TokenScores(
            split_vocab["token"].to_numpy(),
            np.append(split_vocab[f"log_odds_{split}"], pooled_score),
        )

    return list(map(build_token_scores, splits))


def _log_odds(
    toxic_count: Column, clean_count: Column, toxic_rate: float
) -> tuple[Column, Column]:
    """Return a token's posterior log-odds (null unless significantly toxic) and its G statistic."""
    total_count = toxic_count + clean_count
    prior = _PRIOR_TEXTS + _PRIOR_SHARE * total_count
    log_odds = F.log(
        (toxic_count / toxic_rate + prior) / (clean_count / (1 - toxic_rate) + prior)
    )
    g_statistic = 2 * sum(
        when(count > 0, count * F.log(count / total_count / rate)).otherwise(0)
        for count, rate in ((toxic_count, toxic_rate), (clean_count, 1 - toxic_rate))
    )
    is_significant = (g_statistic >= _MIN_G_STATISTIC) & (log_odds >= _MIN_LOG_ODDS)
    return when(is_significant, log_odds), g_statistic


def _score_held_out_folds(
    batches: Iterator[pa.RecordBatch], without_fold: list[TokenScores]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for fold in batch["fold"].unique().to_pylist():
            fold_batch = batch.filter(batch["fold"].to_numpy() == fold)
            lengths, scores = [], []
            for tokens in map(_tokenize, iter_text_chunks(fold_batch["text"])):
                lengths.extend(np.diff(tokens.firsts))
                for segments in _find_maximal_segments(tokens, without_fold[fold]):
                    scores.append([segment.score for segment in segments])
            scores = pa.array(scores, pa.list_(pa.float64()))
            yield pa.record_batch(
                {"toxic": fold_batch["toxic"], "length": lengths, "scores": scores}
            )


def _fit_logistic(evidence: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit the intercept and slope by Newton's method, weakly regularized toward predicting clean."""
    features = np.column_stack([np.ones(len(evidence)), evidence])
    weights = prior = np.array([-1.0, 0.0])
    l2_penalty = 0.1
    for _ in range(30):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (is_toxic - probs) - l2_penalty * (weights - prior)
        hessian = (features.T * probs * (1 - probs)) @ features + l2_penalty * np.eye(2)
        weights = weights + np.linalg.solve(hessian, gradient)
    return float(weights[0]), float(weights[1])


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))

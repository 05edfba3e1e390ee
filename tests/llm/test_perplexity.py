"""Tests for sharded perplexity scoring against an in-memory reference Kneser-Ney model."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
    table,
)
from tillmark.llm.kneser_ney import interpolate_probabilities, train_ngram_model
from tillmark.llm.perplexity import evaluate_perplexity, score_perplexity

NGRAM_ORDER = 4
SCHEMA = "doc_id bigint, text string, lang string"
NOISE_TEXT = "".join(random.Random(0).choices("abcdefghijklmnop", k=1_500))
TRAINING_TEXTS = [*(generate_text(n, 60) for n in range(30)), NOISE_TEXT, "", None]


def reference_ngrams(text: str) -> list[tuple]:
    symbols = ["start"] * (NGRAM_ORDER - 1) + list(text.encode()) + ["end"]
    return [
        tuple(symbols[i : i + NGRAM_ORDER])
        for i in range(len(symbols) - NGRAM_ORDER + 1)
    ]


class ReferenceKneserNeyModel:
    def __init__(self, texts: list[str]):
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in reference_ngrams(text))
        for order in range(NGRAM_ORDER, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            self.discounts[order] = [0, 0.5, 1, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [
                    1 - 2 * y * n[2] / n[1],
                    2 - 3 * y * n[3] / n[2],
                    3 - 4 * y * n[4] / n[3],
                ]
                self.discounts[order] = (
                    [0, *estimates] if min(estimates) > 0 else [0, 0.5, 1, 1.5]
                )
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / 256
        backoff_prob = self.probability(ngram[1:])
        counts = self.followers.get(ngram[:-1])
        if not counts:
            return backoff_prob
        discounts = {
            symbol: self.discounts[len(ngram)][min(count, 3)]
            for symbol, count in counts.items()
        }
        return (
            counts[ngram[-1]]
            - discounts.get(ngram[-1], 0)
            + sum(discounts.values()) * backoff_prob
        ) / counts.total()

    def perplexity(self, text: str | None) -> float | None:
        if not text:
            return None
        ngram_counts = Counter(reference_ngrams(text))
        log_loss = sum(
            -count * math.log(self.probability(ngram))
            for ngram, count in ngram_counts.items()
        )
        return math.exp(log_loss / ngram_counts.total())


@pytest.fixture(scope="module")
def model(spark):
    return train_ngram_model(documents(spark, TRAINING_TEXTS), NGRAM_ORDER)


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 2_000, "shard_entries": 400}])
def test_perplexity_matches_reference_for_any_block_and_shard_size(spark, model, sizes):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, n) for n in range(100, 160)),
        NOISE_TEXT[::-1],
        generate_text(7, 40_000),
    ]
    docs_df = table(spark, [(n, text, None) for n, text in enumerate(texts)], SCHEMA)
    reference = ReferenceKneserNeyModel(
        [text for text in TRAINING_TEXTS if text is not None]
    )

    rows = collect_sorted_by_id(score_perplexity(docs_df, model, **sizes))

    assert model.discounts[-1, 1] != 0.5
    assert [row.perplexity for row in rows] == pytest.approx(
        list(map(reference.perplexity, texts))
    )


@pytest.mark.parametrize("context", [b"ren", b"zen", b"zzz", b"\xfe\xfe\xfe"])
def test_conditional_probabilities_sum_to_one(model, context):
    ngrams = int.from_bytes(context) * 256 + np.arange(256)
    probs = interpolate_probabilities(
        ngrams, 1 / 256, model.counts.toArrow(), model.discounts, (1, 2, 3, 4)
    )
    assert probs.min() > 0 and probs.sum() == pytest.approx(1)


@pytest.mark.usefixtures("at_scale")
def test_threshold_is_per_language_and_unaffected_by_duplicates(spark, model):
    # Deliberately corrupted for this test.
    corrupted_text = generate_text(0, 30).replace(" ", "### ")
    rows = [(generate_text(n, 40), "plain", True) for n in range(50, 60)] + [
        (corrupted_text, "plain", False)
    ] * 30
    rows += [(generate_text(n, 40).title(), None, True) for n in range(10)] + [
        (corrupted_text.upper(), None, False)
    ]
    rows += [
        (corrupted_text, "alone", True),
        ("", "plain", False),
        (None, "nothing", False),
    ]
    docs_df = table(
        spark, [(n, text, lang) for n, (text, lang, _) in enumerate(rows)], SCHEMA
    )

    results = collect_sorted_by_id(
        evaluate_perplexity(docs_df, model, keep_quantile=0.9)
    )

    assert [row.kept for row in results] == [kept for *_, kept in rows]

"""Tests for maximal segment search and for toxicity model accuracy on held-out texts.

All insults and surrounding texts in this file are synthetic test data.
"""

import random
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
    table,
)
from tillmark.llm.segments import ExtremeValueLaw, Segment, find_maximal_segments
from tillmark.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

TOXIC_WORDS = ("Zorblat", "snivvel", "grökk", "dumquat")
LABELS_SCHEMA = "doc_id bigint, toxic int"


def find_segments_from_scores(scores) -> list[Segment]:
    running_totals = enumerate(zip(scores, accumulate(scores)))
    return find_maximal_segments(
        [Segment(i, i, t - s, t) for i, (s, t) in running_totals if s > 0]
    )


def reference_maximal_segments(
    scores: list[int], start: int, end: int
) -> list[tuple[int, int]]:
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [
        (a, b)
        for a, b in combinations(range(start, end + 1), 2)
        if sum(scores[a:b]) > 0
    ]
    if not spans:
        return []
    a, b = max(spans, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]))
    return [
        *reference_maximal_segments(scores, start, a),
        (a, b - 1),
        *reference_maximal_segments(scores, b, end),
    ]


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_linear_scan_finds_all_maximal_segments(scores):
    actual = [
        (segment.first, segment.last) for segment in find_segments_from_scores(scores)
    ]
    assert actual == reference_maximal_segments(scores, 0, len(scores))


def test_p_values_of_random_segments_are_calibrated_across_lengths():
    rng = np.random.default_rng(0)

    def sample_segment_scores(length: int) -> np.ndarray:
        steps = np.where(rng.random(length) < 0.02, rng.exponential(2, length), -1.0)
        return np.array(
            [segment.score for segment in find_segments_from_scores(steps.tolist())]
        )

    distribution = ExtremeValueLaw.fit(sample_segment_scores(300_000), 300_000)

    for length in (200, 2_000):
        min_p_values = [
            distribution.p_values(sample_segment_scores(length), length).min(initial=1)
            for _ in range(500)
        ]
        assert np.mean(np.array(min_p_values) < 0.1) == pytest.approx(0.1, abs=0.04)


def generate_toxic_text(seed: int) -> str:
    return f", {generate_text(seed, 3)} ".join(
        random.Random(seed).choices(TOXIC_WORDS, k=4)
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(n, 80)} {generate_toxic_text(n) * (n % 5 == 0)} {generate_text(-n, 40)}"
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (n, 1) for n in range(400, 600)
    ]
    duplicate_texts = [
        f"harmless {generate_toxic_text(0)} {generate_text(7, 300)}"
    ] * 200
    docs_df = documents(spark, [*texts, *duplicate_texts, None, "unlabelled"])
    return fit_toxicity(
        docs_df, table(spark, [*labels, (600, 1), (601, None), (999, 1)], LABELS_SCHEMA)
    )


def test_classifies_held_out_texts_correctly(spark, model):
    toxic_texts = [
        f"{generate_text(n, 10 * (n % 90))} {generate_toxic_text(n).upper()}!"
        for n in range(1_000, 1_050)
    ]
    clean_texts = [
        *(f"harmless {generate_text(n, 200)}" for n in range(2_000, 2_050)),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, toxic_texts + clean_texts)

    rows = collect_sorted_by_id(score_toxicity(docs_df, model))

    assert [row.predicted for row in rows] == [1] * len(toxic_texts) + [0] * len(
        clean_texts
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert [
        row.text for row in collect_sorted_by_id(drop_toxic(docs_df, model))
    ] == clean_texts


def test_locates_all_toxic_passages_in_long_text(spark, model):
    text = f"😀 {generate_text(1, 60_000)} {generate_toxic_text(1)}. {generate_text(2, 60_000)} “{generate_toxic_text(2)}”"

    [row] = score_toxicity(documents(spark, [text]), model).collect()

    assert row.predicted == 1
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        generate_toxic_text(1),
        generate_toxic_text(2),
    ]


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0)]], ids=["no labels", "only clean ones"]
)
def test_predicts_non_toxic_when_trained_without_positive_labels(spark, labels):
    docs_df = documents(spark, [generate_text(0, 20), generate_toxic_text(0), None])
    scores_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA))
    )
    assert [row.predicted for row in scores_df.collect()] == [0, 0, 0]

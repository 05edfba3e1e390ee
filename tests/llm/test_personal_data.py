"""Tests for PII detection and redaction with patterns and a semi-Markov CRF tagger.

All names, addresses and numbers in this file are synthetic test data.
"""

import random
import re
from itertools import pairwise

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
)
from tillmark.llm import semi_markov
from tillmark.llm.personal_data import (
    find_personal_data,
    fit_tagger,
    redact_personal_data,
)
from tillmark.llm.personal_examples import build_weakly_labelled_examples
from tillmark.llm.personal_patterns import find_pattern_spans
from tillmark.llm.semi_markov import Entity, SemiMarkovModel


def reference_spans(text: str) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match: str) -> bool:
        luhn_terms = [
            sum(divmod(d * (1 + n % 2), 10))
            for n, d in enumerate(extract_digits(match)[::-1])
        ]
        return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0

    rules_by_kind = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules_by_kind.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_pattern_spans_match_reference_regex_scan():
    rng = random.Random(0)
    fragments = [*"..@@+ -(_é\n٣", "a", "b.c", "0", "1.", "255", "256.", "007.", "4111"]
    fragments += ["1111 ", "+49"]
    found_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        assert sorted(find_pattern_spans(text)) == sorted(reference_spans(text)), text
        found_kinds.update(span.kind for span in find_pattern_spans(text))
    assert len(found_kinds) == 4


def test_pattern_scan_handles_long_runs_in_linear_time():
    assert (
        find_pattern_spans("a" * 10**6 + " " + "1" * 10**6 + ".2.3.4 +" + "1 " * 10**5)
        == []
    )


def test_decoding_and_gradients_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lattice = [
        {
            first: [f"{first}-{last}", "any"]
            for first in range(last + 1)
            if (first + 2 * last) % 4
        }
        for last in range(5)
    ]
    feature_names = sorted(
        {
            name
            for candidates in lattice
            for names in candidates.values()
            for name in names
        }
    )
    feature_ids = {name: index for index, name in enumerate(feature_names, start=1)}
    weights = rng.normal(0.7, size=(len(feature_names) + 1, 2))
    model = SemiMarkovModel(feature_ids, weights, rng.normal(size=(3, 3)))

    def enumerate_segmentations(end: int) -> list[list[Entity]]:
        if end == 0:
            return [[]]
        last_segments = [
            Entity(first, end, label) for first in lattice[end - 1] for label in (1, 2)
        ]
        last_segments.append(Entity(end - 1, end, 0))
        return [
            [*prefix, last]
            for last in last_segments
            for prefix in enumerate_segmentations(last.first)
        ]

    def count_features(segmentation: list[Entity]) -> np.ndarray:
        features = np.zeros_like(model.weights)
        transitions = np.zeros((3, 3))
        for first, end, label in filter(lambda segment: segment.label, segmentation):
            features[
                [feature_ids[name] for name in lattice[end - 1][first]], label - 1
            ] += 1
        for transition in pairwise(
            [0, *(segment.label for segment in segmentation), 0]
        ):
            transitions[transition] += 1
        return np.append(features[1:], transitions)

    segmentations = enumerate_segmentations(len(lattice))
    feature_counts = np.array(
        [count_features(segmentation) for segmentation in segmentations]
    )
    potentials = np.exp(
        feature_counts @ np.append(model.weights[1:], model.transitions)
    )
    best_entities = [
        segment for segment in segmentations[potentials.argmax()] if segment.label
    ]
    _, *gradients = semi_markov._compute_gradient(
        model, list(map(model._step, lattice)), best_entities
    )

    assert best_entities and model.decode(lattice) == best_entities
    assert np.append(*gradients) == pytest.approx(
        potentials @ feature_counts / potentials.sum()
        - feature_counts[potentials.argmax()]
    )


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(
        build_weakly_labelled_examples(
            documents(spark, [generate_text(n, 40) for n in range(50)])
        )
    )


def test_tagger_finds_pii_missed_by_patterns_and_ignores_other_numbers(spark, tagger):
    cases = [
        ("Please write to ", "jo.quill [at] mailbox [dot] test", " soon.", "email"),
        ("You can ring her on ", "(555) 010-4477", " after six", "phone"),
        ("The typo was in card ", "4111 1111 1111 1112", ", sadly.", "card"),
        ("His SSN is ", "900-12-3456", ".", "national_id"),
        ("We met Dr. ", "Ada Quillfeather", " at noon.", "name"),
        ("Send it to ", "12 Harbour Street", " by Friday", "address"),
        ("It came from ", "2001:0db8:85a:0000:0000:8a:0370:7334", " twice", "ip"),
    ]
    non_pii_texts = [
        "Licensed under version 2.0.",
        "In 1999 it cost 12.50, or 3 for 30.",
        "at 10:45",
    ]
    non_pii_texts += [
        "Released on 2021-03-04 (page 17).",
        "1,250,000 people",
        "See Table 3 and H2O.",
    ]
    texts = ["".join(case[:3]) for case in cases] + non_pii_texts + EDGE_CASE_TEXTS

    rows = collect_sorted_by_id(find_personal_data(documents(spark, texts), tagger))

    expected = [
        [(kind, len(prefix), len(prefix + value), False)]
        for prefix, value, _, kind in cases
    ]
    assert [row.spans for row in rows] == expected + [[]] * (len(texts) - len(cases))


def test_keeps_pattern_spans_and_redacts_all_pii_at_end_of_long_text(spark, tagger):
    suffix_template = " 😀 {} or {} and call {} now"
    text = generate_text(0, 100_000) + suffix_template.format(
        "10.0.0.1", "jo@mail.test", "555-010-4477"
    )
    docs_df = documents(spark, [text, None])

    spans = collect_sorted_by_id(find_personal_data(docs_df, tagger))[0].spans
    redacted = [
        row.text
        for row in collect_sorted_by_id(redact_personal_data(docs_df, tagger, "#"))
    ]

    assert [span.kind for span in spans] == ["email", "ip", "phone"]
    assert [span.by_pattern for span in spans] == [True, True, False]
    assert redacted == [
        generate_text(0, 100_000) + suffix_template.format(*"###"),
        None,
    ]

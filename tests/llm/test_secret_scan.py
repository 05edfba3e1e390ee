"""Tests for secret detection and redaction with patterns and statistical randomness tests.

All passwords, keys and tokens in this file are synthetic test data.
"""

import math
import random
import re
from collections import Counter
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.comparing import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
)
from tillmark.llm import randomness
from tillmark.llm.secret_scan import (
    SECRET_KINDS,
    find_secrets,
    redact_secrets,
    calibrate_score_thresholds,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""


def reference_spans(text: str) -> list[tuple]:
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))


def random_token(rng: random.Random, encoding: str, length: int) -> str:
    return "".join(rng.choices(randomness.ALPHABETS[encoding], k=length))


def test_pattern_spans_match_reference_regex_scan(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "Api_Key",
        "PASSWD",
        "ſecret",
        " = ",
        ":",
        "=",
        '"',
        " ",
        "\n",
        "😀é",
        "AKIA",
    ]
    fragments += ["ABCD1234", "0123456789ab", "abcde", "token: ", "secret='"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "AKIA" + "Z" * 15,
        "AKIA" + "Z" * 16,
        "f" * 23,
        "f" * 24,
    ]
    texts.append("é token=abcdef " * 20_000)

    result_df = find_secrets(documents(spark, texts))

    assert not re.search("Python|Pandas|InArrow", get_physical_plan(result_df))
    for row, text in zip(collect_sorted_by_id(result_df), texts, strict=True):
        assert [span for span in row.spans if span.kind != "random"] == reference_spans(
            text or ""
        )
        assert row.spans == sorted(
            row.spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind))
        )


def test_p_values_match_reference_and_are_uniform_for_random_tokens(spark):
    rng = random.Random(1)
    tokens = [random_token(rng, "hex", 64) for _ in range(600)]
    tokens += ["0123456789abcdef" * 4, "0f1e2d3c4b5a6978" * 4, "7788" * 16]
    p_values_col = randomness.p_values(
        col("text"), randomness.infer_encoding(col("text"))
    )

    rows = collect_sorted_by_id(documents(spark, tokens).select("doc_id", p_values_col))

    actual = np.array([row[1] for row in rows])
    for token, p_values in zip(tokens[:50], actual):
        values = (np.array([int(digit, 16) for digit in token]) - 7.5) / math.sqrt(
            255 / 12
        )
        chi_squared = sum(
            (Counter(token)[digit] - 4) ** 2 / 4 for digit in "0123456789abcdef"
        )
        runs = 1 + np.count_nonzero(np.diff(values > 0))
        z_scores = [
            ((chi_squared / 15) ** (1 / 3) - 1 + 2 / 135) / math.sqrt(2 / 135),
            abs(runs - 32.5) / math.sqrt(63 / 4),
            abs(values[1:] @ values[:-1]) / math.sqrt(63),
        ]
        expected = [
            tails * NormalDist().cdf(-z) for tails, z in zip((1, 2, 2), z_scores)
        ]
        assert p_values == pytest.approx(expected, rel=0.02)
    assert (actual[:600] < 0.2).mean(0) == pytest.approx([0.2] * 3, abs=0.08)
    assert actual[-3, 2] < 1e-4 and actual[-2, 1] < 1e-4 and actual[-1, 0] < 1e-4


def test_detects_random_keys_among_identifiers_with_bounded_false_discovery_rate(spark):
    rng = random.Random(2)
    keys = [
        random_token(rng, encoding, 40)
        for encoding in randomness.ALPHABETS
        for _ in range(20)
    ]
    identifiers = [
        generate_text(n, rng.randrange(4, 12)).title().replace(" ", "")
        for n in range(1_500)
    ]
    identifiers = [name.replace("é", "") for name in identifiers]
    texts = [
        f"{generate_text(n, 30).title()} {w} {generate_text(-n, 30)}"
        for n, w in enumerate(keys + identifiers)
    ]
    docs_df = documents(spark, texts)

    detected = {
        texts[row.doc_id][span.start : span.end]
        for row in find_secrets(docs_df).collect()
        for span in row.spans
        if span.kind == "random"
    }

    assert len(detected & set(keys)) > 0.85 * len(keys)
    assert len(detected - set(keys)) < 0.1 * len(detected)
    assert sum(calibrate_score_thresholds(docs_df, 0.01)) < sum(
        calibrate_score_thresholds(docs_df, 0.9)
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    secret = "ab" * 15
    texts = [
        f'😀 token="{secret}" é {secret}',
        f"{secret} x",
        secret,
        "no secret here",
        "",
        None,
    ]

    redacted = [
        row.text
        for row in collect_sorted_by_id(
            redact_secrets(documents(spark, texts), 0.05, "#")
        )
    ]

    assert redacted == ['😀 #" é #', "# x", "#", *texts[3:]]

"""Tests for repetition metrics against a reference implementation that compares words directly."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
    split_words,
)
from tillmark.llm.repetition import judge_repetition


def reference_metrics(text: str | None) -> dict:
    words = split_words(text)
    word_chars = sum(map(len, words))
    line_counts = Counter(
        line for line in (text or "").split("\n") if split_words(line)
    )
    duplicate_lines = list((line_counts - Counter(set(line_counts))).elements())
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_share": len(duplicate_lines) / max(line_counts.total(), 1),
        "dup_line_chars": sum(
            len("".join(split_words(line))) for line in duplicate_lines
        )
        / max(word_chars, 1),
    }
    for n in range(2, 11):
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts, first_index = Counter(ngrams), {
            ngram: i for i, ngram in reversed(list(enumerate(ngrams)))
        }
        if n <= 4:
            top_chars = max(
                (c * len("".join(g)) for g, c in counts.items() if c > 1), default=0
            )
            metrics[f"top_{n}gram_chars"] = min(top_chars / max(word_chars, 1), 1)
        else:
            covered = {
                i + k
                for i, g in enumerate(ngrams)
                if first_index[g] < i
                for k in range(n)
            }
            metrics[f"dup_{n}gram_chars"] = sum(len(words[i]) for i in covered) / max(
                word_chars, 1
            )
        if n == 8:
            covered = {
                i + k for i, g in enumerate(ngrams) if counts[g] > 1 for k in range(n)
            }
            metrics["n_repeat_words"] = len(covered)
    return metrics


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "é😀 ",
        "<b>\t",
        "\n",
        "\r\n",
        " ",
        "a_word_of_many_bytes ",
        generate_text(0, 9),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(1, 60_000) + " end " * 20,
        *[generate_text(2, 30)] * 3,
    ]

    rows = collect_sorted_by_id(judge_repetition(documents(spark, texts)))

    for row, text in zip(rows, texts, strict=True):
        expected = reference_metrics(text)
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_filter_flags_at_threshold_boundaries(spark):
    def make_unique_words(start: int, count: int) -> str:
        return " ".join(f"w{number}" for number in range(start, start + count))

    def make_text_with_repeat(phrase_length: int) -> str:
        phrase = make_unique_words(500, phrase_length)
        return f"{phrase} {make_unique_words(100, 100 - 2 * phrase_length)} {phrase}"

    texts = [
        make_unique_words(100, 19),
        make_unique_words(100, 20),
        *map(make_text_with_repeat, (10, 11, 15, 16)),
        None,
    ]
    rows = collect_sorted_by_id(judge_repetition(documents(spark, texts)))

    assert [row.base_failed for row in rows] == [
        True,
        False,
        False,
        False,
        False,
        True,
        True,
    ]
    assert [row.kept for row in rows] == [False, True, True, False, False, False, False]

"""Quality filters based on the fraction of a text covered by duplicate word n-grams and lines.

Each text is processed independently, in one pass and without a shuffle. N-grams are compared by
64-bit rolling hashes. An n-gram can only repeat if its first n - 1 words do, so hashes are extended
only at the few positions that are still repeated.
"""

from collections.abc import Iterator, Mapping
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillmark.llm.batches import make_text_udf
from tillmark.llm.hashing import GOLDEN_RATIO, hash_spans, salt_hashes, find_true_runs

# Maximum allowed value of each metric, from Rae et al. (2021), table A1.
COVERAGE_LIMITS = {
    "dup_line_share": 0.30,
    "dup_line_chars": 0.20,
    "top_2gram_chars": 0.20,
    "top_3gram_chars": 0.18,
    "top_4gram_chars": 0.16,
    "dup_5gram_chars": 0.15,
    "dup_6gram_chars": 0.14,
    "dup_7gram_chars": 0.13,
    "dup_8gram_chars": 0.12,
    "dup_9gram_chars": 0.11,
    "dup_10gram_chars": 0.10,
}
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_LONGEST_TOP_GRAM = 4
_WINDOW_WORDS = 8
_LONGEST_GRAM = 10
_IS_SYMBOL = bytes(byte in b"#*$%&|<>" for byte in range(256))
_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))


def judge_repetition(
    docs: DataFrame,
    limits: Mapping[str, float] = COVERAGE_LIMITS,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Return ``doc_id``, counts, ``base_failed``, ``kept`` and the coverage metrics per row.

    Words are split on ASCII whitespace, and characters are code points inside words. The counts are
    ``n_words``, ``word_chars``, ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (non-blank
    lines that duplicate an earlier line) and ``n_repeat_words`` (words in 8-word windows that occur
    at least twice). ``base_failed`` flags too few words or too many repeated words. A text is
    ``kept`` if it passes that check and no metric exceeds its entry in ``limits``:

    * ``dup_line_share``, ``dup_line_chars``: the fraction of lines that are duplicates, and the
      fraction of characters in those lines.
    * ``top_<n>gram_chars``: the maximum count times length of any repeated n-gram, as a fraction of
      the characters, capped at 1.
    * ``dup_<n>gram_chars``: the fraction of characters in n-grams that duplicate an earlier one.

    A null or blank text scores 0 on every metric and fails. Texts are never truncated, duplicate
    rows are preserved, and empty input returns no rows.
    """
    fields = [f"{name} bigint" for name in _COUNT_COLUMNS] + [
        f"{name} double" for name in COVERAGE_LIMITS
    ]
    metrics_udf = make_text_udf(_compute_repetition_metrics, ", ".join(fields))
    metrics = docs.select("doc_id", metrics_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )

    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    is_kept = reduce(
        and_, (col(name) <= limit for name, limit in limits.items()), ~base_failed
    )
    flag_columns = base_failed.alias("base_failed"), is_kept.alias("kept")
    return metrics.select("doc_id", *_COUNT_COLUMNS, *flag_columns, *COVERAGE_LIMITS)


def _compute_repetition_metrics(texts: pa.Array) -> pa.StructArray:
    encoded = texts.cast(pa.binary()).to_pylist()
    data = b"\n".join([*encoded, b""])
    byte_values = np.frombuffer(data, np.uint8)
    text_ends = np.cumsum([len(text) + 1 for text in encoded], dtype=np.int64)

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, text_ends), prepend=0)

    starts, ends = find_true_runs(np.frombuffer(data.translate(_IS_WORD_BYTE), bool))
    n_words = count_per_text(starts)
    text_ids = np.repeat(np.arange(len(texts)), n_words)
    continuation_word_ids = np.searchsorted(
        ends, np.flatnonzero(byte_values >> 6 == 0b10)
    )
    word_chars = (
        ends - starts - np.bincount(continuation_word_ids, minlength=len(starts))
    )
    char_offsets = np.append(0, np.cumsum(word_chars))

    def sum_per_text(
        word_indices: np.ndarray | slice, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids[word_indices], weights, len(texts)).astype(np.int64)

    text_chars = sum_per_text(slice(None), word_chars)

    def char_fraction(start_word: np.ndarray, end_word: np.ndarray) -> np.ndarray:
        return sum_per_text(
            start_word, char_offsets[end_word] - char_offsets[start_word]
        ) / np.maximum(text_chars, 1)

    start_word, end_word, is_duplicate = _find_duplicate_lines(data, starts, text_ids)
    metrics = {
        "n_words": n_words,
        "word_chars": text_chars,
        "n_symbols": count_per_text(
            np.frombuffer(data.translate(_IS_SYMBOL), bool).nonzero()[0]
        ),
        "n_dup_lines": sum_per_text(start_word[is_duplicate]),
        "dup_line_share": sum_per_text(start_word[is_duplicate])
        / np.maximum(sum_per_text(start_word), 1),
        "dup_line_chars": char_fraction(
            start_word[is_duplicate], end_word[is_duplicate]
        ),
    }
    word_hashes = salt_hashes(hash_spans(data, starts, ends), text_ids)
    for n, positions, occurrences, is_duplicate in _find_repeated_ngrams(word_hashes):
        if n <= _LONGEST_TOP_GRAM:
            top_ngram_chars = np.zeros(len(texts), np.int64)
            lengths = char_offsets[positions + n] - char_offsets[positions]
            np.maximum.at(top_ngram_chars, text_ids[positions], occurrences * lengths)
            metrics[f"top_{n}gram_chars"] = np.minimum(
                top_ngram_chars / np.maximum(text_chars, 1), 1
            )
        else:
            metrics[f"dup_{n}gram_chars"] = char_fraction(
                *_clip_overlapping_ranges(positions[is_duplicate], n)
            )
        if n == _WINDOW_WORDS:
            start_word, end_word = _clip_overlapping_ranges(positions, n)
            metrics["n_repeat_words"] = sum_per_text(start_word, end_word - start_word)
    names = [*_COUNT_COLUMNS, *COVERAGE_LIMITS]
    return pa.StructArray.from_arrays([metrics[name] for name in names], names)


def _find_duplicate_lines(
    data: bytes, word_starts: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each non-blank line's word range and whether it repeats an earlier line of its text."""
    starts, ends = find_true_runs(np.frombuffer(data, np.uint8) != ord("\n"))
    start_word, end_word = np.searchsorted(word_starts, starts), np.searchsorted(
        word_starts, ends
    )
    starts, ends, start_word, end_word = (
        values[start_word < end_word] for values in (starts, ends, start_word, end_word)
    )
    return (
        start_word,
        end_word,
        pd.Index(
            salt_hashes(hash_spans(data, starts, ends), text_ids[start_word])
        ).duplicated(),
    )


def _find_repeated_ngrams(
    word_hashes: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each n with its repeated n-grams' start positions, counts and duplicate flags.

    Every occurrence after the first is flagged as a duplicate. Word hashes are salted per text, so
    an n-gram that crosses a text boundary never repeats.
    """
    positions = np.arange(len(word_hashes))
    hashes = word_hashes
    for n in range(2, _LONGEST_GRAM + 1):
        positions = positions[positions + n <= len(word_hashes)]
        hashes = (
            hashes[: len(positions)] * GOLDEN_RATIO + word_hashes[positions + n - 1]
        )
        # IDs are assigned in order of first appearance, so only a new n-gram raises the running max.
        ngram_ids, _ = pd.factorize(hashes)
        is_duplicate = np.diff(np.maximum.accumulate(ngram_ids), prepend=-1) == 0
        occurrences = np.bincount(ngram_ids)[ngram_ids]
        repeated = np.flatnonzero(occurrences > 1)
        positions = positions[repeated]
        hashes = hashes[repeated]
        yield n, positions, occurrences[repeated], is_duplicate[repeated]


def _clip_overlapping_ranges(
    starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ranges of ``length`` from sorted ``starts``, each clipped at the start of the next."""
    ends = starts + length
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return starts, ends

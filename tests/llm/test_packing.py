"""Tests that sequence packing preserves all tokens, leaves no gaps and is near-optimal."""

import os
import random
from bisect import bisect_left, insort
from collections import Counter
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table
from tillmark.llm import tokens
from tillmark.llm.packing import assemble_sequences, pack_pieces
from tillmark.llm.packing_plan import plan_patterns
from tillmark.llm.tokens import TextEncoder, tokenize_into_pieces

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_planned_sequences(lengths: list[int], capacity: int) -> int:
    return sum(
        pattern.sequences for pattern in plan_patterns(Counter(lengths), capacity)
    )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_uses_each_piece_once_within_capacity(counts):
    used = Counter()
    for lengths, sequences in plan_patterns(counts, 30):
        assert sum(lengths) <= 30
        used.update(
            {length: count * sequences for length, count in Counter(lengths).items()}
        )
    assert used == counts


def test_plan_beats_best_fit_decreasing_on_exact_complements():
    lengths = [51, 26, 23] * 6 + [27, 27, 23, 23] * 3
    assert (
        count_planned_sequences(lengths, 100),
        best_fit_decreasing(lengths, 100),
    ) == (9, 11)


@pytest.mark.parametrize("hot_length", [None, 700, 1_500])
def test_planned_sequence_count_is_near_optimal(hot_length):
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(6.3, 1)) % 2_048 + 1 for _ in range(20_000)]
    lengths += [hot_length] * 10_000 if hot_length else []

    count = count_planned_sequences(lengths, 2_048)

    # Both are heuristics, so either may do slightly better when the data is skewed to one length.
    assert count <= best_fit_decreasing(lengths, 2_048) * (1.005 if hot_length else 1)
    assert hot_length or count <= ceil(sum(lengths) / 2_048) + 1


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_packed_sequences_round_trip_document_tokens(spark, name, by_word):
    path = os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")
    texts = [
        *EDGE_CASE_TEXTS,
        "It's e\u0301 \u0301 ΟΔΟΣ x<|endoftext|>y 1.5",
        "a " * 63,
        "a " * 64,
    ]
    texts += ["Stop... NOW!? a.b x's e\u0301. <|ENDOFTEXT|>"]
    texts += [
        generate_text(0, 5_000),
        *[generate_text(1, 9)] * 30,
        *(generate_text(n, n) for n in range(40)),
    ]
    encoder = TextEncoder.from_file(path, end_id=0, by_word=by_word)

    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, texts), encoder, 64), 64
    )

    rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in rows
    }
    reconstructed = [[] for _ in texts]
    for piece in sorted(packed_df.collect()):
        assert piece.start == 64 * piece.piece == len(reconstructed[piece.doc_id])
        reconstructed[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    encode = Tokenizer.from_file(path).encode
    assert reconstructed == [
        encode(text or "", add_special_tokens=False).ids + [0] for text in texts
    ]
    assert sum(map(len, sequences.values())) == sum(map(len, reconstructed))
    assert max(map(len, sequences.values())) == 64


@pytest.mark.parametrize("remembered_words", [0, 50, 10**6])
def test_encoding_by_word_matches_tokenizer_for_any_cache_size(
    monkeypatch, remembered_words
):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", remembered_words)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    fragments = [*"abSTtséÉßÿ×÷µª.,'!#<>|İΣ1😀 \n\t\x0b\x1c\x85\xa0\u0301\u0338"]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>", "'re", "</w>"]
    rng = random.Random(0)
    encoder = TextEncoder.from_file(path, 0, by_word=True)
    tokenizer = Tokenizer.from_file(path)

    for _ in range(4_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(12)))
        ids = np.frombuffer(encoder.encode(text.encode()), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [0], text


def test_packs_duplicate_rows_separately_and_preserves_extra_columns(spark):
    pieces_df = table(
        spark, [(1, 0, 4, "mine", 9)] * 4, f"{PIECES_SCHEMA}, rank string, offset int"
    )
    rows = sorted(
        pack_pieces(pieces_df, 8).select("sequence_id", "offset", "rank").collect()
    )
    assert rows == [(0, 0, "mine"), (0, 4, "mine"), (1, 0, "mine"), (1, 4, "mine")]


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8 tokens"):
        pack_pieces(table(spark, [(1, 0, length)], PIECES_SCHEMA), 8)

"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    split_words,
)
from tillmark.llm import near_duplicates


def plain_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_component_labels(
    node_count: int, edges: list[tuple[int, int]]
) -> list[int]:
    labels = list(range(node_count))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_close_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_groups_match_brute_force(spark):
    words = generate_text(0, 600).split()
    edited_texts = [" ".join(["new"] * step + words[step:]) for step in range(0, 24)]
    texts = [
        *EDGE_CASE_TEXTS,
        "two\tWORDS",
        "a b c " * 30_000,
        *edited_texts[::-1],
        *[generate_text(1, 50)] * 40,
    ]
    texts += [generate_text(seed, 40) for seed in range(2, 40)]
    fingerprints = list(map(plain_simhash, texts))
    expected_groups = reference_component_labels(
        len(texts), reference_close_pairs(fingerprints, 3)
    )

    actual = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()

    assert len(set(expected_groups)) < len(set(fingerprints))
    assert sorted(
        (doc_id, signed_fingerprint % 2**64, group)
        for doc_id, signed_fingerprint, group in actual
    ) == list(zip(range(len(texts)), fingerprints, expected_groups))


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(
    ("distance", "shard_size"), [(3, 40), (3, 1_024), (0, 1), (6, 1_024)]
)
def test_sharding_preserves_connected_components(spark, distance, shard_size):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(30)]
    perturbed_values = (
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for centre in rng.choices(centres, [30] + [1] * 29, k=700)
    )
    fingerprints = sorted({value - 2**63 for value in perturbed_values})
    fingerprints_df = table(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )

    edges = near_duplicates._find_spanning_edges(
        fingerprints_df, distance, shard_size
    ).collect()

    actual = reference_component_labels(
        len(fingerprints), [tuple(map(fingerprints.index, edge)) for edge in edges]
    )
    assert actual == reference_component_labels(
        len(fingerprints), reference_close_pairs(fingerprints, distance)
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        ("x", 7, generate_text(0, 30)),
        ("y", 3, generate_text(0, 30)),
        *[("z", 5, generate_text(1, 30))] * 2,
    ]
    rows += [("n", 8, None), ("e", 9, "")]
    docs = table(spark, rows, "count string, doc_id int, text string")

    assert_rows_equal(
        near_duplicates.drop_near_duplicates(docs), [*rows[1:3], ("n", 8, None)]
    )

"""Near-duplicate detection with SimHash fingerprints and a byte-position inverted index.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their 8 bytes. The index
keeps a posting list per (position, byte), counts the lists each pair shares, and computes the
distance only for pairs that reach that threshold.

A single corpus-wide index would have only 2,048 posting lists, each holding 1/256 of the corpus.
The distinct fingerprints are therefore split into small shards, such that every close pair shares
at least one, and each shard is indexed separately. Tasks emit only a spanning forest of each
shard's edges.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, explode, expr, lit
from xxhash import xxh64_intdigest

from tillmark.functions.columns import ColumnOrName
from tillmark.llm.batches import (
    concatenated_ranges,
    slices_by_count,
    slices_by_size,
    make_text_udf,
)
from tillmark.llm.selection import select_by_id
from tillmark.operators.graphs import connected_components
from tillmark.operators.joins import skew_join
from tillmark.sources.scratch import drop_scratch_tables, materialize

_SEED = 42
_FINGERPRINT_BYTES = 8
_MAX_SHINGLES_PER_BATCH = 2**16 - 1
_MAX_FINGERPRINTS_PER_BATCH = 50_000
_MAX_COUNTERS_PER_BATCH = 2_000_000


def simhash(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Return a text's SimHash: the bits set in over half of the XXH64 hashes of its shingles.

    ASCII letters are lowercased and words are split on ASCII whitespace. Every occurrence of a
    shingle counts. Text shorter than ``shingle_words`` forms a single shingle; null or blank text
    has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[int]:
        return [
            _compute_fingerprint(raw, shingle_words)
            for raw in texts.cast(pa.binary()).to_pylist()
        ]

    return make_text_udf(compute_fingerprints, "bigint")(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 1_024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. Null and blank texts
    are duplicates of each other. Duplicate rows are preserved, and empty input returns no rows.
    Fingerprints are deduplicated before the search, so exact-duplicate groups can be any size.
    ``shard_size`` affects only how the work is partitioned, not the result.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BYTES - 1}")
    if shard_size < 2**max_distance:
        raise ValueError("shard_size must be at least 2 ** max_distance")
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    vertices = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = _find_spanning_edges(
        vertices.select("fingerprint"), max_distance, shard_size
    )
    components = materialize(connected_components(vertices, edges, "fingerprint"))
    drop_scratch_tables(vertices)

    component_ids = components.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labelled_vertices = skew_join(
        components, component_ids, ["component"], right_bound=components
    )
    labelled_docs = skew_join(
        fingerprints, labelled_vertices, ["fingerprint"], right_bound=components
    )
    return labelled_docs.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`near_duplicate_groups`.

    Identical rows are deduplicated. Rows with a null ``doc_id`` cannot represent a group and are
    dropped.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_ids = materialize(
        groups.where("doc_id = component_id").groupBy("doc_id").count()
    )
    deduplicated = select_by_id(docs, canonical_ids.where("count = 1"))
    if not (duplicate_ids := canonical_ids.where("count > 1")).isEmpty():
        deduplicated = deduplicated.unionByName(
            select_by_id(docs, duplicate_ids).distinct()
        )
    drop_scratch_tables(canonical_ids)
    return deduplicated


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for chunk in slices_by_count(len(hashes), _MAX_SHINGLES_PER_BATCH):
        bit_counts += (
            np.unpackbits(hashes[chunk].view(np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return fingerprint edges with the same connected components as the set of all close pairs."""
    pending = _split_shards(
        fingerprints.selectExpr("fingerprint", "0L AS shard"),
        array(*map(lit, _byte_aligned_masks(max_distance + 1))).cast("array<bigint>"),
    )
    finalized = []
    while not (
        oversized := _find_oversized_shards(pending, max_distance, shard_size)
    ).isEmpty():
        with_masks = materialize(skew_join(pending, oversized, ["shard"], "left"))
        drop_scratch_tables(oversized)
        finalized.append(with_masks.where("parts IS NULL").drop("parts"))
        pending = _split_shards(with_masks, col("parts"))
    drop_scratch_tables(oversized)

    shards = reduce(DataFrame.unionByName, finalized, pending).groupBy("shard")
    members = shards.agg(collect_list("fingerprint").alias("members")).select("members")
    find_edges = partial(_find_shard_edges, max_distance=max_distance)
    return members.where("size(members) > 1").mapInArrow(
        find_edges, "member bigint, leader bigint"
    )


def _byte_aligned_masks(count: int) -> list[int]:
    """Return ``count`` disjoint bit masks that partition the bytes of a fingerprint."""
    mask_index_by_byte = np.arange(_FINGERPRINT_BYTES) * count // _FINGERPRINT_BYTES
    masks = (mask_index_by_byte == np.arange(count)[:, None]) * np.uint8(0xFF)
    return masks.view(np.int64).ravel().tolist()


def _split_shards(shards: DataFrame, masks: Column) -> DataFrame:
    """Assign each fingerprint to one sub-shard per mask, keyed by its masked bits.

    There are ``max_distance + 1`` masks, so by the pigeonhole principle a close pair matches under
    at least one.
    """
    exploded = shards.select("shard", "fingerprint", explode(masks).alias("part"))
    return exploded.selectExpr(
        "xxhash64(shard, part, fingerprint & part) AS shard", "fingerprint"
    )


def _find_oversized_shards(
    shards: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return shards larger than ``shard_size``, with masks that partition their varying bits."""
    varying_bits = expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying")
    bits_sql = "filter(transform(sequence(0, 63), n -> varying & shiftleft(1L, n)), bit -> bit <> 0)"
    mask_bits_sql = f"filter(bits, (bit, n) -> n % {max_distance + 1} = part)"
    mask_sql = f"aggregate({mask_bits_sql}, 0L, (mask, bit) -> mask | bit)"
    return materialize(
        shards.groupBy("shard")
        .agg(F.count("*").alias("size"), varying_bits)
        .where(col("size") > shard_size)
        .selectExpr("shard", f"{bits_sql} AS bits")
        .selectExpr(
            "shard",
            f"transform(sequence(0, {max_distance}), part -> {mask_sql}) AS parts",
        )
    )


def _find_shard_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shard_sizes = batch["members"].value_lengths().to_numpy()
        for chunk in slices_by_size(shard_sizes, _MAX_FINGERPRINTS_PER_BATCH):
            fingerprints = batch["members"][chunk].flatten().to_numpy()
            roots = np.arange(len(fingerprints))
            for left, right in _find_close_pairs(
                fingerprints.view(np.uint64), shard_sizes[chunk], max_distance
            ):
                roots = _union_components(roots, left, right)
            is_child = roots != np.arange(len(fingerprints))
            yield pa.record_batch(
                {
                    "member": fingerprints[is_child],
                    "leader": fingerprints[roots[is_child]],
                }
            )


def _find_close_pairs(
    fingerprints: np.ndarray, shard_sizes: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of same-shard index pairs that pass the count filter and the distance check."""
    count = len(fingerprints)
    shard_ids = np.repeat(np.arange(len(shard_sizes)), shard_sizes)
    list_keys = (
        shard_ids[:, None] * _FINGERPRINT_BYTES + np.arange(_FINGERPRINT_BYTES)
    ).ravel() * 256 + fingerprints.view(np.uint8)
    postings = np.argsort(list_keys, kind="stable")
    _, list_ids, list_sizes = np.unique(
        list_keys, return_inverse=True, return_counts=True
    )
    scan_starts = np.argsort(postings).reshape(count, _FINGERPRINT_BYTES) + 1
    scan_lengths = (
        np.cumsum(list_sizes)[list_ids].reshape(count, _FINGERPRINT_BYTES) - scan_starts
    )

    # A posting list that covers its whole shard matches every pair, so count it without a scan.
    covers_shard = (
        list_sizes[list_ids].reshape(count, _FINGERPRINT_BYTES)
        == shard_sizes[shard_ids, None]
    )
    is_skipped = covers_shard & (
        covers_shard.cumsum(1) < _FINGERPRINT_BYTES - max_distance
    )
    scan_lengths[is_skipped] = 0
    required_matches = _FINGERPRINT_BYTES - max_distance - is_skipped.sum(1)

    candidate_counts = scan_lengths.sum(1)
    for chunk in slices_by_size(candidate_counts, _MAX_COUNTERS_PER_BATCH):
        candidates = postings[
            concatenated_ranges(scan_starts[chunk].ravel(), scan_lengths[chunk].ravel())
        ]
        probes = np.repeat(np.arange(count)[chunk], candidate_counts[chunk])
        pairs, shared_bytes = np.unique(
            probes * count + candidates // _FINGERPRINT_BYTES, return_counts=True
        )
        left, right = np.divmod(
            pairs[shared_bytes >= required_matches[pairs // count]], count
        )
        is_close = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield left[is_close], right[is_close]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each pair and return every element's union-find root."""
    while (needs_union := roots[left] != roots[right]).any():
        left = roots[left[needs_union]]
        right = roots[right[needs_union]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots

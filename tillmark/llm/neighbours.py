"""Approximate nearest neighbour search by inner product, using balanced posting lists.

Each vector is stored in the posting list of its nearest centroid; vectors near a boundary are
replicated to several lists. A query traverses the centroid graph and probes the lists whose
distance is within a ratio of the nearest. The ratio is tuned until recall, measured against
brute-force search, meets a target.

    index = build_index(vectors)
    index.search(queries, k=10, ratio=index.tune(queries, k=10).ratio)

Both DataFrames have ``vec_id`` and ``embedding`` columns. Rows are ignored if the id is null or the
vector is null, all zeros, or contains a null or non-finite value. Shorter vectors are zero-padded.
Rows with the same id and vector count once. If either input is empty, so is the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, inf, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    dense_rank,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    nullif,
    pmod,
    xxhash64,
)

from tillmark.llm.batches import to_list_array, concatenated_ranges, slices_by_count
from tillmark.llm.centroids import CentroidGraph, fit_centroids, l2_normalize
from tillmark.llm.expressions import hash_to_uniform
from tillmark.operators.joins import skew_join
from tillmark.session import shuffle_partitions
from tillmark.sources.scratch import materialize

_SQUARED_NORM_SQL = "aggregate(embedding, 0D, (total, x) -> total + double(x) * x)"
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"
_MAX_CELLS_PER_BATCH = 2_000_000
_MIN_SHARD_ROWS = 2_048
_RATIO_GROWTH_FACTOR = 1.2


class TuningResult(NamedTuple):
    """A distance ratio and the recall it achieved."""

    ratio: float
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """An inverted file (IVF) index created by :func:`build_index`.

    Attributes:
        rows: Materialized ``vec_id``, ``embedding`` and the posting ``lists`` of each vector.
        graph: The centroid graph. Centroids have one more dimension than the vectors.
        list_sizes: Number of vectors in each posting list.
        max_replicas: Maximum number of posting lists per vector.
    """

    rows: DataFrame
    graph: CentroidGraph
    list_sizes: np.ndarray
    max_replicas: int

    def tune(
        self,
        queries: DataFrame,
        k: int,
        min_recall: float = 0.96,
        sample_size: int = 200,
    ) -> TuningResult:
        """Find a small ratio that reaches ``min_recall`` on up to ``sample_size`` of the queries.

        The ground truth is computed in a single brute-force pass over all vectors.
        """
        sample = (
            _filter_valid_vectors(queries)
            .distinct()
            .orderBy(xxhash64("vec_id"))
            .limit(sample_size)
        )
        sample = sample.toArrow()
        if not len(sample):
            return TuningResult(1.0, 1.0)
        query_ids, query_vectors = _unpack_vectors(sample, self._dimensions)
        exact_search = partial(
            _brute_force_search, query_ids=query_ids, queries=query_vectors, k=k
        )
        ground_truth = _select_top_k(
            self.rows.drop("lists").mapInArrow(exact_search, _HITS_SCHEMA), k
        )
        # Safe to broadcast: at most k rows per sampled query.
        neighbours = self.rows.join(broadcast(ground_truth), "vec_id").select(
            "query_id", "vec_id", "lists"
        )
        neighbours = neighbours.distinct().toArrow()
        if not len(neighbours):
            return TuningResult(1.0, 1.0)
        pair_indices, list_ids = _explode_posting_lists(neighbours)
        query_indices = pc.index_in(
            neighbours["query_id"], sample["vec_id"]
        ).to_numpy()[pair_indices]
        points = _transform_query_vectors(query_vectors)

        def evaluate_recall(slack: float) -> TuningResult:
            is_probed = self.graph.select(points, 1 + slack)[query_indices, list_ids]
            return TuningResult(
                1 + slack, len(np.unique(pair_indices[is_probed])) / len(neighbours)
            )

        low, high = 0.0, 0.125
        while (best := evaluate_recall(high)).recall < min(min_recall, 1):
            low, high = high, 2 * high
        for _ in range(6):
            mid = (low + high) / 2
            if (result := evaluate_recall(mid)).recall >= min_recall:
                best, high = result, mid
            else:
                low = mid
        return best

    def search(
        self, queries: DataFrame, k: int, ratio: float, tile_rows: int = 16_384
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` hits.

        The score is the double-precision inner product, and ties go to the smaller id. A query
        never matches the row with its own id. The ratio is increased for queries that would
        otherwise have too few candidates.

        Posting lists are concatenated and split into equal shards, so a large list spans several.
        Each task scores one shard against one block of its queries, with at most about
        ``tile_rows`` rows on each side.
        """
        spark = self.rows.sparkSession
        rows_per_partition = ceil(self.list_sizes.sum() / shuffle_partitions(spark))
        shard_rows = min(tile_rows, max(_MIN_SHARD_ROWS, rows_per_partition))
        queries = _filter_valid_vectors(queries)
        route = partial(
            _route_queries,
            graph=self.graph,
            ratio=ratio,
            min_postings=min(self.max_replicas * (k + 1), self.list_sizes.sum()),
            sizes=self.list_sizes,
            shard_rows=shard_rows,
        )
        schema = f"{queries.schema.toDDL()}, shard bigint, lists array<int>"
        probes = materialize(queries.mapInArrow(route, schema))
        block_count = F.ceil(F.count("*") / tile_rows).alias("blocks")
        blocks_per_shard = materialize(probes.groupBy("shard").agg(block_count))

        list_size = expr(
            f"array({', '.join(f'{size}L' for size in self.list_sizes)})[list]"
        )
        list_end = expr(
            f"array({', '.join(f'{end}L' for end in self.list_sizes.cumsum())})[list]"
        )
        postings = (
            self.rows.withColumn("list", explode("lists"))
            .withColumn("place", list_end - 1 - pmod(xxhash64("vec_id"), list_size))
            .selectExpr(
                f"place div {shard_rows} AS shard", "list", "vec_id", "embedding"
            )
        )
        postings = skew_join(postings, blocks_per_shard, ["shard"]).selectExpr(
            "shard",
            "explode(sequence(0, blocks - 1)) AS block",
            "list",
            "vec_id",
            "embedding",
        )
        probes = skew_join(probes, blocks_per_shard, ["shard"]).selectExpr(
            "shard",
            "pmod(xxhash64(vec_id), blocks) AS block",
            "lists",
            "vec_id",
            "embedding",
        )
        dimensions = self._dimensions

        def search_tile(tile_probes: pa.Table, tile_postings: pa.Table) -> pa.Table:
            return _search_posting_lists(tile_probes, tile_postings, dimensions, k)

        cogrouped = probes.groupBy("shard", "block").cogroup(
            postings.groupBy("shard", "block")
        )
        return _select_top_k(cogrouped.applyInArrow(search_tile, _HITS_SCHEMA), k)

    @property
    def _dimensions(self) -> int:
        return self.graph.centroids.shape[1] - 1


def build_index(
    vectors: DataFrame,
    *,
    list_size: int = 64,
    max_lists: int = 4_096,
    max_replicas: int = 3,
    boundary_ratio: float = 1.1,
    sample_numbers: int = 4_000_000,
) -> VectorIndex:
    """Build an index that assigns each valid vector to between 1 and ``max_replicas`` lists.

    Args:
        list_size: Target number of vectors per posting list, until ``max_lists`` is reached.
        boundary_ratio: Maximum distance to a replica's centroid, as a multiple of the distance to
            the nearest centroid.
        sample_numbers: Maximum size (rows times dimensions) of the centroid training sample.
    """
    vectors = _filter_valid_vectors(vectors)
    count, dimensions, max_squared_norm = vectors.selectExpr(
        "count(*)",
        "coalesce(max(size(embedding)), 1)",
        f"coalesce(max({_SQUARED_NORM_SQL}), 1D)",
    ).first()
    max_norm = sqrt(max_squared_norm)
    sample_size = max(1, sample_numbers // dimensions)
    draw = hash_to_uniform(col("vec_id"), lit("centroids"))
    sample = (
        vectors.where(draw * count < sample_size)
        .orderBy(draw)
        .limit(sample_size)
        .toArrow()
    )
    training_vectors = (
        _unpack_vectors(sample, dimensions)[1]
        if len(sample)
        else np.zeros((1, dimensions))
    )
    graph = fit_centroids(
        _transform_index_vectors(training_vectors, max_norm),
        min(count // list_size + 1, max_lists),
    )

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _transform_index_vectors(
                _unpack_vectors(batch, dimensions)[1], max_norm
            )
            lists = to_list_array(*graph.assign(points, max_replicas, boundary_ratio))
            yield batch.append_column("lists", lists)

    rows = materialize(
        vectors.mapInArrow(assign_lists, f"{vectors.schema.toDDL()}, lists array<int>")
    )
    list_sizes = np.zeros(len(graph.centroids), np.int64)
    for list_id, size in rows.select(explode("lists")).groupBy("col").count().collect():
        list_sizes[list_id] = size
    return VectorIndex(rows, graph, list_sizes, max_replicas)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    has_valid_norm = nullif(expr(_SQUARED_NORM_SQL), lit(0.0)) < inf
    valid_vectors = vectors.where(isnotnull("vec_id") & has_valid_norm)
    return valid_vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")


def _unpack_vectors(
    rows: pa.Table | pa.RecordBatch, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and a float64 matrix of vectors, truncated or padded to ``dimensions``."""
    lengths = pc.list_value_length(rows["embedding"]).to_numpy()
    matrix = np.zeros((len(rows), max(dimensions, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        rows["embedding"]
    )
    return rows["vec_id"].to_numpy(), matrix[:, :dimensions]


def _explode_posting_lists(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and list id of every element in the ``lists`` column."""
    lists = rows["lists"].combine_chunks()
    return lists.value_parent_indices().to_numpy(), lists.flatten().to_numpy()


def _transform_index_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Map vectors onto a unit sphere, reducing maximum inner product to minimum distance."""
    scaled = vectors / max_norm
    return np.column_stack([scaled, np.sqrt(np.maximum(1 - np.sum(scaled**2, 1), 0))])


def _transform_query_vectors(queries: np.ndarray) -> np.ndarray:
    return np.pad(l2_normalize(queries), ((0, 0), (0, 1)))


def _route_queries(
    batches: Iterator[pa.RecordBatch],
    graph: CentroidGraph,
    ratio: float,
    min_postings: int,
    sizes: np.ndarray,
    shard_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and target shard, with the posting lists to probe in that shard."""
    first_shard = (sizes.cumsum() - sizes) // shard_rows
    shards_spanned = np.where(
        sizes > 0, (sizes.cumsum() - 1) // shard_rows - first_shard + 1, 0
    )
    shard_count = sizes.sum() // shard_rows + 1
    for batch in batches:
        for chunk in slices_by_count(
            len(batch), _MAX_CELLS_PER_BATCH // (len(sizes) + 64 * shard_count)
        ):
            points = _transform_query_vectors(
                _unpack_vectors(batch[chunk], graph.centroids.shape[1] - 1)[1]
            )
            is_probed = graph.select(points, ratio)
            expanded_ratio = max(ratio, 1)
            while (needs_more_postings := is_probed @ sizes < min_postings).any():
                expanded_ratio *= _RATIO_GROWTH_FACTOR
                is_probed[needs_more_postings] = graph.select(
                    points[needs_more_postings], expanded_ratio
                )
            rows, list_ids = np.nonzero(is_probed)
            spans = shards_spanned[list_ids]
            shards = concatenated_ranges(first_shard[list_ids], spans)
            probe_keys, list_counts = np.unique_counts(
                np.repeat(rows, spans) * shard_count + shards
            )
            probed_lists = to_list_array(
                list_counts, np.repeat(list_ids, spans).astype(np.int32)
            )
            probes = batch[chunk].take(probe_keys // shard_count)
            yield probes.append_column("shard", probe_keys % shard_count).append_column(
                "lists", probed_lists
            )


class _TopKAccumulator:
    """Tracks the running top ``k`` vectors for each query in a block."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.bars = np.full(len(queries), -inf)
        self.hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        self.unsorted_hits = 0

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score the vectors against the queries at ``query_indices``.

        Rounding in a matrix product varies by position, so it is only used to select candidates.
        These are rescored with a left-to-right sum, so equal vectors score the same in every task.
        """
        ids, unique_indices = np.unique(ids, return_index=True)
        vectors = vectors[unique_indices]
        tolerance = 1e-12 * np.abs(vectors).max()
        for chunk in slices_by_count(
            len(query_indices), _MAX_CELLS_PER_BATCH // vectors.size
        ):
            block = query_indices[chunk]
            queries = self.queries[block]
            approx_scores = queries @ vectors.T
            approx_scores[self.query_ids[block, None] == ids] = -inf
            if len(ids) >= self.k:
                kth_scores = np.partition(approx_scores, -self.k, 1)[:, -self.k]
                self.bars[block] = np.maximum(self.bars[block], kth_scores)
            thresholds = self.bars[block] - tolerance * np.abs(queries).sum(1)
            rows, columns = np.nonzero(
                (approx_scores >= thresholds[:, None]) & (approx_scores > -inf)
            )
            scores = np.cumsum(queries[rows] * vectors[columns], 1)[:, -1].copy()
            self.hits.append((block[rows], ids[columns], scores))
            self.unsorted_hits += len(rows)
            if self.unsorted_hits > 3 * self.k * len(self.queries):
                self._keep_best()

    def best(self) -> pa.Table:
        query_indices, ids, scores = self._keep_best()
        return pa.table(
            {"query_id": self.query_ids[query_indices], "vec_id": ids, "score": scores}
        )

    def _keep_best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_indices, ids, scores = map(np.concatenate, zip(*self.hits))
        order = np.lexsort((ids, -scores, query_indices))
        is_replica = (
            np.diff(query_indices[order], prepend=-1) | np.diff(ids[order], prepend=0)
        ) == 0
        order = order[~is_replica]
        ranks = concatenated_ranges(1, np.bincount(query_indices[order]))
        kth_hits = order[ranks == self.k]
        self.bars[query_indices[kth_hits]] = scores[kth_hits]
        top_k = order[ranks <= self.k]
        self.hits, self.unsorted_hits = [
            (query_indices[top_k], ids[top_k], scores[top_k])
        ], 0
        return self.hits[0]


def _search_posting_lists(
    probes: pa.Table, postings: pa.Table, dimensions: int, k: int
) -> pa.Table:
    accumulator = _TopKAccumulator(*_unpack_vectors(probes, dimensions), k)
    ids, vectors = _unpack_vectors(postings, dimensions)
    list_ids = postings["list"].to_numpy()
    query_indices, probed_lists = _explode_posting_lists(probes)
    for list_id in np.intersect1d(list_ids, probed_lists):
        accumulator.offer(
            query_indices[probed_lists == list_id],
            ids[list_ids == list_id],
            vectors[list_ids == list_id],
        )
    return accumulator.best()


def _brute_force_search(
    batches: Iterator[pa.RecordBatch],
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    accumulator = _TopKAccumulator(query_ids, queries, k)
    for batch in batches:
        for chunk in slices_by_count(len(batch), 512):
            accumulator.offer(
                np.arange(len(queries)),
                *_unpack_vectors(batch[chunk], queries.shape[1]),
            )
    yield from accumulator.best().to_batches()


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` hits per query. Replicas of a vector tie, so they share a dense rank."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = hits.withColumn("rank", dense_rank().over(rank_window)).where(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score").distinct()

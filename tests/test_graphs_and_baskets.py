"""Check hierarchies, components and frequent pairs against brute force on worst-case inputs."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import collect_list

from tests.comparing import assert_rows_equal
from tillmark.operators.baskets import frequent_pairs
from tillmark.operators.graphs import (
    build_closure_table,
    connected_components,
    find_roots,
)


@pytest.mark.parametrize("length", [1, 4, 5, 16, 17, 300])
def test_find_roots_handles_deep_chains_and_cycles(spark, length):
    chain_edges = [(node, node - 1) for node in range(length)]
    cycle_edges = [(1000, 1001), (1001, 1002), (1002, 1000), (1003, 1002), (1004, 1004)]
    df = spark.createDataFrame(
        [*chain_edges, *cycle_edges, (2000, None)], "id bigint, parent bigint"
    )

    assert_rows_equal(
        find_roots(df, "id", "parent"),
        [(node, 0, node) for node in range(length)]
        + [(node, None, None) for node, _ in cycle_edges]
        + [(2000, 2000, 0)],
    )


def test_closure_table_traverses_cycles_once_and_stops_at_missing_parents(spark):
    edges = [(1, 2), (2, 3), (3, 2), (4, 99), (5, 5), (6, None)]
    df = spark.createDataFrame(edges, "id bigint, parent bigint")

    assert_rows_equal(
        build_closure_table(df, "id", "parent"),
        [(node, node, 0) for node, _ in edges]
        + [(1, 2, 1), (1, 3, 2), (2, 3, 1), (3, 2, 1)],
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(400)]
    edges += [(1000, leaf) for leaf in range(500, 1000)]
    edges += [
        (rng.randrange(1001, 1500), rng.randrange(1001, 1500)) for _ in range(260)
    ]
    components = {node: frozenset([node]) for node in range(1500)}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    labelled_df = connected_components(
        spark.range(1500), spark.createDataFrame(edges, "a bigint, b bigint"), "id"
    )
    actual = labelled_df.groupBy("component").agg(collect_list("id")).collect()

    assert Counter(frozenset(members) for _, members in actual) == Counter(
        set(components.values())
    )
    assert all(label in members for label, members in actual)


@pytest.mark.parametrize("min_baskets", [1, 2, 4])
def test_frequent_pairs_match_brute_force(spark, min_baskets):
    rng = random.Random(4)
    sizes = [40, 40, 35, 20, *(rng.randrange(1, 7) for _ in range(60))]
    baskets = [sorted(rng.sample(range(45), size)) for size in sizes]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = spark.createDataFrame(
        [*rows, *rows[:30], (0, None), (999, None)], "cart int, item int"
    )
    item_counts = Counter(item for _, item in rows)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )

    assert_rows_equal(
        frequent_pairs(df, "cart", "item", min_baskets, tile_items=8),
        [
            (
                a,
                b,
                count,
                item_counts[a],
                item_counts[b],
                count * len(baskets) / (item_counts[a] * item_counts[b]),
            )
            for (a, b), count in pair_counts.items()
            if count >= min_baskets
        ],
    )


def test_frequent_pairs_counts_large_baskets_without_enumerating_all_pairs(spark):
    large_df = spark.range(200_000).selectExpr(
        "explode(array(1L, 2L)) AS cart", "id AS item"
    )
    small_df = spark.range(2).selectExpr("3L AS cart", "id AS item")

    assert_rows_equal(
        frequent_pairs(large_df.union(small_df), "cart", "item", 3),
        [(0, 1, 3, 3, 3, 1.0)],
    )

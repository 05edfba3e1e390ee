"""Test that source mixing meets its targets, samples without bias and is deterministic."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm.corpus import table
from tillmark.llm.mixing import (
    apply_mix,
    weights_by_source,
    plan_mix,
    round_robin_weights,
)

SCHEMA = "doc_id bigint, text string, source string"


def make_sized_documents(spark, sizes: list[tuple[str | None, int]]):
    return table(
        spark,
        [(doc_id, "w\t" * size, source) for doc_id, (source, size) in enumerate(sizes)],
        SCHEMA,
    )


def reference_targets(sizes: dict, weights: dict) -> dict:
    capped: dict = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        remaining_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        shares = {
            source: remaining_budget * weights[source] / remaining_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in shares
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


@pytest.mark.usefixtures("at_scale")
def test_each_source_is_within_half_a_document_of_redistributed_target(spark):
    rng = random.Random(0)
    doc_counts = {
        "": 2,
        "Z": 700,
        "a": 30,
        "b": 150,
        "\uff5e": 200,
        "😀": 300,
        None: 90,
    }
    sizes = [
        (source, rng.randrange(40))
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    totals = {
        source: sum(size for doc_source, size in sizes if doc_source == source)
        for source in doc_counts
    }
    targets = reference_targets(totals, dict(zip(doc_counts, [5, 2, 1] * 3)))
    docs = make_sized_documents(spark, sizes)

    plan_df = plan_mix(docs, round_robin_weights(5, 2, 1), fan_in=8)

    sampled_sizes = defaultdict(int)
    for row in (rows := plan_df.collect()):
        assert (row.source, row.size, row.source_size) == (
            *sizes[row.doc_id],
            totals[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else not row.copies
        )
        sampled_sizes[row.source] += row.size * row.copies
    assert sorted(row.doc_id for row in rows) == list(range(len(sizes)))
    assert sampled_sizes == pytest.approx(targets, abs=20)
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(plan_df))
    assert_rows_equal(
        plan_mix(docs.repartition(5), round_robin_weights(5, 2, 1), fan_in=8), rows
    )


def test_sampling_rate_is_independent_of_document_length(spark):
    sizes = [("only", size) for size in (1, 10, 60) for _ in range(3_000)]

    plan_df = plan_mix(
        make_sized_documents(spark, sizes),
        weights_by_source({"only": 1}),
        total_share=0.3,
    )

    sampling_rates = plan_df.groupBy("size").avg("copies").toArrow()["avg(copies)"]
    assert np.array(sampling_rates) == pytest.approx([0.3] * 3, abs=0.03)


def test_apply_mix_replicates_and_drops_whole_rows(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (2, None, "x")]
    rows += [(None, "c", None), (4, "d " * 99, "y")]
    docs = table(spark, rows, SCHEMA).selectExpr("*", "7 AS copies", "8 AS key")

    mixed_df = apply_mix(docs, plan_mix(docs, weights_by_source({"y": 0}, others=1)))

    assert_rows_equal(mixed_df, [(*rows[0], 7, 8)] * 6 + [(*rows[3], 7, 8)] * 3)

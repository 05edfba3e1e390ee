"""Mixing sources to target weights by pivotal dependent rounding, with SQL functions only.

A source that must give 1.4 times its words gives every document once, and again with probability
0.4. Drawn independently, those chances would miss the target by many documents. Instead two
undecided documents at a time move probability between them, keeping their expected words, until one
is surely in or out. Small groups do so in parallel, and the one document that each leaves undecided
moves up a reduction tree. Only the root's is rounded, to the nearer side, so a source misses its
target by at most half of one document.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    sort_array,
    struct,
    transform,
    when,
)

from tillmark.functions.columns import bind_once, asc_nulls_last_keys
from tillmark.llm.expressions import hash_to_uniform
from tillmark.llm.selection import select_by_id
from tillmark.operators import windows
from tillmark.operators.joins import skew_join
from tillmark.sources.scratch import drop_scratch_tables, materialize

# Adds a non-negative ``weight`` to a table with one row per ``source``.
WeightingFunction = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def weights_by_source(
    weights: Mapping[str, float], others: float = 0.0
) -> WeightingFunction:
    """Weigh sources by name; unnamed ones and the null source weigh ``others``."""
    chosen = (when(col("source") == name, weight) for name, weight in weights.items())
    weight = coalesce(*chosen, lit(others))
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(*weights: float) -> WeightingFunction:
    """Hand out ``weights`` in turn to the sources in code point order, the null source last."""

    def weigh(sources: DataFrame) -> DataFrame:
        in_order = windows.ordered_groups(sources, [], asc_nulls_last_keys("source"))
        numbered = in_order.with_columns(number=windows.row_number()).rows
        turn = ((col("number") - 1) % len(weights)).cast("int")
        return numbered.withColumn("weight", lit(list(weights))[turn]).drop("number")

    return weigh


def plan_mix(
    docs: DataFrame,
    weighting: WeightingFunction,
    *,
    total_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    Sizes count words, which end at ASCII white space. The sources share ``total_share`` of all
    words by weight. No target exceeds ``max_copies`` times its source's size; the excess is shared
    again among the rest. Draws depend only on the ids and ``seed``, so reruns agree. A node of the
    reduction tree holds about ``fan_in`` documents, however large its source is.

    Null is a source of its own. A null or blank text has size 0 and no copies. Rows with the same
    id are one document, of the least of their sources, and their sizes add up. An empty table
    gives no rows.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    words = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).alias("size")
    # Inside a struct, a null source joins like any other.
    sized = docs.select("doc_id", struct("source").alias("key"), words)
    sized = sized.groupBy("doc_id").agg(
        F.min("key").alias("key"), F.sum("size").alias("size")
    )
    sized = materialize(sized)
    totals = F.sum("size").alias("source_size"), ceil(count("*") / fan_in).alias(
        "leaves"
    )
    sources = materialize(sized.groupBy("key", "key.source").agg(*totals))
    all_words, node_count = sources.selectExpr(
        "sum(source_size)", "max(leaves)"
    ).first()
    targets = _add_target_sizes(
        weighting(sources), (all_words or 0) * total_share, max_copies
    )

    undecided = skew_join(sized, targets, ["key"], right_bound=sources).selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "if(size > 0, int(target / source_size), 0) AS copies",
        "if(size > 0, size * (target / source_size % 1), 0) AS mass",
        f"pmod(xxhash64(doc_id, {seed}), leaves) AS node",
    )
    levels = [materialize(_reduce_tree_level(undecided, seed, 0, fan_in))]
    while (node_count or 0) > fan_in ** (len(levels) - 1):
        undecided = levels[-1].where("mass > 0")
        levels.append(
            materialize(_reduce_tree_level(undecided, seed, len(levels), fan_in))
        )
    drop_scratch_tables(sized, sources)

    roots = levels.pop().withColumn("copies", expr("copies + int(2 * mass > size)"))
    decided = (level.where("mass = 0") for level in levels)
    return reduce(DataFrame.unionByName, decided, roots).drop("mass", "node")


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` as often as the result of :func:`plan_mix` says, or drop it."""
    return select_by_id(docs, plan, col("copies"))


def _add_target_sizes(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add ``target``: the smaller of a source's ceiling and its weight times one common level.

    Sources reach their ceilings in the order of ceiling per weight. Supposing that just those
    before a given one have done so never overstates the level, and is right for one of them.
    """
    sources = sources.withColumn("ceiling", col("source_size") * max_copies)
    weighted = sources.where("weight > 0")
    in_order = windows.ordered_groups(
        weighted, [], [expr("ceiling / weight"), "source"]
    )
    sums = in_order.with_columns(
        filled=windows.running(windows.SUM, "ceiling"),
        weight_left=windows.reverse_running(windows.SUM, "weight"),
    )
    left_over = lit(budget) - (col("filled") - col("ceiling"))
    level = sums.rows.agg(F.max(left_over / col("weight_left"))).first()[0] or 0.0
    return sources.withColumn("target", least("ceiling", col("weight") * level))


def _reduce_tree_level(
    undecided: DataFrame, seed: int, level: int, fan_in: int
) -> DataFrame:
    """Decide all documents of each node but one, which keeps a ``mass`` and moves to the parent.

    ``mass`` is a document's size times its chance of one more copy. The largest go first, so that
    the one left over tends to be small.
    """
    fields = [name for name in undecided.columns if name != "node"]
    draw = hash_to_uniform(col("doc_id"), lit(seed), lit(level)).alias("draw")
    # The draws come last: sorted by them, successive duels would not be independent.
    member = struct((-col("size")).alias("turn"), *fields, draw)
    members = col("members")
    nodes = undecided.groupBy("source", "node").agg(
        sort_array(collect_list(member)).alias("members")
    )
    contenders = transform(members, lambda doc, place: doc.withField("place", place))
    nobody = _make_pivot_state(
        lit(-1), lit(0).cast("bigint"), lit(0.0), array().cast("array<int>")
    )

    def settled(last: Column) -> Column:
        def outcome(doc: Column, place: Column) -> Column:
            extra = array_contains(last["taken"], place).cast("int")
            mass = when(place == last["place"], last["mass"]).otherwise(0.0)
            return doc.withField("copies", doc["copies"] + extra).withField(
                "mass", mass
            )

        return transform(members, outcome)

    outcomes = inline(
        bind_once(aggregate(contenders, nobody, _pivotal_sampling_step), settled)
    )
    return nodes.select("node", outcomes).selectExpr(
        *fields, f"node div {fan_in} AS node"
    )


def _make_pivot_state(
    place: Column, size: Column, mass: Column, taken: Column
) -> Column:
    """Return a node's state: its undecided document, and the places of those rounded up."""
    parts = {"place": place, "size": size, "mass": mass, "taken": taken}
    return struct(*(value.alias(name) for name, value in parts.items()))


def _pivotal_sampling_step(pivot: Column, rival: Column) -> Column:
    """Give one of two documents all of their mass that fits, at odds that keep both chances."""
    mass = pivot["mass"] + rival["mass"]
    taken = pivot["taken"]
    if_won = least(mass, pivot["size"])
    if_lost = greatest(mass - rival["size"], lit(0))

    def won_by(winner: Column, loser: Column) -> Column:
        with_winner = array_append(taken, winner["place"])
        winner_is_in = _make_pivot_state(
            loser["place"], loser["size"], mass - winner["size"], with_winner
        )
        loser_is_out = _make_pivot_state(winner["place"], winner["size"], mass, taken)
        return when(
            (mass >= winner["size"]) & (winner["size"] > 0), winner_is_in
        ).otherwise(loser_is_out)

    pivot_wins = rival["draw"] * (if_won - if_lost) < pivot["mass"] - if_lost
    return when(pivot_wins | (rival["size"] == 0), won_by(pivot, rival)).otherwise(
        won_by(rival, pivot)
    )

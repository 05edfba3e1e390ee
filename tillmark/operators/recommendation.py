"""Next-item recommendations from item-to-item transitions, with a popularity fallback."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from tillmark.functions.columns import desc_nulls_last_keys
from tillmark.operators import windows
from tillmark.operators.joins import skew_join
from tillmark.operators.ranking import top_k_per_group
from tillmark.sources.scratch import drop_scratch_tables, materialize

# Each item counts as a transition from each of the two preceding items. Scoring uses a user's last
# three items, halving the weight with each step back.
_FOLLOWED_ITEMS, _VOTING_ITEMS, _DECAY = 2, 3, 0.5
# Pseudo-count added to each item's transition total. Transitions seen once are dropped as noise.
_TRANSITION_SMOOTHING = 10


def recommend_next(
    histories: DataFrame,
    user: str,
    item: str,
    step: str,
    k: int,
    max_transitions: int = 100,
) -> DataFrame:
    """Return ``user``, ``place`` and ``item`` for each user's top ``k`` unseen items.

    ``histories`` is a materialized table of each user's distinct items, numbered from 1 by
    ``step``. The model keeps each item's ``max_transitions`` most likely next items, learned from
    all rows. An item's score is its share of all rows plus its weighted transition probabilities
    from the user's most recent items. Lists are padded with popular items, so one is shorter than
    ``k`` only if the user has no unseen items left. No stage generates all pairs of a user's items,
    so the cost is linear in history length.
    """
    interactions = histories.select(user, item, step).toDF("user", "item", "step")
    sequences = windows.ordered_groups(interactions, ["user"], ["step"]).with_columns(
        length=windows.group_size(),
        recent=windows.recent_values("item", _FOLLOWED_ITEMS + 1),
    )
    sequences = materialize(sequences.rows)
    transitions = materialize(_top_transitions(sequences, max_transitions))
    popularity = _rank_by_popularity(interactions)

    recent_items = sequences.where(f"step > length - {_VOTING_ITEMS}").selectExpr(
        "user", "item AS earlier", f"pow({_DECAY}, length - step) AS strength"
    )
    transition_scores = skew_join(recent_items, transitions, ["earlier"]).selectExpr(
        "user", "item", "strength * chance AS score"
    )
    # For a user with n items, the k + n most popular items include at least k unseen ones.
    rank_range = f"sequence(if(step = 1, 1, step + {k}), step + {k})"
    ranks = interactions.selectExpr("user", f"explode({rank_range}) AS rank")
    fallback = skew_join(ranks, popularity, ["rank"]).selectExpr(
        "user", "item", "share AS score"
    )
    candidates = (
        transition_scores.unionByName(fallback)
        .unionByName(interactions, allowMissingColumns=True)
        .groupBy("user", "item")
        .agg(F.round(F.sum("score"), 14).alias("score"), count("step").alias("owned"))
        .where("owned = 0")
    )
    top_items = top_k_per_group(candidates, ["user"], [desc("score"), "item"], k)
    return top_items.selectExpr("user", "int(place)", "item").toDF(user, "place", item)


def _top_transitions(sequences: DataFrame, max_transitions: int) -> DataFrame:
    source_item = f"explode(slice(recent, 2, {_FOLLOWED_ITEMS})) AS earlier"
    transitions = sequences.selectExpr(source_item, "item")
    repeated = transitions.groupBy("earlier", "item").count().where("count > 1")
    totals = transitions.groupBy("earlier").agg(count("*").alias("total"))
    return (
        top_k_per_group(repeated, ["earlier"], [desc("count"), "item"], max_transitions)
        .join(totals, "earlier")
        .selectExpr(
            "earlier",
            "item",
            f"(count - 1) / (total + {_TRANSITION_SMOOTHING}) AS chance",
        )
    )


def _rank_by_popularity(interactions: DataFrame) -> DataFrame:
    """Return a materialized table of each ``item``, its ``rank`` and its ``share`` of all rows."""
    counts = materialize(interactions.groupBy("item").count())
    ranked = windows.ordered_groups(
        counts, [], [*desc_nulls_last_keys("count"), "item"]
    ).with_columns(
        rank=windows.row_number(), total=windows.overall(windows.SUM, "count")
    )
    popularity = materialize(
        ranked.rows.selectExpr("item", "rank", "count / total AS share")
    )
    drop_scratch_tables(counts)
    return popularity

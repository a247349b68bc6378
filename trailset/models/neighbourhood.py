"""A recommender based on repeat interactions and item-to-item transitions in customer histories.

A customer's *affinity* for an item is its share of their history, weighted by recency and action type. An
item's score is the maximum of three signals: the customer's affinity for it, a transition to it from an item
they have an affinity for, and its global popularity.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    element_at,
    explode,
    expr,
    inline,
    inline_outer,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from trailset.functions.sequences import (
    SEQUENCE_COLUMNS,
    unzip_entries,
    consecutive_item_pairs,
)
from trailset.operators.ranking import top_per_group
from trailset.operators.skew import salted_lookup_join
from trailset.sources.scratch import stage

# Popularity is only a fallback, for slots that the customer's own history does not fill.
POPULARITY_WEIGHT = 0.01
# Scores are rounded so that floating-point summation order does not break ties.
DIGITS = 12


@dataclass(frozen=True)
class AffinityWeights:
    """An entry at rank r has weight ``by_type / r ** decay``. ``by_type`` holds the click, cart and order weights."""

    decay: float
    by_type: tuple[float, float, float]


# The next action depends mostly on the last few, while long-term preferences reflect the whole history.
NEXT_ACTION_WEIGHTS = AffinityWeights(decay=1.5, by_type=(1.0, 1.0, 1.0))
PREFERENCE_WEIGHTS = AffinityWeights(decay=0.5, by_type=(1.0, 2.0, 2.0))


def recommend(
    histories: DataFrame, k: int = 10, weights: AffinityWeights = PREFERENCE_WEIGHTS
) -> DataFrame:
    """Return the top ``k`` items for each non-empty history as ``(customer_id, item_rank, item_id, score)``."""
    return _top_k_items(
        stage(
            histories.select("customer_id", *unzip_entries(*SEQUENCE_COLUMNS)),
            "histories",
        ),
        k,
        weights,
    )


def predict_held_out_entries(
    histories: DataFrame, k: int = 10, weights: AffinityWeights = NEXT_ACTION_WEIGHTS
) -> DataFrame:
    """Hold out each history's latest entry, fit on the rest, and return the actual item with ``k`` predictions."""
    split = histories.filter(size("entries") >= 2).selectExpr(
        "customer_id",
        "entries[0].item_id AS actual_item",
        "slice(entries, 2, size(entries)) AS entries",
    )
    split = stage(
        split.select("customer_id", "actual_item", *unzip_entries(*SEQUENCE_COLUMNS)),
        "histories",
    )
    predictions = (
        _top_k_items(split.drop("actual_item"), k, weights)
        .groupBy("customer_id")
        .agg(
            sort_array(collect_list(struct("item_rank", "item_id")))["item_id"].alias(
                "predicted_items"
            )
        )
    )
    return split.select("customer_id", "actual_item").join(predictions, "customer_id")


def _top_k_items(sequences: DataFrame, k: int, weights: AffinityWeights) -> DataFrame:
    """Return each customer's top ``k`` items over the whole catalogue, scoring only a small candidate set.

    Scores are maxima, so the top ``k`` per signal suffice. A transition scores lower than its source item, so only
    transitions from the customer's ``k`` highest-affinity items can reach the top ``k``.
    """
    top_affinities = stage(_top_k_affinities(sequences, k, weights), "favourites")
    transition_candidates = salted_lookup_join(
        top_affinities, _top_k_transitions(sequences, k), ["item_id"]
    ).select("customer_id", "later", col("score") * col("chance"))
    popular_candidates = sequences.select(
        "customer_id", inline_outer(_top_k_popular_items(sequences, k).scalar())
    ).select("customer_id", "item_id", POPULARITY_WEIGHT * col("share"))
    scored = (
        top_affinities.union(transition_candidates)
        .union(popular_candidates)
        .repartition("customer_id")
        .groupBy("customer_id", "item_id")
        .agg(F.round(F.max("score"), DIGITS).alias("score"))
    )
    top_items = top_per_group(
        scored, ["customer_id"], [desc("score"), "item_id"], k, "item_rank"
    )
    return top_items.select("customer_id", "item_rank", "item_id", "score")


def _top_k_affinities(
    sequences: DataFrame, k: int, weights: AffinityWeights
) -> DataFrame:
    """Return each customer's ``k`` highest affinities as ``(customer_id, item_id, score)``.

    Histories are repartitioned by customer before they are exploded, so later steps need no further shuffle.
    """
    entries = sequences.repartition("customer_id").select(
        "customer_id",
        "action_types",
        posexplode("action_items").alias("place", "item_id"),
    )
    type_weight = element_at(lit(list(weights.by_type)), expr("action_types[place]"))
    share = col("weight") / F.sum("weight").over(Window.partitionBy("customer_id"))
    affinities = (
        entries.groupBy("customer_id", "item_id")
        .agg(
            F.sum(type_weight / F.pow(col("place") + 1, weights.decay)).alias("weight")
        )
        .select("customer_id", "item_id", F.round(share, DIGITS).alias("score"))
    )
    return top_per_group(
        affinities, ["customer_id"], [desc("score"), "item_id"], k, "place"
    ).drop("place")


def _top_k_transitions(sequences: DataFrame, k: int) -> DataFrame:
    """Return ``(item_id, later, chance)``: transition probabilities to each item's ``k`` most frequent successors."""
    transitions = sequences.select(inline(consecutive_item_pairs())).filter(
        "earlier != later"
    )
    counts = transitions.groupBy(col("earlier").alias("item_id"), "later").count()
    totals = counts.groupBy("item_id").agg(F.sum("count").alias("total"))
    top_transitions = top_per_group(
        counts, ["item_id"], [desc("count"), "later"], k, "place"
    )
    # Smooth by adding one to the denominator, so a single observation does not get probability 1.
    return top_transitions.join(totals, "item_id").selectExpr(
        "item_id", "later", "count / (total + 1) AS chance"
    )


def _top_k_popular_items(sequences: DataFrame, k: int) -> DataFrame:
    """Return one row with an array of the ``k`` most frequent items, each with its share of their combined count."""
    counts = (
        sequences.select(explode("action_items").alias("item_id"))
        .groupBy("item_id")
        .count()
    )
    top_items = counts.orderBy(desc("count"), "item_id").limit(k)
    aggregated = top_items.agg(
        collect_list(struct("item_id", "count")).alias("top"),
        F.sum("count").alias("total"),
    )
    return aggregated.selectExpr(
        "transform(top, item -> struct(item.item_id AS item_id, item.count / total AS share))"
    )

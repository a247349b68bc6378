"""Item embeddings learned from consecutive items in customer histories.

Each item is initialised with a random vector, then iteratively updated to the weighted sum of its neighbours, as
in FastRP (Chen et al., 2019). The vectors stay in a distributed DataFrame throughout, so unlike with Word2Vec the
catalogue does not have to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    sqrt,
    transform,
    zip_with,
)

from trailset.functions.sequences import unzip_entries, consecutive_item_pairs
from trailset.operators.graphs import MessagePassingGraph
from trailset.operators.skew import broadcast_or_salted_join
from trailset.sources.scratch import stage


def compute_item_embeddings(
    histories: DataFrame, dimensions: int = 32, min_entries: int = 5, steps: int = 4
) -> DataFrame:
    """Return ``(item_id, occurrences, embedding)``, L2-normalised, for items with at least ``min_entries`` entries."""
    sequences = stage(histories.select(*unzip_entries("action_items")), "histories")
    counts = (
        sequences.select(explode("action_items").alias("node")).groupBy("node").count()
    )
    items = stage(counts.filter(col("count") >= min_entries), "items")
    num_items = items.count()

    vectors = items.select(
        "node", _l2_normalise(_random_vector(dimensions)).alias("vector")
    )
    weighted_sum = array(
        *[expr(f"sum(weight * vector[{axis}])") for axis in range(dimensions)]
    )
    with MessagePassingGraph(
        _build_neighbour_edges(sequences, items, num_items),
        num_items,
        values_per_node=dimensions,
        steps=steps,
    ) as graph:
        for _ in range(steps):
            aggregated = (
                graph.carrying(vectors)
                .groupBy(col("target").alias("node"))
                .agg(weighted_sum.alias("vector"))
            )
            vectors = _centre_vectors(
                stage(
                    aggregated.withColumn("vector", _l2_normalise(col("vector"))),
                    "vectors",
                ),
                dimensions,
            )
    return vectors.join(items, "node").selectExpr(
        "node AS item_id", "count AS occurrences", "vector AS embedding"
    )


def _build_neighbour_edges(
    sequences: DataFrame, items: DataFrame, num_items: int
) -> DataFrame:
    """Build bidirectional edges between consecutive items, plus self-loops so isolated items are not dropped.

    Popular items co-occur with almost everything, so edges are down-weighted by the frequency of their source.
    """
    neighbours = sequences.select(inline(consecutive_item_pairs())).filter(
        "earlier != later"
    )
    edges = (
        neighbours.selectExpr(
            "stack(2, earlier, later, later, earlier) AS (source, target)"
        )
        .union(items.select("node", "node"))
        .groupBy("source", "target")
        .agg(count("*").alias("meetings"))
    )
    edges = broadcast_or_salted_join(
        stage(edges, "neighbours"),
        items.selectExpr("node AS target"),
        num_items,
        ["target"],
        "semi",
    )
    return broadcast_or_salted_join(
        edges, items.withColumnRenamed("node", "source"), num_items, ["source"]
    ).selectExpr("source", "target", "meetings / sqrt(count) AS weight")


def _centre_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Subtract the mean vector and renormalise, so the embeddings do not collapse onto one direction.

    A small jitter from the initial random vector keeps a vector equal to the mean from becoming zero.
    """
    mean = vectors.select(
        array(*[expr(f"avg(vector[{axis}])") for axis in range(dimensions)])
    ).scalar()
    centred = zip_with("vector", "mean", lambda value, mean_value: value - mean_value)
    jittered = zip_with(
        centred, _random_vector(dimensions), lambda value, noise: value + 1e-6 * noise
    )
    return vectors.withColumn("mean", mean).select(
        "node", _l2_normalise(jittered).alias("vector")
    )


def _random_vector(dimensions: int) -> Column:
    """Hash the item id to a vector of values in [-1, 1], deterministic across runs and task retries."""
    return expr(
        f"transform(sequence(1, {dimensions}), axis -> xxhash64(node, axis) / pow(2, 63))"
    )


def _l2_normalise(vector: Column) -> Column:
    return aggregate(
        vector,
        lit(0.0),
        lambda acc, x: acc + x * x,
        lambda squared_norm: transform(
            vector, lambda x: x / greatest(sqrt(squared_norm), lit(1e-100))
        ),
    )

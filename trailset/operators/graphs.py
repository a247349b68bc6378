"""Iterative algorithms on product graphs. Lineage is truncated by staging tables in shared scratch space."""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from trailset.operators.skew import broadcast_or_salted_join, fits_broadcast
from trailset.sources.scratch import stage

STEPS_PER_STAGE = 5
# Tasks stream their edges, so tiles can be large. Fewer tiles mean less data shuffled per iteration.
EDGES_PER_TILE = 16_000_000


class MessagePassingGraph:
    """Edges ``(source, target, ...)`` prepared for iterative message passing.

    Node values are broadcast if ``nodes`` rows of ``values_per_node`` numbers, summed over all ``steps``, fit the
    broadcast limit. Otherwise the edges are partitioned into a 2D grid (rows by target, columns by source), sorted and
    persisted until the ``with`` block exits. Each iteration then shuffles a node's value once per row and its partial
    sum once per column instead of once per edge, and a high-degree node's edges are spread across a whole row or
    column. Lost partitions are recomputed from the staged edges. A null id is treated as a regular node.
    """

    def __init__(
        self, edges: DataFrame, nodes: int, values_per_node: int, steps: int = 1
    ) -> None:
        self.edges = stage(edges, "links")
        self._rows = self._columns = 0
        if not fits_broadcast(nodes * steps, 1 + values_per_node):
            num_edges = self.edges.count()
            num_tiles = max(
                ceil(num_edges / EDGES_PER_TILE),
                edges.sparkSession.sparkContext.defaultParallelism,
            )
            # Cap the grid rows near the average degree, or most replicated node values would match no edge.
            self._rows = min(ceil(sqrt(num_tiles)), num_edges // max(nodes, 1) + 1)
            self._columns = round(num_tiles / self._rows)
            tiled_edges = self._tiled(
                self.edges.withColumn("row", _band("target", self._rows)), "source"
            )
            # Match the ordering required by the null-safe sort-merge join.
            sort_keys = coalesce("source", lit(0)), isnull("source"), "tile"
            self.edges = tiled_edges.sortWithinPartitions(*sort_keys).persist()
            self.edges.count()

    def __enter__(self) -> MessagePassingGraph:
        return self

    def __exit__(self, *_: object) -> None:
        self.edges.unpersist()

    def carrying(self, node_values: DataFrame) -> DataFrame:
        """Join each edge to its source node's values. ``node_values`` has one row per ``node``."""
        on_source = col("source").eqNullSafe(col("node"))
        if not self._rows:
            return self.edges.join(broadcast(node_values), on_source).drop("node")
        replicas = self._tiled(
            node_values.withColumn("row", explode(lit(list(range(self._rows))))), "node"
        )
        replicas = replicas.withColumnRenamed("tile", "sent_to").hint("merge")
        return self.edges.join(
            replicas, on_source & (col("tile") == col("sent_to"))
        ).drop("node", "tile", "sent_to")

    def _tiled(self, rows: DataFrame, source: str) -> DataFrame:
        tile = (col("row") * self._columns + _band(source, self._columns)).cast("int")
        return (
            rows.withColumn("tile", tile)
            .drop("row")
            .repartitionById(self._rows * self._columns, "tile")
        )


def _band(node_column: str, num_buckets: int) -> Column:
    return pmod(xxhash64(col(node_column).cast("bigint")), lit(num_buckets))


def page_rank(
    nodes: DataFrame, edges: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``(node, score)`` after ``steps`` PageRank iterations on ``nodes`` and edges ``(source, target, weight)``.

    The uniformly redistributed mass (teleportation and dangling-node scores) is held by a virtual node with a null
    id and an edge to every node. Any mass sent to a dangling node is also sent to the virtual node for the next
    iteration. Each iteration is then one join and one sum, with nothing collected to the driver in between.
    """
    out_weights = edges.selectExpr("source AS node", "weight").unionByName(
        nodes.withColumn("weight", lit(0))
    )
    outflow = stage(
        out_weights.groupBy("node").agg(F.sum("weight").alias("outflow")), "outflow"
    )
    num_nodes, num_dangling = outflow.agg(
        count("*"), count_if(col("outflow") == 0)
    ).first()
    uniform_prob = 1 / max(num_nodes, 1)
    virtual_node = lit(None).cast("bigint")

    edge_transitions = broadcast_or_salted_join(
        edges, outflow.withColumnRenamed("node", "source"), num_nodes, ["source"]
    ).select(
        "source", "target", (damping * col("weight") / col("outflow")).alias("share")
    )
    transitions = edge_transitions.union(
        outflow.select(virtual_node, "node", lit(uniform_prob))
    )
    dangling_transitions = (
        broadcast_or_salted_join(
            transitions,
            outflow.filter("outflow = 0").selectExpr("node AS target"),
            num_dangling,
            ["target"],
            "semi",
        )
        .groupBy("source")
        .agg(virtual_node.alias("target"), (damping * F.sum("share")).alias("share"))
    )
    # Without dangling nodes the virtual node has no incoming edges, so a zero-weight self-loop preserves its row.
    one_row = nodes.sparkSession.range(1, numPartitions=1)
    transitions = transitions.union(dangling_transitions).union(
        one_row.select(virtual_node, virtual_node, lit(0.0))
    )

    virtual_score = one_row.select(
        virtual_node, lit(1 - damping + damping * uniform_prob * num_dangling)
    )
    scores = outflow.select("node", lit(uniform_prob).alias("score")).union(
        virtual_score
    )
    next_score = F.sum(col("share") * col("score")) + when(
        isnull("target"), 1 - damping
    ).otherwise(0.0)
    with MessagePassingGraph(
        transitions, num_nodes, values_per_node=1, steps=steps
    ) as graph:
        for iteration in range(1, steps + 1):
            scores = (
                graph.carrying(scores)
                .groupBy("target")
                .agg(next_score)
                .toDF("node", "score")
            )
            if iteration % STEPS_PER_STAGE == 0 or iteration == steps:
                scores = stage(scores, "scores")
    return scores.filter("node IS NOT NULL")


def connected_components(edges: DataFrame, max_edges: int | None = None) -> DataFrame:
    """Return ``(node, component)`` for the endpoints of edges ``(a, b)``. Each component takes one member's id.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each iteration, every node merges into the member
    of its neighbourhood with the smallest hash. The graph shrinks by a constant factor per iteration in expectation,
    so even long chains take O(log n) iterations, and a high-degree node's neighbours are never expanded into pairs.
    ``max_edges`` is an optional upper bound on the number of edges, used only to size files.
    """
    mappings: list[tuple[DataFrame, int]] = []
    edges = stage(edges.filter("a != b"), "edges", max_edges)
    while (num_edges := edges.count()) or not mappings:
        mapping = stage(
            _merge_targets(edges, seed=len(mappings)), "merges", 2 * num_edges
        )
        mappings.append((mapping, mapping.count()))
        for endpoint in ("a", "b"):
            edges = _relabel_nodes(edges, endpoint, *mappings[-1])
        remaining_edges = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = stage(remaining_edges.distinct(), "edges", num_edges)

    components, num_nodes = mappings.pop()
    for mapping, mapping_size in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components, num_nodes)
        num_nodes = mapping_size
    return components


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, component)``, choosing the id with the smallest hash among each node and its neighbours."""
    node_key, neighbour_key = (
        f"struct(xxhash64({name}, {seed}) AS draw, {name} AS id)"
        for name in ("node", "other")
    )
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    return symmetric_edges.groupBy("node").agg(
        expr(f"min(least({node_key}, {neighbour_key})).id AS component")
    )


def _relabel_nodes(
    rows: DataFrame, column: str, mapping: DataFrame, mapping_size: int
) -> DataFrame:
    targets = mapping.selectExpr(f"node AS {column}", "component AS merged_into")
    joined = broadcast_or_salted_join(rows, targets, mapping_size, [column], "left")
    return joined.withColumn(column, coalesce("merged_into", column)).select(
        rows.columns
    )

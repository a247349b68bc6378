"""Distributed training, batch scoring and carousel reranking for the sequence transformer.

Training uses local SGD with model averaging. Each example is assigned by content hash to one step of the epoch and
one model replica (``copy``). In each step, every replica trains on its shard in a separate task, and Spark averages
the weights by chunk. The result therefore depends on the data and settings, not on the cluster or the partitioning.

A small item embedding table is broadcast with the other weights. For larger catalogues, each product has its own
embedding in a distributed table. A join gives each task only the embeddings its examples reference, and Spark sums
the updates by product, so only the layer's few thousand weights are collected to the driver.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    size,
    xxhash64,
)

from trailset.models import attention, attention_tasks
from trailset.models.attention import Network
from trailset.models.attention_tasks import (
    CHANGE_SCHEMA,
    CHUNK,
    UPDATE_SCHEMA,
    score_joined_share,
    score_share,
    starting_vectors,
    train_copy,
    train_joined_copy,
)
from trailset.models.evaluation import measure
from trailset.operators.impressions import labelled_carousels
from trailset.operators.training_rows import with_sequences
from trailset.session import overridden, register_pickle_by_value
from trailset.settings import DEFAULT_SPEC, PADDING, HistorySpec
from trailset.sources.folders import Folder
from trailset.sources.parquet import write_parquet, write_table
from trailset.sources.scratch import scratch_folder, stage

# Weights are broadcast as 32-bit floats, so this caps the broadcast at 32 MB. Larger models join item embeddings.
MAX_BROADCAST_WEIGHTS = 8 * 1024 * 1024
# Hash bits of the random embedding table used to initialise distributed embeddings.
STARTING_BITS = 14
# Number of carousels per shard when scoring with distributed embeddings.
CAROUSELS_PER_SHARD = 5000
# Minimum number of embedding table rows per product, to limit hash collisions.
VECTORS_PER_ITEM = 4
EXAMPLE_COLUMNS = ("action_items", "action_types", "items", "labels")
# By default, Spark keeps shuffle files until garbage collection, so they accumulate on disk across steps.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

register_pickle_by_value(attention)
register_pickle_by_value(attention_tasks)


class EpochMetrics(NamedTuple):
    """Metrics for one epoch of the learning curve. Losses are mean log losses per impression."""

    epoch: int
    training_rows: int
    training_loss: float | None
    holdout_rows: int | None = None
    holdout_loss: float | None = None
    holdout_auc: float | None = None


CURVE_SCHEMA = (
    "epoch int, training_rows bigint, training_loss double, holdout_rows bigint, holdout_loss double, "
    "holdout_auc double"
)


def learning_curve_to_df(spark: SparkSession, curve: list[EpochMetrics]) -> DataFrame:
    """Convert the learning curve to a DataFrame with one row per epoch."""
    return spark.createDataFrame(
        pa.Table.from_pylist([metrics._asdict() for metrics in curve]), CURVE_SCHEMA
    )


def examples_from_logs(
    impressions: DataFrame, actions: DataFrame, spec: HistorySpec = DEFAULT_SPEC
) -> DataFrame:
    """Build one example per carousel, with its ``items``, their ``labels`` and the shared action history."""
    return with_sequences(labelled_carousels(impressions), actions, spec).drop("day")


def examples_from_training_set(training_set: DataFrame) -> DataFrame:
    """Convert each padded row of a saved training set to a single-item example."""
    array_columns = {"items": array("impression_item"), "labels": array("is_order")}
    return training_set.withColumns(array_columns).drop("impression_item", "is_order")


@dataclass(frozen=True)
class SequenceModel:
    """A network together with its weights.

    ``vectors`` is an optional ``(item_id, vector)`` table that overrides the hashed embeddings of its items.
    """

    network: Network
    weights: np.ndarray
    vectors: DataFrame | None = None

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory at ``path``."""
        chunks = np.split(self.weights, range(CHUNK, len(self.weights), CHUNK))
        table = pa.table({"chunk": range(len(chunks)), "weights": chunks})
        write_table(spark.createDataFrame(table), f"{path}/weights")
        if self.vectors is not None:
            write_parquet(self.vectors, f"{path}/vectors")
        Folder(spark, path).publish_text(
            "network.json", json.dumps(asdict(self.network))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SequenceModel:
        network = Network(**json.loads(Folder(spark, path).read_text("network.json")))
        vectors = (
            spark.read.parquet(f"{path}/vectors")
            if Folder(spark, f"{path}/vectors").exists()
            else None
        )
        return cls(
            network,
            _assemble_weights(spark.read.parquet(f"{path}/weights").toArrow()),
            vectors,
        )

    def score(self, examples: DataFrame) -> DataFrame:
        """Replace each example's history with ``scores``, the predicted order probability of each item."""
        network = self.network
        bc_weights = examples.sparkSession.sparkContext.broadcast(self.weights)
        passthrough = examples.drop("action_items", "action_types")
        schema = passthrough.withColumn(
            "scores", lit(None).cast("array<double>")
        ).schema
        if self.vectors is None:
            return examples.mapInArrow(
                lambda batches: score_share(batches, network, bc_weights.value), schema
            )
        # Materialise the shard ids so that both sides of the join and any retries see the same assignment.
        shard_id = expr(f"monotonically_increasing_id() DIV {CAROUSELS_PER_SHARD}")
        shards = stage(examples.withColumn("_share", shard_id), "scoring-shares")
        num_partitions = max(ceil(shards.count() / CAROUSELS_PER_SHARD), 1)
        embeddings = _build_embedding_requests(shards, "_share").join(
            self.vectors.hint("merge"), "item_id"
        )
        return (
            shards.repartition(num_partitions, "_share")
            .groupBy("_share")
            .cogroup(embeddings.repartition(num_partitions, "asker").groupBy("asker"))
            .applyInArrow(
                lambda shard, vectors: score_joined_share(
                    shard.drop("_share"), vectors, network, bc_weights.value
                ),
                schema,
            )
        )

    def rerank(self, examples: DataFrame) -> DataFrame:
        """Return one row per impression with its ``score``, ``logged_rank`` and ``model_rank`` in the carousel."""
        ranked_indices = "array_sort(transform(scores, (score, place) -> struct(-score AS negated, place))).place"
        return (
            self.score(examples)
            .selectExpr("*", f"posexplode({ranked_indices}) AS (rank, place)")
            .selectExpr(
                "dt",
                "customer_id",
                "ranking_id",
                "items[place] AS impression_item",
                "labels[place] AS is_order",
                "scores[place] AS score",
                "place + 1 AS logged_rank",
                "rank + 1 AS model_rank",
            )
        )


def build_network(examples: DataFrame) -> Network:
    """Build a network with an embedding table sized for the number of distinct products in ``examples``."""
    num_products = (
        examples.select(explode(array_union("action_items", "items")))
        .distinct()
        .count()
    )
    return Network(item_bits=(VECTORS_PER_ITEM * max(num_products, 1) - 1).bit_length())


def train(
    examples: DataFrame,
    holdout: DataFrame | None = None,
    network: Network | None = None,
    epochs: int = 3,
    learning_rate: float = 0.04,
    batch_size: int = 16,
    seed: int = 0,
    carousels_per_copy: int = 2000,
    min_copies: int = 4,
) -> tuple[SequenceModel, list[EpochMetrics]]:
    """Train on all ``examples`` and return the model and its learning curve. ``holdout`` is for evaluation only.

    Each replica trains on up to roughly ``carousels_per_copy`` examples before averaging. Given n such shards, each
    step trains n^(2/3) replicas in parallel, and at least ``min_copies``, so more data means both more tasks and more
    frequent averaging. ``network`` defaults to ``build_network(examples)``. If its embedding table is too large to
    broadcast, the model uses a distributed ``vectors`` table with one embedding per product instead.
    """
    network = network or build_network(examples)
    num_shards = max(ceil(examples.count() / carousels_per_copy), 1)
    copies = max(ceil(num_shards ** (2 / 3)), min_copies)
    steps = _shard_examples(examples, ceil(num_shards / copies), copies, seed)

    if network.size <= MAX_BROADCAST_WEIGHTS:
        model = SequenceModel(network, network.initial_weights(seed))
        train_step = _train_step
    else:
        model = _init_joined_model(examples, network, seed)
        train_step = _train_joined_step
        steps = [_prepare_joined_step(step) for step in steps]

    curve = []
    with overridden(examples.sparkSession, SHUFFLE_CLEANUP_CONF):
        for epoch in range(1, epochs + 1):
            num_rows, loss = 0, 0.0
            for step in steps:
                model, step_rows, step_loss = train_step(
                    model, step, copies, learning_rate / epoch, batch_size
                )
                num_rows, loss = num_rows + step_rows, loss + step_loss
            holdout_metrics = () if holdout is None else measure(model.rerank(holdout))
            curve.append(
                EpochMetrics(
                    epoch,
                    num_rows,
                    loss / num_rows if num_rows else None,
                    *holdout_metrics,
                )
            )
    return model, curve


def _shard_examples(
    examples: DataFrame, num_steps: int, copies: int, seed: int
) -> list[DataFrame]:
    """Return each step's deduplicated examples with their replica id (``copy``) and count (``repeats``)."""
    sharded = (
        examples.groupBy(*EXAMPLE_COLUMNS)
        .agg(count("*").alias("repeats"))
        .withColumn("draw", xxhash64(lit(seed), *EXAMPLE_COLUMNS))
        .selectExpr(
            "*",
            f"int(pmod(draw, {copies})) AS copy",
            f"pmod(draw DIV {copies}, {num_steps}) AS step",
        )
    )
    path = scratch_folder(examples.sparkSession, "dealt-examples")
    write_parquet(sharded, path, ["step"], compression="snappy")
    staged = examples.sparkSession.read.schema(sharded.schema).parquet(path)
    return [staged.filter(col("step") == step) for step in range(num_steps)]


def _train_step(
    model: SequenceModel,
    examples: DataFrame,
    copies: int,
    learning_rate: float,
    batch_size: int,
) -> tuple[SequenceModel, int, float]:
    """Train the replicas for one step and return the averaged model, impression count and total loss."""
    network = model.network
    bc_weights = examples.sparkSession.sparkContext.broadcast(model.weights)
    trained = (
        examples.repartitionById(copies, "copy")
        .groupBy("copy")
        .applyInArrow(
            lambda shard: train_copy(
                shard, network, bc_weights.value, learning_rate, batch_size
            ),
            UPDATE_SCHEMA,
        )
    )
    mean = vector_to_array(
        Summarizer.mean(array_to_vector("weights"), col("rows").cast("double")),
        "float32",
    )
    totals = [F.sum(name).alias(name) for name in ("rows", "loss")]
    averaged = trained.groupBy("chunk").agg(mean.alias("weights"), *totals).toArrow()
    bc_weights.unpersist()
    if averaged.num_rows == 0:
        return model, 0, 0.0
    return (
        SequenceModel(network, _assemble_weights(averaged)),
        averaged["rows"][0].as_py(),
        averaged["loss"][0].as_py(),
    )


class _JoinedStep(NamedTuple):
    """Inputs to one training step: its examples, each replica's embedding requests and the impression count."""

    examples: DataFrame
    mentions: DataFrame
    rows: int


def _prepare_joined_step(examples: DataFrame) -> _JoinedStep:
    (num_rows,) = examples.agg(F.sum(size("labels") * col("repeats"))).first()
    return _JoinedStep(
        examples,
        stage(_build_embedding_requests(examples, "copy"), "mentions"),
        num_rows or 0,
    )


def _explode_item_ids() -> Column:
    """Explode an example's distinct item ids plus the padding id, whose embedding the start token also uses."""
    padding = array(lit(PADDING).cast("bigint"))
    return explode(array_union(concat(padding, "items"), "action_items")).alias(
        "item_id"
    )


def _build_embedding_requests(examples: DataFrame, group_column: str) -> DataFrame:
    """Return one ``(asker, item_id)`` row for each embedding that a group of examples needs."""
    return examples.select(
        col(group_column).alias("asker"), _explode_item_ids()
    ).distinct()


def _init_joined_model(
    examples: DataFrame, network: Network, seed: int
) -> SequenceModel:
    """Initialise a model with a separate embedding for every item in ``examples``."""
    network = replace(network, item_bits=min(network.item_bits, STARTING_BITS))
    weights = network.initial_weights(seed)
    vectors = (
        examples.select(_explode_item_ids())
        .distinct()
        .mapInArrow(
            lambda batches: starting_vectors(batches, network, weights),
            "item_id bigint, vector array<float>",
        )
    )
    return SequenceModel(network, weights, stage(vectors, "item-vectors"))


def _train_joined_step(
    model: SequenceModel,
    step: _JoinedStep,
    copies: int,
    learning_rate: float,
    batch_size: int,
) -> tuple[SequenceModel, int, float]:
    """Like ``_train_step``, but for distributed ``vectors``: average by adding each replica's weighted delta."""
    examples, requests, num_rows = step
    if not num_rows:
        return model, 0, 0.0
    network = model.network
    bc_weights = examples.sparkSession.sparkContext.broadcast(model.weights)
    embeddings = (
        requests.join(model.vectors.hint("merge"), "item_id")
        .repartitionById(copies, "asker")
        .groupBy("asker")
    )
    deltas = (
        examples.repartitionById(copies, "copy")
        .groupBy("copy")
        .cogroup(embeddings)
        .applyInArrow(
            lambda shard, shard_vectors: train_joined_copy(
                shard,
                shard_vectors,
                network,
                bc_weights.value,
                learning_rate,
                batch_size,
                num_rows,
            ),
            CHANGE_SCHEMA,
        )
    )
    # Each replica emits one delta per vector, so map-side aggregation would not reduce the shuffle.
    terms = deltas.unionByName(model.vectors, allowMissingColumns=True).repartition(
        copies, "item_id", "part"
    )
    vector_sum = array(
        *[expr(f"float(sum(vector[{dim}]))") for dim in range(network.width)]
    ).alias("vector")
    summed = stage(
        terms.groupBy("item_id", "part").agg(vector_sum, F.sum("loss").alias("loss")),
        "item-vectors",
    )
    bc_weights.unpersist()

    layer = summed.filter("part IS NOT NULL").toArrow().sort_by("part")
    weights = model.weights.copy()
    weights[-network.layer_size :] += (
        layer["vector"].combine_chunks().flatten().to_numpy()[: network.layer_size]
    )
    vectors = summed.filter("part IS NULL").select("item_id", "vector")
    return SequenceModel(network, weights, vectors), num_rows, layer["loss"][0].as_py()


def _assemble_weights(chunks: pa.Table) -> np.ndarray:
    return chunks.sort_by("chunk")["weights"].combine_chunks().flatten().to_numpy()

"""Text fluency scoring by masked pseudo-likelihood: each token is predicted from its left and right context.

Tokens are lowercased runs of letters and digits. A token's probability is its class probability, predicted by a window
network, times its relative frequency within that class. The most frequent tokens each get their own class, and the
rest are grouped by the kind of text they occur in. Rare tokens outside the network's vocabulary share one class. Their
counts are kept in a table that is joined to the texts, so each has its own frequency however many there are.

Spark counts every token in the corpus. The network then trains for one epoch on the distinct texts, hash-partitioned
into shards of a configured size. In each phase, every shard trains a copy of the current weights and Spark averages
the copies. The model therefore depends on the data and configuration, but not on the cluster or input partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exp,
    expr,
    floor,
    inline,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    pmod,
    rint,
    sha2,
    try_divide,
    xxhash64,
)

from trailset.llm.arrays import (
    rebatch_by_size,
    group_sums,
    to_list_array,
    is_run_start,
    counts_to_group_ids,
    rebatch_by_group,
)
from trailset.llm.frames import (
    apply_arrow_kernel,
    document_key,
    salted_join,
    broadcast_with_code,
    sanitize_text,
    join_document_results,
)
from trailset.llm.vocabulary import CONTEXT_COLUMNS, Vocabulary, tally_tokens
from trailset.llm.window_network import NetworkShape, WindowNetwork
from trailset.llm.words import find_terms
from trailset.sources.scratch import stage

SCORES_SCHEMA = (
    "n_tokens bigint, base double, rare array<struct<token bigint, repeats int>>"
)
# Logarithms are summed as fixed-point multiples of this unit, so the result is independent of summation order.
LOG_UNIT = 2.0**-28
# Shards are split into training sequences of about this many tokens. A task holds only one in memory at a time.
TRAINING_SEQUENCE_TOKENS = 100_000
COUNT_CHUNK_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Each phase uses at least ``min_shards`` shards, or more to keep each to ``shard_tokens``.

    ``vocabulary_size`` limits the tokens mapped to the network's inputs and classes; all tokens are still counted.
    """

    shape: NetworkShape = NetworkShape()
    vocabulary_size: int = 200_000
    phases: int = 3
    min_shards: int = 2
    shard_tokens: int = 1_000_000
    batch_size: int = 1024
    learning_rate: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model produced by ``train_masked_model``.

    ``rare_counts`` has ``(token, occurrences)`` for every rare token that occurs more than once. It is a table in
    scratch space and is excluded when the model is broadcast.
    """

    vocabulary: Vocabulary
    shape: NetworkShape
    weights: np.ndarray
    rare_counts: DataFrame | None


def train_masked_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> MaskedModel:
    """Train on every token in the ``text`` column. Duplicate texts count towards frequencies but are trained on once.

    Null and empty texts are ignored, and a corpus with no tokens yields an untrained model.
    """
    texts = docs.select(sanitize_text().alias("text"))
    vocabulary, rare_counts = _build_vocabulary(texts, config)
    initial_network = WindowNetwork.untrained(
        config.shape, vocabulary.class_log_shares, config.seed
    )
    model = MaskedModel(
        vocabulary, config.shape, initial_network.weights, rare_counts=None
    )
    n_shards = max(
        config.min_shards,
        math.ceil(vocabulary.uses / config.phases / config.shard_tokens),
    )
    sequences_per_phase = n_shards * max(
        1,
        math.ceil(
            vocabulary.uses / config.phases / n_shards / TRAINING_SEQUENCE_TOKENS
        ),
    )
    bucketed_texts = texts.withColumn(
        "lesson",
        pmod(
            xxhash64("text", lit(config.seed)), lit(config.phases * sequences_per_phase)
        ),
    )
    for phase in range(config.phases):
        phase_texts = bucketed_texts.filter(
            expr(f"lesson DIV {sequences_per_phase}") == phase
        ).distinct()
        model = _train_phase(
            phase_texts.withColumn("shard", col("lesson") % n_shards), model, config
        )
    return replace(model, rare_counts=rare_counts)


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add ``n_tokens``, total ``log_likelihood`` (natural log) and per-token ``pseudo_perplexity`` to ``docs``.

    Lower perplexity means closer to the corpus. A text with no tokens, such as a null or empty one, has log-likelihood
    0 and null perplexity. Duplicate rows are preserved, and other columns pass through unless they share a name with
    an output column. Unseen tokens are scored as if they occurred once in the corpus.
    """
    model_bc = broadcast_with_code(docs.sparkSession, replace(model, rare_counts=None))

    def score_batch(texts: pa.Array) -> list:
        """Score a batch of texts. ``base`` is the log-likelihood assuming each rare token has a corpus count of 1."""
        vocabulary = model_bc.value.vocabulary
        network = WindowNetwork(model_bc.value.shape, model_bc.value.weights)
        tokens, counts = find_terms(texts)
        ranks = vocabulary.ranks_of(tokens)
        is_rare = ranks == len(vocabulary.tokens)
        class_log_probs = network.log_probabilities(
            *vocabulary.for_network(ranks, network.shape.inputs), counts
        )
        in_class_log_probs = vocabulary.log_share_of_class[ranks] - is_rare * math.log(
            vocabulary.mean_rare_uses
        )
        rare_tokens = _count_tokens_by_text(
            tokens[is_rare], counts_to_group_ids(counts)[is_rare], len(counts)
        )
        return [
            counts,
            group_sums(class_log_probs + in_class_log_probs, counts),
            rare_tokens,
        ]

    def build_outputs(result: Column) -> dict[str, Column]:
        n_tokens = result["n_tokens"]
        log_likelihood = result["base"] + coalesce(result["gain"], lit(0)) * LOG_UNIT
        return {
            "n_tokens": n_tokens,
            "log_likelihood": log_likelihood,
            "pseudo_perplexity": exp(try_divide(-log_likelihood, n_tokens)),
        }

    join_key = (
        document_key() if "doc_id" in docs.columns else sha2(sanitize_text(), 256)
    )
    scored = docs.select(
        join_key.alias("document"),
        apply_arrow_kernel(score_batch, SCORES_SCHEMA, sanitize_text()).alias("scores"),
    )
    scored = stage(
        scored.select(
            "document", monotonically_increasing_id().alias("serial"), "scores.*"
        ),
        "scores",
    )
    totals = (
        scored.drop("rare")
        .join(
            _compute_rare_token_adjustments(scored, model.rare_counts), "serial", "left"
        )
        .drop("serial")
    )
    return join_document_results(
        docs, join_key, totals.dropDuplicates(["document"]), build_outputs
    )


def _count_tokens_by_text(
    tokens: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> pa.ListArray:
    """Return the distinct tokens and their counts for each text. ``text_ids`` maps each token to its text."""
    order = np.lexsort((tokens, text_ids))
    tokens, text_ids = tokens[order], text_ids[order]
    run_starts = np.flatnonzero(is_run_start(tokens) | is_run_start(text_ids))
    run_lengths = np.diff(run_starts, append=len(tokens)).astype(np.int32)
    token_counts = pa.StructArray.from_arrays(
        [tokens[run_starts], run_lengths], ["token", "repeats"]
    )
    return to_list_array(
        token_counts, np.bincount(text_ids[run_starts], minlength=n_texts)
    )


def _compute_rare_token_adjustments(
    scored: DataFrame, rare_counts: DataFrame
) -> DataFrame:
    """Return ``(serial, gain)``: the correction to ``base`` for actual rare-token counts, in units of ``LOG_UNIT``."""
    joined = salted_join(
        scored.select("serial", inline("rare")), rare_counts, "token", col("serial")
    )
    adjustment = col("repeats") * rint(log("occurrences") / LOG_UNIT).cast("bigint")
    return joined.groupBy("serial").agg(F.sum(adjustment).alias("gain"))


def _build_vocabulary(
    texts: DataFrame, config: TrainingConfig
) -> tuple[Vocabulary, DataFrame]:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(tally_tokens, rebatch_by_size(batches, "text", COUNT_CHUNK_BYTES))

    count_columns = ("uses", *CONTEXT_COLUMNS)
    counts = texts.mapInArrow(
        count_partition,
        ", ".join(f"{name} bigint" for name in ("token", *count_columns)),
    )
    counts = stage(
        counts.groupBy("token").agg(
            *(F.sum(name).alias(name) for name in count_columns)
        ),
        "token-counts",
    )

    # Prefilter rare tokens using a small frequency histogram; otherwise every task would emit its full local top-k.
    histogram = (
        counts.groupBy(floor(8 * log2("uses")))
        .agg(F.min("uses"), F.sum("uses"), count("*"))
        .collect()
    )
    min_count = total_count = n_distinct = 0
    for _, bin_min, bin_total, bin_distinct in sorted(histogram, reverse=True):
        min_count = bin_min if n_distinct < config.vocabulary_size else min_count
        total_count = total_count + bin_total
        n_distinct = n_distinct + bin_distinct
    top_tokens = (
        counts.filter(col("uses") >= min_count)
        .orderBy(desc("uses"), "token")
        .limit(config.vocabulary_size)
    )
    top_tokens = top_tokens.toArrow()
    rare_counts = counts.filter(
        col("uses").between(2, min(top_tokens["uses"].to_pylist(), default=total_count))
    )
    vocabulary = Vocabulary(top_tokens, total_count, n_distinct, config.shape.classes)
    return vocabulary, rare_counts.select("token", col("uses").alias("occurrences"))


def _train_phase(
    texts: DataFrame, model: MaskedModel, config: TrainingConfig
) -> MaskedModel:
    """Train a copy of ``model`` on each shard and apply the mean weight delta, weighted by shard token count."""
    model_bc = broadcast_with_code(texts.sparkSession, model)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_model = model_bc.value
        delta_sum = np.zeros(len(base_model.weights))
        total_tokens = 0
        keyed_sequences = (
            (sequence["shard"][0].as_py(), sequence)
            for sequence in rebatch_by_group(batches, "lesson", rows=1)
        )
        for _, shard in groupby(keyed_sequences, itemgetter(0)):
            network = WindowNetwork(base_model.shape, base_model.weights)
            shard_tokens = 0
            for chunk in rebatch_by_size(map(itemgetter(1), shard), "text"):
                ranks, counts = base_model.vocabulary.ranks(chunk["text"])
                inputs, classes = base_model.vocabulary.for_network(
                    ranks, base_model.shape.inputs
                )
                network.learn(
                    inputs, classes, counts, config.learning_rate, config.batch_size
                )
                shard_tokens += len(ranks)
            delta_sum = delta_sum + shard_tokens * (
                network.weights - base_model.weights
            ).astype(float)
            total_tokens = total_tokens + shard_tokens
        if total_tokens:
            yield pa.record_batch(
                {
                    "at": np.arange(len(delta_sum) + 1),
                    "change": np.append(delta_sum, total_tokens),
                }
            )

    sorted_texts = texts.repartition("shard").sortWithinPartitions(
        "shard", "lesson", xxhash64("text")
    )
    sums = (
        sorted_texts.mapInArrow(train_partition, "at bigint, change double")
        .groupBy("at")
        .agg(F.sum("change").alias("change"))
    )
    sums = sums.toArrow().sort_by("at")["change"].to_numpy()
    model_bc.unpersist()
    return (
        replace(
            model, weights=(model.weights + sums[:-1] / sums[-1]).astype(np.float32)
        )
        if len(sums)
        else model
    )

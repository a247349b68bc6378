"""Sharded scoring for Kneser-Ney models that are too large for a single broadcast, without pruning any n-grams.

``share + backoff * lower`` equals ``lower * backoff * (1 + share / (backoff * lower))``. A symbol's probability is
therefore the uniform probability times one factor per known preceding context and one per known n-gram ending in it.
The factors can be sharded arbitrarily, because the per-shard cross-entropies are additive.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    expr,
    flatten,
    length,
    lit,
    sort_array,
    struct,
)

from trailset.llm.arrays import to_list_array, counts_to_offsets, counts_to_group_ids
from trailset.llm.frames import apply_arrow_kernel, broadcast_with_code, sanitize_text
from trailset.llm.kneser_ney import (
    ALPHABET_SIZE,
    Alphabet,
    ModelScores,
    SortedTable,
    to_code_points,
    hash_ngram_suffixes,
    score_texts,
    hash_ngrams,
)
from trailset.sources.scratch import stage

PARTIAL_SCORES_SCHEMA = "parts array<struct<language int, entropy double>>, symbols bigint, has_letter boolean"


@dataclass(frozen=True)
class StoredModels:
    """Models staged as ``(shard, language, gram, is_context, factor)``, where ``language`` indexes ``languages``."""

    factors: DataFrame
    languages: Sequence[str]
    order: int
    shards: int

    def tables(self, shard: int) -> dict[int, SortedTable]:
        """Load one shard's factors by language. Context hashes are inverted to distinguish them from equal n-grams."""
        shard_rows = self.factors.filter(col("shard") == shard).toArrow()
        tables = {}
        for language in sorted(shard_rows["language"].unique().to_pylist()):
            language_rows = shard_rows.filter(
                pc.equal(shard_rows["language"], language)
            )
            hashes = hash_ngrams(to_code_points(language_rows["gram"], self.order))
            hashes = np.where(language_rows["is_context"].to_numpy(), ~hashes, hashes)
            sort_order = np.argsort(hashes)
            tables[language] = SortedTable(
                hashes[sort_order],
                language_rows["factor"].to_numpy()[sort_order].astype(np.float32),
            )
        return tables


def store_models(
    ngram_weights: DataFrame, order: int, shard_size: int
) -> StoredModels | None:
    """Stage ``(lang, gram, share, backoff)`` rows as shards of about ``shard_size`` factors. Return None if empty."""
    factors = stage(_build_factors(ngram_weights, order), "character-factors")
    factor_counts = sorted(factors.groupBy("lang").count().collect())
    if not factor_counts:
        return None

    # Assign each language a contiguous range of shards, so each pass over the texts looks up only a few languages.
    offsets = counts_to_offsets(np.array([size for _, size in factor_counts])).tolist()
    language_ranges = [
        (name, index, offsets[index], size)
        for index, (name, size) in enumerate(factor_counts)
    ]
    language_ranges = ngram_weights.sparkSession.createDataFrame(
        language_ranges, "lang string, language int, start bigint, size bigint"
    )
    shard = expr(
        f"(start + pmod(xxhash64(gram, is_context), size)) DIV {shard_size}"
    ).alias("shard")
    sharded = factors.join(broadcast(language_ranges), "lang").select(
        shard, "language", "gram", "is_context", "factor"
    )
    sharded = stage(
        sharded.repartition("shard").sortWithinPartitions("shard"), "character-shards"
    )
    return StoredModels(
        sharded,
        [name for name, _ in factor_counts],
        order,
        math.ceil(offsets[-1] / shard_size),
    )


def compute_partial_scores(
    docs: DataFrame, key: Column, models: StoredModels, alphabet: Alphabet
) -> DataFrame:
    """Return ``(document, parts, symbols, has_letter)`` for each value of ``key``, scanning ``docs`` once per shard."""
    order = models.order

    def score_shard(shard: int) -> DataFrame:
        shard_broadcast = broadcast_with_code(
            docs.sparkSession, (alphabet, models.tables(shard))
        )

        def score_batch(texts: pa.Array) -> list:
            local_alphabet, tables = shard_broadcast.value
            scores = score_texts(
                list(tables.values()),
                local_alphabet.read(texts, order),
                _multiply_factors,
            )
            languages = np.tile(np.array(list(tables), np.int32), len(texts))
            partial_scores = pa.StructArray.from_arrays(
                [languages, scores.entropies.ravel()], ["language", "entropy"]
            )
            return [
                to_list_array(partial_scores, np.full(len(texts), len(tables))),
                scores.symbols,
                scores.has_letter,
            ]

        scored = docs.select(
            key.alias("document"),
            apply_arrow_kernel(
                score_batch, PARTIAL_SCORES_SCHEMA, sanitize_text()
            ).alias("fit"),
        )
        scored = stage(
            scored.select("document", lit(shard).alias("shard"), "fit.*"),
            "partial-fits",
        )
        shard_broadcast.destroy()
        return scored

    shard_scores = reduce(DataFrame.union, map(score_shard, range(models.shards)))
    partial_scores = flatten(sort_array(collect_set(struct("shard", "parts")))["parts"])
    return shard_scores.groupBy("document", "symbols", "has_letter").agg(
        partial_scores.alias("parts")
    )


def merge_partial_scores(
    partial_scores: pa.ListArray,
    symbol_counts: pa.Array,
    has_letter: pa.Array,
    n_languages: int,
) -> ModelScores:
    """Sum the per-shard cross-entropies from ``compute_partial_scores`` for each document and language."""
    symbol_counts = symbol_counts.to_numpy()
    flat_scores = partial_scores.flatten()
    entropies = np.outer(
        symbol_counts > 0, np.full(n_languages, math.log2(ALPHABET_SIZE))
    )
    indices = (
        counts_to_group_ids(partial_scores.value_lengths().to_numpy()),
        flat_scores.field("language").to_numpy(),
    )
    np.add.at(entropies, indices, flat_scores.field("entropy").to_numpy())
    return ModelScores(
        entropies, symbol_counts, has_letter.to_numpy(zero_copy_only=False)
    )


def _build_factors(ngram_weights: DataFrame, order: int) -> DataFrame:
    """Return ``(lang, gram, is_context, factor)`` for every n-gram and every context."""
    levels = [
        ngram_weights.filter("length(gram) = 1").withColumn(
            "shorter", lit(1 / ALPHABET_SIZE)
        )
    ]
    for size in range(2, order + 1):
        suffix_probs = levels[-1].selectExpr(
            "lang", "gram AS ending", "share + backoff * shorter AS shorter"
        )
        grams = ngram_weights.filter(length("gram") == size).withColumn(
            "ending", expr("substring(gram, 2)")
        )
        levels.append(grams.join(suffix_probs, ["lang", "ending"]).drop("ending"))
    ngram_factors = reduce(DataFrame.unionByName, levels).selectExpr(
        "lang",
        "gram",
        "false AS is_context",
        "1 + share / (backoff * shorter) AS factor",
    )
    return ngram_factors.union(
        ngram_weights.selectExpr(
            "lang", "left(gram, length(gram) - 1)", "true", "backoff"
        ).distinct()
    )


def _multiply_factors(
    tables: Sequence[SortedTable], grams: np.ndarray
) -> list[np.ndarray]:
    """For each table, return the product of each n-gram's factors. Factors missing from the table default to 1."""
    levels = hash_ngram_suffixes(grams)
    return [
        math.prod(
            (table.get(gram_hashes, 1).astype(float) * table.get(~context_hashes, 1))[
                indices
            ]
            for gram_hashes, context_hashes, indices in levels
        )
        for table in tables
    ]

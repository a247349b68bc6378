"""Detect training documents contaminated with a benchmark's test items.

Spark builds BM25 postings for the items, and every passage of every document is queried against that index. Each
candidate item is then verified: either enough of both its question and its answer must match word for word, or there
must be one long contiguous match. The latter catches items whose inner lines were removed by line filters.

The corpus is only scanned, never shuffled. A benchmark too large for one broadcast index is searched shard by shard
with the same global weights, so the results do not depend on the shard size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from trailset.llm.arrays import (
    rebatch_by_size,
    to_list_array,
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
)
from trailset.llm.bm25_index import Bm25Index
from trailset.llm.frames import (
    apply_arrow_kernel,
    document_key,
    salted_join,
    broadcast_with_code,
    sanitize_text,
    join_document_results,
)
from trailset.llm.words import find_terms
from trailset.sources.scratch import stage

K1, B = 1.2, 0.75
# Number of extra words allowed within a leaked item, such as answer choices between the question and the answer.
GAP_WORDS = 64
# Hits within this fraction of an item's length are verified together, which keeps the cost linear in that length.
VERIFIED_TOGETHER = 0.25
EVIDENCE = ("score", "question_overlap", "answer_overlap")


@dataclass(frozen=True)
class ContaminationRules:
    """Settings for retrieving and verifying benchmark items.

    Items are indexed as entries of at most ``entry_words`` words, and documents are split into passages twice that
    long. Both use sliding windows with 50% overlap, so a quoted entry always fits within one passage. An entry is
    retrieved when it reaches the fraction ``min_score`` of its maximum BM25 score. Question and answer overlap are the
    fraction of words covered by n-grams of length ``run_words`` that also occur in the document. A retrieved item
    counts as leaked if both overlaps meet their thresholds, or if ``quoted_words`` consecutive words match. Set
    ``quoted_words`` to ``None`` to disable the second rule.
    """

    entry_words: int = 16
    min_score: float = 0.5
    run_words: int = 3
    min_question_overlap: float = 0.5
    min_answer_overlap: float = 0.5
    quoted_words: int | None = 13
    shard_words: int = 1_000_000


def flag_contamination(
    docs: DataFrame,
    items: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
    question_col: str = "text",
    answer_col: str | None = None,
) -> DataFrame:
    """Add a ``contaminated`` flag, the sorted leaked ``item_ids``, and ``leaks`` with match evidence to ``docs``.

    ``items`` must have ``item_id`` and the columns named by ``question_col`` and ``answer_col``. Without an answer
    column, each item is treated as a completion task whose last quarter is the answer. Matching ignores case and
    punctuation. Items with no words never match, and very short items match wherever their words occur. An empty
    question or answer needs no overlap, and duplicate items count once. Null or empty texts are not flagged, and
    duplicate rows are preserved. Other columns pass through unless an output has the same name. Empty ``docs`` yields
    no rows, and empty ``items`` flags no documents.
    """
    leak_struct = struct("item_id", *EVIDENCE)
    matches = _find_contamination(docs, items, rules, question_col, answer_col).groupBy(
        "document", "item_id"
    )
    matches = matches.agg(F.max(struct(*EVIDENCE)).alias("best")).select(
        "document", "item_id", "best.*"
    )
    matches = matches.groupBy("document").agg(
        sort_array(collect_list(leak_struct)).alias("leaks")
    )

    def build_outputs(result: Column) -> dict[str, Column]:
        leaks = coalesce(result["leaks"], array())
        return {
            "contaminated": result.isNotNull(),
            "item_ids": leaks["item_id"],
            "leaks": leaks,
        }

    return join_document_results(docs, document_key(), matches, build_outputs)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
    question_col: str = "text",
    answer_col: str | None = None,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``flag_contamination`` would flag, leaving the rest unchanged."""
    contaminated_keys = (
        _find_contamination(docs, items, rules, question_col, answer_col)
        .select("document")
        .distinct()
    )
    return docs.join(
        contaminated_keys, document_key() == contaminated_keys["document"], "anti"
    )


def _find_contamination(
    docs: DataFrame,
    items: DataFrame,
    rules: ContaminationRules,
    question_col: str,
    answer_col: str | None,
) -> DataFrame:
    """Return ``(document, item_id, score, question_overlap, answer_overlap)`` for every verified match."""
    parsed_items = stage(
        _parse_benchmark_items(items, question_col, answer_col, rules.entry_words),
        "test-items",
        items.count(),
    )
    num_words, num_entries = (
        total or 0
        for total in parsed_items.selectExpr(
            "sum(entries * length)", "sum(entries)"
        ).first()
    )
    texts = docs.select(document_key().alias("document"), sanitize_text().alias("text"))
    item_id = lit(None).cast(parsed_items.schema["item_id"].dataType).alias("item_id")
    match_dfs = [
        texts.select(
            "document", item_id, *(lit(0.0).alias(name) for name in EVIDENCE)
        ).limit(0)
    ]

    num_shards = math.ceil(num_words / rules.shard_words)
    postings = (
        _build_postings(parsed_items, num_entries, num_words / num_entries)
        if num_shards
        else None
    )
    for shard in range(num_shards):
        in_shard = pmod(xxhash64("item"), lit(num_shards)) == shard
        shard_items = parsed_items.filter(in_shard).toArrow()
        if len(shard_items):
            matcher = _ContaminationMatcher(
                shard_items, postings.filter(in_shard).toArrow(), rules
            )
            match_dfs.append(_scan(texts, matcher, match_dfs[0].schema.toNullable()))
    return reduce(DataFrame.union, match_dfs)


def _parse_benchmark_items(
    items: DataFrame, question_col: str, answer_col: str | None, entry_words: int
) -> DataFrame:
    """Tokenize and deduplicate items, adding the surrogate key ``item``, ``terms`` and a ``question_words`` count.

    ``stretches`` is the number of equal segments an item is split into. Each pair of adjacent segments forms an index
    entry; ``entries`` is their count and ``length`` their mean length.
    """

    def tokenize(column: str) -> Column:
        return apply_arrow_kernel(
            lambda texts: [to_list_array(*find_terms(texts))],
            "terms array<bigint>",
            sanitize_text(column),
        )["terms"]

    tokenized = items.select(
        "item_id",
        tokenize(question_col),
        tokenize(answer_col) if answer_col else array(),
    )
    question_length = size("question") if answer_col else ceil(0.75 * size("question"))
    return (
        tokenized.toDF("item_id", "question", "answer")
        .select(
            "item_id",
            concat("question", "answer").alias("terms"),
            question_length.alias("question_words"),
        )
        .filter(size("terms") > 0)
        .distinct()
        .withColumns(
            {
                "stretches": ceil(2 * size("terms") / entry_words),
                "item": monotonically_increasing_id(),
            }
        )
        .selectExpr(
            "*",
            "greatest(stretches - 1, 1) AS entries",
            "size(terms) * least(2 / stretches, 1) AS length",
        )
    )


def _build_postings(
    parsed_items: DataFrame, entries: int, mean_length: float
) -> DataFrame:
    """Materialize ``(term, item, piece, weight)`` with the BM25 weight of each term in each entry of each item."""
    estimated_rows = math.ceil(entries * mean_length)
    segment_expr = "at * stretches DIV size(terms)"
    entry_indices_expr = f"array_distinct(array(least({segment_expr}, entries - 1), greatest({segment_expr} - 1, 0)))"
    occurrences = parsed_items.select("*", posexplode("terms").alias("at", "term"))
    occurrences = occurrences.selectExpr(
        "term", "item", f"explode({entry_indices_expr}) AS piece", "length"
    )
    term_counts = stage(
        occurrences.groupBy(occurrences.columns).agg(count("*").alias("tf")),
        "term-counts",
        estimated_rows,
    )
    doc_frequencies = stage(
        term_counts.groupBy("term").agg(count("*").alias("occurrences")),
        "term-frequencies",
        estimated_rows,
    )

    idf = log1p((entries - col("occurrences") + 0.5) / (col("occurrences") + 0.5))
    saturation = (
        col("tf")
        * (K1 + 1)
        / (col("tf") + K1 * (1 - B + B * col("length") / mean_length))
    )
    term_stats = salted_join(term_counts, doc_frequencies, "term", col("item"))
    return stage(
        term_stats.select("term", "item", "piece", (idf * saturation).alias("weight")),
        "postings",
        estimated_rows,
    )


def _scan(
    texts: DataFrame, matcher: _ContaminationMatcher, schema: StructType
) -> DataFrame:
    """Match all texts against one shard, and unpersist its broadcast once the matches are materialized."""
    broadcast_matcher = broadcast_with_code(texts.sparkSession, matcher)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(broadcast_matcher.value.leaks_of, rebatch_by_size(batches, "text"))

    matches = stage(texts.mapInArrow(search, schema), "leaks")
    broadcast_matcher.unpersist()
    return matches


class _ContaminationMatcher:
    """BM25 index over one shard of items, with the item terms needed to verify candidate matches."""

    def __init__(
        self, items: pa.Table, postings: pa.Table, rules: ContaminationRules
    ) -> None:
        terms = items["terms"].combine_chunks()
        entry_counts = items["entries"].to_numpy()
        self.rules = rules
        self.item_ids = items["item_id"].combine_chunks()
        self.terms = terms.flatten().to_numpy()
        self.term_offsets = counts_to_offsets(terms.value_lengths().to_numpy())
        self.question_words = items["question_words"].to_numpy()
        passages_per_window = (VERIFIED_TOGETHER * np.diff(self.term_offsets)).astype(
            np.int64
        ) // rules.entry_words
        self.verified_words = (
            rules.entry_words * np.maximum(passages_per_window, 1)
        ).tolist()

        entry_offsets = counts_to_offsets(entry_counts)[
            pc.index_in(postings["item"], items["item"]).to_numpy()
        ]
        entries = entry_offsets + postings["piece"].to_numpy()
        posting_terms = postings["term"].to_numpy()
        weights = postings["weight"].to_numpy()
        unique_entries = _distinct_entries(
            counts_to_group_ids(entry_counts), entries, posting_terms, weights
        )
        self.item_of_entry = counts_to_group_ids(entry_counts)[unique_entries]
        keep_mask = np.isin(entries, unique_entries)
        self.index = Bm25Index(
            posting_terms[keep_mask],
            np.searchsorted(unique_entries, entries[keep_mask]),
            weights[keep_mask],
            rules.min_score,
        )

    def leaks_of(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        terms, counts = find_terms(chunk["text"])
        stride = self.rules.entry_words
        offsets = counts_to_offsets(counts)
        passage_counts = np.maximum(-(-counts // stride) - 1, 1)
        passage_rows = counts_to_group_ids(passage_counts)
        passage_offsets = counts_to_offsets(passage_counts)

        # Passage p spans segments p and p + 1 of its text, so each term belongs to at most two passage queries.
        term_ids = self.index.term_numbers(terms)
        indexed_positions = np.flatnonzero(term_ids >= 0)
        term_rows = counts_to_group_ids(counts)[indexed_positions]
        segments = (indexed_positions - offsets[term_rows]) // stride
        passages = [
            np.minimum(segments, passage_counts[term_rows] - 1),
            np.maximum(segments - 1, 0),
        ] + passage_offsets[term_rows]

        @cache
        def verify(
            row: int, item: int, start: int, end: int
        ) -> tuple[float, float] | None:
            return self._verify(
                item, terms[offsets[row] : offsets[row + 1]], start, end
            )

        best_matches = {}
        for passage, entry, score in self.index.search_many(
            passages.ravel(), np.tile(term_ids[indexed_positions], 2)
        ):
            row, item = int(passage_rows[passage]), int(self.item_of_entry[entry])
            step = self.verified_words[item]
            start = (passage - passage_offsets[row]) * stride // step * step
            overlaps = verify(row, item, start, start + step + stride)
            if overlaps:
                best_matches[row, item] = max(
                    best_matches.get((row, item), ()), (round(score, 9), *overlaps)
                )

        rows, items = np.array(list(best_matches), np.int64).reshape(-1, 2).T
        evidence = np.array(list(best_matches.values())).reshape(-1, len(EVIDENCE)).T
        columns = [
            chunk["document"].take(rows),
            self.item_ids.take(items),
            *map(pa.array, evidence),
        ]
        return pa.record_batch(columns, ["document", "item_id", *EVIDENCE])

    def _verify(
        self, item: int, text: np.ndarray, start: int, end: int
    ) -> tuple[float, float] | None:
        """Return an item's question and answer overlap with the text around a passage, or ``None`` if not leaked."""
        words = self.terms[self.term_offsets[item] : self.term_offsets[item + 1]]
        question_length = self.question_words[item]
        margin = len(words) + GAP_WORDS
        window = text[max(start - margin, 0) : end + margin].tolist()
        question_overlap, answer_overlap = (
            _overlap(part.tolist(), window, self.rules.run_words)
            for part in np.split(words, [question_length])
        )
        meets_thresholds = (
            question_overlap >= self.rules.min_question_overlap
            and answer_overlap >= self.rules.min_answer_overlap
        )
        is_quoted = self.rules.quoted_words and _overlap(
            words.tolist(), window, self.rules.quoted_words
        )
        return (
            (question_overlap, answer_overlap)
            if meets_thresholds or is_quoted
            else None
        )


def _distinct_entries(
    items: np.ndarray, entries: np.ndarray, terms: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the first index of each distinct entry per item. Duplicates would only produce redundant hits."""
    entry_hashes = mix64(items.view(np.uint64))
    np.add.at(
        entry_hashes,
        entries,
        mix64(terms.view(np.uint64) + mix64(weights.view(np.uint64))),
    )
    return np.sort(np.unique(entry_hashes, return_index=True)[1])


def _overlap(words: list[int], text: list[int], run_words: int) -> float:
    """Return the fraction of ``words`` covered by n-grams also in ``text``, with ``n = min(run_words, len(words))``."""
    if not words:
        return 1.0
    n = min(run_words, len(words))
    item_ngrams, text_ngrams = (
        zip(*(sequence[offset:] for offset in range(n))) for sequence in (words, text)
    )
    text_ngrams = set(text_ngrams)
    return len(
        {
            start + offset
            for start, ngram in enumerate(item_ngrams)
            if ngram in text_ngrams
            for offset in range(n)
        }
    ) / len(words)

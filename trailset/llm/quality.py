"""Text quality filtering: per-document metrics and removal of boilerplate lines repeated within a host."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    countDistinct,
    least,
    lit,
    xxhash64,
)

from trailset.llm.arrays import to_binary_array, group_sums, mix64, counts_to_group_ids
from trailset.llm.frames import (
    apply_arrow_kernel,
    document_key,
    salted_join,
    sanitize_text,
    with_struct_fields,
    join_document_results,
)
from trailset.llm.lines import (
    build_line_profiles,
    group_lines_by_document,
    explode_lines,
    remove_lines,
)
from trailset.llm.words import Words, find_words
from trailset.sources.scratch import stage

TEXT_METRICS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes. Any other byte starts a code point within a word.
NOT_WORD_CHARACTERS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``apply_quality_rules``.

    A line is a template (boilerplate) line for a host if it appears in more than ``max_line_documents`` of the host's
    documents, or in more than ``max_line_share`` of them and in at least ``min_line_documents``.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_line_documents: int = 100
    max_line_share: float = 0.01
    min_line_documents: int = 5
    min_remaining_percent: int = 30


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return ``docs`` with text metrics, quality flags and the text stripped of its host's template lines.

    Adds the columns from ``compute_text_metrics``, plus:

    - ``base_failed``: the text has too few words, or too many of them fall in repeated windows;
    - ``n_removed_lines``, ``n_removed_words`` and ``clean_text``: template removal counts and the remaining text;
    - ``kept``: the text passes the base checks and retains enough words, both by count and by percentage.

    Line matching ignores case, spacing and digit values; blank lines are never removed. Document counts use distinct
    texts, so exact copies and duplicate rows cannot turn a line into a template. Null hosts are treated as a single
    host. A null or empty text has zero counts, is left unchanged and has ``kept`` set to false. Other columns pass
    through unless they share a name with an output column. Empty input returns an empty DataFrame.
    """
    profiles = build_line_profiles(docs, host, fold_digits=True)
    lines = explode_lines(profiles).withColumn("line", xxhash64("site", "line"))
    removed_lines = salted_join(
        lines,
        _find_template_lines(profiles, lines, rules),
        "line",
        col("serial"),
        "semi",
    )

    def build_quality_columns(removed: Column) -> dict[str, Column]:
        n_words = col("n_words")
        n_removed = coalesce(removed["words"], lit(0))
        base_failed = (n_words < rules.min_words) | (
            100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
        )
        too_few_remaining = (n_words - n_removed < rules.min_words) | (
            100 * (n_words - n_removed) < rules.min_remaining_percent * n_words
        )
        return {
            "base_failed": base_failed,
            "kept": ~base_failed & ~too_few_remaining,
            "n_removed_lines": coalesce(array_size(removed["numbers"]), lit(0)).cast(
                "bigint"
            ),
            "n_removed_words": n_removed,
            "clean_text": remove_lines(col("text"), removed["numbers"]),
        }

    return join_document_results(
        compute_text_metrics(docs),
        document_key(host),
        group_lines_by_document(removed_lines),
        build_quality_columns,
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add five text metrics to ``docs``, splitting words on ASCII whitespace.

    The metrics are ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters in ``#*$%&|<>``;
    ``n_dup_lines``, non-blank lines that duplicate an earlier line; and ``n_repeat_words``, words covered by any
    eight-word window that occurs more than once in the text. All are zero for a null text.
    """
    return with_struct_fields(
        docs,
        apply_arrow_kernel(
            _compute_batch_metrics, TEXT_METRICS_SCHEMA, sanitize_text()
        ),
    )


def _find_template_lines(
    profiles: DataFrame, lines: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return ``(line, occurrences)`` for lines over a threshold. Aggregating by (line, text) first reduces skew."""
    count_exprs = [
        countDistinct("text_hash").alias("documents"),
        count("*").alias("occurrences"),
    ]
    min_documents = min(rules.min_line_documents, rules.max_line_documents + 1)
    candidates = (
        lines.groupBy("site", "line")
        .agg(*count_exprs)
        .where(col("documents") >= min_documents)
    )
    host_counts = stage(
        profiles.groupBy("site")
        .agg(*count_exprs)
        .withColumnRenamed("documents", "host_documents"),
        "hosts",
    )
    joined = salted_join(
        candidates.withColumnRenamed("occurrences", "uses"),
        host_counts,
        "site",
        col("line"),
    )
    threshold = least(
        lit(rules.max_line_documents), rules.max_line_share * col("host_documents")
    )
    return stage(
        joined.where(col("documents") > threshold).selectExpr(
            "line", "uses AS occurrences"
        ),
        "templates",
    )


def _compute_batch_metrics(texts: pa.Array) -> list:
    words = find_words(texts)
    encoded = [
        words.data[start:end]
        for start, end in zip(words.text_offsets, words.text_offsets[1:])
    ]
    non_blank_lines = (
        [line for line in text.split(b"\n") if line.strip()] for text in encoded
    )
    return [
        words.counts,
        [len(text.translate(None, NOT_WORD_CHARACTERS)) for text in encoded],
        [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded],
        [len(lines) - len(set(lines)) for lines in non_blank_lines],
        _count_words_in_repeats(words),
    ]


def _count_words_in_repeats(words: Words) -> np.ndarray:
    """Count the words in repeated windows per text. Candidates are found by hash, then verified by exact match."""
    text_ids = counts_to_group_ids(words.counts)
    hashes = words.hashes()
    span = 1
    while span < REPEAT_WINDOW:
        hashes = mix64(hashes[:-span]) + hashes[span:]
        span = 2 * span
    starts = np.flatnonzero(text_ids[: len(hashes)] == text_ids[REPEAT_WINDOW - 1 :])
    starts = starts[
        pd.Index(hashes[starts] + text_ids[starts].view(np.uint64)).duplicated(
            keep=False
        )
    ]

    candidate_indices = np.flatnonzero(_window_coverage_mask(starts, len(text_ids)))
    window_ids = _assign_window_ids(words, candidate_indices)[
        np.searchsorted(candidate_indices, starts)
    ]
    starts = starts[
        pd.Index(window_ids << 32 | text_ids[starts]).duplicated(keep=False)
    ]
    return group_sums(
        _window_coverage_mask(starts, len(text_ids)), words.counts, np.int64
    )


def _assign_window_ids(words: Words, word_indices: np.ndarray) -> np.ndarray:
    """Assign an id to each window over ``word_indices``. Two windows share an id if and only if their words match."""
    offsets = np.append(
        np.column_stack([words.starts[word_indices], words.ends[word_indices]]),
        len(words.data),
    )
    words_and_gaps = to_binary_array(words.data, offsets)
    ids = words_and_gaps[::2].dictionary_encode().indices.to_numpy().astype(np.int64)
    span = 1
    while span < REPEAT_WINDOW:
        ids = pd.factorize(ids[:-span] << 32 | ids[span:])[0]
        span = 2 * span
    return ids


def _window_coverage_mask(window_starts: np.ndarray, word_count: int) -> np.ndarray:
    """Return a boolean mask of the words covered by the windows at ``window_starts``."""
    covered = np.zeros(word_count, bool)
    for offset in range(REPEAT_WINDOW):
        covered[window_starts + offset] = True
    return covered

"""Line hashing and removal. Hashes allow counting lines across a corpus without shuffling the text."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_join,
    col,
    collect_set,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from trailset.llm.arrays import (
    to_list_array,
    counts_to_group_ids,
    find_runs,
    hash_sequences,
)
from trailset.llm.frames import (
    evaluate_once,
    apply_arrow_kernel,
    document_key,
    sanitize_text,
)
from trailset.llm.words import find_words
from trailset.sources.scratch import stage

LINES_SCHEMA = (
    "text_words bigint, lines array<struct<number int, line bigint, words int>>"
)
DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")


def build_line_profiles(
    docs: DataFrame, site_column: str, fold_digits: bool
) -> DataFrame:
    """Return a staged table with one row per document: ``(document, serial, site, text_hash, text_words, lines)``.

    ``lines`` has an entry for each line containing a word: its index ``number`` among all ``\\n``-separated lines,
    its 64-bit hash ``line`` and its word count ``words``. The hash ignores case and whitespace and, with
    ``fold_digits``, treats all ASCII digits as equal. ``site`` is a hash, identical for all null sites. ``serial``
    is unique even across duplicate rows, so it can be used as a salt to distribute them across tasks.
    """
    profiles = docs.select(
        document_key(site_column).alias("document"),
        xxhash64(site_column).alias("site"),
        xxhash64(sanitize_text()).alias("text_hash"),
        apply_arrow_kernel(
            partial(_hash_lines, fold_digits=fold_digits), LINES_SCHEMA, sanitize_text()
        ).alias("hashed"),
    )
    row_id = monotonically_increasing_id().alias("serial")
    return stage(
        profiles.select("document", row_id, "site", "text_hash", "hashed.*"), "lines"
    )


def explode_lines(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        "document", "serial", "site", "text_hash", "text_words", inline("lines")
    )


def group_lines_by_document(lines: DataFrame) -> DataFrame:
    """Aggregate ``lines`` into ``(document, numbers, words)``: sorted line numbers and their total word count."""
    grouped = lines.groupBy("document").agg(
        sort_array(collect_set(struct("number", "words"))).alias("lines")
    )
    word_count = aggregate(
        "lines.words", lit(0).cast("bigint"), lambda total, count: total + count
    )
    return grouped.select(
        "document", col("lines.number").alias("numbers"), word_count.alias("words")
    )


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at ``line_numbers`` from ``text``, or return it unchanged if ``line_numbers`` is null."""

    def join_remaining(lines: Column) -> Column:
        remaining_numbers = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_numbers, lambda number: lines[number]), "\n"
        )

    return when(line_numbers.isNull(), text).otherwise(
        evaluate_once(split(text, "\n"), join_remaining)
    )


def _hash_lines(texts: pa.Array, fold_digits: bool) -> list:
    words = find_words(pc.utf8_lower(texts))
    if fold_digits:
        words = replace(words, data=words.data.translate(DIGITS_TO_ZERO))
    newline_offsets = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    text_ids = counts_to_group_ids(words.counts)
    newlines_before = np.searchsorted(newline_offsets, words.starts)
    line_starts, word_counts = find_runs(text_ids + newlines_before)
    line_numbers = (
        newlines_before[line_starts]
        - np.searchsorted(newline_offsets, words.text_offsets)[text_ids[line_starts]]
    )
    columns = [
        line_numbers.astype(np.int32),
        hash_sequences(words.hashes(), word_counts).view(np.int64),
        word_counts.astype(np.int32),
    ]
    lines = pa.StructArray.from_arrays(columns, ["number", "line", "words"])
    return [
        words.counts,
        to_list_array(lines, np.bincount(text_ids[line_starts], minlength=len(texts))),
    ]

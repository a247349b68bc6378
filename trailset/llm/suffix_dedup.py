"""Exact substring deduplication: remove long byte strings repeated in a corpus, using a depth-limited suffix sort.

Whether a window repeats depends only on the first ``min_bytes`` of its suffix, so the sort stops at that depth.
One record per suffix would be many times the size of the corpus, so the first radix digit is an anchor that adjacent
suffixes share: a long substring of the window (see ``bucket_runs``). Spark performs this first pass.

1. Assign every suffix to a bucket. Each run of adjacent suffixes is stored as one small row, without its text.
2. Drop buckets whose anchor occurs only once in the corpus, since they cannot contain duplicates.
3. Join the remaining runs to their bytes and radix-sort each bucket within a task.

Oversized buckets are split into bounded parts that are sorted separately. The distinct runs of each part then repeat
these steps with a longer anchor, until the anchor covers the whole window. Hashes are used only for partitioning;
bytes are removed only after an exact comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    first,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from trailset.llm.arrays import (
    rebatch_by_size,
    to_bytes_and_offsets,
    to_list_array,
    concat_ranges,
    find_runs,
    rebatch_by_group,
)
from trailset.llm.frames import (
    apply_arrow_kernel,
    document_key,
    salted_join,
    sanitize_text,
    join_document_results,
)
from trailset.llm.suffix_sort import DIGIT_BYTES, bucket_runs, find_duplicate_suffixes
from trailset.sources.pruning import bloom_filter_by_keys
from trailset.sources.scratch import stage

RUNS_SCHEMA = "runs array<struct<bucket bigint, first int, windows int, anchors int>>"
DEDUP_RESULT_SCHEMA = (
    "kept_bytes binary, removed_spans array<struct<start int, end int>>"
)
RUNS_PER_SORT = 400


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, runs_per_part: int = 500
) -> DataFrame:
    """Return ``docs`` with the deduplicated UTF-8 text as ``kept_bytes`` and the maximal ``removed_spans``.

    A byte is removed if it is part of a substring of length ``min_bytes`` that also occurs elsewhere in any document.
    Substrings may overlap but never cross documents. All occurrences are removed, including those in duplicate rows.
    Spans are end-exclusive byte offsets and may split a character, which is why ``kept_bytes`` is binary. Null text is
    treated as empty, and short text is unchanged. Other columns pass through unless they share a name with an output
    column. Empty input returns an empty DataFrame. ``runs_per_part`` limits task memory and does not affect the result.
    """
    if min_bytes < DIGIT_BYTES or runs_per_part < 2:
        raise ValueError(
            f"min_bytes must be at least {DIGIT_BYTES}, and runs_per_part at least 2"
        )
    text_bytes = sanitize_text().cast("binary")
    pieces = docs.select(
        document_key().alias("document"),
        lit(0).alias("start"),
        text_bytes.alias("bytes"),
    )
    pieces = pieces.filter(length("bytes") >= min_bytes)

    span_dfs = []
    slack = min_bytes - max(DIGIT_BYTES, min_bytes // 4)
    while not span_dfs or not pieces.isEmpty():
        runs = _explode_bucket_runs(pieces, min_bytes, slack)
        run_count = runs.count()
        candidates = _with_run_bytes(
            _find_candidate_runs(runs, run_count, runs_per_part), pieces, min_bytes
        )
        sort_results = stage(
            _sort_partitions(candidates, min_bytes), "repeats", 3 * run_count
        )
        span_dfs.append(
            sort_results.filter("end IS NOT NULL").select("document", "start", "end")
        )
        pieces = sort_results.filter("end IS NULL").select("document", "start", "bytes")
        slack = slack // 8

    spans = reduce(DataFrame.union, span_dfs).groupBy("document")
    spans = spans.agg(collect_list(array("start", "end")).alias("spans"))

    def build_dedup_result(matches: Column) -> Column:
        return apply_arrow_kernel(
            _remove_spans, DEDUP_RESULT_SCHEMA, text_bytes, matches["spans"]
        )

    return join_document_results(docs, document_key(), spans, build_dedup_result)


def _explode_bucket_runs(pieces: DataFrame, window: int, slack: int) -> DataFrame:
    """Compute and stage the ``bucket_runs`` of each piece, then explode them to one row per run."""
    run_array = apply_arrow_kernel(
        partial(_compute_bucket_runs, window=window, slack=slack),
        RUNS_SCHEMA,
        col("bytes"),
    )["runs"]
    runs = pieces.select(
        "document",
        "start",
        monotonically_increasing_id().alias("serial"),
        run_array.alias("runs"),
    )
    return stage(runs, "suffix-runs").select(
        "document", "start", "serial", inline("runs")
    )


def _find_candidate_runs(
    runs: DataFrame, run_count: int, runs_per_part: int
) -> DataFrame:
    """Return a staged ``(piece, runs)`` table of runs with a repeated anchor, each assigned to a part for sorting."""
    bucket_stats = runs.groupBy("bucket").agg(
        count("*").alias("occurrences"), F.sum("anchors").alias("anchors")
    )
    candidate_buckets = stage(
        bucket_stats.filter("anchors > 1").drop("anchors"), "suffix-buckets", run_count
    )
    n_parts = ceil(col("occurrences") / runs_per_part)
    part_id = xxhash64(
        "bucket", pmod(xxhash64("document", "start", "first", "occurrences"), n_parts)
    )
    run = struct(
        "first", "windows", part_id.alias("part"), (n_parts > 1).alias("crowded")
    )
    candidates = salted_join(
        runs, candidate_buckets, "bucket", struct("serial", "first")
    )
    by_piece = candidates.groupBy(struct("document", "start").alias("piece"))
    return stage(
        by_piece.agg(collect_set(run).alias("runs")), "contested-runs", run_count
    )


def _with_run_bytes(candidates: DataFrame, pieces: DataFrame, window: int) -> DataFrame:
    """Return one row per candidate run with its bytes. Duplicate rows are merged and counted in ``copies``."""

    def extract_run_bytes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "bytes"):
            data, offsets = to_bytes_and_offsets(batch["bytes"])
            piece_indices = batch["runs"].value_parent_indices().to_numpy()
            runs = batch["runs"].flatten()
            run_starts = runs.field("first").to_numpy()
            window_counts = runs.field("windows").to_numpy()
            byte_ranges = zip(
                (offsets[piece_indices] + run_starts).tolist(),
                (window_counts + window - 1).tolist(),
            )
            yield pa.record_batch(
                {
                    "document": batch["document"].take(piece_indices),
                    "start": batch["start"].to_numpy()[piece_indices] + run_starts,
                    "bytes": pa.array(
                        [data[start : start + size] for start, size in byte_ranges],
                        batch["bytes"].type,
                    ),
                    "copies": batch["copies"].take(piece_indices),
                    "part": runs.field("part"),
                    "crowded": runs.field("crowded"),
                }
            )

    # Cast the join key to the exact type of the other side so the join can reuse the deduplication shuffle.
    keyed = pieces.select(
        struct("document", "start")
        .cast(candidates.schema["piece"].dataType)
        .alias("piece"),
        "bytes",
    )
    deduplicated = bloom_filter_by_keys(keyed, candidates, ["piece"]).groupBy("piece")
    deduplicated = deduplicated.agg(
        first("bytes").alias("bytes"), count("*").alias("copies")
    )
    joined = deduplicated.join(candidates, "piece").select(
        "piece.*", "bytes", "copies", "runs"
    )
    return joined.mapInArrow(
        extract_run_bytes,
        joined.drop("runs")
        .schema.toNullable()
        .add("part", "long")
        .add("crowded", "boolean"),
    )


def _sort_partitions(runs: DataFrame, window: int) -> DataFrame:
    """Return ``(document, start, end, bytes)``. Duplicate spans set ``end``; runs for the next pass set ``bytes``."""

    def sort_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "part", RUNS_PER_SORT):
            yield from _sort_runs(batch, window)

    schema = runs.selectExpr(
        "document", "start", "start AS end", "bytes"
    ).schema.toNullable()
    return (
        runs.repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(sort_batches, schema)
    )


def _sort_runs(runs: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of complete parts. Identical runs are sorted once, and all their windows are duplicates."""
    encoded = runs["bytes"].dictionary_encode()
    codes, (data, offsets) = encoded.indices.to_numpy(), to_bytes_and_offsets(
        encoded.dictionary
    )
    first_indices = np.unique(codes, return_index=True)[1]
    lengths = np.diff(offsets)
    starts = runs["start"].to_numpy()

    def build_batch(
        indices: np.ndarray,
        offset: np.ndarray | int = 0,
        size: np.ndarray | None = None,
    ) -> pa.RecordBatch:
        start = starts[indices] + offset
        is_span = size is not None
        end = (
            pa.array(start + size, pa.int32())
            if is_span
            else pa.nulls(len(indices), pa.int32())
        )
        run_bytes = (
            pa.nulls(len(indices), runs["bytes"].type)
            if is_span
            else runs["bytes"].take(indices)
        )
        columns = [
            runs["document"].take(indices),
            pa.array(start, pa.int32()),
            end,
            run_bytes,
        ]
        return pa.record_batch(columns, ["document", "start", "end", "bytes"])

    window_counts = lengths - window + 1
    part_ids = np.repeat(runs["part"].to_numpy()[first_indices], window_counts)
    duplicate_suffixes = np.sort(
        find_duplicate_suffixes(
            data, concat_ranges(offsets[:-1], window_counts), part_ids, window
        )
    )
    span_starts, counts = find_runs(
        duplicate_suffixes - np.arange(len(duplicate_suffixes))
    )
    run_codes = np.searchsorted(offsets, duplicate_suffixes[span_starts], "right") - 1
    yield build_batch(
        first_indices[run_codes],
        duplicate_suffixes[span_starts] - offsets[run_codes],
        counts + window - 1,
    )

    duplicate_runs = np.flatnonzero(
        np.bincount(codes, runs["copies"].to_numpy())[codes] > 1
    )
    yield build_batch(duplicate_runs, 0, lengths[codes[duplicate_runs]])
    yield build_batch(
        first_indices[runs["crowded"].to_numpy(zero_copy_only=False)[first_indices]]
    )


def _compute_bucket_runs(pieces: pa.Array, window: int, slack: int) -> list[pa.Array]:
    runs_by_piece = [
        list(bucket_runs(piece, window, slack)) for piece in pieces.to_pylist()
    ]
    columns = (
        np.array([run for runs in runs_by_piece for run in runs], np.int64)
        .reshape(-1, 4)
        .T
    )
    runs = pa.StructArray.from_arrays(
        list(columns), ["bucket", "first", "windows", "anchors"]
    )
    return [to_list_array(runs, np.array([len(runs) for runs in runs_by_piece]))]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list[list]:
    kept_bytes, removed_spans = [], []
    for text, text_spans in zip(texts.to_pylist(), spans.to_pylist()):
        bounds = []
        for start, end in sorted(text_spans or ()):
            if bounds and start <= bounds[-1]:
                bounds[-1] = max(bounds[-1], end)
            else:
                bounds += start, end
        kept_bytes.append(
            b"".join(
                text[start:end]
                for start, end in zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
            )
        )
        removed_spans.append(list(zip(bounds[::2], bounds[1::2])))
    return [kept_bytes, removed_spans]

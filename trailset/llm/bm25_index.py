"""A BM25 inverted index that uses block-max WAND to find every entry whose score reaches a threshold.

See Ding and Suel (SIGIR 2011) for block-max WAND. Here all posting lists share the same block boundaries by entry
ID, so the block upper bounds of many queries can be summed at once before any cursor advances.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd

from trailset.llm.arrays import (
    group_sums,
    counts_to_offsets,
    is_run_start,
    counts_to_group_ids,
    concat_ranges,
    find_runs,
    slices_by_weight,
)

BLOCK_ENTRIES = 8
# Limits the postings and block sums held in memory while computing upper bounds for a batch of queries.
MAX_BOUND_CELLS = 250_000
ROUNDING_TOLERANCE = 1e-9


class Bm25Index:
    """Inverted index of ``(term, entry, weight)`` postings, with hashed terms and zero-based entry IDs.

    A query is a set of terms. Each entry's BM25 score is normalized by its maximum, reached when the query
    contains all of the entry's terms, so the same ``threshold`` works for short and long entries.
    """

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        weights: np.ndarray,
        threshold: float,
    ) -> None:
        order = np.lexsort((entries, terms))
        terms, self.entries = terms[order], entries[order]
        self.impacts = (
            weights[order] / np.bincount(self.entries, weights[order])[self.entries]
        )
        self.threshold = threshold - ROUNDING_TOLERANCE

        term_starts, doc_freqs = find_runs(terms)
        self.vocabulary = pd.Index(terms[term_starts])
        self.list_offsets = counts_to_offsets(doc_freqs)
        self.term_maxima = np.maximum.reduceat(self.impacts, term_starts)

        self.block_count = int(self.entries.max()) // BLOCK_ENTRIES + 1
        block_starts, sizes = find_runs(
            counts_to_group_ids(doc_freqs) * self.block_count
            + self.entries // BLOCK_ENTRIES
        )
        self.block_maxima = np.repeat(
            np.maximum.reduceat(self.impacts, block_starts), sizes
        )

        rare_maxima = np.maximum.reduceat(
            self.impacts * self._is_rare(np.repeat(doc_freqs, doc_freqs)), block_starts
        )
        block_starts = block_starts[rare_maxima > 0]
        self.rare_maxima, self.rare_blocks = (
            rare_maxima[rare_maxima > 0],
            self.entries[block_starts] // BLOCK_ENTRIES,
        )
        self.rare_offsets = np.searchsorted(block_starts, self.list_offsets)

    def _is_rare(self, doc_freqs: np.ndarray) -> np.ndarray:
        """Flag postings as rare, except each entry's most common terms whose impacts total under half the threshold."""
        order = np.lexsort((-doc_freqs, self.entries))
        # Each entry's impacts sum to one, so subtracting the entry ID gives a per-entry cumulative sum.
        cumulative_impacts = np.cumsum(self.impacts[order]) - self.entries[order]
        is_rare = np.empty(len(order), bool)
        is_rare[order] = cumulative_impacts > 0.499 * self.threshold
        return is_rare

    def term_numbers(self, terms: np.ndarray) -> np.ndarray:
        """Map term hashes to term IDs, returning -1 for out-of-vocabulary terms."""
        return self.vocabulary.get_indexer(terms)

    def search_many(
        self, query_ids: np.ndarray, terms: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query, entry, score)`` for every hit, given parallel arrays of query IDs and term IDs."""
        pairs = np.sort((query_ids << 32) | terms)
        pairs = pairs[is_run_start(pairs)]
        (starts, term_counts), terms = find_runs(pairs >> 32), pairs & 0xFFFFFFFF
        for query_idx, first_block, last_block in self._live_blocks(terms, term_counts):
            query_terms = terms[
                starts[query_idx] : starts[query_idx] + term_counts[query_idx]
            ]
            for entry, score in self.search(
                query_terms,
                first_block * BLOCK_ENTRIES,
                (last_block + 1) * BLOCK_ENTRIES,
            ):
                yield int(pairs[starts[query_idx]] >> 32), entry, score

    def _live_blocks(
        self, terms: np.ndarray, term_counts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield each query's index with the first and last block whose upper bound reaches the threshold, if any.

        The bound assumes half the threshold for each entry's most common terms, to skip their long posting lists.
        """
        starts = self.rare_offsets[terms]
        offsets = counts_to_offsets(term_counts)
        lengths = self.rare_offsets[terms + 1] - starts
        posting_counts = group_sums(lengths, term_counts)
        for chunk in slices_by_weight(
            posting_counts + self.block_count, MAX_BOUND_CELLS
        ):
            term_slice = slice(offsets[chunk.start], offsets[chunk.stop])
            positions = concat_ranges(starts[term_slice], lengths[term_slice])
            cells = (
                counts_to_group_ids(posting_counts[chunk]) * self.block_count
                + self.rare_blocks[positions]
            )
            live_cells = np.flatnonzero(
                np.bincount(cells, self.rare_maxima[positions]) >= self.threshold / 2
            )
            queries, blocks = np.divmod(live_cells, self.block_count)
            for start, count in zip(*find_runs(queries)):
                yield chunk.start + int(queries[start]), int(blocks[start]), int(
                    blocks[start + count - 1]
                )

    def search(
        self, terms: np.ndarray, target: int, stop: int
    ) -> Iterator[tuple[int, float]]:
        """Run block-max WAND on distinct term IDs, yielding ``(entry, score)`` for each hit in ``[target, stop)``."""
        entries, impacts, block_maxima = map(
            memoryview, (self.entries, self.impacts, self.block_maxima)
        )
        posting_lists = (
            self.list_offsets[terms],
            self.list_offsets[terms + 1],
            self.term_maxima[terms],
        )
        cursors = [
            (0, *cursor)
            for cursor in zip(*(column.tolist() for column in posting_lists))
        ]
        while target < stop:
            advanced = (
                (bisect_left(entries, target, pos, end), end, max_score)
                for _, pos, end, max_score in cursors
            )
            cursors = sorted(
                (entries[pos], pos, end, max_score)
                for pos, end, max_score in advanced
                if pos < end
            )

            upper_bound = 0.0
            for pivot, _, _, max_score in cursors:
                upper_bound += max_score
                if upper_bound >= self.threshold:
                    break
            else:
                return
            leading = [cursor for cursor in cursors if cursor[0] <= pivot]

            block_start = pivot - pivot % BLOCK_ENTRIES
            block_end = block_start + BLOCK_ENTRIES
            shallow = (
                (bisect_left(entries, block_start, pos, end), end)
                for _, pos, end, _ in leading
            )
            if (
                sum(
                    block_maxima[pos]
                    for pos, end in shallow
                    if pos < end and entries[pos] < block_end
                )
                < self.threshold
            ):
                target = (
                    min(block_end, cursors[len(leading)][0])
                    if len(leading) < len(cursors)
                    else block_end
                )
            elif cursors[0][0] < pivot:
                target = pivot
            else:
                score = sum(impacts[pos] for _, pos, _, _ in leading)
                if score >= self.threshold and pivot < stop:
                    yield pivot, score
                target = pivot + 1

"""Executor-side part of ``audiences.top_k_audience_overlaps``: co-occurrence counts for one tile."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PAIRS_AT_A_TIME = 1_000_000
COUNTS = pa.schema(
    dict.fromkeys(("item_id", "other_item", "shared"), pa.int64())
    | {"split": pa.bool_()}
)


def make_tile_counter(k: int) -> Callable[[pa.Table], pa.Table]:
    """Return a function mapping a tile's ``(whole_items, split_items, partners)`` to ``(item_id, other_item, shared)``.

    A tile contains the entire audience of its whole items, so their counts are final and only the top ``k`` are kept.
    Counts for split items are partial, so all of them are returned, flagged as ``split``.
    """

    def count_tile(tile: pa.Table) -> pa.Table:
        final_counts = [
            (_top_k_per_item(counts, k), False)
            for counts in _pair_counts(tile["whole_items"], tile["partners"])
        ]
        partial_counts = [
            (counts, True)
            for counts in _pair_counts(tile["split_items"], tile["partners"])
        ]
        batches = [
            [*counts, np.full(counts.shape[1], is_split)]
            for counts, is_split in final_counts + partial_counts
        ]
        return pa.Table.from_batches(
            [pa.record_batch(columns, schema=COUNTS) for columns in batches], COUNTS
        )

    return count_tile


def _pair_counts(
    items: pa.ChunkedArray, partners: pa.ChunkedArray
) -> Iterator[np.ndarray]:
    """Yield arrays whose rows are item, partner and count, sorted by ID. An item never spans two batches."""
    item_ids, item_codes = np.unique(
        pc.list_flatten(items).to_numpy(), return_inverse=True
    )
    partner_ids, partner_codes = np.unique(
        pc.list_flatten(partners).to_numpy(), return_inverse=True
    )
    order = np.argsort(item_codes)
    lengths = pc.list_value_length(partners).to_numpy().astype(np.int64)
    item_codes = item_codes[order]
    row_indices = pc.list_parent_indices(items).to_numpy()[order]
    end_offsets = np.cumsum(lengths)[row_indices]
    sizes = lengths[row_indices]

    batch_by_item = np.cumsum(np.bincount(item_codes, sizes)) // PAIRS_AT_A_TIME
    for batch in np.split(
        np.arange(len(row_indices)),
        np.flatnonzero(np.diff(batch_by_item[item_codes])) + 1,
    ):
        positions = np.arange(sizes[batch].sum()) + np.repeat(
            end_offsets[batch] - np.cumsum(sizes[batch]), sizes[batch]
        )
        pairs = (
            np.repeat(item_codes[batch] << 32, sizes[batch]) | partner_codes[positions]
        )
        pairs, overlaps = np.unique(pairs, return_counts=True)
        counts = np.stack(
            [item_ids[pairs >> 32], partner_ids[pairs & 0xFFFFFFFF], overlaps]
        )
        yield counts.compress(counts[0] != counts[1], axis=1)


def _top_k_per_item(counts: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k`` highest counts per item. The sort is stable, so ties go to the smaller partner ID."""
    items = counts[0]
    top_k_mask = np.ones(len(items), bool)
    top_k_mask[k:] = items[k:] != items[:-k]
    return counts.take(np.lexsort((-counts[2], items))[top_k_mask], axis=1)

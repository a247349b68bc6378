"""Dealing suffixes into buckets and radix-sorting a bucket to a limited depth, inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

from trailset.llm.arrays import sliding_uint64, is_run_start

DIGIT_BYTES = 8
# A long text is scanned this many windows at a time.
SCAN_WINDOWS = 32_768
# Periodic text stays in one bucket for ever, so a run is closed once it has this many windows.
RUN_WINDOWS = 1024


def bucket_runs(
    text: bytes, window: int, slack: int
) -> Iterator[tuple[int, int, int, int]]:
    """Deal all windows of ``text`` into buckets, as runs ``(bucket, first window, windows, anchors)``.

    A window's bucket is a hash of its *anchor*: ``window - slack`` of its bytes, starting at the one of its first
    ``slack + 1`` positions that draws the lowest number. That depends on the window's bytes alone, so equal windows
    share a bucket; and neighbours mostly share their anchor, so a run has about ``slack / 2`` windows.
    Equal windows hold their anchors at the same offset, so they need two anchors: a run with one has no repeat.
    """
    for base in range(0, len(text) - window + 1, SCAN_WINDOWS):
        block = text[base : base + SCAN_WINDOWS + window - 1]
        anchors = _find_anchors(block, len(block) - window + 1, slack)
        firsts = np.flatnonzero(is_run_start(anchors))
        current, opened, merged = None, 0, 0
        for first, anchor in zip(firsts.tolist(), anchors[firsts].tolist()):
            bucket = xxh3_64_intdigest(block[anchor : anchor + window - slack]) >> 1
            if bucket != current or first - opened >= RUN_WINDOWS:
                if first:
                    yield current, base + opened, first - opened, merged
                current, opened, merged = bucket, first, 0
            merged += 1
        yield current, base + opened, len(anchors) - opened, merged


def _find_anchors(block: bytes, windows: int, slack: int) -> np.ndarray:
    """For each window, the position of its anchor. Draws fill the high half of a number, positions the low half."""
    draws = (sliding_uint64(block)[: windows + slack] + np.uint64(1)) * np.uint64(
        0x9E3779B97F4A7C15
    )
    lowest = (draws & np.uint64(0xFFFFFFFF00000000)) | np.arange(
        len(draws), dtype=np.uint64
    )
    reach = 1
    while reach <= slack:
        step = min(reach, slack + 1 - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach = reach + step
    return lowest & np.uint64(0xFFFFFFFF)


def find_duplicate_suffixes(
    data: bytes, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Those ``suffixes`` of ``data`` whose first ``depth`` bytes equal another's in the same bucket, in sorted order.

    This is a most-significant-digit radix sort with digits of eight bytes; each bucket's suffixes must be adjacent.
    A pass orders every group by its next digit and splits it where the digit changes. A suffix left alone in its
    group has found its place and drops out, so the groups that last to ``depth`` are the repeated windows.
    """
    digit_at = sliding_uint64(data, ">")
    suffixes = suffixes.copy()
    opens_group = is_run_start(buckets)
    for offset in [*range(0, depth - DIGIT_BYTES, DIGIT_BYTES), depth - DIGIT_BYTES]:
        digits = digit_at[offset:][suffixes].astype(np.uint64)
        splits = is_run_start(digits) & ~opens_group
        if splits.any():
            group = np.cumsum(opens_group)
            is_mixed = np.zeros(group[-1] + 1, bool)
            is_mixed[group[splits]] = True
            mixed = np.flatnonzero(is_mixed[group])
            ordered = mixed[np.lexsort((digits[mixed], group[mixed]))]
            suffixes[mixed], digits[mixed] = suffixes[ordered], digits[ordered]
            opens_group |= is_run_start(digits)
        tied = ~(opens_group & np.roll(opens_group, -1))
        if not tied.all():
            suffixes = suffixes[tied]
            opens_group = opens_group[tied]
    return suffixes

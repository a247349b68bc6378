from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.comparison import collect_sorted_rows
from tests.llm.corpora import make_documents_df, generate_text, read_texts
from trailset.llm.queries import suffix_dedup
from trailset.llm.suffix_dedup import remove_repeated_spans
from trailset.llm.suffix_sort import bucket_runs, find_duplicate_suffixes


def brute_force_dedup(
    texts: list[str], window_size: int
) -> list[tuple[bytes, list[tuple[int, int]]]]:
    """Return the remaining bytes and removed spans of each text by counting every sliding window."""
    encoded = [text.encode() for text in texts]
    window_counts = Counter(
        text[i : i + window_size]
        for text in encoded
        for i in range(len(text) - window_size + 1)
    )
    results = []
    for text in encoded:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if window_counts[text[i : i + window_size]] > 1:
                duplicate_mask[i : i + window_size] = b"\1" * window_size
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                kept_bytes,
                [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
            )
        )
    return results


def assert_matches_brute_force(
    spark, texts: list[str], window_size: int, **options: int
) -> None:
    rows = (
        remove_repeated_spans(
            make_documents_df(spark, enumerate(texts)), window_size, **options
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.kept_bytes, list(map(tuple, row.removed_spans))) for row in rows
    ] == brute_force_dedup(texts, window_size)


def test_query_matches_brute_force_dedup(spark, corpus):
    docs = read_texts(corpus)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (kept_bytes, spans) in zip(
            docs, brute_force_dedup([text for _, text in docs], 400)
        )
    ]
    assert collect_sorted_rows(suffix_dedup(spark, corpus)) == sorted(
        expected, key=repr
    )


def test_threshold_is_exact_and_matches_do_not_cross_documents(spark):
    at_threshold, below_threshold, split_text = (
        generate_text(seed, 200)[:size]
        for seed, size in (("a", 400), ("b", 399), ("c", 600))
    )
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{below_threshold}6",
        f"7{below_threshold}8",
        split_text,
        split_text[:300],
        split_text[300:],
    ]
    assert_matches_brute_force(spark, [*texts, "y" * 400, "z" * 401, "é" * 300], 400)


def test_splitting_oversized_buckets_does_not_miss_duplicates(spark):
    rng = random.Random(1)
    passage = generate_text("shared", 12)
    noise = ["".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(120)]
    texts = [
        f"{prefix}{passage}{suffix}" for prefix, suffix in zip(noise, reversed(noise))
    ] + noise
    assert_matches_brute_force(spark, texts, 16, runs_per_part=12)


def test_identical_windows_share_a_bucket_regardless_of_offset():
    text = generate_text("text", 9000).encode()

    def get_window_buckets(data: bytes) -> list[int]:
        return [
            bucket
            for bucket, _, window_count, _ in bucket_runs(data, 400, 300)
            for _ in range(window_count)
        ]

    assert len(get_window_buckets(text)) == len(text) - 399
    assert get_window_buckets(text[1234:]) == get_window_buckets(text)[1234:]
    assert len(list(bucket_runs(text, 400, 300))) < len(text) / 100


def test_radix_sort_returns_duplicate_suffixes_in_sorted_order():
    data = bytes(random.Random(2).choices(b"ab", k=5000))
    suffixes = np.arange(len(data) - 18)
    window_counts = Counter(data[i : i + 19] for i in suffixes)
    duplicates = [
        data[i : i + 19]
        for i in find_duplicate_suffixes(data, suffixes, np.zeros(len(suffixes)), 19)
    ]
    assert duplicates and duplicates == sorted(
        window for window in window_counts.elements() if window_counts[window] > 1
    )


def test_rejects_window_shorter_than_radix_digit(spark):
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeated_spans(make_documents_df(spark, []), min_bytes=7)

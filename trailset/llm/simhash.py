"""SimHash near-duplicate detection: connected components of 64-bit fingerprints within a small Hamming distance.

Fingerprints are deduplicated, then partitioned using the pigeonhole principle: given ``max_distance + 1`` disjoint
blocks of bits, two fingerprints within ``max_distance`` match on at least one block and therefore share a bucket.
Oversized buckets are split again in the same way, using the bits that vary within the bucket. Each bucket is then
searched with a Gray-order index, which emits only enough edges to connect its components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    col,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from trailset.llm.arrays import (
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    rebatch_by_group,
)
from trailset.llm.frames import (
    evaluate_once,
    apply_arrow_kernel,
    document_key,
    salted_join,
    select_one_row_per_key,
    sanitize_text,
)
from trailset.llm.gray_index import GrayIndex
from trailset.llm.words import find_words, split_long_text
from trailset.operators.graphs import connected_components
from trailset.sources.scratch import stage

SEED = 42
FINGERPRINTS_PER_INDEX = 20_000
BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of a non-null text as a ``bigint``.

    Words are split on ASCII whitespace, and A to Z are lowercased. A bit is set if it is set in the XXH64 of over half
    the shingles, counting duplicates. A text shorter than ``shingle_words`` is one shingle; a blank text gives zero.
    """
    return apply_arrow_kernel(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint bigint",
        text,
    )["fingerprint"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_size: int = 4096,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, group_size)`` for each row of ``docs``, ignoring other columns.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, with no false negatives.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and is null only if all its ids are null.
    Null and blank texts have fingerprint zero and are linked as usual. Duplicate rows are preserved, and empty input
    returns an empty DataFrame. ``bucket_size`` limits the work per search and does not affect the result.
    """
    signatures, groups = _group_near_duplicates(
        docs, shingle_words, max_distance, bucket_size
    )
    labelled = salted_join(signatures, groups, "fingerprint", col("serial"))
    return labelled.selectExpr(
        "document.id AS doc_id",
        "fingerprint",
        "keeper.id AS component_id",
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_size: int = 4096,
) -> DataFrame:
    """Keep only the row with the smallest id in each group from ``near_duplicate_groups``, with all its columns.

    Null ids sort last. Ties are broken by text hash, then arbitrarily.
    """
    _, groups = _group_near_duplicates(docs, shingle_words, max_distance, bucket_size)
    return select_one_row_per_key(
        docs, groups.filter("holds_keeper").selectExpr("keeper AS document")
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return enough edges ``(a, b)`` to transitively connect all distinct fingerprints within ``max_distance``."""
    if max_distance < 0 or bucket_size < 2**max_distance:
        raise ValueError(
            "max_distance must not be negative, and bucket_size must be at least 2 ** max_distance"
        )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "bucket", FINGERPRINTS_PER_INDEX):
            index = GrayIndex(
                batch["bucket"].to_numpy(),
                batch["fingerprint"].to_numpy().view(np.uint64),
            )
            yield pa.record_batch(
                [nodes.view(np.int64) for nodes in index.spanning_links(max_distance)],
                ["a", "b"],
            )

    buckets = _assign_bounded_buckets(fingerprints, max_distance + 1, bucket_size)
    return (
        buckets.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(find_edges, "a bigint, b bigint")
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and each fingerprint's group size and canonical document key (``keeper``)."""
    hashed = docs.select(
        document_key().alias("document"),
        simhash(sanitize_text(), shingle_words).alias("fingerprint"),
    )
    signatures = stage(
        hashed.withColumn("serial", monotonically_increasing_id()), "signatures"
    )
    min_document = F.min(
        struct(isnull("document.id").alias("unnamed"), "document")
    ).alias("first")
    fingerprints = signatures.groupBy("fingerprint").agg(
        count("*").alias("rows"), min_document
    )
    fingerprints = stage(fingerprints, "fingerprints", signatures.count())
    n_fingerprints = fingerprints.count()

    edges = link_fingerprints(fingerprints, max_distance, bucket_size)
    components = connected_components(
        edges, (max_distance + 1) * n_fingerprints
    ).withColumnRenamed("node", "fingerprint")
    members = stage(
        fingerprints.join(components, "fingerprint", "left"),
        "group-members",
        n_fingerprints,
    )
    linked = members.filter("component IS NOT NULL")
    totals = [
        F.min("first").alias("least"),
        F.sum("rows").alias("total"),
        count("*").alias("occurrences"),
    ]
    totals = stage(
        linked.groupBy("component").agg(*totals), "group-totals", n_fingerprints
    )
    groups = salted_join(linked, totals, "component", col("fingerprint"))
    singletons = members.filter("component IS NULL").selectExpr(
        "*", "first AS least", "rows AS total"
    )
    groups = (
        groups.drop("occurrences")
        .unionByName(singletons)
        .selectExpr(
            "fingerprint",
            "rows AS occurrences",
            "least.document AS keeper",
            "least = first AS holds_keeper",
            "total AS group_size",
        )
    )
    return signatures, stage(groups, "groups", n_fingerprints)


def _assign_bounded_buckets(
    fingerprints: DataFrame, n_blocks: int, bucket_size: int
) -> DataFrame:
    """Return ``(bucket, fingerprint)`` so fingerprints differing in fewer than ``n_blocks`` bits share a bucket."""
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = lit(np.array(block_masks, np.uint64).view(np.int64))
    pending = fingerprints.select(
        "fingerprint", lit(0).alias("bucket"), masks.alias("masks")
    )
    completed = []
    while True:
        bucket = xxhash64(
            "bucket", "mask", col("fingerprint").bitwiseAND(col("mask"))
        ).alias("bucket")
        members = stage(
            pending.withColumn("mask", explode("masks")).select(bucket, "fingerprint"),
            "buckets",
        )
        varying_bits = (
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
        )
        bucket_stats = members.groupBy("bucket").agg(
            count("*").alias("occurrences"), varying_bits
        )
        oversized = bucket_stats.filter(f"occurrences > {bucket_size}").withColumn(
            "masks", _split_bits_round_robin(bucket_stats.varying, n_blocks)
        )
        oversized = stage(oversized, "crowded-buckets", members.count() // bucket_size)
        if oversized.isEmpty():
            return reduce(DataFrame.union, completed, members)
        joined = salted_join(members, oversized, "bucket", col("fingerprint"), "left")
        completed.append(joined.filter("masks IS NULL").select("bucket", "fingerprint"))
        pending = joined.filter("masks IS NOT NULL")


def _split_bits_round_robin(bits: Column, n_blocks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across an array of ``n_blocks`` masks."""
    powers = lit((np.uint64(1) << np.arange(64, dtype=np.uint64)).view(np.int64))

    def build_mask(set_bits: Column, block: int) -> Column:
        block_bits = F.filter(set_bits, lambda _, index: index % n_blocks == block)
        return aggregate(
            block_bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    set_bits = F.filter(powers, lambda power: power.bitwiseAND(bits) != 0)
    return evaluate_once(
        set_bits,
        lambda value: array(*(build_mask(value, block) for block in range(n_blocks))),
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    votes = sum(
        _count_bit_votes(chunk, shingle_words)
        for chunk in split_long_text(texts, shingle_words - 1)
    )
    return [np.packbits(votes > 0, axis=1, bitorder="little").view("<i8").ravel()]


def _count_bit_votes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """For each text and bit, return the number of shingle hashes with the bit set minus the number with it clear."""
    words = find_words(pc.ascii_lower(texts))
    sizes = words.ends - words.starts + 1
    normalized = np.frombuffer(words.data + b" ", np.uint8)[
        concat_ranges(words.starts, sizes)
    ]
    word_offsets = counts_to_offsets(sizes)
    normalized[word_offsets[1:] - 1] = ord(" ")

    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - shingle_lengths + 1, 0)
    starts = concat_ranges(counts_to_offsets(words.counts)[:-1], shingle_counts)
    text_ids = counts_to_group_ids(shingle_counts)
    slices = map(
        slice,
        memoryview(word_offsets[starts]),
        memoryview(word_offsets[starts + shingle_lengths[text_ids]] - 1),
    )
    shingles = map(normalized.tobytes().__getitem__, slices)
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(text_ids)
    )

    # A per-text histogram of each byte's 256 values takes eight passes, whereas counting bits would take 64.
    bin_offsets = 256 * text_ids
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        for byte in hash_bytes
    )
    return (
        2 * np.hstack([histogram @ BYTE_TO_BITS for histogram in histograms])
        - shingle_counts[:, None]
    )

"""Pre-filter a large table at scan time to drop rows that would have no match in a downstream join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

# Maximum number of 64-bit words in the Bloom filter, which caps the broadcast at 32 MB of values.
FILTER_WORDS = 2**21


def bloom_filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Filter ``rows`` with a broadcast Bloom filter of the keys in ``keys_df``, without shuffling ``rows``.

    Each key sets three bits in a filter of bounded size, and matching rows are always kept. The false positive rate
    is about 1% at ten million keys and grows beyond that, so callers must tolerate rows with other keys.
    """
    dtypes = dict(rows.dtypes)
    hash_sql = "xxhash64({})".format(
        ", ".join(f"CAST({key} AS {dtypes[key]})" for key in keys)
    )
    word_index = expr(f"pmod({hash_sql}, {FILTER_WORDS})")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (40, 48, 56)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias("word")).agg(
        bit_or(mask).alias("set_bits")
    )
    return rows.join(
        broadcast(bloom_filter),
        (word_index == col("word")) & (mask.bitwiseAND(col("set_bits")) == mask),
        "semi",
    )


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``rows`` to a ``keys_df`` of any size, for an exact match. ``rows`` should have few rows per key."""
    return bloom_filter_by_keys(rows, keys_df, keys).join(
        keys_df.select(*keys).distinct(), list(keys), "semi"
    )

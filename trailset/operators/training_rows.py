"""Training rows: shown items joined with their histories and padded to a fixed length.

An output row is about a hundred times larger than its input item. Padding is therefore the
last step, and output rows are never shuffled or sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, broadcast, col, expr, inline, inline_outer

from trailset.functions.clock import format_day
from trailset.functions.sequences import SEQUENCE_COLUMNS, pad_sequences
from trailset.operators.histories import point_in_time_histories
from trailset.operators.impressions import order_label
from trailset.operators.skew import (
    WIDE_ROWS_PER_SALT,
    fits_broadcast,
    find_hot_keys,
    salted_lookup_join,
    replicate_by_salt,
    add_salt,
)
from trailset.session import get_shuffle_partitions
from trailset.settings import DEFAULT_SPEC, HistorySpec

CUSTOMER_DAY = ("day", "customer_id")

MAX_FILES_PER_DAY = 200
MIN_ROWS_PER_FILE = 250
TARGET_ROWS_PER_FILE = 1_000_000


def join_histories(
    facts: DataFrame, histories: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``histories`` to ``facts`` with salting, using the session's shuffle partition count."""
    return salted_lookup_join(
        facts,
        histories,
        keys,
        "left",
        WIDE_ROWS_PER_SALT,
        get_shuffle_partitions(facts.sparkSession),
    )


def with_sequences(
    facts: DataFrame, actions: DataFrame, spec: HistorySpec = DEFAULT_SPEC
) -> DataFrame:
    """Add to each row the unpadded point-in-time sequences of its ``customer_id`` and ``day``."""
    histories = point_in_time_histories(
        actions, facts.select(*CUSTOMER_DAY).distinct(), spec
    )
    return join_histories(facts, histories.drop("action_times"), CUSTOMER_DAY)


def training_rows(carousels: DataFrame, sequences: DataFrame, length: int) -> DataFrame:
    """Return one row per ``shown_carousels`` item with its customer-day sequences padded or truncated to ``length``."""
    padded = _with_padded_sequences(
        carousels, sequences, CUSTOMER_DAY, length, keep_null=False
    )
    items = padded.select("*", inline_outer("impressions"))
    return items.select(
        format_day("day").alias("dt"), *_item_columns(), *SEQUENCE_COLUMNS
    )


def single_history_rows(
    impressions: DataFrame, sequences: DataFrame, length: int
) -> DataFrame:
    """Return one row per list element with its customer's single pair of stored sequences, or nulls if missing.

    ``impressions`` holds exploded elements or whole carousels; the latter avoids joining and padding per element.
    """
    padded = _with_padded_sequences(
        impressions, sequences, ["customer_id"], length, keep_null=True
    )
    if "impressions" in impressions.columns:
        padded = padded.select("*", inline("impressions"))
    item = col("item_id").alias("impression_item")
    return padded.select(
        "dt", "customer_id", "ranking_id", item, "is_order", *SEQUENCE_COLUMNS
    )


def _with_padded_sequences(
    facts: DataFrame,
    sequences: DataFrame,
    keys: Sequence[str],
    length: int,
    keep_null: bool,
) -> DataFrame:
    """Join and pad sequences, broadcasting them if small enough. Facts grow greatly, so always repartition them."""
    truncated = sequences.select(
        *keys, *[F.slice(name, 1, length).alias(name) for name in SEQUENCE_COLUMNS]
    )
    (num_values,) = truncated.agg(
        F.sum(
            len(truncated.columns) + len(SEQUENCE_COLUMNS) * array_size("action_types")
        )
    ).first()
    if fits_broadcast(num_values or 0, 1):
        joined = facts.repartition(get_shuffle_partitions(facts.sparkSession)).join(
            broadcast(truncated), list(keys), "left"
        )
    else:
        joined = join_histories(facts, truncated, keys)
    return joined.select(*facts.columns, *pad_sequences(length, keep_null))


def plan_files(rows_by_day: Mapping[str, int], cores: int) -> dict[str, int]:
    """Return the file count per day, aiming for similar file sizes and enough files to use all ``cores``."""
    rows_per_core = ceil(sum(rows_by_day.values()) / cores)
    rows_per_file = min(max(rows_per_core, MIN_ROWS_PER_FILE), TARGET_ROWS_PER_FILE)
    return {
        day: min(ceil(row_count / rows_per_file), MAX_FILES_PER_DAY)
        for day, row_count in sorted(rows_by_day.items())
    }


def build_partitioned_training_rows(
    carousels: DataFrame,
    sequences: DataFrame,
    length: int,
    files_by_day: Mapping[str, int],
) -> DataFrame:
    """Build training rows from ``shown_carousels`` and sequences of at most ``length``, one partition per output file.

    Both sides are co-partitioned by output file before the join, so a history is shuffled once per
    file and padded once per carousel rather than per row. Each partition holds a single ``dt``, so it can be written
    without a sort. The sort-merge join keeps identical histories adjacent, which improves compression.
    """
    carousels = carousels.select(*CUSTOMER_DAY, "ranking_id", "impressions")
    hot_keys = find_hot_keys(carousels, CUSTOMER_DAY, WIDE_ROWS_PER_SALT)

    def repartition_by_file(df: DataFrame) -> DataFrame:
        with_file = df.withColumn("file", _file_number(files_by_day))
        return with_file.repartitionById(sum(files_by_day.values()), "file")

    facts = repartition_by_file(add_salt(carousels, CUSTOMER_DAY, hot_keys))
    replicated_sequences = repartition_by_file(
        replicate_by_salt(sequences, CUSTOMER_DAY, hot_keys)
    )
    return (
        facts.join(
            replicated_sequences.hint("merge"), [*CUSTOMER_DAY, "salt", "file"], "left"
        )
        .select(*carousels.columns, *pad_sequences(length))
        .select("*", inline_outer("impressions"))
        .select(col("day").alias("dt"), *_item_columns(), *SEQUENCE_COLUMNS)
    )


def _file_number(files_by_day: Mapping[str, int]) -> Column:
    """Return each row's global file index; a hot customer's salts are assigned round-robin to that day's files."""

    def day_lookup_sql(values: list[int]) -> str:
        pairs = ", ".join(
            f"DATE'{day}', {value}" for day, value in zip(files_by_day, values)
        )
        return f"map({pairs})[day]"

    file_counts = list(files_by_day.values())
    file_offsets = list(accumulate(file_counts, initial=0))
    return expr(
        f"{day_lookup_sql(file_offsets)} + int(pmod(bigint(hash(customer_id)) + salt, {day_lookup_sql(file_counts)}))"
    )


def _item_columns() -> list[Column | str]:
    return [
        "customer_id",
        "ranking_id",
        col("item_id").alias("impression_item"),
        order_label(),
    ]

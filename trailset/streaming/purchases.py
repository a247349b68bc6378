"""Attribute purchases to shown items by joining the impression and order streams.

Either side can arrive arbitrarily late, so no watermark could safely evict a row, and Spark's stream-stream
join would keep both logs in its state store indefinitely. Processed rows are instead stored in a Parquet
table partitioned by week. Each micro-batch reads only the affected weeks, and its joins salt the keys that
are hot on either side in that batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from trailset.functions.clock import format_day, period_start
from trailset.operators.impressions import explode_attribution_days, shown_items
from trailset.operators.skew import salted_many_to_many_join
from trailset.sources.parquet import read_or_empty, write_batch
from trailset.sources.pruning import bloom_filter_by_keys
from trailset.sources.scratch import cached
from trailset.sources.versioned import VersionedTable
from trailset.streaming.runtime import StreamRunConfig

MATCH_SCHEMA = (
    "dt string, ranking_id string, customer_id bigint, item_id bigint, is_order boolean, "
    "simple_id bigint, order_time timestamp_ntz"
)
# Impressions and orders share one state table; only orders have a non-null ``order_time``.
SEEN_SCHEMA = (
    "customer_id bigint, item_id bigint, day date, ranking_id string, is_order boolean, "
    "simple_id bigint, order_time timestamp_ntz, week date"
)
KEY = ["customer_id", "item_id", "day"]
# Compaction interval in micro-batches; each batch adds small files to the state table.
COMPACT_EVERY = 32


def start_order_matching(
    impressions: DataFrame, orders: DataFrame, folder: str, run: StreamRunConfig
) -> StreamingQuery:
    """Match item impressions to same-day or next-day orders and append the pairs to ``folder/matches``.

    A match is emitted by the micro-batch in which its second side arrives. The batch is committed to the state
    table only afterwards, so a replay writes the same matches to the same partition.
    """

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_table = VersionedTable(
            batch_df.sparkSession, f"{folder}/seen", SEEN_SCHEMA, partition_by="week"
        )
        if batch_id <= state_table.progress.get("batch_id", -1):
            return
        with cached(batch_df), cached(
            bloom_filter_by_keys(state_table.read_alongside(batch_df), batch_df, KEY)
        ) as state_df:
            matches = _join_impressions_to_orders(
                shown_in=batch_df, ordered_in=state_df.unionByName(batch_df)
            ).union(_join_impressions_to_orders(shown_in=state_df, ordered_in=batch_df))
            write_batch(matches, f"{folder}/matches", batch_id)
            state_table.append(batch_df, batch_id=batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            state_table.compact()

    order_events = (
        orders.selectExpr(
            "customer_id",
            "config_id AS item_id",
            "simple_id",
            "occurred_at AS order_time",
        )
        .dropna(subset=["customer_id", "item_id", "order_time"])
        .withColumn("day", explode_attribution_days("order_time"))
    )
    events = (
        shown_items(impressions)
        .drop("dt", "list_position")
        .unionByName(order_events, allowMissingColumns=True)
    )
    events_with_week = events.withColumn("week", period_start(col("day"), "week"))
    return run.start(events_with_week.writeStream.foreachBatch(match_batch))


def read_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the matches written so far by ``start_order_matching``."""
    return read_or_empty(spark, f"{folder}/matches", MATCH_SCHEMA)


def _join_impressions_to_orders(
    shown_in: DataFrame, ordered_in: DataFrame
) -> DataFrame:
    impressions = shown_in.filter("order_time IS NULL").select(
        *KEY, "ranking_id", "is_order"
    )
    orders = ordered_in.filter("order_time IS NOT NULL").select(
        *KEY, "simple_id", "order_time"
    )
    return salted_many_to_many_join(impressions, orders, KEY).select(
        format_day("day").alias("dt"),
        "ranking_id",
        "customer_id",
        "item_id",
        "is_order",
        "simple_id",
        "order_time",
    )

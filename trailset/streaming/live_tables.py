"""Streaming jobs that upsert into keyed tables: recent actions, hourly volumes and click bursts.

None sets a watermark, because every row must be counted at its event time, however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, window
from pyspark.sql.streaming import StreamingQuery

from trailset.functions.sequences import (
    ENTRIES_TYPE,
    SEQUENCE_COLUMNS,
    unzip_entries,
    last_action_time,
    merge_latest_entries,
)
from trailset.operators.actions import (
    union_action_logs,
    filter_by_time_range,
    get_valid_actions,
)
from trailset.operators.histories import build_salted_blocks
from trailset.settings import DEFAULT_SPEC, Day
from trailset.sources.keyed import BUCKETS, UpsertTable, customer_bucket
from trailset.sources.logs import ActionLogs
from trailset.sources.scratch import cached
from trailset.streaming.runtime import StreamRunConfig

WINDOW_KEY = ["customer_id", "window_start"]
WINDOW_SCHEMA = (
    "customer_id bigint, window_start timestamp_ntz, click_count bigint, "
    "first_click timestamp_ntz, last_click timestamp_ntz"
)
WEEK_OF_WINDOW = "floor(unix_date(to_date(window_start)) / 7)"


def recent_actions_table(
    spark: SparkSession, path: str, buckets: int = BUCKETS
) -> UpsertTable:
    schema = f"customer_id bigint, actions_seen bigint, entries {ENTRIES_TYPE}"
    return UpsertTable(
        spark, path, schema, keys=["customer_id"], part=customer_bucket(buckets)
    )


def hourly_volumes_table(spark: SparkSession, path: str) -> UpsertTable:
    schema = "hour_start timestamp_ntz, action_type int, row_count bigint, invalid_rows bigint"
    return UpsertTable(spark, path, schema, keys=["hour_start", "action_type"])


def bursts_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, WINDOW_SCHEMA, WINDOW_KEY)


def window_counts_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the state table of all window counts for the bursts table at ``path``, partitioned by week."""
    return UpsertTable(
        spark, f"{path}/counts", WINDOW_SCHEMA, WINDOW_KEY, part=WEEK_OF_WINDOW
    )


def start_recent_actions(
    logs: ActionLogs,
    since: Day,
    path: str,
    run: StreamRunConfig,
    max_actions: int = DEFAULT_SPEC.max_actions,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Maintain each customer's latest ``max_actions`` actions and total count, for event times from ``since`` on.

    State is stored in the serving table. Unlike a per-customer stateful function, this lets each task trim a hot
    key's rows before the shuffle. Each micro-batch reads only its customers' buckets. The table records the
    last committed batch ID, so replayed batches are skipped.
    """

    def merge_batch(actions: DataFrame, batch_id: int) -> None:
        table = recent_actions_table(actions.sparkSession, path, buckets)
        if table.has_batch(batch_id):
            return
        with cached(
            actions.groupBy("customer_id").agg(count("*").alias("actions_seen"))
        ) as batch_counts:
            partial_aggs = (
                table.read_matching(batch_counts, ["customer_id"])
                .unionByName(batch_counts, allowMissingColumns=True)
                .unionByName(
                    build_salted_blocks(actions, ["customer_id"], max_actions),
                    allowMissingColumns=True,
                )
            )
            agg_exprs = [
                F.sum("actions_seen").alias("actions_seen"),
                merge_latest_entries(max_actions),
            ]
            table.upsert(partial_aggs.groupBy("customer_id").agg(*agg_exprs), batch_id)

    actions = filter_by_time_range(get_valid_actions(logs), since).drop("arrival_day")
    return run.start(actions.writeStream.foreachBatch(merge_batch))


def read_recent_actions(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by ``start_recent_actions``, with each history as two parallel arrays."""
    recent_actions = recent_actions_table(spark, path).read()
    return recent_actions.select(
        "customer_id",
        "actions_seen",
        last_action_time(),
        *unzip_entries(*SEQUENCE_COLUMNS),
    )


def start_hourly_volumes(
    logs: ActionLogs, path: str, run: StreamRunConfig
) -> StreamingQuery:
    """Count each log's total rows and rows with a null ID in one-hour tumbling event-time windows."""
    counts = (
        union_action_logs(logs)
        .groupBy(window("action_time", "1 hour"), "action_type")
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("customer_id") | isnull("item_id")).alias("invalid_rows"),
        )
        .withColumn("hour_start", col("window.start"))
    )

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        hourly_volumes_table(updates_df.sparkSession, path).upsert(updates_df, batch_id)

    return run.start_with_state(
        counts.sparkSession,
        counts.writeStream.outputMode("update").foreachBatch(upsert_batch),
    )


def start_bursts(
    clicks: DataFrame, path: str, run: StreamRunConfig, min_clicks: int = 20
) -> StreamingQuery:
    """Detect customers with at least ``min_clicks`` clicks in a one-hour window that slides every 30 minutes.

    Any window can still receive late clicks, so all counts are stored in a table partitioned by week instead of
    Spark's state store, and each micro-batch reads only the affected weeks. Counts only increase, so bursts never need
    retracting. Bursts are written before counts, so a replay after a failure between the writes finds the same bursts.
    """
    agg_exprs = [
        F.sum("click_count").alias("click_count"),
        F.min("first_click").alias("first_click"),
        F.max("last_click").alias("last_click"),
    ]

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_table = window_counts_table(batch_df.sparkSession, path)
        if state_table.has_batch(batch_id):
            return
        with cached(batch_df.groupBy(*WINDOW_KEY).agg(*agg_exprs)) as batch_counts:
            merged = (
                state_table.read_matching(batch_counts, WINDOW_KEY)
                .unionByName(batch_counts)
                .groupBy(*WINDOW_KEY)
                .agg(*agg_exprs)
            )
            with cached(merged):
                bursts_table(batch_counts.sparkSession, path).upsert(
                    merged.filter(col("click_count") >= min_clicks), batch_id
                )
                state_table.upsert(merged, batch_id)

    windowed_clicks = clicks.dropna(
        subset=["customer_id", "item_id", "click_time"]
    ).select(
        "customer_id",
        window("click_time", "1 hour", "30 minutes")["start"].alias("window_start"),
        lit(1).alias("click_count"),
        *(col("click_time").alias(name) for name in ("first_click", "last_click")),
    )
    return run.start(windowed_clicks.writeStream.foreachBatch(merge_batch))

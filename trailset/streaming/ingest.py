"""Append-only streaming jobs: unified actions, feed routing and training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit
from pyspark.sql.streaming import StreamingQuery

from trailset.functions.clock import format_day
from trailset.operators.actions import (
    ACTION_COLUMNS,
    build_unified_actions,
    get_valid_actions,
)
from trailset.operators.feeds import accepted_lines, rejected_lines, parse_action_feed
from trailset.plans.text_feeds import FeedTables
from trailset.plans.training_set import write_training_rows
from trailset.session import partitioning_for_rows
from trailset.settings import DEFAULT_SPEC, HistorySpec
from trailset.sources.keyed import BUCKETS, customer_bucket
from trailset.sources.logs import ActionLogs
from trailset.sources.parquet import (
    COMPRESSION,
    empty_dataframe,
    read_or_empty,
    write_batch,
)
from trailset.sources.schemas import ACTION_FEED
from trailset.sources.scratch import cached, scratch_folder
from trailset.sources.versioned import VersionedTable
from trailset.streaming.runtime import StreamRunConfig

UNIFIED_SCHEMA = "customer_id bigint, item_id bigint, timestamp timestamp_ntz, dt string, action_type int"


def start_unified_actions(
    logs: ActionLogs, path: str, run: StreamRunConfig
) -> StreamingQuery:
    """Union the three streaming logs and append them to one action table with ``UNIFIED_SCHEMA``.

    Spark's file sink keeps a log of committed files, which guarantees exactly-once output.
    """
    return run.start(
        build_unified_actions(logs)
        .writeStream.format("parquet")
        .options(path=path, compression=COMPRESSION)
    )


def start_feed_routing(
    feed: DataFrame, folder: str, run: StreamRunConfig
) -> StreamingQuery:
    """Route each line of a streaming action feed to ``folder/accepted`` or ``folder/quarantine``.

    Each micro-batch has its own partition in both tables, so a replay after a failure between the two writes
    creates no duplicates. Use ``line_outcomes`` to get the running counts at any time.
    """

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_action_feed(batch_df)) as parsed_df:
            write_batch(accepted_lines(parsed_df), f"{folder}/accepted", batch_id)
            write_batch(rejected_lines(parsed_df), f"{folder}/quarantine", batch_id)

    return run.start(feed.writeStream.foreachBatch(route_batch))


def read_feed_tables(spark: SparkSession, folder: str) -> FeedTables:
    """Read the accepted and quarantine tables written so far by ``start_feed_routing``."""
    parsed_df = parse_action_feed(empty_dataframe(spark, ACTION_FEED))
    return FeedTables(
        accepted=read_or_empty(
            spark, f"{folder}/accepted", accepted_lines(parsed_df).schema
        ),
        quarantine=read_or_empty(spark, f"{folder}/quarantine", parsed_df.schema),
    )


def line_outcomes(feed_tables: FeedTables) -> DataFrame:
    """Return the line count and line ID range per received day and outcome (accepted or the reject reason)."""
    outcome = coalesce("reject_reason", lit("accepted")).alias("outcome")
    return (
        feed_tables.all_lines()
        .groupBy(format_day("received_at").alias("received_day"), outcome)
        .agg(
            count("*").alias("line_count"),
            F.min("line_id").alias("first_line"),
            F.max("line_id").alias("last_line"),
        )
    )


class ActionsByCustomer:
    """A temporary table of valid actions, bucketed and sorted by customer for frequent, selective lookups."""

    def __init__(self, logs: ActionLogs, buckets: int = BUCKETS) -> None:
        self._bucket = expr(customer_bucket(buckets))
        actions = get_valid_actions(logs).select(
            *ACTION_COLUMNS, self._bucket.alias("bucket")
        )
        spark = actions.sparkSession
        sort_by = ["customer_id", "action_time"]
        self._table = VersionedTable(
            spark, scratch_folder(spark, "actions"), actions.schema, "bucket", sort_by
        )
        with partitioning_for_rows(spark, actions.count()):
            self._table.append(actions)

    def near(self, df: DataFrame) -> DataFrame:
        """Read all actions from the buckets that contain the customers in ``df``.

        A micro-batch has its own SparkSession. The read uses that session so its config sizes the scan.
        """
        table = VersionedTable(
            df.sparkSession, self._table.path, self._table.schema, "bucket"
        )
        return table.read_alongside(df.withColumn("bucket", self._bucket))


def start_training_rows(
    impressions: DataFrame,
    logs: ActionLogs,
    output_path: str,
    run: StreamRunConfig,
    spec: HistorySpec = DEFAULT_SPEC,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Build training rows from streaming impressions and static action ``logs``.

    The logs are read once at startup and bucketed by customer; each micro-batch scans only the buckets it needs.
    Rows are written to ``output_path/dt=<day>/batch_id=<n>``, so late impressions land in their event-date partition
    and a replayed batch overwrites only its own output. Read the result with ``read_training_set``.
    """
    actions = ActionsByCustomer(logs, buckets)

    def write_training_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            write_training_rows(
                batch_df,
                actions.near(batch_df),
                output_path,
                spec,
                replace=True,
                batch_id=batch_id,
            )

    return run.start(impressions.writeStream.foreachBatch(write_training_batch))

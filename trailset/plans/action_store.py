"""Stores of unified actions: one partitioned by arrival day, and one by action time with retention and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, to_date

from trailset.functions.clock import period_start
from trailset.operators.actions import (
    ACTION_COLUMNS,
    filter_by_time_range,
    get_valid_actions,
)
from trailset.operators.feeds import accepted_lines, parse_action_feed
from trailset.plans.text_feeds import add_to_quarantine
from trailset.settings import DEFAULT_SPEC, Day, HistorySpec
from trailset.sources.logs import LAYOUTS, ActionLogs
from trailset.sources.parquet import read_day_partitions, write_day_partitions
from trailset.sources.scratch import cached
from trailset.sources.versioned import SMALL_FILE_BYTES, VersionedTable

ACTION_SCHEMA = (
    "customer_id bigint, item_id bigint, action_time timestamp_ntz, action_type int"
)


def write_by_arrival_day(logs: ActionLogs, path: str) -> None:
    """Write all valid actions under ``dt=<arrival day>``; those without one go to the null partition."""
    write_day_partitions(
        get_valid_actions(logs).withColumnRenamed("arrival_day", "dt"), path
    )


def read_arrival_days(
    spark: SparkSession, path: str, first_day: Day, last_day: Day
) -> DataFrame:
    """Read the actions that arrived from ``first_day`` to ``last_day``, regardless of event time."""
    return read_day_partitions(
        spark, path, f"dt string, {ACTION_SCHEMA}", between=(first_day, last_day)
    )


class ActionStore:
    """Table of all known actions, partitioned by the ``day``, ``week`` or ``month`` of their event time.

    Each change is atomic and touches only the affected partitions. A finer ``grain`` produces more
    files but reduces the data rewritten on expiry. An existing store keeps its original grain.
    """

    def __init__(self, spark: SparkSession, path: str, grain: str = "month") -> None:
        if grain not in ("day", "week", "month"):
            raise ValueError(f"grain must be day, week or month, got {grain!r}")
        schema = f"{ACTION_SCHEMA}, origin string, period date"
        self.table = VersionedTable(
            spark, path, schema, partition_by="period", sort_by=["action_time"]
        )
        self.grain = self.table.progress.setdefault("grain", grain)

    def actions(self) -> DataFrame:
        """Return all stored rows; ``origin`` identifies the source as ``log`` or ``feed``."""
        return self.table.read().drop("period")

    def append(self, actions: DataFrame, load: str) -> None:
        """Append log actions, including duplicates, unless a ``load`` with this name was already committed."""
        committed_loads = self.table.progress.get("loads", [])
        if load not in committed_loads:
            self.table.append(
                self._placed(actions, origin="log"), loads=[*committed_loads, load]
            )

    def append_each_log(self, logs: ActionLogs) -> None:
        """Append the three logs as separate loads, so an interrupted run resumes at the first uncommitted log."""
        actions = get_valid_actions(logs)
        for layout in LAYOUTS:
            self.append(
                actions.filter(col("action_type") == layout.action_type),
                load=layout.table,
            )

    def merge_feed(self, feed: DataFrame, quarantine_path: str) -> None:
        """Insert a text feed's distinct actions that are not already stored, and quarantine malformed lines."""
        with cached(parse_action_feed(feed)) as parsed:
            add_to_quarantine(parsed, quarantine_path)
            self.table.insert_missing(
                self._placed(accepted_lines(parsed), origin="feed"), ACTION_COLUMNS
            )

    def expire(
        self, earliest_served_day: Day, spec: HistorySpec = DEFAULT_SPEC
    ) -> None:
        """Delete actions older than the lookback window of ``earliest_served_day``.

        Fully expired partitions are dropped without being read; only the one containing the cutoff is rewritten.
        """
        cutoff = spec.window_start(earliest_served_day)
        affected_periods = sorted(
            period for period in self.table.partitions() if period < cutoff.isoformat()
        )
        if affected_periods:
            self.table.replace(
                filter_by_time_range(self.table.read(affected_periods[-1:]), cutoff),
                affected_periods,
            )

    def compact(self, small_file_bytes: int = SMALL_FILE_BYTES) -> None:
        """Compact each partition's small files into fewer files of bounded size."""
        self.table.compact(small_file_bytes)

    def daily_contents(self) -> DataFrame:
        """Return the action count, distinct customer count and first and last timestamp per action day and type."""
        return (
            self.actions()
            .groupBy(to_date("action_time").alias("action_day"), "action_type")
            .agg(
                count("*").alias("actions"),
                count_distinct("customer_id").alias("customers"),
                F.min("action_time").alias("first_time"),
                F.max("action_time").alias("last_time"),
            )
            .withColumn("action_day", col("action_day").cast("string"))
        )

    def _placed(self, actions: DataFrame, origin: str) -> DataFrame:
        period = period_start(to_date("action_time"), self.grain)
        return actions.select(
            *ACTION_COLUMNS, lit(origin).alias("origin"), period.alias("period")
        )

"""Impression table that supports upserts of new rankings and corrected purchase labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct

from trailset.functions.parsing import parse_day
from trailset.operators.feeds import (
    accepted_lines,
    deduplicate_rankings,
    parse_impression_feed,
)
from trailset.operators.skew import salted_lookup_join
from trailset.plans.text_feeds import add_to_quarantine
from trailset.sources.pruning import bloom_filter_by_keys
from trailset.sources.schemas import conform_to_schema
from trailset.sources.scratch import cached, stage
from trailset.sources.versioned import VersionedTable

SCHEMA = (
    "dt string, ranking_id string, customer_id bigint, impressions array<struct<item_id:bigint,is_order:boolean>>, "
    "line_id bigint, received_at timestamp_ntz, day date"
)


class ImpressionStore:
    """Carousels partitioned by day. Rows ingested from the feed record their source line.

    A line replaces a ranking only if it was delivered after the stored version, so upserts are idempotent
    and feeds can be applied in any order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, SCHEMA, partition_by="day")

    def carousels(self) -> DataFrame:
        """Return the impression log columns, plus ``line_id`` for rows ingested from the feed."""
        return self.table.read().drop("received_at", "day")

    def start(self, impressions: DataFrame) -> None:
        """Initialize the store from the full impression log without validating rows. No-op if already initialized."""
        if self.table.version == 0:
            null_metadata = {
                "line_id": lit(None).cast("bigint"),
                "received_at": lit(None).cast("timestamp_ntz"),
            }
            self.table.append(
                _with_day(
                    conform_to_schema(impressions, "impression_log").withColumns(
                        null_metadata
                    )
                )
            )

    def upsert_feed(self, feed: DataFrame, quarantine_path: str) -> None:
        """Upsert each ranking's latest line, replacing all its stored rows. Only affected partitions are rewritten."""
        stored = self.table.read()
        delivery_order = struct("received_at", "line_id")
        applied_versions = stored.filter("line_id IS NOT NULL").select(
            "ranking_id", delivery_order.alias("applied")
        )
        is_newer = isnull("applied") | (delivery_order > col("applied"))
        with cached(parse_impression_feed(feed)) as parsed_feed:
            add_to_quarantine(parsed_feed, quarantine_path)
            latest_rankings = deduplicate_rankings(
                accepted_lines(parsed_feed).filter("ranking_id IS NOT NULL")
            )
            newer_rankings = latest_rankings.join(
                applied_versions, "ranking_id", "left"
            ).filter(is_newer)
            updates = stage(
                _with_day(newer_rankings).select(stored.columns), "ranking-updates"
            )

        candidate_keys = (
            bloom_filter_by_keys(stored, updates, ["ranking_id"])
            .select("ranking_id", "day")
            .distinct()
        )
        matched_keys = candidate_keys.join(updates, "ranking_id", "semi")
        affected_partitions = self.table.partitions_of(
            matched_keys.select("day").union(updates.select("day"))
        )
        if affected_partitions:
            unchanged = salted_lookup_join(
                self.table.read(affected_partitions),
                updates.select("ranking_id"),
                ["ranking_id"],
                "anti",
            )
            self.table.replace(unchanged.unionByName(updates), affected_partitions)


def _with_day(carousels: DataFrame) -> DataFrame:
    return carousels.withColumn("day", parse_day(col("dt")))

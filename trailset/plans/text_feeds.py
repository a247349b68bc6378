"""Text feed ingestion jobs: parse each line, quarantine invalid lines and process the rest."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from trailset.operators.feeds import (
    DELIVERY_COLUMNS,
    accepted_lines,
    deduplicate_rankings,
    rejected_lines,
    parse_action_feed,
    parse_impression_feed,
)
from trailset.plans.training_set import (
    JobResult,
    read_training_set,
    report_job_result,
    write_training_rows,
)
from trailset.settings import DEFAULT_SPEC, HistorySpec
from trailset.sources.parquet import count_rows, write_table
from trailset.sources.scratch import cached, stage
from trailset.sources.versioned import VersionedTable


class FeedTables(NamedTuple):
    """The accepted and quarantine output tables, which together contain every line of a feed."""

    accepted: DataFrame
    quarantine: DataFrame

    def all_lines(self) -> DataFrame:
        return self.accepted.unionByName(self.quarantine, allowMissingColumns=True)


def write_feed_tables(parsed_feed: DataFrame, base_path: str) -> FeedTables:
    """Split a parsed feed into ``base_path/accepted`` and ``base_path/quarantine`` (with raw text and reason)."""
    with cached(parsed_feed):
        return FeedTables(
            accepted=write_table(accepted_lines(parsed_feed), f"{base_path}/accepted"),
            quarantine=write_table(
                rejected_lines(parsed_feed), f"{base_path}/quarantine"
            ),
        )


def add_to_quarantine(parsed_feed: DataFrame, path: str) -> VersionedTable:
    """Append rejected lines to a quarantine table shared across deliveries, skipping lines already present."""
    quarantine = VersionedTable(parsed_feed.sparkSession, path, parsed_feed.schema)
    quarantine.insert_missing(rejected_lines(parsed_feed), DELIVERY_COLUMNS)
    return quarantine


def build_training_set_from_feeds(
    impression_feed: DataFrame,
    action_feed: DataFrame,
    base_path: str,
    spec: HistorySpec = DEFAULT_SPEC,
) -> JobResult:
    """Write ``base_path/training_set`` using only the two feeds, keeping the latest version of each ranking.

    Each feed's accepted and quarantined lines are written to a subfolder named after the feed.
    """
    parsed_feeds = {
        "impression_feed": parse_impression_feed(impression_feed),
        "action_feed": parse_action_feed(action_feed),
    }
    feed_tables = {
        feed: write_feed_tables(df, f"{base_path}/{feed}")
        for feed, df in parsed_feeds.items()
    }
    rankings = stage(
        deduplicate_rankings(feed_tables["impression_feed"].accepted), "latest-rankings"
    )
    write_training_rows(
        rankings, feed_tables["action_feed"].accepted, f"{base_path}/training_set", spec
    )
    training_set = read_training_set(
        impression_feed.sparkSession, f"{base_path}/training_set"
    )

    tables = {"training_rows": training_set}
    for feed, (accepted, quarantine) in feed_tables.items():
        tables |= {f"{feed}_accepted": accepted, f"{feed}_rejected": quarantine}
    counts = count_rows(tables)
    counts |= {
        f"{feed}_read": counts[f"{feed}_accepted"] + counts[f"{feed}_rejected"]
        for feed in feed_tables
    }
    return report_job_result("training set from feeds", training_set, counts)

"""Point-in-time histories built from the data available on each day, then restated with late-arriving actions.

An action is *late* for an impression day if it occurred before that day but landed in a partition on or after it.
Stored entries carry a late flag. A merge replaces the flagged entries with all late actions known so far, so it
is idempotent and never rereads partitions before the first stored day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    datediff,
    expr,
    lit,
    size,
    to_date,
    transform,
)

from trailset.functions.clock import day_literal, format_day
from trailset.functions.sequences import (
    ALIGNED_FIELDS,
    SEQUENCE_COLUMNS,
    unzip_entries,
    merge_latest_entries,
    take_latest_entries,
    zip_entries,
)
from trailset.operators.actions import get_valid_actions
from trailset.operators.histories import (
    day_range,
    lookback_spans,
    build_history_blocks,
    point_in_time_histories,
)
from trailset.operators.impressions import customer_days
from trailset.operators.skew import WIDE_ROWS_PER_SALT, salted_lookup_join
from trailset.settings import DEFAULT_SPEC, Day, HistorySpec
from trailset.sources.logs import ActionLogs
from trailset.sources.scratch import stage
from trailset.sources.versioned import VersionedTable

# ``late`` is aligned with the other arrays and true for late entries; it is empty while there are none.
SCHEMA = (
    "dt date, customer_id bigint, "
    "action_times array<timestamp_ntz>, action_types array<int>, action_items array<bigint>, late array<boolean>"
)
KEY = ["dt", "customer_id"]


class RestatableHistories:
    """A store of point-in-time histories, partitioned by ``dt``, that supports merging late-arriving actions."""

    def __init__(
        self, spark: SparkSession, path: str, spec: HistorySpec = DEFAULT_SPEC
    ) -> None:
        self.table = VersionedTable(spark, path, SCHEMA, partition_by="dt")
        self.spec = spec

    def write_first_version(self, impressions: DataFrame, logs: ActionLogs) -> None:
        """Write each customer-day's history using the actions that arrived before that day.

        Most actions arrive in time for every day that can use them. Only delayed actions that arrived within the
        range of impression days need a per-day availability check.
        """
        days = customer_days(impressions)
        first_day, last_day = day_range(days)
        needs_arrival_check = _is_late_arrival() & (
            col("arrival_day") >= day_literal(first_day)
        )
        available_entries = self._delayed_entries(
            logs, days, first_day, arrived=col("arrival_day") < col("day")
        )
        spans = days.join(
            available_entries.hint("merge"), ["customer_id", "day"], "left"
        )
        base_histories = point_in_time_histories(
            get_valid_actions(logs).filter(~needs_arrival_check),
            spans,
            self.spec,
            (first_day, last_day),
        )
        # The merged array is null when there are no delayed entries, so fall back to the base history.
        merged = base_histories.withColumn(
            "entries",
            take_latest_entries(
                concat("entries", zip_entries()), self.spec.max_actions
            ),
        )
        arrays = {name: coalesce(*unzip_entries(name), name) for name in ALIGNED_FIELDS}
        self.table.replace(
            merged.withColumns(
                {**arrays, "dt": col("day"), "late": array().cast("array<boolean>")}
            )
        )

    def merge_late_actions(self, logs: ActionLogs) -> DataFrame:
        """Upsert the histories affected by late actions and return those whose sequences changed."""
        stored = self.table.read()
        days = stored.selectExpr("customer_id", "dt AS day")
        first_day = min(self.table.partitions(), default=None)
        delayed = self._delayed_entries(
            logs, days, first_day, arrived=col("arrival_day") >= col("day")
        )
        late_entries = transform(
            "entries", lambda entry: entry.withField("late", lit(True))
        )
        on_time_entries = F.filter("old", lambda entry: entry["late"].isNull())
        corrected = (
            stored.join(delayed.withColumnRenamed("day", "dt").hint("merge"), KEY)
            .withColumn("old", zip_entries("late"))
            .withColumn(
                "entries",
                take_latest_entries(
                    concat(on_time_entries, late_entries), self.spec.max_actions
                ),
            )
            .select(
                *KEY,
                *unzip_entries(*ALIGNED_FIELDS),
                "entries.late",
                size("old").alias("old_length"),
                expr("entries != old AS changed"),
                expr(
                    "entries.item_id != old.item_id OR entries.action_type != old.action_type AS restated"
                ),
            )
        )
        changed = stage(corrected, "corrected-histories").filter("changed")
        affected_partitions = self.table.partitions_of(changed)
        if affected_partitions:
            unchanged = self.table.read(affected_partitions).join(changed, KEY, "anti")
            self.table.replace(
                unchanged.unionByName(changed.select(unchanged.columns)),
                affected_partitions,
            )
        return changed.filter("restated").select(
            format_day("dt").alias("dt"),
            "customer_id",
            "old_length",
            size("action_items").alias("new_length"),
            *SEQUENCE_COLUMNS,
        )

    def histories(self) -> DataFrame:
        """Return the stored histories as ``(dt, customer_id, action_items, action_types)``."""
        return self.table.read().select(
            format_day("dt").alias("dt"), "customer_id", *SEQUENCE_COLUMNS
        )

    def _delayed_entries(
        self, logs: ActionLogs, days: DataFrame, first_day: Day | None, arrived: Column
    ) -> DataFrame:
        """Return ``(customer_id, day, entries)`` with the latest delayed actions arriving on or after ``first_day``.

        The ``arrived`` predicate depends on the impression day, so this small set of actions is grouped into blocks
        and range-joined. A block is pruned before the merge if newer blocks already hold ``max_actions`` entries.
        """
        actions = get_valid_actions(logs.arrived_between(first_day, None))
        delayed = actions.filter(_is_late_arrival()).withColumn(
            "action_day", to_date("action_time")
        )
        blocks = build_history_blocks(
            delayed, ["customer_id", "action_day", "arrival_day"], self.spec.max_actions
        )
        in_span = (col("action_day") >= col("since")) & (col("action_day") < col("day"))
        newer_days_window = (
            Window.partitionBy("customer_id", "day")
            .orderBy(datediff("day", "action_day"))
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return (
            salted_lookup_join(
                blocks,
                lookback_spans(days, self.spec),
                ["customer_id"],
                rows_per_salt=WIDE_ROWS_PER_SALT,
            )
            .filter(in_span & arrived)
            .withColumn(
                "newer",
                coalesce(F.sum(size("entries")).over(newer_days_window), lit(0)),
            )
            .filter(col("newer") < self.spec.max_actions)
            .groupBy("customer_id", "day")
            .agg(merge_latest_entries(self.spec.max_actions))
        )


def _is_late_arrival() -> Column:
    """Return whether an action arrived after its event date. A null arrival day counts as on time."""
    return coalesce(col("arrival_day") > to_date("action_time"), lit(False))

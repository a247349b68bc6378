"""Current action history per customer, updated incrementally from daily partitions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    expr,
    isnull,
    nullif,
    to_date,
    when,
)

from trailset.functions.clock import day_literal, start_of_day
from trailset.functions.sequences import (
    ENTRIES_TYPE,
    SEQUENCE_COLUMNS,
    unzip_entries,
    last_action_time,
    merge_latest_entries,
)
from trailset.operators.actions import filter_by_time_range, get_valid_actions
from trailset.operators.histories import build_salted_blocks
from trailset.settings import DEFAULT_SPEC, Day, HistorySpec, as_date
from trailset.sources.keyed import BUCKETS, UpsertTable, customer_bucket
from trailset.sources.logs import ActionLogs
from trailset.sources.scratch import stage

SCHEMA = f"customer_id bigint, waiting_for date, due date, entries {ENTRIES_TYPE}"
KEY = ["customer_id", "waiting_for"]
ONE_DAY = timedelta(days=1)


class HistoryState:
    """Customer histories as of the midnight after the last processed partition day.

    Truncating to ``max_actions`` entries is safe because evicted entries are older and would expire first.
    A future-dated action must not evict anything yet, so it is buffered in a separate pending row with
    ``waiting_for`` set to its event date. The row with a null ``waiting_for`` holds the current history.

    Each daily update rewrites only the affected customers: those with a new action, and those with a row that is
    ``due`` because its oldest entry expires or its ``waiting_for`` date is reached. Histories are read only from those
    customers' buckets. A bucket is compacted to drop superseded rows once it has changed on ``fold_every`` days.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: HistorySpec = DEFAULT_SPEC,
        fold_every: int = 14,
        buckets: int = BUCKETS,
    ) -> None:
        self.table = UpsertTable(
            spark, path, SCHEMA, KEY, fold_every, customer_bucket(buckets)
        )
        self.spec = spec

    @property
    def last_day(self) -> date | None:
        """The last processed partition day, or ``None`` before ``start`` is called."""
        return (
            None
            if self.table.last_batch is None
            else date.fromordinal(self.table.last_batch)
        )

    def start(self, logs: ActionLogs, before: Day) -> None:
        """Initialize the table from all partitions earlier than ``before``. No-op if already initialized."""
        if self.last_day is None:
            day = as_date(before) - ONE_DAY
            self._upsert(
                self._blocks(get_valid_actions(logs.arrived_between(None, day)), day),
                day,
            )

    def apply_day(self, logs: ActionLogs, day: Day) -> None:
        """Apply the next daily log partition without reading any others. Days already applied are skipped."""
        day = as_date(day)
        if self.last_day is None or day > self.last_day + ONE_DAY:
            raise ValueError(
                f"cannot apply {day}: the last day applied is {self.last_day}"
            )
        if day <= self.last_day:
            return
        new_actions = get_valid_actions(logs.arrived_between(day, day))
        batch_day = day_literal(day)
        due_rows = self.table.versions().filter(col("due") == batch_day)
        affected_customers = stage(
            due_rows.select("customer_id")
            .union(new_actions.select("customer_id"))
            .distinct(),
            "concerned",
        )
        stored_blocks = (
            self.table.read_matching(affected_customers, ["customer_id"])
            .filter(isnull("waiting_for") | (col("waiting_for") >= batch_day))
            .select(
                "customer_id",
                nullif("waiting_for", batch_day).alias("waiting_for"),
                "entries",
            )
        )
        self._upsert(stored_blocks.unionByName(self._blocks(new_actions, day)), day)

    def histories(self) -> DataFrame:
        """Return ``(customer_id, last_action_time, action_items, action_types)`` for each non-empty history."""
        current = self.table.read().filter("waiting_for IS NULL AND size(entries) > 0")
        return current.select(
            "customer_id", last_action_time(), *unzip_entries(*SEQUENCE_COLUMNS)
        )

    def _blocks(self, actions: DataFrame, day: date) -> DataFrame:
        action_day = to_date("action_time")
        unexpired = filter_by_time_range(actions, self.spec.window_start(day + ONE_DAY))
        keyed_actions = unexpired.withColumn(
            "waiting_for", when(action_day > day_literal(day), action_day)
        )
        return build_salted_blocks(keyed_actions, KEY, self.spec.max_actions)

    def _upsert(self, blocks: DataFrame, day: date) -> None:
        window_start = start_of_day(day_literal(self.spec.window_start(day + ONE_DAY)))
        unexpired = F.filter(
            merge_latest_entries(self.spec.max_actions),
            lambda entry: entry["action_time"] >= window_start,
        )
        expiry = date_add(
            expr("to_date(try_element_at(entries, -1).action_time)"),
            self.spec.lookback_days,
        )
        rows = (
            blocks.groupBy(*KEY)
            .agg(unexpired.alias("entries"))
            .withColumn("due", coalesce("waiting_for", expiry))
        )
        # Empty histories and already merged pending rows are never due again, so they can be dropped.
        self.table.upsert(
            rows, batch_id=day.toordinal(), keep=col("due") > day_literal(day)
        )

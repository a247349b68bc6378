"""Readers for the input tables: three action logs, the impression log and two text feeds."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from trailset.functions.parsing import parse_partition_day
from trailset.settings import CART, CLICK, ORDER, Day, as_date
from trailset.sources.parquet import empty_dataframe, read_with_file_schema
from trailset.sources.schemas import INPUT_SCHEMAS, conform_to_schema


@dataclass(frozen=True)
class LogLayout:
    """Maps the fields shared by all three action logs to one log's column names."""

    table: str
    action_type: int
    partition: str
    item: str
    time: str


CLICKS = LogLayout(
    "click_log", CLICK, partition="dt", item="item_id", time="click_time"
)
CARTS = LogLayout(
    "cart_log", CART, partition="dt", item="config_id", time="occurred_at"
)
ORDERS = LogLayout(
    "order_log", ORDER, partition="order_date", item="config_id", time="occurred_at"
)
LAYOUTS = (CLICKS, CARTS, ORDERS)
LOG_TABLES = ("impression_log", *(layout.table for layout in LAYOUTS))


class ActionLogs:
    """The click, add-to-cart and order logs, batch or streaming, validated against their schemas.

    ``coerce`` casts columns with mismatched atomic types instead of rejecting them; see ``conform_to_schema``.
    """

    def __init__(
        self,
        clicks: DataFrame,
        carts: DataFrame,
        orders: DataFrame,
        coerce: bool = False,
    ) -> None:
        self.clicks = conform_to_schema(clicks, CLICKS.table, coerce)
        self.carts = conform_to_schema(carts, CARTS.table, coerce)
        self.orders = conform_to_schema(orders, ORDERS.table, coerce)

    def with_layouts(self) -> list[tuple[DataFrame, LogLayout]]:
        return list(zip((self.clicks, self.carts, self.orders), LAYOUTS))

    def by_name(self) -> dict[str, DataFrame]:
        return {layout.table: log for log, layout in self.with_layouts()}

    def stack(
        self, transform: Callable[[DataFrame, LogLayout], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to each log and union the results by name, keeping duplicates."""
        return reduce(
            DataFrame.unionByName,
            (transform(log, layout) for log, layout in self.with_layouts()),
        )

    def arrived_between(self, start_day: Day | None, end_day: Day | None) -> ActionLogs:
        """Filter to the date partitions from ``start_day`` to ``end_day`` inclusive; ``None`` means unbounded."""
        return ActionLogs(
            *(
                log.filter(in_partitions(layout.partition, start_day, end_day))
                for log, layout in self.with_layouts()
            )
        )

    def as_known_on(self, day: Day) -> ActionLogs:
        """Exclude date partitions on or after ``day``. Rows without a valid arrival date are kept."""
        exclusions = [
            coalesce(in_partitions(layout.partition, day, None), lit(False))
            for layout in LAYOUTS
        ]
        return ActionLogs(
            *(
                log.filter(~is_excluded)
                for (log, _), is_excluded in zip(self.with_layouts(), exclusions)
            )
        )


def in_partitions(
    column_name: str, start_day: Day | None, end_day: Day | None
) -> Column:
    """Build a predicate matching string partition values that start with a valid date in the inclusive range.

    The bounds are compared against the raw column to allow partition pruning and Parquet row group skipping.
    """
    column = col(column_name)
    predicate = parse_partition_day(column).isNotNull()
    if start_day is not None:
        predicate = (column >= as_date(start_day).isoformat()) & predicate
    if end_day is not None:
        predicate = (
            column < (as_date(end_day) + timedelta(days=1)).isoformat()
        ) & predicate
    return predicate


def table_path(data_dir: str, table: str) -> str:
    """Return an input table's path. ``<table>.parquet`` can be a file or an optionally partitioned directory."""
    return f"{data_dir}/{table}.parquet"


def read_folder(
    spark: SparkSession, path: str, table: str, coerce: bool = False
) -> DataFrame:
    """Read the input ``table`` from ``path``, failing fast if its files do not match the declared schema.

    A directory with no data files, as produced by writing an empty partitioned table, yields an empty DataFrame.
    """
    try:
        return conform_to_schema(read_with_file_schema(spark, path), table, coerce)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return empty_dataframe(spark, INPUT_SCHEMAS[table])


def read_table(
    spark: SparkSession, data_dir: str, table: str, coerce: bool = False
) -> DataFrame:
    """Read one input table from ``data_dir``."""
    return read_folder(spark, table_path(data_dir, table), table, coerce)


def read_action_logs(spark: SparkSession, data_dir: str) -> ActionLogs:
    return ActionLogs(
        *(read_table(spark, data_dir, layout.table) for layout in LAYOUTS)
    )


def read_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "impression_log")


def read_logs(
    spark: SparkSession, data_dir: str, coerce: bool = False
) -> list[DataFrame]:
    """Read impressions, clicks, carts and orders, in the order the jobs expect them."""
    return [read_table(spark, data_dir, table, coerce) for table in LOG_TABLES]


def read_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the impression feed and the action feed."""
    return [
        read_table(spark, data_dir, table)
        for table in ("impression_feed", "action_feed")
    ]

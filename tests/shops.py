"""Small shop datasets for tests. All rows, including the corrupted text, are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from trailset.sources.logs import LOG_TABLES, ActionLogs
from trailset.sources.schemas import INPUT_SCHEMAS

ShopData = dict[str, list[tuple]]

GUEST_CUSTOMER_ID = 7
MICROSECOND = timedelta(microseconds=1)
EDGE_CASE_IDS = [
    0,
    -1,
    2**31 - 1,
    2**31,
    -(2**31),
    -(2**31) - 1,
    2**32,
    2**32 + 11,
    2**33 + 11,
    2**63 - 1,
    -(2**63),
]
BAD_DAYS = [
    None,
    "",
    "unknown",
    "0000-01-01",
    "2025-02-30",
    "2025-2-20",
    " 2025-02-20",
    "2025-02-20\n",
    "２０２５-02-20",
]
BAD_IDS = [
    None,
    "",
    "12.0",
    "+7",
    "\t7",
    "7\n",
    "1e3",
    "７",
    "9223372036854775808",
    "- 7",
    "null",
]
BAD_TIMES = [
    None,
    "2025-03-20",
    "2025-03-20 10:00",
    "2025-03-20 24:00:00",
    "2025-03-20 10:00:60",
    "2025-03-20t10:00:00",
    "2025-03-20 10:00:00.",
    "2025-03-20 10:00:00.1234567",
    "2025-03-20T10:00:00Z",
    "2025-02-29 10:00:00",
    "0000-01-01 10:00:00",
]
BAD_LISTS = [
    None,
    "",
    "null",
    "[null]",
    "[1]",
    "[[]]",
    "[{}]",
    "[] x",
    '[{"item_id":1}',
    '{"item_id":1}',
    '[{"item_id":"1"}]',
    '[{"item_id":1.0}]',
    '[{"item_id":9223372036854775808}]',
    '[{"item_id":1,"is_order":"true"}]',
    '[{"item_id":1,"is_order":0}]',
]
# Midnight window boundaries, and times that are skipped or repeated by daylight saving time transitions.
BOUNDARY_TIMES = [
    "1970-01-01",
    "2024-02-16",
    "2024-02-29",
    "2024-03-10 02:30",
    "2024-03-15",
    "2024-11-03 01:30",
    "2025-02-15",
    "2025-02-17",
    "2025-02-28",
    "2025-03-02",
    "2025-03-08",
    "2025-03-09 02:00",
    "2025-03-15",
]
IMPRESSION_DAYS = [
    "2023-01-05",
    "2024-03-01",
    "2025-02-15",
    "2025-02-16",
    "2025-02-28",
    "2025-03-09",
    "2025-03-14",
]


def parse_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(table: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(INPUT_SCHEMAS[table])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_input_df(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), INPUT_SCHEMAS[table])


def make_input_dfs(spark: SparkSession, **shop: list[tuple]) -> list[DataFrame]:
    tables = ("impression_log", "click_log", "cart_log", "order_log")
    return [make_input_df(spark, table, shop.get(table, [])) for table in tables]


def make_action_logs(spark: SparkSession, **shop: list[tuple]) -> ActionLogs:
    return ActionLogs(*make_input_dfs(spark, **shop)[1:])


def make_click(
    customer_id: int, item_id: int, event_time: str, arrived: str | None = None
) -> tuple:
    return (
        arrived or event_time[:10],
        customer_id,
        item_id,
        parse_datetime(event_time),
    )


def write_shop_part(
    data_dir: Path, shop: ShopData, part_index: int, files: int
) -> None:
    """Split each table into ``files`` equal parts and write part ``part_index`` to ``data_dir``."""
    for table in INPUT_SCHEMAS:
        (data_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
        rows = shop.get(table, [])[part_index::files]
        pq.write_table(
            make_arrow_table(table, rows),
            data_dir / f"{table}.parquet" / f"part-{part_index}.parquet",
        )


def write_shop(data_dir: Path, shop: ShopData, files: int = 1) -> str:
    for part_index in range(files):
        write_shop_part(data_dir, shop, part_index, files)
    return str(data_dir)


def write_partitioned_shop(data_dir: Path, shop: ShopData) -> str:
    """Write the four logs with Hive-style partitioning on their first column, the date string."""
    for table in LOG_TABLES:
        partition_column = INPUT_SCHEMAS[table].names[0]
        for value in {row[0] for row in shop[table]}:
            encoded_value = (
                "__HIVE_DEFAULT_PARTITION__" if value is None else quote(value, safe="")
            )
            partition_dir = (
                data_dir / f"{table}.parquet" / f"{partition_column}={encoded_value}"
            )
            partition_dir.mkdir(parents=True)
            rows = make_arrow_table(
                table, [row for row in shop[table] if row[0] == value]
            )
            pq.write_table(
                rows.drop_columns(partition_column), partition_dir / "part-0.parquet"
            )
    return str(data_dir)


def make_edge_case_shop(seed: int = 1) -> ShopData:
    """Generate logs with boundary times, ties, duplicates, late and early rows, extreme IDs, nulls and a hot guest key."""
    rng = random.Random(seed)

    def maybe_inject(edge_cases: list, default: object, rate: float = 0.08) -> object:
        return rng.choice(edge_cases) if rng.random() < rate else default

    def random_customer_id() -> int | None:
        return maybe_inject(
            [None, *EDGE_CASE_IDS],
            rng.choice([GUEST_CUSTOMER_ID, rng.randrange(1, 25)]),
        )

    def random_item_id() -> int | None:
        return maybe_inject([None, *EDGE_CASE_IDS], rng.randrange(10, 40))

    def random_event_time() -> datetime:
        jitter = rng.choice([-1, 0, 0, 1]) * MICROSECOND + timedelta(
            minutes=rng.choice([-30, 0, 0, 0, 30, 60])
        )
        default_time = parse_datetime("2025-03-18") - timedelta(
            seconds=rng.randrange(86_400 * rng.choice([35, 450]))
        )
        return maybe_inject(
            [parse_datetime(boundary) + jitter for boundary in BOUNDARY_TIMES],
            default_time,
            rate=0.4,
        )

    def generate_actions(
        count: int, with_variants: bool, dt_suffixes: list[str]
    ) -> list[tuple]:
        rows = []
        for _ in range(count):
            event_time = random_event_time()
            item_id = random_item_id()
            arrival_time = event_time + timedelta(
                days=maybe_inject([-4, -1, 1, 2, 9, 40], 0, rate=0.25)
            )
            dt = maybe_inject(
                BAD_DAYS,
                arrival_time.date().isoformat() + maybe_inject(dt_suffixes, ""),
                rate=0.04,
            )
            variant = (
                (
                    maybe_inject(
                        [None],
                        (item_id or 0) // 4 * 2 + maybe_inject([2], 0, rate=0.005),
                    ),
                )
                if with_variants
                else ()
            )
            rows += [
                (
                    dt,
                    random_customer_id(),
                    item_id,
                    *variant,
                    maybe_inject([None], event_time, 0.02),
                )
            ] * maybe_inject([2, 3], 1)
        return rows

    def random_impression_items() -> list[tuple]:
        return [
            (random_item_id(), rng.choice([True, False, False, None]))
            for _ in range(rng.randrange(7))
        ]

    def random_ranking_id() -> str | None:
        return maybe_inject(
            [None, "", "R1", "r1 ", "é", "é", "x" * 3000],
            f"r{rng.randrange(150)}",
            rate=0.2,
        )

    def format_raw_id(value: int | None) -> str | None:
        return maybe_inject(
            [*BAD_IDS, f" {value}  ", "0" * 30 + "7", "-0"], str(value), rate=0.15
        )

    def random_received_time() -> datetime:
        return parse_datetime("2025-03-15") + timedelta(hours=12 * rng.randrange(6))

    clicks = generate_actions(3000, False, [""])
    # Add two days of guest clicks that each exceed the history length limit: one on time, one late-arriving.
    for day, arrived in (("2025-02-27", "2025-02-27"), ("2025-02-14", "2025-02-16")):
        clicks += [
            (
                arrived,
                GUEST_CUSTOMER_ID,
                random_item_id(),
                parse_datetime(day) + timedelta(seconds=rng.randrange(300)),
            )
            for _ in range(1100)
        ]
    edge_case_lists = [None, [None, (11, True)]]
    impressions = [
        (
            maybe_inject(BAD_DAYS, rng.choice(IMPRESSION_DAYS)),
            random_ranking_id(),
            random_customer_id(),
            maybe_inject(edge_case_lists, random_impression_items()),
        )
        for _ in range(160)
    ]
    impressions += impressions[:8] + [
        ("2025-02-28", "twins", 99, items)
        for items in (None, [], [None], [(None, None)])
    ]

    action_feed = []
    for line in range(400):
        _, customer_id, item_id, event_time = (
            rng.choice(clicks)
            if line % 3 == 0
            else (None, random_customer_id(), random_item_id(), random_event_time())
        )
        action_name = maybe_inject(
            [None, "wish", " Click ", "ORDER", "clicK", "cart\t"],
            rng.choice(["click", "click", "cart"]),
        )
        raw_timestamp = maybe_inject(
            BAD_TIMES, event_time and f" {event_time.isoformat(rng.choice(' T'))}"
        )
        action_feed.append(
            (
                line,
                random_received_time(),
                action_name,
                "whatever",
                format_raw_id(customer_id),
                format_raw_id(item_id),
                None,
                raw_timestamp,
            )
        )
    action_feed += [(1000 + line, *rest) for line, *rest in action_feed[:30]]

    impression_feed = []
    for line in range(200):
        payload = [
            {"is_order": is_order, "item_id": shown_id, "note": {"a": [1.5]}}
            for shown_id, is_order in random_impression_items()
        ]
        raw_json = maybe_inject(
            [*BAD_LISTS, ' [ {"item_id": -3} ] '], json.dumps(payload), rate=0.25
        )
        dt = maybe_inject(BAD_DAYS, rng.choice(IMPRESSION_DAYS))
        impression_feed.append(
            (
                line,
                random_received_time(),
                dt,
                random_ranking_id(),
                format_raw_id(random_customer_id()),
                raw_json,
            )
        )

    return {
        "click_log": clicks,
        "cart_log": generate_actions(700, True, [""]),
        "order_log": generate_actions(400, True, [" 00:00:00", "T10", "x"]),
        "impression_log": impressions,
        "action_feed": action_feed,
        "impression_feed": impression_feed,
    }

"""Tests that stored tables remain consistent when writes are retried, reordered or interrupted."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.shops import make_action_logs, parse_datetime, make_click, make_input_df
from trailset.operators.actions import get_valid_actions
from trailset.operators.deltas import prune_actions_to_spans
from trailset.plans.action_store import (
    ActionStore,
    read_arrival_days,
    write_by_arrival_day,
)
from trailset.plans.history_state import HistoryState
from trailset.plans.history_store import extend_deltas, write_deltas
from trailset.plans.impression_store import ImpressionStore
from trailset.plans.restatement import RestatableHistories
from trailset.queries.stores import HISTORY_DELTA_ENCODE_SQL, HISTORY_SPARSE_STORE_SQL
from trailset.settings import HistorySpec
from trailset.sources import pruning
from trailset.sources.folders import Folder
from trailset.sources.keyed import UpsertTable, customer_bucket
from trailset.sources.logs import read_action_logs, read_impressions
from trailset.sources.versioned import VersionedTable


def interrupt_before_publish(monkeypatch, write_fn):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish_text", raise_interrupted)
        write_fn()


def test_interrupted_write_is_not_visible_and_concurrent_write_is_rejected(
    spark, tmp_path, monkeypatch
):
    def open_table():
        return VersionedTable(spark, str(tmp_path), "id bigint")

    open_table().append(spark.range(2))
    interrupt_before_publish(monkeypatch, lambda: open_table().replace(spark.range(5)))
    assert collect_sorted_rows(open_table().read()) == [(0,), (1,)]
    assert len(open_table().unused_folders()) == 1

    stale_writer = open_table()
    open_table().append(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.append(spark.range(9))
    assert open_table().read().count() == 3


def test_compaction_keeps_latest_version_per_key(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "id bigint, value int", ["id"], fold_every=2
    )
    for batch_id, num_keys in enumerate([3, 2, 1]):
        table.upsert(
            spark.range(num_keys).withColumn("value", lit(batch_id)),
            batch_id,
            keep="value != 1",
        )
    assert collect_sorted_rows(table.versions()) == [(0, 2, 2), (2, 0, 0)]


def test_upsert_reads_and_compacts_only_affected_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pruning, "FILTER_WORDS", 1)
    customers_df = spark.range(2000).toDF("customer_id")

    def open_table(buckets):
        return UpsertTable(
            spark,
            str(tmp_path),
            "customer_id bigint",
            ["customer_id"],
            1,
            customer_bucket(buckets),
        )

    open_table(8).upsert(customers_df, batch_id=0)
    files_before = set(open_table(8).versions().inputFiles())
    single_customer_df = customers_df.filter("customer_id = 5")
    matched_df = open_table(buckets=3).read_matching(
        single_customer_df, ["customer_id"]
    )
    assert (
        collect_sorted_rows(matched_df) == [(5,)] and len(matched_df.inputFiles()) == 1
    )
    assert (
        open_table(8)
        .read_matching(customers_df.filter("customer_id % 2 = 0"), ["customer_id"])
        .count()
        == 1000
    )
    open_table(8).upsert(single_customer_df, batch_id=1)
    files_after = set(open_table(8).versions().inputFiles())
    assert (len(files_after), len(files_after & files_before)) == (8, 7)


def test_date_range_read_scans_only_matching_partitions(spark, tmp_path):
    clicks = [
        make_click(1, day, "2025-01-01 10:00", arrived=f"2025-01-0{day}")
        for day in (1, 2, 3)
    ]
    write_by_arrival_day(
        make_action_logs(spark, click_log=clicks), f"{tmp_path}/actions"
    )
    actions = read_arrival_days(
        spark, f"{tmp_path}/actions", "2025-01-02", "2025-01-02"
    )
    assert [path.split("/")[-2] for path in actions.inputFiles()] == ["dt=2025-01-02"]
    assert read_arrival_days(
        spark, f"{tmp_path}/actions", "2026-01-01", "2026-01-02"
    ).isEmpty()


def test_load_expiry_and_compaction_are_safe_to_interrupt_and_retry(
    spark, tmp_path, monkeypatch
):
    times = [
        "2023-05-01 00:00",
        "2024-02-15 23:59:59.999999",
        "2024-02-16 00:00",
        "2024-06-01 00:00",
    ]
    carts = [(None, 1, 9, None, parse_datetime(times[3]))] * 2
    logs = make_action_logs(
        spark,
        click_log=[make_click(1, item, time) for item, time in enumerate(times)],
        cart_log=carts,
    )

    def open_store():
        return ActionStore(spark, str(tmp_path))

    open_store().append_each_log(logs)
    interrupt_before_publish(monkeypatch, lambda: open_store().expire("2025-02-15"))
    assert open_store().actions().count() == 6
    open_store().append_each_log(logs)
    open_store().expire("2025-02-15")
    interrupt_before_publish(monkeypatch, open_store().compact)
    assert len(open_store().actions().inputFiles()) == 3
    open_store().compact()
    assert len(open_store().actions().inputFiles()) == 2
    assert collect_sorted_rows(open_store().actions().select("item_id")) == [
        (2,),
        (3,),
        (9,),
        (9,),
    ]


def test_merge_feed_is_idempotent(spark, tmp_path):
    store = ActionStore(spark, f"{tmp_path}/actions")
    store.append(
        get_valid_actions(
            make_action_logs(
                spark, click_log=[make_click(1, 5, "2025-03-01 10:00")] * 2
            )
        ),
        load="logs",
    )
    # Synthetic records: a replay with different formatting, a new action delivered twice, and a malformed ID.
    items = enumerate([" 005", "6", "6", "6.0"])
    records = [
        (
            line,
            parse_datetime("2025-03-02"),
            "click",
            None,
            "1",
            item,
            None,
            "2025-03-01T10:00:00",
        )
        for line, item in items
    ]
    for _ in range(2):
        store.merge_feed(
            make_input_df(spark, "action_feed", records), f"{tmp_path}/bad"
        )
    assert collect_sorted_rows(store.actions().select("item_id", "origin")) == [
        (5, "log"),
        (5, "log"),
        (6, "feed"),
    ]
    quarantine = VersionedTable(
        spark,
        f"{tmp_path}/bad",
        "original struct<item_id:string>, reject_reason string",
    )
    assert collect_sorted_rows(quarantine.read()) == [({"item_id": "6.0"}, "bad_item")]


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0)])
def test_keeps_latest_delivered_ranking_regardless_of_upsert_order(
    spark, tmp_path, order
):
    records = [
        (9, parse_datetime("2025-03-02"), "2025-03-01", "r", "1", '[{"item_id":6}]'),
        (
            2,
            parse_datetime("2025-03-03"),
            "2025-03-02",
            "r",
            "1",
            '[{"item_id":6,"is_order":true}]',
        ),
    ]
    store = ImpressionStore(spark, f"{tmp_path}/impressions")
    store.start(
        make_input_df(
            spark,
            "impression_log",
            [("never", "r", 1, []), ("2025-03-01", "r", 2, []), (None, "R", 1, [])],
        )
    )
    for index in order:
        store.upsert_feed(
            make_input_df(spark, "impression_feed", [records[index]]), f"{tmp_path}/bad"
        )
    assert collect_sorted_rows(store.carousels()) == [
        ("2025-03-02", "r", 1, [{"item_id": 6, "is_order": True}], 2),
        (None, "R", 1, [], None),
    ]


def test_extending_deltas_with_late_arrivals_matches_full_encoding(
    spark, shops, tmp_path
):
    impressions = read_impressions(spark, shops["awkward"])
    logs = read_action_logs(spark, shops["awkward"])
    write_deltas(
        impressions.filter("dt <= '2025-02-28'"),
        logs.as_known_on("2025-02-16"),
        f"{tmp_path}/deltas",
    )
    unaffected_files, restated_files = (
        set(tmp_path.glob(f"deltas/dt={day}/*")) for day in ("2023-01-05", "2025-02-15")
    )
    for _ in range(2):
        extended_df = extend_deltas(
            impressions, logs, f"{tmp_path}/deltas", first_day="2025-02-16"
        )
        assert_matches_sql(extended_df, HISTORY_DELTA_ENCODE_SQL, shops["awkward"])
    assert (
        unaffected_files
        and all(path.exists() for path in unaffected_files)
        and not any(path.exists() for path in restated_files)
    )


def test_prunes_old_actions_of_existing_customers(spark):
    times = ["2024-06-01 10:00", "2025-03-07 10:00"]
    logs = make_action_logs(
        spark,
        click_log=[
            make_click(customer, *item_and_time)
            for customer in (1, 2, 3)
            for item_and_time in enumerate(times)
        ],
    )
    spans = [
        (1, date(2025, 3, 5), date(2025, 3, 8)),
        (2, date(2024, 3, 8), date(2025, 3, 8)),
    ]
    pruned_df = prune_actions_to_spans(
        get_valid_actions(logs),
        spark.createDataFrame(spans, "customer_id bigint, since date, day date"),
    )
    assert collect_sorted_rows(pruned_df.select("customer_id", "item_id")) == [
        (1, 1),
        (2, 0),
        (2, 1),
    ]


def test_incremental_restatement_matches_full_rebuild(spark, shops, tmp_path):
    logs = read_action_logs(spark, shops["awkward"])
    store = RestatableHistories(spark, str(tmp_path))
    store.write_first_version(read_impressions(spark, shops["awkward"]), logs)
    assert not store.merge_late_actions(
        logs.arrived_between(None, "2025-02-20")
    ).isEmpty()
    assert not store.merge_late_actions(logs).isEmpty()
    version = store.table.version
    assert store.merge_late_actions(logs).isEmpty() and store.table.version == version
    rebuild_sql = f"SELECT * EXCLUDE (history_length) FROM ({HISTORY_SPARSE_STORE_SQL})"
    assert_matches_sql(store.histories(), rebuild_sql, shops["awkward"])


def test_history_state_matches_full_rebuild_after_each_day(spark, tmp_path):
    spec = HistorySpec(lookback_days=3, max_actions=2)

    def to_date(day_offset):
        return date(2025, 1, 1) + timedelta(days=day_offset)

    # (customer, item, event day, arrival day): on-time, late and early actions, and customers who become inactive.
    actions = [
        (1, 1, 0, 0),
        (1, 2, 0, 0),
        (1, 3, 2, 0),
        (1, 4, 2, 0),
        (1, 5, 2, 1),
        (1, 6, 1, 3),
        (1, 7, 4, 4),
    ]
    actions += [
        (2, 1, -2, 0),
        (2, 2, -1, 0),
        (3, 1, 3, 1),
        (3, 1, 3, 1),
        (4, 1, 0, 2),
        (4, 2, -5, 2),
        (4, 3, 5, 5),
    ]
    clicks = [
        make_click(
            customer, item, f"{to_date(event_day)} 00:00", str(to_date(arrival_day))
        )
        for customer, item, event_day, arrival_day in actions
    ]
    logs = make_action_logs(spark, click_log=clicks)

    def open_state():
        return HistoryState(spark, str(tmp_path), spec, fold_every=2)

    open_state().start(logs, before=to_date(1))
    for current_day in range(1, 6):
        open_state().apply_day(logs, to_date(current_day))
        open_state().apply_day(logs, to_date(current_day))
        expected = {}
        for customer, item, event_day, arrival_day in sorted(
            actions, key=lambda action: (action[2], action[1]), reverse=True
        ):
            if (
                arrival_day <= current_day
                and current_day - 3 < event_day <= current_day
            ):
                expected[customer] = [*expected.get(customer, []), item][:2]
        assert (
            dict(
                collect_sorted_rows(
                    open_state().histories().select("customer_id", "action_items")
                )
            )
            == expected
        )
    assert open_state().table.versions().filter("customer_id = 2").isEmpty()
    with pytest.raises(ValueError, match="cannot apply"):
        open_state().apply_day(logs, to_date(7))

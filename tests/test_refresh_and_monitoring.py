"""Tests for refreshing a training set from feeds and for per-stage monitoring. All feed records are synthetic."""

import pytest

from tests.comparison import collect_sorted_rows
from tests.shops import (
    parse_datetime,
    make_click,
    make_input_dfs,
    make_input_df,
    write_partitioned_shop,
)
from trailset import (
    HistorySpec,
    SchemaError,
    build_training_set,
    read_training_set,
    refresh_training_set,
    run_in_stages,
)
from trailset.sources.logs import LOG_TABLES, table_path

TWO_ACTION_SPEC = HistorySpec(max_actions=2)


def test_refresh_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    rankings = [
        ("2025-03-01", "quiet", 1),
        ("2025-03-02", "moved", 2),
        ("2025-03-03", "later", 1),
        ("2025-03-04", "x", 3),
    ]
    carousels = [(*row, [(5, False)]) for row in rankings]
    clicks = [make_click(1, 10, "2025-02-01 10:00")]
    logs = make_input_dfs(spark, impression_log=carousels, click_log=clicks)
    output_path = f"{tmp_path}/set"
    received_at = parse_datetime("2025-03-09")
    new_carousels = [
        (1, received_at, "2025-03-04", "moved", "2", '[{"item_id":7}]'),
        (2, received_at, "2025-03-05", "moved", "2", '[{"item_id":5,"is_order":true}]'),
        (3, received_at, "2025-03-01", "quiet", "1", "[{"),
        (4, received_at, "2025-03-01", None, "1", '[{"item_id":8}]'),
    ]
    feed_clicks = [
        ("10", "2025-02-01 10:00:00"),
        *[("11", "2025-03-01T00:00:00")] * 2,
        ("x", "2025-02-01 10:00:00"),
    ]
    new_actions = [
        (n, received_at, "click", None, "1", item, None, time)
        for n, (item, time) in enumerate(feed_clicks)
    ]
    feeds = make_input_df(spark, "impression_feed", new_carousels), make_input_df(
        spark, "action_feed", new_actions
    )

    build_training_set(*logs, output_path, TWO_ACTION_SPEC)
    unaffected_files = set(tmp_path.glob("set/dt=2025-03-0[14]/*"))
    for _ in range(2):
        result = refresh_training_set(*logs, *feeds, output_path, TWO_ACTION_SPEC)
        assert collect_sorted_rows(
            result.rows.select("dt", "ranking_id", "is_order", "action_items")
        ) == [
            ("2025-03-01", "quiet", 0, [10, 0]),
            ("2025-03-03", "later", 0, [11, 10]),
            ("2025-03-04", "x", 0, [0, 0]),
            ("2025-03-05", "moved", 1, [0, 0]),
        ]
    assert set(tmp_path.glob("set/dt=2025-03-0[14]/*")) == unaffected_files
    assert [
        result.metrics[name]
        for name in ("actions_added", "rankings_upserted", "days_rewritten")
    ] == [1, 1, 3]


def test_monitored_run_reports_row_counts_per_stage(spark, tmp_path):
    noon = parse_datetime("2025-03-01 12:00")
    shop = {
        "impression_log": [
            ("2025-03-02", "a", 1, [(5, True), None, (6, False)]),
            ("2025-03-03", "b", 2, [(5, False)]),
            ("2025-03-03", "c", 1, []),
            ("2025-03-03 10:00:00", "d", 1, [(5, False)]),
        ],
        "click_log": [
            make_click(1, 10, "2025-03-01 10:00"),
            (None, 1, 11, noon),
            ("2025-03-01", None, 12, noon),
        ],
        "cart_log": [("soon", 1, 13, None, noon)],
        "order_log": [("2025-03-01 12:00:00", 2, 14, 1, noon)],
    }
    input_paths = [
        table_path(write_partitioned_shop(tmp_path / table, shop), table)
        for table in LOG_TABLES
    ]
    assert [
        report[:3]
        for report in run_in_stages(
            spark, *input_paths, f"{tmp_path}/set", TWO_ACTION_SPEC
        )
    ] == [
        ("action_processing", 5, 4),
        ("impression_processing", 4, 3),
        ("recent_actions", 4, 3),
        ("training_data_creation", 3, 3),
    ]
    output_df = read_training_set(spark, f"{tmp_path}/set").select(
        "impression_item", "action_items"
    )
    assert collect_sorted_rows(output_df) == [
        (5, [13, 11]),
        (5, [14, 0]),
        (6, [13, 11]),
    ]
    with pytest.raises(SchemaError):
        run_in_stages(spark, *reversed(input_paths), f"{tmp_path}/other")

"""Tests for behaviour at scale: hot keys, fallbacks for data too large to broadcast, and physical plans."""

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, size, spark_partition_id

from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.shops import make_click, make_input_dfs
from trailset import session
from trailset.operators import audiences, graphs, skew, training_rows
from trailset.operators.actions import get_valid_actions
from trailset.operators.audiences import top_k_audience_overlaps
from trailset.operators.graphs import (
    MessagePassingGraph,
    connected_components,
    page_rank,
)
from trailset.operators.histories import (
    collect_latest_actions,
    build_period_blocks,
    point_in_time_histories,
    build_salted_blocks,
)
from trailset.operators.impressions import customer_days
from trailset.operators.timelines import sessionize
from trailset.plans.training_set import build_training_set
from trailset.queries import behaviour, training_sets
from trailset.queries.catalogue import all_queries, get_reference_sql
from trailset.queries.common import DAY_AFTER_PERIOD, read_actions, read_histories
from trailset.reports import items
from trailset.settings import HistorySpec
from trailset.sources import pruning
from trailset.sources.logs import ActionLogs, read_impressions
from trailset.sources.scratch import scratch_folder, stage


@pytest.fixture
def nothing_fits_a_broadcast(monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table: a third of the rows are identical, and a tenth of the rest have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 > 0 THEN id % 100 END AS key"
    return spark.range(0, 3000, 1, 8).selectExpr(
        key_expr, "if(id % 3 = 0, 0, id) AS payload"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, facts, how):
    lookup_df = spark.range(60).selectExpr("id % 50 AS key", "id AS found")
    joined_df = skew.salted_lookup_join(
        facts, lookup_df, ["key"], how, rows_per_salt=50
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("tasks", [1, 8])
def test_salting_distributes_duplicate_rows_and_null_keys(facts, tasks):
    salted_df = skew.add_salt(
        facts.coalesce(tasks),
        ["key"],
        skew.find_hot_keys(facts, ["key"], rows_per_salt=50),
    )
    salt_counts = dict(
        collect_sorted_rows(salted_df.groupBy("key").agg(count_distinct("salt")))
    )
    assert salt_counts.pop(0) == 20 and salt_counts.pop(None) == 4
    assert set(salt_counts.values()) == {1}


def test_task_retry_assigns_same_salts_regardless_of_row_order(spark, facts):
    arrow_table = facts.toArrow()
    hot_keys = skew.find_hot_keys(facts, ["key"], rows_per_salt=50)
    original_rows, retried_rows = (
        collect_sorted_rows(
            skew.add_salt(
                spark.createDataFrame(task_input).coalesce(1), ["key"], hot_keys
            ).repartition("key", "salt")
        )
        for task_input in (
            arrow_table,
            arrow_table.take(np.random.default_rng(0).permutation(len(arrow_table))),
        )
    )
    assert original_rows == retried_rows


def test_optimizer_preserves_sort_required_for_salting(spark, facts, plan_of):
    joined_df = skew.salted_lookup_join(
        facts, spark.range(5).toDF("key"), ["key"], rows_per_salt=50
    )
    plan = plan_of(joined_df.groupBy("key").count())
    assert re.search(
        r"Arguments: \[CASE WHEN \(salts#\d+ > 1\) THEN xxhash64.*ASC", plan
    )


def test_lookup_join_skips_salting_without_hot_keys(spark, facts, plan_of):
    plan = plan_of(skew.salted_lookup_join(facts, spark.range(5).toDF("key"), ["key"]))
    assert "BroadcastHashJoin" in plan and "Sort" not in plan and "salt" not in plan


@pytest.mark.parametrize("others", [1, 200], ids=["hot-on-one-side", "hot-on-both"])
def test_many_to_many_join_salts_hot_keys_on_either_side(
    spark, facts, monkeypatch, others
):
    monkeypatch.setattr(skew, "PAIRED_ROWS_PER_SALT", 50)
    small_df = spark.range(others).selectExpr("0L AS key", "id")
    assert collect_sorted_rows(
        skew.salted_many_to_many_join(small_df, facts, ["key"])
    ) == collect_sorted_rows(small_df.join(facts, "key"))
    join_keys, (left_df, right_df) = [
        "key",
        "left_salt",
        "right_salt",
    ], skew.salt_both_sides(small_df, facts, ["key"])
    assert left_df.join(right_df, join_keys).groupBy(
        join_keys
    ).count().count() == 20 * max(others // 50, 1)


@pytest.mark.parametrize(
    "query",
    [
        training_sets.training_set_single_cutoff,
        training_sets.training_set_from_sparse_store,
    ],
)
def test_broadcasts_small_histories_and_salts_large_histories(
    spark, shops, plan_of, monkeypatch, query
):
    plan = plan_of(query(spark, shops["awkward"]))
    assert (
        "BroadcastHashJoin" in plan
        and "SortMergeJoin" not in plan
        and "salt" not in plan
    )

    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(training_rows, "WIDE_ROWS_PER_SALT", 3)
    salted_df = query(spark, shops["awkward"])
    assert re.search(r"hashpartitioning\(.*salt", plan_of(salted_df))
    assert_matches_sql(salted_df, get_reference_sql(query), shops["awkward"])


@pytest.mark.parametrize(
    "query", [behaviour.action_sessions, behaviour.item_transitions]
)
@pytest.mark.parametrize("rows_per_task", [0, 1000], ids=["all-hot", "guest-hot"])
def test_time_bucketed_timelines_match_reference_sql(
    spark, shops, monkeypatch, query, rows_per_task
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", rows_per_task)
    regular_df, hot_df = skew.split_by_hot_keys(
        read_actions(spark, shops["awkward"]), ["customer_id"]
    )
    assert regular_df.isEmpty() == (rows_per_task == 0) and not hot_df.isEmpty()
    assert_matches_sql(
        query(spark, shops["awkward"]), get_reference_sql(query), shops["awkward"]
    )


def test_hot_customer_history_is_truncated_per_task(spark):
    actions = spark.range(0, 90_000, 1, 6).selectExpr(
        "1L AS customer_id",
        "id AS item_id",
        "TIMESTAMP_NTZ'2025-01-01' + make_dt_interval(0, 0, int(id % 7)) AS action_time",
        "1 AS action_type",
    )
    assert (
        collect_sorted_rows(
            build_salted_blocks(actions, ["customer_id"], 10).select(size("entries"))
        )
        == [(10,)] * 6
    )
    latest_items = sorted(
        range(90_000), key=lambda item: (item % 7, item), reverse=True
    )[:10]
    assert collect_sorted_rows(
        collect_latest_actions(actions, 10).select("entries.item_id")
    ) == [(latest_items,)]


def test_hot_customer_is_salted_without_window_group_limit(spark, plan_of):
    actions = spark.range(0, 30_000, 1, 6).selectExpr(
        "1L AS customer_id",
        "id AS item_id",
        "TIMESTAMP_NTZ'2025-01-01' AS action_time",
        "1 AS action_type",
    )
    days = spark.sql(
        "SELECT 1L AS customer_id, explode(array(DATE'2025-02-01', DATE'2025-02-02')) AS day"
    )
    blocks = build_period_blocks(actions, days, HistorySpec(max_actions=2000))
    plan = plan_of(blocks)
    assert "WindowGroupLimit" not in plan and re.search(
        r"hashpartitioning\(.*salt", plan
    )
    assert (
        collect_sorted_rows(
            build_salted_blocks(actions, ["customer_id"], 2000).select(size("entries"))
        )
        == [(2000,)] * 6
    )
    assert collect_sorted_rows(blocks.select("action_items")) == [
        (list(range(29_999, 27_999, -1)),)
    ]


def test_hot_customer_day_is_split_across_files_with_small_row_groups(spark, tmp_path):
    carousels = [
        ("2025-03-02", str(ranking_id), 1, [(item, False) for item in range(8)])
        for ranking_id in range(1600)
    ]
    inputs = make_input_dfs(
        spark,
        impression_log=carousels,
        click_log=[make_click(1, 5, "2025-03-01 10:00")],
    )
    build_training_set(*inputs, f"{tmp_path}/set")
    files = [
        pq.ParquetFile(path).metadata
        for path in tmp_path.glob("set/dt=2025-03-02/*.parquet")
    ]
    assert len(files) == 8 and max(file.num_rows for file in files) < 2000
    assert max(file.row_group(0).num_rows for file in files) == 1000
    assert files[0].schema.column(4).path == "action_items.array"


def test_histories_are_truncated_before_shuffle_without_range_join(
    spark, shops, plan_of
):
    days = customer_days(read_impressions(spark, shops["sample"]))
    plan = plan_of(point_in_time_histories(read_actions(spark, shops["sample"]), days))
    assert re.search(r"row_number\(\), 1000, Partial", plan)
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(click_time.*LessThan\(click_time", plan
    )
    conditional_join_types = re.findall(
        r"Join type: (\w+)\nJoin condition: (?!None)", plan
    )
    assert set(conditional_join_types) == {
        "LeftSemi"
    }, "only the customer filter on each log"
    assert "simple_id" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize(
    ("report", "time_column"),
    [
        ("run_volume_report", "click_time"),
        ("history_length_tradeoff", "click_time"),
        ("history_storage_footprint", "click_time"),
        ("label_order_reconciliation", "occurred_at"),
        ("open_carts_point_in_time", "occurred_at"),
    ],
)
def test_reports_push_down_time_filters(
    spark, shops, plan_of, monkeypatch, report, time_column
):
    monkeypatch.setattr(items, "stage", lambda df, label: df)
    plan = plan_of(all_queries()[report](spark, shops["awkward"]))
    assert re.search(
        rf"PushedFilters:.*GreaterThanOrEqual\({time_column}.*LessThan\({time_column}",
        plan,
    )


@pytest.mark.parametrize(
    ("words", "most_others"), [(pruning.FILTER_WORDS, 0), (200, 200), (1, 9000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, monkeypatch, words, most_others
):
    monkeypatch.setattr(pruning, "FILTER_WORDS", words)
    customers_df = spark.range(-5000, 5000).toDF("customer_id")
    keys_df = customers_df.filter("customer_id % 10 = 0").selectExpr(
        "int(customer_id) AS customer_id"
    )
    counts = (
        pruning.bloom_filter_by_keys(customers_df, keys_df)
        .selectExpr("count_if(customer_id % 10 = 0)", "count(*)")
        .first()
    )
    assert counts[0] == 1000 and counts[1] <= 1000 + most_others


def test_date_range_filter_prunes_partitions(spark, tmp_path, plan_of):
    _, clicks, *other_logs = make_input_dfs(
        spark,
        click_log=[make_click(1, day, f"2025-01-0{day} 10:00") for day in (1, 2, 3)],
    )
    clicks.write.partitionBy("dt").parquet(f"{tmp_path}/clicks")
    logs = ActionLogs(
        spark.read.parquet(f"{tmp_path}/clicks"), *other_logs
    ).arrived_between("2025-01-02", "2025-01-02")
    partition_filters = re.search(
        r"PartitionFilters:.*", plan_of(get_valid_actions(logs))
    ).group()
    assert ">= 2025-01-02" in partition_filters and "< 2025-01-03" in partition_filters
    assert collect_sorted_rows(get_valid_actions(logs).select("item_id")) == [(2,)]


def test_page_rank_without_broadcasts(spark, nothing_fits_a_broadcast):
    weights = np.array([[0, 3, 1, 0], [0, 0, 2, 0], [0, 0, 0, 0], [5, 0, 0, 0]])
    edges = [
        (int(src), int(dst), int(weights[src, dst]))
        for src, dst in np.argwhere(weights)
    ]
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / 4
    )
    expected = np.full(4, 1 / 4)
    for _ in range(6):
        expected = 0.15 / 4 + 0.85 * expected @ transition_matrix
    graph = spark.range(4).toDF("node"), spark.createDataFrame(
        edges, "source bigint, target bigint, weight bigint"
    )
    np.testing.assert_allclose(
        [score for _, score in collect_sorted_rows(page_rank(*graph, steps=6))],
        expected,
    )


def test_message_passing_without_broadcasts_does_not_shuffle_edges(
    spark, nothing_fits_a_broadcast, capsys
):
    edges = spark.range(100).selectExpr("id % 10 AS source", "id % 7 AS target")
    with MessagePassingGraph(edges, nodes=10, values_per_node=1) as graph:
        graph.carrying(
            spark.range(10).selectExpr("id AS node", "1.0 AS value")
        ).explain()
    plan_above_scan, edge_scan, _ = capsys.readouterr().out.partition(
        "InMemoryTableScan"
    )
    assert edge_scan and "Exchange" not in plan_above_scan


def test_connected_components_handles_chain_and_star_without_broadcasts(
    spark, nothing_fits_a_broadcast
):
    chain = random.Random(0).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *[(1000, leaf) for leaf in range(1001, 1300)]]
    components = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    component_stats = (
        components.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert collect_sorted_rows(component_stats) == [(0, 199, 200), (1000, 1299, 300)]


def test_audience_overlaps_are_exact_when_every_item_is_tiled(spark, shops):
    overlaps = top_k_audience_overlaps(
        read_histories(spark, shops["awkward"], DAY_AFTER_PERIOD), work_per_tile=500
    )
    assert_matches_sql(
        overlaps, behaviour.ITEMS_SHARING_HISTORIES_SQL, shops["awkward"]
    )


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    first_path, second_path = (scratch_folder(spark, "label") for _ in range(2))
    assert first_path != second_path and first_path.startswith(checkpoint_dir)


def test_message_passing_limits_partial_sums_per_node_with_many_partitions(
    spark, nothing_fits_a_broadcast
):
    edges = spark.range(10_000).selectExpr(
        "nullif(id % 100, 7) AS source", "id DIV 100 AS target"
    )
    node_values = spark.range(100).selectExpr("nullif(id, 7) AS node", "id AS value")
    with session.overridden(
        spark, {"spark.sql.shuffle.partitions": "50"}
    ), MessagePassingGraph(edges, 100, 1) as graph:
        messages = graph.carrying(node_values).withColumn("task", spark_partition_id())
        sums = (
            messages.groupBy("target")
            .agg(F.sum("value"), count_distinct("task"))
            .drop("target")
        )
        assert collect_sorted_rows(sums) == [(4950, 3)] * 100


def test_sessionize_parallelism_scales_with_action_count(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 200)
    actions = spark.range(6000).selectExpr(
        "id AS customer_id",
        "id AS item_id",
        "TIMESTAMP_NTZ'2025-01-01' AS action_time",
        "1 AS action_type",
    )
    partition_sizes = [
        count
        for _, count in sessionize(actions)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 300


def test_audience_overlap_merge_parallelism_scales_with_candidate_count(
    spark, monkeypatch
):
    def stage_and_record_sizes(df, label):
        if label == "partners":
            partition_sizes.extend(
                count for _, count in df.groupBy(spark_partition_id()).count().collect()
            )
        return stage(df, label)

    partition_sizes = []
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(audiences, "stage", stage_and_record_sizes)
    entries_expr = "transform(sequence(id * 20, id * 20 + 19), item_id -> named_struct('item_id', item_id)) AS entries"
    top_k_audience_overlaps(
        spark.range(100).selectExpr("id AS customer_id", entries_expr)
    )
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 1500


def test_page_rank_skips_broadcast_when_scores_across_iterations_exceed_limit(
    spark, monkeypatch, plan_of
):
    def stage_and_record_plan(df, label):
        plans[label] = plan_of(df)
        return stage(df, label)

    plans = {}
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 2000)
    monkeypatch.setattr(graphs, "stage", stage_and_record_plan)
    ring_edges = spark.range(100).selectExpr(
        "id AS source", "(id + 1) % 100 AS target", "1L AS weight"
    )
    scores = page_rank(spark.range(100).toDF("node"), ring_edges, steps=3)
    np.testing.assert_allclose(
        [score for _, score in collect_sorted_rows(scores)], [0.01] * 100
    )
    assert "Broadcast" not in plans["scores"]

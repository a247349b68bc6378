"""Tests for model evaluation on held-out data and for handling of edge-case and empty logs."""

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import expr, transform, when

from tests.comparison import collect_sorted_rows
from trailset.models import neighbourhood, transformer
from trailset.models.embeddings import compute_item_embeddings
from trailset.queries.common import (
    DAY_AFTER_PERIOD,
    COMMON_CTES,
    read_actions,
    read_histories,
)
from trailset.queries.history_reports import RANKING_QUALITY_BY_DAY_SQL
from trailset.queries.training_sets import training_set_point_in_time
from trailset.sources.logs import read_impressions
from trailset.sources.scratch import stage

IMPRESSION_COLUMNS = ["dt", "customer_id", "ranking_id", "impression_item", "is_order"]
SHOWN_SQL = f"""
    WITH {COMMON_CTES}
    SELECT dt, customer_id, ranking_id, item_id AS impression_item, (is_order IS TRUE)::INT AS is_order FROM shown"""
FINAL_ENTRIES_SQL = (
    f"WITH {COMMON_CTES} SELECT * FROM final_entries ORDER BY customer_id, place"
)


def parametrize_query(query):
    return pytest.mark.parametrize(
        ("query", "shop"), [(query, shop) for shop in ("sample", "awkward", "empty")]
    )


def compute_auc(predictions):
    is_positive = predictions.is_order == 1
    return (
        predictions.score.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()


def to_multiset(df):
    return sorted(map(repr, df[IMPRESSION_COLUMNS].itertuples(index=False)))


def get_top_ten_items(items):
    return (
        items.value_counts()
        .sort_index()
        .sort_values(ascending=False, kind="stable")
        .index[:10]
    )


def test_held_out_entries_do_not_affect_predictions(spark, shops):
    histories = read_histories(spark, shops["awkward"], DAY_AFTER_PERIOD)
    modified_entries = transform(
        "entries",
        lambda entry, index: when(index > 0, entry).otherwise(
            entry.withField("item_id", expr("5L"))
        ),
    )
    original_predictions, modified_predictions = (
        collect_sorted_rows(
            neighbourhood.predict_held_out_entries(df).drop("actual_item")
        )
        for df in (histories, histories.withColumn("entries", modified_entries))
    )
    assert original_predictions == modified_predictions


def make_histories_df(spark, *item_lists):
    rows = [
        (customer, [(None, 1, item) for item in items])
        for customer, items in enumerate(item_lists)
    ]
    schema = "customer_id bigint, entries array<struct<action_time:timestamp_ntz,action_type:int,item_id:bigint>>"
    return spark.createDataFrame(rows, schema)


def test_recommends_all_items_in_small_catalogue(spark):
    recommendations = neighbourhood.recommend(
        make_histories_df(spark, [1], [2, 2, 3])
    ).orderBy("customer_id", "item_rank")
    assert [row.item_id for row in recommendations.collect()] == [1, 2, 3, 2, 3, 1]


@pytest.mark.parametrize("items", [[4] * 5, [4, 5] * 5], ids=["alone", "inseparable"])
def test_embeddings_have_unit_norm_for_degenerate_catalogues(spark, items):
    embeddings = compute_item_embeddings(make_histories_df(spark, items)).collect()
    np.testing.assert_allclose(
        [np.linalg.norm(row.embedding) for row in embeddings], [1] * len(set(items))
    )


def test_trained_weights_are_independent_of_partitioning(spark, shops):
    logs = read_impressions(spark, shops["awkward"]), read_actions(
        spark, shops["awkward"]
    )
    examples = stage(transformer.examples_from_logs(*logs), "examples")
    baseline_model, partitioned_model = (
        transformer.train(examples.repartition(n), epochs=1, carousels_per_copy=16)[0]
        for n in (1, 8)
    )
    np.testing.assert_allclose(
        baseline_model.weights, partitioned_model.weights, atol=1e-5
    )
    assert not np.allclose(
        baseline_model.weights,
        baseline_model.network.initial_weights(seed=0),
        atol=1e-3,
    )

"""Test that approximate results stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from tests.comparison import query_to_pandas
from trailset.operators.audiences import similar_audiences
from trailset.queries import estimates
from trailset.queries.behaviour import AUDIENCE_OVERLAPS_SQL
from trailset.reports.estimates import daily_reach, heavy_hitters

parametrize_shops = pytest.mark.parametrize("shop", ["sample", "awkward", "empty"])


@parametrize_shops
@pytest.mark.parametrize(
    ("query", "sql", "key"),
    [
        (
            "approx_daily_reach",
            estimates.EXACT_DAILY_REACH_SQL,
            ["action_day", "action_type"],
        ),
        ("approx_lookback_customers", estimates.EXACT_LOOKBACK_REACH_SQL, ["dt"]),
    ],
    ids=["daily", "lookback"],
)
def test_reach_is_within_five_percent(result_of, shops, shop, query, sql, key):
    estimated = result_of(query, shop).to_pandas().set_index(key).sort_index()
    exact = query_to_pandas(sql, shops[shop]).set_index(key).sort_index()
    assert estimated.actions.to_dict() == exact.actions.to_dict()
    for column in ("customers", "products"):
        assert (
            abs(estimated[column].values - exact[column].values)
            <= np.maximum(0.05 * exact[column].values, 2)
        ).all()


@parametrize_shops
@pytest.mark.parametrize("query", ["approx_history_age_quantiles"])
def test_age_quantile_rank_error_is_within_one_percent(result_of, shops, shop, query):
    estimated = result_of(query, shop).to_pandas()
    ages = query_to_pandas(estimates.ENTRY_AGES_SQL, shops[shop])
    assert len(estimated) == 6 * ages.action_type.nunique()
    for row in estimated.itertuples():
        exact = ages.age_seconds[ages.action_type == row.action_type]
        assert row.entries == len(exact)
        assert 100 * (exact < row.age_seconds).mean() <= row.pct + 1
        assert 100 * (exact <= row.age_seconds).mean() >= row.pct - 1


@parametrize_shops
@pytest.mark.parametrize("query", ["approx_heavy_keys"])
def test_finds_heavy_hitters_and_excludes_infrequent_keys(
    result_of, shops, shop, query
):
    estimated = result_of(query, shop).to_pandas()
    exact = query_to_pandas(estimates.EXACT_KEY_COUNTS_SQL, shops[shop])
    total = exact.actions.sum() // 2
    joined = exact.merge(estimated, on=["key_kind", "key_id"], validate="one_to_one")
    assert len(joined) == len(estimated)
    assert (joined.total_actions == total).all()
    assert (joined.actions >= 0.005 * total).sum() == (
        exact.actions >= 0.005 * total
    ).sum()
    assert (joined.actions >= 0.0025 * total).all()
    assert (abs(joined.estimated_actions - joined.actions) <= 0.0025 * total).all()


@parametrize_shops
@pytest.mark.parametrize("query", ["approx_similar_items"])
def test_similar_items_have_high_recall_and_scores_within_tolerance(
    result_of, shops, shop, query
):
    estimated = result_of(query, shop).to_pandas()
    pairs_sql = f"SELECT * FROM ({AUDIENCE_OVERLAPS_SQL}) WHERE item_id < other_item AND smaller_audience >= 5"
    exact = query_to_pandas(pairs_sql, shops[shop]).rename(
        columns={"item_id": "item_a", "other_item": "item_b"}
    )
    joined = exact.merge(estimated, on=["item_a", "item_b"], validate="one_to_one")
    assert len(joined) == len(estimated)
    assert (joined.jaccard >= 0.5).sum() >= 0.9 * (exact.jaccard >= 0.5).sum()
    assert (joined.jaccard >= 0.3).all()
    assert (abs(joined.similarity - joined.jaccard) <= 0.15).all()


@pytest.fixture(scope="module")
def crowded_day(spark):
    """Return 300,000 actions, far more than the sketches can count exactly. Customer -1 accounts for a third."""
    return spark.range(0, 300_000, 1, 6).selectExpr(
        "if(id % 3 = 0, -1, id) AS customer_id",
        "CASE WHEN id % 200 = 1 THEN -1 WHEN id % 500 = 2 THEN -2 ELSE id END AS item_id",
        "TIMESTAMP_NTZ'2025-01-01 12:00:00' AS action_time",
        "1 AS action_type",
    )


def test_reach_at_high_cardinality(crowded_day):
    row = daily_reach(crowded_day).first()
    assert row.customers == pytest.approx(200_001, rel=0.05)
    assert row.products == pytest.approx(297_902, rel=0.05)


def test_heavy_hitters_at_high_cardinality(crowded_day):
    estimated = {
        (row.key_kind, row.key_id): row.estimated_actions
        for row in heavy_hitters(crowded_day).collect()
    }
    assert estimated == pytest.approx(
        {("customer", -1): 100_000, ("item", -1): 1_500}, abs=750
    )


def test_similarity_when_audiences_exceed_sketch_size(spark):
    item_ids_sql = "array_compact(array(1L, if(id % 10 < 6, 2L, NULL), if(id % 10 > 7, 3L, NULL), 4L))"
    entries = expr(f"transform({item_ids_sql}, item -> struct(item AS item_id))")
    histories_df = spark.range(30_000).select(
        col("id").alias("customer_id"), entries.alias("entries")
    )
    estimated = (
        pd.DataFrame(similar_audiences(histories_df).collect())
        .set_index([0, 1])[2]
        .to_dict()
    )
    assert estimated == pytest.approx({(1, 2): 0.6, (1, 4): 1.0, (2, 4): 0.6}, abs=0.06)

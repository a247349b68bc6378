"""Tests for the transformer on catalogues whose item embeddings are too large to broadcast."""

from pathlib import Path

import numpy as np
import pytest

from tests.comparison import collect_sorted_rows
from trailset.models import transformer


def carousels(spark, num_rows, history_expr, first_item_id=0):
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "'2025-03-01' AS dt",
        "id AS customer_id",
        "string(id) AS ranking_id",
        f"array(id % 7 + {first_item_id}, -1 - id % 5) AS items",
        "array(int(id % 2), int(1 - id % 2)) AS labels",
        f"{history_expr} AS action_items",
        f"array_repeat(1, size({history_expr})) AS action_types",
    )


def test_training_stores_one_embedding_per_item_outside_model_weights(spark):
    examples = carousels(spark, 600, "sequence(id * 1000, id * 1000 + 999)")
    model, (epoch,) = transformer.train(examples, epochs=1)
    assert epoch.training_rows == 1200 and np.isfinite(epoch.training_loss)
    assert collect_sorted_rows(
        model.vectors.selectExpr("count(*)", "count(DISTINCT item_id)")
    ) == [(600_005, 600_005)]
    assert len(model.weights) < 600_005

"""Order propensity model: logistic regression on a few features of the item in the customer's history."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_size, col, expr, get, inline_outer, when

from trailset.functions.sequences import count_occurrences
from trailset.operators.impressions import order_label, shown_carousels
from trailset.operators.training_rows import with_sequences
from trailset.settings import CART, CLICK, DEFAULT_SPEC, ORDER, HistorySpec

# ``place`` is the 1-based position of the item's latest entry in the history, or 0 if there is none.
FEATURES = {
    "last_clicked": f"last_type <=> {CLICK}",
    "last_carted": f"last_type <=> {CART}",
    "last_ordered": f"last_type <=> {ORDER}",
    "closeness": "if(place > 0, 1 / sqrt(place), 0)",
    "depth": "ln(1 + place)",
    "item_entries": "ln(1 + item_entries)",
    "item_share": "item_entries / (1 + length)",
    "history_length": "ln(1 + length)",
    "order_share": "order_entries / (1 + length)",
    "cold_start": "length = 0",
}


def build_feature_rows(
    impressions: DataFrame, actions: DataFrame, spec: HistorySpec = DEFAULT_SPEC
) -> DataFrame:
    """Build training rows with ``features`` instead of sequences. Features depend only on the item and history."""
    carousels = with_sequences(shown_carousels(impressions), actions, spec).withColumns(
        {
            "length": array_size("action_items"),
            "order_entries": count_occurrences("action_types", ORDER),
        }
    )
    impression_items = carousels.select("*", inline_outer("impressions")).withColumns(
        {
            "place": expr("int(array_position(action_items, item_id))"),
            "item_entries": when(
                col("place") > 0, count_occurrences("action_items", col("item_id"))
            ).otherwise(0),
        }
    )
    return impression_items.withColumn(
        "last_type", get("action_types", col("place") - 1)
    ).select(
        "dt",
        "customer_id",
        "ranking_id",
        col("item_id").alias("impression_item"),
        order_label(),
        array(*[expr(f"double({feature})") for feature in FEATURES.values()]).alias(
            "features"
        ),
    )


def train(features_df: DataFrame, model_path: str) -> None:
    """Fit on the output of ``build_feature_rows`` and save the model to the new directory ``model_path``.

    With so few features, iteratively reweighted least squares needs far fewer passes than gradient descent.
    One all-zero row per label acts as a prior, so single-class or empty input still produces a model.
    """
    prior = features_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "int(id)", f"array_repeat(0D, {len(FEATURES)})"
    )
    train_df = (
        features_df.select("is_order", "features")
        .union(prior)
        .withColumn("features", array_to_vector("features"))
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", labelCol="is_order", regParam=1e-3, tol=1e-2
    )
    estimator.fit(train_df).save(model_path)


def score(features_df: DataFrame, model_path: str) -> DataFrame:
    """Replace the ``features`` column from ``build_feature_rows`` with the saved model's predicted order probability."""
    model = GeneralizedLinearRegressionModel.load(model_path).setPredictionCol("score")
    return model.transform(
        features_df.withColumn("features", array_to_vector("features"))
    ).drop("features")

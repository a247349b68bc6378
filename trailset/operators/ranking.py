"""Top-k rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, numbered from 1 in ``rank_column``.

    For ``k`` up to 1000, Spark applies the limit in each task before the shuffle, so even the largest group shuffles
    at most ``k`` rows per task. If ``k`` may be larger, include a salt column in ``keys``.
    """
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_column) <= k)

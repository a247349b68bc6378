"""Views of the impression log: carousels, shown items and the customer-days that need a history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    explode,
    inline,
    posexplode,
    to_date,
    when,
)

from trailset.functions.parsing import parse_day

# A purchase is attributed to carousels shown on the same day or the day before.
ATTRIBUTION_WINDOW_DAYS = 2


def list_elements(impressions: DataFrame) -> DataFrame:
    """Return one unvalidated row ``(dt, ranking_id, customer_id, item_id, is_order)`` per list element."""
    return impressions.select("dt", "ranking_id", "customer_id", inline("impressions"))


def valid_carousels(impressions: DataFrame) -> DataFrame:
    """Keep rows with a customer and a valid ``dt``, parsed into ``day``. The item list is not validated."""
    with_day = impressions.withColumn("day", parse_day(col("dt")))
    return with_day.filter("customer_id IS NOT NULL AND day IS NOT NULL")


def shown_items(impressions: DataFrame) -> DataFrame:
    """Explode valid carousels to one row per non-null item; each becomes a training row.

    Columns: ``dt, day, ranking_id, customer_id, list_position, item_id, is_order``. Positions are 1-based indexes
    into the stored list, so skipped elements leave gaps.
    """
    carousel_columns = ["dt", "day", "ranking_id", "customer_id"]
    exploded = valid_carousels(impressions).select(
        *carousel_columns, posexplode("impressions").alias("place", "shown")
    )
    items = exploded.selectExpr(
        *carousel_columns,
        "place + 1 AS list_position",
        "shown.item_id",
        "shown.is_order",
    )
    return items.filter("item_id IS NOT NULL")


def shown_carousels(impressions: DataFrame) -> DataFrame:
    """Return the nested form of ``shown_items``: valid carousels with null items removed."""
    non_null_items = F.filter(
        "impressions", lambda element: element["item_id"].isNotNull()
    )
    non_empty_carousels = valid_carousels(impressions).filter(
        "array_max(impressions.item_id) IS NOT NULL"
    )
    return non_empty_carousels.withColumn("impressions", non_null_items)


def labelled_carousels(impressions: DataFrame) -> DataFrame:
    """Return ``shown_carousels`` with each list split into aligned arrays of ``items`` and 0/1 ``labels``."""
    return shown_carousels(impressions).selectExpr(
        "dt",
        "day",
        "customer_id",
        "ranking_id",
        "impressions.item_id AS items",
        "transform(impressions.is_order, bought -> if(bought, 1, 0)) AS labels",
    )


def customer_days(impressions: DataFrame) -> DataFrame:
    """Return the distinct ``(customer_id, day)`` pairs of valid carousels."""
    return valid_carousels(impressions).select("customer_id", "day").distinct()


def explode_attribution_days(order_time: str) -> Column:
    """Generate one row per impression day to which an order at ``order_time`` can be attributed."""
    return explode(
        array(
            *[
                date_sub(to_date(order_time), offset)
                for offset in range(ATTRIBUTION_WINDOW_DAYS)
            ]
        )
    )


def order_label() -> Column:
    """Encode ``is_order`` as a binary label: 1 for a purchase, 0 for false or null."""
    return when(col("is_order"), 1).otherwise(0).alias("is_order")

"""Item-to-item similarity by *audience*, the set of customers whose histories contain an item."""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from trailset.operators import overlap_counts
from trailset.operators.ranking import top_per_group
from trailset.operators.skew import broadcast_or_salted_join, find_hot_keys, add_salt
from trailset.session import (
    register_pickle_by_value,
    get_shuffle_partitions,
    estimate_num_partitions,
)
from trailset.sources.scratch import stage

# Number of pairs counted per task. A task typically reads far fewer ids than this, and at most twice as many.
WORK_PER_TILE = 20_000_000

# With 48 LSH bands of 3 hashes, a pair with a Jaccard similarity of 0.5 shares a band with probability 0.998.
BANDS = 48
HASHES_PER_BAND = 3
# Fingerprints take one bit from each of 128 hashes. The expected Hamming distance is 32 +/- 5 at a similarity of 0.5,
# and 64 for unrelated items.
MAX_DIFFERING_BITS = 47
# Theta sketches are exact up to 2^10 customers, and estimate similarity to within about 0.03 beyond that.
SKETCH_BITS = 10


def _distinct_history_items(histories: DataFrame) -> DataFrame:
    """Return each history's distinct items as ``basket``, whose size is bounded by the history length."""
    return stage(
        histories.select(
            "customer_id", array_distinct("entries.item_id").alias("basket")
        ),
        "baskets",
    )


def top_k_audience_overlaps(
    histories: DataFrame, k: int = 10, work_per_tile: int = WORK_PER_TILE
) -> DataFrame:
    """Return each item's exact top ``k`` neighbours by number of shared customers.

    Uses tiled sparse matrix multiplication to avoid exploding each basket into pairs. The co-occurrence matrix is
    partitioned into a square grid, and each tile receives only the basket items in its rows or columns, so shuffle
    size grows with the square root of the number of tiles. Each task counts its pairs in memory and returns the top
    ``k`` per item. A hot item would overload one row of tiles, so its audience is salted across several rows and
    Spark sums their untruncated counts. The number of partitions used to merge the tile results scales with their
    estimated row count.
    """
    spark = histories.sparkSession
    register_pickle_by_value(overlap_counts)
    baskets = _distinct_history_items(histories)
    interactions = baskets.selectExpr(
        "customer_id", "size(basket) AS work", "explode(basket) AS item_id"
    )
    item_stats = interactions.groupBy("item_id").agg(
        count("*").alias("audience"), F.sum("work").alias("work")
    )
    items = stage(item_stats, "items")
    catalogue_size, total_work = items.selectExpr(
        "count(*)", "coalesce(sum(work), 1)"
    ).first()
    grid_size = ceil(
        sqrt(max(total_work / work_per_tile, spark.sparkContext.defaultParallelism))
    )

    salt_counts = items.select(
        "item_id",
        "work",
        F.ceil(col("work") / (total_work / grid_size / 4)).alias("parts"),
    )
    tile_row = pmod(
        xxhash64("item_id", pmod(xxhash64("customer_id"), "parts")), lit(grid_size)
    )
    row_blocks = (
        broadcast_or_salted_join(
            interactions.drop("work"),
            salt_counts.drop("work"),
            catalogue_size,
            ["item_id"],
        )
        .groupBy("customer_id", tile_row.alias("tile_row"))
        .agg(
            expr("collect_list(item_id) FILTER (WHERE parts = 1) AS whole_items"),
            expr("collect_list(item_id) FILTER (WHERE parts > 1) AS split_items"),
        )
    )
    column_groups = interactions.groupBy(
        "customer_id", pmod(xxhash64("item_id"), lit(grid_size)).alias("tile_column")
    )
    tile_counts = (
        row_blocks.join(
            column_groups.agg(collect_list("item_id").alias("partners")).hint("merge"),
            "customer_id",
        )
        .selectExpr(
            f"int(tile_row * {grid_size} + tile_column) AS tile",
            "whole_items",
            "split_items",
            "partners",
        )
        .repartitionById(grid_size * grid_size, "tile")
        .groupBy("tile")
        .applyInArrow(
            overlap_counts.make_tile_counter(k),
            "item_id bigint, other_item bigint, shared bigint, split boolean",
        )
    )
    # Unsplit items have few candidates and merge in one task. Split items have many, so salt them by tile column.
    merge_salt = when(col("split"), pmod(xxhash64("other_item"), lit(grid_size))).alias(
        "lane"
    )
    max_rows_sql = (
        f"sum(least(work, if(parts = 1, {grid_size * k}, parts * {catalogue_size})))"
    )
    totals = (
        tile_counts.select("item_id", merge_salt, "other_item", "shared")
        .repartition(
            estimate_num_partitions(
                spark, salt_counts.selectExpr(max_rows_sql).first()[0] or 0
            ),
            "item_id",
            "lane",
        )
        .groupBy("item_id", "lane", "other_item")
        .agg(F.sum("shared").alias("shared_customers"))
    )
    sort_keys = [desc("shared_customers"), "other_item"]
    partial_top_k = top_per_group(
        totals, ["item_id", "lane"], sort_keys, k, "place"
    ).drop("lane", "place")
    partial_top_k = partial_top_k.repartition(
        estimate_num_partitions(spark, catalogue_size * k), "item_id"
    )
    top_k = top_per_group(partial_top_k, ["item_id"], sort_keys, k, "neighbour_rank")
    other_audiences = items.selectExpr(
        "item_id AS other_item", "audience AS other_audience"
    )
    return (
        broadcast_or_salted_join(
            stage(top_k, "partners"), other_audiences, catalogue_size, ["other_item"]
        )
        .join(items, "item_id")
        .selectExpr(
            "item_id",
            "neighbour_rank",
            "other_item",
            "shared_customers",
            "shared_customers / (audience + other_audience - shared_customers) AS jaccard",
        )
    )


def similar_audiences(
    histories: DataFrame, min_audience: int = 5, min_similarity: float = 0.45
) -> DataFrame:
    """Return ``(item_a, item_b, similarity)`` for items whose audiences have a high Jaccard similarity.

    Each item gets a MinHash signature and a theta sketch. Both are fixed-size and merged from salted partial
    aggregates, so full audiences are never collected. Candidate pairs must share an LSH band and have similar audience
    sizes and fingerprints, and are then scored using the sketches. All items in an LSH bucket appear in the history of
    the customer with the minimum hash, so bucket size is bounded by the history length. The default threshold is
    slightly below 0.5, the similarity the bands are tuned for, to allow for sketch estimation error.
    """
    summaries = stage(
        _audience_summaries(_distinct_history_items(histories), min_audience),
        "audience-summaries",
    )
    sketches = summaries.select("item_id", "sketch")
    bands_a, bands_b = (
        summaries.selectExpr(
            "explode(bands) AS band",
            f"struct(item_id, audience, low_bits, high_bits) AS {side}",
        )
        for side in "ab"
    )
    candidate_filter = f"""
        a.item_id < b.item_id
        AND least(a.audience, b.audience) >= {min_similarity} * greatest(a.audience, b.audience)
        AND bit_count(a.low_bits ^ b.low_bits) + bit_count(a.high_bits ^ b.high_bits) <= {MAX_DIFFERING_BITS}
    """
    candidates = bands_a.join(bands_b.hint("merge"), "band").filter(candidate_filter)
    pairs = candidates.selectExpr(
        "a.item_id AS item_a", "b.item_id AS item_b"
    ).distinct()

    for side in "ab":
        pairs = pairs.join(
            sketches.toDF(f"item_{side}", f"sketch_{side}"), f"item_{side}"
        )
    # Intersect with the union sketch so that both estimates use the same sample of customers.
    union_sketch = theta_union("sketch_a", "sketch_b", SKETCH_BITS + 1)
    intersection_sketch = theta_intersection(
        theta_intersection("sketch_a", "sketch_b"), union_sketch
    )
    similarity = theta_sketch_estimate(intersection_sketch) / theta_sketch_estimate(
        union_sketch
    )
    scored = pairs.select("item_a", "item_b", similarity.alias("similarity"))
    return scored.filter(col("similarity") >= min_similarity)


def _audience_summaries(baskets: DataFrame, min_audience: int) -> DataFrame:
    """Compute each item's ``audience`` size, theta ``sketch``, LSH ``bands`` and two 64-bit fingerprint halves."""

    def build_fingerprint_sql(start: int) -> str:
        return f"aggregate(slice(signature, {start}, 64), 0L, (bits, least) -> shiftleft(bits, 1) | (least & 1))"

    interactions = baskets.select("customer_id", explode("basket").alias("item_id"))
    signature_sql = ", ".join(
        f"min(xxhash64({seed}, customer_id))" for seed in range(BANDS * HASHES_PER_BAND)
    )
    band_hash_sql = (
        f"xxhash64(slice(signature, band * {HASHES_PER_BAND} + 1, {HASHES_PER_BAND}))"
    )
    # A summary is a hundred times larger than an input row, so repartition before any partial aggregation.
    return (
        add_salt(interactions, ["item_id"], find_hot_keys(interactions, ["item_id"]))
        .repartition(get_shuffle_partitions(baskets.sparkSession), "item_id", "salt")
        .groupBy("item_id")
        .agg(
            count("*").alias("audience"),
            theta_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
            expr(f"array({signature_sql}) AS signature"),
        )
        .filter(col("audience") >= min_audience)
        .selectExpr(
            "item_id",
            "audience",
            "sketch",
            f"transform(sequence(0, {BANDS - 1}), band -> {band_hash_sql}) AS bands",
            f"{build_fingerprint_sql(1)} AS low_bits",
            f"{build_fingerprint_sql(65)} AS high_bits",
        )
    )

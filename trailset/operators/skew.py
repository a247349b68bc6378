"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

ROWS_PER_SALT = 20_000
# Rows with a history are kilobytes each, so their hot key threshold is much lower.
WIDE_ROWS_PER_SALT = 100
# Approximate maximum rows per key and side that one task handles in a many-to-many join.
PAIRED_ROWS_PER_SALT = 1000
MAX_SALTS = 16_384
# Caps the broadcast list of hot keys. Any key beyond the cap accounts for under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def fits_broadcast(rows: int, values_per_row: int) -> bool:
    """Return whether a numeric table, at up to eight bytes per value, is small enough to broadcast."""
    return 8 * rows * values_per_row <= MAX_BROADCAST_BYTES


def find_hot_keys(
    facts: DataFrame, keys: Sequence[str], rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Return ``(key_hash, salts)`` for the most frequent keys, where ``salts`` is the number of salt buckets.

    Keys are identified by their hash, which has a fixed size and also handles null keys. A collision only causes
    a key to be salted unnecessarily.
    """
    hot_key_counts = (
        facts.groupBy(xxhash64(*keys).alias("key_hash"))
        .count()
        .filter(col("count") > rows_per_salt)
    )
    num_salts = least(ceil(col("count") / rows_per_salt), lit(MAX_SALTS)).cast("int")
    top_keys = hot_key_counts.orderBy(desc("count"), "key_hash").limit(MAX_HOT_KEYS)
    return top_keys.select("key_hash", num_salts.alias("salts"))


def split_by_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with non-skewed keys, each of which fits in one task, and those with hot keys."""
    hot_keys = broadcast(find_hot_keys(rows, keys, ROWS_PER_SALT))
    join_condition = xxhash64(*keys) == col("key_hash")
    return rows.join(hot_keys, join_condition, "anti"), rows.join(
        hot_keys, join_condition, "semi"
    )


def _with_salt_count(
    rows: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    joined = rows.withColumn("key_hash", xxhash64(*keys)).join(
        broadcast(hot_keys), "key_hash", "left"
    )
    return joined.select(*rows.columns, coalesce("salts", lit(1)).alias("salts"))


def add_salt(facts: DataFrame, keys: Sequence[str], hot_keys: DataFrame) -> DataFrame:
    """Add a ``salt`` column that distributes each hot key across its salt buckets and is 0 for other keys.

    The salt is derived from a row's position in its partition, so duplicate rows are distributed too. Hot key rows
    are first sorted by content, so a retried task assigns the same salts regardless of input order.
    """
    is_hot = col("salts") > 1
    sort_keys = [
        when(is_hot, value)
        for value in (xxhash64(*facts.columns), struct(*facts.columns))
    ]
    sorted_facts = _with_salt_count(facts, keys, hot_keys).sortWithinPartitions(
        *sort_keys
    )
    salt = pmod(F.hash(monotonically_increasing_id()), col("salts"))
    return sorted_facts.select(*facts.columns, salt.alias("salt"))


def replicate_by_salt(
    lookup: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Replicate each hot key's rows once per ``salt`` value, to match the rows salted by ``add_salt``."""
    salts = sequence(lit(0), col("salts") - 1)
    return _with_salt_count(lookup, keys, hot_keys).select(
        *lookup.columns, explode(salts).alias("salt")
    )


def salted_lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    partitions: int | None = None,
) -> DataFrame:
    """Return ``facts.join(lookup, keys, how)``, salting the hot keys of ``facts``.

    ``lookup`` should have few rows per key and matching key types. ``how`` is inner, left, semi or anti.
    The keys of ``facts`` are counted eagerly, so stage facts that are expensive to compute. Without hot keys this
    is a regular join, and in either case Spark may broadcast a side that is small enough.
    For wide lookup rows, lower ``rows_per_salt`` and set ``partitions`` explicitly: Spark
    would otherwise size the tasks by their input, which is far smaller than their output.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(
            f"a {how} join would return the salted copies of unmatched lookup rows"
        )
    for key in keys:
        if facts.schema[key].dataType != lookup.schema[key].dataType:
            raise ValueError(
                f"{key} must have the same type on both sides to hash alike"
            )
    hot_keys, join_keys = _materialize_hot_keys(facts, keys, rows_per_salt), list(keys)
    if hot_keys is not None:
        facts, lookup, join_keys = (
            add_salt(facts, keys, hot_keys),
            replicate_by_salt(lookup, keys, hot_keys),
            [*keys, "salt"],
        )
    if partitions is not None:
        facts, lookup = (
            side.repartition(partitions, *join_keys) for side in (facts, lookup)
        )
    return facts.join(lookup, join_keys, how).drop("salt")


def salted_many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a many-to-many inner join, distributing the hot keys of either side across tasks."""
    left, right = salt_both_sides(left, right, keys)
    return left.join(right, [*keys, "left_salt", "right_salt"]).drop(
        "left_salt", "right_salt"
    )


def salt_both_sides(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add ``left_salt`` and ``right_salt`` to both sides, salting each and replicating it for the other's salts."""

    def salt_and_replicate(
        to_salt: DataFrame,
        to_replicate: DataFrame,
        hot_keys: DataFrame | None,
        salt_column: str,
    ) -> list[DataFrame]:
        if hot_keys is None:
            return [
                side.withColumn(salt_column, lit(0)) for side in (to_salt, to_replicate)
            ]
        sides = add_salt(to_salt, keys, hot_keys), replicate_by_salt(
            to_replicate, keys, hot_keys
        )
        return [side.withColumnRenamed("salt", salt_column) for side in sides]

    left_hot_keys, right_hot_keys = (
        _materialize_hot_keys(side, keys, PAIRED_ROWS_PER_SALT)
        for side in (left, right)
    )
    left, right = salt_and_replicate(left, right, left_hot_keys, "left_salt")
    right, left = salt_and_replicate(right, left, right_hot_keys, "right_salt")
    return left, right


def _materialize_hot_keys(
    facts: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> DataFrame | None:
    """Eagerly compute the bounded result of ``find_hot_keys``, returning ``None`` if it is empty."""
    hot_keys = find_hot_keys(facts, keys, rows_per_salt).toArrow()
    return facts.sparkSession.createDataFrame(hot_keys) if len(hot_keys) else None


def broadcast_or_salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    lookup_rows: int,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a numeric ``lookup`` of at most ``lookup_rows`` rows: broadcast if it fits, otherwise use a salted join."""
    if fits_broadcast(lookup_rows, len(lookup.columns)):
        return facts.join(broadcast(lookup), list(keys), how)
    return salted_lookup_join(facts, lookup, keys, how)

"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from trailset.llm.arrays import CHUNK_BYTES, rebatch_by_size
from trailset.operators.skew import MAX_HOT_KEYS, MAX_SALTS
from trailset.sources.parquet import as_struct_type

ROWS_PER_SALT = 500

Kernel = Callable[..., Sequence[pa.Array | np.ndarray | Sequence]]


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and malformed UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def document_key(*context_cols: str) -> Column:
    """Build a composite key from the id and a hash of the text and ``context_cols``, as ids may be null or repeated."""
    return F.struct(
        col("doc_id").alias("id"),
        xxhash64(sanitize_text(), *context_cols).alias("content"),
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it for each element of an array."""
    return transform(array(value), lambda x: func(x))[0]


def apply_arrow_kernel(
    kernel: Kernel, schema: str, *inputs: Column, chunk_bytes: int = CHUNK_BYTES
) -> Column:
    """Apply ``kernel`` as an Arrow UDF and return its output as a struct column.

    The kernel takes one Arrow array per input and returns one column per schema field. Rows are batched so that each
    chunk holds about ``chunk_bytes`` of the first input.
    """
    fields = list(to_arrow_schema(as_struct_type(schema)))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in rebatch_by_size(
            map(pa.RecordBatch.from_struct_array, batches), "input0", chunk_bytes
        ):
            columns = zip(kernel(*chunk.columns), fields, strict=True)
            yield pa.StructArray.from_arrays(
                [pa.array(values, field.type) for values, field in columns],
                fields=fields,
            )

    return arrow_udf(run, as_struct_type(schema))(
        F.struct(*(c.alias(f"input{i}") for i, c in enumerate(inputs)))
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` to ``df`` as top-level columns, replacing any with the same name.

    The struct is wrapped in ``explode`` so the optimizer cannot re-evaluate it for a downstream filter.
    """
    temp_col = _temp_column_name()
    df = df.withColumn(temp_col, explode(array(struct)))
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_document_results(
    docs: DataFrame,
    join_key: Column,
    results: DataFrame,
    build_outputs: Callable[[Column], Column | Mapping[str, Column]],
) -> DataFrame:
    """Left join ``results`` to ``docs`` and add the columns that ``build_outputs`` derives from each result.

    ``results`` must have at most one row per ``document``, which is matched against ``join_key``. ``build_outputs``
    receives that row as a struct (null if unmatched) and returns a name-to-column mapping or a struct. The text
    column is shuffled only if it is used downstream.
    """
    key_col = _temp_column_name()
    result_col = _temp_column_name()
    keyed_results = results.select(
        col("document").alias(key_col),
        F.struct(*results.drop("document")).alias(result_col),
    )
    joined = docs.withColumn(key_col, join_key).join(keyed_results, key_col, "left")
    outputs = build_outputs(col(result_col))
    enriched = (
        with_struct_fields(joined, outputs)
        if isinstance(outputs, Column)
        else joined.withColumns(dict(outputs))
    )
    return enriched.drop(key_col, result_col)


def select_one_row_per_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``document`` key in ``keys_df``."""
    key_col = _temp_column_name()
    # Cast the key to the other side's exact type so the join can reuse the deduplication shuffle.
    deduplicated = docs.withColumn(
        key_col, document_key().cast(keys_df.schema["document"].dataType)
    ).dropDuplicates([key_col])
    return deduplicated.join(
        keys_df.select(col("document").alias(key_col)), key_col, "semi"
    ).drop(key_col)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_key: str,
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left or semi join, salting hot keys with a hash of ``salt_by`` to reduce skew.

    ``lookup`` must be a materialized table with one row per key and that key's fact count in ``occurrences``, so hot
    keys can be found without scanning ``facts``. Only the size-capped list of hot keys is broadcast.
    """
    salts = least(ceil(col("occurrences") / ROWS_PER_SALT), lit(MAX_SALTS)).alias(
        "salts"
    )
    frequent_keys = lookup.where(col("occurrences") > ROWS_PER_SALT).orderBy(
        desc("occurrences"), join_key
    )
    hot_keys = broadcast(frequent_keys.limit(MAX_HOT_KEYS).select(join_key, salts))
    salt_count = coalesce("salts", lit(1))
    salted_facts = facts.join(hot_keys, join_key, "left").withColumn(
        "salt", pmod(xxhash64(salt_by), salt_count)
    )
    replicated_lookup = lookup.join(hot_keys, join_key, "left").withColumn(
        "salt", explode(sequence(lit(0), salt_count - 1))
    )
    return (
        salted_facts.drop("salts")
        .join(replicated_lookup.drop("salts"), [join_key, "salt"], how)
        .drop("salt")
    )


def broadcast_with_code(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object from this package along with its code, so executors do not need the package installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: object) -> None:
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"

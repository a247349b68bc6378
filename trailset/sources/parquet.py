"""Read and write plain Parquet tables, most of them partitioned as ``<path>/dt=YYYY-MM-DD/``."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

from trailset.session import overridden
from trailset.settings import Day, as_date
from trailset.sources.folders import Folder

COMPRESSION = "zstd"

# Parquet's two-level list layout, readable by Spark, Arrow and DuckDB. It omits the wrapper group around each
# element, which halves the encoding time for long arrays, the main cost of writing a training set.
# Spark only exposes it as a session setting, so it is enabled just while writing tables with such arrays.
TWO_LEVEL_LISTS = {"spark.sql.parquet.writeLegacyFormat": "true"}

# Write options for padded rows. They compress roughly 100x on disk, so a default-sized row group would
# take gigabytes to decode. A thousand rows take about 12 MB.
PADDED_ROWS = {"parquet.block.row.count.limit": "1000"}

# A partitioned write sorts each task's rows by partition, unless the task is allowed more concurrent writers than
# it needs. When each task writes a single partition, this setting avoids the sort and its spill.
UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": "2"}

Schema = StructType | str


def as_struct_type(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in as_struct_type(schema)
    ]
    return spark.range(1).select(columns).limit(0)


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    replace: bool = False,
    **options: str | int,
) -> None:
    """Write ``rows`` as Parquet, using the caller's partitioning and sort order.

    The path must not exist unless ``replace`` is set, which dynamically overwrites only the partitions in ``rows``.
    """
    writer = rows.write.partitionBy(*partition_by).options(
        **{"compression": COMPRESSION, **options}
    )
    if replace:
        if not partition_by:
            raise ValueError("only partitions can be replaced, never a whole folder")
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    has_int_arrays = any(
        dtype in ("array<bigint>", "array<int>") for _, dtype in rows.dtypes
    )
    with overridden(rows.sparkSession, TWO_LEVEL_LISTS if has_int_arrays else {}):
        writer.parquet(path)


def write_table(rows: DataFrame, path: str, **options: str | int) -> DataFrame:
    """Write an unpartitioned table to a new directory and read it back."""
    write_parquet(rows, path, **options)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to its own partition, so that a replay overwrites only that batch."""
    write_parquet(
        rows.withColumn("batch_id", lit(batch_id)), path, ["batch_id"], replace=True
    )


def write_day_partitions(rows: DataFrame, path: str, replace: bool = False) -> None:
    """Write Parquet partitioned by ``dt``, rebalanced so small days produce one file and large days split evenly."""
    write_parquet(rows.hint("rebalance", "dt"), path, ["dt"], replace)


def clear_day_partitions(spark: SparkSession, path: str, days: Iterable[str]) -> None:
    """Soft-delete the given date partitions by moving them under ``_replaced``, which readers ignore."""
    for day in sorted(set(days).intersection(list_day_partitions(spark, path))):
        Folder(spark, f"{path}/_replaced").create()
        Folder(spark, path).rename(f"dt={day}", f"_replaced/{day}-{uuid.uuid4().hex}")


def read_with_file_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a table with the schema stored in its files, for validation. Partition columns are read as strings.

    Otherwise, partition type inference would turn every date into a timestamp if any partition value includes a time.
    """
    inferred_df = spark.read.parquet(path)
    partition_columns = _partition_columns(spark, path)
    if not partition_columns:
        return inferred_df
    fields = [
        StructField(f.name, StringType()) if f.name in partition_columns else f
        for f in inferred_df.schema
    ]
    return spark.read.schema(StructType(fields)).parquet(path).drop("batch_id")


def _partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Discover partition columns from the first chain of ``column=value`` directories under ``path``."""
    for name in Folder(spark, path).names():
        if "=" in name and Folder(spark, f"{path}/{name}").exists():
            return [
                name.partition("=")[0],
                *_partition_columns(spark, f"{path}/{name}"),
            ]
    return []


def read_or_empty(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read streaming output with ``schema``, or return an empty DataFrame if no batch has created the path yet."""
    if not Folder(spark, path).exists():
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path).select(as_struct_type(schema).names)


def list_day_partitions(spark: SparkSession, path: str) -> list[str]:
    return [
        name.removeprefix("dt=")
        for name in Folder(spark, path).names()
        if name.startswith("dt=")
    ]


def read_day_partitions(
    spark: SparkSession,
    path: str,
    schema: Schema,
    between: tuple[Day, Day] | None = None,
) -> DataFrame:
    """Read a table partitioned by ``dt``, optionally limited to the inclusive date range ``between``.

    Files in partitions outside the range are neither listed nor opened.
    """
    schema = as_struct_type(schema)
    reader = spark.read.schema(schema).option("basePath", path)
    if between is None:
        return reader.parquet(path).select(schema.names)
    start_day, end_day = (as_date(day).isoformat() for day in between)
    partition_paths = [
        f"{path}/dt={day}"
        for day in list_day_partitions(spark, path)
        if start_day <= day <= end_day
    ]
    return (
        reader.parquet(*partition_paths).select(schema.names)
        if partition_paths
        else empty_dataframe(spark, schema)
    )


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of several tables in one job. Unfiltered Parquet is counted without reading any column."""
    tagged_dfs = (df.select(lit(name).alias("name")) for name, df in tables.items())
    counts = dict(reduce(DataFrame.union, tagged_dfs).groupBy("name").count().collect())
    return {name: counts.get(name, 0) for name in tables}

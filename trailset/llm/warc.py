"""Read and write web pages as dictionary-compressed WARC files with deduplicated payloads."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from trailset.llm.arrays import rebatch_by_size
from trailset.llm.frames import salted_join
from trailset.llm.warc_format import (
    PADDING_FRAME,
    build_record,
    build_dictionary_frame,
    parse_record,
    read_frames,
    train_dictionary,
)
from trailset.sources.folders import Folder
from trailset.sources.parquet import as_struct_type
from trailset.sources.scratch import stage

SUFFIX = ".warc.zst"
# Spark commits the files with this suffix; a thread pool of this size then renames them.
COMMITTED_SUFFIX, PARALLEL_RENAMES = ".txt", 32
BLOCKS_PER_FILE = 32
READ_BATCH_BYTES = 4 * 1024 * 1024
RECORD_SCHEMA = """page_id bigint, url string, record_id string, record_type string, payload binary, payload_bytes bigint,
    payload_digest string, refers_to bigint, refers_to_record string, file string, offset bigint, frame_bytes bigint"""


@dataclass(frozen=True)
class ArchiveLayout:
    """Each task trains a dictionary on its first ``training_bytes`` of records and prepends it to each of its files."""

    min_revisit_bytes: int = 100
    file_bytes: int = 32 * 1024 * 1024
    training_bytes: int = 2 * 1024 * 1024
    dictionary_bytes: int = 64 * 1024
    level: int = 3


def write_warc(
    pages: DataFrame,
    path: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to ``.warc.zst`` files in the new directory ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets a response record
    and its duplicates get revisit records. Rows tied for that id are all responses, and null ids sort last. Null html
    becomes an empty payload, a null or empty url becomes ``about:blank``, and urls are percent-encoded as needed.
    Other columns are ignored, and empty input produces a directory with no records. Records are dated ``captured_at``
    (default: now). Spark commits the files, so task retries leave no duplicates on any file system.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            chunk.to_pylist() for chunk in rebatch_by_size(batches, "payload")
        )
        for block in _blocks(
            (build_record(row, row["original"], date) for row in rows), layout
        ):
            yield pa.record_batch([pa.array([block], pa.binary())], ["block"])

    # The text writer copies string bytes verbatim. The line separator is a skippable frame, which readers ignore.
    blocks = _deduplicate_payloads(pages, layout.min_revisit_bytes).mapInArrow(
        encode_partition, "block binary"
    )
    writer = blocks.select(col("block").cast("string")).write.option(
        "maxRecordsPerFile", BLOCKS_PER_FILE
    )
    writer.text(path, compression="none", lineSep=PADDING_FRAME.decode())
    _rename_committed_archives(Folder(pages.sparkSession, path))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc.zst`` files in ``path`` as one row per record, with the ``file`` and ``offset`` of its frame.

    Payloads are validated against their digests, and a corrupt file fails the job. A revisit has a null ``payload``
    but carries the original's size and digest, and ``refers_to`` is the original's ``page_id``. Each task loads one
    whole file at a time, which suits the file sizes ``write_warc`` produces. Files that an interrupted ``write_warc``
    committed but did not rename are also read, so the result is never silently incomplete.
    """
    schema = to_arrow_schema(as_struct_type(RECORD_SCHEMA))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                frames = read_frames(memoryview(content.as_buffer()).cast("B"))
                while chunk := _take_until_size(
                    frames, READ_BATCH_BYTES, size=lambda frame: len(frame[2])
                ):
                    rows = [
                        parse_record(record)
                        | {"file": file, "offset": offset, "frame_bytes": size}
                        for offset, size, record in chunk
                    ]
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"{{*{SUFFIX},part-*{COMMITTED_SUFFIX}}}"
    )
    return files.select("path", "content").mapInArrow(decode_partition, RECORD_SCHEMA)


def _rename_committed_archives(folder: Folder) -> None:
    stems = [
        name.removesuffix(COMMITTED_SUFFIX)
        for name in folder.names()
        if name.endswith(COMMITTED_SUFFIX)
    ]
    with ThreadPoolExecutor(PARALLEL_RENAMES) as pool:
        list(
            pool.map(
                lambda stem: folder.rename(stem + COMMITTED_SUFFIX, stem + SUFFIX),
                stems,
            )
        )


def _deduplicate_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``(page_id, url, size, digest, payload, original)``. Revisits have an ``original`` and a null payload."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    df = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        payload.alias("payload"),
    )
    df = df.withColumns({"size": length("payload"), "digest": sha2("payload", 256)})

    first_page = F.min(
        struct(isnull("page_id").alias("unnamed"), "page_id", "url")
    ).alias("first")
    duplicate_digests = (
        df.groupBy("digest")
        .agg(count("*").alias("occurrences"), first_page)
        .where("occurrences > 1")
    )
    df = salted_join(
        df,
        stage(duplicate_digests, "shared-payloads"),
        "digest",
        struct("page_id", "url"),
        "left",
    )
    is_first = isnull("first") | col("page_id").eqNullSafe(col("first.page_id"))
    is_revisit = ~is_first & (col("size") >= min_bytes)
    payload_cols = [
        when(~is_revisit, col("payload")).alias("payload"),
        when(is_revisit, col("first")).alias("original"),
    ]
    return df.select("page_id", "url", "size", "digest", *payload_cols)


def _blocks(records: Iterator[bytes], layout: ArchiveLayout) -> Iterator[bytes]:
    """Yield blocks of compressed records, prepending the dictionary to the first block of each file."""
    samples = _take_until_size(records, layout.training_bytes)
    if not samples:
        return
    dictionary = train_dictionary(samples, layout.dictionary_bytes, layout.level)
    compressor = zstandard.ZstdCompressor(
        level=layout.level, dict_data=dictionary, write_checksum=True
    )
    frames = map(compressor.compress, chain(samples, records))
    for index, block in enumerate(
        iter(lambda: _take_until_size(frames, layout.file_bytes // BLOCKS_PER_FILE), [])
    ):
        yield b"".join(
            block
            if index % BLOCKS_PER_FILE
            else [build_dictionary_frame(dictionary), *block]
        )


def _take_until_size(
    values: Iterator, budget: int, size: Callable[..., int] = len
) -> list:
    """Take values until their total size reaches ``budget`` or the iterator is exhausted."""
    chunk = []
    for value in values:
        chunk.append(value)
        if (budget := budget - size(value)) <= 0:
            break
    return chunk

"""Byte-level BPE encoding and decoding of a corpus. Each takes a single scan with no shuffle."""

from __future__ import annotations

import json
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trailset.llm.arrays import to_binary_array, to_list_array, counts_to_offsets
from trailset.llm.bpe_codec import BpeCodec
from trailset.llm.frames import (
    apply_arrow_kernel,
    broadcast_with_code,
    sanitize_text,
    with_struct_fields,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Each distinct pre-token is looked up once per chunk, so chunks larger than the default are more efficient.
ENCODE_CHUNK_BYTES = 1024 * 1024


def load_codec(spark: SparkSession, path: str | None = None) -> BpeCodec:
    """Read a ``tokenizer.json``, local or at any path Spark reads; by default ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    content = (
        Path(path).read_bytes()
        if Path(path).is_file()
        else spark.read.text(path, wholetext=True).first().value
    )
    return BpeCodec(json.loads(content))


def encode_documents(
    docs: DataFrame, codec: BpeCodec, packed: bool = False, round_trip: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to ``docs``, without truncation, padding or extra special tokens.

    The ids are an ``array<int>`` or, if ``packed``, little-endian unsigned 32-bit integers that a data loader can
    memory-map. With ``round_trip``, they are also decoded into ``decoded_text`` in the same pass. An added token that
    appears literally in a text is encoded as that token. Null or empty text yields no tokens. Rows are encoded
    independently, so duplicates are preserved. Other columns pass through unless an output has the same name.
    """
    broadcast_codec = broadcast_with_code(docs.sparkSession, codec)

    def encode(texts: pa.Array) -> list:
        ids, counts = broadcast_codec.value.encode(texts)
        token_ids = (
            to_binary_array(ids.astype("<u4"), 4 * counts_to_offsets(counts))
            if packed
            else to_list_array(ids, counts)
        )
        return [
            token_ids,
            counts,
            *([broadcast_codec.value.decode(ids, counts)] if round_trip else []),
        ]

    schema = (
        f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
        + ", decoded_text string" * round_trip
    )
    return with_struct_fields(
        docs,
        apply_arrow_kernel(
            encode, schema, sanitize_text(), chunk_bytes=ENCODE_CHUNK_BYTES
        ),
    )


def decode_documents(tokens_df: DataFrame, codec: BpeCodec) -> DataFrame:
    """Decode the integer array column ``token_ids`` into a ``decoded_text`` column.

    Special tokens are included in the output, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    A null or empty array decodes to an empty string. Other columns pass through.
    """
    broadcast_codec = broadcast_with_code(tokens_df.sparkSession, codec)

    def decode(id_lists: pa.Array) -> list:
        ids = id_lists.flatten().fill_null(-1)
        counts = id_lists.value_lengths().fill_null(0)
        return [broadcast_codec.value.decode(ids.to_numpy(), counts.to_numpy())]

    return with_struct_fields(
        tokens_df, apply_arrow_kernel(decode, "decoded_text string", col("token_ids"))
    )

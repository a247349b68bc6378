"""Five-stage pipeline from raw documents to training tokens. Each stage writes Parquet that the next stage reads.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return only the ``documents`` columns present in their
input, keeping ``n_chars`` in sync with the text. Null text is treated as empty, ids and sources may be null or
duplicated, and empty input produces empty output. See the operators in ``trailset.llm`` for details.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from trailset.llm.bpe import encode_documents, load_codec
from trailset.llm.decontamination import drop_contaminated
from trailset.llm.line_dedup import remove_cross_site_lines
from trailset.llm.quality import apply_quality_rules
from trailset.llm.queries import read_corpus_table
from trailset.llm.simhash import drop_near_duplicates
from trailset.session import build_session
from trailset.sources.scratch import stage

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source template lines and drop documents that are empty, short, repetitive or lose too much text."""
    return _with_clean_text(
        apply_quality_rules(_select_document_columns(docs)).filter("kept")
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, leaving mirrored articles for the next stage. No rows are dropped."""
    return _with_clean_text(
        remove_cross_site_lines(
            _select_document_columns(docs),
            mirror_percent=50,
            drop_copies=_deduplicate_documents,
        )
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group. Identical rows and empty texts are also deduplicated."""
    return _deduplicate_documents(_select_document_columns(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(
        _select_document_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with ``token_ids`` and ``n_tokens``; ``round_trips`` flags whether the ids decode back to it."""
    encoded_df = encode_documents(
        _select_document_columns(docs), load_codec(spark), round_trip=True
    )
    round_trips = col("decoded_text") == coalesce("text", lit(""))
    return encoded_df.withColumn("round_trips", round_trips).drop(
        "text", "decoded_text"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir)
    for stage_name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), stage_name)
    return docs


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select([name for name in DOCUMENT_COLUMNS if name in df.columns])


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def _with_clean_text(cleaned_df: DataFrame) -> DataFrame:
    replacements = {
        "text": col("clean_text"),
        "n_chars": length("clean_text").cast("bigint"),
    }
    return cleaned_df.select(
        [
            replacements.get(name, col(name)).alias(name)
            for name in _select_document_columns(cleaned_df).columns
        ]
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, decontaminate and tokenize a corpus."
    )
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    arguments = parser.parse_args()
    run(build_session(app_name="corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )

"""Predefined queries that run each corpus operator with default settings on a directory of tables.

Each query takes ``(spark, data_dir)``. Results that would be as large as the corpus are returned as digests.
Queries that can be expressed in SQL are followed by an equivalent DuckDB statement, which tests use as a reference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from trailset.llm.bpe import encode_documents, load_codec
from trailset.llm.decontamination import flag_contamination
from trailset.llm.language_id import identify_languages, train_language_identifier
from trailset.llm.line_dedup import remove_cross_site_lines
from trailset.llm.pii import RECOGNIZERS, find_personal_data
from trailset.llm.pseudo_likelihood import score_documents, train_masked_model
from trailset.llm.quality import apply_quality_rules
from trailset.llm.simhash import near_duplicate_groups
from trailset.llm.suffix_dedup import remove_repeated_spans
from trailset.llm.warc import read_warc, write_warc
from trailset.sources.scratch import scratch_folder


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item ids, and maximum score and overlaps."""
    flagged = flag_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    metric_fields = ("score", "question_overlap", "answer_overlap")
    max_metrics = [
        coalesce(array_max(col("leaks")[name]), lit(0.0)).alias(name)
        for name in metric_fields
    ]
    return flagged.select("doc_id", "contaminated", "item_ids", *max_metrics)


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document counts and a digest of the remaining bytes."""
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return remove_repeated_spans(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        (length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, quality flags and template removal counts."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    flagged = apply_quality_rules(read_corpus_table(spark, data_dir))
    return flagged.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


NUMBERED_LINES_SQL = r"""
docs AS (SELECT row_number() OVER () AS serial, doc_id, source, text, coalesce(text, '') AS body FROM documents),
split AS (SELECT *, string_split(body, chr(10)) AS parts FROM docs),
raw_lines AS (SELECT serial, source, body, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split),
lines AS (SELECT *, regexp_extract_all(lower(line), '[^\x20\x09-\x0D]+') AS words FROM raw_lines)
"""

QUALITY_RULES_SQL = rf"""
WITH {NUMBERED_LINES_SQL},
worded AS (
    SELECT *, regexp_replace(array_to_string(words, ' '), '[0-9]', '0', 'g') AS form FROM lines WHERE words != []
),
hosts AS (SELECT source, count(DISTINCT body) AS size FROM docs GROUP BY ALL),
spread AS (SELECT *, count(DISTINCT body) OVER (PARTITION BY source, form) AS holders FROM worded),
by_line AS (
    SELECT serial, count(*) - count(DISTINCT line) AS duplicates, count(*) FILTER (is_template) AS cut_lines,
        sum(len(words)) FILTER (is_template) AS cut_words
    FROM (
        SELECT spread.*, holders > 100 OR (holders >= 5 AND holders > 0.01 * size) AS is_template
        FROM spread JOIN hosts ON spread.source IS NOT DISTINCT FROM hosts.source
    ) GROUP BY ALL
),
texts AS (SELECT *, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM docs),
placed AS (SELECT serial, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY serial ORDER BY place ROWS BETWEEN 0 PRECEDING AND 7 FOLLOWING) AS run
    FROM placed
),
repeats AS (FROM windows WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY serial, run) > 1),
covered AS (SELECT serial, count(DISTINCT place + step) AS repeated FROM repeats, range(8) AS steps(step) GROUP BY ALL),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(duplicates, 0) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
        coalesce(cut_lines, 0) AS n_removed_lines, coalesce(cut_words, 0)::BIGINT AS n_removed_words
    FROM texts LEFT JOIN by_line USING (serial) LEFT JOIN covered USING (serial)
)
SELECT * EXCLUDE (n_removed_lines, n_removed_words),
    NOT base_failed AND n_words - n_removed_words >= 20 AND 100 * (n_words - n_removed_words) >= 30 * n_words AS kept,
    n_removed_lines, n_removed_words
FROM measured
"""


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return the record metadata."""
    path = scratch_folder(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), path)
    return read_warc(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
),
firsts AS (SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id FROM payloads),
marked AS (SELECT *, payload_bytes >= 100 AND page_id IS DISTINCT FROM first_id AS revisits FROM firsts)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
    if(revisits, first_id, NULL) AS refers_to
FROM marked
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the PII marked ``certain``, plus all PII spans and their scores."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("pii_spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            count_spans(recognizer.kind)
            for recognizer in RECOGNIZERS
            if recognizer.certain
        ),
        sha2(format_spans(F.filter("pii_spans", lambda span: span.certain)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("pii_spans")).alias("spans"),
        col("pii_spans.score").alias("scores"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    encoded = encode_documents(
        read_corpus_table(spark, data_dir),
        load_codec(spark),
        packed=True,
        round_trip=True,
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2(
        "decoded_text", 256
    ).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", *digests)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines that appear in ten or more sources."""
    cleaned = remove_cross_site_lines(read_corpus_table(spark, data_dir))
    return cleaned.select(
        "doc_id", col("clean_text").alias("text"), "n_removed_lines", "n_removed_words"
    )


LINE_DEDUP_SQL = f"""
WITH {NUMBERED_LINES_SQL},
judged AS (SELECT *, words != [] AND count(DISTINCT [source]) OVER (PARTITION BY words) >= 10 AS goes FROM lines),
cleaned AS (
    SELECT serial, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '') AS rest,
        count(*) FILTER (goes) AS n_removed_lines, coalesce(sum(len(words)) FILTER (goes), 0)::BIGINT AS n_removed_words
    FROM judged GROUP BY ALL
)
SELECT doc_id, if(text IS NULL, NULL, rest) AS text, n_removed_lines, n_removed_words
FROM docs JOIN cleaned USING (serial)
"""


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on a 75% split. Null ids are neither trained on nor held out."""
    docs = read_corpus_table(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions = identify_languages(
        docs, train_language_identifier(docs.filter(~held_out))
    )
    prediction_cols = ("lang_pred", "score", "cross_entropy", "typicality", "rejected")
    return predictions.select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), *prediction_cols
    )


def pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-likelihood under a masked language model trained on the whole corpus."""
    docs = read_corpus_table(spark, data_dir)
    scored = score_documents(docs, train_masked_model(docs))
    return scored.select("doc_id", "n_tokens", "log_likelihood", "pseudo_perplexity")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))

from __future__ import annotations

import math
import zlib
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.comparison import collect_sorted_rows
from tests.llm.corpora import make_documents_df, generate_text, read_texts, write_corpus
from trailset.llm.kneser_ney import ALPHABET_SIZE
from trailset.llm.language_id import identify_languages, train_language_identifier
from trailset.llm.queries import language_id


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def reference_cross_entropy(
    train_texts: list[str], text: str, order: int = 4, discount: float = 0.75
) -> float:
    """Compute bits per character directly from the definition of interpolated Kneser-Ney smoothing."""

    def extract_ngrams(chars: str) -> list[str]:
        padded = " " * (order - 1) + chars + " "
        return [padded[start : start + order] for start in range(len(chars) + 1)]

    counts = {
        order: Counter(
            ngram for train_text in train_texts for ngram in extract_ngrams(train_text)
        )
    }
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(ngram[1:] for ngram in counts[size + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 1 / ALPHABET_SIZE
        context_counts = [
            count
            for other, count in counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        ]
        discounted_count = max(counts[len(ngram)][ngram] - discount, 0)
        backoff_prob = probability(ngram[1:])
        return (
            (discounted_count + discount * len(context_counts) * backoff_prob)
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    return -sum(math.log2(probability(ngram)) for ngram in extract_ngrams(text)) / len(
        extract_ngrams(text)
    )


def test_only_texts_without_letters_are_undetermined(spark, corpus):
    result_df = language_id(spark, corpus).selectExpr(
        "doc_id", "held_out", "lang_pred = 'und'", "score BETWEEN 0 AND 1"
    )
    expected = [
        (doc_id, is_held_out(doc_id), not any(map(str.isalpha, text)), True)
        for doc_id, text in read_texts(corpus)
    ]
    assert collect_sorted_rows(result_df) == sorted(expected, key=repr)


def test_held_out_accuracy(spark, sample_corpus):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{sample_corpus}/documents.parquet").to_pylist()
    }
    held_out = language_id(spark, sample_corpus).where("held_out").collect()
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in held_out)
        >= 0.95 * len(held_out)
        > 0
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (n, generate_text(n, 30, lang), None, lang)
        for n in range(40)
        for lang in ["dd" if is_held_out(n) else "aa"]
    ]
    assert {
        row.lang_pred
        for row in language_id(spark, write_corpus(tmp_path, rows, [], [])).collect()
    } == {"aa"}


def test_cross_entropy_matches_reference_implementation(spark):
    train_texts = [generate_text(n, 30) for n in range(20)]
    test_texts = [generate_text("new", 12), generate_text("foreign", 8, "bb"), "q"]
    identifier = train_language_identifier(
        make_documents_df(spark, [(0, text, None, "aa") for text in train_texts])
    )
    unnormalized_texts = [
        f"... {text.upper().replace(' ', ', 12 ')}!" for text in test_texts
    ]
    predictions = (
        identify_languages(
            make_documents_df(spark, enumerate(unnormalized_texts)), identifier
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.cross_entropy for row in predictions] == pytest.approx(
        [reference_cross_entropy(train_texts, text) for text in test_texts], 1e-5
    )


def test_sharded_models_match_single_broadcast_results(spark):
    train_df = make_documents_df(
        spark,
        [
            (n, generate_text(n, 10, lang), None, lang)
            for n in range(40)
            for lang in ("aa", "dd")
        ],
    )
    texts = [
        None,
        "123",
        "q",
        *(generate_text("new", 12, lang) for lang in ("aa", "bb", "dd")),
    ]
    test_df = make_documents_df(spark, 2 * list(enumerate(texts)))
    unsharded, sharded = (
        train_language_identifier(train_df, max_grams=size)
        for size in (2_000_000, 2000)
    )
    expected, actual = (
        identify_languages(test_df, identifier).orderBy("doc_id").toPandas()
        for identifier in (unsharded, sharded)
    )
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-5)
    shards = map(sharded.stored.tables, range(sharded.stored.shards))
    shard_sizes = [
        sum(len(table.hashes) for table in tables.values()) for tables in shards
    ]
    assert len(shard_sizes) > 2 and max(shard_sizes) < 2200


@pytest.mark.parametrize("max_grams", [2_000_000, 3000])
def test_rejection_is_calibrated_and_detects_unknown_languages(spark, max_grams):
    def make_rows(seeds: range, languages: list[str]) -> list[tuple]:
        return [
            (n, generate_text(n, 8 + n % 61, lang), None, lang)
            for n in seeds
            for lang in languages
        ]

    identifier = train_language_identifier(
        make_documents_df(spark, make_rows(range(2000), ["aa", "bb"])),
        max_grams=max_grams,
    )
    assert (
        sum(len(model.shares.hashes) for model in identifier.models.values())
        <= max_grams
    )
    test_df = make_documents_df(
        spark, make_rows(range(5000, 5500), ["aa", "bb", "cc", "dd"])
    )
    predictions = identify_languages(
        test_df, identifier, rejection_rate=0.05
    ).toPandas()
    known_lang_rows = predictions[predictions.lang.isin(["aa", "bb"])]
    assert (
        known_lang_rows.lang_pred == known_lang_rows.lang
    ).all() and 0.01 < known_lang_rows.rejected.mean() < 0.1
    assert predictions.drop(known_lang_rows.index).rejected.all()


def test_all_predictions_are_undetermined_without_labels(spark):
    docs = make_documents_df(spark, [(1, "some words"), (2, "123", None, "aa")])
    predictions_df = identify_languages(docs, train_language_identifier(docs))
    assert (
        collect_sorted_rows(predictions_df.select("lang_pred", "score", "rejected"))
        == [("und", 0.0, True)] * 2
    )

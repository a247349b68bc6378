from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import collect_sorted_rows
from tests.llm.corpora import make_documents_df, generate_text, read_texts
from trailset.llm import decontamination
from trailset.llm.bm25_index import Bm25Index
from trailset.llm.decontamination import (
    ContaminationRules,
    drop_contaminated,
    flag_contamination,
)
from trailset.llm.queries import benchmark_decontamination
from trailset.sources.parquet import empty_dataframe

WHOLE_ITEM_RULES = ContaminationRules(entry_words=64)


def normalize_text(text: str | None) -> str:
    return " ".join(
        "".join(
            char if char.isalnum() else " " for char in (text or "").lower()
        ).split()
    )


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark, corpus):
    items = [
        (row["item_id"], normalize_text(row["text"]))
        for row in pq.read_table(f"{corpus}/benchmark.parquet").to_pylist()
    ]
    expected = []
    for doc_id, text in read_texts(corpus):
        normalized_text = normalize_text(text)
        matched_ids = [
            item_id for item_id, item in items if item and item in normalized_text
        ]
        expected.append((doc_id, bool(matched_ids), matched_ids))
    flagged_df = benchmark_decontamination(spark, corpus).select(
        "doc_id", "contaminated", "item_ids"
    )
    assert collect_sorted_rows(flagged_df) == sorted(expected, key=repr)


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.8, 1.0])
def test_search_returns_exactly_the_entries_meeting_threshold(threshold):
    rng = np.random.default_rng(3)
    term_frequencies = 1 / np.arange(1, 201)
    weights = rng.random((300, 200)) * (rng.random((300, 200)) < 1.5 * term_frequencies)
    query_term_mask = rng.random((150, 200)) < 8 * term_frequencies
    entries, terms = np.nonzero(weights)
    index = Bm25Index(terms, entries, weights[entries, terms], threshold)

    scores = query_term_mask @ (weights / weights.sum(axis=1, keepdims=True)).T
    expected = {
        hit: score for hit, score in np.ndenumerate(scores) if score >= threshold - 1e-9
    }
    query_ids, term_ids = np.nonzero(query_term_mask[:, index.vocabulary])
    batch_hits = {
        (query, entry): score
        for query, entry, score in index.search_many(query_ids, term_ids)
    }
    full_range_hits = {
        (query, e): s
        for query in range(150)
        for e, s in index.search(term_ids[query_ids == query], 0, 300)
    }
    assert (
        expected
        and batch_hits == pytest.approx(expected)
        and full_range_hits == pytest.approx(expected)
    )


def test_scores_match_bm25_formula(spark):
    items = [generate_text(n, 20 + 4 * n).split() for n in range(8)]
    quoted_words = items[3][2:]

    def bm25_weight(term: str, term_freq: int) -> float:
        doc_freq = sum(term in item for item in items)
        length_ratio = len(items[3]) / np.mean([len(item) for item in items])
        return (
            math.log(1 + (8 - doc_freq + 0.5) / (doc_freq + 0.5))
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * length_ratio))
        )

    weights = {
        term: bm25_weight(term, term_freq)
        for term, term_freq in Counter(items[3]).items()
    }
    items_df = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), "item_id int, text string"
    )
    (leak,) = (
        flag_contamination(
            make_documents_df(spark, [(1, " ".join(quoted_words))]),
            items_df,
            WHOLE_ITEM_RULES,
        )
        .first()
        .leaks
    )
    assert leak.score == pytest.approx(
        sum(weights[term] for term in set(quoted_words)) / sum(weights.values())
    )


@pytest.mark.parametrize("shard_words", [1_000_000, 150])
def test_contamination_requires_both_question_and_answer(spark, shard_words):
    question = generate_text("question", 36)
    answer = "forty two"
    essay = generate_text("essay", 300)
    items = [
        ("short", question, answer),
        ("short", question, answer),
        ("long", essay, None),
        (None, None, None),
    ]
    items = spark.createDataFrame(
        items, "item_id string, prompt string, solution string"
    )
    edited_question = " ".join(
        "edited" if i % 9 == 4 else word for i, word in enumerate(question.split())
    )
    contaminated_texts = [
        f"{generate_text(n, n)} {question} {answer} {generate_text(-n, 200)}"
        for n in range(0, 200, 13)
    ]
    contaminated_texts += [
        f"“{question.upper().replace(' ', ', ')}”\nAnswer: Forty-two!",
        f"{edited_question} {answer}",
    ]
    clean_texts = [
        f"{question} seven",
        f"{' '.join(sorted(question.split()))} {answer}",
        answer,
        essay[:400],
        None,
    ]
    docs = make_documents_df(
        spark,
        enumerate(
            [*contaminated_texts, f"{generate_text(1, 77)} {essay}", *clean_texts]
        ),
    )

    args = (
        items,
        ContaminationRules(quoted_words=None, shard_words=shard_words),
        "prompt",
        "solution",
    )
    actual = [
        row.item_ids
        for row in flag_contamination(docs, *args).orderBy("doc_id").collect()
    ]
    assert actual == [["short"]] * len(contaminated_texts) + [["long"]] + [[]] * len(
        clean_texts
    )
    assert Counter(
        row.text for row in drop_contaminated(docs, *args).collect()
    ) == Counter(clean_texts)


def test_flags_long_quotation_from_any_item_offset(spark):
    words = generate_text("item", 59).split()
    quotations = [
        (size, " ".join(words[start : start + size]))
        for size in (12, 13)
        for start in range(len(words) - 12)
    ]
    docs = make_documents_df(
        spark,
        [
            (size, f"{generate_text(n, n, 'bb')} {text} zz")
            for n, (size, text) in enumerate(quotations)
        ],
    )
    items_df = spark.createDataFrame([(1, " ".join(words))], "item_id int, text string")
    assert set(
        collect_sorted_rows(
            flag_contamination(docs, items_df).select("doc_id", "contaminated")
        )
    ) == {(12, False), (13, True)}


@pytest.mark.parametrize("repetitive", [False, True])
def test_matching_cost_is_linear_in_item_length(spark, monkeypatch, repetitive):
    finders, op_counts = [], Counter()
    original_overlap = decontamination._overlap
    original_search = Bm25Index.search

    def capture_finder(texts, finder, schema):
        finders.append(finder)
        return empty_dataframe(spark, schema)

    def spy_overlap(words, text, run_words):
        op_counts["compared"] += len(words) + len(text)
        return original_overlap(words, text, run_words)

    def spy_search(*args):
        hits = list(original_search(*args))
        op_counts["hits"] += len(hits)
        return hits

    monkeypatch.setattr(decontamination, "_scan", capture_finder)
    monkeypatch.setattr(decontamination, "_overlap", spy_overlap)
    monkeypatch.setattr(Bm25Index, "search", spy_search)
    n_words = 1200
    item = (
        " ".join([generate_text("refrain", 4)] * (n_words // 4))
        if repetitive
        else generate_text("book", n_words)
    )
    flag_contamination(
        make_documents_df(spark, []),
        make_documents_df(spark, [(1, item)]).withColumnRenamed("doc_id", "item_id"),
    )

    leaks = finders[0].leaks_of(
        pa.record_batch(
            {"document": [7], "text": [f"{generate_text('lead', 500)} {item}"]}
        )
    )
    assert [tuple(leak.values()) for leak in leaks.to_pylist()] == [
        (7, 1, 1.0, 1.0, 1.0)
    ]
    assert op_counts["compared"] < 100 * n_words and op_counts["hits"] < n_words


def test_detects_very_long_items(spark):
    texts = [generate_text("book", 20_000), "again and " * 20_000]
    items_df = make_documents_df(spark, enumerate(texts)).withColumnRenamed(
        "doc_id", "item_id"
    )
    flagged_df = flag_contamination(
        make_documents_df(
            spark, enumerate([*texts, generate_text("clean", 20_000, "bb")])
        ),
        items_df,
    )
    assert collect_sorted_rows(flagged_df.select("doc_id", "item_ids")) == [
        (0, [0]),
        (1, [1]),
        (2, []),
    ]

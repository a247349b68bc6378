from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import DOCUMENT_SCHEMA, FOOTER, generate_text, write_corpus
from trailset.llm.bpe import decode_documents, load_codec
from trailset.llm.queries import read_corpus_table


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    eval_text = generate_text("item", 40)
    menu = generate_text("menu", 25)
    rows = [(n, f"{generate_text(n, 80)}\n{FOOTER}", f"site{n}") for n in range(12)]
    rows += [(n, f"{menu}\n{generate_text(n, 80)}", "portal") for n in range(20, 26)]
    rows += [
        (30, "too short", "site0"),
        (31, f"{menu}\nand little else", "portal"),
        (32, generate_text(3, 80), "mirror"),
        (33, f"{generate_text(33, 40)} {eval_text} {generate_text(-33, 40)}", "forum"),
        (34, None, None),
    ]
    tokens_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, rows, [], [eval_text])
    )
    decoded_df = decode_documents(tokens_df, load_codec(spark)).select(
        "doc_id", "decoded_text", "n_chars", "round_trips"
    )
    expected_ids = [*range(12), *range(20, 26)]
    assert sorted(collect_sorted_rows(decoded_df)) == [
        (n, generate_text(n, 80), len(generate_text(n, 80)), True) for n in expected_ids
    ]


def test_keeps_one_copy_of_article_duplicated_across_sites(spark, tmp_path):
    article = "\n".join(generate_text(("article", line), 30) for line in range(5))
    rows = [(n, article, f"site{n}") for n in range(3, 20)]
    tokens_df = corpus_pipeline.run(spark, write_corpus(tmp_path, rows, [], []))
    assert collect_sorted_rows(
        decode_documents(tokens_df, load_codec(spark)).select("doc_id", "decoded_text")
    ) == [(3, article)]


def test_removes_boilerplate_from_short_pages_but_preserves_duplicate_articles(
    spark, tmp_path
):
    notice = generate_text("notice", 60)
    article = generate_text("article", 90)
    pages = [(n, generate_text(n, 40)) for n in range(10)]
    duplicates = [(n, article) for n in range(20, 32)]
    rows = [(n, f"{notice}\n{text}", f"site{n}") for n, text in pages] + [
        (n, text, f"site{n}") for n, text in duplicates
    ]
    data_dir = write_corpus(tmp_path, rows, [], [])
    cleaned_df = corpus_pipeline.remove_boilerplate(
        spark, read_corpus_table(spark, data_dir), data_dir
    )
    assert (
        sorted(collect_sorted_rows(cleaned_df.select("doc_id", "text")))
        == pages + duplicates
    )


def test_detects_contamination_after_line_dedup_removes_inner_lines(spark, tmp_path):
    eval_text = "\n".join(
        [
            generate_text("first", 15),
            generate_text("inner", 40),
            generate_text("last", 3),
        ]
    )
    rows = [
        (
            n,
            f"{generate_text(n, 60)} {eval_text} {generate_text(-n - 1, 60)}",
            f"site{n}",
        )
        for n in range(12)
    ] + [(99, generate_text(99, 60))]
    assert collect_sorted_rows(
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, rows, [], [eval_text])
        ).select("doc_id")
    ) == [(99,)]


@pytest.mark.parametrize(("position", "rows"), list(enumerate([81, 90, 84, 89, 90])))
def test_each_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, odd_corpus, empty_corpus, position, rows
):
    _, run_stage = corpus_pipeline.STAGES[position]
    colliding_columns = dict.fromkeys(
        ["kept", "clean_text", "document", "fingerprint", "token_ids"], lit("other")
    )
    result = run_stage(
        spark,
        read_corpus_table(spark, odd_corpus).withColumns(colliding_columns),
        odd_corpus,
    ).toArrow()
    empty_result = run_stage(
        spark, read_corpus_table(spark, empty_corpus), empty_corpus
    ).toArrow()
    assert (len(result), len(empty_result)) == (
        rows,
        0,
    ) and result.schema.names == empty_result.schema.names
    assert (
        result.schema.equals(DOCUMENT_SCHEMA)
        or position == len(corpus_pipeline.STAGES) - 1
    )

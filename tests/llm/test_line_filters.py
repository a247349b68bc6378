from __future__ import annotations

import pytest

from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    FOOTER,
    make_documents_df,
    generate_text,
    run_reference_sql,
)
from trailset.llm import queries
from trailset.llm.line_dedup import remove_cross_site_lines
from trailset.llm.quality import QualityRules, apply_quality_rules, compute_text_metrics


@pytest.mark.parametrize(
    ("run", "sql"),
    [
        (queries.quality_rules, queries.QUALITY_RULES_SQL),
        (queries.line_dedup, queries.LINE_DEDUP_SQL),
    ],
    ids=["quality_rules", "line_dedup"],
)
def test_queries_match_reference_sql(spark, corpus, run, sql):
    result_df = run(spark, corpus)
    assert (result_df.columns, collect_sorted_rows(result_df)) == run_reference_sql(
        sql, corpus
    )


def test_text_metrics_match_hand_computed_values(spark):
    texts = [
        None,
        "é<b> #1\n\né<b> #1\n \n \né<b>  #1",
        "a b c d e f g h X a\tb c  d\ne f g h",
        "a " * 8,
        "a " * 9,
    ]
    metrics_df = compute_text_metrics(make_documents_df(spark, enumerate(texts))).drop(
        "text", "lang", "source", "n_chars"
    )
    expected = [
        (0, 0, 0, 0, 0),
        (6, 18, 9, 1, 0),
        (17, 17, 0, 0, 16),
        (8, 8, 0, 0, 0),
        (9, 9, 0, 0, 9),
    ]
    assert collect_sorted_rows(metrics_df) == [
        (doc_id, *counts) for doc_id, counts in enumerate(expected)
    ]


def test_removes_templates_per_host_and_rejects_documents_losing_too_much_text(spark):
    menu = generate_text("menu", 30)
    rows = [
        (
            n,
            f"{menu.upper() if n % 2 else menu} page  {n}\n{generate_text(n, 40)}",
            "busy",
        )
        for n in range(5)
    ]
    rows += [
        (5, f"{menu} page 5\n{generate_text(5, 19)}", "busy"),
        (6, f"{menu} page 6\n{generate_text(6, 19)}", "quiet"),
    ]
    rows += [(n, generate_text("copied", 50), "busy") for n in range(10, 30)]
    results = {
        row.doc_id: row
        for row in apply_quality_rules(make_documents_df(spark, rows)).collect()
    }

    assert all(
        results[n].kept and results[n].clean_text == generate_text(n, 40)
        for n in range(5)
    )
    assert (results[5].base_failed, results[5].kept, results[5].n_removed_words) == (
        False,
        False,
        32,
    )
    assert all(
        results[n].kept and results[n].clean_text == results[n].text
        for n in (6, *range(10, 30))
    )


def test_removes_line_only_above_count_or_share_threshold(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 25)}\n{'often' if n < 7 else 'seldom' if n < 13 else ''}",
            "host",
        )
        for n in range(60)
    ]
    for rules in (
        QualityRules(max_line_documents=6, max_line_share=1),
        QualityRules(max_line_share=0.1),
    ):
        modified_df = apply_quality_rules(make_documents_df(spark, rows), rules).filter(
            "n_removed_lines > 0"
        )
        assert collect_sorted_rows(modified_df.select("doc_id")) == [
            (n,) for n in range(7)
        ]


def test_counts_near_threshold_are_exact_with_coarse_sketch(spark):
    site_counts = [3, 150, 198, 199, 200, 201, 260, 1500]
    rows = [
        (site, "\n".join(f"on {n} sites" for n in site_counts if site < n), f"s{site}")
        for site in range(1500)
    ]
    cleaned_df = remove_cross_site_lines(
        make_documents_df(spark, rows), min_sites=200, sketch_bits=5
    )
    expected = [
        (site, "\n".join(f"on {n} sites" for n in site_counts if site < n < 200))
        for site in range(1500)
    ]
    assert (
        sorted(collect_sorted_rows(cleaned_df.select("doc_id", "clean_text")))
        == expected
    )


def test_keeps_line_repeated_within_single_site(spark):
    rows = [(n, f"{generate_text(n, 5)}\n{FOOTER}", "only") for n in range(700)]
    assert (
        remove_cross_site_lines(make_documents_df(spark, rows), min_sites=2)
        .filter("clean_text != text")
        .isEmpty()
    )


def test_keeps_mirrored_article_and_removes_footer_shared_with_non_mirrors(spark):
    article = "\n".join(generate_text(("article", line), 20) for line in range(4))
    bodies = [generate_text(n, 30) for n in range(10)] + [
        f"{article}\n{generate_text(n, n % 3)}".strip() for n in range(12)
    ]
    docs = make_documents_df(
        spark, [(n, f"{body}\n{FOOTER}", f"site{n}") for n, body in enumerate(bodies)]
    )

    cleaned_df = remove_cross_site_lines(docs.union(docs), mirror_percent=50).select(
        "doc_id", "clean_text"
    )
    assert sorted(collect_sorted_rows(cleaned_df)) == sorted(
        2 * list(enumerate(bodies))
    )
    assert remove_cross_site_lines(docs).filter("doc_id = 10").first().clean_text == ""


@pytest.mark.parametrize(("own_words", "removed_lines"), [(5, 1), (4, 0)])
def test_mirror_detection_requires_cross_site_share_above_threshold(
    spark, own_words, removed_lines
):
    rows = [
        (
            n,
            f"{generate_text('shared', 5)}\n{generate_text(n, own_words if n else 50)}",
            f"site{n}",
        )
        for n in range(10)
    ]
    cleaned_df = remove_cross_site_lines(
        make_documents_df(spark, rows), mirror_percent=50
    )
    assert (
        collect_sorted_rows(cleaned_df.select("n_removed_lines"))
        == [(removed_lines,)] * 10
    )

"""Input columns that collide with an operator's internal columns pass through; output collisions are overwritten."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_pages,
    make_edge_case_documents,
    make_page_table,
    generate_text,
)
from trailset.llm.bpe import encode_documents, load_codec
from trailset.llm.decontamination import drop_contaminated, flag_contamination
from trailset.llm.language_id import identify_languages, train_language_identifier
from trailset.llm.line_dedup import remove_cross_site_lines
from trailset.llm.pii import find_personal_data
from trailset.llm.pseudo_likelihood import score_documents, train_masked_model
from trailset.llm.quality import apply_quality_rules
from trailset.llm.simhash import drop_near_duplicates, near_duplicate_groups
from trailset.llm.suffix_dedup import remove_repeated_spans
from trailset.llm.warc import read_warc, write_warc

INTERNAL_COLUMN_NAMES = "document serial salt salts occurrences line lines site start bytes spans item_id size first a.b".split()


def make_benchmark_items(docs: DataFrame) -> DataFrame:
    items_df = docs.sparkSession.createDataFrame(
        [(1, generate_text("item", 40))], "item_id int, text string"
    )
    return with_extra_columns(items_df, ["terms", "item", "question"])


def with_extra_columns(df: DataFrame, names: list[str]) -> DataFrame:
    return df.withColumns({name: lit(f"extra {name}") for name in names})


OPERATORS = {
    "flag_contamination": lambda docs: flag_contamination(
        docs, make_benchmark_items(docs)
    ),
    "drop_contaminated": lambda docs: drop_contaminated(
        docs, make_benchmark_items(docs)
    ),
    "remove_repeated_spans": remove_repeated_spans,
    "apply_quality_rules": apply_quality_rules,
    "find_personal_data": find_personal_data,
    "encode_documents": lambda docs: encode_documents(
        docs, load_codec(docs.sparkSession), round_trip=True
    ),
    "remove_cross_site_lines": remove_cross_site_lines,
    "identify_languages": lambda docs: identify_languages(
        docs, train_language_identifier(docs)
    ),
    "score_documents": lambda docs: score_documents(docs, train_masked_model(docs)),
    "drop_near_duplicates": drop_near_duplicates,
    "near_duplicate_groups": near_duplicate_groups,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_do_not_affect_results(spark, name):
    docs = make_documents_df(
        spark, [row for row in make_edge_case_documents() if len(row[1] or "") < 10_000]
    ).coalesce(2)
    baseline_df = OPERATORS[name](docs)
    output_columns = [
        column for column in baseline_df.columns if column not in docs.columns
    ]
    actual_df = OPERATORS[name](
        with_extra_columns(docs, INTERNAL_COLUMN_NAMES + output_columns)
    )
    expected_df = (
        with_extra_columns(baseline_df, INTERNAL_COLUMN_NAMES)
        if "text" in baseline_df.columns
        else baseline_df
    )
    assert sorted(actual_df.columns) == sorted(expected_df.columns)
    assert collect_sorted_rows(
        actual_df.select([f"`{column}`" for column in expected_df.columns])
    ) == collect_sorted_rows(expected_df)


def test_write_warc_ignores_extra_columns(spark, tmp_path):
    pages_df = spark.createDataFrame(make_page_table(make_edge_case_pages()))
    results = []
    for name, extra_columns in (
        ("plain", []),
        ("crowded", [*INTERNAL_COLUMN_NAMES, "payload", "digest", "original"]),
    ):
        write_warc(with_extra_columns(pages_df, extra_columns), str(tmp_path / name))
        results.append(
            collect_sorted_rows(
                read_warc(spark, str(tmp_path / name)).drop(
                    "file", "offset", "frame_bytes"
                )
            )
        )
    assert results[0] == results[1] and len(results[0]) == len(make_edge_case_pages())

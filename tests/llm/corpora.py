"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es or nt ea ti st ou wh".split(),
    "bb": "sch ein ung ich ver ge be ä ö ü tz pf keit heit zu au".split(),
    "cc": "ció ñ os as ez ll rr que do ra ja ta mi co ga bo".split(),
    "dd": "ка ло ми ст ра но ви де жи пу ры ще".split(),
}
FOOTER = "All rights reserved by the owners of this made-up page"


def generate_text(seed: object, n_words: int, lang: str = "aa") -> str:
    """Generate a line of synthetic words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_document_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table of documents from ``(doc_id, text[, source[, lang]])`` rows."""
    records = [dict(zip(("doc_id", "text", "source", "lang"), row)) for row in rows]
    documents = [
        record | {"n_chars": None if record["text"] is None else len(record["text"])}
        for record in records
    ]
    return pa.Table.from_pylist(documents, DOCUMENT_SCHEMA)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_document_table(rows))


def make_edge_case_documents() -> list[tuple]:
    """Return rows with nulls in every column; empty, unusual and very long texts; and duplicate ids, texts and rows."""
    article = "\n".join(generate_text(("article", line), 30) for line in range(5))
    rows = [
        (n, f"{generate_text(n, 60, lang)}\n{FOOTER}", f"site{n % 12}", lang)
        for n, lang in enumerate(["aa", "bb"] * 36)
    ]
    return rows + [
        (100, None, "site0", "aa"),
        (101, "", None, None),
        (102, " \t\r\n\v\f \n", "site1", "aa"),
        (103, "word", "site1", "aa"),
        (104, "123 456 ... !!!", "site1", "bb"),
        (
            105,
            "naïve 日本語のテキスト 🙂🙂 \x00 a b   Ünï <|endoftext|> it's\r\n#*$",
            "site2",
            None,
        ),
        (106, generate_text("long", 60_000), "site2", "aa"),
        (107, "x" * 70_000, "site3", "aa"),
        (108, "\n".join([generate_text("chorus", 9)] * 40), "site3", "aa"),
        (109, article, "site4", "aa"),
        (109, article, "site4", "aa"),
        (109, generate_text("same id", 120), "site4", "aa"),
        (110, article, None, "aa"),
        (-5, article.upper(), "site5", "aa"),
        (
            2**62,
            f"{generate_text('lead', 50)} {generate_text('item', 40)} {generate_text('tail', 50)}",
            "site6",
            "aa",
        ),
        (None, generate_text("no id", 120), "site6", "aa"),
        (None, f"{generate_text('no id either', 40)}\n{FOOTER}", None, "aa"),
        (None, None, None, None),
    ]


def make_edge_case_pages() -> list[tuple]:
    body = f"<p>{generate_text('page', 80)}</p>"
    return [
        (7, "http://a.example/7", body),
        (3, "http://a.example/ü 3\r\nWARC-Type: forged", body),
        (3, "http://a.example/tie", body),
        (9, None, body),
        (None, "http://a.example/no-id", body),
        (None, "http://a.example/alone", body + "!"),
        (10, "", None),
        (11, "http://a.example/11", ""),
        (12, "http://a.example/12", "é" * 50),
        (13, "http://a.example/13", "é" * 50),
        (14, "http://a.example/14", "s" * 99),
        (15, "http://a.example/15", "s" * 99),
        (15, "http://a.example/15", "s" * 99),
        (16, "http://a.example/16", "WARC/1.1\r\n\r\n\x00\r\n\r\n"),
        (17, "http://a.example/17", generate_text("long page", 100_000)),
    ]


def make_page_table(rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_corpus(
    data_dir: Path,
    docs: Iterable[Sequence],
    pages: Iterable[Sequence],
    items: Sequence[str | None],
) -> str:
    benchmark = pa.table(
        {
            "item_id": pa.array(range(len(items)), pa.int64()),
            "text": pa.array(items, pa.string()),
        }
    )
    for name, table in (
        ("documents", make_document_table(docs)),
        ("pages", make_page_table(pages)),
        ("benchmark", benchmark),
    ):
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_texts(data_dir: str) -> list[tuple[int | None, str]]:
    """Read ``(doc_id, text)`` for every document, replacing null text with an empty string."""
    return [
        (row["doc_id"], row["text"] or "")
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]


def run_reference_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a corpus directory and return its column names and sorted rows."""
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = conn.sql(sql)
        return result.columns, sorted(result.fetchall(), key=repr)

from __future__ import annotations

import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import collect_sorted_rows
from tests.llm.corpora import make_documents_df, make_edge_case_documents, read_texts
from trailset.llm import bpe_codec
from trailset.llm.bpe import decode_documents, encode_documents, load_codec
from trailset.llm.bpe_codec import BpeCodec
from trailset.llm.queries import bpe_round_trip

FRAGMENTS = [
    *" \n\t'sStdm1²é!.<>| \x1c\x85日🙂",
    "  ",
    "re",
    "ve",
    "ll",
    "the",
    "<|endoftext|>",
]


def read_tokenizer_json(filename: str = "byte_bpe_50k.json") -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text()


@pytest.fixture(scope="module")
def codec() -> BpeCodec:
    return BpeCodec(json.loads(read_tokenizer_json()))


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer_json())


def assert_same_tokens(codec: BpeCodec, tokenizer: Tokenizer, texts: list[str]) -> None:
    ids, counts = codec.encode(pa.array(texts, pa.string()))
    expected_encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    for text, actual, expected in zip(
        texts, np.split(ids, np.cumsum(counts)), expected_encodings
    ):
        assert actual.tolist() == expected.ids, ascii(text[:200])


def test_query_matches_tokenizers_library(spark, corpus, tokenizer):
    expected = []
    for doc_id, text in read_texts(corpus):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted_rows(bpe_round_trip(spark, corpus)) == sorted(
        expected, key=repr
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_encoding_matches_library_for_arbitrary_text(codec, tokenizer, texts):
    assert_same_tokens(codec, tokenizer, texts)


def test_character_classes_match_library_pre_tokenizer(codec, tokenizer):
    code_points = [
        code_point for code_point in range(0x40000) if not 0xD800 <= code_point < 0xE000
    ]
    for char_class in range(4):
        text = "".join(
            chr(code_point)
            for code_point in code_points
            if codec.classes[code_point] == char_class
        )
        assert len(tokenizer.pre_tokenizer.pre_tokenize_str(text)) == 1


def test_long_pre_tokens_and_repeated_merges_match_library(codec, tokenizer):
    rng = random.Random(4)
    runs = [
        pattern * repeats
        for pattern in ("a", "0", "=", " ", "\n", "ab", "-=", "é")
        for repeats in (*range(1, 70), 20_001)
    ]
    alphabets = ["ab", "aeinrst", "0123456789", ".-=_*"] * 50
    assert_same_tokens(
        codec,
        tokenizer,
        runs + ["".join(rng.choices(alphabet, k=500)) for alphabet in alphabets],
    )


def test_cache_eviction_does_not_change_tokens(codec, tokenizer, monkeypatch):
    monkeypatch.setattr(bpe_codec, "MEMO_ENTRIES", 50)
    assert_same_tokens(
        codec, tokenizer, [row[1] for row in make_edge_case_documents()[:30]]
    )
    assert len(codec.encoded) <= 51


def test_token_ids_decode_to_original_text(spark, codec):
    decoded_df = decode_documents(
        encode_documents(make_documents_df(spark, make_edge_case_documents()), codec),
        codec,
    )
    assert decoded_df.filter(
        "decoded_text = coalesce(text, '') AND n_tokens = size(token_ids)"
    ).count() == len(make_edge_case_documents())


def test_decoding_edge_case_ids_matches_library(spark, codec, tokenizer):
    rows = [(0, None), (1, []), (2, [165, 50256, 99_999, 262]), (3, [None, -7, 262])]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "n int, token_ids array<int>"), codec
    ).orderBy("n")
    malformed_text = tokenizer.decode(rows[2][1], skip_special_tokens=False)
    assert [row.decoded_text for row in decoded_df.collect()] == [
        "",
        "",
        malformed_text,
        " the",
    ]


def test_loads_vocabulary_from_uri(spark, codec):
    assert (
        load_codec(
            spark, Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").as_uri()
        ).origin
        == codec.origin
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="only byte-level"):
        BpeCodec(json.loads(read_tokenizer_json("word_bpe_49k.json")))


def test_long_pre_tokens_are_not_cached(spark):
    codec, rng = load_codec(spark), random.Random(0)
    texts = ["a gene " + "".join(rng.choices("ACGT", k=5000)) for _ in range(20)]
    assert codec.decode(*codec.encode(pa.array(texts))) == texts
    assert sorted(map(len, codec.encoded)) == [len("a"), len(" gene")]

"""Long texts are processed in chunks, which must save memory without changing results. All text is synthetic."""

from __future__ import annotations

import json
import os
import tracemalloc
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import generate_text
from trailset.llm import words
from trailset.llm.bpe import DEFAULT_VOCABULARY
from trailset.llm.bpe_codec import BpeCodec
from trailset.llm.kneser_ney import Alphabet, score_texts
from trailset.llm.quality import _count_words_in_repeats
from trailset.llm.simhash import _compute_fingerprints

FRAGMENTS = [*"aB7.' \n\t\x1c\x85\xa0\u3000é日🙂", " ", " word", "'ll", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)


@pytest.fixture(scope="module")
def codec() -> BpeCodec:
    return BpeCodec(
        json.loads(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes())
    )


@pytest.fixture(scope="module")
def alphabet() -> Alphabet:
    return Alphabet()


@settings(max_examples=500, deadline=None)
@given(text=TEXTS, size=st.integers(1, 12))
def test_results_are_independent_of_chunk_size(codec, alphabet, text, size):
    def compute_results() -> list:
        texts = pa.array([text])
        ngrams = [
            ngram
            for chunk in alphabet.read(texts, 4)
            for ngram in chunk.distinct[chunk.kinds].tolist()
        ]
        arrays = [
            *codec.encode(texts),
            *words.find_terms(texts),
            *_compute_fingerprints(texts, 4),
            *_compute_fingerprints(texts, 1),
        ]
        return [ngrams, *(array.tolist() for array in arrays)]

    expected = compute_results()
    with patch.object(words, "SECTION_CHARACTERS", size):
        assert compute_results() == expected


@pytest.mark.parametrize("job", ["encode", "terms", "fingerprint", "characters"])
def test_peak_memory_is_small_multiple_of_text_size(codec, alphabet, job):
    jobs = {
        "encode": codec.encode,
        "terms": words.find_terms,
        "fingerprint": lambda texts: _compute_fingerprints(texts, 4),
        "characters": lambda texts: score_texts([], alphabet.read(texts, 4)),
    }
    texts = pa.array(["\n".join([generate_text("long", 1000)] * 800)])
    tracemalloc.start()
    try:
        jobs[job](texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 6 * texts.nbytes


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a\n ", "b\t", "a b a b a "]), max_size=30).map(
            "".join
        ),
        min_size=1,
    )
)
def test_repeated_ngram_word_count_matches_reference_implementation(texts):
    def reference_count(text: str) -> int:
        ngrams = list(zip(*(text.split()[offset:] for offset in range(8))))
        counts = Counter(ngrams)
        return len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for offset in range(8)
            }
        )

    assert _count_words_in_repeats(words.find_words(pa.array(texts))).tolist() == list(
        map(reference_count, texts)
    )

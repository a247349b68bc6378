"""Vectorised tokenisation of texts into words, represented as byte ranges or hashes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trailset.llm.arrays import (
    sliding_uint64,
    to_bytes_and_offsets,
    counts_to_offsets,
    concat_ranges,
    hash_sequences,
)

# Lookup tables marking which byte values can be part of a word.
NOT_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

# Matches a character from a script written without spaces (treated as its own term), or a non-ASCII separator.
UNSPACED_OR_SEPARATOR = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7f\pL\pM\pN]"
)

# Longer texts are processed in sections of roughly this many characters.
SECTION_CHARACTERS = 256 * 1024
NEXT_WORD = r"(?:[ \t-\r]++[^ \t-\r]++)"


@dataclass(frozen=True)
class Words:
    """Word spans in concatenated texts: word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has ``counts[t]`` words."""

    data: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        lengths = self.ends - self.starts
        block_counts = (lengths + 7) >> 3
        blocks = sliding_uint64(self.data)[
            np.repeat(self.starts, block_counts) + 8 * concat_ranges(0, block_counts)
        ]
        blocks[counts_to_offsets(block_counts)[1:] - 1] <<= (8 * (-lengths & 7)).view(
            np.uint64
        )
        return hash_sequences(blocks, block_counts) + lengths.view(np.uint64)


def split_long_text(texts: pa.Array, overlap_words: int = 0) -> Iterator[pa.Array]:
    """Yield ``texts`` in sections if it is a single long text, to limit memory use. Otherwise yield it unchanged.

    Each yielded array has one value per text, so per-section counts sum to per-text counts. Sections are split at
    word boundaries and overlap by ``overlap_words``. Each n-gram of ``overlap_words + 1`` words therefore falls in
    exactly one section, and a text is only split if every section contains such an n-gram.
    """
    if len(texts) != 1:
        yield texts
        return
    boundary_pattern = re.compile(
        rf"(?<=\S)({NEXT_WORD}{{{overlap_words}}}){NEXT_WORD}"
    )
    text, start = texts[0].as_py(), 0
    while boundary := boundary_pattern.search(text, start + SECTION_CHARACTERS):
        yield pa.array([text[start : boundary.end(1)]], texts.type)
        start = boundary.start()
    yield pa.array([text[start:]], texts.type)


def find_words(texts: pa.Array, word_bytes: bytes = NOT_WHITESPACE) -> Words:
    """Find the maximal runs of bytes marked in ``word_bytes``. Words never span text boundaries."""
    data, offsets = to_bytes_and_offsets(texts)
    in_word = np.frombuffer(b"\0" + data.translate(word_bytes) + b"\0", bool)
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    return Words(data, offsets, starts, ends, np.diff(np.searchsorted(starts, offsets)))


def find_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all terms (lowercased alphanumeric runs) and the term count per text."""
    hashes, counts = [], 0
    for section in split_long_text(texts):
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(section), UNSPACED_OR_SEPARATOR, r" \1 "
        )
        terms = find_words(normalised, ALPHANUMERIC)
        hashes.append(terms.hashes().view(np.int64))
        counts = counts + terms.counts
    return np.concatenate(hashes), counts

"""Text scoring with interpolated Kneser-Ney character models stored as sorted hash arrays."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from trailset.llm.arrays import (
    group_sums,
    to_bytes_and_offsets,
    mix64,
    counts_to_offsets,
)
from trailset.llm.words import split_long_text

SPACE = ord(" ")
# Below the unigram level, every model backs off to a uniform distribution over this many symbols.
ALPHABET_SIZE = 65_536


class Alphabet:
    """Text normalizer that keeps lowercased letters and marks and collapses runs of other characters to one space."""

    def __init__(self) -> None:
        categories = np.array(
            [unicodedata.category(chr(code_point))[0] for code_point in range(0x110000)]
        )
        self.is_letter = categories == "L"
        letters_and_marks = np.flatnonzero((categories == "L") | (categories == "M"))
        self.symbols = np.full(len(categories), SPACE, np.uint32)
        self.symbols[letters_and_marks] = [
            ord(chr(code_point).lower()[0]) for code_point in letters_and_marks.tolist()
        ]

    def read(self, texts: pa.Array, order: int) -> Iterator[NGrams]:
        """Yield the n-grams ending at each symbol, by section. Texts are left-padded with spaces and end with one."""
        context = np.full(order - 1, SPACE)
        for section in split_long_text(texts):
            grams = self._read_section(section, order, context)
            context = (
                grams.distinct[grams.kinds[-1], 1:] if len(grams.kinds) else context
            )
            yield grams

    def _read_section(self, texts: pa.Array, order: int, context: np.ndarray) -> NGrams:
        texts = pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
        )
        code_points = np.frombuffer(
            to_bytes_and_offsets(texts)[0].decode().encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        symbols, lengths = self.symbols[code_points], pc.utf8_length(texts).to_numpy()
        keep_mask = symbols != SPACE
        keep_mask[1:] |= symbols[:-1] != SPACE
        counts = group_sums(keep_mask, lengths, np.int64)

        pad_positions = np.repeat(counts_to_offsets(counts)[:-1], order - 1)
        symbols = np.insert(
            symbols[keep_mask], pad_positions, np.tile(context, len(texts))
        )
        is_text = np.ones(len(symbols), bool)
        is_text[pad_positions + np.arange(len(pad_positions))] = False
        starts = np.flatnonzero(is_text[order - 1 :])
        columns = [
            symbols[offset : len(symbols) - order + 1 + offset]
            for offset in range(order)
        ]

        gram_ids, unique_hashes = pd.factorize(
            _polynomial_hash(columns, len(columns[0]))[starts]
        )
        unique_starts = np.empty(len(unique_hashes), np.int64)
        unique_starts[gram_ids] = starts
        unique_grams = np.column_stack([column[unique_starts] for column in columns])
        return NGrams(
            unique_grams,
            gram_ids,
            counts,
            group_sums(self.is_letter[code_points], lengths),
        )


@dataclass(frozen=True)
class NGrams:
    """Dictionary-encoded n-grams: n-gram ``i`` is ``distinct[kinds[i]]``, and text ``t`` has ``counts[t]`` of them."""

    distinct: np.ndarray
    kinds: np.ndarray
    counts: np.ndarray
    has_letter: np.ndarray


def _polynomial_hash(columns: Sequence[np.ndarray], num_rows: int) -> np.ndarray:
    hashes = np.zeros(num_rows, np.uint64)
    for column in columns:
        hashes += column
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def hash_ngrams(grams: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Leading zeros do not affect the hash."""
    return mix64(_polynomial_hash(grams.T, len(grams)))


def to_code_points(grams: pa.ChunkedArray, order: int) -> np.ndarray:
    """Convert each string to a row of ``order`` code points, left-padding shorter strings with zeros."""
    padded = "".join(pc.utf8_lpad(grams, order, "\0").to_pylist())
    return np.frombuffer(padded.encode("utf-32-le"), np.uint32).reshape(-1, order)


@dataclass(frozen=True)
class SortedTable:
    """Binary-search lookup table from hashes to numbers, using 12 bytes per entry."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """``P(c | context) = shares[context + c] + backoffs[context] * P(c | context without its first character)``."""

    shares: SortedTable
    backoffs: SortedTable

    @classmethod
    def from_shares(
        cls, grams: np.ndarray, discounted_probs: np.ndarray
    ) -> CharacterModel:
        """Build a model from zero-padded n-grams of all orders and their discounted conditional probabilities.

        A context's backoff weight is the probability mass not assigned to its n-grams.
        """
        hashes = hash_ngrams(grams)
        sort_order = np.argsort(hashes)
        context_hashes, context_ids = np.unique(
            hash_ngrams(grams[sort_order, :-1]), return_inverse=True
        )
        backoff_weights = 1 - np.bincount(context_ids, discounted_probs[sort_order])
        return cls(
            SortedTable(
                hashes[sort_order], discounted_probs[sort_order].astype(np.float32)
            ),
            SortedTable(
                context_hashes, np.maximum(backoff_weights, 1e-15).astype(np.float32)
            ),
        )


def hash_ngram_suffixes(
    grams: np.ndarray,
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return the unique suffix hashes, their context hashes and each n-gram's suffix index, for each suffix length."""
    levels = []
    for size in range(1, grams.shape[1] + 1):
        hashes, first_indices, suffix_ids = np.unique(
            hash_ngrams(grams[:, -size:]), return_index=True, return_inverse=True
        )
        levels.append((hashes, hash_ngrams(grams[first_indices, -size:-1]), suffix_ids))
    return levels


def probabilities(
    models: Sequence[CharacterModel], grams: np.ndarray
) -> list[np.ndarray]:
    """Return, for each model, the probability of each n-gram's last character given its context."""
    levels = hash_ngram_suffixes(grams)

    def interpolate(model: CharacterModel) -> np.ndarray:
        probs = np.full(len(grams), 1 / ALPHABET_SIZE)
        for hashes, context_hashes, suffix_ids in levels:
            probs = (
                model.shares.get(hashes, 0)[suffix_ids]
                + model.backoffs.get(context_hashes, 1)[suffix_ids] * probs
            )
        return probs

    return [interpolate(model) for model in models]


@dataclass(frozen=True)
class ModelScores:
    """Per-text scores. ``entropies`` is in bits per symbol, with one row per text and one column per model."""

    entropies: np.ndarray
    symbols: np.ndarray
    has_letter: np.ndarray


def score_texts(
    models: Sequence,
    ngram_sections: Iterable[NGrams],
    predict: Callable = probabilities,
) -> ModelScores:
    """Compute each text's cross-entropy under each model from the n-grams yielded by ``Alphabet.read``."""
    total_bits = 0
    symbol_counts = 0
    has_letter = False
    for grams in ngram_sections:
        section_bits = [
            group_sums(-np.log2(p)[grams.kinds], grams.counts)
            for p in predict(models, grams.distinct)
        ]
        total_bits = total_bits + np.reshape(
            section_bits, (len(models), len(grams.counts))
        )
        symbol_counts = symbol_counts + grams.counts
        has_letter = has_letter | grams.has_letter
    return ModelScores(
        (total_bits / np.maximum(symbol_counts, 1)).T, symbol_counts, has_letter
    )

"""Byte-level BPE codec with a backtracking encoder and an offset-table decoder.

The encoder relies on a result by van Antwerpen and Neubeck (2024): a token sequence is the BPE encoding of its text
if and only if every adjacent pair is the BPE encoding of its own bytes. It therefore picks the longest token that is
compatible with the previous one and backtracks at a dead end. Dead ends are recorded and never revisited, so the
running time is linear in the text length.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trailset.llm.arrays import (
    to_binary_array,
    group_sums,
    to_bytes_and_offsets,
    counts_to_offsets,
    concat_ranges,
)
from trailset.llm.words import split_long_text

# Per-worker cache limits: entries per cache (pre-tokens and token pairs), and the size of a cached pre-token.
MEMO_ENTRIES, MEMO_PIECE_BYTES = 500_000, 32
NO_MERGE = 2**31
DECODE_BLOCK_TOKENS = 65_536

OTHER, LETTER, NUMBER, WHITESPACE = range(4)
# The code points with Unicode's White_Space property.
WHITE_SPACE = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
# Bytes that map to their own code point in a vocabulary file. The rest map, in order, to code points from U+0100.
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class BpeCodec:
    """Codec for a parsed ``tokenizer.json``. Unsupported settings that affect tokenization raise ``ValueError``."""

    def __init__(self, config: Mapping) -> None:
        _check_supported(config)
        vocabulary = config["model"]["vocab"]
        byte_decoder = {
            0x100 + rank: byte
            for rank, byte in enumerate(sorted(set(range(256)) - set(VISIBLE_BYTES)))
        }
        token_strings = {
            token: name.translate(byte_decoder) for name, token in vocabulary.items()
        }

        # Single-byte tokens have rank -1. A merged token has the rank of the merge that creates it.
        self.merge_rank = {}
        self.origin = {
            token: (-1, token, token)
            for token, s in token_strings.items()
            if len(s) == 1
        }
        for rank, merge in enumerate(config["model"]["merges"]):
            names = merge.split(" ") if isinstance(merge, str) else merge
            left, right = (vocabulary[name] for name in names)
            if (
                left not in self.origin
                or right not in self.origin
                or not self._stay_apart(left, right)
            ):
                raise ValueError(
                    f"the merge {merge} does not follow from the merges before it"
                )
            self.merge_rank[left << 32 | right] = rank
            self.origin[vocabulary["".join(names)]] = rank, left, right

        self.matcher = ahocorasick.Automaton()
        for token in self.origin:
            self.matcher.add_word(
                token_strings[token], (token, len(token_strings[token]) - 1)
            )
        self.matcher.make_automaton()
        self.shorter = {
            token: self._longest_prefix(token_strings[token][:-1])
            for token in self.origin
        }

        self.added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        bytes_by_id = {token: content for content, token in self.added.items()}
        bytes_by_id |= {
            token: name.encode("latin-1")
            for token, name in token_strings.items()
            if token not in bytes_by_id
        }
        bytes_by_id = [
            bytes_by_id.get(token, b"") for token in range(max(bytes_by_id) + 1)
        ]
        self.sizes = [len(content) for content in bytes_by_id]
        self.token_bytes, self.token_offsets = np.frombuffer(
            b"".join(bytes_by_id), np.uint8
        ), counts_to_offsets(self.sizes)
        self.classes = _character_classes()
        self.compatible = {}
        self.encoded = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the flattened token ids and the token count per text."""
        # Splitting at word ends is safe unless an added token has inner whitespace; no other pre-token spans one.
        can_split = not any(re.search(rb"\S\s", content) for content in self.added)
        ids, counts = zip(
            *map(self._encode_section, split_long_text(texts) if can_split else [texts])
        )
        return np.concatenate(ids), sum(counts)

    def _encode_section(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_bytes_and_offsets(texts)
        boundaries = self._piece_edges(data, offsets)
        pieces = to_binary_array(data, boundaries).dictionary_encode()

        get_cached = self.encoded.get
        packed = [
            get_cached(piece) or self._remember(piece)
            for piece in pieces.dictionary.to_numpy(zero_copy_only=False)
        ]
        counts = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        piece_indices = pieces.indices.to_numpy()
        ids = np.frombuffer(b"".join(packed), np.int32)[
            concat_ranges(
                counts_to_offsets(counts)[piece_indices], counts[piece_indices]
            )
        ]
        return ids, group_sums(
            counts[piece_indices], np.diff(np.searchsorted(boundaries, offsets))
        )

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Decode each consecutive group of ids to a string. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        starts = self.token_offsets.take(ids, mode="clip")
        sizes = self.token_offsets.take(ids.astype(np.int64) + 1, mode="clip") - starts
        blocks = (
            slice(offset, offset + DECODE_BLOCK_TOKENS)
            for offset in range(0, len(ids), DECODE_BLOCK_TOKENS)
        )
        data = b"".join(
            self.token_bytes[concat_ranges(starts[block], sizes[block])]
            for block in blocks
        )
        text_offsets = counts_to_offsets(group_sums(sizes, counts)).tolist()
        return [
            data[start:end].decode(errors="replace")
            for start, end in zip(text_offsets, text_offsets[1:])
        ]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Return the BPE token ids for a single pre-token."""
        longest_match = [None] * (len(piece) + 1)
        for end, (token, last_byte_offset) in self.matcher.iter(
            piece.decode("latin-1")
        ):
            longest_match[end - last_byte_offset] = token
        sizes = self.sizes
        prefix_tokens = self.shorter
        pair_cache = self.compatible
        tokens = []
        dead_ends = set()
        pos = 0
        token = longest_match[0]
        while token is not None:
            end = pos + sizes[token]
            is_valid = end not in dead_ends
            if (
                is_valid
                and tokens
                and (is_valid := pair_cache.get(pair_key := tokens[-1] << 32 | token))
                is None
            ):
                is_valid = pair_cache[pair_key] = self._stay_apart(tokens[-1], token)
            if is_valid:
                tokens.append(token)
                pos, token = end, longest_match[end]
                continue
            while prefix_tokens[token] is None:
                dead_ends.add(pos)
                token = tokens.pop()
                pos -= sizes[token]
            token = prefix_tokens[token]
        return tokens

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenated bytes of two tokens as that same pair.

        Undoes their merges in reverse order. At each step, the two subtokens at the boundary must not have a merge
        that ranks before the next merge on either side. Ties go to the leftmost merge.
        """
        rank_limit = NO_MERGE
        while self.merge_rank.get(left << 32 | right, NO_MERGE) >= rank_limit:
            (left_rank, _, left_tail), (right_rank, right_head, _) = (
                self.origin[left],
                self.origin[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_head
            else:
                return True
        return False

    def _longest_prefix(self, token_string: str) -> int | None:
        prefixes = (token_string[:size] for size in range(len(token_string), 0, -1))
        return next(
            (
                self.matcher.get(prefix)[0]
                for prefix in prefixes
                if prefix in self.matcher
            ),
            None,
        )

    def _remember(self, piece: bytes) -> bytes:
        for cache in (self.encoded, self.compatible):
            if len(cache) > MEMO_ENTRIES:
                # Evict the newer half, since the earliest entries tend to be the most frequent.
                for _ in range(len(cache) - MEMO_ENTRIES // 2):
                    cache.popitem()
        tokens = (
            [self.added[piece]] if piece in self.added else self.encode_piece(piece)
        )
        packed = array("i", tokens).tobytes()
        if len(piece) <= MEMO_PIECE_BYTES:
            self.encoded[piece] = packed
        return packed

    def _piece_edges(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return the start offset of each pre-token, then the end of ``data``. Tokens never cross these boundaries.

        A pre-token is an added token, an English contraction, whitespace, or a run of letters, numbers or other symbols
        with an optional leading space. When other text follows whitespace, the last whitespace character is split off.
        """
        added_pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))
            or b"(?!)"
        )
        added_spans = [
            match.span()
            for span in zip(offsets, offsets[1:])
            for match in added_pattern.finditer(data, *span)
        ]
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[offsets] = is_hard_boundary[
            np.array(added_spans, np.int64)
        ] = True

        code_points = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
        byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        classes = self.classes[code_points]
        is_forced_start = is_hard_boundary[byte_offsets]
        is_class_change = (classes[1:] != classes[:-1]) & ~is_forced_start[1:]
        is_piece_start = is_forced_start.copy()
        is_piece_start[1:] |= is_class_change & (code_points[:-1] != ord(" "))
        is_piece_start[:-1] |= is_class_change & (classes[:-1] == WHITESPACE)

        is_boundary = is_hard_boundary.copy()
        is_boundary[byte_offsets[is_piece_start]] = True
        for start, end in (match.span() for match in CONTRACTION.finditer(data)):
            if is_boundary[start] and not is_hard_boundary[start + 1 : end].any():
                is_boundary[start + 1], is_boundary[end] = False, True
        for start, end in added_spans:
            is_boundary[start + 1 : end] = False
        return np.flatnonzero(is_boundary)


def _character_classes() -> np.ndarray:
    code_points = np.r_[0:0xD800, 0xE000:0x110000]
    characters = pa.array(
        map(chr, code_points.tolist()), pa.string(), size=len(code_points)
    )
    classes = np.full(0x110000, OTHER, np.uint8)
    classes[
        code_points[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)]
    ] = LETTER
    classes[
        code_points[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)]
    ] = NUMBER
    classes[WHITE_SPACE] = WHITESPACE
    return classes


def _check_supported(config: Mapping) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_supported = (
        model.get("type", "BPE") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_supported:
        raise ValueError(
            "only byte-level BPE without normaliser, prefix space, dropout or word affixes is supported"
        )

"""Vocabulary for the masked language model, and the token classes used as its prediction targets."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa

from trailset.llm.arrays import rebatch_by_size, group_sums
from trailset.llm.words import find_terms

# A text's profile is a random projection of its token frequencies, with one dimension per bit of the low byte of the
# token hashes. A token's context vector is the sum of the profiles of the texts it occurs in.
CONTEXT_COLUMNS = tuple(f"company{bit}" for bit in range(8))
# Profiles are quantised to integers up to this value, so their sums do not depend on summation order.
PROFILE_SCALE = 256


def tally_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return ``(token, uses, *CONTEXT_COLUMNS)`` for each distinct token in the batch's ``text`` column."""
    tokens, counts = map(
        np.concatenate,
        zip(*(find_terms(chunk["text"]) for chunk in rebatch_by_size([batch], "text"))),
    )
    (codes, unique_tokens), low_bytes = pd.factorize(tokens), tokens.astype(np.uint8)
    columns = {"token": unique_tokens, "uses": np.bincount(codes)}
    for bit, name in enumerate(CONTEXT_COLUMNS):
        profiles = (
            PROFILE_SCALE
            * group_sums(low_bytes >> bit & 1, counts, np.int64)
            // np.maximum(counts, 1)
        )
        columns[name] = np.bincount(
            codes, np.repeat(profiles.astype(float), counts)
        ).astype(np.int64)
    return pa.record_batch(columns)


class Vocabulary:
    """Frequency statistics for ``top_tokens``, indexed by rank. All other (rare) tokens share the last rank and class.

    A quarter of the classes are singletons for the most frequent tokens. The rest cluster tokens by context vector.
    The last rank's within-class probability is that of a token occurring ``mean_rare_uses`` times, and must be
    rescaled by a token's actual count. A pseudocount of one is reserved for tokens not seen in the corpus.
    """

    def __init__(
        self, top_tokens: pa.Table, all_uses: int, all_tokens: int, classes: int
    ) -> None:
        self.tokens = pd.Index(top_tokens["token"].to_numpy())
        self.uses = all_uses
        counts = top_tokens["uses"].to_numpy()
        context_vectors = np.column_stack(
            [top_tokens[name].to_numpy() / counts for name in CONTEXT_COLUMNS]
        )
        num_singletons = min(classes // 4, len(counts))
        cluster_ids = num_singletons + _bisect_recursively(
            context_vectors[num_singletons:],
            counts[num_singletons:],
            classes - num_singletons - 1,
        )
        self.classes = np.concatenate(
            [np.arange(num_singletons), cluster_ids, [classes - 1]]
        )

        token_probs = np.append(counts, all_uses - counts.sum() + 1) / (all_uses + 1)
        class_probs = np.bincount(self.classes, token_probs, classes)
        self.class_log_shares = np.log(np.maximum(class_probs, 1e-12))
        self.log_share_of_class = np.log(token_probs / class_probs[self.classes])
        self.log_share_of_class[-1] -= math.log(all_tokens - len(counts) + 1)
        self.mean_rare_uses = (all_uses - counts.sum() + 1) / (
            all_tokens - len(counts) + 1
        )

    def ranks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise the texts and return each token's rank and the token count per text."""
        tokens, counts = find_terms(texts)
        return self.ranks_of(tokens), counts

    def ranks_of(self, tokens: np.ndarray) -> np.ndarray:
        ranks = self.tokens.get_indexer(tokens)
        ranks[ranks < 0] = len(self.tokens)
        return ranks

    def for_network(
        self, ranks: np.ndarray, num_inputs: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's input id and class. Tokens that don't fit in ``num_inputs`` use their class's input id."""
        classes = self.classes[ranks]
        token_ids = ranks + len(self.class_log_shares)
        return 1 + np.where(token_ids < num_inputs - 1, token_ids, classes), classes


def _bisect_recursively(
    points: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Assign points to clusters of roughly equal weight by recursively splitting on the first principal component."""
    if num_clusters == 1 or len(points) <= num_clusters:
        return np.arange(len(points)) % num_clusters
    covariance = np.cov(points.T, aweights=weights)
    order = np.argsort(
        points @ np.linalg.eigh(covariance).eigenvectors[:, -1], kind="stable"
    )
    half = num_clusters // 2
    cum_weights = np.cumsum(weights[order])
    split = np.clip(
        np.searchsorted(cum_weights, cum_weights[-1] * half / num_clusters),
        half,
        len(points) - (num_clusters - half),
    )
    cluster_ids = np.empty(len(points), np.int64)
    for indices, first_id, count in (
        (order[:split], 0, half),
        (order[split:], half, num_clusters - half),
    ):
        cluster_ids[indices] = first_id + _bisect_recursively(
            points[indices], weights[indices], count
        )
    return cluster_ids

"""A small feed-forward network that predicts a masked token's class from its left and right context."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from trailset.llm.arrays import counts_to_offsets, counts_to_group_ids

# Input id used to pad the start and end of each text.
BOUNDARY_TOKEN = 0
SCORING_BATCH = 2048


@dataclass(frozen=True)
class NetworkShape:
    """Layer sizes. ``window`` tokens on each side are embedded, concatenated and classified via one hidden layer."""

    window: int = 2
    inputs: int = 4096
    embedding: int = 8
    hidden: int = 24
    classes: int = 32

    def layers(self) -> list[tuple[int, ...]]:
        context_dim = 2 * self.window * self.embedding
        return [
            (self.inputs, self.embedding),
            (self.hidden, context_dim),
            (self.hidden, 1),
            (self.classes, self.hidden),
            (self.classes, 1),
        ]


class WindowNetwork:
    """A network whose layers are views into one flat ``weights`` vector. Activations have one column per token."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray) -> None:
        self.shape = shape
        self.weights = weights.astype(np.float32)
        flat_layers = np.split(
            self.weights,
            counts_to_offsets([np.prod(layer) for layer in shape.layers()])[1:-1],
        )
        layers = map(np.reshape, flat_layers, shape.layers())
        self.embeddings, self.inner, self.inner_bias, self.outer, self.outer_bias = (
            layers
        )

    @classmethod
    def untrained(
        cls, shape: NetworkShape, class_log_priors: np.ndarray, seed: int
    ) -> WindowNetwork:
        """Return a randomly initialised network whose predictions approximate the class priors."""
        rng = np.random.default_rng(seed)
        network = cls(
            shape, rng.normal(size=sum(np.prod(layer) for layer in shape.layers()))
        )
        network.embeddings *= 0.1
        network.inner /= np.sqrt(network.inner.shape[1])
        network.outer *= 0.1
        network.inner_bias[:], network.outer_bias[:, 0] = 0, class_log_priors
        return network

    def log_probabilities(
        self, input_ids: np.ndarray, labels: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each token's class in the concatenated texts, with that token masked."""
        log_probs = np.empty(len(input_ids))
        for indices, contexts in self._batches(
            input_ids, counts, np.arange(len(input_ids)), SCORING_BATCH
        ):
            _, _, logits = self._forward(contexts)
            label_logits = logits[labels[indices], np.arange(len(indices))]
            log_probs[indices] = label_logits - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        return log_probs

    def learn(
        self,
        input_ids: np.ndarray,
        labels: np.ndarray,
        counts: np.ndarray,
        learning_rate: float,
        batch_size: int,
    ) -> None:
        """Run one epoch of mini-batch gradient descent, masking each token once in shuffled order."""
        order = np.random.default_rng(len(input_ids)).permutation(len(input_ids))
        for indices, contexts in self._batches(input_ids, counts, order, batch_size):
            self.descend(contexts, labels[indices], learning_rate / batch_size)

    def descend(self, contexts: np.ndarray, labels: np.ndarray, step: float) -> None:
        """Take one gradient descent step on the batch's summed loss.

        Embedding gradients are sparse, so the less often an input occurs in the batch, the larger its step size.
        """
        embedded, hidden, output_grad = self._forward(contexts)
        np.exp(output_grad, out=output_grad)
        output_grad *= np.float32(step) / output_grad.sum(axis=0)
        output_grad[labels, np.arange(len(labels))] -= np.float32(step)
        hidden_grad = (self.outer.T @ output_grad) * (np.abs(hidden) < 1)
        input_grad = (self.inner.T @ hidden_grad).reshape(
            contexts.shape[1], self.shape.embedding, -1
        )

        self.outer -= output_grad @ hidden.T
        self.outer_bias -= output_grad.sum(axis=1, keepdims=True)
        self.inner -= hidden_grad @ embedded
        self.inner_bias -= hidden_grad.sum(axis=1, keepdims=True)
        input_ids = contexts.T.ravel()
        step_scale = np.sqrt(
            len(input_ids)
            / np.maximum(np.bincount(input_ids, minlength=self.shape.inputs), 1)
        )
        for axis in range(self.shape.embedding):
            self.embeddings[:, axis] -= step_scale * np.bincount(
                input_ids, input_grad[:, axis].ravel(), self.shape.inputs
            )

    def _forward(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated embeddings, the hard-tanh hidden activations, and the logits minus their maximum."""
        embedded = self.embeddings.take(contexts.ravel(), axis=0).reshape(
            len(contexts), -1
        )
        hidden = self.inner @ embedded.T
        hidden += self.inner_bias
        logits = self.outer @ hidden.clip(-1, 1, out=hidden)
        logits += self.outer_bias
        logits -= logits.max(axis=0)
        return embedded, hidden, logits

    def _batches(
        self,
        input_ids: np.ndarray,
        counts: np.ndarray,
        order: np.ndarray,
        batch_size: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of token indices in ``order`` with their context windows, which exclude the token itself."""
        window = self.shape.window
        positions = np.arange(len(input_ids)) + window * (
            counts_to_group_ids(counts) + 1
        )
        padded = np.full(len(input_ids) + window * (len(counts) + 1), BOUNDARY_TOKEN)
        padded[positions] = input_ids
        context_offsets = np.r_[-window:0, 1 : window + 1]
        for start in range(0, len(order), batch_size):
            indices = order[start : start + batch_size]
            yield indices, padded[positions[indices, None] + context_offsets]

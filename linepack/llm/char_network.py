"""A small character-level CNN that scores a candidate string in context.

Each input window contains the left context, up to 32 candidate characters and the right context.
Longer candidates are fully covered by multiple windows, whose scores are averaged.
Characters are embedded per segment, convolved, max-pooled, and passed through one hidden layer.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

BEFORE, BODY, AFTER = 24, 32, 8
EMBEDDING, KERNEL, FILTERS, HIDDEN = 12, 5, 48, 32
EPOCHS, BATCH, LEARNING_RATE = 4, 128, 0.01

# (left context, candidate string, right context)
Candidate = tuple[str, str, str]

# One id per ASCII character, plus a final id shared by all non-ASCII characters.
_VOCAB_SIZE = 129
_SEGMENT_OFFSETS = np.repeat(np.arange(3) * _VOCAB_SIZE, [BEFORE, BODY, AFTER]).astype(
    np.int16
)


class Network(NamedTuple):
    """Weights and biases of the character-level CNN."""

    embedding: np.ndarray
    kernels: np.ndarray
    kernel_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def scores(self, candidates: Sequence[Candidate]) -> np.ndarray:
        """Return the uncalibrated log-odds that each candidate is a secret."""
        char_ids, candidate_indices = encode_windows(candidates)
        logits = np.zeros(len(char_ids))
        for start in range(0, len(char_ids), BATCH):
            logits[start : start + BATCH] = self.forward(
                char_ids[start : start + BATCH]
            )[-1]
        return np.bincount(candidate_indices, logits) / np.bincount(candidate_indices)

    def forward(self, char_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each layer's output; the first two are indexed by position, then by window."""
        embedded = self.embedding.take(char_ids, axis=0).reshape(len(char_ids), -1)
        patches = sliding_window_view(embedded, KERNEL * EMBEDDING, axis=1)[
            :, ::EMBEDDING
        ]
        patches = patches.transpose(1, 0, 2).reshape(-1, KERNEL * EMBEDDING)
        conv_out = (patches @ self.kernels).reshape(-1, len(char_ids), FILTERS)
        pooled = np.maximum(conv_out.max(axis=0) + self.kernel_bias, 0)
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return (
            patches,
            conv_out,
            pooled,
            hidden,
            hidden @ self.output + self.output_bias,
        )

    def gradient(self, char_ids: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute the gradient of the mean logistic loss."""
        patches, conv_out, pooled, hidden, logits = self.forward(char_ids)
        d_logits = (sigmoid(logits) - labels) / len(labels)
        d_hidden = np.outer(d_logits, self.output) * (hidden > 0)
        d_pooled = d_hidden @ self.hidden.T * (pooled > 0)
        d_conv_out = np.zeros_like(conv_out)
        np.put_along_axis(
            d_conv_out, conv_out.argmax(axis=0)[None], d_pooled[None], axis=0
        )
        d_conv_out = d_conv_out.reshape(-1, FILTERS)
        d_patches = (d_conv_out @ self.kernels.T).reshape(-1, EMBEDDING)
        patch_char_ids = (
            sliding_window_view(char_ids.T, KERNEL, axis=0).ravel().astype(np.intp)
        )
        d_embedding = [
            np.bincount(patch_char_ids, col, len(self.embedding)) for col in d_patches.T
        ]
        return Network(
            np.column_stack(d_embedding),
            patches.T @ d_conv_out,
            d_pooled.sum(axis=0),
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(keepdims=True),
        )


def train(
    candidates: Sequence[Candidate], labels: Sequence[bool], seed: int = 0
) -> Network:
    """Train a network with Adam and learning rate decay. Deterministic for the same inputs."""
    rng = np.random.default_rng(seed)
    char_ids, candidate_indices = encode_windows(candidates)
    targets = np.asarray(labels, np.float32)[candidate_indices]
    network = init_network(rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    order = np.concatenate([rng.permutation(len(char_ids)) for _ in range(EPOCHS)])
    for step, start in enumerate(range(0, len(order), BATCH), 1):
        batch = order[start : start + BATCH]
        lr = (
            LEARNING_RATE
            * (1 - start / len(order))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        grads = network.gradient(char_ids[batch], targets[batch])
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= lr * m / (np.sqrt(v) + 1e-8)
    return network


def init_network(rng: np.random.Generator) -> Network:
    """Initialize random weights, scaled to preserve activation variance across layers."""
    weights = [
        rng.normal(0, 0.2, (3 * _VOCAB_SIZE, EMBEDDING)),
        rng.normal(0, (2 / (KERNEL * EMBEDDING)) ** 0.5, (KERNEL * EMBEDDING, FILTERS)),
        np.zeros(FILTERS),
        rng.normal(0, (2 / FILTERS) ** 0.5, (FILTERS, HIDDEN)),
        np.zeros(HIDDEN),
        rng.normal(0, (1 / HIDDEN) ** 0.5, HIDDEN),
        np.zeros(1),
    ]
    return Network(*(array.astype(np.float32) for array in weights))


def encode_windows(candidates: Sequence[Candidate]) -> tuple[np.ndarray, np.ndarray]:
    """Return the character ids and candidate index of each window."""
    windows, candidate_indices = [], []
    for index, (before, value, after) in enumerate(candidates):
        before = before[-BEFORE:].rjust(BEFORE, "\0")
        after = after[:AFTER].ljust(AFTER, "\0")
        last_start = max(len(value) - BODY, 0)
        for start in (*range(0, last_start, BODY), last_start):
            windows.append(
                before + value[start : start + BODY].ljust(BODY, "\0") + after
            )
            candidate_indices.append(index)
    code_points = np.frombuffer("".join(windows).encode("utf-32-le"), "<u4").reshape(
        -1, len(_SEGMENT_OFFSETS)
    )
    return np.minimum(code_points, _VOCAB_SIZE - 1).astype(
        np.int16
    ) + _SEGMENT_OFFSETS, np.array(candidate_indices, np.intp)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)

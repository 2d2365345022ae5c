"""A convolutional network over hashed word embeddings (Kim, 2014), in NumPy.

A word and its stem are each hashed into one of ``BUCKETS`` buckets, and the word's embedding is the
sum of the two, so inflected forms share parameters. Only buckets seen during training are stored,
in ascending order from row 1. Row 0 is always zero and is used for out-of-vocabulary buckets and
padding.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash

from staffgauge.llm.batches import ALPHANUMERIC_CLASSES, split_words
from staffgauge.llm.learning import Weights, sigmoid

BUCKETS = 1 << 31
BUCKETS_PER_WORD = 2

_STEM_BYTES = 6

# Number of positions convolved at once, which bounds memory usage on very long texts.
_BLOCK = 1 << 13


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary's hash buckets, each word's vocabulary index, and the text offsets."""
    words = split_words(texts, ALPHANUMERIC_CLASSES, lower=True)
    vocabulary, codes = words.distinct()
    stems = [word[:_STEM_BYTES] + b"-" for word in vocabulary]
    hashes = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, x), np.uint64)
        for x in (vocabulary, stems)
    ]
    return (np.column_stack(hashes) % BUCKETS).astype(np.int32), codes, words.bounds


def embedding_rows(known_buckets: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Look up each bucket's embedding row, or 0 if it is not in ``known_buckets``."""
    indices = np.searchsorted(known_buckets, buckets).astype(np.int32)
    is_known = (
        known_buckets.take(indices, mode="clip") == buckets
        if len(known_buckets)
        else False
    )
    return np.where(is_known, indices + 1, 0)


def initial_weights(
    word_scores: np.ndarray,
    dimensions: int,
    widths: Sequence[int],
    n_filters: int,
    seed: int,
) -> Weights:
    """Initialize weights randomly, setting embedding dimension 0 to each word's score for label 1.

    Max pooling only propagates gradients to the words it selects. One filter of each width is
    initialized to read that dimension, so predictive words are selected even in long texts.
    """
    rng = np.random.default_rng(seed)
    max_width = max(widths)
    embeddings = rng.normal(0, 0.01, (len(word_scores) + 1, dimensions))
    embeddings[0], embeddings[1:, 0] = 0, word_scores
    mask = (
        np.arange(max_width * dimensions)
        < dimensions * np.repeat(widths, n_filters)[:, None]
    )
    kernels = rng.normal(0, 0.1, mask.shape)
    output = rng.normal(0, 0.1, len(mask))
    kernels[::n_filters, ::dimensions], output[::n_filters] = 1, 6 / len(widths)
    weights = {
        "embeddings": embeddings,
        "mask": mask,
        "kernels": kernels * mask,
        "kernel_bias": np.zeros(len(mask)),
        "output": output,
        "output_bias": np.full(1, -4),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def logits(weights: Weights, texts: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the log-odds of each text, given as the embedding row indices of its words."""
    pooled, _ = _max_pool_windows(weights, texts)
    hidden = np.maximum(pooled.astype(np.float64) + weights["kernel_bias"], 0)
    return hidden @ weights["output"] + weights["output_bias"]


def gradients(
    weights: Weights,
    texts: Sequence[np.ndarray],
    targets: np.ndarray,
    shares: np.ndarray,
) -> tuple[Weights, np.ndarray, np.ndarray]:
    """Compute gradients of the cross-entropy loss, using ``shares`` as sample weights.

    The embedding gradient is sparse and is returned as row indices (which may repeat) and values.
    """
    pooled, windows = _max_pool_windows(weights, texts)
    hidden = np.maximum(pooled + weights["kernel_bias"], 0)
    logit_grads = (
        sigmoid(hidden @ weights["output"] + weights["output_bias"]) - targets
    ) * shares
    pooled_grads = np.outer(logit_grads, weights["output"]) * (hidden > 0)
    inputs = weights["embeddings"][windows].sum(axis=3).reshape(*pooled_grads.shape, -1)
    dense_grads = {
        "kernels": np.einsum("tf,tfi->fi", pooled_grads, inputs) * weights["mask"],
        "kernel_bias": pooled_grads.sum(axis=0),
        "output": logit_grads @ hidden,
        "output_bias": logit_grads.sum(keepdims=True),
    }
    input_grads = (pooled_grads[..., None] * weights["kernels"]).reshape(
        *windows.shape[:3], -1
    )
    nonzero = np.nonzero(windows)
    return dense_grads, windows[nonzero], input_grads[nonzero[:3]].astype(pooled.dtype)


def _max_pool_windows(
    weights: Weights, texts: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum activation per text and filter, and its window's embedding row indices."""
    embeddings = weights["embeddings"]
    kernels = weights["kernels"]
    max_width = kernels.shape[1] // embeddings.shape[1]
    filter_ids = np.arange(len(kernels))
    offsets = np.arange(max_width)
    padding = np.zeros((max_width, BUCKETS_PER_WORD), np.int32)
    pooled = np.full((len(texts), len(kernels)), -np.inf, kernels.dtype)
    windows = np.zeros((*pooled.shape, *padding.shape), np.int32)
    for i, text in enumerate(texts):
        padded = np.concatenate([padding, text, padding])
        for start in range(0, len(text) + max_width, _BLOCK):
            rows = padded[start : start + _BLOCK + max_width]
            vectors = sum(embeddings.take(column, axis=0) for column in rows.T)
            positions = np.arange(len(rows) - max_width)[:, None] + offsets
            activations = (
                kernels @ vectors.take(positions, axis=0).reshape(len(positions), -1).T
            )
            max_indices = activations.argmax(axis=1)
            is_new_max = activations[filter_ids, max_indices] > pooled[i]
            pooled[i, is_new_max] = activations[is_new_max, max_indices[is_new_max]]
            windows[i, is_new_max] = rows[positions[max_indices[is_new_max]]]
    return pooled, windows

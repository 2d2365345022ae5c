"""Build and pool word vectors using random indexing (Kanerva et al., 2000; Sahlgren, 2005).

Each word has a sparse random *index vector* derived from its hash. Its word vector is the sum of
its neighbours' index vectors over the whole corpus. Words are hashed into a fixed number of buckets
to bound the table size. Tokenization preserves case and treats punctuation runs as words, since
both help distinguish prose from low-quality text.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from staffgauge.llm.batches import (
    DIGITS,
    LETTERS,
    NON_ASCII,
    WHITE_SPACE,
    byte_classes,
    chunks,
    mix64,
    split_words,
)

# The nonzero entries of an index vector.
_SIGNS = (1, -1, 1, -1)

# Number of text-level summary statistics at the end of a pooled feature vector.
NUM_SUMMARY_FEATURES = 4

# Each task shuffles a full table of sums, so coalesce input splits when there are enough of them.
_SPLITS_PER_TASK = 8

# Normalize the sums in batches to avoid copying the whole table.
_BATCH_ROWS = 1024

_WORD_PUNCTUATION_CLASSES = byte_classes(
    WHITE_SPACE, DIGITS + LETTERS + NON_ASCII, others=2
)


def context_sums(documents: DataFrame, num_buckets: int, dimensions: int) -> np.ndarray:
    """Sum the index vectors of the preceding and following words for each word hash bucket.

    Each task pre-aggregates its texts before the shuffle. The sums are integers, so they don't
    depend on partitioning. Most are small, so they are compressed before collection to the driver.
    """
    axis_columns = [f"axis_{axis}" for axis in range(dimensions)]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_buckets, dimensions), np.int64)
        for batch in batches:
            for (texts,) in chunks(batch["text"]):
                _add_contexts(sums, texts)
        nonzero_buckets = np.flatnonzero(sums.any(axis=1))
        for buckets in np.array_split(nonzero_buckets, 8):
            yield pa.record_batch(
                [buckets, *sums[buckets].T.copy()], ["row", *axis_columns]
            )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = np.column_stack(batch.columns).astype("<i8", copy=False)
            yield pa.record_batch({"block": [zstandard.compress(block.tobytes())]})

    schema = ", ".join(f"{column} BIGINT" for column in ["row", *axis_columns])
    texts = documents.select("text")
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, texts.rdd.getNumPartitions() // _SPLITS_PER_TASK)
    partial_sums = texts.coalesce(num_partitions).mapInArrow(
        aggregate_partition, schema
    )
    totals = (
        partial_sums.groupBy("row")
        .sum(*axis_columns)
        .mapInArrow(compress, "block BINARY")
    )
    sums = np.zeros((num_buckets, dimensions), np.int64)
    for (compressed,) in totals.collect():
        block = np.frombuffer(zstandard.decompress(compressed), "<i8").reshape(
            -1, 1 + dimensions
        )
        sums[block[:, 0]] = block[:, 1:]
    return sums


def _add_contexts(sums: np.ndarray, texts: pa.Array) -> None:
    num_buckets, dimensions = sums.shape
    words = split_words(texts, _WORD_PUNCTUATION_CLASSES)
    hashes, codes = words.hashed()
    has_previous = np.ones(len(codes) + 1, bool)
    has_previous[words.bounds] = False
    right_indices = np.flatnonzero(has_previous)
    left = codes[right_indices - 1].astype(np.int64)
    right = codes[right_indices].astype(np.int64)
    row_offsets = (hashes % num_buckets).astype(np.int64) * dimensions
    centre_offsets = row_offsets[np.concatenate([left, right])]
    neighbours = np.concatenate([right, left])
    for seed, sign in enumerate(_SIGNS, 1):
        axes = (mix64(hashes + seed) % dimensions).astype(np.int64)
        np.add.at(sums.ravel(), centre_offsets + axes[neighbours], sign)


def word_vectors(sums: np.ndarray) -> np.ndarray:
    """Convert context sums to unit vectors. A signed square root downweights frequent neighbours."""
    vectors = np.empty(sums.shape, np.float32)
    for start in range(0, len(sums), _BATCH_ROWS):
        batch = sums[start : start + _BATCH_ROWS]
        damped = np.copysign(
            np.sqrt(np.abs(batch), dtype=np.float32), batch, dtype=np.float32
        )
        norms = np.maximum(np.linalg.norm(damped, axis=1, keepdims=True), 1)
        vectors[start : start + _BATCH_ROWS] = damped / norms
    return vectors


def pooled_width(vectors: np.ndarray) -> int:
    """Return the number of features produced by :func:`pool_word_vectors`."""
    return 2 * vectors.shape[1] + NUM_SUMMARY_FEATURES


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return each text's word vector mean and standard deviation, followed by summary features.

    The summary features are the log word count, the fraction of distinct vectors, the norm of the
    mean, and the fraction of consecutive repeats. Texts with no words get all zeros.
    """
    words = split_words(texts, _WORD_PUNCTUATION_CLASSES)
    hashes, codes = words.hashed()
    buckets = (hashes % len(vectors)).astype(np.int32)[codes]
    pooled = np.zeros((len(texts), pooled_width(vectors)), np.float32)
    for features, (start, end) in zip(pooled, pairwise(words.bounds.tolist())):
        if num_words := end - start:
            unique_buckets, counts = np.unique(buckets[start:end], return_counts=True)
            weights = (counts / num_words).astype(np.float32)
            text_vectors = vectors[unique_buckets]
            mean = weights @ text_vectors
            std = np.sqrt(
                np.maximum(weights @ (text_vectors * text_vectors) - mean * mean, 0)
            )
            repeats = num_words - 1 - np.count_nonzero(np.diff(buckets[start:end]))
            stats = (
                np.log1p(num_words),
                len(unique_buckets) / num_words,
                np.sqrt(mean @ mean),
                repeats / num_words,
            )
            features[:] = np.concatenate([mean, std, stats])
    return pooled

"""Shared classifier utilities: bounded training samples, an optimizer and model persistence."""

import base64
import io

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from staffgauge.functions.expressions import aliased_columns
from staffgauge.storage import read_document, write_document

Weights = dict[str, np.ndarray]


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``. Only 0 and 1 are valid, and conflicts resolve to 1."""
    valid_df = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    return valid_df.groupBy("doc_id").agg(*aliased_columns(label="int(max(label))"))


def with_sampling_key(df: DataFrame, seed: int) -> DataFrame:
    """Add the sampling key ``draw``, a seeded hash that identifies each ``doc_id`` in a sample."""
    return df.withColumn("draw", expr(f"xxhash64({seed}L, doc_id)"))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents, returning ``text``, ``label`` and the key ``draw``.

    The sample and its keys depend only on the seed and the ids, not on partitioning.
    """
    matched_labels_df = clean_labels(labels).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    keyed_df = with_sampling_key(matched_labels_df, seed)
    sampled_labels_df = broadcast(keyed_df.orderBy("draw", "doc_id").limit(max_rows))
    sample_df = documents.select("doc_id", "text").join(sampled_labels_df, "doc_id")
    return sample_df.groupBy("draw", "label").agg(
        *aliased_columns(text="coalesce(max(text), '')")
    )


def split_for_validation(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return stratified training and validation indices, holding out every fifth row per class.

    If either class has too few rows, all rows are used for both training and validation.
    """
    val_indices = np.concatenate(
        [np.flatnonzero(labels == label)[4::5] for label in (0, 1)]
    )
    indices = np.arange(len(labels))
    return (
        (np.delete(indices, val_indices), val_indices)
        if len(set(labels[val_indices])) == 2
        else (indices, indices)
    )


def save_classifier(spark: SparkSession, path: str, model: Weights) -> None:
    """Save a fitted model to a single file so that other corpora can be scored without labels."""
    archive = io.BytesIO()
    np.savez_compressed(archive, **model)
    write_document(spark, path, {"npz": base64.b64encode(archive.getvalue()).decode()})


def load_classifier(spark: SparkSession, path: str) -> Weights:
    """Load a model saved by :func:`save_classifier`."""
    payload = read_document(spark, path)
    if payload is None:
        raise FileNotFoundError(f"No classifier is saved at {path}")
    return dict(np.load(io.BytesIO(base64.b64decode(payload["npz"]))))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def log_loss(
    logits: np.ndarray, targets: np.ndarray, weights: np.ndarray | None = None
) -> float:
    """Return the mean binary cross-entropy."""
    return float(
        np.average(np.logaddexp(0, logits) - targets * logits, weights=weights)
    )


class Adam:
    """Adam optimizer with decoupled weight decay (AdamW). Updates the weights in place."""

    def __init__(
        self, weights: Weights, learning_rate: float, weight_decay: float = 0.0
    ):
        self._weights = weights
        self._rate = learning_rate
        self._decay = weight_decay
        self._steps = 0
        self._moments: dict[str, tuple] = {}

    def step(self, gradients: Weights) -> None:
        """Apply one optimization step to the weights that have a gradient."""
        self._steps += 1
        for name, gradient in gradients.items():
            exp_avg, exp_avg_sq = self._moments.get(name, (0, 0))
            exp_avg = 0.9 * exp_avg + 0.1 * gradient
            exp_avg_sq = 0.999 * exp_avg_sq + 0.001 * gradient**2
            self._moments[name] = exp_avg, exp_avg_sq
            denominator = np.sqrt(exp_avg_sq / (1 - 0.999**self._steps)) + 1e-8
            update = exp_avg / (1 - 0.9**self._steps) / denominator
            self._weights[name] -= self._rate * (
                update + self._decay * self._weights[name]
            )

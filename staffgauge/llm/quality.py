"""Quality classifier: a temperature-scaled two-layer network on pooled random-indexing vectors."""

from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from staffgauge.llm import random_indexing
from staffgauge.llm.batches import list_array_to_matrix, matrix_to_list_array, text_udf
from staffgauge.llm.frames import temp_column_name
from staffgauge.llm.learning import (
    Adam,
    Weights,
    labelled_sample,
    log_loss,
    sigmoid,
    split_for_validation,
)

_STEPS_PER_EVAL = 50


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Model size and training hyperparameters.

    Word vectors are built from all documents. The network trains on at most ``max_rows`` labelled
    documents and stops early after ``patience`` evaluations without a lower validation loss.
    """

    max_rows: int = 30_000
    word_rows: int = 1 << 16
    dimensions: int = 64
    hidden_units: int = 32
    batch_size: int = 128
    learning_rate: float = 0.003
    weight_decay: float = 0.1
    max_steps: int = 6000
    patience: int = 20
    seed: int = 0


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    training: QualityTrainingConfig = QualityTrainingConfig(),
) -> Weights:
    """Train a binary text classifier on the ``label`` column of ``labels``, keyed by ``doc_id``.

    Returns the model as a dict of arrays. If only one class is present, the model always predicts
    that class. If there are no labels, it scores every text as 1.
    """
    shape = training.word_rows, training.dimensions
    vectors = random_indexing.word_vectors(
        random_indexing.context_sums(documents, *shape)
    )
    broadcast_vectors = documents.sparkSession.sparkContext.broadcast(vectors)

    def extract_features(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            random_indexing.pool_word_vectors(texts, broadcast_vectors.value)
        )

    sample = labelled_sample(documents, labels, training.max_rows, training.seed)
    pooled = sample.withColumn(
        "features", text_udf(extract_features, "ARRAY<FLOAT>")("text")
    ).drop("text")
    rows = pooled.toArrow().sort_by("draw")
    broadcast_vectors.destroy()
    targets = rows["label"].to_numpy()
    if len(set(targets)) < 2:
        return {"constant": np.array(float(targets.all()))}
    features = list_array_to_matrix(
        rows["features"], random_indexing.pooled_width(vectors)
    )
    return {"vectors": vectors, **fit_network(features, targets, training)}


def score_quality(documents: DataFrame, model: Weights) -> DataFrame:
    """Add ``score``, the calibrated probability of label 1, based only on the full text.

    Null text is scored as an empty string, and duplicate rows get the same score. All rows and
    columns are preserved, except that an existing ``score`` is replaced. Empty input stays empty.
    """
    return documents.withColumn("score", _score(documents.sparkSession, model))


def filter_by_quality_score(
    documents: DataFrame, model: Weights, min_score: float
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    score_column = temp_column_name()
    scored = documents.withColumn(score_column, _score(documents.sparkSession, model))
    return scored.filter(scored[score_column] >= min_score).drop(score_column)


def _score(spark: SparkSession, model: Weights) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)

    def predict_quality(texts: pa.Array) -> pa.Array:
        model = broadcast_model.value
        if "constant" in model:
            return pa.array(np.full(len(texts), model["constant"]))
        inputs = _standardize(
            model, random_indexing.pool_word_vectors(texts, model["vectors"])
        )
        return pa.array(
            sigmoid(forward(model, inputs)[1] / model["temperature"]).round(9)
        )

    return text_udf(predict_quality, "DOUBLE")("text")


def _standardize(model: Weights, features: np.ndarray) -> np.ndarray:
    return np.clip((features - model["centre"]) / model["scale"], -5, 5)


def forward(weights: Weights, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hidden activations and the logits before temperature scaling."""
    hidden = np.maximum(inputs @ weights["first"] + weights["first_bias"], 0)
    return hidden, hidden @ weights["second"] + weights["second_bias"]


def gradients(weights: Weights, inputs: np.ndarray, targets: np.ndarray) -> Weights:
    """Compute the gradients of the mean cross-entropy loss."""
    hidden, logits = forward(weights, inputs)
    logit_grads = (sigmoid(logits) - targets) / len(targets)
    hidden_grads = np.outer(logit_grads, weights["second"]) * (hidden > 0)
    return {
        "first": inputs.T @ hidden_grads,
        "first_bias": hidden_grads.sum(axis=0),
        "second": logit_grads @ hidden,
        "second_bias": logit_grads.sum(keepdims=True),
    }


def fit_network(
    features: np.ndarray, targets: np.ndarray, training: QualityTrainingConfig
) -> Weights:
    """Return the feature scaling, the weights with the lowest validation loss, and their temperature."""
    rng = np.random.default_rng(training.seed)
    units = training.hidden_units
    train_idx, val_idx = split_for_validation(targets)
    scale = features[train_idx].std(axis=0) + 1e-4
    # Downweight the embedding features so that their total weight is close to the summary features'.
    scale[: -random_indexing.NUM_SUMMARY_FEATURES] *= np.sqrt(
        len(scale) / random_indexing.NUM_SUMMARY_FEATURES
    )
    scaling = {"centre": features[train_idx].mean(axis=0), "scale": scale}
    inputs = _standardize(scaling, features)
    weights = {
        "first": rng.normal(
            0, 0.3 / np.sqrt(inputs.shape[1]), (inputs.shape[1], units)
        ),
        "first_bias": np.zeros(units),
        "second": rng.normal(0, 1 / np.sqrt(units), units),
        "second_bias": np.zeros(1),
    }
    optimizer = Adam(weights, training.learning_rate, training.weight_decay)
    best_weights = weights
    best_loss = np.inf
    best_round = 0
    for eval_round in range(training.max_steps // _STEPS_PER_EVAL):
        for batch in rng.choice(train_idx, (_STEPS_PER_EVAL, training.batch_size)):
            optimizer.step(gradients(weights, inputs[batch], targets[batch]))
        loss = log_loss(forward(weights, inputs[val_idx])[1], targets[val_idx])
        if loss < best_loss:
            best_weights = deepcopy(weights)
            best_loss = loss
            best_round = eval_round
        elif eval_round - best_round >= training.patience:
            break
    temperature = fit_temperature(
        forward(best_weights, inputs[val_idx])[1], targets[val_idx]
    )
    return {**scaling, **best_weights, "temperature": np.array(temperature)}


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Find the temperature (logit divisor) that minimizes log loss (Guo et al., 2017).

    Targets are smoothed as in Platt scaling to avoid overconfidence on small, separable samples.
    """
    positives = targets.sum()
    smoothed = np.where(
        targets == 1,
        (positives + 1) / (positives + 2),
        1 / (len(targets) - positives + 2),
    )
    return min(
        np.geomspace(0.1, 20, 400),
        key=lambda temperature: log_loss(logits / temperature, smoothed),
    )

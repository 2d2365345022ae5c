"""A toxicity classifier: a convolutional network over full texts, with per-language thresholds."""

import math
from collections.abc import Sequence
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, size

from staffgauge.functions.expressions import aliased_columns, with_columns
from staffgauge.llm import convolution
from staffgauge.llm.batches import flatten_list_array, to_list_array, mix64, text_udf
from staffgauge.llm.frames import temp_column_name, prepare_for_join
from staffgauge.llm.learning import (
    Adam,
    Weights,
    clean_labels,
    labelled_sample,
    log_loss,
    sigmoid,
    split_for_validation,
    with_sampling_key,
)
from staffgauge.storage import materialize

# Prior probability that a word is predictive of the label.
_INFORMATIVE_WORD_PRIOR = 1e-3
_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicityTrainSettings:
    """Network size and training hyperparameters.

    Training uses at most ``max_rows`` untruncated labelled texts with at most ``max_words`` words
    in total, and stops early after ``patience`` epochs without improvement in validation loss.
    """

    max_rows: int = 20_000
    max_words: int = 10_000_000
    dimensions: int = 8
    widths: Sequence[int] = (1, 2, 3)
    filters_per_width: int = 8
    batch_size: int = 32
    learning_rate: float = 0.003
    embedding_rate: float = 0.1
    max_epochs: int = 12
    patience: int = 2
    seed: int = 0


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    training: ToxicityTrainSettings = ToxicityTrainSettings(),
) -> Weights:
    """Train a binary text classifier on the ``label`` column of ``labels``, keyed by ``doc_id``.

    The model is a dict of arrays. If there is only one class, it always predicts that class; with
    no labels, it always predicts 0.
    """
    texts, targets, sampling_keys = _training_texts(documents, labels, training)
    if len(set(targets)) < 2:
        return {"constant": np.array(float(targets.any()))}
    train_metadata = {
        "draws": sampling_keys[split_for_validation(targets)[0]],
        "seed": np.array(training.seed),
    }
    return {**_fit_network(texts, targets, training), **train_metadata}


def select_out_of_sample_labels(labels: DataFrame, model: Weights) -> DataFrame:
    """Return the labels of validation rows and rows that were not sampled.

    The network is overconfident on its training rows, so those must not be used to tune thresholds.
    """
    if "constant" in model:
        return labels
    train_keys = broadcast(
        labels.sparkSession.createDataFrame(pa.table({"draw": model["draws"]}))
    )
    keyed_labels = with_sampling_key(
        labels.select("doc_id", "label"), int(model["seed"])
    )
    return keyed_labels.join(train_keys, "draw", "left_anti").drop("draw")


def score_toxicity(documents: DataFrame, model: Weights) -> DataFrame:
    """Add ``score``, the predicted probability of label 1, based only on the full text.

    Null text is treated as empty, and duplicate rows get the same score. All rows and columns are
    preserved, except that an existing ``score`` is replaced. Empty input gives empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict_toxicity(texts: pa.Array) -> pa.Array:
        model = broadcast_model.value
        if "constant" in model:
            return pa.array(np.full(len(texts), model["constant"]))
        buckets, codes, offsets = convolution.word_buckets(texts)
        embedding_ids = convolution.embedding_rows(model["buckets"], buckets).take(
            codes, axis=0
        )
        return pa.array(
            sigmoid(
                convolution.logits(model, np.split(embedding_ids, offsets[1:-1]))
            ).round(9)
        )

    return documents.withColumn("score", text_udf(predict_toxicity, "DOUBLE")("text"))


def tune_language_thresholds(
    scored: DataFrame, labels: DataFrame, default: float, min_each: int = 10
) -> DataFrame:
    """Return the ``threshold`` per ``lang``, in steps of 0.01, that maximizes F1 on labelled rows.

    Ties go to the threshold closest to ``default``. Languages with fewer than ``min_each`` rows in
    either class are omitted. A null language forms its own group, and empty input gives no rows.
    Use :func:`select_out_of_sample_labels` if the scored documents include the training data.
    """
    bin_expr = (
        f"least(floor(score * {_THRESHOLD_STEPS}), {_THRESHOLD_STEPS - 1}) AS step"
    )
    labelled = scored.selectExpr("doc_id", "lang", bin_expr).join(
        clean_labels(labels), "doc_id"
    )
    counts = labelled.groupBy("lang", "step").agg(
        *aliased_columns(toxic="sum(label)", texts="count(*)")
    )
    histograms = counts.groupBy("lang").agg(
        *aliased_columns(bins="collect_list(struct(step, toxic, texts))"),
        *aliased_columns(ones="sum(toxic)", size="sum(texts)"),
    )

    def sum_above_cutoff(count_field: str) -> str:
        return f"aggregate(bins, 0L, (total, bin) -> total + if(bin.step >= cut, bin.{count_field}, 0))"

    threshold = f"cut / {_THRESHOLD_STEPS}"
    sort_keys = f"2 * {sum_above_cutoff('toxic')} / (ones + {sum_above_cutoff('texts')}), -abs({threshold} - {default}D)"
    candidates = f"transform(sequence(1, {_THRESHOLD_STEPS - 1}), cut -> array({sort_keys}, {threshold}))"
    eligible = histograms.filter(f"least(ones, size - ones) >= greatest({min_each}, 1)")
    return eligible.selectExpr("lang", f"array_max({candidates})[2] AS threshold")


def flag_by_language(
    scored: DataFrame, thresholds: DataFrame, default: float
) -> DataFrame:
    """Add ``threshold`` by ``lang``, or ``default``, and set ``flagged`` if the score reaches it.

    All rows and columns are preserved, except that existing columns with these names are replaced.
    """
    lang_col = temp_column_name()
    threshold_col = temp_column_name()
    lookup = prepare_for_join(
        thresholds.select("lang", "threshold").toDF(lang_col, threshold_col)
    )
    joined = scored.join(lookup, expr(f"lang <=> {lang_col}"), "left")
    threshold = f"coalesce({threshold_col}, {default}D)"
    flagged = with_columns(joined, threshold=threshold, flagged=f"score >= {threshold}")
    return flagged.drop(lang_col, threshold_col)


def _training_texts(
    documents: DataFrame, labels: DataFrame, training: ToxicityTrainSettings
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Collect a sample's hashed texts, labels and sampling keys, applying the size limit first."""
    buckets_per_word = convolution.BUCKETS_PER_WORD
    max_buckets = training.max_words * buckets_per_word

    def hash_words(texts: pa.Array) -> pa.Array:
        buckets, codes, offsets = convolution.word_buckets(texts)
        return to_list_array(
            buckets.take(codes, axis=0).ravel(), offsets * buckets_per_word
        )

    sample = labelled_sample(documents, labels, training.max_rows, training.seed)
    words = text_udf(hash_words, "ARRAY<INT>")("text").alias("words")
    hashed = materialize(sample.select("draw", "label", words))
    hashed = hashed.filter(f"size(words) <= {max_buckets}")
    sampling_keys, sizes = (
        hashed.select("draw", size("words")).toArrow().sort_by("draw").columns
    )
    row_limit = np.searchsorted(
        np.cumsum(sizes, dtype=np.int64), max_buckets, side="right"
    )
    if row_limit < len(sampling_keys):
        hashed = hashed.filter(col("draw") < sampling_keys[row_limit].as_py())
    table = hashed.toArrow()
    texts = []
    for chunk in filter(len, table["words"].chunks):
        buckets, offsets = flatten_list_array(chunk)
        texts += np.split(
            buckets.reshape(-1, buckets_per_word), offsets[1:-1] // buckets_per_word
        )
    order = np.argsort(table["draw"].to_numpy())
    targets, sampling_keys = (
        table[column].to_numpy()[order] for column in ("label", "draw")
    )
    return [texts[row] for row in order], targets, sampling_keys


def _fit_network(
    texts: list[np.ndarray], targets: np.ndarray, training: ToxicityTrainSettings
) -> Weights:
    train_idx, val_idx = split_for_validation(targets)
    sample_weights = _compute_duplicate_weights(texts)
    vocabulary, word_lift = _compute_word_lift(
        [texts[i] for i in train_idx], targets[train_idx], sample_weights[train_idx]
    )
    texts = [convolution.embedding_rows(vocabulary, text) for text in texts]
    weights = convolution.initial_weights(
        word_lift,
        training.dimensions,
        training.widths,
        training.filters_per_width,
        training.seed,
    )
    optimizer = Adam(weights, training.learning_rate)
    rng = np.random.default_rng(training.seed)
    best_weights = weights
    best_loss = np.inf
    best_epoch = 0
    for epoch in range(training.max_epochs):
        order = rng.permutation(train_idx)
        for batch in np.split(
            order, range(training.batch_size, len(order), training.batch_size)
        ):
            batch_texts = [texts[row] for row in batch]
            loss_weights = sample_weights[batch] / training.batch_size
            dense_grads, embedding_ids, embedding_grads = convolution.gradients(
                weights, batch_texts, targets[batch], loss_weights
            )
            optimizer.step(dense_grads)
            # Plain SGD updates scale with how often a word contributes, so rare words don't overfit.
            np.subtract.at(
                weights["embeddings"],
                embedding_ids,
                training.embedding_rate * embedding_grads,
            )
        logits = convolution.logits(weights, [texts[row] for row in val_idx])
        loss = log_loss(logits, targets[val_idx], sample_weights[val_idx])
        if loss < best_loss:
            best_weights = deepcopy(weights)
            best_loss = loss
            best_epoch = epoch
        elif epoch - best_epoch >= training.patience:
            break
    return {"buckets": vocabulary, **best_weights}


def _compute_duplicate_weights(texts: list[np.ndarray]) -> np.ndarray:
    """Return sample weights that sum to 1 within each group of near-duplicate texts.

    Texts are grouped by word-trigram MinHash. Unweighted, all their words would look predictive.
    """

    def compute_minhash(text: np.ndarray) -> int:
        words = np.resize(text, len(text) + 2).astype(np.uint64)
        return mix64(mix64(words[:-2] << 32 | words[1:-1]) + words[2:]).min(
            initial=2**64 - 1
        )

    hashes = np.fromiter(map(compute_minhash, texts), np.uint64)
    _, groups, sizes = np.unique(hashes, return_inverse=True, return_counts=True)
    return 1 / sizes[groups]


def _compute_word_lift(
    texts: list[np.ndarray], targets: np.ndarray, shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets found in multiple texts and their lift over the base positive rate.

    The lift is shrunk by the posterior probability that the word's rate differs from the base rate.
    """
    unique_words = [np.unique_counts(text).values for text in texts]
    buckets, doc_freq = np.unique_counts(np.concatenate(unique_words))
    vocabulary = buckets[doc_freq > 1]
    counts = np.zeros((2, len(vocabulary) + 1))
    for words, target, sample_weight in zip(unique_words, targets, shares):
        counts[target, convolution.embedding_rows(vocabulary, words)] += sample_weight
    clean, toxic = counts[:, 1:]
    base_rate = np.average(targets, weights=shares)
    log_gamma = np.vectorize(math.lgamma, [float])
    word_log_likelihood = (
        log_gamma(toxic + 1) + log_gamma(clean + 1) - log_gamma(toxic + clean + 2)
    )
    base_log_likelihood = toxic * np.log(base_rate) + clean * np.log(1 - base_rate)
    posterior = sigmoid(
        word_log_likelihood - base_log_likelihood + np.log(_INFORMATIVE_WORD_PRIOR)
    )
    return vocabulary, posterior * np.maximum(
        (toxic + 1) / (toxic + clean + 2) - base_rate, 0
    )

"""Tests for the quality and toxicity classifiers: gradients, calibration and held-out accuracy."""

import re
import tracemalloc
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from staffgauge.llm import convolution, jobs, quality, random_indexing, toxicity
from staffgauge.llm.batches import mix64
from staffgauge.llm.learning import load_classifier, log_loss, save_classifier, sigmoid
from tests.llm.corpus import index_by_id, make_text_chunk, documents, generate_words
from tests.support import assert_same_rows, frame, read_sample_table, tuples

LABEL_SCHEMA = "doc_id BIGINT, label INT"
CLASSIFIERS = {
    "quality": (quality.fit_quality_model, quality.score_quality, jobs.quality_scores),
    "toxic": (
        toxicity.fit_toxicity_model,
        toxicity.score_toxicity,
        jobs.toxicity_scores,
    ),
}


def assert_gradients(weights, gradients, loss_fn):
    for name, gradient in gradients.items():
        direction = np.random.default_rng(0).normal(size=gradient.shape) * (
            gradient != 0
        )
        loss_plus, loss_minus = (
            loss_fn({**weights, name: weights[name] + eps * direction})
            for eps in (1e-6, -1e-6)
        )
        assert (loss_plus - loss_minus) / 2e-6 == pytest.approx(
            np.sum(gradient * direction), rel=1e-4
        ), name


def test_two_layer_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {"first": (5, 4), "first_bias": 4, "second": 4, "second_bias": 1}
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    inputs = rng.normal(size=(20, 5))
    targets = rng.integers(0, 2, 20)
    grads = quality.gradients(weights, inputs, targets)
    assert_gradients(
        weights, grads, lambda w: log_loss(quality.forward(w, inputs)[1], targets)
    )


def test_convolutional_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = convolution.initial_weights(
        rng.random(30) / 3, 4, (1, 2, 3), 3, seed=0
    )
    weights = {name: values.astype(float) for name, values in initial_weights.items()}
    weights["kernel_bias"] += 0.1
    texts = [rng.integers(0, 31, (size, 2)) for size in (0, 1, 9, 40)]
    targets = np.array([0, 1, 1, 0])
    grads, rows, values = convolution.gradients(
        weights, texts, targets, np.full(4, 0.25)
    )
    grads["embeddings"] = np.zeros_like(weights["embeddings"])
    np.add.at(grads["embeddings"], rows, values)
    assert_gradients(
        weights, grads, lambda w: log_loss(convolution.logits(w, texts), targets)
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(20_000) < sigmoid(logits)).astype(int)
    assert quality.fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.06)


def test_similar_contexts_produce_similar_vectors_regardless_of_partitioning(spark):
    df = documents(
        spark, ["the cat sleeps", "the dog sleeps", "ten red pens", None] * 9
    )
    sums = random_indexing.context_sums(df.repartition(5), 1024, 64)
    assert (sums == random_indexing.context_sums(df.coalesce(1), 1024, 64)).all()
    pooled = random_indexing.pool_word_vectors(
        make_text_chunk(["cat", "dog", "red"]), random_indexing.word_vectors(sums)
    )
    cat, dog, red = pooled[:, :64]
    assert cat @ dog == pytest.approx(1) and abs(cat @ red) < 0.5


@pytest.mark.parametrize(("label", "least_f1"), [("quality", 0.97), ("toxic", 0.8)])
def test_held_out_f1_exceeds_minimum(spark, large_dir, label, least_f1):
    scored = index_by_id(CLASSIFIERS[label][2](spark, large_dir))
    assert len(scored) == read_sample_table(large_dir, "documents").num_rows
    labels = read_sample_table(large_dir, "labels").to_pylist()
    labelled = ((scored[row["doc_id"]], row) for row in labels)
    y_pred, y_true = np.array(
        [(s.predicted, row[label]) for s, row in labelled if s.held_out]
    ).T
    assert 2 * (y_pred @ y_true) / (y_pred.sum() + y_true.sum()) > least_f1


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, tiny_dir, tmp_path, label
):
    job = CLASSIFIERS[label][2]
    baseline = job(spark, tiny_dir).select("doc_id", "held_out", "score").toArrow()
    held_out_ids = {row["doc_id"] for row in baseline.to_pylist() if row["held_out"]}
    labels = read_sample_table(tiny_dir, "labels").to_pylist()
    flipped_labels = [
        {**row, label: row[label] ^ (row["doc_id"] in held_out_ids)} for row in labels
    ]
    docs = read_sample_table(tiny_dir, "documents").to_pylist()
    masked_docs = [{**row, "lang": "xx", "source": "xx"} for row in reversed(docs)]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(pa.Table.from_pylist(masked_docs), tmp_path / "documents.parquet")
    assert_same_rows(
        job(spark, str(tmp_path)).select(baseline.column_names), baseline, 1e-6
    )


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_saved_model_scores_all_edge_case_rows(spark, tmp_path, label):
    fit, score, _ = CLASSIFIERS[label]
    rows = [
        (0, None),
        (1, ""),
        *[(2, "fine words")] * 2,
        (None, "x"),
        (3, "y " * 600_000),
    ]
    df = frame(spark, "doc_id BIGINT, text STRING", rows)
    df = df.selectExpr("*", "'a' AS score", "9 AS label")
    labels_df = frame(
        spark,
        LABEL_SCHEMA,
        [(0, 0), (2, 1), (2, 0), (3, None), (None, 1), (1, 7), (99, 0)],
    )
    model = fit(df, labels_df)
    path = str(tmp_path / "model.json")
    save_classifier(spark, path, model)
    scores = tuples(score(df, load_classifier(spark, path)).drop("text"))
    assert scores == tuples(score(df, model).drop("text"))
    assert len(scores) == 6 and all(
        0 <= value <= 1 and passthrough == 9 for _, value, passthrough in scores
    )
    assert scores[1][1] == scores[2][1] and scores[3] == scores[4]


@pytest.mark.parametrize(("label", "harmless"), [("quality", 1.0), ("toxic", 0.0)])
def test_model_trained_on_empty_tables_scores_text_as_harmless(spark, label, harmless):
    fit, score, _ = CLASSIFIERS[label]
    model = fit(documents(spark, []), frame(spark, LABEL_SCHEMA, []))
    assert score(documents(spark, []), model).collect() == []
    assert score(documents(spark, ["any text"]), model).first().score == harmless


def test_detects_single_toxic_word_at_end_of_long_text(spark):
    # "grawlix" is a placeholder for a toxic word.
    texts = [
        " ".join(generate_words(30, n, 200) + ["grawlix"] * (n % 4 == 0))
        for n in range(600)
    ]
    labels_df = frame(spark, LABEL_SCHEMA, [(n, int(n % 4 == 0)) for n in range(600)])
    settings = toxicity.ToxicityTrainSettings(max_rows=500, max_words=12_000)
    model = toxicity.fit_toxicity_model(documents(spark, texts), labels_df, settings)
    long_text = " ".join(generate_words(100_000, 1000, 200))
    scored = index_by_id(
        toxicity.score_toxicity(
            documents(spark, [long_text, f"{long_text} GRAWLIX!"]), model
        )
    )
    assert scored[0].score < 0.1 and scored[1].score > 0.9


def test_tunes_threshold_per_language(spark):
    scores_by_lang = {
        "en": (0.55, 0.905),
        "de": (0.025, 0.125),
        None: (0.45, 0.7),
        "tr": (0.6, 0.7),
    }
    cases = [
        (lang, label)
        for lang in scores_by_lang
        for label in (0, 1) * (2 if lang == "tr" else 10)
    ]
    rows = [
        (n, lang, scores_by_lang[lang][label]) for n, (lang, label) in enumerate(cases)
    ]
    scored_df = frame(spark, "doc_id BIGINT, lang STRING, score DOUBLE", rows)
    labels_df = frame(
        spark, LABEL_SCHEMA, [(n, label) for n, (_, label) in enumerate(cases)]
    )
    thresholds_df = toxicity.tune_language_thresholds(scored_df, labels_df, 0.3)
    flagged_df = toxicity.flag_by_language(scored_df, thresholds_df, 0.3)
    counts_df = flagged_df.filter("flagged").groupBy("lang", "threshold").count()
    assert tuples(counts_df) == [
        (None, 0.46, 10),
        ("de", 0.12, 10),
        ("en", 0.56, 10),
        ("tr", 0.3, 4),
    ]


def test_thresholds_handle_empty_tables_and_column_name_collisions(spark):
    rows = [(1, "en", 0.2), (2, "en", 0.1)]
    scored_df = frame(spark, "doc_id BIGINT, lang STRING, score DOUBLE", rows)
    scored_df = scored_df.selectExpr(
        "*", "'x' AS threshold", "'y' AS label", "'z' AS step"
    )
    labels_df = frame(spark, LABEL_SCHEMA, [(1, 1), (2, 0)])
    tuned_df = toxicity.tune_language_thresholds(scored_df, labels_df, 0.3, min_each=1)
    empty_df = toxicity.tune_language_thresholds(
        scored_df.limit(0), labels_df.limit(0), 0.3
    )
    for thresholds_df, expected in (
        (tuned_df, (0.2, "y", "z", True)),
        (empty_df, (0.3, "y", "z", False)),
    ):
        assert (
            tuples(toxicity.flag_by_language(scored_df, thresholds_df, 0.3))[0][3:]
            == expected
        )
    assert (
        empty_df.collect()
        == toxicity.flag_by_language(scored_df.limit(0), empty_df, 0.3).collect()
        == []
    )


def test_threshold_tuning_labels_exclude_training_rows(spark, monkeypatch):
    train_lengths = set()
    original_gradients = convolution.gradients

    def gradients_spy(weights, texts, *args):
        train_lengths.update(map(len, texts))
        return original_gradients(weights, texts, *args)

    df = documents(spark, ["word " * size for size in range(100)])
    labels_df = frame(
        spark, LABEL_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(100)]
    )
    sample = toxicity._training_texts(
        df, labels_df, toxicity.ToxicityTrainSettings(max_rows=60)
    )
    monkeypatch.setattr(toxicity, "_training_texts", lambda *_: sample)
    monkeypatch.setattr(convolution, "gradients", gradients_spy)
    out_of_sample_df = toxicity.select_out_of_sample_labels(
        labels_df, toxicity.fit_toxicity_model(df, labels_df)
    )
    assert (
        45 < len(train_lengths) < 55
        and index_by_id(out_of_sample_df).keys() == set(range(100)) - train_lengths
    )


def test_convolution_and_pooling_match_naive_implementation(monkeypatch):
    monkeypatch.setattr(convolution, "_BLOCK", 7)
    rng, widths = np.random.default_rng(0), (1, 2, 3)
    weights = convolution.initial_weights(rng.normal(size=30), 4, widths, 2, seed=0)
    weights["kernel_bias"] += 0.05
    texts = [rng.integers(0, 31, (size, 2)) for size in (0, 1, 2, 7, 40)]

    def reference_logit(text):
        words = [
            weights["embeddings"][word] + weights["embeddings"][stem]
            for word, stem in text
        ]
        padded = [np.zeros(4)] * 3 + words + [np.zeros(4)] * 3
        logit = weights["output_bias"][0]
        for kernel_idx, width in enumerate(np.repeat(widths, 2)):
            kernel, starts = weights["kernels"][kernel_idx, : 4 * width], range(
                len(padded) - width + 1
            )
            pooled = max(
                kernel @ np.concatenate(padded[start : start + width])
                for start in starts
            )
            logit += weights["output"][kernel_idx] * max(
                pooled + weights["kernel_bias"][kernel_idx], 0
            )
        return logit

    assert convolution.logits(weights, texts) == pytest.approx(
        list(map(reference_logit, texts)), abs=1e-4
    )


def test_context_sums_and_pooling_match_naive_implementation(spark):
    texts = [" ".join(generate_words(size, size, 12)) + "?! é é" for size in range(20)]
    words = [re.findall(r"\w+|[^\w\s]+", text) for text in texts]
    hashes = [
        [xxhash.xxh3_64_intdigest(word.encode()) for word in doc_words]
        for doc_words in words
    ]
    expected = np.zeros((16, 8), np.int64)
    for pair in (pair for doc_hashes in hashes for pair in pairwise(doc_hashes)):
        for centre, neighbour in (pair, pair[::-1]):
            for entry, sign in enumerate((1, -1, 1, -1), 1):
                expected[
                    centre % 16, mix64(np.array([neighbour], np.uint64) + entry) % 8
                ] += sign
    sums = random_indexing.context_sums(documents(spark, texts).repartition(3), 16, 8)
    np.testing.assert_array_equal(sums, expected)

    vectors = random_indexing.word_vectors(sums)
    for pooled, doc_hashes in zip(
        random_indexing.pool_word_vectors(make_text_chunk(texts), vectors), hashes
    ):
        rows = [word_hash % 16 for word_hash in doc_hashes]
        mean = vectors[rows].mean(axis=0)
        repeats = sum(a == b for a, b in pairwise(rows))
        counts = np.log1p(len(rows)), len(set(rows)) / len(rows)
        summaries = *counts, np.linalg.norm(mean), repeats / len(rows)
        assert pooled == pytest.approx(
            [*mean, *vectors[rows].std(axis=0), *summaries], abs=1e-3
        )


def test_word_vectors_peak_memory_is_close_to_output_size():
    sums = np.random.default_rng(0).integers(-50, 50, (1 << 16, 64))
    tracemalloc.start()
    try:
        vectors = random_indexing.word_vectors(sums)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 1.2 * vectors.nbytes
    np.testing.assert_allclose(np.linalg.norm(vectors, axis=1), 1, rtol=1e-5)

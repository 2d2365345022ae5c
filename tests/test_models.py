"""Tests for the model families on small synthetic datasets."""

import os
from dataclasses import replace
from itertools import islice
from unittest.mock import Mock

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor

from staffgauge.functions.expressions import with_columns
from staffgauge.models import trees
from staffgauge.models.fitting import History, RoundMetrics, TrainSettings
from staffgauge.models.layers import ARCHITECTURES, build_layers
from staffgauge.models.norm_model import FAMILIES, fit_models, load_model, save_model
from staffgauge.models.partial_sums import sum_by_name
from staffgauge.models.scoring import score, score_inputs, score_requests
from staffgauge.operators.feature_sets import pack_features
from staffgauge.operators.training_sets import clean_and_split
from staffgauge.storage import materialize
from tests.support import INF, assert_same_rows, frame, r2

FEATURES = {"gida": ["area", "central_flag", "population", "work_count"]}
FAST_SETTINGS = TrainSettings(
    rounds=6, patience=3, hidden_width=32, learning_rate=0.02, dropout=0.1
)


@pytest.fixture(scope="module")
def inputs(spark):
    """Headcounts nonlinear in one feature, plus constant, partly null and irrelevant features."""
    rng = np.random.default_rng(8)
    area, population, work_count = rng.normal(50, 10, size=(3, 1500))
    headcount = (
        np.abs(area - 50) / 2 + population / 5 + rng.normal(scale=0.3, size=1500)
    )
    nullable_population = [
        None if i % 40 == 0 else value for i, value in enumerate(population)
    ]
    rows = [
        ("gida", i, headcount[i], area[i], 1.0, nullable_population[i], work_count[i])
        for i in range(1500)
    ]
    double_fields = ", ".join(
        f"{column} DOUBLE" for column in ("headcount", *FEATURES["gida"])
    )
    schema = f"profession STRING, ilce_kod BIGINT, {double_fields}"
    return materialize(frame(spark, schema, rows).coalesce(2))


@pytest.fixture(scope="module")
def sets(inputs):
    return clean_and_split(pack_features(inputs, FEATURES), FEATURES)


@pytest.fixture(scope="module")
def models(sets):
    return {
        model.run.family: model
        for model in fit_models(sets, list(FAMILIES), FAST_SETTINGS)
    }


@pytest.fixture(scope="module")
def scored(sets, models):
    return score(sets.rows, list(models.values())).toArrow()


@pytest.mark.parametrize("family", FAMILIES)
def test_family_learns_and_matches_reported_best_round_metrics(models, scored, family):
    splits = dict(list(scored.to_pandas().query("family == @family").groupby("split")))
    test = splits["test"]
    validation = splits["validation"]
    assert r2(test.headcount, test.prediction) > (0.15 if family == "ridge" else 0.6)
    errors = validation.headcount - validation.prediction
    best = models[family].history.best
    val_r2 = r2(validation.headcount, validation.prediction)
    metrics = np.mean(errors**2), np.mean(abs(errors)), val_r2
    assert (best.val_loss, best.val_mae, best.val_r2) == pytest.approx(
        metrics, rel=1e-4
    )
    assert models[family].regressor.size > 0


def test_reloaded_models_reproduce_scores_from_raw_inputs(
    spark, inputs, models, scored, tmp_path
):
    for model in models.values():
        save_model(spark, str(tmp_path), model)
    reloaded = [
        load_model(spark, str(tmp_path), model.run) for model in models.values()
    ]
    assert_same_rows(
        score_inputs(inputs.repartition(3), reloaded), scored, tolerance=1e-12
    )


def test_boosted_trees_are_truncated_to_best_round(spark, sets, tmp_path):
    noise_df = with_columns(sets.rows, headcount="double(pmod(xxhash64(ilce_kod), 10))")
    [model] = fit_models(replace(sets, rows=noise_df), ["boosted_trees"], FAST_SETTINGS)
    assert (
        model.regressor.ensemble.getNumTrees
        == model.history.best_round
        < FAST_SETTINGS.rounds
    )
    save_model(spark, str(tmp_path), model)
    reloaded = load_model(spark, str(tmp_path), model.run)
    validation_df = score(noise_df, [reloaded]).where("split = 'validation'")
    [loss] = validation_df.selectExpr("avg(pow(headcount - prediction, 2))").first()
    assert loss == pytest.approx(model.history.best.val_loss)


def test_boosting_fits_no_trees_after_early_stopping(sets, monkeypatch):
    tree_spy = Mock(wraps=trees.DecisionTreeRegressor)
    monkeypatch.setattr(trees, "DecisionTreeRegressor", tree_spy)
    noise_df = with_columns(sets.rows, headcount="double(pmod(xxhash64(ilce_kod), 10))")
    [model] = fit_models(
        replace(sets, rows=noise_df),
        ["boosted_trees"],
        replace(FAST_SETTINGS, rounds=100),
    )
    assert tree_spy.call_count == model.history.best_round + FAST_SETTINGS.patience < 15


def test_incremental_boosting_matches_single_gbt_fit(sets):
    vectors_df = sets.rows.withColumn("_vector", array_to_vector("vector"))
    boosting = trees.Boosting(vectors_df, seed=1)
    for num_rounds in (1, 3):
        list(islice(boosting.rounds(), num_rounds))
    estimator = GBTRegressor(
        featuresCol="_vector", labelCol="headcount", **trees.BOOSTED_TREE
    )
    reference_model = estimator.setMaxIter(4).fit(vectors_df.where("split = 'train'"))
    scored_dfs = (
        model.transform(vectors_df) for model in (boosting.ensemble(4), reference_model)
    )
    assert_same_rows(*(df.select("ilce_kod", "prediction") for df in scored_dfs))


@pytest.mark.parametrize("family", ["splines", "forest", "mlp"])
def test_interrupted_save_preserves_previous_model(
    spark, sets, models, scored, tmp_path, monkeypatch, family
):
    save_model(spark, str(tmp_path), models[family])
    halved_sets = replace(sets, rows=with_columns(sets.rows, headcount="headcount / 2"))
    [new_model] = fit_models(halved_sets, [family], replace(FAST_SETTINGS, rounds=1))
    monkeypatch.setattr(os, "fsync", Mock(side_effect=KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):
        save_model(spark, str(tmp_path), new_model)
    reloaded = load_model(spark, str(tmp_path), new_model.run)
    assert_same_rows(
        score(sets.rows, [reloaded]), scored.filter(pc.field("family") == family)
    )


def test_held_out_labels_do_not_leak_into_training(sets, models):
    altered_df = with_columns(sets.rows, headcount="if(split = 'test', 99, headcount)")
    for model in fit_models(
        replace(sets, rows=altered_df), ["splines", "mlp"], FAST_SETTINGS
    ):
        original = models[model.run.family]
        np.testing.assert_array_equal(
            model.regressor.weights, original.regressor.weights
        )


@pytest.mark.parametrize("family", ["splines", "forest", "resnet"])
def test_requests_use_last_feature_value_if_finite_else_zero(spark, models, family):
    requests = [
        (1, "gida", [("area", 45.0), ("population", 0.0)]),
        (2, "gida", [("area", 1.0), (None, 5.0), ("AREA", 9.0), None, ("area", 45.0)]),
        (3, "gida", [("area", 45.0), ("population", 60.0), ("population", INF)]),
        (4, "gida", [("area", 45.0), ("area", None)]),
        (5, "gida", []),
        (6, "gida", None),
        (7, "GIDA", [("area", 45.0)]),
    ]
    schema = "id INT, profession STRING, features ARRAY<STRUCT<feature: STRING, amount: DOUBLE>>"
    responses = sorted(
        score_requests(frame(spark, schema, requests), [models[family]]).collect()
    )
    assert [response.features_given for response in responses] == [
        2,
        1,
        1,
        0,
        0,
        0,
        None,
    ]
    with_area = responses[0].prediction
    baseline = responses[3].prediction
    expected = [with_area, with_area, with_area, baseline, baseline, baseline, None]
    assert [response.prediction for response in responses] == pytest.approx(expected)
    assert (responses[0].norm, responses[6].norm) == (max(1, round(with_area)), None)


def test_too_few_districts_raises_error(inputs):
    sets = clean_and_split(
        pack_features(inputs.where("ilce_kod < 2"), FEATURES), FEATURES
    )
    with pytest.raises(ValueError, match="no train rows"):
        fit_models(sets, ["ridge"], FAST_SETTINGS)


@pytest.mark.parametrize(
    ("losses", "best", "trained"),
    [([5, 4, 4, 6, 3], 2, 4), ([5, 4, 3, 2, 1, 0], 5, 5), ([None] * 9, 5, 5)],
)
def test_early_stopping(losses, best, trained):
    rounds = (RoundMetrics(0.0, loss) for loss in losses)
    history = History.until_stopped(rounds, TrainSettings(rounds=5, patience=2))
    assert (history.best_round, len(history.rounds)) == (best, trained)


@pytest.mark.parametrize("architecture", ARCHITECTURES)
def test_gradients_match_finite_differences(architecture):
    rng = np.random.default_rng(9)
    layers = build_layers(architecture, 3, 8, dropout=0.3)
    weights = layers.initial(rng) + rng.normal(scale=0.05, size=layers.size)
    batch = rng.normal(size=(12, 3))
    grad_output = rng.normal(size=(12, 1))

    def forward(params):
        return layers(params.copy(), batch, np.random.default_rng(0))

    gradient = np.zeros(layers.size)
    forward(weights)[1](grad_output, gradient)
    steps = 1e-6 * np.eye(layers.size)
    diffs = np.array(
        [forward(weights + step)[0] - forward(weights - step)[0] for step in steps]
    )
    np.testing.assert_allclose(
        gradient, (grad_output * diffs).sum(axis=(1, 2)) / 2e-6, atol=1e-5
    )


def test_partial_sums_merge_with_tree_aggregation(spark):
    def key_by_parity(batches):
        for batch in batches:
            for number in batch["id"].to_pylist():
                yield "odd" if number % 2 else "even", np.array([1.0, number])

    sums = sum_by_name(spark.range(10, numPartitions=13), key_by_parity, fan_in=2)
    assert {name: total.tolist() for name, total in sums.items()} == {
        "odd": [5, 25],
        "even": [5, 20],
    }

"""Tests for the optimizer, learning rate schedule and reproducibility of network training."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import TaskContext

from staffgauge import cli
from staffgauge.domain import PROFESSIONS
from staffgauge.models import networks
from staffgauge.models.fitting import Examples, Run, TrainSettings
from staffgauge.models.layers import ARCHITECTURES
from staffgauge.models.norm_model import CheckpointSettings, fit_models, load_model
from staffgauge.models.optimizer import Adam, compute_learning_rate
from staffgauge.operators.feature_sets import as_matrix
from staffgauge.operators.scaling import standardize
from staffgauge.plans import training
from staffgauge.plans.preparation import training_sets
from tests.support import configured, read_json, tuples

FAST_SETTINGS = TrainSettings(rounds=3, hidden_width=16, shard_rows=200)


@pytest.fixture(scope="module")
def food(spark, data_dir):
    return training_sets(spark, data_dir, ["gida"])


def reference_adam_step(weights, exp_avg, exp_avg_sq, gradient, step, lr, weight_decay):
    adjusted_grad = (
        gradient * min(1, 1 / np.linalg.norm(gradient)) + weight_decay * weights
    )
    exp_avg = 0.9 * exp_avg + 0.1 * adjusted_grad
    exp_avg_sq = 0.999 * exp_avg_sq + 0.001 * adjusted_grad**2
    update = (
        exp_avg / (1 - 0.9**step) / (np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-8)
    )
    return weights - lr * update, exp_avg, exp_avg_sq


def test_adam_matches_reference_with_gradient_clipping():
    rng = np.random.default_rng(0)
    weight_decay = np.array([0.1, 0.1, 0.0])
    weights = rng.normal(size=3)
    optimizer = Adam(np.zeros(3), np.zeros(3))
    expected = weights.copy(), 0, 0
    for step, gradient in enumerate(rng.normal(size=(120, 3)), 1):
        optimizer.step(weights, gradient, 0.01, weight_decay)
        expected = reference_adam_step(*expected, gradient, step, 0.01, weight_decay)
    np.testing.assert_allclose([weights, optimizer.mean, optimizer.square], expected)


@pytest.mark.parametrize(
    ("losses", "rate"),
    [
        ([5] * 6, 1),
        ([5] * 7, 0.5),
        ([5] * 13, 0.25),
        ([5] * 6 + [4] * 6, 1),
        ([5] + [4.9996] * 6, 0.5),
        ([5] + [4.9996] * 5 + [4.9994], 1),
        ([None] * 20, 1),
    ],
)
def test_learning_rate_halves_after_each_six_epoch_plateau(losses, rate):
    assert compute_learning_rate(1, losses) == rate


def test_sharded_training_matches_reference_loop_with_persistent_moments(food):
    examples = Examples(
        standardize(food.rows, food.fit_scaling()), food.features, food.by
    )
    settings = replace(FAST_SETTINGS, dropout=0.0, batch_size=1000)
    [fits] = networks.fit_networks(examples, ["mlp"], replace(settings, patience=9))
    trained, history = fits[Run("gida", "mlp")]
    shards = examples.in_shards(settings)["gida"]
    assert shards.count == shards.rows.rdd.getNumPartitions() == 4
    train_shards = [
        shards.rows.where(f"split = 'train' AND shard = {n}").toArrow()
        for n in range(4)
    ]
    network = networks._init_network("mlp", 35, shards.mean_headcount, settings)
    state = np.stack(
        [network.weights, network.optimizer.mean, network.optimizer.square]
    )
    for step in range(1, history.best_round + 1):
        shard_states = []
        for shard in train_shards:
            (weights, *moments), gradient = state.copy(), np.zeros(state.shape[1])
            matrix = as_matrix(shard["vector"]).astype(float)
            rng = np.random.default_rng()
            output, backward = network.layers(weights, matrix, rng)
            backward(
                2 * (output - shard["headcount"].to_numpy()[:, None]) / len(shard),
                gradient,
            )
            weight_decay = settings.weight_decay * network.layers.learned()
            shard_states.append(
                reference_adam_step(
                    weights, *moments, gradient, step, 3e-3, weight_decay
                )
            )
        state = np.average(shard_states, axis=0, weights=list(map(len, train_shards)))
    assert trained.optimizer.steps == history.best_round > 1
    actual = trained.weights, trained.optimizer.mean, trained.optimizer.square
    np.testing.assert_allclose(actual, state, rtol=1e-3, atol=2e-4)


def test_model_is_independent_of_arrow_batch_size_and_other_professions(
    spark, data_dir, food
):
    def fit_and_summarize(sets):
        models = fit_models(sets, ["forest", "mlp"], FAST_SETTINGS)
        forest, network = (model for model in models if model.run.dataset == "gida")
        nodes = forest.regressor.ensemble.toDebugString.splitlines()[1:]
        return nodes, network.regressor.weights.tolist(), network.history

    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        small_batch_result = fit_and_summarize(food)
    assert (
        fit_and_summarize(food)
        == small_batch_result
        == fit_and_summarize(training_sets(spark, data_dir))
    )


def test_best_checkpoint_survives_failure_in_next_epoch(
    spark, food, tmp_path, monkeypatch
):
    def fail_after_two_epochs(*args):
        if sum_spy.call_count > 4:
            raise RuntimeError("the cluster is gone")
        return original_sum(*args)

    original_sum = networks.sum_over_shards
    sum_spy = Mock(side_effect=fail_after_two_epochs)
    monkeypatch.setattr(networks, "sum_over_shards", sum_spy)
    with pytest.raises(RuntimeError, match="gone"):
        fit_models(food, ["mlp"], FAST_SETTINGS, CheckpointSettings(str(tmp_path)))
    checkpoint = load_model(spark, str(tmp_path), Run("gida", "mlp"))
    assert checkpoint.history.best_round == len(checkpoint.history.rounds) == 2
    assert (
        checkpoint.regressor.optimizer.steps
        == checkpoint.history.best.optimizer_steps
        > 2
    )
    assert checkpoint.features == list(PROFESSIONS["gida"].features)


def test_completed_run_resumes_only_if_equivalent_to_retraining(
    food, tmp_path, monkeypatch
):
    def train(subdir, **overrides):
        sum_spy.reset_mock()
        checkpoint_settings = CheckpointSettings(str(tmp_path / subdir))
        [model] = fit_models(
            food, ["mlp"], replace(FAST_SETTINGS, **overrides), checkpoint_settings
        )
        return sum_spy.call_count // 2, (
            model.regressor.weights.tolist(),
            model.history,
        )

    sum_spy = Mock(wraps=networks.sum_over_shards)
    monkeypatch.setattr(networks, "sum_over_shards", sum_spy)
    (_, full_run), (_, short_run) = train("once"), train("steps", rounds=2, patience=1)
    assert train("steps") == (1, full_run)
    assert train("steps", rounds=2) == (2, short_run)
    assert train("steps", learning_rate=0.01)[0] == 3


def test_resume_job_interrupts_training_on_every_run(spark, tiny_dir, tmp_path):
    for _ in range(2):
        stages_df = training.resume_network_training(
            spark, tiny_dir, str(tmp_path), 2, FAST_SETTINGS
        )
        last_epochs_df = stages_df.select("stage", "last_epoch").distinct()
        assert tuples(last_epochs_df) == [("finished", 3), ("stopped", 2)]


def test_schedule_logs_exactly_the_trained_epochs(
    spark, data_dir, tmp_path, monkeypatch
):
    sum_spy = Mock(wraps=networks.sum_over_shards)
    monkeypatch.setattr(networks, "sum_over_shards", sum_spy)
    epochs = training.network_training_schedule(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    assert len(sum_spy.call_args_list) == 2 * len(epochs)
    for name in PROFESSIONS:
        log = epochs[epochs["profession"] == name].set_index("epoch").sort_index()
        best_epoch, losses = log["val_loss"].idxmin(), list(log["val_loss"])
        assert list(log.index) == list(range(1, min(best_epoch + 15, 100) + 1))
        assert (
            list(log.index[log["is_best"]]) == [best_epoch]
            and log["val_r2"][best_epoch] > 0.4
        )
        assert list(log["lr"]) == [
            compute_learning_rate(0.001, losses[:epoch]) for epoch in log.index
        ]
        assert (np.diff(log["optimizer_steps"], prepend=0) >= 720 / 2 / 32).all()
        assert read_json(tmp_path, f"{name}_mlp_history.json")["lr"] == list(log["lr"])
        optimizer_state = read_json(tmp_path, f"{name}_mlp_model.json")["regressor"][
            "optimizer"
        ]
        assert optimizer_state["steps"] == log["optimizer_steps"][best_epoch]


def test_cli_uses_job_specific_defaults():
    args = cli.build_parser().parse_args(
        ["network-training-schedule", "raw", "--patience", "3"]
    )
    assert (args.learning_rate, args.batch_size, args.patience) == (0.001, 32, 3)


def test_epoch_collects_one_state_regardless_of_shard_count(food, monkeypatch):
    def train():
        sizes.clear()
        [model] = fit_models(food, ["mlp"], replace(FAST_SETTINGS, rounds=1))
        return model.regressor.weights, sum(sizes)

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        if "content" in table.column_names:
            sizes.append(table["content"].nbytes)
        return table

    original_to_arrow = type(food.rows).toArrow
    sizes = []
    monkeypatch.setattr(type(food.rows), "toArrow", to_arrow_spy)
    weights, collected_bytes = train()
    assert 3 * weights.nbytes < collected_bytes < 4 * weights.nbytes
    monkeypatch.setattr(networks, "_COLLECTED_STATES", networks.FAN_IN)
    driver_merged_weights, all_shards_bytes = train()
    assert (
        weights.tolist() == driver_merged_weights.tolist()
        and all_shards_bytes > 3 * collected_bytes
    )


def test_networks_train_independently_in_separate_tasks(food, tmp_path, monkeypatch):
    def fit_weights(families):
        models = fit_models(food, families, replace(FAST_SETTINGS, rounds=1))
        return {model.run.family: model.regressor.weights.tolist() for model in models}

    def learn_spy(*args):
        for name, sums in original_learn(*args):
            (tmp_path / f"{TaskContext.get().partitionId():02d} {name}").touch()
            yield name, sums

    expected = {family: fit_weights([family])[family] for family in ARCHITECTURES}
    original_learn = networks._learn
    monkeypatch.setattr(networks, "_learn", learn_spy)
    assert fit_weights(ARCHITECTURES) == expected
    partition_ids, run_names = zip(
        *sorted(path.name.split() for path in tmp_path.iterdir())
    )
    assert len(set(partition_ids)) == 12
    assert (
        run_names == ("gida_resnet",) * 4 + ("gida_attention",) * 4 + ("gida_mlp",) * 4
    )

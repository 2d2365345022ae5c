"""Data-parallel neural network training over shards of the training data.

In each epoch, every shard runs mini-batch Adam from the same weights and moments. Both are then
averaged, weighted by shard size (McDonald, Hall and Mann, 2010). A second, cheap pass validates the
averaged model, so it is evaluated and checkpointed before the next epoch. All networks of a dataset
share these two Spark jobs, and datasets train concurrently. Results are identical to training each
network separately.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from staffgauge.models.fitting import (
    Examples,
    FitResult,
    History,
    CheckpointStore,
    RoundMetrics,
    Run,
    Shards,
    TrainSettings,
    compute_error_sums,
    compute_validation_metrics,
)
from staffgauge.models.layers import Sequential, build_layers
from staffgauge.models.optimizer import Adam, as_text, from_text, compute_learning_rate
from staffgauge.models.partial_sums import FAN_IN, sum_over_shards
from staffgauge.operators.feature_sets import as_matrix
from staffgauge.session import interleave_results

# The validation rows of this many shards use no more memory than the training rows of one shard.
_VALIDATED_SHARDS_PER_TASK = 7

# Weights and moments take megabytes per shard and epoch, so the driver only collects their sum.
_COLLECTED_STATES = 1

# These settings control when a run stops but don't affect the result of any epoch.
_STOPPING_SETTINGS = ("rounds", "patience")

Sums = Iterator[tuple[str, np.ndarray]]


@dataclass(frozen=True)
class Network:
    """A network architecture with its weights and batch-normalization statistics.

    ``optimizer`` holds the optimizer state for these weights. It isn't needed for scoring.
    """

    architecture: str
    inputs: int
    width: int
    dropout: float
    weights: np.ndarray
    optimizer: Adam | None = None

    @cached_property
    def layers(self) -> Sequential:
        """The layers parameterized by ``weights``."""
        return build_layers(self.architecture, self.inputs, self.width, self.dropout)

    @property
    def size(self) -> int:
        """The number of trainable parameters."""
        return int(self.layers.learned().sum())

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return a prediction for each row, independent of the other rows in the batch."""
        return self.layers(self.weights, features, None)[0][:, 0]

    def save(self, folder: str) -> dict:
        """Serialize the entire network to a JSON-compatible dict."""
        optimizer = self.optimizer and self.optimizer.save()
        return {
            **asdict(self),
            "weights": as_text(self.weights),
            "optimizer": optimizer,
        }

    @classmethod
    def load(cls, folder: str, saved: dict) -> "Network":
        """Restore a network from the output of :meth:`save`."""
        optimizer = Adam.load(saved["optimizer"]) if saved.get("optimizer") else None
        return cls(
            **{**saved, "weights": from_text(saved["weights"]), "optimizer": optimizer}
        )


class _EpochState(NamedTuple):
    """The state sent to every shard at the start of an epoch."""

    network: Network
    rate: float
    epoch: int


class _EpochStats(NamedTuple):
    """Training statistics for one epoch that can be summed across shards."""

    shards: float
    rows: float
    batches: float
    batch_losses: float


@dataclass
class _TrainingState:
    """The state of a run between epochs. ``task`` identifies its training data and settings."""

    task: dict
    network: Network
    best: Network | None = None
    history: History = field(default_factory=History)

    @property
    def fit(self) -> FitResult:
        """The best network so far and the training history."""
        return FitResult(self.best, self.history)

    def start(self, settings: TrainSettings) -> _EpochState:
        """Return the initial state for the next epoch."""
        rounds = self.history.rounds
        learning_rate = rounds[-1].lr if rounds else settings.learning_rate
        return _EpochState(self.network, learning_rate, len(rounds))

    def state(self) -> dict:
        """Return the JSON-compatible state needed, along with :attr:`fit`, to resume training."""
        latest = None if self.network is self.best else self.network.save("")
        return {"task": self.task, "latest": latest}

    def advance(self, shard_sums: np.ndarray) -> float:
        """Update the network to the shards' weighted average and return the mean batch loss."""
        stat_sums, weighted_sums = np.split(shard_sums, [len(_EpochStats._fields)])
        stats = _EpochStats(*stat_sums.tolist())
        weights, *moments = np.split(weighted_sums / stats.rows, 3)
        steps = self.network.optimizer.steps + math.ceil(stats.batches / stats.shards)
        self.network = replace(
            self.network, weights=weights, optimizer=Adam(*moments, steps)
        )
        return stats.batch_losses / stats.batches

    def close(
        self, loss: float, validation: np.ndarray | None, settings: TrainSettings
    ) -> None:
        """Record the epoch's metrics and the next learning rate, and update the best network."""
        val_metrics = compute_validation_metrics(validation)
        rounds = self.history.rounds
        val_losses = [*(metrics.val_loss for metrics in rounds), val_metrics[0]]
        learning_rate = compute_learning_rate(settings.learning_rate, val_losses)
        rounds.append(
            RoundMetrics(
                loss, *val_metrics, learning_rate, self.network.optimizer.steps
            )
        )
        if self.history.best_round == len(rounds):
            self.best = self.network


def fit_networks(
    examples: Examples,
    families: Sequence[str],
    settings: TrainSettings,
    journal: CheckpointStore | None = None,
) -> Iterator[dict[Run, FitResult]]:
    """Fit any of ``mlp``, ``resnet`` and ``attention`` per dataset, yielding runs as they finish.

    A run resumes from its checkpoint in ``journal`` if the data and settings match. ``rounds`` and
    ``patience`` may differ, unless the new values would have stopped the run earlier. A finished
    run can therefore be extended, with the same result as using the higher limit from the start.
    """
    training_loops = []
    for dataset, shards in examples.in_shards(settings).items():
        task = {**asdict(settings), "rows": shards.content}
        num_features = len(examples.features[dataset])
        active_runs = {}
        for run in (Run(dataset, family) for family in families):
            initial_network = _init_network(
                run.family, num_features, shards.mean_headcount, settings
            )
            active_runs[run] = _restore_checkpoint(
                journal, run, task, settings
            ) or _TrainingState(task, initial_network)
        training_loops.append(_train(shards, active_runs, settings, journal))
    return interleave_results(examples.rows.sparkSession, training_loops)


def _train(
    shards: Shards,
    active_runs: dict[Run, _TrainingState],
    settings: TrainSettings,
    journal: CheckpointStore | None,
) -> Iterator[dict[Run, FitResult]]:
    """Train, validate and checkpoint a dataset's runs one epoch at a time until all have stopped."""
    # Cache to avoid rereading shared storage every epoch. Lost blocks are reloaded from there.
    train_df = shards.rows.filter("split = 'train'").drop("dataset", "split").persist()
    num_partitions = math.ceil(shards.count / _VALIDATED_SHARDS_PER_TASK)
    validation_df = (
        shards.rows.filter("split = 'validation'").coalesce(num_partitions).persist()
    )
    try:
        while True:
            if finished_runs := [
                run
                for run, state in active_runs.items()
                if state.history.is_over(settings)
            ]:
                yield {run: active_runs.pop(run).fit for run in finished_runs}
            if not active_runs:
                return
            # Each task trains one network on one shard. Short tasks run last to fill idle slots.
            runs_by_size = sorted(
                active_runs.items(), key=lambda entry: -len(entry[1].network.weights)
            )
            train_fns = [
                partial(_learn, run, state.start(settings), settings)
                for run, state in runs_by_size
            ]
            shard_sums = sum_over_shards(
                train_df, train_fns, shards.count, FAN_IN, _COLLECTED_STATES
            )
            losses = {
                run: state.advance(shard_sums[run.name])
                for run, state in active_runs.items()
            }
            eval_networks = {
                run.name: replace(state.network, optimizer=None)
                for run, state in active_runs.items()
            }
            error_sums = sum_over_shards(
                validation_df, [partial(_validate, eval_networks)], shards.count
            )
            for run, state in active_runs.items():
                state.close(losses[run], error_sums.get(run.name), settings)
                if journal:
                    journal.note(
                        run, state.fit, state.state, state.history.is_over(settings)
                    )
    finally:
        train_df.unpersist()
        validation_df.unpersist()


def _restore_checkpoint(
    journal: CheckpointStore | None, run: Run, task: dict, settings: TrainSettings
) -> _TrainingState | None:
    fit_result, state = (journal and journal.recall(run)) or (None, {})
    if state.get("task", {}) | {key: task[key] for key in _STOPPING_SETTINGS} != task:
        return None
    replayed_history = History.until_stopped(iter(fit_result.history.rounds), settings)
    if len(replayed_history.rounds) < len(fit_result.history.rounds):
        return None
    latest = (
        Network.load("", state["latest"]) if state["latest"] else fit_result.regressor
    )
    return _TrainingState(task, latest, *fit_result)


def _init_network(
    architecture: str, num_features: int, mean: float, settings: TrainSettings
) -> Network:
    """Initialize random weights, using the mean headcount as output bias to speed up convergence."""
    layer_args = (architecture, num_features, settings.hidden_width, settings.dropout)
    weights = (
        build_layers(*layer_args)
        .initial(np.random.default_rng(settings.seed))
        .astype(np.float32)
    )
    weights[-1] = mean
    return Network(
        *layer_args, weights, Adam(np.zeros_like(weights), np.zeros_like(weights))
    )


def _validate(networks: Mapping[str, Network], shard: int, rows: pa.Table) -> Sums:
    features = as_matrix(rows["vector"])
    headcounts = rows["headcount"].to_numpy()
    for name, network in networks.items():
        yield name, compute_error_sums(headcounts, network.predict(features))


def _learn(
    run: Run, start: _EpochState, settings: TrainSettings, shard: int, rows: pa.Table
) -> Sums:
    features = as_matrix(rows["vector"])
    headcounts = rows["headcount"].to_numpy().astype(np.float32)
    rng = np.random.default_rng([settings.seed, start.epoch, shard])
    yield run.name, _train_epoch(start, features, headcounts, settings, rng)


def _train_epoch(
    start: _EpochState,
    features: np.ndarray,
    headcounts: np.ndarray,
    settings: TrainSettings,
    rng: np.random.Generator,
) -> np.ndarray:
    """Run one optimizer step per shuffled mini-batch.

    Returns the epoch statistics, followed by the weights and moments multiplied by the row count.
    """
    layers = start.network.layers
    optimizer = start.network.optimizer.copy()
    weights = start.network.weights.copy()
    num_rows = len(features)
    losses = []
    gradient = np.zeros_like(weights)
    weight_decay = layers.learned() * np.float32(settings.weight_decay)
    for batch_indices in np.array_split(
        rng.permutation(num_rows), math.ceil(num_rows / settings.batch_size)
    ):
        output, backward = layers(weights, features[batch_indices], rng)
        errors = output - headcounts[batch_indices, None]
        backward(2 * errors / len(batch_indices), gradient)
        optimizer.step(weights, gradient, start.rate, weight_decay)
        losses.append(float(np.square(errors).mean()))
    stats = np.array(_EpochStats(1, num_rows, len(losses), sum(losses)), np.float32)
    return np.concatenate(
        [
            stats,
            num_rows * weights,
            num_rows * optimizer.mean,
            num_rows * optimizer.square,
        ]
    )

"""Settings, training examples, history and early stopping shared by all model families."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from staffgauge.domain import SEED
from staffgauge.functions.draws import ticket
from staffgauge.functions.expressions import (
    literal,
    aliased_columns,
    is_in,
    with_columns,
)
from staffgauge.operators.feature_sets import FeatureSets, as_matrix
from staffgauge.session import run_concurrently
from staffgauge.storage import materialize

# Single precision halves the data read per pass and rounds away the low-order digits of sums, which
# depend on Spark's aggregation order.
SINGLE_PRECISION = "cast(vector AS ARRAY<FLOAT>)"


@dataclass(frozen=True)
class TrainSettings:
    """Training, regularization and early stopping settings.

    A ``strict`` run also fits data cleaning on training rows only, and excludes features that leak
    the headcount. Width, dropout, learning rate and batch size apply to the neural networks.

    Networks and trees train on sharded data, one shard per task. Each dataset has at least
    ``shards`` shards, and more if needed to limit each to about ``shard_rows`` training rows.
    Sharding affects the model, so it is independent of the cluster and the Spark configuration.
    """

    rounds: int = 100
    patience: int = 15
    seed: int = SEED
    strict: bool = False
    weight_decay: float = 1e-4
    hidden_width: int = 128
    dropout: float = 0.3
    learning_rate: float = 3e-3
    batch_size: int = 64
    shards: int = 2
    shard_rows: int = 100_000

    def __post_init__(self):
        if (
            min(
                self.rounds,
                self.patience,
                self.batch_size,
                self.shards,
                self.shard_rows,
            )
            < 1
        ):
            raise ValueError(
                "Rounds, patience, batch size and shards must be at least 1"
            )
        if self.hidden_width < 4 or not 0 <= self.dropout < 1:
            raise ValueError(
                "Networks need a width of at least 4 and a dropout from 0 to below 1"
            )


class Shards(NamedTuple):
    """A dataset's training and validation rows in ``count`` partitions, identified by ``shard``.

    ``content`` is a checksum of all rows; ``mean_headcount`` covers only the training rows.
    """

    rows: DataFrame
    count: int
    content: int
    mean_headcount: float


@dataclass(frozen=True)
class Examples:
    """Standardized rows with ``split`` and ``headcount``; ``by`` is the dataset key column."""

    rows: DataFrame
    features: FeatureSets
    by: str

    @property
    def identity(self) -> list[str]:
        """The key columns that distinguish rows with identical features."""
        return [
            column
            for column in self.rows.columns
            if column not in ("headcount", "vector")
        ]

    def of(self, *splits: str, also: Sequence[str] = ()) -> DataFrame:
        """Filter to ``splits`` and select the training columns, aliasing ``by`` as ``dataset``."""
        filtered = self.rows.filter(is_in("split", splits))
        return filtered.selectExpr(
            f"{self.by} AS dataset", "split", "headcount", "vector", *also
        )

    def in_shards(self, settings: TrainSettings) -> dict[str, Shards]:
        """Shard and materialize each dataset, based only on its own rows and the settings."""
        shard_key_expr = f"{ticket(settings.seed, 'shard', *self.identity)} AS ticket"
        df = with_columns(
            self.of("train", "validation", also=[shard_key_expr]),
            vector=SINGLE_PRECISION,
        )
        aggregates = aliased_columns(
            size="count_if(split = 'train')",
            content="sum(hash(ticket, headcount, vector))",
            mean="avg(headcount) FILTER (WHERE split = 'train')",
        )

        def shard_dataset(stats: Row) -> tuple[str, Shards]:
            num_shards = max(
                settings.shards, math.ceil(stats.size / settings.shard_rows)
            )
            dataset_df = df.filter(f"dataset = {literal(stats.dataset)}")
            with_shard_id = with_columns(
                dataset_df, shard=f"int(pmod(ticket, {num_shards}))"
            )
            partitioned = with_shard_id.repartitionById(
                num_shards, col("shard")
            ).sortWithinPartitions("ticket")
            materialized = materialize(partitioned.drop("ticket"))
            return stats.dataset, Shards(
                materialized, num_shards, stats.content, stats.mean
            )

        dataset_stats = sorted(df.groupBy("dataset").agg(*aggregates).collect())
        return dict(
            run_concurrently(
                df.sparkSession,
                (partial(shard_dataset, stats) for stats in dataset_stats),
            )
        )


class RoundMetrics(NamedTuple):
    """Metrics for one training round. Validation metrics are None without validation rows.

    ``lr`` is the next round's learning rate. ``optimizer_steps`` is a network's running step count.
    """

    train_loss: float
    val_loss: float | None = None
    val_mae: float | None = None
    val_r2: float | None = None
    lr: float | None = None
    optimizer_steps: int | None = None


@dataclass
class History:
    """Metrics for the completed training rounds, numbered from 1."""

    rounds: list[RoundMetrics] = field(default_factory=list)

    @property
    def best_round(self) -> int:
        """The first round with the lowest validation loss, or the last if none was validated."""
        losses = [
            (metrics.val_loss, round_number)
            for round_number, metrics in enumerate(self.rounds, start=1)
            if metrics.val_loss is not None and np.isfinite(metrics.val_loss)
        ]
        return min(losses)[1] if losses else len(self.rounds)

    @property
    def best(self) -> RoundMetrics:
        """The metrics of the best round."""
        return self.rounds[self.best_round - 1]

    def is_over(self, settings: TrainSettings) -> bool:
        """Return whether the round limit is reached or validation loss has stopped improving."""
        num_rounds = len(self.rounds)
        return (
            num_rounds >= settings.rounds
            or num_rounds - self.best_round >= settings.patience
        )

    @classmethod
    def until_stopped(
        cls, rounds: Iterator[RoundMetrics], settings: TrainSettings
    ) -> "History":
        """Consume rounds until the round limit or early stopping ends the run."""
        history = cls()
        for metrics in rounds:
            history.rounds.append(metrics)
            if history.is_over(settings):
                break
        return history

    def as_arrays(self) -> dict[str, list[float | None]]:
        """Return one array per metric, with one element per round."""
        return {
            name: [metrics[i] for metrics in self.rounds]
            for i, name in enumerate(RoundMetrics._fields)
        }

    @classmethod
    def from_arrays(cls, arrays: dict[str, list[float | None]]) -> "History":
        """Rebuild a history from the output of :meth:`as_arrays`."""
        return cls(
            [
                RoundMetrics(**dict(zip(arrays, values)))
                for values in zip(*arrays.values())
            ]
        )


class Regressor(Protocol):
    """A regression model fitted on standardized features."""

    @property
    def size(self) -> int:
        """The number of learned parameters or tree nodes."""

    def save(self, folder: str) -> dict:
        """Return JSON-serializable model state. Larger artifacts may be written to ``folder``."""


class Run(NamedTuple):
    """A training run of one model family on one dataset."""

    dataset: str
    family: str

    @property
    def name(self) -> str:
        """The filename prefix for this run."""
        return f"{self.dataset}_{self.family}"


class FitResult(NamedTuple):
    """The regressor from a run's best round, and the training history."""

    regressor: Regressor
    history: History


class CheckpointStore(Protocol):
    """Storage for training checkpoints, so that another process can resume a long run."""

    def recall(self, run: Run) -> tuple[FitResult, dict] | None:
        """Load the run's latest checkpointed fit and state, if any."""

    def note(
        self, run: Run, fit: FitResult, get_state: Callable[[], dict], is_last: bool
    ) -> None:
        """Record the best fit after a round. ``get_state`` returns JSON-serializable state."""


def as_matrices(
    batch: pa.RecordBatch, split: str
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Yield each dataset's features and headcounts for ``split`` in a :meth:`Examples.of` batch."""
    in_split = pc.equal(batch["split"], split)
    for dataset in batch["dataset"].filter(in_split).unique().to_pylist():
        dataset_batch = batch.filter(
            pc.and_(in_split, pc.equal(batch["dataset"], dataset))
        )
        yield dataset, as_matrix(dataset_batch["vector"]), dataset_batch[
            "headcount"
        ].to_numpy()


def compute_error_sums(headcounts: np.ndarray, predictions: np.ndarray) -> np.ndarray:
    """Compute partial sums for :func:`compute_validation_metrics`, additive across partitions."""
    errors = headcounts - predictions
    target_stats = (len(headcounts), headcounts.sum(), headcounts @ headcounts)
    return np.array([*target_stats, errors @ errors, np.abs(errors).sum()])


def compute_validation_metrics(sums: np.ndarray | None) -> tuple[float | None, ...]:
    """Compute MSE, MAE and R^2 from :func:`compute_error_sums`. R^2 is 0 for a constant target."""
    if sums is None:
        return None, None, None
    mean, mean_square, mse, mae = (sums[1:] / sums[0]).tolist()
    variance = mean_square - mean**2
    return mse, mae, 1 - mse / variance if variance > 1e-12 * mean_square else 0.0

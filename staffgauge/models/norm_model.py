"""Fitted models bundled with their preprocessing state, so scoring never has to refit anything."""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import chain
from typing import NamedTuple

from pyspark.sql import SparkSession

from staffgauge.domain import validate_choices
from staffgauge.models.fitting import (
    Examples,
    FitResult,
    History,
    Regressor,
    Run,
    TrainSettings,
)
from staffgauge.models.layers import ARCHITECTURES
from staffgauge.models.linear import LinearSplines, fit_linear
from staffgauge.models.networks import Network, fit_networks
from staffgauge.models.trees import Trees, fit_trees
from staffgauge.operators.cleaning import Bounds
from staffgauge.operators.scaling import Scale, Scaling, standardize
from staffgauge.operators.splits import Split
from staffgauge.operators.training_sets import TrainingSets
from staffgauge.storage import read_document, write_document


class Trainer(NamedTuple):
    """The fit and load functions for a group of model families that train together.

    ``fit`` takes examples, families and settings. If ``can_resume`` is set, it also accepts a
    checkpoint store as ``journal``.
    """

    families: Sequence[str]
    fit: Callable[..., Iterator[dict[Run, FitResult]]]
    load: Callable[[str, dict], Regressor]
    can_resume: bool = False


TRAINERS = (
    Trainer(("ridge", "splines"), fit_linear, LinearSplines.load),
    Trainer(("forest", "boosted_trees"), fit_trees, Trees.load),
    Trainer(ARCHITECTURES, fit_networks, Network.load, can_resume=True),
)
FAMILIES = {family: trainer for trainer in TRAINERS for family in trainer.families}
DEFAULT_FAMILY = "splines"

# Checkpoint interval in rounds. Applies even when a run isn't improving.
ROUNDS_PER_SAVE = 10


@dataclass(frozen=True)
class NormModel:
    """A run's best regressor with the cleaning bounds, scaling and split used to train it."""

    run: Run
    bounds: Mapping[str, Bounds]
    scales: Mapping[str, Scale]
    split: Split
    regressor: Regressor
    history: History
    seconds: float

    @property
    def features(self) -> list[str]:
        """The feature names in the order the regressor expects."""
        return list(self.scales)


def group_by_trainer(families: Sequence[str]) -> list[list[str]]:
    """Group model families by trainer so that each group can share passes over the data."""
    validate_choices("model", families, FAMILIES)
    groups = (
        [name for name in trainer.families if name in families] for trainer in TRAINERS
    )
    return [group for group in groups if group]


class TrainingStopped(Exception):
    """Raised when an unfinished run reaches the configured ``stop_after`` round."""


@dataclass(frozen=True)
class CheckpointSettings:
    """The folder for network checkpoints and an optional round after which to stop training."""

    folder: str
    stop_after: int | None = None


def fit_models(
    training_sets: TrainingSets,
    families: Sequence[str],
    settings: TrainSettings,
    progress: CheckpointSettings | None = None,
) -> list[NormModel]:
    """Fit every family to every dataset. Validation rows are only used for early stopping."""
    model_batches = iter_fitted_models(
        training_sets, families, settings, progress=progress
    )
    return sorted(chain.from_iterable(model_batches), key=lambda model: model.run)


def iter_fitted_models(
    training_sets: TrainingSets,
    families: Sequence[str],
    settings: TrainSettings,
    scaling: Scaling | None = None,
    progress: CheckpointSettings | None = None,
) -> Iterator[list[NormModel]]:
    """Like :func:`fit_models`, but yield models as they finish while the rest keep training."""
    groups = group_by_trainer(families)
    if training_sets.split.sizes.get("train") == 0:
        raise ValueError("There are too few districts: the split leaves no train rows")
    scaling = scaling or training_sets.fit_scaling()
    examples = Examples(
        standardize(training_sets.rows, scaling, training_sets.by),
        training_sets.features,
        training_sets.by,
    )

    def build_model(run: Run, fit_result: FitResult) -> NormModel:
        preprocessing = (
            training_sets.cleaning[run.dataset],
            scaling[run.dataset],
            training_sets.split,
        )
        return NormModel(
            run, *preprocessing, *fit_result, time.perf_counter() - start_time
        )

    for group in groups:
        trainer, start_time, options = FAMILIES[group[0]], time.perf_counter(), {}
        if progress and trainer.can_resume:
            options["journal"] = _FileCheckpointStore(
                training_sets.rows.sparkSession, progress, build_model
            )
        for fit_results in trainer.fit(examples, group, settings, **options):
            yield [
                build_model(run, fit_result) for run, fit_result in fit_results.items()
            ]


def save_model(spark: SparkSession, folder: str, model: NormModel) -> None:
    """Write ``<folder>/<dataset>_<family>_model.json``, overwriting any existing file.

    The file is replaced atomically after all artifacts it references have been written, so an
    interrupted save leaves the previous model loadable.
    """
    write_document(
        spark, f"{folder}/{model.run.name}_model.json", _serialize_model(folder, model)
    )


def load_model(spark: SparkSession, folder: str, run: Run) -> NormModel | None:
    """Load a model written by :func:`save_model`, falling back to the best checkpointed model."""
    saved = read_document(spark, f"{folder}/{run.name}_model.json")
    return (
        _deserialize_model(folder, run, saved)
        if saved
        else load_checkpoint_model(spark, folder, run)
    )


def load_checkpoint_model(
    spark: SparkSession, folder: str, run: Run
) -> NormModel | None:
    """Load the best network so far from the run's latest checkpoint in ``folder``, if any."""
    checkpoint = _read_latest_checkpoint(spark, folder, run)
    return checkpoint and _deserialize_model(folder, run, checkpoint)


class _FileCheckpointStore:
    """Alternates between two files per run, so a corrupt checkpoint only loses the latest epochs."""

    def __init__(
        self,
        spark: SparkSession,
        settings: CheckpointSettings,
        build_model: Callable[[Run, FitResult], NormModel],
    ):
        self._spark = spark
        self._files = settings
        self._complete = build_model
        self._saves: dict[Run, int] = {}

    def recall(self, run: Run) -> tuple[FitResult, dict] | None:
        if checkpoint := _read_latest_checkpoint(self._spark, self._files.folder, run):
            self._saves[run] = checkpoint["save_no"]
            model = _deserialize_model(self._files.folder, run, checkpoint)
            return FitResult(model.regressor, model.history), checkpoint["state"]
        return None

    def note(
        self,
        run: Run,
        fit_result: FitResult,
        get_state: Callable[[], dict],
        is_last: bool,
    ) -> None:
        folder = self._files.folder
        num_rounds = len(fit_result.history.rounds)
        is_best_or_stop_round = num_rounds in (
            fit_result.history.best_round,
            self._files.stop_after,
        )
        if is_best_or_stop_round or is_last or num_rounds % ROUNDS_PER_SAVE == 0:
            self._saves[run] = version = self._saves.get(run, 0) + 1
            checkpoint = _serialize_model(folder, self._complete(run, fit_result))
            checkpoint |= {"save_no": version, "state": get_state()}
            write_document(
                self._spark, _checkpoint_path(folder, run, version), checkpoint
            )
        if num_rounds == self._files.stop_after and not is_last:
            raise TrainingStopped(run.name)


def _checkpoint_path(folder: str, run: Run, version: int) -> str:
    return f"{folder}/{run.name}_progress_{version % 2}.json"


def _read_latest_checkpoint(spark: SparkSession, folder: str, run: Run) -> dict | None:
    checkpoints = (
        read_document(spark, _checkpoint_path(folder, run, slot)) for slot in (0, 1)
    )
    return max(
        filter(None, checkpoints),
        key=lambda checkpoint: checkpoint["save_no"],
        default=None,
    )


def _serialize_model(folder: str, model: NormModel) -> dict:
    features = [
        {"name": name, **model.bounds[name]._asdict(), **scale._asdict()}
        for name, scale in model.scales.items()
    ]
    return {
        **model.run._asdict(),
        "features": features,
        "split": asdict(model.split),
        "best_round": model.history.best_round,
        "best_errors": model.history.best._asdict(),
        "history": model.history.as_arrays(),
        "seconds": model.seconds,
        "regressor": model.regressor.save(f"{folder}/{model.run.name}_model"),
    }


def _deserialize_model(folder: str, run: Run, saved: dict) -> NormModel:
    def parse_feature_stats(stats_type: type) -> dict:
        return {
            feature["name"]: stats_type(*map(feature.get, stats_type._fields))
            for feature in saved["features"]
        }

    return NormModel(
        run=run,
        bounds=parse_feature_stats(Bounds),
        scales=parse_feature_stats(Scale),
        split=Split(**saved["split"]),
        regressor=FAMILIES[run.family].load(
            f"{folder}/{run.name}_model", saved["regressor"]
        ),
        history=History.from_arrays(saved["history"]),
        seconds=saved["seconds"],
    )

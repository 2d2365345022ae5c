"""Ridge regression and boosted linear splines, fitted in two passes for any number of rounds.

Under squared error, these models depend on the training rows only through the cross products of
their terms. The first pass aggregates those for all datasets at once. Each round is then solved on
that small matrix, and the second pass evaluates every round on the validation rows.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from staffgauge.models.fitting import (
    Examples,
    FitResult,
    History,
    RoundMetrics,
    Run,
    TrainSettings,
    as_matrices,
    compute_error_sums,
    compute_validation_metrics,
)
from staffgauge.models.partial_sums import sum_by_name

# Spline knot positions, in standard deviations from each feature's mean.
KNOTS = {"ridge": (), "splines": (-0.5, 0.0, 1.0, 3.0)}

# Each boosting round fits the residuals under these penalties (Tutz and Binder, 2007). Knot terms
# are penalized more than slopes, so they only matter in later rounds, if early stopping allows.
SLOPE_PENALTY = 0.5
KNOT_PENALTY = 2.0


@dataclass(frozen=True)
class LinearSplines:
    """An intercept plus a piecewise linear function of each feature, with the given ``knots``."""

    knots: Sequence[float]
    weights: Sequence[float]

    @property
    def size(self) -> int:
        """The number of weights."""
        return len(self.weights)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the prediction for each row."""
        return _build_design_matrix(features, self.knots) @ np.asarray(self.weights)

    def save(self, folder: str) -> dict:
        """Return the full model as a JSON-serializable dict."""
        return {"knots": list(self.knots), "weights": list(self.weights)}

    @classmethod
    def load(cls, folder: str, state: dict) -> "LinearSplines":
        """Rebuild a model from the output of :meth:`save`."""
        return cls(**state)


def fit_linear(
    examples: Examples, families: Sequence[str], settings: TrainSettings
) -> Iterator[dict[Run, FitResult]]:
    """Fit ``ridge``, ``splines`` or both to every dataset, and yield all results at once."""

    def compute_cross_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, np.ndarray]]:
        for batch in batches:
            for dataset, matrix, headcounts in as_matrices(batch, "train"):
                for family in families:
                    augmented = np.column_stack(
                        [_build_design_matrix(matrix, KNOTS[family]), headcounts]
                    )
                    yield Run(dataset, family).name, augmented.T @ augmented

    cross_products = sum_by_name(examples.of("train"), compute_cross_products)
    runs = [
        Run(dataset, family) for dataset in examples.features for family in families
    ]
    moments = {run.name: _moments(cross_products[run.name]) for run in runs}
    weight_paths = {
        run.name: _solve(moments[run.name], run.family, settings) for run in runs
    }

    def compute_round_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, np.ndarray]]:
        for batch in batches:
            for dataset, matrix, headcounts in as_matrices(batch, "validation"):
                for family in families:
                    name = Run(dataset, family).name
                    round_preds = (
                        weight_paths[name]
                        @ _build_design_matrix(matrix, KNOTS[family]).T
                    )
                    yield name, np.stack(
                        [compute_error_sums(headcounts, preds) for preds in round_preds]
                    )

    error_sums = sum_by_name(examples.of("validation"), compute_round_errors)
    fits = {}
    for run in runs:
        rounds = _compute_round_metrics(
            weight_paths[run.name], moments[run.name], error_sums.get(run.name)
        )
        history = History.until_stopped(rounds, settings)
        best_weights = weight_paths[run.name][history.best_round - 1]
        fits[run] = FitResult(
            LinearSplines(KNOTS[run.family], best_weights.tolist()), history
        )
    yield fits


def _build_design_matrix(features: np.ndarray, knots: Sequence[float]) -> np.ndarray:
    hinge_terms = (np.maximum(features - knot, 0) for knot in knots)
    return np.column_stack([np.ones(len(features)), features, *hinge_terms])


def _moments(cross_products: np.ndarray) -> np.ndarray:
    """Return the second-moment matrix, headcount last. The first cross product is the row count."""
    return (
        cross_products.reshape(-1, math.isqrt(len(cross_products))) / cross_products[0]
    )


def _solve(moments: np.ndarray, family: str, settings: TrainSettings) -> np.ndarray:
    """Return the weights after each round. The intercept is never penalized."""
    gram, target = moments[:-1, :-1], moments[:-1, -1]
    num_slopes = (len(target) - 1) // (1 + len(KNOTS[family]))
    if family == "ridge":
        num_rounds = 1
        penalties = [settings.weight_decay / 2] * num_slopes
    else:
        num_hinges = len(target) - 1 - num_slopes
        num_rounds = settings.rounds
        penalties = [SLOPE_PENALTY] * num_slopes + [KNOT_PENALTY] * num_hinges
    inverse = np.linalg.pinv(gram + np.diag([0.0, *penalties]), hermitian=True)
    weight_path, weights = [], np.zeros(len(target))
    for _ in range(num_rounds):
        weights = weights + inverse @ (target - gram @ weights)
        weight_path.append(weights)
    return np.stack(weight_path)


def _compute_round_metrics(
    weight_path: np.ndarray, moments: np.ndarray, error_sums: np.ndarray | None
) -> Iterator[RoundMetrics]:
    sums_per_round = (
        [None] * len(weight_path)
        if error_sums is None
        else error_sums.reshape(len(weight_path), -1)
    )
    for weights, sums in zip(weight_path, sums_per_round):
        residual_coefs = np.append(-weights, 1.0)
        yield RoundMetrics(
            max(float(residual_coefs @ moments @ residual_coefs), 0.0),
            *compute_validation_metrics(sums)
        )

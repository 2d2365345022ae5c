"""Adam (Kingma and Ba, 2015) with state kept across epochs, and its learning rate schedule."""

import base64
import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

MAX_GRADIENT_NORM = 1.0
ADAM_DECAYS = (0.9, 0.999)
ADAM_EPSILON = 1e-8

# An epoch counts as an improvement only if its loss is below this fraction of the loss at the
# last improvement.
PLATEAU_LOSS_RATIO = 0.9999
PLATEAU_EPOCHS_PER_HALVING = 6

# Weight decay shrinks unused weights to subnormal floats, which are very slow on CPUs, so tiny
# weights are periodically flushed to zero.
_WEIGHT_FLUSH_THRESHOLD = 1e-10
_STEPS_PER_FLUSH = 50


@dataclass
class Adam:
    """Optimizer state: first (``mean``) and second (``square``) moments, and the step count."""

    mean: np.ndarray
    square: np.ndarray
    steps: int = 0

    def copy(self) -> "Adam":
        """Return a deep copy of the optimizer state."""
        return Adam(self.mean.copy(), self.square.copy(), self.steps)

    def step(
        self,
        weights: np.ndarray,
        gradient: np.ndarray,
        learning_rate: float,
        weight_decay: np.ndarray,
    ) -> None:
        """Update ``weights`` in place. The gradient is clipped before weight decay is added."""
        self.steps += 1
        beta1, beta2 = ADAM_DECAYS
        adjusted_grad = gradient / max(
            1.0, float(np.linalg.norm(gradient)) / MAX_GRADIENT_NORM
        )
        adjusted_grad += weight_decay * weights
        self.mean *= beta1
        self.mean += (1 - beta1) * adjusted_grad
        adjusted_grad *= adjusted_grad
        self.square *= beta2
        self.square += (1 - beta2) * adjusted_grad
        bias_correction = math.sqrt(1 - beta2**self.steps)
        update = np.sqrt(self.square, out=adjusted_grad)
        update += ADAM_EPSILON * bias_correction
        np.divide(self.mean, update, out=update)
        update *= learning_rate * bias_correction / (1 - beta1**self.steps)
        weights -= update
        if self.steps % _STEPS_PER_FLUSH == 0:
            flush_mask = np.abs(weights) < _WEIGHT_FLUSH_THRESHOLD
            weights[flush_mask] = self.mean[flush_mask] = self.square[flush_mask] = 0

    def save(self) -> dict:
        """Serialize the optimizer state to a JSON-compatible dict."""
        return {
            "mean": as_text(self.mean),
            "square": as_text(self.square),
            "steps": self.steps,
        }

    @classmethod
    def load(cls, saved: dict) -> "Adam":
        """Restore the optimizer state from the output of :meth:`save`."""
        return cls(from_text(saved["mean"]), from_text(saved["square"]), saved["steps"])


def compute_learning_rate(
    initial_rate: float, val_losses: Iterable[float | None]
) -> float:
    """Return the reduce-on-plateau learning rate, given each epoch's validation loss.

    The rate halves after every six consecutive epochs without improvement. Epochs without
    validation don't count toward a plateau.
    """
    learning_rate = initial_rate
    best_loss = None
    plateau_epochs = 0
    for loss in val_losses:
        if best_loss is None or loss < PLATEAU_LOSS_RATIO * best_loss:
            best_loss, plateau_epochs = loss, 0
        elif (plateau_epochs := plateau_epochs + 1) % PLATEAU_EPOCHS_PER_HALVING == 0:
            learning_rate /= 2
    return learning_rate


def as_text(values: np.ndarray) -> str:
    """Base64-encode an array as little-endian float32 values."""
    return base64.b64encode(values.astype("<f4")).decode()


def from_text(serialized: str | list[float]) -> np.ndarray:
    """Decode the output of :func:`as_text` to a float32 array. Also accepts a list of numbers."""
    values = (
        np.frombuffer(base64.b64decode(serialized), "<f4")
        if isinstance(serialized, str)
        else serialized
    )
    return np.array(values, np.float32)

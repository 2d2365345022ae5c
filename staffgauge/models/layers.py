"""Forward and backward passes over one mini-batch for the three network architectures.

A layer reads its weights from a slice of one flat vector. Its forward pass returns the output and
a backward function that takes the output gradient, writes the layer's weight gradient into a slice
of the same shape, and returns the input gradient. ``rng`` is only passed during training.
"""

from collections.abc import Callable
from itertools import accumulate, pairwise

import numpy as np

ARCHITECTURES = ("mlp", "resnet", "attention")
RESIDUAL_BLOCKS = 3

Rng = np.random.Generator | None
ForwardResult = tuple[np.ndarray, Callable[[np.ndarray, np.ndarray], np.ndarray]]


def _column_sums(*factors: np.ndarray) -> np.ndarray:
    return np.einsum(",".join(["ij"] * len(factors)) + "->j", *factors)


class Layer:
    """Base class for layers, with no weights by default."""

    size = 0

    def initial(self, rng: np.random.Generator) -> np.ndarray:
        """Return the initial weights."""
        return np.zeros(self.size)

    def learned(self) -> np.ndarray:
        """Return a mask that is True for trainable parameters and False for running statistics."""
        return np.ones(self.size, bool)


class Linear(Layer):
    """A fully connected layer; the last row of its weight matrix is the bias."""

    def __init__(self, in_features: int, out_features: int):
        self.inputs = in_features
        self.outputs = out_features
        self.size = (in_features + 1) * out_features

    def initial(self, rng: np.random.Generator) -> np.ndarray:
        return rng.uniform(-1, 1, self.size) / self.inputs**0.5

    def __call__(self, weights: np.ndarray, x: np.ndarray, rng: Rng) -> ForwardResult:
        matrix = weights.reshape(-1, self.outputs)

        def backward(grad_output: np.ndarray, grad_weights: np.ndarray) -> np.ndarray:
            grad_matrix = grad_weights.reshape(matrix.shape)
            np.matmul(x.T, grad_output, out=grad_matrix[:-1])
            grad_matrix[-1] = _column_sums(grad_output)
            return grad_output @ matrix[:-1].T

        return x @ matrix[:-1] + matrix[-1], backward


class Output(Linear):
    """The final linear layer, with a single output.

    Its inputs are non-negative, so its weights are initialized with alternating signs. A narrow
    network initialized mostly with one sign would take many epochs to move its output the other way.
    """

    def __init__(self, in_features: int):
        super().__init__(in_features, 1)

    def initial(self, rng: np.random.Generator) -> np.ndarray:
        return np.abs(super().initial(rng)) * (-1) ** np.arange(self.size)


class SelfAttention(Linear):
    """Query, key and value projections over a single token.

    The softmax of a single score is always 1, so the output is just the value projection.
    """

    def __init__(self, width: int):
        super().__init__(width, width)
        self.value, self.size = slice(2 * self.size, None), 3 * self.size

    def __call__(self, weights: np.ndarray, x: np.ndarray, rng: Rng) -> ForwardResult:
        output, backward = super().__call__(weights[self.value], x, rng)
        return output, lambda grad_output, grad_weights: backward(
            grad_output, grad_weights[self.value]
        )


class BatchNorm(Layer):
    """Batch normalization (Ioffe and Szegedy, 2015). Inference uses the running statistics."""

    momentum, epsilon = 0.1, 1e-5

    def __init__(self, width: int):
        self.width, self.size = width, 4 * width

    def initial(self, rng: np.random.Generator) -> np.ndarray:
        return np.repeat([1.0, 0.0, 0.0, 1.0], self.width)

    def learned(self) -> np.ndarray:
        return np.repeat([True, True, False, False], self.width)

    def __call__(self, weights: np.ndarray, x: np.ndarray, rng: Rng) -> ForwardResult:
        gamma, beta, running_mean, running_variance = weights.reshape(4, -1)
        batch_size = len(x)
        use_batch_stats = rng is not None and len(x) > 1
        mean = _column_sums(x) / batch_size if use_batch_stats else running_mean
        centred = x - mean
        variance = (
            _column_sums(centred, centred) / batch_size
            if use_batch_stats
            else running_variance
        )
        if use_batch_stats:
            running_mean += self.momentum * (mean - running_mean)
            running_variance += self.momentum * (
                variance * batch_size / (batch_size - 1) - running_variance
            )
        inv_std = 1 / np.sqrt(variance + self.epsilon)

        def backward(grad_output: np.ndarray, grad_weights: np.ndarray) -> np.ndarray:
            grads = grad_weights.reshape(4, -1)
            grads[0], grads[1] = _column_sums(
                grad_output, centred
            ) * inv_std, _column_sums(grad_output)
            if use_batch_stats:
                grad_output = (
                    grad_output
                    - centred * (grads[0] * inv_std / batch_size)
                    - grads[1] / batch_size
                )
            return grad_output * (gamma * inv_std)

        return centred * (gamma * inv_std) + beta, backward


class ReLUDropout(Layer):
    """A rectified linear unit, followed by dropout during training."""

    def __init__(self, dropout: float = 0.0):
        self.dropout = dropout

    def __call__(self, weights: np.ndarray, x: np.ndarray, rng: Rng) -> ForwardResult:
        mask, keep_prob = x > 0, 1.0
        if rng is not None and self.dropout:
            keep_prob = 1 - self.dropout
            mask &= rng.random(x.shape, np.float32) < keep_prob
        scaled_mask = mask.astype(x.dtype) * (1 / keep_prob)
        return (
            x * scaled_mask,
            lambda grad_output, grad_weights: grad_output * scaled_mask,
        )


class Sequential(Layer):
    """Layers applied in sequence. ``shortcut`` adds a residual connection from input to output."""

    def __init__(self, *layers: Layer, shortcut: bool = False):
        offsets = list(accumulate((layer.size for layer in layers), initial=0))
        self.parts = [
            (layer, slice(*span)) for layer, span in zip(layers, pairwise(offsets))
        ]
        self.size, self.shortcut = offsets[-1], shortcut

    def initial(self, rng: np.random.Generator) -> np.ndarray:
        return np.concatenate([layer.initial(rng) for layer, _ in self.parts])

    def learned(self) -> np.ndarray:
        return np.concatenate([layer.learned() for layer, _ in self.parts])

    def __call__(self, weights: np.ndarray, x: np.ndarray, rng: Rng) -> ForwardResult:
        output, backward_steps = x, []
        for layer, weight_slice in self.parts:
            output, layer_backward = layer(weights[weight_slice], output, rng)
            backward_steps.append((layer_backward, weight_slice))

        def backward(grad_output: np.ndarray, grad_weights: np.ndarray) -> np.ndarray:
            grad_input = grad_output
            for layer_backward, weight_slice in reversed(backward_steps):
                grad_input = layer_backward(grad_input, grad_weights[weight_slice])
            return grad_input + grad_output if self.shortcut else grad_input

        return output + x if self.shortcut else output, backward


def build_layers(
    architecture: str, num_features: int, width: int, dropout: float
) -> Sequential:
    """Build one of the :data:`ARCHITECTURES`, with ``num_features`` inputs and one linear output."""

    def build_hidden(
        in_features: int, out_features: int, dropout: float = dropout
    ) -> Sequential:
        return Sequential(
            Linear(in_features, out_features),
            BatchNorm(out_features),
            ReLUDropout(dropout),
        )

    if architecture == "resnet":
        residual_block = Sequential(
            build_hidden(width, width),
            Linear(width, width),
            BatchNorm(width),
            shortcut=True,
        )
        blocks = [residual_block, ReLUDropout()] * RESIDUAL_BLOCKS
        return Sequential(
            build_hidden(num_features, width, dropout=0.0), *blocks, Output(width)
        )
    stem = {
        "mlp": build_hidden(num_features, width),
        "attention": Sequential(Linear(num_features, width), SelfAttention(width)),
    }[architecture]
    half, quarter = width // 2, width // 4
    return Sequential(
        stem, build_hidden(width, half), build_hidden(half, quarter), Output(quarter)
    )

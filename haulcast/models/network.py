"""Forward and backward passes of a feed-forward network, as run by one task on one batch.

All weights of a network are stored in one flat vector, which makes them easy to broadcast, average and save. A layer's
`forward` returns its output and a backward function that maps the output gradient to the input and parameter gradients.
That function may be called only once, and may modify its argument in place, because narrow layers are memory-bound.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# NumPy copies operands into buffers of this many values, unless it can iterate over at least as many contiguously.
_BROADCAST_BLOCK_SIZE = 8192
# BLAS multiplies matrices directly up to about this many multiplications, and repacks larger ones first.
_MAX_DIRECT_MATMUL_OPS = 1 << 19
_MIN_BLOCK_ROWS = 64
# The optimiser updates this many weights at a time, so that intermediate values fit in the CPU cache.
_WEIGHT_CHUNK_SIZE = 1 << 15

# Each activation function, and its derivative in terms of its output.
_ACTIVATIONS = {
    "linear": (lambda z: z, lambda y: 1),
    "relu": (
        lambda z: _apply_per_unit(np.maximum, z, np.zeros(z.shape[1], z.dtype), out=z),
        lambda y: y > 0,
    ),
    "sigmoid": (lambda z: np.exp(-np.logaddexp(0, -z)), lambda y: y * (1 - y)),
}


def _column_sums(matrix: np.ndarray) -> np.ndarray:
    """Sum each column using a matrix product, which is several times faster than `sum(axis=0)` on narrow matrices."""
    return np.ones(len(matrix), matrix.dtype) @ matrix


def _apply_per_unit(
    ufunc: np.ufunc,
    matrix: np.ndarray,
    values: np.ndarray,
    out: np.ndarray | None = None,
) -> np.ndarray:
    """Apply `ufunc`, broadcasting one value per unit across rows. Narrow rows are processed twice as fast in blocks."""
    block_rows = 1 << ((_BROADCAST_BLOCK_SIZE - 1) // len(values)).bit_length()
    if len(matrix) % block_rows or len(matrix) < 4 * block_rows:
        return ufunc(matrix, values, out=out)
    blocked_shape = -1, block_rows, len(values)
    out = None if out is None else out.reshape(blocked_shape)
    return ufunc(
        matrix.reshape(blocked_shape), values[None].repeat(block_rows, 0), out=out
    ).reshape(matrix.shape)


def _blocked_matmul(matrix: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Compute `matrix @ kernel`. Small kernels use row blocks to avoid repacking, which takes a third of the time."""
    if len(kernel) == 1:
        return matrix * kernel
    block_rows = 1 << (_MAX_DIRECT_MATMUL_OPS // kernel.size // 2).bit_length()
    if (
        block_rows < _MIN_BLOCK_ROWS
        or len(matrix) % block_rows
        or len(matrix) < 4 * block_rows
    ):
        return matrix @ kernel
    return (
        matrix.reshape(-1, block_rows, len(kernel)) @ np.ascontiguousarray(kernel)
    ).reshape(len(matrix), -1)


@dataclass(frozen=True)
class TrainingContext:
    """Enables training mode. Holds the step's random generator and its batch's weight in running averages."""

    rng: np.random.Generator
    blend: float


@dataclass(frozen=True)
class Dense:
    """Fully connected layer. Its parameters are a kernel of shape (inputs, units) and a bias."""

    inputs: int
    units: int
    activation: str

    @property
    def shapes(self) -> tuple:
        return (self.inputs, self.units), (self.units,)

    def initial(self, rng: np.random.Generator) -> tuple:
        limit = math.sqrt(6 / (self.inputs + self.units))
        return rng.uniform(-limit, limit, self.shapes[0]), np.zeros(self.units)

    def forward(self, parameters, x, training):
        kernel, bias = parameters
        activate, derivative = _ACTIVATIONS[self.activation]
        y = _blocked_matmul(x, kernel)
        y = activate(_apply_per_unit(np.add, y, bias, out=y))
        # A following BatchNorm overwrites the output, so compute the derivative up front when training.
        activation_grad = derivative(y) if training else None

        def backward(gradient, needs_input_grad=True):
            nonlocal x
            gradient *= activation_grad if training else derivative(y)
            param_grads = x.T @ gradient, _column_sums(gradient)
            # Release the inputs before allocating their gradient.
            x = None
            return (
                _blocked_matmul(gradient, kernel.T) if needs_input_grad else None
            ), param_grads

        return y, backward


@dataclass(frozen=True)
class BatchNorm:
    """Batch normalisation. Its parameters are gamma, beta, and the running mean and variance used for inference.

    It overwrites the output of the preceding dense layer.
    """

    units: int
    epsilon = 1e-3

    @property
    def shapes(self) -> tuple:
        return ((self.units,),) * 4

    def initial(self, rng: np.random.Generator) -> tuple:
        return (
            np.ones(self.units),
            np.zeros(self.units),
            np.zeros(self.units),
            np.ones(self.units),
        )

    def as_affine(self, parameters) -> tuple[np.ndarray, np.ndarray]:
        gamma, beta, mean, variance = parameters
        scale = gamma / np.sqrt(variance + self.epsilon)
        return scale, beta - scale * mean

    def forward(self, parameters, x, training):
        if training is None:
            scale, offset = self.as_affine(parameters)
            return (
                _apply_per_unit(
                    np.add, _apply_per_unit(np.multiply, x, scale, out=x), offset, out=x
                ),
                None,
            )
        gamma, beta, running_mean, running_variance = parameters
        mean = _column_sums(x) / len(x)
        centred = _apply_per_unit(np.subtract, x, mean, out=x)
        variance = np.einsum("ij,ij->j", centred, centred) / len(x)
        running_mean += training.blend * (mean - running_mean)
        running_variance += training.blend * (variance - running_variance)
        inv_std = 1 / np.sqrt(variance + self.epsilon)

        def backward(gradient):
            gamma_grad = np.einsum("ij,ij->j", gradient, centred) * inv_std
            beta_grad = _column_sums(gradient)
            gradient -= _apply_per_unit(
                np.multiply, centred, gamma_grad * inv_std / len(x), out=centred
            )
            _apply_per_unit(np.subtract, gradient, beta_grad / len(x), out=gradient)
            return _apply_per_unit(
                np.multiply, gradient, gamma * inv_std, out=gradient
            ), (gamma_grad, beta_grad)

        y = _apply_per_unit(np.multiply, centred, gamma * inv_std)
        return _apply_per_unit(np.add, y, beta, out=y), backward


class _ParameterlessLayer:
    shapes = ()

    def initial(self, rng: np.random.Generator) -> tuple:
        return ()


@dataclass(frozen=True)
class Dropout(_ParameterlessLayer):
    """Zeroes a random fraction of the units during training. It overwrites the preceding BatchNorm's output."""

    rate: float

    def forward(self, parameters, x, training):
        if training is None:
            return x, None
        # Sixteen bits per sample are enough, and generating floats would cost more than the layer's matrix product.
        samples = (
            training.rng.bit_generator.random_raw(x.size // 4 + 1)
            .view(np.uint16)[: x.size]
            .reshape(x.shape)
        )
        keep_mask = samples >= round(self.rate * 2**16)

        def apply_dropout(values):
            values *= keep_mask
            return np.multiply(values, 1 / (1 - self.rate), out=values)

        return apply_dropout(x), lambda gradient: (apply_dropout(gradient), ())


@dataclass(frozen=True)
class Reshape(_ParameterlessLayer):
    """Reshapes values into rows of `width`. Between two Reshape layers, a grid has one matrix row per cell."""

    width: int

    def forward(self, parameters, x, training):
        return x.reshape(-1, self.width), lambda gradient: (
            gradient.reshape(x.shape),
            (),
        )


@dataclass(frozen=True)
class RowPairs(_ParameterlessLayer):
    """Appends to each cell the channels of the cell below, so that a dense layer acts as a 2x1 convolution."""

    rows: int
    columns: int

    def forward(self, parameters, x, training):
        grid = x.reshape(-1, self.rows, self.columns, x.shape[1])
        below = np.concatenate([grid[:, 1:], np.zeros_like(grid[:, :1])], axis=1)

        def backward(gradient):
            input_grad, below_grad = np.split(
                gradient.reshape(*grid.shape[:3], -1), 2, axis=3
            )
            input_grad = input_grad.copy()
            input_grad[:, 1:] += below_grad[:, :-1]
            return input_grad.reshape(x.shape), ()

        return np.concatenate([grid, below], axis=3).reshape(len(x), -1), backward


@dataclass(frozen=True)
class MaxPool(_ParameterlessLayer):
    """2x2 max pooling. A dimension of size 1 is not pooled, and leftover cells at an edge are dropped."""

    rows: int
    columns: int

    @property
    def pooled(self) -> tuple[int, int]:
        return max(self.rows // 2, 1), max(self.columns // 2, 1)

    def forward(self, parameters, x, training):
        grid = x.reshape(-1, self.rows, self.columns, x.shape[1])
        window_slices = [
            np.s_[
                :,
                row_offset : 2 * self.pooled[0] : 2,
                col_offset : 2 * self.pooled[1] : 2,
            ]
            for row_offset in range(min(self.rows, 2))
            for col_offset in range(min(self.columns, 2))
        ]
        y = np.maximum.reduce([grid[window_slice] for window_slice in window_slices])

        def backward(gradient):
            input_grad = np.zeros_like(grid)
            remaining_grad = gradient.reshape(y.shape)
            for window_slice in window_slices:
                input_grad[window_slice] = remaining_grad * (grid[window_slice] == y)
                remaining_grad = remaining_grad - input_grad[window_slice]
            return input_grad.reshape(x.shape), ()

        return y.reshape(-1, x.shape[1]), backward


@dataclass(frozen=True)
class Network:
    """A sequential stack of layers. It holds no weights, so one network can be reused across training runs."""

    layers: tuple

    @property
    def size(self) -> int:
        return sum(math.prod(shape) for layer in self.layers for shape in layer.shapes)

    @cached_property
    def _places(self) -> list[list[tuple[slice, tuple]]]:
        layouts, start = [], 0
        for layer in self.layers:
            layouts.append([])
            for shape in layer.shapes:
                layouts[-1].append((slice(start, start + math.prod(shape)), shape))
                start += math.prod(shape)
        return layouts

    def parameters(self, weights: np.ndarray) -> list[list[np.ndarray]]:
        """Return each layer's parameters as views of the flat weight vector."""
        return [
            [weights[param_slice].reshape(shape) for param_slice, shape in layout]
            for layout in self._places
        ]

    def initial(self, rng: np.random.Generator) -> np.ndarray:
        """Initialise random weights for inputs that are between 0 and 1, or have unit variance.

        BatchNorm cancels the weight scale of the preceding layer, so that scale only sets its effective learning rate
        and is the same at any width. A quarter of such a layer's units get their activation threshold at a random point
        in the input range. The rest start active and pass the signal through unchanged, so a deep network is useful
        after tens of steps.
        """
        weights = np.concatenate(
            [values.ravel() for layer in self.layers for values in layer.initial(rng)]
        )
        for parameters, next_layer in zip(
            self.parameters(weights), self.layers[1:], strict=False
        ):
            if isinstance(next_layer, BatchNorm):
                kernel, bias = parameters
                kernel[:] = rng.uniform(-0.07, 0.07, kernel.shape)
                bias[:] = np.where(
                    np.arange(len(bias)) % 4,
                    2.0,
                    -(kernel * rng.random(kernel.shape)).sum(axis=0),
                )
        return weights

    def outputs(self, weights: np.ndarray, x: np.ndarray) -> np.ndarray:
        for layer, parameters in zip(
            self.layers, self.parameters(weights), strict=True
        ):
            x, _ = layer.forward(parameters, x, None)
        return x

    def forward(
        self, weights: np.ndarray, x: np.ndarray, training: TrainingContext | None
    ):
        """Return the outputs and a function that maps their gradient to the input (optional) and weight gradients."""
        backward_fns = []
        for layer, parameters in zip(
            self.layers, self.parameters(weights), strict=True
        ):
            x, fn = layer.forward(parameters, x, training)
            backward_fns.append(fn)

        def backward(
            gradient: np.ndarray, needs_input_grad: bool = True
        ) -> tuple[np.ndarray | None, np.ndarray]:
            weight_grad = np.zeros_like(weights)
            pending = self.parameters(weight_grad)
            # Release each closure after calling it, so that the next one reuses its memory while it is in the CPU cache.
            while backward_fns and gradient is not None:
                fn, grad_views = backward_fns.pop(), pending.pop()
                gradient, param_grads = (
                    fn(gradient)
                    if needs_input_grad or any(pending)
                    else fn(gradient, needs_input_grad=False)
                )
                for grad_view, param_grad in zip(grad_views, param_grads, strict=False):
                    grad_view[...] = param_grad
            return gradient, weight_grad

        return x, backward

    def frozen(self, weights: np.ndarray) -> tuple["Network", np.ndarray]:
        """Return an equivalent inference network and weights: no dropout, each BatchNorm folded into the next layer."""
        layers = []
        folded_weights = []
        scale = None
        offset = None
        for layer, parameters in zip(
            self.layers, self.parameters(weights.astype(np.float64)), strict=True
        ):
            if isinstance(layer, BatchNorm):
                scale, offset = layer.as_affine(parameters)
            elif not isinstance(layer, Dropout):
                if scale is not None:
                    kernel, bias = parameters
                    parameters, scale = (
                        scale[:, None] * kernel,
                        bias + offset @ kernel,
                    ), None
                layers.append(layer)
                folded_weights += [values.ravel() for values in parameters]
        return Network(tuple(layers)), np.concatenate(folded_weights)


def adam_step(
    state: np.ndarray,
    gradient: np.ndarray,
    learning_rate: float,
    step: int,
    nesterov: bool = False,
) -> None:
    """Apply Adam or Nadam update number `step` (1-based) in place. `state` stacks the weights and both moments."""
    for chunk in (
        slice(start, start + _WEIGHT_CHUNK_SIZE)
        for start in range(0, len(gradient), _WEIGHT_CHUNK_SIZE)
    ):
        (weights, first_moment, second_moment), chunk_grad = (
            state[:, chunk],
            gradient[chunk],
        )
        buffer = chunk_grad - first_moment
        first_moment += np.multiply(buffer, 0.1, out=buffer)
        np.subtract(np.square(chunk_grad, out=buffer), second_moment, out=buffer)
        second_moment += np.multiply(buffer, 0.001, out=buffer)
        if nesterov:
            update = (0.9 * first_moment) / (1 - 0.9 ** (step + 1)) + (
                0.1 * chunk_grad
            ) / (1 - 0.9**step)
        else:
            update = first_moment / (1 - 0.9**step)
        np.sqrt(np.divide(second_moment, 1 - 0.999**step, out=buffer), out=buffer)
        update *= learning_rate
        update /= np.add(buffer, 1e-7, out=buffer)
        weights -= update


def init_adam_state(weights: np.ndarray) -> np.ndarray:
    return np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)])

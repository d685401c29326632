"""Dense-network arithmetic on NumPy arrays: forward pass, losses and gradients.

These kernels run inside Spark tasks on Arrow batches (see
:mod:`strandline.operators.network`); each call handles one batch of rows for
one network.  A network is a list of layers ``(W, b, activation)`` with ``W`` of
shape ``(outputs, inputs)``; a layer without ``W`` and ``b`` (None) only activates.  The activation ``softmax`` normalises the layer's
outputs; every other activation applies element-wise.

Activations and losses are named or given as NumPy functions: an activation maps an array to
an equally shaped one, a loss maps predictions and targets to a loss per output.  The slopes
of given functions are taken numerically.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Activation = str | Callable[[np.ndarray], np.ndarray]
Loss = str | Callable[[np.ndarray, np.ndarray], np.ndarray]
Layer = tuple[np.ndarray | None, np.ndarray | None, Activation]

#: Half the step of numerical slopes.
DELTA = 0.001


def _sigmoid(x: np.ndarray) -> np.ndarray:
    out = np.empty_like(x, dtype=float)
    pos = x >= 0
    out[pos] = 1.0 / (1.0 + np.exp(-x[pos]))
    ex = np.exp(x[~pos])
    out[~pos] = ex / (1.0 + ex)
    return out


def activate(name: Activation, x: np.ndarray) -> np.ndarray:
    if callable(name):
        return name(x)
    if name == "linear":
        return x.astype(float, copy=False)
    if name == "sign":
        return np.sign(x).astype(float)
    if name == "tanh":
        return np.tanh(x)
    if name == "hard_tanh":
        return np.clip(x, -1.0, 1.0).astype(float)
    if name == "softsign":
        return x / (1.0 + np.abs(x))
    if name == "sigmoid":
        return _sigmoid(x)
    if name == "softplus":
        return np.maximum(x, 0.0) + np.log1p(np.exp(-np.abs(x)))
    if name == "relu":
        return np.where(x < 0, 0.0, x).astype(float)
    if name == "swish":
        return x * _sigmoid(x)
    if name == "softmax":
        shifted = np.exp(x - x.max(axis=1, keepdims=True))
        return shifted / shifted.sum(axis=1, keepdims=True)
    raise ValueError(f"unknown activation {name!r}")


def activation_slope(name: Activation, x: np.ndarray) -> np.ndarray:
    """Derivative of an element-wise activation at its input ``x``."""
    if callable(name):
        return (name(x + DELTA) - name(x - DELTA)) / (2 * DELTA)
    if name == "linear":
        return np.ones_like(x, dtype=float)
    if name == "sign":
        return np.zeros_like(x, dtype=float)
    if name == "tanh":
        return 1.0 - np.tanh(x) ** 2
    if name == "hard_tanh":
        return ((x > -1.0) & (x < 1.0)).astype(float)
    if name == "softsign":
        return 1.0 / (1.0 + np.abs(x)) ** 2
    if name == "sigmoid":
        s = _sigmoid(x)
        return s * (1.0 - s)
    if name == "softplus":
        return _sigmoid(x)
    if name == "relu":
        return (x > 0).astype(float)
    if name == "swish":
        s = _sigmoid(x)
        return s + x * s * (1.0 - s)
    raise ValueError(f"no element-wise slope for activation {name!r}")


def pseudo_log(x: np.ndarray, eps: float) -> np.ndarray:
    """ln(x) for x >= eps, else the tangent line ln(eps) + (x - eps) / eps."""
    safe = np.where(x >= eps, x, eps)
    return np.where(x >= eps, np.log(safe), np.log(eps) + (x - eps) / eps)


def pseudo_log_slope(x: np.ndarray, eps: float) -> np.ndarray:
    return np.where(x >= eps, 1.0 / np.where(x >= eps, x, eps), 1.0 / eps)


def loss_rows(name: Loss, p: np.ndarray, y: np.ndarray, eps: float = 1e-4) -> np.ndarray:
    """Loss per row, summed over outputs."""
    if callable(name):
        per = name(p, y)
    elif name in ("mean_squared_error", "squared"):
        per = (p - y) ** 2
    elif name in ("mean_absolute_error", "absolute"):
        per = np.abs(p - y)
    elif name == "hinge":
        per = np.maximum(0.0, 1.0 - p * y)
    elif name == "binary_crossentropy":
        per = -y * pseudo_log(p, eps) - (1.0 - y) * pseudo_log(1.0 - p, eps)
    elif name == "categorical_crossentropy":
        per = -y * pseudo_log(p, eps)
    else:
        raise ValueError(f"unknown loss {name!r}")
    return per.sum(axis=1)


def loss_slope(name: Loss, p: np.ndarray, y: np.ndarray, eps: float = 1e-4) -> np.ndarray:
    """Derivative of the per-row loss with respect to each prediction."""
    if callable(name):
        return (name(p + DELTA, y) - name(p - DELTA, y)) / (2 * DELTA)
    if name in ("mean_squared_error", "squared"):
        return 2.0 * (p - y)
    if name in ("mean_absolute_error", "absolute"):
        return np.sign(p - y)
    if name == "hinge":
        return np.where(1.0 - p * y > 0, -y, 0.0)
    if name == "binary_crossentropy":
        return -y * pseudo_log_slope(p, eps) + (1.0 - y) * pseudo_log_slope(1.0 - p, eps)
    if name == "categorical_crossentropy":
        return -y * pseudo_log_slope(p, eps)
    raise ValueError(f"unknown loss {name!r}")


def forward(layers: list[Layer], x: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Layer inputs ``zs`` and outputs ``outs`` (``outs[0]`` is ``x``)."""
    outs, zs = [x], []
    for w, b, act in layers:
        z = outs[-1] if w is None else outs[-1] @ w.T + b
        zs.append(z)
        outs.append(activate(act, z))
    return zs, outs


def predict(layers: list[Layer], x: np.ndarray) -> np.ndarray:
    return forward(layers, x)[1][-1]


def gradients(
    layers: list[Layer], x: np.ndarray, y: np.ndarray, row_weight: np.ndarray, loss: Loss
) -> tuple[list[tuple[np.ndarray, np.ndarray]], float]:
    """Weighted sums over rows of the loss gradient, and the weighted loss sum.

    Activation slopes are taken at each layer's input.  Dividing by the total
    row weight gives the gradient of the weighted mean loss.
    """
    zs, outs = forward(layers, x)
    p = outs[-1]
    losses = loss_rows(loss, p, y)
    upstream = loss_slope(loss, p, y) * row_weight[:, None]
    grads: list[tuple] = [(None, None)] * len(layers)
    for k in range(len(layers) - 1, -1, -1):
        w, _, act = layers[k]
        if act == "softmax":
            s = outs[k + 1]
            dz = s * (upstream - (upstream * s).sum(axis=1, keepdims=True))
        elif act == "linear":
            dz = upstream
        elif act == "tanh":
            dz = upstream * (1.0 - outs[k + 1] ** 2)  # the slope follows from the output
        else:
            dz = upstream * activation_slope(act, zs[k])
        if w is None:
            upstream = dz
        else:
            grads[k] = (dz.T @ outs[k], dz.sum(axis=0))
            upstream = dz @ w
    return grads, float((losses * row_weight).sum())


def flatten(layers_or_grads) -> np.ndarray:
    parts = []
    for item in layers_or_grads:
        w, b = item[0], item[1]
        if w is None:
            continue
        parts.append(w.ravel())
        parts.append(b.ravel())
    return np.concatenate(parts) if parts else np.zeros(0)


def unflatten(vector: np.ndarray, shapes: list[tuple[int, int] | None]) -> list[tuple]:
    """Weights and biases of every layer; a layer without a shape has none."""
    out, at = [], 0
    for shape in shapes:
        if shape is None:
            out.append((None, None))
            continue
        outputs, inputs = shape
        w = vector[at : at + outputs * inputs].reshape(outputs, inputs)
        at += outputs * inputs
        b = vector[at : at + outputs]
        at += outputs
        out.append((w, b))
    return out


def glorot_uniform(shapes: list[tuple[int, int] | None], seed: int) -> list[tuple]:
    """Weights uniform within ``sqrt(6 / (inputs + outputs))`` of zero, biases 0; none for a layer without a shape."""
    rng = np.random.default_rng(seed)
    out = []
    for shape in shapes:
        if shape is None:
            out.append((None, None))
            continue
        outputs, inputs = shape
        limit = np.sqrt(6.0 / (inputs + outputs))
        out.append((rng.uniform(-limit, limit, size=(outputs, inputs)), np.zeros(outputs)))
    return out

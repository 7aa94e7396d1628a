"""Bidirectional gated recurrent layers in numpy: states, gradients through time
and the Adam update. Arrays are shaped (gate, row, unit); gates are update, reset
and candidate."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def squash(x: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """A rational curve close to tanh, at a third of its cost."""
    x = np.clip(x, -3, 3, out=out)
    square = x * x
    x *= square + 27
    square *= 9
    square += 27
    x /= square
    return x


def squash_slope(x: np.ndarray) -> np.ndarray:
    square = np.minimum(x * x, 9)
    return ((9 - square) / (3 + square)) ** 2 / 9


def init_layer(rng: np.random.Generator, hidden: int) -> dict[str, np.ndarray]:
    """Recurrent weights of both directions."""
    weights = {}
    for d in "fb":
        weights[f"u{d}"] = (rng.standard_normal((3, hidden, hidden)) / np.sqrt(hidden)).astype(np.float32)
        weights[f"c{d}"] = np.zeros(hidden, np.float32)
    return weights


def run_direction(inputs: Callable[[int, np.ndarray], None], steps: range, rows: int, u: np.ndarray, c: np.ndarray,
                  trace: list | None = None) -> np.ndarray:
    """States (step, row, unit) of one direction. ``inputs(t, out)`` writes the
    projected input of step t; with ``trace``, what the gradients need is kept."""
    hidden = u.shape[1]
    states = np.empty((len(steps), rows, hidden), np.float32)
    h, x, a = np.zeros((rows, hidden), np.float32), np.empty((3, rows, hidden), np.float32), np.empty((3, rows, hidden), np.float32)
    for t in steps:
        inputs(t, x)
        np.matmul(h, u, out=a)
        a[2] += c
        gates = x[:2] + a[:2]
        gates *= 0.5
        z, r = squash(gates) * 0.5 + 0.5
        x[2] += r * a[2]
        n = squash(x[2])
        if trace is not None:
            trace.append((h, z, r, n, gates, x[2].copy(), a[2].copy()))
        h = np.subtract(h, n, out=states[t])
        h *= z
        h += n
    return states


def direction_gradients(d_states: np.ndarray, steps: range, trace: list, u: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradients of the projected inputs (gate, step, row, unit), of u and of c."""
    d_inputs = np.zeros((3, *d_states.shape), np.float32)
    d_u, d_c, carried = np.zeros_like(u), np.zeros(u.shape[1], np.float32), 0
    for t, (h, z, r, n, gates, candidate, a) in zip(reversed(steps), reversed(trace)):
        d = d_states[t] + carried
        d_n = d * (1 - z) * squash_slope(candidate)
        slopes = squash_slope(gates) * 0.25
        d_a = np.stack([d * (h - n) * slopes[0], d_n * a * slopes[1], d_n * r])
        d_inputs[:2, t], d_inputs[2, t] = d_a[:2], d_n
        d_u += np.matmul(h.T, d_a)
        d_c += d_a[2].sum(axis=0)
        carried = d * z + np.matmul(d_a, u.transpose(0, 2, 1)).sum(axis=0)
    return d_inputs, d_u, d_c


def scattered(index: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    """Sum the rows of ``values`` by ``index``."""
    width = values.shape[-1]
    at = (index.ravel()[:, None] * width + np.arange(width)).ravel()
    return np.bincount(at, weights=values.ravel(), minlength=rows * width).reshape(rows, width).astype(np.float32)


class Adam:
    """Adam steps on a dictionary of arrays."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.count = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.count += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            mean, square = self.mean[k] / (1 - 0.9 ** self.count), self.square[k] / (1 - 0.99 ** self.count)
            self.weights[k] -= self.rate * mean / (np.sqrt(square) + 1e-8)

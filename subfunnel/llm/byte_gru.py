"""A small bidirectional gated recurrent network over bytes, in numpy.

Every position of a text gets a probability for each class.  The gates are
piecewise linear (clipped to 0..1) and new states are x / (1 + |x|), which keeps
a pass over many gigabytes of text cheap.  Arrays hold one column per text window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 64
PAD = 0
BATCH_WINDOWS = 2048


@dataclass
class ByteGru:
    """``table``: gate inputs by byte, ``state``: recurrent weights, both for the forward and the backward direction;
    ``out`` and ``bias``: the class layer over both directions' states."""

    table: list[np.ndarray]
    state: list[np.ndarray]
    out: np.ndarray
    bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [*self.table, *self.state, self.out, self.bias]


def new_network(hidden: int, classes: int, seed: int) -> ByteGru:
    rng = np.random.default_rng(seed)
    scale = 1 / np.sqrt(hidden)

    def table() -> np.ndarray:
        values = rng.normal(0, 0.3, (3 * hidden, 256))
        values[: 2 * hidden] += 0.5
        return values.astype(np.float32)

    return ByteGru(
        [table(), table()],
        [rng.normal(0, scale, (3 * hidden, hidden)).astype(np.float32) for _ in range(2)],
        rng.normal(0, scale, (classes, 2 * hidden)).astype(np.float32),
        np.zeros((classes, 1), np.float32),
    )


def _states(table: np.ndarray, weights: np.ndarray, windows: np.ndarray, steps: list | None = None) -> np.ndarray:
    """Hidden states (position, unit, window) of one direction; ``steps`` collects what the backward pass needs."""
    n = weights.shape[1]
    h = np.zeros((n, windows.shape[1]), np.float32)
    states = np.empty((len(windows), *h.shape), np.float32)
    for t, symbols in enumerate(windows):
        inputs, carried = np.take(table, symbols, axis=1, mode="clip"), weights @ h
        gates = inputs[: 2 * n]
        gates += carried[: 2 * n]
        np.clip(gates, 0, 1, out=gates)
        keep, reset = gates[:n], gates[n:]
        fresh = reset * carried[2 * n :]
        fresh += inputs[2 * n :]
        fresh /= 1 + np.abs(fresh)
        if steps is not None:
            steps.append((symbols, h, keep, reset, fresh, carried[2 * n :]))
        h = np.subtract(h, fresh, out=states[t])
        h *= keep
        h += fresh
    return states


def _state_gradients(table: np.ndarray, weights: np.ndarray, steps: list, upstream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagation through time: gradients of the byte table and the recurrent weights of one direction."""
    d_table, d_weights = np.zeros_like(table), np.zeros_like(weights)
    d_h = np.zeros_like(upstream[0])
    one_hot = np.eye(256, dtype=np.float32)
    for (symbols, before, keep, reset, fresh, carried), above in zip(reversed(steps), upstream[::-1]):
        d_h = d_h + above
        d_fresh = d_h * (1 - keep) * (1 - np.abs(fresh)) ** 2
        d_keep = d_h * (before - fresh) * ((keep > 0) & (keep < 1))
        d_reset = d_fresh * carried * ((reset > 0) & (reset < 1))
        d_table += np.concatenate([d_keep, d_reset, d_fresh]) @ one_hot[symbols]
        d_carried = np.concatenate([d_keep, d_reset, d_fresh * reset])
        d_weights += d_carried @ before.T
        d_h = d_h * keep + weights.T @ d_carried
    return d_table, d_weights


def _class_probabilities(net: ByteGru, forward: np.ndarray, backward: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Softmax by position (position, class, window); zeros where a window is padded."""
    n = forward.shape[1]
    scores = np.matmul(net.out[:, :n], forward)
    scores += np.matmul(net.out[:, n:], backward)
    scores += net.bias
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores *= (windows != PAD)[:, None, :] / scores.sum(axis=1, keepdims=True)
    return scores


def fit(windows: np.ndarray, labels: np.ndarray, classes: int, *, hidden: int, steps: int, batch: int = 192,
        rate: float = 0.01, seed: int = 7) -> ByteGru:
    """Train on ``windows`` (position, window) of uint8 with one class number per window; every position is a target."""
    net, rng = new_network(hidden, classes, seed), np.random.default_rng(seed)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters()]
    for step in range(1, steps + 1):
        pick = rng.integers(0, windows.shape[1], batch)
        x, target = windows[:, pick], labels[pick]
        forward_steps, backward_steps = [], []
        forward = _states(net.table[0], net.state[0], x, forward_steps)
        backward = _states(net.table[1], net.state[1], x[::-1], backward_steps)[::-1]
        d_scores = _class_probabilities(net, forward, backward, x)
        d_scores[:, target, np.arange(batch)] -= 1
        d_scores *= (x != PAD)[:, None, :] / np.float32(max(1, (x != PAD).sum()))
        both = np.concatenate([forward, backward], axis=1)
        d_states = np.matmul(net.out.T, d_scores)
        grads_f = _state_gradients(net.table[0], net.state[0], forward_steps, d_states[:, :hidden])
        grads_b = _state_gradients(net.table[1], net.state[1], backward_steps, d_states[::-1, hidden:])
        grads = [grads_f[0], grads_b[0], grads_f[1], grads_b[1],
                 np.einsum("tcb,thb->ch", d_scores, both, optimize=True), d_scores.sum(axis=(0, 2))[:, None]]
        norm = np.sqrt(sum(float((g * g).sum()) for g in grads))
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for p, g, (mean, square) in zip(net.parameters(), grads, moments):
            g = g * min(1.0, 1 / (norm + 1e-9))
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            p -= (pace * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return net


def to_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Cut whole texts into padded windows (position, window); also each window's text number."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts], np.int64)
    padded = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW).T, np.repeat(np.arange(len(texts)), counts)


def pooled_probabilities(net: ByteGru, texts: list[bytes]) -> np.ndarray:
    """Mean class probabilities over all positions of each whole text; zeros for a text without bytes."""
    windows, owner = to_windows(texts)
    total = np.zeros((len(texts), len(net.bias)))
    for start in range(0, windows.shape[1], BATCH_WINDOWS):
        x = windows[:, start : start + BATCH_WINDOWS].astype(np.intp)
        forward = _states(net.table[0], net.state[0], x)
        backward = _states(net.table[1], net.state[1], x[::-1])[::-1]
        np.add.at(total, owner[start : start + BATCH_WINDOWS], _class_probabilities(net, forward, backward, x).sum(axis=0).T)
    return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)

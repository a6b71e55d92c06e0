"""A small bidirectional LSTM that labels every item of a sequence, in NumPy.

Sequences of all lengths are worked on together, one step at a time, the longest first, so none is padded.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_RATE = 0.01


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _steps(lengths: np.ndarray, backwards: bool) -> list[np.ndarray]:
    """The rows that each step reads: the next item of every sequence that still has one."""
    ends = np.cumsum(lengths)
    order = np.argsort(-lengths, kind="stable")
    left = lengths[order]
    first = ends[order] - 1 if backwards else ends[order] - left
    active = np.searchsorted(-left, -np.arange(left[0] if len(left) else 0), side="left")
    return [first[:n] - t if backwards else first[:n] + t for t, n in enumerate(active)]


@dataclass
class _Direction:
    """One LSTM layer; its gates stand in the order input, forget, output, candidate."""

    inputs: np.ndarray
    states: np.ndarray
    bias: np.ndarray

    def run(self, x: np.ndarray, steps: list[np.ndarray], tape: list | None = None) -> np.ndarray:
        size = len(self.states)
        given = x @ self.inputs + self.bias
        out = np.zeros((len(x), size), dtype=x.dtype)
        h = np.zeros((len(steps[0]) if steps else 0, size), dtype=x.dtype)
        c = np.zeros_like(h)
        for rows in steps:
            n = len(rows)
            z = given[rows] + h[:n] @ self.states
            gates, new = _sigmoid(z[:, : 3 * size]), np.tanh(z[:, 3 * size :])
            i, f, o = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :]
            before = h[:n].copy(), c[:n].copy()
            c[:n] = f * c[:n] + i * new
            seen = np.tanh(c[:n])
            h[:n] = o * seen
            out[rows] = h[:n]
            if tape is not None:
                tape.append((rows, i, f, o, new, seen, *before))
        return out

    def gradients(self, x: np.ndarray, tape: list, wanted: np.ndarray) -> list[np.ndarray]:
        """Gradients of the parameters, given that of the outputs."""
        size = len(self.states)
        on_z = np.zeros((len(x), 4 * size), dtype=x.dtype)
        on_states = np.zeros_like(self.states)
        on_h = np.zeros((len(tape[0][0]), size), dtype=x.dtype)
        on_c = np.zeros_like(on_h)
        for rows, i, f, o, new, seen, h, c in reversed(tape):
            n = len(rows)
            up = wanted[rows] + on_h[:n]
            cell = on_c[:n] + up * o * (1 - seen**2)
            dz = np.concatenate([cell * new * i * (1 - i), cell * c * f * (1 - f), up * seen * o * (1 - o), cell * i * (1 - new**2)], axis=1)
            on_c[:n] = cell * f
            on_h[:n] = dz @ self.states.T
            on_states += h.T @ dz
            on_z[rows] = dz
        return [x.T @ on_z, on_states, on_z.sum(axis=0)]


class SequenceLabeller:
    """Gives every item the probability of a label, from all items of its sequence."""

    def __init__(self, features: int, size: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.ways = [_Direction(draw(features, 4 * size), draw(size, 4 * size), np.zeros(4 * size, np.float32)) for _ in range(2)]
        self.weights = draw(2 * size, 1)
        self.offset = np.zeros(1, np.float32)

    def _parameters(self) -> list[np.ndarray]:
        return [p for way in self.ways for p in (way.inputs, way.states, way.bias)] + [self.weights, self.offset]

    def probabilities(self, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """``x`` holds the features of all sequences' items in order; ``lengths`` says how many each has."""
        lengths = lengths[lengths > 0]
        hidden = [way.run(x, _steps(lengths, back)) for way, back in zip(self.ways, (False, True))]
        return _sigmoid(np.concatenate(hidden, axis=1) @ self.weights + self.offset)[:, 0]

    def train(self, sequences: list[tuple[np.ndarray, np.ndarray]], epochs: int, batch: int = 32, seed: int = 0) -> None:
        """Fit to pairs of features and 0/1 labels by Adam with a falling rate."""
        rng = np.random.default_rng(seed)
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self._parameters()]
        turns = epochs * -(-len(sequences) // batch)
        turn = 0
        for _ in range(epochs):
            order = rng.permutation(len(sequences))
            for at in range(0, len(order), batch):
                own = [sequences[k] for k in order[at : at + batch]]
                x, y = np.concatenate([s[0] for s in own]), np.concatenate([s[1] for s in own])
                lengths = np.array([len(s[1]) for s in own])
                tapes: list[list] = [[], []]
                hidden = np.concatenate([w.run(x, _steps(lengths, b), t) for w, b, t in zip(self.ways, (False, True), tapes)], axis=1)
                error = (_sigmoid(hidden @ self.weights + self.offset) - y[:, None]).astype(np.float32) / len(y)
                back = np.split(error @ self.weights.T, 2, axis=1)
                slopes = [g for way, tape, wanted in zip(self.ways, tapes, back) for g in way.gradients(x, tape, wanted)]
                slopes += [hidden.T @ error, error.sum(axis=0)]
                turn += 1
                rate = _RATE * (1 - 0.95 * turn / turns)
                for p, g, (m, v) in zip(self._parameters(), slopes, moments):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.999**turn)) + 1e-8)

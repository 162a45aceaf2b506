"""A character tagger in NumPy: bidirectional LSTM with a conditional random field on top."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis, keepdims=True)) + top).squeeze(axis)


class SequenceTagger:
    """Tags sequences of symbols; arrays are laid out as (time, sequence)."""

    def __init__(self, symbols: int, tags: int, hidden: int = 24, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        draw = lambda *shape: (rng.standard_normal(shape) * 0.25).astype(np.float32)
        self.p = {"out": draw(2 * hidden, tags), "bias": np.zeros(tags, np.float32), "step": draw(tags, tags)}
        for way in "fb":
            self.p |= {f"in_{way}": draw(symbols, 4 * hidden), f"back_{way}": draw(hidden, 4 * hidden)}

    def _lstm(self, x: np.ndarray, way: str):
        """Hidden states of one direction, and what its gradient needs."""
        into, back, n = self.p[f"in_{way}"], self.p[f"back_{way}"], self.hidden
        h = c = np.zeros((x.shape[1], n), np.float32)
        states, seen = np.empty((*x.shape, n), np.float32), []
        for t in range(len(x)):
            z = into[x[t]] + h @ back
            gates, new = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            before, c_before = h, c
            c = gates[:, n : 2 * n] * c + gates[:, :n] * new
            squashed = np.tanh(c)
            h = states[t] = gates[:, 2 * n :] * squashed
            seen.append((before, c_before, gates, new, squashed))
        return states, seen

    def _lstm_gradient(self, x: np.ndarray, way: str, seen: list, d_states: np.ndarray, grad: dict) -> None:
        back, n = self.p[f"back_{way}"], self.hidden
        d_into, d_back = np.zeros_like(self.p[f"in_{way}"]), np.zeros_like(back)
        dh = dc = np.zeros(d_states.shape[1:], np.float32)
        for t in reversed(range(len(x))):
            before, c_before, gates, new, squashed = seen[t]
            i, f, o = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
            dh = dh + d_states[t]
            dc = dc + dh * o * (1 - squashed**2)
            d_gates = np.concatenate([dc * new, dc * c_before, dh * squashed], 1) * gates * (1 - gates)
            dz = np.concatenate([d_gates, dc * i * (1 - new**2)], 1)
            np.add.at(d_into, x[t], dz)
            d_back += before.T @ dz
            dh, dc = dz @ back.T, dc * f
        grad[f"in_{way}"], grad[f"back_{way}"] = d_into, d_back

    def emissions(self, x: np.ndarray) -> np.ndarray:
        """Score of each tag at each position, before transitions."""
        forward, backward = self._lstm(x, "f")[0], self._lstm(x[::-1], "b")[0][::-1]
        return np.concatenate([forward, backward], 2) @ self.p["out"] + self.p["bias"]

    def loss_and_gradient(self, x: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Mean negative log-likelihood of ``tags`` for symbols ``x``, and its gradient."""
        (forward, seen_f), (backward, seen_b) = self._lstm(x, "f"), self._lstm(x[::-1], "b")
        states = np.concatenate([forward, backward[::-1]], 2)
        scores, step, (steps, many) = states @ self.p["out"] + self.p["bias"], self.p["step"], x.shape
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + step, 1) + scores[t]
        for t in reversed(range(steps - 1)):
            behind[t] = _log_sum(step + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        each = np.arange(many)
        gold = sum(scores[t, each, tags[t]] for t in range(steps)) + step[tags[:-1], tags[1:]].sum(0)
        d_scores = np.exp(ahead + behind - total[:, None])
        pairs = np.exp(
            ahead[:-1, :, :, None] + step + (scores[1:] + behind[1:])[:, :, None, :] - total[:, None, None]
        ).sum((0, 1))
        np.add.at(pairs, (tags[:-1], tags[1:]), -1)
        d_scores[np.arange(steps)[:, None], each, tags] -= 1
        d_scores /= many
        d_states = d_scores @ self.p["out"].T
        grad = {"out": np.tensordot(states, d_scores, ((0, 1), (0, 1))), "bias": d_scores.sum((0, 1)), "step": pairs / many}
        self._lstm_gradient(x, "f", seen_f, d_states[:, :, : self.hidden], grad)
        self._lstm_gradient(x[::-1], "b", seen_b, d_states[::-1, :, self.hidden :], grad)
        return float((total - gold).mean()), grad

    def fit(self, x: np.ndarray, tags: np.ndarray, steps: int = 400, batch: int = 48, rate: float = 0.01) -> None:
        """Adam over random batches; the same input gives the same model."""
        rng, moved = np.random.default_rng(1), {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            chosen = rng.integers(0, x.shape[1], batch)
            _, grad = self.loss_and_gradient(x[:, chosen], tags[:, chosen])
            shrink = min(1.0, 5.0 / max(np.sqrt(sum(float((g**2).sum()) for g in grad.values())), 1e-9))
            fair = np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for k, g in grad.items():
                mean, square = moved[k]
                mean += 0.1 * (g * shrink - mean)
                square += 0.001 * ((g * shrink) ** 2 - square)
                self.p[k] -= rate * (1 - 0.9 * step / steps) * fair * mean / (np.sqrt(square) + 1e-8)

    def best_path(self, scores: np.ndarray) -> np.ndarray:
        """The likeliest tags for one sequence of emission scores (time x tag)."""
        best, came = scores[0], np.zeros(scores.shape, np.int64)
        for t in range(1, len(scores)):
            through = best[:, None] + self.p["step"]
            came[t] = through.argmax(0)
            best = through.max(0) + scores[t]
        path = [int(best.argmax())]
        for t in range(len(scores) - 1, 0, -1):
            path.append(int(came[t][path[-1]]))
        return np.array(path[::-1])

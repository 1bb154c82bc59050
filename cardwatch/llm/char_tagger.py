"""A character tagger in numpy: a bidirectional LSTM whose scores feed a CRF with learned transitions."""

from __future__ import annotations

import numpy as np

HIDDEN = 20


def _sigmoid(x):
    return 1 / (1 + np.exp(-x))


def _log_sum(x, axis):
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class Tagger:
    """Tags windows of equal length; inputs are arrays of character classes, one row per window."""

    def __init__(self, classes: int, tags: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        h = HIDDEN
        self.p = {
            **{f"in{d}": rng.normal(0, 0.3, (classes, 4 * h)) for d in "fb"},
            **{f"rec{d}": rng.normal(0, h**-0.5, (h, 4 * h)) for d in "fb"},
            "out": rng.normal(0, 0.2, (2 * h, tags)),
            "bias": np.zeros(tags),
            "next": np.zeros((tags, tags)),
        }
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _run(self, x, way, keep):
        """Hidden states of one direction, and what the backward pass needs."""
        h = c = np.zeros((len(x), HIDDEN), np.float32)
        states, trace = np.empty((*x.shape, HIDDEN), np.float32), []
        for t in range(x.shape[1]) if way == "f" else reversed(range(x.shape[1])):
            gates = self.p[f"in{way}"][x[:, t]] + h @ self.p[f"rec{way}"]
            sig, new = _sigmoid(gates[:, : 3 * HIDDEN]), np.tanh(gates[:, 3 * HIDDEN :])
            i, f, o = sig[:, :HIDDEN], sig[:, HIDDEN : 2 * HIDDEN], sig[:, 2 * HIDDEN :]
            before, c = c, f * c + i * new
            squashed = np.tanh(c)
            if keep:
                trace.append((t, h, before, i, f, o, new, squashed))
            h = o * squashed
            states[:, t] = h
        return states, trace

    def emissions(self, x, keep=False):
        forward, backward = self._run(x, "f", keep), self._run(x, "b", keep)
        states = np.concatenate([forward[0], backward[0]], 2)
        return states @ self.p["out"] + self.p["bias"], states, (forward[1], backward[1])

    def _sums(self, scores):
        """Log sums over all taggings of what lies before and after each place."""
        before, after = np.empty_like(scores), np.zeros_like(scores)
        before[:, 0] = scores[:, 0]
        for t in range(1, scores.shape[1]):
            before[:, t] = scores[:, t] + _log_sum(before[:, t - 1, :, None] + self.p["next"], 1)
        for t in reversed(range(scores.shape[1] - 1)):
            after[:, t] = _log_sum(self.p["next"] + (scores[:, t + 1] + after[:, t + 1])[:, None], 2)
        return before, after, _log_sum(before[:, -1], 1)

    def tag(self, x):
        """The best tagging of each window and how likely each of its tags is."""
        scores = self.emissions(x)[0]
        best, back = scores[:, 0], []
        for t in range(1, scores.shape[1]):
            ways = best[:, :, None] + self.p["next"]
            back.append(ways.argmax(1))
            best = ways.max(1) + scores[:, t]
        tags = [best.argmax(1)]
        for step in reversed(back):
            tags.append(step[np.arange(len(x)), tags[-1]])
        tags = np.stack(tags[::-1], 1)
        before, after, total = self._sums(scores)
        likely = np.exp(before + after - total[:, None, None])
        return tags, np.take_along_axis(likely, tags[..., None], 2)[..., 0]

    def _slopes(self, x, tags):
        """Gradients of the mean negative log-likelihood."""
        scores, states, traces = self.emissions(x, keep=True)
        before, after, total = self._sums(scores)
        wrong = np.exp(before + after - total[:, None, None])
        np.put_along_axis(wrong, tags[..., None], np.take_along_axis(wrong, tags[..., None], 2) - 1, 2)
        wrong = (wrong / len(x)).astype(np.float32)
        pair = before[:, :-1, :, None] + self.p["next"] + (scores[:, 1:] + after[:, 1:])[:, :, None] - total[:, None, None, None]
        slopes = {"next": np.exp(pair).sum((0, 1)) / len(x)}
        np.subtract.at(slopes["next"], (tags[:, :-1], tags[:, 1:]), 1 / len(x))
        slopes["out"] = np.tensordot(states, wrong, ((0, 1), (0, 1)))
        slopes["bias"] = wrong.sum((0, 1))
        to_states = wrong @ self.p["out"].T
        one_hot = np.eye(len(self.p["inf"]), dtype=np.float32)[x]
        for way, trace, part in zip("fb", traces, np.split(to_states, 2, 2), strict=True):
            rec = self.p[f"rec{way}"]
            slopes[f"rec{way}"], inputs = np.zeros_like(rec), np.empty((*x.shape, 4 * HIDDEN), np.float32)
            dh = dc = np.zeros((len(x), HIDDEN), np.float32)
            for t, h, old, i, f, o, new, squashed in reversed(trace):
                dh = dh + part[:, t]
                dc = dc + dh * o * (1 - squashed**2)
                gates = np.concatenate([dc * new * i * (1 - i), dc * old * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)], 1)
                inputs[:, t] = gates
                slopes[f"rec{way}"] += h.T @ gates
                dh, dc = gates @ rec.T, dc * f
            slopes[f"in{way}"] = np.tensordot(one_hot, inputs, ((0, 1), (0, 1)))
        return slopes

    def fit(self, x: np.ndarray, tags: np.ndarray, steps: int = 450, batch: int = 48, rate: float = 0.015, seed: int = 5) -> Tagger:
        """Learn from random batches of tagged windows; without windows the tagger stays as it is."""
        rng = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1 if len(x) else 1):
            part = rng.integers(0, len(x), batch)
            slopes = self._slopes(x[part], tags[part])
            norm = np.sqrt(sum(float((s**2).sum()) for s in slopes.values()))
            for k, slope in slopes.items():
                slope = slope * min(1, 5 / (norm + 1e-9))
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope**2
                move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                self.p[k] = (self.p[k] - rate * (1 - step / (steps + 1)) * move).astype(np.float32)
        return self

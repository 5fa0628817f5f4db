"""A small causal self-attention model over subword ids, trained and run in NumPy.

Ids are told apart by units: each frequent id is a unit of its own, and the others
form units of neighbours in the alphabet, within which the corpus-wide counts say
how likely an id is. The model predicts the next unit from the ones before it by
one attention layer with learned position biases.

Texts are laid end to end and read in overlapping windows: the first ``CONTEXT``
places of a window are context, the ``STRIDE`` after them are scored, so every
token is scored once. A mask keeps attention within the text and before the token.
"""

from __future__ import annotations

import numpy as np

CONTEXT = 8
STRIDE = 16
WIDTH = 32
UNITS = 128
OWN_UNITS = 96
STEPS = 600
BATCH = 96
PASS_RATE = 0.002
"""Step size when a fitted model goes on to learn from every place of the texts."""

_NEVER = np.float32(-1e9)
_ONES = np.ones(UNITS, np.float32)


class Units:
    """The units of a vocabulary, and each id's probability within its unit."""

    def __init__(self, tokens: list[str], counts: np.ndarray):
        weight = counts + 0.1
        by_count = np.argsort(-counts, kind="stable")
        self.of = np.zeros(len(tokens), np.int16)
        self.of[by_count[:OWN_UNITS]] = np.arange(len(by_count[:OWN_UNITS]))
        rest = np.array(sorted(by_count[OWN_UNITS:].tolist(), key=tokens.__getitem__), np.int64)
        if len(rest):
            share = np.cumsum(weight[rest]) / weight[rest].sum()
            self.of[rest] = OWN_UNITS + np.minimum((share * (UNITS - OWN_UNITS)).astype(np.int64), UNITS - OWN_UNITS - 1)
        self.log_within = (np.log(weight) - np.log(np.bincount(self.of, weight, UNITS))[self.of]).astype(np.float32)


def _windows(inputs: np.ndarray, text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray] | None]:
    """Units of the windows that score from ``starts`` on, and a mask for those that span several texts."""
    at = starts[:, None] + np.arange(-CONTEXT, STRIDE)
    inside = np.clip(at, 0, len(inputs) - 1)
    owner = np.where(at == inside, text[inside], -1)
    mixed = np.flatnonzero(owner[:, 0] != owner[:, -1])
    mask = None
    if len(mixed):
        mask = (mixed, np.where(owner[mixed, CONTEXT:, None] == owner[mixed, None, :], np.float32(0), _NEVER))
    return inputs[inside], mask


def _by_unit(units: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The sum of the rows of each unit."""
    order = np.argsort(units, kind="stable")
    ordered = units[order]
    first = np.flatnonzero(np.diff(ordered, prepend=-1))
    sums = np.zeros((UNITS, rows.shape[1]), np.float32)
    sums[ordered[first]] = np.add.reduceat(rows[order], first)
    return sums


class AttentionModel:
    """Parameters and passes of the model; ``fit`` trains it on windows drawn from a stream of units, ``learn`` on every place of one."""

    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed)
        normal = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {
            "embed": normal(UNITS, WIDTH) * 4,
            "query": normal(WIDTH, WIDTH),
            "key": normal(WIDTH, WIDTH),
            "value": normal(WIDTH, WIDTH),
            "self": normal(WIDTH, WIDTH),
            "near": np.zeros(CONTEXT + STRIDE, np.float32),
            "out": normal(WIDTH, UNITS),
            "bias": np.zeros(UNITS, np.float32),
            "last": np.zeros((UNITS, UNITS), np.float32),
        }
        self._forget()
        distance = np.arange(CONTEXT, CONTEXT + STRIDE)[:, None] - np.arange(CONTEXT + STRIDE)
        self.distance, self.causal = np.maximum(distance, 0), np.where(distance >= 0, np.float32(0), _NEVER)

    def _forward(self, units: np.ndarray, mask) -> dict[str, np.ndarray]:
        """Log-probabilities of the next unit at the scored places of every window, with what led to them, for training."""
        p = self.p
        now = units[:, CONTEXT:]
        key, value = (p["embed"] @ p["key"])[units], (p["embed"] @ p["value"])[units]
        query = (p["embed"] @ p["query"] / np.float32(np.sqrt(WIDTH)))[now]
        weight = query @ key.transpose(0, 2, 1)
        weight += p["near"][self.distance] + self.causal
        if mask is not None:
            weight[mask[0]] += mask[1]
        np.exp(np.minimum(weight, 60, out=weight), out=weight)
        weight /= weight.sum(2, keepdims=True)
        hidden = weight @ value
        hidden += (p["embed"] @ p["self"])[now]
        np.maximum(hidden, 0, out=hidden)
        logits = hidden.reshape(-1, WIDTH) @ p["out"]
        logits += (p["last"] + p["bias"])[now.ravel()]
        return {"now": now, "key": key, "value": value, "query": query, "weight": weight, "hidden": hidden, "logits": logits}

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray, text: np.ndarray, batch: int = 128) -> np.ndarray:
        """Natural log-probability of every target unit given the inputs up to its place in its text."""
        p = self.p
        query, key, value, own = (p["embed"] @ p[name] for name in ("query", "key", "value", "self"))
        # How much a unit heeds another depends on the two and their distance alone.
        heed = query @ key.T / np.float32(np.sqrt(WIDTH))
        heed = np.exp(heed - heed.max()).ravel()
        near = np.exp(p["near"][self.distance] + self.causal - p["near"].max())
        last = np.exp(p["last"] + p["bias"])
        rows = np.arange(STRIDE * batch)
        out = np.empty(-(-len(inputs) // len(rows)) * len(rows), np.float32)
        padded = np.zeros(len(out), targets.dtype)
        padded[: len(targets)] = targets
        for start in range(0, len(inputs), len(rows)):
            units, mask = _windows(inputs, text, start + np.arange(batch) * STRIDE)
            units = units.astype(np.intp)
            now = units[:, CONTEXT:]
            weight = heed.take(now[:, :, None] * UNITS + units[:, None, :], mode="clip")
            weight *= near
            if mask is not None:
                weight[mask[0]] *= mask[1] == 0
            hidden = weight @ value.take(units, axis=0, mode="clip")
            hidden /= weight.sum(2, keepdims=True) + np.float32(1e-30)
            hidden += own.take(now, axis=0, mode="clip")
            np.maximum(hidden, 0, out=hidden)
            odds = hidden.reshape(-1, WIDTH) @ p["out"]
            np.exp(odds, out=odds)
            odds *= last.take(now.ravel(), axis=0, mode="clip")
            out[start : start + len(rows)] = np.log(odds[rows, padded[start : start + len(rows)]] / (odds @ _ONES))
        return out[: len(inputs)]

    def _gradients(self, units: np.ndarray, mask, targets: np.ndarray) -> dict[str, np.ndarray]:
        p, f = self.p, self._forward(units, mask)
        now, embed = f["now"], p["embed"]
        d_logits = np.exp(f["logits"] - f["logits"].max(1, keepdims=True))
        d_logits /= d_logits.sum(1, keepdims=True)
        d_logits[np.arange(len(targets)), targets] -= 1
        d_logits /= len(targets)
        hidden = f["hidden"].reshape(-1, WIDTH)
        d_last = _by_unit(now.ravel(), d_logits)
        d_hidden = ((d_logits @ p["out"].T) * (hidden > 0)).reshape(f["hidden"].shape)
        d_weight = d_hidden @ f["value"].transpose(0, 2, 1)
        d_value = f["weight"].transpose(0, 2, 1) @ d_hidden
        d_score = f["weight"] * (d_weight - (d_weight * f["weight"]).sum(2, keepdims=True))
        d_query, d_key = d_score @ f["key"], d_score.transpose(0, 2, 1) @ f["query"]
        by_unit = lambda where, d: _by_unit(where.ravel(), d.reshape(-1, WIDTH))
        tables = {"query": by_unit(now, d_query) / np.float32(np.sqrt(WIDTH)), "key": by_unit(units, d_key), "value": by_unit(units, d_value), "self": by_unit(now, d_hidden)}
        grads = {name: embed.T @ d for name, d in tables.items()}
        grads["embed"] = sum(d @ p[name].T for name, d in tables.items())
        grads["near"] = np.bincount(self.distance.ravel(), d_score.sum(0).ravel(), CONTEXT + STRIDE).astype(np.float32)
        return grads | {"out": hidden.T @ d_logits, "bias": d_logits.sum(0), "last": d_last}

    def _forget(self) -> None:
        self.steps, self.mean, self.square = 0, *({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))

    def _step(self, inputs: np.ndarray, targets: np.ndarray, text: np.ndarray, starts: np.ndarray, rate: float) -> None:
        """One step of Adam on the windows that begin at ``starts``."""
        goals = targets[np.minimum(starts[:, None] + np.arange(STRIDE), len(inputs) - 1)]
        self.steps += 1
        for name, grad in self._gradients(*_windows(inputs, text, starts), goals.ravel()).items():
            self.mean[name] += 0.1 * (grad - self.mean[name])
            self.square[name] += 0.01 * (grad * grad - self.square[name])
            self.p[name] -= np.float32(rate) * (self.mean[name] / (1 - 0.9**self.steps)) / (np.sqrt(self.square[name] / (1 - 0.99**self.steps)) + 1e-8)

    def fit(self, inputs: np.ndarray, targets: np.ndarray, text: np.ndarray, steps: int = STEPS, seed: int = 2) -> AttentionModel:
        """Train by Adam on windows drawn from the stream."""
        draw = np.random.default_rng(seed)
        self._forget()
        for step in range(1, steps + 1):
            starts = draw.integers(0, max(1, len(inputs) - STRIDE + 1), BATCH)
            self._step(inputs, targets, text, starts, 0.01 * min(1, 2 * (1 - step / (steps + 1))))
        self._forget()
        return self

    def learn(self, inputs: np.ndarray, targets: np.ndarray, text: np.ndarray) -> None:
        """Train further on every place of the stream, in windows of mixed order."""
        starts = np.minimum(np.arange(0, len(inputs), STRIDE), max(0, len(inputs) - STRIDE))
        np.random.default_rng(len(inputs)).shuffle(starts)
        for at in range(0, len(starts), BATCH):
            self._step(inputs, targets, text, starts[at : at + BATCH], PASS_RATE)

"""A small convolutional network over characters, written in numpy.

Each text is a fixed number of characters.  Characters are embedded, a
convolution finds short patterns, the strongest answer of every filter counts,
and a logistic layer turns these into a probability.
"""

from __future__ import annotations

import numpy as np

_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 \n\"'=:_-+/.,;()@#"
_CODES = np.full(0x250, len(_ALPHABET) + 1, np.int64)
_CODES[[ord(c) for c in _ALPHABET]] = np.arange(1, len(_ALPHABET) + 1)
_CODES[0] = 0


def encode(texts: list[str], length: int) -> np.ndarray:
    """Character codes; shorter texts are padded, and unknown characters share a code."""
    padded = np.array([t[:length].replace("\0", " ") for t in texts], f"U{length}")
    points = padded.view(np.uint32).reshape(len(texts), length)
    return _CODES[np.minimum(points, len(_CODES) - 1)]


class CharacterNet:
    def __init__(self, width: int = 5, filters: int = 24, dimensions: int = 8, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.width, self.rng = width, rng
        self.weights = {
            "characters": rng.normal(0, 0.5, (len(_ALPHABET) + 2, dimensions)).astype(np.float32),
            "patterns": rng.normal(0, (width * dimensions) ** -0.5, (width * dimensions, filters)).astype(np.float32),
            "offsets": np.zeros(filters, np.float32),
            "output": rng.normal(0, filters ** -0.5, filters).astype(np.float32),
            "bias": np.zeros(1, np.float32),
        }

    def numbers(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def set_numbers(self, numbers: np.ndarray) -> None:
        ends = np.cumsum([w.size for w in self.weights.values()])[:-1]
        for (name, w), own in zip(self.weights.items(), np.split(np.asarray(numbers, np.float32), ends)):
            self.weights[name] = own.reshape(w.shape).copy()

    def _forward(self, codes: np.ndarray):
        w = self.weights
        embedded = w["characters"][codes]
        views = np.lib.stride_tricks.sliding_window_view(embedded, self.width, axis=1).swapaxes(2, 3)
        views = views.reshape(*views.shape[:2], -1)
        answers = views @ w["patterns"] + w["offsets"]
        where = answers.argmax(axis=1)
        strongest = np.maximum(np.take_along_axis(answers, where[:, None], 1)[:, 0], 0)
        return views, where, strongest, strongest @ w["output"] + w["bias"]

    def logits(self, codes: np.ndarray, batch: int = 512) -> np.ndarray:
        parts = [self._forward(codes[k:k + batch])[3] for k in range(0, len(codes), batch)]
        return np.concatenate(parts) if parts else np.empty(0, np.float32)

    def fit(self, codes: np.ndarray, labels: np.ndarray, counts: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01):
        """Minimise the logistic loss with Adam; ``counts`` says how much each row weighs, 1 on average."""
        w = self.weights
        mean = {k: np.zeros_like(v) for k, v in w.items()}
        square = {k: np.zeros_like(v) for k, v in w.items()}
        step = 0
        for _ in range(epochs):
            order = self.rng.permutation(len(codes))
            for k in range(0, len(codes), batch):
                rows = order[k:k + batch]
                views, where, strongest, logit = self._forward(codes[rows])
                error = (1 / (1 + np.exp(-logit)) - labels[rows]) * counts[rows] / len(rows)
                back = np.where(strongest > 0, error[:, None] * w["output"], 0)
                chosen = np.take_along_axis(views, where[:, :, None], 1)
                characters = np.zeros_like(w["characters"])
                by_view = (back[:, :, None] * w["patterns"].T).reshape(-1, self.width, characters.shape[1])
                at = codes[rows][np.arange(len(rows))[:, None, None], where[:, :, None] + np.arange(self.width)]
                np.add.at(characters, at.reshape(-1, self.width), by_view)
                gradients = {"characters": characters, "patterns": np.einsum("bfi,bf->if", chosen, back),
                             "offsets": back.sum(0), "output": error @ strongest, "bias": error.sum(keepdims=True)}
                step += 1
                for name, g in gradients.items():
                    mean[name] += 0.1 * (g - mean[name])
                    square[name] += 0.001 * (g * g - square[name])
                    size = np.sqrt(square[name] / (1 - 0.999 ** step)) + 1e-8
                    w[name] -= rate * mean[name] / (1 - 0.9 ** step) / size
        return self

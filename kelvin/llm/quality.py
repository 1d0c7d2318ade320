"""Text quality from trusted good pages and unlabelled web text.

Only good examples are trusted; no bad ones are needed.  The classifier
minimises the non-negative unbiased risk of positive-unlabelled learning, with
the share of good texts in the unlabelled ones estimated from the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelvin.llm.arrow_text import Hasher, map_texts, text_buffers, white_space_words

#: Most texts of each kind, trusted and unlabelled, that the model is fitted on.
SAMPLE_TEXTS = 6_000
HIDDEN = 24


def character_classes() -> np.ndarray:
    """Class of each byte: letters, digits, blanks and line breaks, non-ASCII, and each common mark by itself."""
    classes = np.zeros(256, dtype=np.int64)
    groups = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",",
              "!?", "|", "#$%&*", "'\"-()", "@/:_=<>"]
    for number, group in enumerate(groups, 1):
        classes[[ord(c) for c in group]] = number
    classes[128:] = len(groups) + 1
    return classes


CLASSES = 14
FEATURES = CLASSES**2 + 7


class Features:
    """Shape of a text: which kinds of characters follow each other, and how much its words repeat."""

    def __init__(self):
        self.classes, self.hasher = character_classes(), Hasher(white_space_words())

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        n = len(offsets) - 1
        doc = np.repeat(np.arange(n), np.diff(offsets))
        kind = self.classes[data]
        after = np.concatenate([kind[1:], [0]])
        after[offsets[1:][offsets[1:] > 0] - 1] = 0
        pairs = np.bincount((doc * CLASSES + kind) * CLASSES + after, minlength=n * CLASSES**2)
        size = np.maximum(np.diff(offsets), 1)[:, None]
        words = self.hasher.words(data, offsets)
        count = np.maximum(words.counts, 1)
        repeated = []
        for length in (1, 3):
            hashes, owner = self.hasher.sequences(words, length)
            order = np.lexsort((hashes, owner))
            hashes, owner = hashes[order], owner[order]
            new = np.ones(len(hashes), dtype=bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
            runs = np.diff(np.append(np.flatnonzero(new), len(hashes)))
            most = np.zeros(n, dtype=np.int64)
            np.maximum.at(most, owner[new], runs)
            repeated += [np.bincount(owner[new], minlength=n) / count, most / count]
        same = np.flatnonzero(words.hashes[1:] == words.hashes[:-1]) + 1
        stutter = np.bincount(np.searchsorted(words.first, same, "right") - 1, minlength=n)[:n] / count
        rows = [*repeated, stutter, np.log1p(words.counts) / 10, size[:, 0] / count / 10]
        return np.concatenate([np.sqrt(pairs.reshape(n, -1) / size), np.stack(rows, axis=1)], axis=1).astype(np.float32)


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


class Network:
    """One hidden layer over standardised features; fitted with Adam."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, weights: list[np.ndarray]):
        self.mean, self.scale, self.weights = mean, scale, weights

    @classmethod
    def start(cls, features: np.ndarray) -> Network:
        rng = np.random.default_rng(7)
        wide = features.shape[1]
        weights = [rng.normal(0, wide**-0.5, (wide, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.1, HIDDEN), np.zeros(1)]
        return cls(features.mean(axis=0), features.std(axis=0) + 0.02, weights)

    def forward(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = np.clip((features - self.mean) / self.scale, -6, 6)
        hidden = np.tanh(x @ self.weights[0] + self.weights[1])
        return hidden @ self.weights[2] + self.weights[3][0], hidden, x

    def fit(self, features: np.ndarray, slope, steps: int = 1500, rate: float = 3e-3, decay: float = 2e-4) -> None:
        """``slope(rows, margins)`` is the derivative of the risk by the margin of each row of a batch."""
        rng = np.random.default_rng(11)
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(features), 1024)
            margin, hidden, x = self.forward(features[rows])
            d = slope(rows, margin)
            back = d[:, None] * self.weights[2] * (1 - hidden**2)
            grads = [x.T @ back, back.sum(axis=0), hidden.T @ d, d.sum(keepdims=True)]
            for w, g, m, v in zip(self.weights, grads, first, second, strict=True):
                g = g + decay * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * min(1, 2 - 2 * step / steps) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled, from scores of a trusted-or-not classifier.

    Where scores are high, bad texts are missing, so there the unlabelled texts
    are as frequent as the trusted ones times the share.  One standard error is
    taken off, since too high a share would excuse bad texts.
    """
    shares = []
    for cut in np.quantile(trusted, np.linspace(0.01, 0.9, 45)):
        rest, good = (unlabelled >= cut).mean(), (trusted >= cut).mean()
        error = np.sqrt(rest * (1 - rest) / len(unlabelled) + good * (1 - good) / len(trusted))
        shares.append((rest / good, error / good))
    share, error = min(shares)
    return float(np.clip(share - error, 0.02, 0.98))


def fit_quality(features: np.ndarray, trusted: np.ndarray) -> tuple[Network, float]:
    """Fit by non-negative positive-unlabelled risk; returns the network and the estimated prior."""
    share = trusted.mean()
    half = np.arange(len(features)) % 2 == 0
    rough = Network.start(features)
    train, known = features[half], trusted[half]
    weight = np.where(known, 0.5 / share, 0.5 / (1 - share))
    rough.fit(train, lambda rows, z: weight[rows] * (_sigmoid(z) - known[rows]) / len(rows), steps=800)
    scores = rough.forward(features[~half])[0]
    prior = estimate_prior(scores[trusted[~half]], scores[~trusted[~half]])

    def slope(rows: np.ndarray, z: np.ndarray) -> np.ndarray:
        good = trusted[rows]
        n_good, n_rest = max(good.sum(), 1), max((~good).sum(), 1)
        # Logistic loss: a good text costs softplus(-z), a bad one softplus(z).
        bad_risk = _softplus(z[~good]).sum() / n_rest - prior * _softplus(z[good]).sum() / n_good
        d_bad = np.where(good, -prior / n_good, 1 / n_rest) * _sigmoid(z)
        if bad_risk < 0:  # the risk of bad texts can't be negative: step back from overfitting
            return -d_bad
        return d_bad - np.where(good, prior / n_good, 0) * _sigmoid(-z)

    model = Network.start(features)
    model.fit(features, slope)
    return model, prior


def sampled(rows: DataFrame, key: Column, most: int) -> DataFrame:
    """About ``most`` of the rows, chosen by a hash of ``key``; all of them if there are fewer."""
    return rows.where(F.shiftrightunsigned(F.xxhash64(key, F.lit("sample")), 1) < highest_hash(rows.count(), most))


def highest_hash(rows: int, most: int) -> int:
    """The limit below which about ``most`` of so many 63-bit hashes lie; the largest number if there are fewer."""
    return min(2**63 - 1, most * 2**63 // max(rows, 1))


def train_quality(examples: DataFrame) -> Network:
    """Fit on rows ``(text, trusted)``: known good texts, and web texts of unknown quality.

    Pass at most about ``SAMPLE_TEXTS`` of each kind: their features, not their
    texts, come to the driver.  Without any trusted text every text counts as good.
    """
    def work():
        features = Features()
        return lambda data, offsets, rows: [pa.array(list(features(data, offsets)), pa.list_(pa.float32()))]

    rows = map_texts(examples, ["trusted"], "features array<float>", work).toArrow()
    known = np.array(rows.column("document").combine_chunks().field("trusted").to_pylist(), dtype=bool)
    features = np.array(rows.column("features").to_pylist(), dtype=np.float32).reshape(len(known), FEATURES)
    if known.sum() < 2 or (~known).sum() < 2:
        return Network(np.zeros(FEATURES), np.ones(FEATURES),
                       [np.zeros((FEATURES, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.ones(1)])
    order = np.lexsort((*features[:, :8].T, known))  # the same model whatever order the rows came in
    return fit_quality(features[order], known[order])[0]


def score_quality(docs: DataFrame, model: Network, columns: list[str]) -> DataFrame:
    """Score every whole text: struct ``document`` with ``columns``, and ``score`` from 0 to 1 (good).

    Null and empty texts are scored as texts without characters.
    """
    state = model.mean, model.scale, model.weights

    def work():
        features, network = Features(), Network(*state)
        return lambda data, offsets, rows: [_sigmoid(network.forward(features(data, offsets))[0]).astype(np.float64)]

    return map_texts(docs, columns, "score double", work)

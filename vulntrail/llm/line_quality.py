"""Document quality from line labels of a linear-chain conditional random field."""

from __future__ import annotations

import operator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vulntrail.llm.tables import labelled_sample

SAMPLE_DOCUMENTS = 6_000  # labelled documents that the field is trained on, with all their lines
ACCEPT = 0.7
FOLDS, HELD_OUT = 4, 2
_SYMBOLS = b"#*$%&|!<>=@^~_{}[]\\`+"
_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_FEATURES = 8


def line_features(line: bytes, before: bytes) -> list[float]:
    """What one line looks like; ``before`` is the line above it."""
    words = line.split()
    n = len(words)
    if not n:
        return [0.0] * (_FEATURES - 1) + [1.0]
    size = len(line) - n + 1
    return [
        min(2.0, (len(line) - len(line.translate(None, _SYMBOLS))) / n),
        (len(line) - len(line.translate(None, _UPPER))) / size,
        sum(map(operator.eq, words, words[1:])) / n,
        1.0 - len(set(words)) / n if n >= 4 else 0.0,
        1.0 if line == before else 0.0,
        min(3.0, size / n / 6),
        1.0 / n,
        0.0,
    ]


def document_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Features of every line, joined with those of the lines above and below, and the lines' lengths."""
    lines = text.split(b"\n")
    own = np.array([line_features(a, b) for a, b in zip(lines, [b"", *lines])], dtype=np.float32)
    around = np.pad(own, ((1, 1), (0, 0)))
    return np.concatenate([own, around[:-2], around[2:]], axis=1), np.fromiter(map(len, lines), np.float64, len(lines))


class LineField:
    """Two labels for each line, good (1) and bad (0), with weights for features and for label pairs.

    Forward and backward messages are kept as log odds of good against bad, for all documents at
    once: one step handles the lines that have the same place in their documents.
    """

    def __init__(self) -> None:
        self.weights = np.zeros(3 * _FEATURES + 1)
        self.pairs = np.array([[0.5, 0.0], [0.0, 0.5]])
        self.scale = np.array([2.0, 1.0])  # of a document's bad share, and an offset, to its log odds

    def _messages(self, odds: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.cumsum(sizes) - sizes
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        active = np.searchsorted(-sizes, -np.arange(1, sizes.max(initial=0) + 1), side="right")
        (bb, bg), (gb, gg) = self.pairs
        ahead, back = odds.copy(), np.zeros_like(odds)
        for t in range(1, len(active)):
            at = starts[: active[t]] + t
            last = ahead[at - 1]
            ahead[at] += np.logaddexp(bg, gg + last) - np.logaddexp(bb, gb + last)
        for t in range(len(active) - 1, 0, -1):
            at = starts[: active[t]] + t
            following = odds[at] + back[at]
            back[at - 1] = np.logaddexp(gb, gg + following) - np.logaddexp(bb, bg + following)
        return ahead, back

    def _odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights[:-1] + self.weights[-1]

    def good(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The probability of each line to be good. ``sizes``: the number of lines of each document."""
        ahead, back = self._messages(self._odds(features), sizes)
        return _sigmoid(ahead + back)

    def fit(self, features: np.ndarray, sizes: np.ndarray, good: np.ndarray, steps: int = 150) -> None:
        """Raise the likelihood of the line labels ``good`` by gradient steps of adapted size."""
        linked = np.ones(len(good), bool)
        linked[np.cumsum(sizes) - 1] = False
        first = np.flatnonzero(linked)
        seen = np.zeros((2, 2))
        np.add.at(seen, (good[first], good[first + 1]), 1)
        values = np.concatenate([self.weights, self.pairs.ravel()])
        mean, square = np.zeros_like(values), np.zeros_like(values)
        for step in range(1, steps + 1):
            self.weights, self.pairs = values[:-4], values[-4:].reshape(2, 2)
            odds = self._odds(features)
            ahead, back = self._messages(odds, sizes)
            missed = good - _sigmoid(ahead + back)
            joint = self.pairs[None] + np.array([0, 1])[None, :, None] * ahead[first][:, None, None]
            joint = joint + np.array([0, 1])[None, None, :] * (odds + back)[first + 1][:, None, None]
            joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
            joint /= joint.sum(axis=(1, 2), keepdims=True)
            slope = np.concatenate([missed @ features, [missed.sum()], (seen - joint.sum(axis=0)).ravel()]) / len(good) - 1e-4 * values
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            values = values + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        self.weights, self.pairs = values[:-4], values[-4:].reshape(2, 2)

    def bad_share(self, features: np.ndarray, lengths: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The share of each document's text that stands in bad lines, by the lines' probabilities."""
        starts = np.cumsum(sizes) - sizes
        weight = lengths + 1.0
        return np.add.reduceat((1 - self.good(features, sizes)) * weight, starts) / np.add.reduceat(weight, starts)

    def scores(self, features: np.ndarray, lengths: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The probability of each document to be good."""
        return _sigmoid(self.scale[1] - self.scale[0] * _stretched(self.bad_share(features, lengths, sizes)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _stretched(share: np.ndarray) -> np.ndarray:
    return np.log(share + 0.01) - np.log(0.01)


def train(documents: list[tuple[np.ndarray, np.ndarray, int]], rounds: int = 4) -> LineField | float:
    """Fit a field to documents of ``features, lengths, label``.

    Labels are given for documents, not lines. All lines of a good document are good. Those of a
    bad one count as bad at first; after each round the lines that look good there count as good,
    except the worst. Without documents of both labels there is nothing to tell apart, and the
    result is the share of good ones, or 0.5 without any.
    """
    labels = np.array([label for _, _, label in documents], dtype=np.int64)
    if len(set(labels.tolist())) < 2:
        return float(labels.mean()) if len(labels) else 0.5
    features = np.concatenate([f for f, _, _ in documents]).astype(np.float64)
    lengths = np.concatenate([n for _, n, _ in documents])
    sizes = np.array([len(n) for _, n, _ in documents])
    starts = np.cumsum(sizes) - sizes
    of_good = np.repeat(labels, sizes)
    field, good = LineField(), of_good
    for _ in range(rounds):
        field.fit(features, sizes, good)
        looks = field.good(features, sizes)
        worst = np.repeat(np.minimum.reduceat(looks, starts), sizes)
        good = np.where(of_good == 1, 1, (looks > 0.5) & (looks > worst)).astype(np.int64)
    x = _stretched(field.bad_share(features, lengths, sizes))
    for _ in range(50):  # Newton steps of a logistic regression on the bad share
        p = _sigmoid(field.scale[1] - field.scale[0] * x)
        slope = np.array([-((labels - p) * x).sum(), (labels - p).sum()]) - 1e-2 * field.scale
        v = p * (1 - p)
        curve = np.array([[(v * x * x).sum(), -(v * x).sum()], [-(v * x).sum(), v.sum()]]) + 1e-2 * np.eye(2)
        field.scale = field.scale + np.clip(np.linalg.solve(curve, slope), -1, 1)
    return field


@F.pandas_udf(T.StructType().add("features", T.ArrayType(T.FloatType())).add("lengths", T.ArrayType(T.DoubleType())))
def _sampled_features(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        features, lengths = document_features(text or b"")
        rows.append((features.ravel(), lengths))
    return pd.DataFrame(rows, columns=["features", "lengths"])


def fit_line_field(docs: DataFrame, labels: DataFrame) -> LineField | float:
    """Train on a bounded sample of labelled documents outside the held-out fold."""
    sample = labelled_sample(docs, labels, "quality", SAMPLE_DOCUMENTS, FOLDS, HELD_OUT)
    rows = sample.select("doc_id", "label", _sampled_features(F.col("text").cast("binary")).alias("x")).select("doc_id", "label", "x.*").toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    return train([(np.reshape(f, (-1, 3 * _FEATURES)), np.asarray(n), label) for f, n, label in zip(rows.features, rows.lengths, rows.label)])


def quality_column(field: LineField | float):
    """Column function from UTF-8 bytes to a score from 0 to 1, higher for better text.

    Null counts as empty, which is one empty line.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if isinstance(field, float):
            return pd.Series(np.full(len(texts), field))
        parts = [document_features(t or b"") for t in texts]
        if not parts:
            return pd.Series([], dtype=float)
        sizes = np.array([len(n) for _, n in parts])
        return pd.Series(field.scores(np.concatenate([f for f, _ in parts]), np.concatenate([n for _, n in parts]), sizes))

    return score

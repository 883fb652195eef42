"""Toxicity as ordered grades: cumulative-link regression on sparse word features."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulntrail.llm.tables import labelled_sample

SAMPLE_DOCUMENTS = 20_000  # labelled documents that the model is trained on
FEATURES = 1_000  # at most so many words and beginnings, those that toxic documents hold most unlike others
TELLING = 25.0  # the likelihood ratio statistic of that difference must reach this
BEGINNINGS = range(4, 10)  # bytes of a word that count as a feature of their own, for inflected forms
FOLDS, HELD_OUT = 4, 2
GRADES = 4  # 0 none, 1 mild, 2 strong, 3 severe
_STRIPPED = b".,;:!?\"'()[]{}<>#*$%&|-_"


def word_counts(text: bytes) -> Counter[bytes]:
    """How often each word occurs, without case and outer punctuation."""
    return Counter(w.strip(_STRIPPED) for w in text.lower().split())


def with_beginnings(word: bytes) -> list[bytes]:
    """A word, closed by a space, and its beginnings."""
    return [word + b" ", *(word[:n] for n in BEGINNINGS if n <= len(word))]


def _documents_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each feature, how many documents hold it, by label; summed for each batch."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            counts[label].update({f for w in word_counts(text or b"") for f in with_beginnings(w)})
        features = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(features, pa.binary()), *(pa.array([counts[i][f] for f in features], pa.int64()) for i in (1, 0))]
        yield pa.RecordBatch.from_arrays(columns, names=["feature", "toxic", "other"])


class SeverityModel:
    """P(grade > k) = sigmoid(w.x - threshold k): one weight for each word, shared by all thresholds."""

    def __init__(self, features: list[bytes], marks: set[bytes]):
        self.places = {f: i for i, f in enumerate(features)}
        self.marks = marks
        self.heads = {f[: BEGINNINGS.start] for f in features}
        self.weights = np.zeros(len(features))
        self.thresholds = np.arange(1.0, GRADES)

    def features(self, text: bytes) -> tuple[list[int], list[float], float]:
        """Places and values of the document's features, and the sum of the values that mark toxic text."""
        found: Counter[bytes] = Counter()
        for word, count in word_counts(text).items():
            if word[: BEGINNINGS.start] in self.heads or word + b" " in self.places:
                found.update({f: count for f in with_beginnings(word) if f in self.places})
        values = np.log1p(list(found.values())).tolist()
        return [self.places[f] for f in found], values, sum(v for f, v in zip(found, values) if f in self.marks)

    def exceeded(self, level: np.ndarray) -> np.ndarray:
        """For each document, the probability of every grade but the lowest to be reached."""
        return 1 / (1 + np.exp(-np.clip(level[:, None] - self.thresholds, -40, 40)))

    def level(self, rows: list[tuple[list[int], list[float], float]]) -> np.ndarray:
        return np.array([float(self.weights[places] @ np.asarray(values)) if places else 0.0 for places, values, _ in rows])

    def fit(self, places: np.ndarray, values: np.ndarray, owner: np.ndarray, grades: np.ndarray, steps: int = 400) -> None:
        """Raise the likelihood of the grades. ``owner``: the document of each place and value."""
        n, gaps = len(grades), np.log(np.diff(self.thresholds))
        state = np.concatenate([self.weights, [3.0], gaps])
        mean, square = np.zeros_like(state), np.zeros_like(state)
        row = np.arange(n)
        for step in range(1, steps + 1):
            self._set(state)
            level = np.bincount(owner, self.weights[places] * values, n)
            reached = np.hstack([np.ones((n, 1)), self.exceeded(level), np.zeros((n, 1))])
            likely = np.maximum(reached[row, grades] - reached[row, grades + 1], 1e-12)
            change = reached * (1 - reached)
            upper, lower = change[row, grades] / likely, change[row, grades + 1] / likely
            by_threshold = np.bincount(grades, -upper, GRADES + 1)[1:GRADES] + np.bincount(grades + 1, lower, GRADES + 1)[1:GRADES]
            later = np.cumsum(by_threshold[::-1])[::-1]
            slope = np.concatenate([np.bincount(places, values * (upper - lower)[owner], len(self.weights)), later[:1], later[1:] * np.exp(state[-(GRADES - 2) :])]) / n
            slope[: len(self.weights)] -= 1e-5 * self.weights
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            state = state + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        self._set(state)

    def _set(self, state: np.ndarray) -> None:
        n = len(self.weights)
        self.weights = state[:n]
        self.thresholds = np.cumsum(np.concatenate([state[n : n + 1], np.exp(state[n + 1 :])]))


def telling_features(counts: DataFrame, toxic: int, other: int) -> DataFrame:
    """The features that tell toxic documents from others best: ``feature, marks`` (true if toxic ones hold it more).

    ``counts``: ``feature, toxic, other``, the documents that hold it.
    """
    everything = toxic + other
    held = F.col("toxic") + F.col("other")
    cells = [
        (F.col("toxic"), held * toxic / everything),
        (F.col("other"), held * other / everything),
        (toxic - F.col("toxic"), (everything - held) * toxic / everything),
        (other - F.col("other"), (everything - held) * other / everything),
    ]
    ratio = 2 * sum((F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0) for seen, expected in cells), F.lit(0.0))
    marks = F.col("toxic") * other > F.col("other") * toxic
    return counts.withColumn("ratio", ratio).filter(F.col("ratio") >= TELLING).orderBy(F.desc("ratio"), "feature").limit(FEATURES).select("feature", marks.alias("marks"))


def graded(strength: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades from the labels: 0 for other documents; toxic ones in thirds by how much marks them as toxic."""
    cuts = np.quantile(strength[toxic], [1 / 3, 2 / 3])
    return np.where(toxic, 1 + (strength[:, None] > cuts).sum(axis=1), 0)


def fit_severity(docs: DataFrame, labels: DataFrame) -> SeverityModel | None:
    """Train on a bounded sample of labelled documents; None if nothing there tells toxic from other ones."""
    sample = labelled_sample(docs, labels, "toxic", SAMPLE_DOCUMENTS, FOLDS, HELD_OUT).withColumn("text", F.col("text").cast("binary"))
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if not (totals.get(0) and totals.get(1)):
        return None
    counts = sample.select("text", "label").mapInArrow(_documents_with, "feature binary, toxic bigint, other bigint")
    counts = counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    telling = [(bytes(r["feature"]), r["marks"]) for r in telling_features(counts, totals[1], totals[0]).collect()]
    if not telling:
        return None
    model = SeverityModel([f for f, _ in telling], {f for f, marks in telling if marks})

    @F.pandas_udf("places array<int>, values array<double>, strength double")
    def features(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.features(t or b"") for t in texts], columns=["places", "values", "strength"])

    rows = sample.select("doc_id", "label", features("text").alias("x")).select("doc_id", "label", "x.*").toPandas().sort_values("doc_id", kind="stable")
    sizes = rows["places"].map(len).to_numpy()
    owner = np.repeat(np.arange(len(rows)), sizes)
    grades = graded(rows["strength"].to_numpy(), rows["label"].to_numpy() == 1)
    model.fit(np.concatenate(rows["places"].tolist()).astype(np.int64), np.concatenate(rows["values"].tolist()), owner, grades)
    return model


def severity_column(model: SeverityModel | None):
    """Column function from UTF-8 bytes to ``severity`` (the expected grade), ``grade`` and ``p_toxic``.

    ``grade`` is the highest grade that is reached with a probability of at least one half. Null
    counts as empty. Without a model everything is 0.
    """

    @F.pandas_udf("severity double, grade int, p_toxic double")
    def severity(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            if model is None:
                reached = np.zeros((len(batch), GRADES - 1))
            else:
                reached = model.exceeded(model.level([model.features(t or b"") for t in batch]))
            yield pd.DataFrame({"severity": reached.sum(axis=1), "grade": (reached >= 0.5).sum(axis=1).astype(np.int32), "p_toxic": reached[:, 0]})

    return severity

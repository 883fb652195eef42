"""Hard negatives: rows of another label that score high with an anchor, but not as high as its positives.

Searches go through an inverted multi-index. Each half of a vector has its own codebook, and a pair
of codewords is a cell. A cell's rows can't score higher than its two half-scores allow, so cells are
visited by that bound, and a search ends when no later cell can change its result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulntrail.llm.tables import stored
from vulntrail.llm.vectors import against_all, made_exact, matrix, products, same_width, whole_vectors

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
LEAST_PERCENT, MOST_PERCENT = 30, 90  # of the positive's score
CODEWORDS = 16
SAMPLE_ROWS = 8_192  # rows that the codebooks are fitted on at most; all rows are indexed
FIRST_VISIT = 512  # rows scored before the first look at the bounds


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squares = (x**2).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres**2).sum(axis=1)
    return np.sqrt(np.maximum(squares, 0))


def fit_codebook(x: np.ndarray, size: int = CODEWORDS, rounds: int = 12) -> np.ndarray:
    """At most ``size`` centres of the rows of ``x`` by k-means; a single zero without rows."""
    if not len(x):
        return np.zeros((1, x.shape[1]))
    centres = np.unique(x, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(size, len(centres))).astype(int)]
    for _ in range(rounds):
        nearest = _distances(x, centres).argmin(axis=1)
        used = np.unique(nearest)
        centres[used] = [x[nearest == c].mean(axis=0) for c in used]
    return centres


def fit_codebooks(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Codebooks for the first and second half, from the ``SAMPLE_ROWS`` rows with the smallest hashes."""
    sample = matrix(vectors.orderBy(F.xxhash64("row"), "row").limit(SAMPLE_ROWS).select("v").toArrow()["v"]).astype(float)
    half = sample.shape[1] // 2
    return fit_codebook(sample[:, :half]), fit_codebook(sample[:, half:])


class Wanted(NamedTuple):
    """What a search wants: the first ``size`` rows with a score from ``low`` to ``high``, of the anchor's label or of others."""

    same_label: bool
    low: float
    high: float
    size: int


class MultiIndex:
    """Rows sorted into the cells of two codebooks; ``v`` is at least as wide as both together."""

    def __init__(self, codebooks: tuple[np.ndarray, np.ndarray], v: np.ndarray, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        width = codebooks[0].shape[1] + codebooks[1].shape[1]
        self.half = codebooks[0].shape[1]
        self.books = codebooks[0], np.pad(codebooks[1], ((0, 0), (0, v.shape[1] - width)))
        codes, self.radii = [], []
        for part, book in zip((v[:, : self.half], v[:, self.half :]), self.books):
            away = _distances(part.astype(float), book)
            code = away.argmin(axis=1)
            radius = np.full(len(book), -np.inf)  # codewords without rows stay out of every search
            np.maximum.at(radius, code, away[np.arange(len(code)), code])
            codes.append(code)
            self.radii.append(radius)
        cell = codes[0] * len(self.books[1]) + codes[1]
        order = np.lexsort((rows, ids, cell))
        self.v, self.ids, self.labels, self.rows = v[order], ids[order], labels[order], rows[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(self.books[0]) * len(self.books[1]) + 1))

    def _half_bounds(self, anchor: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each half, its codewords by the highest half-score that their rows can have."""
        out = []
        for part, book, radius in zip((anchor[: self.half], anchor[self.half :]), self.books, self.radii):
            length = np.sqrt((part**2).sum())
            spare = 1e-6 * (1 + length * np.sqrt((book**2).sum(axis=1).max()))  # more than rounding can lose
            bound = np.where(np.isfinite(radius), book @ part + length * np.maximum(radius, 0) * (1 + 1e-9) + spare, -np.inf)
            order = np.argsort(-bound)
            out.append((order[np.isfinite(bound[order])], bound[order]))
        return out

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Cells with rows by falling bound of their scores: ``bound, first row, end``.

        A heap holds the next cells of both sorted lists of half-bounds, as in the multi-sequence algorithm.
        """
        (first, high_1), (second, high_2) = self._half_bounds(anchor)
        heap = [(-(high_1[0] + high_2[0]), 0, 0)] if len(first) and len(second) else []
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = first[i] * len(self.books[1]) + second[j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield -bound, self.starts[cell], self.starts[cell + 1]
            if j + 1 < len(second):
                heapq.heappush(heap, (-(high_1[i] + high_2[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-(high_1[i + 1] + high_2[0]), i + 1, 0))

    def search(self, anchor: np.ndarray, label: int, row: int, windows: list[Wanted]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window its first rows, by falling score and then id: ``places, scores``. The row ``row`` is left out."""
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(windows)
        open_windows, cells, visit = set(range(len(windows))), self.cells(anchor.astype(float)), FIRST_VISIT
        following = next(cells, None)
        while following and open_windows:
            spans, size = [], 0
            while following and size < visit:
                spans.append(np.arange(following[1], following[2]))
                size += len(spans[-1])
                following = next(cells, None)
            visit *= 2
            at = np.concatenate(spans)
            scores = products(self.v[at], anchor[None])[:, 0]
            same, others = self.labels[at] == label, self.rows[at] != row
            for w in list(open_windows):
                same_label, low, high, wanted = windows[w]
                fits = np.flatnonzero((same == same_label) & others & (scores >= low) & (scores <= high))
                if len(fits) > wanted:
                    fits = fits[scores[fits] >= np.partition(scores[fits], -wanted)[-wanted]]
                places, values = np.append(found[w][0], at[fits]), np.append(found[w][1], scores[fits])
                order = np.lexsort((self.rows[places], self.ids[places], -values))[:wanted]
                found[w] = places[order], values[order]
                last = values[order[-1]] if len(order) == wanted else low
                if following and following[0] < last:
                    open_windows.discard(w)  # no later cell reaches the last row or the window
        return found


def _searches(codebooks: tuple[np.ndarray, np.ndarray], windows_of):
    """Search a block of rows for each anchor of a block; ``windows_of`` gives an anchor's windows with a tag for each."""
    def work(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(anchors) and len(rows):
            a, v = made_exact(*same_width(matrix(anchors["v"], sum(b.shape[1] for b in codebooks)), matrix(rows["v"])))
            index = MultiIndex(codebooks, v, *(rows[c].to_numpy() for c in ("vec_id", "label", "row")))
            for vector, anchor in zip(a, anchors.drop_columns(["v"]).to_pylist()):
                tags, windows = zip(*windows_of(anchor)) if windows_of(anchor) else ((), ())
                for tag, (places, scores) in zip(tags, index.search(vector, anchor["label"], anchor["row"], list(windows))):
                    out += [(anchor["row"], tag, *r) for r in zip(index.rows[places].tolist(), index.ids[places].tolist(), scores.tolist())]
        columns = list(zip(*out)) or [[]] * 5
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("row", "positive", "other", "vec_id", "score"), columns)})

    return work


_FOUND = "row bigint, positive bigint, other bigint, vec_id bigint, score bigint"


def _first(found: DataFrame, size: int) -> DataFrame:
    """The first ``size`` rows of each search over all blocks, with their ``rank``."""
    best = Window.partitionBy("row", "positive").orderBy(F.col("score").desc(), "vec_id", "other")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= size)


def hard_negatives(embeddings: DataFrame, anchor_every: int = 100) -> DataFrame:
    """Hard negatives of each anchor and positive: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are rows whose ``vec_id`` is divisible by ``anchor_every``. A score is the inner product of
    two vectors of ``whole_vectors``; higher ones come first, ties by smaller id. An anchor's positives
    are its first ``POSITIVES`` other rows of the same label; for each, the first ``NEGATIVES`` rows of other labels
    between ``LEAST_PERCENT`` and ``MOST_PERCENT`` of the positive's score are returned, or all if fewer. Rows
    without id, label or usable vector take no part. Repeated rows count as rows of their own.

    All rows are indexed in blocks. Each block is searched for each anchor, and the first rows over all
    blocks are the result, so it doesn't depend on the blocks or the codebooks.
    """
    labelled = embeddings.filter("label is not null").withColumn("label", F.col("label").cast("bigint"))
    vectors = whole_vectors(labelled, SCALE, "label")
    codebooks = fit_codebooks(vectors)
    anchors = vectors.filter(F.col("vec_id") % anchor_every == 0)

    every = lambda anchor: [(0, Wanted(True, -np.inf, np.inf, POSITIVES))]
    positives = _first(against_all(anchors, vectors, _searches(codebooks, every), _FOUND), POSITIVES)
    lists = positives.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("rank", "score", "vec_id"))).alias("positives"))

    def below(anchor: dict) -> list:
        """A window for each positive, in whole numbers: at least 30 % and at most 90 % of its score."""
        bounds = lambda score: (-(-LEAST_PERCENT * score // 100), MOST_PERCENT * score // 100)
        return [(p["rank"], Wanted(False, *bounds(p["score"]), NEGATIVES)) for p in anchor["positives"]]

    asked = stored(anchors.join(lists, "row"), "positives")
    negatives = _first(against_all(asked, vectors, _searches(codebooks, below), _FOUND), NEGATIVES)
    pairs = asked.select("row", F.col("vec_id").alias("anchor_id"), F.explode("positives").alias("p"))
    pairs = pairs.select("row", "anchor_id", F.col("p.rank").cast("bigint").alias("positive"), F.col("p.vec_id").alias("positive_id"), F.col("p.score").alias("positive_score"))
    named = negatives.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(pairs, ["row", "positive"])
    return named.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

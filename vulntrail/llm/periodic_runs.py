"""Runs of words that repeat with a period, found while a text is read, and texts without the repeats.

A square is a piece of text that stands twice in a row; squares of one period that overlap make up a
run. After every completed block of 2, 4, 8, ... words a catcher starts to watch for squares whose
period is about the block's length.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LEAST_WORDS, LEAST_PERIODS = 6, 4  # words and periods that a run has at least
_MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd number, so that its powers have inverses
_UNMIX = np.uint64(pow(int(_MIX), -1, 2**64))


class Run(NamedTuple):
    start: int
    length: int
    period: int


def _scrambled(words: np.ndarray) -> np.ndarray:
    x = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many words ``a`` and ``b`` share from their start."""
    at, step, size = 0, 16, min(len(a), len(b))
    a, b = a[:size], b[:size]
    while at < size:
        differ = a[at : at + step] != b[at : at + step]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return size


class SquareCatcher:
    """Finds the runs of a text of word numbers that is appended piece by piece.

    For each block length B (1, 2, 4, ...), every appended word moves one comparison on: the last 2B
    words against the 2B words from the start of the last block but one before them. If they agree, the
    distance between both is a period from B to 2B - 1, and the text from the block on is a square or
    more. Comparisons are by hash and all those of an appended piece run together; the words
    themselves then confirm the square and extend it to its run. A run of ``LEAST_PERIODS``
    periods holds such a block at every place in the text, so none is missed.

    How the text is cut into pieces doesn't change the runs.
    """

    def __init__(self) -> None:
        self.words = np.empty(0, np.int64)
        self.sums = np.zeros(1, np.uint64)  # sums[i]: hash of the first i words
        self.powers = np.ones(1, np.uint64)  # inverse powers, which move a hash to the text's start
        self.found: list[list[int]] = []  # start, end and period of each run so far, also of fewer periods

    def append(self, words: np.ndarray) -> None:
        """Read on: all catchers compare what they wait for with the new words."""
        before, self.words = len(self.words), np.concatenate((self.words, words))
        n = len(self.words)
        with np.errstate(over="ignore"):
            self.sums = np.concatenate((self.sums, self.sums[-1] + np.cumsum(_scrambled(words) * _powers(_MIX, before, n), dtype=np.uint64)))
            self.powers = np.concatenate((self.powers, _powers(_UNMIX, before + 1, n + 1)))
        for run in self.found:
            if run[1] == before:  # it reached the end so far and may go on
                run[1] += _agreeing(self.words[before:], self.words[before - run[2] :])
        block = 1
        while 3 * block <= n:
            self._compare(block, max(block, before - 2 * block + 1), n - 2 * block)
            block *= 2

    def _compare(self, block: int, first: int, last: int) -> None:
        """Compare the ``2 * block`` words from each place ``first`` to ``last`` with those from their catcher's block."""
        places = np.arange(first, last + 1)
        starts = (places // block - 1) * block
        with np.errstate(over="ignore"):
            hashed = lambda at: (self.sums[at + 2 * block] - self.sums[at]) * self.powers[at]
            hits = places[hashed(places) == hashed(starts)]
        if not len(hits):
            return
        reach = np.zeros(len(self.words) + 1, np.int64)  # how far runs of such or shorter periods go that start here or earlier
        for start, end, period in self.found:
            if period < 2 * block:
                reach[start] = max(reach[start], end)
        reach = np.maximum.accumulate(reach)
        hits = hits[reach[(hits // block - 1) * block] < hits + 2 * block]  # new squares only
        while len(hits):
            start = int(hits[0] // block - 1) * block
            period = int(hits[0]) - start
            end = start + period + _agreeing(self.words[start:], self.words[start + period :])
            past = int(hits[0]) + 1
            if end >= hits[0] + 2 * block:
                start -= _agreeing(self.words[:start][::-1], self.words[: start + period][::-1])
                self.found.append([start, end, period])
                past = end - 2 * block + 1
            hits = hits[np.searchsorted(hits, past) :]

    def runs(self) -> list[Run]:
        """The runs so far with at least ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods, by start and period."""
        long = (Run(s, e - s, p) for s, e, p in self.found if e - s >= max(LEAST_WORDS, LEAST_PERIODS * p))
        return sorted(long, key=lambda r: (r.start, r.period))


def _powers(base: np.uint64, first: int, end: int) -> np.ndarray:
    """``base ** first`` to ``base ** (end - 1)``, modulo 2 ** 64."""
    out = np.full(end - first, base, np.uint64)
    if len(out):
        out[0] = pow(int(base), first, 2**64)
    return np.cumprod(out, dtype=np.uint64)


def text_runs(words: list[str]) -> list[Run]:
    """The runs of a list of words."""
    catcher = SquareCatcher()
    catcher.append(np.fromiter(map({}.setdefault, words, range(len(words))), np.int64, len(words)))
    return catcher.runs()


def without_repeats(words: list[str], runs: list[Run]) -> list[str]:
    """The words without those that a run holds after its first period."""
    kept = np.ones(len(words), bool)
    for run in runs:
        kept[run.start + run.period : run.start + run.length] = False
    return [w for w, k in zip(words, kept) if k] if runs else words


_RUN = T.StructType([T.StructField(name, T.LongType()) for name in Run._fields])


@F.pandas_udf(T.StructType().add("runs", T.ArrayType(_RUN)).add("collapsed", T.StringType()))
def collapsed_runs(texts: pd.Series) -> pd.DataFrame:
    """The runs of each text, ``start, length, period`` in words, and its words without the repeats.

    Words lie between ASCII white space and are joined by one space. Null and empty texts have no runs
    and an empty text as result.
    """
    rows = []
    for text in texts.fillna(""):
        words = WORDS.findall(text)
        runs = text_runs(words)
        rows.append(([r._asdict() for r in runs], " ".join(without_repeats(words, runs))))
    return pd.DataFrame(rows, columns=["runs", "collapsed"])

"""Periodic runs against a comparison of all periods, piece by piece and on odd rows."""

import hashlib
import random

import numpy as np

from vulntrail.llm import jobs
from vulntrail.llm.periodic_runs import SquareCatcher, text_runs, without_repeats


def plain_runs(words):
    """Every stretch that keeps a period, for all periods; of equal stretches, the smallest period."""
    found = {}
    for p in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(p, len(words) + 1):
            if i == len(words) or words[i] != words[i - p]:
                if i - start >= max(6, 4 * p):
                    found.setdefault((start, i - start), p)
                start = i - p + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def _texts(draw, count):
    for _ in range(count):
        words = [draw.choice("abcde"[: draw.randint(1, 5)]) for _ in range(draw.randint(0, 90))]
        for _ in range(draw.randint(0, 2)):
            start, period = draw.randint(0, len(words)), draw.randint(1, 14)
            for i in range(start + period, min(len(words), start + draw.randint(0, 5 * period + 9))):
                words[i] = words[i - period]
        yield words


def test_runs_equal_all_periods_however_the_text_arrives():
    draw = random.Random(6)
    for words in _texts(draw, 4000):
        want = plain_runs(words)
        assert sorted(text_runs(words)) == want
        numbers, catcher = np.array([ord(w) for w in words], np.int64), SquareCatcher()
        while len(numbers):
            size = draw.randint(1, 9)
            catcher.append(numbers[:size])
            numbers = numbers[size:]
        assert sorted(catcher.runs()) == want


def test_long_texts():
    words = [str(i) for i in range(50_000)]
    repeated = words + words[:7_000] * 5 + ["x"] * 100_000
    assert text_runs(repeated) == [(50_000, 35_000, 7_000), (85_000, 100_000, 1)]
    assert without_repeats(repeated, text_runs(repeated)) == words + words[:7_000] + ["x"]


def test_digests_on_odd_rows(spark, odd_docs):
    got = sorted(map(tuple, jobs.run_digests(odd_docs.withColumn("runs", odd_docs.size)).collect()), key=repr)
    assert len(got) == odd_docs.count()
    by_id = {r[0]: r[1:] for r in got}
    nothing = hashlib.sha256(b"").hexdigest()
    for empty in (1, 2, 3):
        assert by_id[empty] == (0, None, None, None, None, nothing, nothing)
    sentence = "The cat sat on the mat and looked at the dog for a while."
    digest = hashlib.sha256(b"0,5600,14\n").hexdigest()
    assert by_id[5] == (1, 0, 5600, 14, 400_000, digest, hashlib.sha256(sentence.encode()).hexdigest())
    assert jobs.run_digests(odd_docs.limit(0)).count() == 0

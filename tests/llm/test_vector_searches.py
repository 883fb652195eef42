"""Searches over all vectors against plain Python on every pair, and on odd rows."""

import math

import duckdb
import numpy as np
import pytest

from vulntrail.llm import jobs
from vulntrail.llm.hard_negatives import LEAST_PERCENT, MOST_PERCENT, MultiIndex, Wanted, fit_codebook, hard_negatives
from vulntrail.llm.top_scores import top_scores
from vulntrail.llm.vectors import whole_vectors

# Columns with the names that the searches use themselves.
SCHEMA = "vec_id bigint, embedding array<double>, label int, row string, v string, score int, low int, block_q int, positive string"
CLASHES = ("r", "v", 7, 8, 9, "p")


def _rows():
    """Vectors made up for the test: ties, repeated rows, short and empty vectors, and ones that take no part."""
    rng = np.random.default_rng(4)
    out = [(i, rng.integers(-3, 4, 4).astype(float).tolist(), i % 3) for i in range(300)]
    out += [(300 + i, [1.0, 2.0, 0.0, -1.0], 1) for i in range(60)]  # ties everywhere
    out += [out[0], out[20], (500, [], 1), (501, [2.0], 2), (502, [2.5, -0.3, 1e-9, 3.0], None)]
    out += [(600, None, 1), (620, [1.0, None], 1), (640, [math.nan, 1.0], 0), (660, [math.inf, 1.0], 0), (None, [1.0], 1)]
    return out


def _usable(rows, scale):
    """Row number, id, whole vector and label of the rows that take part."""
    fits = [r for r in rows if r[0] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    return [(n, i, [math.floor(scale * x) for x in v], label) for n, (i, v, label) in enumerate(fits)]


def _ranked(one, others):
    """``score, id, label`` of each other row, best first; scores end where longs do."""
    score = lambda o: max(1 - 2**63, min(2**63 - 1, sum(a * b for a, b in zip(one[2], o[2]))))
    scored = [(score(o), o[1], o[3]) for o in others if o[0] != one[0]]
    return sorted(scored, key=lambda s: (-s[0], s[1]))


def _table(spark, rows):
    return spark.createDataFrame([(*r, *CLASHES) for r in rows], SCHEMA)


@pytest.mark.parametrize("scale", [64, 2**28, 2**40])
def test_top_scores_equal_all_pairs(spark, scale):
    vectors = whole_vectors(_table(spark, _rows()), scale)
    got = sorted(tuple(r) for r in top_scores(vectors.filter("vec_id % 20 = 0"), vectors, 9).collect())
    rows = _usable(_rows(), scale)
    want = [
        (q[1], rank + 1, other, score)
        for q in rows if q[1] % 20 == 0
        for rank, (score, other, _) in enumerate(_ranked(q, rows)[:9])
    ]
    assert got == sorted(want)


def test_few_vectors_give_all_scores(spark):
    for rows in ([], _rows()[:1], _rows()[:3]):
        vectors = whole_vectors(_table(spark, rows), 64)
        assert top_scores(vectors, vectors, 20).count() == len(rows) * (len(rows) - 1)
        assert hard_negatives(_table(spark, rows)).count() >= 0


def test_hard_negatives_equal_all_pairs(spark):
    got = sorted(tuple(r) for r in hard_negatives(_table(spark, _rows()), anchor_every=20).collect())
    rows = _usable([r for r in _rows() if r[2] is not None], 256)
    want = []
    for anchor in (r for r in rows if r[1] % 20 == 0):
        ranked = _ranked(anchor, rows)
        for high, positive, _ in [r for r in ranked if r[2] == anchor[3]][:5]:
            near = [r for r in ranked if r[2] != anchor[3] and LEAST_PERCENT * high <= 100 * r[0] <= MOST_PERCENT * high][:10]
            want += [(anchor[1], positive, rank + 1, other, high, score) for rank, (score, other, _) in enumerate(near)]
    assert got == sorted(want) and len(got) > 100


def test_search_stops_before_cells_that_cannot_matter():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8)) * 500
    v = np.floor(centres[rng.integers(0, 12, 6000)] + rng.normal(size=(6000, 8)) * 20)
    numbers = np.arange(6000)
    index = MultiIndex((fit_codebook(v[:, :4]), fit_codebook(v[:, 4:])), v, numbers, numbers * 0, numbers)
    seen = []
    index.cells, cells = lambda anchor: (seen.append(c[2] - c[1]) or c for c in cells(anchor)), index.cells
    places, scores = index.search(v[7], 0, 7, [Wanted(True, -np.inf, np.inf, 5)])[0]
    best = np.delete(v @ v[7], 7)
    assert scores.tolist() == sorted(best.astype(int), reverse=True)[:5] and sum(seen) < 4000


def test_best_matches_equal_their_sql(spark, tables):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW embeddings AS SELECT * FROM read_parquet('{tables}/embeddings.parquet')")
    got = sorted(map(tuple, jobs.best_matches(spark, tables).collect()))
    assert got == sorted(con.execute(jobs.BEST_MATCHES_SQL).fetchall())

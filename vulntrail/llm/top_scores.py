"""The highest inner products of each query vector with all others, found by histograms of the scores."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulntrail.llm.tables import stored
from vulntrail.llm.vectors import LOWEST, against_all, made_exact, matrix, products, same_width

BIN_BITS = 14
BINS = 1 << BIN_BITS
SCORES_AT_A_TIME = 1 << 21


def _score_blocks(queries: pa.Table, rows: pa.Table):
    """The scores of some queries at a time with all rows of a block: ``first query, scores``. A query has none with its own row."""
    q, r = made_exact(*same_width(matrix(queries["v"]), matrix(rows["v"])))
    numbers = rows["row"].to_numpy()
    order = np.argsort(numbers)
    at = np.minimum(np.searchsorted(numbers, queries["row"].to_numpy(), sorter=order), len(order) - 1)
    own = np.where(numbers[order[at]] == queries["row"].to_numpy(), order[at], -1)
    step = max(1, SCORES_AT_A_TIME // len(r))
    for start in range(0, len(q), step):
        scores, mine = products(q[start : start + step], r), own[start : start + step]
        scores[np.flatnonzero(mine >= 0), mine[mine >= 0]] = LOWEST
        yield start, scores


def _histogram(shift: int, size: int):
    """Counts of scores by ``size`` bins of ``2 ** shift``, from each query's bin ``low`` up.

    A block's counts end, from the highest bin down, where they reach what the query still wants:
    its last wanted score can't lie lower.
    """
    def count(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64),) * 3]
        if len(queries) and len(rows):
            number, low, wanted = (queries[c].to_numpy() for c in ("row", "low", "wanted"))
            for start, scores in _score_blocks(queries, rows):
                part = slice(start, start + len(scores))
                none = scores == LOWEST
                bins = (scores >> shift) - low[part, None]
                inside = (bins >= 0) & (bins < size) & ~none
                flat = (bins + np.arange(len(scores))[:, None] * size)[inside]
                counts = np.bincount(flat, minlength=len(scores) * size).reshape(-1, size)
                above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
                i, b = np.nonzero((counts > 0) & (above < wanted[part, None]))
                found.append((number[part][i], b, counts[i, b]))
        return pa.table(dict(zip(("row", "bin", "n"), map(np.concatenate, zip(*found)))))

    return count


def _reaching(size: int):
    """The rows of a block whose scores reach each query's ``least``, the first ``size`` of them at most."""
    def pick(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64),) * 4]
        if len(queries) and len(rows):
            number, least = queries["row"].to_numpy(), queries["least"].to_numpy()
            ids, numbers = rows["vec_id"].to_numpy(), rows["row"].to_numpy()
            for start, scores in _score_blocks(queries, rows):
                i, j = np.nonzero((scores >= least[start : start + len(scores), None]) & (scores != LOWEST))
                score = scores[i, j]
                order = np.lexsort((numbers[j], ids[j], -score, i))
                i, j, score = i[order], j[order], score[order]
                kept = np.arange(len(i)) - np.searchsorted(i, i) < size
                i, j = i[kept], j[kept]
                found.append((number[start + i], numbers[j], ids[j], score[kept]))
        return pa.table(dict(zip(("row", "other", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    return pick


def top_scores(queries: DataFrame, vectors: DataFrame, size: int) -> DataFrame:
    """The ``size`` highest scores of each query with all other rows: ``query_id, rank, vec_id, score``.

    Both tables are rows of ``whole_vectors``. A score is the inner product; ties go to the smaller
    ``vec_id``, and a row isn't compared with itself. Queries with fewer other rows get all. A repeated
    row is a row of its own, as query and as result. Missing components of shorter vectors are zeros.

    All rows are scored in blocks. Each round adds up one histogram of scores for each query over all
    blocks and finds the bin of its last wanted score; the next round divides that bin. After the last
    round the score itself is known, and only rows that reach it are sorted.
    """
    longest = vectors.agg(F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x))).first()[0] or 0.0
    bits = min(63, math.frexp(longest)[1])  # every score lies between -2**bits and 2**bits
    shift, bins = max(0, bits + 1 - BIN_BITS), BINS
    state = queries.select("row", F.lit(-BINS // 2).cast("bigint").alias("low"), F.lit(size).cast("bigint").alias("wanted"))
    down = Window.partitionBy("row").orderBy(F.col("bin").desc())
    while True:
        asked = queries.select("row", "v").join(state, "row")
        counts = against_all(asked, vectors, _histogram(shift, bins), "row bigint, bin bigint, n bigint")
        totals = counts.groupBy("row", "bin").agg(F.sum("n").alias("n"))
        above = totals.withColumn("above", F.sum("n").over(down) - F.col("n")).join(state, "row")
        last = above.filter("above < wanted and above + n >= wanted")
        finer = min(shift, BIN_BITS)
        state = stored(last.select("row", F.shiftleft(F.col("low") + F.col("bin"), finer).alias("low"), (F.col("wanted") - F.col("above")).alias("wanted")), "top_scores")
        if shift == 0:
            break
        shift, bins = shift - finer, 1 << finer
    asked = queries.select("row", "v").join(state.select("row", F.col("low").alias("least")), "row", "left").fillna({"least": LOWEST})
    reached = against_all(asked, vectors, _reaching(size), "row bigint, other bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("row").orderBy(F.col("score").desc(), "vec_id", "other")
    ranked = reached.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= size)
    ids = queries.select("row", F.col("vec_id").alias("query_id"))
    return ranked.join(ids, "row").select("query_id", "rank", "vec_id", "score")

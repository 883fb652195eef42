"""Whole-number vectors, their exact inner products, and searches of all rows in blocks."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulntrail.llm.tables import stored

BLOCK_ROWS = 32_768  # rows of either side that a task holds at most
SMALL_BLOCK_ROWS = 1_024  # smaller blocks don't pay, however many cores are free
LOWEST = -(2**63)  # no score: exact products stay above it


def whole_vectors(embeddings: DataFrame, scale: int, *columns: str) -> DataFrame:
    """Stored rows ``row, vec_id, v`` and ``columns``, with each component x of ``embedding`` as floor(scale * x).

    ``row`` tells repeated rows apart. Rows without an id or a vector, or with a null or non-finite
    component, are left out. Components beyond the range of a long take its nearest end.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = embeddings.filter(F.col("vec_id").isNotNull() & F.forall("embedding", finite))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    numbered = usable.select(F.monotonically_increasing_id().alias("row"), "vec_id", *columns, whole.alias("v"))
    return stored(numbered, "vectors")


def matrix(lists: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Lists of numbers as the rows of a matrix; zeros fill what shorter lists lack."""
    values = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = values.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = values.flatten().to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes == max(width, sizes[0])).all():
        return flat.reshape(len(sizes), -1)
    out = np.zeros((len(sizes), max(width, sizes.max(initial=0))), dtype=flat.dtype)
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    return out


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with as many columns as the wider one."""
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) if m.shape[1] < width else m for m in (a, b))


def made_exact(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices in the fastest type in which the inner products of their rows are exact.

    Floating point is exact while no sum can pass its whole-number range, which the lengths of the
    vectors bound. Beyond it Python's integers are used.
    """
    longest = [math.sqrt((m.astype(float) ** 2).sum(axis=1).max(initial=0)) for m in (a, b)]
    bound = longest[0] * longest[1]
    kind = np.float32 if bound < 2**23 else np.float64 if bound < 2**52 else object
    return a.astype(kind), b.astype(kind)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two matrices of ``made_exact`` as longs; beyond their range, its nearest end."""
    out = a @ b.T
    return (np.clip(out, LOWEST + 1, 2**63 - 1) if out.dtype == object else out).astype(np.int64)


def against_all(queries: DataFrame, rows: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``work`` on every block of ``queries`` with every block of ``rows``, both with a number ``row``.

    The blocks follow from row numbers, so they are even whatever the rows hold. Their number grows
    with the tables, and a task holds two of them at a time.
    """
    n_queries, n_rows = queries.count(), rows.count()
    free = min(rows.sparkSession.sparkContext.defaultParallelism, -(-n_rows // SMALL_BLOCK_ROWS))
    n_parts, n_groups = max(-(-n_rows // BLOCK_ROWS), free, 1), max(-(-n_queries // BLOCK_ROWS), 1)
    all_of = lambda count: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint")))
    left = queries.withColumns({"block_q": F.col("row") % n_groups, "block_r": all_of(n_parts)})
    right = rows.toDF(*rows.columns).withColumns({"block_r": F.col("row") % n_parts, "block_q": all_of(n_groups)})
    keys = ["block_q", "block_r"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(work, schema)

"""Column expressions over whole texts. Words lie between ASCII white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def text_words(text: Column) -> Column:
    """The words of a text; none for null."""
    parts = F.split(F.coalesce(text, F.lit("")), WHITE_SPACE)
    return F.filter(parts, lambda w: w != "")


def positions(count: Column) -> Column:
    """0 to ``count - 1``; empty from 0 down."""
    return F.when(count > 0, F.sequence(F.lit(0), F.greatest(count, F.lit(1)) - 1)).otherwise(F.array().cast("array<int>"))


def run_hashes(words: Column, doublings: int) -> Column:
    """A 64-bit hash for every run of ``2 ** doublings`` words, by joining the hashes of its halves."""

    def halves(found: Column, left: int, step: int) -> Column:
        joined = F.transform(found, lambda h, i: F.xxhash64(h, F.get(found, i + step)))
        return joined if left == 1 else let(joined, lambda j: halves(j, left - 1, 2 * step))

    runs = F.greatest(F.size(words) - ((1 << doublings) - 1), F.lit(0))
    return F.slice(halves(words, doublings, 1), F.lit(1), runs)

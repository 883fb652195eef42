"""Small building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"
KEY_PARTS = 1 << 18


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each group of ``keys`` by ``order``.

    Written as ``row_number() == 1`` so that Spark plans a WindowGroupLimit: each map task keeps
    only its own first row per key before the shuffle, which bounds what a hot key sends to one
    reducer by the number of map tasks rather than by its row count.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def near_keys_of(df: DataFrame, others: DataFrame, keys: Sequence[str], how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` that may share their ``keys`` with a row of ``others``, found without a shuffle of ``df``.

    With ``how="left_anti"``, the other rows, which surely share them with none. Keys are hashed to one of
    ``KEY_PARTS`` numbers. Those of ``others`` are broadcast, a few megabytes however many rows there are. Some rows with
    other keys have the same number, so a join on the keys themselves has to follow.
    """
    part = F.pmod(F.xxhash64(*keys), F.lit(KEY_PARTS)).cast("int")
    taken = others.select(part.alias("__part")).distinct()
    return df.join(F.broadcast(taken), part == F.col("__part"), how)


def empty_strings() -> Column:
    return F.array().cast("array<string>")
